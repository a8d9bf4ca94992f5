"""A binary linear-chain conditional random field, vectorized over many chains.

The score of a label sequence is the sum of the unary scores of the items labelled 1, plus
`transitions[a, b]` for every label a followed by b. With two labels, each message is a scalar log odds.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from tillhouse.llm.arrays import concat_ranges, find_run_offsets

# Added to or subtracted from a unary score to clamp an item to its known label.
_CLAMP_LOG_ODDS = 40.0

_LBFGS_HISTORY_SIZE = 10


class Chains:
    """A batch of non-empty chains, stored contiguously and delimited by `offsets`."""

    def __init__(self, offsets: np.ndarray):
        self.lasts = offsets[1:] - 1
        positions = concat_ranges(0, np.diff(offsets))
        self.followers = np.argsort(positions, kind="stable")[len(self.lasts) :]
        self._steps = find_run_offsets(positions[self.followers])

    def messages(
        self, unary: np.ndarray, transitions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each item's forward and backward log odds, both including its own unary score."""
        forward, backward = unary.copy(), unary.copy()
        for start, end in pairwise(self._steps):
            indices = self.followers[start:end]
            forward[indices] += _propagate_message(forward[indices - 1], transitions)
        for end, start in pairwise(self._steps[::-1]):
            indices = self.followers[start:end]
            backward[indices - 1] += _propagate_message(
                backward[indices], transitions.T
            )
        return forward, backward

    def expectations(
        self, unary: np.ndarray, transitions: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the log partition function, the marginals and the expected transition counts."""
        forward, backward = self.messages(unary, transitions)
        alpha = forward[self.followers - 1]
        beta = backward[self.followers]
        log_z = np.logaddexp(transitions[0, 0], transitions[1, 0] + alpha).sum()
        log_z += np.logaddexp(0, forward[self.lasts]).sum()
        pair_scores = np.stack(
            [np.zeros_like(alpha), beta, alpha, alpha + beta]
        ) + transitions.reshape(4, 1)
        pair_scores = np.exp(pair_scores - pair_scores.max(axis=0))
        return (
            log_z,
            _sigmoid(forward + backward - unary),
            (pair_scores / pair_scores.sum(axis=0)).sum(axis=1),
        )


@dataclass(frozen=True)
class Crf:
    """CRF parameters: feature weights for the unary scores and a 2x2 matrix of transition scores."""

    weights: np.ndarray
    transitions: np.ndarray

    def marginals(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each item's probability of label 1, using the forward-backward algorithm."""
        unary = features @ self.weights
        forward, backward = Chains(offsets).messages(unary, self.transitions)
        return _sigmoid(forward + backward - unary)


def fit_crf(
    features: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    l2_penalty: float,
    max_iter: int,
) -> Crf:
    """Fit a CRF by L2-regularised maximum likelihood. `labels` is +1 for label 1, -1 for label 0, 0 if unknown."""
    chains = Chains(offsets)

    def unpack(params: np.ndarray) -> Crf:
        return Crf(params[:-4], params[-4:].reshape(2, 2))

    def compute_loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        crf = unpack(params)
        unary = features @ crf.weights
        unclamped = chains.expectations(unary, crf.transitions)
        clamped = chains.expectations(unary + _CLAMP_LOG_ODDS * labels, crf.transitions)
        log_ratio, unary_grad, transition_grad = (
            a - b for a, b in zip(unclamped, clamped, strict=True)
        )
        loss = (
            log_ratio
            + _CLAMP_LOG_ODDS * np.count_nonzero(labels > 0)
            + l2_penalty / 2 * params @ params
        )
        return (
            loss,
            np.concatenate([unary_grad @ features, transition_grad])
            + l2_penalty * params,
        )

    return unpack(
        _minimise_lbfgs(
            compute_loss_and_gradient, np.zeros(features.shape[1] + 4), max_iter
        )
    )


def _propagate_message(log_odds: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    positive_score = np.logaddexp(transitions[0, 1], transitions[1, 1] + log_odds)
    return positive_score - np.logaddexp(
        transitions[0, 0], transitions[1, 0] + log_odds
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _minimise_lbfgs(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_iter: int,
) -> np.ndarray:
    """Minimise `loss_fn` using limited-memory BFGS with a backtracking line search."""
    loss, gradient = loss_fn(params)
    history: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(max_iter):
        step, alphas = -gradient, []
        for param_delta, grad_delta in reversed(history):
            alphas.append(param_delta @ step / (param_delta @ grad_delta))
            step = step - alphas[-1] * grad_delta
        if history:
            param_delta, grad_delta = history[-1]
            step = step * (param_delta @ grad_delta) / (grad_delta @ grad_delta)
        else:
            step = step / (1 + np.linalg.norm(step))
        for (param_delta, grad_delta), alpha in zip(
            history, reversed(alphas), strict=True
        ):
            step = (
                step
                + (alpha - grad_delta @ step / (param_delta @ grad_delta)) * param_delta
            )
        if -gradient @ step < 1e-4 * (1 + loss):
            break

        while (trial := loss_fn(params + step))[0] > loss + 1e-4 * gradient @ step:
            step = step / 2
        if step @ (trial[1] - gradient) > 0:
            history = [*history, (step, trial[1] - gradient)][-_LBFGS_HISTORY_SIZE:]
        params, (loss, gradient) = params + step, trial
    return params
