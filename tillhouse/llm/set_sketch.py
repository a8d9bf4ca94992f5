"""SetSketch (Ertl, 2021): a compact set summary for merging, LSH banding and similarity estimation.

Each element seeds a sequence of exponentially spaced points and assigns them to random registers. A
register stores its minimum point, quantized to an integer power of `BASE`. The probability that two
sets have the same value in a register is at least their Jaccard similarity.
"""

from __future__ import annotations

import numpy as np

from tillhouse.llm.arrays import GOLDEN_GAMMA, mix64, parent_indices

# The paper's parameters for two-byte registers, which support sets of 1 to 10^18 elements.
BASE = 1.001
RATE = 20
REGISTER_DTYPE = np.dtype("<u2")

# Reject a pair when its below-threshold estimate is e^14 times more likely than the threshold. The
# false negative rate is about one in ten million for pairs exactly at the threshold.
_REJECTION_LOG_RATIO = 14

_POINTS_PER_ROUND = 1 << 16


def sketch_sets(
    elements: np.ndarray, offsets: np.ndarray, n_registers: int
) -> np.ndarray:
    """Return one row of registers per list of 64-bit hashes. Empty sets produce all-zero rows."""
    minima = np.full((len(offsets) - 1, n_registers), np.inf)
    set_ids = parent_indices(offsets)
    rng_state = elements
    last_point = np.zeros(len(elements))
    while len(rng_state):
        steps = np.arange(
            1,
            2 + min(_POINTS_PER_ROUND // len(rng_state), n_registers),
            dtype=np.uint64,
        )
        random_bits = mix64(rng_state + steps[:, None] * GOLDEN_GAMMA)
        points = -np.log(((random_bits >> 24) + 0.5) * 2.0**-40)
        for point in points:
            point += last_point
            last_point = point
        register_idx = ((random_bits & 0xFFFFFF) * n_registers >> 24).view(
            np.int64
        ) + set_ids * n_registers
        np.minimum.at(minima.ravel(), register_idx.ravel(), points.ravel())
        # Points only increase, so an element can be dropped once its last point exceeds all minima of its set.
        active_idx = np.flatnonzero(last_point < minima.max(axis=1)[set_ids])
        set_ids = set_ids[active_idx]
        rng_state = rng_state[active_idx] + steps[-1:] * GOLDEN_GAMMA
        last_point = last_point[active_idx]
    exponents = np.floor(1 - np.log(minima / (n_registers * RATE)) / np.log(BASE))
    return np.clip(exponents, 0, np.iinfo(REGISTER_DTYPE).max).astype(REGISTER_DTYPE)


def merge(sketch: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Merge two sketches into the sketch of the union of their sets."""
    return np.maximum(sketch, other)


class JointEstimate:
    """Jaccard similarity estimator for pairs of sketches with known set cardinalities.

    A register is higher in one sketch when the union's minimum point belongs only to that set, so the
    counts of higher, lower and equal registers follow a multinomial distribution that depends on the
    similarity. Because `BASE` is close to 1, quantization can be ignored and the maximum likelihood
    estimate has a closed form.
    """

    def __init__(
        self,
        sketches: np.ndarray,
        other: np.ndarray,
        sizes: np.ndarray,
        other_sizes: np.ndarray,
    ):
        self._counts = [
            np.count_nonzero(mask, axis=1)
            for mask in (sketches > other, sketches < other, sketches == other)
        ]
        self._shares = sizes / (sizes + other_sizes), other_sizes / (
            sizes + other_sizes
        )

    def similarity(self) -> np.ndarray:
        """Return the maximum likelihood estimate of each pair's Jaccard similarity."""
        (n_higher, n_lower, n_equal), (u, v) = self._counts, self._shares
        left = u * u * (n_equal + n_lower)
        right = v * v * (n_equal + n_higher)
        root = np.sqrt((left - right) ** 2 + 4 * n_higher * n_lower * (u * v) ** 2)
        return (left + right - root) / (2 * (n_higher + n_lower + n_equal) * u * v)

    def log_likelihood(self, similarity: np.ndarray | float) -> np.ndarray:
        """Return the log-likelihood of `similarity` given each pair's registers."""
        u, v = self._shares
        probabilities = (u - v * similarity, v - u * similarity, similarity)
        return sum(
            n * np.log(np.maximum(p, 1e-12))
            for n, p in zip(self._counts, probabilities, strict=True)
        )

    def may_reach(self, threshold: float) -> np.ndarray:
        """Return a mask of pairs whose similarity may reach `threshold`, using a likelihood-ratio test."""
        estimate = self.similarity()
        log_ratio = self.log_likelihood(estimate) - self.log_likelihood(threshold)
        return (estimate >= threshold) | (log_ratio < _REJECTION_LOG_RATIO)
