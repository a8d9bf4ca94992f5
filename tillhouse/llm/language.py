"""Identify a document's languages and their proportions with a mixture model over its words.

Each language is modelled as a distribution of byte n-grams, estimated from all labelled documents,
which gives every word a likelihood per language. Expectation-maximization (EM) then fits each
document's mixture weights. The mixture is refitted on the top k languages for increasing k, and the
best penalized likelihood is selected, so an isolated word does not add another language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    BYTE_PREFIX_MASKS,
    GOLDEN_GAMMA,
    to_list_array,
    sliding_uint64,
    factorize,
    counts_to_offsets,
    concat_ranges,
)
from tillhouse.llm.execution import (
    BATCH_BYTES,
    Batches,
    Columns,
    with_arrow_columns,
    map_batches,
    spread,
)
from tillhouse.llm.words import LETTERS, split_unicode_words
from tillhouse.workspace import materialize, scratch_scope

UNDETERMINED = "und"

# N-grams are hashed into a fixed number of buckets, so each language takes 1 MB regardless of corpus size.
_NGRAM_ORDERS = (1, 2, 3, 4, 5)
_BUCKET_BITS = 18
_NO_NGRAM_BUCKET = 1 << _BUCKET_BITS

# Weight of the mean distribution across languages, added to each language to smooth unseen n-grams.
_SMOOTHING = 0.002

# Caps the likelihood ratio between two languages at 1 / _MIN_LIKELIHOOD for any single word.
_MIN_LIKELIHOOD = 1e-4

_FIRST_FIT_STEPS, _REFIT_STEPS = 10, 4
_MAX_BUFFERED_LANGUAGES = 32


@dataclass(frozen=True)
class LanguageModel:
    """Language labels, priors (shares of the training text) and log probabilities by bucket and language."""

    languages: list[str]
    priors: np.ndarray
    log_probabilities: np.ndarray


class _NGrams:
    """Hashed byte n-grams of the distinct words in a batch, each padded with a space on both sides.

    `buckets` has one row per n-gram order and one column per byte, and `bounds` holds each distinct
    word's column offsets. `numbers` maps each word occurrence to its distinct word, and `offsets`
    holds each text's word offsets.
    """

    def __init__(self, texts: pa.Array):
        words = split_unicode_words(texts, LETTERS)
        self.offsets = words.offsets
        self.numbers, is_first = factorize(words.hashes())
        lengths = words.lengths[is_first] + 2
        self.bounds = counts_to_offsets(lengths)

        padded = np.frombuffer(words.data, np.uint8)[
            concat_ranges(words.starts[is_first] - 1, lengths)
        ]
        padded[self.bounds[:-1]] = padded[self.bounds[1:] - 1] = ord(" ")
        windows = sliding_uint64(padded.tobytes())[:-1].copy()
        remaining_bytes = np.repeat(self.bounds[1:], lengths) - np.arange(len(padded))
        hashes = (
            (windows & BYTE_PREFIX_MASKS[order]) * GOLDEN_GAMMA >> (64 - _BUCKET_BITS)
            for order in _NGRAM_ORDERS
        )
        self.buckets = [
            np.where(remaining_bytes >= order, hashed.view(np.int64), _NO_NGRAM_BUCKET)
            for order, hashed in zip(_NGRAM_ORDERS, hashes, strict=True)
        ]


def fit_language_model(
    labelled_docs: DataFrame, max_languages: int = 256
) -> LanguageModel:
    """Fit an n-gram model on every `text` with a non-null `lang`. Rows are not deduplicated.

    Raises `ValueError` if there are more than `max_languages` languages, which bounds the model size.
    """
    texts = labelled_docs.filter(F.col("lang").isNotNull()).select(
        "lang", F.make_valid_utf8("text").alias("text")
    )
    with scratch_scope(labelled_docs.sparkSession):
        profiles = materialize(
            map_batches(
                spread(texts), "lang string, bucket int, count double", _count_ngrams
            )
            .groupBy("lang", "bucket")
            .agg(F.sum("count").alias("count"))
            .groupBy("lang")
            .agg(F.collect_list(F.struct("bucket", "count")).alias("grams"))
        )
        if profiles.count() > max_languages:
            raise ValueError(f"the labels name more than {max_languages} languages")
        profiles = profiles.toArrow().sort_by("lang")

    counts = np.zeros((_NO_NGRAM_BUCKET + 1, len(profiles)), dtype=np.float32)
    for language_index, ngrams in enumerate(profiles["grams"]):
        buckets, bucket_counts = ngrams.values.flatten()
        counts[buckets.to_numpy(), language_index] = bucket_counts.to_numpy()
    totals = counts.sum(axis=0, dtype=np.float64)
    counts /= totals
    counts += (
        _SMOOTHING * counts.sum(axis=1, keepdims=True) / max(len(totals), 1) + 1e-12
    )
    return LanguageModel(
        profiles["lang"].to_pylist(), totals / totals.sum(), np.log(counts)
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, max_components: int = 4, penalty: float = 8.0
) -> DataFrame:
    """Add `languages` (each `lang` with its `share` of the words, descending), `lang_pred` and `score`.

    A document has at most `max_components` languages. Each one after the first must improve the log
    likelihood by `penalty` plus the log of the word count. `lang_pred` is the dominant language, and
    `score` is its weight in the mixture over all languages. Ties are broken by language name. If the
    text is null or has no letters, or the model is empty, the result is no languages, `und` and 0.
    """
    language_names = pa.array(model.languages, pa.string())

    def predict_batch(texts: pa.Array) -> Columns:
        if not len(language_names):
            return [
                [[]] * len(texts),
                [UNDETERMINED] * len(texts),
                np.zeros(len(texts)),
            ]
        has_letter = (
            pc.match_substring_regex(texts, r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        full_weights, weights = _select_mixture(
            *_compute_word_likelihoods(texts, model), max_components, penalty
        )
        order = np.argsort(-weights.T, axis=1, kind="stable")
        weights = np.take_along_axis(weights.T, order, axis=1) * has_letter[:, None]
        is_present = weights > 0
        entries = pa.StructArray.from_arrays(
            [language_names.take(order[is_present]), weights[is_present]],
            ["lang", "share"],
        )
        return [
            to_list_array(entries, counts_to_offsets(is_present.sum(axis=1))),
            pc.if_else(has_letter, language_names.take(order[:, 0]), UNDETERMINED),
            full_weights[order[:, 0], np.arange(len(texts))] * has_letter,
        ]

    schema = "languages array<struct<lang string, share double>>, lang_pred string, score double"
    max_batch_bytes = BATCH_BYTES * 8 // max(len(language_names), 8)
    return with_arrow_columns(
        spread(docs),
        [F.make_valid_utf8("text")],
        schema,
        predict_batch,
        max_batch_bytes,
    )


def _count_ngrams(batches: Batches) -> Iterator[Columns]:
    """Pre-aggregate a partition's n-gram counts by language and bucket before the shuffle."""
    counts: dict[str, np.ndarray] = {}

    def flush_counts() -> Iterator[Columns]:
        while counts:
            language, bucket_counts = counts.popitem()
            nonzero_buckets = np.flatnonzero(bucket_counts[:_NO_NGRAM_BUCKET])
            yield [
                pa.repeat(language, len(nonzero_buckets)),
                nonzero_buckets,
                bucket_counts[nonzero_buckets],
            ]

    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            if language not in counts:
                if len(counts) == _MAX_BUFFERED_LANGUAGES:
                    yield from flush_counts()
                counts[language] = np.zeros(_NO_NGRAM_BUCKET + 1)
            ngrams = _NGrams(batch["text"].filter(pc.equal(batch["lang"], language)))
            weights = np.repeat(
                np.bincount(ngrams.numbers).astype(float), np.diff(ngrams.bounds)
            )
            for buckets in ngrams.buckets:
                np.add.at(counts[language], buckets, weights)
    yield from flush_counts()


def _compute_word_likelihoods(
    texts: pa.Array, model: LanguageModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return relative likelihoods by language and word, and each text's word offsets.

    A pseudo-word representing the prior is prepended to each text.
    """
    ngrams = _NGrams(texts)
    byte_log_probs = sum(
        model.log_probabilities.take(buckets, axis=0) for buckets in ngrams.buckets
    )
    word_log_probs = np.add.reduceat(byte_log_probs, ngrams.bounds[:-1]) / len(
        _NGRAM_ORDERS
    )
    likelihoods = np.vstack(
        [
            np.exp(word_log_probs - word_log_probs.max(axis=1, keepdims=True)),
            model.priors,
        ]
    )
    likelihoods = np.maximum(likelihoods.T, _MIN_LIKELIHOOD, order="C").astype(
        np.float32
    )
    word_ids = np.insert(ngrams.numbers, ngrams.offsets[:-1], len(word_log_probs))
    return likelihoods.take(word_ids, axis=1), ngrams.offsets + np.arange(
        len(ngrams.offsets)
    )


def _select_mixture(
    likelihoods: np.ndarray, offsets: np.ndarray, max_components: int, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return weights by language and text for the full mixture and for the best-scoring language subset."""
    n_languages = len(likelihoods)
    n_words = np.diff(offsets)
    uniform_weights = np.ones((n_languages, len(n_words)), dtype=np.float32)
    full_weights, _ = _fit_mixture(
        likelihoods, offsets, uniform_weights, _FIRST_FIT_STEPS
    )
    ranks = np.argsort(np.argsort(-full_weights, axis=0, kind="stable"), axis=0)

    best_weights = full_weights
    best_score = np.full(len(n_words), -np.inf)
    for k in range(1, min(max_components, n_languages) + 1):
        steps = _REFIT_STEPS if k > 1 else 0
        weights, log_likelihood = _fit_mixture(
            likelihoods, offsets, full_weights * (ranks < k), steps
        )
        score = log_likelihood - k * (penalty + np.log(n_words))
        best_weights = np.where(score > best_score, weights, best_weights)
        best_score = np.maximum(score, best_score)
    return full_weights, best_weights


def _fit_mixture(
    likelihoods: np.ndarray, offsets: np.ndarray, weights: np.ndarray, steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run `steps` EM iterations and return the mixture weights and each text's log likelihood."""
    starts, n_words = offsets[:-1], np.diff(offsets)

    def compute_joint_likelihoods() -> np.ndarray:
        joint = np.repeat(weights, n_words, axis=1)
        joint *= likelihoods
        return joint

    weights = weights / weights.sum(axis=0)
    for _ in range(steps):
        responsibilities = compute_joint_likelihoods()
        responsibilities /= responsibilities.sum(axis=0)
        weights = np.add.reduceat(responsibilities, starts, axis=1)
        weights /= weights.sum(axis=0)
    return weights, np.add.reduceat(
        np.log(compute_joint_likelihoods().sum(axis=0)), starts, dtype=np.float64
    )
