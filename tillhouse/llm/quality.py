"""Score documents by the fraction of their text that is in high-quality lines.

A conditional random field (CRF) classifies each line as good or bad. It is trained on document-level
labels: all lines of a good document are labelled good, and the long lines of a bad document are
labelled bad. Short lines in a bad document, such as a valid heading above junk, are left unlabelled.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.arrays import to_list_array, flatten_list_array, parent_indices
from tillhouse.llm.crf import Crf, fit_crf
from tillhouse.llm.execution import Columns, with_arrow_columns, spread
from tillhouse.llm.line_features import (
    NUM_LINE_FEATURES,
    extract_line_features,
    add_context_features,
)
from tillhouse.workspace import materialize, scratch_scope

# Keep batches small: features take a few hundred bytes per line, and lines can be very short.
_BATCH_BYTES = 1 << 20

_MIN_STDDEV = 0.05


@dataclass(frozen=True)
class QualityModel:
    """A line-level CRF with the means and standard deviations used to standardize its features."""

    means: np.ndarray
    deviations: np.ndarray
    crf: Crf


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 3_000,
    max_lines: int = 60_000,
    l2_penalty: float = 10.0,
    iterations: int = 40,
) -> QualityModel:
    """Fit a quality model from `labels`, where `quality` is 1 for a good `doc_id` and 0 for a bad one.

    Training uses a deterministic sample of at most `max_documents` whole documents with at most
    `max_lines` lines in total. Null labels and unknown IDs are ignored, and conflicting labels resolve
    to the minimum. With no labels, the model gives every line a probability of 0.5.
    """
    sample = _sample_training_data(docs, labels, max_documents, max_lines)
    line_features = flatten_list_array(sample["shapes"].combine_chunks())[0].reshape(
        -1, NUM_LINE_FEATURES
    )
    lengths, offsets = flatten_list_array(sample["lengths"].combine_chunks())
    line_to_doc = parent_indices(offsets)

    is_long_line = (
        2 * lengths
        >= (np.bincount(line_to_doc, lengths) / np.diff(offsets))[line_to_doc]
    )
    line_labels = np.where(
        sample["quality"].to_numpy()[line_to_doc] > 0, 1.0, -1.0 * is_long_line
    )
    means = line_features.sum(axis=0) / max(len(line_features), 1)
    stddevs = (
        np.sqrt(((line_features - means) ** 2).sum(axis=0) / max(len(line_features), 1))
        + _MIN_STDDEV
    )
    features = add_context_features((line_features - means) / stddevs, offsets)
    return QualityModel(
        means, stddevs, fit_crf(features, offsets, line_labels, l2_penalty, iterations)
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add `line_scores` (each line's probability of being good) and `score` (their length-weighted mean).

    Null, empty and blank texts score 0.
    """

    def score_batch(texts: pa.Array) -> Columns:
        line_features, lengths, offsets = extract_line_features(texts)
        features = add_context_features(
            (line_features - model.means) / model.deviations, offsets
        )
        marginals = model.crf.marginals(features, offsets)
        good_bytes, total_bytes = (
            np.add.reduceat(values, offsets[:-1])
            for values in (marginals * lengths, lengths)
        )
        return [
            to_list_array(marginals, offsets),
            np.minimum(good_bytes / np.maximum(total_bytes, 1), 1),
        ]

    return with_arrow_columns(
        spread(docs),
        ["text"],
        "line_scores array<double>, score double",
        score_batch,
        _BATCH_BYTES,
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Return the rows that score at least `threshold`, with their columns unchanged."""
    scored = score_quality(docs.select(F.struct("*").alias("row"), "text"), model)
    return scored.filter(F.col("score") >= threshold).select("row.*")


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_lines: int
) -> pa.Table:
    def featurize_batch(texts: pa.Array) -> Columns:
        line_features, lengths, offsets = extract_line_features(texts)
        return [
            to_list_array(line_features.ravel(), offsets * NUM_LINE_FEATURES),
            to_list_array(lengths, offsets),
        ]

    sampled_labels = (
        labels.filter(F.col("quality").isNotNull())
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_documents)
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    schema = "shapes array<double>, lengths array<double>"
    doc_features = with_arrow_columns(
        texts, ["text"], schema, featurize_batch, _BATCH_BYTES
    )
    with scratch_scope(docs.sparkSession):
        sampling_key = F.xxhash64("doc_id", "text").alias("ticket")
        doc_features = materialize(
            doc_features.select(
                sampling_key,
                "quality",
                "shapes",
                "lengths",
                F.size("lengths").alias("lines"),
            )
            .filter(F.col("lines") <= max_lines)
            .dropDuplicates(["ticket"])
        )
        selected_keys = (
            doc_features.select("ticket", "lines")
            .orderBy("ticket")
            .limit(max_documents)
            .withColumn("lines", F.sum("lines").over(Window.orderBy("ticket")))
            .filter(F.col("lines") <= max_lines)
        )
        return (
            doc_features.join(F.broadcast(selected_keys), "ticket", "left_semi")
            .toArrow()
            .sort_by("ticket")
        )
