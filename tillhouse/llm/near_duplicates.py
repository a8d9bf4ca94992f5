"""Cluster near-duplicate documents by word shingle similarity, and keep one document per group.

1. Compute a SetSketch for every text, and collapse texts with identical shingle sets into one node.
2. Assign nodes that match on a whole band of registers to the same LSH bucket.
3. Within each bucket, prune unlikely pairs using the joint likelihood of their sketches. Oversized
   buckets skip this step and are passed on whole, which preserves recall without enumerating pairs.
4. Treat each connected component as a cluster, which `set_overlap` verifies on the full shingle sets.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import to_binary_array, mix64, parent_indices
from tillhouse.llm.execution import (
    DOC_KEY_COLUMNS,
    NULL_ID,
    Columns,
    with_arrow_columns,
    build_doc_key,
    map_groups,
    run_staged_job,
    unused_column_name,
    spread,
)
from tillhouse.llm.salting import join_group_aggregates_salted, join_salted
from tillhouse.llm.set_overlap import (
    SimilarityConfig,
    components_from_edges,
    spanning_edges,
    verify_clusters,
)
from tillhouse.llm.set_sketch import REGISTER_DTYPE, JointEstimate, sketch_sets
from tillhouse.llm.words import shingle_sets
from tillhouse.workspace import materialize


@dataclass(frozen=True)
class LshConfig:
    """Settings for LSH candidate generation and for partitioning the comparison work.

    A pair with similarity s shares no bucket with probability (1 - s ^ `band_registers`) ^ `bands`: by
    default about 1e-7 at s = 0.8. Use shorter bands for lower thresholds. `crowded_bucket` and
    `block_shingles` bound the work per task without reducing recall.
    """

    bands: int = 40
    band_registers: int = 5
    crowded_bucket: int = 128
    block_shingles: int = 500_000


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    banding: LshConfig = LshConfig(),
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and a `kept` flag for each row.

    Words are split on ASCII whitespace and compared after ASCII lowercasing. `component_id` is the
    smallest ID in the connected component, and the document with that ID is kept. A text shorter than
    the shingle size forms a single shingle. Null or blank texts have no shingles and match nothing.
    Duplicate rows get the same result, and `component_id` is null only if the component has no
    non-null ID.
    """
    labelled = run_staged_job(
        docs.sparkSession, lambda: _label_components(docs, similarity, banding)
    )
    return labelled.select(
        "doc_id",
        "n_shingles",
        F.nullif("leader.id", F.lit(NULL_ID)).alias("component_id"),
        (F.col("key.id") == F.col("leader.id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    banding: LshConfig = LshConfig(),
) -> DataFrame:
    """Keep exactly one row per component, with all its columns, even if rows or IDs are duplicated."""
    labelled = run_staged_job(
        docs.sparkSession, lambda: _label_components(docs, similarity, banding)
    )
    key_col = unused_column_name(docs)
    leaders = labelled.filter(F.col("key") == F.col("leader")).select(
        F.col("key").alias(key_col)
    )
    keyed_docs = docs.withColumn(
        key_col, F.struct(*build_doc_key(docs))
    ).dropDuplicates([key_col])
    return keyed_docs.join(leaders, key_col, "left_semi").drop(key_col)


def _label_components(
    docs: DataFrame, similarity: SimilarityConfig, banding: LshConfig
) -> DataFrame:
    """Return each row's `doc_id`, `key`, `n_shingles` and `leader` (the smallest key in its component)."""
    keyed_docs = docs.select(
        "doc_id", F.struct(*build_doc_key(docs)).alias("key"), "text"
    )
    doc_sketches = materialize(
        _add_sketches(spread(keyed_docs), similarity, banding).drop("text")
    )
    unique_sets = materialize(
        doc_sketches.filter("n_shingles > 0")
        .groupBy("set_digest", "n_shingles")
        .agg(
            F.min("key").alias("key"),
            F.first("sketch").alias("sketch"),
            F.count("*").alias("count"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )

    buckets = _find_shared_buckets(unique_sets, banding)
    clusters = components_from_edges(
        _find_candidate_edges(unique_sets, buckets, similarity, banding)
    ).toDF("node", "cluster")
    centrality = buckets.groupBy("node").agg(F.sum("members").alias("centrality"))
    candidates = (
        unique_sets.select("node", "key.*", "n_shingles")
        .join(clusters, "node")
        .join(centrality, "node")
    )
    candidate_docs = materialize(
        keyed_docs.select("key.*", "text")
        .dropDuplicates(DOC_KEY_COLUMNS)
        .join(candidates, DOC_KEY_COLUMNS)
    )

    components = verify_clusters(candidate_docs, similarity, banding.block_shingles)
    components = materialize(components.join(unique_sets.select("node", "key"), "node"))
    node_leaders = join_group_aggregates_salted(
        components, "component", F.col("node"), F.min("key").alias("leader")
    )
    leader_expr = F.coalesce("leader", "key").alias("leader")
    set_leaders = (
        unique_sets.join(node_leaders.select("node", "leader"), "node", "left")
        .filter("count > 1 OR leader IS NOT NULL")
        .select("set_digest", leader_expr)
    )
    nonempty_docs = join_salted(
        doc_sketches.filter("n_shingles > 0"),
        set_leaders,
        "set_digest",
        unique_sets,
        F.col("key"),
    )
    all_docs = nonempty_docs.unionByName(
        doc_sketches.filter("n_shingles = 0"), allowMissingColumns=True
    )
    return all_docs.select("doc_id", "key", "n_shingles", leader_expr)


def _add_sketches(
    docs: DataFrame, similarity: SimilarityConfig, banding: LshConfig
) -> DataFrame:
    def sketch_batch(texts: pa.Array) -> Columns:
        shingles, offsets = shingle_sets(texts, similarity.shingle_words)
        sketches = sketch_sets(
            shingles, offsets, banding.bands * banding.band_registers
        )
        digests = np.zeros((2, len(texts)), dtype=np.uint64)
        text_indices = parent_indices(offsets)
        np.add.at(digests[0], text_indices, shingles)
        np.add.at(digests[1], text_indices, mix64(shingles))
        return [np.diff(offsets), _rows_to_binary(digests.T), _rows_to_binary(sketches)]

    return with_arrow_columns(
        docs,
        ["text"],
        "n_shingles long, set_digest binary, sketch binary",
        sketch_batch,
    )


def _rows_to_binary(matrix: np.ndarray) -> pa.Array:
    return to_binary_array(
        matrix.tobytes(), np.arange(len(matrix) + 1) * matrix[0].nbytes
    )


def _find_shared_buckets(unique_sets: DataFrame, banding: LshConfig) -> DataFrame:
    """Return (`bucket`, `node`) rows for LSH buckets with more than one node.

    Each row includes the bucket's size (`members`) and smallest node ID (`lowest`).
    """
    band_bytes = banding.band_registers * REGISTER_DTYPE.itemsize
    band_hashes = [
        F.xxhash64(
            F.lit(band), F.substring("sketch", 1 + band * band_bytes, band_bytes)
        )
        for band in range(banding.bands)
    ]
    memberships = unique_sets.select(
        F.explode(F.array(*band_hashes)).alias("bucket"), "node"
    )
    aggregates = F.count("*").alias("members"), F.min("node").alias("lowest")
    return materialize(
        join_group_aggregates_salted(
            memberships, "bucket", F.col("node"), *aggregates
        ).filter("members > 1")
    )


def _find_candidate_edges(
    unique_sets: DataFrame,
    buckets: DataFrame,
    similarity: SimilarityConfig,
    banding: LshConfig,
) -> DataFrame:
    """Return edges that transitively connect all pairs that share a bucket and may meet the threshold."""

    def find_batch_edges(batch: pa.RecordBatch, group_offsets: np.ndarray) -> Columns:
        nodes = batch["node"].to_numpy()
        set_sizes = batch["n_shingles"].to_numpy()
        sketches = np.frombuffer(
            b"".join(batch["sketch"].to_pylist()), REGISTER_DTYPE
        ).reshape(len(batch), -1)
        left = np.arange(len(batch))
        remaining_in_group = (
            np.repeat(group_offsets[1:], np.diff(group_offsets)) - left - 1
        )
        edges = []
        for distance in range(1, remaining_in_group.max() + 1):
            left = left[remaining_in_group[left] >= distance]
            right = left + distance
            estimate = JointEstimate(
                sketches[left], sketches[right], set_sizes[left], set_sizes[right]
            )
            edges.append(
                nodes[
                    np.stack([left, right])[
                        :, estimate.may_reach(similarity.percent / 100)
                    ]
                ]
            )
        return spanning_edges(*np.concatenate(edges, axis=1))

    is_oversized = F.col("members") > banding.crowded_bucket
    # Near-duplicates collide in many bands, so deduplicate buckets with the same nodes before comparing.
    candidate_groups = (
        buckets.filter(~is_oversized)
        .groupBy("bucket")
        .agg(F.sort_array(F.collect_list("node")).alias("nodes"))
        .select("nodes")
        .distinct()
        .select(F.xxhash64("nodes").alias("company"), F.explode("nodes").alias("node"))
        .join(unique_sets.select("node", "n_shingles", "sketch"), "node")
    )
    candidate_edges = map_groups(
        candidate_groups, "company", "node long, lowest long", find_batch_edges
    )
    return candidate_edges.unionByName(
        buckets.filter(is_oversized).select("node", "lowest")
    )
