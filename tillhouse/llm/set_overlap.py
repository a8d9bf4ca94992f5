"""Group documents by exact Jaccard similarity within candidate clusters of any size.

Each cluster is split into blocks of bounded size. A task compares the full shingle sets in a block
and emits only a spanning forest of the similarity edges. Most clusters fit in one block. For larger
ones, the most central member is replicated to every block, which connects a large group of
near-duplicates in linear time. Members that are not connected to it, but share enough shingles with
others to possibly match, are then compared with the whole cluster, one pair of blocks at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import label_components, parent_indices, find_run_offsets
from tillhouse.llm.execution import Batches, Columns, map_batches, map_groups
from tillhouse.llm.salting import join_salted
from tillhouse.llm.words import shingle_sets
from tillhouse.operators.components import connected_components
from tillhouse.workspace import materialize

# Fixed overhead added to each member's shingle count, so the number of members per block is also bounded.
_MEMBER_WEIGHT = 512

# Shingles found in more than this many members of a block are counted by matrix multiplication,
# in chunks of `_MATRIX_COLUMNS`.
_RARE_SHINGLE_THRESHOLD = 16
_MATRIX_COLUMNS = 2048

_EDGES_PER_TASK = 1 << 20


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size in words (`shingle_words`) and minimum Jaccard similarity (`percent`) for a match."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingle_words must be positive, and percent between 1 and 100"
            )


def components_from_edges(edges: DataFrame) -> DataFrame:
    """Return `node` and `component` for edge endpoints. Each task first reduces its edges to star graphs."""

    def reduce_to_stars(batches: Batches) -> Iterator[Columns]:
        edge_arrays = [
            np.stack([column.to_numpy() for column in batch.columns])
            for batch in batches
        ]
        if edge_arrays:
            yield _build_star_edges(*np.concatenate(edge_arrays, axis=1))

    edges = materialize(edges.toDF("node", "component").filter("node != component"))
    partitioned = edges.repartition(1 + edges.count() // _EDGES_PER_TASK)
    return connected_components(
        map_batches(partitioned, "node long, component long", reduce_to_stars)
    )


def spanning_edges(src: np.ndarray, dst: np.ndarray) -> Columns:
    """Return a minimal set of edges with the same connectivity as the input edges."""
    nodes, roots = _build_star_edges(src, dst)
    return [nodes[nodes != roots], roots[nodes != roots]]


def verify_clusters(
    members: DataFrame, config: SimilarityConfig, block_shingles: int
) -> DataFrame:
    """Split clusters into connected components of verified matches, returning `node` and `component`.

    `members` is a materialized DataFrame of `node`, `cluster`, `centrality`, `n_shingles` and `text`.
    Nodes without matches may be missing from the result.
    """
    centre = F.max(F.struct("centrality", "node"))["node"].alias("centre")
    clusters, members = _aggregate_by_cluster(
        members, _block_count(block_shingles).alias("blocks"), centre
    )

    is_centre = F.col("node") == F.col("centre")
    blocks = F.when(is_centre, F.sequence(F.lit(1), "blocks")).otherwise(
        F.array(_block_id("blocks"))
    )
    tiles = F.transform(blocks, lambda block: F.xxhash64("cluster", block))
    block_edges = materialize(_compare_within_tiles(members, tiles, config))
    large_clusters = clusters.filter("blocks > 1")
    if large_clusters.isEmpty():
        return block_edges.select("node", "component")

    centre_components = block_edges.join(
        large_clusters.select(F.col("centre").alias("node")), "node", "left_semi"
    )
    matched_nodes = (
        block_edges.join(centre_components, ["tile", "component"], "left_semi")
        .select("node")
        .distinct()
    )
    matchable = _prune_unmatchable(members.filter("blocks > 1"), config)
    candidates = materialize(
        matchable.join(
            matched_nodes.withColumn("attached", F.lit(True)), "node", "left"
        )
    )
    cross_block_edges = _compare_unmatched(candidates, config, block_shingles)
    return components_from_edges(
        block_edges.unionByName(cross_block_edges).select("node", "component")
    )


def _aggregate_by_cluster(
    members: DataFrame, *aggregates: Column
) -> tuple[DataFrame, DataFrame]:
    """Return per-cluster aggregates and the members joined to them, salting large clusters to avoid skew."""
    cluster_stats = materialize(
        members.groupBy("cluster").agg(F.count("*").alias("count"), *aggregates)
    )
    clusters = cluster_stats.drop("count")
    return clusters, join_salted(
        members, clusters, "cluster", cluster_stats, F.col("node")
    )


def _block_count(block_shingles: int, condition: Column | None = None) -> Column:
    weight = F.col("n_shingles") + _MEMBER_WEIGHT
    return F.ceil(
        F.sum(weight if condition is None else F.when(condition, weight))
        / block_shingles
    )


def _block_id(block_count_col: str) -> Column:
    return 1 + F.pmod(F.xxhash64("node"), block_count_col)


def _prune_unmatchable(members: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Drop members with too many unshared shingles to reach the similarity threshold."""

    def count_shingles(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            shingles, offsets = shingle_sets(batch["text"], config.shingle_words)
            distinct, first_idx, doc_counts = np.unique(
                shingles, return_index=True, return_counts=True
            )
            yield [
                distinct.view(np.int64),
                batch["node"].to_numpy()[parent_indices(offsets)[first_idx]],
                doc_counts,
            ]

    unshared_counts = (
        map_batches(
            members.select("node", "text"),
            "shingle long, node long, holders long",
            count_shingles,
        )
        .groupBy("shingle")
        .agg(F.sum("holders").alias("holders"), F.min("node").alias("node"))
        .filter("holders = 1")
        .groupBy("node")
        .agg(F.count("*").alias("private"))
    )
    n_shared = F.col("n_shingles") - F.coalesce("private", F.lit(0))
    return members.join(unshared_counts, "node", "left").filter(
        100 * n_shared >= config.percent * F.col("n_shingles")
    )


def _compare_unmatched(
    members: DataFrame, config: SimilarityConfig, block_shingles: int
) -> DataFrame:
    """Compare each block of members not connected to the centre with every block of the same cluster."""
    is_unmatched = F.col("attached").isNull()
    _, members = _aggregate_by_cluster(
        members,
        _block_count(block_shingles, is_unmatched).alias("rows"),
        _block_count(block_shingles).alias("columns"),
    )
    column_tiles = F.transform(
        F.sequence(F.lit(1), "rows"),
        lambda row: F.xxhash64("cluster", row, _block_id("columns")),
    )
    row_tiles = F.transform(
        F.sequence(F.lit(1), "columns"),
        lambda column: F.xxhash64("cluster", _block_id("rows"), column),
    )
    tiles = F.when(is_unmatched, F.array_union(column_tiles, row_tiles)).otherwise(
        column_tiles
    )
    return _compare_within_tiles(members.filter(F.col("rows") > 0), tiles, config)


def _compare_within_tiles(
    members: DataFrame, tiles: Column, config: SimilarityConfig
) -> DataFrame:
    """Replicate each member to its `tiles` and label it with the smallest node of its component in each."""

    def label_tile_components(
        batch: pa.RecordBatch, group_offsets: np.ndarray
    ) -> Columns:
        shingles, offsets = shingle_sets(batch["text"], config.shingle_words)
        roots = []
        for start, end in pairwise(group_offsets):
            set_offsets = offsets[start : end + 1]
            sizes = np.diff(set_offsets)
            intersections = _count_intersections(
                shingles[set_offsets[0] : set_offsets[-1]],
                parent_indices(set_offsets),
                len(sizes),
            )
            left, right = np.nonzero(
                intersections >= np.maximum(sizes * config.percent // 100, 1)
            )
            n_shared = intersections[left, right].astype(np.int64)
            is_match = 100 * n_shared >= config.percent * (
                sizes[left] + sizes[right] - n_shared
            )
            roots.append(
                start + label_components(len(sizes), left[is_match], right[is_match])
            )
        return [batch["tile"], batch["node"], batch["node"].take(np.concatenate(roots))]

    tile_members = members.select(F.explode(tiles).alias("tile"), "node", "text")
    return map_groups(
        tile_members,
        "tile",
        "tile long, node long, component long",
        label_tile_components,
        order_by=["node"],
    )


def _count_intersections(
    shingles: np.ndarray, set_ids: np.ndarray, n_sets: int
) -> np.ndarray:
    """Return a matrix of intersection sizes for sets i and j, where i < j. All other entries are zero."""
    order = np.argsort(shingles, kind="stable")
    shingles = shingles[order]
    set_ids = set_ids[order]
    run_offsets = find_run_offsets(shingles)
    doc_counts = np.diff(run_offsets)
    is_frequent = np.repeat(doc_counts > _RARE_SHINGLE_THRESHOLD, doc_counts)
    counts = np.zeros((n_sets, n_sets), dtype=np.int32)

    remaining_in_run = (
        np.repeat(run_offsets[1:], doc_counts) - np.arange(len(shingles)) - 1
    )
    rare_idx = np.flatnonzero(~is_frequent & (remaining_in_run > 0))
    distance = 1
    while len(rare_idx):
        np.add.at(
            counts.ravel(),
            set_ids[rare_idx] * n_sets + set_ids[rare_idx + distance],
            np.int32(1),
        )
        rare_idx = rare_idx[remaining_in_run[rare_idx] > distance]
        distance = distance + 1

    set_ids = set_ids[is_frequent]
    run_offsets = find_run_offsets(shingles[is_frequent])
    for start in range(0, len(run_offsets) - 1, _MATRIX_COLUMNS):
        column_offsets = run_offsets[start : start + _MATRIX_COLUMNS + 1]
        incidence = np.zeros((n_sets, len(column_offsets) - 1), dtype=np.float32)
        incidence[
            set_ids[column_offsets[0] : column_offsets[-1]],
            parent_indices(column_offsets),
        ] = 1
        counts += np.triu(incidence @ incidence.T, 1).astype(np.int32)
    return counts


def _build_star_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    nodes, node_idx = np.unique(np.concatenate([src, dst]), return_inverse=True)
    return nodes, nodes[label_components(len(nodes), *node_idx.reshape(2, -1))]
