"""Exact top-k BM25 search: run every query against every shard and merge the results.

Scoring uses corpus-wide statistics and fixed-point arithmetic, so a document's score does not depend
on its shard or on the order of summation. The merged result matches that of a single unsharded index.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import to_list_array, counts_to_offsets
from tillhouse.llm.execution import (
    NULL_ID,
    Batches,
    Columns,
    estimate_size_bytes,
    map_batches,
    run_staged_job,
    spread,
)
from tillhouse.llm.inverted_index import PAGE_KEY, Shard, build_index
from tillhouse.llm.wand import POSTING_DTYPE, BlockMaxSearcher
from tillhouse.workspace import materialize

# Each term's score contribution is rounded up to a multiple of this value.
SCORE_UNIT = 2.0**-22

# Keep transfer batches small because shards use most of a task's memory.
_TRANSFER_BYTES = 1 << 20

_INDEX_TASK_BYTES = 128 << 20
_QUERY_BLOCK_BYTES = 16 << 20
_BLOCKS_PER_TASK = 8
_MERGE_FAN_IN = 1024
_TERMS_PER_STEP = 8192


@dataclass(frozen=True)
class Bm25:
    """BM25 scorer with the corpus document count and mean document length in words."""

    k1: float
    b: float
    documents: int
    mean_length: float

    def postings(self, shard: Shard, doc_frequencies: np.ndarray) -> np.ndarray:
        """Return a shard's postings with their impact scores, in multiples of `SCORE_UNIT`."""
        idf = np.log1p(
            (self.documents - doc_frequencies + 0.5) / (doc_frequencies + 0.5)
        )
        length_norm = self.k1 * (1 - self.b + self.b * shard.lengths / self.mean_length)
        offsets = counts_to_offsets(shard.frequencies)
        postings = np.empty(len(shard.slots), dtype=POSTING_DTYPE)
        postings["slot"] = shard.slots
        for start, end in pairwise([*range(0, len(idf), _TERMS_PER_STEP), len(idf)]):
            chunk = slice(offsets[start], offsets[end])
            weights = np.repeat(
                idf[start:end] * (self.k1 + 1), shard.frequencies[start:end]
            )
            saturation = shard.counts[chunk] / (
                shard.counts[chunk] + length_norm[shard.slots[chunk]]
            )
            postings["impact"][chunk] = np.ceil(weights * saturation / SCORE_UNIT)
        return postings


def search(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 10,
    k1: float = 1.2,
    b: float = 0.75,
    shard_postings: int = 4_000_000,
) -> DataFrame:
    """Find the top `k` documents for each row of `queries`, which has `query_id` and `text` columns.

    Returns `query_id`, `rank` (1-based), `doc_id` and `score`. Terms are lowercased runs of letters
    and digits, and each query is treated as a set of terms. Ties are broken by `doc_id`, nulls last.
    Only documents that share a term with the query are returned, so a null or empty query produces no
    rows. Duplicate rows are treated as separate documents or queries.

    Each task holds a bounded group of query blocks in memory and streams through one lane (a subset of
    the index shards).
    """
    if k < 1 or not 0 <= k1 <= 20 or not 0 <= b <= 1:
        raise ValueError(
            "k must be positive, k1 between 0 and 20, and b between 0 and 1"
        )
    spark = docs.sparkSession
    n_lanes = spark.sparkContext.defaultParallelism

    def run_search() -> DataFrame:
        n_tasks = n_lanes * (
            1 + min(estimate_size_bytes(docs) // (n_lanes * _INDEX_TASK_BYTES), 1 << 16)
        )
        index = build_index(spread(docs).coalesce(n_tasks), shard_postings)
        n_docs, n_words = (
            index.select(F.explode("lengths")).agg(F.count("*"), F.sum("col")).first()
        )
        scorer = Bm25(k1, b, n_docs, n_words / n_docs if n_words else 1.0)

        query_texts = materialize(
            queries.select(F.col("query_id").alias("doc_id"), "text")
        )
        n_blocks = (
            1
            + (query_texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0)
            // _QUERY_BLOCK_BYTES
        )
        query_blocks = _with_document_frequencies(
            build_index(query_texts.repartition(n_blocks), shard_postings), index
        )

        def search_partition(batches: Batches) -> Iterator[Columns]:
            collectors = []
            for pages in _rebatch_by_shard(batches):
                if pages["is_query"][0].as_py():
                    collectors.append(_TopKCollector(pages, k))
                else:
                    _search_shard(Shard.from_pages(pages), collectors, scorer, k)
                pa.default_memory_pool().release_unused()
            return (collector.rows() for collector in collectors)

        grid = _build_partition_grid(
            index, query_blocks, n_lanes, groups=-(-n_blocks // _BLOCKS_PER_TASK)
        )
        schema = "lane int, query long, query_id long, hits array<struct<loss double, id long>>"
        return _merge_top_k(map_batches(grid, schema, search_partition), n_lanes, k)

    return run_staged_job(spark, run_search, _TRANSFER_BYTES)


def _with_document_frequencies(query_blocks: DataFrame, index: DataFrame) -> DataFrame:
    """Add `in_corpus`, the corpus-wide document frequency of each term, to the query index pages."""
    doc_frequencies = (
        index.select(F.inline(F.arrays_zip("terms", "frequencies")))
        .groupBy(F.col("terms").alias("term"))
        .agg(F.sum("frequencies").alias("frequency"))
    )
    frequencies_by_page = (
        query_blocks.select(*PAGE_KEY, F.explode("terms").alias("term"))
        .join(doc_frequencies, "term", "left")
        .groupBy(*PAGE_KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct("term", "frequency")))[
                "frequency"
            ].alias("in_corpus")
        )
    )
    return materialize(query_blocks.join(frequencies_by_page, PAGE_KEY))


def _build_partition_grid(
    index: DataFrame, query_blocks: DataFrame, n_lanes: int, groups: int
) -> DataFrame:
    """Create one partition per (shard lane, query block group) pair, with query pages sorted first."""

    def explode_range(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    task = F.col("task")
    shards = index.withColumn("lane", task % n_lanes).withColumn(
        "group", explode_range(groups)
    )
    query_blocks = query_blocks.withColumn("group", task % groups).withColumn(
        "lane", explode_range(n_lanes)
    )
    return (
        query_blocks.unionByName(shards, allowMissingColumns=True)
        .withColumn("is_query", F.col("in_corpus").isNotNull())
        .repartitionById(n_lanes * groups, F.col("group") * n_lanes + F.col("lane"))
        .sortWithinPartitions(F.desc("is_query"), *PAGE_KEY)
    )


def _rebatch_by_shard(batches: Batches) -> Batches:
    pages = []
    for batch in batches:
        for row_idx, page_number in enumerate(batch["page"].to_pylist()):
            if pages and not page_number:
                yield pa.concat_batches(pages)
                pages = []
            pages.append(batch.slice(row_idx, 1))
    if pages:
        yield pa.concat_batches(pages)


class _TopKCollector:
    """Running top-k hits for a block of queries, used as the pruning threshold for later shards."""

    def __init__(self, pages: pa.RecordBatch, k: int):
        block = Shard.from_pages(pages)
        self.terms = block.terms
        self.in_corpus = pages["in_corpus"].flatten().fill_null(0).to_numpy()
        posting_term_ids = np.repeat(
            np.arange(len(block.terms), dtype=np.int32), block.frequencies
        )
        self._terms_by_query = posting_term_ids[np.argsort(block.slots, kind="stable")]
        self._offsets = counts_to_offsets(
            np.bincount(block.slots, minlength=len(block.ids))
        )
        self._origin = [pages[name][0].as_py() for name in ("lane", "task", "shard")]
        self._query_ids = block.ids
        self._ids = np.zeros((len(block.ids), k), dtype=np.int64)
        self._scores = np.zeros(self._ids.shape)

    def challenge(self, searcher: BlockMaxSearcher, shard_term_ids: np.ndarray) -> None:
        """Search a shard and update the top-k hits.

        `shard_term_ids` maps each of the block's terms to its index in the shard, or -1 if absent.
        """
        k = searcher.k
        terms = shard_term_ids[self._terms_by_query]
        present_idx = np.flatnonzero(terms >= 0)
        terms = terms[present_idx]
        offsets = np.searchsorted(present_idx, self._offsets).tolist()
        ids, scores = (
            np.pad(array, [(0, 0), (k, 0)]) for array in (self._ids, self._scores)
        )
        for query_idx, (start, end) in enumerate(pairwise(offsets)):
            hit_ids, hit_scores = searcher.search(
                terms[start:end], floor=scores[query_idx, -1]
            )
            ids[query_idx, : len(hit_ids)], scores[query_idx, : len(hit_ids)] = (
                hit_ids,
                hit_scores,
            )
        top_k_idx = np.lexsort((ids, -scores))[:, :k]
        self._ids, self._scores = (
            np.take_along_axis(array, top_k_idx, axis=1) for array in (ids, scores)
        )

    def rows(self) -> Columns:
        """Return one row per query with its hits. A hit's `loss` is its negated score."""
        n_queries = len(self._ids)
        is_hit = self._scores > 0
        fields = [-SCORE_UNIT * self._scores[is_hit], self._ids[is_hit]]
        hits = to_list_array(
            pa.StructArray.from_arrays(fields, ["loss", "id"]),
            counts_to_offsets(is_hit.sum(axis=1)),
        )
        lane, task, block = self._origin
        query_keys = (task << 32 | block << 16) + np.arange(n_queries)
        return [np.full(n_queries, lane), query_keys, self._query_ids, hits]


def _search_shard(
    shard: Shard, collectors: list[_TopKCollector], scorer: Bm25, k: int
) -> None:
    """Build the shard's searcher once and run every query block against it."""
    doc_frequencies = np.zeros(len(shard.terms))
    term_mappings = []
    for collector in collectors:
        term_ids = np.searchsorted(shard.terms, collector.terms)
        is_present = term_ids < np.searchsorted(
            shard.terms, collector.terms, side="right"
        )
        doc_frequencies[term_ids[is_present]] = collector.in_corpus[is_present]
        term_mappings.append(np.where(is_present, term_ids, -1))
    queried_terms = np.flatnonzero(doc_frequencies)
    searcher = BlockMaxSearcher(
        shard, scorer.postings(shard, doc_frequencies), queried_terms, k
    )
    for collector, shard_term_ids in zip(collectors, term_mappings, strict=True):
        collector.challenge(searcher, shard_term_ids)


def _merge_top_k(results: DataFrame, n_lanes: int, k: int) -> DataFrame:
    """Merge per-lane top-k lists by tree aggregation to bound the number of lists collected per group."""
    top_hits = F.slice(F.sort_array(F.flatten(F.collect_list("hits"))), 1, k).alias(
        "hits"
    )
    while n_lanes > 1:
        n_lanes = -(-n_lanes // _MERGE_FAN_IN)
        results = results.groupBy(
            (F.col("lane") % n_lanes).alias("lane"), "query", "query_id"
        ).agg(top_hits)
    return results.select(
        "query_id", F.posexplode("hits").alias("place", "hit")
    ).select(
        F.nullif("query_id", F.lit(NULL_ID)).alias("query_id"),
        (F.col("place") + 1).alias("rank"),
        F.nullif("hit.id", F.lit(NULL_ID)).alias("doc_id"),
        (-F.col("hit.loss")).alias("score"),
    )
