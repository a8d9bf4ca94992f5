"""Exact byte-level substring deduplication: remove passages that occur earlier in the corpus.

1. A cheap prefilter rules out most text. Identical windows contain identical anchors, so only spans
   around repeated anchors are candidates. Hash collisions can only add false positives at this stage.
2. Candidate spans are split into segments and range-partitioned evenly by minimizer. This co-locates
   identical windows while spreading very frequent passages over several tasks.
3. `window_shards` builds a suffix array per shard and merges across shards by binary search.
4. The duplicate spans are joined back to their documents and removed from the text.

Identical texts are searched only once, and their duplicates are removed in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import minimizers
from tillhouse.llm.arrays import (
    to_binary_array,
    to_list_array,
    flatten_list_array,
    merge_spans,
    factorize,
    counts_to_offsets,
    parent_indices,
    concat_ranges,
    find_run_offsets,
    texts_to_buffer,
)
from tillhouse.llm.execution import (
    DOC_KEY_COLUMNS,
    Batches,
    Columns,
    with_arrow_columns,
    build_doc_key,
    map_batches,
    map_groups,
    run_staged_job,
    unused_column_name,
    spread,
)
from tillhouse.llm.salting import join_group_aggregates_salted
from tillhouse.llm.suffix_array import MAX_BYTES
from tillhouse.llm.window_shards import merge_runs, run_dtype, search_shards
from tillhouse.workspace import materialize

# Shuffle record for counting anchors. Stores the low 32 bits of the hash; the high bits select the bucket.
_ANCHOR_DTYPE = np.dtype([("hash", "<u4"), ("position", "<i4"), ("tie", "<i8")])
_KNOWN_DUPLICATE = 0

_TEXT_BYTES_PER_BUCKET = 4 << 20
_ANCHOR_BATCH_BYTES = 8 << 20
_MIN_BUCKETS = 256

# Number of recent texts each task tracks in order to skip exact duplicates.
_MAX_CACHED_TEXTS = 100_000

# Between stages, each span is packed into a long: start in the high 32 bits, end in the low 32 bits.
_PACKED_SPANS_SCHEMA = "packed array<long>"


def remove_repeats(
    docs: DataFrame,
    length: int = 100,
    whole_characters: bool = False,
    shard_bytes: int = 1 << 16,
) -> DataFrame:
    """Add `removed`, the maximal (`start`, `end`) spans of repeated bytes, and `kept`, the remaining bytes.

    A byte of the UTF-8 text is removed if it lies in a `length`-byte window that also occurs earlier:
    in a document with a smaller `doc_id`, or at a smaller offset in the same document. Matches may
    overlap, never cross documents, and are computed on the original input. With `whole_characters`,
    spans expand to the nearest character boundaries so that `kept` is valid UTF-8. Null text is treated
    as empty. Rows with the same id and text count as one document, and different texts with the same id
    are ordered by hash.
    """
    if length < 16 or shard_bytes + minimizers.CHUNK_SIZE + length > MAX_BYTES:
        raise ValueError(
            "length must be at least 16, and a shard must fit a suffix array"
        )
    keyed_docs = docs.select(
        *build_doc_key(docs), F.col("text").cast("binary").alias("text")
    )
    repeats = run_staged_job(
        docs.sparkSession, lambda: _find_repeats(keyed_docs, length, shard_bytes)
    )

    def remove_spans(texts: pa.Array, packed: pa.Array) -> Columns:
        data, offsets = texts_to_buffer(texts)
        doc_idx, starts, ends = _unpack_spans(packed)
        if whole_characters:
            is_continuation_byte = np.frombuffer(data + b"\0", np.uint8) >> 6 == 2
            is_continuation_byte[offsets] = False
            for _ in range(3):
                starts -= is_continuation_byte[offsets[doc_idx] + starts]
                ends += is_continuation_byte[offsets[doc_idx] + ends]
            doc_idx, starts, ends = merge_spans(doc_idx, starts, ends)
        bounds = [
            0,
            *(np.column_stack([starts, ends]) + offsets[doc_idx, None])
            .ravel()
            .tolist(),
            len(data),
        ]
        remaining = b"".join(
            [
                data[start:end]
                for start, end in zip(bounds[0::2], bounds[1::2], strict=True)
            ]
        )
        span_offsets = np.searchsorted(doc_idx, np.arange(len(offsets)))
        return [
            to_list_array(
                pa.StructArray.from_arrays([starts, ends], ["start", "end"]),
                span_offsets,
            ),
            to_binary_array(
                remaining, offsets - counts_to_offsets(ends - starts)[span_offsets]
            ),
        ]

    temp_col = unused_column_name(docs)
    repeats = repeats.select(F.struct(*DOC_KEY_COLUMNS, "packed").alias(temp_col))
    doc_spans, (doc_id, tiebreaker) = repeats[temp_col], build_doc_key(docs)
    joined = docs.join(
        repeats, (doc_id == doc_spans["id"]) & (tiebreaker == doc_spans["tie"]), "left"
    )
    schema = "removed array<struct<start long, end long>>, kept binary"
    return with_arrow_columns(
        joined,
        [F.col("text").cast("binary"), doc_spans["packed"]],
        schema,
        remove_spans,
    ).drop(temp_col)


def drop_repeated_text(docs: DataFrame, length: int = 100) -> DataFrame:
    """Remove repeated passages from `text` and drop documents that become empty as a result."""
    rows = docs.select(F.struct("*").alias("row"), "doc_id", "text")
    rows = rows.withColumn("row", F.col("row").withField("text", F.lit("")))
    deduplicated_text = F.nvl2("text", F.col("kept").cast("string"), "text")
    return (
        remove_repeats(rows, length, whole_characters=True)
        .filter((F.length("kept") > 0) | (F.size("removed") == 0))
        .select(F.col("row").withField("text", deduplicated_text).alias("row"))
        .select("row.*")
    )


def _find_repeats(keyed_docs: DataFrame, length: int, shard_bytes: int) -> DataFrame:
    """Return `id`, `tie` and the unordered `packed` spans for each document that contains repeats."""
    keyed_docs = keyed_docs.filter(F.length("text") >= length)
    digests = keyed_docs.selectExpr(
        *DOC_KEY_COLUMNS, "unhex(sha2(text, 256)) AS digest", "length(text) AS bytes"
    )
    first_id = F.min("id").alias("first_id")
    doc_metadata = materialize(
        join_group_aggregates_salted(
            materialize(digests.distinct()), "digest", F.col("id"), first_id
        )
    )
    originals = doc_metadata.filter("first_id IS NULL OR id = first_id")
    duplicates = doc_metadata.filter("id != first_id")
    n_buckets = max(
        _MIN_BUCKETS,
        (originals.agg(F.sum("bytes")).first()[0] or 0) // _TEXT_BYTES_PER_BUCKET,
    )

    candidate_spans = materialize(
        originals.select(*DOC_KEY_COLUMNS).join(
            _find_candidate_spans(keyed_docs, length, n_buckets), "tie"
        )
    )
    segments = _split_by_route(
        keyed_docs.dropDuplicates(DOC_KEY_COLUMNS).join(
            candidate_spans, DOC_KEY_COLUMNS
        ),
        length,
    )
    search_results = materialize(
        _search_pieces(segments, length, shard_bytes, n_buckets)
    )
    return (
        search_results.filter(F.col("packed").isNotNull())
        .select(*DOC_KEY_COLUMNS, "packed")
        .unionByName(
            _merge_across_tasks(search_results.filter(F.col("run").isNotNull()), length)
        )
        .unionByName(
            duplicates.select(
                *DOC_KEY_COLUMNS, F.array(F.col("bytes").cast("long")).alias("packed")
            )
        )
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(F.flatten(F.collect_list("packed")).alias("packed"))
    )


def _find_candidate_spans(
    keyed_docs: DataFrame, length: int, n_buckets: int
) -> DataFrame:
    """Return `packed` spans per `tie` that cover all repeated windows, ignoring exact duplicate texts."""
    windows_per_anchor = minimizers.windows_per_anchor(length)

    def bucket_anchors(batches: Batches) -> Iterator[Columns]:
        seen_keys = np.empty(0, dtype=np.int64)
        for batch in batches:
            all_keys = np.concatenate([seen_keys, batch["tie"].to_numpy()])
            is_new = factorize(all_keys)[1]
            batch = batch.filter(is_new[len(seen_keys) :])
            seen_keys = all_keys[is_new][-_MAX_CACHED_TEXTS:]
            doc_idx, positions, hashes = minimizers.anchors(
                *texts_to_buffer(batch["text"]), length
            )
            text_keys = batch["tie"].to_numpy()[doc_idx]
            records = np.rec.fromarrays(
                [hashes.astype(np.uint32), positions, text_keys], dtype=_ANCHOR_DTYPE
            )
            # Two occurrences are enough to detect a repeat. Flag and redistribute the rest to avoid bucket skew.
            duplicate_idx = np.flatnonzero(~factorize(hashes)[1])
            excess_idx = duplicate_idx[~factorize(hashes[duplicate_idx])[1]]
            records["hash"][excess_idx], hashes[excess_idx] = (
                _KNOWN_DUPLICATE,
                text_keys[excess_idx].view(np.uint64),
            )
            yield _group_by_bucket(records, (hashes >> 32).view(np.int64) % n_buckets)

    def find_repeated_anchors(batch: pa.RecordBatch, _: np.ndarray) -> Columns:
        records = np.frombuffer(texts_to_buffer(batch["anchors"])[0], _ANCHOR_DTYPE)
        sort_keys = np.sort(
            records["hash"].astype(np.int64) << 31 | np.arange(len(records))
        )
        run_offsets = find_run_offsets(sort_keys >> 31)
        records = records.take(sort_keys & 0x7FFFFFFF)
        locations = records["tie"] + records["position"]
        is_repeated = np.minimum.reduceat(
            locations, run_offsets[:-1]
        ) != np.maximum.reduceat(locations, run_offsets[:-1])
        records = records[
            np.repeat(is_repeated, np.diff(run_offsets))
            | (records["hash"] == _KNOWN_DUPLICATE)
        ]
        records = records[find_run_offsets(records["tie"], records["position"])[:-1]]
        return _group_by_bucket(records, records["tie"] % n_buckets)

    def expand_to_spans(batch: pa.RecordBatch, _: np.ndarray) -> Columns:
        records = np.frombuffer(texts_to_buffer(batch["anchors"])[0], _ANCHOR_DTYPE)
        (doc_idx, is_first), positions = factorize(records["tie"]), records[
            "position"
        ].astype(np.int64)
        doc_idx, starts, ends = merge_spans(
            doc_idx,
            np.maximum(positions - windows_per_anchor + 1, 0),
            positions + length,
        )
        return _pack_spans_by_key([records["tie"][is_first][doc_idx]], starts, ends)

    schema = "bucket long, anchors binary"
    anchors_by_hash = map_batches(
        spread(keyed_docs.select("tie", "text")),
        schema,
        bucket_anchors,
        _ANCHOR_BATCH_BYTES,
    )
    anchors_by_text = map_groups(
        anchors_by_hash,
        "bucket",
        schema,
        find_repeated_anchors,
        limit=_ANCHOR_BATCH_BYTES,
    )
    return map_groups(
        anchors_by_text, "bucket", f"tie long, {_PACKED_SPANS_SCHEMA}", expand_to_spans
    )


def _split_by_route(candidates: DataFrame, length: int) -> DataFrame:
    """Split candidate spans by minimizer so that each window is fully contained in exactly one segment."""

    def split_spans(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            data, doc_offsets = texts_to_buffer(batch["text"])
            doc_idx, starts, ends = _unpack_spans(batch["packed"])
            sizes = np.minimum(ends, np.diff(doc_offsets)[doc_idx]) - starts
            span_data = np.frombuffer(data, np.uint8)[
                concat_ranges(doc_offsets[doc_idx] + starts, sizes)
            ]
            span_offsets = counts_to_offsets(sizes)
            span_idx, run_starts, n_windows, routes = minimizers.find_minimizer_runs(
                span_data.tobytes(), span_offsets, length
            )
            sizes = n_windows + length - 1
            yield [
                routes,
                *(batch[name].take(doc_idx[span_idx]) for name in DOC_KEY_COLUMNS),
                starts[span_idx] + run_starts - span_offsets[span_idx],
                to_binary_array(
                    span_data[concat_ranges(run_starts, sizes)],
                    counts_to_offsets(sizes),
                ),
            ]

    return map_batches(
        candidates,
        "route long, id long, tie long, start int, piece binary",
        split_spans,
        1 << 19,
    )


def _search_pieces(
    segments: DataFrame, length: int, shard_bytes: int, n_buckets: int
) -> DataFrame:
    """Search segments for repeats within each partition.

    Each output row holds either a document's `packed` repeats or one `bucket` of a sorted `run`.
    """
    hash_weights = np.random.default_rng(0).integers(1 << 31, size=length)

    def search_partition(shards: Batches) -> Iterator[Columns]:
        for repeats, run in search_shards(shards, length):
            span_columns = _pack_spans_by_key(
                [repeats["id"], repeats["tie"]], repeats["start"], repeats["end"]
            )
            yield [*span_columns, *[pa.nulls(len(span_columns[0]))] * 2]
            if len(run):
                hashes = (
                    np.frombuffer(run["window"].tobytes(), np.uint8).reshape(-1, length)
                    @ hash_weights
                )
                run_columns = _group_by_bucket(run, hashes % n_buckets)
                yield [*[pa.nulls(len(run_columns[0]))] * 3, *run_columns]

    sort_columns = ["route", "tie", "start"]
    schema = f"id long, tie long, {_PACKED_SPANS_SCHEMA}, bucket long, run binary"
    partitioned = segments.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    )
    return map_batches(partitioned, schema, search_partition, shard_bytes)


def _merge_across_tasks(runs: DataFrame, length: int) -> DataFrame:
    def merge_bucket_runs(batch: pa.RecordBatch, group_offsets: np.ndarray) -> Columns:
        sorted_runs = [
            np.frombuffer(run, run_dtype(length)) for run in batch["run"].to_pylist()
        ]
        repeats = np.concatenate(
            [
                merge_runs(sorted_runs[start:end])[1]
                for start, end in pairwise(group_offsets)
            ]
        )
        return _pack_spans_by_key(
            [repeats["id"], repeats["tie"]], repeats["start"], repeats["end"]
        )

    return map_groups(
        runs.select("bucket", "run"),
        "bucket",
        f"id long, tie long, {_PACKED_SPANS_SCHEMA}",
        merge_bucket_runs,
    )


def _group_by_bucket(records: np.ndarray, bucket_ids: np.ndarray) -> Columns:
    """Return one row per bucket with its records serialized to bytes in input order."""
    sort_keys = np.sort(bucket_ids << 31 | np.arange(len(records)))
    run_offsets = find_run_offsets(sort_keys >> 31)
    serialized = records.take(sort_keys & 0x7FFFFFFF).tobytes()
    return [
        sort_keys[run_offsets[:-1]] >> 31,
        to_binary_array(serialized, run_offsets * records.itemsize),
    ]


def _pack_spans_by_key(
    keys: list[np.ndarray], starts: np.ndarray, ends: np.ndarray
) -> Columns:
    """Return one row per distinct key with its packed spans."""
    order = np.lexsort(keys)
    run_offsets = find_run_offsets(*(key[order] for key in keys))
    packed = starts.astype(np.int64) << 32 | ends
    return [
        *(key[order[run_offsets[:-1]]] for key in keys),
        to_list_array(packed[order], run_offsets),
    ]


def _unpack_spans(packed: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack and merge spans, returning their row indices, starts and ends."""
    spans, offsets = flatten_list_array(packed)
    return merge_spans(parent_indices(offsets), spans >> 32, spans & 0xFFFFFFFF)
