"""Find duplicate text windows, using a suffix array within each shard and binary search across shards.

Each task receives text chunks sorted by routing key (`route`) and splits them into shards by size alone.
Identical windows have the same route, so only a shard's first and last routes can span other shards.
The distinct windows of those boundary routes are emitted directly from the suffix array as a sorted
run, then merged.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import (
    parent_indices,
    find_run_offsets,
    texts_to_buffer,
    find_true_runs,
)
from tillhouse.llm.suffix_array import build_lcp_array, build_suffix_array

# Byte range `start` to `end` in the document keyed by (`id`, `tie`). The first three fields define corpus order.
SPAN_DTYPE = np.dtype([("id", "<i8"), ("tie", "<i8"), ("start", "<i4"), ("end", "<i4")])

_MAX_BUFFERED_WINDOWS = 100_000


def run_dtype(window_size: int) -> np.dtype:
    """Return the dtype of a sorted run entry: a window, its route and its first occurrence."""
    return np.dtype(
        [("window", f"S{window_size}"), ("route", "<i8"), ("first", SPAN_DTYPE)]
    )


def search_shards(
    shards: Iterable[pa.RecordBatch], window_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Search one task's shards, yielding duplicate spans and the runs to merge across tasks."""
    empty_run = np.empty(0, run_dtype(window_size))
    buffered_runs, boundary_routes = [], []

    def flush() -> tuple[np.ndarray, np.ndarray]:
        merged, duplicates = merge_runs(buffered_runs)
        buffered_runs.clear()
        return duplicates, merged[np.isin(merged["route"], boundary_routes)]

    for shard in shards:
        routes = shard["route"].to_numpy()
        boundary_routes = [
            boundary_routes[0] if buffered_runs else routes[0],
            routes[-1],
        ]
        duplicates, run = _search_shard(shard, window_size)
        buffered_runs.append(run)
        yield duplicates, empty_run
        if sum(map(len, buffered_runs)) > _MAX_BUFFERED_WINDOWS:
            yield flush()
    if buffered_runs:
        yield flush()


def merge_runs(runs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted runs of distinct windows, returning a run of first occurrences and the duplicate spans."""
    if len(runs) == 1:
        return runs[0], np.empty(0, SPAN_DTYPE)
    mid = len(runs) // 2
    (left, left_duplicates), (right, right_duplicates) = merge_runs(
        runs[:mid]
    ), merge_runs(runs[mid:])

    indices = np.searchsorted(left["window"], right["window"])
    is_match = indices < len(left)
    is_match[is_match] = left["window"][indices[is_match]] == right["window"][is_match]
    existing = left["first"][indices[is_match]]
    incoming = right["first"][is_match]
    is_earlier = np.zeros(len(existing), dtype=bool)
    for field in ("start", "tie", "id"):
        is_earlier = (incoming[field] < existing[field]) | (
            incoming[field] == existing[field]
        ) & is_earlier

    left = left.copy()
    left["first"][indices[is_match]] = np.where(is_earlier, incoming, existing)
    duplicates = np.concatenate(
        [left_duplicates, right_duplicates, np.where(is_earlier, existing, incoming)]
    )
    return np.insert(left, indices[~is_match], right[~is_match]), duplicates


def _search_shard(
    chunks: pa.RecordBatch, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the duplicate spans within a shard and the sorted run for its first and last routes."""
    # Sort into corpus order so that a window's first occurrence is the one at the lowest position.
    chunks = chunks.sort_by([(name, "ascending") for name in ("id", "tie", "start")])
    routes, ids, tiebreakers, starts = (
        chunks[name].to_numpy() for name in ("route", "id", "tie", "start")
    )
    data, offsets = texts_to_buffer(chunks["piece"])
    chunk_indices = parent_indices(offsets)

    def build_spans(positions: np.ndarray, n_windows: np.ndarray | int) -> np.ndarray:
        idx = chunk_indices[positions]
        start = starts[idx] + positions - offsets[idx]
        return np.rec.fromarrays(
            [ids[idx], tiebreakers[idx], start, start + n_windows + window_size - 1],
            dtype=SPAN_DTYPE,
        )

    suffixes = build_suffix_array(data, window_size)
    group_ids = np.cumsum(build_lcp_array(data, suffixes, window_size) < window_size)
    is_window = np.zeros(len(data), dtype=bool)
    is_window[: 1 - window_size] = (
        chunk_indices[: 1 - window_size] == chunk_indices[window_size - 1 :]
    )
    has_full_window = is_window[suffixes]
    first_positions = np.minimum.reduceat(
        suffixes[has_full_window], find_run_offsets(group_ids[has_full_window])[:-1]
    )

    is_window[first_positions] = False
    duplicate_starts, duplicate_ends = find_true_runs(is_window)

    first_positions = first_positions[
        np.isin(routes, [routes.min(), routes.max()])[chunk_indices[first_positions]]
    ]
    run = np.empty(len(first_positions), run_dtype(window_size))
    run["window"] = np.ndarray(
        len(data) - window_size + 1, f"S{window_size}", data, strides=(1,)
    )[first_positions]
    run["route"], run["first"] = routes[chunk_indices[first_positions]], build_spans(
        first_positions, 1
    )
    return (
        np.asarray(
            build_spans(duplicate_starts, duplicate_ends - duplicate_starts), SPAN_DTYPE
        ),
        run,
    )
