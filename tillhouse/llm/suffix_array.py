"""Build suffix arrays and longest common prefix (LCP) arrays in NumPy, for texts of up to 1 MiB."""

from __future__ import annotations

import numpy as np

from tillhouse.llm.arrays import sliding_uint64, find_run_offsets

# Two ranks and a position must fit in one 64-bit sort key.
MAX_BYTES = 1 << 20


def build_suffix_array(data: bytes, depth: int) -> np.ndarray:
    """Return the start positions of all suffixes, sorted by at least their first `depth` bytes.

    Uses prefix doubling (Larsson and Sadakane, 2007). Suffixes that share their first h bytes form a
    group, whose rank is its last index in the array. Sorting a group by the ranks h bytes ahead doubles
    h. Singleton groups are fully sorted and are skipped in later iterations.
    """
    size = len(data)
    if size > MAX_BYTES:
        raise ValueError(f"a suffix array covers at most {MAX_BYTES} bytes")
    bits = max(size - 1, 1).bit_length()
    prefix_len = (63 - bits) // 8
    if 0 in data:
        # Keys are zero-padded, so one extra key is needed to distinguish a NUL from the end of the data.
        depth += prefix_len
    suffixes = np.empty(size, dtype=np.int64)
    indices = np.arange(size)

    # Pad with sentinel ranks lower than all real ranks, so that shorter suffixes sort first.
    padding = min(depth, size)
    ranks = np.concatenate(
        [np.empty(size, dtype=np.int32), np.arange(padding, dtype=np.int32)[::-1]]
    )

    # Pack the sort value into the high bits and the position into the low bits: sort is much faster than argsort.
    keys = (sliding_uint64(data)[:size].byteswap() >> (64 - 8 * prefix_len)).view(
        np.int64
    ) << bits | indices
    while len(indices):
        keys.sort()
        positions = keys & ((1 << bits) - 1)
        group_offsets = find_run_offsets(keys >> bits)
        group_sizes = np.diff(group_offsets)
        group_ranks = np.repeat(indices[group_offsets[1:] - 1], group_sizes)
        suffixes[indices], ranks[positions] = positions, group_ranks + padding
        if prefix_len >= depth:
            break
        is_unsorted = np.repeat(group_sizes > 1, group_sizes)
        indices = indices[is_unsorted]
        positions = positions[is_unsorted]
        step = min(prefix_len, depth - prefix_len, size)
        keys = (
            group_ranks[is_unsorted] << (bits + 1) | ranks[positions + step]
        ) << bits | positions
        prefix_len += step
    return suffixes


def build_lcp_array(data: bytes, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Return the LCP length of each suffix and its predecessor in the suffix array, capped at `depth`.

    Based on Kasai et al. (2001), which visits suffixes in text order and reuses the previous LCP length
    minus one. While the predecessor also advances by one, the match ends at the same position, so bytes
    are compared only once per such run, vectorized across all runs.
    """
    size = len(data)
    predecessors = np.full(size, size)
    predecessors[suffixes[1:]] = suffixes[:-1]
    values = np.frombuffer(data + b"\0", np.uint8)
    is_run_start = np.ones(size + 1, dtype=bool)
    is_run_start[1:-1] = (predecessors[1:] != predecessors[:-1] + 1) | (
        values[:-2] != values[predecessors[:-1]]
    )
    run_offsets = np.flatnonzero(is_run_start)

    last_positions = run_offsets[1:] - 1
    match_ends = last_positions + _match_lengths(
        data, last_positions, predecessors[last_positions], depth
    )
    return np.minimum(
        np.repeat(match_ends, np.diff(run_offsets))[suffixes] - suffixes, depth
    )


def _match_lengths(
    data: bytes, left: np.ndarray, right: np.ndarray, depth: int
) -> np.ndarray:
    """Return the common prefix length for each pair of positions, capped at `depth`."""
    chunks = sliding_uint64(data).copy()
    max_lengths = np.minimum(len(data) - np.maximum(left, right), depth)
    lengths = np.empty(len(left), dtype=np.int64)
    active = np.arange(len(left))
    offset = 0
    while len(active):
        difference = chunks[left[active] + offset] ^ chunks[right[active] + offset]
        equal_bits = np.bitwise_count(~difference & (difference - 1))
        lengths[active] = offset + (equal_bits >> 3).astype(np.int64)
        offset += 8
        active = active[difference == 0]
        active = active[max_lengths[active] > offset]
    return np.minimum(lengths, max_lengths)
