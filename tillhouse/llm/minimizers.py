"""Content-defined text sampling, so that identical passages yield identical samples.

A window is any `length` consecutive bytes of one text, and its minimizer is the n-gram in it with the
lowest hash. Adjacent windows usually share a minimizer, and identical windows always do.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from tillhouse.llm.arrays import GOLDEN_GAMMA, sliding_uint64, mix64, find_run_offsets

# Number of windows processed at a time. Chunking keeps the arrays in cache and bounds the run length.
CHUNK_SIZE = 1 << 15


def anchors(
    data: bytes, text_offsets: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sample long substrings (anchors) such that identical windows share one at the same offset.

    Returns each anchor's text index, position within that text and content hash. An anchor's offset in
    its window is the minimizer's offset modulo `windows_per_anchor`. This mod-sampling
    (Groot Koerkamp and Pibiri, 2024) needs fewer anchors than plain minimizers, and only short hashes.
    """
    modulus = windows_per_anchor(length)

    def find_anchor_positions(blocks: np.ndarray, chunk_start: int) -> np.ndarray:
        indices = np.arange(len(blocks), dtype=np.uint32)
        minimizer_positions = _sliding_minimum(
            blocks * GOLDEN_GAMMA >> 32 << 32 | indices, length - 7
        ).astype(np.uint32)
        window_starts = indices[: len(minimizer_positions)]
        return (
            window_starts
            + (minimizer_positions - window_starts) % modulus
            + chunk_start
        )

    text_indices, _, _, positions = _split_into_runs(
        data, text_offsets, length, find_anchor_positions
    )
    unique_indices = find_run_offsets(positions)[:-1]
    text_indices = text_indices[unique_indices]
    positions = positions[unique_indices].astype(np.int64)

    blocks = sliding_uint64(data)
    last_block_offset = length - modulus + 1 - 8
    hashes = blocks[positions + last_block_offset]
    for block_offset in range(0, last_block_offset, 8):
        hashes = mix64(hashes) + blocks[positions + block_offset]
    return text_indices, positions - text_offsets[text_indices], mix64(hashes)


def windows_per_anchor(length: int) -> int:
    """Return the number of windows w that contain an anchor. An anchor is `length` - w + 1 bytes long."""
    return (length - 7) // 3


def find_minimizer_runs(
    data: bytes, text_offsets: np.ndarray, length: int
) -> tuple[np.ndarray, ...]:
    """Find runs of consecutive windows that share a minimizer.

    Returns each run's text index, first window position, window count and minimizer hash (routing key).
    """
    blocks_per_ngram = max(length // 24, 1)

    def compute_minimizer_hashes(blocks: np.ndarray, _: int) -> np.ndarray:
        hashes = blocks * GOLDEN_GAMMA
        for block_index in range(1, blocks_per_ngram):
            hashes = (
                (hashes ^ hashes >> 29)[:-8] + blocks[8 * block_index :]
            ) * GOLDEN_GAMMA
        return _sliding_minimum(hashes, length - 8 * blocks_per_ngram + 1)

    text_indices, run_starts, run_lengths, minimizer_hashes = _split_into_runs(
        data, text_offsets, length, compute_minimizer_hashes
    )
    return (
        text_indices,
        run_starts,
        run_lengths,
        mix64(minimizer_hashes.astype(np.uint64)).view(np.int64),
    )


def _split_into_runs(
    data: bytes,
    text_offsets: np.ndarray,
    length: int,
    label_fn: Callable[[np.ndarray, int], np.ndarray],
) -> tuple[np.ndarray, ...]:
    """Split the windows of all texts into runs with the same label.

    Returns each run's text index, first window position, window count and label.
    """
    blocks = sliding_uint64(data)
    n_windows = max(len(data) - length + 1, 0)
    is_run_start = np.zeros(n_windows + 1, dtype=bool)
    is_run_start[
        np.clip(np.concatenate([text_offsets, text_offsets - length + 1]), 0, n_windows)
    ] = True
    is_run_start[::CHUNK_SIZE] = True

    run_labels = [np.empty(0, dtype=np.uint32)]
    for start in range(0, n_windows, CHUNK_SIZE):
        end = min(start + CHUNK_SIZE, n_windows)
        window_labels = label_fn(blocks[start : end + length - 8].copy(), start)
        is_run_start[start + 1 : end] |= window_labels[1:] != window_labels[:-1]
        run_labels.append(window_labels[is_run_start[start:end]])

    run_offsets = np.flatnonzero(is_run_start)
    text_indices = np.searchsorted(text_offsets, run_offsets[:-1], side="right") - 1
    within_text = run_offsets[:-1] + length <= text_offsets[text_indices + 1]
    return (
        text_indices[within_text],
        run_offsets[:-1][within_text],
        np.diff(run_offsets)[within_text],
        np.concatenate(run_labels)[within_text],
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
