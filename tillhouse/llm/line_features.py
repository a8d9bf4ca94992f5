"""Extract language-independent features for each line in a batch of texts and for its adjacent lines."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import (
    GOLDEN_GAMMA,
    factorize,
    parent_indices,
    texts_to_buffer,
)
from tillhouse.llm.words import NON_WHITESPACE, shingle_hashes, split_words

_PUNCTUATION = b".,;:?'\"()-"
_SENTENCE_ENDS = list(b'.!?"')

# The fraction of a line's bytes in each class is a feature. All other bytes (symbols) form an extra class.
_BYTE_CLASSES = [
    string.ascii_lowercase.encode() + bytes(range(0x80, 0x100)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    string.whitespace.encode(),
    _PUNCTUATION,
]
_BYTE_TO_CLASS = bytes(
    next(
        (class_id for class_id, members in enumerate(_BYTE_CLASSES) if byte in members),
        len(_BYTE_CLASSES),
    )
    for byte in range(0x100)
)

NUM_LINE_FEATURES = len(_BYTE_CLASSES) + 10


def extract_line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return per-line features, per-line non-whitespace byte counts and each text's line offsets.

    Every text has at least one line, which may be empty. Each line has `NUM_LINE_FEATURES` features,
    scaled to roughly [0, 1].
    """
    data, text_offsets = texts_to_buffer(texts, b"\n")
    byte_values = np.frombuffer(data, np.uint8)
    line_starts = np.concatenate([[0], np.flatnonzero(byte_values == ord("\n")) + 1])
    line_offsets = np.searchsorted(line_starts, text_offsets)
    n_bytes = np.diff(line_starts)
    n_lines = len(line_starts) - 1

    n_classes = len(_BYTE_CLASSES) + 1
    bin_indices = np.repeat(np.arange(n_lines) * n_classes, n_bytes)
    bin_indices += np.frombuffer(data.translate(_BYTE_TO_CLASS), np.uint8)
    class_fractions = (
        np.bincount(bin_indices, minlength=n_lines * n_classes).reshape(-1, n_classes)
        / n_bytes[:, None]
    )

    words = split_words(texts, NON_WHITESPACE)
    word_offsets = np.searchsorted(words.starts, line_starts)
    word_to_line = parent_indices(word_offsets)
    n_words = np.diff(word_offsets)

    def mean_over_words(values: np.ndarray) -> np.ndarray:
        return np.bincount(word_to_line, values, n_lines) / np.maximum(n_words, 1)

    hashes = words.hashes()
    line_word_hashes = hashes + word_to_line.view(np.uint64) * GOLDEN_GAMMA
    repeats_previous_word = np.concatenate(
        [[False], line_word_hashes[1:] == line_word_hashes[:-1]]
    )[: len(hashes)]
    word_to_text = parent_indices(words.offsets)
    trigram_hashes = shingle_hashes(
        hashes + word_to_text.view(np.uint64) * GOLDEN_GAMMA, 3
    )
    is_last_in_line = np.diff(word_to_line, append=n_lines) > 0
    ends_sentence = np.isin(
        byte_values[words.starts + words.lengths - 1], _SENTENCE_ENDS
    )
    n_visible_bytes = np.bincount(word_to_line, words.lengths, n_lines)

    features = np.column_stack(
        [
            class_fractions,
            np.log1p(n_visible_bytes) / 8,
            n_words == 0,
            np.log1p(mean_over_words(words.lengths)) / 3,
            mean_over_words(words.lengths <= 3),
            mean_over_words(ends_sentence),
            np.bincount(word_to_line, ends_sentence & is_last_in_line, n_lines),
            mean_over_words(repeats_previous_word),
            mean_over_words(~factorize(line_word_hashes)[1]),
            mean_over_words(~factorize(trigram_hashes)[1]),
        ]
    )
    return features, n_visible_bytes, line_offsets


def add_context_features(features: np.ndarray, line_offsets: np.ndarray) -> np.ndarray:
    """Concatenate a bias term with the features of the current, previous and next line.

    The first and last lines of a text use their own features in place of the missing neighbour's.
    """
    prev_indices = np.arange(len(features)) - 1
    next_indices = np.arange(len(features)) + 1
    prev_indices[line_offsets[:-1]] += 1
    next_indices[line_offsets[1:] - 1] -= 1
    return np.column_stack(
        [
            np.ones(len(features)),
            features,
            features[prev_indices],
            features[next_indices],
        ]
    )
