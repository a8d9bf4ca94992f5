"""Tokenize batches of text into words, and compute 64-bit hashes of words and shingles."""

from __future__ import annotations

import string
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.arrays import (
    BYTE_PREFIX_MASKS,
    GOLDEN_GAMMA,
    to_binary_array,
    sliding_uint64,
    mix64,
    counts_to_offsets,
    parent_indices,
    concat_ranges,
    find_run_offsets,
    texts_to_buffer,
    find_true_runs,
)

# Alphabets define the bytes allowed in a word. Each includes all bytes of non-ASCII characters.
LETTERS = string.ascii_letters.encode() + bytes(range(0x80, 0x100))
LETTERS_AND_DIGITS = LETTERS + string.digits.encode()
NON_WHITESPACE = bytes(
    byte for byte in range(0x100) if byte not in string.whitespace.encode()
)


@dataclass(frozen=True)
class Words:
    """Tokenized texts. Word i is `data[starts[i]:][:lengths[i]]`; `offsets` delimits each text's words."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Hash each word by summing the hashes of its 8-byte chunks, salted by position."""
        chunks = sliding_uint64(self.data)
        lengths = self.lengths
        heads = chunks[self.starts] & BYTE_PREFIX_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(heads + lengths.view(np.uint64) * GOLDEN_GAMMA)

        long_words = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, tail_counts)
        offsets = 8 * concat_ranges(1, tail_counts)
        tails = (
            chunks[self.starts[word_idx] + offsets]
            & BYTE_PREFIX_MASKS[np.minimum(lengths[word_idx] - offsets, 8)]
        )
        np.add.at(
            hashes, word_idx, mix64(tails - offsets.view(np.uint64) * GOLDEN_GAMMA)
        )
        return hashes

    def spell(self, indices: np.ndarray) -> pa.Array:
        """Return the words at `indices` as an Arrow binary array."""
        lengths = self.lengths[indices]
        word_bytes = np.frombuffer(self.data, np.uint8)[
            concat_ranges(self.starts[indices], lengths)
        ]
        return to_binary_array(word_bytes, counts_to_offsets(lengths))


def split_words(texts: pa.Array, alphabet: bytes) -> Words:
    """Split texts into maximal runs of bytes in `alphabet`, lowercasing ASCII letters."""
    data, text_offsets = texts_to_buffer(texts, b"\n")
    translation_table = np.isin(np.arange(0x100), list(alphabet)).tobytes()
    starts, ends = find_true_runs(
        np.frombuffer(data.translate(translation_table), dtype=bool)
    )
    return Words(
        data.lower(), starts, ends - starts, np.searchsorted(starts, text_offsets)
    )


def split_unicode_words(texts: pa.Array, alphabet: bytes) -> Words:
    """Like `split_words`, but also lowercase non-ASCII letters and split on non-ASCII punctuation."""
    normalized = pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM\pN]", " ")
    return split_words(pc.utf8_lower(normalized), alphabet)


def shingle_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the shingle of `width` words starting at each word, ignoring text boundaries."""
    combined = word_hashes.copy()
    for step in range(1, width):
        combined *= GOLDEN_GAMMA
        combined[:-step] += word_hashes[step:]
    return mix64(combined)


def count_values_per_list(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each list's distinct values in ascending order, their counts, and the new list offsets."""
    values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    run_offsets = find_run_offsets(values, parent_indices(offsets))
    return (
        values[run_offsets[:-1]],
        np.diff(run_offsets),
        np.searchsorted(run_offsets, offsets),
    )


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct hashed shingles of `width` whitespace-separated words, and their offsets.

    A text with fewer than `width` words yields a single shingle, and a text with no words yields none.
    """
    words = split_words(texts, NON_WHITESPACE)
    hashes = words.hashes()
    text_starts = words.offsets[:-1]
    n_words = np.diff(words.offsets)
    shingles = shingle_hashes(hashes, width)
    for length in range(1, width):
        short_text_starts = text_starts[n_words == length]
        short_text_hashes = hashes[
            (short_text_starts[:, None] + np.arange(length)).ravel()
        ]
        shingles[short_text_starts] = shingle_hashes(short_text_hashes, length)[
            ::length
        ]
    counts = np.maximum(n_words - width + 1, n_words > 0)
    distinct, _, offsets = count_values_per_list(
        shingles[concat_ranges(text_starts, counts)], counts_to_offsets(counts)
    )
    return distinct, offsets
