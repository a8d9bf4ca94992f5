"""Vectorized block-max WAND search over a single shard (Ding and Suel, 2011).

WAND scores a document only if it is a pivot: the upper bounds of the posting lists whose cursors are
at or before it sum to at least the threshold, the current k-th best score. Block-max WAND then checks
the pivot against the tighter bounds of the blocks containing it before advancing any cursor.

Advancing one cursor at a time is far too slow in Python, so cursors advance in batches. Blocks are
ranges of slots. A short list rarely has two postings in a block, so its impacts serve as its block
maxima, and all short lists advance together as one merged cursor. Long lists, which hold most of a
query's postings, are read only at pivots that pass both checks.
"""

from __future__ import annotations

import numpy as np

from tillhouse.llm.arrays import counts_to_offsets
from tillhouse.llm.inverted_index import Shard

# Search-time posting format. The impact is the posting's integer contribution to a document's score.
POSTING_DTYPE = np.dtype([("slot", "<u2"), ("impact", "<u4")])

BLOCK_SLOTS = 4

# A posting list is long if it contains at least 1 / LONG_LIST_GAP of the documents.
LONG_LIST_GAP = 8

# Number of pivots scored between threshold updates.
_PIVOTS_PER_STEP = 1024

_SEEDS_PER_HIT = 2 * BLOCK_SLOTS
_UNITS_IN_ALL_LISTS = 50_000


class BlockMaxSearcher:
    """Exact top-k search over a shard's `postings`, for queries whose term ids are in `query_terms`."""

    def __init__(
        self, shard: Shard, postings: np.ndarray, query_terms: np.ndarray, k: int
    ):
        self.k, self.ids, self.scored = k, shard.ids, 0
        self._seeds = _SEEDS_PER_HIT * k
        self._width = -(-len(shard.ids) // self._seeds) * self._seeds
        offsets = counts_to_offsets(shard.frequencies)
        is_long = shard.frequencies[query_terms] * LONG_LIST_GAP >= self._width
        short_terms = query_terms[~is_long]
        long_terms = query_terms[is_long]

        # Store short lists as bytes, because bytes.join is the fastest way to concatenate many of them.
        data = postings.view(np.uint8).data
        byte_offsets = offsets * POSTING_DTYPE.itemsize
        slices = map(
            slice,
            byte_offsets[short_terms].tolist(),
            byte_offsets[short_terms + 1].tolist(),
        )
        self._short = np.empty(len(shard.terms), dtype=object)
        self._short[short_terms] = np.fromiter(
            (data[term_slice].tobytes() for term_slice in slices), dtype=object
        )

        # Store long lists in a dense array indexed by slot, for constant-time access to any document.
        self._long_number = np.full(len(shard.terms), -1, dtype=np.int32)
        self._long_number[long_terms] = np.arange(len(long_terms))
        self._long = np.zeros((self._width, len(long_terms)), dtype=np.uint32)
        for list_index, term in enumerate(long_terms):
            term_postings = postings[offsets[term] : offsets[term + 1]]
            self._long[term_postings["slot"], list_index] = term_postings["impact"]

        # Quantize block maxima, rounding up, so that any sum of them fits in 16 bits where possible.
        block_max = (
            self._long.reshape(self._width // BLOCK_SLOTS, BLOCK_SLOTS, len(long_terms))
            .max(axis=1)
            .T
        )
        self._list_max = block_max.max(axis=1).astype(np.float64)
        self._unit = 1 + int(self._list_max.sum()) // _UNITS_IN_ALL_LISTS
        min_dtype = np.min_scalar_type(_UNITS_IN_ALL_LISTS + len(long_terms))
        self._block_max = (block_max // self._unit + (block_max > 0)).astype(
            min_dtype, order="C"
        )

    def search(
        self, terms: np.ndarray, floor: float = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top k documents scoring at least `floor`, breaking ties by id."""
        list_indices = self._long_number[terms]
        long_lists = list_indices[list_indices >= 0].astype(np.intp)
        postings = np.frombuffer(
            b"".join(self._short[terms[list_indices < 0]].tolist()), POSTING_DTYPE
        )
        short_scores = np.bincount(
            postings["slot"], postings["impact"], self._width
        ).astype(np.float64, copy=False)

        def score_slots(slots: np.ndarray) -> np.ndarray:
            self.scored += len(slots)
            flat_indices = (slots * self._long.shape[1])[:, None] + long_lists
            return short_scores[slots] + self._long.take(flat_indices).sum(axis=1)

        # Without a minimum score, seed the threshold from promising documents instead of starting at zero.
        threshold = floor
        if not threshold:
            seeds = short_scores.reshape(-1, self._seeds).argmax(
                axis=0
            ) * self._seeds + np.arange(self._seeds)
            threshold = max(np.sort(score_slots(seeds))[-self.k], 1)

        block_sums = self._block_max[long_lists].sum(
            axis=0, dtype=self._block_max.dtype
        )
        upper_bounds = (block_sums * float(self._unit)).repeat(
            BLOCK_SLOTS
        ) + short_scores
        is_pivot = short_scores >= threshold - self._list_max[long_lists].sum()
        pivots = np.flatnonzero(is_pivot & (upper_bounds >= threshold))

        top_slots, scores = pivots[:0], upper_bounds[:0]
        while len(pivots):
            batch = pivots[:_PIVOTS_PER_STEP]
            remaining = pivots[_PIVOTS_PER_STEP:]
            top_slots = np.concatenate([top_slots, batch])
            scores = np.concatenate([scores, score_slots(batch)])
            candidates = np.flatnonzero(scores >= threshold)
            top_indices = candidates[
                np.lexsort((self.ids[top_slots[candidates]], -scores[candidates]))[
                    : self.k
                ]
            ]
            top_slots = top_slots[top_indices]
            scores = scores[top_indices]
            if len(top_indices) == self.k:
                threshold = scores[-1]
            pivots = remaining[upper_bounds[remaining] >= threshold]
        return self.ids[top_slots], scores
