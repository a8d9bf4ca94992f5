"""A sharded inverted index stored as a Spark table.

Each shard is a self-contained index of a subset of the documents, split into small pages by term
range. Shards hold only raw counts, so they stay valid when other shards are added or scoring changes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import to_list_array, find_run_offsets
from tillhouse.llm.execution import Batches, Columns, build_doc_key, map_batches
from tillhouse.llm.words import (
    LETTERS_AND_DIGITS,
    split_unicode_words,
    count_values_per_list,
)
from tillhouse.workspace import materialize

# Composite page key: the task that built it, the shard within that task, and the page within that shard.
PAGE_KEY = ["task", "shard", "page"]

# Flush a shard at this many documents, so slots still fit in 16 bits if the last batch overshoots.
_SHARD_DOCUMENTS = 1 << 15
_PAGE_TERMS = 1024

_INDEX_SCHEMA = (
    "shard int, page int, ids array<long>, lengths array<long>, "
    "terms array<long>, frequencies array<int>, postings binary"
)


@dataclass(frozen=True)
class Shard:
    """An index shard. Documents are assigned slots (shard-local IDs) in descending order of length.

    `ids` and `lengths` are indexed by slot. `terms` holds sorted term hashes, and `frequencies` their
    document frequencies (posting list lengths). `slots` and `counts` hold the concatenated posting
    lists: the document slot and term frequency of each posting.
    """

    ids: np.ndarray
    lengths: np.ndarray
    terms: np.ndarray
    frequencies: np.ndarray
    slots: np.ndarray
    counts: np.ndarray

    @classmethod
    def from_pages(cls, pages: pa.RecordBatch) -> Shard:
        """Load a shard from all of its pages, which must be in page order."""
        arrays = [
            pages[name].flatten().to_numpy()
            for name in ("ids", "lengths", "terms", "frequencies")
        ]
        postings = [
            pa.ipc.open_stream(page.as_buffer()).read_next_batch()
            for page in pages["postings"]
        ]
        slots = np.concatenate(
            [np.cumsum(page["gaps"].to_numpy(), dtype=np.uint16) for page in postings]
        )
        return cls(
            *arrays,
            slots,
            np.concatenate([page["counts"].to_numpy() for page in postings]),
        )


def build_index(docs: DataFrame, postings_per_shard: int) -> DataFrame:
    """Index every row into materialized shards of about `postings_per_shard` postings, without a shuffle."""

    def index_partition(batches: Batches) -> Iterator[Columns]:
        parts = []
        term_buffer = bytearray()
        n_docs = 0
        shard_ids = count()
        for batch in batches:
            words = split_unicode_words(batch["text"], LETTERS_AND_DIGITS)
            terms, term_freqs, offsets = count_values_per_list(
                words.hashes().view(np.int64), words.offsets
            )
            doc_ids = batch["id"].to_numpy().copy()
            term_freqs = term_freqs.astype(
                np.min_scalar_type(term_freqs.max(initial=0))
            )
            parts.append(
                (doc_ids, np.diff(words.offsets), np.diff(offsets), term_freqs)
            )
            term_buffer += terms.data
            n_docs += len(batch)
            if (
                len(term_buffer) >= postings_per_shard * terms.itemsize
                or n_docs >= _SHARD_DOCUMENTS
            ):
                yield from _build_posting_pages(
                    parts, np.frombuffer(term_buffer, np.int64), next(shard_ids)
                )
                parts, term_buffer, n_docs = [], bytearray(), 0
        if parts:
            yield from _build_posting_pages(
                parts, np.frombuffer(term_buffer, np.int64), next(shard_ids)
            )

    texts = docs.select(build_doc_key(docs)[0], F.make_valid_utf8("text").alias("text"))
    return materialize(
        map_batches(texts, _INDEX_SCHEMA, index_partition).withColumn(
            "task", F.spark_partition_id()
        )
    )


def _build_posting_pages(
    parts: list[tuple[np.ndarray, ...]], terms: np.ndarray, shard_id: int
) -> Iterator[Columns]:
    """Invert per-document term lists into pages of posting lists.

    `terms` is by far the largest array, so it is sorted in place to avoid a copy.
    """
    doc_ids, doc_lengths, n_terms, term_freqs = map(
        np.concatenate, zip(*parts, strict=True)
    )
    # Documents of similar length score similarly, so sorting by length keeps per-block score bounds tight.
    length_order = np.argsort(-doc_lengths, kind="stable")
    slots = np.repeat(np.argsort(length_order).astype(np.uint16), n_terms)
    posting_order = np.lexsort((slots, terms))
    slots = slots[posting_order]
    term_freqs = term_freqs[posting_order]
    del posting_order
    terms.sort()
    term_offsets = find_run_offsets(terms)

    for page_id, first_term in enumerate(
        range(0, max(len(term_offsets) - 1, 1), _PAGE_TERMS)
    ):
        posting_offsets = term_offsets[first_term : first_term + _PAGE_TERMS + 1]
        page_slice = slice(posting_offsets[0], posting_offsets[-1])
        doc_indices = length_order[:0] if page_id else length_order
        arrays = (
            doc_ids[doc_indices],
            doc_lengths[doc_indices],
            terms[posting_offsets[:-1]],
            np.diff(posting_offsets),
        )
        list_columns = (
            to_list_array(values, np.array([0, len(values)])) for values in arrays
        )
        yield [
            [shard_id],
            [page_id],
            *list_columns,
            [_compress_postings(slots[page_slice], term_freqs[page_slice])],
        ]


def _compress_postings(slots: np.ndarray, term_freqs: np.ndarray) -> bytes:
    """Delta-encode slots and serialize them with their term frequencies as zstd-compressed Arrow IPC.

    The unsigned deltas wrap around where a new posting list starts.
    """
    postings = pa.record_batch(
        {"gaps": np.diff(slots, prepend=np.uint16(0)), "counts": term_freqs}
    )
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, postings.schema, options=options) as writer:
        writer.write_batch(postings)
    return sink.getvalue().to_pybytes()
