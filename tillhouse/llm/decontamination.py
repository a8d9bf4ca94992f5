"""Detect benchmark contamination in documents with a prefix-filtered set join.

Each window of a benchmark item is a set of shingles, ordered by ascending corpus frequency. A document
contains the window only if it contains all of them, so the prefix needs only the rarest shingle. Only
occurrences of that shingle are joined with the window. Length and position filters then drop candidates
where the window would not fit, and the rest are verified by exact word comparison.

Neither side is broadcast or collected. A bounded-size bitmap filter drops shingles that cannot match,
which is nearly all of the corpus, before the shuffle. The join is salted to handle skew, so a passage
quoted by many documents is verified across many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    to_list_array,
    counts_to_offsets,
    parent_indices,
    concat_ranges,
)
from tillhouse.llm.execution import (
    DOC_KEY_COLUMNS,
    Batches,
    Columns,
    with_arrow_columns,
    build_doc_key,
    map_batches,
    run_staged_job,
    doc_key_join_condition,
    spread,
)
from tillhouse.llm.salting import join_salted
from tillhouse.llm.words import LETTERS_AND_DIGITS, Words, shingle_hashes, split_words
from tillhouse.workspace import materialize

_SHINGLE_WORDS = 3

_BITMAP_BITS_PER_SHINGLE = 4096
_LARGEST_BITMAP_BITS = 1 << 27


@dataclass(frozen=True)
class _ShingleBitmapFilter:
    """A shingle membership bitmap with rare false positives. `widths` lists the shingle sizes in words."""

    bitmap: np.ndarray
    widths: list[int]

    @classmethod
    def of(cls, shingles: DataFrame) -> _ShingleBitmapFilter:
        """Build the filter from a materialized DataFrame with `shingle` and `width` columns."""
        n_shingles, widths = shingles.agg(F.count("*"), F.collect_set("width")).first()
        n_bits = min(
            _BITMAP_BITS_PER_SHINGLE << n_shingles.bit_length(), _LARGEST_BITMAP_BITS
        )
        cells = (
            shingles.select(F.col("shingle").bitwiseAND(n_bits - 1).alias("bit"))
            .groupBy(F.shiftright("bit", 6).alias("cell"))
            .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64)))").alias("value"))
            .toArrow()
        )
        bitmap = np.zeros(n_bits // 64, dtype="<i8")
        bitmap[cells["cell"].to_numpy()] = cells["value"].to_numpy()
        return cls(bitmap.view(np.uint8), sorted(widths) or [1])

    def sift(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, first word index and hash of each shingle that passes, sorted by position."""
        hashes, candidates = words.hashes(), []
        for width in self.widths:
            shingles = shingle_hashes(hashes, width).view(np.int64)
            cells = self.bitmap[shingles >> 3 & len(self.bitmap) - 1]
            starts = np.flatnonzero(cells >> (shingles.astype(np.uint8) & 7) & 1)
            text_indices = np.searchsorted(words.offsets, starts, side="right") - 1
            in_bounds = starts + width <= words.offsets[text_indices + 1]
            candidates.append(
                np.stack([text_indices, starts, shingles[starts]])[:, in_bounds]
            )
        candidates = np.concatenate(candidates, axis=1)
        return tuple(candidates.take(np.argsort(candidates[1], kind="stable"), axis=1))


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Return `doc_id`, `n_words`, `hit_words`, `item_ids` and a `contaminated` flag for each document.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window is
    `window_words` consecutive words of an item's `text`, or the whole item if it is shorter. `hit_words`
    holds the zero-based positions of the words in any matched window, and `item_ids` holds the sorted,
    distinct `item_id`s of those windows. Null text has no words. An item with a null id still matches but
    is omitted from `item_ids`.
    """
    results = run_staged_job(
        docs.sparkSession, lambda: _compute_contamination(docs, benchmark, window_words)
    )
    return results.drop(*DOC_KEY_COLUMNS)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Drop documents that contain any benchmark window, leaving the other rows unchanged."""
    contaminated_keys = run_staged_job(
        docs.sparkSession,
        lambda: _compute_contamination(docs, benchmark, window_words)
        .filter("contaminated")
        .select(*DOC_KEY_COLUMNS),
    )
    return docs.join(
        contaminated_keys, doc_key_join_condition(docs, contaminated_keys), "left_anti"
    )


def _compute_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int
) -> DataFrame:
    if window_words < 1:
        raise ValueError("window_words must be positive")
    keyed_docs = spread(docs.select("doc_id", *build_doc_key(docs), "text"))
    prefixes = materialize(
        _select_rarest_shingles(
            _build_benchmark_windows(benchmark, window_words), keyed_docs.select("text")
        )
    )
    docs_with_probes = materialize(
        _with_probes(keyed_docs, _ShingleBitmapFilter.of(prefixes), window_words).drop(
            "text"
        )
    )

    length = F.size("words")
    start = F.col("position") - F.col("offset")
    in_bounds = (length <= F.col("n_words")) & start.between(
        0, F.col("n_words") - length
    )
    is_exact_match = F.slice(
        "context", F.col("lead") - F.col("offset") + 1, length
    ) == F.col("words")
    spans = F.collect_set(
        F.struct(start.alias("first"), (start + length - 1).alias("last"))
    )
    hit_words = F.flatten(
        F.transform(spans, lambda span: F.sequence(span["first"], span["last"]))
    )
    probes = docs_with_probes.select(*DOC_KEY_COLUMNS, "n_words", F.inline("probes"))
    shingle_counts = (
        docs_with_probes.select(F.explode("probes.shingle").alias("shingle"))
        .groupBy("shingle")
        .count()
    )
    hits = (
        join_salted(
            probes,
            prefixes,
            "shingle",
            shingle_counts,
            F.struct(*DOC_KEY_COLUMNS, "position"),
        )
        .filter(F.when(in_bounds, is_exact_match))
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(
            F.sort_array(F.array_distinct(hit_words)).alias("hit_words"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )
    return docs_with_probes.join(hits, DOC_KEY_COLUMNS, "left").select(
        *DOC_KEY_COLUMNS,
        "doc_id",
        "n_words",
        *(
            F.coalesce(name, F.array()).alias(name)
            for name in ("hit_words", "item_ids")
        ),
        F.col("hit_words").isNotNull().alias("contaminated"),
    )


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return one row per item and distinct window, with its `words` and its `shingles` of `width` words each."""

    def generate_windows(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            words = split_words(batch["text"], LETTERS_AND_DIGITS)
            hashes = words.hashes()
            n_words = np.diff(words.offsets)
            window_sizes = np.minimum(n_words, window_words)
            for width in range(1, _SHINGLE_WORDS + 1):
                n_windows = (n_words - window_sizes + 1) * (
                    np.minimum(window_sizes, _SHINGLE_WORDS) == width
                )
                item_indices = parent_indices(counts_to_offsets(n_windows))
                starts = concat_ranges(words.offsets[:-1], n_windows)
                lengths = window_sizes[item_indices]
                n_shingles = window_sizes[item_indices] - width + 1
                shingles = shingle_hashes(hashes, width).view(np.int64)
                yield [
                    batch["item_id"].take(item_indices),
                    to_list_array(
                        words.spell(concat_ranges(starts, lengths)),
                        counts_to_offsets(lengths),
                    ),
                    to_list_array(
                        shingles[concat_ranges(starts, n_shingles)],
                        counts_to_offsets(n_shingles),
                    ),
                    np.full(len(item_indices), width),
                ]

    items = benchmark.select("item_id", "text")
    id_type = items.schema[0].dataType.simpleString()
    schema = f"item_id {id_type}, words array<binary>, shingles array<long>, width int"
    return materialize(map_batches(items, schema, generate_windows, 1 << 18).distinct())


def _select_rarest_shingles(windows: DataFrame, texts: DataFrame) -> DataFrame:
    """For each window, select the `shingle` that is least frequent in `texts`, along with its `offset`."""
    window_shingles = windows.select(
        "item_id", "words", "width", F.posexplode("shingles").alias("offset", "shingle")
    )
    bitmap_filter = _ShingleBitmapFilter.of(window_shingles)

    def count_shingles(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            _, _, shingles = bitmap_filter.sift(
                split_words(batch["text"], LETTERS_AND_DIGITS)
            )
            yield np.unique(shingles, return_counts=True)

    partial_counts = map_batches(
        texts, "shingle long, occurrences long", count_shingles
    )
    frequencies = materialize(
        partial_counts.groupBy("shingle").agg(F.sum("occurrences").alias("occurrences"))
    )
    sort_key = F.struct(F.coalesce("occurrences", F.lit(0)), "shingle", "offset")
    return (
        window_shingles.join(frequencies, "shingle", "left")
        .groupBy("item_id", "words", "width")
        .agg(F.min(sort_key).alias("rarest"))
        .select("item_id", "words", "width", "rarest.shingle", "rarest.offset")
    )


def _with_probes(
    docs: DataFrame, bitmap_filter: _ShingleBitmapFilter, window_words: int
) -> DataFrame:
    """Add `n_words` and `probes`, the shingles that pass the filter along with their surrounding words.

    `context` is just wide enough for any window, and `lead` is the number of context words before the shingle.
    """

    def build_probes(texts: pa.Array) -> Columns:
        words = split_words(texts, LETTERS_AND_DIGITS)
        text_indices, shingle_starts, shingles = bitmap_filter.sift(words)
        context_starts = np.maximum(
            shingle_starts - window_words + 1, words.offsets[text_indices]
        )
        sizes = (
            np.minimum(shingle_starts + window_words, words.offsets[text_indices + 1])
            - context_starts
        )
        contexts = to_list_array(
            words.spell(concat_ranges(context_starts, sizes)), counts_to_offsets(sizes)
        )
        fields = [
            shingles,
            shingle_starts - words.offsets[text_indices],
            shingle_starts - context_starts,
            contexts,
        ]
        probes = pa.StructArray.from_arrays(
            fields, ["shingle", "position", "lead", "context"]
        )
        return [
            np.diff(words.offsets),
            to_list_array(probes, np.searchsorted(shingle_starts, words.offsets)),
        ]

    schema = "n_words long, probes array<struct<shingle long, position int, lead int, context array<binary>>>"
    return with_arrow_columns(docs, ["text"], schema, build_probes)
