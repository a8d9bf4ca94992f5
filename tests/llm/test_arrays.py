from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import extract_words
from tests.support import collect_sorted_rows
from tillhouse.llm.arrays import label_components, merge_spans
from tillhouse.llm.execution import map_groups
from tillhouse.llm.words import NON_WHITESPACE, split_words


@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 30), st.integers(1, 6))))
def test_merged_spans_preserve_coverage_and_are_not_adjacent(spans):
    doc_ids, starts, sizes = np.array(spans, dtype=np.int64).reshape(-1, 3).T
    merged = list(zip(*merge_spans(doc_ids, starts, starts + sizes), strict=True))
    covered = {
        (doc_id, pos)
        for doc_id, start, size in spans
        for pos in range(start, start + size)
    }
    assert [
        (doc_id, pos) for doc_id, start, end in merged for pos in range(start, end)
    ] == sorted(covered)
    assert not any((doc_id, end) in covered for doc_id, _, end in merged)


@given(st.lists(st.tuples(st.integers(0, 14), st.integers(0, 14))))
def test_components_are_labelled_with_min_node_id(edges):
    expected = list(range(15))
    for _ in range(15):
        for src, dst in edges:
            expected[src] = expected[dst] = min(expected[src], expected[dst])
    assert (
        label_components(15, *np.array(edges, dtype=np.int64).reshape(-1, 2).T).tolist()
        == expected
    )


@given(st.lists(st.none() | st.text("aAbé\0 \n", max_size=60), min_size=1))
def test_word_hashes_match_iff_words_are_equal(texts):
    words = split_words(pa.array(texts, pa.string()), NON_WHITESPACE)
    expected = [
        word.encode() for text in texts for word in extract_words(text, r"[^ \n]+")
    ]
    assert words.spell(np.arange(len(expected))).to_pylist() == expected
    hashes = words.hashes().tolist()
    assert (
        len(set(zip(expected, hashes, strict=True)))
        == len(set(expected))
        == len(set(hashes))
    )


def test_map_groups_does_not_split_groups_across_batches(spark):
    def compute_group_sizes(batch, group_offsets):
        return [batch["key"].take(group_offsets[:-1]), np.diff(group_offsets)]

    df = spark.range(400).select(F.floor(F.sqrt("id")).alias("key"))
    sizes = map_groups(df, "key", "key long, size long", compute_group_sizes, limit=500)
    assert collect_sorted_rows(sizes) == [(key, 2 * key + 1) for key in range(20)]
