from __future__ import annotations

from collections import defaultdict

import pytest

from tests.llm.corpus import (
    assert_query_matches_its_sql,
    documents,
    make_edge_case_texts,
    prose,
    with_conflicting_columns,
    extract_words,
)
from tests.support import assert_same_rows, create_df, collect_sorted_rows
from tillhouse.llm import decontamination, queries
from tillhouse.llm.decontamination import drop_contaminated, find_contamination

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def create_benchmark_df(spark, items):
    return with_conflicting_columns(
        create_df(spark, items, item_id="bigint", text="string")
    )


def brute_force_contamination(docs, items):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = extract_words(text, WORD_PATTERN)
        for start in range(max(len(words) - 9, bool(words))):
            item_ids_by_ngram[tuple(words[start : start + 10])].add(item_id)
    for doc_id, text in docs:
        words = extract_words(text, WORD_PATTERN)
        matched_positions = set()
        matched_ids = set()
        for size in range(1, 11):
            for start in range(len(words) - size + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + size])
                ):
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        yield doc_id, len(words), sorted(matched_positions), sorted(
            matched_ids - {None}
        ), bool(matched_positions)


def test_query_matches_reference_sql(spark, medium_data):
    assert_query_matches_its_sql(spark, queries.benchmark_contamination, medium_data)


@pytest.mark.parametrize("bitmap_bits", [1 << 27, 64])
def test_ngrams_short_items_and_edge_cases_match_brute_force(
    spark, monkeypatch, bitmap_bits
):
    monkeypatch.setattr(decontamination, "_LARGEST_BITMAP_BITS", bitmap_bits)
    words = extract_words(prose(1, 30), WORD_PATTERN)
    items = [
        (10, prose(1, 30)),
        (9, " ".join(words[5:20])),
        (2, "One"),
        (2, "One"),
        (3, "la la"),
    ]
    items += [
        (4, "la " * 12),
        (5, None),
        (6, "?!"),
        (None, "12345 nul byte"),
        (7, "É x y z"),
    ]
    docs = [
        (n, "before " * (n % 2) + "-".join(words[n : n + n % 4 + 9]).upper())
        for n in range(25)
    ]
    docs += [
        (30, "é x y z"),
        (31, "É X"),
        (32, "y z"),
        (33, "É, x; y_z"),
        *make_edge_case_texts(),
    ]
    result = find_contamination(
        documents(spark, docs), create_benchmark_df(spark, items)
    )
    assert_same_rows(result.collect(), brute_force_contamination(docs, items))


def test_only_contaminated_rows_are_dropped(spark):
    docs = documents(
        spark,
        [
            (1, "a secret answer"),
            (1, "the answer"),
            (None, "Secret answer!"),
            (2, None),
        ],
    )
    result = drop_contaminated(docs, create_benchmark_df(spark, [(1, "secret answer")]))
    assert result.columns == docs.columns and collect_sorted_rows(
        result, "doc_id", "text"
    ) == [(1, "the answer"), (2, None)]


def test_empty_tables(spark):
    assert (
        find_contamination(
            documents(spark, []), create_benchmark_df(spark, [(1, "word")])
        ).collect()
        == []
    )
    result = find_contamination(
        documents(spark, [(1, "word")]), create_benchmark_df(spark, [])
    )
    assert collect_sorted_rows(result) == [(1, 1, [], [], False)]
