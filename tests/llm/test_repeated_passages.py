from __future__ import annotations

import hashlib
import os
import random
import re
from itertools import compress, pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import documents, make_edge_case_texts, prose, read_sample_rows
from tests.support import assert_same_rows, configured, collect_sorted_rows
from tillhouse.llm import queries
from tillhouse.llm.repeated_passages import drop_repeated_text, remove_repeats
from tillhouse.llm.suffix_array import build_lcp_array, build_suffix_array

repetitive_bytes = st.lists(
    st.sampled_from([b"\0", b"a", b"\xff", b"ab" * 9, b"\0" * 11])
).map(b"".join)


def reference_passage_dedup(docs, length):
    """Return each distinct document's removed spans and retained bytes, using a set of previously seen windows."""
    seen, results = set(), {}
    for doc in sorted(set(docs), key=lambda doc: (doc[0] is None, doc[0])):
        data = (doc[1] or "").encode()
        keep_mask = bytearray(b"\1" * len(data))
        for start in range(len(data) - length + 1):
            if (window := data[start : start + length]) in seen:
                keep_mask[start : start + length] = bytes(length)
            seen.add(window)
        results[doc] = [
            match.span() for match in re.finditer(b"\0+", keep_mask)
        ], bytes(compress(data, keep_mask))
    return results


@given(repetitive_bytes, st.integers(1, 400))
def test_suffix_and_lcp_arrays_match_brute_force(data, depth):
    suffixes = build_suffix_array(data, depth)
    assert sorted(suffixes) == list(range(len(data)))
    assert [data[pos : pos + depth] for pos in suffixes] == sorted(
        data[pos : pos + depth] for pos in suffixes
    )
    adjacent_pairs = pairwise([b"", *(data[pos : pos + depth] for pos in suffixes)])
    expected = [len(os.path.commonprefix(pair)) for pair in adjacent_pairs]
    assert build_lcp_array(data, suffixes, depth).tolist() == expected


def test_query_matches_sequential_scan(spark, medium_data):
    docs = read_sample_rows(medium_data, "documents", "doc_id", "text")
    expected = []
    for (doc_id, text), (spans, retained) in reference_passage_dedup(docs, 100).items():
        size = len(text.encode())
        expected.append(
            (
                doc_id,
                size,
                size - len(retained),
                len(spans),
                hashlib.sha256(retained).hexdigest(),
            )
        )
    assert_same_rows(queries.repeated_passages(spark, medium_data).collect(), expected)


@pytest.mark.parametrize(
    ("length", "shard_bytes"), [(100, 1 << 16), (100, 700), (17, 3000)]
)
def test_deduplication_is_exact_across_shards_and_tasks(spark, length, shard_bytes):
    rng = random.Random(length)
    passage = prose(0, 120)
    texts = []
    for i in range(150):
        start = rng.randrange(40)
        size = rng.choice([length - 1, length, length + 1, 300])
        text_with_excerpt = f"{prose(i, 12)}<{i}>{passage[start : start + size]}<{i}>"
        texts.append(text_with_excerpt * (1 + i % 2))
    source_text = prose(1000, 60)
    texts += [
        source_text,
        "|" + source_text[: length - 1],
        source_text[length - 1 :][: length - 1] + "|",
    ]
    docs = list(zip(rng.sample(range(800), len(texts)), texts, strict=True))
    docs += [doc for doc in make_edge_case_texts() if length == 100 or doc[0] != 909]

    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        rows = remove_repeats(
            documents(spark, docs), length, shard_bytes=shard_bytes
        ).collect()
    assert len(rows) == len(docs)
    actual = {
        (row.doc_id, row.text): (list(map(tuple, row.removed)), row.kept)
        for row in rows
    }
    assert actual == reference_passage_dedup(docs, length)


def test_preserves_valid_utf8_and_drops_emptied_documents(spark):
    passage = prose(1, 40)
    docs = documents(
        spark,
        [(1, f"é{passage}é"), (2, f"xĩ{passage}èy"), (3, passage), (4, None), (5, "")],
    )
    deduplicated = drop_repeated_text(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted_rows(deduplicated, "doc_id", "text") == [
        (1, f"é{passage}é"),
        (2, "xy"),
        (4, None),
        (5, ""),
    ]


def test_empty_table_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).collect() == []
