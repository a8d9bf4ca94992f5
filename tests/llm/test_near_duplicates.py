from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    assert_query_matches_its_sql,
    documents,
    make_edge_case_texts,
    prose,
    extract_words,
)
from tests.support import assert_same_rows, collect_sorted_rows
from tillhouse.llm import queries
from tillhouse.llm.arrays import mix64, counts_to_offsets
from tillhouse.llm.near_duplicates import (
    LshConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tillhouse.llm.set_sketch import JointEstimate, merge, sketch_sets


def brute_force_components(docs):
    shingle_sets = []
    for _, text in docs:
        words = extract_words(text, r"[^\x20\x09-\x0D]+")
        shingle_sets.append(
            {
                tuple(words[pos : pos + 5])
                for pos in range(max(len(words) - 4, bool(words)))
            }
        )
    components = [{i} for i in range(len(docs))]
    for i, j in combinations(range(len(docs)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and 100 * overlap >= 80 * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            for member in (merged := components[i] | components[j]):
                components[member] = merged
    for (doc_id, _), shingles, component in zip(
        docs, shingle_sets, components, strict=True
    ):
        component_id = min(
            (docs[n][0] for n in component if docs[n][0] is not None), default=None
        )
        yield doc_id, len(shingles), component_id, doc_id == component_id


def apply_random_edits(text, num_edits, seed):
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def build_sketches(*ranges):
    elements = [mix64(np.arange(*bounds, dtype=np.uint64)) for bounds in ranges]
    return sketch_sets(
        np.concatenate(elements),
        counts_to_offsets([len(part) for part in elements]),
        200,
    )


def test_merged_sketches_match_sketch_of_union():
    left, right, singleton, empty = build_sketches(
        (0, 900), (600, 70_000), (70_000, 70_001), (0, 0)
    )
    assert (
        merge(merge(left, right), merge(singleton, empty))
        == build_sketches((0, 70_001))[0]
    ).all()


@pytest.mark.parametrize(
    ("start", "size"), [(0, 100), (10, 100), (50, 100), (0, 125), (90, 400)]
)
def test_joint_estimate_approximates_jaccard_and_keeps_pairs_at_threshold(start, size):
    offsets = range(0, 300_000, 1000)
    left, right = (
        build_sketches(*((p + a, p + a + n) for p in offsets))
        for a, n in [(0, 100), (start, size)]
    )
    estimate = JointEstimate(
        left, right, np.full(len(left), 100), np.full(len(left), size)
    )
    expected = (100 - start) / (start + size)
    actual = estimate.similarity()
    assert abs(actual.mean() - expected) < 0.01 and actual.std() < 0.04
    assert (
        estimate.log_likelihood(actual) >= estimate.log_likelihood(expected) - 1e-6
    ).all()
    assert (estimate.may_reach(0.8) == (expected >= 0.8)).all()


def test_query_matches_reference_sql(spark, medium_data):
    assert_query_matches_its_sql(spark, queries.near_duplicate_groups, medium_data)


@pytest.mark.parametrize(
    "banding", [LshConfig(), LshConfig(crowded_bucket=4, block_shingles=8_000)]
)
def test_clusters_chains_and_edge_cases_match_brute_force(spark, banding):
    cluster = [apply_random_edits(prose(1, 150), i % 6, i) for i in range(120)]
    chain = [prose(2, 150)]
    for i in range(25):
        chain.append(apply_random_edits(chain[-1], 3, i))
    boilerplate = [prose(3, 60) + " " + prose(100 + i, 3 + i) for i in range(40)]
    words = [f"w{i}" for i in range(30)]
    borderline = [" ".join(words[:12]), " ".join(words[:14]), " ".join(words[:17])]
    texts = cluster + chain + boilerplate + borderline
    docs = (
        list(zip(random.Random(0).sample(range(800), len(texts)), texts, strict=True))
        + make_edge_case_texts()
    )
    result = find_near_duplicates(documents(spark, docs), banding=banding)
    assert_same_rows(result.collect(), brute_force_components(docs))


def test_keeps_exactly_one_row_per_cluster(spark):
    text = prose(1, 200)
    docs = documents(
        spark,
        [
            (3, apply_random_edits(text, 1, 0)),
            (2, text),
            (2, text),
            (None, text),
            (4, None),
            (5, ""),
        ],
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns and deduplicated.first().key == "extra"
    assert collect_sorted_rows(deduplicated, "doc_id", "text") == [
        (2, text),
        (4, None),
        (5, ""),
    ]


def test_empty_table_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []
