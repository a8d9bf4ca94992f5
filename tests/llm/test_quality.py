from __future__ import annotations

import zlib
from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm.corpus import documents, make_edge_case_texts, prose, read_sample_rows
from tests.support import create_df, collect_sorted_rows
from tillhouse.llm import queries
from tillhouse.llm.crf import Chains
from tillhouse.llm.quality import (
    _sample_training_data,
    drop_low_quality,
    fit_quality_model,
    score_quality,
)


def junk(seed, words):
    """Generate deliberately corrupted synthetic text."""
    return prose(seed, words).replace(" ", "### ")


def create_labels_df(spark, rows):
    return create_df(spark, rows, doc_id="bigint", quality="int")


@pytest.fixture(scope="module")
def training(spark):
    docs = [(n, (junk if n % 3 == 0 else prose)(n, 50 + 3 * n)) for n in range(90)]
    labels = [(n, int(n % 3 > 0)) for n in range(90)] + [
        (0, 1),
        (1, None),
        (None, 0),
        (900, 0),
        (5000, 1),
    ]
    return documents(spark, docs + make_edge_case_texts()), create_labels_df(
        spark, labels
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_quality_model(*training)


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 1, 6, 8])
    unary = rng.normal(size=8)
    transitions = rng.normal(size=(2, 2))
    labellings = np.array(list(product([0, 1], repeat=8)))
    transition_positions = [
        pos for start, end in pairwise(offsets) for pos in range(start + 1, end)
    ]
    transition_counts = sum(
        np.eye(4)[2 * labellings[:, pos - 1] + labellings[:, pos]]
        for pos in transition_positions
    )
    weights = np.exp(labellings @ unary + transition_counts @ transitions.ravel())

    log_partition, marginals, expected_counts = Chains(offsets).expectations(
        unary, transitions
    )
    assert log_partition == pytest.approx(np.log(weights.sum()))
    assert marginals == pytest.approx(weights @ labellings / weights.sum())
    assert expected_counts == pytest.approx(weights @ transition_counts / weights.sum())


def test_held_out_documents_are_classified(spark, medium_data):
    labels = dict(read_sample_rows(medium_data, "labels", "doc_id", "quality"))
    rows = queries.quality_scores(spark, medium_data).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    is_correct = [
        row.predicted == labels[row.doc_id]
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct)


def test_document_score_is_length_weighted_mean_of_line_scores(spark, model):
    lines = [
        make_text(seed, 60).replace("\n", " ")
        for seed, make_text in enumerate([prose] * 5 + [junk] * 4)
    ]
    row = score_quality(documents(spark, [(1, "\n".join(lines))]), model).first()
    assert min(row.line_scores[:4]) > 0.9 and max(row.line_scores[6:]) < 0.1
    lengths = [len(line.replace(" ", "")) for line in lines]
    assert row.score == pytest.approx(np.average(row.line_scores, weights=lengths))


def test_edge_cases_are_scored_and_filtering_preserves_columns(spark, model):
    rows = score_quality(documents(spark, make_edge_case_texts()), model).collect()
    assert len(rows) == len(make_edge_case_texts()) and all(
        0 <= row.score <= 1 for row in rows
    )
    assert all(row.score == 0 for row in rows if not (row.text or "").strip())

    docs = documents(spark, [(1, prose(500, 80)), (2, junk(501, 80)), (3, None)])
    filtered = drop_low_quality(docs, model, 0.3)
    assert filtered.columns == docs.columns and collect_sorted_rows(
        filtered, "doc_id", "score"
    ) == [(1, "extra")]


def test_training_sample_respects_size_limits(training):
    assert len(_sample_training_data(*training, max_documents=7, max_lines=1000)) == 7
    num_lines = sum(
        _sample_training_data(*training, max_documents=1000, max_lines=40)[
            "lines"
        ].to_pylist()
    )
    assert 20 < num_lines <= 40


def test_model_without_labels_returns_neutral_score(spark):
    model = fit_quality_model(documents(spark, []), create_labels_df(spark, []))
    assert score_quality(
        documents(spark, [(1, "word")]), model
    ).first().score == pytest.approx(0.5)
    assert score_quality(documents(spark, []), model).collect() == []
