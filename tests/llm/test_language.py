from __future__ import annotations

import zlib

import pytest

from tests.llm.corpus import (
    documents,
    make_edge_case_texts,
    prose,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import create_df
from tillhouse.llm import queries
from tillhouse.llm.language import fit_language_model, identify_languages

SYLLABLES = {
    "aa": "ka lo mi ter an sho",
    "bb": "ur ze qui nga bé ter",
    "cc": "да ло ми ре шу",
}


def create_labelled_df(spark, rows):
    return with_conflicting_columns(
        create_df(spark, rows, lang="string", text="string")
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (lang, prose(seed, 300, syllables))
        for lang, syllables in SYLLABLES.items()
        for seed in range(5)
    ]
    return fit_language_model(
        create_labelled_df(
            spark, [*rows, (None, "unlabelled"), ("aa", None), ("dd", "123")]
        )
    )


def test_identifies_language_of_held_out_documents(spark, medium_data):
    labels = dict(read_sample_rows(medium_data, "documents", "doc_id", "lang"))
    rows = queries.language_mixtures(spark, medium_data).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert len(rows) == len(labels) and all(0 <= row.score <= 1 for row in rows)
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert sum(is_correct) >= 0.97 * len(is_correct)


def test_estimates_language_proportions_and_ignores_isolated_words(spark, model):
    texts = [
        prose(7, 140, SYLLABLES["bb"]) + " " + prose(8, 60, SYLLABLES["aa"]),
        prose(9, 200, SYLLABLES["aa"]) + " quinga",
        prose(10, 20, SYLLABLES["cc"]).upper(),
    ]
    predictions = identify_languages(documents(spark, list(enumerate(texts))), model)
    mixed, noisy, uppercase = predictions.orderBy("doc_id").collect()
    assert dict(mixed.languages) == pytest.approx({"bb": 0.7, "aa": 0.3}, abs=0.03)
    assert (mixed.lang_pred, mixed.score) == ("bb", pytest.approx(0.7, abs=0.03))
    assert dict(noisy.languages) == {"aa": 1} and dict(uppercase.languages) == {"cc": 1}


def test_only_texts_without_letters_are_undetermined(spark, model):
    docs = [*make_edge_case_texts(), (1, "12 + 3 … \u0301 🙂")]
    rows = identify_languages(documents(spark, docs), model).collect()
    assert len(rows) == len(docs) and model.languages == list(SYLLABLES)
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in SYLLABLES and 0 < row.score <= 1
        else:
            assert (row.languages, row.lang_pred, row.score) == ([], "und", 0)


def test_empty_tables(spark, model):
    assert identify_languages(documents(spark, []), model).collect() == []
    untrained = fit_language_model(create_labelled_df(spark, []))
    assert (
        identify_languages(documents(spark, [(1, "word")]), untrained).first().lang_pred
        == "und"
    )


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 1"):
        fit_language_model(
            create_labelled_df(spark, [("aa", "one"), ("bb", "two")]), max_languages=1
        )
