from __future__ import annotations

import os

from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.corpus import make_edge_case_texts, prose, with_conflicting_columns
from tests.support import create_df
from tillhouse.llm.queries import TOKENIZER_FILE


def write_corpus(spark, data_dir, texts, labels, items):
    rows = [(doc_id, text, None, None, len(text or "")) for doc_id, text in texts]
    schema = {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    }
    docs = with_conflicting_columns(create_df(spark, rows, **schema))
    docs.write.parquet(f"{data_dir}/documents.parquet")
    create_df(spark, labels, doc_id="bigint", quality="int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    create_df(spark, items, item_id="bigint", text="string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return docs


def test_applies_all_stages_and_preserves_clean_documents(spark, tmp_path):
    clean = {n: prose(n, 200) for n in range(30)}
    # Synthetic text, deliberately corrupted to fail the quality filter.
    low_quality = {n: prose(n, 200).replace(" ", "### ") for n in range(30, 45)}
    overlapping = {
        50: clean[1] + " afterword",
        51: f"{prose(51, 150)}|{clean[2][:300]}",
        52: f"{prose(52, 150)} {prose(1000, 12)}",
    }
    labels = [(n, int(n in clean)) for n in range(40)]
    texts = [*(clean | low_quality | overlapping).items(), *make_edge_case_texts()]
    docs = write_corpus(spark, tmp_path, texts, labels, [(1, prose(1000, 12))])

    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == [*docs.columns, "token_ids", "n_tokens", "decoded_sha256"]
    rows = result.collect()
    text_by_id = {row.doc_id: row.text for row in rows if row.doc_id in range(100)}
    assert text_by_id == clean | {51: prose(51, 150) + "|"}
    assert sum(row.text == prose(909, 60) for row in rows) == 1

    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    for row in rows:
        assert row.n_chars == len(row.text) and row.kept == row.score == "extra"
        assert row.token_ids == tokenizer.encode(row.text, add_special_tokens=False).ids


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
