from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from tests.llm.corpus import documents, make_edge_case_texts, prose, read_sample_rows
from tests.support import assert_same_rows
from tillhouse.llm import queries
from tillhouse.llm import search as search_module
from tillhouse.llm.inverted_index import Shard, build_index
from tillhouse.llm.search import SCORE_UNIT, Bm25, search
from tillhouse.llm.wand import BlockMaxSearcher


def exhaustive_search(docs, query_rows, k):
    def count_terms(text):
        return Counter(
            regex.findall(r"[\pL\pM\pN]+", pc.utf8_lower(pa.scalar(text or "")).as_py())
        )

    term_counts = [count_terms(text) for _, text in docs]
    lengths = [counts.total() for counts in term_counts]
    mean_length = sum(lengths) / len(docs)
    postings = defaultdict(list)
    for doc_index, counts in enumerate(term_counts):
        for term in counts:
            postings[term].append(doc_index)

    for query_id, text in query_rows:
        scores = Counter()
        for term in count_terms(text):
            idf = math.log(
                1
                + (len(docs) - len(postings[term]) + 0.5) / (len(postings[term]) + 0.5)
            )
            for doc_index in postings[term]:
                tf = term_counts[doc_index][term]
                term_score = (
                    idf
                    * tf
                    * 2.2
                    / (tf + 1.2 * (0.25 + 0.75 * lengths[doc_index] / mean_length))
                )
                scores[doc_index] += math.ceil(term_score / SCORE_UNIT)
        top_k = sorted(
            scores, key=lambda n: (-scores[n], docs[n][0] is None, docs[n][0])
        )[:k]
        yield from (
            (query_id, rank, docs[n][0], scores[n] * SCORE_UNIT)
            for rank, n in enumerate(top_k, 1)
        )


def create_queries_df(spark, rows):
    return documents(spark, rows).withColumnRenamed("doc_id", "query_id")


def test_query_matches_exhaustive_search(spark, medium_data):
    docs = read_sample_rows(medium_data, "documents", "doc_id", "text")
    expected = exhaustive_search(docs, [row for row in docs if row[0] % 20 == 0], 10)
    assert_same_rows(queries.bm25_search(spark, medium_data).collect(), expected)


def test_small_shards_and_edge_cases_match_exhaustive_search(spark, monkeypatch):
    monkeypatch.setattr(search_module, "_MERGE_FAN_IN", 2)
    tied_docs = [(doc_id, "kalo mi ter") for doc_id in range(100, 700)]
    docs = (
        [(doc_id, prose(doc_id, 5 + doc_id)) for doc_id in range(60)]
        + tied_docs[::-1]
        + make_edge_case_texts()
    )
    query_rows = [
        (1, "kalo"),
        (2, "MI, mi unheard"),
        (3, "unheard"),
        *docs[10:15],
        *make_edge_case_texts(),
    ]
    result = search(
        documents(spark, docs),
        create_queries_df(spark, query_rows),
        k=3,
        shard_postings=100,
    )
    assert_same_rows(result.collect(), exhaustive_search(docs, query_rows, 3))


def test_block_max_pruning_skips_most_documents(spark, medium_data):
    index = build_index(
        queries.read_table(spark, medium_data, "documents").coalesce(1), 10**7
    )
    shard = Shard.from_pages(
        pa.concat_batches(index.toArrow().sort_by("page").to_batches())
    )
    scorer = Bm25(1.2, 0.75, len(shard.ids), shard.lengths.mean())
    term_ids = np.arange(len(shard.terms))
    searcher = BlockMaxSearcher(
        shard, scorer.postings(shard, shard.frequencies), term_ids, k=3
    )
    posting_term_ids = np.repeat(term_ids, shard.frequencies)
    slots = range(0, len(shard.ids), 20)
    for slot in slots:
        searcher.search(posting_term_ids[shard.slots == slot])
    assert searcher.scored < 0.25 * len(slots) * len(shard.ids)


def test_empty_corpus_or_query_table_returns_no_hits(spark):
    rows = [(1, "word")]
    assert search(documents(spark, []), create_queries_df(spark, rows)).collect() == []
    assert search(documents(spark, rows), create_queries_df(spark, [])).collect() == []
