"""Predefined corpus queries over a directory of Parquet tables.

The tables are `documents` (doc_id, text, lang), `pages` (page_id, url, html), `labels` (doc_id,
quality) and `benchmark` (item_id, text). Each query runs one operator over a full table and returns
row-level results, replacing large outputs with digests.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.bpe import BpeCodec, encode_and_decode
from tillhouse.llm.decontamination import find_contamination
from tillhouse.llm.execution import run_staged_job
from tillhouse.llm.html_extraction import extract_main_text
from tillhouse.llm.language import fit_language_model, identify_languages
from tillhouse.llm.near_duplicates import find_near_duplicates
from tillhouse.llm.quality import fit_quality_model, score_quality
from tillhouse.llm.repeated_passages import remove_repeats
from tillhouse.llm.search import search
from tillhouse.llm.set_overlap import SimilarityConfig
from tillhouse.llm.sharding import balance_shards
from tillhouse.llm.warc import read_warc, resolve_revisits, write_warc
from tillhouse.workspace import create_scratch_folder

TOKENIZER_FILE = "word_bpe_49k.json"
QUALITY_THRESHOLD = 0.3
QUERY_SAMPLE_INTERVAL = 20
SHARDS = 24
ROW_HEADER_BYTES = 8


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named corpus table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def default_codec(tokenizer_dir: str | None = None) -> BpeCodec:
    """Return the default BPE tokenizer from `tokenizer_dir`, falling back to $TOKENIZER_DIR."""
    return BpeCodec(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def bm25_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 BM25 matches per query, using the full text of every 20th document as a query."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return search(
        docs,
        docs.filter(F.col("doc_id") % QUERY_SAMPLE_INTERVAL == 0).toDF(
            "query_id", "text"
        ),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_and_decode(docs, default_codec()).select(
        "doc_id",
        _array_size("token_ids").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using an 80% Jaccard threshold on four-word shingles."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), SimilarityConfig(shingle_words=4)
    )


def language_mixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's languages with a model trained on 75% of the documents."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(2, of=4)
    model = fit_language_model(docs.filter(~is_held_out))
    predictions = identify_languages(docs.select("doc_id", "text"), model)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "languages"
    )


def html_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing site templates and other boilerplate."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extract_main_text(pages).select("page_id", "url", "text", n_chars)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on 80% of the labels."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    is_held_out = _in_fold(0, of=5)
    model = fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return score_quality(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of at least 100 bytes and return per-document counts and a digest of the remaining text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    n_bytes = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    return remove_repeats(docs, length=100).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept")).alias("n_removed"),
        _array_size("removed").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, then read them back and summarise each record."""

    def write_and_read_back() -> DataFrame:
        archive_dir = output_dir or f"{create_scratch_folder(spark, 'warc')}/archives"
        write_warc(read_table(spark, data_dir, "pages"), archive_dir)
        payload = F.nvl2("problem", F.raise_error(F.col("problem")), "payload")
        return read_warc(spark, archive_dir).select(
            "page_id",
            "record_id",
            "record_type",
            "refers_to",
            F.col("page_id").alias("response"),
            F.length(payload).cast("long").alias("payload_bytes"),
            F.sha2("payload", 256).alias("payload_digest"),
        )

    records = run_staged_job(spark, write_and_read_back)
    refers_to = F.when(F.col("record_type") == "revisit", F.col("response")).alias(
        "refers_to"
    )
    resolved = resolve_revisits(
        records, ["response", "payload_bytes", "payload_digest"]
    )
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", refers_to
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards of nearly equal byte size, co-locating identical texts."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text).cast("long") + ROW_HEADER_BYTES).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
    )
    assigned = balance_shards(
        docs, F.col("size"), F.col("digest"), F.col("doc_id"), SHARDS
    )
    return assigned.drop("digest").withColumn("grown_shard", F.lit(None).cast("int"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarise the matching items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids_csv = F.concat_ws(
        ",", F.sort_array(F.col("item_ids").cast("array<string>"))
    )
    return find_contamination(docs, benchmark, window_words=10).select(
        "doc_id",
        "n_words",
        _array_size("hit_words").alias("n_hit"),
        _array_size("item_ids").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def _array_size(column_name: str) -> Column:
    return F.size(column_name).cast("long")


def _in_fold(fold: int, of: int) -> Column:
    """Check whether `doc_id` hashes to the given fold. Folds are deterministic and exclude null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
