"""Turn raw documents into clean, deduplicated and decontaminated token ids.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory of the corpus tables, and
processes the full output of the previous stage. All but the last preserve their input columns. Edge
cases are handled as described in `tillhouse.llm`, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.bpe import encode_and_decode
from tillhouse.llm.decontamination import drop_contaminated
from tillhouse.llm.execution import run_staged_job
from tillhouse.llm.near_duplicates import drop_near_duplicates
from tillhouse.llm.quality import drop_low_quality, fit_quality_model
from tillhouse.llm.queries import QUALITY_THRESHOLD, default_codec, read_table
from tillhouse.llm.repeated_passages import drop_repeated_text
from tillhouse.workspace import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on `labels` and drop low-quality documents, including null and blank texts."""
    model = fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return drop_low_quality(docs, model, QUALITY_THRESHOLD)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster at 80% five-word shingle similarity and keep one row per cluster, with the smallest id."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the first occurrence of passages of 100+ bytes, update `n_chars` and drop emptied rows."""
    return drop_repeated_text(docs).withColumn("n_chars", F.length("text").cast("long"))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a word 10-gram from a `benchmark` item, or a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `token_ids`, `n_tokens` and `decoded_sha256`, a checksum for verifying downstream decoding."""
    encoded = encode_and_decode(docs, default_codec())
    summary_cols = {
        "n_tokens": F.size("token_ids").cast("long"),
        "decoded_sha256": F.sha2("decoded", 256),
    }
    return encoded.withColumns(summary_cols).drop("decoded")


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_near_copy),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing intermediate results as Parquet."""

    def run_stages() -> DataFrame:
        docs = read_table(spark, sf_dir, "documents")
        for _, stage in STAGES[:-1]:
            docs = materialize(stage(spark, docs, sf_dir))
        return STAGES[-1][1](spark, docs, sf_dir)

    return run_staged_job(spark, run_stages)
