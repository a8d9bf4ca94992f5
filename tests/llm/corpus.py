"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
import re
import string
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df
from tillhouse.registry import expected_sql

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = [
    "id",
    "tie",
    "key",
    "row",
    "node",
    "packed",
    "kept",
    "score",
    "group",
    "host",
    "_",
    "a.b",
]

_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def prose(
    seed: int, words: int, syllables: str = "ka lo mi ter an sho ru ve din pa el os"
) -> str:
    """Generate deterministic synthetic text with punctuation and line breaks."""
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    separators = rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 3, 1], k=words)
    return "".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4))) + sep
        for sep in separators
    ).strip()


def make_edge_case_texts() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, blanks, long and periodic texts, unusual characters, and duplicate rows and ids."""
    return [
        (900, None),
        (901, ""),
        (902, " \n\t\r\n"),
        (903, "one"),
        (904, "ONE"),
        (905, prose(905, 30_000)),
        (906, "a" * 70_000),
        (907, "la la " * 300),
        (
            908,
            "nul\0byte İstanbul ΟΔΟΣ e\u0301 no\u00a0break 日本語 🙂 \u2028 12345 " * 4,
        ),
        (909, prose(909, 60)),
        (909, prose(909, 60)),
        (909, prose(910, 60)),
        (None, prose(909, 60)),
        (None, None),
        (-5, prose(911, 40)),
    ]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame of `doc_id` and `text`, plus extra columns to test for name collisions."""
    return with_conflicting_columns(
        create_df(spark, rows, doc_id="bigint", text="string")
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a column for each of `CONFLICTING_COLUMN_NAMES`."""
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def extract_words(text: str | None, pattern: str) -> list[str]:
    """Lowercase the ASCII letters in `text` and return all matches of `pattern`."""
    return re.findall(pattern, (text or "").translate(_LOWER_ASCII))


def read_sample_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as a list of tuples."""
    rows = pq.read_table(
        Path(data_dir, f"{table}.parquet"), columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def assert_query_matches_its_sql(spark: SparkSession, query, data_dir: str) -> None:
    """Assert that a query's column names and rows match its reference SQL run in DuckDB."""
    connection = duckdb.connect()
    for name in ("documents", "pages", "benchmark"):
        connection.execute(
            f"CREATE VIEW {name} AS FROM read_parquet('{data_dir}/{name}.parquet')"
        )
    expected = connection.execute(expected_sql(query))
    result = query(spark, data_dir)
    assert result.columns == [name for name, *_ in expected.description]
    assert Counter(map(tuple, result.collect())) == Counter(expected.fetchall())
