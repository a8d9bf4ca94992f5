"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from tillhouse import filesystem
from tillhouse.columns import to_ddl
from tillhouse.settings import DEFAULT_SETTINGS, Settings
from tillhouse.sources.manifest import MANIFEST
from tillhouse.sources.tables import Sources

_ARROW_TYPES = {
    "string": (pa.string(), str),
    "int": (pa.int32(), int),
    "bigint": (pa.int64(), int),
    "double": (pa.float64(), float),
    "boolean": (pa.bool_(), bool),
    "date": (pa.date32(), date.fromisoformat),
    "timestamp_ntz": (pa.timestamp("us"), datetime.fromisoformat),
}

_SPARK_TYPE_NAMES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
}


def create_arrow_table(schema: Mapping[str, str], rows: list[dict]) -> pa.Table:
    """Build a typed Arrow table. Omitted columns are null; dates and decimals may be given as strings."""
    assert all(row.keys() <= schema.keys() for row in rows)
    columns = {}
    for name, dtype in schema.items():
        if dtype.startswith("decimal"):
            arrow_type, parse = (
                pa.decimal128(*map(int, dtype[8:-1].split(","))),
                Decimal,
            )
        else:
            arrow_type, parse = _ARROW_TYPES[dtype]
        values = (row.get(name) for row in rows)
        columns[name] = pa.array(
            [parse(v) if isinstance(v, str) else v for v in values], arrow_type
        )
    return pa.table(columns)


def rows_to_dicts(columns: str, *rows: tuple) -> list[dict]:
    """Convert tuples to dicts keyed by the given space-separated column names."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def create_df(spark: SparkSession, rows: list[tuple], **schema: str) -> DataFrame:
    """Create a DataFrame from tuples. Each keyword argument gives a column's name and type."""
    records = [dict(zip(schema, row, strict=True)) for row in rows]
    return spark.createDataFrame(create_arrow_table(schema, records), to_ddl(schema))


def source(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame for a source table with its full schema from the manifest."""
    schema = MANIFEST[table_name].columns
    return spark.createDataFrame(create_arrow_table(schema, rows), to_ddl(schema))


def create_sources(
    spark: SparkSession, settings: Settings = DEFAULT_SETTINGS, **tables: list[dict]
) -> Sources:
    """Create `Sources` from the given rows, leaving all other tables empty."""
    dfs = {
        table_name: source(spark, table_name, rows)
        for table_name, rows in tables.items()
    }
    return Sources(spark, tables=dfs, settings=settings)


def append_source_file(data_dir: Path, table_name: str, rows: list[dict]) -> None:
    """Atomically add a Parquet file to a source table, so a running stream never reads a partial file."""
    table_dir = Path(MANIFEST[table_name].path(str(data_dir), "parquet"))
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(MANIFEST[table_name].columns, rows), table_dir / "_incoming"
    )
    (table_dir / "_incoming").rename(
        table_dir / f"part-{len(list(table_dir.iterdir())):03}.parquet"
    )


def run_sql(data_dir: str, sql: str) -> duckdb.DuckDBPyConnection:
    """Run SQL in DuckDB against the Parquet tables in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        if path.stem in sql:
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
    return connection.execute(sql)


def collect_sorted_rows(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    return _sort_rows(
        map(tuple, (rows.select(*columns) if columns else rows).collect())
    )


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows match in any order: floats to nine significant digits, other values exactly."""
    actual = _sort_rows(map(tuple, actual))
    expected = _sort_rows(map(tuple, expected))
    for row, expected_row in zip(actual, expected, strict=False):
        assert len(row) == len(expected_row) and all(
            map(_close, row, expected_row)
        ), f"{row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result_df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that a DataFrame's column names, types and rows match the result of the SQL in DuckDB."""
    expected = run_sql(data_dir, sql)
    duckdb_dtypes = (
        (name, str(dtype).lower()) for name, dtype, *_ in expected.description
    )
    expected_dtypes = [
        (name, _SPARK_TYPE_NAMES.get(dtype, dtype)) for name, dtype in duckdb_dtypes
    ]
    assert (
        result_df.dtypes == expected_dtypes
    ), f"{result_df.dtypes} is not {expected_dtypes}"
    assert_same_rows(result_df.collect(), expected.fetchall())


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stopping_before(marker: str) -> Iterator[None]:
    """Inject a failure just before a journal batch's commit marker is written, and expect the block to raise."""
    publish_file = filesystem.publish_file

    def fail_on_marker(spark: SparkSession, path: str, *args, **kwargs) -> None:
        if path.endswith(marker):
            raise OSError("stopped on purpose")
        publish_file(spark, path, *args, **kwargs)

    with patch.object(filesystem, "publish_file", fail_on_marker):
        with pytest.raises(Exception, match="stopped on purpose"):
            yield


def _sort_rows(rows) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        return tuple(
            (v is not None, round(v, 6) if isinstance(v, float) else v) for v in row
        )

    return sorted(rows, key=sort_key)


def _close(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other
