"""Read and write CSV files with headers so that values round-trip losslessly.

Quotes inside quoted fields are escaped by doubling. Leading and trailing whitespace, line breaks,
backslashes and strings such as `NA` are preserved.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.columns import TableSchema, to_ddl
from tillhouse.parallel import run_parallel
from tillhouse.settings import DEFAULT_SETTINGS, Settings
from tillhouse.sources.csv_records import read_records
from tillhouse.sources.manifest import MANIFEST, STAR_SOURCES, Source, SourceError
from tillhouse.sources.tables import Sources, is_delivered
from tillhouse.workspace import materialize

log = logging.getLogger(__name__)

_CSV_OPTIONS = {
    "escape": '"',
    # With this option's default value, the parser drops NUL characters from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Use Unicode noncharacters so that no real value is parsed as null.
_NULL_SENTINEL = "\uffff\ufffe"

PLAIN, GZIP = "none", "gzip"

# Gzip is not splittable (one task reads the whole file), so cap the size of compressed files.
ROWS_PER_COMPRESSED_FILE = 500_000


def csv_path(folder: str, table: str) -> str:
    """Return the path to a table's CSV files within an export folder."""
    return f"{folder.rstrip('/')}/{table}.csv"


def read_csv(
    spark: SparkSession,
    path: str,
    layout: TableSchema,
    encoding: str = "UTF-8",
    keep_empty: bool = False,
    position_column: str | None = None,
) -> DataFrame:
    """Read CSV files, splitting each across tasks. Fail on a mismatched header or malformed value.

    Empty fields are read as null. With `keep_empty`, quoted empty fields are read as empty strings.
    If `position_column` is set, add a column of that name that increases monotonically within each file.
    """
    options = {name: str(value) for name, value in _CSV_OPTIONS.items()}
    options |= {"mode": "FAILFAST", "nullValue": _NULL_SENTINEL if keep_empty else ""}
    position_exprs = (
        [F.col("position").alias(position_column)] if position_column else []
    )
    records_df = read_records(spark, path, layout, encoding)
    return records_df.select(
        F.inline(F.array(F.from_csv("record", to_ddl(layout), options))),
        *position_exprs,
    )


def write_csv(
    rows: DataFrame, path: str, encoding: str = "UTF-8", compression: str = PLAIN
) -> None:
    """Write a DataFrame as a folder of CSV files, overwriting any existing output."""
    writer = rows.write.options(
        **_CSV_OPTIONS, header=True, encoding=encoding, compression=compression
    )
    if compression != PLAIN:
        writer = writer.option("maxRecordsPerFile", ROWS_PER_COMPRESSED_FILE)
    writer.option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").csv(
        path, mode="overwrite"
    )
    log.info("wrote %s", path)


def export_csv(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    folder: str,
    compression: str = PLAIN,
) -> None:
    """Write each table to `<folder>/<name>.csv`."""

    def write_table(name: str) -> None:
        write_csv(tables[name], csv_path(folder, name), compression=compression)

    run_parallel(spark, tables, write_table)


def extract_csv(
    spark: SparkSession,
    folder: str,
    names: Iterable[str] = STAR_SOURCES,
    settings: Settings = DEFAULT_SETTINGS,
) -> Sources:
    """Read the named CSV sources from `folder` using their manifest definitions."""
    tables = ingest_csv(spark, folder, [MANIFEST[name] for name in names])
    return Sources(spark, tables=tables, settings=settings)


def ingest_csv(
    spark: SparkSession, folder: str, sources: Iterable[Source]
) -> dict[str, DataFrame]:
    """Ingest the sources present in `folder` and return their DataFrames keyed by name.

    Each source is parsed once and staged as Parquet. Downstream steps then read only the columns they
    need, and a malformed file is reported by name before any of those steps run.
    """
    available_sources = {
        source.name: source
        for source in sources
        if is_delivered(spark, source, folder, "csv")
    }

    def stage_source(name: str) -> DataFrame:
        source = available_sources[name]
        path = source.path(folder, "csv")
        try:
            df = read_csv(
                spark, path, source.columns, position_column=source.position_column
            )
            return materialize(df, compact=True)
        except (Py4JJavaError, PySparkException, SourceError) as error:
            raise SourceError(f"source {name} could not be read from {path}") from error

    return run_parallel(spark, available_sources, stage_source)
