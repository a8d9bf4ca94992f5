"""The main ETL job: build the star schema from CSV sources and export it as CSV."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.columns import TOTAL
from tillhouse.functions.money import null_to_zero
from tillhouse.operators.grouping import union_by_name
from tillhouse.parallel import run_parallel
from tillhouse.quality.reports import write_quality_report
from tillhouse.settings import DEFAULT_SETTINGS, Settings
from tillhouse.sources.completion import replacing_tables, require_complete
from tillhouse.sources.csv_files import (
    GZIP,
    csv_path,
    export_csv,
    extract_csv,
    read_csv,
)
from tillhouse.sources.tables import Sources
from tillhouse.star.facts import Tables, build_star
from tillhouse.star.schema import TABLES
from tillhouse.workspace import scratch_scope

# The column of each fact table that is summed to reconcile the export with the sources.
CONTROL_COLUMNS = {
    "fact_sales": "net_sales",
    "fact_inventory": "closing_stock",
    "fact_marketing": "spend",
    "fact_returns": "return_value",
    "fact_reviews": "review_score",
    "fact_payments": "payment_value",
    "fact_shipping": "shipping_cost",
}


def run_etl(
    spark: SparkSession,
    source_dir: str,
    export_dir: str,
    report_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    extract: Callable[..., Sources] = extract_csv,
    compression: str = GZIP,
) -> DataFrame:
    """Extract the sources, build and export the star schema, and return `export_totals`.

    A quality report is written to `report_dir`, which defaults to `<export_dir>/reports`. The previous
    export is untouched until all tables are built, and each is then fully overwritten, so the job is
    safe to rerun after a failure. Sources whose layout differs from the manifest need a custom
    `extract`. Pass `compression="none"` to export uncompressed files.
    """
    with scratch_scope(spark):
        sources = extract(spark, source_dir, settings=settings)
        build_and_export(
            sources,
            export_dir,
            report_dir or f"{export_dir.rstrip('/')}/reports",
            compression,
        )
    return export_totals(spark, export_dir)


def build_and_export(
    sources: Sources, export_dir: str, report_dir: str, compression: str = GZIP
) -> None:
    """Build the star schema from extracted sources, write its quality report and export it."""
    with scratch_scope(sources.spark):
        tables = build_star(sources)
        write_quality_report(tables, report_dir)
        export_star(sources.spark, tables, export_dir, compression)


def export_star(
    spark: SparkSession, tables: Tables, export_dir: str, compression: str = GZIP
) -> None:
    """Overwrite the export with all seventeen tables as CSV with headers."""
    with replacing_tables(spark, export_dir):
        export_csv(spark, tables, export_dir, compression)


def read_export(spark: SparkSession, export_dir: str) -> dict[str, DataFrame]:
    """Read all seventeen exported tables using their declared schemas."""
    require_complete(spark, export_dir, (f"{name}.csv" for name in TABLES))

    def read_exported_table(name: str) -> DataFrame:
        return read_csv(
            spark, csv_path(export_dir, name), TABLES[name].columns, keep_empty=True
        )

    return run_parallel(spark, TABLES, read_exported_table)


def export_totals(spark: SparkSession, export_dir: str) -> DataFrame:
    """Compute each table's row count and each fact table's control total from the exported files."""

    def compute_totals(name: str, df: DataFrame) -> DataFrame:
        control_total = (
            null_to_zero(F.sum(CONTROL_COLUMNS[name]))
            if name in CONTROL_COLUMNS
            else F.lit(None)
        )
        return df.agg(
            F.lit(name).alias("table_name"),
            F.count("*").alias("row_count"),
            control_total.cast(TOTAL).alias("control_total"),
        )

    return union_by_name(
        compute_totals(name, df) for name, df in read_export(spark, export_dir).items()
    )
