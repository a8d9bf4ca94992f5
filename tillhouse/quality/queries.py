"""Data quality jobs that run on a directory of Parquet sources.

Tables and reports are written to `output_dir`. If it is omitted, they go to temporary storage that
lasts for the lifetime of the Spark application.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.quality import cleaning, plausibility, source_audits
from tillhouse.quality.constraints import foreign_key_violations, key_violations
from tillhouse.quality.reports import write_quality_report
from tillhouse.quality.validation import validate
from tillhouse.sources.tables import Sources
from tillhouse.sources.warehouse import Warehouse
from tillhouse.star.facts import build_star
from tillhouse.star.storage import open_star, publish_star
from tillhouse.workspace import materialize_job, create_scratch_folder, scratch_scope


def source_cleaning(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate the shop's sources and fill null categories, then write and profile the result."""
    base_dir = output_dir or create_scratch_folder(spark, "cleaning")
    return cleaning.clean_sources(
        Sources(spark, data_dir), f"{base_dir}/cleaned", f"{base_dir}/reports"
    )


def geography_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each account's city and state to the most frequent spelling for its zip prefix."""
    sources = Sources(spark, data_dir)
    return cleaning.normalize_locations(
        sources["customer_profiles"], cleaning.get_canonical_locations(sources)
    )


def foreign_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orphaned source foreign keys and dates outside the calendar range."""
    return source_audits.find_dangling_references(Sources(spark, data_dir))


def duplicate_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate or incomplete source keys, distinguishing exact duplicates from conflicts."""
    return source_audits.find_duplicate_keys(Sources(spark, data_dir))


def column_fit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return source values that exceed a relational warehouse's column length or precision limits."""
    return source_audits.find_oversized_values(Sources(spark, data_dir))


def price_outlier_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines whose price is non-positive or an outlier relative to the product median."""
    return plausibility.find_price_outliers(Sources(spark, data_dir))


def order_timeline_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with out-of-sequence timestamps, which distort delivery metrics."""
    return plausibility.find_out_of_order_steps(Sources(spark, data_dir))


def stock_continuity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return snapshots that skip a month or whose opening stock differs from the prior closing stock."""
    return plausibility.find_stock_discontinuities(Sources(spark, data_dir))


def star_constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema and return all primary key, unique and foreign key violations."""

    def find_violations() -> DataFrame:
        tables = build_star(Sources(spark, data_dir))
        return key_violations(tables).unionByName(foreign_key_violations(tables))

    return materialize_job(spark, find_violations)


def warehouse_quality_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a missing-value report for all seventeen tables and return the `fact_sales` profile."""
    base_dir = output_dir or create_scratch_folder(spark, "quality")
    sources = Sources(spark, data_dir)
    profile = materialize_job(
        spark, lambda: write_quality_report(build_star(sources), f"{base_dir}/reports")
    )
    return profile.filter("table_name = 'fact_sales'").drop("table_name", "position")


def warehouse_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and publish the star schema, report its row counts, and return its control totals."""
    base_dir = output_dir or create_scratch_folder(spark, "validation")
    warehouse = Warehouse(spark, f"{base_dir}/warehouse")
    with scratch_scope(spark):
        publish_star(warehouse, build_star(Sources(spark, data_dir)))
    return validate(open_star(warehouse), f"{base_dir}/reports")
