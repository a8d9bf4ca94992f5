"""Deduplicate and normalize the shop's source exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.grouping import first_per_key
from tillhouse.operators.profile import null_profile, row_counts
from tillhouse.parallel import run_parallel
from tillhouse.quality.reports import nest_profile_by_table
from tillhouse.sources.json_report import write_report
from tillhouse.sources.manifest import MANIFEST, SHOP_SOURCES
from tillhouse.sources.tables import Sources
from tillhouse.workspace import materialize

UNKNOWN_CATEGORY = "unknown"


def clean(name: str, df: DataFrame) -> DataFrame:
    """Deduplicate a source table and fill null product categories. This is idempotent."""
    if name == "geolocation":
        # `geo_seq` is only the row's position in the file, so exclude it from the deduplication key.
        grouped = df.groupBy(*(column for column in df.columns if column != "geo_seq"))
        return grouped.agg(F.min("geo_seq").alias("geo_seq")).select(*df.columns)
    if name == "product_master":
        df = df.fillna(UNKNOWN_CATEGORY, "product_category_name")
    return df.distinct()


def clean_sources(sources: Sources, cleaned_dir: str, report_dir: str) -> DataFrame:
    """Clean and write every shop source, and report removed row counts and remaining nulls.

    `cleaned_dir` has the same layout as a source directory, so other jobs can use it as input.
    """
    spark = sources.spark

    def write_cleaned(name: str) -> DataFrame:
        df = clean(name, sources[name])
        path = MANIFEST[name].path(cleaned_dir, "parquet")
        df.write.parquet(path, mode="overwrite")
        return spark.read.schema(df.schema).parquet(path)

    cleaned_profile = null_profile(run_parallel(spark, SHOP_SOURCES, write_cleaned))
    raw_row_counts = row_counts({name: sources[name] for name in SHOP_SOURCES})
    count_columns = ("raw_rows", "cleaned_rows", "rows_removed")
    profile = materialize(
        cleaned_profile.withColumnRenamed("row_count", "cleaned_rows")
        .join(F.broadcast(raw_row_counts.toDF("table_name", "raw_rows")), "table_name")
        .withColumn("rows_removed", F.col("raw_rows") - F.col("cleaned_rows"))
    )
    write_report(
        spark,
        report_dir,
        "cleaning_report",
        {"datasets": nest_profile_by_table(profile, count_columns)},
    )
    return profile.select(
        "table_name",
        "column_name",
        *count_columns,
        "missing_values",
        "missing_percentage",
    )


def get_canonical_locations(sources: Sources) -> DataFrame:
    """Return the most frequent (city, state) pair for each zip prefix, breaking ties alphabetically."""
    locations = sources["geolocation"].selectExpr(
        "geolocation_zip_code_prefix AS zip_code",
        "geolocation_city AS agreed_city",
        "geolocation_state AS agreed_state",
    )
    location_counts = locations.dropna().groupBy(*locations.columns).count()
    return first_per_key(location_counts, ["zip_code"], [-F.col("count")]).drop("count")


def normalize_locations(accounts: DataFrame, locations: DataFrame) -> DataFrame:
    """Standardize each account's city and state by zip prefix lookup (see `get_canonical_locations`)."""
    city = F.coalesce("agreed_city", "city")
    state = F.coalesce("agreed_state", "state")
    is_unchanged = city.eqNullSafe(F.col("city")) & state.eqNullSafe(F.col("state"))
    return (
        accounts.withColumnRenamed("customer_zip_code_prefix", "zip_code")
        .join(locations, "zip_code", "left")
        .select(
            "customer_id",
            city.alias("city"),
            state.alias("state"),
            F.isnotnull("agreed_city").alias("matched"),
            (~is_unchanged).alias("changed"),
        )
    )
