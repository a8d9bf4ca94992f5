"""Dimension builders and surrogate key assignment.

A surrogate key is the member's rank by natural key, so rebuilding from the same sources produces
the same keys regardless of input order or partitioning.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.columns import conform_to_schema
from tillhouse.functions.dates import CALENDAR_ATTRIBUTES, date_key
from tillhouse.functions.labels import age_band
from tillhouse.functions.reuse import built_once
from tillhouse.operators.grouping import first_per_key, last_per_key, union_by_name
from tillhouse.operators.numbering import add_surrogate_key
from tillhouse.parallel import run_parallel
from tillhouse.settings import Period
from tillhouse.sources.tables import Sources
from tillhouse.star.schema import DIMENSIONS

# The only category when no translation table is supplied.
FALLBACK_CATEGORY = {"category_name": "general", "category_name_english": "General"}


def calendar(
    spark: SparkSession, period: Period, with_blank: bool = False
) -> DataFrame:
    """Return the key and attributes of each day in the period. `with_blank` adds a null-date row."""
    offset = F.col("id").cast("int")
    dates_df = spark.range(
        -1 if with_blank else 0, period.days, numPartitions=1
    ).select(
        F.when(offset >= 0, F.date_add(F.lit(period.first), offset)).alias("full_date")
    )
    date_col = F.col("full_date")
    attributes = (
        derive(date_col).alias(name) for name, derive in CALENDAR_ATTRIBUTES.items()
    )
    return dates_df.select(date_key(date_col).alias("date_sk"), *attributes)


def places(sources: Sources) -> DataFrame:
    """Return one city and state per zip prefix, taken from its first record in the source file."""
    geolocation_df = sources["geolocation"].selectExpr(
        "geolocation_zip_code_prefix AS zip_code",
        "geolocation_city AS city",
        "geolocation_state AS state",
        "geo_seq",
    )
    return first_per_key(
        geolocation_df.dropna(subset="zip_code"), ["zip_code"], ["geo_seq"]
    ).drop("geo_seq")


def categories(sources: Sources) -> DataFrame:
    """Return each category name with its English translation."""
    if not sources.provides("category_translation"):
        fallback_columns = (
            F.lit(value).alias(name) for name, value in FALLBACK_CATEGORY.items()
        )
        return sources.spark.range(1, numPartitions=1).select(*fallback_columns)
    return sources["category_translation"].selectExpr(
        "product_category_name AS category_name",
        "product_category_name_english AS category_name_english",
    )


def products(sources: Sources, translate: bool = True) -> DataFrame:
    """Return all products, sold or not, with the English category name if `translate` is set."""
    products_df = sources["product_master"].withColumnRenamed(
        "product_category_name", "category_name"
    )
    return (
        products_df.join(categories(sources), "category_name", "left")
        if translate
        else products_df
    )


def customers(sources: Sources) -> DataFrame:
    """Return all customer accounts with their age group and owner, including those without orders."""
    return sources["customer_profiles"].withColumn("age_group", _age_group())


def sellers(sources: Sources) -> DataFrame:
    """Return all sellers with their zip prefix."""
    return sources["sellers"].selectExpr(
        "seller_id", "seller_zip_code_prefix AS zip_code"
    )


def warehouses(sources: Sources) -> DataFrame:
    """Return the ERP's warehouses, plus any found only in inventory snapshots under their latest name."""
    snapshot_df = (
        sources["inventory_snapshots"]
        .groupBy("warehouse_id", "warehouse_name")
        .agg(F.max("snapshot_date").alias("last_counted"))
    )
    erp_df = sources["warehouses"].withColumn("is_listed", F.lit(True))
    return last_per_key(
        union_by_name([erp_df, snapshot_df]).dropna(subset="warehouse_id"),
        ["warehouse_id"],
        ["is_listed", F.isnotnull("warehouse_name"), "last_counted"],
    ).drop("is_listed", "last_counted")


def campaigns(sources: Sources) -> DataFrame:
    """Return the campaigns, deduplicated on their dimension attributes."""
    attributes = list(DIMENSIONS["dim_campaign"].columns)[1:]
    return sources["marketing_campaigns"].select(*attributes).distinct()


def payment_types(sources: Sources) -> DataFrame:
    """Return the distinct non-null payment types."""
    return sources["order_payments"].select("payment_type").dropna().distinct()


def shipping_options(sources: Sources) -> DataFrame:
    """Return the distinct carrier and shipping method pairs, excluding null carriers."""
    options_df = sources["order_items"].select("carrier", "shipping_method")
    return options_df.dropna(subset="carrier").distinct()


DIMENSION_BUILDERS = {
    "dim_date": lambda sources: calendar(sources.spark, sources.settings.calendar),
    "dim_geography": places,
    "dim_category": categories,
    "dim_product": products,
    "dim_customer": customers,
    "dim_seller": sellers,
    "dim_warehouse": warehouses,
    "dim_campaign": campaigns,
    "dim_payment": payment_types,
    "dim_shipping": shipping_options,
}


def build_dimension(sources: Sources, name: str) -> DataFrame:
    """Build one dimension with surrogate keys. The date dimension's key is derived from the date."""
    table = DIMENSIONS[name]
    dimension_df = DIMENSION_BUILDERS[name](sources)
    if table.key not in dimension_df.columns:
        attributes = [column for column in table.columns if column != table.key]
        dimension_df = add_surrogate_key(
            dimension_df.select(*attributes), table.key, table.natural_key
        )
    return conform_to_schema(dimension_df, table.columns)


def build_dimensions(
    sources: Sources, names: Iterable[str] = DIMENSIONS
) -> dict[str, DataFrame]:
    """Build the named dimensions in parallel. Defaults to all ten."""
    return run_parallel(
        sources.spark, names, lambda name: build_dimension(sources, name)
    )


@built_once
def _age_group() -> Column:
    return age_band(F.col("age"))
