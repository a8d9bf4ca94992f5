"""Queries that build individual star schema tables from a folder of Parquet sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.grouping import union_by_name
from tillhouse.sources.tables import Sources
from tillhouse.star import staging
from tillhouse.star.dimensions import build_dimension, build_dimensions
from tillhouse.star.facts import build_fact
from tillhouse.star.schema import DIMENSIONS

# Maps each lookup dimension to its additional descriptive column, if any.
_LOOKUP_DETAILS = {
    "dim_seller": None,
    "dim_category": "category_name_english",
    "dim_warehouse": None,
    "dim_campaign": "campaign_name",
    "dim_payment": None,
    "dim_shipping": "shipping_method",
}


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension, with the order count for each day."""
    sources = Sources(spark, data_dir)
    orders_df = staging.orders(sources, sources.settings.calendar)
    # Safe to broadcast: at most one row per calendar day, regardless of order volume.
    daily_counts_df = orders_df.groupBy("date_sk").agg(
        F.count("*").alias("order_count")
    )
    dates_df = build_dimension(sources, "dim_date")
    return dates_df.join(F.broadcast(daily_counts_df), "date_sk", "left").fillna(
        0, "order_count"
    )


def dim_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the geography dimension: one city and state per zip prefix."""
    return _move_column_first(
        build_dimension(Sources(spark, data_dir), "dim_geography"), "zip_code"
    )


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension, with the original and English category names."""
    return _move_column_first(
        build_dimension(Sources(spark, data_dir), "dim_product"), "product_id"
    )


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension: each account with its age group and owner."""
    return _move_column_first(
        build_dimension(Sources(spark, data_dir), "dim_customer"), "customer_id"
    )


def dim_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the campaign dimension: each campaign's name, channel, type and dates."""
    return _move_column_first(
        build_dimension(Sources(spark, data_dir), "dim_campaign"), "campaign_id"
    )


def dim_lookup_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the members and surrogate keys of the six lookup dimensions."""
    return union_by_name(
        dimension_df.selectExpr(
            f"'{name.removeprefix('dim_')}' AS dimension",
            f"{DIMENSIONS[name].natural_key[0]} AS member",
            f"CAST({_LOOKUP_DETAILS[name] or 'NULL'} AS string) AS detail",
            f"{DIMENSIONS[name].key} AS sk",
        )
        for name, dimension_df in build_dimensions(
            Sources(spark, data_dir), _LOOKUP_DETAILS
        ).items()
    )


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales fact: order lines with their keys, amounts, profit, margin and delivery time."""
    return build_fact(Sources(spark, data_dir), "fact_sales")


def fact_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the inventory fact: every stock count with its keys and its value at cost."""
    inventory_df = build_fact(Sources(spark, data_dir), "fact_inventory")
    return _move_column_first(inventory_df.drop("warehouse_name"), "inventory_id")


def fact_marketing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the marketing fact: campaign spend, results and rates, dated by campaign start."""
    return build_fact(Sources(spark, data_dir), "fact_marketing")


def fact_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the returns fact: the lines of canceled orders, with the return reason and refund."""
    return build_fact(Sources(spark, data_dir), "fact_returns")


def fact_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the reviews fact, attributing each review to the first product in its order."""
    return build_fact(Sources(spark, data_dir), "fact_reviews")


def fact_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the payments fact in the reporting currency, using the order's purchase date."""
    return build_fact(Sources(spark, data_dir), "fact_payments")


def fact_shipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the shipping fact: each line's carrier, freight, promised and actual days, and lateness."""
    return build_fact(Sources(spark, data_dir), "fact_shipping")


def _move_column_first(df: DataFrame, first_column: str) -> DataFrame:
    return df.select(
        first_column, *(name for name in df.columns if name != first_column)
    )
