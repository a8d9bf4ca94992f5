"""The four analytical views. Rows with an unknown dimension member are excluded."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import UNKNOWN_DATE_KEY, key_to_date
from tillhouse.functions.labels import low_stock_status
from tillhouse.functions.money import ratio
from tillhouse.operators.grouping import filter_to_max, sum_by
from tillhouse.star.model import ROW_COUNT, Star
from tillhouse.star.slicers import NO_SLICERS, IN_CALENDAR, Slicers

AT_RISK_THRESHOLD = 50


def aggregate_sales(
    star: Star,
    group_keys: Sequence[str],
    measures: Sequence[str],
    slicers: Slicers = NO_SLICERS,
) -> DataFrame:
    """Group sales by `group_keys`, summing each measure and counting distinct orders as `total_orders`."""
    orders_df = star.order_totals(group_keys, measures, slicers).withColumn(
        "total_orders", F.lit(1)
    )
    return sum_by(orders_df, group_keys, ["total_orders", *measures])


def latest_stock(star: Star, columns: Sequence[str]) -> DataFrame:
    """Return inventory records for the latest snapshot date overall. Some products may be absent."""
    dates_df = star.rows("fact_inventory", ["date_sk"]).filter(
        F.col("date_sk") != UNKNOWN_DATE_KEY
    )
    inventory_df = star.rows("fact_inventory", ["date_sk", *columns])
    return filter_to_max(inventory_df, "date_sk", among=dates_df).drop("date_sk")


def executive_daily(star: Star) -> DataFrame:
    """Return revenue, profit, order count and units sold for each day with sales."""
    measures = ["gross_sales", "net_sales", "profit", "quantity"]
    return aggregate_sales(star, ["date_sk"], measures, IN_CALENDAR).select(
        key_to_date(F.col("date_sk")).alias("full_date"),
        F.col("gross_sales").alias("daily_gross_revenue"),
        F.col("net_sales").alias("daily_net_revenue"),
        F.col("profit").alias("daily_profit"),
        "total_orders",
        F.col("quantity").alias("units_sold"),
    )


def customer_profile_value(star: Star) -> DataFrame:
    """Return order count, revenue and CRM-predicted lifetime value for each account with sales."""
    profile_columns = ["customer_id", "age_group", "loyalty_tier", "customer_segment"]
    return (
        aggregate_sales(star, ["customer_sk"], ["net_sales"])
        .join(
            star.members("dim_customer", [*profile_columns, "estimated_clv"]),
            "customer_sk",
        )
        .selectExpr(
            *profile_columns,
            "total_orders AS total_purchases",
            "net_sales AS actual_ltv",
            "estimated_clv AS predicted_clv",
        )
    )


def product_performance(star: Star) -> DataFrame:
    """Return units sold, revenue and profit by SKU, brand and collection.

    `avg_margin` is an unweighted average over order lines, so it differs from profit / revenue.
    """
    product_columns = ["sku", "brand", "collection"]
    measures = ["quantity", "net_sales", "profit", "margin", ROW_COUNT]
    totals_df = sum_by(
        star.rows("fact_sales", ["product_sk", *measures]), ["product_sk"], measures
    )
    known_products_df = star.members(
        "dim_product", ["product_id", *product_columns]
    ).dropna(subset="product_id")
    # Scaling by 10,000 makes both operands integers, so only the division introduces rounding error.
    avg_margin = ratio(F.col("margin") * 10_000, F.col(ROW_COUNT) * 10_000)
    return sum_by(
        totals_df.join(known_products_df, "product_sk"), product_columns, measures
    ).select(
        *product_columns,
        F.col("quantity").alias("total_units_sold"),
        F.col("net_sales").alias("total_revenue"),
        F.col("profit").alias("total_profit"),
        avg_margin.alias("avg_margin"),
    )


def inventory_risk(star: Star) -> DataFrame:
    """Return inventory value and stock status per known product and warehouse in the latest snapshot."""
    output_columns = [
        "inventory_id",
        "warehouse_name",
        "sku",
        "closing_stock",
        "inventory_value",
    ]
    required_keys = ["product_id", "warehouse_id"]
    status = low_stock_status(F.col("closing_stock"), AT_RISK_THRESHOLD)
    inventory_df = latest_stock(star, [*output_columns, *required_keys]).dropna(
        subset=required_keys
    )
    return inventory_df.select(*output_columns, status.alias("stock_status"))


VIEWS = {
    "vw_executive_daily": executive_daily,
    "vw_customer_profile_value": customer_profile_value,
    "vw_product_performance": product_performance,
    "vw_inventory_risk": inventory_risk,
}


def register_view(star: Star, name: str) -> DataFrame:
    """Register the named view as a temporary view and return its DataFrame."""
    view_df = VIEWS[name](star)
    view_df.createOrReplaceTempView(name)
    return view_df


def register_views(star: Star) -> dict[str, DataFrame]:
    """Register all four views as temporary views in this session."""
    return {name: register_view(star, name) for name in VIEWS}
