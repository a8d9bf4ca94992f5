"""The thirteen summary tables.

Products, accounts, campaigns and warehouses are identified by natural key. Unlike surrogate keys,
natural keys remain stable when the star schema is rebuilt.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.columns import AMOUNT
from tillhouse.functions.dates import CALENDAR_ATTRIBUTES, key_to_date
from tillhouse.functions.labels import low_stock_status
from tillhouse.functions.money import decimal_ratio
from tillhouse.operators.grouping import sum_by
from tillhouse.reporting.retention import ACCOUNT
from tillhouse.reporting.views import latest_stock, aggregate_sales
from tillhouse.star.model import ROW_COUNT, Star
from tillhouse.star.slicers import IN_CALENDAR, NOT_BLANK, Slicers

LOW_STOCK_THRESHOLD = 10
SALES_METRICS = ("total_orders", "total_revenue", "total_profit")


def sales_daily(star: Star) -> DataFrame:
    """Return order count, revenue and profit for each day with sales."""
    return aggregate_sales(
        star, ["date_sk"], ["net_sales", "profit"], IN_CALENDAR
    ).select(
        "date_sk",
        key_to_date(F.col("date_sk")).alias("full_date"),
        "total_orders",
        F.col("net_sales").alias("total_revenue"),
        F.col("profit").alias("total_profit"),
    )


def roll_up_days(daily: DataFrame, parts: Sequence[str]) -> DataFrame:
    """Roll up the daily summary by date parts. Order counts are additive, as each order has one date."""
    with_date_parts_df = daily.withColumns(
        {part: CALENDAR_ATTRIBUTES[part](F.col("full_date")) for part in parts}
    )
    return sum_by(with_date_parts_df, parts, SALES_METRICS)


def product_sales(star: Star) -> DataFrame:
    """Return units sold and revenue for each known product with sales."""
    sales_df = star.rows("fact_sales", ["product_sk", "quantity", "net_sales"])
    product_columns = ["product_id", "sku", "collection"]
    return (
        sum_by(sales_df, ["product_sk"], ["quantity", "net_sales"])
        .join(star.members("dim_product", product_columns), "product_sk")
        .selectExpr(
            *product_columns, "quantity AS units_sold", "net_sales AS total_revenue"
        )
    )


def collection_sales(products: DataFrame) -> DataFrame:
    """Sum the revenue from `product_sales` by collection."""
    return sum_by(products, ["collection"], ["total_revenue"])


def lifetime_value(star: Star, buyer: str = ACCOUNT) -> DataFrame:
    """Return order count and revenue by buyer and loyalty tier."""
    group_keys = [buyer, "loyalty_tier"]
    accounts_df = (
        aggregate_sales(star, ["customer_sk"], ["net_sales"])
        .join(
            star.members("dim_customer", group_keys).dropna(subset=buyer), "customer_sk"
        )
        .selectExpr(
            *group_keys,
            "total_orders AS total_purchases",
            "net_sales AS lifetime_value",
        )
    )
    if buyer == ACCOUNT:
        return accounts_df
    return sum_by(accounts_df, group_keys, ["total_purchases", "lifetime_value"])


def region_sales(star: Star) -> DataFrame:
    """Return order count and revenue by the state of the seller's zip code.

    An order may be counted in multiple states.
    """
    origin_filter = Slicers(origin_zip=NOT_BLANK)
    return aggregate_sales(
        star, ["origin_state"], ["net_sales"], origin_filter
    ).selectExpr("origin_state AS state", "total_orders", "net_sales AS total_revenue")


def inventory_health(star: Star) -> DataFrame:
    """Return the stock status of each inventory record in the latest snapshot."""
    inventory_df = latest_stock(
        star, ["inventory_id", "warehouse_id", "product_id", "closing_stock"]
    )
    status = low_stock_status(F.col("closing_stock"), LOW_STOCK_THRESHOLD)
    return inventory_df.withColumn("stock_status", status)


def shipping_performance(star: Star) -> DataFrame:
    """Return average delivery days and the number of late order lines per carrier."""
    shipments_df = star.rows(
        "fact_shipping", ["carrier", "actual_days", "late_delivery"]
    )
    avg_days = decimal_ratio(F.sum("actual_days"), F.count("actual_days"), AMOUNT)
    return shipments_df.groupBy("carrier").agg(
        avg_days.alias("avg_delivery_days"),
        F.count_if("late_delivery").alias("late_deliveries"),
    )


def marketing_roi(star: Star) -> DataFrame:
    """Return each campaign's stored spend and revenue, and the ratio of revenue to spend.

    Spend is stored per day while revenue covers the whole campaign, so this `roas` is overstated by
    a factor of the campaign's duration. See `analytics.marketing.compute_campaign_kpis` for true ROAS.
    """
    campaigns_df = star.rows("fact_marketing", ["campaign_id", "spend", "revenue"])
    spend = F.col("spend")
    roas = F.when(spend > 0, decimal_ratio(F.col("revenue"), spend)).otherwise(0)
    return sum_by(campaigns_df, ["campaign_id"], ["spend", "revenue"]).withColumn(
        "roas", roas
    )


def return_analysis(star: Star) -> DataFrame:
    """Aggregate returned order lines and refunds by product. Unknown products share a null-ID row."""
    measures = [ROW_COUNT, "refund_amount"]
    totals_df = sum_by(
        star.rows("fact_returns", ["product_sk", *measures]), ["product_sk"], measures
    )
    joined_df = totals_df.join(
        star.members("dim_product", ["product_id"]), "product_sk", "left"
    )
    return sum_by(joined_df, ["product_id"], measures).withColumnRenamed(
        ROW_COUNT, "total_returns"
    )
