"""Staging layer: convert source rows to the reporting currency and calendar, keeping natural keys.

All row-level business rules are defined here to keep the star schema, reports and streaming jobs
consistent. Spark prunes any columns a caller does not use.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.columns import AMOUNT, PAYMENT, TOTAL, with_defaults
from tillhouse.functions.dates import (
    date_key,
    elapsed_days,
    shift_years,
    in_period_after_shift,
)
from tillhouse.functions.money import convert_currency, decimal_ratio, extended_amount
from tillhouse.functions.reuse import built_once
from tillhouse.operators.grouping import first_per_key
from tillhouse.operators.joins import null_safe_join
from tillhouse.settings import Period
from tillhouse.sources.tables import Sources

DELIVERED = "delivered"
CANCELED = "canceled"
SENTIMENT_PER_STAR = Decimal("0.2")


def orders(sources: Sources, period: Period | None = None) -> DataFrame:
    """Return one row per order, optionally filtered to sale dates in `period`.

    Only the sale date is shifted. Durations are computed from the original source timestamps.
    """
    years = sources.settings.year_shift
    orders_df = sources["shop_orders"]
    if period is not None:
        orders_df = orders_df.filter(_sold_within(period, years))
    return orders_df.select(
        "order_id", "customer_id", "days_to_return", *_order_columns(years)
    )


def lines(sources: Sources) -> DataFrame:
    """Return one row per order line, including orphan records."""
    return with_line_amounts(sources["order_items"], sources)


def with_line_amounts(items_df: DataFrame, sources: Sources) -> DataFrame:
    """Add amount columns in the reporting currency to order items.

    If the `quantity` or `discount` column is missing, it defaults to 1 or 0 respectively.
    """
    items_df = with_defaults(items_df, {"quantity": 1, "discount": 0})
    return items_df.withColumns(_line_amounts(sources.settings.exchange_rate))


def as_returns(df: DataFrame) -> DataFrame:
    """Add the returns fact's amount columns to order lines. Freight is not refunded."""
    return df.withColumns(
        dict.fromkeys(("return_value", "refund_amount"), F.col("net_sales"))
    )


def as_shipments(df: DataFrame) -> DataFrame:
    """Rename order or order line columns to match the shipping fact schema."""
    return df.withColumnsRenamed(
        {"freight_cost": "shipping_cost", "delivery_days": "actual_days"}
    )


def get_first_lines(sources: Sources, *columns: str) -> DataFrame:
    """Return `order_id` and the given columns from each order's lowest-numbered line."""
    items_df = sources["order_items"].select("order_id", "order_item_id", *columns)
    return first_per_key(items_df, ["order_id"], ["order_item_id"]).drop(
        "order_item_id"
    )


def payments(sources: Sources) -> DataFrame:
    """Return one row per payment, including orphan records."""
    payment_value = convert_currency(
        F.col("payment_value"), sources.settings.exchange_rate, PAYMENT
    )
    return sources["order_payments"].select(
        "order_id",
        "payment_sequential",
        F.col("payment_type").alias("payment_method"),
        F.col("payment_installments").alias("installments"),
        payment_value.alias("payment_value"),
    )


def get_first_payment_types(sources: Sources) -> DataFrame:
    """Return each order's first non-null payment type, ordered by `payment_sequential` (nulls last)."""
    payments_df = sources["order_payments"].filter(F.col("payment_type").isNotNull())
    return first_per_key(
        payments_df.select("order_id", "payment_type", "payment_sequential"),
        ["order_id"],
        [F.isnull("payment_sequential"), "payment_sequential"],
    ).drop("payment_sequential")


def reviews(sources: Sources) -> DataFrame:
    """Return one row per review and order. Sentiment is a fixed multiple of the review score."""
    return sources["order_reviews"].select(
        "review_id",
        "order_id",
        "review_score",
        (F.col("review_score") * F.lit(SENTIMENT_PER_STAR))
        .cast(AMOUNT)
        .alias("sentiment_score"),
        F.coalesce(F.length("review_comment_message"), F.lit(0)).alias("review_length"),
    )


def with_first_product(reviews_df: DataFrame, sources: Sources) -> DataFrame:
    """Attribute each review to the `product_id` on the first line of its order."""
    return null_safe_join(
        reviews_df, get_first_lines(sources, "product_id"), ["order_id"], "left"
    )


def stock_counts(sources: Sources) -> DataFrame:
    """Return one row per inventory snapshot, including recounts."""
    return sources["inventory_snapshots"].withColumn(
        "date_sk", date_key(F.col("snapshot_date"))
    )


def campaigns(
    sources: Sources, divide: Callable[[Column, Column], Column] = decimal_ratio
) -> DataFrame:
    """Add a start date key and performance metrics to each campaign row, using `divide` for ratios.

    `spend` is the daily spend, while `revenue` and the ratios cover the whole campaign.
    """
    duration_days = F.datediff("end_date", "start_date")
    total_spend = (F.col("daily_spend") * duration_days).cast(TOTAL)
    clicks = F.col("clicks").cast("bigint")
    conversions = F.col("conversions").cast("bigint")
    revenue = F.col("revenue_generated")
    roas = F.when(total_spend > 0, divide(revenue, total_spend)).when(
        (total_spend <= 0) & revenue.isNotNull(), 0
    )
    cpa = F.when(conversions > 0, divide(total_spend, conversions)).when(
        conversions <= 0, total_spend
    )
    return sources["marketing_campaigns"].withColumns(
        {
            "date_sk": date_key(F.col("start_date")),
            "spend": F.col("daily_spend"),
            "revenue": revenue,
            "days": duration_days,
            "total_spend": total_spend,
            "cpc": divide(total_spend, clicks),
            "ctr": divide(100 * clicks, F.col("impressions")),
            "conversion_rate": divide(100 * conversions, clicks),
            "roas": roas,
            "cpa": cpa,
        }
    )


@built_once
def _sold_within(period: Period, years: int) -> Column:
    return in_period_after_shift(F.col("order_purchase_timestamp"), years, period)


@built_once
def _order_columns(years: int) -> tuple[Column, ...]:
    purchased_at = F.col("order_purchase_timestamp")
    status = F.col("order_status")
    sale_date = shift_years(purchased_at.cast("date"), years)
    delivery_days = elapsed_days(purchased_at, F.col("order_delivered_customer_date"))
    estimated_days = elapsed_days(purchased_at, F.col("order_estimated_delivery_date"))
    return (
        sale_date.alias("sale_date"),
        date_key(sale_date).alias("date_sk"),
        delivery_days.alias("delivery_days"),
        estimated_days.alias("estimated_days"),
        (delivery_days > estimated_days).eqNullSafe(True).alias("late_delivery"),
        status.eqNullSafe(DELIVERED).alias("is_delivered"),
        status.eqNullSafe(CANCELED).alias("is_returned"),
        F.col("return_reason").alias("reason"),
    )


@built_once
def _line_amounts(rate: Decimal) -> dict[str, Column]:
    unit_price = convert_currency(F.col("price"), rate)
    discount = convert_currency(F.col("discount"), rate)
    gross_sales = extended_amount(unit_price, F.col("quantity"))
    return {
        "unit_price": unit_price,
        "discount": discount,
        "freight_cost": convert_currency(F.col("freight_value"), rate),
        "gross_sales": gross_sales,
        "net_sales": F.when(discount == 0, gross_sales).otherwise(
            (gross_sales - discount).cast(AMOUNT)
        ),
    }
