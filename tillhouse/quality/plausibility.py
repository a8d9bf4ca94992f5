"""Plausibility checks for values that load but violate business rules. Clean data returns no rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.analytics.inventory import deduplicate_snapshots
from tillhouse.functions.dates import elapsed_hours, month_index
from tillhouse.operators.joins import null_safe_join
from tillhouse.operators.quantiles import median_by
from tillhouse.sources.tables import Sources

OUTLIER_FACTOR = 10

# Order lifecycle timestamps, in their required chronological order.
ORDER_STEPS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
)


def find_price_outliers(sources: Sources, factor: int = OUTLIER_FACTOR) -> DataFrame:
    """Return lines whose price is non-positive or at least `factor` times above or below the median.

    The median is computed per product over positive prices. Prices and medians are in the shop's currency.
    """
    price = F.col("price")
    items = sources["order_items"].select(
        "order_id", "order_item_id", "product_id", "price"
    )
    price_counts = (
        items.filter((price > 0) & F.isnotnull("product_id"))
        .groupBy("product_id", "price")
        .count()
    )
    medians = median_by(price_counts, ["product_id"], "price", "median_price")
    median = F.col("median_price").cast("decimal(12,3)")
    finding = (
        F.when(price <= 0, "not_positive")
        .when(price >= median * factor, "too_high")
        .when(price * factor <= median, "too_low")
    )
    classified_items = null_safe_join(
        items, medians, ["product_id"], "left"
    ).withColumn("finding", finding)
    return classified_items.dropna(subset="finding").distinct()


def find_out_of_order_steps(sources: Sources) -> DataFrame:
    """Return order steps timestamped before a preceding step, with the difference in hours."""
    steps = (
        F.struct(
            F.lit(step).alias("step"),
            elapsed_hours(
                F.col(step), F.array_max(F.array(*ORDER_STEPS[:index]))
            ).alias("hours_early"),
        )
        for index, step in enumerate(ORDER_STEPS[1:], start=1)
    )
    return (
        sources["shop_orders"]
        .select("order_id", F.inline(F.array(*steps)))
        .filter("hours_early > 0")
    )


def find_stock_discontinuities(sources: Sources) -> DataFrame:
    """Return snapshots that skip a month or whose opening stock differs from the prior closing stock.

    Snapshots are compared per warehouse and product. Stock may have changed during missing months,
    so only the gap is reported in that case.
    """
    window = Window.partitionBy("product_id", "warehouse_id").orderBy("snapshot_date")
    previous_date = F.lag("snapshot_date").over(window)
    missing_months = (
        month_index(F.col("snapshot_date")) - month_index(previous_date) - 1
    )
    stock_delta = F.col("opening_stock").cast("bigint") - F.lag("closing_stock").over(
        window
    )
    snapshots = deduplicate_snapshots(
        sources["inventory_snapshots"], "opening_stock", "closing_stock"
    )
    return snapshots.select(
        "warehouse_id",
        "product_id",
        "snapshot_date",
        previous_date.alias("previous_date"),
        missing_months.alias("missing_months"),
        F.when(missing_months == 0, stock_delta).alias("unexplained_units"),
    ).filter("missing_months > 0 OR unexplained_units != 0")
