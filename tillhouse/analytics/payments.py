"""Payment analytics: payment method mix and reconciliation against billed amounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.columns import TOTAL
from tillhouse.functions.money import null_to_zero, ratio
from tillhouse.operators.grouping import union_by_name, sum_by
from tillhouse.sources.tables import Sources
from tillhouse.star import staging
from tillhouse.star.model import Star
from tillhouse.star.slicers import IN_CALENDAR


def reconcile_payments(sources: Sources) -> DataFrame:
    """Reconcile each order's net sales and freight with its payments. Duplicate rows show as differences."""
    charge = null_to_zero("net_sales") + null_to_zero("freight_cost")
    entries = union_by_name(
        [
            staging.lines(sources).select("order_id", charge.alias("billed")),
            staging.payments(sources).select(
                "order_id", null_to_zero("payment_value").alias("paid")
            ),
        ]
    )
    # `billed` is null only if the order has no lines, and `paid` only if it has no payments.
    totals = sum_by(entries, ["order_id"], ["billed", "paid"])
    difference = (null_to_zero("paid") - null_to_zero("billed")).cast(TOTAL)
    outcome = (
        F.when(F.isnull("billed"), "no_lines")
        .when(F.isnull("paid"), "no_payment")
        .when(difference > 0, "overpaid")
        .when(difference < 0, "underpaid")
        .otherwise("matched")
    )
    return (
        sources["shop_orders"]
        .join(totals, "order_id", "left")
        .select(
            "order_id",
            null_to_zero("billed").alias("billed"),
            null_to_zero("paid").alias("paid"),
            difference.alias("difference"),
            outcome.alias("outcome"),
        )
    )


def compute_payment_method_mix(star: Star) -> DataFrame:
    """Compute payment totals, share of annual value and average installments by year and payment method."""
    columns = ["year", "payment_method", "payment_value", "installments"]
    value = F.col("payment_value")
    installments = F.col("installments")
    method_totals = (
        star.rows("fact_payments", columns, IN_CALENDAR)
        .groupBy("year", "payment_method")
        .agg(
            F.count("*").alias("payments"),
            F.avg(F.when(installments > 0, installments)).alias("avg_installments"),
            F.sum(value).cast(TOTAL).alias("payment_value"),
        )
    )
    return method_totals.withColumn(
        "value_share", ratio(value, F.sum(value).over(Window.partitionBy("year")))
    )
