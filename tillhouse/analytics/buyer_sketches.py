"""Approximate distinct buyer counts using HyperLogLog sketches, which are mergeable unlike exact counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.star.model import Star
from tillhouse.star.slicers import IN_CALENDAR

# 2**13 registers: up to about 8 KiB per sketch, with a standard error of about 1.2%.
REGISTER_BITS = 13


def build_monthly_sketches(star: Star) -> DataFrame:
    """Return units sold to known customers and an HLL `sketch` of their IDs, by category and month."""
    group_keys = ["category", "year", "month"]
    lines = star.rows(
        "fact_sales", [*group_keys, "customer_id", "quantity"], IN_CALENDAR
    )
    return (
        lines.filter(F.col("customer_id").isNotNull())
        .groupBy(*group_keys)
        .agg(
            F.sum("quantity").alias("units"),
            F.hll_sketch_agg("customer_id", REGISTER_BITS).alias("sketch"),
        )
    )


def estimate_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per category by month, by year (null month) and overall (null year and month)."""
    grouping_sets = [["category", "year", "month"], ["category", "year"], ["category"]]
    merged = sketches.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        F.sum("units").alias("units"), F.hll_union_agg("sketch").alias("sketch")
    )
    # An unmerged sketch's estimate depends on update order. Union it with itself so that
    # the estimate depends only on the set of customer IDs.
    estimate = F.hll_sketch_estimate(F.hll_union("sketch", "sketch"))
    return merged.withColumn("approx_customers", estimate).drop("sketch")
