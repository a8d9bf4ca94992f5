"""Customer retention and cohort analysis.

Orders are first aggregated by buyer and month. This bounds the rows per buyer by the number of
calendar months, so a hot key such as a shared guest account with millions of orders causes no
downstream skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import (
    date_to_key,
    month_index,
    date_to_month_index,
    split_month_index,
)
from tillhouse.functions.money import ratio
from tillhouse.star.model import Star
from tillhouse.star.slicers import IN_CALENDAR

ACCOUNT = "customer_id"
PERSON = "customer_unique_id"

_WORD_BITS = 64


def monthly_retention(star: Star, buyer: str = ACCOUNT) -> DataFrame:
    """Count new and returning buyers for each month with sales.

    A buyer is new on their first purchase date and returning on any later date, so they can count as
    both in the same month. Orders with a null buyer count as neither.
    """
    order_date = F.col("full_date")
    monthly_activity = (
        star.order_totals([buyer, "full_date"], slicers=IN_CALENDAR)
        .groupBy(buyer, month_index(order_date).alias("period"))
        .agg(F.min(order_date).alias("earliest"), F.max(order_date).alias("latest"))
        .withColumn("first_day", F.min("earliest").over(Window.partitionBy(buyer)))
    )
    has_buyer = F.col(buyer).isNotNull()
    first_order_date = F.col("first_day")
    return monthly_activity.groupBy(*split_month_index(F.col("period"))).agg(
        F.count_if(has_buyer & (F.col("earliest") == first_order_date)).alias(
            "new_customers"
        ),
        F.count_if(has_buyer & (F.col("latest") > first_order_date)).alias(
            "returning_customers"
        ),
    )


def activity_matrix(star: Star, buyer: str = ACCOUNT) -> DataFrame:
    """Count how many of each month's buyers also purchased in each earlier and later month.

    Buyers with an undated order or an order before the calendar start are excluded.

    A self-join on active months would produce every pair of months for every buyer. Instead, each
    buyer's active months are encoded as a bitmask, buyers are counted per distinct mask, and the
    counts are summed per bit within each cohort.
    """
    start_month = date_to_month_index(star.calendar.first)
    month_offsets = range(date_to_month_index(star.calendar.last) - start_month + 1)
    word_indices = range(month_offsets[-1] // _WORD_BITS + 1)

    def build_mask_expr(word: int) -> str:
        bit_expr = f"shiftleft(1L, month_index % {_WORD_BITS})"
        return f"bit_or(if(month_index div {_WORD_BITS} = {word}, {bit_expr}, 0L)) AS word_{word}"

    def build_active_expr(month: int) -> str:
        return f"getbit(word_{month // _WORD_BITS}, {month % _WORD_BITS})"

    mask_counts = (
        star.order_totals([buyer, "date_sk", "full_date"])
        .dropna(subset=buyer)
        .withColumn("month_index", month_index(F.col("full_date")) - start_month)
        .groupBy(buyer)
        .agg(
            F.min("date_sk").alias("first_day"),
            *(F.expr(build_mask_expr(word)) for word in word_indices),
        )
        .filter(F.col("first_day") >= date_to_key(star.calendar.first))
        .groupBy(*(f"word_{word}" for word in word_indices))
        .agg(F.count("*").alias("buyers"))
    )
    flags_sql = ", ".join(map(build_active_expr, month_offsets))
    sums_sql = ", ".join(
        f"sum(buyers * {build_active_expr(month)})" for month in month_offsets
    )
    return (
        mask_counts.selectExpr(
            "*", f"posexplode(array({flags_sql})) AS (cohort, is_member)"
        )
        .filter("is_member = 1")
        .groupBy("cohort")
        .agg(F.expr(f"array({sums_sql}) AS retained"))
        .select(
            "cohort",
            F.posexplode("retained").alias("month_index", "retained_customers"),
        )
        .filter("retained_customers > 0")
        .select(
            *split_month_index(F.col("cohort") + start_month, "cohort_"),
            (F.col("month_index") - F.col("cohort")).alias("months_since"),
            "retained_customers",
        )
    )


def retention_triangle(star: Star, buyer: str = PERSON) -> DataFrame:
    """Return the monthly retention rate for each first-purchase cohort."""
    period = F.col("period")
    cohort = F.col("cohort")
    retained = F.col("retained_customers")
    cohort_counts = (
        star.order_totals([buyer, "full_date"], slicers=IN_CALENDAR)
        .dropna(subset=buyer)
        .select(buyer, month_index(F.col("full_date")).alias("period"))
        .distinct()
        .withColumn("cohort", F.min(period).over(Window.partitionBy(buyer)))
        .groupBy(cohort, (period - cohort).alias("months_since"))
        .agg(F.count("*").alias("retained_customers"))
    )
    # Every member purchases in the cohort's first month, so the maximum count is the cohort size.
    cohort_size = F.max(retained).over(Window.partitionBy(cohort))
    return cohort_counts.select(
        *split_month_index(cohort, "cohort_"),
        "months_since",
        retained,
        cohort_size.alias("cohort_size"),
        ratio(retained, cohort_size).alias("retention_rate"),
    )
