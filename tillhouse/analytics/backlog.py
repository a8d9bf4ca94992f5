"""End-of-day backlog of open, unshipped and overdue orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.columns import TOTAL
from tillhouse.functions.dates import shift_years
from tillhouse.functions.money import null_to_zero
from tillhouse.operators.grouping import sum_by
from tillhouse.sources.tables import Sources
from tillhouse.star import staging

_COUNT_COLUMNS = ("open_orders", "unshipped_orders", "overdue_orders")


def compute_daily_backlog(sources: Sources) -> DataFrame:
    """Compute the backlog by day and customer state, omitting days when a state has no open orders.

    To avoid exploding each order into one row per open day, emit +1 at the start of each status
    interval and -1 at its end, then take a running sum partitioned by state.
    """
    calendar = sources.settings.calendar
    exclusive_end = F.date_add(F.lit(calendar.last), 1)

    def to_reporting_date(column: str) -> Column:
        return shift_years(F.col(column).cast("date"), sources.settings.year_shift)

    open_date = F.greatest(
        to_reporting_date("order_purchase_timestamp"), F.lit(calendar.first)
    )
    close_date = F.least(
        to_reporting_date("order_delivered_customer_date"), exclusive_end
    )
    overdue_date = F.coalesce(
        F.date_add(to_reporting_date("order_estimated_delivery_date"), 1), exclusive_end
    )
    intervals = [
        (open_date, close_date),
        (
            open_date,
            F.least(to_reporting_date("order_delivered_carrier_date"), close_date),
        ),
        (F.greatest(open_date, overdue_date), close_date),
    ]
    events = (
        F.when(
            start < end,
            F.struct(
                F.lit(status).alias("spell"),
                day.alias("day"),
                F.lit(sign).alias("sign"),
            ),
        )
        for status, (start, end) in zip(_COUNT_COLUMNS, intervals, strict=True)
        for day, sign in ((start, 1), (end, -1))
    )

    def running_total(status: str, amount: Column) -> Column:
        return null_to_zero(
            F.sum(F.sum(F.when(F.col("spell") == status, amount))).over(state_window)
        )

    state_window = Window.partitionBy("state").orderBy("day")
    sign = F.col("sign")
    return (
        sources["shop_orders"]
        .filter(
            F.isnotnull("order_purchase_timestamp")
            & ~F.col("order_status").eqNullSafe(staging.CANCELED)
        )
        .join(
            sum_by(staging.lines(sources), ["order_id"], ["net_sales"]),
            "order_id",
            "left",
        )
        .join(
            sources["customer_profiles"].select("customer_id", "state"),
            "customer_id",
            "left",
        )
        .select("state", "net_sales", F.inline(F.array_compact(F.array(*events))))
        .groupBy("state", "day")
        .agg(
            *(running_total(status, sign).alias(status) for status in _COUNT_COLUMNS),
            running_total("open_orders", sign * F.col("net_sales"))
            .cast(TOTAL)
            .alias("open_value"),
            F.lead("day").over(state_window).alias("next_step"),
        )
        .filter("open_orders > 0")
        .selectExpr(
            "explode(sequence(day, next_step - 1)) AS full_date",
            "state",
            *_COUNT_COLUMNS,
            "open_value",
        )
    )
