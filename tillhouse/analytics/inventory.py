"""Inventory analytics: ledger reconciliation, turnover, days of cover and fill rate."""

from __future__ import annotations

from calendar import monthrange
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.labels import reorder_status
from tillhouse.functions.money import null_to_zero, ratio, stock_value
from tillhouse.operators.grouping import last_per_key, union_by_name, sum_by
from tillhouse.settings import Period
from tillhouse.sources.tables import Sources
from tillhouse.star import staging

# product_id comes first because sorts are fastest with a high-cardinality leading key.
SNAPSHOT_KEY = ("product_id", "warehouse_id", "snapshot_date")

SALES_VELOCITY_DAYS = 90

# Allocated units are fractional. Digits beyond this precision depend on summation order.
_DECIMAL_PLACES = 6


def deduplicate_snapshots(snapshots: DataFrame, *columns: str) -> DataFrame:
    """Keep the snapshot with the highest `inventory_id` per warehouse, product and date."""
    valid_snapshots = snapshots.select(*SNAPSHOT_KEY, "inventory_id", *columns).dropna(
        subset=SNAPSHOT_KEY
    )
    return last_per_key(valid_snapshots, SNAPSHOT_KEY, ["inventory_id"])


def reconcile_ledger(sources: Sources) -> DataFrame:
    """Adjust each snapshot so that opening + received = closing + sold + damaged, and value the stock.

    Opening stock is adjusted first and floored at zero; any remainder is deducted from received stock.
    """
    closing = _as_bigint("closing_stock")
    reported_received = _as_bigint("received_stock")
    outflow = closing + _as_bigint("sold_stock") + _as_bigint("damaged_stock")
    opening = F.when(outflow < reported_received, 0).otherwise(
        outflow - reported_received
    )
    received = outflow - opening
    is_unchanged = opening.eqNullSafe(F.col("opening_stock")) & (
        received == reported_received
    )
    costs = sources["product_master"].select("product_id", "cost_price")
    return (
        sources["inventory_snapshots"]
        .join(costs, "product_id", "left")
        .select(
            "inventory_id",
            opening.alias("opening_stock"),
            received.alias("received_stock"),
            (opening.isNotNull() & ~is_unchanged).alias("adjusted"),
            stock_value(F.col("closing_stock"), F.col("cost_price")).alias(
                "inventory_value"
            ),
            reorder_status(closing, F.col("reorder_level")).alias("stock_status"),
        )
    )


def turnover(sources: Sources) -> DataFrame:
    """Compute stockout rate and turnover (units sold / average stock) per warehouse and snapshot date."""
    sold = _as_bigint("sold_stock")
    opening_plus_closing = _as_bigint("opening_stock") + _as_bigint("closing_stock")
    is_complete = sold.isNotNull() & opening_plus_closing.isNotNull()
    sold_total, stock_total = (
        F.sum(F.when(is_complete, units)) for units in (sold, opening_plus_closing)
    )
    return (
        sources["inventory_snapshots"]
        .filter(F.col("snapshot_date").isNotNull())
        .groupBy("warehouse_id", "snapshot_date")
        .agg(
            F.count("*").alias("stock_counts"),
            ratio(F.count_if(F.col("closing_stock") == 0), F.count("*")).alias(
                "stock_out_rate"
            ),
            ratio(2 * sold_total, stock_total).alias("turnover"),
        )
    )


def days_of_cover(sources: Sources) -> DataFrame:
    """Compute days of cover per product and snapshot date from trailing 90-day sales velocity.

    Stock and sales are unioned and aggregated to at most one row per product and day. This replaces
    a range join with a rolling sum and avoids data skew from best-selling products.
    """
    snapshots = deduplicate_snapshots(
        sources["inventory_snapshots"], "closing_stock"
    ).selectExpr("product_id", "snapshot_date AS day", "closing_stock", "1 AS counts")
    snapshot_period = _get_snapshot_period(sources)
    lookback_start = date.fromordinal(
        max(snapshot_period.first.toordinal() - SALES_VELOCITY_DAYS, 1)
    )
    sales = _get_units_sold(sources, Period(lookback_start, snapshot_period.last))
    metric_columns = ["closing_stock", "counts", "quantity"]
    daily_totals = sum_by(
        union_by_name([snapshots, sales]), ["product_id", "day"], metric_columns
    )

    rolling_window = (
        Window.partitionBy("product_id")
        .orderBy(F.unix_date("day"))
        .rangeBetween(1 - SALES_VELOCITY_DAYS, 0)
    )
    return (
        daily_totals.withColumn(
            "units_90d", null_to_zero(F.sum("quantity").over(rolling_window))
        )
        .filter("counts > 0")
        .select(
            "product_id",
            F.col("day").alias("snapshot_date"),
            "closing_stock",
            "units_90d",
            ratio(
                SALES_VELOCITY_DAYS * F.col("closing_stock"), F.col("units_90d")
            ).alias("days_of_cover"),
        )
    )


def compute_fill_rates(sources: Sources) -> DataFrame:
    """Compute the monthly share of ordered units that each warehouse could fill from stock.

    Each order line is assigned to its latest routed warehouse. Unrouted lines are allocated across
    warehouses with a snapshot of the product that month, in proportion to ERP-reported sales, or evenly
    if none sold any. If there is no snapshot, they are reported under a null `warehouse_id`.

    Available supply is opening + received - damaged stock, falling back to closing + sold stock if
    opening or received stock is null. Demand with unknown supply is reported as
    `unknown_stock_units` and excluded from the fill rate.
    """
    metric_columns = ["ordered", "supply", "weight"]
    supply_demand = union_by_name(
        [_compute_monthly_supply(sources), _compute_monthly_demand(sources)]
    )
    supply_demand = sum_by(
        supply_demand, ["product_id", "month_start", "warehouse_id"], metric_columns
    )

    product_window = Window.partitionBy("product_id", "month_start")
    is_unrouted = F.isnull("warehouse_id")
    weight = F.col("weight")
    warehouse_count = F.count(weight).over(product_window)
    share = F.coalesce(
        ratio(weight, F.sum(weight).over(product_window)),
        ratio(weight.isNotNull(), warehouse_count),
    )
    unrouted_demand = F.sum(F.when(is_unrouted, F.col("ordered"))).over(product_window)
    direct_demand = F.when(~is_unrouted | (warehouse_count == 0), F.col("ordered"))

    demand = F.col("demand")
    is_supply_known = F.isnotnull("supply")
    served_units = F.sum(F.when(is_supply_known, F.least(demand, "supply")))
    return (
        supply_demand.withColumn(
            "demand",
            null_to_zero(direct_demand) + null_to_zero(unrouted_demand * share),
        )
        .filter(demand > 0)
        .groupBy("warehouse_id", "month_start")
        .agg(
            F.count("*").alias("products_ordered"),
            F.count_if(F.round(demand, _DECIMAL_PLACES) > F.col("supply")).alias(
                "products_short"
            ),
            F.round(F.sum(demand), _DECIMAL_PLACES).alias("demand_units"),
            F.round(
                null_to_zero(F.sum(F.when(~is_supply_known, demand))), _DECIMAL_PLACES
            ).alias("unknown_stock_units"),
            F.round(served_units, _DECIMAL_PLACES).alias("served_units"),
            F.round(
                ratio(served_units, F.sum(F.when(is_supply_known, demand))),
                _DECIMAL_PLACES,
            ).alias("fill_rate"),
        )
    )


def _compute_monthly_supply(sources: Sources) -> DataFrame:
    """Return supply and allocation `weight` per warehouse and product from each month's latest snapshot."""
    stock_columns = [
        "opening_stock",
        "received_stock",
        "sold_stock",
        "damaged_stock",
        "closing_stock",
    ]
    supply = F.coalesce(
        _as_bigint("opening_stock")
        + _as_bigint("received_stock")
        - null_to_zero("damaged_stock"),
        _as_bigint("closing_stock") + null_to_zero("sold_stock"),
    )
    snapshots = sources["inventory_snapshots"].dropna(subset=SNAPSHOT_KEY)
    return last_per_key(
        snapshots.select(
            *SNAPSHOT_KEY, "inventory_id", *stock_columns, _month_start("snapshot_date")
        ),
        ["product_id", "warehouse_id", "month_start"],
        ["snapshot_date", "inventory_id"],
    ).select(
        "warehouse_id",
        "product_id",
        "month_start",
        F.when(supply < 0, 0).otherwise(supply).alias("supply"),
        F.greatest("sold_stock", F.lit(0)).alias("weight"),
    )


def _compute_monthly_demand(sources: Sources) -> DataFrame:
    """Sum units `ordered` by product, warehouse and month, from the first snapshot month to the last."""
    snapshot_period = _get_snapshot_period(sources)
    last_day = monthrange(snapshot_period.last.year, snapshot_period.last.month)[1]
    sales = _get_units_sold(
        sources,
        Period(
            snapshot_period.first.replace(day=1),
            snapshot_period.last.replace(day=last_day),
        ),
    )
    line_keys = ["order_id", "order_item_id"]
    routed_sales = sales.join(
        last_per_key(sources["line_routings"], line_keys, ["routing_id"]),
        line_keys,
        "left",
    )
    grouped = routed_sales.groupBy("product_id", "warehouse_id", _month_start("day"))
    return grouped.agg(F.sum("quantity").alias("ordered"))


def _as_bigint(column: str) -> Column:
    return F.col(column).cast("bigint")


def _month_start(column: str) -> Column:
    return F.trunc(column, "month").alias("month_start")


def _get_snapshot_period(sources: Sources) -> Period:
    """Return the date range of the snapshots, or an empty period if there are none."""
    date_range = sources["inventory_snapshots"].agg(
        F.min("snapshot_date"), F.max("snapshot_date")
    )
    min_date, max_date = date_range.first()
    calendar = sources.settings.calendar
    return (
        Period(min_date, max_date)
        if min_date
        else Period(calendar.last, calendar.first)
    )


def _get_units_sold(sources: Sources, period: Period) -> DataFrame:
    lines = staging.lines(sources).join(staging.orders(sources, period), "order_id")
    return lines.selectExpr(
        "order_id", "order_item_id", "product_id", "sale_date AS day", "quantity"
    )
