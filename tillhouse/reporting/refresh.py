"""Full refresh of the summary tables. The job can run from any scheduler, typically nightly."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.parallel import run_parallel
from tillhouse.reporting import retention, summaries
from tillhouse.sources.warehouse import Warehouse
from tillhouse.star.model import Star
from tillhouse.workspace import scratch_scope

# Summaries computed directly from the star schema.
SUMMARIES = {
    "mv_sales_daily": summaries.sales_daily,
    "mv_cohort_analysis": retention.activity_matrix,
    "mv_customer_retention": retention.monthly_retention,
    "mv_customer_ltv": summaries.lifetime_value,
    "mv_region_sales": summaries.region_sales,
    "mv_top_products": summaries.product_sales,
    "mv_return_analysis": summaries.return_analysis,
    "mv_shipping_performance": summaries.shipping_performance,
    "mv_inventory_health": summaries.inventory_health,
    "mv_marketing_roi": summaries.marketing_roi,
}

# Rollups are aggregated from a base summary, so they always reconcile with it.
ROLL_UPS = {
    "mv_sales_monthly": (
        "mv_sales_daily",
        partial(summaries.roll_up_days, parts=("year", "month")),
    ),
    "mv_sales_yearly": (
        "mv_sales_daily",
        partial(summaries.roll_up_days, parts=("year",)),
    ),
    "mv_category_sales": ("mv_top_products", summaries.collection_sales),
}

ALL_SUMMARIES = (*SUMMARIES, *ROLL_UPS)

# The `fact_sales` columns required by the summaries.
SALES_COLUMNS = (
    "order_id",
    "date_sk",
    "customer_sk",
    "product_sk",
    "geography_sk",
    "quantity",
    "net_sales",
    "profit",
)


def refresh_summaries(
    star: Star, warehouse: Warehouse, names: Sequence[str]
) -> dict[str, DataFrame]:
    """Overwrite the named summaries and return the stored tables.

    A failure in any table fails the job. Each table is fully overwritten, so an interrupted job can
    be recovered by rerunning it.
    """
    base_names = [name for name in names if name not in ROLL_UPS]
    base_tables = run_parallel(
        star.spark,
        base_names,
        lambda name: warehouse.write(name, SUMMARIES[name](star)),
    )

    def refresh_rollup(name: str) -> DataFrame:
        base, aggregate = ROLL_UPS[name]
        return warehouse.write(
            name,
            aggregate(
                base_tables[base] if base in base_tables else SUMMARIES[base](star)
            ),
        )

    return {
        **base_tables,
        **run_parallel(
            star.spark, [name for name in names if name in ROLL_UPS], refresh_rollup
        ),
    }


def refresh_reporting_layer(star: Star, warehouse: Warehouse) -> dict[str, DataFrame]:
    """Refresh all thirteen summaries. Those that count orders share one order-level aggregation."""
    with scratch_scope(star.spark):
        star_with_totals = star.with_order_totals(
            ["customer_sk", "customer_id"], ["net_sales", "profit"]
        )
        return refresh_summaries(star_with_totals, warehouse, ALL_SUMMARIES)
