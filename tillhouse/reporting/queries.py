"""Views and summary tables computed directly from a directory of Parquet sources.

Summary tables are written to `output_dir`. If it is omitted, they go to temporary storage that
lasts for the lifetime of the Spark application.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.grouping import union_by_name
from tillhouse.operators.profile import row_counts
from tillhouse.reporting import refresh, retention
from tillhouse.reporting.summaries import SALES_METRICS
from tillhouse.reporting.views import register_view
from tillhouse.sources.warehouse import Warehouse
from tillhouse.star.model import load_source_star
from tillhouse.workspace import scratch_scope


def executive_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return `vw_executive_daily`: daily revenue, profit, orders and units."""
    return register_view(load_source_star(spark, data_dir), "vw_executive_daily")


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales and mean margin by sku, brand and collection, also as `vw_product_performance`."""
    return register_view(load_source_star(spark, data_dir), "vw_product_performance")


def inventory_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return `vw_inventory_risk`: the latest inventory value and stock status."""
    return register_view(load_source_star(spark, data_dir), "vw_inventory_risk")


def customer_profile_value(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Register and return `vw_customer_profile_value`: actual and expected value per buyer.

    Also refreshes `mv_customer_ltv`.
    """
    star = load_source_star(spark, data_dir).with_order_totals(
        ["customer_sk"], ["net_sales"]
    )
    refresh.refresh_summaries(star, Warehouse(spark, output_dir), ["mv_customer_ltv"])
    return register_view(star, "vw_customer_profile_value")


def sales_by_period(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh the daily, monthly and yearly sales summaries and return their union."""
    grains = {
        "mv_sales_daily": ("day", "full_date"),
        "mv_sales_monthly": ("month", "make_date(year, month, 1)"),
        "mv_sales_yearly": ("year", "make_date(year, 1, 1)"),
    }
    tables = refresh.refresh_summaries(
        load_source_star(spark, data_dir), Warehouse(spark, output_dir), [*grains]
    )
    return union_by_name(
        tables[name].selectExpr(
            f"'{grain}' AS grain", f"{start_expr} AS period_start", *SALES_METRICS
        )
        for name, (grain, start_expr) in grains.items()
    )


def product_sales_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh and return `mv_top_products`: units and revenue for each product with sales."""
    return _refresh_summary("mv_top_products", spark, data_dir, output_dir)


def collection_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh and return `mv_category_sales`: revenue by product collection."""
    return _refresh_summary("mv_category_sales", spark, data_dir, output_dir)


def seller_region_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh and return `mv_region_sales`: orders and revenue by seller state."""
    return _refresh_summary("mv_region_sales", spark, data_dir, output_dir)


def return_analysis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh and return `mv_return_analysis`: returned units and refunds by product."""
    return _refresh_summary("mv_return_analysis", spark, data_dir, output_dir)


def shipping_performance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh and return `mv_shipping_performance`: mean delivery days and late lines by carrier."""
    return _refresh_summary("mv_shipping_performance", spark, data_dir, output_dir)


def marketing_roi(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh and return `mv_marketing_roi`: single-day spend versus total revenue per campaign."""
    return _refresh_summary("mv_marketing_roi", spark, data_dir, output_dir)


def inventory_health(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh and return `mv_inventory_health`: the stock status of each row in the latest snapshot."""
    return _refresh_summary("mv_inventory_health", spark, data_dir, output_dir)


def customer_retention_monthly(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh and return `mv_customer_retention`: new and returning accounts by month."""
    return _refresh_summary("mv_customer_retention", spark, data_dir, output_dir)


def cohort_activity_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh and return `mv_cohort_analysis`: the number of buyers active in each pair of months."""
    return _refresh_summary("mv_cohort_analysis", spark, data_dir, output_dir)


def cohort_retention_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention by first-purchase month, tracking unique customers across their accounts."""
    return retention.retention_triangle(load_source_star(spark, data_dir))


def reporting_layer_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Refresh all thirteen summary tables and return their row counts."""
    warehouse = Warehouse(spark, output_dir)
    with scratch_scope(spark):
        star = load_source_star(spark, data_dir).with_extract(
            "fact_sales", refresh.SALES_COLUMNS
        )
        return row_counts(refresh.refresh_reporting_layer(star, warehouse))


def _refresh_summary(
    name: str, spark: SparkSession, data_dir: str, output_dir: str | None
) -> DataFrame:
    return refresh.refresh_summaries(
        load_source_star(spark, data_dir), Warehouse(spark, output_dir), [name]
    )[name]
