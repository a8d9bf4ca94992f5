"""Streaming queries that process all available Parquet source files and then stop.

Tables and checkpoints are stored in `output_dir`, so subsequent calls process only new files.
If `output_dir` is omitted, each call reprocesses all files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.incremental import IncrementalSummary
from tillhouse.plans.product_dimension import ProductDimension
from tillhouse.sources.tables import Sources
from tillhouse.streaming.arrivals import start_merge_stream, read_source_stream
from tillhouse.streaming.review_matches import ReviewMatches, union_streams
from tillhouse.streaming.sales import SalesTable
from tillhouse.streaming.stock_alerts import StockAlerts
from tillhouse.workspace import create_scratch_folder


def stream_sales_fact_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load incoming order lines exactly once, dropping duplicates and quarantining orphan records."""
    folder = output_dir or create_scratch_folder(spark, "sales")
    sales = SalesTable(Sources(spark, data_dir), folder)
    start_merge_stream(
        read_source_stream(spark, data_dir, "order_items"), sales.merge, folder
    ).awaitTermination()
    return sales.rows()


def stream_daily_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally aggregate units, orders and revenue by day and collection from order lines."""
    folder = output_dir or create_scratch_folder(spark, "summary")
    summary = IncrementalSummary(Sources(spark, data_dir), folder, by=["collection"])
    start_merge_stream(
        read_source_stream(spark, data_dir, "order_items"), summary.merge, folder
    ).awaitTermination()
    return summary.rows().drop("total_profit", "last_batch")


def stream_product_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert changes into the product dimension, handling late, duplicate and out-of-order events."""
    folder = output_dir or create_scratch_folder(spark, "products")
    dimension = ProductDimension(Sources(spark, data_dir), folder)
    changes_df = read_source_stream(spark, data_dir, "product_changes")
    start_merge_stream(
        changes_df, lambda batch_df, _: dimension.merge(batch_df), folder
    ).awaitTermination()
    return dimension.products().select(
        "product_id",
        "product_sk",
        "sku",
        "brand",
        "collection",
        "supplier",
        "cost_price",
        "mrp",
        "product_status",
        "last_change_id",
    )


def stream_stock_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Raise an alert when a snapshot shows a product entering or leaving reorder or stock-out status."""
    folder = output_dir or create_scratch_folder(spark, "alerts")
    alerts = StockAlerts(spark, folder)
    snapshots_df = read_source_stream(spark, data_dir, "inventory_snapshots")
    start_merge_stream(snapshots_df, alerts.merge, folder).awaitTermination()
    return alerts.alerts()


def stream_order_review_match(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join the review and order streams, matching reviews submitted within 30 days of purchase."""
    folder = output_dir or create_scratch_folder(spark, "matches")
    matches = ReviewMatches(spark, folder)
    streams = (
        read_source_stream(spark, data_dir, name)
        for name in ("shop_orders", "order_reviews")
    )
    start_merge_stream(
        union_streams(*streams), matches.merge, folder
    ).awaitTermination()
    return matches.rows()
