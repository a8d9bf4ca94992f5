"""Entry points that run the warehouse jobs on a directory of Parquet sources.

Output is persisted to `output_dir` and reused by later runs. If it is omitted, the output lasts only
for the lifetime of the Spark application.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import nullcontext
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.grouping import union_by_name
from tillhouse.plans.etl import export_star
from tillhouse.plans.incremental import IncrementalSummary
from tillhouse.plans.load import summarize_load, load_tables, load_warehouse
from tillhouse.plans.product_dimension import ProductDimension
from tillhouse.plans.product_history import ProductHistory
from tillhouse.plans.recost import CostedSales, get_latest_costs
from tillhouse.plans.warehouse_products import (
    merge_products,
    count_product_references,
    rebuild_facts,
)
from tillhouse.reporting.stored_views import view_totals
from tillhouse.sources.completion import is_write_complete
from tillhouse.sources.tables import Sources
from tillhouse.sources.warehouse import Warehouse
from tillhouse.star.dimensions import build_dimensions
from tillhouse.star.facts import build_star, materialize_keyed_orders
from tillhouse.workspace import create_scratch_folder, scratch_scope

# The export dates on which the second and third batches of order lines start.
DELIVERY_STARTS = (date(2019, 1, 1), date(2019, 4, 1))


def warehouse_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str = "retail",
    export_dir: str | None = None,
) -> DataFrame:
    """Load the star schema export into a warehouse and count the loaded and rejected fact rows.

    If `export_dir` is omitted, the star schema is built and exported first.
    """
    warehouse = _get_warehouse(spark, output_dir, database)
    with scratch_scope(spark):
        if export_dir is None:
            export_dir = f"{output_dir or create_scratch_folder(spark, 'load')}/export"
            export_star(spark, build_star(Sources(spark, data_dir)), export_dir)
        load_warehouse(export_dir, warehouse)
    return summarize_load(warehouse)


def warehouse_views_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str = "retail",
) -> DataFrame:
    """Load a warehouse and query its views from another session before and after a product merge."""
    sources = Sources(spark, data_dir)
    warehouse = _get_warehouse(spark, output_dir, database)
    with scratch_scope(spark):
        load_tables(build_star(sources), warehouse)
    stage_totals = {"loaded": view_totals(warehouse)}
    merge_products(warehouse, sources["product_changes"])
    stage_totals["merged"] = view_totals(warehouse)
    return union_by_name(
        df.select(F.lit(stage).alias("stage"), "*")
        for stage, df in stage_totals.items()
    )


def warehouse_rebuild_kept_keys(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: str = "retail",
) -> DataFrame:
    """Merge product changes into the warehouse and rebuild its facts, preserving product surrogate keys.

    An initial load runs only if `output_dir` does not already contain a complete warehouse.
    """
    sources = Sources(spark, data_dir)
    warehouse = _get_warehouse(spark, output_dir, database)
    with scratch_scope(spark):
        orders = None
        if not is_write_complete(spark, warehouse.folder):
            dimensions = build_dimensions(sources)
            orders = materialize_keyed_orders(sources, dimensions)
            with scratch_scope(spark):
                load_tables(build_star(sources, dimensions, orders), warehouse)
        merge_products(warehouse, sources["product_changes"])
        rebuild_facts(warehouse, sources, orders)
    return count_product_references(warehouse)


def product_dimension_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the ERP changes into the product dimension, preserving surrogate keys, and return it."""
    sources = Sources(spark, data_dir)
    dimension = ProductDimension(
        sources, output_dir or create_scratch_folder(spark, "products")
    )
    dimension.merge(sources["product_changes"])
    products_df = dimension.products().drop("category_name", "last_change_id")
    return products_df.select(
        "product_id", *(name for name in products_df.columns if name != "product_id")
    )


def product_dimension_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the ERP changes and return every product version with its validity period."""
    sources = Sources(spark, data_dir)
    history = ProductHistory(
        sources, output_dir or create_scratch_folder(spark, "history")
    )
    history.merge(sources["product_changes"])
    return history.versions()


def sales_recost_after_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Restate the stored sales at the latest product costs and return the impact on profit."""
    sources = Sources(spark, data_dir)
    sales = CostedSales(sources, output_dir or create_scratch_folder(spark, "sales"))
    sales.restate(get_latest_costs(sources["product_changes"]))
    return sales.effect()


def daily_summary_incremental_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    delivery_starts: Sequence[date] = DELIVERY_STARTS,
) -> DataFrame:
    """Build the daily summary incrementally, updating earlier days with late-arriving order lines.

    Lines are split into batches by export date at `delivery_starts`. Null dates go in the last batch.
    """
    sources = Sources(spark, data_dir)
    summary = IncrementalSummary(
        sources, output_dir or create_scratch_folder(spark, "summary")
    )
    pending_df = sources["order_items"]
    for batch, next_start in enumerate(delivery_starts, start=1):
        is_in_batch = F.col("export_date") < next_start
        summary.merge(pending_df.filter(is_in_batch), batch)
        pending_df = pending_df.filter(F.isnull("export_date") | ~is_in_batch)
    summary.merge(pending_df, len(delivery_starts) + 1)
    return summary.rows().drop("units")


def _get_warehouse(
    spark: SparkSession, output_dir: str | None, database: str
) -> Warehouse:
    return Warehouse(spark, output_dir and f"{output_dir}/warehouse", database)
