"""The end-to-end nightly pipeline: from CSV sources to export, warehouse, summaries and reporting model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.columns import AMOUNT, TOTAL
from tillhouse.dashboards.model_import import import_model
from tillhouse.functions.money import null_to_zero
from tillhouse.operators.grouping import union_by_name
from tillhouse.plans.etl import build_and_export
from tillhouse.plans.load import QUARANTINE, load_warehouse
from tillhouse.quality.validation import validate
from tillhouse.reporting.refresh import refresh_reporting_layer
from tillhouse.settings import DEFAULT_SETTINGS, Settings
from tillhouse.sources.csv_files import csv_path, extract_csv, read_csv
from tillhouse.sources.warehouse import Warehouse
from tillhouse.star import staging
from tillhouse.star.schema import FACTS
from tillhouse.star.storage import open_star
from tillhouse.workspace import materialize_job

# The revenue column of each summary table that has one.
_SUMMARY_REVENUE = {
    "mv_sales_daily": "total_revenue",
    "mv_sales_monthly": "total_revenue",
    "mv_sales_yearly": "total_revenue",
    "mv_top_products": "total_revenue",
    "mv_category_sales": "total_revenue",
    "mv_customer_ltv": "lifetime_value",
    "mv_region_sales": "total_revenue",
}


def run_nightly(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    database: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run all stages, writing `export`, `warehouse` and `reports` under `output_dir`, and reconcile them.

    Each stage reads the persisted output of upstream stages, and any failure aborts the job. Every
    stage overwrites its output, so the job is safe to rerun. Returns the `revenue` in each persisted
    `layer` and its `difference` from the warehouse revenue.
    """
    export_dir = f"{output_dir}/export"
    report_dir = f"{output_dir}/reports"

    def run_stages() -> DataFrame:
        sources = extract_csv(spark, source_dir, settings=settings)
        build_and_export(sources, export_dir, report_dir)
        warehouse = Warehouse(spark, f"{output_dir}/warehouse", database)
        load_warehouse(export_dir, warehouse)
        star = open_star(warehouse)
        validate(star, report_dir)
        summaries = refresh_reporting_layer(star, warehouse)
        model_df = import_model(star, warehouse)

        exported_sales_df = read_csv(
            spark, csv_path(export_dir, "fact_sales"), FACTS["fact_sales"].columns
        )
        is_sales = F.col("table_name") == "fact_sales"
        rejected_net_sales = F.from_json("row_json", f"net_sales {AMOUNT}")["net_sales"]
        layers = {
            "source": (staging.lines(sources), "net_sales"),
            "export": (exported_sales_df, "net_sales"),
            "warehouse": (star.tables["fact_sales"], "net_sales"),
            "quarantine": (
                warehouse.read(QUARANTINE).filter(is_sales),
                rejected_net_sales,
            ),
            **{
                name: (summaries[name], column)
                for name, column in _SUMMARY_REVENUE.items()
            },
            "bi_model": (model_df, "net_sales"),
        }
        return union_by_name(
            df.agg(
                F.lit(layer).alias("layer"),
                null_to_zero(F.sum(revenue_col)).cast(TOTAL).alias("revenue"),
            )
            for layer, (df, revenue_col) in layers.items()
        )

    revenue_df = materialize_job(spark, run_stages)
    warehouse_revenue = (
        revenue_df.filter("layer = 'warehouse'").select("revenue").scalar()
    )
    return revenue_df.withColumn(
        "difference", (F.col("revenue") - warehouse_revenue).cast(TOTAL)
    )
