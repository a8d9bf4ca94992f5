"""Row counts and control totals for manual post-load validation."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from tillhouse.functions.dates import UNKNOWN_DATE_KEY
from tillhouse.functions.money import null_to_zero
from tillhouse.operators.grouping import union_by_name, sum_by
from tillhouse.operators.profile import row_counts
from tillhouse.reporting.views import VIEWS
from tillhouse.sources.json_report import write_report
from tillhouse.star.model import StoredStar
from tillhouse.workspace import materialize

log = logging.getLogger(__name__)

_METRICS = (
    "sales_rows",
    "total_net_sales",
    "total_marketing_spend",
    "unique_customers",
    "orphaned_customers",
    "orphaned_products",
    "missing_dates",
)


def object_counts(star: StoredStar) -> DataFrame:
    """Return the row count of each table and view. Summary tables are excluded as derived data."""
    return row_counts(
        {
            **star.tables,
            **{name: build_view(star) for name, build_view in VIEWS.items()},
        }
    )


def control_totals(star: StoredStar) -> DataFrame:
    """Return one row of sales and marketing totals, distinct customers, and missing-key counts."""
    lines = star.tables["fact_sales"].selectExpr(
        "customer_sk",
        "1 AS sales_rows",
        "net_sales AS total_net_sales",
        "int(customer_sk IS NULL) AS orphaned_customers",
        "int(product_sk IS NULL) AS orphaned_products",
        f"int(nvl(date_sk, {UNKNOWN_DATE_KEY}) = {UNKNOWN_DATE_KEY}) AS missing_dates",
    )
    customer_totals = sum_by(lines, ["customer_sk"], lines.columns[1:]).selectExpr(
        "*", "int(customer_sk IS NOT NULL) AS unique_customers"
    )
    spend = star.tables["fact_marketing"].selectExpr("spend AS total_marketing_spend")
    totals = sum_by(union_by_name([customer_totals, spend]), [], _METRICS)
    return totals.select(*(null_to_zero(name).alias(name) for name in _METRICS))


def validate(star: StoredStar, report_dir: str) -> DataFrame:
    """Write a report of row counts (sorted by name) and control totals, and return the totals."""
    totals = materialize(control_totals(star))
    counts = dict(sorted(object_counts(star).collect()))
    for name, row_count in counts.items():
        log.info("%-26s %15d rows", name, row_count)
    report = {"row_counts": counts, "control_totals": totals.first().asDict()}
    write_report(star.spark, report_dir, "validation_report", report)
    return totals
