"""Dashboard queries over a directory of Parquet sources, filtered by each page's saved slicers."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tillhouse.dashboards.model_import import import_model
from tillhouse.dashboards.pages import CUSTOMERS, OVERVIEW, SALES, Page
from tillhouse.dashboards.refresh import refresh_dashboards
from tillhouse.dashboards.slicer_lists import (
    get_cross_filtered_values,
    rank_slicer_values,
)
from tillhouse.dashboards.visuals import Visual
from tillhouse.operators.profile import row_counts
from tillhouse.sources.warehouse import Warehouse
from tillhouse.star.model import load_source_star
from tillhouse.star.slicers import Slicers


def bi_model_import(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write sales lines with their date, person, customer and product attributes to `bi_sales`."""
    return import_model(load_source_star(spark, data_dir), Warehouse(spark, output_dir))


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    selections: Mapping[str, Slicers] | None = None,
) -> DataFrame:
    """Write the datasets for all eighteen visuals and seven slicers, and return their row counts."""
    star = load_source_star(spark, data_dir)
    return row_counts(
        refresh_dashboards(star, Warehouse(spark, output_dir), selections)
    )


def slicer_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted values of the city, segment, supplier and category slicers."""
    return rank_slicer_values(load_source_star(spark, data_dir))


def slicer_cross_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the available segments per city, cities per segment and suppliers per category."""
    return get_cross_filtered_values(load_source_star(spark, data_dir))


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overview KPIs through the end of 2025."""
    return _build_page_dataset(spark, data_dir, OVERVIEW, "kpis")


def overview_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overview's monthly revenue, year-over-year change, profit and customer count."""
    return _build_page_dataset(
        spark, data_dir, OVERVIEW, "revenue_by_month", "profit_by_month"
    )


def overview_top_categories_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five categories by revenue, each with its share of their combined total."""
    return _build_page_dataset(spark, data_dir, OVERVIEW, "top_categories_by_revenue")


def overview_top_categories_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units by English category for the top ten untranslated categories by units sold."""
    return _build_page_dataset(spark, data_dir, OVERVIEW, "top_categories_by_units")


def overview_revenue_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue by customer city for the overview map."""
    return _build_page_dataset(spark, data_dir, OVERVIEW, "revenue_by_city")


def overview_category_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overview's category table, with year-to-date revenue and a total row."""
    return _build_page_dataset(spark, data_dir, OVERVIEW, "category_table")


def sales_page_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales page KPIs, including revenue for the same period last year."""
    return _build_page_dataset(spark, data_dir, SALES, "kpis")


def sales_page_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales page's monthly revenue, prior-year revenue, and order and customer counts."""
    return _build_page_dataset(
        spark, data_dir, SALES, "revenue_by_month", "orders_by_month"
    )


def sales_page_category_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units by category and income segment for the top ten categories by revenue."""
    return _build_page_dataset(spark, data_dir, SALES, "units_by_category_and_income")


def sales_page_segment_loyalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales page's table by customer segment and loyalty tier, with a total row."""
    return _build_page_dataset(spark, data_dir, SALES, "segment_loyalty_table")


def customer_page_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer page KPIs for the selected city."""
    return _build_page_dataset(spark, data_dir, CUSTOMERS, "kpis")


def customer_page_age_loyalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the selected city's buyers by age group and loyalty tier."""
    return _build_page_dataset(spark, data_dir, CUSTOMERS, "buyers_by_age_and_loyalty")


def customer_page_channel_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the selected city's orders by preferred channel and income segment."""
    return _build_page_dataset(
        spark, data_dir, CUSTOMERS, "orders_by_channel_and_income"
    )


def customer_page_segment_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer segment's share of the selected city's revenue and buyers."""
    segments_df = _build_page_dataset(
        spark, data_dir, CUSTOMERS, "revenue_by_segment", "buyers_by_segment"
    )
    return segments_df.select(
        "customer_segment",
        "net_revenue",
        "revenue_share",
        "customers",
        "customer_share",
    )


def customer_page_segment_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer page's table by segment and gender, with a total row."""
    return _build_page_dataset(spark, data_dir, CUSTOMERS, "segment_gender_table")


def _build_page_dataset(
    spark: SparkSession, data_dir: str, page: Page, *visual_names: str
) -> DataFrame:
    visual = reduce(Visual.alongside, (page.visuals[name] for name in visual_names))
    return visual.dataset(load_source_star(spark, data_dir), page.saved)
