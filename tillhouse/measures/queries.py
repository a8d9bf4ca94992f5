"""Predefined measure reports over a directory of Parquet sources."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.measures.date_roles import role_drilldown
from tillhouse.measures.evaluate import evaluate
from tillhouse.measures.subtotals import LEVEL, Totals
from tillhouse.measures.time_intelligence import add_period_to_date_totals
from tillhouse.measures.top import TopN, top_n_with_total
from tillhouse.operators.grouping import union_by_name
from tillhouse.parallel import run_parallel
from tillhouse.settings import Period
from tillhouse.star.model import load_source_star
from tillhouse.star.slicers import NO_SLICERS, IN_CALENDAR, Slicers

SALES_MEASURES = (
    "net_revenue",
    "gross_profit",
    "units",
    "total_orders",
    "customers",
    "average_order_value",
    "profit_margin",
    "purchase_frequency",
    "average_selling_price",
)

SCORECARD_MEASURES = (
    "gross_revenue",
    *SALES_MEASURES,
    "mtd_revenue",
    "ytd_revenue",
    "revenue_ly",
    "revenue_yoy",
    "return_rate",
    "repeat_customers",
)

# One measure per fact table except inventory, since stock levels are not additive over a month.
CROSS_FACT_MEASURES = (
    "net_revenue",
    "returned_lines",
    "shipping_cost",
    "payment_value",
    "review_count",
    "marketing_spend",
)

RANKINGS = {
    "product": TopN(10, "product_id", "total_orders"),
    "city": TopN(10, "city", "customers"),
    "category": TopN(10, "category", "profit_margin"),
}

HOME_MARKET = Slicers(
    Period.years(2026, 2026), city="Velmora", supplier="Harnvale Works"
)


def kpi_measure_cube(
    spark: SparkSession,
    data_dir: str,
    measures: Sequence[str] = SALES_MEASURES,
    by: Sequence[str] = ("year", "category", "customer_segment"),
    slicers: Slicers = IN_CALENDAR,
) -> DataFrame:
    """Return measures for every subset of the attributes, computing each total from the facts."""
    return evaluate(
        load_source_star(spark, data_dir), measures, by, slicers, Totals.CUBE
    )


def monthly_kpi_scorecard(
    spark: SparkSession, data_dir: str, slicers: Slicers = IN_CALENDAR
) -> DataFrame:
    """Return all sixteen sales measures by month, including period-to-date and year-over-year."""
    return evaluate(
        load_source_star(spark, data_dir),
        SCORECARD_MEASURES,
        ["year", "month"],
        slicers,
    )


def revenue_period_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily month-to-date and year-to-date revenue by category, including days without sales."""
    star = load_source_star(spark, data_dir)
    daily = evaluate(star, ["net_revenue"], ["category", "full_date"], IN_CALENDAR)
    cumulative = add_period_to_date_totals(
        daily.dropna(subset="net_revenue"), ["category"], "net_revenue"
    )
    return cumulative.withColumnsRenamed(
        {"month_to_date": "mtd_revenue", "year_to_date": "ytd_revenue"}
    )


def revenue_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each seller's monthly revenue with the same month of the prior year."""
    measures = ["net_revenue", "revenue_ly", "revenue_yoy"]
    by = ["seller_id", "year", "month"]
    monthly = evaluate(load_source_star(spark, data_dir), measures, by, IN_CALENDAR)
    return monthly.dropna(how="all", subset=measures)


def return_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute returned units per order, by month and customer segment."""
    measures = ["total_orders", "returned_lines", "return_rate"]
    by = ["year", "month", "customer_segment"]
    return evaluate(load_source_star(spark, data_dir), measures, by, IN_CALENDAR)


def repeat_purchase_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of buyers with multiple orders, per year and overall (null year)."""
    star = load_source_star(spark, data_dir)
    measures = ["buyers", "repeat_customers", "repeat_purchase_rate"]
    return (
        evaluate(star, measures, ["year"], IN_CALENDAR, Totals.GRAND)
        .filter("buyers > 0")
        .drop(LEVEL)
    )


def slicer_drill_across(
    spark: SparkSession, data_dir: str, slicers: Slicers = HOME_MARKET
) -> DataFrame:
    """Drill across six fact tables by month, filtering each by the slicers that apply to it."""
    star = load_source_star(spark, data_dir)
    return evaluate(star, CROSS_FACT_MEASURES, ["month"], slicers, every_period=True)


def date_role_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count signups, product launches and campaign starts and ends, from year down to day."""
    return role_drilldown(load_source_star(spark, data_dir))


def date_role_measures(
    spark: SparkSession,
    data_dir: str,
    by: Sequence[str] = ("signup_year", "launch_quarter"),
    measures: Sequence[str] = (
        "net_revenue",
        "gross_profit",
        "units",
        "total_orders",
        "customers",
    ),
    slicers: Slicers = NO_SLICERS,
) -> DataFrame:
    """Return sales by buyer signup year and product launch quarter, with all subtotals.

    Any date role and grain can group or filter, e.g. `Slicers(signup_day=Between(first, last))`.
    """
    return evaluate(
        load_source_star(spark, data_dir), measures, by, slicers, Totals.CUBE
    )


def top_n_any_measure(
    spark: SparkSession,
    data_dir: str,
    rankings: Mapping[str, TopN] = RANKINGS,
    measures: Sequence[str] = (
        "net_revenue",
        "total_orders",
        "customers",
        "profit_margin",
    ),
    slicers: Slicers = NO_SLICERS,
) -> DataFrame:
    """Return top products by orders, cities by customers and categories by margin, each with a total."""
    star = load_source_star(spark, data_dir)

    def build_ranking(name: str) -> DataFrame:
        member = F.col(rankings[name].attribute).cast("string").alias("member")
        ranked = top_n_with_total(star, rankings[name], measures, slicers)
        return ranked.select(
            F.lit(name).alias("attribute"), "is_total", member, "rank", *measures
        )

    return union_by_name(run_parallel(spark, rankings, build_ranking).values())
