"""Marketing analytics: campaign costs, return on spend and sales uplift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.columns import TOTAL
from tillhouse.functions.dates import date_key_in_period
from tillhouse.functions.money import null_to_zero, ratio, relative_change
from tillhouse.operators.grouping import union_by_name, sum_by
from tillhouse.reporting.views import aggregate_sales
from tillhouse.sources.tables import Sources
from tillhouse.star import staging
from tillhouse.star.model import SourceStar, Star
from tillhouse.star.slicers import IN_CALENDAR


def compute_campaign_kpis(sources: Sources) -> DataFrame:
    """Return total spend and unrounded cost and performance KPIs for each campaign."""
    kpi_columns = ("cpc", "ctr", "conversion_rate", "roas", "cpa")
    return _deduplicate_campaigns(sources).select(
        "campaign_id", "days", "total_spend", *kpi_columns
    )


def compute_channel_performance(sources: Sources) -> DataFrame:
    """Aggregate spend and results by channel and campaign type, weighting ratios by campaign size.

    Only campaigns with positive spend and non-null revenue and conversions are included, so each
    ratio's numerator and denominator cover the same campaigns.
    """
    group_keys = ["channel", "campaign_type"]
    metric_columns = ["campaigns", "total_spend", "revenue", "conversions"]
    valid_campaigns = (
        _deduplicate_campaigns(sources)
        .filter("total_spend > 0")
        .dropna(subset=["revenue", "conversions"])
    )
    spend = F.col("total_spend")
    return sum_by(
        valid_campaigns.withColumn("campaigns", F.lit(1)), group_keys, metric_columns
    ).withColumns(
        {
            "roas": ratio(F.col("revenue"), spend),
            "cpa": ratio(spend, F.col("conversions")),
        }
    )


def acquisition_cost(sources: Sources) -> DataFrame:
    """Compute monthly spend per new customer, attributing each campaign's full spend to its start month."""
    star = SourceStar(sources)
    acquisitions = (
        star.rows("fact_sales", ["customer_sk", "full_date"], IN_CALENDAR)
        .groupBy("customer_sk")
        .agg(F.min("full_date").alias("day"))
        .join(star.members("dim_customer"), "customer_sk", "left_semi")
        .selectExpr("day", "1 AS new_customers")
    )
    campaign_spend = (
        _deduplicate_campaigns(sources)
        .filter(date_key_in_period(F.col("date_sk"), star.calendar))
        .selectExpr(
            "start_date AS day", "if(days >= 0, total_spend, NULL) AS total_spend"
        )
    )
    events = union_by_name([acquisitions, campaign_spend]).withColumns(
        {"year": F.year("day"), "month": F.month("day")}
    )
    new_customers = null_to_zero("new_customers")
    total_spend = null_to_zero("total_spend")
    return sum_by(events, ["year", "month"], ["new_customers", "total_spend"]).select(
        "year",
        "month",
        new_customers.alias("new_customers"),
        total_spend.alias("total_spend"),
        ratio(total_spend, new_customers).alias("acquisition_cost"),
    )


def compute_campaign_window_sales(sources: Sources) -> DataFrame:
    """Compare total sales during each campaign with an equal-length baseline immediately before it.

    Campaigns overlap, so a range join to sales would fan out. Instead, each window's total is the
    difference between two running totals, which takes three date lookups per campaign.
    """
    star = SourceStar(sources)
    start = F.col("start_date")
    end = F.col("end_date")
    boundaries = F.array(F.date_sub(start, F.datediff(end, start)), start, end)
    lookup_dates = (
        sources["marketing_campaigns"]
        .filter(end > start)
        .select("campaign_id", F.posexplode(boundaries).alias("edge", "day"))
        .withColumn(
            "full_date", F.least(F.date_sub("day", 1), F.lit(star.calendar.last))
        )
    )

    def window_total(column: str, start_index: int) -> Column:
        start_total, end_total = (
            null_to_zero(F.max(F.when(F.col("edge") == index, F.col(column))))
            for index in (start_index, start_index + 1)
        )
        return end_total - start_total

    return (
        lookup_dates.join(
            F.broadcast(_compute_running_totals(star)), "full_date", "left"
        )
        .groupBy("campaign_id")
        .agg(
            window_total("total_orders", 1).alias("window_orders"),
            window_total("net_sales", 1).cast(TOTAL).alias("window_revenue"),
            window_total("net_sales", 0).cast(TOTAL).alias("baseline_revenue"),
        )
        .withColumn(
            "uplift",
            relative_change(F.col("window_revenue"), F.col("baseline_revenue")),
        )
    )


def _deduplicate_campaigns(sources: Sources) -> DataFrame:
    """Return staged campaigns with exact duplicate source rows removed."""
    deduplicated_sources = sources.replacing(
        marketing_campaigns=sources["marketing_campaigns"].distinct()
    )
    return staging.campaigns(deduplicated_sources, divide=ratio)


def _compute_running_totals(star: Star) -> DataFrame:
    """Compute cumulative orders and revenue for each day.

    The calendar bounds the row count, so a single-partition window and a broadcast are both safe.
    """
    daily_sales = aggregate_sales(star, ["date_sk"], ["net_sales"], IN_CALENDAR)
    calendar_sales = star.members("dim_date", ["full_date"]).join(
        F.broadcast(daily_sales), "date_sk", "left"
    )
    cumulative_window = Window.orderBy("date_sk")
    return calendar_sales.select(
        "full_date",
        *(
            F.sum(name).over(cumulative_window).alias(name)
            for name in ("total_orders", "net_sales")
        ),
    )
