"""Customer analytics: first purchases, lifetime value across accounts, RFM scores and households."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.columns import TOTAL
from tillhouse.functions.dates import shift_years
from tillhouse.functions.money import null_to_zero, ratio
from tillhouse.operators.components import connected_components
from tillhouse.operators.grouping import union_by_name, sum_by
from tillhouse.operators.joins import join_group_aggregates
from tillhouse.operators.quantiles import with_quantile_scores
from tillhouse.settings import Period
from tillhouse.sources.tables import Sources
from tillhouse.star import staging
from tillhouse.star.model import Star
from tillhouse.star.slicers import Slicers
from tillhouse.workspace import materialize

SCORE_BANDS = 5


def get_first_orders(sources: Sources) -> DataFrame:
    """Return each account's first order time, shifted to the reporting calendar, and days from signup."""
    first_order_at = shift_years(
        F.min("order_purchase_timestamp"), sources.settings.year_shift
    )
    first_orders = (
        sources["shop_orders"]
        .groupBy("customer_id")
        .agg(first_order_at.alias("first_order_at"))
    )
    accounts = sources["customer_profiles"].join(first_orders, "customer_id", "left")
    days_from_signup = F.datediff(F.col("first_order_at").cast("date"), "signup_date")
    return accounts.select(
        "customer_id", "first_order_at", days_from_signup.alias("days_from_signup")
    )


def compute_person_metrics(sources: Sources) -> DataFrame:
    """Aggregate purchases, refunds, payments and reviews per person across all their accounts.

    Lines, payments and reviews are unioned and summed by order, which avoids join fan-out
    and requires only one join to orders.
    """
    activity = union_by_name(
        [
            staging.lines(sources).selectExpr(
                "order_id", "1 AS lines", "net_sales AS lifetime_value"
            ),
            staging.payments(sources).selectExpr(
                "order_id", "payment_value AS total_paid"
            ),
            staging.reviews(sources).selectExpr(
                "order_id",
                "1 AS review_count",
                "review_score",
                "int(review_score IS NOT NULL) scored",
            ),
        ]
    )
    metric_columns = [
        "lifetime_value",
        "total_paid",
        "review_count",
        "review_score",
        "scored",
    ]
    orders = (
        sum_by(activity, ["order_id"], ["lines", *metric_columns])
        .join(staging.orders(sources), "order_id")
        .withColumn("total_purchases", F.when(F.col("lines") > 0, 1))
        .withColumn(
            "refund_amount", F.when(F.col("is_returned"), F.col("lifetime_value"))
        )
    )
    metric_columns += ["total_purchases", "refund_amount"]
    accounts = (
        sources["customer_profiles"]
        .filter(F.col("customer_unique_id").isNotNull())
        .selectExpr("customer_id", "customer_unique_id", "1 AS accounts")
        .join(sum_by(orders, ["customer_id"], metric_columns), "customer_id", "left")
    )
    total_columns = (
        "total_purchases",
        "lifetime_value",
        "refund_amount",
        "total_paid",
        "review_count",
    )
    return sum_by(
        accounts, ["customer_unique_id"], ["accounts", *metric_columns]
    ).select(
        "customer_unique_id",
        "accounts",
        *(null_to_zero(name).alias(name) for name in total_columns),
        ratio(F.col("review_score"), F.col("scored")).alias("avg_review_score"),
    )


def compute_rfm_metrics(star: Star, as_of: date) -> DataFrame:
    """Compute days since last order, order count and spend per purchasing account as of a date."""
    orders = star.order_totals(
        ["customer_sk", "full_date"], ["net_sales"], Slicers(Period(last=as_of))
    )
    rfm_metrics = orders.groupBy("customer_sk").agg(
        F.datediff(F.lit(as_of), F.max("full_date")).alias("recency_days"),
        F.count("*").alias("frequency"),
        null_to_zero(F.sum("net_sales")).cast(TOTAL).alias("monetary"),
    )
    accounts = star.members("dim_customer", ["customer_id"])
    return accounts.join(rfm_metrics, "customer_sk").drop("customer_sk")


def compute_rfm_scores(star: Star, as_of: date) -> DataFrame:
    """Score recency, frequency and monetary value from 1 to 5 by quintile across all buyers."""
    ranking_exprs = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("frequency"),
        "m_score": F.col("monetary"),
    }
    return with_quantile_scores(
        materialize(compute_rfm_metrics(star, as_of)), ranking_exprs, SCORE_BANDS
    )


def resolve_households(sources: Sources) -> DataFrame:
    """Group accounts into households using connected components over shared owners and reviews.

    Nodes represent owners, so all of a person's accounts map to one node. Owners who share a review
    are linked to its minimum node ID, which gives the same components as linking every pair.
    """
    owner_expr = (
        "coalesce('person ' || customer_unique_id, 'account ' || customer_id) AS node"
    )
    accounts = sources["customer_profiles"].selectExpr("customer_id", owner_expr)

    review_orders = sources["order_reviews"].select("review_id", "order_id").distinct()
    is_shared = (F.min("order_id") != F.max("order_id")).alias("is_shared")
    reviewers = materialize(
        join_group_aggregates(review_orders, ["review_id"], is_shared)
        .filter("is_shared")
        .join(sources["shop_orders"], "order_id")
        .join(accounts, "customer_id")
        .select("review_id", "node")
    )
    edges = join_group_aggregates(
        reviewers, ["review_id"], F.min("node").alias("hub")
    ).select("node", "hub")

    account_components = materialize(
        accounts.join(connected_components(edges), "node", "left").select(
            "customer_id", F.coalesce("component", "node").alias("component")
        )
    )
    return join_group_aggregates(
        account_components,
        ["component"],
        F.min("customer_id").alias("household_id"),
        F.count("*").alias("household_size"),
    ).drop("component")
