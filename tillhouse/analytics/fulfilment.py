"""Fulfilment analytics: seller and carrier performance, and the impact of delivery delays on reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import elapsed_hours
from tillhouse.functions.labels import delay_band, is_low_score, is_valid_score
from tillhouse.functions.money import null_to_zero, ratio
from tillhouse.operators.grouping import sum_by
from tillhouse.sources.tables import Sources
from tillhouse.star import staging

DELIVERY_QUANTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}

# The approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def seller_scorecard(sources: Sources) -> DataFrame:
    """Compute sales, returns, late order lines and average review score per seller.

    Lines are pre-aggregated by order and seller, so a review counts once for each seller on the order.
    """
    scores = (
        sources["order_reviews"]
        .groupBy("order_id")
        .agg(
            F.sum("review_score").alias("score_sum"),
            F.count("review_score").alias("scored"),
        )
    )
    line_totals = (
        staging.lines(sources)
        .groupBy("order_id", "seller_id")
        .agg(
            F.count("*").alias("lines"),
            F.sum("quantity").alias("units"),
            F.sum("net_sales").alias("total_revenue"),
        )
    )
    orders = (
        line_totals.join(staging.orders(sources), "order_id")
        .join(scores, "order_id", "left")
        .selectExpr(
            "seller_id",
            "units",
            "1 AS total_orders",
            "total_revenue",
            "if(is_returned, lines, 0) AS returned_lines",
            "if(late_delivery, lines, 0) AS late_lines",
            "score_sum",
            "scored",
        )
    )
    return (
        sources["sellers"]
        .join(sum_by(orders, ["seller_id"], orders.columns[1:]), "seller_id", "left")
        .select(
            "seller_id",
            *(null_to_zero(name).alias(name) for name in ("units", "total_orders")),
            "total_revenue",
            *(
                null_to_zero(name).alias(name)
                for name in ("returned_lines", "late_lines")
            ),
            ratio(F.col("score_sum"), F.col("scored")).alias("avg_review_score"),
        )
    )


def compute_review_impact(sources: Sources) -> DataFrame:
    """Aggregate review scores by delivery delay band and the carrier of the order's first line."""
    score = F.col("review_score")
    review_totals = (
        sources["order_reviews"]
        .filter(is_valid_score(score))
        .groupBy("order_id")
        .agg(
            F.count("*").alias("reviews"),
            F.sum(score).alias("score_sum"),
            F.count_if(is_low_score(score)).alias("low_scores"),
        )
    )
    band = delay_band(F.col("delivery_days") - F.col("estimated_days"))
    return (
        review_totals.join(staging.orders(sources), "order_id")
        .join(staging.get_first_lines(sources, "carrier"), "order_id", "left")
        .groupBy("carrier", band.alias("delay_band"))
        .agg(
            F.sum("reviews").alias("review_count"),
            ratio(F.sum("score_sum"), F.sum("reviews")).alias("avg_score"),
            ratio(F.sum("low_scores"), F.sum("reviews")).alias("low_score_share"),
        )
    )


def compute_delivery_percentiles(sources: Sources) -> DataFrame:
    """Approximate p50, p90 and p99 delivery hours by carrier and customer state in bounded memory."""
    hours = elapsed_hours(
        F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date")
    )
    deliveries = (
        sources["shop_orders"]
        .select("order_id", "customer_id", hours.alias("hours"))
        .filter(F.col("hours").isNotNull())
        .join(
            sources["customer_profiles"].select("customer_id", "state"),
            "customer_id",
            "left",
        )
    )
    quantiles = F.percentile_approx(
        "hours", list(DELIVERY_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        sources["order_items"]
        .join(deliveries, "order_id")
        .groupBy("carrier", "state")
        .agg(
            F.count("*").alias("line_count"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(DELIVERY_QUANTILES)
            ),
        )
    )
