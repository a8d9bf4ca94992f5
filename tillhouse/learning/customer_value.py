"""Prediction of each account's revenue over the next year.

Annual revenue is zero-inflated and right-skewed, so this uses a two-part model: purchase probability
times expected spend given a purchase. Both parts are trained on a snapshot taken one year before the
cutoff and labelled with the following year's revenue, which prevents leakage from after the cutoff.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.columns import TOTAL
from tillhouse.functions.money import null_to_zero
from tillhouse.learning.linear import (
    fit_linear,
    fit_logistic,
    log_scale,
    optional,
    with_target_encoding,
)
from tillhouse.settings import Period
from tillhouse.star.model import Star
from tillhouse.star.slicers import Slicers
from tillhouse.workspace import materialize

HORIZON = timedelta(days=365)

# Half-lives, in days, of the two exponentially decayed order activity features.
HALF_LIVES = (45, 180)

# Prevents overflow for accounts far outside the training range: e**40 exceeds any real revenue.
_MAX_LOG_SPEND = 40.0

_CRM_CATEGORICAL_COLUMNS = ("customer_segment", "loyalty_tier")


def predict_customer_value(star: Star, cutoff: date) -> DataFrame:
    """Return past revenue and next year's actual and predicted revenue for accounts that ordered by `cutoff`."""
    train_cutoff = cutoff - HORIZON
    is_training = F.col("as_of") == train_cutoff
    is_buyer = F.col("actual_revenue") > 0
    log_spend = log_scale(F.col("actual_revenue"))
    snapshots = with_target_encoding(
        materialize(_build_account_snapshots(star, [train_cutoff, cutoff])),
        ["customer_id", "as_of"],
        {name: F.array(name) for name in _CRM_CATEGORICAL_COLUMNS},
        F.when(is_training, log_spend),
    )
    train_df = snapshots.filter(is_training)

    avg_order_value = F.col("past_revenue") / F.col("orders")
    numeric_columns = (
        "orders",
        "recency",
        "tenure",
        *(f"activity_{days}" for days in HALF_LIVES),
    )
    features = [
        *map(log_scale, [avg_order_value, *map(F.col, numeric_columns)]),
        *optional(log_scale(F.col("estimated_clv"))),
        *(F.col(f"{name}_effect") for name in _CRM_CATEGORICAL_COLUMNS),
    ]

    buyers = train_df.filter(is_buyer)
    purchase_probability = fit_logistic(train_df, features, is_buyer)
    predicted_log_spend = F.least(
        fit_linear(buyers, features, log_spend), F.lit(_MAX_LOG_SPEND)
    )
    # Duan's smearing factor corrects the bias from back-transforming a log-scale prediction.
    smearing = (
        buyers.agg(F.avg(F.exp(log_spend - predicted_log_spend))).first()[0] or 1.0
    )
    prediction = purchase_probability * F.greatest(
        F.exp(predicted_log_spend) * smearing - 1, F.lit(0.0)
    )

    return snapshots.filter(F.col("as_of") == cutoff).select(
        "customer_id",
        "past_revenue",
        "actual_revenue",
        F.round(prediction, 2).alias("predicted_clv"),
    )


def _build_account_snapshots(star: Star, as_of_dates: list[date]) -> DataFrame:
    """Build point-in-time features for each account and date, with the following year's revenue."""
    slicers = Slicers(Period(last=max(as_of_dates) + HORIZON))
    orders = star.order_totals(["customer_sk", "full_date"], ["net_sales"], slicers)
    order_age = F.datediff("as_of", "full_date")
    past_order_age = F.when(order_age >= 0, order_age)
    revenue = F.col("net_sales")
    is_next_year = order_age.between(-HORIZON.days, -1)
    return (
        orders.withColumn("as_of", F.explode(F.lit(as_of_dates)))
        .groupBy("customer_sk", "as_of")
        .agg(
            F.count(past_order_age).alias("orders"),
            F.min(past_order_age).alias("recency"),
            F.max(past_order_age).alias("tenure"),
            *(
                F.sum(0.5 ** (past_order_age / days)).alias(f"activity_{days}")
                for days in HALF_LIVES
            ),
            null_to_zero(F.sum(F.when(order_age >= 0, revenue)))
            .cast(TOTAL)
            .alias("past_revenue"),
            null_to_zero(F.sum(F.when(is_next_year, revenue)))
            .cast(TOTAL)
            .alias("actual_revenue"),
        )
        .filter("orders > 0")
        .join(
            star.members(
                "dim_customer",
                ["customer_id", "estimated_clv", *_CRM_CATEGORICAL_COLUMNS],
            ),
            "customer_sk",
        )
    )
