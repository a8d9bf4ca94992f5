"""Queries that train each model on source data up to a cutoff and return predictions with actuals."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics.customers import compute_rfm_metrics
from tillhouse.learning.customer_value import predict_customer_value
from tillhouse.learning.delivery_days import predict_delivery_days
from tillhouse.learning.demand_forecast import forecast_categories
from tillhouse.learning.review_sentiment import predict_sentiment
from tillhouse.learning.segments import cluster_accounts
from tillhouse.sources.tables import Sources
from tillhouse.star.model import load_source_star


def customer_value_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2026, 6, 30)
) -> DataFrame:
    """Return each account's predicted and actual revenue in the year after `cutoff`."""
    return predict_customer_value(load_source_star(spark, data_dir), cutoff)


def review_sentiment_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2018, 7, 1)
) -> DataFrame:
    """Predict from text alone the probability that each review since `cutoff` (a shop date) is positive."""
    return predict_sentiment(Sources(spark, data_dir)["order_reviews"], cutoff)


def delivery_days_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2018, 7, 1)
) -> DataFrame:
    """Return predicted and actual delivery days for each order placed since `cutoff` (a shop date)."""
    return predict_delivery_days(Sources(spark, data_dir), cutoff)


def customer_segment_clusters(
    spark: SparkSession, data_dir: str, as_of: date = date(2027, 6, 30)
) -> DataFrame:
    """Cluster accounts into four segments by recency, frequency and monetary value (RFM)."""
    return cluster_accounts(
        compute_rfm_metrics(load_source_star(spark, data_dir), as_of)
    )


def category_demand_forecast(
    spark: SparkSession, data_dir: str, first_month: date = date(2027, 1, 1)
) -> DataFrame:
    """Return a six-month unit forecast for each category, alongside actual and prior-year units."""
    return forecast_categories(load_source_star(spark, data_dir), first_month)
