"""Test that the models outperform their baselines on held-out data without data leakage."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    collect_sorted_rows,
    run_sql,
    create_sources,
)
from tillhouse.analytics.queries import customer_rfm_scores
from tillhouse.learning import queries
from tillhouse.learning.customer_value import predict_customer_value
from tillhouse.learning.delivery_days import predict_delivery_days
from tillhouse.learning.demand_forecast import forecast_categories, forecast_total_units
from tillhouse.learning.review_sentiment import predict_sentiment
from tillhouse.registry import expected_sql
from tillhouse.sources.tables import Sources
from tillhouse.star.model import SourceStar

PREDICTION_COLUMNS = {
    queries.customer_value_model: "predicted_clv",
    queries.review_sentiment_model: "sentiment_score",
    queries.delivery_days_model: "predicted_days",
    queries.customer_segment_clusters: "cluster",
    queries.category_demand_forecast: "forecast_units",
}
RFM_FEATURES = ["recency_days", "frequency", "monetary"]


def table(df) -> pd.DataFrame:
    return pd.DataFrame(df.collect(), columns=df.columns)


def build_star_as_of(spark, data_dir: str, cutoff_date: str) -> SourceStar:
    sources = Sources(spark, data_dir)
    prior_orders_df = sources["shop_orders"].where(
        f"order_purchase_timestamp < '{cutoff_date}'"
    )
    return SourceStar(sources.replacing(shop_orders=prior_orders_df))


@pytest.mark.parametrize("dataset", ["odd_data", "empty_data"])
@pytest.mark.parametrize("query", PREDICTION_COLUMNS)
def test_every_expected_row_has_finite_prediction(spark, request, query, dataset):
    data_dir = request.getfixturevalue(dataset)
    result_df = query(spark, data_dir)
    observed_sql = expected_sql(query, f"{query.__name__}_observed") or (
        f"SELECT customer_id, {', '.join(RFM_FEATURES)} FROM ({expected_sql(customer_rfm_scores)})"
    )
    assert_matches_sql(
        result_df.drop(PREDICTION_COLUMNS[query]), data_dir, observed_sql
    )
    assert all(
        0 <= prediction < np.inf
        for (prediction,) in collect_sorted_rows(result_df, PREDICTION_COLUMNS[query])
    )


def test_clv_model_beats_past_revenue_baseline_without_leakage(spark, medium_data):
    result_df = queries.customer_value_model(spark, medium_data)
    customers = table(result_df)

    def top_quintile_revenue(column: str):
        ranked = customers.sort_values([column, "customer_id"], ascending=[False, True])
        return ranked.head(len(customers) // 5).actual_revenue.sum()

    assert top_quintile_revenue("predicted_clv") > top_quintile_revenue("past_revenue")
    assert customers.predicted_clv.sum() == pytest.approx(
        float(customers.actual_revenue.sum()), rel=0.25
    )
    as_of_df = predict_customer_value(
        build_star_as_of(spark, medium_data, "2018-07-01"), date(2026, 6, 30)
    )
    assert collect_sorted_rows(
        as_of_df, "customer_id", "predicted_clv"
    ) == collect_sorted_rows(result_df, "customer_id", "predicted_clv")


def test_sentiment_model_ranks_positive_reviews_higher_without_leakage(
    spark, medium_data
):
    result_df = queries.review_sentiment_model(spark, medium_data)
    reviews = table(result_df)
    num_positive = reviews.is_positive.sum()
    u_statistic = (
        reviews.sentiment_score.rank()[reviews.is_positive].sum()
        - num_positive * (num_positive + 1) / 2
    )
    assert u_statistic / (num_positive * (len(reviews) - num_positive)) > 0.8

    flipped_score = F.expr(
        "if(review_creation_date >= '2018-07-01', 6 - review_score, review_score)"
    )
    flipped_reviews_df = Sources(spark, medium_data)["order_reviews"].withColumn(
        "review_score", flipped_score
    )
    flipped_result_df = predict_sentiment(flipped_reviews_df, date(2018, 7, 1))
    assert collect_sorted_rows(
        flipped_result_df.drop("is_positive")
    ) == collect_sorted_rows(result_df.drop("is_positive"))


def test_delivery_model_beats_median_baseline_without_leakage(spark, medium_data):
    result_df = queries.delivery_days_model(spark, medium_data)
    orders = table(result_df)
    days_sql = (
        "floor(epoch(order_delivered_customer_date - order_purchase_timestamp) / 86400)"
    )
    train_filter = (
        f"order_delivered_customer_date < '2018-07-01' AND {days_sql} BETWEEN 0 AND 365"
    )
    (median,) = run_sql(
        medium_data, f"SELECT median({days_sql}) FROM shop_orders WHERE {train_filter}"
    ).fetchone()
    mae = (orders.actual_days - orders.predicted_days).abs().mean()
    assert mae < 0.65 * (orders.actual_days - median).abs().mean()

    sources = Sources(spark, medium_data)
    delivered = F.col("order_delivered_customer_date")
    purchased = F.col("order_purchase_timestamp")
    masked_delivery = F.when(
        (purchased >= "2018-07-01") & (delivered >= purchased), purchased
    ).otherwise(delivered)
    masked_orders_df = sources["shop_orders"].withColumn(
        "order_delivered_customer_date", masked_delivery
    )
    masked_result_df = predict_delivery_days(
        sources.replacing(shop_orders=masked_orders_df), date(2018, 7, 1)
    )
    assert set(collect_sorted_rows(masked_result_df.drop("actual_days"))) >= set(
        collect_sorted_rows(result_df.drop("actual_days"))
    )


def test_four_clusters_explain_most_variance_and_are_ordered_by_spend(
    spark, medium_data
):
    customers = table(queries.customer_segment_clusters(spark, medium_data))
    features = np.log1p(customers[RFM_FEATURES].astype(float).clip(lower=0))
    features = (features - features.mean()) / features.std(ddof=0)
    clusters = features.groupby(customers.cluster)
    assert (
        (features - clusters.transform("mean")) ** 2
    ).values.sum() < 0.4 * features.size
    assert list(clusters.mean().sort_values("monetary").index) == [0, 1, 2, 3]


def test_forecast_beats_last_year_baseline_without_leakage(spark, medium_data):
    result_df = queries.category_demand_forecast(spark, medium_data)
    forecasts = table(result_df)
    abs_error = (forecasts.actual_units - forecasts.forecast_units).abs().sum()
    assert (
        abs_error
        < 0.85 * (forecasts.actual_units - forecasts.last_year_units).abs().sum()
    )
    as_of_df = forecast_categories(
        build_star_as_of(spark, medium_data, "2019-01-01"), date(2027, 1, 1)
    )
    assert collect_sorted_rows(as_of_df.drop("actual_units")) == collect_sorted_rows(
        result_df.drop("actual_units")
    )


def test_forecast_scales_with_order_volume(spark, medium_data):
    sources = Sources(spark, medium_data)
    items_df = sources["order_items"].withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.lit(20)))
    )
    forecasts = table(
        forecast_categories(
            SourceStar(sources.replacing(order_items=items_df)), date(2027, 1, 1)
        )
    )
    abs_error = (forecasts.actual_units - forecasts.forecast_units).abs().sum()
    assert (
        abs_error
        < 0.85 * (forecasts.actual_units - forecasts.last_year_units).abs().sum()
    )


def test_delivery_model_learns_rare_slow_carrier_never_on_first_order_line(spark):
    orders, items = [], []
    history = [
        (2017, carrier)
        for carrier in range(30)
        for _ in range(12 if carrier == 29 else 30)
    ]
    for order_id, (year, carrier) in enumerate([*history, (2019, 0), (2019, 29)]):
        purchased = datetime(year, 1, 1)
        delivered = purchased + timedelta(30 if carrier == 29 else 4 + order_id % 3)
        timestamps = {
            "order_purchase_timestamp": purchased,
            "order_delivered_customer_date": delivered,
        }
        orders.append({"order_id": str(order_id), **timestamps})
        items += [
            {
                "order_id": str(order_id),
                "order_item_id": item_id,
                "carrier": f"c{item_carrier}",
            }
            for item_id, item_carrier in enumerate([0, carrier])
        ]
    sources = create_sources(spark, shop_orders=orders, order_items=items)
    predictions_df = predict_delivery_days(sources, date(2018, 1, 1))
    (_, fast_days), (_, slow_days) = collect_sorted_rows(
        predictions_df, "actual_days", "predicted_days"
    )
    assert fast_days == pytest.approx(5, abs=1) and slow_days == pytest.approx(
        30, abs=5
    )


def test_total_forecast_extrapolates_trend_and_seasonality():
    def units(month: int) -> int:
        return (1000 + 50 * month) * (2 if month % 12 == 1 else 1)

    forecast = forecast_total_units(
        {month: units(month) for month in range(48)}, range(48, 51)
    )
    assert forecast == pytest.approx(
        [units(month) for month in range(48, 51)], rel=0.01
    )


@settings(database=None, deadline=None)
@given(st.dictionaries(st.integers(0, 59), st.integers(1, 10**12)))
def test_total_forecast_is_finite_and_non_negative(history):
    assert all(
        0 <= units < np.inf for units in forecast_total_units(history, range(60, 66))
    )
