"""Delivery time prediction from features available when an order is placed.

The target is log-transformed because carrier, distance and season have multiplicative effects,
and so that outliers such as lost parcels do not inflate predictions. All of an order's sellers,
carriers and shipping methods contribute, through their mean and maximum target encodings.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import elapsed_days
from tillhouse.learning.linear import (
    fit_linear,
    log_scale,
    optional,
    with_target_encoding,
)
from tillhouse.sources.tables import Sources
from tillhouse.workspace import materialize

MAX_DAYS = 365

_LINE_CATEGORICAL_COLUMNS = ("seller_id", "carrier", "shipping_method")
_KM_PER_DEGREE = 111.2


def predict_delivery_days(sources: Sources, cutoff: date) -> DataFrame:
    """Train on orders delivered before `cutoff` (a shop date) and score those placed on or after it."""
    is_training = F.col("delivered_on") < cutoff
    log_days = F.log1p("actual_days")
    categoricals = {
        **{name: F.col(name) for name in _LINE_CATEGORICAL_COLUMNS},
        "month": F.array("purchase_month"),
    }
    orders = materialize(_build_order_features(sources))
    orders = with_target_encoding(
        orders, ["order_id"], categoricals, F.when(is_training, log_days)
    )

    distance = F.col("distance_km") / 1000
    features = [
        *optional(log_scale(F.col("estimated_days"))),
        *optional(distance),
        optional(F.sqrt(distance))[0],
        F.col("same_state").cast("int"),
        F.col("month_effect"),
        *(
            F.col(f"{name}_{suffix}")
            for name in _LINE_CATEGORICAL_COLUMNS
            for suffix in ("effect", "worst")
        ),
    ]
    predicted_log_days = fit_linear(orders.filter(is_training), features, log_days)
    predicted_days = F.least(
        F.greatest(F.expm1(predicted_log_days), F.lit(0)), F.lit(MAX_DAYS)
    )
    test_df = orders.filter(F.col("purchased_on") >= cutoff)
    return test_df.select(
        "order_id", "actual_days", F.round(predicted_days, 3).alias("predicted_days")
    )


def _build_order_features(sources: Sources) -> DataFrame:
    """Build features for orders with a valid delivery time, including line categoricals and max distance."""
    purchased_at = F.col("order_purchase_timestamp")
    delivered_at = F.col("order_delivered_customer_date")
    orders = sources["shop_orders"].select(
        "order_id",
        "customer_id",
        purchased_at.cast("date").alias("purchased_on"),
        delivered_at.cast("date").alias("delivered_on"),
        F.month(purchased_at).alias("purchase_month"),
        elapsed_days(purchased_at, delivered_at).alias("actual_days"),
        elapsed_days(purchased_at, F.col("order_estimated_delivery_date")).alias(
            "estimated_days"
        ),
    )
    centroids = _compute_zip_centroids(sources)

    def load_locations(table: str, entity: str, state_column: str) -> DataFrame:
        entities = sources[table].withColumnRenamed(
            f"{entity}_zip_code_prefix", "zip_code"
        )
        return entities.join(centroids, "zip_code", "left").selectExpr(
            f"{entity}_id",
            f"{state_column} AS {entity}_state",
            f"lat AS {entity}_lat",
            f"lng AS {entity}_lng",
        )

    delta_lat = F.col("customer_lat") - F.col("seller_lat")
    scaled_delta_lng = (F.col("customer_lng") - F.col("seller_lng")) * F.cos(
        F.radians("seller_lat")
    )
    return (
        orders.filter(F.col("actual_days").between(0, MAX_DAYS))
        .join(
            sources["order_items"]
            .select("order_id", *_LINE_CATEGORICAL_COLUMNS)
            .distinct(),
            "order_id",
            "left",
        )
        .join(
            load_locations("customer_profiles", "customer", "state"),
            "customer_id",
            "left",
        )
        .join(load_locations("sellers", "seller", "seller_state"), "seller_id", "left")
        .groupBy(*(name for name in orders.columns if name != "customer_id"))
        .agg(
            *(F.collect_set(name).alias(name) for name in _LINE_CATEGORICAL_COLUMNS),
            F.max(F.hypot(delta_lat, scaled_delta_lng) * _KM_PER_DEGREE).alias(
                "distance_km"
            ),
            F.bool_and(F.col("customer_state") == F.col("seller_state"))
            .eqNullSafe(True)
            .alias("same_state"),
        )
    )


def _compute_zip_centroids(sources: Sources) -> DataFrame:
    def average_coordinate(coordinate: str) -> Column:
        # Some points have the wrong sign, so average the magnitudes and apply the majority sign.
        return F.avg(F.abs(coordinate)) * F.nullifzero(
            F.sign(F.sum(F.sign(coordinate)))
        )

    return (
        sources["geolocation"]
        .groupBy(F.col("geolocation_zip_code_prefix").alias("zip_code"))
        .agg(
            average_coordinate("geolocation_lat").alias("lat"),
            average_coordinate("geolocation_lng").alias("lng"),
        )
    )
