"""Linear models that are fitted with Spark ML and applied as plain column expressions."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import null_to_zero
from tillhouse.operators.joins import null_safe_join
from tillhouse.workspace import materialize

RIDGE_PENALTY = 0.001

# Shrinks each category's encoding towards zero by adding this many pseudo-rows at the global mean.
SMOOTHING_ROWS = 4

_NUM_FOLDS = 10


def with_target_encoding(
    df: DataFrame,
    keys: Sequence[str],
    categoricals: Mapping[str, Column],
    target: Column,
) -> DataFrame:
    """Add `<name>_effect` and `<name>_worst`: the mean and max target encoding of each category array.

    Every category is encoded, regardless of cardinality, as the smoothed deviation of its `target` from
    the global mean. `target` must be null outside the training set. Training rows get out-of-fold
    encodings to prevent target leakage. Categories are trimmed and lowercased because the sources
    format them inconsistently. `df` should be materialized, and `keys` must uniquely identify its rows.
    """
    global_mean = df.agg(F.avg(target)).first()[0] or 0.0
    fold = F.when(
        target.isNotNull(), F.pmod(F.xxhash64(*keys), F.lit(_NUM_FOLDS))
    ).alias("fold")
    category_arrays = F.posexplode(
        F.array(*(values.cast("array<string>") for values in categoricals.values()))
    )
    exploded_df = df.select(
        *keys,
        fold,
        (target - global_mean).alias("excess"),
        category_arrays.alias("kind", "label"),
    )
    exploded_df = exploded_df.withColumn("label", F.explode_outer("label"))
    exploded_df = exploded_df.withColumn("label", F.lower(F.trim("label")))

    def sum_out_of_fold(fold_total: Column) -> Column:
        return F.sum(fold_total).over(Window.partitionBy("kind", "label")) - fold_total

    encoding_keys = ["kind", "label", "fold"]
    encoding = sum_out_of_fold(null_to_zero(F.sum("excess"))) / (
        sum_out_of_fold(F.count("excess")) + SMOOTHING_ROWS
    )
    encodings = materialize(
        exploded_df.groupBy(*encoding_keys).agg(encoding.alias("effect"))
    )
    aggregations = (
        agg_func(F.when(F.col("kind") == index, F.col("effect"))).alias(
            f"{name}_{suffix}"
        )
        for index, name in enumerate(categoricals)
        for suffix, agg_func in (("effect", F.avg), ("worst", F.max))
    )
    row_encodings = (
        null_safe_join(exploded_df, encodings, encoding_keys)
        .groupBy(*keys)
        .agg(*aggregations)
    )
    return materialize(df.join(row_encodings, list(keys)))


def optional(value: Column) -> list[Column]:
    """Return the zero-imputed value and a missing indicator. Null, NaN and infinity count as missing."""
    finite_value = F.when(F.abs(value) < math.inf, value)
    return [F.coalesce(finite_value, F.lit(0.0)), finite_value.isNull().cast("int")]


def log_scale(value: Column) -> Column:
    """Return ln(1 + value), clipping negative inputs to 0 and preserving nulls."""
    return F.log1p(F.when(value < 0, 0.0).otherwise(value.cast("double")))


def fit_linear(
    train_df: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a linear regression and return its prediction of `label`, or 0 if `train_df` is empty."""
    return _fit_glm(train_df, features, label, "gaussian")


def fit_logistic(
    train_df: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    """Fit a logistic regression and return the probability that `label` is true, or 0 if `train_df` is empty."""
    return _fit_glm(train_df, features, label, "binomial")


def _fit_glm(
    train_df: DataFrame, features: Sequence[Column], label: Column, family: str
) -> Column:
    label = label.cast("double")
    variance_checks = (F.min(column) < F.max(column) for column in (label, *features))
    label_mean, label_varies, *feature_varies = train_df.agg(
        F.avg(label), *variance_checks
    ).first()
    selected_features = [
        feature
        for feature, varies in zip(features, feature_varies, strict=True)
        if varies
    ]
    if not label_varies or not selected_features:
        return F.lit(label_mean or 0.0)

    feature_vector = array_to_vector(F.array(*selected_features).cast("array<double>"))
    model = GeneralizedLinearRegression(
        family=family, regParam=RIDGE_PENALTY, tol=1e-3
    ).fit(train_df.select(label.alias("label"), feature_vector.alias("features")))
    weights = model.coefficients.toArray().tolist()
    terms = (
        feature * weight
        for feature, weight in zip(selected_features, weights, strict=True)
    )
    score = sum(terms, F.lit(model.intercept))
    return score if family == "gaussian" else 1 / (1 + F.exp(-score))
