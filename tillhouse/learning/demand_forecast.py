"""Top-down forecast of monthly unit sales by category.

Per-category series are too noisy to estimate trend or seasonality, but the shop total shows both.
The total is therefore forecast as a linear trend with multiplicative monthly seasonality, then
allocated to categories by their recent share of sales.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from typing import TypeVar

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_index, date_to_month_index
from tillhouse.functions.money import null_to_zero, ratio
from tillhouse.star.model import Star
from tillhouse.star.slicers import IN_CALENDAR
from tillhouse.workspace import materialize

# Half-life of the decay weights used for the trend and the category shares.
HALF_LIFE_MONTHS = 18

# Separating seasonality from trend needs repeated months, so it is shrunk: by half at this history length.
SHRINKAGE_MONTHS = 18

_FIT_ITERATIONS = 10

Age = TypeVar("Age", float, np.ndarray, Column)


def forecast_categories(
    star: Star, first_month: date, horizon_months: int = 6
) -> DataFrame:
    """Forecast category units from sales before `first_month`, alongside actual and prior-year units."""
    origin = date_to_month_index(first_month)
    horizon = range(origin, origin + horizon_months)
    period, units = F.col("period"), F.col("units")
    monthly_sales = materialize(
        star.rows("fact_sales", ["category", "full_date", "quantity"], IN_CALENDAR)
        .groupBy("category", month_index(F.col("full_date")).alias("period"))
        .agg(F.sum("quantity").alias("units"))
    )

    # Collects only one row per calendar month.
    history = dict(
        monthly_sales.filter(period < origin)
        .groupBy(period)
        .agg(F.sum(units))
        .collect()
    )
    forecast_totals = forecast_total_units(history, horizon)
    weighted_total = sum(
        count * _decay_weight(origin - month) for month, count in history.items()
    )
    weighted_units = F.sum(
        F.when(period < origin, units * _decay_weight(origin - period))
    )
    share = null_to_zero(ratio(weighted_units, F.lit(weighted_total)))

    forecasts = (
        F.struct(
            F.lit(date(month // 12, month % 12 + 1, 1)).alias("month_start"),
            null_to_zero(F.sum(F.when(period == month, units))).alias("actual_units"),
            null_to_zero(F.sum(F.when(period == month - 12, units))).alias(
                "last_year_units"
            ),
            F.round(share * total, 3).alias("forecast_units"),
        )
        for month, total in zip(horizon, forecast_totals, strict=True)
    )
    return (
        monthly_sales.groupBy("category")
        .agg(F.min(period).alias("first_sold"), F.array(*forecasts).alias("months"))
        .filter(F.col("first_sold") < origin)
        .select("category", F.inline("months"))
    )


def forecast_total_units(
    history: Mapping[int, int], horizon: Sequence[int]
) -> list[float]:
    """Forecast total units by month index, alternately fitting the trend and the seasonal factors."""
    if not history:
        return [0.0] * len(horizon)
    months = np.arange(min(history), horizon[0])
    units = np.array([history.get(month, 0) for month in months], dtype=float)
    seasonal_weight = 1 / (1 + (SHRINKAGE_MONTHS / len(months)) ** 6)

    weights = np.sqrt(_decay_weight(horizon[0] - months))
    seasonality = np.ones(12)
    for _ in range(_FIT_ITERATIONS):
        weighted_seasonality = seasonality[months % 12] * weights
        design = np.column_stack(
            [weighted_seasonality, weighted_seasonality * (months - horizon[0])]
        )
        # The extra row regularizes the slope towards zero, which only matters for very short histories.
        level, slope = np.linalg.lstsq(
            np.vstack([design, [0, 1]]), np.append(units * weights, 0)
        )[0]
        trend = np.maximum(level + slope * (months - horizon[0]), 0)
        actual, expected = (
            np.bincount(months % 12, values, 12) for values in (units, trend)
        )
        seasonality = 1 + seasonal_weight * (
            np.divide(actual, expected, out=np.ones(12), where=expected > 0) - 1
        )

    future_months = np.array(horizon)
    return (
        np.maximum(level + slope * (future_months - horizon[0]), 0)
        * seasonality[future_months % 12]
    ).tolist()


def _decay_weight(months_ago: Age) -> Age:
    return 0.5 ** (months_ago / HALF_LIFE_MONTHS)
