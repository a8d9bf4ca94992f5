"""Bucketing of numeric values into business labels."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

HEALTHY = "Healthy"
LOW_STOCK = "Low Stock"
REORDER = "Reorder"
OUT_OF_STOCK = "Out of Stock"

# Customer age bands with their inclusive (min, max) ages.
AGE_BANDS = {
    "18-25": (18, 25),
    "26-35": (26, 35),
    "36-45": (36, 45),
    "46-55": (46, 55),
    "55+": (56, 100),
}


def age_band(age: Column, bands: Mapping[str, tuple[int, int]] = AGE_BANDS) -> Column:
    """Return the label of the band containing `age`, or null if none matches."""
    return F.coalesce(
        *(F.when(age.between(*bounds), label) for label, bounds in bands.items())
    )


def low_stock_status(stock: Column, below: int) -> Column:
    """Classify stock against a single threshold for all products. Null stock is labelled healthy."""
    return _stock_status(stock, stock < below, LOW_STOCK)


def reorder_status(stock: Column, reorder_level: Column) -> Column:
    """Classify stock against the product's reorder level. The threshold is inclusive."""
    return _stock_status(stock, stock <= reorder_level, REORDER)


def is_valid_score(score: Column) -> Column:
    """Check whether a review score is between one and five stars."""
    return score.between(1, 5)


def is_low_score(score: Column) -> Column:
    """Check whether a valid review score is low (one or two stars)."""
    return score <= 2


def delay_band(days_late: Column) -> Column:
    """Bucket a delivery by the number of days past its estimated date."""
    return (
        F.when(days_late.isNull(), "unknown")
        .when(days_late <= 0, "on_time")
        .when(days_late <= 3, "late_1_3")
        .when(days_late <= 7, "late_4_7")
        .otherwise("late_8_plus")
    )


def _stock_status(stock: Column, is_low: Column, low_label: str) -> Column:
    return F.when(stock == 0, OUT_OF_STOCK).when(is_low, low_label).otherwise(HEALTHY)
