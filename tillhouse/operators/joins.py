"""Null-safe joins on group keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    extra_condition: Column | None = None,
) -> DataFrame:
    """Join on `keys` using null-safe equality, and on `extra_condition` if given.

    Spark reshuffles both sides of a null-safe join. Adaptive query execution can therefore split a
    skewed key in `left` even when `right` has just been aggregated by the same keys.
    """
    right_keys = {key: f"_group_{key}" for key in keys}
    condition = F.lit(True) if extra_condition is None else extra_condition
    for key, right_key in right_keys.items():
        condition &= F.col(key).eqNullSafe(F.col(right_key))
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


def join_group_aggregates(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Join each row to its group's aggregates. Unlike with a window, no task holds a whole group."""
    return null_safe_join(df, df.groupBy(*keys).agg(*aggregates), keys)
