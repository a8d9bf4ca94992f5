"""Compare a small batch with a large history table without a full scan or shuffle of the history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_key, key_to_date
from tillhouse.operators.joins import null_safe_join


def batch_date_filter(
    batch: DataFrame, days_before: int = 0, days_after: int = 0
) -> Column:
    """Build a `date_sk` predicate covering the batch's dates, extended by the given margins.

    The IN list holds exactly those days, so its size is bounded by the calendar. Using literals allows
    predicate pushdown to skip the files and row groups of other dates.
    """
    day = key_to_date(F.col("date_sk"))
    expanded_day = F.explode_outer(
        F.sequence(F.date_sub(day, days_before), F.date_add(day, days_after))
    )
    days = batch.select("date_sk").distinct().select(expanded_day.alias("day"))
    date_keys = days.agg(F.collect_set(date_key(F.col("day")))).first()[0]
    return F.expr(f"date_sk IN ({', '.join(map(str, date_keys)) or 'NULL'})")


def filter_to_batch_keys(
    history: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the history rows whose keys appear in the batch."""
    return null_safe_join(history, batch.select(*keys), keys, "left_semi")


def filter_new_rows(
    batch: DataFrame, history: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the batch rows whose keys are not in the history.

    A plain anti join would shuffle the history. Filtering it to the batch's keys first lets Spark
    broadcast the batch instead, whenever it is small enough.
    """
    return null_safe_join(
        batch,
        filter_to_batch_keys(history.select(*keys), batch, keys),
        keys,
        "left_anti",
    )
