"""Grouped aggregation and row selection, all reduced map-side before any shuffle."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import ratio


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def sum_by(df: DataFrame, keys: Sequence[str], sum_cols: Iterable[str]) -> DataFrame:
    """Group by `keys` and sum each of `sum_cols`, preserving the column names.

    Decimal sums are cast to a fixed precision, so repeated aggregation does not widen the type.
    """
    dtypes = dict(df.dtypes)
    sums = [
        F.expr(f"CAST(sum(`{name}`) AS {_sum_type(dtypes[name])}) AS `{name}`")
        for name in sum_cols
    ]
    return df.groupBy(*keys).agg(*sums) if sums else df.select(*keys).distinct()


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key by `order_by`. Nulls sort first; the other columns break ties."""
    return _pick_per_key(df, keys, order_by, F.min)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the last row per key by `order_by`. Nulls sort first; the other columns break ties."""
    return _pick_per_key(df, keys, order_by, F.max)


def filter_to_max(
    df: DataFrame, column: str, among: DataFrame | None = None
) -> DataFrame:
    """Keep the rows where `column` equals its maximum in `df`, or in `among` if given."""
    max_value = (df if among is None else among).agg(F.max(column)).scalar()
    return df.filter(F.col(column) == max_value)


def top_n_with_ties(df: DataFrame, measure: str, n: int) -> DataFrame:
    """Return the top `n` rows by `measure` with their `rank`, including ties at the cutoff.

    Spark applies the limit per partition first, so only candidate rows reach the final task.
    """
    rank = F.rank().over(Window.orderBy(F.desc(measure)))
    ranked = df.filter(F.col(measure).isNotNull()).withColumn("rank", rank)
    return ranked.filter(F.col("rank") <= n)


def share_of_total(measure: str) -> Column:
    """Return each row's share of the `measure` total. Intended for aggregated rows, not fact tables."""
    return ratio(F.col(measure), F.sum(measure).over(Window.partitionBy()))


def _sum_type(dtype: str) -> str:
    if dtype.startswith("decimal"):
        return f"decimal(25,{dtype.partition(',')[2]}"
    return "double" if dtype in ("float", "double") else "bigint"


def _pick_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    agg_func: Callable[..., Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    candidate = F.struct(F.struct(*order_by).alias("_order"), *value_cols)
    deduplicated = df.groupBy(*keys).agg(agg_func(candidate).alias("_picked"))
    return deduplicated.select(*keys, *(f"_picked.{name}" for name in value_cols))
