"""Exact medians and quantiles that, unlike Spark's exact percentile, never hold a whole group in memory."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.numbering import add_running_sums


def median_by(
    counts_df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return each group's median, averaging the two middle values for even-sized groups.

    `counts_df` has one row per group and distinct non-null value, with its frequency as `count`.
    """
    cumulative_df = add_running_sums(counts_df, [value_col], ["count"], within=keys)
    cum_count = F.col("count_so_far")
    total = F.col("count_overall")
    middle_df = cumulative_df.filter(
        (2 * cum_count >= total) & (2 * (cum_count - F.col("count")) <= total)
    )
    return middle_df.groupBy(*keys).agg(
        ((F.min(value_col) + F.max(value_col)) / 2).cast("double").alias(output_col)
    )


def with_quantile_scores(
    df: DataFrame, metrics: Mapping[str, Column], num_buckets: int
) -> DataFrame:
    """Score each non-null metric from 1 to `num_buckets` by the fraction of rows strictly below it.

    The score is 1 + floor(num_buckets * lower rows / all rows), so ties get the same score. Only the
    `num_buckets - 1` cut points of each metric are computed; the input rows are never sorted.
    `df` is evaluated twice, so materialize it first if it is expensive to compute.
    """
    observations = F.array(
        *(
            F.struct(F.lit(name).alias("metric"), value.alias("value"))
            for name, value in metrics.items()
        )
    )
    counts_df = df.select(F.inline(observations)).groupBy("metric", "value").count()
    cumulative_df = add_running_sums(counts_df, ["value"], ["count"], within=["metric"])

    def get_cut_point(bucket: int) -> Column:
        reaches_quantile = (
            F.col("count_so_far") * num_buckets >= F.col("count_overall") * bucket
        )
        return F.min(F.when(reaches_quantile, F.col("value")))

    cut_points = dict(
        cumulative_df.groupBy("metric")
        .agg(F.array(*map(get_cut_point, range(1, num_buckets))))
        .collect()
    )
    return df.withColumns(
        {
            name: sum(
                (
                    (value > cut_point).cast("int")
                    for cut_point in cut_points.get(name, ())
                ),
                F.lit(1),
            )
            for name, value in metrics.items()
        }
    )
