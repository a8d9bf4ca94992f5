"""Consecutive row numbering and cumulative sums that scale to large tables.

An unpartitioned window, or a window over a heavily skewed group, runs in a single task. Here each
partition is processed independently, and only its subtotal is exchanged to compute the offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import null_to_zero
from tillhouse.operators.grouping import sum_by
from tillhouse.workspace import materialize

# monotonically_increasing_id() stores the row position in this many low bits, below the partition ID.
_POSITION_BITS = 33


def number_rows(
    df: DataFrame, output_col: str, start: int = 1, compact: bool = False
) -> DataFrame:
    """Add consecutive row numbers in the current row order.

    The rows are materialized with their positions, so the numbers are stable across evaluations.
    """
    indexed_df = materialize(
        df.withColumn(output_col, F.monotonically_increasing_id()), compact
    )
    position = F.col(output_col).bitwiseAND((1 << _POSITION_BITS) - 1)
    partition_id = F.shiftright(output_col, _POSITION_BITS).cast("int")
    partition_sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    increments = [
        start,
        *(
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
    ]
    partition_offsets = F.lit(np.cumsum(increments, dtype=np.int64))
    return indexed_df.withColumn(
        output_col, F.get(partition_offsets, partition_id) + position
    )


def add_surrogate_key(
    df: DataFrame, key_col: str, order_by: Sequence[Column | str], start: int = 1
) -> DataFrame:
    """Add a sequential surrogate key in ascending order. Keys are deterministic if `order_by` is unique."""
    return number_rows(df.orderBy(*order_by), key_col, start)


def add_running_sums(
    df: DataFrame,
    order_by: Sequence[Column | str],
    amounts: Sequence[str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the inclusive cumulative sum `<amount>_so_far` and the total `<amount>_overall`.

    Both are computed per `within` group, or over the whole table. `order_by` should be unique in
    that scope. Rows are evenly range-partitioned, so a group may span any number of partitions.
    """
    group_key = F.struct(*within) if within else F.lit(0)
    partitioned_df = materialize(
        df.repartitionByRange(*within, *order_by).withColumns(
            {"_range": F.spark_partition_id(), "_group": group_key}
        )
    )

    # Only a partition's first and last groups can span partitions, so this has at most two rows for each.
    group_window = Window.partitionBy("_group")
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (
        sum_by(partitioned_df, ["_range", "_group"], amounts)
        .select(
            "_range",
            "_group",
            F.count("*").over(group_window).alias("_ranges"),
            *(
                F.sum(name).over(preceding_window).alias(f"{name}_so_far")
                for name in amounts
            ),
            *(
                F.sum(name).over(group_window).alias(f"{name}_overall")
                for name in amounts
            ),
        )
        .filter(F.col("_ranges") > 1)
    )

    local_window = Window.partitionBy("_range", "_group").orderBy(*order_by)
    running_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    subtotal_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sums = {}
    for name in amounts:
        sums[f"{name}_so_far"] = null_to_zero(f"{name}_so_far") + null_to_zero(
            F.sum(name).over(running_window)
        )
        sums[f"{name}_overall"] = F.coalesce(
            f"{name}_overall", F.sum(name).over(subtotal_window)
        )
    return (
        partitioned_df.join(F.broadcast(offsets_df), ["_range", "_group"], "left")
        .withColumns(sums)
        .drop("_range", "_group", "_ranges")
    )
