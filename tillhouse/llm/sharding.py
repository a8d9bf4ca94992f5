"""Assign rows to shards using best-fit decreasing bin packing, without splitting groups.

Best-fit decreasing processes groups in descending size order and places each in the shard with the
least remaining capacity that still fits it. The algorithm is sequential, but order only matters for
groups that are large relative to a shard, so packing runs in three phases:

1. Large groups (at most `_LARGE_GROUPS_PER_SHARD` per shard) are packed in a single task.
2. Small groups are hash-partitioned into lanes of bounded size. Each lane is allocated remaining
   shard capacity equal to its total size, and all lanes are packed in parallel.
3. Groups that did not fit in their lane (at most one per allocation) go into the leftover capacity.

Only one value per shard and per lane is collected to the driver.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping
from enum import Enum, auto
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.best_fit import BestFitBins
from tillhouse.llm.execution import Columns, map_groups, run_staged_job
from tillhouse.llm.salting import join_salted
from tillhouse.operators.numbering import add_running_sums
from tillhouse.workspace import materialize

_LARGE_GROUPS_PER_SHARD = 32

Allocations = Mapping[int, list[tuple[int, int]]]


class _OverflowPolicy(Enum):
    """How to handle a group that does not fit in any shard."""

    OPENS_A_SHARD = auto()
    OVERFILLS_THE_EMPTIEST = auto()
    WAITS = auto()


def pack_shards(
    df: DataFrame,
    size: Column,
    group: Column,
    order: Column,
    capacity: int,
    lane_groups: int = 50_000,
) -> DataFrame:
    """Add `shard` and `slot` columns, packing rows into shards of `capacity` with best-fit decreasing.

    Rows with the same `group` (a string or binary value) share a shard; nulls form one group. A shard
    exceeds `capacity` only when it holds a single oversized group. Shards and the slots within each
    are numbered consecutively from 0, with slots sorted by `order`. A null or negative `size` counts as 0.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")

    def place_groups(groups_df: DataFrame) -> DataFrame:
        return _place_groups(
            groups_df, capacity, 0, _OverflowPolicy.OPENS_A_SHARD, lane_groups
        )

    return _assign_shards(df, size, group, order, place_groups)


def balance_shards(
    df: DataFrame,
    size: Column,
    group: Column,
    order: Column,
    shards: int,
    lane_groups: int = 50_000,
) -> DataFrame:
    """Like `pack_shards`, but distribute rows across a fixed number of nearly equal-sized shards.

    Capacity is the total size divided evenly among the shards. A larger group gets its own shard and is
    excluded from that calculation. If there are fewer groups than shards, some shards stay empty.
    """
    if shards < 1:
        raise ValueError("shards must be positive")

    def place_groups(groups_df: DataFrame) -> DataFrame:
        total_size = groups_df.agg(F.sum("size")).first()[0] or 0
        remaining_shards = shards
        for (group_size,) in (
            groups_df.select("size").orderBy(F.desc("size")).take(shards - 1)
        ):
            if group_size * remaining_shards > total_size:
                total_size = total_size - group_size
                remaining_shards = remaining_shards - 1
        capacity = max(-(-total_size // remaining_shards), 1)
        return _place_groups(
            groups_df,
            capacity,
            shards,
            _OverflowPolicy.OVERFILLS_THE_EMPTIEST,
            lane_groups,
        )

    return _assign_shards(df, size, group, order, place_groups)


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write each shard as Parquet under `shard=<n>` in a new directory, sorted by slot.

    Rows are range-partitioned, so a large shard spans several files, ordered by file name.
    """
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(output_dir)


def _assign_shards(
    df: DataFrame,
    size: Column,
    group: Column,
    order: Column,
    place_groups: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    def job() -> DataFrame:
        keyed_df = materialize(
            df.select(
                F.struct("*").alias("row"),
                F.greatest(size.cast("long"), F.lit(0)).alias("size"),
                F.unhex(F.coalesce(F.md5(group), F.lit(""))).alias("group"),
                order.alias("order"),
            )
        )
        aggregations = [F.sum("size").alias("size"), F.count("*").alias("count")]
        groups_df = materialize(keyed_df.groupBy("group").agg(*aggregations))
        shards_df = place_groups(groups_df).drop("size")
        placed_df = join_salted(
            keyed_df, shards_df, "group", groups_df, F.col("order")
        ).withColumn("rows", F.lit(1))
        numbered_df = add_running_sums(
            placed_df, ["order", "group"], ["rows"], within=["shard"]
        )
        row = (
            F.col("row")
            .withField("shard", F.col("shard"))
            .withField("slot", F.col("rows_so_far") - 1)
        )
        return numbered_df.select(row.alias("row")).select("row.*")

    return run_staged_job(df.sparkSession, job)


def _place_groups(
    df: DataFrame, capacity: int, shards: int, policy: _OverflowPolicy, lane_groups: int
) -> DataFrame:
    """Return `group`, `size` and the assigned `shard` for each group, starting with `shards` empty shards."""
    free_space = [capacity] * shards

    def pack(
        pending_df: DataFrame,
        lane: Column,
        allocations: Allocations,
        policy: _OverflowPolicy,
    ) -> DataFrame:
        placed_df = materialize(
            _pack_lanes(
                pending_df.withColumn("lane", lane), allocations, capacity, policy
            )
        )
        for shard, used in (
            placed_df.filter("shard IS NOT NULL").groupBy("shard").sum("size").collect()
        ):
            free_space.extend([capacity] * (shard + 1 - len(free_space)))
            free_space[shard] -= used
        return placed_df

    is_large = F.col("size") > capacity // _LARGE_GROUPS_PER_SHARD
    large_df = pack(
        df.filter(is_large), F.lit(0), {0: list(enumerate(free_space))}, policy
    )

    small_df = df.filter(~is_large)
    lane = F.pmod(F.xxhash64("group"), F.lit(1 + small_df.count() // lane_groups))
    lane_sizes = dict(small_df.groupBy(lane).sum("size").collect())
    shortfall = sum(lane_sizes.values()) - sum(free for free in free_space if free > 0)
    if policy is _OverflowPolicy.OPENS_A_SHARD:
        free_space.extend([capacity] * -(-shortfall // capacity))
    small_df = pack(
        small_df,
        lane,
        _allocate_capacity(free_space, lane_sizes),
        _OverflowPolicy.WAITS,
    )

    overflow_df = pack(
        small_df.filter("shard IS NULL"),
        F.lit(0),
        {0: list(enumerate(free_space))},
        policy,
    )
    return large_df.unionByName(small_df.filter("shard IS NOT NULL")).unionByName(
        overflow_df
    )


def _allocate_capacity(
    free_space: list[int], lane_sizes: Mapping[int, int]
) -> Allocations:
    """Allocate free shard capacity to lanes in order, returning (shard, capacity) pairs per lane."""
    available = [(shard, free) for shard, free in enumerate(free_space) if free > 0][
        ::-1
    ]
    allocations = defaultdict(list)
    for lane, required in sorted(lane_sizes.items()):
        while required and available:
            shard, free = available.pop()
            allocations[lane].append((shard, min(free, required)))
            if free > required:
                available.append((shard, free - required))
            required -= min(free, required)
    return allocations


def _pack_lanes(
    df: DataFrame, allocations: Allocations, capacity: int, policy: _OverflowPolicy
) -> DataFrame:
    def pack_batch(batch: pa.RecordBatch, lane_offsets: np.ndarray) -> Columns:
        sizes = batch["size"].to_numpy().tolist()
        shard_ids = []
        for start, end in pairwise(lane_offsets):
            lane_allocations = allocations.get(batch["lane"][start].as_py(), [])
            bins = BestFitBins(lane_allocations)
            next_shard = len(lane_allocations)
            for size in sizes[start:end]:
                shard = bins.put_in_tightest(size)
                if shard is None and policy is _OverflowPolicy.OPENS_A_SHARD:
                    shard, next_shard = next_shard, next_shard + 1
                    bins.add(shard, capacity - size)
                elif shard is None and policy is _OverflowPolicy.OVERFILLS_THE_EMPTIEST:
                    shard = bins.put_in_roomiest(size)
                shard_ids.append(shard)
        return [batch["group"], batch["size"], shard_ids]

    schema = "group binary, size long, shard int"
    return map_groups(
        df.select("lane", "group", "size"),
        "lane",
        schema,
        pack_batch,
        [F.desc("size"), "group"],
    )
