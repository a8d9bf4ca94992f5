"""Salted joins that spread skewed keys, such as a large host or duplicate group, over many tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.execution import unused_column_name
from tillhouse.workspace import materialize

_ROWS_PER_SALT = 1000


def join_salted(
    rows: DataFrame, lookup: DataFrame, key: str, counts: DataFrame, deal_by: Column
) -> DataFrame:
    """Left join `rows` to a `lookup` table with few rows per `key`. The join key must not be null.

    `counts` holds the row `count` for each key. The most frequent keys, at most one per shuffle
    partition, are broadcast; no other key can exceed the average partition size. Their rows are salted
    into small buckets by hashing `deal_by`, which is deterministic across task retries, and the matching
    lookup rows are replicated for each salt value.
    """
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt_col = max(unused_column_name(rows), unused_column_name(lookup))
    hot_keys = materialize(
        counts.filter(F.col("count") > _ROWS_PER_SALT)
        .orderBy(F.desc("count"), key)
        .limit(n_partitions)
        .select(key, F.ceil(F.col("count") / _ROWS_PER_SALT).alias(salt_col))
    )
    hot_keys = F.broadcast(hot_keys)
    n_salts = F.coalesce(salt_col, F.lit(1))
    salted_rows = rows.join(hot_keys, key, "left").withColumn(
        salt_col, F.pmod(F.xxhash64(deal_by), n_salts)
    )
    salted_lookup = lookup.join(hot_keys, key, "left").withColumn(
        salt_col, F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    # Materialize the lookup so the planner sees its actual size and, if small, broadcasts it to avoid a shuffle.
    return salted_rows.join(materialize(salted_lookup), [key, salt_col], "left").drop(
        salt_col
    )


def join_group_aggregates_salted(
    rows: DataFrame, key: str, deal_by: Column, *aggregates: Column
) -> DataFrame:
    """Join per-`key` `aggregates` back to each row. Rows with a unique key get nulls."""
    group_stats = materialize(
        rows.groupBy(key)
        .agg(F.count("*").alias("count"), *aggregates)
        .filter("count > 1")
    )
    return join_salted(rows, group_stats.drop("count"), key, group_stats, deal_by)
