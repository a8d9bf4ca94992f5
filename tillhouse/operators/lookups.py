"""Salted lookup joins that distribute the rows of a skewed key across tasks.

Adaptive query execution splits a skewed key only once it reaches hundreds of compressed megabytes. That
is too late for a task that must also hold those millions of rows in a hash table.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Keys with more rows than this are considered skewed and split into salt buckets of about this size.
ROWS_PER_SHARE = 250_000

_SALT_COLUMN = "_share"


def find_skewed_keys(rows: DataFrame, key: str) -> dict[object, int]:
    """Return row counts for the skewed values of `key`: at most one entry per `ROWS_PER_SHARE` rows."""
    return dict(
        rows.groupBy(key).count().filter(F.col("count") > ROWS_PER_SHARE).collect()
    )


def salted_left_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    skewed_keys: Mapping[object, int],
    deal_by: str,
) -> DataFrame:
    """Left join on `key`, salting skewed keys. The result does not depend on `skewed_keys`.

    Rows with a skewed key are assigned to salt buckets by hashing the `deal_by` column. Only the
    lookup rows for those keys are replicated to each bucket.
    """
    if not skewed_keys:
        return rows.join(lookup, key, "left")
    is_skewed = F.isnull(key) | F.col(key).isin(
        [value for value in skewed_keys if value is not None]
    )
    num_buckets = F.when(
        is_skewed, math.ceil(max(skewed_keys.values()) / ROWS_PER_SHARE)
    ).otherwise(1)
    salted_rows = rows.withColumn(_SALT_COLUMN, F.pmod(F.hash(deal_by), num_buckets))
    salted_lookup = lookup.withColumn(
        _SALT_COLUMN, F.explode(F.sequence(F.lit(0), num_buckets - 1))
    )
    return salted_rows.join(salted_lookup, [key, _SALT_COLUMN], "left").drop(
        _SALT_COLUMN
    )
