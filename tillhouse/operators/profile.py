"""Column-level data profiling across multiple tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.columns import DOUBLE, LONG, TEXT
from tillhouse.functions.money import null_to_zero, ratio
from tillhouse.operators.grouping import union_by_name
from tillhouse.operators.joins import null_safe_join
from tillhouse.workspace import materialize

_BLOCK_KEY = ["field", "block"]


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the `table_name` and `row_count` of each table."""
    return union_by_name(
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )


def null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the `position`, row count, null count and null percentage for each table and column."""
    counts_df = union_by_name(
        df.agg(
            F.lit(name).alias("table_name"),
            F.lit(df.columns).alias("names"),
            F.count("*").alias("row_count"),
            F.array(*map(F.count, df.columns)).alias("filled"),
        )
        for name, df in tables.items()
    )
    null_count = F.col("row_count") - F.get("filled", "position")
    return counts_df.select(
        "*", F.posexplode("names").alias("position", "column_name")
    ).select(
        "table_name",
        "column_name",
        "position",
        "row_count",
        null_count.alias("missing_values"),
        null_to_zero(ratio(100 * null_count, F.col("row_count"))).alias(
            "missing_percentage"
        ),
    )


def value_counts(tables: Mapping[str, DataFrame], data_type: str = TEXT) -> DataFrame:
    """Return the `row_count` of each `value`, cast to `data_type`, by `table_name` and `column_name`.

    All tables share one shuffle, with the table and column names encoded as a small integer index.
    """
    return _count_values(_unpivot(tables, data_type), tables)


def duplicate_integers(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the `value_counts` of duplicate or null integers.

    Each block of 64 consecutive values is shuffled as one bitmask. Individual values are counted
    only in blocks that have more rows than set bits.
    """
    values_df = _unpivot_integers(tables)
    blocks_df = (
        _build_bitmasks(values_df)
        .filter("block IS NULL OR row_count > bit_count(mask)")
        .select(*_BLOCK_KEY)
    )
    return _count_values(_join_blocks(values_df, blocks_df), tables).filter(
        "row_count > 1 OR value IS NULL"
    )


def unmatched_integers(
    children: Mapping[str, DataFrame], parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Return `unmatched_values` for integers, shuffling and comparing them as bitmasks of 64 values."""
    values_df = _unpivot_integers(children)
    parent_masks_df = _build_bitmasks(_unpivot_integers(parents)).select(
        F.get(F.lit(list(parents)), "field").alias("column_name"),
        "block",
        F.col("mask").alias("known"),
    )
    unmatched_masks_df = (
        _build_bitmasks(values_df)
        .withColumn(
            "column_name", F.get(_field_metadata(children), "field")["column_name"]
        )
        .join(parent_masks_df, ["block", "column_name"], "left")
        .selectExpr(*_BLOCK_KEY, "mask & ~nvl(known, 0L) AS lacking")
        .filter("lacking != 0")
    )
    return _count_values(
        _join_blocks(values_df, unmatched_masks_df).filter("bit & lacking != 0"),
        children,
    )


def unmatched_values(
    children: Mapping[str, DataFrame],
    parents: Mapping[str, DataFrame],
    data_type: str = TEXT,
) -> DataFrame:
    """Return the `value_counts` of non-null child values that are missing from their parent table.

    `parents` maps each child column name to a single-column parent table.
    """
    parent_values_df = union_by_name(
        df.select(
            F.lit(column).alias("column_name"), df[0].cast(data_type).alias("value")
        )
        for column, df in parents.items()
    )
    counts_df = value_counts(children, data_type).filter(F.col("value").isNotNull())
    return counts_df.join(
        parent_values_df, ["value", "column_name"], "left_anti"
    ).select(*counts_df.columns)


def value_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row, null and exact distinct counts per table and column, plus total length for strings."""
    group_keys = ["table_name", "column_name"]
    row_count = F.col("row_count")
    stats_df = (
        value_counts(tables)
        .groupBy(*group_keys)
        .agg(
            F.sum(row_count).alias("row_count"),
            F.sum(F.when(F.isnull("value"), row_count)).alias("null_count"),
            F.count("value").alias("distinct_count"),
            F.sum(F.length("value") * row_count).alias("total_chars"),
        )
    )
    metadata_df = stats_df.sparkSession.range(1, numPartitions=1).select(
        F.inline(_field_metadata(tables))
    )
    return metadata_df.join(F.broadcast(stats_df), group_keys, "left").select(
        *group_keys,
        *(
            null_to_zero(name).alias(name)
            for name in ("row_count", "null_count", "distinct_count")
        ),
        F.when(F.col("kind") == TEXT, null_to_zero("total_chars")).alias("total_chars"),
    )


def _unpivot(tables: Mapping[str, DataFrame], data_type: str) -> DataFrame:
    """Unpivot the tables to one row per `value`, with its column's `_field_metadata` index as `field`."""
    unpivoted_dfs, offset = [], 0
    for df in tables.values():
        # Adding zero normalizes -0.0 to 0.0, so both count as the same value.
        value_exprs = (
            f"`{name}` + 0" if type_ == DOUBLE else f"`{name}`"
            for name, type_ in df.dtypes
        )
        casts_sql = ", ".join(f"CAST({expr} AS {data_type})" for expr in value_exprs)
        exploded_df = df.selectExpr(
            f"posexplode(array({casts_sql})) AS (position, value)"
        )
        unpivoted_dfs.append(
            exploded_df.selectExpr(f"position + {offset} AS field", "value")
        )
        offset += len(df.columns)
    return union_by_name(unpivoted_dfs)


def _count_values(values_df: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    counts_df = values_df.groupBy("field", "value").agg(F.count("*").alias("row_count"))
    labeled_df = counts_df.withColumn("field", F.get(_field_metadata(tables), "field"))
    return labeled_df.select(
        "field.table_name", "field.column_name", "value", "row_count"
    )


def _unpivot_integers(tables: Mapping[str, DataFrame]) -> DataFrame:
    return _unpivot(tables, LONG).selectExpr(
        "*", "shiftright(value, 6) AS block", "shiftleft(1L, int(value & 63)) AS bit"
    )


def _build_bitmasks(values_df: DataFrame) -> DataFrame:
    return values_df.groupBy(*_BLOCK_KEY).agg(
        F.bit_or("bit").alias("mask"), F.count("*").alias("row_count")
    )


def _join_blocks(values_df: DataFrame, blocks_df: DataFrame) -> DataFrame:
    """Join values to blocks, materializing the blocks so Spark can broadcast them if they are small."""
    blocks_df = materialize(blocks_df)
    # Safe to collect: at most one row per profiled column.
    field_ids = [row.field for row in blocks_df.select("field").distinct().collect()]
    return null_safe_join(
        values_df.filter(F.col("field").isin(field_ids)), blocks_df, _BLOCK_KEY
    )


def _field_metadata(tables: Mapping[str, DataFrame]) -> Column:
    """Return a literal array with the table name, name and data type of each column, in order."""
    structs_sql = ", ".join(
        f"struct({table!r} AS table_name, {name!r} AS column_name, {data_type!r} AS kind)"
        for table, df in tables.items()
        for name, data_type in df.dtypes
    )
    return F.expr(f"array({structs_sql})")
