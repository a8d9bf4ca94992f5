"""Primary key, unique and foreign key constraint checks for the star schema."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillhouse.operators.grouping import union_by_name
from tillhouse.operators.profile import (
    duplicate_integers,
    unmatched_integers,
    value_counts,
)
from tillhouse.star.schema import DIMENSIONS, FACTS, TABLES

PRIMARY_KEY = "primary key"
UNIQUE = "unique"
FOREIGN_KEY = "foreign key"


class ConstraintError(RuntimeError):
    """Raised when a key that other tables depend on is null or duplicated."""


def key_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return duplicate or null primary and natural keys in the given star schema tables."""
    primary_keys = {name: df.select(TABLES[name].key) for name, df in tables.items()}
    natural_keys = {
        name: df.select(_natural_key(name))
        for name, df in tables.items()
        if name in DIMENSIONS
    }
    key_counts = [_format_violations(duplicate_integers(primary_keys), PRIMARY_KEY)]
    if natural_keys:
        key_counts.append(_format_violations(value_counts(natural_keys), UNIQUE))
    return union_by_name(key_counts).filter("row_count > 1 OR key_value IS NULL")


def foreign_key_violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return non-null foreign keys with no matching dimension row, given a complete star schema.

    Each fact table's keys are aggregated into bitmasks before the lookup.
    """
    foreign_keys = {
        name: tables[name].select(
            *(DIMENSIONS[dimension].key for dimension in fact.dimensions)
        )
        for name, fact in FACTS.items()
    }
    dimension_keys = {
        table.key: tables[name].select(table.key) for name, table in DIMENSIONS.items()
    }
    return _format_violations(
        unmatched_integers(foreign_keys, dimension_keys), FOREIGN_KEY
    )


def require_valid_keys(tables: Mapping[str, DataFrame]) -> None:
    """Raise `ConstraintError` if any primary or natural key in the given tables is duplicated or null."""
    if violation := _first(key_violations(tables)):
        raise ConstraintError(
            f"{violation.table_name} breaks the {violation.rule} rule on {violation.column_name}: "
            f"{violation.row_count} rows hold {violation.key_value!r}"
        )


def require_unique(keys: Mapping[str, DataFrame]) -> None:
    """Raise `ConstraintError` if any of the single-column tables has a duplicate non-null value."""
    if duplicate := _first(
        value_counts(keys).filter("row_count > 1 AND value IS NOT NULL")
    ):
        raise ConstraintError(
            f"{duplicate.table_name} holds the key {duplicate.value!r} more than once"
        )


def _natural_key(dimension: str) -> Column:
    """Encode a dimension's natural key as one column, which is null only if its first column is null."""
    key_columns = DIMENSIONS[dimension].natural_key
    key_value = (
        F.to_json(F.array(*key_columns))
        if len(key_columns) > 1
        else F.col(key_columns[0])
    )
    return F.when(F.isnotnull(key_columns[0]), key_value).alias(", ".join(key_columns))


def _format_violations(counts: DataFrame, rule: str) -> DataFrame:
    key_value = F.col("value").cast("string").alias("key_value")
    return counts.select(
        "table_name", "column_name", F.lit(rule).alias("rule"), key_value, "row_count"
    )


def _first(violations: DataFrame) -> Row | None:
    # Sorting makes the error message deterministic and scans all partitions in parallel.
    return violations.orderBy(*violations.columns).first()
