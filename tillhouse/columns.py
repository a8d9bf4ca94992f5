"""Helpers for table schemas, declared as ordered mappings of column name to SQL type."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TableSchema = Mapping[str, str]

TEXT = "string"
INT = "int"
LONG = "bigint"
DOUBLE = "double"
BOOLEAN = "boolean"
DATE = "date"
TIMESTAMP = "timestamp_ntz"
PRICE = "decimal(10,2)"
AMOUNT = "decimal(15,2)"
PAYMENT = "decimal(18,2)"
TOTAL = "decimal(25,2)"
MARGIN = "decimal(18,4)"


def to_ddl(schema: TableSchema) -> str:
    """Convert the schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def with_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Add any columns missing from `df`, filled with their default values."""
    existing_columns = set(df.columns)
    missing_columns = {
        name: F.lit(value)
        for name, value in defaults.items()
        if name not in existing_columns
    }
    return df.withColumns(missing_columns) if missing_columns else df


def conform_to_schema(df: DataFrame, schema: TableSchema) -> DataFrame:
    """Select only the schema's columns, in order, and cast them to their declared types."""
    return df.selectExpr(
        *(f"CAST(`{name}` AS {dtype}) AS `{name}`" for name, dtype in schema.items())
    )


def create_empty_df(spark: SparkSession, schema: TableSchema) -> DataFrame:
    """Create an empty DataFrame with the given schema that the optimizer can prune from query plans."""
    null_exprs = (
        f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in schema.items()
    )
    return spark.range(0).selectExpr(*null_exprs).filter("false")
