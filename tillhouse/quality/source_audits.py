"""Pre-load audits of the source tables. Clean data returns no rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import (
    UNKNOWN_DATE_KEY,
    date_key,
    date_key_in_period,
    shift_years,
)
from tillhouse.functions.money import convert_currency
from tillhouse.operators.grouping import union_by_name
from tillhouse.operators.profile import unmatched_values
from tillhouse.sources.manifest import MANIFEST
from tillhouse.sources.tables import Sources
from tillhouse.workspace import materialize

# Foreign key columns by source table.
FOREIGN_KEY_COLUMNS = {
    "shop_orders": ("customer_id",),
    "order_items": ("order_id", "product_id", "seller_id"),
    "order_payments": ("order_id",),
    "order_reviews": ("order_id",),
    "product_master": ("product_category_name",),
    "sellers": ("seller_zip_code_prefix",),
    "inventory_snapshots": ("product_id",),
}

# The parent (table, column) referenced by each foreign key.
PARENT_KEYS = {
    "customer_id": ("customer_profiles", "customer_id"),
    "order_id": ("shop_orders", "order_id"),
    "product_id": ("product_master", "product_id"),
    "seller_id": ("sellers", "seller_id"),
    "product_category_name": ("category_translation", "product_category_name"),
    "seller_zip_code_prefix": ("geolocation", "geolocation_zip_code_prefix"),
}

# Sources covered by the key audit. Geolocation is excluded because its only key is the row position.
KEYED_SOURCES = (
    "shop_orders",
    "order_items",
    "order_payments",
    "order_reviews",
    "customer_profiles",
    "product_master",
    "sellers",
    "category_translation",
    "inventory_snapshots",
    "marketing_campaigns",
)

# Maximum string column lengths in a relational warehouse, in characters.
TEXT_LIMITS = {
    "customer_profiles": {
        "customer_id": 50,
        "gender": 20,
        "income_segment": 50,
        "city": 100,
        "state": 50,
        "country": 50,
        "loyalty_tier": 50,
        "preferred_channel": 50,
        "customer_segment": 50,
    },
    "product_master": {
        "product_id": 50,
        "sku": 50,
        "brand": 50,
        "collection": 100,
        "material": 50,
        "color": 50,
        "size": 50,
        "supplier": 100,
        "product_status": 50,
    },
    "marketing_campaigns": {
        "campaign_id": 50,
        "campaign_name": 255,
        "channel": 50,
        "campaign_type": 50,
    },
    "order_items": {"order_id": 50, "carrier": 100, "shipping_method": 50},
}

# Unit amounts must be below this limit after currency conversion to fit DECIMAL(10, 2).
AMOUNT_LIMIT = 100_000_000


def find_dangling_references(sources: Sources) -> DataFrame:
    """Return orphaned foreign keys and dates outside the calendar range, with row counts."""
    return _orphans(sources).unionByName(_find_dates_outside_calendar(sources))


def find_duplicate_keys(
    sources: Sources, names: Iterable[str] = KEYED_SOURCES
) -> DataFrame:
    """Return keys that are duplicated or contain nulls.

    For a duplicate key, `distinct_rows` is 1 for exact duplicates and greater for conflicting rows.

    The first pass shuffles only key hashes. Keys and full rows are then compared exactly, but only
    for the candidate hashes.
    """
    key_columns = ["table_name", "key_value"]
    keyed_rows = union_by_name(
        _select_row_keys(name, sources[name]) for name in names
    ).withColumn("key_hash", F.xxhash64(*key_columns))
    has_null = F.bool_or("has_null").alias("has_null")
    is_violation = "row_count > 1 OR has_null"
    hash_counts = keyed_rows.groupBy("key_hash").agg(
        F.count("*").alias("row_count"), has_null
    )
    candidate_hashes = materialize(hash_counts.filter(is_violation).select("key_hash"))
    return (
        keyed_rows.join(candidate_hashes, "key_hash", "left_semi")
        .groupBy(*key_columns, "has_null", "whole_row")
        .count()
        .groupBy(*key_columns)
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("distinct_rows"),
            has_null,
        )
        .filter(is_violation)
    )


def find_oversized_values(sources: Sources) -> DataFrame:
    """Return values that exceed database column length or precision limits, with their row keys."""

    def check_limits(name: str) -> DataFrame:
        df = sources[name]
        exceeds_limit = {
            column: F.length(column) > limit
            for column, limit in TEXT_LIMITS[name].items()
        }
        if name == "order_items":
            for column in ("price", "freight_value"):
                amount = convert_currency(F.col(column), sources.settings.exchange_rate)
                exceeds_limit[column] = F.abs(amount) >= AMOUNT_LIMIT
        oversized_values = {
            column: F.when(condition, F.col(column))
            for column, condition in exceeds_limit.items()
        }
        return df.filter(reduce(or_, exceeds_limit.values())).select(
            F.lit(name).alias("table_name"),
            F.concat_ws("|", *MANIFEST[name].key).alias("row_key"),
            _explode_column_values(oversized_values, "value"),
        )

    violations = union_by_name(map(check_limits, TEXT_LIMITS)).dropna(subset="value")
    return violations.select("table_name", "column_name", "row_key", "value").distinct()


def _select_row_keys(name: str, df: DataFrame) -> DataFrame:
    def to_string_array(columns: Iterable[str]) -> Column:
        return F.array(*(F.col(column).cast("string") for column in columns))

    key_columns = MANIFEST[name].key
    return df.select(
        F.lit(name).alias("table_name"),
        F.array_join(to_string_array(key_columns), "|", "<null>").alias("key_value"),
        reduce(or_, map(F.isnull, key_columns)).alias("has_null"),
        to_string_array(df.columns).alias("whole_row"),
    )


def _explode_column_values(values: Mapping[str, Column], value_column: str) -> Column:
    """Unpivot `values` into one row per entry, with `column_name` and a string `value_column`."""
    structs = (
        F.struct(
            F.lit(column).alias("column_name"), value.cast("string").alias(value_column)
        )
        for column, value in values.items()
    )
    return F.inline(F.array(*structs))


def _orphans(sources: Sources) -> DataFrame:
    def select_parent_keys(table: str, column: str) -> DataFrame:
        df = sources[table].select(column)
        return df if MANIFEST[table].key == (column,) else df.distinct()

    foreign_keys = {
        name: sources[name].select(*columns)
        for name, columns in FOREIGN_KEY_COLUMNS.items()
    }
    parent_keys = {
        column: select_parent_keys(*parent) for column, parent in PARENT_KEYS.items()
    }
    return unmatched_values(foreign_keys, parent_keys).withColumnRenamed(
        "value", "missing_value"
    )


def _find_dates_outside_calendar(sources: Sources) -> DataFrame:
    fact_dates = (
        ("shop_orders", "order_purchase_timestamp", sources.settings.year_shift),
        ("inventory_snapshots", "snapshot_date", 0),
        ("marketing_campaigns", "start_date", 0),
    )
    date_keys = union_by_name(
        sources[table].select(
            F.lit(table).alias("table_name"),
            F.lit(column).alias("column_name"),
            date_key(shift_years(F.col(column).cast("date"), year_shift)).alias(
                "date_sk"
            ),
        )
        for table, column, year_shift in fact_dates
    )
    date_sk = F.col("date_sk")
    formatted_key = F.when(
        date_sk == UNKNOWN_DATE_KEY, str(UNKNOWN_DATE_KEY)
    ).otherwise(F.format_string("%08d", date_sk))
    return (
        date_keys.filter(~date_key_in_period(date_sk, sources.settings.calendar))
        .groupBy("table_name", "column_name", formatted_key.alias("missing_value"))
        .agg(F.count("*").alias("row_count"))
    )
