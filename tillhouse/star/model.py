"""Query model for reports: fact rows with dimension attributes, joining only what is requested.

Every report is written once against `Star` and runs on either implementation:

* `StoredStar` reads the built tables, joined on surrogate keys.
* `SourceStar` reads the sources directly. Natural keys replace the surrogate keys, so no key
  generation or materialization is needed first.

A report may group and join by a `*_sk` column, but only a match in the dimension confirms that the
member exists.
"""

from __future__ import annotations

import copy
from abc import ABC, abstractmethod
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import (
    CALENDAR_ATTRIBUTES,
    key_to_date,
    date_key_in_period,
)
from tillhouse.functions.reuse import built_once
from tillhouse.operators.grouping import sum_by
from tillhouse.operators.joins import null_safe_join
from tillhouse.operators.lookups import find_skewed_keys, salted_left_join
from tillhouse.settings import DEFAULT_SETTINGS, Period
from tillhouse.sources.tables import Sources
from tillhouse.star import dimensions, staging
from tillhouse.star.facts import with_inventory_value, with_profit
from tillhouse.star.schema import DIMENSIONS, FACTS
from tillhouse.star.slicers import NO_SLICERS, Slicers
from tillhouse.workspace import materialize

# Partition column of the stored facts: the year of the date key.
YEAR_PARTITION = "date_year"

# A constant 1 available on every fact, so rows can be counted with a sum.
ROW_COUNT = "row_count"

# Aliases for dimension columns in reports, mostly to avoid name collisions.
_REPORT_COLUMN_ALIASES = {
    "dim_product": {"category_name_english": "category"},
    "dim_category": {"category_name_english": "category"},
    "dim_geography": {
        "zip_code": "origin_zip",
        "city": "origin_city",
        "state": "origin_state",
    },
    "dim_warehouse": {
        "city": "warehouse_city",
        "state": "warehouse_state",
        "country": "warehouse_country",
    },
}

# Date columns in dimensions. Each acts as a role-playing calendar for that dimension's facts.
DATE_ROLES = {
    "signup": ("dim_customer", "signup_date"),
    "launch": ("dim_product", "launch_date"),
    "campaign_start": ("dim_campaign", "start_date"),
    "campaign_end": ("dim_campaign", "end_date"),
}

# Attributes such as `signup_year` (an integer) and `launch_quarter` (the first day of the quarter).
_DATE_ROLE_ATTRIBUTES = {
    f"{role}_{grain}": (dimension, column, grain)
    for role, (dimension, column) in DATE_ROLES.items()
    for grain in ("year", "quarter", "month", "day")
}

ATTRIBUTES = {
    name: (
        *[
            _REPORT_COLUMN_ALIASES.get(name, {}).get(column, column)
            for column in table.columns
        ][1:],
        *(
            attribute
            for attribute, (dimension, *_) in _DATE_ROLE_ATTRIBUTES.items()
            if dimension == name
        ),
    )
    for name, table in DIMENSIONS.items()
}

# Measures that depend on the product cost, mapped to the transform that adds them.
_COST_MEASURE_TRANSFORMS = {
    "profit": with_profit,
    "margin": with_profit,
    "inventory_value": with_inventory_value,
}


class Star(ABC):
    """Base class for querying facts and their related dimensions."""

    def __init__(self, spark: SparkSession, calendar: Period) -> None:
        self.spark = spark
        self.calendar = calendar
        self._extracts: dict[str, DataFrame] = {}
        self._orders: DataFrame | None = None
        self._order_attributes: set[str] = set()

    def members(self, dimension: str, attributes: Sequence[str] = ()) -> DataFrame:
        """Return a dimension's key and the given attributes."""
        dimension_df = self._dimension(dimension, attributes)
        aliased_df = dimension_df.withColumnsRenamed(
            _REPORT_COLUMN_ALIASES.get(dimension, {})
        )
        return aliased_df.select(
            DIMENSIONS[dimension].key, *map(_attribute_column, attributes)
        )

    def rows(
        self, fact: str, columns: Sequence[str], slicers: Slicers = NO_SLICERS
    ) -> DataFrame:
        """Return the requested fact columns and dimension attributes, filtered by the slicers.

        Lookups never drop or duplicate rows: unmatched keys get null attributes.
        """
        detail_df, *order_dfs = self._resolve(fact, columns, slicers)
        return _join_orders(detail_df, order_dfs).select(*columns)

    def order_totals(
        self,
        by: Sequence[str],
        amounts: Sequence[str] = (),
        slicers: Slicers = NO_SLICERS,
    ) -> DataFrame:
        """Aggregate sales by `order_id` and the `by` columns.

        Counting these rows gives the distinct orders per group. When reading from the sources, lines
        are aggregated before the join to orders, so even a very large order is one row in that join.

        Lookups and partial aggregation run in the same task, so a hot key such as a best seller must be
        spread across tasks. To detect skew, this call eagerly counts the lines by each lookup key.
        """
        columns = list(dict.fromkeys(["order_id", *by, *amounts]))
        if self._has_order_totals({*by, *slicers.choices}, amounts):
            return self._reading("fact_sales", self._orders).rows(
                "fact_sales", columns, slicers
            )

        detail_df, *order_dfs = self._resolve(
            "fact_sales", columns, slicers, spread=True
        )
        grain = [name for name in detail_df.columns if name in ("order_id", *by)]
        return _join_orders(sum_by(detail_df, grain, amounts), order_dfs).select(
            *columns
        )

    def size(self, fact: str, period: Period | None = None) -> int:
        """Return an upper bound on a fact's row count in a period, computed without joins."""
        if fact in self._extracts:
            return self._extracts[fact].count()
        return self._fact(fact, period and period.overlap(self.calendar), ())[0].count()

    def rows_for_any(
        self, fact: str, columns: Sequence[str], selections: Sequence[Slicers]
    ) -> DataFrame:
        """Return a superset of the fact rows matching any selection. Date filters are pushed down."""
        periods = [
            slicers.period and slicers.period.overlap(self.calendar)
            for slicers in selections
        ]
        scan_period = (
            Period(min(p.first for p in periods), max(p.last for p in periods))
            if all(periods)
            else None
        )
        predicate = F.lit(False)
        filter_columns = {"date_sk"}
        for slicers, period in zip(selections, periods, strict=True):
            predicate |= slicers.condition() & (
                date_key_in_period(F.col("date_sk"), period) if period else F.lit(True)
            )
            filter_columns.update(slicers.choices)
        return (
            self.rows(fact, sorted({*columns, *filter_columns}), Slicers(scan_period))
            .filter(predicate)
            .select(*columns)
        )

    def with_extract(
        self,
        fact: str,
        columns: Sequence[str],
        selections: Sequence[Slicers] = (NO_SLICERS,),
    ) -> Star:
        """Return a copy with a materialized extract of one fact, shared by reports within `selections`."""
        return self._reading(
            fact, materialize(self.rows_for_any(fact, columns, selections))
        )

    def with_order_totals(
        self, customer_attributes: Sequence[str], amounts: Sequence[str]
    ) -> Star:
        """Return a copy with materialized per-order totals, which `order_totals` reuses when possible."""
        star = copy.copy(self)
        star._orders = materialize(
            self.order_totals(["date_sk", *customer_attributes], amounts)
        )
        star._order_attributes = {"date_sk", *CALENDAR_ATTRIBUTES, *customer_attributes}
        return star

    def parent_keys(self, names: Sequence[str]) -> dict[str, DataFrame]:
        """Return the key columns, by table, that must be unique for lookups in these dimensions."""
        return {name: self.members(name) for name in names}

    @abstractmethod
    def _dimension(self, name: str, attributes: Collection[str]) -> DataFrame:
        """Return a dimension with its key and at least the given attributes."""

    @abstractmethod
    def _fact(
        self, name: str, period: Period | None, required_columns: Collection[str]
    ) -> list[DataFrame]:
        """Return a fact's rows in a period, as one DataFrame or as detail rows plus the orders to join."""

    def _has_order_totals(self, attributes: set[str], amounts: Sequence[str]) -> bool:
        if self._orders is None:
            return False
        return attributes <= self._order_attributes and set(amounts) <= set(
            self._orders.columns
        )

    def _reading(self, fact: str, extract_df: DataFrame) -> Star:
        star = copy.copy(self)
        star._extracts = {**self._extracts, fact: extract_df}
        return star

    def _resolve(
        self, fact: str, columns: Sequence[str], slicers: Slicers, spread: bool = False
    ) -> list[DataFrame]:
        required_columns = {*columns, *slicers.choices}
        period = slicers.period and slicers.period.overlap(self.calendar)
        if fact in self._extracts:
            dfs = [_filter_by_period(self._extracts[fact], period)]
        else:
            dfs = self._fact(fact, period, required_columns)
        if ROW_COUNT in required_columns:
            dfs[0] = dfs[0].withColumn(ROW_COUNT, F.lit(1))

        dfs = [
            self._with_attributes(df, fact, required_columns, spread and df is dfs[0])
            for df in dfs
        ]
        if unknown_columns := required_columns.difference(*(df.columns for df in dfs)):
            raise ValueError(
                f"{fact} has no column or attribute {', '.join(sorted(unknown_columns))}"
            )
        if not slicers.choices:
            return dfs
        return [slicers.on(df.columns).select(df) for df in dfs]

    def _with_attributes(
        self, rows: DataFrame, fact: str, required_columns: set[str], spread: bool
    ) -> DataFrame:
        input_df, input_columns = rows, set(rows.columns)
        missing_columns = required_columns - input_columns
        cost_transforms = {
            _COST_MEASURE_TRANSFORMS[name]
            for name in missing_columns & _COST_MEASURE_TRANSFORMS.keys()
            if "product_sk" in input_columns
        }
        if cost_transforms:
            missing_columns |= {"cost_price"} - input_columns

        for dimension in FACTS[fact].dimensions:
            key = DIMENSIONS[dimension].key
            attributes = [
                name for name in ATTRIBUTES[dimension] if name in missing_columns
            ]
            if not attributes or key not in input_columns:
                continue
            if dimension == "dim_date":
                rows = rows.withColumns(
                    {
                        name: _calendar_attribute(name, self.calendar)
                        for name in attributes
                    }
                )
            else:
                skewed_keys = find_skewed_keys(input_df, key) if spread else {}
                rows = salted_left_join(
                    rows,
                    self.members(dimension, attributes),
                    key,
                    skewed_keys,
                    deal_by="order_id",
                )

        for transform in cost_transforms:
            rows = transform(rows)
        return rows


class StoredStar(Star):
    """A star schema backed by the built tables, keyed by name."""

    def __init__(
        self,
        spark: SparkSession,
        tables: Mapping[str, DataFrame],
        calendar: Period = DEFAULT_SETTINGS.calendar,
    ) -> None:
        super().__init__(spark, calendar)
        self.tables = tables

    def _dimension(self, name: str, attributes: Collection[str]) -> DataFrame:
        return self.tables[name]

    def _fact(
        self, name: str, period: Period | None, required_columns: Collection[str]
    ) -> list[DataFrame]:
        return [_filter_by_period(self.tables[name], period)]


class SourceStar(Star):
    """A star schema exposed as a view over the source tables."""

    def __init__(self, sources: Sources) -> None:
        super().__init__(sources.spark, sources.settings.calendar)
        self.sources = sources

    def parent_keys(self, names: Sequence[str]) -> dict[str, DataFrame]:
        """Return the dimension keys plus `order_id`, which is also a join key for the order lines."""
        orders_df = self.sources["shop_orders"].select("order_id")
        return {**super().parent_keys(names), "shop_orders": orders_df}

    def _dimension(self, name: str, attributes: Collection[str]) -> DataFrame:
        sources = self.sources
        natural_key = DIMENSIONS[name].natural_key[0]
        if name == "dim_date":
            return dimensions.calendar(self.spark, self.calendar)
        if name == "dim_geography":
            # Order lines have a seller ID but no zip code, so key the geography by seller.
            dimension_df = dimensions.sellers(sources).join(
                dimensions.places(sources), "zip_code"
            )
            natural_key = "seller_id"
        elif name == "dim_product":
            dimension_df = dimensions.products(
                sources, translate="category" in attributes
            )
        else:
            dimension_df = dimensions.DIMENSION_BUILDERS[name](sources)
        return dimension_df.withColumn(DIMENSIONS[name].key, F.col(natural_key))

    def _fact(
        self, name: str, period: Period | None, required_columns: Collection[str]
    ) -> list[DataFrame]:
        sources = self.sources
        if name == "fact_inventory":
            counts_df = _with_natural_keys(
                staging.stock_counts(sources), warehouse_sk="warehouse_id"
            )
            return [_filter_by_period(counts_df, period)]
        if name == "fact_marketing":
            campaigns_df = _with_natural_keys(
                staging.campaigns(sources), campaign_sk="campaign_id"
            )
            return [_filter_by_period(campaigns_df, period)]

        orders_df = _with_natural_keys(staging.orders(sources, period))
        if name == "fact_payments":
            return [staging.payments(sources), orders_df]
        if name == "fact_reviews":
            reviews_df = staging.reviews(sources)
            if any(
                column in required_columns
                for column in ("product_sk", *ATTRIBUTES["dim_product"])
            ):
                reviews_df = _with_natural_keys(
                    staging.with_first_product(reviews_df, sources)
                )
            return [reviews_df, orders_df]

        lines_df = _with_natural_keys(staging.lines(sources), geography_sk="seller_id")
        if name == "fact_returns":
            return [staging.as_returns(lines_df), orders_df.filter("is_returned")]
        if name == "fact_shipping":
            return [staging.as_shipments(lines_df), staging.as_shipments(orders_df)]
        if "payment_sk" in required_columns or "payment_type" in required_columns:
            payment_types_df = _with_natural_keys(
                staging.get_first_payment_types(sources), payment_sk="payment_type"
            )
            orders_df = null_safe_join(
                orders_df, payment_types_df, ["order_id"], "left"
            )
        return [lines_df, orders_df]


def load_source_star(spark: SparkSession, data_dir: str) -> SourceStar:
    """Create a `SourceStar` over a folder of Parquet sources, using the default settings."""
    return SourceStar(Sources(spark, data_dir))


def _attribute_column(name: str) -> Column | str:
    if name not in _DATE_ROLE_ATTRIBUTES:
        return name
    _, column, grain = _DATE_ROLE_ATTRIBUTES[name]
    if grain == "year":
        return F.year(column).alias(name)
    return (F.col(column) if grain == "day" else F.trunc(column, grain)).alias(name)


@built_once
def _calendar_attribute(name: str, calendar: Period) -> Column:
    """Derive a date attribute without a join: the calendar has no gaps and its key encodes the date."""
    key = F.col("date_sk")
    return CALENDAR_ATTRIBUTES[name](
        F.when(date_key_in_period(key, calendar), key_to_date(key))
    )


def _with_natural_keys(rows: DataFrame, **natural_keys: str) -> DataFrame:
    """Expose natural keys as `*_sk` columns. Possibly orphaned IDs are renamed to force a lookup."""
    renames = {
        "customer_id": "customer_sk",
        "product_id": "product_sk",
        "seller_id": "seller_sk",
    }
    alias_exprs = (f"{column} AS {key}" for key, column in natural_keys.items())
    return rows.selectExpr("*", *alias_exprs).withColumnsRenamed(renames)


def _filter_by_period(rows: DataFrame, period: Period | None) -> DataFrame:
    if period is None:
        return rows
    if YEAR_PARTITION in rows.columns:
        rows = rows.filter(
            F.col(YEAR_PARTITION).between(period.first.year, period.last.year)
        )
    return rows.filter(date_key_in_period(F.col("date_sk"), period))


def _join_orders(detail_df: DataFrame, order_dfs: Sequence[DataFrame]) -> DataFrame:
    return detail_df.join(order_dfs[0], "order_id") if order_dfs else detail_df
