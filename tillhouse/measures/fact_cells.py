"""Reduce one fact table to additive partial aggregates that can be summed into report cells.

Distinct counts are rewritten as sums using the sales hierarchy: lines belong to orders, orders to
accounts, and accounts to people. Rows are aggregated to each grain in turn and given a count of 1.
Every shuffle is on a fine-grained key and is smaller than the last, whereas several
`count_distinct` calls in one aggregation would each multiply the input.

Rows are expanded for subtotals as late as possible. An order's lines differ in product but share a
date, so product subtotals must be expanded before orders are counted, and date subtotals only after.

Spark sizes tasks by input bytes, ignoring the expanded subtotal rows held in their hash tables.
Orders are therefore repartitioned first, based on the expanded row count.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import CALENDAR_ATTRIBUTES
from tillhouse.measures.catalog import Measure, SumMeasure
from tillhouse.measures.subtotals import LEVEL, Grouping
from tillhouse.measures.time_intelligence import (
    Span,
    assign_calendar_cells,
    scan_slicers,
)
from tillhouse.operators.grouping import sum_by
from tillhouse.star.model import ATTRIBUTES, Star
from tillhouse.star.slicers import Slicers

# Target rows per task for distinct counts, including the rows expanded for subtotals.
ROWS_PER_TASK = 1_000_000

_ORDERS = "total_orders"

# Internal copies of the counted IDs, since a subtotal row may null out the original attribute.
_ORDER = "_order"
_ACCOUNT = "_account"
_PERSON = "_person"
_COUNTED_IDS = {_ACCOUNT: "customer_id", _PERSON: "customer_unique_id"}
_ENTITY_BY_COUNT = {
    "customers": _ACCOUNT,
    "buyers": _PERSON,
    "repeat_customers": _PERSON,
}


def aggregate_fact(
    star: Star,
    fact: str,
    measures: Mapping[str, Measure],
    grouping: Grouping,
    slicers: Slicers,
) -> DataFrame:
    """Return the grouping's cell columns and one column per measure, ready to be summed by cell."""
    return _FactAggregator(star, measures, grouping, slicers).of(fact)


class _FactAggregator:
    """Aggregates fact rows to cells in steps. A step that no measure needs is a no-op."""

    def __init__(
        self,
        star: Star,
        measures: Mapping[str, Measure],
        grouping: Grouping,
        slicers: Slicers,
    ) -> None:
        self._star = star
        self._measures = measures
        self._grouping = grouping
        self._slicers = slicers

        self._totals = {
            name: measure
            for name, measure in measures.items()
            if isinstance(measure, SumMeasure)
        }
        self._owners = sorted(
            {_ENTITY_BY_COUNT[name] for name in measures if name in _ENTITY_BY_COUNT}
        )
        # Columns summed at every step, each mapped to the date span it covers.
        self._spans = {name: measure.span for name, measure in self._totals.items()}
        if len(self._totals) < len(measures):
            self._spans[_ORDERS] = Span.VISIBLE
        self._shifts_dates = any(
            span is not Span.VISIBLE for span in self._spans.values()
        )

        self._by_date = grouping.on(CALENDAR_ATTRIBUTES)
        self._by_account = grouping.on(ATTRIBUTES["dim_customer"])
        non_date_attributes = [
            name for name in grouping.attributes if name not in CALENDAR_ATTRIBUTES
        ]
        self._by_line = grouping.on(
            set(non_date_attributes) - set(self._by_account.attributes)
        )
        self._attributes = (
            [*non_date_attributes, "date_sk"]
            if self._shifts_dates
            else grouping.attributes
        )

    def of(self, fact: str) -> DataFrame:
        rows = self._count_orders(self._by_line.spread(self._read(fact)))
        rows = self._count_accounts(self._spread_over_calendar(rows))
        # Expanding in steps produces every combination of levels, which only a cube needs.
        rows = self._by_account.spread(rows).filter(
            F.col(LEVEL).isin(*self._grouping.levels)
        )
        return self._count_people(rows).select(*self._grouping.cell, *self._measures)

    def _read(self, fact: str) -> DataFrame:
        """Read the fact rows or order totals, aliasing each amount column to its measure name."""
        star, slicers = self._star, self._slicers
        if self._shifts_dates:
            slicers = scan_slicers(star, slicers, self._spans.values())
        id_cols = {entity: _COUNTED_IDS[entity] for entity in self._owners}
        columns = list(dict.fromkeys([*self._attributes, *id_cols.values()]))
        amount_cols = list(
            dict.fromkeys(measure.column for measure in self._totals.values())
        )
        if _ORDERS in self._spans:
            rows = self._dealt_out(
                star.order_totals(columns, amount_cols, slicers), fact, slicers
            )
            id_cols[_ORDER] = "order_id"
        else:
            rows = star.rows(fact, [*columns, *amount_cols], slicers)
        aliases = {
            **id_cols,
            **{name: measure.column for name, measure in self._totals.items()},
        }
        alias_exprs = (f"{column} AS {name}" for name, column in aliases.items())
        return rows.selectExpr(f"0 AS {LEVEL}", *self._attributes, *alias_exprs)

    def _dealt_out(self, orders: DataFrame, fact: str, slicers: Slicers) -> DataFrame:
        """Repartition order totals to bound task size. Keying by order avoids skew from large accounts."""
        if not self._grouping.has_totals or not (
            self._owners or self._by_line.has_totals
        ):
            return orders
        expanded_count = self._star.size(fact, slicers.period) * len(
            self._grouping.levels
        )
        if expanded_count <= ROWS_PER_TASK:
            return orders
        spark = self._star.spark
        num_partitions = max(
            spark.sparkContext.defaultParallelism,
            math.ceil(expanded_count / ROWS_PER_TASK),
        )
        # Spark removes a shuffle identical to the join's, and could then coalesce the partitions.
        if num_partitions == int(spark.conf.get("spark.sql.shuffle.partitions")):
            num_partitions += 1
        return orders.repartition(num_partitions, "order_id")

    def _count_orders(self, rows: DataFrame) -> DataFrame:
        if _ORDERS not in self._spans:
            return rows
        if self._by_line.has_totals:
            rows = sum_by(
                rows, [_ORDER, LEVEL, *self._attributes, *self._owners], self._totals
            )
        return rows.withColumn(_ORDERS, F.lit(1))

    def _spread_over_calendar(self, rows: DataFrame) -> DataFrame:
        """Assign rows to calendar cells, nulling out each value whose span does not cover the row."""
        if not self._shifts_dates:
            return self._by_date.spread(rows)
        spans = [span for span in Span if span in self._spans.values()]
        has_to_date_span = Span.MONTH_TO_DATE in spans or Span.YEAR_TO_DATE in spans
        if has_to_date_span and self._by_date.attributes and not self._owners:
            # Pre-aggregate by day, since each day fans out to many cells.
            rows = sum_by(rows, [LEVEL, *self._attributes], self._spans)
        span_by_column = {**self._spans, **dict.fromkeys(self._owners, Span.VISIBLE)}
        return assign_calendar_cells(
            rows, self._star, self._by_date, self._slicers, spans
        ).withColumns(
            {
                name: F.when(F.col(span.value), F.col(name))
                for name, span in span_by_column.items()
            }
        )

    def _count_accounts(self, rows: DataFrame) -> DataFrame:
        if _ACCOUNT not in self._owners:
            return rows
        accounts = sum_by(rows, [*self._grouping.cell, *self._owners], self._spans)
        return accounts.withColumn("customers", F.when(F.col(_ORDERS) > 0, 1))

    def _count_people(self, rows: DataFrame) -> DataFrame:
        if _PERSON not in self._owners:
            return rows
        sum_cols = (
            [*self._spans, "customers"] if _ACCOUNT in self._owners else self._spans
        )
        order_count = F.when(F.isnotnull(_PERSON), F.col(_ORDERS))
        return sum_by(rows, [*self._grouping.cell, _PERSON], sum_cols).withColumns(
            {
                "buyers": F.when(order_count > 0, 1),
                "repeat_customers": F.when(order_count > 1, 1),
            }
        )
