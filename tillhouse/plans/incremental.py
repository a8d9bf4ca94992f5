"""An incremental daily sales summary that merges new order lines without reprocessing old ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.columns import INT, LONG, TOTAL, create_empty_df
from tillhouse.functions.dates import key_to_date
from tillhouse.operators.grouping import union_by_name
from tillhouse.operators.history import filter_new_rows
from tillhouse.sources.journal import Journal
from tillhouse.sources.manifest import MANIFEST
from tillhouse.sources.tables import Sources
from tillhouse.star.model import SourceStar
from tillhouse.star.slicers import IN_CALENDAR

_AMOUNTS = {"quantity": "units", "net_sales": "total_revenue", "profit": "total_profit"}
_METRIC_TYPES = {
    "units": LONG,
    "total_orders": LONG,
    "total_revenue": TOTAL,
    "total_profit": TOTAL,
}


class IncrementalSummary:
    """Sales aggregated by day and the `by` columns, stored in `folder`. Always matches a full rebuild.

    Amounts are additive across batches, but an order that spans batches must be counted only once.
    Each batch therefore logs its orders and deduplicates against that log, reading only its own dates.
    """

    def __init__(self, sources: Sources, folder: str, by: Sequence[str] = ()) -> None:
        self._sources = sources
        self._cell = ["date_sk", *by]
        empty_items_df = create_empty_df(sources.spark, MANIFEST["order_items"].columns)
        orders_schema = dict(self._order_totals(empty_items_df).dtypes)
        summary_schema = {
            **{name: orders_schema[name] for name in self._cell},
            **_METRIC_TYPES,
            "last_batch": INT,
        }
        self._orders = Journal(
            sources.spark, f"{folder}/orders", orders_schema, F.col("date_sk")
        )
        self._summary = Journal(
            sources.spark, f"{folder}/summary", summary_schema, F.col("date_sk")
        )

    def merge(self, items_df: DataFrame, batch: int) -> None:
        """Merge a numbered batch of order items, skipping it if it was already merged.

        Only the summary rows affected by the batch are rewritten.
        """
        if self._summary.has(batch):
            return
        if batch < self._summary.next_batch():
            raise ValueError(f"batch {batch} comes after a later batch was merged")

        batch_df = self._orders.append(batch, self._order_totals(items_df))
        dedup_keys = ["order_id", *self._cell]
        history_df = self._orders.rows_dated_like(batch_df, before=batch)
        partial_aggregates = [
            self._summary.current(
                self._cell, before=batch, among=batch_df.select("date_sk").distinct()
            ),
            batch_df.withColumn("last_batch", F.lit(batch)),
            filter_new_rows(
                batch_df.select(*dedup_keys), history_df, dedup_keys
            ).withColumn("total_orders", F.lit(1)),
        ]
        merged_df = (
            union_by_name(partial_aggregates)
            .groupBy(*self._cell)
            .agg(
                *(F.sum(name).alias(name) for name in _METRIC_TYPES),
                F.max("last_batch").alias("last_batch"),
            )
        )
        self._summary.append(batch, merged_df.filter(F.col("last_batch") == batch))

    def rows(self) -> DataFrame:
        """Return the current summary, including the last batch that updated each row."""
        full_date = key_to_date(F.col("date_sk")).alias("full_date")
        return self._summary.current(self._cell).select(
            full_date, *self._cell[1:], *_METRIC_TYPES, "last_batch"
        )

    def _order_totals(self, items_df: DataFrame) -> DataFrame:
        star = SourceStar(self._sources.replacing(order_items=items_df))
        return star.order_totals(
            self._cell, list(_AMOUNTS), IN_CALENDAR
        ).withColumnsRenamed(_AMOUNTS)
