"""Exactly-once loading of order lines into the sales table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.columns import AMOUNT, INT, TEXT
from tillhouse.operators.history import filter_new_rows, filter_to_batch_keys
from tillhouse.operators.joins import null_safe_join
from tillhouse.sources.journal import BATCH_COLUMN, Journal, key_bucket
from tillhouse.sources.manifest import MANIFEST
from tillhouse.sources.tables import Sources
from tillhouse.star import staging
from tillhouse.star.facts import with_master_costs
from tillhouse.workspace import materialize

_ITEMS_SOURCE = MANIFEST["order_items"]

_SALES_SCHEMA = {
    "order_id": TEXT,
    "order_item_id": INT,
    "customer_id": TEXT,
    "product_id": TEXT,
    "date_sk": INT,
    "net_sales": AMOUNT,
    "profit": AMOUNT,
}


class SalesTable:
    """Order lines enriched with customer, sale date and profit, stored in `folder`."""

    def __init__(self, sources: Sources, folder: str) -> None:
        self._sources = sources
        self._sales = Journal(
            sources.spark, f"{folder}/sales", _SALES_SCHEMA, F.col("date_sk")
        )
        self._orphans = Journal(
            sources.spark,
            f"{folder}/quarantine",
            _ITEMS_SOURCE.columns,
            key_bucket("order_id"),
        )

    def merge(self, items_df: DataFrame, batch: int) -> None:
        """Append new order lines and quarantine those with no matching order.

        A duplicate has the same date as the original line, so deduplication scans only the batch's dates.
        """
        sources = self._sources.replacing(order_items=items_df)
        # Filter orders to the batch's keys first to avoid shuffling them when the batch is small.
        all_orders_df = staging.orders(sources).select(
            "order_id", "customer_id", "date_sk"
        )
        orders_df = materialize(
            filter_to_batch_keys(
                all_orders_df, items_df.select("order_id").distinct(), ["order_id"]
            )
        )

        orphans_df = null_safe_join(
            items_df, orders_df, ["order_id"], "left_anti"
        ).distinct()
        quarantined_df = self._orphans.rows(before=batch, like=orphans_df)
        self._orphans.append(
            batch, filter_new_rows(orphans_df, quarantined_df, _ITEMS_SOURCE.key)
        )

        lines_df = (
            staging.lines(sources)
            .select(*_ITEMS_SOURCE.key, "product_id", "quantity", "net_sales")
            .distinct()
        )
        new_df = filter_new_rows(
            lines_df,
            self._sales.rows_dated_like(orders_df, before=batch),
            _ITEMS_SOURCE.key,
        )
        self._sales.append(
            batch, with_master_costs(new_df, sources).join(orders_df, "order_id")
        )

    def rows(self) -> DataFrame:
        """Return all order lines loaded so far."""
        return self._sales.rows().drop(BATCH_COLUMN)

    def quarantined(self) -> DataFrame:
        """Return the deduplicated lines that had no matching order. Resend a line to retry it."""
        return self._orphans.rows().drop(BATCH_COLUMN)
