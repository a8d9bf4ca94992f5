"""Low-stock, stock-out and recovery alerts for each product and warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.analytics.inventory import SNAPSHOT_KEY, deduplicate_snapshots
from tillhouse.columns import DATE, INT, TEXT
from tillhouse.functions.labels import HEALTHY, reorder_status
from tillhouse.operators.history import filter_to_batch_keys
from tillhouse.sources.journal import Journal, key_bucket

RAISED = "raised"
CORRECTED = "corrected"
WITHDRAWN = "withdrawn"

_SERIES_KEYS = ["product_id", "warehouse_id"]
_KEY_SCHEMA = {"warehouse_id": TEXT, "product_id": TEXT, "snapshot_date": DATE}
_DETAIL_SCHEMA = {"closing_stock": INT, "previous_status": TEXT, "stock_status": TEXT}


def detect_status_changes(snapshots_df: DataFrame) -> DataFrame:
    """Return snapshots whose stock status differs from the previous status, which defaults to healthy."""
    status = reorder_status(F.col("closing_stock"), F.col("reorder_level"))
    previous_status = F.lag(status).over(
        Window.partitionBy(*_SERIES_KEYS).orderBy("snapshot_date")
    )
    return (
        _clean_counts(snapshots_df)
        .select(
            *_KEY_SCHEMA,
            "closing_stock",
            previous_status.alias("previous_status"),
            status.alias("stock_status"),
        )
        .filter(F.col("stock_status") != F.coalesce("previous_status", F.lit(HEALTHY)))
    )


class StockAlerts:
    """Inventory snapshot history and a change feed of the resulting alerts, stored in `folder`."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        snapshot_schema = {
            **_KEY_SCHEMA,
            "inventory_id": TEXT,
            "closing_stock": INT,
            "reorder_level": INT,
        }
        cluster_key = key_bucket(*_SERIES_KEYS)
        self._counts = Journal(spark, f"{folder}/counts", snapshot_schema, cluster_key)
        self._feed = Journal(
            spark,
            f"{folder}/alerts",
            {**_KEY_SCHEMA, **_DETAIL_SCHEMA, "event": TEXT},
            cluster_key,
        )

    def merge(self, snapshots_df: DataFrame, batch: int) -> None:
        """Process a micro-batch of inventory snapshots and append alert changes to the feed.

        A late or corrected snapshot can affect both its own alert and the next one, so alerts are
        recomputed for each product-warehouse pair in the batch and compared with the active alerts.
        """
        incoming_df = self._counts.append(batch, _clean_counts(snapshots_df))
        batch_keys_df = incoming_df.select(*_SERIES_KEYS).distinct()

        def nest_details(alerts_df: DataFrame, struct_name: str) -> DataFrame:
            return alerts_df.select(
                *_KEY_SCHEMA, F.struct(*_DETAIL_SCHEMA).alias(struct_name)
            )

        history_df = filter_to_batch_keys(
            self._counts.rows(before=batch + 1, like=batch_keys_df),
            batch_keys_df,
            _SERIES_KEYS,
        )
        active_alerts_df = _get_active_alerts(
            self._feed.current(SNAPSHOT_KEY, before=batch, among=batch_keys_df)
        )
        event_type = (
            F.when(F.isnull("old"), RAISED)
            .when(F.isnull("new"), WITHDRAWN)
            .otherwise(CORRECTED)
        )
        events_df = (
            nest_details(detect_status_changes(history_df), "new")
            .join(nest_details(active_alerts_df, "old"), list(SNAPSHOT_KEY), "full")
            .filter(~F.col("new").eqNullSafe(F.col("old")))
            .select(
                *_KEY_SCHEMA,
                event_type.alias("event"),
                F.coalesce("new", "old").alias("details"),
            )
            .select("*", "details.*")
        )
        self._feed.append(batch, events_df)

    def alerts(self) -> DataFrame:
        """Return the currently active alerts."""
        return _get_active_alerts(self._feed.current(SNAPSHOT_KEY))

    def feed(self) -> DataFrame:
        """Return every raised, corrected or withdrawn alert, with its `event` and `batch` columns."""
        return self._feed.rows()


def _clean_counts(snapshots_df: DataFrame) -> DataFrame:
    return deduplicate_snapshots(
        snapshots_df.dropna(subset="closing_stock"), "closing_stock", "reorder_level"
    )


def _get_active_alerts(latest_events_df: DataFrame) -> DataFrame:
    return latest_events_df.filter(F.col("event") != WITHDRAWN).select(
        *_KEY_SCHEMA, *_DETAIL_SCHEMA
    )
