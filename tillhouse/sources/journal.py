"""An append-only Parquet table written in numbered batches.

Each non-empty batch has its own folder and is committed only once its marker file exists. Appends are
therefore atomic and idempotent: a failed job leaves the table unchanged, and replaying a batch is a
no-op. Only one writer at a time is supported.

Two optimizations keep small batches cheap as the history grows. Every `MERGED_FOLDERS` folders in one
generation are compacted into a new folder in the next, and the marker lists the table's active folders.
Rows are also sorted by a cluster ID, such as their date key, so lookups can skip unrelated files.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import filesystem
from tillhouse.columns import (
    INT,
    TableSchema,
    conform_to_schema,
    to_ddl,
    create_empty_df,
)
from tillhouse.operators.history import batch_date_filter, filter_to_batch_keys
from tillhouse.operators.joins import null_safe_join

log = logging.getLogger(__name__)

BATCH_COLUMN = "batch"
MERGED_FOLDERS = 8

_CLUSTER_COLUMN = "_cluster"
_NUM_KEY_BUCKETS = 1024


def key_bucket(*keys: str) -> Column:
    """Return a hash bucket to use as the cluster ID for journals looked up by key rather than date."""
    return F.pmod(F.xxhash64(*keys), F.lit(_NUM_KEY_BUCKETS))


class Journal:
    """An append-only table of batches in `folder`. Reads include the batch ID in the `batch` column.

    Args:
        cluster_by: An expression for each row's cluster ID. It may have a few thousand distinct values.
        counter: A column whose high-water mark is tracked in metadata, so reading it needs no scan.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: TableSchema,
        cluster_by: Column | None = None,
        counter: str = BATCH_COLUMN,
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._markers = f"{folder}/_finished"
        self._layout = schema
        self._cluster = (F.lit(0) if cluster_by is None else cluster_by).cast(INT)
        self._counter = counter

    def batches(self, before: int | None = None) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        marker_names = filesystem.list_names(self._spark, self._markers)
        batch_ids = sorted(int(name) for name in marker_names if name.isdigit())
        return [
            batch_id for batch_id in batch_ids if before is None or batch_id < before
        ]

    def next_batch(self) -> int:
        """Return the ID after the last committed batch, or 0 if there is none."""
        return max(self.batches(), default=-1) + 1

    def has(self, batch_id: int) -> bool:
        """Return whether the batch is committed."""
        return filesystem.exists(self._spark, f"{self._markers}/{batch_id}")

    def highest(self) -> int:
        """Return the high-water mark of the counter column, or 0 if the journal is empty."""
        return self._state()["highest"]

    def append(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Write a batch unless it is already committed, and return its stored rows.

        New batches must be appended in increasing ID order.
        """
        batch_folder = f"{BATCH_COLUMN}={batch_id}"
        path = f"{self._folder}/{batch_folder}"
        if not self.has(batch_id):
            if batch_id < self.next_batch():
                raise ValueError(
                    f"batch {batch_id} comes after a later batch was stored"
                )
            df = conform_to_schema(df, self._layout).withColumns(
                {BATCH_COLUMN: F.lit(batch_id), _CLUSTER_COLUMN: self._cluster}
            )
            df.sortWithinPartitions(_CLUSTER_COLUMN).write.parquet(
                path, mode="overwrite"
            )
            state_json = json.dumps(self._state_with(batch_folder))
            filesystem.publish_file(
                self._spark, f"{self._markers}/{batch_id}", state_json
            )
            log.info("wrote %s", path)
        return self._read(
            [batch_folder] if filesystem.exists(self._spark, path) else []
        ).drop(_CLUSTER_COLUMN)

    def rows(
        self, before: int | None = None, like: DataFrame | None = None
    ) -> DataFrame:
        """Return committed rows, optionally limited to batches below `before` and clusters in `like`."""
        return self._rows_in(self._folders(before), like)

    def rows_dated_like(
        self,
        batch_df: DataFrame,
        before: int,
        days_before: int = 0,
        days_after: int = 0,
    ) -> DataFrame:
        """Return rows from batches below `before` whose `date_sk` is near the dates in `batch_df`."""
        folders = self._folders(before)
        history_df = self._rows_in(folders)
        return (
            history_df.filter(batch_date_filter(batch_df, days_before, days_after))
            if folders
            else history_df
        )

    def current(
        self,
        keys: Sequence[str],
        before: int | None = None,
        among: DataFrame | None = None,
    ) -> DataFrame:
        """Return each key's rows from the latest batch that contains it.

        `among` restricts the lookup to its key values. Its columns must determine the cluster ID.
        The first batch, usually a full load, cannot supersede any rows, so it is not aggregated.
        """
        batch_ids = self.batches(before)
        df = self.rows(before, like=among)
        if among is not None:
            df = filter_to_batch_keys(df, among, among.columns)
        if len(batch_ids) < 2:
            return df
        latest_batches_df = (
            df.filter(F.col(BATCH_COLUMN) > batch_ids[0])
            .groupBy(*keys)
            .agg(F.max(BATCH_COLUMN).alias("_last"))
        )
        return null_safe_join(
            df,
            latest_batches_df,
            keys,
            "left_anti",
            F.col(BATCH_COLUMN) < F.col("_last"),
        )

    def _state(self, before: int | None = None) -> dict:
        """Read the latest commit marker: the active folders by generation and the high-water mark."""
        if batch_ids := self.batches(before):
            return json.loads(
                filesystem.read_file(self._spark, f"{self._markers}/{batch_ids[-1]}")
            )
        return {"generations": [[]], "highest": 0}

    def _state_with(self, batch_folder: str) -> dict:
        """Return the state after adding a newly written folder and compacting any full generations.

        If the folder has no rows, it is deleted and the state is unchanged.
        """
        state = self._state()
        row_count, max_counter = (
            self._read([batch_folder]).agg(F.count("*"), F.max(self._counter)).first()
        )
        if not row_count:
            fs, hadoop_path = filesystem.resolve_hadoop_path(
                self._spark, f"{self._folder}/{batch_folder}"
            )
            fs.delete(hadoop_path, True)
            return state

        generations = state["generations"]
        generations[0].append(batch_folder)
        for next_generation, folders in enumerate(generations, start=1):
            if len(folders) == MERGED_FOLDERS:
                compacted_folder = (
                    f"merged-{next_generation}-to-{batch_folder.partition('=')[2]}"
                )
                # Sorting by the row hash as well lets a skewed cluster span multiple tasks.
                sorted_df = self._read(folders).orderBy(
                    _CLUSTER_COLUMN, F.xxhash64(*self._layout)
                )
                sorted_df.write.parquet(
                    f"{self._folder}/{compacted_folder}", mode="overwrite"
                )
                if next_generation == len(generations):
                    generations.append([])
                generations[next_generation].append(compacted_folder)
                folders.clear()
        return {
            "generations": generations,
            "highest": max(state["highest"], max_counter or 0),
        }

    def _folders(self, before: int | None) -> list[str]:
        return [
            name
            for generation in self._state(before)["generations"]
            for name in generation
        ]

    def _rows_in(
        self, folders: Sequence[str], like: DataFrame | None = None
    ) -> DataFrame:
        df = self._read(folders)
        if folders and like is not None:
            cluster_ids = like.agg(F.collect_set(self._cluster)).first()[0]
            df = df.filter(
                f"{_CLUSTER_COLUMN} IN ({', '.join(map(str, cluster_ids)) or 'NULL'})"
            )
        return df.drop(_CLUSTER_COLUMN)

    def _read(self, folders: Sequence[str]) -> DataFrame:
        schema = {**self._layout, BATCH_COLUMN: INT, _CLUSTER_COLUMN: INT}
        if not folders:
            return create_empty_df(self._spark, schema)
        return self._spark.read.schema(to_ddl(schema)).parquet(
            *(f"{self._folder}/{name}" for name in folders)
        )
