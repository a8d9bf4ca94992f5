"""The set of source tables that a job reads."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tillhouse import filesystem
from tillhouse.columns import to_ddl, create_empty_df
from tillhouse.settings import DEFAULT_SETTINGS, Settings
from tillhouse.sources.manifest import MANIFEST, Source, SourceError

log = logging.getLogger(__name__)


class Sources:
    """Source tables keyed by name, with the settings used to interpret them.

    A table is taken from `tables` if present, otherwise it is loaded lazily from the Parquet files
    in `folder`. If neither provides it, it is an empty DataFrame.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        tables: Mapping[str, DataFrame] | None = None,
        settings: Settings = DEFAULT_SETTINGS,
    ) -> None:
        self.spark = spark
        self.settings = settings
        self._folder = folder
        self._given = dict(tables or {})
        self._opened = dict(self._given)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open(MANIFEST[name])
        return self._opened[name]

    def provides(self, name: str) -> bool:
        """Return whether the source was supplied, even if it has no rows."""
        if name in self._given:
            return True
        return self._folder is not None and is_delivered(
            self.spark, MANIFEST[name], self._folder, "parquet"
        )

    def replacing(self, **tables: DataFrame) -> Sources:
        """Return a copy with the given tables overridden, for example by a batch of new rows.

        The copy re-reads the folder, so a long-running stream sees files added since it started.
        """
        return Sources(
            self.spark, self._folder, {**self._given, **tables}, self.settings
        )

    def _open(self, source: Source) -> DataFrame:
        if not self.provides(source.name):
            return create_empty_df(self.spark, source.columns)
        return self.spark.read.schema(to_ddl(source.columns)).parquet(
            source.path(self._folder, "parquet")
        )


def is_delivered(
    spark: SparkSession, source: Source, folder: str, extension: str
) -> bool:
    """Return whether the source's files exist. Raise `SourceError` if a required source is missing."""
    path = source.path(folder, extension)
    if filesystem.exists(spark, path):
        return True
    if source.required:
        raise SourceError(f"source {source.name} is missing: nothing at {path}")
    require_folder(spark, folder)
    log.info("optional source %s is absent and reads as empty", source.name)
    return False


def require_folder(spark: SparkSession, folder: str) -> None:
    """Raise if the folder does not exist, so a mistyped path is not treated as an empty folder."""
    if not filesystem.exists(spark, folder):
        raise SourceError(f"there is no source folder {folder}")
