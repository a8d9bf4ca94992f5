"""Full-refresh Parquet tables, accessed by name.

Each table alternates between two folders. A write goes to the inactive folder and then publishes it
by creating a versioned marker file, so a failed write leaves the previous version readable.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from tillhouse import filesystem
from tillhouse.columns import TableSchema, to_ddl
from tillhouse.sources.manifest import SourceError
from tillhouse.workspace import COMPACT_CODEC, is_scratch, create_scratch_folder

log = logging.getLogger(__name__)

# Replacing a catalog entry takes a DROP and a CREATE, which must not interleave across threads.
_TABLE_LOCKS: dict[tuple[str, str], Lock] = {}

# Catalog comment that identifies the tables and views created by this module.
_SIGNATURE = "Written by tillhouse"

_PUBLISHED = "_published-"
_WITHDRAWN = "_withdrawn-"


class Warehouse:
    """A folder of tables, each also registered in Spark's catalog.

    Args:
        folder: Root folder for the table files. If omitted, the tables last until the application exits.
        database: The catalog database, created if missing. Defaults to the session's current database.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        database: str | None = None,
    ) -> None:
        self.spark = spark
        # Qualify the path, since the catalog would resolve a relative one against its own location.
        fs, location = filesystem.resolve_hadoop_path(
            spark, folder or create_scratch_folder(spark, "warehouse")
        )
        self.folder = fs.makeQualified(location).toString()
        self._database = database or spark.catalog.currentDatabase()
        # A persistent catalog must not reference scratch files, so use temp views in that case.
        self._uses_catalog = not (is_scratch(self.folder) and _catalog_lasts(spark))
        self._owns_database = bool(database) and self._uses_catalog
        if self._owns_database:
            spark.sql(
                f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {self.folder!r}"
            )

    def write(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        compact: bool = False,
    ) -> DataFrame:
        """Overwrite a table and return the stored data. `df` may be derived from the current version.

        `compact` selects stronger compression, which is worthwhile for large tables such as facts.
        """
        with _TABLE_LOCKS.setdefault((self._database, name), Lock()):
            table = self._replaceable(name)
            version = self._state(name)[0] + 1
            path = self._path(name, version)
            writer = df.write.option("partitionOverwriteMode", "static")
            if compact:
                writer = writer.option("compression", COMPACT_CODEC)
            writer.parquet(path, mode="overwrite", partitionBy=list(partition_by))
            filesystem.create_file(
                self.spark, f"{self.folder}/{name}/{_PUBLISHED}{version}"
            )
            log.info("wrote %s", path)

            stored_df = self.spark.read.schema(df.schema).parquet(path)
            if self._uses_catalog:
                self._register(table, stored_df, path, partition_by)
            else:
                stored_df.createOrReplaceTempView(name)
        return stored_df

    def read(self, name: str, schema: TableSchema | None = None) -> DataFrame:
        """Read a published table, regardless of which application wrote it."""
        version, is_published = self._state(name)
        if not is_published:
            raise SourceError(f"{self.folder} has no table {name}")
        reader = self.spark.read.schema(to_ddl(schema)) if schema else self.spark.read
        return reader.parquet(self._path(name, version))

    def define_view(self, name: str, query: str) -> None:
        """Create or replace a view. `query` must reference tables by their `sql_name`."""
        view_type = "VIEW" if self._uses_catalog else "TEMPORARY VIEW"
        self.spark.sql(
            f"CREATE OR REPLACE {view_type} {self.sql_name(name)} COMMENT '{_SIGNATURE}' AS {query}"
        )

    def sql_name(self, name: str) -> str:
        """Return the quoted SQL identifier of a table or view."""
        return f"`{self._database}`.`{name}`" if self._uses_catalog else f"`{name}`"

    def new_reader(self) -> SparkSession:
        """Return a new session sharing the catalog, or the current one if the tables are temp views."""
        return self.spark.newSession() if self._uses_catalog else self.spark

    def reset(self) -> None:
        """Unpublish every table, and drop the tables and views any warehouse created in the database.

        No files are deleted: later writes reuse the table folders.
        """
        names = self.table_names()
        self.unregister(names)
        for name in names:
            filesystem.create_file(
                self.spark, f"{self.folder}/{name}/{_WITHDRAWN}{self._state(name)[0]}"
            )
        for entry in (
            self.spark.catalog.listTables(self._database) if self._owns_database else ()
        ):
            if entry.description == _SIGNATURE and not entry.isTemporary:
                object_type = "VIEW" if entry.tableType == "VIEW" else "TABLE"
                self.spark.sql(f"DROP {object_type} {self.sql_name(entry.name)}")

    def unregister(self, names: Iterable[str]) -> None:
        """Drop tables from the catalog. Their files remain until overwritten."""
        if self._uses_catalog:
            for name in names:
                self.spark.sql(f"DROP TABLE IF EXISTS {self._replaceable(name)}")

    def table_names(self) -> list[str]:
        """Return the sorted names of the published tables."""
        names = filesystem.list_names(self.spark, self.folder)
        return [
            name
            for name in names
            if not name.startswith(("_", ".")) and self._state(name)[1]
        ]

    def _state(self, name: str) -> tuple[int, bool]:
        """Return a table's latest version (0 if none) and whether that version is still published."""
        entries = filesystem.list_names(self.spark, f"{self.folder}/{name}")
        versions = [
            int(entry.removeprefix(_PUBLISHED))
            for entry in entries
            if entry.startswith(_PUBLISHED)
        ]
        version = max(versions, default=0)
        return version, version > 0 and f"{_WITHDRAWN}{version}" not in entries

    def _path(self, name: str, version: int) -> str:
        return f"{self.folder}/{name}/{'odd' if version % 2 else 'even'}"

    def _register(
        self, table: str, stored_df: DataFrame, path: str, partition_by: Sequence[str]
    ) -> None:
        partition_clause = (
            f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        )
        self.spark.sql(f"DROP TABLE IF EXISTS {table}")
        self.spark.sql(
            f"CREATE TABLE {table} ({to_ddl(dict(stored_df.dtypes))}) USING parquet {partition_clause} "
            f"LOCATION {path!r} COMMENT '{_SIGNATURE}'"
        )
        if partition_by:
            self.spark.catalog.recoverPartitions(table)

    def _replaceable(self, name: str) -> str:
        """Return the table's SQL name. Raise for a managed table, since dropping it deletes its data."""
        table = self.sql_name(name)
        catalog = self.spark.catalog
        is_registered = self._uses_catalog and catalog.tableExists(table)
        if is_registered and catalog.getTable(table).tableType == "MANAGED":
            raise ValueError(
                f"{table} is a managed table that was not written here; use another database"
            )
        return table


def _catalog_lasts(spark: SparkSession) -> bool:
    return spark.conf.get("spark.sql.catalogImplementation") != "in-memory"
