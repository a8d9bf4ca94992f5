"""Scratch storage that is shared by all executors and survives executor loss.

The root folder is set by `spark.checkpoint.dir`. Only the uniquely named folders created by this
module are ever deleted, either when a `scratch_scope` exits or when the application ends.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tillhouse.filesystem import resolve_hadoop_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# For fact-sized tables. Spark's default codec, Snappy, compresses their IDs and keys poorly.
COMPACT_CODEC = "zstd"

_active_scope: ContextVar[str | None] = ContextVar("open_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the cluster's shared folder, falling back to the system temp folder in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.startswith("local"):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
    )


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty temporary folder that is deleted when the active scope or application exits."""
    scope_folder = _active_scope.get()
    folder = f"{scope_folder or get_shared_folder(spark)}/tillhouse-{label}-{uuid.uuid4().hex}"
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    if scope_folder is None:
        fs.deleteOnExit(hadoop_path)
    return folder


def is_scratch(path: str) -> bool:
    """Return whether `path` is in a scratch folder."""
    return re.search("/tillhouse-[a-z]+-[0-9a-f]{32}", path) is not None


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch folders created in the block on exit. Required for long-running jobs."""
    folder = create_scratch_folder(spark, "scope")
    token = _active_scope.set(folder)
    try:
        yield
    finally:
        _active_scope.reset(token)
        fs, hadoop_path = resolve_hadoop_path(spark, folder)
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)


def materialize(rows: DataFrame, compact: bool = False) -> DataFrame:
    """Write `rows` to a scratch Parquet table and read it back.

    This truncates the lineage and freezes the values, so executor loss only requires a re-read. Unlike
    caching, it lets each reader prune columns and gives the planner accurate size statistics.

    Setting `compact` uses about a third less disk space. Avoid it for lookup tables, since the
    planner would underestimate their size and broadcast them.
    """
    return _stored_in(create_scratch_folder(rows.sparkSession, "table"), rows, compact)


def materialize_job(spark: SparkSession, job: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `job` and delete its intermediate scratch tables."""
    folder = create_scratch_folder(spark, "table")
    with scratch_scope(spark):
        return _stored_in(folder, job())


def _stored_in(folder: str, rows: DataFrame, compact: bool = False) -> DataFrame:
    path = f"{folder}/rows"
    # The Parquet v2 writer delta-encodes row numbers and sorted IDs.
    options = (
        {"compression": COMPACT_CODEC, "parquet.writer.version": "v2"}
        if compact
        else {}
    )
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
