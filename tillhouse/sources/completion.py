"""Track write completion for a folder of tables that must be consistent with each other.

A rebuild reassigns surrogate keys. If it fails partway, joining the new dimensions to the stale facts
would silently produce incorrect results, so reads are rejected until a rerun succeeds.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tillhouse import filesystem
from tillhouse.sources.manifest import SourceError

_STATE_FILE = "_STATE"
_UNFINISHED, _FINISHED = "unfinished", "finished"


@contextmanager
def replacing_tables(spark: SparkSession, folder: str) -> Iterator[None]:
    """Mark the folder as unfinished until the `with` block exits successfully."""
    filesystem.create_file(spark, f"{folder}/{_STATE_FILE}", _UNFINISHED, replace=True)
    yield
    filesystem.create_file(spark, f"{folder}/{_STATE_FILE}", _FINISHED, replace=True)


def is_write_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder's tables have been written and the most recent write succeeded."""
    path = f"{folder}/{_STATE_FILE}"
    return (
        filesystem.exists(spark, path)
        and filesystem.read_file(spark, path) == _FINISHED
    )


def require_complete(
    spark: SparkSession, folder: str, required_names: Iterable[str]
) -> None:
    """Raise `SourceError` if the last write is unfinished or a required table is missing."""
    existing_names = filesystem.list_names(spark, folder)
    if (
        _STATE_FILE in existing_names
        and filesystem.read_file(spark, f"{folder}/{_STATE_FILE}") != _FINISHED
    ):
        raise SourceError(
            f"the job that writes {folder} has not finished; wait for it or run it again"
        )
    if missing := [name for name in required_names if name not in existing_names]:
        raise SourceError(
            f"{folder} lacks {len(missing)} of its tables, starting with {missing[0]}"
        )
