"""Read source files as a stream and merge each micro-batch into a table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.columns import to_ddl
from tillhouse.sources.manifest import MANIFEST
from tillhouse.sources.tables import require_folder
from tillhouse.workspace import scratch_scope

BYTES_PER_BATCH = 64 * 2**30

# By default, Spark ignores files more than a week older than the newest file it has seen.
_MAX_FILE_AGE = "36500d"


def read_source_stream(
    spark: SparkSession,
    folder: str,
    source_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a source's existing and new Parquet files in `folder` as a stream.

    Micro-batches are limited to `files_per_batch` files if set, or `BYTES_PER_BATCH` bytes otherwise.
    """
    require_folder(spark, folder)
    source = MANIFEST[source_name]
    reader = spark.readStream.schema(to_ddl(source.columns)).option(
        "maxFileAge", _MAX_FILE_AGE
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", BYTES_PER_BATCH)
    # A glob pattern lets the path be a single file, a folder, or a location that does not exist yet.
    return reader.parquet(source.path(folder, "{parquet}"))


def start_merge_stream(
    stream_df: DataFrame,
    merge_fn: Callable[[DataFrame, int], None],
    folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that calls `merge_fn` with each micro-batch and its batch ID.

    Checkpoints are stored in `folder`, so a restarted query resumes from the first uncommitted batch.
    The query triggers every `interval` if set; otherwise it processes all available data and stops.
    """

    def process_batch(batch_df: DataFrame, batch: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            merge_fn(batch_df, batch)

    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{folder}/_progress"
    )
    trigger_options = (
        {"processingTime": interval} if interval else {"availableNow": True}
    )
    return writer.trigger(**trigger_options).start()
