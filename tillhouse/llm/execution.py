"""Helpers for running vectorized corpus operators in Spark tasks on size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.llm.arrays import find_run_offsets
from tillhouse.workspace import materialize_job

# Vectorized code uses tens of bytes per byte of text, so this bounds a Python worker's memory.
BATCH_BYTES = 2 << 20

# The columns that identify and order documents even when ids are null or duplicated.
DOC_KEY_COLUMNS = ["id", "tie"]
NULL_ID = np.iinfo(np.int64).max

_ROW_OVERHEAD = 64
_MIN_SPLIT_BYTES = 4 << 20
_TRANSFER_BYTES = 8 << 20

Columns = Sequence[pa.Array | np.ndarray | Sequence]
Batches = Iterator[pa.RecordBatch]


def build_doc_key(docs: DataFrame) -> list[Column]:
    """Build the `DOC_KEY_COLUMNS` expressions: the id, with nulls sorting last, and a text hash as tiebreaker."""
    return [
        F.coalesce(docs["doc_id"].cast("long"), F.lit(NULL_ID)).alias("id"),
        F.xxhash64(docs["text"]).alias("tie"),
    ]


def doc_key_join_condition(docs: DataFrame, keyed_df: DataFrame) -> Column:
    """Return the condition for joining documents to a DataFrame that has the `DOC_KEY_COLUMNS`."""
    doc_id, text_hash = build_doc_key(docs)
    return (doc_id == keyed_df["id"]) & (text_hash == keyed_df["tie"])


def unused_column_name(df: DataFrame) -> str:
    """Return a column name that does not collide with any column of `df`."""
    return "_" * (1 + max(map(len, df.columns), default=0))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for `df`. It only guides task counts and never affects results."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def spread(df: DataFrame) -> DataFrame:
    """Repartition `df` across all cores if it is too small for Spark to create one input split per core."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(n_cores)
        if estimate_size_bytes(df) < n_cores * _MIN_SPLIT_BYTES
        else df
    )


def low_resource_conf(
    spark: SparkSession, transfer_bytes: int = _TRANSFER_BYTES
) -> AbstractContextManager[None]:
    """Return a context manager that configures Spark to reduce executor disk and memory usage."""
    settings = {
        # Delete shuffle files when an action finishes instead of waiting for garbage collection.
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
        # The JVM and a Python worker each hold a few copies of the batch being transferred.
        "spark.sql.execution.arrow.maxBytesPerBatch": f"{transfer_bytes}b",
    }
    return configured(spark, settings)


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def run_staged_job(
    spark: SparkSession,
    job: Callable[[], DataFrame],
    transfer_bytes: int = _TRANSFER_BYTES,
) -> DataFrame:
    """Run a job that materializes intermediate tables, and keep only its final result."""
    with low_resource_conf(spark, transfer_bytes):
        return materialize_job(spark, job)


def with_arrow_columns(
    df: DataFrame,
    input_cols: Sequence[Column | str],
    schema: str,
    func: Callable[..., Columns],
    limit: int = BATCH_BYTES,
) -> DataFrame:
    """Add the columns in the DDL `schema`, computed by `func` from Arrow arrays of `input_cols`."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(structs: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in _split_batches(
            map(pa.RecordBatch.from_struct_array, structs), limit
        ):
            yield _to_record_batch(func(*batch.columns), arrow_schema).to_struct_array()

    # Marked non-deterministic only so that a downstream filter does not make Spark evaluate the UDF twice.
    udf = F.arrow_udf(process_batches, spark_schema).asNondeterministic()
    temp_col = unused_column_name(df)
    return (
        df.withColumn(temp_col, udf(F.struct(*input_cols)))
        .withColumns({name: F.col(temp_col)[name] for name in spark_schema.names})
        .drop(temp_col)
    )


def map_batches(
    df: DataFrame,
    schema: str,
    func: Callable[[Batches], Iterable[Columns]],
    limit: int = BATCH_BYTES,
) -> DataFrame:
    """Call `func` once per partition on batches of about `limit` bytes. It must yield columns matching `schema`."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Batches) -> Batches:
        for columns in func(_split_batches(batches, limit)):
            yield _to_record_batch(columns, arrow_schema)

    return df.mapInArrow(process_batches, spark_schema)


def map_groups(
    df: DataFrame,
    key: str,
    schema: str,
    func: Callable[[pa.RecordBatch, np.ndarray], Columns],
    order_by: Sequence[Column | str] = (),
    limit: int = BATCH_BYTES,
) -> DataFrame:
    """Repartition by an integer `key` and call `func` on batches of complete groups with their offsets.

    Many small groups are processed per call. The caller must ensure that no group is large.
    """

    def process_batches(batches: Batches) -> Iterator[Columns]:
        for batch in _align_batches_to_groups(batches, key):
            yield func(batch, find_run_offsets(batch[key].to_numpy()))

    return map_batches(
        df.repartition(key).sortWithinPartitions(key, *order_by),
        schema,
        process_batches,
        limit,
    )


def _split_batches(batches: Iterable[pa.RecordBatch], limit: int) -> Batches:
    """Split batches so that none exceeds `limit` bytes by more than the size of its last row."""
    for batch in batches:
        row_sizes = np.full(len(batch), _ROW_OVERHEAD)
        for column in batch.columns:
            if column.type in (
                pa.string(),
                pa.binary(),
                pa.large_string(),
                pa.large_binary(),
            ):
                row_sizes += pc.binary_length(column).fill_null(0).to_numpy()
        for start, end in pairwise(
            find_run_offsets((np.cumsum(row_sizes) - row_sizes) // limit)
        ):
            yield batch.slice(start, end - start)


def _align_batches_to_groups(batches: Batches, key: str) -> Batches:
    buffered, buffered_key = [], None
    for batch in batches:
        keys = batch[key].to_numpy()
        if buffered and keys[-1] != buffered_key:
            last_group_start = find_run_offsets(keys)[-2]
            yield pa.concat_batches([*buffered, batch.slice(0, last_group_start)])
            buffered = []
            batch = batch.slice(last_group_start)
        buffered.append(batch)
        buffered_key = keys[-1]
    if buffered:
        yield pa.concat_batches(buffered)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)
