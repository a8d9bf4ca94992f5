"""Read and write WARC web archives on any file system that Spark supports.

A long record may be split into segments: the original record with the first part of its block, followed
by `continuation` records, possibly in other files, that reference it as their origin. Only segments are
shuffled for reassembly; unsegmented records need no shuffle.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import filesystem
from tillhouse.llm.execution import (
    BATCH_BYTES,
    NULL_ID,
    Batches,
    Columns,
    with_arrow_columns,
    configured,
    low_resource_conf,
    map_batches,
    spread,
)
from tillhouse.llm.salting import join_salted
from tillhouse.llm.warc_format import (
    build_chunked_response,
    compress_record,
    parse_records,
    parse_http_response,
)
from tillhouse.workspace import materialize, scratch_scope

# Extension header field that links a record to its source row.
PAGE_ID_FIELD = "WARC-Page-ID"

# Maps each output column to the WARC header field it is read from.
_COLUMN_TO_FIELD = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "content_type": "content-type",
    "refers_to": "warc-refers-to",
    "declared_digest": "warc-payload-digest",
    "page_id": PAGE_ID_FIELD.lower(),
}
_SEGMENT_COLUMN_TO_FIELD = {
    "origin_id": "warc-segment-origin-id",
    "segment": "warc-segment-number",
    "total_length": "warc-segment-total-length",
}

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")

# Spark's text reader splits archives on this separator: at every header line, or about every 64 KB of
# compressed data. The separators are restored before parsing.
_LINE_SEPARATOR = b"\r\n"
_SMALLEST_READ_TASK = 4 << 20
_LARGEST_READ_TASK = 128 << 20


def write_warc(
    pages_df: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 100,
    segment_bytes: int = 16 << 10,
    chunk_bytes: int = 4 << 10,
    file_bytes: int = 128 << 20,
) -> None:
    """Write each row's `html`, `page_id` and `url` to `.warc.gz` files in a new directory.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest id (nulls last,
    then by URL) is written as a response, and the rest as revisits that refer to it. Responses use
    chunked encoding and are segmented above `segment_bytes`, so that no file holds more than
    `file_bytes` of blocks. Null HTML becomes an empty payload, and a null URL becomes `about:blank`.
    Duplicate rows produce duplicate records with the same id.
    """
    spark = pages_df.sparkSession
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    captures_df = pages_df.select(
        F.col("page_id").cast("long"),
        F.coalesce("url", F.lit("about:blank")).alias("url"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    ).withColumn("name", F.concat_ws(" ", "page_id", "digest", "url"))

    def serialize(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            gzip_members = []
            for capture in batch.to_pylist():
                block = (
                    b""
                    if capture["original"]
                    else build_chunked_response(capture["payload"], chunk_bytes)
                )
                gzip_members += _segment_record(
                    _build_header_fields(capture, date), block, segment_bytes
                )
            # The text writer appends a NUL separator to each row. This replaces the gzip member's last
            # byte, the most significant byte of its uncompressed length, which is zero below 16 MB.
            if any(member[-1] for member in gzip_members):
                raise ValueError("a record must stay below 16 MB: use smaller segments")
            yield [[member[:-1] for member in gzip_members]]

    with low_resource_conf(spark), scratch_scope(spark):
        precedence = F.struct(F.coalesce("page_id", F.lit(NULL_ID)), "name")
        candidate = F.when(F.length("payload") >= min_revisit_bytes, precedence)
        originals_df = materialize(
            captures_df.groupBy("digest")
            .agg(
                F.min(candidate)["name"].alias("original"), F.count("*").alias("count")
            )
            .filter("count > 1")
        )
        joined_df = join_salted(
            spread(captures_df),
            originals_df.drop("count"),
            "digest",
            originals_df,
            F.col("name"),
        )
        joined_df = joined_df.withColumn("original", F.nullif("original", "name"))
        writer = (
            map_batches(joined_df, "member binary", serialize)
            .select(F.col("member").cast("string"))
            .write
        )
        writer.option("maxRecordsPerFile", max(file_bytes // segment_bytes, 1)).text(
            output_dir, "none", "\0"
        )

    for name in filesystem.list_names(spark, output_dir):
        if name.endswith(".txt"):
            filesystem.rename(
                spark,
                f"{output_dir}/{name}",
                f"{output_dir}/{name.removesuffix('.txt')}.warc.gz",
            )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped archives under `path`, returning one row per logical record.

    The columns are `file`, `record_id`, `record_type`, `url`, `date`, `content_type`, `refers_to`,
    `declared_digest`, `page_id`, `problem`, `status` and `payload`. The payload is the dechunked body
    for an HTTP response, null for a revisit, and the raw block for any other record.

    Corrupt data is always reported and never fails the job. A record with missing or conflicting
    segments, an incorrect total length or invalid framing has a `problem` and a null payload. The
    unreadable remainder of a file produces one such row. Storage errors do fail the task, which Spark
    then retries. Files may be any size: each is streamed through one task, a few records at a time.
    """
    raw_df = _read_raw_records(spark, path)
    numeric_columns = ("page_id", "segment", "total_length")
    raw_df = raw_df.withColumns(
        {name: F.col(name).try_cast("long") for name in numeric_columns}
    )

    unsegmented_df = raw_df.filter(F.col("segment").isNull()).drop(
        *_SEGMENT_COLUMN_TO_FIELD
    )
    records_df = unsegmented_df.unionByName(
        _reassemble_segments(raw_df.filter(F.col("segment").isNotNull()))
    )
    is_http = (F.col("record_type") == "response") & F.lower("content_type").startswith(
        "application/http"
    )
    block = F.when(
        F.col("problem").isNull() & (F.col("record_type") != "revisit"), F.col("block")
    )
    schema = "problem string, status int, payload binary"
    return with_arrow_columns(
        records_df, [block, is_http, "problem"], schema, _decode_payloads
    ).drop("block")


def resolve_revisits(records_df: DataFrame, columns: list[str]) -> DataFrame:
    """Populate each revisit's `columns` from the response it refers to, or with nulls if there is none.

    `records_df` is scanned several times, so pass a materialized table. The join is salted to avoid
    skew from responses with many revisits.
    """
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    non_revisits_df = records_df.filter(~is_revisit)
    revisits_df = records_df.filter(is_revisit).drop(*columns)
    with_ref_df = revisits_df.filter("refers_to IS NOT NULL")
    null_ref_df = revisits_df.filter("refers_to IS NULL")
    counts_df = with_ref_df.groupBy("refers_to").count()
    responses_df = (
        non_revisits_df.select(F.col("record_id").alias("refers_to"), *columns)
        .join(counts_df, "refers_to", "left_semi")
        .dropDuplicates(["refers_to"])
    )
    resolved_df = join_salted(
        with_ref_df, responses_df, "refers_to", counts_df, F.col("record_id")
    )
    return non_revisits_df.unionByName(resolved_df).unionByName(
        null_ref_df, allowMissingColumns=True
    )


def _build_header_fields(capture: dict, date: str) -> dict[str, object]:
    original = capture["original"]
    return {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(capture["name"]),
        "WARC-Date": date,
        "WARC-Target-URI": _INVALID_URI_CHARS.sub(
            lambda match: quote(match[0]), capture["url"]
        ),
        "WARC-Payload-Digest": f"sha256:{capture['digest']}",
        "WARC-Refers-To": _record_id(original) if original else None,
        "WARC-Profile": _REVISIT_PROFILE if original else None,
        "Content-Type": None if original else "application/http; msgtype=response",
        PAGE_ID_FIELD: capture["page_id"],
    }


def _record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _segment_record(
    fields: dict[str, object], block: bytes, segment_bytes: int
) -> Iterator[bytes]:
    """Yield a compressed record, split into segments if its block exceeds `segment_bytes`."""
    if len(block) <= segment_bytes:
        yield compress_record(fields, block)
        return
    yield compress_record(fields | {"WARC-Segment-Number": 1}, block[:segment_bytes])
    origin_id = fields["WARC-Record-ID"]
    for segment_number, start in enumerate(
        range(segment_bytes, len(block), segment_bytes), start=2
    ):
        continuation = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": _record_id(f"{origin_id} {segment_number}"),
            "WARC-Date": fields["WARC-Date"],
            "WARC-Target-URI": fields["WARC-Target-URI"],
            "WARC-Segment-Origin-ID": origin_id,
            "WARC-Segment-Number": segment_number,
            "WARC-Segment-Total-Length": (
                len(block) if start + segment_bytes >= len(block) else None
            ),
        }
        yield compress_record(continuation, block[start : start + segment_bytes])


def _read_raw_records(spark: SparkSession, path: str) -> DataFrame:
    """Read records and segments as stored, plus one error row for each corrupt file."""
    files_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    max_file_size = files_df.agg(F.max("length")).first()[0] or 0
    # Disable file splitting: a block may embed whole records, so parsing must begin at the start of a file.
    no_split_conf = {
        "spark.sql.files.openCostInBytes": str(max(max_file_size, _SMALLEST_READ_TASK)),
        "spark.sql.files.maxPartitionBytes": str(
            max(max_file_size, _LARGEST_READ_TASK)
        ),
    }
    reader = spark.read.options(
        recursiveFileLookup=True, ignoreCorruptFiles=False, **_raw_reader_options(spark)
    )
    chunks_df = reader.text(path, lineSep=_LINE_SEPARATOR.decode()).select(
        "_metadata.file_path", "_metadata.file_size", F.col("value").cast("binary")
    )
    string_columns = ["file", *_COLUMN_TO_FIELD, *_SEGMENT_COLUMN_TO_FIELD, "problem"]
    schema = "".join(f"{name} string, " for name in string_columns) + "block binary"
    with configured(spark, no_split_conf):
        return materialize(map_batches(chunks_df, schema, _parse_files))


def _raw_reader_options(spark: SparkSession) -> dict[str, str]:
    """Return reader options that defer decompression to the parser, so any reader error is a storage error."""
    codec = "org.apache.hadoop.io.compress.PassthroughCodec"
    # The option's name differs between plain and shaded builds of Hadoop.
    return {
        "io.compression.codecs": codec,
        getattr(spark._jvm, codec).OPT_EXTENSION: ".gz",
    }


def _parse_files(batches: Batches) -> Iterator[Columns]:
    rows, buffered_bytes = [], 0
    for row in _iter_record_rows(batches):
        rows.append(row)
        buffered_bytes += len(row[-1]) + 512
        if buffered_bytes >= BATCH_BYTES:
            yield list(zip(*rows, strict=True))
            rows, buffered_bytes = [], 0
    if rows:
        yield list(zip(*rows, strict=True))


def _iter_record_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    field_names = [*_COLUMN_TO_FIELD.values(), *_SEGMENT_COLUMN_TO_FIELD.values()]
    rows = (
        row
        for batch in batches
        for row in zip(*batch.to_pydict().values(), strict=True)
    )
    for (path, file_size), file_rows in groupby(rows, itemgetter(0, 1)):
        try:
            for fields, block in parse_records(
                _restore_separators(map(itemgetter(2), file_rows), file_size)
            ):
                yield path, *map(fields.get, field_names), None, block
        except ValueError as error:
            yield path, *[None] * len(field_names), f"damaged archive: {error}", b""


def _restore_separators(chunks: Iterable[bytes], file_size: int) -> Iterator[bytes]:
    """Restore the separators stripped by the text reader, using `file_size` to detect a trailing one."""
    for index, chunk in enumerate(chunks):
        chunk = _LINE_SEPARATOR + chunk if index else chunk
        file_size -= len(chunk)
        yield chunk
    if file_size:
        yield _LINE_SEPARATOR


def _reassemble_segments(segments_df: DataFrame) -> DataFrame:
    """Concatenate each record's segments in order, validating completeness and total length.

    Duplicate segments are allowed. A record is emitted once per stored copy of its first segment.
    """
    is_first = F.col("segment") == 1

    def get_first_segment_value(name: str) -> Column:
        return F.min(F.when(is_first, F.col(name))).alias(name)

    # Casting blocks to strings preserves their bytes and allows comparison and concatenation.
    part = F.struct("segment", F.col("block").cast("string").alias("block"))
    grouped_df = segments_df.groupBy(
        F.coalesce("origin_id", "record_id").alias("record_id")
    ).agg(
        F.sort_array(F.collect_set(part)).alias("parts"),
        F.max("total_length").alias("total_length"),
        F.greatest(F.count_if(is_first), F.lit(1)).alias("copies"),
        F.min(F.struct("segment", "file"))["file"].alias("file"),
        *(
            get_first_segment_value(name)
            for name in _COLUMN_TO_FIELD
            if name != "record_id"
        ),
    )
    parts = F.col("parts")
    total_length = F.col("total_length")
    problem = (
        F.when(
            parts["segment"] != F.sequence(F.lit(1), F.size(parts)),
            "missing or conflicting segments",
        )
        .when(total_length.isNull(), "missing last segment")
        .when(
            total_length != F.length("block"),
            "segments do not add up to the total length",
        )
    )
    return (
        grouped_df.withColumn("block", F.array_join(parts["block"], "").cast("binary"))
        .withColumn("problem", problem)
        .withColumn("copies", F.explode(F.sequence(F.lit(1), "copies")))
        .drop("parts", "total_length", "copies")
    )


def _decode_payloads(
    blocks: pa.Array, are_http: pa.Array, problems: pa.Array
) -> Columns:
    rows = []
    for block, is_http, problem in zip(
        *(c.to_pylist() for c in (blocks, are_http, problems)), strict=True
    ):
        if block is None or not is_http:
            rows.append((problem, None, block))
            continue
        try:
            rows.append((None, *parse_http_response(block)))
        except ValueError as error:
            rows.append((str(error), None, None))
    return list(zip(*rows, strict=True))
