"""Split CSV files into records in parallel, with support for line breaks inside quoted fields.

Files are split across tasks as plain text lines. A line break is inside a field if and only if an odd
number of quotes precedes it, so only lines with an odd quote count open or close a multiline record.
A first pass counts these odd-quote lines per split. A split that has none and starts on a record
boundary is used as is. Only the lines of the remaining splits are shuffled for reassembly.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.operators.grouping import union_by_name
from tillhouse.sources.manifest import SourceError

_SPLIT_KEYS = ["file", "start"]


def read_records(
    spark: SparkSession, path: str, column_names: Iterable[str], encoding: str
) -> DataFrame:
    """Return each raw `record` with a `position` that increases monotonically within its file.

    Headers and blank lines are skipped. The encoding must be ASCII-compatible for quotes and line breaks.
    """
    lines_df = _lines(spark, path, ",".join(column_names))
    records_df = lines_df.filter(~F.col("is_header"))
    if multiline_splits := _find_multiline_splits(lines_df):
        # Small enough to broadcast: at most one row per split, and the scheduler already lists every split.
        splits_schema = "array<struct<file string, start bigint, earlier_odd bigint>>"
        splits_array = F.from_json(F.lit(json.dumps(multiline_splits)), splits_schema)
        splits_df = F.broadcast(
            spark.range(1, numPartitions=1).select(F.inline(splits_array))
        )
        records_df = union_by_name(
            [
                records_df.join(splits_df, _SPLIT_KEYS, "left_anti"),
                _assemble_multiline_records(lines_df.join(splits_df, _SPLIT_KEYS)),
            ]
        )

    record = F.expr(r"if(endswith(line, '\r'), left(line, length(line) - 1), line)")
    if encoding != "UTF-8":
        records_df = records_df.withColumn(
            "line", F.decode(F.col("line").cast("binary"), encoding)
        )
    return records_df.filter(~F.col("line").isin("", "\r")).select(
        record.alias("record"), "position"
    )


def _lines(spark: SparkSession, path: str, header: str) -> DataFrame:
    line = F.col("value")
    unquoted = F.replace(line, F.lit('"'))
    matches_header_length = F.octet_length(unquoted).between(
        len(header), len(header) + 1
    )
    return spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("position"),
        line.alias("line"),
        ((F.octet_length(line) - F.octet_length(unquoted)) % 2).alias("odd"),
        (
            matches_header_length
            & F.lower(unquoted).isin(header.lower(), f"{header.lower()}\r")
        ).alias("is_header"),
    )


def _find_multiline_splits(lines_df: DataFrame) -> list[dict]:
    """Return splits that cannot be parsed line by line, each with its count of preceding odd-quote lines."""
    split_stats_df = lines_df.groupBy(*_SPLIT_KEYS).agg(
        F.sum("odd"), F.count_if("is_header"), F.min_by("is_header", "position")
    )
    multiline_splits = []
    odd_lines_by_file = Counter()
    for file, start, odd_line_count, header_count, starts_with_header in sorted(
        split_stats_df.collect()
    ):
        if start == 0 and not starts_with_header:
            raise SourceError(f"{file} does not start with the expected header")
        if odd_line_count or odd_lines_by_file[file] % 2 or header_count > (start == 0):
            multiline_splits.append(
                {"file": file, "start": start, "earlier_odd": odd_lines_by_file[file]}
            )
        odd_lines_by_file[file] += odd_line_count
    for file, odd_line_count in odd_lines_by_file.items():
        if odd_line_count % 2:
            raise SourceError(f"{file} ends inside a quoted field")
    return multiline_splits


def _assemble_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Reassemble records from the lines of multiline splits.

    The n-th multiline record in a file ends at that file's 2n-th odd-quote line.
    """
    split_window = Window.partitionBy(*_SPLIT_KEYS).orderBy("position")
    preceding_odd_lines = (
        F.col("earlier_odd") + F.sum("odd").over(split_window) - F.col("odd")
    )
    lines_df = lines_df.withColumns(
        {"odd_before": preceding_odd_lines, "number": F.row_number().over(split_window)}
    )
    is_fragment = (F.col("odd") == 1) | (F.col("odd_before") % 2 == 1)
    fragments = F.sort_array(F.collect_list(F.struct("start", "position", "line")))
    multiline_df = (
        lines_df.filter(is_fragment)
        .groupBy("file", F.expr("odd_before div 2"))
        .agg(
            F.array_join(fragments["line"], "\n").alias("line"),
            F.min("position").alias("position"),
        )
    )
    single_line_df = lines_df.filter(~is_fragment).filter("start > 0 OR number > 1")
    return union_by_name(
        df.select("line", "position") for df in (single_line_df, multiline_df)
    )
