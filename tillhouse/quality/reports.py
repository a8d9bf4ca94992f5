"""Missing-value report for the star schema. It is informational and never fails a load."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import groupby

from pyspark.sql import DataFrame

from tillhouse.operators.profile import null_profile
from tillhouse.sources.json_report import write_report
from tillhouse.workspace import materialize


def write_quality_report(tables: Mapping[str, DataFrame], report_dir: str) -> DataFrame:
    """Profile the tables, add a JSON report to `report_dir`, and return the profile."""
    profile = materialize(null_profile(tables))
    sections = nest_profile_by_table(
        profile.withColumnRenamed("row_count", "rows"), ["rows"]
    )
    write_report(
        profile.sparkSession,
        report_dir,
        "quality_report",
        {"star_schema_tables": sections},
    )
    return profile


def nest_profile_by_table(
    profile: DataFrame, count_columns: Sequence[str]
) -> dict[str, dict]:
    """Collect a null profile (one row per column) into a nested dict keyed by table name.

    `count_columns` names the table-level counts to include.
    """
    rows = sorted(profile.collect(), key=lambda row: (row.table_name, row.position))
    sections = {}
    for table, group in groupby(rows, lambda row: row.table_name):
        column_stats = list(group)
        sections[table] = {
            **{name: column_stats[0][name] for name in count_columns},
            "columns": len(column_stats),
            **{
                metric: {stats.column_name: stats[metric] for stats in column_stats}
                for metric in ("missing_values", "missing_percentage")
            },
        }
    return sections
