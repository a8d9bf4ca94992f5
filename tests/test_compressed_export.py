"""Test that the export writes gzipped CSV with a row limit per file, unless plain text is requested."""

from __future__ import annotations

import gzip

from tests.support import create_df, collect_sorted_rows
from tillhouse.plans.etl import export_star
from tillhouse.sources import csv_files

LAYOUT = {"id": "int", "text": "string"}

# Synthetic strings that cover CSV edge cases.
ROWS = list(
    enumerate(
        ["plain", "", None, 'two\nlines, "quoted"', " é ", "a\nid,text\nb", "last"]
    )
)


def test_compressed_export_limits_rows_per_file_and_round_trips(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_files, "ROWS_PER_COMPRESSED_FILE", 3, raising=False)
    export_star(
        spark, {"notes": create_df(spark, ROWS, **LAYOUT).coalesce(1)}, str(tmp_path)
    )
    files = list((tmp_path / "notes.csv").glob("part-*.csv.gz"))
    assert len(files) == 3
    assert all(
        gzip.decompress(file.read_bytes()).startswith(b"id,text\n") for file in files
    )
    assert (
        collect_sorted_rows(
            csv_files.read_csv(
                spark, str(tmp_path / "notes.csv"), LAYOUT, keep_empty=True
            )
        )
        == ROWS
    )


def test_plain_export_overwrites_compressed_export(spark, tmp_path):
    tables = {"notes": create_df(spark, ROWS[:1], **LAYOUT).coalesce(1)}
    export_star(spark, tables, str(tmp_path))
    export_star(spark, tables, str(tmp_path), csv_files.PLAIN)
    assert [file.read_text() for file in (tmp_path / "notes.csv").glob("part-*")] == [
        "id,text\n0,plain\n"
    ]
