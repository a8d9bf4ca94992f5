"""Tests for validating and writing fact tables with minimal shuffling."""

from __future__ import annotations

from tests.support import create_df, collect_sorted_rows
from tillhouse.operators import profile
from tillhouse.sources.tables import Sources
from tillhouse.sources.warehouse import Warehouse
from tillhouse.star.facts import build_fact
from tillhouse.star.storage import write_table

BOUNDARY_VALUES = [-(2**63), -65, -64, -1, 0, 1, 62, 63, 64, 127, 2**63 - 1]


def keys(spark, values):
    return create_df(spark, [(value,) for value in values], key="bigint")


def test_fact_is_sorted_by_date_without_shuffle(spark, odd_data, tmp_path, monkeypatch):
    payments_df = build_fact(Sources(spark, odd_data), "fact_payments")
    monkeypatch.setattr(Warehouse, "write", lambda self, name, df, **options: df)
    written_df = write_table(
        Warehouse(spark, str(tmp_path)), "fact_payments", payments_df
    )
    plan = written_df._jdf.queryExecution().executedPlan().toString()
    assert "Sort [date_year" in plan and "Exchange" not in plan


def test_duplicate_integers_are_counted_exactly_at_block_boundaries(spark):
    tables = {
        "clean": keys(spark, BOUNDARY_VALUES),
        "dirty": keys(spark, [*BOUNDARY_VALUES, -1, 63, 63, 2**63 - 1, None]),
    }
    assert collect_sorted_rows(
        profile.duplicate_integers(tables), "table_name", "value", "row_count"
    ) == [
        ("dirty", None, 1),
        ("dirty", -1, 2),
        ("dirty", 63, 3),
        ("dirty", 2**63 - 1, 2),
    ]


def test_unmatched_integers_agrees_with_join_based_check(spark):
    children = {
        "child": keys(spark, [*BOUNDARY_VALUES, *BOUNDARY_VALUES[:4], None]).selectExpr(
            "key", "key AS other"
        )
    }
    parents = {
        "other": keys(spark, []),
        "key": keys(spark, [*BOUNDARY_VALUES[::2], 0, None]),
    }
    unmatched_rows = collect_sorted_rows(profile.unmatched_integers(children, parents))
    assert unmatched_rows == collect_sorted_rows(
        profile.unmatched_values(children, parents, "bigint")
    )
    assert len(unmatched_rows) == len(BOUNDARY_VALUES) + len(BOUNDARY_VALUES[1::2])
