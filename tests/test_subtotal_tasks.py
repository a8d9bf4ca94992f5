"""Tests that distinct counts with subtotals scale their task count with the rows expanded by grouping sets."""

from __future__ import annotations

import re

from tests.support import assert_matches_sql, run_sql
from tillhouse.measures import fact_cells, queries
from tillhouse.registry import expected_sql


def assert_tasks_scale_with_expanded_rows(
    spark, data_dir, monkeypatch, query, levels: int
) -> None:
    ((num_lines,),) = run_sql(data_dir, "SELECT count(*) FROM order_items").fetchall()
    min_tasks = spark.sparkContext.defaultParallelism + 10
    for num_tasks in (min_tasks, 3 * min_tasks):
        monkeypatch.setattr(
            fact_cells, "ROWS_PER_TASK", num_lines * levels // num_tasks, raising=False
        )
        result_df = query(spark, data_dir)
        plan = result_df._jdf.queryExecution().executedPlan().toString()
        (num_partitions,) = re.findall(
            r"hashpartitioning\(order_id#\d+, (\d+)\), REPARTITION_BY_NUM", plan
        )
        assert int(num_partitions) >= num_tasks
        assert_matches_sql(result_df, data_dir, expected_sql(query))


def test_cube_task_count_scales_with_expanded_rows(spark, odd_data, monkeypatch):
    assert_tasks_scale_with_expanded_rows(
        spark, odd_data, monkeypatch, queries.kpi_measure_cube, levels=8
    )


def test_date_role_task_count_scales_with_expanded_rows(spark, odd_data, monkeypatch):
    assert_tasks_scale_with_expanded_rows(
        spark, odd_data, monkeypatch, queries.date_role_measures, levels=4
    )
