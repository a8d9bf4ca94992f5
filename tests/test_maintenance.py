"""Tests for incremental table updates: batch replays, failure recovery and out-of-order changes."""

from __future__ import annotations

from datetime import date

import pytest

from tests.support import (
    assert_matches_sql,
    collect_sorted_rows,
    source,
    create_sources,
    stopping_before,
)
from tillhouse.plans import queries
from tillhouse.plans.incremental import IncrementalSummary
from tillhouse.plans.product_dimension import ProductDimension
from tillhouse.plans.product_history import ProductHistory
from tillhouse.plans.recost import CostedSales, get_latest_costs
from tillhouse.registry import expected_sql

ORDERS = [
    {"order_id": "o1", "order_purchase_timestamp": "2017-01-01"},
    {"order_id": "o2", "order_purchase_timestamp": "2017-01-02"},
]
PRODUCTS = [
    {"product_id": "p1", "cost_price": "5", "color": "red"},
    {"product_id": "p2", "cost_price": "6", "color": "blue"},
]


def item(order_id: str, item_id: int, product_id: str = "p1") -> dict:
    return {
        "order_id": order_id,
        "order_item_id": item_id,
        "product_id": product_id,
        "price": "1",
    }


@pytest.fixture
def cost_changes(spark):
    def build_changes(*changes):
        rows = [
            {"change_id": change_id, "product_id": key, "cost_price": cost}
            for change_id, key, cost in changes
        ]
        return source(spark, "product_changes", rows)

    return build_changes


def test_interrupted_merge_leaves_dimension_unchanged_and_retry_preserves_keys(
    spark, cost_changes, tmp_path
):
    sources = create_sources(spark, product_master=PRODUCTS)
    changes_df = cost_changes(
        (4, "p1", None), (2, "p1", "9"), (3, "new", "1"), (5, None, "2"), (5, None, "2")
    )
    columns = ("product_sk", "product_id", "cost_price", "color")

    dimension = ProductDimension(sources, str(tmp_path))
    with stopping_before("members/_finished/1"):
        dimension.merge(changes_df)
    assert collect_sorted_rows(dimension.products(), *columns) == [
        (1, "p1", 5, "red"),
        (2, "p2", 6, "blue"),
    ]

    for _ in range(2):
        dimension = ProductDimension(sources, str(tmp_path))
        dimension.merge(changes_df)
        expected = [(1, "p1", None, "red"), (2, "p2", 6, "blue"), (3, "new", 1, None)]
        assert collect_sorted_rows(dimension.products(), *columns) == expected
        assert collect_sorted_rows(dimension.quarantined(), "change_id") == [(5,)]


def test_recosting_rewrites_only_affected_lines_and_is_idempotent(
    spark, cost_changes, tmp_path
):
    items = [
        item("o1", 1),
        item("o1", 1),
        item("o1", 2, "p2"),
        item("o2", 1, "late"),
        item("o2", 2, None),
    ]
    sources = create_sources(
        spark, shop_orders=ORDERS, order_items=items, product_master=PRODUCTS
    )
    sales = CostedSales(sources, str(tmp_path / "sales"))
    changes_df = cost_changes(
        (1, "p1", "7"), (5, "p1", "8"), (2, "p2", "6"), (3, "late", "1"), (4, None, "3")
    )

    expected_effect = [
        ("late", True, None, 1, 1, None, 19),
        ("p1", False, 5, 8, 2, 30, 24),
    ]
    for expected_count in (3, 0):
        assert sales.restate(get_latest_costs(changes_df)).count() == expected_count
        assert collect_sorted_rows(sales.effect()) == expected_effect

    dimension = ProductDimension(sources, str(tmp_path / "products"))
    dimension.merge(changes_df)
    dimension.merge(cost_changes((1, "p1", "7"), (0, "p2", "99")))
    assert sales.restate(dimension.products()).isEmpty()
    expected_profits = [(None, None), ("late", 19), ("p1", 12), ("p1", 12), ("p2", 14)]
    assert (
        collect_sorted_rows(sales.lines(), "product_id", "profit") == expected_profits
    )


def test_history_merge_orders_late_arriving_changes_and_is_idempotent(
    spark, cost_changes, tmp_path
):
    history = ProductHistory(
        create_sources(spark, product_master=PRODUCTS), str(tmp_path)
    )
    history.merge(cost_changes((7, "p1", "5"), (8, None, "1")))
    assert history.versions().count() == 2
    for _ in range(2):
        history.merge(cost_changes((3, "p1", "9"), (8, None, "1")))
    columns = (
        "product_id",
        "version",
        "cost_price",
        "from_change_id",
        "to_change_id",
        "is_current",
    )
    assert collect_sorted_rows(history.versions(), *columns) == [
        ("p1", 1, 5, None, 3, False),
        ("p1", 2, 9, 3, 7, False),
        ("p1", 3, 5, 7, None, True),
        ("p2", 1, 6, None, None, True),
    ]
    assert collect_sorted_rows(history.rejected.rows(), "change_id") == [(8,)]


def test_order_split_across_batches_counts_once_and_other_dates_are_unchanged(
    spark, tmp_path
):
    sources = create_sources(spark, shop_orders=ORDERS, product_master=PRODUCTS)
    summary = IncrementalSummary(sources, str(tmp_path))
    summary.merge(source(spark, "order_items", [item("o1", 1), item("o2", 1)]), batch=1)
    for _ in range(2):
        summary.merge(source(spark, "order_items", [item("o1", 2)]), batch=3)

    assert collect_sorted_rows(summary.rows()) == [
        (date(2025, 1, 1), 2, 1, 40, 30, 3),
        (date(2025, 1, 2), 1, 1, 20, 15, 1),
    ]
    assert spark.read.parquet(str(tmp_path / "summary" / "batch=3")).count() == 1
    with pytest.raises(ValueError, match="after a later batch"):
        summary.merge(source(spark, "order_items", []), batch=2)


def test_daily_summary_resumes_after_last_committed_batch(spark, odd_data, tmp_path):
    query = queries.daily_summary_incremental_merge
    with stopping_before("summary/_finished/2"):
        query(spark, odd_data, str(tmp_path))
    first_batch_files = sorted((tmp_path / "summary" / "batch=1").iterdir())

    assert_matches_sql(
        query(spark, odd_data, str(tmp_path)), odd_data, expected_sql(query)
    )
    assert sorted((tmp_path / "summary" / "batch=1").iterdir()) == first_batch_files
