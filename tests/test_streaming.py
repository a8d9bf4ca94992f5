"""Tests that streaming results match batch results despite out-of-order input and a mid-stream failure."""

from __future__ import annotations

import os

import pytest

from tests.odd_shop import generate_edge_case_tables, write_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    append_source_file,
    collect_sorted_rows,
    run_sql,
    source,
    stopping_before,
)
from tillhouse.registry import expected_sql
from tillhouse.sources.tables import Sources
from tillhouse.streaming import queries
from tillhouse.streaming.arrivals import start_merge_stream, read_source_stream
from tillhouse.streaming.sales import SalesTable
from tillhouse.streaming.stock_alerts import StockAlerts

TABLES = generate_edge_case_tables(seed=2)
NUM_BATCHES = 3


@pytest.fixture
def inbox(tmp_path):
    return tmp_path / "inbox"


@pytest.fixture
def state(tmp_path):
    return str(tmp_path / "state")


@pytest.fixture
def feed(spark, inbox, state):
    """Return a function that runs a query after each input batch, injecting one failure before `marker` is written."""

    def run_batches(query, streamed_tables: list[str], marker: str) -> list:
        write_tables(
            inbox,
            {
                name: rows
                for name, rows in TABLES.items()
                if name not in streamed_tables
            },
        )
        results = []
        for batch_index in range(NUM_BATCHES):
            for name in streamed_tables:
                append_source_file(inbox, name, TABLES[name][batch_index::NUM_BATCHES])
            if batch_index == 1:
                with stopping_before(marker):
                    query(spark, str(inbox), state)
            results.append(query(spark, str(inbox), state))
        return results

    return run_batches


@pytest.mark.parametrize(
    ("query", "streamed", "marker"),
    [
        (queries.stream_daily_sales, ["order_items"], "summary/_finished/1"),
        (queries.stream_stock_alerts, ["inventory_snapshots"], "alerts/_finished/1"),
        (
            queries.stream_order_review_match,
            ["shop_orders", "order_reviews"],
            "matches/_finished/1",
        ),
    ],
)
def test_stream_matches_batch_result_after_restart(
    feed, inbox, query, streamed, marker
):
    assert_matches_sql(feed(query, streamed, marker)[-1], inbox, expected_sql(query))


def test_each_order_line_is_loaded_or_quarantined_exactly_once(
    spark, feed, inbox, state
):
    query = queries.stream_sales_fact_load
    assert_matches_sql(
        feed(query, ["order_items"], "sales/_finished/1")[-1],
        inbox,
        expected_sql(query),
    )
    orphan_items = run_sql(
        inbox,
        "SELECT DISTINCT * FROM order_items ANTI JOIN shop_orders USING (order_id)",
    )
    quarantined_rows = (
        SalesTable(Sources(spark, str(inbox)), state).quarantined().collect()
    )
    assert quarantined_rows
    assert_same_rows(quarantined_rows, orphan_items.fetchall())


def test_quarantined_order_line_loads_when_resent_after_order_arrives(
    spark, inbox, state
):
    write_tables(inbox, {"shop_orders": [], "product_master": []})
    sales = SalesTable(Sources(spark, str(inbox)), state)
    item_df = source(spark, "order_items", [{"order_id": "late", "order_item_id": 1}])
    sales.merge(item_df, batch=0)
    assert (sales.rows().count(), sales.quarantined().count()) == (0, 1)
    append_source_file(inbox, "shop_orders", [{"order_id": "late"}])
    sales.merge(item_df, batch=1)
    assert collect_sorted_rows(sales.rows(), "order_id", "date_sk") == [("late", -1)]


def test_late_file_with_old_modification_time_is_not_skipped(spark, inbox, state):
    sold_out = {"product_id": "p", "snapshot_date": "2026-08-31", "closing_stock": 0}
    append_source_file(
        inbox,
        "inventory_snapshots",
        [{**sold_out, "inventory_id": "i1", "warehouse_id": "prompt"}],
    )
    queries.stream_stock_alerts(spark, str(inbox), state)
    append_source_file(
        inbox,
        "inventory_snapshots",
        [{**sold_out, "inventory_id": "i2", "warehouse_id": "late"}],
    )
    os.utime(max(inbox.glob("*/*.parquet")), (1, 1))
    alerts_df = queries.stream_stock_alerts(spark, str(inbox), state)
    assert collect_sorted_rows(alerts_df, "warehouse_id") == [("late",), ("prompt",)]


def test_running_stream_raises_corrects_and_withdraws_alerts(spark, inbox, state):
    alerts = StockAlerts(spark, state)
    base_row = {"warehouse_id": "w", "product_id": "p", "reorder_level": 10}
    snapshots = [
        ("i1", "2026-08-31", 0),
        ("i2", "2026-07-31", 50),
        ("i3", "2026-08-31", 40),
    ]
    inbox.mkdir()
    stream_df = read_source_stream(
        spark, str(inbox), "inventory_snapshots", files_per_batch=1
    )
    streaming_query = start_merge_stream(
        stream_df, alerts.merge, state, interval="100 milliseconds"
    )
    try:
        for inventory_id, day, stock in snapshots:
            snapshot = {
                **base_row,
                "inventory_id": inventory_id,
                "snapshot_date": day,
                "closing_stock": stock,
            }
            append_source_file(inbox, "inventory_snapshots", [snapshot])
            streaming_query.processAllAvailable()
    finally:
        streaming_query.stop()

    assert collect_sorted_rows(
        alerts.feed(), "batch", "event", "previous_status", "stock_status"
    ) == [
        (0, "raised", None, "Out of Stock"),
        (1, "corrected", "Healthy", "Out of Stock"),
        (2, "withdrawn", "Healthy", "Out of Stock"),
    ]
    assert alerts.alerts().isEmpty()
