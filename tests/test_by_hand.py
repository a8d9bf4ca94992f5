"""Test analyses and audits on a few synthetic rows against hand-calculated results."""

from __future__ import annotations

from datetime import date

import pytest

from tests.odd_shop import generate_edge_case_tables, write_tables
from tests.support import rows_to_dicts, collect_sorted_rows
from tillhouse.dashboards.slicer_lists import get_slicer_options
from tillhouse.dashboards.visuals import Visual
from tillhouse.measures.evaluate import evaluate
from tillhouse.measures.top import TopN, top_n_with_total
from tillhouse.registry import all_queries
from tillhouse.star.model import load_source_star
from tillhouse.star.slicers import NO_SLICERS, Between, Slicers

QUERIES = all_queries()

# Reports shift the shop's dates forward by eight years and multiply prices by 20 to get revenue.
SHOP_TABLES = {
    "shop_orders": rows_to_dicts(
        "order_id customer_id order_purchase_timestamp order_delivered_carrier_date "
        "order_estimated_delivery_date order_delivered_customer_date",
        ("old", "ann", "2017-01-10", None, None, "2017-01-10"),
        ("slow", "ann", "2018-01-10", "2018-01-11", "2018-01-11", "2018-01-13"),
        ("instant", "bob", "2018-01-20", None, None, "2018-01-20"),
    ),
    "order_items": rows_to_dicts(
        "order_id order_item_id product_id price",
        ("old", 1, "lamp", "1"),
        ("old", 2, "vase", "2"),
        ("slow", 1, "lamp", "1"),
        ("slow", 2, "lamp", "2"),
        ("instant", 1, "lamp", "2"),
        ("instant", 2, "rug", "5"),
    ),
    "line_routings": rows_to_dicts(
        "routing_id order_id order_item_id warehouse_id",
        (1, "slow", 1, "south"),
        (2, "slow", 1, "north"),
        (3, "slow", 2, "north"),
        (4, "instant", 2, "north"),
    ),
    "inventory_snapshots": rows_to_dicts(
        "inventory_id product_id warehouse_id snapshot_date "
        "opening_stock received_stock sold_stock closing_stock",
        ("i1", "lamp", "north", "2026-01-31", 1, 0, 1, 0),
        ("i2", "lamp", "south", "2026-01-31", 5, 4, 3, 6),
        ("i3", "rug", "north", "2026-01-31", None, None, 50, None),
    ),
    "customer_profiles": rows_to_dicts(
        "customer_id city state customer_segment signup_date",
        ("ann", "Ash", "AA", "home", "1999-05-05"),
        ("bob", "Birch", "BB", "trade", "2024-02-29"),
    ),
    "product_master": rows_to_dicts(
        "product_id launch_date cost_price",
        ("lamp", "2020-05-17", "10"),
        ("rug", "2020-12-31", "90"),
    ),
}


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("shop"),
        dict.fromkeys(generate_edge_case_tables(), []) | SHOP_TABLES,
        files=1,
    )


@pytest.fixture
def result(spark, shop):
    return lambda query_name, *columns: collect_sorted_rows(
        QUERIES[query_name](spark, shop), *columns
    )


def test_fill_rate_excludes_unknown_stock(result):
    # North is allocated two routed lamps and a quarter of the unrouted one, but stocks one; its rug stock is null.
    assert result("fill_rate") == [
        ("north", date(2026, 1, 1), 2, 1, 3.25, 1, 1, 0.444444),
        ("south", date(2026, 1, 1), 1, 0, 0.75, 0, 0.75, 1),
    ]


def test_turnover_and_days_of_cover(result):
    assert result(
        "inventory_turnover", "warehouse_id", "stock_out_rate", "turnover"
    ) == [
        ("north", 0.5, 1 / 0.5),
        ("south", 0, 3 / 5.5),
    ]
    assert result("stock_cover", "product_id", "days_of_cover") == [
        ("lamp", 180),
        ("rug", None),
    ]


def test_backlog_tracks_order_as_unshipped_then_in_transit_then_overdue(result):
    assert result("order_backlog_daily") == [
        (date(2026, 1, 10), "AA", 1, 1, 0, 60),
        (date(2026, 1, 11), "AA", 1, 0, 0, 60),
        (date(2026, 1, 12), "AA", 1, 0, 1, 60),
    ]


def test_revenue_growth_decomposes_into_volume_price_new_and_lost_products(result):
    # In 2026: two more lamps at the prior-year price of 20, a higher lamp price, the new rug and the lost vase.
    assert result("revenue_growth_bridge") == [
        (2025, None, 0, 0, 0, 60, 0, 60),
        (2026, None, 60, 40, 40, 100, -40, 200),
        (2027, None, 200, 0, 0, 0, -200, 0),
    ]


def test_role_playing_date_dimensions_group_and_filter_only_related_facts(
    spark, shop, result
):
    rows = result(
        "date_role_measures", "level", "signup_year", "launch_quarter", "net_revenue"
    )
    assert rows[:4] == [
        (0, 1999, None, 40),
        (0, 1999, date(2020, 4, 1), 80),
        (0, 2024, date(2020, 4, 1), 40),
        (0, 2024, date(2020, 10, 1), 100),
    ]
    slicers = Slicers(signup_month=Between(date(2024, 2, 1)), campaign_start_year=1900)
    assert collect_sorted_rows(
        evaluate(load_source_star(spark, shop), ["net_revenue"], slicers=slicers)
    ) == [(140,)]


def test_top_n_counts_shared_orders_once_and_can_filter_any_measure(spark, shop):
    star = load_source_star(spark, shop)
    assert collect_sorted_rows(
        top_n_with_total(star, TopN(2, "product_id", "profit_margin"), ["total_orders"])
    ) == [
        (False, "lamp", 1, 3),
        (False, "rug", 2, 1),
        (True, None, None, 3),
    ]
    visual = Visual(("customers",), by=("year",), top=TopN(1, "city", "total_orders"))
    assert collect_sorted_rows(visual.dataset(star, NO_SLICERS)) == [
        (2025, 1),
        (2026, 1),
    ]


def test_city_slicer_filters_segment_options_but_not_city_options(spark, shop):
    star = load_source_star(spark, shop)
    slicers = Slicers(city="Ash")
    assert collect_sorted_rows(
        get_slicer_options(star, "customer_segment", slicers)
    ) == [("home", True)]
    assert collect_sorted_rows(get_slicer_options(star, "city", slicers)) == [
        ("Ash", True),
        ("Birch", False),
    ]
