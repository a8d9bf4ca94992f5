"""Test audits and analyses against hand-calculated results on synthetic data with one quality issue of each kind."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from tests.odd_shop import generate_edge_case_tables, write_tables
from tests.support import assert_same_rows, rows_to_dicts
from tillhouse.analytics import queries as analytics
from tillhouse.quality import queries as quality

LONG_CITY = "x" * 101

# Reports shift the shop's dates forward by eight years and multiply its amounts by 20.
SHOP_TABLES = {
    "customer_profiles": rows_to_dicts(
        "customer_id customer_unique_id customer_zip_code_prefix city state signup_date",
        ("ann", "p1", "00001", "ash", "AA", "2026-01-01"),
        ("amy", "p1", "1", "Elm", "EE", None),
        ("bob", "p2", "00002", "Birch", "BB", "2026-03-01"),
        ("cy", None, None, LONG_CITY, None, None),
    ),
    "geolocation": rows_to_dicts(
        "geo_seq geolocation_zip_code_prefix geolocation_city geolocation_state",
        (1, "00001", "ASH", "AA"),
        (2, "00001", "Ash", "AA"),
        (3, "00001", "Ash", "AA"),
        (4, "00002", "Cedar", "BB"),
        (5, "00002", "Birch", "BB"),
        (6, "00002", None, "BB"),
        (7, "00002", None, "BB"),
    ),
    "shop_orders": rows_to_dicts(
        "order_id customer_id order_status order_purchase_timestamp order_approved_at "
        "order_estimated_delivery_date order_delivered_customer_date",
        (
            "o1",
            "ann",
            "delivered",
            "2018-01-10 12:00",
            "2018-01-10 09:00",
            "2018-01-15",
            "2018-01-16 13:00",
        ),
        ("o2", "amy", "canceled", "2018-01-20", None, None, None),
        (
            "o3",
            "bob",
            "delivered",
            "2018-02-01",
            None,
            "2018-02-05",
            "2018-02-05 23:00",
        ),
        ("o4", "ann", "packing", "2018-02-10", None, None, None),
        ("o5", "ghost", None, None, None, None, None),
    ),
    "order_items": rows_to_dicts(
        "order_id order_item_id product_id seller_id price freight_value carrier",
        ("o1", 1, "lamp", "s1", "10", "1", "swift"),
        ("o1", 2, "vase", "s1", "1", None, "slow"),
        ("o2", 1, "lamp", "s2", "20", "0", "swift"),
        ("o3", 1, "rug", "s1", "2", "0", "slow"),
        ("o3", 1, "rug", "s1", "2", "0", "slow"),
        ("o4", 1, "lamp", "s9", "1", "0", "swift"),
        ("lost", 1, "lamp", "s1", "400", "5000000", None),
    ),
    "order_payments": rows_to_dicts(
        "order_id payment_sequential payment_value",
        ("o1", 1, "10"),
        ("o1", 1, "2"),
        ("o2", 1, "25"),
        ("o3", None, "2"),
    ),
    "order_reviews": rows_to_dicts(
        "review_id order_id review_score",
        ("r1", "o1", 2),
        ("r2", "o1", 5),
        ("r3", "o2", 4),
        ("r3", "o3", 4),
        ("r4", "o3", 9),
    ),
    "product_master": rows_to_dicts(
        "product_id product_category_name",
        ("lamp", "lights"),
        ("vase", None),
        ("rug", None),
        ("mat", None),
    ),
    "sellers": rows_to_dicts(
        "seller_id seller_zip_code_prefix",
        ("s1", "00001"),
        ("s2", "99999"),
        ("s3", None),
    ),
    "inventory_snapshots": rows_to_dicts(
        "inventory_id product_id warehouse_id snapshot_date opening_stock closing_stock",
        ("i1", "lamp", "north", "2026-07-31", 5, 4),
        ("i2", "lamp", "north", "2026-08-31", 6, 3),
        ("i3", "lamp", "north", "2026-11-30", 9, 9),
        ("i4", "lamp", "north", "2026-12-31", 9, 1),
    ),
    "marketing_campaigns": rows_to_dicts(
        "campaign_id start_date end_date daily_spend impressions clicks conversions revenue_generated",
        ("c1", "2026-01-15", "2026-02-01", "10", 1000, 50, 5, "340"),
        ("c1", "2026-01-15", "2026-02-01", "10", 1000, 50, 5, "340"),
        ("c2", "2012-01-01", "2012-01-01", "5", 0, 0, 0, "0"),
    ),
}

EXPECTED = {
    quality.foreign_key_audit: [
        ("marketing_campaigns", "start_date", "20120101", 1),
        ("order_items", "order_id", "lost", 1),
        ("order_items", "seller_id", "s9", 1),
        ("product_master", "product_category_name", "lights", 1),
        ("sellers", "seller_zip_code_prefix", "99999", 1),
        ("shop_orders", "customer_id", "ghost", 1),
        ("shop_orders", "order_purchase_timestamp", "-1", 1),
    ],
    quality.duplicate_key_audit: [
        ("marketing_campaigns", "c1", 2, 1, False),
        ("order_items", "o3|1", 2, 1, False),
        ("order_payments", "o1|1", 2, 2, False),
        ("order_payments", "o3|<null>", 1, 1, True),
    ],
    quality.column_fit_audit: [
        ("customer_profiles", "city", "cy", LONG_CITY),
        ("order_items", "freight_value", "lost|1", "5000000.00"),
    ],
    # The Birch/Cedar tie is broken alphabetically, and a zip code without its leading zeros has no match.
    quality.geography_normalization: [
        ("amy", "Elm", "EE", False, False),
        ("ann", "Ash", "AA", True, True),
        ("bob", "Birch", "BB", True, False),
        ("cy", LONG_CITY, None, False, False),
    ],
    quality.price_outlier_audit: [
        ("lost", 1, "lamp", 400, 15, "too_high"),
        ("o4", 1, "lamp", 1, 15, "too_low"),
    ],
    quality.order_timeline_audit: [("o1", "order_approved_at", 3.0)],
    quality.stock_continuity_audit: [
        ("north", "lamp", date(2026, 8, 31), date(2026, 7, 31), 0, 2),
        ("north", "lamp", date(2026, 11, 30), date(2026, 8, 31), 2, None),
    ],
    analytics.payment_reconciliation: [
        ("o1", 240, 240, 0, "matched"),
        ("o2", 400, 500, 100, "overpaid"),
        ("o3", 80, 40, -40, "underpaid"),
        ("o4", 20, 0, -20, "no_payment"),
        ("o5", 0, 0, 0, "no_lines"),
    ],
    # The orphaned line item (order "lost") counts towards the median, but not towards revenue.
    analytics.product_median_price: [
        ("lamp", 4, 300.0, False),
        ("mat", 0, 1000.0, True),
        ("rug", 2, 40.0, False),
        ("vase", 1, 20.0, False),
    ],
    analytics.product_abc_classes: [
        ("lamp", 620, 1, 620 / 720, "A"),
        ("rug", 80, 2, 700 / 720, "B"),
        ("vase", 20, 3, 1.0, "C"),
    ],
    # With three buyers, ranking above zero, one or two of them gives a score of 1, 2 or 4 respectively.
    analytics.customer_rfm_scores: [
        ("amy", 526, 1, 400, 1, 1, 4),
        ("ann", 505, 2, 240, 4, 4, 2),
        ("bob", 514, 1, 80, 2, 1, 1),
    ],
    # A shared customer_unique_id links ann to amy, and a shared review_id links amy to bob.
    analytics.customer_identity_resolution: [
        ("amy", "amy", 3),
        ("ann", "amy", 3),
        ("bob", "amy", 3),
        ("cy", "cy", 1),
    ],
    analytics.customer_first_order: [
        ("amy", datetime(2026, 1, 20), None),
        ("ann", datetime(2026, 1, 10, 12), 9),
        ("bob", datetime(2026, 2, 1), -28),
        ("cy", None, None),
    ],
    analytics.person_value_profile: [
        ("p1", 2, 3, 640, 400, 740, 3, 11 / 3),
        ("p2", 1, 1, 80, 0, 40, 2, 6.5),
    ],
    analytics.seller_scorecard: [
        ("s1", 4, 2, 300, 0, 2, (2 + 5 + 4 + 9) / 4),
        ("s2", 1, 1, 400, 1, 0, 4.0),
        ("s3", 0, 0, None, 0, 0, None),
    ],
    # Delivery took six whole days for o1 and four for o3; both were estimated at four.
    analytics.delivery_review_impact: [
        ("slow", "on_time", 1, 4.0, 0.0),
        ("swift", "late_1_3", 2, 3.5, 0.5),
        ("swift", "unknown", 1, 4.0, 0.0),
    ],
    analytics.campaign_kpis: [
        ("c1", 17, 170, 3.4, 5.0, 10.0, 2.0, 34.0),
        ("c2", 0, 0, None, None, None, 0.0, 0.0),
    ],
    # The end date is exclusive, so o3, placed on that date, is outside the campaign window.
    analytics.campaign_window_sales: [("c1", 1, 400, 220, 180 / 220)],
    analytics.customer_acquisition_cost: [
        (2026, 1, 2, 170, 85.0),
        (2026, 2, 1, 0, 0.0),
    ],
}


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("dirty"),
        dict.fromkeys(generate_edge_case_tables(), []) | SHOP_TABLES,
        files=1,
    )


@pytest.mark.parametrize("query", EXPECTED)
def test_query_matches_hand_calculated_result(spark, shop, query):
    assert_same_rows(query(spark, shop).collect(), EXPECTED[query])
