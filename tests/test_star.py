"""Star schema tests on a dataset small enough to verify by hand."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, collect_sorted_rows, create_sources
from tillhouse.measures.evaluate import evaluate
from tillhouse.reporting import retention, summaries
from tillhouse.settings import Period, Settings
from tillhouse.star.dimensions import build_dimension
from tillhouse.star.facts import build_star
from tillhouse.star.model import SourceStar, StoredStar
from tillhouse.star.schema import TABLES
from tillhouse.star.slicers import Slicers

ORDER_COLUMNS = (
    "order_id",
    "customer_id",
    "order_status",
    "order_purchase_timestamp",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)
ORDERS = [
    ("o1", "c1", "delivered", "2016-02-29 23:00", "2016-03-03 01:00", "2016-03-10"),
    ("o2", "c1", "delivered", "2017-02-10 10:00", "2017-02-20 09:00", "2017-02-15"),
    ("o3", "c2", "canceled", "2017-02-11 08:00", None, "2017-02-25"),
    ("o4", "c2", "shipped", "2017-02-20 12:00", None, "2017-03-01"),
    ("o5", "c3", "packing", "2017-03-01 00:00", None, "2017-03-15"),
]
ITEM_COLUMNS = ("order_id", "order_item_id", "product_id", "price")
ITEMS = [
    ("o1", 1, "p1", "10.00"),
    ("o1", 2, "p2", "5.00"),
    ("o2", 1, "p1", "12.00"),
    ("o3", 1, "p2", "0.00"),
    ("o4", 1, "p9", "7.50"),
    ("o9", 1, "p1", "1.00"),
]
SHOP_TABLES = {
    "shop_orders": [dict(zip(ORDER_COLUMNS, order, strict=True)) for order in ORDERS],
    "order_items": [dict(zip(ITEM_COLUMNS, item, strict=True)) for item in ITEMS],
    "product_master": [
        {"product_id": "p1", "cost_price": "80"},
        {"product_id": "p2", "cost_price": "40"},
    ],
    "customer_profiles": [
        {"customer_id": "c1", "customer_unique_id": "u1"},
        {"customer_id": "c2", "customer_unique_id": "u1"},
        {"customer_id": "c3", "customer_unique_id": "u2"},
    ],
}


@pytest.fixture(scope="module")
def tables(spark):
    return build_star(create_sources(spark, **SHOP_TABLES))


@pytest.fixture(scope="module")
def star(spark, tables):
    return StoredStar(spark, tables)


def test_tables_match_declared_schemas_without_erp_sources(tables):
    assert {name: df.dtypes for name, df in tables.items()} == {
        name: list(table.columns.items()) for name, table in TABLES.items()
    }
    assert all(
        tables[name].isEmpty()
        for name in ("dim_warehouse", "fact_inventory", "fact_marketing")
    )
    assert collect_sorted_rows(tables["dim_category"]) == [(1, "general", "General")]


def test_measures_without_slicers(star):
    expected = {
        "net_revenue": 690,
        "gross_profit": 300,
        "total_orders": 4,
        "units": 5,
        "customers": 2,
        "average_order_value": 172.5,
        "average_selling_price": 138,
        "purchase_frequency": 2,
        "return_rate": 0.25,
        "repeat_customers": 1,
        # There are no sales in the calendar's final year.
        "ytd_revenue": None,
    }
    assert evaluate(star, list(expected)).first().asDict() == expected


def test_yoy_for_full_february_includes_prior_year_leap_day(star):
    measures = [
        "net_revenue",
        "mtd_revenue",
        "ytd_revenue",
        "revenue_ly",
        "revenue_yoy",
    ]
    full_february = Slicers(year=2025, month=2)
    assert collect_sorted_rows(evaluate(star, measures, slicers=full_february)) == [
        (390, 390, 390, 300, 0.3)
    ]
    partial_february = Slicers(Period(date(2025, 2, 11), date(2025, 2, 28)))
    assert collect_sorted_rows(evaluate(star, measures, slicers=partial_february)) == [
        (150, 390, 390, None, None)
    ]


def test_retention_by_account_and_by_person(star):
    assert collect_sorted_rows(retention.monthly_retention(star)) == [
        (2024, 2, 1, 0),
        (2025, 2, 1, 2),
    ]
    assert collect_sorted_rows(retention.monthly_retention(star, retention.PERSON)) == [
        (2024, 2, 1, 0),
        (2025, 2, 0, 1),
    ]
    assert collect_sorted_rows(summaries.lifetime_value(star)) == [
        ("c1", None, 2, 540),
        ("c2", None, 2, 150),
    ]
    assert collect_sorted_rows(summaries.lifetime_value(star, retention.PERSON)) == [
        ("u1", None, 4, 690)
    ]


def test_cohorts_by_active_month_and_by_first_purchase_month(star):
    assert_same_rows(
        retention.activity_matrix(star).collect(),
        [(2024, 2, 0, 1), (2024, 2, 12, 1), (2025, 2, -12, 1), (2025, 2, 0, 2)],
    )
    assert_same_rows(
        retention.retention_triangle(star, retention.ACCOUNT).collect(),
        [(2024, 2, 0, 1, 1, 1.0), (2024, 2, 12, 1, 1, 1.0), (2025, 2, 0, 1, 1, 1.0)],
    )


def test_settings_control_exchange_rate_year_shift_and_calendar(spark):
    settings = Settings(
        Decimal("0.333"), year_shift=1, calendar=Period.years(2017, 2017)
    )
    star = SourceStar(create_sources(spark, settings, **SHOP_TABLES))
    assert collect_sorted_rows(
        summaries.sales_daily(star), "date_sk", "total_revenue"
    ) == [(20170228, Decimal("5.00"))]


def test_sales_use_quantity_and_discount_columns_when_present(spark):
    sources = create_sources(spark, **SHOP_TABLES)
    items_df = sources["order_items"].withColumns(
        {"quantity": F.lit(3), "discount": F.lit(Decimal("1.50"))}
    )
    star = SourceStar(sources.replacing(order_items=items_df))
    sales_df = star.rows(
        "fact_sales", ["gross_sales", "net_sales", "profit"], Slicers(order_id="o2")
    )
    assert collect_sorted_rows(sales_df) == [(720, 690, 450)]


def test_warehouse_dimension_falls_back_to_latest_inventory_snapshot(spark):
    snapshots = [
        ("w1", "Shed", "2026-01-31"),
        ("w2", "Old", "2026-01-31"),
        ("w2", "New", "2026-02-28"),
    ]
    snapshots += [("w2", None, "2026-03-31"), (None, "Lost", "2026-03-31")]
    sources = create_sources(
        spark,
        warehouses=[
            {"warehouse_id": "w1", "warehouse_name": "Docks", "capacity": 900},
            {"warehouse_id": "w0"},
        ],
        inventory_snapshots=[
            {"warehouse_id": key, "warehouse_name": name, "snapshot_date": day}
            for key, name, day in snapshots
        ],
    )
    dimension_df = build_dimension(sources, "dim_warehouse")
    assert collect_sorted_rows(
        dimension_df, "warehouse_sk", "warehouse_id", "warehouse_name", "capacity"
    ) == [
        (1, "w0", None, None),
        (2, "w1", "Docks", 900),
        (3, "w2", "New", None),
    ]


def test_filtering_fact_by_unrelated_attribute_raises(star):
    with pytest.raises(
        ValueError, match="fact_payments has no column or attribute supplier"
    ):
        star.rows("fact_payments", ["payment_value"], Slicers(supplier="any"))
