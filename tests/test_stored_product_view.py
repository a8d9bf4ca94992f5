"""Tests that the stored product view aggregates sales by product key before joining the product dimension."""

from __future__ import annotations

import re
from decimal import Decimal

from tests.support import create_arrow_table, rows_to_dicts, collect_sorted_rows
from tillhouse.columns import to_ddl
from tillhouse.reporting.stored_views import publish_views
from tillhouse.sources.warehouse import Warehouse
from tillhouse.star.schema import TABLES


def test_aggregates_before_join_and_weights_order_lines_equally(spark, tmp_path):
    tables = dict.fromkeys(
        ("dim_date", "dim_customer", "dim_warehouse", "fact_inventory"), []
    )
    tables["dim_product"] = rows_to_dicts(
        "product_sk sku", (1, "shared"), (2, "shared"), (3, "unsold")
    )
    tables["fact_sales"] = rows_to_dicts(
        "product_sk quantity net_sales profit margin",
        (1, 1, "10.00", "5.00", "0.5"),
        (1, 1, "10.00", None, "0"),
        (2, 1, "4.00", "1.00", "0.25"),
        (None, 1, "9.00", None, "0"),
    )
    warehouse = Warehouse(spark, str(tmp_path), "summed")
    for name, rows in tables.items():
        schema = TABLES[name].columns
        warehouse.write(
            name,
            spark.createDataFrame(create_arrow_table(schema, rows), to_ddl(schema)),
        )
    publish_views(warehouse)

    view_df = spark.table("summed.vw_product_performance")
    plan = view_df._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"Join Inner.*Aggregate \[product_sk", plan, re.DOTALL)
    assert collect_sorted_rows(view_df) == [
        ("shared", None, None, 3, Decimal(24), Decimal(6), 0.25)
    ]
