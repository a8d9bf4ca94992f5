"""Tests for the ETL job when the shop, ERP and CRM each export their own files."""

from __future__ import annotations

from decimal import Decimal
from pathlib import Path

from tests.support import collect_sorted_rows
from tillhouse.sources.separate_systems import SHOP_FILES, extract_separate_systems
from tillhouse.star.model import SourceStar

CSV_LINES = {
    "shop_orders": [
        "o1,c1,delivered,2017-10-02 10:56:33,,,2017-10-10 21:25:13,2017-10-18 00:00:00"
    ],
    "order_items": ["o1,1,p1,s1,2017-10-06 11:07:15,29.99,8.72"],
    "order_payments": ["o1,1,card,1,38.71"],
    "shop_customers": ["c1,u1,03149,old town,QA"],
    "shop_products": ["p1,lampas,40,268,4,500,19,8,13"],
    "sellers": ["s1,01037,,"],
    "geolocation": ["01037,1.5,2.5,Zenford,QZ", "01037,1.5,2.5,Ambry,QA"],
    "category_translation": ["lampas,lamps"],
    "crm_customers": [
        "c1,F,30,26-35,Middle,Velmora,QV,Ostrelune,Acorn,2025-01-01,Mobile,Regular,900.50"
    ],
    "erp_products": [
        "p1,HG-1,Zephrane,Ember,Oak,Moss,S,Harnvale Works,400.00,900.00,2024-01-01,Listed"
    ],
    "erp_inventory": ["i1,p1,w1,2026-07-06,5,0,2,0,3,10,1200.0,Reorder"],
    "marketing_campaigns": [
        "m1,Spring,Search,Seasonal,2025-03-01,2025-03-11,10,1000,50,5,5,10,300,3,20"
    ],
    "warehouses": ["w1,Docks,Velmora,QV,Ostrelune,900,,Hub,1.5,2.5"],
}


def write_files(output_dir: Path, sources) -> str:
    for source in sources:
        lines = [",".join(source.columns), *CSV_LINES.get(source.name, [])]
        Path(source.path(str(output_dir), "csv")).write_text("\n".join(lines))
    return str(output_dir)


def test_sales_load_without_erp_and_crm_files(spark, tmp_path):
    star = SourceStar(
        extract_separate_systems(spark, write_files(tmp_path, SHOP_FILES))
    )
    sales_df = star.rows(
        "fact_sales", ["customer_id", "product_id", "net_sales", "profit"]
    )
    assert collect_sorted_rows(sales_df) == [(None, None, Decimal("599.80"), None)]
