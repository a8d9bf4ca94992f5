"""Persistent SQL definitions of the four analytical views, readable from any session.

The views are not materialized and reference tables by name, so they always reflect published data.
Spark caches file listings per session, so a long-running session must set
`spark.sql.metadataCacheTTLSeconds` to pick up changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.columns import TOTAL
from tillhouse.functions.dates import UNKNOWN_DATE_KEY
from tillhouse.functions.money import null_to_zero
from tillhouse.operators.grouping import union_by_name
from tillhouse.reporting.views import AT_RISK_THRESHOLD
from tillhouse.sources.warehouse import Warehouse
from tillhouse.star.schema import TABLES
from tillhouse.workspace import create_scratch_folder

VIEW_DEFINITIONS = {
    "vw_executive_daily": """
        SELECT d.full_date, sum(s.gross_sales) AS daily_gross_revenue, sum(s.net_sales) AS daily_net_revenue,
               sum(s.profit) AS daily_profit, count(DISTINCT s.order_id) AS total_orders,
               sum(s.quantity) AS units_sold
        FROM {fact_sales} s JOIN {dim_date} d ON d.date_sk = s.date_sk
        GROUP BY ALL""",
    "vw_customer_profile_value": """
        SELECT c.customer_id, c.age_group, c.loyalty_tier, c.customer_segment,
               s.total_purchases, s.actual_ltv, c.estimated_clv AS predicted_clv
        FROM (
            SELECT customer_sk, count(DISTINCT order_id) AS total_purchases, sum(net_sales) AS actual_ltv
            FROM {fact_sales} GROUP BY customer_sk
        ) s JOIN {dim_customer} c ON c.customer_sk = s.customer_sk""",
    "vw_product_performance": """
        SELECT p.sku, p.brand, p.collection, sum(s.quantity) AS total_units_sold,
               CAST(sum(s.net_sales) AS {total}) AS total_revenue,
               CAST(sum(s.profit) AS {total}) AS total_profit,
               double(sum(s.margin) * 10000) / (sum(s.row_count) * 10000) AS avg_margin
        FROM (
            SELECT product_sk, sum(quantity) AS quantity, sum(net_sales) AS net_sales, sum(profit) AS profit,
                   sum(margin) AS margin, count(*) AS row_count
            FROM {fact_sales} GROUP BY product_sk
        ) s JOIN {dim_product} p ON p.product_sk = s.product_sk
        GROUP BY ALL""",
    "vw_inventory_risk": """
        SELECT i.inventory_id, i.warehouse_name, p.sku, i.closing_stock, i.inventory_value,
               CASE WHEN i.closing_stock = 0 THEN 'Out of Stock'
                    WHEN i.closing_stock < {at_risk_below} THEN 'Low Stock'
                    ELSE 'Healthy' END AS stock_status
        FROM {fact_inventory} i
        JOIN {dim_product} p ON p.product_sk = i.product_sk
        JOIN {dim_warehouse} w ON w.warehouse_sk = i.warehouse_sk
        WHERE i.date_sk = (SELECT max(date_sk) FROM {fact_inventory} WHERE date_sk != {no_date})""",
}

# The column summed in each view to reconcile it against the fact tables.
_CONTROL_COLUMNS = {
    "vw_executive_daily": "daily_net_revenue",
    "vw_customer_profile_value": "actual_ltv",
    "vw_product_performance": "total_revenue",
    "vw_inventory_risk": "inventory_value",
}


def publish_views(warehouse: Warehouse) -> None:
    """Create or replace the views over the warehouse's registered tables."""
    table_names = {name: warehouse.sql_name(name) for name in TABLES}
    constants = {
        "at_risk_below": AT_RISK_THRESHOLD,
        "no_date": UNKNOWN_DATE_KEY,
        "total": TOTAL,
    }
    for name, query in VIEW_DEFINITIONS.items():
        warehouse.define_view(name, query.format(**table_names, **constants))


def view_totals(warehouse: Warehouse) -> DataFrame:
    """Snapshot each view's row count and control total, querying it by name from a separate session."""
    reader_session = warehouse.new_reader()
    totals_df = union_by_name(
        reader_session.table(warehouse.sql_name(name)).agg(
            F.lit(name).alias("view_name"),
            F.count("*").alias("row_count"),
            null_to_zero(F.sum(column)).cast(TOTAL).alias("control_total"),
        )
        for name, column in _CONTROL_COLUMNS.items()
    )
    path = f"{create_scratch_folder(reader_session, 'totals')}/rows"
    totals_df.write.parquet(path)
    return warehouse.spark.read.schema(totals_df.schema).parquet(path)
