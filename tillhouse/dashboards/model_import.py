"""Denormalized reporting model: sales lines joined to the dimension attributes used in reports."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.quality.constraints import require_unique
from tillhouse.sources.warehouse import Warehouse
from tillhouse.star.model import Star

MODEL_TABLE = "bi_sales"

MODEL_DIMENSIONS = ("dim_date", "dim_customer", "dim_product", "dim_category")

MODEL_COLUMNS = (
    "order_id",
    "order_item_id",
    "full_date",
    "customer_unique_id",
    "city",
    "customer_segment",
    "loyalty_tier",
    "income_segment",
    "supplier",
    "category_name",
    "category",
    "net_sales",
    "profit",
)


def import_model(star: Star, warehouse: Warehouse) -> DataFrame:
    """Overwrite the `bi_sales` table and return it.

    Duplicate dimension keys would fan out the join and inflate sales, so they fail the import
    before the existing table is modified.
    """
    require_unique(star.parent_keys(MODEL_DIMENSIONS))
    sales_df = star.rows("fact_sales", MODEL_COLUMNS).withColumnRenamed(
        "category_name", "product_category_name"
    )
    return warehouse.write(MODEL_TABLE, sales_df, compact=True)
