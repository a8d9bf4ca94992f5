"""Upsert changes into the stored product dimension and rebuild facts with stable surrogate keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.columns import LONG
from tillhouse.operators.grouping import union_by_name, sum_by
from tillhouse.plans.load import load_facts
from tillhouse.plans.product_dimension import PRODUCT_UPSERT
from tillhouse.sources.tables import Sources
from tillhouse.sources.warehouse import Warehouse
from tillhouse.star.facts import build_star
from tillhouse.star.schema import DIMENSIONS, FACTS
from tillhouse.star.storage import open_star, read_table
from tillhouse.workspace import scratch_scope

REJECTED_CHANGES = "product_change_quarantine"

_ROW_COUNT_COLUMNS = {
    "fact_sales": "sales_rows",
    "fact_returns": "return_rows",
    "fact_inventory": "inventory_rows",
    "fact_reviews": "review_rows",
}


def merge_products(warehouse: Warehouse, changes: DataFrame) -> None:
    """Upsert changes into `dim_product` and quarantine those with a null `product_id`.

    The table tracks each product's latest version, so replayed or stale changes are ignored.
    """
    rejected = changes.filter(F.isnull("product_id"))
    if REJECTED_CHANGES in warehouse.table_names():
        rejected = rejected.unionByName(warehouse.read(REJECTED_CHANGES))
    warehouse.write(REJECTED_CHANGES, rejected.distinct())

    schema = {**DIMENSIONS["dim_product"].columns, PRODUCT_UPSERT.version: LONG}
    with scratch_scope(warehouse.spark):
        warehouse.write(
            "dim_product",
            PRODUCT_UPSERT.apply(warehouse.read("dim_product", schema), changes),
        )


def rebuild_facts(
    warehouse: Warehouse, sources: Sources, orders: DataFrame | None = None
) -> None:
    """Overwrite the fact tables, looking up keys and costs in the stored dimensions.

    Surrogate keys do not change, so old and new facts are both valid and the warehouse stays readable
    during the rebuild. Orders have no product key, so `orders` can reuse the output of
    `materialize_keyed_orders` from a load of the same sources.
    """
    stored_tables = open_star(warehouse).tables
    dimensions = {name: stored_tables[name] for name in DIMENSIONS}
    with scratch_scope(warehouse.spark):
        tables = build_star(sources, dimensions, orders)
        load_facts({name: tables[name] for name in FACTS}, dimensions, warehouse)


def count_product_references(warehouse: Warehouse) -> DataFrame:
    """Return each stored product with its referencing row count per fact table and its total profit."""

    def read_references(fact_name: str, count_column: str) -> DataFrame:
        amount_columns = ["profit"] if fact_name == "fact_sales" else []
        return read_table(warehouse, fact_name).select(
            "product_sk", F.lit(1).alias(count_column), *amount_columns
        )

    count_columns = list(_ROW_COUNT_COLUMNS.values())
    totals = sum_by(
        union_by_name(read_references(*item) for item in _ROW_COUNT_COLUMNS.items()),
        ["product_sk"],
        [*count_columns, "profit"],
    )
    products = (
        read_table(warehouse, "dim_product")
        .join(totals, "product_sk", "left")
        .fillna(0, count_columns)
    )
    return products.select(
        "product_id", "product_sk", "sku", "cost_price", *count_columns, "profit"
    )
