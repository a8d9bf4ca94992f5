"""Read sources exported separately: nine raw files from the shop and five from the ERP and CRM.

Account and product attributes are each split across two systems, and no system records carriers or
return reasons. Joining the exports and filling missing columns with null produces the manifest's
tables, so downstream jobs run unchanged.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tillhouse.columns import TEXT, conform_to_schema, create_empty_df, with_defaults
from tillhouse.settings import DEFAULT_SETTINGS, Settings
from tillhouse.sources.csv_files import ingest_csv
from tillhouse.sources.manifest import (
    CATALOG_NUMERIC_COLUMNS,
    MANIFEST,
    STAR_SOURCES,
    Source,
)
from tillhouse.sources.tables import Sources


def _source_without_columns(name: str, *excluded_columns: str) -> Source:
    source = MANIFEST[name]
    schema = {
        column: data_type
        for column, data_type in source.columns.items()
        if column not in excluded_columns
    }
    return replace(source, columns=schema)


def _source_from_header(
    target_table: str, name: str, header: str, required: bool = False
) -> Source:
    """Build a source from a CSV header, using the column types of `target_table` and defaulting to text."""
    target = MANIFEST[target_table]
    schema = {column: target.columns.get(column, TEXT) for column in header.split(",")}
    return Source(name, target.key, schema, required)


# The shop's files, with their headers where these differ from the manifest's.
SHOP_FILES = (
    _source_without_columns("shop_orders", "return_reason", "days_to_return"),
    _source_without_columns("order_items", "carrier", "shipping_method", "export_date"),
    MANIFEST["order_payments"],
    MANIFEST["order_reviews"],
    _source_from_header(
        "customer_profiles",
        "shop_customers",
        "customer_id,customer_unique_id,customer_zip_code_prefix,customer_city,customer_state",
        required=True,
    ),
    _source_from_header(
        "product_master",
        "shop_products",
        ",".join(["product_id", "product_category_name", *CATALOG_NUMERIC_COLUMNS]),
        required=True,
    ),
    MANIFEST["sellers"],
    replace(
        _source_without_columns("geolocation", "geo_seq"), position_column="geo_seq"
    ),
    MANIFEST["category_translation"],
)

# The ERP and CRM files with their headers. All are optional.
BACK_OFFICE_FILES = (
    _source_from_header(
        "customer_profiles",
        "crm_customers",
        "customer_id,gender,age,age_group,income_segment,city,state,country,loyalty_tier,signup_date,"
        "preferred_channel,customer_segment,estimated_clv",
    ),
    _source_from_header(
        "product_master",
        "erp_products",
        "product_id,sku,brand,collection,material,color,size,supplier,cost_price,mrp,launch_date,"
        "product_status",
    ),
    _source_from_header(
        "inventory_snapshots",
        "erp_inventory",
        "inventory_id,product_id,warehouse_id,snapshot_date,opening_stock,received_stock,sold_stock,"
        "damaged_stock,closing_stock,reorder_level,inventory_value,stock_status",
    ),
    _source_from_header(
        "marketing_campaigns",
        "marketing_campaigns",
        "campaign_id,campaign_name,channel,campaign_type,start_date,end_date,daily_spend,impressions,"
        "clicks,ctr,conversions,conversion_rate,revenue_generated,roas,cpa",
    ),
    MANIFEST["warehouses"],
)


def extract_separate_systems(
    spark: SparkSession, folder: str, settings: Settings = DEFAULT_SETTINGS
) -> Sources:
    """Read the fourteen CSV files and merge them into the manifest's tables.

    The CRM and ERP are the systems of record for accounts and products. If their files are missing,
    those two dimensions are empty and sales are loaded with null foreign keys.
    """
    raw_tables = {
        source.name: create_empty_df(spark, source.columns)
        for source in BACK_OFFICE_FILES
    }
    raw_tables.update(ingest_csv(spark, folder, (*SHOP_FILES, *BACK_OFFICE_FILES)))

    warehouse_names_df = raw_tables["warehouses"].select(
        "warehouse_id", "warehouse_name"
    )
    merged_tables = {
        **raw_tables,
        "customer_profiles": raw_tables["crm_customers"].join(
            raw_tables["shop_customers"], "customer_id", "left"
        ),
        "product_master": raw_tables["erp_products"].join(
            raw_tables["shop_products"], "product_id", "left"
        ),
        "inventory_snapshots": raw_tables["erp_inventory"].join(
            warehouse_names_df, "warehouse_id", "left"
        ),
    }

    def conform_to_manifest(name: str) -> DataFrame:
        schema = MANIFEST[name].columns
        return conform_to_schema(
            with_defaults(merged_tables[name], dict.fromkeys(schema)), schema
        )

    return Sources(
        spark,
        tables={name: conform_to_manifest(name) for name in STAR_SOURCES},
        settings=settings,
    )
