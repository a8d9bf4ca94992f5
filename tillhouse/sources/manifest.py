"""Source table definitions: file names, schemas, primary keys and date columns."""

from __future__ import annotations

from dataclasses import dataclass

from tillhouse.columns import (
    AMOUNT,
    DATE,
    DOUBLE,
    INT,
    LONG,
    PRICE,
    TEXT,
    TIMESTAMP,
    TableSchema,
)


class SourceError(RuntimeError):
    """Raised when a source is missing or cannot be read."""


@dataclass(frozen=True)
class Source:
    """A table exported by a source system.

    Attributes:
        name: The table name. Its data is in `<name>.csv` or `<name>.parquet`, a file or a folder.
        key: The expected primary key columns. Checked by the audits but not enforced on read.
        columns: The schema, in file order.
        required: Whether the export must exist. Shop exports must; a missing ERP export reads as empty.
        position_column: The name of a column to add that increases monotonically within each file.
    """

    name: str
    key: tuple[str, ...]
    columns: TableSchema
    required: bool = True
    position_column: str | None = None

    @property
    def date_columns(self) -> tuple[str, ...]:
        """The columns that are read as dates or timestamps."""
        return tuple(
            name
            for name, data_type in self.columns.items()
            if data_type in (DATE, TIMESTAMP)
        )

    def path(self, folder: str, extension: str) -> str:
        """Return the path to the source's files within an input folder."""
        return f"{folder.rstrip('/')}/{self.name}.{extension}"


# The catalog's numeric columns, spelled as the shop exports them. Values arrive as unvalidated strings.
CATALOG_NUMERIC_COLUMNS = (
    "product_name_lenght",
    "product_description_lenght",
    "product_photos_qty",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)

_SOURCES = (
    Source(
        "shop_orders",
        key=("order_id",),
        columns={
            "order_id": TEXT,
            "customer_id": TEXT,
            "order_status": TEXT,
            "order_purchase_timestamp": TIMESTAMP,
            "order_approved_at": TIMESTAMP,
            "order_delivered_carrier_date": TIMESTAMP,
            "order_delivered_customer_date": TIMESTAMP,
            "order_estimated_delivery_date": TIMESTAMP,
            "return_reason": TEXT,
            "days_to_return": INT,
        },
    ),
    Source(
        "order_items",
        key=("order_id", "order_item_id"),
        columns={
            "order_id": TEXT,
            "order_item_id": INT,
            "product_id": TEXT,
            "seller_id": TEXT,
            "shipping_limit_date": TIMESTAMP,
            "price": PRICE,
            "freight_value": PRICE,
            "carrier": TEXT,
            "shipping_method": TEXT,
            "export_date": DATE,
        },
    ),
    Source(
        "order_payments",
        key=("order_id", "payment_sequential"),
        columns={
            "order_id": TEXT,
            "payment_sequential": INT,
            "payment_type": TEXT,
            "payment_installments": INT,
            "payment_value": AMOUNT,
        },
    ),
    Source(
        "order_reviews",
        key=("review_id", "order_id"),
        columns={
            "review_id": TEXT,
            "order_id": TEXT,
            "review_score": INT,
            "review_comment_title": TEXT,
            "review_comment_message": TEXT,
            "review_creation_date": TIMESTAMP,
            "review_answer_timestamp": TIMESTAMP,
        },
    ),
    Source(
        "customer_profiles",
        key=("customer_id",),
        columns={
            "customer_id": TEXT,
            "customer_unique_id": TEXT,
            "customer_zip_code_prefix": TEXT,
            "city": TEXT,
            "state": TEXT,
            "country": TEXT,
            "gender": TEXT,
            "age": INT,
            "income_segment": TEXT,
            "loyalty_tier": TEXT,
            "signup_date": DATE,
            "preferred_channel": TEXT,
            "customer_segment": TEXT,
            "estimated_clv": AMOUNT,
        },
    ),
    Source(
        "product_master",
        key=("product_id",),
        columns={
            "product_id": TEXT,
            "product_category_name": TEXT,
            **dict.fromkeys(CATALOG_NUMERIC_COLUMNS, TEXT),
            "sku": TEXT,
            "brand": TEXT,
            "collection": TEXT,
            "material": TEXT,
            "color": TEXT,
            "size": TEXT,
            "supplier": TEXT,
            "cost_price": PRICE,
            "mrp": PRICE,
            "launch_date": DATE,
            "product_status": TEXT,
        },
    ),
    Source(
        "sellers",
        key=("seller_id",),
        columns={
            "seller_id": TEXT,
            "seller_zip_code_prefix": TEXT,
            "seller_city": TEXT,
            "seller_state": TEXT,
        },
    ),
    Source(
        "geolocation",
        key=("geo_seq",),
        columns={
            "geo_seq": LONG,
            "geolocation_zip_code_prefix": TEXT,
            "geolocation_lat": DOUBLE,
            "geolocation_lng": DOUBLE,
            "geolocation_city": TEXT,
            "geolocation_state": TEXT,
        },
    ),
    Source(
        "category_translation",
        key=("product_category_name",),
        columns={"product_category_name": TEXT, "product_category_name_english": TEXT},
    ),
    Source(
        "inventory_snapshots",
        key=("snapshot_date", "warehouse_id", "product_id"),
        columns={
            "inventory_id": TEXT,
            "product_id": TEXT,
            "warehouse_id": TEXT,
            "warehouse_name": TEXT,
            "snapshot_date": DATE,
            "opening_stock": INT,
            "received_stock": INT,
            "sold_stock": INT,
            "damaged_stock": INT,
            "closing_stock": INT,
            "reorder_level": INT,
        },
        required=False,
    ),
    Source(
        "marketing_campaigns",
        key=("campaign_id",),
        columns={
            "campaign_id": TEXT,
            "campaign_name": TEXT,
            "channel": TEXT,
            "campaign_type": TEXT,
            "start_date": DATE,
            "end_date": DATE,
            "daily_spend": AMOUNT,
            "impressions": INT,
            "clicks": INT,
            "conversions": INT,
            "revenue_generated": AMOUNT,
        },
        required=False,
    ),
    Source(
        "warehouses",
        key=("warehouse_id",),
        columns={
            "warehouse_id": TEXT,
            "warehouse_name": TEXT,
            "city": TEXT,
            "state": TEXT,
            "country": TEXT,
            "capacity": INT,
            "manager": TEXT,
            "warehouse_type": TEXT,
            "latitude": "decimal(10,8)",
            "longitude": "decimal(11,8)",
        },
        required=False,
    ),
    Source(
        "line_routings",
        key=("routing_id",),
        columns={
            "routing_id": LONG,
            "order_id": TEXT,
            "order_item_id": INT,
            "warehouse_id": TEXT,
        },
        required=False,
    ),
    Source(
        "product_changes",
        key=("change_id",),
        columns={
            "change_id": LONG,
            "changed_at": TIMESTAMP,
            "product_id": TEXT,
            "sku": TEXT,
            "brand": TEXT,
            "collection": TEXT,
            "cost_price": PRICE,
            "mrp": PRICE,
            "product_status": TEXT,
        },
        required=False,
    ),
)

MANIFEST = {source.name: source for source in _SOURCES}
SHOP_SOURCES = tuple(source.name for source in _SOURCES if source.required)
STAR_SOURCES = (
    *SHOP_SOURCES,
    "inventory_snapshots",
    "marketing_campaigns",
    "warehouses",
)
