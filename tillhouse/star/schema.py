"""Star schema definitions: column types and keys for the ten dimension and seven fact tables."""

from __future__ import annotations

from dataclasses import dataclass

from tillhouse.columns import (
    AMOUNT,
    DATE,
    BOOLEAN,
    INT,
    LONG,
    MARGIN,
    PAYMENT,
    PRICE,
    TEXT,
    TOTAL,
    TableSchema,
)
from tillhouse.sources.manifest import MANIFEST


@dataclass(frozen=True)
class Table:
    """Definition of a dimension or fact table.

    Attributes:
        columns: The table schema. The first column is the primary key.
        natural_key: Columns that identify a dimension member in the source data and determine
            surrogate key order.
        dimensions: The dimensions a fact table references, each by that dimension's primary key.
    """

    columns: TableSchema
    natural_key: tuple[str, ...] = ()
    dimensions: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        """The name of the primary key column."""
        return next(iter(self.columns))


STOCK_COUNT_COLUMNS = (
    "opening_stock",
    "received_stock",
    "sold_stock",
    "damaged_stock",
    "closing_stock",
)

DIMENSIONS = {
    "dim_date": Table(
        natural_key=("full_date",),
        columns={
            "date_sk": INT,
            "full_date": DATE,
            "year": INT,
            "month": INT,
            "day": INT,
            "quarter": INT,
            "day_of_week": INT,
            "is_weekend": BOOLEAN,
        },
    ),
    "dim_geography": Table(
        natural_key=("zip_code",),
        columns={"geography_sk": LONG, "zip_code": TEXT, "city": TEXT, "state": TEXT},
    ),
    "dim_category": Table(
        natural_key=("category_name",),
        columns={
            "category_sk": LONG,
            "category_name": TEXT,
            "category_name_english": TEXT,
        },
    ),
    "dim_product": Table(
        natural_key=("product_id",),
        columns={
            "product_sk": LONG,
            "product_id": TEXT,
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
            "category_name": TEXT,
            "category_name_english": TEXT,
        },
    ),
    "dim_customer": Table(
        natural_key=("customer_id",),
        columns={
            "customer_sk": LONG,
            "customer_id": TEXT,
            "customer_unique_id": TEXT,
            "gender": TEXT,
            "age": INT,
            "age_group": TEXT,
            "income_segment": TEXT,
            "city": TEXT,
            "state": TEXT,
            "country": TEXT,
            "loyalty_tier": TEXT,
            "signup_date": DATE,
            "preferred_channel": TEXT,
            "customer_segment": TEXT,
            "estimated_clv": AMOUNT,
        },
    ),
    "dim_seller": Table(
        natural_key=("seller_id",),
        columns={"seller_sk": LONG, "seller_id": TEXT},
    ),
    "dim_warehouse": Table(
        natural_key=("warehouse_id",),
        columns={"warehouse_sk": LONG, **MANIFEST["warehouses"].columns},
    ),
    "dim_campaign": Table(
        natural_key=("campaign_id",),
        columns={
            "campaign_sk": LONG,
            "campaign_id": TEXT,
            "campaign_name": TEXT,
            "channel": TEXT,
            "campaign_type": TEXT,
            "start_date": DATE,
            "end_date": DATE,
        },
    ),
    "dim_payment": Table(
        natural_key=("payment_type",),
        columns={"payment_sk": LONG, "payment_type": TEXT},
    ),
    "dim_shipping": Table(
        natural_key=("carrier", "shipping_method"),
        columns={"shipping_sk": LONG, "carrier": TEXT, "shipping_method": TEXT},
    ),
}

# Each fact table's primary key is a row number. This includes `fact_payments.payment_sk` and
# `fact_shipping.shipping_sk`, which are not foreign keys to `dim_payment` and `dim_shipping`.
FACTS = {
    "fact_sales": Table(
        dimensions=(
            "dim_date",
            "dim_payment",
            "dim_customer",
            "dim_product",
            "dim_seller",
            "dim_geography",
        ),
        columns={
            "sales_sk": LONG,
            "order_id": TEXT,
            "order_item_id": INT,
            "date_sk": INT,
            "customer_sk": LONG,
            "seller_sk": LONG,
            "product_sk": LONG,
            "payment_sk": LONG,
            "geography_sk": LONG,
            "quantity": INT,
            "unit_price": AMOUNT,
            "discount": AMOUNT,
            "freight_cost": AMOUNT,
            "cost_price": PRICE,
            "gross_sales": AMOUNT,
            "net_sales": AMOUNT,
            "profit": AMOUNT,
            "margin": MARGIN,
            "delivery_days": INT,
            "is_delivered": BOOLEAN,
        },
    ),
    "fact_inventory": Table(
        dimensions=("dim_date", "dim_warehouse", "dim_product"),
        columns={
            "inventory_sk": LONG,
            "inventory_id": TEXT,
            "date_sk": INT,
            "warehouse_sk": LONG,
            "product_sk": LONG,
            **dict.fromkeys(STOCK_COUNT_COLUMNS, INT),
            "inventory_value": TOTAL,
            # Warehouse name as of the snapshot; the dimension only stores the latest name.
            "warehouse_name": TEXT,
        },
    ),
    "fact_marketing": Table(
        dimensions=("dim_date", "dim_campaign"),
        columns={
            "marketing_sk": LONG,
            "campaign_sk": LONG,
            "date_sk": INT,
            "spend": AMOUNT,
            "impressions": INT,
            "clicks": INT,
            "ctr": TOTAL,
            "conversions": INT,
            "revenue": AMOUNT,
            "roas": TOTAL,
            "cpa": TOTAL,
        },
    ),
    "fact_returns": Table(
        dimensions=("dim_date", "dim_customer", "dim_product"),
        columns={
            "return_sk": LONG,
            "order_id": TEXT,
            "order_item_id": INT,
            "date_sk": INT,
            "customer_sk": LONG,
            "product_sk": LONG,
            "reason": TEXT,
            "return_value": AMOUNT,
            "refund_amount": AMOUNT,
            "days_to_return": INT,
        },
    ),
    "fact_reviews": Table(
        dimensions=("dim_date", "dim_product", "dim_customer"),
        columns={
            "review_sk": LONG,
            "review_id": TEXT,
            "order_id": TEXT,
            "date_sk": INT,
            "customer_sk": LONG,
            "product_sk": LONG,
            "review_score": INT,
            "sentiment_score": AMOUNT,
            "review_length": INT,
        },
    ),
    "fact_payments": Table(
        dimensions=("dim_date", "dim_customer"),
        columns={
            "payment_sk": LONG,
            "order_id": TEXT,
            "payment_sequential": INT,
            "date_sk": INT,
            "customer_sk": LONG,
            "payment_method": TEXT,
            "installments": INT,
            "payment_value": PAYMENT,
        },
    ),
    "fact_shipping": Table(
        dimensions=("dim_date", "dim_customer", "dim_seller"),
        columns={
            "shipping_sk": LONG,
            "order_id": TEXT,
            "order_item_id": INT,
            "date_sk": INT,
            "seller_sk": LONG,
            "customer_sk": LONG,
            "carrier": TEXT,
            "shipping_method": TEXT,
            "shipping_cost": AMOUNT,
            "estimated_days": INT,
            "actual_days": INT,
            "late_delivery": BOOLEAN,
        },
    ),
}

TABLES = {**DIMENSIONS, **FACTS}
