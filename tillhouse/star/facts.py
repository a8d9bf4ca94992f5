"""Builders for the seven fact tables, which add dimension surrogate keys to staged rows.

Rows with no matching order are dropped. Any other failed lookup keeps the row with a null key.
Facts derived from an order use its purchase date.

Order-level lookups run on the orders before they are joined to the larger order lines table.
Amounts are derived after the joins to keep them out of the shuffles.
Dimension lookups have no join hints: Spark broadcasts small dimensions, and for larger ones it
shuffles and splits the skewed partitions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.columns import conform_to_schema
from tillhouse.functions.money import line_margin, line_profit, stock_value
from tillhouse.functions.reuse import built_once
from tillhouse.operators.grouping import union_by_name
from tillhouse.operators.numbering import number_rows
from tillhouse.parallel import run_parallel
from tillhouse.sources.tables import Sources
from tillhouse.star import staging
from tillhouse.star.dimensions import build_dimensions, sellers
from tillhouse.star.schema import DIMENSIONS, FACTS
from tillhouse.workspace import materialize

Tables = Mapping[str, DataFrame]


def with_profit(lines: DataFrame) -> DataFrame:
    """Add `profit` and `margin` to order lines that have their product's `cost_price`."""
    profit, margin = _profit_and_margin()
    return lines.withColumn("profit", profit).withColumn("margin", margin)


def with_master_costs(lines: DataFrame, sources: Sources) -> DataFrame:
    """Add the product master's `cost_price`, and the profit at that cost, to staged order lines."""
    costs_df = sources["product_master"].select("product_id", "cost_price")
    return with_profit(lines.join(costs_df, "product_id", "left"))


def with_inventory_value(counts: DataFrame) -> DataFrame:
    """Add `inventory_value` to stock counts that have their product's `cost_price`."""
    value = stock_value(F.col("closing_stock"), F.col("cost_price"))
    return counts.withColumn("inventory_value", value)


def sales(sources: Sources, dimensions: Tables) -> DataFrame:
    """Return order lines of any status. The geography key is the seller's, not the customer's."""
    return _with_amounts_and_profit(
        _build_keyed_lines(
            sources, dimensions, _build_keyed_orders(sources, dimensions)
        ),
        sources,
    )


def materialize_keyed_orders(sources: Sources, dimensions: Tables) -> DataFrame:
    """Materialize the orders with their customer and payment keys, for reuse across facts."""
    return _materialize_order_rows(
        _build_keyed_orders(sources, dimensions).drop(
            "customer_id", "payment_type", "sale_date"
        )
    )


def with_seller_keys(
    lines: DataFrame, sources: Sources, dimensions: Tables
) -> DataFrame:
    """Add the seller key and the seller's geography key to each order line."""
    # Materialize, or this side would already be partitioned by seller and skew could not be split.
    seller_keys_df = materialize(
        _with_dimension_keys(
            sellers(sources), dimensions, "dim_seller", "dim_geography"
        )
    )
    if seller_keys_df.isEmpty():
        # Remove the join at planning time: removing it after the shuffle leaves a skewed seller in one task.
        seller_keys_df = seller_keys_df.limit(0)
    return lines.join(seller_keys_df, "seller_id", "left")


def inventory(sources: Sources, dimensions: Tables) -> DataFrame:
    """Return stock counts valued at cost. Stock is semi-additive: never sum it across dates."""
    counts_df = _with_dimension_keys(
        staging.stock_counts(sources), dimensions, "dim_warehouse", "dim_product"
    )
    return with_inventory_value(counts_df)


def marketing(sources: Sources, dimensions: Tables) -> DataFrame:
    """Return campaign rows with their results and rates."""
    return _with_dimension_keys(staging.campaigns(sources), dimensions, "dim_campaign")


def returns(sources: Sources, dimensions: Tables) -> DataFrame:
    """Return the lines of canceled orders."""
    lines_df = staging.lines(sources).join(
        staging.orders(sources).filter("is_returned"), "order_id"
    )
    return _with_dimension_keys(
        staging.as_returns(lines_df), dimensions, "dim_customer", "dim_product"
    )


def reviews(sources: Sources, dimensions: Tables) -> DataFrame:
    """Return reviews, each attributed to the product on the first line of its order."""
    reviews_df = staging.with_first_product(staging.reviews(sources), sources)
    orders_df = _with_dimension_keys(
        staging.orders(sources), dimensions, "dim_customer"
    )
    return _with_dimension_keys(reviews_df, dimensions, "dim_product").join(
        orders_df, "order_id"
    )


def payments(
    sources: Sources, dimensions: Tables, orders: DataFrame | None = None
) -> DataFrame:
    """Return payments in the reporting currency. `orders` may come from `materialize_keyed_orders`."""
    if orders is None:
        orders = _with_dimension_keys(
            staging.orders(sources), dimensions, "dim_customer"
        )
    return staging.payments(sources).join(orders, "order_id")


def shipping(sources: Sources, dimensions: Tables) -> DataFrame:
    """Return each order line's carrier, freight, and promised and actual delivery days."""
    lines_df = _with_dimension_keys(staging.lines(sources), dimensions, "dim_seller")
    orders_df = _with_dimension_keys(
        staging.orders(sources), dimensions, "dim_customer"
    )
    return staging.as_shipments(lines_df.join(orders_df, "order_id"))


_FACT_BUILDERS = {
    "fact_sales": sales,
    "fact_inventory": inventory,
    "fact_marketing": marketing,
    "fact_returns": returns,
    "fact_reviews": reviews,
    "fact_payments": payments,
    "fact_shipping": shipping,
}


def build_fact(
    sources: Sources, name: str, dimensions: Tables | None = None
) -> DataFrame:
    """Build one fact with surrogate keys. If `dimensions` is omitted, build only those it needs."""
    dimensions = dimensions or build_dimensions(sources, FACTS[name].dimensions)
    return _with_surrogate_key(name, _FACT_BUILDERS[name](sources, dimensions))


def build_star(
    sources: Sources,
    existing_dims: Tables | None = None,
    orders: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Build all seventeen tables and return them by name, dimensions first.

    `existing_dims` and `orders` (from `materialize_keyed_orders` on those dimensions) are reused as is.
    """
    existing_dims = existing_dims or {}
    dimensions = {
        **build_dimensions(
            sources, [name for name in DIMENSIONS if name not in existing_dims]
        ),
        **existing_dims,
    }
    if orders is None:
        orders = materialize_keyed_orders(sources, dimensions)

    def build_fact_group(name: str) -> Tables:
        if name == "fact_sales":
            return _build_line_facts(sources, dimensions, orders)
        if name == "fact_payments":
            return {
                name: _with_surrogate_key(name, payments(sources, dimensions, orders))
            }
        return {name: build_fact(sources, name, dimensions)}

    independent_facts = [
        name
        for name in FACTS
        if name not in ("fact_returns", "fact_shipping", "fact_reviews")
    ]
    facts = {}
    for fact_group in run_parallel(
        sources.spark, independent_facts, build_fact_group
    ).values():
        facts.update(fact_group)
    return {**dimensions, **{name: facts[name] for name in FACTS}}


def _build_line_facts(
    sources: Sources, dimensions: Tables, orders: DataFrame
) -> Tables:
    """Build the four facts that depend on order lines, running their shared joins once."""
    fact_names = ("fact_sales", "fact_shipping", "fact_returns")
    required_columns = {"is_returned", "price", "freight_value"}.union(
        *(FACTS[name].columns for name in fact_names)
    )
    joined_df = _build_keyed_lines(sources, dimensions, orders)
    pruned_df = joined_df.select(
        *(name for name in joined_df.columns if name in required_columns)
    )
    numbered_df = number_rows(pruned_df, "sales_sk", compact=True)
    lines_df = _with_amounts_and_profit(numbered_df, sources)
    shipments_df = staging.as_shipments(lines_df).withColumnRenamed(
        "sales_sk", "shipping_sk"
    )
    order_products_df = _with_first_product_key(
        orders, numbered_df, sources, dimensions
    )
    return {
        "fact_sales": conform_to_schema(lines_df, FACTS["fact_sales"].columns),
        "fact_shipping": conform_to_schema(
            shipments_df, FACTS["fact_shipping"].columns
        ),
        "fact_returns": _with_surrogate_key(
            "fact_returns", staging.as_returns(lines_df.filter("is_returned"))
        ),
        "fact_reviews": _with_surrogate_key(
            "fact_reviews", staging.reviews(sources).join(order_products_df, "order_id")
        ),
    }


def _build_keyed_orders(sources: Sources, dimensions: Tables) -> DataFrame:
    payment_types_df = _with_dimension_keys(
        staging.get_first_payment_types(sources), dimensions, "dim_payment"
    )
    return _with_dimension_keys(
        staging.orders(sources).join(payment_types_df, "order_id", "left"),
        dimensions,
        "dim_customer",
    )


def _materialize_order_rows(orders: DataFrame) -> DataFrame:
    """Materialize orders with a merge join hint. They grow with the facts and must not be broadcast."""
    return materialize(orders, compact=True).hint("merge")


def _build_keyed_lines(
    sources: Sources, dimensions: Tables, orders: DataFrame
) -> DataFrame:
    items_df = with_seller_keys(
        _with_dimension_keys(sources["order_items"], dimensions, "dim_product"),
        sources,
        dimensions,
    )
    return items_df.join(orders, "order_id")


def _with_amounts_and_profit(items_df: DataFrame, sources: Sources) -> DataFrame:
    return with_profit(staging.with_line_amounts(items_df, sources))


def _with_first_product_key(
    orders: DataFrame, lines: DataFrame, sources: Sources, dimensions: Tables
) -> DataFrame:
    """Return each order's date and customer keys, with the `product_sk` of its first line.

    Ties on the lowest line number are broken by product ID, which takes an extra lookup.
    """
    key = F.col("product_sk")
    min_key = F.min(F.struct("order_item_id", key))["product_sk"]
    max_key = F.min(F.struct("order_item_id", key.isNull(), -key, key))["product_sk"]
    first_products_df = lines.groupBy("order_id").agg(
        min_key.alias("product_sk"), (~min_key.eqNullSafe(max_key)).alias("is_tied")
    )
    order_keys_df = orders.select("order_id", "date_sk", "customer_sk")
    order_products_df = _materialize_order_rows(
        order_keys_df.join(first_products_df, "order_id", "left")
    )
    tied_df = order_products_df.filter("is_tied").drop("product_sk")
    if not tied_df.count():
        return order_products_df
    resolved_df = _with_dimension_keys(
        staging.with_first_product(tied_df, sources), dimensions, "dim_product"
    )
    return union_by_name([order_products_df.filter("is_tied IS NOT TRUE"), resolved_df])


@built_once
def _profit_and_margin() -> tuple[Column, Column]:
    net_sales = F.col("net_sales")
    profit = line_profit(net_sales, F.col("quantity"), F.col("cost_price"))
    return profit, line_margin(F.col("profit"), net_sales)


def _with_dimension_keys(df: DataFrame, dimensions: Tables, *names: str) -> DataFrame:
    """Add each named dimension's surrogate key, plus `cost_price` for the product dimension."""
    for name in names:
        table = DIMENSIONS[name]
        extra_columns = ["cost_price"] if name == "dim_product" else []
        lookup_df = dimensions[name].select(
            *table.natural_key, table.key, *extra_columns
        )
        df = df.join(lookup_df, list(table.natural_key), "left")
    return df


def _with_surrogate_key(name: str, df: DataFrame) -> DataFrame:
    key, *other_columns = FACTS[name].columns
    return conform_to_schema(
        number_rows(df.select(*other_columns), key, compact=True), FACTS[name].columns
    )
