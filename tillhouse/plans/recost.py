"""Restate the cost and profit of stored sales lines when product costs change."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.columns import AMOUNT, INT, PRICE, TEXT
from tillhouse.functions.money import line_profit
from tillhouse.operators.grouping import last_per_key
from tillhouse.sources.journal import BATCH_COLUMN, Journal
from tillhouse.sources.tables import Sources
from tillhouse.star import staging
from tillhouse.star.facts import with_master_costs, with_profit
from tillhouse.workspace import materialize, scratch_scope

_LINE_COLUMNS = {
    "order_id": TEXT,
    "order_item_id": INT,
    "product_id": TEXT,
    "date_sk": INT,
    "quantity": INT,
    "net_sales": AMOUNT,
    "cost_price": PRICE,
    "profit": AMOUNT,
}


def get_latest_costs(changes: DataFrame) -> DataFrame:
    """Return the latest `cost_price` for each product in the change feed."""
    costs = changes.select("product_id", "change_id", "cost_price").dropna(
        subset="product_id"
    )
    return last_per_key(costs, ["product_id"], ["change_id"])


class CostedSales:
    """Sales lines stored in `folder`, initialized with product master costs on first use.

    Lines retain the product's natural key even if it is missing from the master, so costs can be
    backfilled for late-arriving products.
    """

    def __init__(self, sources: Sources, folder: str) -> None:
        self._sources = sources
        self._lines = Journal(sources.spark, folder, _LINE_COLUMNS)
        if not self._lines.has(0):
            lines = with_master_costs(staging.lines(sources), sources)
            self._lines.append(0, lines.join(staging.orders(sources), "order_id"))

    def lines(self) -> DataFrame:
        """Return the current version of every sales line."""
        return self._lines.current(["product_id"]).drop(BATCH_COLUMN)

    def restate(self, products: DataFrame) -> DataFrame:
        """Update and return only the lines whose cost differs from the current product cost.

        `products` holds the current costs: the output of `get_latest_costs`, or the product
        dimension after a merge.
        """
        with scratch_scope(self._sources.spark):
            # Materialize so that a shuffle join can split partitions skewed by best-selling products.
            costs = materialize(products.select("product_id", "cost_price"))
            affected_lines = (
                self.lines()
                .withColumnRenamed("cost_price", "previous_cost")
                .join(costs, "product_id")
                .filter(~F.col("cost_price").eqNullSafe(F.col("previous_cost")))
            )
            return self._lines.append(
                self._lines.next_batch(), with_profit(affected_lines)
            )

    def effect(self) -> DataFrame:
        """Compare each restated product's profit with its profit at master cost, flagging new products.

        The result is computed from the stored lines, so it is independent of the number of restatements.
        """
        master_costs = self._sources["product_master"].selectExpr(
            "product_id", "cost_price AS old_cost", "true AS is_known"
        )
        old_profit = line_profit(
            F.col("net_sales"), F.col("quantity"), F.col("old_cost")
        )
        return (
            self._lines.current(["product_id"])
            .filter(F.col(BATCH_COLUMN) > 0)
            .withColumnRenamed("cost_price", "new_cost")
            .join(master_costs, "product_id", "left")
            .filter(~F.col("new_cost").eqNullSafe(F.col("old_cost")))
            .groupBy(
                "product_id",
                F.isnull("is_known").alias("is_new"),
                "old_cost",
                "new_cost",
            )
            .agg(
                F.count("*").alias("line_count"),
                F.sum(old_profit).alias("old_profit"),
                F.sum("profit").alias("new_profit"),
            )
        )
