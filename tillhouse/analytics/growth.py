"""Year-over-year revenue bridge by product category."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.columns import TOTAL
from tillhouse.operators.grouping import sum_by
from tillhouse.star.model import Star
from tillhouse.star.slicers import IN_CALENDAR

# Round to whole cents using integer division, since decimal division would round twice.
_CENTS_TIMES_UNITS = "((units - units_ly) * CAST(revenue_ly * 100 AS decimal(27,0)))"
_VOLUME_CENTS = f"int(sign({_CENTS_TIMES_UNITS})) * ((2 * abs({_CENTS_TIMES_UNITS}) + units_ly) div (2 * units_ly))"


def compute_revenue_bridge(star: Star) -> DataFrame:
    """Decompose each category's year-over-year revenue change into volume, price, new and lost effects.

    For products sold in both years, the volume effect is the change in units at last year's average price
    and the price effect is the remainder. Other products are new or lost. Unpriced lines are ignored.
    """
    lines = star.rows(
        "fact_sales", ["product_sk", "year", "quantity", "net_sales"], IN_CALENDAR
    )
    yearly_sales = sum_by(
        lines.dropna(subset="net_sales"),
        ["product_sk", "year"],
        ["quantity", "net_sales"],
    )
    both_years = yearly_sales.selectExpr(
        "product_sk",
        "inline(array("
        "struct(year, quantity units, net_sales net_revenue, 0 units_ly, 0 revenue_ly),"
        "struct(year + 1 AS year, 0 units, 0 net_revenue, quantity units_ly, net_sales revenue_ly)))",
    ).filter(
        F.col("year").between(star.calendar.first.year + 1, star.calendar.last.year)
    )
    yoy_sales = sum_by(
        both_years,
        ["product_sk", "year"],
        ["units", "net_revenue", "units_ly", "revenue_ly"],
    )

    revenue_change = F.col("net_revenue") - F.col("revenue_ly")
    is_new = F.col("units_ly") == 0
    is_lost = F.col("units") == 0
    volume_effect = F.expr(f"({_VOLUME_CENTS}) * 0.01")
    effects = {
        "volume_effect": F.when(~is_new & ~is_lost, volume_effect),
        "price_effect": F.when(~is_new & ~is_lost, revenue_change - volume_effect),
        "new_effect": F.when(is_new, revenue_change),
        "lost_effect": F.when(is_lost & ~is_new, revenue_change),
    }
    products = yoy_sales.withColumns(
        {name: expr.otherwise(0).cast(TOTAL) for name, expr in effects.items()}
    )
    products = products.join(
        star.members("dim_product", ["category"]), "product_sk", "left"
    )
    return sum_by(
        products, ["year", "category"], ["revenue_ly", *effects, "net_revenue"]
    )
