"""Measure definitions. Pass `{**MEASURES, ...}` to `evaluate` to add custom measures."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.money import null_to_zero, ratio, relative_change
from tillhouse.measures.time_intelligence import Span
from tillhouse.star.model import ROW_COUNT


@dataclass(frozen=True)
class SumMeasure:
    """The sum of a fact column over a date range. If no rows match, it is null (or 0 for a count)."""

    fact: str
    column: str
    span: Span = Span.VISIBLE
    is_count: bool = False


@dataclass(frozen=True)
class DistinctCountMeasure:
    """An exact distinct count of orders, accounts or people over the sales in the filter context."""

    is_count: bool = True
    fact = "fact_sales"


@dataclass(frozen=True)
class DerivedMeasure:
    """A measure computed from other measures after aggregation, so it also applies to total rows."""

    inputs: tuple[str, ...]
    compute: Callable[..., Column]


Measure = SumMeasure | DistinctCountMeasure | DerivedMeasure


def _ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return null_to_zero(ratio(numerator, denominator))


def _ratio_if_any(count: Column, denominator: Column) -> Column:
    return F.when(count > 0, ratio(count, denominator))


MEASURES: dict[str, Measure] = {
    "gross_revenue": SumMeasure("fact_sales", "gross_sales"),
    "net_revenue": SumMeasure("fact_sales", "net_sales"),
    "gross_profit": SumMeasure("fact_sales", "profit"),
    "units": SumMeasure("fact_sales", "quantity", is_count=True),
    "mtd_revenue": SumMeasure("fact_sales", "net_sales", Span.MONTH_TO_DATE),
    "ytd_revenue": SumMeasure("fact_sales", "net_sales", Span.YEAR_TO_DATE),
    "revenue_ly": SumMeasure("fact_sales", "net_sales", Span.LAST_YEAR),
    "total_orders": DistinctCountMeasure(),
    # Distinct accounts. All sales without a known account count as one additional account.
    "customers": DistinctCountMeasure(),
    # Distinct people, each of whom may own several accounts.
    "buyers": DistinctCountMeasure(),
    # People with more than one order; null if there are none.
    "repeat_customers": DistinctCountMeasure(is_count=False),
    "returned_lines": SumMeasure("fact_returns", ROW_COUNT, is_count=True),
    "refund_amount": SumMeasure("fact_returns", "refund_amount"),
    "shipping_cost": SumMeasure("fact_shipping", "shipping_cost"),
    "payment_value": SumMeasure("fact_payments", "payment_value"),
    "review_count": SumMeasure("fact_reviews", ROW_COUNT, is_count=True),
    "marketing_spend": SumMeasure("fact_marketing", "spend"),
    "average_order_value": DerivedMeasure(
        ("net_revenue", "total_orders"), _ratio_or_zero
    ),
    "profit_margin": DerivedMeasure(("gross_profit", "net_revenue"), _ratio_or_zero),
    "purchase_frequency": DerivedMeasure(("total_orders", "customers"), _ratio_or_zero),
    "average_selling_price": DerivedMeasure(("net_revenue", "units"), ratio),
    "revenue_yoy": DerivedMeasure(("net_revenue", "revenue_ly"), relative_change),
    # Returned line items divided by orders, so the rate can exceed 1.
    "return_rate": DerivedMeasure(("returned_lines", "total_orders"), _ratio_if_any),
    "repeat_purchase_rate": DerivedMeasure(("repeat_customers", "buyers"), ratio),
}
