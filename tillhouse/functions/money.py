"""Currency conversion and zero-safe division. Monetary amounts stay decimal throughout."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.columns import AMOUNT, MARGIN, TOTAL


def convert_currency(amount: Column, rate: Decimal, kind: str = AMOUNT) -> Column:
    """Convert an amount from the shop currency to the reporting currency."""
    return (amount * F.lit(rate)).cast(kind)


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null when the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def decimal_ratio(numerator: Column, denominator: Column, kind: str = TOTAL) -> Column:
    """Divide and round to the scale of `kind` (HALF_UP), returning null when the denominator is 0."""
    return F.try_divide(numerator.cast(TOTAL), denominator).cast(kind)


def relative_change(current: Column, earlier: Column) -> Column:
    """Return fractional growth over `earlier`, or null if it is 0 or null. A null `current` counts as 0."""
    return ratio(null_to_zero(current) - earlier, earlier)


def extended_amount(unit_amount: Column, quantity: Column) -> Column:
    """Multiply a unit amount by a quantity, skipping the slow decimal multiplication for quantity 1."""
    return F.when(quantity == 1, unit_amount.cast(AMOUNT)).otherwise(
        (unit_amount * quantity).cast(AMOUNT)
    )


def line_profit(net_sales: Column, quantity: Column, unit_cost: Column) -> Column:
    """Return net sales minus the cost of goods sold, or null if either is null."""
    return (net_sales - extended_amount(unit_cost, quantity)).cast(AMOUNT)


def line_margin(profit: Column, net_sales: Column) -> Column:
    """Return profit as a fraction of net sales to four decimal places, or 0 if undefined."""
    return null_to_zero(F.try_divide(profit, net_sales).cast(MARGIN))


def stock_value(units: Column, unit_cost: Column) -> Column:
    """Return the value of stock at cost. Negative stock has a negative value."""
    return (units * unit_cost).cast(TOTAL)
