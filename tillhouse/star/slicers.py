"""Filters on dimension attributes in the star schema."""

from __future__ import annotations

from collections.abc import Container
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import null_safe_join
from tillhouse.settings import Period


@dataclass(frozen=True)
class Between:
    """An inclusive range of values. Omit a bound to leave that side unbounded."""

    low: object = None
    high: object = None


class Slicers:
    """Date and attribute filters, combined with AND.

    Each attribute filter is a single value, a list of values (where `None` matches nulls), a
    single-column DataFrame of values, or a `Between`:

        Slicers(Period.years(2025, 2026), city="Velmora", age=Between(18, 35))

    Passing a period, even an unbounded one, excludes rows with no date in the calendar. It is
    also the cheapest way to filter by date, since the predicate is pushed down to the scan.
    """

    def __init__(self, period: Period | None = None, **choices: object) -> None:
        self.period = period
        self.choices = choices

    def __repr__(self) -> str:
        return f"Slicers({self.period!r}, **{self.choices!r})"

    def on(self, attributes: Container[str]) -> Slicers:
        """Return a copy with the same period and only the filters on `attributes`."""
        applicable_choices = {
            name: choice for name, choice in self.choices.items() if name in attributes
        }
        return Slicers(self.period, **applicable_choices)

    def select(self, df: DataFrame) -> DataFrame:
        """Apply each attribute filter to the column of the same name in `df`."""
        df = df.filter(self.condition())
        for name, choice in self.choices.items():
            if isinstance(choice, DataFrame):
                df = null_safe_join(df, choice.toDF(name), [name], "left_semi")
        return df

    def condition(self) -> Column:
        """Build a predicate from the attribute filters. DataFrame filters are applied only by `select`."""
        condition = F.lit(True)
        for name, choice in self.choices.items():
            if not isinstance(choice, DataFrame):
                condition &= _slicer_condition(F.col(name), choice)
        return condition


def _slicer_condition(column: Column, choice: object) -> Column:
    if isinstance(choice, Between):
        meets_lower_bound = (
            column.isNotNull() if choice.low is None else column >= choice.low
        )
        return (
            meets_lower_bound
            if choice.high is None
            else meets_lower_bound & (column <= choice.high)
        )
    allowed_values = (
        list(choice) if isinstance(choice, (list, tuple, set, frozenset)) else [choice]
    )
    is_allowed = column.isin([value for value in allowed_values if value is not None])
    return is_allowed | column.isNull() if None in allowed_values else is_allowed


NOT_BLANK = Between()

NO_SLICERS = Slicers()
IN_CALENDAR = Slicers(Period())
