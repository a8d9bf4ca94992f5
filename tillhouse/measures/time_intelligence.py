"""Time intelligence measures: period-to-date totals and prior-year values.

A window over the filtered facts would give wrong results, because these measures may need dates
outside the filter. Instead, the calendar is filtered and a bridge table maps each calendar cell to
the dates it needs. The facts are then read once for all spans.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date
from enum import Enum

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.columns import TOTAL
from tillhouse.functions.dates import (
    CALENDAR_ATTRIBUTES,
    UNKNOWN_DATE_KEY,
    date_key,
    key_to_date,
    date_key_in_period,
)
from tillhouse.measures.subtotals import LEVEL, Grouping
from tillhouse.settings import Period
from tillhouse.star.dimensions import calendar
from tillhouse.star.model import Star
from tillhouse.star.slicers import Slicers


class Span(Enum):
    """The dates that a measure covers, relative to a cell's visible calendar days."""

    VISIBLE = "in_visible"
    # From the start of the month or year containing the cell's last day, through that day.
    MONTH_TO_DATE = "in_month_to_date"
    YEAR_TO_DATE = "in_year_to_date"
    # Each day shifted back one year. A full February maps to the full prior-year February.
    LAST_YEAR = "in_last_year"


def scan_slicers(star: Star, slicers: Slicers, spans: Collection[Span]) -> Slicers:
    """Return the slicers for the fact scan, with the date range widened to cover all spans."""
    non_date_filters = {
        name: choice
        for name, choice in slicers.choices.items()
        if name not in CALENDAR_ATTRIBUTES
    }
    if slicers.period is None:
        return Slicers(**non_date_filters)
    visible_period = slicers.period.overlap(star.calendar)
    first_year = visible_period.first.year - (Span.LAST_YEAR in spans)
    return Slicers(
        Period(date(first_year, 1, 1), visible_period.last), **non_date_filters
    )


def assign_calendar_cells(
    df: DataFrame,
    star: Star,
    grouping: Grouping,
    slicers: Slicers,
    spans: Collection[Span],
) -> DataFrame:
    """Join each row on `date_sk` to every calendar cell that it contributes to.

    The result has the grouping's calendar attributes and one flag per span, named by its value.
    """
    key = F.col("date_sk")
    keyed = df.withColumn(
        "date_sk",
        F.when(date_key_in_period(key, star.calendar), key).otherwise(UNKNOWN_DATE_KEY),
    )
    # The bridge is small enough to broadcast: at most a year of dates per calendar day and level.
    bridge = _build_date_bridge(star, grouping, slicers, spans).withColumnRenamed(
        LEVEL, "_date_level"
    )
    return keyed.join(F.broadcast(bridge), "date_sk").withColumn(
        LEVEL, F.col(LEVEL) + F.col("_date_level")
    )


def add_period_to_date_totals(
    daily: DataFrame, by: Sequence[str], amount_col: str
) -> DataFrame:
    """Add `month_to_date` and `year_to_date` to amounts by `full_date`, filling in missing days.

    Each year runs from a group's first amount to 31 December. For a daily series this is much
    cheaper than the date bridge, which would join every day to all the days before it.
    """
    day = F.col("full_date")
    recorded_date = F.col("_recorded")
    year_window = Window.partitionBy(*by, "_year").orderBy(day)
    month_window = Window.partitionBy(*by, "_year", F.month(day)).orderBy(day)
    next_year_start = F.add_months(F.trunc(day, "year"), 12)
    return (
        daily.withColumns({"_year": F.year(day), "_recorded": day})
        .withColumn(
            "_until",
            F.date_sub(F.coalesce(F.lead(day).over(year_window), next_year_start), 1),
        )
        .withColumn("full_date", F.explode(F.sequence(recorded_date, "_until")))
        .withColumn(amount_col, F.when(day == recorded_date, F.col(amount_col)))
        .select(
            *by,
            day,
            amount_col,
            F.sum(amount_col).over(month_window).cast(TOTAL).alias("month_to_date"),
            F.sum(amount_col).over(year_window).cast(TOTAL).alias("year_to_date"),
        )
    )


def visible_days(star: Star, slicers: Slicers) -> DataFrame:
    """Apply the slicers to the calendar, which includes a blank row for facts outside its range."""
    days = calendar(star.spark, star.calendar, with_blank=True)
    if slicers.period is not None:
        days = days.filter(date_key_in_period(F.col("date_sk"), slicers.period))
    return slicers.on(CALENDAR_ATTRIBUTES).select(days)


def _build_date_bridge(
    star: Star, grouping: Grouping, slicers: Slicers, spans: Collection[Span]
) -> DataFrame:
    """Build one row per calendar cell and contributing `date_sk`, flagging the spans that cover it."""
    days = grouping.spread(visible_days(star, slicers).withColumn(LEVEL, F.lit(0)))
    # Collect keys rather than dates, since `collect_list` would drop the blank row's null date.
    cell_days = F.transform(F.collect_list("date_sk"), key_to_date)
    cells = days.groupBy(*grouping.cell).agg(cell_days.alias("days"))
    days_by_span = F.map_from_arrays(
        F.lit([span.value for span in spans]),
        F.array(*(_days_in_span(span, F.col("days")) for span in spans)),
    )
    span_name, linked = F.col("span"), F.col("linked")
    return (
        cells.select(*grouping.cell, F.explode(days_by_span).alias("span", "linked"))
        .withColumn("linked", F.explode(linked))
        .filter((span_name == Span.VISIBLE.value) | (linked >= star.calendar.first))
        .groupBy(*grouping.cell, date_key(linked).alias("date_sk"))
        .agg(*(F.bool_or(span_name == span.value).alias(span.value) for span in spans))
    )


def _days_in_span(span: Span, days: Column) -> Column:
    """Return the days that a span covers, given the array of a cell's visible days."""
    if span is Span.VISIBLE:
        return days
    if span is not Span.LAST_YEAR:
        end_date = F.array_max(days)
        return F.sequence(
            F.trunc(end_date, "month" if span is Span.MONTH_TO_DATE else "year"),
            end_date,
        )

    def is_full_month_end(day: Column) -> Column:
        missing_days = F.array_except(F.sequence(F.trunc(day, "month"), day), days)
        return (day == F.last_day(day)) & (F.size(missing_days) == 0)

    return F.concat(
        F.transform(days, lambda day: F.add_months(day, -12)),
        F.transform(
            F.filter(days, is_full_month_end),
            lambda day: F.last_day(F.add_months(day, -12)),
        ),
    )
