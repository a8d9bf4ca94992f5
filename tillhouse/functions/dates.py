"""Date keys, calendar attributes, year shifts and durations.

Timestamps are timezone-naive, so nothing here depends on the session time zone.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.settings import Period

UNKNOWN_DATE_KEY = -1

# Calendar attributes derived from a date. Weekdays run from 0 (Monday) to 6 (Sunday).
CALENDAR_ATTRIBUTES = {
    "full_date": lambda day: day,
    "year": F.year,
    "month": F.month,
    "day": F.dayofmonth,
    "quarter": F.quarter,
    "day_of_week": F.weekday,
    "is_weekend": lambda day: F.weekday(day) >= 5,
}


def date_key(day: Column) -> Column:
    """Convert a date to a yyyyMMdd integer key, or `UNKNOWN_DATE_KEY` if it is null."""
    key = F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)
    return F.coalesce(key, F.lit(UNKNOWN_DATE_KEY))


def date_to_key(day: date) -> int:
    """Convert a Python date to a yyyyMMdd integer key."""
    return day.year * 10000 + day.month * 100 + day.day


def year_from_date_key(key: Column) -> Column:
    """Extract the year from a date key, or 0 for `UNKNOWN_DATE_KEY`."""
    return (key / 10000).cast("int")


def key_to_date(key: Column) -> Column:
    """Convert a date key to a date, or null for `UNKNOWN_DATE_KEY`."""
    return F.when(
        key > 0,
        F.make_date(year_from_date_key(key), (key / 100).cast("int") % 100, key % 100),
    )


def date_key_in_period(key: Column, period: Period) -> Column:
    """Check whether a date key falls within the period, bounds included."""
    return key.between(date_to_key(period.first), date_to_key(period.last))


def month_index(day: Column) -> Column:
    """Return the months since January of year 0, for computing month differences by subtraction."""
    return F.year(day) * 12 + F.month(day) - 1


def date_to_month_index(day: date) -> int:
    """Convert a Python date to a month index."""
    return day.year * 12 + day.month - 1


def split_month_index(index: Column, prefix: str = "") -> tuple[Column, Column]:
    """Split a month index into the columns `<prefix>year` and `<prefix>month`."""
    return (
        (index / 12).cast("int").alias(f"{prefix}year"),
        (index % 12 + 1).cast("int").alias(f"{prefix}month"),
    )


def shift_years(moment: Column, years: int) -> Column:
    """Shift by calendar years, preserving the time. 29 February becomes the 28th in non-leap years."""
    return moment + F.make_ym_interval(F.lit(years))


def in_period_after_shift(moment: Column, years: int, period: Period) -> Column:
    """Check whether `moment` falls within the period after being shifted by `years`.

    Shifts the bounds instead of the column to allow predicate pushdown.
    """

    def unshift_bound(day: Column) -> Column:
        month_start = F.add_months(F.trunc(day, "month"), -12 * years)
        return F.date_add(month_start, F.dayofmonth(day) - 1).cast("timestamp_ntz")

    first, last = (
        F.to_date(F.lit(day.isoformat())) for day in (period.first, period.last)
    )
    return (moment >= unshift_bound(first)) & (
        moment < unshift_bound(F.date_add(last, 1))
    )


def elapsed_days(start: Column, end: Column) -> Column:
    """Count 24-hour periods from `start` to `end`, rounded down (e.g. -4 hours gives -1)."""
    interval = end - start
    truncated_days = F.extract(F.lit("DAY"), interval)
    return truncated_days - (interval < F.make_dt_interval(truncated_days)).cast("int")


def elapsed_hours(start: Column, end: Column) -> Column:
    """Return the fractional hours from `start` to `end`."""
    return (end - start).cast("decimal(18,6)").cast("double") / 3600
