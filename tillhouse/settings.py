"""Settings for converting shop data to the reporting currency and calendar."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from decimal import Decimal


@dataclass(frozen=True)
class Period:
    """An inclusive date range. Omitting a bound leaves that side open-ended."""

    first: date = date.min
    last: date = date.max

    @classmethod
    def years(cls, first_year: int, last_year: int) -> Period:
        """Return the period covering calendar years `first_year` through `last_year`."""
        return cls(date(first_year, 1, 1), date(last_year, 12, 31))

    @property
    def days(self) -> int:
        """The number of days, or 0 if the period ends before it starts."""
        return max((self.last - self.first).days + 1, 0)

    def overlap(self, other: Period) -> Period:
        """Return the intersection of the two periods."""
        return Period(max(self.first, other.first), min(self.last, other.last))


@dataclass(frozen=True)
class Settings:
    """The conversions applied to shop data. ERP and CRM data needs no conversion.

    Attributes:
        exchange_rate: Reporting currency per unit of shop currency.
        year_shift: Calendar years added to a purchase date to derive the sale date.
        calendar: The range of the date dimension. Date-based reports are limited to this range.
    """

    exchange_rate: Decimal = Decimal(20)
    year_shift: int = 8
    calendar: Period = Period.years(2022, 2030)


DEFAULT_SETTINGS = Settings()
