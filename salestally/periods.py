"""Reporting periods, resolved in Python so that date filters are pushed down to the file scans."""

from __future__ import annotations

import calendar
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import col

DateLike = date | str


def as_date(value: DateLike) -> date:
    """Convert a date, or a string such as ``2023-10-31`` or ``31.10.2023``, to a plain ``date``."""
    if isinstance(value, date):
        return date(value.year, value.month, value.day)
    return datetime.strptime(value, "%d.%m.%Y" if "." in value else "%Y-%m-%d").date()


def month_end(day: date) -> date:
    """Return the last day of the month containing ``day``."""
    return day.replace(day=calendar.monthrange(day.year, day.month)[1])


def shift_months(day: date, months: int) -> date:
    """Shift by whole months, clamping to month end: 29 February minus a year is 28 February."""
    year, month_index = divmod(day.year * 12 + day.month - 1 + months, 12)
    last_day = month_end(date(year, month_index + 1, 1))
    return last_day.replace(day=min(day.day, last_day.day))


@dataclass(frozen=True)
class Period:
    """A date range with inclusive bounds."""

    first: date
    last: date

    def __post_init__(self) -> None:
        if self.first > self.last:
            raise ValueError(
                f"The period starts on {self.first}, after its end on {self.last}."
            )

    @classmethod
    def between(cls, first: DateLike, last: DateLike) -> Period:
        """Create a period from two dates in any format accepted by ``as_date``."""
        return cls(as_date(first), as_date(last))

    @classmethod
    def year(cls, year: int) -> Period:
        """Return the period covering a calendar year."""
        return cls(date(year, 1, 1), date(year, 12, 31))

    @classmethod
    def year_to_date(cls, last: DateLike) -> Period:
        """Return the period from 1 January through ``last``."""
        return cls(date(as_date(last).year, 1, 1), as_date(last))

    @classmethod
    def month_to_date(cls, run_date: DateLike) -> Period:
        """Return the month through the day before ``run_date``. A run on the 1st covers the previous month."""
        yesterday = as_date(run_date) - timedelta(days=1)
        return cls(yesterday.replace(day=1), yesterday)

    def year_earlier(self) -> Period:
        """Return the same period in the previous year."""
        return Period(shift_months(self.first, -12), shift_months(self.last, -12))

    def whole_months(self) -> Period:
        """Return the period expanded to full calendar months."""
        return Period(self.first.replace(day=1), month_end(self.last))

    def with_lead_in(self, days: int) -> Period:
        """Return the period extended to start ``days`` earlier, for metrics with a lookback window."""
        return Period(self.first - timedelta(days=days), self.last)

    def contains(self, column: str) -> Column:
        """Check whether a date column falls within the period."""
        return col(column).between(self.first, self.last)


def in_periods(column: str, periods: Iterable[Period]) -> Column:
    """Check whether a date column falls within any period, or is non-null if no periods are given."""
    predicates = [period.contains(column) for period in periods]
    return reduce(or_, predicates) if predicates else col(column).isNotNull()
