"""Calendar arithmetic that is independent of the session time zone."""

import logging
from collections.abc import Collection, Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    date_add,
    date_sub,
    datediff,
    explode,
    floor,
    hour,
    last_day,
    least,
    lit,
    make_date,
    make_dt_interval,
    next_day,
    pmod,
    sequence,
    size,
    transform,
    trunc,
    weekday,
    when,
)

from salestally.functions.columns import ColumnOrName, as_column
from salestally.periods import DateLike, as_date

logger = logging.getLogger(__name__)

Holidays = Collection[DateLike]

_REFERENCE_SUNDAY = date(1970, 1, 4)


def month_start(day: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def shift_years(day: ColumnOrName, years: int) -> Column:
    """Shift a date by whole years. In non-leap years, 29 February becomes the 28th."""
    return add_months(day, 12 * years)


def to_local_date(timestamp: ColumnOrName) -> Column:
    """Extract the date from a local timestamp."""
    return as_column(timestamp).cast("date")


def start_of_day(day: Column | date) -> Column:
    """Convert a date to a local timestamp at midnight."""
    return lit(day).cast("timestamp_ntz")


def truncate_to_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a local timestamp to the hour, avoiding the time zone conversion in ``date_trunc``."""
    return start_of_day(to_local_date(timestamp)) + make_dt_interval(
        lit(0), hour(timestamp)
    )


def date_spine(start_date: Column | date, end_date: Column | date) -> Column:
    """Generate one row per day in an inclusive range, or no rows if a bound is null or the range is reversed."""
    day_diff = datediff(lit(end_date), lit(start_date))
    offsets = when(day_diff >= 0, sequence(lit(0), day_diff))
    return explode(transform(offsets, lambda offset: date_add(lit(start_date), offset)))


def month_spine(year: int) -> Column:
    """Generate one row for the first day of each month in ``year``."""
    return explode(lit([date(year, month, 1) for month in range(1, 13)]))


def easter_sunday(year: ColumnOrName) -> Column:
    """Compute Gregorian Easter, the Sunday after the paschal full moon, with the Gauss-Lichtenberg algorithm."""
    year = as_column(year)
    century = floor(year / 100)
    metonic_index = year % 19
    moon_shift = 15 + floor((3 * century + 3) / 4) - floor((8 * century + 13) / 25)
    moon_age = (19 * metonic_index + moon_shift) % 30
    days_after_equinox = moon_age - floor((moon_age + floor(metonic_index / 11)) / 29)
    return next_day(
        date_add(make_date(year, lit(3), lit(21)), days_after_equinox.cast("int")),
        "Sunday",
    )


def is_weekend(day: ColumnOrName) -> Column:
    """Check whether a date is a Saturday or Sunday."""
    return weekday(day) >= 5


def is_holiday(day: ColumnOrName, holidays: Holidays) -> Column:
    """Check whether a date is in ``holidays``, regardless of the day of the week."""
    return as_column(day).isin([as_date(holiday) for holiday in holidays])


def has_holidays_for(years: Iterable[int], holidays: Holidays) -> bool:
    """Check that every year has a listed holiday. Warn if not, since missing holidays would count as working days."""
    missing_years = sorted(set(years) - {as_date(holiday).year for holiday in holidays})
    if missing_years:
        logger.warning(
            "No holidays are listed for %s.", ", ".join(map(str, missing_years))
        )
    return not missing_years


def is_working_day(day: ColumnOrName, holidays: Holidays) -> Column:
    """Check whether a date falls on Monday to Friday and is not a holiday."""
    return ~is_weekend(day) & ~is_holiday(day, holidays)


def working_days_between(
    start: ColumnOrName, end: ColumnOrName, holidays: Holidays
) -> Column:
    """Count the working days from ``start`` (exclusive) to a later date ``end`` (inclusive).

    Computed arithmetically to avoid exploding the range into individual days. Weekend holidays
    and duplicate holidays are excluded only once.
    """
    weekday_holidays = sorted(
        {day for day in map(as_date, holidays) if day.weekday() < 5}
    )
    holidays_in_range = F.filter(
        lit(weekday_holidays).cast("array<date>"),
        lambda day: (day > as_column(start)) & (day <= as_column(end)),
    )
    return (
        _count_weekdays_through(end)
        - _count_weekdays_through(start)
        - size(holidays_in_range)
    ).cast("int")


def elapsed_working_days(day: ColumnOrName, holidays: Holidays) -> Column:
    """Count the working days from the first of the month through ``day``."""
    return working_days_between(date_sub(month_start(day), 1), day, holidays)


def working_days(day: ColumnOrName, holidays: Holidays) -> Column:
    """Count the working days in the month containing ``day``."""
    return elapsed_working_days(last_day(day), holidays)


def _count_weekdays_through(day: ColumnOrName) -> Column:
    days = datediff(day, lit(_REFERENCE_SUNDAY))
    return 5 * floor(days / 7) + least(pmod(days, lit(7)), lit(5))
