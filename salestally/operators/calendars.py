"""Working-day calendars for sectors and branches with unit-specific holidays.

Holidays are either a list of dates that applies to every unit, or a DataFrame with ``day``, ``kind``
and ``unit`` columns, where a null ``unit`` means all units of that kind. Duplicate holidays and
holidays on weekends do not reduce the working-day count further.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    col,
    collect_set,
    count_if,
    isnull,
    last_day,
    lit,
)

from salestally.functions.dates import (
    Holidays,
    date_spine,
    is_holiday,
    is_weekend,
    is_working_day,
    month_start,
)
from salestally.operators.joins import join_null_safe
from salestally.operators.reports import with_working_days
from salestally.periods import Period
from salestally.sources.target_files import UNIT_COLUMNS


def collect_holiday_dates(holidays: Holidays | DataFrame) -> Holidays:
    """Collect the dates that are a holiday for any unit. The result is bounded at 366 dates per year."""
    return (
        [day for (day,) in holidays.select("day").distinct().collect()]
        if _is_dataframe(holidays)
        else holidays
    )


def get_unit_holidays(
    holidays: Holidays | DataFrame, kind: str, unit: str | None = None
) -> Holidays:
    """Return the holidays of ``unit``, or those that apply to all units of ``kind`` if no unit is given."""
    if kind not in UNIT_COLUMNS:
        raise ValueError(f"A kind is one of {', '.join(UNIT_COLUMNS)}, not {kind}.")
    matches_unit = (col("kind") == kind) & (
        isnull("unit") | (col("unit") == lit(unit).cast("string"))
    )
    return (
        collect_holiday_dates(holidays.filter(matches_unit))
        if _is_dataframe(holidays)
        else holidays
    )


def with_holidays(rows: DataFrame, holidays: Holidays | DataFrame) -> DataFrame:
    """Add ``is_holiday`` to a small DataFrame with ``day``, ``kind`` and ``unit`` columns."""
    if not _is_dataframe(holidays):
        return rows.withColumn("is_holiday", is_holiday("day", holidays))
    closures = holidays.groupBy("kind", "day").agg(
        bool_or(isnull("unit")).alias("_for_all"),
        collect_set("unit").alias("_for_units"),
    )
    is_closed = (
        col("_for_all") | array_contains("_for_units", col("unit"))
    ).eqNullSafe(True)
    return rows.join(closures, ["kind", "day"], "left").select(
        *rows.columns, is_closed.alias("is_holiday")
    )


def build_working_calendar(
    units: DataFrame, kind: str, holidays: DataFrame, period: Period
) -> DataFrame:
    """Compute ``is_working``, monthly ``working_days`` and ``elapsed_days`` per unit and ``day`` of a period.

    ``elapsed_days`` is the running count of working days in the month, including the current day.
    """
    unit_col = UNIT_COLUMNS[kind]
    full_months = period.whole_months()
    by_unit_month = Window.partitionBy(unit_col, month_start("day"))
    return (
        units.select(
            unit_col,
            lit(kind).alias("kind"),
            col(unit_col).cast("string").alias("unit"),
        )
        .distinct()
        .withColumn("day", date_spine(full_months.first, full_months.last))
        .transform(with_holidays, holidays.filter(full_months.contains("day")))
        .select(unit_col, "day", _is_working_day().alias("is_working"))
        .withColumn(
            "working_days", count_if("is_working").over(by_unit_month).cast("int")
        )
        .withColumn(
            "elapsed_days",
            count_if("is_working").over(by_unit_month.orderBy("day")).cast("int"),
        )
        .filter(period.contains("day"))
    )


def with_unit_working_days(
    rows: DataFrame, kind: str, holidays: Holidays | DataFrame, period: Period
) -> DataFrame:
    """Add the ``build_working_calendar`` columns to a small DataFrame with a unit and a ``day`` within the period."""
    if not _is_dataframe(holidays):
        return with_working_days(
            rows.withColumn("is_working", is_working_day("day", holidays)),
            "day",
            holidays,
        )
    return join_null_safe(
        rows,
        build_working_calendar(rows, kind, holidays, period),
        [UNIT_COLUMNS[kind], "day"],
    )


def with_month_working_days(
    rows: DataFrame, holidays: Holidays | DataFrame
) -> DataFrame:
    """Add ``working_days`` to a small DataFrame of distinct rows with ``kind``, ``unit`` and ``month`` columns."""
    if not _is_dataframe(holidays):
        return with_working_days(rows, "month", holidays).drop("elapsed_days")
    days = with_holidays(
        rows.withColumn("day", date_spine(col("month"), last_day("month"))), holidays
    )
    return days.groupBy(*rows.columns).agg(
        count_if(_is_working_day()).cast("int").alias("working_days")
    )


def _is_dataframe(holidays: Holidays | DataFrame) -> bool:
    return isinstance(holidays, DataFrame)


def _is_working_day() -> Column:
    return ~is_weekend("day") & ~col("is_holiday")
