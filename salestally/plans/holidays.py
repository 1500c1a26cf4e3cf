"""Build and read the holiday table: closure dates for all sectors, all branches or individual units."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    date_add,
    dayofmonth,
    inline,
    lit,
    struct,
    when,
)

from salestally.functions.dates import Holidays, easter_sunday, has_holidays_for
from salestally.operators.calendars import collect_holiday_dates
from salestally.sinks.table import TableLayout
from salestally.sources.target_files import UNIT_COLUMNS

# A null unit applies to all units of that kind. Branches are identified by their code.
HOLIDAY_TABLE = TableLayout(
    "holidays", "day date, kind string, unit string", keys=("day", "kind", "unit")
)

_REFERENCE_LEAP_YEAR = 2000


@dataclass(frozen=True)
class HolidayRule:
    """A holiday that applies company-wide, to all units of a ``kind`` ("sector" or "branch"), or to one ``unit``.

    ``day`` is an annually recurring date such as "12-25", a one-off date such as "2024-07-08", or an
    offset in days from Easter Sunday.
    """

    day: str | int
    kind: str | None = None
    unit: str | int | None = None

    def __post_init__(self) -> None:
        if self.kind not in UNIT_COLUMNS and (
            self.kind is not None or self.unit is not None
        ):
            raise ValueError(
                f"A holiday's kind is one of {', '.join(UNIT_COLUMNS)}, and a unit needs its kind."
            )
        if isinstance(self.day, str):
            self._date()

    def in_year(self, year: Column) -> Column:
        """Return the holiday's date in ``year``, or null if it does not occur that year."""
        if isinstance(self.day, int):
            return date_add(easter_sunday(year), self.day)
        base_date = self._date()
        shifted_date = add_months(lit(base_date), 12 * (year - base_date.year))
        return when(
            (
                dayofmonth(shifted_date) == base_date.day
                if self._is_yearly()
                else year == base_date.year
            ),
            shifted_date,
        )

    def _is_yearly(self) -> bool:
        return self.day.count("-") == 1

    def _date(self) -> date:
        return date.fromisoformat(
            f"{_REFERENCE_LEAP_YEAR}-{self.day}" if self._is_yearly() else self.day
        )


HolidayRules = Sequence[HolidayRule]

# Default closures: four national holidays, Carnival Tuesday, Good Friday and Corpus Christi,
# plus Tiradentes' Day for branches only.
DEFAULT_HOLIDAY_RULES = (
    *map(HolidayRule, ("01-01", "05-01", "11-15", "12-25", -47, -2, 60)),
    HolidayRule("04-21", "branch"),
)


def write_holiday_table(
    spark: SparkSession,
    holidays_dir: str,
    first_year: int,
    last_year: int,
    rules: HolidayRules | None = None,
) -> DataFrame:
    """Write the holidays for a range of years from ``rules`` (or the defaults) and return the full table.

    Only rows within the range are replaced, so new rules do not change historical pacing for other years.
    """
    if first_year > last_year:
        raise ValueError(
            f"The years start with {first_year}, after their end in {last_year}."
        )
    rules = DEFAULT_HOLIDAY_RULES if rules is None else rules
    holiday_structs = [
        struct(
            rule.in_year(col("id").cast("int")).alias("day"),
            lit(kind).alias("kind"),
            lit(rule.unit).cast("string").alias("unit"),
        )
        for rule in rules
        for kind in ([rule.kind] if rule.kind else UNIT_COLUMNS)
    ]
    years = spark.range(first_year, last_year + 1, numPartitions=1)
    holidays = (
        years.select(inline(array(*holiday_structs)))
        if holiday_structs
        else HOLIDAY_TABLE.empty(spark)
    )
    in_year_range = F.year("day").between(first_year, last_year)
    return (
        HOLIDAY_TABLE.at(spark, holidays_dir)
        .upsert(holidays.filter(in_year_range).distinct(), in_year_range)
        .read()
    )


def resolve_holidays(
    listed: Holidays, spark: SparkSession, holidays_dir: str | None
) -> Holidays | DataFrame:
    """Return the holiday table if ``holidays_dir`` is set, otherwise the ``listed`` dates."""
    if holidays_dir is None:
        return listed
    table = HOLIDAY_TABLE.at(spark, holidays_dir)
    if not table.exists():
        raise FileNotFoundError(f"{holidays_dir} holds no holiday table.")
    return table.read()


def resolve_holidays_for_year(
    year: int, spark: SparkSession, listed: Holidays, holidays_dir: str | None
) -> Holidays | DataFrame:
    """Resolve the holidays and warn if none fall in ``year``."""
    holidays = resolve_holidays(listed, spark, holidays_dir)
    has_holidays_for([year], collect_holiday_dates(holidays))
    return holidays
