"""Audit the holiday calendar used for sales pacing against actual business closures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    ceil,
    col,
    collect_list,
    element_at,
    explode,
    greatest,
    isnull,
    last_day,
    least,
    lit,
    size,
    sort_array,
    when,
)

from salestally import defaults
from salestally.functions import rules
from salestally.functions.dates import Holidays, date_spine, is_weekend, month_start
from salestally.functions.rules import DEFAULT_CODES, Codes
from salestally.operators.calendars import with_holidays
from salestally.operators.joins import join_null_safe
from salestally.operators.sales import ADDRESS_KEY, address_sectors
from salestally.plans.holidays import resolve_holidays
from salestally.session import checkpoint
from salestally.sources.tables import SourceTables, Tables

_UNIT_KEY = ["kind", "unit"]


def holiday_audit(
    spark: SparkSession,
    source_dir: str,
    holidays: Holidays = defaults.HOLIDAYS,
    holidays_dir: str | None = None,
    codes: Codes = DEFAULT_CODES,
    quiet_percent: int = 25,
    min_usual: int = 20,
) -> DataFrame:
    """Compare the holiday calendar with weekday activity to find unlisted closures and worked holidays.

    Activity is the number of valid orders issued for sectors, and of valid invoices for branches. A
    day is quiet if ``documents`` is below ``quiet_percent`` of the ``usual`` baseline, the lower
    median of that month's weekdays. The ``finding`` is ``unlisted_closure`` for a quiet working day,
    and ``closed_as_listed`` or ``traded_on_holiday`` for a holiday. If the baseline is below
    ``min_usual``, activity is not evaluated and a holiday gets ``too_few_documents``.

    As in the holiday table, a null ``unit`` represents all units of that ``kind``. An individual
    unit is reported only where it differs from that rollup. Days before its first document or after
    its last, and months in which it has no documents, are skipped.
    """
    daily_counts = checkpoint(
        _count_daily_documents(SourceTables(spark, source_dir, codes))
    )
    days = with_holidays(
        _fill_missing_weekdays(daily_counts),
        resolve_holidays(holidays, spark, holidays_dir),
    )
    counts_in_month = sort_array(
        collect_list("documents").over(
            Window.partitionBy(*_UNIT_KEY, month_start("day"))
        )
    )
    baseline = col("usual")
    is_holiday = col("is_holiday")
    is_quiet = col("is_quiet")
    rollup_is_holiday, rollup_is_quiet = (
        bool_or(when(isnull("unit"), flag)).over(Window.partitionBy("kind", "day"))
        for flag in (is_holiday, is_quiet)
    )
    differs_from_rollup = (is_holiday != rollup_is_holiday) | (
        is_quiet.isNotNull() & ~is_quiet.eqNullSafe(rollup_is_quiet)
    )
    finding = rules.first_matching_reason(
        {
            "closed_as_listed": is_holiday & is_quiet,
            "traded_on_holiday": is_holiday & ~is_quiet,
            "too_few_documents": is_holiday,
            "unlisted_closure": is_quiet,
        }
    )
    return (
        days.withColumn("counts", counts_in_month)
        .withColumn("usual", element_at("counts", ceil(size("counts") / 2).cast("int")))
        .withColumn(
            "is_quiet",
            when(
                baseline >= min_usual, 100 * col("documents") < quiet_percent * baseline
            ),
        )
        .withColumn("finding", when(isnull("unit") | differs_from_rollup, finding))
        .select(*_UNIT_KEY, "day", "documents", "usual", "finding")
        .dropna(subset="finding")
    )


def _count_daily_documents(tables: Tables) -> DataFrame:
    """Count daily ``documents`` for each non-null unit, plus a rollup of all units of each kind."""
    orders = tables["sales_orders"].filter(rules.is_valid_order(tables.codes))
    sector_counts = (
        orders.groupBy(*ADDRESS_KEY, "issue_date")
        .count()
        .join(address_sectors(tables), ADDRESS_KEY)
    )
    branch_counts = (
        tables["invoices"]
        .filter(rules.is_valid_invoice())
        .groupBy("branch_id", "issue_date")
        .count()
    )

    def add_rollup_rows(counts: DataFrame, kind: str, unit_col: str) -> DataFrame:
        unit = explode(array_distinct(array(col(unit_col).cast("string"), lit(None))))
        return counts.select(
            lit(kind).alias("kind"),
            unit.alias("unit"),
            col("issue_date").alias("day"),
            "count",
        )

    unit_counts = add_rollup_rows(sector_counts, "sector", "sector").union(
        add_rollup_rows(branch_counts, "branch", "branch_id")
    )
    return (
        unit_counts.dropna(subset="day")
        .groupBy(*_UNIT_KEY, "day")
        .agg(F.sum("count").alias("documents"))
    )


def _fill_missing_weekdays(daily_counts: DataFrame) -> DataFrame:
    """Return the weekdays to audit for each unit, filling missing document counts with zero."""
    unit_window = Window.partitionBy(*_UNIT_KEY)
    month_bounds = daily_counts.select(
        *_UNIT_KEY,
        greatest(month_start("day"), F.min("day").over(unit_window)).alias("first"),
        least(last_day("day"), F.max("day").over(unit_window)).alias("last"),
    )
    days = month_bounds.distinct().select(
        *_UNIT_KEY, date_spine(col("first"), col("last")).alias("day")
    )
    return join_null_safe(
        days.filter(~is_weekend("day")), daily_counts, [*_UNIT_KEY, "day"], "left"
    ).fillna({"documents": 0})
