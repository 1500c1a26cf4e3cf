"""Daily sector and branch scorecards of month-to-date performance against target.

Each scorecard is built as one wide row per unit and then unpivoted into indicator rows, so the
source tables are read once regardless of the number of indicators.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, lit, trim, when

from salestally import defaults
from salestally.functions import labels
from salestally.functions.dates import Holidays, month_start
from salestally.functions.money import round_to_cents, strict_sum
from salestally.functions.rules import DEFAULT_CODES, Codes
from salestally.operators.calendars import with_unit_working_days
from salestally.operators.invoices import filter_tables_by_invoice_period, net_revenue
from salestally.operators.joins import join_null_safe
from salestally.operators.reports import (
    Indicator,
    union_job_results,
    unpivot_indicators,
    aggregate_with_grand_total,
    with_pace,
    with_row_id,
)
from salestally.operators.sales import address_sectors, daily_sales
from salestally.operators.targets import monthly_targets, targets_per_basis
from salestally.periods import DateLike, Period, in_periods
from salestally.plans.holidays import resolve_holidays_for_year
from salestally.session import resolve_output_dir
from salestally.sinks.table import TableLayout
from salestally.sources.tables import SourceTables, Tables
from salestally.sources.target_files import UNIT_COLUMNS

SECTOR_SCORECARD = TableLayout(
    "sector_scorecard",
    "month string, sector string, basis string, indicator string, value double, id bigint",
    keys=("month", "sector", "basis", "indicator"),
    labels=("sector", "basis", "indicator"),
)
BRANCH_SCORECARD = TableLayout(
    "branch_scorecard",
    "month string, branch string, indicator string, value double, id bigint",
    keys=("month", "branch", "indicator"),
    labels=("branch", "indicator"),
)


def sector_scorecard(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    run_date: DateLike = defaults.RUN_DATE,
    holidays: Holidays = defaults.HOLIDAYS,
    codes: Codes = DEFAULT_CODES,
    targets_dir: str | None = None,
    holidays_dir: str | None = None,
) -> DataFrame:
    """Upsert each sector's month-to-date sales, target, attainment, pace and prior-year sales.

    The holiday table in ``holidays_dir``, if given, overrides ``holidays``. Rows for other months
    are preserved, and the full table is returned after the upsert.
    """
    holidays = resolve_holidays_for_year(
        Period.month_to_date(run_date).last.year, spark, holidays, holidays_dir
    )
    scorecard = compute_sector_indicators(
        SourceTables(spark, source_dir, codes, targets_dir), run_date, holidays
    )
    return SECTOR_SCORECARD.at(spark, output_dir).upsert(scorecard).read()


def branch_scorecard(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    run_date: DateLike = defaults.RUN_DATE,
    holidays: Holidays = defaults.HOLIDAYS,
    codes: Codes = DEFAULT_CODES,
    targets_dir: str | None = None,
    holidays_dir: str | None = None,
) -> DataFrame:
    """Upsert each branch's month-to-date revenue net of tax, target, attainment and pace.

    The holiday table in ``holidays_dir``, if given, overrides ``holidays``. Rows for other months
    are preserved, and the full table is returned after the upsert.
    """
    holidays = resolve_holidays_for_year(
        Period.month_to_date(run_date).last.year, spark, holidays, holidays_dir
    )
    scorecard = branch_indicators(
        SourceTables(spark, source_dir, codes, targets_dir), run_date, holidays
    )
    return BRANCH_SCORECARD.at(spark, output_dir).upsert(scorecard).read()


def holiday_calendar_run(
    spark: SparkSession,
    source_dir: str,
    holidays_dir: str,
    output_dir: str | None = None,
    run_date: DateLike = defaults.RUN_DATE,
    codes: Codes = DEFAULT_CODES,
    targets_dir: str | None = None,
) -> DataFrame:
    """Publish both scorecards using per-sector and per-branch working days, and return the union of both tables."""
    job_kwargs = {
        "codes": codes,
        "targets_dir": targets_dir,
        "holidays_dir": holidays_dir,
    }
    output_path = resolve_output_dir(spark, output_dir)
    jobs = {
        SECTOR_SCORECARD.name: sector_scorecard,
        BRANCH_SCORECARD.name: branch_scorecard,
    }
    published = union_job_results(
        {
            name: job(spark, source_dir, output_path, run_date, **job_kwargs)
            for name, job in jobs.items()
        }
    )
    return published.select(
        "job", "month", "sector", "branch", "basis", "indicator", "value", "id"
    )


def build_overwrite_predicate(run_date: DateLike) -> Column:
    """Build a predicate matching the stored scorecard rows for the months and indicators a run reports.

    Prior-year sales are stored under the prior-year month, alongside that month's own scorecard rows.
    """
    period = Period.month_to_date(run_date)
    is_last_year = col("indicator") == labels.LAST_YEAR_SALES
    return col("month") == when(
        is_last_year, str(period.year_earlier().first)
    ).otherwise(str(period.first))


def compute_sector_indicators(
    tables: Tables, run_date: DateLike, holidays: Holidays | DataFrame
) -> DataFrame:
    """Compute the sector scorecard for ``run_date``, by issue date and by settlement date."""
    period = Period.month_to_date(run_date)
    daily = daily_sales(tables, address_sectors(tables), period, period.year_earlier())
    return build_sector_scorecard(daily, tables["sector_targets"], run_date, holidays)


def build_sector_scorecard(
    daily: DataFrame,
    raw_targets: DataFrame,
    run_date: DateLike,
    holidays: Holidays | DataFrame,
) -> DataFrame:
    """Build the sector scorecard from daily sales, such as a saved extract or a space-padded query result.

    Ratios are emitted wherever there are sales and are null without a usable target. The grand total
    has a target only if one was entered for it. Prior-year rows use the prior-year month.
    """
    period = Period.month_to_date(run_date)
    period_sales = daily.filter(
        in_periods("day", [period, period.year_earlier()])
    ).withColumns({"month": month_start("day"), "basis": trim("basis")})
    sales = aggregate_with_grand_total(
        period_sales,
        ["month", "basis"],
        round_to_cents(strict_sum("sales")).alias("actual"),
    )
    targets = targets_per_basis(
        _targets_with_working_days(raw_targets, "sector", period, holidays)
    )
    keys = ["month", "sector", "basis"]
    wide = with_pace(_join_actuals_and_targets(sales, targets, keys), "actual")

    is_current_month = col("month") == period.first
    has_current_sales = col("has_actual") & is_current_month
    indicators = [
        Indicator(labels.MONTH_SALES, "actual", has_current_sales),
        Indicator(labels.MONTH_TARGET, "target", col("has_target")),
        Indicator(labels.ATTAINMENT, "attainment", has_current_sales),
        Indicator(labels.EXPECTED_ATTAINMENT, "expected", has_current_sales),
        Indicator(labels.PACE_VARIANCE, "variance", has_current_sales),
        Indicator(labels.LAST_YEAR_SALES, "actual", ~is_current_month),
    ]
    sort_keys = [
        "position",
        col("basis") != labels.ISSUED,
        labels.is_grand_total(),
        asc_nulls_last("sector"),
    ]
    return SECTOR_SCORECARD.conform(
        with_row_id(unpivot_indicators(wide, keys, indicators), sort_keys)
    )


def branch_indicators(
    tables: Tables, run_date: DateLike, holidays: Holidays | DataFrame
) -> DataFrame:
    """Compute the branch scorecard for ``run_date``."""
    daily = net_revenue(
        filter_tables_by_invoice_period(tables, Period.month_to_date(run_date)), "day"
    )
    return build_branch_scorecard(daily, tables["branch_targets"], run_date, holidays)


def build_branch_scorecard(
    daily: DataFrame,
    raw_targets: DataFrame,
    run_date: DateLike,
    holidays: Holidays | DataFrame,
) -> DataFrame:
    """Build the branch scorecard from any extract of daily net revenue.

    Unlike in the sector scorecard, expected attainment is unrounded and emitted for every branch
    with a target, including the head office, whose revenue is not reported.
    """
    period = Period.month_to_date(run_date)
    monthly = daily.filter(period.contains("day")).groupBy(
        month_start("day").alias("month"), "branch_id"
    )
    revenue = monthly.agg(
        round_to_cents(strict_sum("net_revenue")).alias("net_revenue")
    )
    targets = _targets_with_working_days(raw_targets, "branch", period, holidays)
    keys = ["month", "branch_id"]
    wide = with_pace(
        _join_actuals_and_targets(revenue, targets, keys),
        "net_revenue",
        round_expected=False,
    )

    has_actual = col("has_actual")
    has_target = col("has_target")
    indicators = [
        Indicator(labels.NET_REVENUE, "net_revenue", has_actual),
        Indicator(labels.MONTH_TARGET, "target", has_target),
        Indicator(labels.ATTAINMENT, "attainment", has_actual),
        Indicator(labels.EXPECTED_ATTAINMENT, "expected", has_target),
        Indicator(labels.PACE_VARIANCE, "variance", has_actual),
    ]
    numbered = with_row_id(
        unpivot_indicators(wide, keys, indicators),
        ["position", asc_nulls_last("branch_id")],
    )
    return BRANCH_SCORECARD.conform(
        numbered.withColumn(
            "branch", labels.label_codes("branch_id", labels.BRANCH_NAMES)
        )
    )


def _targets_with_working_days(
    raw_targets: DataFrame, kind: str, period: Period, holidays: Holidays | DataFrame
) -> DataFrame:
    """Return monthly targets with per-unit working days. Units without a target have no pace and are omitted."""
    targets = monthly_targets(raw_targets, UNIT_COLUMNS[kind], period).withColumn(
        "day", lit(period.last)
    )
    return with_unit_working_days(targets, kind, holidays, period)


def _join_actuals_and_targets(
    actuals: DataFrame, targets: DataFrame, keys: list[str]
) -> DataFrame:
    """Full outer join actuals and targets, with flags to distinguish an unmatched row from a null amount."""
    return join_null_safe(
        actuals.withColumn("has_actual", lit(True)),
        targets.withColumn("has_target", lit(True)),
        keys,
        "full",
    )
