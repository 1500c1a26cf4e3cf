"""Sector and branch progress against targets, within a month and across a year.

Sales are first aggregated to one row per unit and day or month, so downstream row counts depend
on the calendar rather than on order volume. As in the scorecards, the holiday table in
``holidays_dir`` overrides ``holidays`` and provides unit-specific working days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    greatest,
    isnull,
    lag,
    last_day,
    least,
    lit,
    rank,
    row_number,
    when,
)

from salestally import defaults
from salestally.functions.dates import Holidays, date_spine, month_spine
from salestally.functions.kpis import attainment
from salestally.functions.labels import is_grand_total
from salestally.functions.money import round_to_cents, safe_divide, coalesce_zero
from salestally.functions.rules import is_unreported_branch
from salestally.operators.calendars import with_unit_working_days
from salestally.operators.invoices import filter_tables_by_invoice_period, net_revenue
from salestally.operators.joins import join_null_safe
from salestally.operators.reports import aggregate_with_grand_total, with_pace
from salestally.operators.sales import (
    address_sectors,
    issued_sector_sales,
    sales_by_date_basis,
    aggregate_by_sector,
)
from salestally.operators.targets import (
    is_target_month,
    monthly_targets,
    targets_per_basis,
)
from salestally.periods import DateLike, Period
from salestally.plans.holidays import resolve_holidays_for_year
from salestally.sources.tables import SourceTables, Tables


def sector_pace_history(
    spark: SparkSession,
    source_dir: str,
    year: int = defaults.REPORT_YEAR,
    holidays: Holidays = defaults.HOLIDAYS,
    holidays_dir: str | None = None,
) -> DataFrame:
    """Compare each sector's month-to-date issued sales with its working-day pace for every day of a year."""
    tables = SourceTables(spark, source_dir)
    period = Period.year(year)
    daily = aggregate_with_grand_total(
        issued_sector_sales(tables, ["day"], period),
        ["day"],
        F.sum("sales").alias("sales"),
    )
    targets = monthly_targets(tables["sector_targets"], "sector", period).filter(
        col("target") != 0
    )
    calendar = resolve_holidays_for_year(year, spark, holidays, holidays_dir)
    mtd_sales = _month_to_date(targets, daily, calendar, period).withColumn(
        "sales", round_to_cents("sales")
    )
    return with_pace(mtd_sales, "sales").select(
        "day", "sector", "sales", "target", "attainment", "expected", "variance"
    )


def branch_pace_history(
    spark: SparkSession,
    source_dir: str,
    year: int = defaults.REPORT_YEAR,
    holidays: Holidays = defaults.HOLIDAYS,
    holidays_dir: str | None = None,
) -> DataFrame:
    """Compare each branch's month-to-date net revenue with its working-day pace for every day of a year.

    As in the scorecard, a null amount propagates from that day to the end of the month.
    """
    period = Period.year(year)
    tables = filter_tables_by_invoice_period(SourceTables(spark, source_dir), period)
    daily = net_revenue(tables, "day").withColumn("is_blank", isnull("net_revenue"))
    mtd_window = Window.partitionBy("month", "branch_id").orderBy("day")
    mtd_revenue = when(
        count_if("is_blank").over(mtd_window) == 0,
        round_to_cents(coalesce_zero(F.sum("net_revenue").over(mtd_window))),
    )
    return (
        monthly_targets(tables["branch_targets"], "branch_id", period)
        .filter((col("target") != 0) & ~is_unreported_branch())
        .withColumn("day", date_spine(col("month"), last_day("month")))
        .transform(
            with_unit_working_days,
            "branch",
            resolve_holidays_for_year(year, spark, holidays, holidays_dir),
            period,
        )
        .join(daily, ["day", "branch_id"], "left")
        .withColumn("net_revenue", mtd_revenue)
        .transform(with_pace, "net_revenue")
        .select(
            "day",
            "branch_id",
            "net_revenue",
            "target",
            "attainment",
            "expected",
            "variance",
        )
    )


def behind_pace_streaks(
    spark: SparkSession,
    source_dir: str,
    year: int = defaults.REPORT_YEAR,
    holidays: Holidays = defaults.HOLIDAYS,
    holidays_dir: str | None = None,
) -> DataFrame:
    """Find streaks of consecutive working days within a month on which a sector was behind its target pace."""
    tables = SourceTables(spark, source_dir)
    period = Period.year(year)
    targets = _positive_targets(tables, period)
    daily = issued_sector_sales(tables, ["day"], period)
    mtd_sales = _month_to_date(
        targets,
        daily,
        resolve_holidays_for_year(year, spark, holidays, holidays_dir),
        period,
    )
    is_behind_pace = col("sales") * col("working_days") < col("target") * col(
        "elapsed_days"
    )
    # Gaps and islands: this difference is constant across consecutive working days and unique to each streak.
    streak_id = col("elapsed_days") - row_number().over(
        Window.partitionBy("month", "sector").orderBy("day")
    )
    return (
        mtd_sales.filter(col("is_working") & is_behind_pace)
        .withColumn("streak", streak_id)
        .groupBy("month", "sector", "streak")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            count("*").cast("int").alias("working_days"),
        )
        .drop("month", "streak")
    )


def required_daily_sales(
    spark: SparkSession,
    source_dir: str,
    run_date: DateLike = defaults.RUN_DATE,
    holidays: Holidays = defaults.HOLIDAYS,
    holidays_dir: str | None = None,
) -> DataFrame:
    """Compute each sector's required sales per remaining working day and its month-end run-rate projection.

    ``required_per_day`` is null if no working days remain; ``projected`` is null if none have elapsed.
    """
    tables = SourceTables(spark, source_dir)
    period = Period.month_to_date(run_date)
    by_sector = aggregate_by_sector(
        sales_by_date_basis(tables, period), address_sectors(tables), ["basis"]
    )
    sales = aggregate_with_grand_total(
        by_sector, ["basis"], F.sum("sales").alias("sales")
    )
    calendar = resolve_holidays_for_year(
        period.last.year, spark, holidays, holidays_dir
    )
    targets = (
        monthly_targets(tables["sector_targets"], "sector", period)
        .filter(col("target") > 0)
        .withColumn("day", lit(period.last))
        .transform(with_unit_working_days, "sector", calendar, period)
        .transform(targets_per_basis)
    )
    sales_vs_target = (
        join_null_safe(targets, sales, ["sector", "basis"], "left")
        .withColumn("sales", round_to_cents(coalesce_zero("sales")))
        .withColumn(
            "gap", round_to_cents(greatest(col("target") - col("sales"), lit(0)))
        )
    )
    working_days = col("working_days")
    elapsed_days = col("elapsed_days")
    return sales_vs_target.select(
        "sector",
        "basis",
        "sales",
        "target",
        "gap",
        round_to_cents(safe_divide("gap", working_days - elapsed_days, 2)).alias(
            "required_per_day"
        ),
        round_to_cents(safe_divide(col("sales") * working_days, elapsed_days, 2)).alias(
            "projected"
        ),
    )


def sector_attainment_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank sectors by attainment within each month and report the day each first reached its target."""
    tables = SourceTables(spark, source_dir)
    keys = ["month", "sector"]
    daily = join_null_safe(
        _positive_targets(tables),
        issued_sector_sales(tables, ["month", "day"]),
        keys,
        "left",
    )
    return (
        daily.withColumn(
            "so_far", F.sum("sales").over(Window.partitionBy(*keys).orderBy("day"))
        )
        .groupBy(*keys, "target")
        .agg(
            attainment(round_to_cents(coalesce_zero(F.sum("sales"))), "target").alias(
                "attainment"
            ),
            F.min(when(col("so_far") >= col("target"), col("day"))).alias("reached_on"),
        )
        .withColumn(
            "place",
            rank().over(Window.partitionBy("month").orderBy(desc("attainment"))),
        )
        .select(*keys, "attainment", "place", "reached_on")
    )


def target_shortfall_carryover(
    spark: SparkSession, source_dir: str, year: int = defaults.REPORT_YEAR
) -> DataFrame:
    """Carry each sector's target shortfall forward. A surplus offsets past shortfalls but does not carry over.

    The carryover equals the cumulative shortfall minus its running minimum (capped at zero), which
    replaces the month-by-month recursion with two window aggregates.
    """
    tables = SourceTables(spark, source_dir)
    period = Period.year(year)
    targets = (
        tables["sector_targets"]
        .filter(is_target_month() & period.contains("target_date") & ~is_grand_total())
        .withColumn("month", month_spine(year))
        .groupBy("month", "sector")
        .agg(
            F.sum(when(col("target_date") == col("month"), col("target"))).alias(
                "target"
            )
        )
    )
    monthly = join_null_safe(
        targets,
        issued_sector_sales(tables, ["month"], period),
        ["month", "sector"],
        "left",
    )
    ytd_window = Window.partitionBy("sector").orderBy("month")
    return (
        monthly.withColumns(
            {
                "target": round_to_cents(coalesce_zero("target")),
                "sales": round_to_cents(coalesce_zero("sales")),
            }
        )
        .withColumn("shortfall", F.sum(col("target") - col("sales")).over(ytd_window))
        .withColumn(
            "carried_out",
            round_to_cents(
                col("shortfall") - least(F.min("shortfall").over(ytd_window), lit(0))
            ),
        )
        .withColumn("carried_in", coalesce_zero(lag("carried_out").over(ytd_window)))
        .select("month", "sector", "target", "sales", "carried_in", "carried_out")
    )


def _positive_targets(tables: Tables, *periods: Period) -> DataFrame:
    targets = monthly_targets(tables["sector_targets"], "sector", *periods)
    return targets.filter((col("target") > 0) & ~is_grand_total())


def _month_to_date(
    targets: DataFrame, daily: DataFrame, holidays: Holidays | DataFrame, period: Period
) -> DataFrame:
    """Expand each monthly target to one row per day, with working days and unrounded month-to-date ``sales``."""
    spine = targets.withColumn("day", date_spine(col("month"), last_day("month")))
    mtd_sales = coalesce_zero(
        F.sum("sales").over(Window.partitionBy("month", "sector").orderBy("day"))
    )
    target_calendar = with_unit_working_days(spine, "sector", holidays, period)
    return join_null_safe(target_calendar, daily, ["day", "sector"], "left").withColumn(
        "sales", mtd_sales
    )
