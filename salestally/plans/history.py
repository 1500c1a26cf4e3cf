"""Backfill the history tables with month-end metrics for multiple months in one pass."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import first, month, year

from salestally import defaults
from salestally.functions.dates import month_start
from salestally.functions.kpis import attainment
from salestally.functions.money import round_to_cents, growth_rate, strict_sum
from salestally.functions.rules import DEFAULT_CODES, Codes
from salestally.operators.invoices import net_revenue
from salestally.operators.reports import aggregate_with_grand_total
from salestally.operators.sales import address_sectors, daily_sales
from salestally.operators.targets import with_targets
from salestally.periods import DateLike, Period
from salestally.sinks.table import TableLayout
from salestally.sources.tables import SourceTables

SECTOR_HISTORY = TableLayout(
    "sector_history",
    "month date, sector string, basis string, sales decimal(18,2), target decimal(18,2), attainment double, "
    "last_year decimal(18,2), growth double",
    keys=("month", "sector", "basis"),
    labels=("sector", "basis"),
)
BRANCH_HISTORY = TableLayout(
    "branch_history",
    "month date, branch_id bigint, net_revenue decimal(18,2), target decimal(18,2), attainment double",
    keys=("month", "branch_id"),
)


def sector_scorecard_backfill(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    first_month: DateLike = date(defaults.REPORT_YEAR, 1, 1),
    last_month: DateLike = date(defaults.REPORT_YEAR, 12, 1),
    codes: Codes = DEFAULT_CODES,
    targets_dir: str | None = None,
) -> DataFrame:
    """Upsert each sector's month-end sales, attainment and year-over-year growth for a range of months."""
    tables = SourceTables(spark, source_dir, codes, targets_dir)
    period = Period.between(first_month, last_month).whole_months()
    daily = daily_sales(
        tables, address_sectors(tables), period, period.year_earlier().whole_months()
    )
    monthly = aggregate_with_grand_total(
        daily.withColumn("month", month_start("day")),
        ["month", "basis"],
        round_to_cents(strict_sum("sales")).alias("sales"),
    )
    prior_year_window = (
        Window.partitionBy("sector", "basis", month("month"))
        .orderBy(year("month"))
        .rangeBetween(-1, -1)
    )
    yoy_sales = monthly.withColumn(
        "last_year", first("sales").over(prior_year_window)
    ).filter(period.contains("month"))
    history_rows = with_targets(
        yoy_sales, tables["sector_targets"], "sector"
    ).withColumns(
        {
            "attainment": attainment("sales", "target"),
            "growth": growth_rate("sales", "last_year"),
        }
    )
    return SECTOR_HISTORY.at(spark, output_dir).upsert(history_rows).read()


def branch_scorecard_backfill(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    codes: Codes = DEFAULT_CODES,
    targets_dir: str | None = None,
) -> DataFrame:
    """Upsert each branch's month-end net revenue, target and attainment for every month with invoices."""
    tables = SourceTables(spark, source_dir, codes, targets_dir)
    revenue = with_targets(
        net_revenue(tables, "month"), tables["branch_targets"], "branch_id"
    )
    history_rows = revenue.withColumn("attainment", attainment("net_revenue", "target"))
    return BRANCH_HISTORY.at(spark, output_dir).upsert(history_rows).read()
