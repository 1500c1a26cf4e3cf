"""Year-to-date sales and targets per sector.

These figures differ from the sum of the monthly ones: they include only accounts flagged as customers
and deduplicate addresses. ``reconciliations.ytd_monthly_reconciliation`` reports the difference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, when

from salestally import defaults
from salestally.functions import labels
from salestally.functions.dates import month_spine
from salestally.functions.kpis import attainment
from salestally.functions.money import round_to_cents, coalesce_zero, strict_sum
from salestally.functions.rules import DEFAULT_CODES, Codes
from salestally.operators.joins import join_null_safe
from salestally.operators.reports import aggregate_with_grand_total
from salestally.operators.sales import (
    customer_sectors,
    daily_sales,
    issued_sales,
    aggregate_by_sector,
)
from salestally.periods import DateLike, Period, as_date
from salestally.sinks.table import TableLayout
from salestally.sources.tables import SourceTables, Tables

YTD_REPORT = TableLayout(
    "ytd_report",
    "sector string, basis string, indicator string, value double",
    keys=("sector", "basis"),
    labels=("sector", "basis", "indicator"),
)
CUMULATIVE_TARGETS = TableLayout(
    "cumulative_targets",
    "sector string, target double",
    ("sector",),
    labels=("sector",),
)


def ytd_report(
    spark: SparkSession,
    source_dir: str,
    first_day: DateLike = defaults.YTD_FIRST_DAY,
    last_day: DateLike = defaults.YTD_LAST_DAY,
    codes: Codes = DEFAULT_CODES,
) -> DataFrame:
    """Return a period's sales to flagged customers by sector, with a grand total, for both date bases."""
    return build_ytd_report(
        SourceTables(spark, source_dir, codes), Period.between(first_day, last_day)
    )


def build_ytd_report(tables: Tables, period: Period) -> DataFrame:
    """Build the year-to-date report from the given tables."""
    return aggregate_period_sales(daily_sales(tables, customer_sectors(tables), period))


def aggregate_period_sales(daily_totals: DataFrame) -> DataFrame:
    """Aggregate daily sales, from the source tables or a snapshot, into the year-to-date report."""
    totals = aggregate_with_grand_total(
        daily_totals, ["basis"], round_to_cents(strict_sum("sales")).alias("value")
    )
    return YTD_REPORT.conform(totals.withColumn("indicator", lit(labels.YTD_SALES)))


def cumulative_targets(
    spark: SparkSession,
    source_dir: str,
    last_month: DateLike = defaults.YTD_LAST_DAY,
    targets_dir: str | None = None,
) -> DataFrame:
    """Sum each sector's targets from 1 January through the first day of the cut-off month."""
    return build_cumulative_targets(
        SourceTables(spark, source_dir, targets_dir=targets_dir), last_month
    )


def build_cumulative_targets(tables: Tables, last_month: DateLike) -> DataFrame:
    """Build the cumulative targets from the given tables."""
    period = Period.year_to_date(as_date(last_month).replace(day=1))
    targets = tables["sector_targets"].filter(period.contains("target_date"))
    return CUMULATIVE_TARGETS.conform(
        targets.groupBy("sector").agg(strict_sum("target").alias("target"))
    )


def ytd_sales_snapshot(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    first_day: DateLike = defaults.YTD_FIRST_DAY,
    last_day: DateLike = defaults.YTD_LAST_DAY,
    codes: Codes = DEFAULT_CODES,
) -> DataFrame:
    """Write a period's daily sales snapshot, overwriting any existing one, and read it back."""
    tables = SourceTables(spark, source_dir, codes)
    period = Period.between(first_day, last_day)
    return (
        _get_snapshot_layout(period)
        .at(spark, output_dir)
        .replace(daily_sales(tables, customer_sectors(tables), period))
        .read()
    )


def load_ytd_snapshot(
    spark: SparkSession, output_dir: str, first_day: DateLike, last_day: DateLike
) -> DataFrame:
    """Read a period's daily sales snapshot without accessing the source tables."""
    table = _get_snapshot_layout(Period.between(first_day, last_day)).at(
        spark, output_dir
    )
    if not table.exists():
        raise FileNotFoundError(f"{output_dir} holds no {table.layout.name}.")
    return table.read()


def ytd_attainment(
    spark: SparkSession,
    source_dir: str,
    year: int = defaults.YTD_LAST_DAY.year,
    codes: Codes = DEFAULT_CODES,
    targets_dir: str | None = None,
) -> DataFrame:
    """Compare year-to-date issued sales with year-to-date targets for each month and sector."""
    tables = SourceTables(spark, source_dir, codes, targets_dir)
    period = Period.year(year)
    monthly_totals = aggregate_by_sector(
        issued_sales(tables, period), customer_sectors(tables), ["month"]
    )
    sales = (
        aggregate_with_grand_total(
            monthly_totals, ["month"], F.sum("sales").alias("sales")
        )
        .select(
            "sector",
            "sales",
            col("month").alias("sold_in"),
            month_spine(year).alias("month"),
        )
        .groupBy("month", "sector")
        .agg(F.sum(when(col("sold_in") <= col("month"), col("sales"))).alias("sales"))
    )
    is_ytd = col("target_date") <= col("month")
    no_null_targets = ~bool_or(is_ytd & col("target").isNull())
    targets = (
        tables["sector_targets"]
        .filter(period.contains("target_date"))
        .withColumn("month", month_spine(year))
        .groupBy("month", "sector")
        .agg(
            round_to_cents(
                when(no_null_targets, F.sum(when(is_ytd, col("target"))))
            ).alias("target_ytd")
        )
        .withColumn("has_target", lit(True))
    )
    return (
        join_null_safe(sales, targets, ["month", "sector"], "full")
        .filter(col("has_target") | ~labels.is_grand_total())
        .select(
            "month",
            "sector",
            round_to_cents(coalesce_zero("sales")).alias("sales_ytd"),
            "target_ytd",
        )
        .withColumn("attainment", attainment("sales_ytd", "target_ytd"))
    )


def _get_snapshot_layout(period: Period) -> TableLayout:
    schema = "day date, sector string, basis string, sales decimal(38,6)"
    return TableLayout(
        f"ytd_sales_{period.first}_{period.last}",
        schema,
        keys=("day", "sector", "basis"),
    )
