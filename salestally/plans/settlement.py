"""Reports on the open order backlog and the lag between issue and settlement dates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    greatest,
    inline,
    least,
    lit,
    struct,
)

from salestally import defaults
from salestally.functions import rules
from salestally.functions.dates import Holidays, month_start, working_days_between
from salestally.functions.money import ratio
from salestally.operators.calendars import get_unit_holidays
from salestally.operators.sales import address_sectors, order_sales, aggregate_by_sector
from salestally.operators.series import (
    exact_percentile,
    fill_missing_days,
    with_cumulative_frequency,
)
from salestally.periods import Period
from salestally.plans.holidays import resolve_holidays_for_year
from salestally.sources.tables import SourceTables


def order_backlog_daily(
    spark: SparkSession,
    source_dir: str,
    year: int = defaults.REPORT_YEAR,
    overdue_after: int = 30,
) -> DataFrame:
    """Compute each sector's end-of-day open orders and those issued more than ``overdue_after`` days earlier.

    To avoid exploding orders into one row per open day, each emits a delta when it is issued,
    becomes overdue and is settled. A running sum of the deltas gives the balances.
    """
    tables = SourceTables(spark, source_dir)
    period = Period.year(year)
    issue_date = col("issue_date")
    settle_date = col("settle_date")
    is_open_in_period = (issue_date <= period.last) & (
        settle_date.isNull()
        | ((settle_date > issue_date) & (settle_date > period.first))
    )
    cohorts = aggregate_by_sector(
        order_sales(tables, is_open_in_period),
        address_sectors(tables),
        ["issue_date", "settle_date"],
    )

    def build_event(day: Column, open_delta: int, overdue_delta: int) -> Column:
        return struct(
            day.alias("day"),
            lit(open_delta).alias("open"),
            lit(overdue_delta).alias("overdue"),
        )

    # For an order settled on time, both overdue deltas fall on the settlement date and cancel out.
    overdue_date = least(date_add(issue_date, overdue_after + 1), settle_date)
    events = array(
        build_event(issue_date, 1, 0),
        build_event(overdue_date, 0, 1),
        build_event(settle_date, -1, -1),
    )
    balance_deltas = {
        f"{state}_{name}": col(state) * col(measure)
        for state in ("open", "overdue")
        for name, measure in (("orders", "order_count"), ("sales", "sales"))
    }
    daily_deltas = (
        cohorts.select("*", inline(events))
        .filter(col("day") <= period.last)
        .groupBy("sector", greatest("day", lit(period.first)).alias("day"))
        .agg(*(F.sum(delta).alias(name) for name, delta in balance_deltas.items()))
    )
    cumulative_window = Window.partitionBy("sector").orderBy("day")
    return (
        fill_missing_days(daily_deltas, ["sector"], period)
        .select(
            "day",
            "sector",
            *(
                F.sum(name).over(cumulative_window).alias(name)
                for name in balance_deltas
            ),
        )
        .filter(col("open_orders") > 0)
    )


def issue_to_settlement_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Break down each sector's sales by issue month and settlement month. A null month indicates a missing date."""
    tables = SourceTables(spark, source_dir)
    month_columns = {
        "issue_month": month_start("issue_date"),
        "settle_month": month_start("settle_date"),
    }
    matrix = aggregate_by_sector(
        order_sales(tables).withColumns(month_columns),
        address_sectors(tables),
        list(month_columns),
    )
    return matrix.withColumn(
        "issued", F.sum("sales").over(Window.partitionBy("sector", "issue_month"))
    ).select(
        "sector",
        *month_columns,
        "order_count",
        "sales",
        ratio("sales", "issued").alias("share"),
    )


def settlement_working_days(
    spark: SparkSession,
    source_dir: str,
    year: int = defaults.REPORT_YEAR,
    holidays: Holidays = defaults.HOLIDAYS,
    holidays_dir: str | None = None,
) -> DataFrame:
    """Summarize the issue-to-settlement lag in working days, per month and financial flag.

    Percentiles are exact and computed from a histogram of lags, which avoids sorting the orders.
    If ``holidays_dir`` is given, the holidays in that table that apply to all sectors are used.
    """
    holidays = get_unit_holidays(
        resolve_holidays_for_year(year, spark, holidays, holidays_dir), "sector"
    )
    orders = SourceTables(spark, source_dir)["sales_orders"].filter(
        rules.is_valid_order()
    )
    keys = ["month", "fin_flag"]
    histogram = (
        orders.filter(
            Period.year(year).contains("issue_date")
            & (col("settle_date") >= col("issue_date"))
        )
        .groupBy("fin_flag", "issue_date", "settle_date")
        .count()
        .withColumn("month", month_start("issue_date"))
        .withColumn("wait", working_days_between("issue_date", "settle_date", holidays))
        .groupBy(*keys, "wait")
        .agg(F.sum("count").alias("orders"))
    )
    return (
        with_cumulative_frequency(histogram, keys, "wait", "orders")
        .groupBy(*keys)
        .agg(
            F.sum("orders").alias("order_count"),
            (F.sum(col("wait") * col("orders")) / F.sum("orders")).alias("mean_days"),
            exact_percentile("wait", "orders", 50).alias("median_days"),
            exact_percentile("wait", "orders", 90).alias("p90_days"),
            F.max("wait").alias("max_days"),
        )
    )
