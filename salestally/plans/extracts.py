"""Detail extracts for tracing published scorecard metrics back to their source data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_sub, dayofmonth, last_day

from salestally import defaults
from salestally.functions import rules
from salestally.functions.dates import Holidays, date_spine, month_start, shift_years
from salestally.functions.money import cast_exact_amount, line_amount
from salestally.operators.calendars import get_unit_holidays
from salestally.operators.invoices import (
    GROUP_KEY,
    filter_tables_by_invoice_period,
    invoice_groups,
    with_invoice_net,
)
from salestally.operators.joins import salted_join
from salestally.operators.reports import with_working_days
from salestally.operators.sales import (
    ADDRESS_KEY,
    address_sectors,
    daily_sales,
    sales_by_date_basis,
    filter_tables_by_orders,
)
from salestally.periods import DateLike, Period
from salestally.plans.holidays import resolve_holidays
from salestally.session import checkpoint
from salestally.sources.tables import SourceTables


def sector_sales_extract(
    spark: SparkSession, source_dir: str, run_date: DateLike = defaults.RUN_DATE
) -> DataFrame:
    """Return exact daily sales per sector and basis for the month to date and the full month a year earlier."""
    tables = SourceTables(spark, source_dir)
    period = Period.month_to_date(run_date)
    return daily_sales(
        tables, address_sectors(tables), period, period.year_earlier().whole_months()
    )


def sector_order_extract(
    spark: SparkSession, source_dir: str, run_date: DateLike = defaults.RUN_DATE
) -> DataFrame:
    """Return month-to-date orders per sector and basis; ``sales`` is ``amount`` times address ``copies``."""
    tables = SourceTables(spark, source_dir)
    sales = sales_by_date_basis(
        tables, Period.month_to_date(run_date), keep_unpriced=True
    )
    order_cols = ["order_id", "basis", "day", *ADDRESS_KEY, "line_count", "amount"]
    sector_orders = salted_join(
        checkpoint(sales.select(*order_cols)), address_sectors(tables), ADDRESS_KEY
    )
    return sector_orders.select(
        "sector",
        *order_cols,
        "copies",
        cast_exact_amount(col("amount") * col("copies")).alias("sales"),
    )


def order_day_book(
    spark: SparkSession, source_dir: str, run_date: DateLike = defaults.RUN_DATE
) -> DataFrame:
    """Return the lines of orders issued the day before ``run_date``, with their customer and an ``is_sale`` flag.

    Identical lines are aggregated into one row with their ``line_count`` and total ``amount``.
    """
    yesterday = Period.month_to_date(run_date).last
    tables = filter_tables_by_orders(
        SourceTables(spark, source_dir), col("issue_date") == yesterday
    )
    line_key = ["order_id", "fiscal_code", "unit_price", "quantity"]
    agg_exprs = count("*").alias("line_count"), cast_exact_amount(
        F.sum(line_amount())
    ).alias("amount")
    lines = checkpoint(tables["order_lines"].groupBy(*line_key).agg(*agg_exprs))
    is_sale = ~rules.fails_rule(rules.is_valid_order() & rules.is_sale_code())
    return (
        salted_join(lines, tables["sales_orders"], ["order_id"])
        .join(tables["fiscal_codes"], "fiscal_code", "left")
        .select(
            *line_key,
            "line_count",
            "amount",
            *ADDRESS_KEY,
            "status",
            is_sale.alias("is_sale"),
        )
    )


def invoice_net_extract(
    spark: SparkSession, source_dir: str, run_date: DateLike = defaults.RUN_DATE
) -> DataFrame:
    """Return month-to-date goods, freight, gross and net revenue per invoice line group."""
    tables = filter_tables_by_invoice_period(
        SourceTables(spark, source_dir), Period.month_to_date(run_date)
    )
    line_groups = with_invoice_net(invoice_groups(tables))
    return line_groups.select(
        *GROUP_KEY, "customer_id", "issue_date", "goods", "freight", "gross", "net"
    )


def working_day_calendar(
    spark: SparkSession,
    source_dir: str,
    holidays: Holidays = defaults.HOLIDAYS,
    holidays_dir: str | None = None,
    kind: str = "sector",
    unit: str | None = None,
) -> DataFrame:
    """Return the reporting month and its total and elapsed working days for each run date in the order date range.

    If ``holidays_dir`` is set, its holiday table is used, for one ``unit`` or all units of the given ``kind``.
    """
    holidays = get_unit_holidays(
        resolve_holidays(holidays, spark, holidays_dir), kind, unit
    )
    orders = SourceTables(spark, source_dir)["sales_orders"]
    date_range = orders.agg(
        F.min("issue_date").alias("first"), F.max("issue_date").alias("last")
    )
    through_date = date_sub("run_date", 1)
    run_dates = date_range.select(
        date_spine(col("first"), col("last")).alias("run_date")
    ).withColumns(
        {
            "through_date": through_date,
            "month": month_start(through_date),
            "month_end": last_day(through_date),
            "days_in_month": dayofmonth(last_day(through_date)),
        }
    )
    return with_working_days(run_dates, "through_date", holidays).withColumn(
        "prior_year_date", shift_years(through_date, -1)
    )
