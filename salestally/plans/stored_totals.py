"""Persisted aggregates that are updated incrementally instead of fully rebuilt."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from salestally.functions import rules
from salestally.functions.dates import start_of_day
from salestally.functions.labels import BASES, ISSUED
from salestally.operators.sales import (
    address_sectors,
    explode_date_basis,
    aggregate_order_amounts,
    order_sales,
    aggregate_by_sector,
)
from salestally.operators.sieves import prefilter_by_keys
from salestally.periods import DateLike, Period, as_date
from salestally.sinks.partitions import by_id_block, by_month
from salestally.sinks.table import TableLayout
from salestally.sources.tables import SourceTables

ORDER_TOTALS = TableLayout(
    "order_totals",
    "order_id bigint, settle_date date, amount decimal(38,6), batch_no int",
    keys=("order_id",),
    partitioning=by_id_block("order_id"),
)
CUSTOMER_ORDER_COUNTS = TableLayout(
    "customer_order_counts",
    "month date, customer_id bigint, basis string, order_count bigint, batch_no int",
    keys=("month", "customer_id", "basis"),
    partitioning=by_month("month"),
)
DAILY_SALES = TableLayout(
    "daily_sales",
    "day date, sector string, sales decimal(38,6), order_count bigint, last_load int",
    keys=("day", "sector"),
)


def entered_between(first_day: DateLike | None, before_day: DateLike | None) -> Column:
    """Return a predicate for ``recorded_at`` in ``[first_day, before_day)``. A None bound is unbounded."""
    lower_bound = (
        lit(True)
        if first_day is None
        else col("recorded_at") >= start_of_day(as_date(first_day))
    )
    return (
        lower_bound
        if before_day is None
        else lower_bound & (col("recorded_at") < start_of_day(as_date(before_day)))
    )


def upsert_order_totals(
    orders: DataFrame, lines: DataFrame, output_dir: str, batch_no: int
) -> DataFrame:
    """Upsert the settlement date and amount for a batch of orders and return the full table."""
    amounts = aggregate_order_amounts(prefilter_by_keys(lines, orders, "order_id"))
    batch = orders.join(amounts, "order_id", "left").withColumn(
        "batch_no", lit(batch_no)
    )
    return ORDER_TOTALS.at(orders.sparkSession, output_dir).upsert(batch).read()


def refresh_order_totals(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    since: DateLike,
    batch_no: int,
) -> DataFrame:
    """Upsert totals for the orders entered or settled on or after ``since``."""
    tables = SourceTables(spark, source_dir, needs=["sales_orders.recorded_at"])
    changed_orders = tables["sales_orders"].filter(
        entered_between(since, None) | (col("settle_date") >= as_date(since))
    )
    return upsert_order_totals(
        changed_orders, tables["order_lines"], output_dir, batch_no
    )


def customer_order_counts(orders: DataFrame, batch_no: int) -> DataFrame:
    """Count orders per month, customer and basis, and tag the rows with the batch number."""
    counts = (
        explode_date_basis(orders)
        .groupBy(*CUSTOMER_ORDER_COUNTS.keys)
        .agg(count("*").alias("order_count"))
    )
    return counts.withColumn("batch_no", lit(batch_no))


def restate_order_counts(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    month: DateLike,
    batch_no: int,
    basis: str = ISSUED,
) -> DataFrame:
    """Recompute valid order counts for one month and basis, deleting stale rows in that scope only."""
    period = Period.between(month, month).whole_months()
    orders = SourceTables(spark, source_dir)["sales_orders"].filter(
        rules.is_valid_order()
    )
    scope = (col("month") == period.first) & (col("basis") == basis)
    batch = customer_order_counts(
        orders.filter(period.contains(BASES[basis])), batch_no
    ).filter(scope)
    return CUSTOMER_ORDER_COUNTS.at(spark, output_dir).upsert(batch, scope).read()


def apply_sales_load(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    load_no: int,
    entered_from: DateLike | None = None,
    entered_before: DateLike | None = None,
) -> DataFrame:
    """Add the orders entered in a date range to the daily sector sales table and return the table.

    Backdated orders update the totals for their issue date. Loads are numbered from 1 and must
    not overlap. Reapplying a load is a no-op, and skipping one raises ``ValueError``.
    """
    table = DAILY_SALES.at(spark, output_dir)
    next_load = (table.current().last_batch or 0) + 1
    if load_no > next_load:
        raise ValueError(f"Load {load_no} cannot be applied before load {next_load}.")
    required_columns = (
        ["sales_orders.recorded_at"] if entered_from or entered_before else []
    )
    tables = SourceTables(spark, source_dir, needs=required_columns)
    sales = order_sales(
        tables,
        entered_between(entered_from, entered_before) & col("issue_date").isNotNull(),
    )
    batch = aggregate_by_sector(
        sales.withColumnRenamed("issue_date", "day"), address_sectors(tables), ["day"]
    )
    return table.accumulate(
        batch.withColumn("last_load", lit(load_no)), load_no, _merge_daily_sales
    ).read()


def _merge_daily_sales(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*DAILY_SALES.keys).agg(
        F.sum("sales").alias("sales"),
        F.sum("order_count").alias("order_count"),
        F.max("last_load").alias("last_load"),
    )
