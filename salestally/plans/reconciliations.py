"""Reconciliation reports that explain discrepancies between related metrics."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, isnotnull, when

from salestally import defaults
from salestally.functions import rules
from salestally.functions.dates import to_local_date, month_start
from salestally.functions.money import (
    round_to_cents,
    cast_exact_amount,
    is_priced,
    line_amount,
    coalesce_zero,
    ratio,
)
from salestally.operators.invoices import (
    INVOICE_KEY,
    TAX_COLUMNS,
    aggregate_invoices,
    tax_total,
)
from salestally.operators.sales import (
    ADDRESS_KEY,
    address_sectors,
    aggregate_by_address,
    issued_sales,
    order_sales,
    filter_sale_lines,
    sales_by_date_basis,
    aggregate_by_sector,
)
from salestally.periods import DateLike, Period
from salestally.sources.tables import SourceTables


def ytd_monthly_reconciliation(
    spark: SparkSession,
    source_dir: str,
    first_day: DateLike = defaults.YTD_FIRST_DAY,
    last_day: DateLike = defaults.YTD_LAST_DAY,
) -> DataFrame:
    """Reconcile monthly report sales to year-to-date sales, which exclude unflagged accounts and duplicate addresses."""
    tables = SourceTables(spark, source_dir)
    sales = aggregate_by_address(
        sales_by_date_basis(tables, Period.between(first_day, last_day)), ["basis"]
    )
    sectors = address_sectors(tables).join(tables["customers"], "customer_id", "left")
    amount = col("amount")
    copies = col("copies")
    is_customer = rules.is_customer()
    components = {
        "monthly_rule": amount * copies,
        "unflagged": when(rules.fails_rule(is_customer), amount * copies),
        "repeated_address": when(is_customer, amount * (copies - 1)),
        "ytd_rule": when(is_customer, amount),
    }
    aggregations = (
        cast_exact_amount(coalesce_zero(F.sum(expr))).alias(name)
        for name, expr in components.items()
    )
    return (
        sales.join(sectors, ADDRESS_KEY).groupBy("sector", "basis").agg(*aggregations)
    )


def late_entry_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each sector's sales at month-end close with the restated total, including backdated orders."""
    tables = SourceTables(spark, source_dir, needs=["sales_orders.recorded_at"])
    entry_date = to_local_date("recorded_at")
    delay_if_late = when(entry_date > F.last_day("day"), datediff(entry_date, "day"))
    sales = issued_sales(tables).withColumn("delay", delay_if_late)
    is_on_time = col("delay").isNull()
    return (
        aggregate_by_sector(sales, address_sectors(tables), ["month", "delay"])
        .groupBy("month", "sector")
        .agg(
            cast_exact_amount(
                coalesce_zero(F.sum(when(is_on_time, col("sales"))))
            ).alias("sales_at_close"),
            cast_exact_amount(F.sum("sales")).alias("final_sales"),
            coalesce_zero(F.sum(when(~is_on_time, col("order_count")))).alias(
                "late_orders"
            ),
            F.max("delay").alias("max_delay_days"),
        )
    )


def ordered_vs_invoiced(
    spark: SparkSession, source_dir: str, tolerance: Decimal = Decimal("1.00")
) -> DataFrame:
    """Return the customer-months where settled orders and invoiced goods differ by more than ``tolerance``."""
    tables = SourceTables(spark, source_dir)
    has_customer = col("customer_id").isNotNull()
    ordered = (
        order_sales(tables)
        .filter(has_customer & col("settle_date").isNotNull())
        .select(
            month_start("settle_date").alias("month"),
            "customer_id",
            col("amount").alias("ordered"),
        )
    )
    invoices = tables["invoices"].filter(
        rules.is_valid_invoice() & has_customer & col("issue_date").isNotNull()
    )
    invoiced = (
        filter_sale_lines(tables["invoice_lines"], tables)
        .filter(is_priced())
        .groupBy(*INVOICE_KEY)
        .agg(F.sum(line_amount()).alias("invoiced"))
        .join(invoices, INVOICE_KEY)
        .select(month_start("issue_date").alias("month"), "customer_id", "invoiced")
    )
    return (
        ordered.unionByName(invoiced, allowMissingColumns=True)
        .groupBy("month", "customer_id")
        .agg(
            *(
                round_to_cents(coalesce_zero(F.sum(name))).alias(name)
                for name in ("ordered", "invoiced")
            )
        )
        .withColumn("difference", round_to_cents(col("ordered") - col("invoiced")))
        .filter(F.abs("difference") > tolerance)
    )


def branch_tax_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Break down monthly branch net revenue into goods, freight and taxes, excluding line groups with a null net."""
    components = {
        "goods": col("goods"),
        "freight": col("freight"),
        **{tax: tax_total(tax) for tax in TAX_COLUMNS},
    }
    measures = {**components, "net": col("net")}
    aggregations = (
        F.sum(when(isnotnull("net"), amount)).alias(name)
        for name, amount in measures.items()
    )
    gross = col("goods") + col("freight")
    return (
        aggregate_invoices(SourceTables(spark, source_dir), *aggregations)
        .dropna(subset=["net", "issue_date"])
        .groupBy(month_start("issue_date").alias("month"), "branch_id")
        .agg(*(round_to_cents(F.sum(name)).alias(name) for name in measures))
        .withColumn("tax_share", ratio(gross - col("net"), gross))
    )
