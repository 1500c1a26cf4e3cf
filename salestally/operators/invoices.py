"""Aggregation of invoice lines into revenue net of tax.

Revenue is rounded per line group, so the grouping key affects the cents. Which lines of a group are
included depends on whether the invoice has a posting flag. Joining every line to its invoice would
skew a very large invoice into one task, so each group is pre-aggregated for both values of ``posted``
and the applicable row is selected after the join.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, when

from salestally.functions import rules
from salestally.functions.dates import month_start
from salestally.functions.money import (
    round_to_cents,
    cast_exact_amount,
    line_amount,
    strict_sum,
)
from salestally.operators.joins import salted_join
from salestally.operators.sales import filter_sale_lines
from salestally.operators.sieves import build_key_filter
from salestally.periods import Period
from salestally.sources.tables import Tables

INVOICE_KEY = ["branch_id", "invoice_id"]
TAX_COLUMNS = ["icms", "pis", "cofins"]
GROUP_KEY = [*INVOICE_KEY, "fiscal_code", "book_value", *TAX_COLUMNS]


def get_revenue_invoices(tables: Tables) -> DataFrame:
    """Return the invoices included in branch revenue; ``posted`` marks those with a posting flag."""
    invoices = tables["invoices"].filter(
        rules.is_valid_invoice() & ~rules.is_unreported_branch(tables.codes)
    )
    return invoices.select(
        *INVOICE_KEY,
        col("fin_flag").isNotNull().alias("posted"),
        "customer_id",
        "issue_date",
    )


def filter_tables_by_invoice_period(tables: Tables, period: Period) -> Tables:
    """Filter invoices to those issued in ``period`` and apply an approximate key filter to their lines."""
    tables = tables.filtering(
        invoices=lambda invoices: invoices.filter(period.contains("issue_date"))
    )
    return tables.filtering(
        invoice_lines=build_key_filter(tables["invoices"], "invoice_id", "branch_id")
    )


def aggregate_line_groups(tables: Tables) -> DataFrame:
    """Aggregate ``line_count``, unrounded ``amount`` and ``freight`` per line group and value of ``posted``."""
    return (
        filter_sale_lines(tables["invoice_lines"], tables)
        .withColumn("posted", explode(lit([True, False])))
        .filter(rules.is_financial_line(col("posted")))
        .groupBy(*GROUP_KEY, "posted")
        .agg(
            count("*").alias("line_count"),
            cast_exact_amount(F.sum(line_amount())).alias("amount"),
            round_to_cents(F.sum("freight")).alias("freight"),
        )
    )


def invoice_groups(tables: Tables) -> DataFrame:
    """Return revenue line groups with their invoice's customer and date, salting the join for very large invoices."""

    def build_groups(part: Tables) -> DataFrame:
        join_fn = partial(salted_join, origin=part["invoice_lines"])
        return _with_invoices(aggregate_line_groups(part), part, join_fn)

    return tables.per_part("invoices", build_groups)


def tax_total(tax: str) -> Column:
    """Return a line group's total for one tax. Every line in a group has the same tax amount."""
    return round_to_cents(col(tax) * col("line_count"))


def with_invoice_net(groups: DataFrame) -> DataFrame:
    """Add each group's rounded ``goods``, ``gross`` and ``net`` amounts. Null inputs propagate."""
    icms, pis, cofins = map(tax_total, TAX_COLUMNS)
    goods = round_to_cents("amount")
    gross = round_to_cents(goods + col("freight"))
    return groups.withColumns(
        {
            "goods": goods,
            "gross": gross,
            "net": round_to_cents(gross - icms - pis - cofins),
        }
    )


def aggregate_invoices(tables: Tables, *measures: Column) -> DataFrame:
    """Aggregate ``measures`` over each revenue invoice's line groups and add its customer and date."""

    def compute_totals(part: Tables) -> DataFrame:
        totals = (
            with_invoice_net(aggregate_line_groups(part))
            .groupBy(*INVOICE_KEY, "posted")
            .agg(*measures)
        )
        return _with_invoices(totals, part, DataFrame.join)

    return tables.per_part("invoices", compute_totals)


def net_revenue(
    tables: Tables, grain: str, sum_fn: Callable[[str], Column] = strict_sum
) -> DataFrame:
    """Compute ``net_revenue`` per branch and ``day`` or ``month``.

    A null amount in any line group makes the total null, unless ``sum_fn`` ignores nulls like ``F.sum``.
    """
    return (
        aggregate_invoices(tables, sum_fn("net").alias("net"))
        .filter(col("issue_date").isNotNull())
        .withColumns({"day": col("issue_date"), "month": month_start("issue_date")})
        .groupBy(grain, "branch_id")
        .agg(round_to_cents(sum_fn("net")).alias("net_revenue"))
    )


def _with_invoices(
    aggregates: DataFrame, tables: Tables, join_fn: Callable[..., DataFrame]
) -> DataFrame:
    """Add the invoice's customer and date, keeping only rows whose ``posted`` value matches the invoice."""
    invoices = get_revenue_invoices(tables).withColumnRenamed(
        "posted", "invoice_posted"
    )
    # An equality predicate would become a third join key and force a shuffle of tables bucketed by INVOICE_KEY.
    posted_matches = when(col("invoice_posted"), col("posted")).otherwise(
        ~col("posted")
    )
    return (
        join_fn(aggregates, invoices, INVOICE_KEY)
        .filter(posted_matches)
        .drop("posted", "invoice_posted")
    )
