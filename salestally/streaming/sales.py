"""Streaming jobs for sector attainment, branch revenue and order totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnull, lit, when

from salestally.functions import rules
from salestally.functions.kpis import attainment
from salestally.functions.money import round_to_cents, line_amount, coalesce_zero
from salestally.functions.rules import DEFAULT_CODES, Codes
from salestally.operators.invoices import GROUP_KEY, invoice_groups, with_invoice_net
from salestally.operators.joins import join_null_safe
from salestally.operators.sales import (
    ADDRESS_KEY,
    address_sectors,
    prefilter_addresses,
    filter_sale_lines,
    sales_by_date_basis,
    aggregate_by_sector,
)
from salestally.operators.sieves import prefilter_by_keys
from salestally.operators.targets import with_targets
from salestally.session import checkpoint
from salestally.sinks.partitions import by_id_block
from salestally.sinks.table import TableLayout
from salestally.sources.tables import SourceTables
from salestally.streaming.inbox import Inbox


def _aggregate_orders(rows: DataFrame) -> DataFrame:
    return rows.groupBy("order_id").agg(
        *(
            F.max(name).alias(name)
            for name in ("has_header", "customer_id", "issue_date")
        ),
        *(F.sum(name).alias(name) for name in ("line_count", "amount")),
    )


def _aggregate_line_groups(parts: DataFrame, *more_keys: str) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("line_count", "amount", "freight"))
    return parts.groupBy(*GROUP_KEY, "issue_date", *more_keys).agg(*sums)


LIVE_ATTAINMENT = TableLayout(
    "live_sector_attainment",
    "month date, sector string, basis string, sales decimal(18,2), target decimal(18,2), attainment double, "
    "exact_sales decimal(38,6)",
    keys=("month", "sector", "basis"),
    labels=("sector", "basis"),
)
LIVE_NET_REVENUE = TableLayout(
    "live_branch_revenue",
    "day date, branch_id bigint, line_count bigint, net_revenue decimal(18,2), "
    "known_net decimal(18,2), blank_groups bigint",
    keys=("day", "branch_id"),
)
# Unrounded partial aggregates per line group and batch. Append-only.
GROUP_PARTS = TableLayout(
    "live_line_group_parts",
    "branch_id bigint, invoice_id bigint, fiscal_code string, book_value decimal(18,2), icms decimal(18,2), "
    "pis decimal(18,2), cofins decimal(18,2), issue_date date, line_count bigint, amount decimal(38,6), "
    "freight decimal(18,2)",
    partitioning=by_id_block("invoice_id", "branch_id", block_digits=4),
    combine=_aggregate_line_groups,
    lookup="invoice_id",
)
# An order is matched once it has a header and a line. Unmatched rows are retained until the other side arrives.
ORDER_MATCHES = TableLayout(
    "order_matches",
    "order_id bigint, customer_id bigint, issue_date date, line_count bigint, amount decimal(38,6), has_header boolean",
    keys=("order_id",),
    partitioning=by_id_block("order_id"),
    combine=_aggregate_orders,
)


def stream_sector_attainment(
    spark: SparkSession,
    source_dir: str,
    inbox: Inbox,
    output_dir: str,
    codes: Codes = DEFAULT_CODES,
    targets_dir: str | None = None,
) -> DataFrame:
    """Update monthly sector sales and attainment as order lines arrive.

    Each micro-batch goes through the batch operators, which pre-aggregate large orders before joining, and
    is added to the stored unrounded sales. Rounded values are recomputed from those to avoid rounding drift.
    """
    report = LIVE_ATTAINMENT.at(spark, output_dir)

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        static_tables = SourceTables(spark, source_dir, codes, targets_dir)
        orders = prefilter_by_keys(static_tables["sales_orders"], lines, "order_id")
        tables = static_tables.replacing(order_lines=lines, sales_orders=orders)

        def aggregate_attainment(rows: DataFrame) -> DataFrame:
            sales = rows.groupBy(*LIVE_ATTAINMENT.keys).agg(
                F.sum("exact_sales").alias("exact_sales")
            )
            rounded_sales = with_targets(
                sales, tables["sector_targets"], "sector"
            ).withColumn("sales", round_to_cents("exact_sales"))
            return rounded_sales.withColumn("attainment", attainment("sales", "target"))

        batch_sales = checkpoint(
            sales_by_date_basis(tables).select(*ADDRESS_KEY, "month", "basis", "amount")
        )
        totals = aggregate_by_sector(
            batch_sales,
            address_sectors(prefilter_addresses(tables, batch_sales)),
            ["month", "basis"],
        )
        deltas = totals.select(*LIVE_ATTAINMENT.keys, col("sales").alias("exact_sales"))
        report.accumulate(deltas, batch_id, aggregate_attainment)

    inbox.consume(inbox.read(spark, "order_lines"), report, process_batch)
    return report.read().drop("exact_sales")


def stream_branch_net_revenue(
    spark: SparkSession,
    source_dir: str,
    inbox: Inbox,
    output_dir: str,
    codes: Codes = DEFAULT_CODES,
) -> DataFrame:
    """Update daily net revenue per branch, accurate to the cent, as invoice lines arrive.

    Rounding is applied per line group, so a late line cannot simply be added. The group's stored partial
    aggregates are looked up, and the report subtracts the group's previous net and adds the updated one.
    """
    report = LIVE_NET_REVENUE.at(spark, output_dir)
    parts_table = GROUP_PARTS.at(spark, output_dir)

    def process_batch(lines: DataFrame, batch_id: int) -> None:
        static_tables = SourceTables(spark, source_dir, codes)
        dated_invoices = prefilter_by_keys(
            static_tables["invoices"].dropna(subset="issue_date"),
            lines,
            "invoice_id",
            "branch_id",
        )
        tables = static_tables.replacing(invoice_lines=lines, invoices=dated_invoices)
        incoming_parts = checkpoint(GROUP_PARTS.conform(invoice_groups(tables)))
        existing_parts = parts_table.read_matching(
            incoming_parts, "invoice_id", "branch_id"
        )
        deltas = _compute_group_deltas(existing_parts, incoming_parts)
        # Commit the report first: its deltas can only be computed before this batch's partial aggregates are stored.
        report.accumulate(
            _aggregate_daily_revenue(deltas), batch_id, _aggregate_daily_revenue
        )
        parts_table.append(incoming_parts, batch_id)

    inbox.consume(inbox.read(spark, "invoice_lines"), report, process_batch)
    return report.read().drop("known_net", "blank_groups")


def stream_order_line_match(
    spark: SparkSession,
    source_dir: str,
    inbox: Inbox,
    output_dir: str,
    codes: Codes = DEFAULT_CODES,
) -> DataFrame:
    """Match streaming order headers and lines to produce order totals, regardless of arrival order.

    A stream-stream join would retain every line indefinitely and send all of a large order's lines to one
    task. Aggregating the union of both streams keeps one small row per order instead.
    """
    matches_table = ORDER_MATCHES.at(spark, output_dir)
    headers = (
        inbox.read(spark, "sales_orders")
        .filter(rules.is_valid_order(codes))
        .withColumn("has_header", lit(True))
    )
    lines = filter_sale_lines(
        inbox.read(spark, "order_lines"), SourceTables(spark, source_dir, codes)
    )
    amounts = lines.select(
        "order_id", lit(1).alias("line_count"), line_amount().alias("amount")
    )

    def process_batch(rows: DataFrame, batch_id: int) -> None:
        matches_table.append(_aggregate_orders(rows), batch_id)

    inbox.consume(
        headers.unionByName(amounts, allowMissingColumns=True),
        matches_table,
        process_batch,
    )
    return (
        matches_table.read()
        .filter(col("has_header") & (col("line_count") > 0))
        .drop("has_header")
    )


def _compute_group_deltas(
    existing_parts: DataFrame, incoming_parts: DataFrame
) -> DataFrame:
    """Compute signed daily deltas that retract each affected group's previous totals and add its updated totals."""
    affected_parts = join_null_safe(
        existing_parts, incoming_parts.select(*GROUP_KEY), GROUP_KEY, "left_semi"
    )
    signed_parts = affected_parts.withColumn("sign", explode(lit([-1, 1]))).unionByName(
        incoming_parts.withColumn("sign", lit(1))
    )
    sign = col("sign")
    return with_invoice_net(_aggregate_line_groups(signed_parts, "sign")).select(
        col("issue_date").alias("day"),
        "branch_id",
        (sign * col("line_count")).alias("line_count"),
        (sign * coalesce_zero("net")).alias("known_net"),
        (sign * isnull("net").cast("int")).alias("blank_groups"),
    )


def _aggregate_daily_revenue(rows: DataFrame) -> DataFrame:
    sums = (
        F.sum(name).alias(name) for name in ("line_count", "known_net", "blank_groups")
    )
    daily_totals = rows.groupBy(*LIVE_NET_REVENUE.keys).agg(*sums)
    return daily_totals.withColumn(
        "net_revenue", when(col("blank_groups") == 0, col("known_net"))
    )
