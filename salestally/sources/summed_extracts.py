"""Reads daily totals with filters, joins and aggregation pushed down, so no document-level rows leave the database.

Each extract is a single query that returns one row per day and reporting unit over one connection. The queries
assume that the database compares codes case-sensitively, as the reports do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, trim

from salestally.functions import rules
from salestally.functions.labels import BASES
from salestally.functions.money import round_to_cents, cast_exact_amount
from salestally.functions.rules import Codes
from salestally.periods import Period
from salestally.sources.conditions import is_in_periods, is_in_exact, is_in, literal
from salestally.sources.connection import Database
from salestally.sources.database import read_query

# The tables that the aggregate queries read.
SUMMED_TABLES = "sales_orders order_lines invoices invoice_lines customers addresses fiscal_codes zones".split()

# Some databases multiply and sum in the operands' type, so widen the operands first to avoid overflow.
_GOODS_SUM_SQL = (
    "SUM(CAST(CAST(l.unit_price AS DECIMAL(22,4)) * l.quantity AS DECIMAL(31,6)))"
)
# The first comparison can use an index, and the second makes trailing spaces significant.
_FISCAL_CODE_JOIN_CONDITION = (
    "f.fiscal_code = l.fiscal_code AND f.fiscal_code || '.' = l.fiscal_code || '.'"
)


def read_aggregated_daily_sales(
    spark: SparkSession,
    database: Database,
    codes: Codes,
    *periods: Period,
    flagged_only: bool = False,
) -> DataFrame:
    """Compute the equivalent of ``operators.sales.daily_sales`` in the database.

    With ``flagged_only``, the result matches the year-to-date report, which covers only flagged
    customers and deduplicates addresses. Lines are pre-aggregated by address, issue date and settle date,
    so they are scanned once for both bases and duplicate addresses fan out only the aggregated rows.
    """
    address_sales_sql = f"""
        SELECT o.customer_id, o.address_id, o.issue_date, o.settle_date, {_GOODS_SUM_SQL} AS amount
        FROM sales_orders o
        JOIN order_lines l ON l.order_id = o.order_id
        JOIN fiscal_codes f ON {_FISCAL_CODE_JOIN_CONDITION}
        WHERE {is_in_periods(BASES.values(), *periods)} AND NOT ({is_in_exact("o.status", [rules.CANCELLED_ORDER])})
          AND {is_in_exact("o.fin_flag", codes.reported_fin_flags)} AND {is_in_exact("f.nature", codes.sale_natures)}
        GROUP BY o.customer_id, o.address_id, o.issue_date, o.settle_date"""
    flagged_customer_join = f"JOIN customers c ON c.customer_id = a.customer_id AND {is_in_exact('c.customer_flag', [rules.YES])}"
    sector_sales_sql = f"""
        SELECT {"DISTINCT" if flagged_only else "ALL"} sold.*, z.sector, z.sector || '.' AS exact_sector
        FROM ({address_sales_sql}) sold
        JOIN addresses a ON a.customer_id = sold.customer_id AND a.address_id = sold.address_id
        JOIN zones z ON z.zone_id = a.zone_id {flagged_customer_join if flagged_only else ""}
        WHERE {is_in_exact("a.billing_flag", [rules.YES])} AND {is_in("z.zone_id", codes.reported_zones)}"""
    # There is no portable syntax for literal rows, so select them from zones. If it is empty, there are no sales anyway.
    bases_sql = " UNION ".join(
        f"SELECT {literal(basis)} AS basis FROM zones" for basis in BASES
    )
    date_when_clauses = " ".join(
        f"WHEN basis = {literal(basis)} THEN {column}"
        for basis, column in BASES.items()
    )
    daily_totals_sql = f"""
        SELECT sold_on, MIN(sector) AS sector, basis, SUM(amount) AS sales
        FROM (
            SELECT CASE {date_when_clauses} END AS sold_on, basis, sector, exact_sector, amount
            FROM ({sector_sales_sql}) placed CROSS JOIN ({bases_sql}) bases
        ) dated
        WHERE {is_in_periods(["sold_on"], *periods)}
        GROUP BY sold_on, basis, exact_sector"""
    return read_query(spark, database, daily_totals_sql).select(
        col("sold_on").alias("day"),
        "sector",
        trim("basis").alias("basis"),
        cast_exact_amount("sales").alias("sales"),
    )


def read_aggregated_daily_revenue(
    spark: SparkSession, database: Database, codes: Codes, period: Period
) -> DataFrame:
    """Compute the equivalent of ``operators.invoices.net_revenue`` by day in the database."""
    line_groups_sql = f"""
        SELECT i.issue_date, l.branch_id, {_GOODS_SUM_SQL} AS goods,
               SUM(l.freight) - SUM(l.icms) - SUM(l.pis) - SUM(l.cofins) AS extras
        FROM invoices i
        JOIN invoice_lines l ON l.branch_id = i.branch_id AND l.invoice_id = i.invoice_id
        JOIN fiscal_codes f ON {_FISCAL_CODE_JOIN_CONDITION}
        WHERE {is_in_periods(["i.issue_date"], period)} AND {is_in_exact("i.status", [rules.NORMAL_INVOICE])}
          AND NOT ({is_in("i.branch_id", codes.unreported_branches)})
          AND {is_in_exact("f.nature", codes.sale_natures)}
          AND ({is_in_exact("l.line_flag", [rules.NO])}
               OR {is_in_exact("l.line_flag", [rules.YES])} AND i.fin_flag IS NOT NULL)
        GROUP BY i.issue_date, l.branch_id, l.invoice_id, l.fiscal_code, l.book_value, l.icms, l.pis, l.cofins"""
    daily_totals_sql = f"""
        SELECT issue_date, branch_id, CASE WHEN COUNT(net) = COUNT(*) THEN SUM(net) END AS net_revenue
        FROM (SELECT issue_date, branch_id, {_round_to_cents("goods")} + extras AS net FROM ({line_groups_sql}) grouped) netted
        GROUP BY issue_date, branch_id"""
    return read_query(spark, database, daily_totals_sql).select(
        col("issue_date").alias("day"),
        col("branch_id").cast("bigint"),
        round_to_cents("net_revenue").alias("net_revenue"),
    )


def _round_to_cents(amount: str) -> str:
    """Build SQL that rounds to cents, half away from zero, whether the database's CAST truncates or rounds."""
    cast_sql = f"CAST({amount} AS DECIMAL(18,2))"
    return f"{cast_sql} + CASE WHEN ABS({amount}) - ABS({cast_sql}) < 0.005 THEN 0 WHEN {amount} > 0 THEN 0.01 ELSE -0.01 END"
