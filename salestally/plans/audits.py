"""Audits of lines excluded by the reporting rules and of months with no target attainment figure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, lit, when

from salestally.functions import rules
from salestally.functions.dates import month_start
from salestally.functions.money import (
    round_to_cents,
    cast_exact_amount,
    is_priced,
    line_amount,
    coalesce_zero,
)
from salestally.functions.rules import fails_rule, first_matching_reason
from salestally.operators.invoices import INVOICE_KEY
from salestally.operators.joins import join_null_safe
from salestally.operators.reports import aggregate_with_grand_total
from salestally.operators.sales import ADDRESS_KEY, issued_sector_sales
from salestally.operators.targets import monthly_targets
from salestally.sources.tables import SourceTables, Tables


def order_line_exclusions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate order line counts and amounts by month and first failed sector report rule, if any."""
    tables = SourceTables(spark, source_dir)
    lines = (
        _with_sale_flag(tables["order_lines"], tables)
        .groupBy("order_id", "is_sale", is_priced().alias("is_priced"))
        .agg(count("*").alias("line_count"), F.sum(line_amount()).alias("amount"))
    )
    orders = tables["sales_orders"].withColumn("has_order", lit(True))
    order_reason = first_matching_reason(
        {
            "no_order": isnull("has_order"),
            "status": fails_rule(rules.is_active_order()),
            "fin_flag": fails_rule(rules.is_reported_posting()),
            "nature": ~col("is_sale"),
        }
    )
    agg_exprs = [
        F.sum("line_count").alias("line_count"),
        cast_exact_amount(F.sum("amount")).alias("amount"),
    ]
    address_totals = (
        lines.join(orders, "order_id", "left")
        .groupBy(
            *ADDRESS_KEY,
            month_start("issue_date").alias("month"),
            order_reason.alias("reason"),
            "is_priced",
        )
        .agg(*agg_exprs)
    )
    reporting_zones = (
        tables["zones"]
        .filter(rules.is_reporting_zone())
        .select("zone_id", lit(True).alias("is_reported"))
    )
    billing_addresses = (
        tables["addresses"]
        .filter(rules.is_billing_address())
        .join(reporting_zones, "zone_id", "left")
        .groupBy(*ADDRESS_KEY)
        .agg(count("is_reported").alias("reported_rows"))
    )
    address_reason = first_matching_reason(
        {
            "address": isnull("reported_rows"),
            "zone": col("reported_rows") == 0,
            "unpriced": ~col("is_priced"),
        }
    )
    reason = coalesce("reason", address_reason, lit("counted"))
    return (
        address_totals.join(billing_addresses, ADDRESS_KEY, "left")
        .groupBy("month", reason.alias("reason"))
        .agg(*agg_exprs)
    )


def invoice_line_exclusions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate invoice line counts and book values by branch and first failed reporting rule, if any."""
    tables = SourceTables(spark, source_dir)
    line_flag = when(col("line_flag").isin(rules.YES, rules.NO), col("line_flag"))
    lines = (
        _with_sale_flag(tables["invoice_lines"], tables)
        .groupBy(*INVOICE_KEY, "is_sale", line_flag.alias("line_flag"))
        .agg(count("*").alias("line_count"), F.sum("book_value").alias("book_value"))
    )
    reason = first_matching_reason(
        {
            "no_invoice": isnull("has_invoice"),
            "head_office": rules.is_unreported_branch(),
            "status": fails_rule(rules.is_valid_invoice()),
            "undated": isnull("issue_date"),
            "nature": ~col("is_sale"),
            "line_flag": fails_rule(
                rules.is_financial_line(col("fin_flag").isNotNull())
            ),
            "counted": lit(True),
        }
    )
    return (
        lines.join(
            tables["invoices"].withColumn("has_invoice", lit(True)), INVOICE_KEY, "left"
        )
        .groupBy("branch_id", reason.alias("reason"))
        .agg(
            F.sum("line_count").alias("line_count"),
            round_to_cents(F.sum("book_value")).alias("book_value"),
        )
    )


def target_coverage_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find months where a sector has no attainment because its target is missing, null or zero, or it has no sales."""
    tables = SourceTables(spark, source_dir)
    months_with_sales = aggregate_with_grand_total(
        issued_sector_sales(tables, ["month"]), ["month"], lit(True).alias("sells")
    )
    finding = first_matching_reason(
        {
            "no_target": isnull("target_rows"),
            "null_target": isnull("target"),
            "zero_target": col("target") == 0,
            "no_sales": isnull("sells"),
        }
    )
    return (
        join_null_safe(
            months_with_sales,
            monthly_targets(tables["sector_targets"], "sector"),
            ["month", "sector"],
            "full",
        )
        .select(
            "month",
            "sector",
            finding.alias("finding"),
            coalesce_zero("target_rows").alias("target_rows"),
        )
        .filter(col("finding").isNotNull())
    )


def _with_sale_flag(lines: DataFrame, tables: Tables) -> DataFrame:
    return lines.join(tables["fiscal_codes"], "fiscal_code", "left").withColumn(
        "is_sale", ~fails_rule(rules.is_sale_code())
    )
