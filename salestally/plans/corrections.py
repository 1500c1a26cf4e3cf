"""Data quality reports for the back office: source rows that cause null, inflated or missing published values."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from salestally.functions.dates import to_local_date
from salestally.functions.money import (
    round_to_cents,
    safe_divide,
    cast_exact_amount,
    coalesce_zero,
)
from salestally.functions.rules import (
    first_matching_reason,
    is_billing_address,
    is_reporting_zone,
)
from salestally.functions.text import strip_commas
from salestally.operators.invoices import (
    INVOICE_KEY,
    TAX_COLUMNS,
    invoice_groups,
    with_invoice_net,
    aggregate_invoices,
    tax_total,
)
from salestally.operators.joins import join_null_safe, salted_join
from salestally.operators.sales import (
    ADDRESS_KEY,
    address_sectors,
    aggregate_by_address,
    explode_date_basis,
    order_sales,
    sales_by_date_basis,
    aggregate_by_sector,
)
from salestally.operators.series import exact_percentile, with_cumulative_frequency
from salestally.operators.tracking import import_events
from salestally.plans.feed import LOOKBACK_DAYS
from salestally.session import checkpoint
from salestally.sources.tables import SourceTables

RATE_PLACES = 4
CENT = Decimal("0.01")


def blanked_revenue_invoices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return invoices whose missing amounts make their branch's monthly revenue null, with their known net amount."""
    tables = SourceTables(spark, source_dir)
    is_net_null = col("net").isNull()
    invoice_totals = aggregate_invoices(
        tables,
        count_if(is_net_null).alias("blank_groups"),
        F.sum(when(is_net_null, col("line_count"))).alias("blank_lines"),
        round_to_cents(coalesce_zero(F.sum("net"))).alias("known_net"),
    )
    incomplete_invoices = invoice_totals.filter(col("blank_groups") > 0)
    return incomplete_invoices.select(
        *INVOICE_KEY, "issue_date", "blank_groups", "blank_lines", "known_net"
    )


def blanked_sales_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return unpriced orders that make a sector's totals null because it has no priced sales on that day."""
    tables = SourceTables(spark, source_dir)
    sectors = address_sectors(tables)
    orders = order_sales(tables, keep_unpriced=True)
    sales = explode_date_basis(
        checkpoint(
            orders.select(
                "order_id", *ADDRESS_KEY, "issue_date", "settle_date", "amount"
            )
        )
    )
    join_keys = ["day", "sector", "basis"]
    null_sales_days = aggregate_by_sector(sales, sectors, ["day", "basis"]).filter(
        col("sales").isNull()
    )
    unpriced_orders = salted_join(
        sales.filter(col("amount").isNull()), sectors, ADDRESS_KEY
    )
    return join_null_safe(
        unpriced_orders, null_sales_days, join_keys, "left_semi"
    ).select(*join_keys, "order_id", "customer_id")


def ambiguous_addresses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return duplicate billing addresses and the amount by which they inflate each monthly sales total.

    A sale is counted once per address record in a reporting zone (``reported_listings``). Each address
    has one row per month and basis with sales, or one row with null month and basis if it has no sales.
    """
    tables = SourceTables(spark, source_dir)
    zones = (
        tables["zones"]
        .filter(is_reporting_zone())
        .withColumn("reported", struct("sector"))
    )
    duplicate_addresses = (
        tables["addresses"]
        .filter(is_billing_address())
        .join(zones, "zone_id", "left")
        .groupBy(*ADDRESS_KEY)
        .agg(
            count("*").alias("listings"),
            count("reported").alias("reported_listings"),
            count_distinct("reported").alias("sectors"),
        )
        .filter(col("listings") > 1)
    )
    sales = cast_exact_amount(coalesce_zero("amount"))
    return duplicate_addresses.join(
        aggregate_by_address(sales_by_date_basis(tables), ["month", "basis"]),
        ADDRESS_KEY,
        "left",
    ).select(
        *duplicate_addresses.columns,
        "month",
        "basis",
        coalesce_zero("order_count").alias("order_count"),
        sales.alias("sales"),
        cast_exact_amount(sales * greatest(col("reported_listings") - 1, lit(0))).alias(
            "overcounted"
        ),
    )


def invoice_tax_outliers(
    spark: SparkSession, source_dir: str, tolerance: Decimal = Decimal("0.002")
) -> DataFrame:
    """Return invoices where a tax deviates from the expected rate for their branch and fiscal code.

    The expected rate is the median over line groups with a positive goods amount, so no rate table is needed.
    Any group, including credits and groups without goods, is an outlier if its tax differs from the
    expected amount by more than one cent per line plus ``tolerance`` times its absolute goods amount.
    """
    tables = SourceTables(spark, source_dir)
    line_groups = with_invoice_net(invoice_groups(tables))
    id_columns = [*INVOICE_KEY, "fiscal_code", "line_count", "goods"]
    charges = (
        checkpoint(
            line_groups.select(
                *id_columns, *(tax_total(tax).alias(tax) for tax in TAX_COLUMNS)
            )
        )
        .unpivot(id_columns, TAX_COLUMNS, "tax", "charged")
        .filter(col("charged").isNotNull())
    )
    rate_keys = ["branch_id", "fiscal_code", "tax"]
    rate = safe_divide("charged", "goods", RATE_PLACES).alias("rate")
    histogram = charges.filter(col("goods") > 0).groupBy(*rate_keys, rate).count()
    grouped_rates = with_cumulative_frequency(
        histogram, rate_keys, "rate", "count"
    ).groupBy(*rate_keys)
    median_rates = grouped_rates.agg(
        exact_percentile("rate", "count", 50)
        .cast(f"decimal(19,{RATE_PLACES})")
        .alias("rate")
    )
    max_deviation = col("line_count") * CENT + F.abs("goods") * tolerance
    return (
        salted_join(charges, median_rates, rate_keys)
        .withColumn("expected", round_to_cents(col("goods") * col("rate")))
        .filter(F.abs(col("charged") - col("expected")) > max_deviation)
        .groupBy(*INVOICE_KEY, "tax")
        .agg(
            F.sum("line_count").alias("line_count"),
            round_to_cents(F.sum("charged")).alias("charged"),
            round_to_cents(F.sum("expected")).alias("expected"),
        )
    )


def missed_feed_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return import events for routed orders that no daily feed run can publish, each with a reason.

    The reason is ``undated`` (no event date), ``written_otherwise`` (the order reference matches a route
    only after stripping commas) or ``entered_late`` (recorded after the lookback window for its date).
    """
    tables = SourceTables(spark, source_dir, needs=["tracking_events.recorded_at"])
    order_id = strip_commas("order_ref")
    routes = tables["order_routes"].select("order_ref").dropna().distinct()
    events = import_events(tables["tracking_events"]).withColumn("order_id", order_id)
    feed_key = ["order_id", "external_ref", "event_date"]
    ref_variants = events.groupBy(*feed_key, "order_ref").agg(
        F.min(to_local_date("recorded_at")).alias("entered_on")
    )
    imports = (
        salted_join(
            ref_variants,
            routes.withColumn("is_routed", lit(True)),
            ["order_ref"],
            "left",
            origin=events,
        )
        .groupBy(*feed_key)
        .agg(
            F.min("entered_on").alias("entered_on"),
            F.min(when(col("is_routed"), col("entered_on"))).alias("seen_on"),
        )
    )
    reason = first_matching_reason(
        {
            "undated": isnull("event_date"),
            "written_otherwise": isnull("seen_on"),
            "entered_late": datediff("seen_on", "event_date") > LOOKBACK_DAYS,
        }
    )
    missed_events = (
        imports.withColumn("reason", reason).filter(isnotnull("reason")).drop("seen_on")
    )
    return salted_join(
        missed_events,
        routes.select(order_id.alias("order_id")).distinct(),
        ["order_id"],
        origin=events,
    )
