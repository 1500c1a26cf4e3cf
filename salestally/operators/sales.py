"""Aggregate order lines into sales per sector.

Two keys are known to be skewed: one order can account for a large share of the lines, and one
customer for a large share of the orders. Rows are therefore pre-aggregated before each join (lines
by order, orders by address), so map-side partial aggregation shrinks hot keys before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct

from salestally.functions import rules
from salestally.functions.dates import month_start
from salestally.functions.labels import BASES
from salestally.functions.money import cast_exact_amount, is_priced, line_amount
from salestally.operators.sieves import build_key_filter
from salestally.periods import Period, in_periods
from salestally.sources.tables import Tables

ADDRESS_KEY = ["customer_id", "address_id"]


def address_sectors(tables: Tables) -> DataFrame:
    """Map each billing address in a reporting zone to its sector, using the monthly report rules.

    ``copies`` is the number of address rows that map to the sector. A sale is counted once per row.
    """
    zones = tables["zones"].filter(rules.is_reporting_zone(tables.codes))
    billing_addresses = tables["addresses"].filter(rules.is_billing_address())
    return (
        billing_addresses.join(zones, "zone_id")
        .groupBy(*ADDRESS_KEY, "sector")
        .agg(count("*").alias("copies"))
    )


def prefilter_addresses(tables: Tables, orders: DataFrame) -> Tables:
    """Prefilter addresses by the customers in a batch of orders. Some non-matching rows may remain."""
    return tables.filtering(addresses=build_key_filter(orders, "customer_id"))


def customer_sectors(tables: Tables) -> DataFrame:
    """Return address sectors for the year-to-date reports: flagged customers only, with ``copies`` set to 1."""
    customers = tables["customers"].filter(rules.is_customer())
    return (
        address_sectors(tables)
        .join(customers, "customer_id", "left_semi")
        .withColumn("copies", lit(1))
    )


def filter_sale_lines(lines: DataFrame, tables: Tables) -> DataFrame:
    """Keep order or invoice lines whose fiscal code is a sale, and add the code's ``nature``."""
    return lines.join(
        tables["fiscal_codes"].filter(rules.is_sale_code(tables.codes)), "fiscal_code"
    )


def aggregate_order_amounts(lines: DataFrame) -> DataFrame:
    """Compute ``line_count`` and exact ``amount`` per order. The amount is null if no line is priced."""
    return lines.groupBy("order_id").agg(
        count("*").alias("line_count"),
        cast_exact_amount(F.sum(line_amount())).alias("amount"),
    )


def filter_tables_by_orders(tables: Tables, wanted: Column) -> Tables:
    """Filter orders by the ``wanted`` predicate and prefilter their lines. Some non-matching lines may remain."""
    tables = tables.filtering(sales_orders=lambda orders: orders.filter(wanted))
    return tables.filtering(
        order_lines=build_key_filter(tables["sales_orders"], "order_id")
    )


def order_sales(
    tables: Tables, wanted: Column | None = None, *, keep_unpriced: bool = False
) -> DataFrame:
    """Return valid orders that have sale lines and match ``wanted``, each with its ``amount``.

    With ``keep_unpriced``, orders whose sale lines all lack a price or quantity are kept with a
    null amount; the published reports use them to show that a figure is incomplete.
    """

    def compute_sales(part: Tables) -> DataFrame:
        orders = part["sales_orders"].filter(rules.is_valid_order(part.codes))
        lines = (
            part["order_lines"]
            if keep_unpriced
            else part["order_lines"].filter(is_priced())
        )
        return aggregate_order_amounts(filter_sale_lines(lines, part)).join(
            orders, "order_id"
        )

    return (
        tables if wanted is None else filter_tables_by_orders(tables, wanted)
    ).per_part("sales_orders", compute_sales)


def issued_sales(tables: Tables, *periods: Period) -> DataFrame:
    """Return order sales issued in the periods (any date by default), with the issue ``day`` and ``month``."""
    date_filter = in_periods("issue_date", periods) if periods else None
    sales = order_sales(tables, date_filter).dropna(subset="issue_date")
    return sales.withColumns(
        {"day": col("issue_date"), "month": month_start("issue_date")}
    )


def explode_date_basis(orders: DataFrame, *periods: Period) -> DataFrame:
    """Explode orders into one row per date ``basis``, with its ``day`` and ``month``.

    Only days within the periods are kept, or all non-null days if no periods are given.
    """
    basis_dates = array(
        *(
            struct(lit(basis).alias("basis"), col(column).alias("day"))
            for basis, column in BASES.items()
        )
    )
    return (
        orders.select("*", inline(basis_dates))
        .filter(in_periods("day", periods))
        .withColumn("month", month_start("day"))
    )


def sales_by_date_basis(
    tables: Tables, *periods: Period, keep_unpriced: bool = False
) -> DataFrame:
    """Compute order sales for both date bases in a single pass over the lines.

    Orders are first filtered on either date, because a predicate on the exploded date cannot be
    pushed down to the scan.
    """
    date_filter = (
        reduce(or_, (in_periods(column, periods) for column in BASES.values()))
        if periods
        else None
    )
    sales = order_sales(tables, date_filter, keep_unpriced=keep_unpriced)
    return explode_date_basis(sales, *periods)


def aggregate_by_address(sales: DataFrame, grain: Sequence[str]) -> DataFrame:
    """Aggregate order sales by address and ``grain`` into ``amount`` and ``order_count``."""
    group_keys = dict.fromkeys([*ADDRESS_KEY, *grain])
    return sales.groupBy(*group_keys).agg(
        F.sum("amount").alias("amount"), count("*").alias("order_count")
    )


def aggregate_by_sector(
    sales: DataFrame, sectors: DataFrame, grain: Sequence[str]
) -> DataFrame:
    """Compute exact ``sales`` and ``order_count`` by sector and ``grain``, dropping orders with no sector match."""
    return (
        aggregate_by_address(sales, grain)
        .join(sectors, ADDRESS_KEY)
        .groupBy(*grain, "sector")
        .agg(
            cast_exact_amount(F.sum(col("amount") * col("copies"))).alias("sales"),
            F.sum("order_count").alias("order_count"),
        )
    )


def daily_sales(tables: Tables, sectors: DataFrame, *periods: Period) -> DataFrame:
    """Aggregate sales by day, sector and basis for the published reports. Days with only unpriced lines get null."""
    sales = sales_by_date_basis(tables, *periods, keep_unpriced=True)
    return aggregate_by_sector(sales, sectors, ["day", "basis"]).select(
        "day", "sector", "basis", "sales"
    )


def issued_sector_sales(
    tables: Tables, grain: Sequence[str], *periods: Period
) -> DataFrame:
    """Aggregate priced sales by sector and ``grain``, which may include the issue ``day`` or ``month``."""
    return aggregate_by_sector(
        issued_sales(tables, *periods), address_sectors(tables), grain
    )


def customer_sales(tables: Tables, period: Period) -> DataFrame:
    """Return ``sales``, ``order_count`` and ``last_day`` for customers with a positive total across sectors."""
    address_counts = (
        address_sectors(tables)
        .groupBy(*ADDRESS_KEY)
        .agg(F.sum("copies").alias("copies"))
    )
    address_sales = (
        issued_sales(tables, period)
        .groupBy(*ADDRESS_KEY)
        .agg(
            F.sum("amount").alias("amount"),
            count("*").alias("order_count"),
            F.max("day").alias("last_day"),
        )
    )
    return (
        address_sales.join(address_counts, ADDRESS_KEY)
        .groupBy("customer_id")
        .agg(
            cast_exact_amount(F.sum(col("amount") * col("copies"))).alias("sales"),
            F.sum("order_count").alias("order_count"),
            F.max("last_day").alias("last_day"),
        )
        .filter(col("sales") > 0)
    )
