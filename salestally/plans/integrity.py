"""Completeness and referential integrity checks on the source tables. Violations silently drop or duplicate sales."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    struct,
    to_json,
    when,
)

from salestally.functions.money import coalesce_zero
from salestally.functions.text import strip_commas
from salestally.operators.invoices import INVOICE_KEY
from salestally.operators.joins import salted_join
from salestally.operators.ordered import with_preceding
from salestally.operators.sales import ADDRESS_KEY
from salestally.operators.sieves import build_bloom_filter
from salestally.session import checkpoint
from salestally.sinks.table import TableLayout
from salestally.sources.tables import SourceTables, Tables

INTEGRITY_FAILURES = TableLayout(
    "integrity_failures", "check_name string, source_table string, record string"
)

_MICROSECOND_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def source_integrity_audit(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count broken references, duplicate keys and inconsistent dates, and publish each failing row as JSON."""
    tables = SourceTables(spark, source_dir)
    failure_dfs, row_count_dfs = [], []
    for table_name, checks in _find_failing_rows(tables).items():
        table = tables[table_name]
        record_json = to_json(struct(*table.columns), _MICROSECOND_TIMESTAMP_OPTIONS)
        failure_dfs += [
            rows.select(
                lit(check_name).alias("check_name"),
                lit(table_name).alias("source_table"),
                record_json.alias("record"),
            )
            for check_name, rows in checks.items()
        ]
        row_count = table.agg(count("*").alias("checked_rows"))
        row_count_dfs.append(
            row_count.select(
                explode(lit(list(checks))).alias("check_name"), "checked_rows"
            )
        )
    failures = (
        INTEGRITY_FAILURES.at(spark, output_dir)
        .replace(reduce(DataFrame.unionByName, failure_dfs))
        .read()
    )
    counts = reduce(DataFrame.unionByName, row_count_dfs).join(
        failures.groupBy("check_name").count(), "check_name", "left"
    )
    return counts.select(
        "check_name", "checked_rows", coalesce_zero("count").alias("failed_rows")
    )


def invoice_number_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the gaps in each branch's invoice number sequence, with the count of orphan lines in each gap.

    Gaps are never exploded into individual numbers. Each number in use is grouped by the preceding
    invoice number, which puts a gap's orphan lines in the same group as the invoice that ends the gap.
    """
    tables = SourceTables(spark, source_dir)
    invoices = tables["invoices"].select(*INVOICE_KEY, lit(True).alias("is_invoice"))
    lines = tables["invoice_lines"].select(*INVOICE_KEY, lit(False).alias("is_invoice"))
    invoice_numbers = (
        invoices.unionByName(lines)
        .groupBy(*INVOICE_KEY)
        .agg(bool_or("is_invoice").alias("is_invoice"), count("*").alias("uses"))
    )
    issued_id = when(col("is_invoice"), col("invoice_id"))
    return (
        with_preceding(
            invoice_numbers,
            ["branch_id"],
            [col("invoice_id")],
            {"before": (F.max, issued_id)},
        )
        .groupBy("branch_id", "before")
        .agg(
            F.max(issued_id).alias("after"),
            F.sum(when(~col("is_invoice"), col("uses"))).alias("orphans"),
        )
        .select(
            "branch_id",
            (col("before") + 1).alias("first_missing"),
            (col("after") - 1).alias("last_missing"),
            (col("after") - col("before") - 1).alias("missing_count"),
            coalesce_zero("orphans").alias("orphan_lines"),
        )
        .filter(col("missing_count") > 0)
    )


def _find_failing_rows(tables: Tables) -> dict[str, dict[str, DataFrame]]:
    """Return the failing rows, keyed by table name and then by check name.

    References between large tables are validated on their keys only, with counts pre-aggregated before
    the shuffle. Full rows are then fetched only for the invalid keys.
    """
    orders = tables["sales_orders"]
    order_lines = tables["order_lines"]
    addresses = tables["addresses"]
    invoices = tables["invoices"]
    invoice_lines = tables["invoice_lines"]
    events = tables["tracking_events"].withColumn("order_id", _parse_order_ref())
    no_header = col("headers") == 0
    no_lines = col("lines") == 0
    order_keys = _find_invalid_keys(
        ["order_id"],
        no_header | no_lines,
        headers=orders,
        lines=order_lines,
        events=events,
    )
    invoice_keys = _find_invalid_keys(
        INVOICE_KEY, no_header | no_lines, headers=invoices, lines=invoice_lines
    )
    address_keys = _find_invalid_keys(
        ADDRESS_KEY, col("addresses") != 1, addresses=addresses, orders=orders
    )
    return {
        "order_lines": {
            "line_without_order": _filter_by_keys(
                order_lines, order_keys.filter(no_header), ["order_id"]
            ),
            "line_unknown_code": order_lines.join(
                tables["fiscal_codes"], "fiscal_code", "left_anti"
            ),
        },
        "sales_orders": {
            "order_without_address": _filter_by_keys(
                orders, address_keys.filter(col("addresses") == 0), ADDRESS_KEY
            ),
            "order_without_lines": _filter_by_keys(
                orders, order_keys.filter(no_lines), ["order_id"]
            ),
            "order_settled_before_issue": orders.filter(
                col("settle_date") < col("issue_date")
            ),
        },
        "addresses": {
            "address_repeated": _filter_by_keys(
                addresses, address_keys.filter(col("addresses") > 1), ADDRESS_KEY
            ),
            "address_unknown_zone": addresses.join(
                tables["zones"], "zone_id", "left_anti"
            ),
        },
        "invoice_lines": {
            "line_without_invoice": _filter_by_keys(
                invoice_lines, invoice_keys.filter(no_header), INVOICE_KEY
            )
        },
        "invoices": {
            "invoice_without_lines": _filter_by_keys(
                invoices, invoice_keys.filter(no_lines), INVOICE_KEY
            )
        },
        "tracking_events": {
            "event_without_order": _filter_by_keys(
                events, order_keys.filter(no_header), ["order_id"]
            )
        },
    }


def _parse_order_ref() -> Column:
    """Parse ``order_ref`` as an order ID, ignoring commas; return null unless it is a canonical decimal integer."""
    stripped_ref = strip_commas("order_ref")
    order_id = stripped_ref.try_cast("bigint")
    return when(order_id.cast("string") == stripped_ref, order_id)


def _find_invalid_keys(
    key: Sequence[str], is_invalid: Column, **tables: DataFrame
) -> DataFrame:
    """Return the invalid keys with their row count in each named table. Keys containing a null match no rows."""
    tagged_keys = (
        rows.select(*key, lit(index).alias("table"))
        for index, rows in enumerate(tables.values())
    )
    has_no_nulls = reduce(and_, map(isnotnull, key))
    count_exprs = (
        count_if(has_no_nulls & (col("table") == index)).alias(name)
        for index, name in enumerate(tables)
    )
    return checkpoint(
        reduce(DataFrame.unionByName, tagged_keys)
        .groupBy(*key)
        .agg(*count_exprs)
        .filter(is_invalid)
    )


def _filter_by_keys(
    rows: DataFrame, lookup_keys: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Apply a null-safe semi join to ``lookup_keys``. A Bloom filter drops most non-matches before the shuffle."""
    key_cols = [col(name).cast("bigint").alias(name) for name in key]
    bloom_filter = build_bloom_filter(lookup_keys, key_cols, lookup_keys.count())
    key_struct = struct(*key_cols).alias("_key")
    return salted_join(
        bloom_filter(rows).select("*", key_struct),
        lookup_keys.select(key_struct),
        ["_key"],
        "left_semi",
    )
