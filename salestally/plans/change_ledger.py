"""A ledger of sector sales deltas, derived by diffing successive full snapshots of the orders.

The source stores only each order's current state. Creation, settlement, cancellation and deletion
are detected as differences between two snapshots, regardless of the order's dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnull, lit, row_number, struct, when

from salestally.functions.money import cast_exact_amount
from salestally.functions.rules import DEFAULT_CODES, Codes
from salestally.operators.joins import salted_join
from salestally.operators.sales import (
    ADDRESS_KEY,
    address_sectors,
    explode_date_basis,
    prefilter_addresses,
    order_sales,
)
from salestally.operators.sieves import prefilter_by_keys
from salestally.session import checkpoint
from salestally.sinks.partitions import by_id_block
from salestally.sinks.table import Table, TableLayout
from salestally.sources.tables import SourceTables, Tables

INSERT = "insert"
UPDATE = "update"
DELETE = "delete"
# Order columns that affect sales.
STATE_COLUMNS = [*ADDRESS_KEY, "issue_date", "settle_date", "status", "fin_flag"]


def _get_latest_changes(changes: DataFrame) -> DataFrame:
    recency_rank = row_number().over(
        Window.partitionBy("order_id").orderBy(desc("copy_no"))
    )
    return changes.withColumn("age", recency_rank).filter(col("age") == 1)


# Each order's state as of the last snapshot that changed it. Deleted orders keep a tombstone with null state.
ORDER_STATES = TableLayout(
    "order_states",
    "order_id bigint, copy_no int, change_kind string, customer_id bigint, address_id bigint, issue_date date, "
    "settle_date date, status string, fin_flag string",
    keys=("order_id",),
    partitioning=by_id_block("order_id"),
    combine=_get_latest_changes,
)
SALES_LEDGER = TableLayout(
    "sales_change_ledger",
    "copy_no int, order_id bigint, day date, sector string, basis string, change_kind string, delta decimal(38,6)",
    keys=("order_id", "copy_no", "day", "sector", "basis"),
    partitioning=by_id_block("order_id"),
    lookup="order_id",
)


def sales_change_ledger(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    copy_no: int,
    codes: Codes = DEFAULT_CODES,
) -> DataFrame:
    """Record changes to the orders in ``source_dir`` since the previous snapshot, and return the full ledger."""
    return record_snapshot_changes(
        SourceTables(spark, source_dir, codes), output_dir, copy_no
    )


def record_snapshot_changes(tables: Tables, output_dir: str, copy_no: int) -> DataFrame:
    """Append a row per order, day, sector and basis whose sales changed in this snapshot, and return the ledger.

    ``delta`` is new minus old, so the ledger always sums to the latest snapshot's sales. Reversals
    use the order's existing ledger entries, so they stay correct when its lines are deleted with it.
    Lines and addresses are read only for changed orders.

    Snapshots are numbered from 1. Replaying one is a no-op, and skipping one raises ``ValueError``.
    Changed orders are written before their deltas. If a run stops between the two writes, the next
    run completes the interrupted snapshot first, regardless of which snapshot it is given.
    """
    tables.check(["sales_orders", "order_lines", "fiscal_codes", "addresses", "zones"])
    orders = tables["sales_orders"]
    states, ledger = (
        layout.at(orders.sparkSession, output_dir)
        for layout in (ORDER_STATES, SALES_LEDGER)
    )
    last_copy_no = states.current().last_batch or 0
    if not 1 <= copy_no <= last_copy_no + 1:
        raise ValueError(f"The next copy has number {last_copy_no + 1}, not {copy_no}.")
    if last_copy_no and not ledger.current().includes(last_copy_no):
        _append_ledger_deltas(tables, states, ledger, last_copy_no)
    if copy_no > last_copy_no:
        states.append(
            _detect_changed_orders(states.read(), orders).withColumn(
                "copy_no", lit(copy_no)
            ),
            copy_no,
        )
        _append_ledger_deltas(tables, states, ledger, copy_no)
    return ledger.read()


def _detect_changed_orders(previous_states: DataFrame, orders: DataFrame) -> DataFrame:
    old = previous_states.filter(col("change_kind") != DELETE).select(
        "order_id", struct(*STATE_COLUMNS).alias("old")
    )
    new = orders.select("order_id", struct(*STATE_COLUMNS).alias("new"))
    change_kind = (
        when(isnull("old"), INSERT).when(isnull("new"), DELETE).otherwise(UPDATE)
    )
    changed_orders = old.join(new, "order_id", "full").filter(
        ~col("old").eqNullSafe(col("new"))
    )
    return changed_orders.select("order_id", change_kind.alias("change_kind"), "new.*")


def _append_ledger_deltas(
    tables: Tables, states: Table, ledger: Table, copy_no: int
) -> None:
    changed_orders = states.read_parts().filter(col("copy_no") == copy_no)
    lines = prefilter_by_keys(tables["order_lines"], changed_orders, "order_id")
    sales = checkpoint(
        order_sales(tables.replacing(sales_orders=changed_orders, order_lines=lines))
    )
    sector_sales = explode_date_basis(
        salted_join(
            sales, address_sectors(prefilter_addresses(tables, sales)), ADDRESS_KEY
        )
    )
    grain = ["order_id", "day", "sector", "basis"]
    additions = sector_sales.select(
        *grain, cast_exact_amount(col("amount") * col("copies")).alias("delta")
    )
    reversals = prefilter_by_keys(ledger.read(), changed_orders, "order_id").select(
        *grain, (-col("delta")).alias("delta")
    )
    deltas = (
        additions.unionByName(reversals)
        .groupBy(*grain)
        .agg(F.sum("delta").alias("delta"))
        .filter(col("delta") != 0)
    )
    ledger.append(
        deltas.join(
            changed_orders.select("order_id", "copy_no", "change_kind"), "order_id"
        ),
        copy_no,
    )
