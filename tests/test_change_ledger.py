"""Tests that the ledger records each change between order snapshots once and reconciles to the latest snapshot."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from salestally.plans.change_ledger import record_snapshot_changes, sales_change_ledger
from salestally.plans.change_ledger_sql import ORDER_SECTOR_SALES
from salestally.sources.tables import SourceTables
from tests.books import ENTERED_AT, rows
from tests.support import assert_matches_sql, get_file_mtimes, collect_multiset

ISSUED, SETTLED = "2022-03-01", "2024-05-02"


def test_records_insert_settlement_cancellation_sector_change_delete_and_reinsert(
    books, output_dir
):
    def record_snapshot(copy_no):
        return books.result(
            sales_change_ledger,
            output_dir=output_dir,
            copy_no=copy_no,
            where=f"copy_no = {copy_no}",
        )

    for price in (1, 2, 3, 4, 5, None):
        books.sell(ISSUED, price)
    books.add("addresses", (1, 22, 22, "S"), (1, 22, 22, "S"))
    assert record_snapshot(1) == rows(
        *((1, order, ISSUED, "A", "EMISSAO", "insert", order) for order in range(1, 6))
    )

    changes = {
        1: (20, SETTLED, "F"),
        2: (20, None, "C"),
        3: (22, None, "A"),
        5: (20, None, "B"),
        6: (20, SETTLED, "F"),
    }
    deleted = books.tables["sales_orders"][3], books.tables["order_lines"].pop(3)
    books.tables["sales_orders"] = [
        (n, 1, addr, ISSUED, *rest, "S", ENTERED_AT)
        for n, (addr, *rest) in changes.items()
    ]
    assert record_snapshot(2) == rows(
        (2, 1, SETTLED, "A", "BAIXA", "update", 1),
        (2, 2, ISSUED, "A", "EMISSAO", "update", -2),
        (2, 3, ISSUED, "A", "EMISSAO", "update", -3),
        (2, 3, ISSUED, None, "EMISSAO", "update", 6),
        (2, 4, ISSUED, "A", "EMISSAO", "delete", -4),
    )

    books.add("sales_orders", deleted[0])
    books.add("order_lines", deleted[1])
    assert record_snapshot(3) == rows((3, 4, ISSUED, "A", "EMISSAO", "insert", 4))
    assert not record_snapshot(4)


def test_ledger_reconciles_to_latest_snapshot_after_crashes(
    spark, messy_dir, output_dir, as_if_large, stop_before_writing
):
    last = SourceTables(spark, messy_dir)
    first = last.replacing(
        sales_orders=last["sales_orders"]
        .filter("order_id % 3 > 0")
        .withColumn("status", lit("A"))
    )
    with pytest.raises(ValueError, match="has number 1, not 2"):
        record_snapshot_changes(last, output_dir, 2)
    with stop_before_writing("sales_change_ledger/commits"):
        record_snapshot_changes(first, output_dir, 1)
    with stop_before_writing("order_states/commits"):
        record_snapshot_changes(last, output_dir, 2)
    initial_entries = collect_multiset(record_snapshot_changes(first, output_dir, 1))

    ledger_df = record_snapshot_changes(last, output_dir, 2)
    assert collect_multiset(ledger_df.filter("copy_no = 1")) == initial_entries != {}
    balance_df = ledger_df.groupBy("order_id", "day", "sector", "basis").agg(
        F.sum("delta").alias("sales")
    )
    assert_matches_sql(balance_df.filter("sales <> 0"), ORDER_SECTOR_SALES, messy_dir)
    mtimes_before = get_file_mtimes(output_dir)
    record_snapshot_changes(first, output_dir, 2)
    assert get_file_mtimes(output_dir) == mtimes_before
