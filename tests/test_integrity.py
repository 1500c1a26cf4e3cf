"""Tests that the integrity audit finds every invalid row without shuffling the valid ones."""

import pytest

from salestally.plans.integrity import source_integrity_audit
from salestally.plans.integrity_sql import SOURCE_INTEGRITY_AUDIT
from salestally.sinks.table import Table
from tests.books import line
from tests.support import assert_matches_sql, count_shuffled_rows

MAY = "2024-05-01"

pytestmark = pytest.mark.usefixtures("as_if_large")


def test_publishing_violations_does_not_shuffle_valid_rows(spark, books, monkeypatch):
    for number in range(1, 3001):
        books.sell(MAY, 1, 2)
        books.invoice(number, MAY, line(1), line(2))
        books.track(f"{number:,}", (1, "1810"))
    books.sell(MAY)
    books.add("order_lines", (9000, "V", 1, 1))
    books.add("invoice_lines", (4, 1, *line(1)))
    books.track("9,000", (1, "1810"))
    published_dfs = []
    original_replace = Table.replace
    monkeypatch.setattr(
        Table,
        "replace",
        lambda table, df: published_dfs.append(df) or original_replace(table, df),
    )
    source_dir = books.write()
    assert_matches_sql(
        source_integrity_audit(spark, source_dir), SOURCE_INTEGRITY_AUDIT, source_dir
    )
    assert count_shuffled_rows(*published_dfs) < 200


def test_event_order_ref_must_match_order_id_exactly_except_for_commas(books):
    books.sell(MAY, 1)
    books.add("sales_orders", (-5, 1, 20, MAY, None, "A", "S", MAY))
    unmatched_refs = [
        "01",
        "+1",
        " 1",
        "1 ",
        "1.0",
        "1e0",
        "",
        "x",
        "5",
        "9" * 30,
        *[None] * 50,
    ]
    for order_ref in ["1", ",1,", "-5", *unmatched_refs]:
        books.track(order_ref, (1, "1810"))
    (audit_row,) = books.result(
        source_integrity_audit, where="check_name = 'event_without_order'"
    )
    assert audit_row == (
        "event_without_order",
        3 + len(unmatched_refs),
        len(unmatched_refs),
    )
