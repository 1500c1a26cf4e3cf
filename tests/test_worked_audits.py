"""Tests for the audits, invoice analyses, tracking jobs and daily run, using small hand-computed examples."""

from functools import partial

from salestally.functions.rules import Codes
from salestally.plans import (
    audits,
    corrections,
    daily_run,
    history,
    integrity,
    pace,
    reconciliations,
    tracking,
)
from salestally.plans.extracts import invoice_net_extract
from salestally.sources.schemas import SOURCE_SCHEMAS
from salestally.sources.target_files import write_target_files
from tests.books import ENTERED_AT, line, rows
from tests.support import get_file_mtimes, make_df

MAY, JUNE = "2024-05-01", "2024-06-01"


def note(reference):
    return f"Importação via loja nº {reference}"


def test_order_line_exclusions_report_first_matching_reason(books):
    books.sell(MAY, 1, status=None, flag="X")
    books.sell(MAY, 2, flag=None, code="X")
    books.sell(MAY, 3, code=None, zone=None)
    books.sell(MAY, 4, zone=None)
    books.sell(MAY, 5, None, zone=99)
    books.sell(None, 6, 6, None, status="c")
    books.add("addresses", (1, 20, 20, "S"), (1, 20, 99, "S"))
    books.add("order_lines", (77, "X", 7, 1))
    assert books.result(audits.order_line_exclusions) == rows(
        (MAY, "status", 1, 1),
        (MAY, "fin_flag", 1, 2),
        (MAY, "nature", 1, 3),
        (MAY, "address", 1, 4),
        (MAY, "zone", 2, 5),
        (None, "counted", 2, 12),
        (None, "unpriced", 1, None),
        (None, "no_order", 1, 7),
    )


def test_invoice_line_exclusions_report_first_matching_reason(books):
    books.invoice(1, None, line(1, book=1), branch=1, status="C")
    books.invoice(1, None, line(1, book=2), status="n")
    books.invoice(2, None, line(1, book=None, code="X"))
    books.invoice(
        3,
        MAY,
        line(1, book=4, code=None),
        line(1, book=5),
        *[line(1, book=6, flag="N")] * 2,
        flag=None,
    )
    books.add("invoice_lines", (1, 3, *line(1, book=7)))
    assert books.result(audits.invoice_line_exclusions) == rows(
        (1, "head_office", 1, 1),
        (3, "status", 1, 2),
        (3, "undated", 1, None),
        (3, "nature", 1, 4),
        (3, "line_flag", 1, 5),
        (3, "counted", 2, 12),
        (1, "no_invoice", 1, 7),
    )


def test_target_coverage_findings_follow_precedence(books):
    books.sell("2024-05-31", 0)
    books.sell(MAY, 1, zone=22)
    books.sell(JUNE, None)
    books.add(
        "sector_targets",
        ("2024-05-02", "A", 1),
        (MAY, None, -1),
        (MAY, "B", 5),
        (MAY, "B", -5),
        (JUNE, "A", 1),
    )
    books.add("sector_targets", (MAY, "GERAL", 0), (MAY, "GERAL", None))
    assert books.result(audits.target_coverage_audit) == rows(
        (MAY, "A", "no_target", 0),
        (MAY, "B", "zero_target", 2),
        (MAY, "GERAL", "null_target", 2),
        (JUNE, "A", "no_sales", 1),
    )


def test_invoice_number_gaps_are_detected_per_branch(books):
    for branch, number in [(3, 1), (3, 2), (3, 4), (3, 9_000_000_000), (4, 3)]:
        books.invoice(number, None, line(1), branch=branch, status="C")
    books.add(
        "invoice_lines",
        *((3, number, *line(1)) for number in (0, 5, 5, 8_999_999_999)),
        (4, 7, *line(1)),
    )
    assert books.result(integrity.invoice_number_gaps) == rows(
        (3, 3, 3, 1, 0), (3, 5, 8_999_999_999, 8_999_999_995, 3)
    )


def test_invoice_net_extract_rounds_per_group_and_deducts_tax_per_line(books):
    books.invoice(
        1,
        "2024-05-22",
        line("10.004", 1, 2),
        line("10.004", 1, None),
        line("-0.005", None),
    )
    books.invoice(2, "2024-05-23", line(500))
    books.invoice(1, MAY, line(500), branch=1)
    assert books.result(invoice_net_extract) == rows(
        (3, 1, "V", 0, 1, 0, 0, 1, "2024-05-22", 20.01, 2, 22.01, 20.01),
        (3, 1, "V", 0, None, 0, 0, 1, "2024-05-22", -0.01, 0, -0.01, None),
    )


def test_invoice_revenue_is_null_only_when_an_amount_is_null_for_a_whole_group(books):
    books.invoice(1, None, *[line(10, None)] * 2, line(None, 2), line(8, 1))
    books.invoice(2, MAY, line(5, freight=None), line(5, freight=1))
    books.invoice(3, MAY, line(5, freight=None))
    assert books.result(corrections.blanked_revenue_invoices) == rows(
        (3, 1, None, 2, 3, 7), (3, 3, MAY, 1, 1, 0)
    )


def test_branch_backfill_and_tax_bridge_handle_null_groups_differently(books):
    books.invoice(1, "2024-05-31", *[line(45, 8, 5, pis=1, cofins=3)] * 2)
    books.invoice(2, JUNE, line(0, 1), line(500, None))
    books.invoice(3, None, line(500))
    books.add(
        "branch_targets",
        (MAY, 3, 100),
        (MAY, 3, 200),
        ("2024-05-02", 3, 9),
        (JUNE, 3, 10),
        (MAY, 4, 1),
    )
    assert books.result(history.branch_scorecard_backfill) == rows(
        (MAY, 3, 76, 300, 0.253), (JUNE, 3, None, 10, None)
    )
    assert books.result(reconciliations.branch_tax_bridge) == rows(
        (MAY, 3, 90, 10, 16, 2, 6, 76, 0.24), (JUNE, 3, 0, 0, 1, 0, 0, -1, None)
    )


def test_branch_pace_is_null_from_the_date_of_a_null_amount(books):
    books.add("branch_targets", (MAY, 3, 210), (MAY, 1, 5))
    books.invoice(1, "2024-05-02", line(21))
    books.invoice(2, "2024-05-03", line(None))
    assert books.result(
        pace.branch_pace_history,
        where="day IN ('2024-05-01', '2024-05-02', '2024-05-31')",
    ) == rows(
        (MAY, 3, 0, 210, 0, 0, None),
        ("2024-05-02", 3, 21, 210, 0.1, 0.048, 1.1),
        ("2024-05-31", 3, None, 210, None, 1, None),
    )


def test_ordered_vs_invoiced_tolerates_differences_up_to_one(books):
    for customer, price in [(1, "11.004"), (2, "11.005"), (3, None)]:
        books.sell(JUNE, price, settled="2024-05-31", customer=customer, zone=None)
        books.invoice(
            customer,
            MAY,
            line(10, flag="X"),
            line(500, code="X"),
            branch=1,
            customer=customer,
        )
    assert books.result(reconciliations.ordered_vs_invoiced) == rows(
        (MAY, 2, 11.01, 10, 1.01), (MAY, 3, 0, 10, -10)
    )


def test_unpriced_order_nulls_daily_total_only_without_other_sales(books):
    books.sell(MAY, None, settled=JUNE)
    books.sell(MAY, 0)
    books.sell(MAY, None, None, zone=22)
    assert books.result(corrections.blanked_sales_orders) == rows(
        (JUNE, "A", "BAIXA", 1, 1), (MAY, None, "EMISSAO", 3, 1)
    )


def test_address_overcount_equals_total_minus_deduplicated_sales(books):
    books.sell(MAY, 100, settled=JUNE)
    books.sell(None, 7)
    books.sell(MAY, 10, customer=2)
    books.sell(MAY, 1, customer=3)
    books.add(
        "addresses",
        (1, 20, 20, "S"),
        (1, 20, 21, "S"),
        (2, 20, 99, "S"),
        (3, 20, 20, "N"),
    )
    books.add("addresses", (4, 1, None, "S"), (4, 1, None, "S"))
    assert books.result(corrections.ambiguous_addresses) == rows(
        (1, 20, 3, 3, 2, MAY, "EMISSAO", 1, 100, 200),
        (1, 20, 3, 3, 2, JUNE, "BAIXA", 1, 100, 200),
        (2, 20, 2, 1, 1, MAY, "EMISSAO", 1, 10, 0),
        (4, 1, 2, 0, 0, None, None, 0, 0, 0),
    )
    totals = books.result(history.sector_scorecard_backfill, where="sector = 'GERAL'")
    assert {row[:4] for row in totals} == {
        (MAY, "GERAL", "EMISSAO", 111 + 200),
        (JUNE, "GERAL", "BAIXA", 100 + 200),
    }


def test_tax_outlier_detection_covers_credits_and_zero_value_lines(books):
    lines = [
        (100, 10),
        (200, 20),
        (50, 5),
        (100, "10.21"),
        (100, "10.22"),
        (-100, "-10.21"),
        (-100, 10),
        (0, 3),
    ]
    for number, (price, icms) in enumerate(lines):
        books.invoice(number, MAY, line(price, icms))
    assert books.result(corrections.invoice_tax_outliers) == rows(
        (3, 4, "icms", 1, 10.22, 10),
        (3, 6, "icms", 1, 10, -10),
        (3, 7, "icms", 1, 3, 0),
    )


def test_reports_import_events_missed_by_every_feed_run(books):
    books.add(
        "order_routes",
        *((order_ref, 1) for order_ref in ("1,001", "1,002", "1,003", "1004")),
    )
    events = [
        ("1,001", MAY, "2024-05-02 23:59"),
        ("1,002", MAY, "2024-05-03"),
        ("1,003", None, MAY),
    ]
    events += [("1,004", MAY, MAY), ("1,005", None, MAY), ("1,001", MAY, JUNE)]
    books.add(
        "tracking_events",
        *(
            (order_ref, note("R"), day, "1810", entered)
            for order_ref, day, entered in events
        ),
    )
    assert books.result(corrections.missed_feed_events) == rows(
        ("1002", "R", MAY, "2024-05-03", "entered_late"),
        ("1003", "R", None, MAY, "undated"),
        ("1004", "R", MAY, MAY, "written_otherwise"),
    )


def test_stage_times_break_ties_by_code_and_ignore_duplicates(books):
    books.track("1,000", (1, "b"), (1, "a"), (1, "a"), (2, "a"))
    books.track("1000", (6, "b"), (7, None))
    books.track("2", (1, "a"), (3, "b"), (4, "b"))
    assert books.result(tracking.tracking_stage_times) == rows(
        ("a", "b", 3, 2, 2, 4), ("b", "a", 1, 1, 1, 1), ("b", "b", 1, 1, 1, 1)
    )


def test_order_is_stalled_after_more_than_seven_days(books):
    books.add(
        "order_routes",
        *((order_ref, None) for order_ref in ("1000", "1000", "2", "3", "4")),
    )
    books.track(
        "1,000", (2, "1810"), (3, "1810"), (15, "2200"), (15, "2100"), (24, "3000")
    )
    books.track("2", (1, "1810"), (16, "2100"))
    books.track("3", (1, "9000"), (2, "1810"))
    books.track("4", (1, "1000"))
    books.track("5", (1, "1810"))
    assert books.result(tracking.stalled_routed_orders) == rows(
        ("1000", "2024-05-02", "2200", "2024-05-15", 8)
    )


def test_orders_are_linked_transitively_by_full_length_references(books):
    links = [
        ("9", "R0000001"),
        ("5", "R0000001 ok"),
        ("5", "R0000002"),
        ("1,0", "R0000002"),
        ("7", "r0000001"),
    ]
    links += [("8", "R000000")]
    books.add(
        "tracking_events",
        *((order_ref, note(ref), None, "1810", ENTERED_AT) for order_ref, ref in links),
    )
    assert books.result(tracking.linked_order_groups) == rows(
        ("9", "10", 3), ("5", "10", 3), ("10", "10", 3), ("7", "7", 1)
    )


def test_daily_run_summary(books):
    books.add("customers", (1, "S", None))
    books.sell("2023-02-01", 40)
    books.sell("2024-05-22", 7)
    books.add("sector_targets", ("2023-10-01", "A", 5), ("2023-01-01", "B", None))
    books.add("order_routes", ("1", 1))
    books.track("1", (8, "1810"), (9, "1810"), (10, "1810"))
    assert books.result(daily_run.rehearse_restart) == rows(
        ("sector_scorecard", 8, 6, 14),
        ("branch_scorecard", 0, 0, None),
        ("ytd_report", 2, 0, 80),
        ("cumulative_targets", 2, 1, 5),
        ("tracking_feed", 2, 2, None),
    )


def test_daily_run_uses_custom_codes_holidays_and_target_files(
    spark, books, tmp_path, output_dir
):
    books.sell("2024-05-02", 50, zone=99, flag="X", code="X")
    for overrides in ({"zone": 20}, {"flag": "S"}, {"code": "V"}):
        books.sell(
            "2024-05-02", 500, **{"zone": 99, "flag": "X", "code": "X", **overrides}
        )
    for branch in (1, 3):
        books.invoice(1, MAY, line(8, code="X"), line(500), branch=branch)
    books.add("order_routes", ("1", 1))
    books.add(
        "tracking_events",
        *(
            ("1", f"abc{code}", "2024-05-03", code, ENTERED_AT)
            for code in ("7", "1810")
        ),
    )
    books.add("sector_targets", (MAY, "FAR", 1))
    targets_dir = str(tmp_path / "targets")
    for kind, targets in {"sector": [(MAY, "FAR", 100)], "branch": []}.items():
        write_target_files(
            make_df(spark, targets, SOURCE_SCHEMAS[f"{kind}_targets"]),
            targets_dir,
            kind,
        )

    date_params = {
        "run_date": "2024-05-03",
        "holidays": ["2024-05-29", "2024-05-30", "2024-05-31"],
    }
    run = partial(
        daily_run.daily_reporting_run,
        spark,
        books.write(),
        output_dir,
        targets_dir=targets_dir,
    )
    run(codes=Codes(["X"], [99], ["X"], [3], ["7"], 3, 4), **date_params)
    published = daily_run.published_rows(spark, output_dir).collect()
    assert {row.indicator: row.value for row in published if row.sector == "FAR"} == {
        "RESULTADO MES": 50,
        "META MES ATUAL": 100,
        "ALCANCE": 0.5,
        "ALCANCE ESPERADO": 0.1,
        "VAR ALCANCE ESPERADO": 4,
    }
    assert [
        (row.branch, row.value) for row in published if row.indicator == "VENDA LIQUIDA"
    ] == [("MATRIZ", 8)]
    assert [row.external_ref for row in published if row.job == "tracking_feed"] == [
        "c7"
    ]

    initial_mtimes = get_file_mtimes(output_dir)
    run(codes=Codes(["X", "X"], [99, 99], ["X"], [3], ["7"], 3, 4), **date_params)
    assert get_file_mtimes(output_dir) == initial_mtimes
    run(max_jobs=1, **date_params)
    assert get_file_mtimes(output_dir) != initial_mtimes
