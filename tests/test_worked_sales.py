"""Tests for the order analyses, using small hand-computed examples."""

from datetime import date, timedelta

from salestally.plans import (
    customers,
    exports,
    extracts,
    names,
    pace,
    reconciliations,
    settlement,
    trends,
    year_to_date,
)
from tests.books import rows

JANUARY = "2024-01-01"
MAY = "2024-05-01"
JUNE = "2024-06-01"


def test_backlog_opens_at_issue_closes_at_settlement_and_ages_after_30_days(books):
    books.sell("2023-12-02", 10, settled="2024-01-04")
    books.sell("2024-01-02", 1, 2, settled="2024-01-03")
    books.sell("2024-01-02", 500, settled="2024-01-02")
    books.sell(None, 500)
    books.sell("2024-12-31", 7, zone=22)
    assert books.result(settlement.order_backlog_daily) == rows(
        ("2024-01-01", "A", 1, 10, 0, 0),
        ("2024-01-02", "A", 2, 13, 1, 10),
        ("2024-01-03", "A", 1, 10, 1, 10),
        ("2024-12-31", None, 1, 7, 0, 0),
    )


def test_cube_counts_distinct_orders_and_distinguishes_null_sector_from_total(books):
    books.sell("2024-05-31", 10, zone=22)
    books.add("order_lines", (1, "R", 5, 1))
    books.sell(JUNE, 1, settled=JUNE)
    assert books.result(
        trends.sales_rollup_cube,
        where="basis = 'EMISSAO' AND rollup_level IN (0, 5, 7)",
    ) == rows(
        ("EMISSAO", 0, MAY, None, "V", 10, 1, 1),
        ("EMISSAO", 0, MAY, None, "R", 5, 1, 1),
        ("EMISSAO", 0, JUNE, "A", "V", 1, 1, 1),
        ("EMISSAO", 5, None, None, None, 15, 1, 1),
        ("EMISSAO", 5, None, "A", None, 1, 1, 1),
        ("EMISSAO", 7, None, None, None, 16, 2, 1),
    )


def test_anomalies_exceed_five_mads_from_weekday_median(books):
    # For 100, 110, ... 170, the median is 135 and the median absolute deviation (MAD) is 20.
    for zone, latest_price in [(20, 235), (21, "235.005"), (22, None)]:
        for week in range(8):
            books.sell(
                date(2024, 1, 1) - timedelta(weeks=week + 1), 100 + 10 * week, zone=zone
            )
        books.sell(JANUARY, latest_price, zone=zone)
    anomalies = books.result(trends.daily_sales_anomalies, where="day = '2024-01-01'")
    assert anomalies == rows(
        (JANUARY, "B", 235.01, 135, 20), (JANUARY, None, 0, 135, 20)
    )


def test_rolling_sales_use_28_day_window_and_364_day_lag(books):
    for day, price in [
        ("2023-12-04", 500),
        ("2023-12-05", 10),
        (JANUARY, 20),
        ("2022-12-06", 9),
    ]:
        books.sell(day, price)
    books.sell("2023-12-31", 500, zone=21)
    day_filter = "day IN ('2024-01-01', '2024-01-02', '2024-01-28', '2024-01-29')"
    assert books.result(trends.rolling_sector_sales, where=day_filter) == rows(
        (JANUARY, "A", 30, 9, 2.333),
        ("2024-01-02", "A", 20, 0, None),
        ("2024-01-28", "A", 20, 0, None),
        ("2024-01-29", "A", 0, 0, None),
    )


def test_abc_classes_change_exactly_at_80_and_95_percent(books):
    for customer, price in [(9, 40), (2, 40), (3, 15), (4, 5), (5, -3), (6, 0)]:
        books.sell("2024-12-31", price, customer=customer)
    books.sell("2023-12-31", 500, customer=4)
    assert books.result(customers.customer_abc_classes) == rows(
        (2, 40, 1, 40, "A"),
        (9, 40, 2, 80, "A"),
        (3, 15, 3, 95, "B"),
        (4, 5, 4, 100, "C"),
    )


def test_top_customers_break_ties_by_lowest_id_and_report_share_of_monthly_total(books):
    for customer in range(16, 0, -1):
        books.sell(MAY, 1, customer=customer)
    books.sell(JUNE, 5, -5, zone=22)
    books.sell(None, 500)
    expected = [(MAY, "A", rank, rank, 1, 0.063) for rank in range(1, 11)]
    assert books.result(customers.top_customers_by_sector) == rows(
        *expected, (JUNE, None, 1, 1, 0, None)
    )


def test_growth_bridge_classifies_gained_and_lost_by_line_presence_not_amount(books):
    for customer, current, prior in [
        (1, 0, None),
        (2, None, 4),
        (3, 9, 0),
        (4, 1, 3),
        (5, 2, 2),
        (6, 7, 6),
    ]:
        books.sell("2024-05-22", current, customer=customer)
        books.sell("2023-05-01", prior, customer=customer)
    books.sell("2023-05-23", 500)
    assert books.result(customers.customer_growth_bridge) == rows(
        ("A", "gained", 1, 0, 0, 0),
        ("A", "lost", 1, 0, 4, -4),
        ("A", "grown", 2, 16, 6, 10),
        ("A", "shrunk", 1, 1, 3, -2),
        ("A", "flat", 1, 2, 2, 0),
    )


def test_streaks_span_weekends_and_end_when_exactly_on_pace(books):
    # May has 21 working days starting Thursday the 2nd, so the target pace is 10 per day.
    books.add(
        "sector_targets",
        (MAY, "A", 200),
        (MAY, "A", 10),
        (MAY, "GERAL", 9),
        (MAY, "B", 0),
        (JUNE, "A", 1),
    )
    books.sell(MAY, 10)
    books.sell("2024-05-07", 30)
    assert books.result(pace.behind_pace_streaks) == rows(
        ("A", "2024-05-03", "2024-05-06", 2),
        ("A", "2024-05-08", "2024-05-31", 17),
        ("A", "2024-06-03", "2024-06-28", 20),
    )


def test_surplus_offsets_shortfalls_but_does_not_carry_over(books):
    books.add(
        "sector_targets",
        (JANUARY, None, 100),
        (JANUARY, None, None),
        ("2024-03-01", None, 50),
    )
    books.add("sector_targets", ("2024-01-02", "B", 9), (JANUARY, "GERAL", 9))
    books.sell("2024-01-31", "39.995", zone=22)
    books.sell("2024-02-01", 500, zone=22)
    assert books.result(
        pace.target_shortfall_carryover, where="month(month) IN (1, 2, 3, 12)"
    ) == rows(
        (JANUARY, None, 100, 40, 0, 60),
        ("2024-02-01", None, 0, 500, 60, 0),
        ("2024-03-01", None, 50, 0, 0, 50),
        ("2024-12-01", None, 0, 0, 50, 50),
    )


def test_ranking_ties_on_rounded_attainment_and_keeps_first_date_target_was_reached(
    books,
):
    books.add(
        "sector_targets",
        *((MAY, sector, 100) for sector in ("A", "B", None, "FAR", "GERAL"))
    )
    books.sell("2024-05-09", 100)
    books.sell("2024-05-09", "99.996", zone=21)
    books.sell("2024-05-03", 120, zone=22)
    books.sell("2024-05-04", -70, zone=22)
    assert books.result(pace.sector_attainment_ranking) == rows(
        (MAY, "A", 1, 1, "2024-05-09"),
        (MAY, "B", 1, 1, None),
        (MAY, None, 0.5, 3, "2024-05-03"),
        (MAY, "FAR", 0, 4, None),
    )


def test_ytd_attainment_counts_flagged_customer_sales_once_and_sums_targets_to_month_start(
    books,
):
    books.add("customers", (1, "S", None), (2, "N", None))
    books.sell("2023-01-31", 50)
    books.add("addresses", (1, 20, 20, "S"))
    books.sell("2023-02-01", 25, zone=21)
    books.sell("2023-01-05", 500, customer=2)
    books.add(
        "sector_targets",
        ("2023-01-01", "A", 100),
        ("2023-01-15", "A", 200),
        ("2023-02-01", "GERAL", None),
    )
    assert books.result(
        year_to_date.ytd_attainment, where="month < '2023-03-01'"
    ) == rows(
        ("2023-01-01", "A", 50, 100, 0.5),
        ("2023-02-01", "A", 50, 300, 0.167),
        ("2023-01-01", "B", 0, None, None),
        ("2023-02-01", "B", 25, None, None),
        ("2023-01-01", "GERAL", 50, None, None),
        ("2023-02-01", "GERAL", 75, None, None),
    )


def test_monthly_and_ytd_rules_differ_by_flags_and_duplicate_addresses(books):
    books.add("customers", (1, "S", None), (2, None, None))
    for customer, price in [(1, 100), (2, 10), (3, 1)]:
        books.sell("2023-10-31", price, customer=customer, settled="2023-11-01")
    books.add("addresses", (1, 20, 20, "S"), (1, 20, 21, "S"), (2, 20, 20, "S"))
    assert books.result(reconciliations.ytd_monthly_reconciliation) == rows(
        ("A", "EMISSAO", 221, 21, 100, 100), ("B", "EMISSAO", 100, 0, 0, 100)
    )


def test_order_is_late_when_entered_at_or_after_next_month_start(books):
    books.sell("2024-05-30", 10, entered="2024-05-31 23:59:59.999999")
    books.sell("2024-05-30", 1, 2, entered="2024-06-01 00:00")
    books.sell(MAY, 5, zone=22, entered="2024-06-10 23:00")
    books.sell(JUNE, 7)
    assert books.result(reconciliations.late_entry_restatement) == rows(
        (MAY, "A", 10, 13, 1, 2), (MAY, None, 0, 5, 1, 40), (JUNE, "A", 7, 7, 0, None)
    )


def test_settlement_matrix_keeps_open_undated_and_early_orders(books):
    books.sell("2024-06-30", 1, 1, settled="2024-05-31")
    books.sell(JUNE, 4)
    books.sell(None, 0, settled=MAY)
    assert books.result(settlement.issue_to_settlement_matrix) == rows(
        ("A", JUNE, MAY, 1, 2, 0.333),
        ("A", JUNE, None, 1, 4, 0.667),
        ("A", None, MAY, 1, 0, None),
    )


def test_settlement_working_days_exclude_weekends_and_configured_holidays(books):
    for settled in (
        "2024-05-29",
        "2024-05-30",
        "2024-06-02",
        "2024-06-05",
        "2024-05-28",
        None,
    ):
        books.sell("2024-05-29", settled=settled)
    books.sell("2024-12-31", settled="2025-01-01", flag="L")
    assert books.result(settlement.settlement_working_days) == rows(
        (MAY, "S", 4, 1.25, 0, 4, 4), ("2024-12-01", "L", 1, 1, 1, 1, 1)
    )


def test_calendar_reports_previous_month_on_first_of_month(books):
    for day in ("2024-03-03", "2024-03-01", None):
        books.sell(day)
    assert books.result(extracts.working_day_calendar) == rows(
        (
            "2024-03-01",
            "2024-02-29",
            "2024-02-01",
            "2024-02-29",
            29,
            20,
            20,
            "2023-02-28",
        ),
        (
            "2024-03-02",
            "2024-03-01",
            "2024-03-01",
            "2024-03-31",
            31,
            20,
            1,
            "2023-03-01",
        ),
        (
            "2024-03-03",
            "2024-03-02",
            "2024-03-01",
            "2024-03-31",
            31,
            20,
            1,
            "2023-03-02",
        ),
    )


def test_order_extract_shows_double_counting_from_duplicate_addresses(books):
    books.sell(MAY, 10, None, settled="2024-05-23")
    books.add("addresses", (1, 20, 20, "S"))
    books.sell("2024-04-30", None, settled="2024-05-22", zone=22)
    assert books.result(extracts.sector_order_extract) == rows(
        ("A", 1, "EMISSAO", MAY, 1, 20, 2, 10, 2, 20),
        (None, 2, "BAIXA", "2024-05-22", 1, 22, 1, None, 1, None),
    )


def test_sales_export_matches_exact_csv_format(books):
    books.add("zones", (23, 'É "x";'))
    for zone, price in [(20, "1234.5"), (21, None), (22, 100), (23, "-0.0001")]:
        books.sell("2024-05-22", price, zone=zone)
    books.sell(MAY, 5, zone=21)
    books.sell("2024-05-23", 500)
    assert books.result(exports.sector_sales_csv_export) == rows(
        (0, '"";"MES";"SETOR";"TIPO";"VALOR"'),
        (1, '"1";2024-05-01;"A";"EMISSAO";1234,5'),
        (2, '"2";2024-05-01;"B";"EMISSAO";NA'),
        (3, '"3";2024-05-01;"É ""x"";";"EMISSAO";-0,0001'),
        (4, '"4";2024-05-01;NA;"EMISSAO";100'),
    )


def test_order_export_distinguishes_empty_and_null_names(books):
    books.add("customers", (1, "S", b""), (2, "S", b'NA;"\xe9"\n'))
    books.sell(MAY, "617.09", "617.09", None, status="C", code="X")
    books.sell(None, None, customer=2)
    books.sell(MAY, customer=3)
    assert books.result(exports.regional_csv_round_trip) == rows(
        (1, MAY, "", 1234.18), (2, None, 'NA;"é"\n', None), (3, MAY, None, None)
    )


def test_names_are_decoded_as_latin1(books):
    books.add("customers", (1, None, b" \xc7\x80a "), (2, None, b""), (3, None, None))
    assert books.result(names.decode_customer_names) == rows(
        (1, " Ç\x80a ", 5, 7), (2, "", 0, 0), (3, None, None, None)
    )


def test_name_grouping_ignores_case_accents_and_trailing_spaces(books):
    variants = [
        "armazém ",
        "ARMAZEM",
        "ARMAZEM",
        " armazem",
        "arma zem",
        "armazem.",
        "",
        "  ",
        None,
        None,
    ]
    books.add(
        "customers",
        *(
            (n, None, name and name.encode("latin-1"))
            for n, name in enumerate(variants, 1)
        )
    )
    assert books.result(names.collated_name_groups) == rows((1, "armazém ", 3, 2))
