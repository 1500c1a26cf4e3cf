"""Tests for the four reports, using small hand-computed examples."""

from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, rpad

from salestally.plans.extracts import sector_sales_extract
from salestally.plans.feed import tracking_feed
from salestally.plans.history import sector_scorecard_backfill
from salestally.plans.pace import required_daily_sales
from salestally.plans.scorecards import (
    SECTOR_SCORECARD,
    branch_scorecard,
    build_sector_scorecard,
    sector_scorecard,
)
from salestally.plans.year_to_date import (
    cumulative_targets,
    load_ytd_snapshot,
    aggregate_period_sales,
    ytd_report,
    ytd_sales_snapshot,
)
from salestally.sources.tables import SourceTables
from tests.support import get_file_mtimes, collect_multiset, write_tables

# April 2024 has 22 working days, 16 of them before the 23rd. The holiday is a Sunday.
RUN_PARAMS = {"run_date": "2024-04-23", "holidays": ["2024-04-21"]}
APRIL = "2024-04-01"
ENTERED_AT = "2024-04-01 09:00"

FISCAL_CODES = [("F1", "V"), ("F2", "R"), ("F3", "SR"), ("F4", "X")]
SECTOR_TABLES = {
    "fiscal_codes": FISCAL_CODES,
    "zones": [(20, "NORTH"), (21, "SOUTH"), (22, "EAST"), (99, "OUTSIDE")],
    "customers": [(1, "S", None), (2, "N", None), (3, "S", None)],
    "addresses": [(1, 1, 20, "S"), (1, 2, 21, "N"), (2, 1, 21, "S"), (3, 1, 99, "S")],
    "sales_orders": [
        (
            1,
            1,
            1,
            "2024-04-01",
            "2024-04-22",
            "F",
            "S",
            ENTERED_AT,
        ),  # on both period boundaries
        (2, 2, 1, "2024-04-22", None, "A", "L", ENTERED_AT),  # not settled
        (
            3,
            1,
            1,
            "2024-03-28",
            "2024-04-02",
            "F",
            "N",
            ENTERED_AT,
        ),  # in April by settlement date only
        (
            4,
            1,
            1,
            "2024-04-23",
            None,
            "A",
            "S",
            ENTERED_AT,
        ),  # excluded: issued on the run date
        (
            5,
            1,
            1,
            "2024-04-10",
            "2024-04-10",
            "C",
            "S",
            ENTERED_AT,
        ),  # excluded: cancelled
        (
            6,
            1,
            2,
            "2024-04-10",
            None,
            "A",
            "S",
            ENTERED_AT,
        ),  # excluded: not a billing address
        (
            7,
            3,
            1,
            "2024-04-10",
            None,
            "A",
            "S",
            ENTERED_AT,
        ),  # excluded: zone out of scope
        (
            8,
            1,
            1,
            "2023-04-22",
            "2023-04-23",
            "F",
            "S",
            ENTERED_AT,
        ),  # in the prior-year period by issue date only
        (9, 1, 1, "2024-04-10", None, None, "S", ENTERED_AT),  # excluded: null status
        (
            10,
            1,
            1,
            "2024-04-10",
            None,
            "A",
            "X",
            ENTERED_AT,
        ),  # excluded: financial flag
    ],
    "order_lines": [
        (1, "F1", 100, 2),
        (1, "F2", 50, 1),
        (1, "F4", 999, 1),  # excluded: fiscal nature
        (2, "F3", "33.335", 3),  # exercises half-cent rounding
        (3, "F1", 80, 1),
        (8, "F1", 70, 1),
        *((order_id, "F1", 1000, 1) for order_id in (4, 5, 6, 7, 9, 10)),
    ],
    "sector_targets": [
        ("2024-03-01", "NORTH", 450),
        (APRIL, "NORTH", 300),
        (APRIL, "NORTH", 200),
        (APRIL, "EAST", 400),
        (APRIL, "GERAL", 1000),
        ("2024-04-15", "SOUTH", 7),  # excluded: not the first of the month
    ],
}


@pytest.fixture(scope="module")
def sector_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("sectors"), **SECTOR_TABLES)


def with_row_numbers(rows):
    return Counter((*row, row_number) for row_number, row in enumerate(rows, 1))


def get_indicator_values(scorecard_df, indicator):
    rows = scorecard_df.filter(
        (col("indicator") == indicator) & (col("basis") == "EMISSAO")
    ).collect()
    return {(row.month, row.sector): row.value for row in rows}


def test_sector_scorecard(spark, sector_dir):
    sales_keys = [
        ("NORTH", "EMISSAO"),
        ("SOUTH", "EMISSAO"),
        ("GERAL", "EMISSAO"),
        ("NORTH", "BAIXA"),
        ("GERAL", "BAIXA"),
    ]
    target_keys = [
        (sector, basis)
        for basis in ("EMISSAO", "BAIXA")
        for sector in ("EAST", "NORTH", "GERAL")
    ]
    sections = [
        (APRIL, "RESULTADO MES", sales_keys, [250, 100.01, 350.01, 330, 330]),
        (APRIL, "META MES ATUAL", target_keys, [400, 500, 1000] * 2),
        (APRIL, "ALCANCE", sales_keys, [0.5, None, 0.35, 0.66, 0.33]),
        (APRIL, "ALCANCE ESPERADO", sales_keys, [0.727, None, 0.727, 0.727, 0.727]),
        (
            APRIL,
            "VAR ALCANCE ESPERADO",
            sales_keys,
            [-0.313, None, -0.519, -0.093, -0.546],
        ),
        (
            "2023-04-01",
            "RESULTADO MES ANO PASSADO",
            [("NORTH", "EMISSAO"), ("GERAL", "EMISSAO")],
            [70, 70],
        ),
    ]
    rows = [
        (month, *key, name, value)
        for month, name, keys, values in sections
        for key, value in zip(keys, values)
    ]
    assert collect_multiset(
        sector_scorecard(spark, sector_dir, **RUN_PARAMS)
    ) == with_row_numbers(rows)


def test_padded_extract_produces_same_scorecard(spark, sector_dir):
    extract_df = sector_sales_extract(
        spark, sector_dir, RUN_PARAMS["run_date"]
    ).withColumn("basis", rpad("basis", 7, " "))
    scorecard_df = build_sector_scorecard(
        extract_df, SourceTables(spark, sector_dir)["sector_targets"], **RUN_PARAMS
    )
    assert collect_multiset(scorecard_df) == collect_multiset(
        sector_scorecard(spark, sector_dir, **RUN_PARAMS)
    )


def test_run_on_first_of_month_reports_previous_month(spark, sector_dir):
    scorecard_df = sector_scorecard(spark, sector_dir, run_date="01.05.2024")
    assert get_indicator_values(scorecard_df, "RESULTADO MES")[APRIL, "NORTH"] == 1250
    assert get_indicator_values(scorecard_df, "ALCANCE ESPERADO")[APRIL, "NORTH"] == 1


def test_variance_is_null_before_the_first_working_day(spark, sector_dir):
    scorecard_df = sector_scorecard(
        spark, sector_dir, run_date="2024-04-02", holidays=[APRIL]
    )
    assert get_indicator_values(scorecard_df, "ALCANCE ESPERADO")[APRIL, "NORTH"] == 0
    assert (
        get_indicator_values(scorecard_df, "VAR ALCANCE ESPERADO")[APRIL, "NORTH"]
        is None
    )


def test_zero_target_gives_null_ratios_and_no_total_target_is_derived(spark, tmp_path):
    source = write_tables(
        tmp_path,
        **{
            **SECTOR_TABLES,
            "sector_targets": [(APRIL, "NORTH", 0), (APRIL, "SOUTH", 50)],
        }
    )
    attainment = get_indicator_values(
        sector_scorecard(spark, source, **RUN_PARAMS), "ALCANCE"
    )
    assert attainment == {
        (APRIL, "NORTH"): None,
        (APRIL, "SOUTH"): 2,
        (APRIL, "GERAL"): None,
    }


def test_day_with_only_unpriced_lines_propagates_null_to_sector_and_total(
    spark, tmp_path
):
    lines = [(1, "F1", 100, 2), (1, "F1", None, 1), (2, "F1", 5, None)]
    source = write_tables(tmp_path, **{**SECTOR_TABLES, "order_lines": lines})
    sales = get_indicator_values(
        sector_scorecard(spark, source, **RUN_PARAMS), "RESULTADO MES"
    )
    assert sales == {
        (APRIL, "NORTH"): 200,
        (APRIL, "SOUTH"): None,
        (APRIL, "GERAL"): None,
    }


def test_duplicate_address_doubles_monthly_sales_but_not_ytd(spark, tmp_path):
    source = write_tables(
        tmp_path, **{**SECTOR_TABLES, "addresses": [(1, 1, 20, "S")] * 2}
    )
    assert (
        get_indicator_values(
            sector_scorecard(spark, source, **RUN_PARAMS), "RESULTADO MES"
        )[APRIL, "NORTH"]
        == 500
    )
    assert {
        row.value
        for row in ytd_report(spark, source, "2024-01-01", "2024-04-22").collect()
    } == {330}


def test_scorecard_writes_are_idempotent_and_preserve_prior_year(
    spark, sector_dir, output_dir
):
    last_year = collect_multiset(
        sector_scorecard(spark, sector_dir, output_dir, "2023-04-30")
    )
    this_year = collect_multiset(sector_scorecard(spark, sector_dir, **RUN_PARAMS))
    for _ in range(2):
        assert (
            collect_multiset(
                sector_scorecard(spark, sector_dir, output_dir, **RUN_PARAMS)
            )
            == last_year + this_year
        )
    collated_df = SECTOR_SCORECARD.at(spark, output_dir).read_collated()
    for stored_df in (collated_df, spark.read.parquet(*collated_df.inputFiles())):
        assert (
            stored_df.filter("sector = 'sóuth  ' AND indicator = 'Alcance'").count()
            == 1
        )


def test_empty_result_writes_no_files(spark, sector_dir, output_dir):
    assert sector_scorecard(spark, sector_dir, output_dir, "2030-01-15").isEmpty()
    assert not get_file_mtimes(output_dir)


def test_year_to_date(spark, sector_dir):
    rows = [
        (sector, basis, "RESULTADO YTD", 330)
        for sector in ("NORTH", "GERAL")
        for basis in ("EMISSAO", "BAIXA")
    ]
    assert collect_multiset(
        ytd_report(spark, sector_dir, "01.01.2024", "22.04.2024")
    ) == Counter(rows)
    assert dict(cumulative_targets(spark, sector_dir, APRIL).collect()) == {
        "NORTH": 950,
        "EAST": 400,
        "GERAL": 1000,
    }


def test_snapshot_is_overwritten_and_reproduces_ytd_report(
    spark, sector_dir, tmp_path, output_dir
):
    period = ("2024-01-01", "2024-04-22")
    with pytest.raises(FileNotFoundError):
        load_ytd_snapshot(spark, output_dir, *period)
    stale_source = write_tables(
        tmp_path / "outdated", **{**SECTOR_TABLES, "zones": [(20, "OLD NAME")]}
    )
    ytd_sales_snapshot(spark, stale_source, output_dir, *period)
    ytd_sales_snapshot(spark, sector_dir, output_dir, *period)
    snapshot_report_df = aggregate_period_sales(
        load_ytd_snapshot(spark, output_dir, *period)
    )
    assert collect_multiset(snapshot_report_df) == collect_multiset(
        ytd_report(spark, sector_dir, *period)
    )


def test_multi_year_backfill_compares_each_month_year_over_year(
    spark, sector_dir, output_dir
):
    initial_rows = collect_multiset(
        sector_scorecard_backfill(
            spark, sector_dir, output_dir, "2023-01-01", "2024-12-01"
        )
    )
    rerun_df = sector_scorecard_backfill(spark, sector_dir, output_dir, APRIL, APRIL)
    assert collect_multiset(rerun_df) == initial_rows
    north_df = rerun_df.filter("sector = 'NORTH' AND basis = 'EMISSAO'").orderBy(
        "month"
    )
    metrics = north_df.select("sales", "last_year", "growth").collect()
    assert metrics == [(70, None, None), (80, None, None), (1250, 70, 16.857)]


def test_required_daily_sales_is_null_after_month_end(spark, sector_dir):
    east_row = (
        required_daily_sales(spark, sector_dir, "2024-05-01")
        .filter("sector = 'EAST'")
        .first()
    )
    assert (east_row.gap, east_row.required_per_day, east_row.projected) == (
        Decimal(400),
        None,
        Decimal(0),
    )


def test_branch_scorecard(spark, tmp_path):
    source = write_tables(
        tmp_path,
        fiscal_codes=FISCAL_CODES,
        invoices=[
            (3, 1, 1, "2024-04-05", "N", "S", ENTERED_AT),
            (4, 1, 1, "2024-04-05", "N", None, ENTERED_AT),
            (1, 1, 1, "2024-04-05", "N", "S", ENTERED_AT),
            (3, 2, 1, "2024-04-06", "C", "S", ENTERED_AT),
            (9, 1, 1, "2024-04-22", "N", "L", ENTERED_AT),
        ],
        invoice_lines=[
            # Rounding these four per line would give 39.04, and per invoice 39.02.
            (3, 1, "F1", "10.005", 1, 1, 11, 1, "0.10", "0.40", "S"),
            (3, 1, "F1", "10.005", 1, 1, 11, 1, "0.10", "0.40", "N"),
            (3, 1, "F1", "10.005", 1, 0, 10, 0, 0, 0, "S"),
            (3, 1, "F2", "10.005", 1, 0, 10, 0, 0, 0, "S"),
            (4, 1, "F1", 100, 1, 0, 100, 10, 1, 4, "N"),
            (
                4,
                1,
                "F1",
                500,
                1,
                0,
                500,
                0,
                0,
                0,
                "S",
            ),  # excluded: the invoice has no posting flag
            (1, 1, "F1", 700, 1, 0, 700, 0, 0, 0, "S"),  # excluded: head office
            (3, 2, "F1", 900, 1, 0, 900, 0, 0, 0, "S"),  # excluded: cancelled
            (
                9,
                1,
                "F1",
                50,
                1,
                None,
                50,
                0,
                0,
                0,
                "S",
            ),  # null freight makes the branch total null
            (9, 1, "F2", 20, 1, 0, 20, 0, 0, 0, "S"),
        ],
        branch_targets=[
            (APRIL, 1, 1000),
            (APRIL, 3, 60),
            (APRIL, 3, 40),
            (APRIL, 4, 100),
        ],
    )
    sales_keys = ["JOINVILLE", "CRICIUMA", "9"]
    target_keys = ["MATRIZ", "JOINVILLE", "CRICIUMA"]
    sections = [
        ("VENDA LIQUIDA", sales_keys, [39.03, 85, None]),
        ("META MES ATUAL", target_keys, [1000, 100, 100]),
        ("ALCANCE", sales_keys, [0.39, 0.85, None]),
        ("ALCANCE ESPERADO", target_keys, [16 / 22] * 3),
        ("VAR ALCANCE ESPERADO", sales_keys, [-0.464, 0.169, None]),
    ]
    rows = [
        (APRIL, key, name, value)
        for name, keys, values in sections
        for key, value in zip(keys, values)
    ]
    assert collect_multiset(
        branch_scorecard(spark, source, **RUN_PARAMS)
    ) == with_row_numbers(rows)


def test_tracking_feed(spark, tmp_path):
    note = "Order imported, ref no AB123456 end"
    source = write_tables(
        tmp_path,
        tracking_events=[
            ("1,234", note, "2024-04-02", "1810", ENTERED_AT),
            ("1,234", note, "2024-04-02", "1810", ENTERED_AT),
            (
                "1,234",
                note,
                "2024-04-01",
                "1810",
                ENTERED_AT,
            ),  # excluded: before the feed window
            (
                "1,234",
                note,
                "2024-04-03",
                "2100",
                ENTERED_AT,
            ),  # excluded: different event code
            (
                "1234",
                note,
                "2024-04-03",
                "1810",
                ENTERED_AT,
            ),  # excluded: join key format differs from the route's
            ("5,678", note, "2024-04-03", "1810", ENTERED_AT),  # excluded: no route
        ],
        order_routes=[("1,234", 1), ("1,234", 2)],
    )
    assert tracking_feed(spark, source, run_date="2024-04-03").collect() == [
        ("1234", "AB123456", "N", "2024.04.2")
    ]
