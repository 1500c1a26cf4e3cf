"""Tests for holiday rules and the working-day calendars of each scorecard and branch."""

from datetime import date

import pytest
from dateutil.easter import easter
from pyspark.sql.functions import coalesce, col

from salestally.functions.dates import easter_sunday
from salestally.models.pace import learned_pace_curve, month_end_sales_forecast
from salestally.models.targets import next_year_target_proposal
from salestally.operators.calendars import build_working_calendar
from salestally.periods import Period
from salestally.plans import pace_sql, scorecards_sql
from salestally.plans.closures import holiday_audit
from salestally.plans.daily_run import daily_reporting_run, published_rows
from salestally.plans.databases import publish_to_database
from salestally.plans.extracts import working_day_calendar
from salestally.plans.holidays import HOLIDAY_TABLE, HolidayRule, write_holiday_table
from salestally.plans.pace import (
    behind_pace_streaks,
    branch_pace_history,
    required_daily_sales,
    sector_pace_history,
)
from salestally.plans.scorecards import (
    BRANCH_SCORECARD,
    branch_scorecard,
    holiday_calendar_run,
    sector_scorecard,
)
from salestally.plans.settlement import settlement_working_days
from salestally.sinks.database import DatabaseTable
from tests.books import line
from tests.support import assert_matches_sql, get_file_mtimes, make_df, collect_multiset


def test_easter_sunday_matches_dateutil(spark):
    actual = (
        spark.range(1583, 4100)
        .select("id", easter_sunday(col("id").cast("int")))
        .collect()
    )
    assert dict(actual) == {year: easter(year) for year in range(1583, 4100)}


def test_expands_fixed_movable_one_off_and_local_rules_without_duplicates(
    spark, output_dir
):
    rules = [
        HolidayRule("02-29"),
        HolidayRule(-47, "sector"),
        HolidayRule("2023-07-08", "branch", 3),
    ] * 2
    assert set(write_holiday_table(spark, output_dir, 2023, 2024, rules).collect()) == {
        (date(2024, 2, 29), "sector", None),
        (date(2024, 2, 29), "branch", None),
        (date(2023, 2, 21), "sector", None),
        (date(2024, 2, 13), "sector", None),
        (date(2023, 7, 8), "branch", "3"),
    }
    assert {
        row.day.year
        for row in write_holiday_table(spark, output_dir, 2024, 2025, []).collect()
    } == {2023}


@pytest.mark.parametrize("rule", [("02-30",), ("12-25", "shop"), ("12-25", None, 3)])
def test_rejects_invalid_rules(rule):
    with pytest.raises(ValueError):
        HolidayRule(*rule)


def test_elapsed_working_days_reset_each_month(spark):
    closures = [
        ("2024-05-01", None),
        ("2024-05-01", "3"),
        ("2024-05-31", "3"),
        ("2024-06-01", "3"),
    ]
    rows = [
        *((day, "branch", unit) for day, unit in closures),
        ("2024-06-03", "sector", None),
    ]
    units_df = make_df(spark, [(3,), (3,), (None,)], "branch_id bigint")
    period = Period.between("2024-05-30", "2024-06-03")
    calendar_df = build_working_calendar(
        units_df, "branch", make_df(spark, rows, HOLIDAY_TABLE.schema), period
    )
    assert [
        (row.elapsed_days, row.working_days)
        for row in calendar_df.orderBy("branch_id", "day").collect()
    ] == [
        *[(21, 22), (22, 22), (0, 20), (0, 20), (1, 20)],
        *[(21, 21), (21, 21), (0, 20), (0, 20), (1, 20)],
    ]


def test_branches_with_different_holidays_get_different_pace(
    spark, books, tmp_path, output_dir
):
    # May 2024 has 23 weekdays, 16 of them before the 23rd.
    rules = [
        HolidayRule("05-01", "branch"),
        HolidayRule("05-06", "branch", 3),
        HolidayRule("05-27", "branch", 5),
    ]
    write_holiday_table(
        spark,
        holidays_dir := str(tmp_path),
        2024,
        2024,
        [*rules, HolidayRule("05-02", "sector", "B")],
    )
    for branch in (3, 4, 5):
        books.invoice(1, "2024-05-02", line(50), branch=branch)
        books.add("branch_targets", ("2024-05-01", branch, 100))
    for zone, sector in {20: "A", 21: "B", 22: None}.items():
        books.sell("2024-05-02", 50, zone=zone)
        books.add("sector_targets", ("2024-05-01", sector, 100))
    result_df = holiday_calendar_run(spark, source_dir := books.write(), holidays_dir)
    variances_df = result_df.filter("indicator = 'VAR ALCANCE ESPERADO'").select(
        coalesce("branch", "sector"), "value"
    )
    expected = {
        "JOINVILLE": -0.25,
        "CRICIUMA": -0.267,
        "CHAPECO": -0.3,
        "A": -0.281,
        None: -0.281,
        "B": -0.267,
    }
    assert dict(variances_df.collect()) == expected | {"GERAL": None}

    daily_reporting_run(
        spark, source_dir, output_dir, holidays_dir=holidays_dir, max_jobs=2
    )
    assert collect_multiset(
        published_rows(spark, output_dir).select(*result_df.columns)
    ) == collect_multiset(result_df)


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (sector_scorecard, scorecards_sql.SECTOR_SCORECARD),
        (branch_scorecard, scorecards_sql.BRANCH_SCORECARD),
        (branch_pace_history, pace_sql.BRANCH_PACE_HISTORY),
        (sector_pace_history, pace_sql.SECTOR_PACE_HISTORY),
        (behind_pace_streaks, pace_sql.BEHIND_PACE_STREAKS),
        (required_daily_sales, pace_sql.REQUIRED_DAILY_SALES),
    ],
    ids=[
        "sectors",
        "branches",
        "history",
        "sector history",
        "streaks",
        "required sales",
    ],
)
def test_default_rules_reproduce_default_holidays(
    spark, messy_dir, output_dir, job, sql
):
    write_holiday_table(spark, output_dir, 2023, 2025)
    assert_matches_sql(job(spark, messy_dir, holidays_dir=output_dir), sql, messy_dir)


def test_missing_table_raises_and_missing_year_logs_warning(
    spark, empty_dir, tmp_path, output_dir, caplog
):
    with pytest.raises(FileNotFoundError, match="no holiday table"):
        daily_reporting_run(spark, empty_dir, output_dir, holidays_dir=str(tmp_path))
    assert not get_file_mtimes(output_dir)
    write_holiday_table(spark, str(tmp_path), 2024, 2024)
    branch_scorecard(
        spark, empty_dir, run_date="2024-01-01", holidays_dir=str(tmp_path)
    )
    assert "No holidays are listed for 2023" in caplog.text


def test_pace_jobs_use_per_sector_working_days(spark, books, output_dir):
    # May has 23 working days for sector A and 21 for B; 16 and 15 of them fall before the 23rd.
    write_holiday_table(
        spark,
        output_dir,
        2024,
        2024,
        [HolidayRule(day, "sector", "B") for day in ("05-02", "05-31")],
    )
    for zone, sector in {20: "A", 21: "B"}.items():
        books.sell("2024-05-22", 480, zone=zone)
        books.add("sector_targets", ("2024-05-01", sector, 900))
    assert books.result(
        required_daily_sales, where="basis = 'EMISSAO'", holidays_dir=output_dir
    ).keys() == {
        ("A", "EMISSAO", 480, 900, 420, 60, 690),
        ("B", "EMISSAO", 480, 900, 420, 70, 672),
    }
    history = books.result(
        sector_pace_history, where="day = '2024-05-22'", holidays_dir=output_dir
    )
    assert {sector: expected for _, sector, *_, expected, _ in history} == {
        "A": 0.696,
        "B": 0.714,
    }
    assert books.result(behind_pace_streaks, holidays_dir=output_dir).keys() == {
        ("A", "2024-05-01", "2024-05-31", 23),
        ("B", "2024-05-01", "2024-05-30", 21),
    }


@pytest.mark.parametrize(
    ("job", "options", "days"),
    [
        (working_day_calendar, {}, ["07-09"]),
        (working_day_calendar, {"kind": "branch", "unit": "3"}, ["07-10", "07-11"]),
        (settlement_working_days, {}, ["07-09"]),
        (learned_pace_curve, {}, ["07-09"]),
        (month_end_sales_forecast, {}, ["07-09"]),
    ],
    ids=["calendar", "a branch's calendar", "settlement", "curve", "forecast"],
)
def test_single_calendar_jobs_use_only_applicable_holidays(
    spark, books, output_dir, job, options, days
):
    closures = [
        ("07-09", "sector"),
        ("07-10", "branch"),
        ("07-11", "branch", 3),
        ("07-12", "sector", "3"),
    ]
    write_holiday_table(
        spark, output_dir, 2024, 2024, [HolidayRule(*rule) for rule in closures]
    )
    for day in range(1, 31):
        books.sell(f"2023-11-{day:02}", 10 if date(2023, 11, day).weekday() < 5 else 1)
    books.sell("2024-07-08", 10, settled="2024-07-15")
    expected_df = job(
        spark, source_dir := books.write(), holidays=[f"2024-{day}" for day in days]
    )
    assert (
        collect_multiset(job(spark, source_dir, holidays_dir=output_dir, **options))
        == collect_multiset(expected_df)
        != {}
    )


def test_publish_to_database_uses_holiday_table_for_pace(
    spark, books, database, output_dir
):
    write_holiday_table(
        spark, output_dir, 2024, 2024, [HolidayRule("05-06", "branch", 3)]
    )
    books.add("branch_targets", ("2024-05-01", 3, 100))
    publish_to_database(spark, books.write(), database, holidays_dir=output_dir)
    published_df = DatabaseTable(spark, database, BRANCH_SCORECARD).read()
    assert published_df.filter(
        "indicator = 'ALCANCE ESPERADO'"
    ).first().value == pytest.approx(15 / 22)


def test_proposed_targets_use_per_branch_working_days(spark, books, output_dir):
    # Both branches invoice 10 per working day. Branch 3 is closed on 6 May and all of July, but has one July invoice.
    closures = ["05-06", *(f"07-{day:02}" for day in range(1, 32))]
    write_holiday_table(
        spark,
        output_dir,
        2024,
        2025,
        [HolidayRule(day, "branch", 3) for day in closures],
    )
    books.invoice(1, "2024-05-02", line(220), branch=3)
    books.invoice(2, "2024-07-02", line(5), branch=3)
    books.invoice(1, "2024-05-02", line(230), branch=4)
    proposal_df = next_year_target_proposal(
        spark, books.write(), holidays_dir=output_dir
    )
    targets = {
        (row.unit, row.target_date.month): row.target for row in proposal_df.collect()
    }
    assert [targets[branch, month] for month in (5, 7) for branch in "34"] == [
        210,
        220,
        0,
        230,
    ]


def test_audit_detects_unlisted_closures_and_holiday_trading(spark, books, output_dir):
    closures = [
        ("05-07",),
        ("05-08", "branch"),
        ("05-13", "branch", 3),
        ("05-14", "branch", 5),
        ("05-11",),
    ]
    write_holiday_table(
        spark, output_dir, 2024, 2024, [HolidayRule(*rule) for rule in closures]
    )
    # Branch ID -> (typical daily invoice count, days from the 6th to the 31st with no invoices).
    activity = {
        3: (8, {7, 9, 13}),
        4: (8, {7, 8, 9, 10}),
        5: (1, {7, 9, 14}),
        8: (8, range(20)),
    }
    for branch, (daily_count, inactive_days) in activity.items():
        for day in set(range(6, 32)).difference(inactive_days):
            for number in range(daily_count):
                books.invoice(100 * day + number, f"2024-05-{day:02}", branch=branch)
    books.invoice(1, "2024-05-09", branch=3, status="C")
    assert books.result(holiday_audit, holidays_dir=output_dir, min_usual=5).keys() == {
        ("branch", None, "2024-05-07", 0, 17, "closed_as_listed"),
        ("branch", None, "2024-05-08", 9, 17, "traded_on_holiday"),
        ("branch", "4", "2024-05-08", 0, 8, "closed_as_listed"),
        ("branch", None, "2024-05-09", 0, 17, "unlisted_closure"),
        ("branch", "4", "2024-05-10", 0, 8, "unlisted_closure"),
        ("branch", "3", "2024-05-13", 0, 8, "closed_as_listed"),
        ("branch", "5", "2024-05-14", 0, 1, "too_few_documents"),
    }
