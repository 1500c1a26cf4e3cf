"""Tests for periods and column functions against plain Python reference results."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, isnotnull, lit

from salestally.functions import dates, money, rules, text
from salestally.functions.labels import BRANCH_NAMES, label_codes
from salestally.periods import Period, as_date
from tests.support import make_df, settings

any_day = st.dates(date(1990, 1, 1), date(2100, 1, 1))


@given(any_day)
def test_as_date_parses_iso_and_dotted_formats(day):
    assert as_date(day.isoformat()) == as_date(f"{day:%d.%m.%Y}") == as_date(day) == day


@given(any_day)
def test_month_to_date_ends_yesterday_and_maps_to_same_month_in_prior_year(run_date):
    period = Period.month_to_date(run_date)
    prior_period = period.year_earlier()
    assert period.last == run_date - timedelta(1)
    assert period.first == period.last.replace(day=1)
    assert (
        prior_period.first
        == prior_period.last.replace(day=1)
        == period.first.replace(year=period.first.year - 1)
    )


def test_rejects_reversed_period():
    with pytest.raises(ValueError, match="after its end"):
        Period.between("2024-02-01", "2024-01-31")


@pytest.mark.parametrize(
    ("run_date", "working", "elapsed", "last_year_ends"),
    [
        ("2024-04-23", 22, 16, date(2023, 4, 22)),
        ("2024-01-02", 22, 0, date(2023, 1, 1)),
        ("2024-03-01", 20, 20, date(2023, 2, 28)),
        ("2024-01-01", 21, 21, date(2022, 12, 31)),
    ],
)
def test_working_days_and_prior_period_end_for_run_date(
    spark, run_date, working, elapsed, last_year_ends
):
    holidays = ["2024-01-01", "2024-02-13", "2024-04-21"]
    period = Period.month_to_date(run_date)
    end = lit(period.last)
    counts_df = spark.range(1).select(
        dates.working_days(end, holidays), dates.elapsed_working_days(end, holidays)
    )
    assert counts_df.first() == (working, elapsed)
    assert period.year_earlier().last == last_year_ends


@pytest.mark.parametrize("holiday_count", [0, 300])
def test_working_days_between_matches_brute_force_count(spark, holiday_count):
    rng = random.Random(1)
    base_date = date(1969, 1, 1)
    holidays = [base_date + timedelta(rng.randrange(900)) for _ in range(holiday_count)]
    ranges = [
        sorted(base_date + timedelta(rng.randrange(900)) for _ in range(2))
        for _ in range(300)
    ]
    counts_df = make_df(spark, ranges, "a date, b date").select(
        "*", dates.working_days_between("a", "b", holidays)
    )
    for start, end, count in counts_df.collect():
        days = (start + timedelta(offset + 1) for offset in range((end - start).days))
        assert count == sum(day.weekday() < 5 and day not in holidays for day in days)


def test_date_spine_is_empty_for_reversed_or_null_range(spark):
    df = make_df(
        spark,
        [("2024-02-28", "2024-03-01"), ("2024-01-02", "2024-01-01"), (None, None)],
        "a date, b date",
    )
    days = [day for (day,) in df.select(dates.date_spine(col("a"), col("b"))).collect()]
    assert days == [date(2024, 2, 28), date(2024, 2, 29), date(2024, 3, 1)]


def test_truncate_to_hour_preserves_hour_in_dst_gap(spark):
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        df = make_df(spark, [("2024-03-10 02:59:59.5",)], "at timestamp_ntz").select(
            dates.truncate_to_hour("at")
        )
        assert df.first()[0] == datetime(2024, 3, 10, 2)


def test_ratio_rounds_once_half_away_from_zero(spark):
    rng = random.Random(2)
    pairs = [("0.1234996e7", "1e7"), ("1", "2000"), ("-1", "2000"), ("1", "-2000")]
    pairs += [
        ("5", "0"),
        (None, "1"),
        ("1", None),
        ("499999999999999999.999999", "1e21"),
        ("1e20", "3e15"),
    ]
    pairs += [
        (rng.randint(-5000, 5000), rng.choice([-16, 7, 400, 2000])) for _ in range(300)
    ]
    ratios_df = make_df(spark, pairs, "n decimal(38,6), d decimal(38,6)").select(
        "*", money.ratio("n", "d")
    )
    for numerator, denominator, value in ratios_df.collect():
        if numerator is None or not denominator:
            assert value is None
        else:
            exact = Fraction(numerator) / Fraction(denominator)
            assert (
                value
                == (1 if exact > 0 else -1)
                * int(abs(exact) * 1000 + Fraction(1, 2))
                / 1000
            )


def test_strict_sum_propagates_nulls(spark):
    df = make_df(
        spark,
        [("a", 1), ("a", "2.5"), ("b", 1), ("b", None)],
        "key string, amount decimal(18,2)",
    )
    assert dict(df.groupBy("key").agg(money.strict_sum("amount")).collect()) == {
        "a": Decimal("3.5"),
        "b": None,
    }


def test_financial_lines(spark):
    cases = [
        (line, header)
        for line in ("S", "N", "X", "s", None)
        for header in ("S", "L", None)
    ]
    lines_df = make_df(spark, cases, "line_flag string, header string")
    financial_df = lines_df.filter(rules.is_financial_line(isnotnull("header")))
    assert set(financial_df.collect()) == {
        ("S", "S"),
        ("S", "L"),
        ("N", "S"),
        ("N", "L"),
        ("N", None),
    }


def test_text_functions(spark):
    df = spark.range(1).select(
        text.decode_text(lit(bytes(range(256)))),
        text.strip_commas(lit("3,000,001")),
        text.slice_text(lit("ação nº 1"), 2, 4),
        text.format_dotted_date(lit("0987-03-05").cast("date")),
        text.collate_label(lit("Chapecó ")) == "CHAPECO",
        text.collate_label(lit(" Chapecó")) == "CHAPECO",
    )
    assert df.first() == (
        "".join(map(chr, range(256))),
        "3000001",
        "ção",
        "0987.03.5",
        True,
        False,
    )


def test_unmapped_branch_label_falls_back_to_code(spark):
    df = make_df(spark, [(8,), (11,), (None,)], "code bigint").select(
        "code", label_codes("code", BRANCH_NAMES)
    )
    assert dict(df.collect()) == {8: "BC", 11: "11", None: None}
