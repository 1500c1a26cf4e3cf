"""Tests that incremental jobs produce the same results after interruptions and reruns."""

import json
from collections import Counter
from threading import Event

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from salestally.plans import daily_run, stored_totals
from salestally.plans.daily_run import daily_reporting_run, published_rows
from salestally.plans.daily_run_sql import DAILY_REPORTING_RUN
from salestally.plans.feed import tracking_feed_catch_up
from salestally.plans.feed_sql import TRACKING_FEED_CATCH_UP
from salestally.plans.integrity import INTEGRITY_FAILURES, source_integrity_audit
from salestally.plans.stored_totals_sql import DAILY_SECTOR_SALES, ORDER_AMOUNTS
from salestally.sources.schemas import SOURCE_SCHEMAS
from salestally.sources.snapshots import SchemaError
from tests.support import (
    SimulatedCrash,
    make_arrow_table,
    assert_matches_sql,
    get_file_mtimes,
    collect_multiset,
    write_tables,
)

ENTERED_AT = "2024-05-01 09:00:00.000123"


def test_restart_runs_only_unfinished_jobs(
    spark, messy_dir, output_dir, stop_before_writing
):
    with stop_before_writing("ytd_report/commits"):
        daily_reporting_run(spark, messy_dir, output_dir)
    summary_df = daily_reporting_run(spark, messy_dir, output_dir, max_jobs=0)
    assert {row.job for row in summary_df.collect() if row.published_rows} == {
        "sector_scorecard",
        "branch_scorecard",
    }
    scorecard_mtimes = get_file_mtimes(f"{output_dir}/sector_scorecard")

    with stop_before_writing("/runs/", nth=3):
        daily_reporting_run(spark, messy_dir, output_dir)
    assert_matches_sql(
        daily_reporting_run(spark, messy_dir, output_dir),
        DAILY_REPORTING_RUN,
        messy_dir,
    )
    assert get_file_mtimes(f"{output_dir}/sector_scorecard") == scorecard_mtimes

    output_mtimes = get_file_mtimes(output_dir)
    daily_reporting_run(spark, messy_dir, output_dir)
    assert get_file_mtimes(output_dir) == output_mtimes
    daily_reporting_run(spark, messy_dir, output_dir, run_date="2024-05-24", max_jobs=1)
    assert get_file_mtimes(f"{output_dir}/sector_scorecard") != scorecard_mtimes


def test_same_day_fresh_run_publishes_corrections_but_restart_does_not(
    spark, books, output_dir
):
    def run_and_collect(**options):
        daily_reporting_run(spark, books.write(), output_dir, "2024-05-23", **options)
        predicate = "basis = 'EMISSAO' AND indicator IN ('RESULTADO MES', 'META MES ATUAL') OR job = 'tracking_feed'"
        return set(
            published_rows(spark, output_dir)
            .filter(predicate)
            .select("sector", "value", "order_id")
            .collect()
        )

    books.sell("2024-05-02", 10)
    books.sell("2024-05-02", 5, zone=21)
    books.add("sector_targets", ("2024-05-01", "A", 100))
    books.add("order_routes", ("1", 1), ("2", 1))
    books.track("1", (23, "1810"))
    initial_rows = {
        ("A", 10, None),
        ("B", 5, None),
        ("GERAL", 15, None),
        ("A", 100, None),
        (None, None, "1"),
    }
    assert run_and_collect() == initial_rows

    books.tables.update(
        order_lines=[(1, "V", 12, 1)],
        sector_targets=[("2024-05-01", "A", 90)],
        tracking_events=[],
    )
    books.track("2", (23, "1810"))
    assert run_and_collect() == run_and_collect(fresh=True, max_jobs=0) == initial_rows
    assert run_and_collect() == {
        ("A", 12, None),
        ("GERAL", 12, None),
        ("A", 90, None),
        (None, None, "1"),
        (None, None, "2"),
    }


def test_revised_source_requires_only_changed_tables(
    spark, books, tmp_path, output_dir
):
    books.sell("2024-05-02", 10)
    books.add("sector_targets", ("2024-05-01", "A", 100))
    (revised_dir := tmp_path / "revised").mkdir()
    targets = make_arrow_table(
        [("2024-05-01", "A", 90)], SOURCE_SCHEMAS["sector_targets"]
    )
    pq.write_table(targets, revised_dir / "sector_targets.parquet")
    daily_reporting_run(
        spark,
        str(revised_dir),
        output_dir,
        "2024-05-23",
        base_dir=books.write(),
        max_jobs=1,
    )
    predicate = "sector = 'A' AND basis = 'EMISSAO' AND indicator IN ('RESULTADO MES', 'META MES ATUAL')"
    indicators_df = (
        published_rows(spark, output_dir).filter(predicate).select("indicator", "value")
    )
    assert collect_multiset(indicators_df) == Counter(
        [("RESULTADO MES", 10), ("META MES ATUAL", 90)]
    )


def test_jobs_run_concurrently_but_commit_in_order(
    spark, messy_dir, output_dir, monkeypatch
):
    feed_started = Event()
    original_recent_imports = daily_run.recent_imports

    def crash_after_feed_starts(*_):
        assert feed_started.wait(20)
        raise SimulatedCrash

    monkeypatch.setattr(
        daily_run,
        "recent_imports",
        lambda *args: feed_started.set() or original_recent_imports(*args),
    )
    monkeypatch.setattr(daily_run, "branch_indicators", crash_after_feed_starts)
    with pytest.raises(SimulatedCrash):
        daily_reporting_run(spark, messy_dir, output_dir)
    assert {row.job for row in published_rows(spark, output_dir).collect()} == {
        "sector_scorecard"
    }


def test_invalid_source_schemas_fail_run_before_any_write(spark, tmp_path, output_dir):
    source_dir = write_tables(
        tmp_path / "source", sector_targets=[("2024-05-01", "A", 1)]
    )
    pq.write_table(pa.table({"zone_id": [20]}), f"{source_dir}/zones.parquet")
    pq.write_table(pa.table({"order_ref": [1]}), f"{source_dir}/order_routes.parquet")
    expected_error = "zones.sector should be string but is missing; order_routes.order_ref should be string but is bigint$"
    with pytest.raises(SchemaError, match=expected_error):
        daily_reporting_run(spark, source_dir, output_dir)
    with pytest.raises(SchemaError, match="order_lines is missing"):
        daily_reporting_run(spark, str(tmp_path), output_dir)
    assert not get_file_mtimes(output_dir)


def test_incremental_catch_up_matches_full_replay(spark, messy_dir, output_dir):
    for start_day, end_day in [(6, 6), (7, 7), (6, 8), (9, 9), (10, 10), (10, 12)]:
        feed_df = tracking_feed_catch_up(
            spark, messy_dir, output_dir, f"{start_day}.05.2024", f"{end_day}.05.2024"
        )
    assert_matches_sql(feed_df, TRACKING_FEED_CATCH_UP, messy_dir)


def test_incremental_loads_match_full_recompute(
    spark, messy_dir, output_dir, stop_before_writing
):
    date_ranges = {
        1: (None, "2024-01-01"),
        2: ("2024-01-01", "2024-01-01"),
        3: ("2024-01-01", None),
    }

    def apply_load(load_no):
        return stored_totals.apply_sales_load(
            spark, messy_dir, output_dir, load_no, *date_ranges[load_no]
        )

    apply_load(1)
    with pytest.raises(ValueError, match="before load 2"):
        apply_load(3)
    apply_load(2)
    with stop_before_writing("commits"):
        apply_load(3)
    apply_load(3)
    assert_matches_sql(apply_load(1).drop("last_load"), DAILY_SECTOR_SALES, messy_dir)


def test_refreshed_order_totals_include_each_order_once(spark, messy_dir, output_dir):
    stored_totals.refresh_order_totals(
        spark, messy_dir, output_dir, "2000-01-01", batch_no=1
    )
    totals_df = stored_totals.refresh_order_totals(
        spark, messy_dir, output_dir, "2024-05-01", batch_no=2
    )
    assert set(collect_multiset(totals_df.select("batch_no"))) == {(1,), (2,)}
    assert_matches_sql(totals_df.drop("batch_no"), ORDER_AMOUNTS, messy_dir)


def test_restatement_deletes_only_stale_rows_for_its_month_and_basis(
    spark, tmp_path, output_dir
):
    def write_source(name, status):
        orders = [
            (1, 7, 1, "2024-05-02", "2024-05-03", status, "S", ENTERED_AT),
            (2, None, 1, "2024-05-31", None, "A", "S", ENTERED_AT),
            (3, 7, 1, "2024-06-01", None, status, "S", ENTERED_AT),
        ]
        return write_tables(tmp_path / name, sales_orders=orders)

    before_dir = write_source("before", "F")
    after_dir = write_source("after", "C")
    for month, basis in [
        ("2024-05-01", "EMISSAO"),
        ("2024-05-01", "BAIXA"),
        ("2024-06-01", "EMISSAO"),
    ]:
        stored_totals.restate_order_counts(
            spark, before_dir, output_dir, month, 1, basis
        )
    for _ in range(2):
        counts_df = stored_totals.restate_order_counts(
            spark, after_dir, output_dir, "2024-05-01", 2
        )
        rows = Counter(
            (row.month.month, row.customer_id, row.basis, row.batch_no)
            for row in counts_df.collect()
        )
        assert rows == Counter(
            [(5, None, "EMISSAO", 2), (5, 7, "BAIXA", 1), (6, 7, "EMISSAO", 1)]
        )


def test_audit_overwrites_previous_failures(spark, messy_dir, tmp_path, output_dir):
    source_integrity_audit(spark, messy_dir, output_dir)
    source_dir = write_tables(tmp_path / "source", order_lines=[(5, "x", "1.5", 2)] * 2)
    source_integrity_audit(spark, source_dir, output_dir)
    failures = INTEGRITY_FAILURES.at(spark, output_dir).read().collect()
    assert Counter(row.check_name for row in failures) == {
        "line_without_order": 2,
        "line_unknown_code": 2,
    }
    assert json.loads(failures[0].record) == {
        "order_id": 5,
        "fiscal_code": "x",
        "unit_price": 1.5,
        "quantity": 2,
    }
