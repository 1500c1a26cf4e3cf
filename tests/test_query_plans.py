"""The plans have the shape that large tables need."""

import re

import pytest

from salestally import defaults
from salestally.plans import (
    audits,
    corrections,
    customers,
    extracts,
    pace,
    reconciliations,
    settlement,
    trends,
    year_to_date,
)
from salestally.plans.feed import recent_imports
from salestally.plans.scorecards import branch_indicators, compute_sector_indicators
from salestally.sources import tables as tables_module
from salestally.sources.tables import SourceTables
from tests.support import max_partition_fraction, settings, write_tables

pytestmark = pytest.mark.usefixtures("as_if_large")


def sector_scorecard(spark, source_dir):
    return compute_sector_indicators(
        SourceTables(spark, source_dir), defaults.RUN_DATE, defaults.HOLIDAYS
    )


def branch_scorecard(spark, source_dir):
    return branch_indicators(
        SourceTables(spark, source_dir), defaults.RUN_DATE, defaults.HOLIDAYS
    )


def tracking_feed(spark, source_dir):
    return recent_imports(SourceTables(spark, source_dir), defaults.FEED_RUN_DATE)


LINE_JOBS = [
    sector_scorecard,
    branch_scorecard,
    year_to_date.ytd_report,
    year_to_date.ytd_attainment,
    extracts.sector_sales_extract,
    extracts.invoice_net_extract,
    pace.sector_pace_history,
    pace.target_shortfall_carryover,
    trends.rolling_sector_sales,
    trends.sales_rollup_cube,
    audits.order_line_exclusions,
    audits.invoice_line_exclusions,
    corrections.blanked_revenue_invoices,
    reconciliations.branch_tax_bridge,
    settlement.order_backlog_daily,
    customers.customer_growth_bridge,
]


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(job):
        with settings(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
            job(spark, sample_dir).explain()
        return capsys.readouterr().out

    return explain


def find_scan_nodes(plan, table):
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and re.search(rf"/{table}\.parquet", line)
    ]


def find_ancestor_nodes(plan, line):
    """The plan's nodes above one of its lines, nearest first."""
    lines = plan.splitlines()
    depth = None
    for node in reversed(lines[: lines.index(line) + 1]):
        name = node.lstrip(" :+-")
        if depth is None or len(node) - len(name) < depth:
            depth = len(node) - len(name)
            yield name


@pytest.mark.parametrize("job", LINE_JOBS, ids=lambda job: job.__name__)
def test_lines_are_read_once_and_summed_before_any_shuffle(plan_of, job):
    plan = plan_of(job)
    (scan,) = find_scan_nodes(plan, "(order|invoice)_lines")
    above = list(find_ancestor_nodes(plan, scan))
    first_shuffle = next(
        place for place, node in enumerate(above) if node.startswith("Exchange")
    )
    assert re.match(r"HashAggregate.*partial_", above[first_shuffle - 1])
    assert not re.search("Python|Pandas|CartesianProduct|NestedLoop", plan)


@pytest.mark.parametrize("job", LINE_JOBS, ids=lambda job: job.__name__)
def test_only_a_salted_join_scans_the_keys_of_the_lines_beforehand(
    spark, sample_dir, monkeypatch, job
):
    frame_type, scanned = type(spark.range(0)), []

    def recording(action):
        return lambda rows, *arguments: scanned.extend(rows.inputFiles()) or action(
            rows, *arguments
        )

    for name in ("collect", "count", "isEmpty", "checkpoint"):
        monkeypatch.setattr(frame_type, name, recording(getattr(frame_type, name)))
    job(spark, sample_dir)
    assert sum("_lines.parquet" in file for file in scanned) == (
        job is extracts.invoice_net_extract
    )


@pytest.mark.parametrize(
    ("job", "table", "pushed"),
    [
        (sector_scorecard, "sales_orders", "GreaterThanOrEqual(issue_date,2023-05-01)"),
        (sector_scorecard, "sales_orders", "LessThanOrEqual(settle_date,2024-05-22)"),
        (branch_scorecard, "invoices", "GreaterThanOrEqual(issue_date,2024-05-01)"),
        (branch_scorecard, "invoice_lines", "Not(EqualTo(branch_id,1))"),
        (
            year_to_date.ytd_report,
            "sales_orders",
            "LessThanOrEqual(issue_date,2023-10-31)",
        ),
        (tracking_feed, "tracking_events", "GreaterThanOrEqual(event_date,2024-05-09)"),
        (tracking_feed, "tracking_events", "EqualTo(event_code,1810)"),
    ],
)
def test_filters_reach_the_scans(plan_of, job, table, pushed):
    found = find_scan_nodes(plan_of(job), table)
    assert found and all(pushed in scan.split("PushedFilters")[1] for scan in found)


@pytest.mark.parametrize(
    "job", [sector_scorecard, year_to_date.ytd_report, branch_scorecard, tracking_feed]
)
def test_the_wanted_keys_reach_the_scan_of_the_undated_table(plan_of, job):
    (scan,) = find_scan_nodes(plan_of(job), "(order_lines|invoice_lines|order_routes)")
    assert re.search(
        r"LessThanOrEqual\((order_id|invoice_id|order_ref),",
        scan.split("PushedFilters")[1],
    )


def test_unused_columns_are_not_read(plan_of):
    assert not re.search("name_latin1|recorded_at", plan_of(year_to_date.ytd_report))


def test_rankings_are_cut_down_before_their_shuffle(plan_of):
    assert re.search(
        r"WindowGroupLimit .* 10, Partial", plan_of(customers.top_customers_by_sector)
    )


def test_lookup_tables_are_broadcast_only_while_small(plan_of, monkeypatch):
    assert "BroadcastExchange" in plan_of(audits.order_line_exclusions)
    monkeypatch.setattr(tables_module, "LOOKUP_BROADCAST_BYTES", 10)
    assert "BroadcastExchange" not in plan_of(audits.order_line_exclusions)


def test_an_invoice_with_very_many_groups_is_split_at_its_join(spark, tmp_path):
    source = write_tables(
        tmp_path,
        fiscal_codes=[("F", "V")],
        invoices=[(3, 1, 1, "2024-05-02", "N", "S", "2024-05-02")],
        invoice_lines=[
            (3, 1, "F", 1, 1, 0, book_value, 0, 0, 0, "S")
            for book_value in range(20_000)
        ],
    )
    groups = extracts.invoice_net_extract(spark, source)
    assert groups.count() == 20_000
    assert max_partition_fraction(groups) < 0.3
