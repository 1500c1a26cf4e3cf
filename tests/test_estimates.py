"""Tests for results with no exact SQL equivalent: error bounds of approximations and equations of numerical solvers."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pyarrow.parquet as pq
import pytest

from salestally.plans import estimates, estimates_sql
from salestally.plans.targets import (
    REJECTED_TARGETS,
    load_target_files,
    sector_branch_target_split,
)
from salestally.plans.targets_sql import TARGET_GRID
from salestally.plans.tracking import tracking_dispatch_odds
from salestally.sources.schemas import SOURCE_SCHEMAS
from salestally.sources.target_files import write_target_files
from tests.support import make_df, collect_multiset, run_sql, to_tuples, write_tables


@pytest.fixture(params=["sample", "messy"])
def source(request, data_dir, messy_dir):
    if request.param == "sample":
        return str(data_dir / "sf0.1")
    request.getfixturevalue("as_if_large")
    return messy_dir


def by_month_and_sector(rows):
    return {tuple(row[:2]): row[2:] for row in rows}


def test_active_customers_within_error_bounds(spark, source, output_dir):
    exact = by_month_and_sector(
        to_tuples(run_sql(estimates_sql.ACTIVE_CUSTOMERS, source))
    )
    estimated = by_month_and_sector(
        estimates.approx_active_customers(spark, source, output_dir).collect()
    )
    assert estimated.keys() == exact.keys()
    for key, counts in exact.items():
        assert estimated[key] == pytest.approx(counts, rel=0.03, abs=1)
    range_estimates = dict(
        estimates.active_customers_between(
            spark, output_dir, "2024-01-01", "2024-05-01"
        ).collect()
    )
    for (month, sector), (_, ytd_count) in exact.items():
        if month == date(2024, 5, 1):
            assert range_estimates[sector] == pytest.approx(ytd_count, rel=0.03, abs=1)


def test_order_value_quantiles_within_rank_error(spark, source):
    exact = by_month_and_sector(
        to_tuples(run_sql(estimates_sql.SORTED_ORDER_VALUES, source))
    )
    estimated = by_month_and_sector(
        estimates.approx_order_value_quantiles(spark, source).collect()
    )
    assert estimated.keys() == exact.keys()
    for key, (values,) in exact.items():
        count, *quantiles = estimated[key]
        assert count == len(values)
        assert quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            ranks = range(
                bisect_left(values, value) + 1, bisect_right(values, value) + 1
            )
            assert any(
                abs(rank - probability * count) <= 0.002 * count + 1 for rank in ranks
            )


def assert_heavy_customers_within_bounds(spark, source):
    exact = {
        tuple(row[:2]): row[2:]
        for row in to_tuples(run_sql(estimates_sql.CUSTOMER_LINES, source))
    }
    estimated = {
        tuple(row[:2]): row[2:]
        for row in estimates.approx_heavy_customers(spark, source).collect()
    }
    assert (
        estimated.keys()
        >= {key for key, (lines, total) in exact.items() if 100 * lines >= total}
        != set()
    )
    for key, (estimate, branch_lines) in estimated.items():
        lines, total = exact[key]
        assert (
            branch_lines == total
            and 200 * lines >= total
            and abs(estimate - lines) <= 0.002 * total
        )


def test_heavy_customers_within_error_bounds(spark, source, empty_dir):
    assert_heavy_customers_within_bounds(spark, source)
    assert not collect_multiset(estimates.approx_heavy_customers(spark, empty_dir))


def test_heavy_customers_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    customers = [*range(10, 30_010), *[1] * 310, *[2] * 140]
    source = write_tables(
        tmp_path,
        invoices=[
            (3, number, customer, None, "N", None, "2024-05-02")
            for number, customer in enumerate(customers)
        ],
        invoice_lines=[
            (3, number, *[None] * 9) for number in [*range(len(customers)), *[0] * 400]
        ],
    )
    assert_heavy_customers_within_bounds(spark, source)


def test_dispatch_odds_with_many_malformed_codes_and_rework_cycles(spark, tmp_path):
    # Event codes that start with a letter are intentionally malformed.
    logs = [
        ["1810", "2100", f"x{n}", "2300", "3000" if n % 3 else "9000"]
        for n in range(1200)
    ]
    logs.append(
        [code for n in range(5000) for code in ("2300", "2350", f"x{n % 40}")]
        + ["3000"]
    )
    logs.append([*(f"chain{n}" for n in range(200)), *["ping", "pong"] * 30, "2100"])
    start = datetime(2024, 5, 2)
    events = [
        (str(order), None, start.date(), code, start + timedelta(seconds=step))
        for order, log in enumerate(logs)
        for step, code in enumerate(log)
    ]
    test_dispatch_odds_meet_their_equations(
        spark, write_tables(tmp_path, tracking_events=events)
    )


def test_dispatch_odds_meet_their_equations(spark, source):
    events_by_order = defaultdict(set)
    for order_ref, _, event_date, code, entered_at in to_tuples(
        pq.read_table(f"{source}/tracking_events.parquet")
    ):
        if None not in (order_ref, event_date, code):
            events_by_order[order_ref.replace(",", "")].add(
                (event_date, entered_at, code)
            )
    transitions = defaultdict(list)
    for events in events_by_order.values():
        codes = [code for *_, code in sorted(events)]
        for code, next_code in zip(codes, [*codes[1:], None]):
            transitions[code].append(next_code)

    rows = tracking_dispatch_odds(spark, source).collect()
    odds = {None: 0, **{row.event_code: row.dispatch_odds for row in rows}}
    assert {row.event_code: row.event_count for row in rows} == {
        code: len(dsts) for code, dsts in transitions.items()
    }
    for code, dsts in transitions.items():
        mean = sum(odds[dst] for dst in dsts) / len(dsts)
        assert odds[code] == pytest.approx(
            {"3000": 1, "9000": 0}.get(code, mean), abs=1e-12
        )


def test_target_split_matches_marginals_and_scales_weights_biproportionally(
    spark, source
):
    join_keys = ["month", "sector", "branch_id", "weight"]
    grid = run_sql(TARGET_GRID, source).to_pandas()
    split = sector_branch_target_split(spark, source).toPandas()
    cells = grid.merge(split, on=join_keys)
    assert len(cells) == len(grid) == len(split) > 0
    for _, month_cells in cells.groupby("month"):
        pivoted = month_cells.pivot(index="sector", columns="branch_id")
        sectors = pivoted["sector_target"].max(axis=1)
        branches = pivoted["branch_target"].max()
        np.testing.assert_allclose(
            pivoted["allocated"].sum(axis=1), sectors, rtol=1e-10
        )
        np.testing.assert_allclose(
            pivoted["allocated"].sum(),
            branches * sectors.sum() / branches.sum(),
            rtol=1e-10,
        )
        factors = (pivoted["allocated"] / pivoted["weight"]).to_numpy()
        np.testing.assert_allclose(
            factors, np.outer(factors[:, 0], factors[0]) / factors[0, 0], rtol=1e-10
        )


def test_load_target_files_aggregates_valid_rows_and_rejects_invalid_rows(
    spark, tmp_path, output_dir
):
    targets_by_kind = {
        "sector": [
            ("2023-05-01", "A", 1),
            ("2023-05-01", "A", 1),
            ("2024-05-01", "a", None),
            (None, "A", 3),
        ],
        "branch": [("2024-05-01", None, 4), ("2024-05-02", 3, 5)],
    }
    for kind, targets in targets_by_kind.items():
        write_target_files(
            make_df(spark, targets, SOURCE_SCHEMAS[f"{kind}_targets"]),
            str(tmp_path / "targets"),
            kind,
        )
    assert len(list((tmp_path / "targets").rglob("*.parquet"))) == 4
    assert collect_multiset(
        load_target_files(spark, str(tmp_path / "targets"), output_dir)
    ) == Counter(
        [
            ("sector", date(2023, 5, 1), "A", 2, Decimal(2)),
            ("sector", date(2024, 5, 1), "a", 1, None),
            ("branch", date(2024, 5, 1), None, 1, Decimal(4)),
        ]
    )
    rejected_df = (
        REJECTED_TARGETS.at(spark, output_dir).read().select("kind", "unit", "reason")
    )
    assert collect_multiset(rejected_df) == Counter(
        [("sector", "A", "undated"), ("branch", "3", "not_first_of_month")]
    )
