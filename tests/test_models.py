"""The models beat simple baselines on later data, do not leak future data, and score new rows once persisted."""

import shutil
from datetime import date

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from salestally.models import customers, orders, pace, targets
from salestally.models.store import get_model_folder
from salestally.plans.history_sql import SECTOR_SCORECARD_BACKFILL
from salestally.plans.scorecards import sector_scorecard
from salestally.sources.schemas import SOURCE_SCHEMAS
from salestally.sources.target_files import read_target_files
from tests.support import make_df, run_sql, write_tables

CUTOFF = date(2024, 7, 1)
PREDICTIONS = {
    pace.month_end_sales_forecast: "forecast",
    pace.learned_pace_curve: "learned_share",
    orders.settlement_delay_model: "predicted_days",
    orders.order_cancellation_risk: "risk",
    customers.customer_lapse_risk: "risk",
    customers.customer_segments: "segment",
    targets.next_year_target_proposal: "target",
}


def roc_auc(labels, scores):
    """Return the ROC AUC: the fraction of positive-negative pairs that the scores rank correctly."""
    num_positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2
    return u_statistic / (num_positives * (~labels).sum())


def mean_absolute_error(predicted, actual):
    return (predicted.astype(float) - actual.astype(float)).abs().mean()


def get_monthly_actuals(source_dir):
    """Return monthly sales per sector for 2024, by issue date."""
    months = run_sql(SECTOR_SCORECARD_BACKFILL, source_dir).to_pandas()
    return months.query("basis == 'EMISSAO' and sector != 'GERAL'").dropna(
        subset="sales"
    )


def copy_with_modified_future_orders(source_dir, dest_dir, since, transform):
    """Copy the tables, applying ``transform`` to orders issued on or after ``since``. A None result drops the order."""
    dest_dir.mkdir()
    for name in SOURCE_SCHEMAS.keys() - {"sales_orders"}:
        shutil.copyfile(f"{source_dir}/{name}.parquet", dest_dir / f"{name}.parquet")
    table = pq.read_table(f"{source_dir}/sales_orders.parquet")
    rows = (
        transform(row) if row["issue_date"] and row["issue_date"] >= since else row
        for row in table.to_pylist()
    )
    pq.write_table(
        pa.Table.from_pylist(list(filter(None, rows)), table.schema),
        dest_dir / "sales_orders.parquet",
    )
    return str(dest_dir)


def cancel(order):
    return {**order, "status": "C", "settle_date": None}


def thin_out(order):
    return order if order["order_id"] % 3 == 0 else None


def assert_same_predictions(expected, actual, keys, column):
    merged = expected.merge(actual, on=keys)
    assert len(merged) == len(actual) > 0
    np.testing.assert_allclose(merged[f"{column}_x"], merged[f"{column}_y"], rtol=1e-9)


@pytest.mark.parametrize("job", PREDICTIONS, ids=lambda job: job.__name__)
def test_predictions_are_finite_on_messy_tiny_and_empty_tables(
    spark, messy_dir, empty_dir, tmp_path, as_if_large, job
):
    tiny_dir = write_tables(
        tmp_path,
        fiscal_codes=[("F", "V")],
        zones=[(20, None)],
        addresses=[(1, 1, 20, "S")],
        sales_orders=[
            (n, 1, 1, day, day, "F", "S", day)
            for n, day in enumerate(["2024-06-30", "2024-07-20"])
        ],
        order_lines=[(0, "F", 1, 1), (1, "F", 1, 1)],
    )
    for source_dir in (messy_dir, tiny_dir, empty_dir):
        result = job(spark, source_dir).toPandas()
        predicted = result[PREDICTIONS[job]].astype(float)
        is_skipped = (
            result.skipped_because.notna() if "skipped_because" in result else False
        )
        assert (np.isfinite(predicted) != is_skipped).all()
        assert len(predicted) or source_dir == empty_dir


def test_month_end_forecast(spark, sample_dir, tmp_path):
    result = pace.month_end_sales_forecast(spark, sample_dir).toPandas()
    linear_baseline = (
        result.to_date.astype(float)
        * pd.to_datetime(result.month).dt.days_in_month
        / 15
    )
    assert mean_absolute_error(
        result.forecast, result.actual
    ) < 0.75 * mean_absolute_error(linear_baseline, result.actual)

    merged = result.merge(get_monthly_actuals(sample_dir), on=["month", "sector"])
    assert len(merged) > 40 and (merged.actual == merged.sales).all()

    modified_dir = copy_with_modified_future_orders(
        sample_dir, tmp_path / "other", date(2024, 9, 16), thin_out
    )
    partial_result = pace.month_end_sales_forecast(
        spark, modified_dir, last_month="2024-09-01"
    ).toPandas()
    assert_same_predictions(result, partial_result, ["month", "sector"], "forecast")


def test_learned_pace_curve(spark, sample_dir, tmp_path):
    curve = pace.learned_pace_curve(spark, sample_dir).toPandas().sort_values("day")
    assert len(curve) == 366
    assert mean_absolute_error(
        curve.learned_share, curve.actual_share
    ) < 0.6 * mean_absolute_error(curve.even_share, curve.actual_share)
    for _, month in curve.groupby(pd.to_datetime(curve.day).dt.month):
        assert (
            month.learned_share.is_monotonic_increasing
            and month.learned_share.iloc[0] >= 0
        )
        assert list(month.iloc[-1, 1:]) == [1, 1, 1]

    modified_dir = copy_with_modified_future_orders(
        sample_dir, tmp_path / "other", date(2024, 1, 1), thin_out
    )
    assert_same_predictions(
        curve,
        pace.learned_pace_curve(spark, modified_dir).toPandas(),
        "day",
        "learned_share",
    )


def test_settlement_delay(spark, sample_dir, tmp_path):
    result = orders.settlement_delay_model(spark, sample_dir).toPandas()
    median_baseline = pd.Series(result.actual_days.median(), result.index)
    assert result.predicted_days.min() >= 0
    assert mean_absolute_error(
        result.predicted_days, result.actual_days
    ) < 0.75 * mean_absolute_error(median_baseline, result.actual_days)

    def settle_before_issue(order):
        return {**order, "status": "C", "settle_date": date(2024, 1, 1)}

    modified_dir = copy_with_modified_future_orders(
        sample_dir, tmp_path / "other", CUTOFF, settle_before_issue
    )
    assert_same_predictions(
        result,
        orders.settlement_delay_model(spark, modified_dir).toPandas(),
        "order_id",
        "predicted_days",
    )


def test_cancellation_risk(spark, sample_dir, tmp_path):
    result = orders.order_cancellation_risk(spark, sample_dir).toPandas()
    assert result.risk.between(0, 1).all()
    assert roc_auc(result.cancelled, result.risk) > 0.67
    assert result.risk.mean() == pytest.approx(result.cancelled.mean(), abs=0.01)

    modified_dir = copy_with_modified_future_orders(
        sample_dir, tmp_path / "other", CUTOFF, cancel
    )
    assert_same_predictions(
        result,
        orders.order_cancellation_risk(spark, modified_dir).toPandas(),
        "order_id",
        "risk",
    )


def test_latest_saved_model_scores_new_orders(spark, sample_dir, empty_dir, output_dir):
    model_folder = get_model_folder(spark, output_dir, orders.CANCELLATION_MODEL)
    rows = [
        (n, -1, 1, "2025-01-06", None, "A", flag, "2025-01-06")
        for n, flag in enumerate("SX")
    ]
    orders_df = make_df(spark, rows, SOURCE_SCHEMAS["sales_orders"])
    lines_df = make_df(spark, [], SOURCE_SCHEMAS["order_lines"])
    with pytest.raises(FileNotFoundError):
        orders.score_cancellation(orders_df, lines_df, model_folder)
    for source_dir in (empty_dir, sample_dir):
        orders.order_cancellation_risk(spark, source_dir, output_dir)
    risks = dict(
        orders.score_cancellation(orders_df, lines_df, model_folder)
        .select("fin_flag", "risk")
        .collect()
    )
    assert 0 < 2 * risks["S"] < risks["X"] < 0.5


def test_saved_models_reproduce_fit_time_predictions(spark, messy_dir, output_dir):
    risks = orders.order_cancellation_risk(spark, messy_dir, output_dir).toPandas()
    delays = orders.settlement_delay_model(spark, messy_dir, output_dir).toPandas()
    rescored = orders.score_new_orders(
        spark, messy_dir, output_dir, "2024-10-01"
    ).toPandas()
    assert_same_predictions(risks, rescored, "order_id", "risk")
    assert_same_predictions(delays, rescored, "order_id", "predicted_days")


def test_lapse_risk(spark, sample_dir, tmp_path):
    result = customers.customer_lapse_risk(spark, sample_dir).toPandas()
    assert result.risk.between(0, 1).all()
    assert roc_auc(result.lapsed, result.risk) > 0.72

    issued_orders = pd.read_parquet(f"{sample_dir}/sales_orders.parquet").dropna(
        subset=["customer_id", "issue_date"]
    )
    expected = set()
    for customer, issue_dates in issued_orders.groupby("customer_id").issue_date:
        recent_dates = issue_dates[
            (issue_dates >= date(2024, 1, 1)) & (issue_dates < CUTOFF)
        ]
        if len(recent_dates):
            is_retained = issue_dates.between(CUTOFF, date(2024, 12, 31)).any()
            expected.add(
                (
                    customer,
                    len(recent_dates),
                    (CUTOFF - recent_dates.max()).days,
                    not is_retained,
                )
            )
    assert set(result.drop(columns="risk").itertuples(index=False)) == expected

    modified_dir = copy_with_modified_future_orders(
        sample_dir, tmp_path / "other", CUTOFF, thin_out
    )
    assert_same_predictions(
        result,
        customers.customer_lapse_risk(spark, modified_dir).toPandas(),
        "customer_id",
        "risk",
    )


def test_segments_are_compact_and_assignable_to_new_customers(
    spark, sample_dir, output_dir
):
    result = customers.customer_segments(spark, sample_dir, output_dir).toPandas()
    log_features = np.log1p(result[["sales", "order_count", "idle_days"]].astype(float))
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(result.segment).mean()
    distances = ((scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == result.segment).mean() > 0.97
    assert (
        distances[result.index, result.segment].sum()
        < 0.3 * (scaled_features.to_numpy() ** 2).sum()
    )

    new_customer_df = make_df(
        spark,
        [(10**7, 900, 0)],
        "sales decimal(38,6), order_count bigint, idle_days int",
    )
    model_folder = get_model_folder(spark, output_dir, "customer_segments")
    assert customers.assign_segments(new_customer_df, model_folder).first().segment == 4


def test_projection_recovers_level_trend_seasonality_and_working_days(spark):
    def synthetic_amount(level, year, month):
        month_start = np.datetime64(f"{year}-{month:02}")
        working_days = np.busday_count(month_start, month_start + 1)
        return float(level * 1.1 ** (year - 2022) * (1 + month / 10) * working_days)

    levels = {"small": 10, None: 500}
    rows = [
        (
            "sector",
            unit,
            date(year, month, 1),
            "results",
            synthetic_amount(level, year, month),
        )
        for unit, level in levels.items()
        for year in (2022, 2023)
        for month in range(1, 13)
    ]
    history_df = make_df(
        spark,
        rows,
        "kind string, unit string, month date, learned_from string, amount double",
    )
    projected = {
        (row.unit, row.month.month): row.amount
        for row in targets.project_year(history_df, 2024, []).collect()
    }
    expected = {
        (unit, month): synthetic_amount(level, 2024, month)
        for unit, level in levels.items()
        for month in range(1, 13)
    }
    assert projected == pytest.approx(expected)


def test_proposals_beat_prior_year_baseline_and_are_saved_as_target_files(
    spark, sample_dir, output_dir
):
    proposal = targets.next_year_target_proposal(
        spark, sample_dir, output_dir, year=2024
    ).toPandas()
    proposal = proposal[proposal.skipped_because.isna()]
    assert (proposal.groupby(["kind", "unit"], dropna=False).size() == 12).all()
    assert set(proposal.query("kind == 'branch' and unit == '1'").learned_from) == {
        "targets"
    }

    sectors = proposal.query("kind == 'sector' and learned_from == 'results'")
    assert sectors.target.sum() == 2 * sectors.query("unit == 'GERAL'").target.sum()
    actuals = (
        get_monthly_actuals(sample_dir)
        .drop(columns="target")
        .dropna(subset="last_year")
    )
    merged = sectors.merge(
        actuals, left_on=["target_date", "unit"], right_on=["month", "sector"]
    )
    assert mean_absolute_error(merged.target, merged.sales) < mean_absolute_error(
        merged.last_year, merged.sales
    )

    for kind, rows in proposal.groupby("kind"):
        saved = read_target_files(
            spark, f"{output_dir}/proposed_targets_2024", kind
        ).toPandas()
        assert sorted(saved.target) == sorted(rows.target)


def test_constant_sales_yield_flat_targets_used_by_scorecard(
    spark, tmp_path, output_dir, caplog
):
    days = pd.bdate_range("2020-01-01", "2024-12-31").date
    source_dir = write_tables(
        tmp_path / "source",
        fiscal_codes=[("F", "V")],
        zones=[(20, "NORTH")],
        addresses=[(1, 1, 20, "S")],
        sales_orders=[
            (order_id, 1, 1, day, None, "A", "S", "2024-01-01")
            for order_id, day in enumerate(days)
        ],
        order_lines=[(order_id, "F", 100, 1) for order_id in range(len(days))],
        sector_targets=[("2024-03-01", "NORHT", 5)],
        branch_targets=[
            ("2024-12-01", 9, 2200),
            ("2023-12-01", 7, 1),
            ("2024-12-01", None, 1),
        ],
    )
    rows = targets.next_year_target_proposal(
        spark, source_dir, output_dir, 2025, holidays=["2024-05-01"]
    ).collect()
    assert "No holidays are listed for 2020, 2021, 2022, 2023, 2025" in caplog.text
    months = np.arange("2025-01", "2026-01", dtype="datetime64[M]")
    for unit in ("NORTH", "9"):
        proposed = sorted(
            (row.target_date, row.target) for row in rows if row.unit == unit
        )
        assert [target for _, target in proposed] == (
            100 * np.busday_count(months, months + 1)
        ).tolist()
    skipped = {row.unit: row.skipped_because for row in rows if row.target is None}
    assert skipped == {
        "NORHT": "no_such_sector",
        "7": "inactive_last_year",
        None: "no_such_branch",
    }

    targets_dir = f"{output_dir}/proposed_targets_2025"
    scorecard = sector_scorecard(
        spark, source_dir, run_date="2025-02-11", targets_dir=targets_dir
    )
    assert {
        row.value for row in scorecard.where("indicator = 'META MES ATUAL'").collect()
    } == {2000}


def test_lapse_cutoff_dates_cover_every_complete_half_year(spark):
    months = pd.date_range("2021-12-01", "2024-12-01", freq="MS").date
    orders_df = make_df(spark, [(day,) for day in months], "issue_date date")
    expected = ["2024-07-01", "2024-01-01", "2023-07-01", "2023-01-01", "2022-07-01"]
    assert list(map(str, customers._get_cutoff_dates(orders_df, CUTOFF))) == expected
