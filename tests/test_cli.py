"""Tests for the CLI, shuffle partition tuning and the session's shared directory."""

import json
from datetime import date
from types import SimpleNamespace

import pytest

from salestally import cli
from salestally.functions.rules import Codes
from salestally.plans.holidays import HOLIDAY_TABLE
from salestally.plans.scorecards import SECTOR_SCORECARD
from salestally.plans.year_to_date_sql import YTD_REPORT
from salestally.session import get_shared_dir, tune_shuffle_partitions
from salestally.sinks.database import DatabaseTable
from tests.support import assert_matches_sql, settings


@pytest.mark.parametrize("job", cli.discover_jobs())
def test_every_job_prints_help(job, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([job, "--help"])
    assert exc_info.value.code == 0
    assert job in capsys.readouterr().out


def test_job_runs_and_saves_result(spark, messy_dir, output_dir):
    period_args = ["--first-day", "2023-01-01", "--last-day", "31.10.2023"]
    cli.main(
        ["ytd_report", "--source-dir", messy_dir, *period_args, "--save", output_dir]
    )
    assert_matches_sql(spark.read.parquet(output_dir), YTD_REPORT, messy_dir)


def test_loads_connection_settings_from_file(spark, messy_dir, database, tmp_path):
    config_path = tmp_path / "connection.json"
    config_path.write_text(json.dumps({"url": database.url}))
    args = [
        "--source-dir",
        messy_dir,
        "--database",
        str(config_path),
        "--run-date",
        "2024-05-23",
    ]
    cli.main(["publish_to_database", *args])
    assert DatabaseTable(spark, database, SECTOR_SCORECARD).exists()


def test_loads_code_lists_from_file(tmp_path):
    codes_path = tmp_path / "codes.json"
    codes_path.write_text(json.dumps({"reported_zones": [5]}))
    args = cli.build_parser().parse_args(
        ["ytd_report", "--source-dir", "x", "--codes", str(codes_path)]
    )
    assert args.codes == Codes(reported_zones=[5])


def test_loads_holiday_rules_from_file(spark, tmp_path, output_dir):
    rules_path = tmp_path / "rules.json"
    rules_path.write_text(json.dumps([{"day": -2, "kind": "branch", "unit": 3}]))
    year_args = ["--first-year", "2025", "--last-year", "2025"]
    cli.main(
        [
            "write_holiday_table",
            "--holidays-dir",
            output_dir,
            *year_args,
            "--rules",
            str(rules_path),
        ]
    )
    assert HOLIDAY_TABLE.at(spark, output_dir).read().collect() == [
        (date(2025, 4, 18), "branch", "3")
    ]


def test_fresh_flag_is_opt_in():
    parser = cli.build_parser()
    command = ["daily_reporting_run", "--source-dir", "x"]
    assert [
        parser.parse_args([*command, *flag]).fresh for flag in ([], ["--fresh"])
    ] == [False, True]


def test_streaming_job_drains_inbox_and_prints_table(
    spark, tmp_path, output_dir, capsys
):
    (tmp_path / "tracking_events").mkdir()
    cli.main(
        ["stream_order_status", "--inbox", str(tmp_path), "--output-dir", output_dir]
    )
    assert "last_recorded_at" in capsys.readouterr().out


def test_date_arguments_default_to_today_or_are_required():
    parser = cli.build_parser()
    assert (
        parser.parse_args(["sector_scorecard", "--source-dir", "x"]).run_date
        == date.today()
    )
    with pytest.raises(SystemExit):
        parser.parse_args(["sector_pace_history", "--source-dir", "x"])


@pytest.mark.parametrize(
    ("chosen", "input_bytes", "partitions"),
    [(7, 2**40, 7), (None, 2**40, 2**15), (None, 10**14, 200_000)],
)
def test_shuffle_partitions_scale_with_input_unless_configured(
    spark, chosen, input_bytes, partitions
):
    with settings(spark, {"spark.sql.shuffle.partitions": chosen}):
        tune_shuffle_partitions(spark, input_bytes)
        assert spark.conf.get("spark.sql.shuffle.partitions") == str(partitions)


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_shared_dir(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
