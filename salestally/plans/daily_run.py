"""Daily run orchestration: publish all reports and the feed, resuming an interrupted run or starting a new one."""

from __future__ import annotations

import hashlib
import json
import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, date, datetime
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from salestally import defaults
from salestally.files import Folder
from salestally.functions.dates import Holidays
from salestally.functions.rules import DEFAULT_CODES, Codes
from salestally.operators.reports import union_job_results
from salestally.periods import DateLike, Period, as_date
from salestally.plans.feed import TRACKING_FEED, recent_imports
from salestally.plans.holidays import resolve_holidays_for_year
from salestally.plans.scorecards import (
    BRANCH_SCORECARD,
    SECTOR_SCORECARD,
    branch_indicators,
    build_overwrite_predicate,
    compute_sector_indicators,
)
from salestally.plans.year_to_date import (
    CUMULATIVE_TARGETS,
    YTD_REPORT,
    build_ytd_report,
    build_cumulative_targets,
)
from salestally.session import checkpoint, resolve_output_dir
from salestally.sinks.database import DatabaseTable
from salestally.sinks.table import Table, TableLayout
from salestally.sources.tables import SourceTables, Tables

logger = logging.getLogger(__name__)

# Maps each published table, in job order, to the column used for its summary.
SUMMARY_COLUMNS = {
    SECTOR_SCORECARD: "value",
    BRANCH_SCORECARD: "value",
    YTD_REPORT: "value",
    CUMULATIVE_TARGETS: "target",
    TRACKING_FEED: "external_ref",
}
PUBLISHED_COLUMNS = "job month sector branch basis indicator value id target order_id external_ref status event_day"

# Factory that opens the Parquet or database table for a layout.
Destination = Callable[[TableLayout], Table | DatabaseTable]


@dataclass(frozen=True)
class RunCheckpoint:
    """A directory of marker files that records a run's start and its completed jobs."""

    folder: Folder

    def note(self, event: str) -> None:
        """Write a timestamped marker file for the event unless one already exists."""
        if not self.folder.exists(event):
            self.folder.write_text(event, datetime.now(UTC).isoformat())

    def unfinished(self) -> list[TableLayout]:
        """Return the layouts of the tables that the run has not yet published."""
        return [
            layout for layout in SUMMARY_COLUMNS if not self.folder.exists(layout.name)
        ]


@dataclass(frozen=True)
class DailyRun:
    """The dates and settings of one run."""

    run_date: date
    year_to_date: Period
    target_month: date
    feed_run_date: date
    holidays: Holidays
    codes: Codes
    targets_dir: str | None
    holidays_dir: str | None

    def record(self, work_folder: Folder, fresh: bool = False) -> RunCheckpoint:
        """Return the checkpoint of the latest run with these dates and settings, or a new one if ``fresh`` is set."""
        code_lists = {
            name: sorted(set(value))
            for name, value in vars(self.codes).items()
            if not isinstance(value, int)
        }
        holidays = sorted(set(map(as_date, self.holidays)))
        settings = json.dumps(
            vars(self) | {"holidays": holidays, "codes": vars(self.codes) | code_lists},
            default=str,
        )
        runs_folder = (
            work_folder
            / "runs"
            / f"{self.run_date}_{hashlib.sha256(settings.encode()).hexdigest()[:16]}"
        )
        latest_run_id = max(map(int, runs_folder.names()), default=0)
        return RunCheckpoint(runs_folder / str(max(latest_run_id + fresh, 1)))

    def calendar(self, spark: SparkSession) -> Holidays | DataFrame:
        """Return the holiday calendar used by the scorecards."""
        return resolve_holidays_for_year(
            Period.month_to_date(self.run_date).last.year,
            spark,
            self.holidays,
            self.holidays_dir,
        )

    def publish(
        self,
        run_checkpoint: RunCheckpoint,
        tables: Tables,
        destination: Destination,
        max_jobs: int | None = None,
        *,
        together: bool = False,
    ) -> None:
        """Publish the pending tables. Each report overwrites all rows in its scope, unless the report is empty.

        A job is marked complete after its commit. If interrupted in between, it is rerun; writes are idempotent.
        With ``together``, jobs are computed concurrently to use the cores that small stages leave idle.
        They are still committed sequentially, in job order.
        """
        spark = run_checkpoint.folder.spark
        holidays = self.calendar(spark)
        overwrite_predicate = build_overwrite_predicate(self.run_date)
        all_rows = lit(True)
        jobs = {
            SECTOR_SCORECARD: lambda: compute_sector_indicators(
                tables, self.run_date, holidays
            ),
            BRANCH_SCORECARD: lambda: branch_indicators(
                tables, self.run_date, holidays
            ),
            YTD_REPORT: lambda: build_ytd_report(tables, self.year_to_date),
            CUMULATIVE_TARGETS: lambda: build_cumulative_targets(
                tables, self.target_month
            ),
            TRACKING_FEED: lambda: recent_imports(tables, self.feed_run_date),
        }
        run_checkpoint.note("started")
        pending_layouts = run_checkpoint.unfinished()[:max_jobs]
        with ThreadPoolExecutor(len(jobs)) as pool:

            def submit_job(job: Callable[[], DataFrame]) -> Callable[[], DataFrame]:
                return pool.submit(
                    inheritable_thread_target(spark)(lambda: checkpoint(job()))
                ).result

            batch_getters = {
                layout: submit_job(jobs[layout]) if together else jobs[layout]
                for layout in pending_layouts
            }
            for layout, get_batch in batch_getters.items():
                table = destination(layout)
                if layout is TRACKING_FEED:
                    table.insert_ignore(get_batch())
                else:
                    table.refresh(
                        get_batch(),
                        (
                            overwrite_predicate
                            if layout in (SECTOR_SCORECARD, BRANCH_SCORECARD)
                            else all_rows
                        ),
                    )
                run_checkpoint.note(layout.name)
                logger.info("Published %s", layout.name)


def daily_reporting_run(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    run_date: DateLike | None = None,
    ytd_first_day: DateLike = defaults.YTD_FIRST_DAY,
    ytd_last_day: DateLike = defaults.YTD_LAST_DAY,
    feed_run_date: DateLike | None = None,
    holidays: Holidays = defaults.HOLIDAYS,
    codes: Codes = DEFAULT_CODES,
    targets_dir: str | None = None,
    target_month: DateLike | None = None,
    holidays_dir: str | None = None,
    fresh: bool = False,
    max_jobs: int | None = None,
    base_dir: str | None = None,
) -> DataFrame:
    """Run any of the five daily jobs still pending for these dates and settings, and summarise their tables.

    A restart resumes the latest run and skips completed jobs. ``fresh`` starts a new run that
    rereads all sources, picking up corrected orders, edited targets and newer events. Report
    rows that are no longer produced are deleted, while the feed is append-only.

    By default, the feed runs for ``run_date`` and targets are summed through the month of
    ``ytd_last_day``. If set, ``targets_dir`` supplies the yearly target files and ``holidays_dir``
    the holiday table. Nothing is written unless all source files pass schema validation.
    ``max_jobs`` stops the run early, leaving the remaining jobs for a restart. Tables missing from
    ``source_dir`` are read from ``base_dir``, so a revised source only needs the changed tables.
    """
    run = DailyRun(
        as_date(run_date or defaults.RUN_DATE),
        Period.between(ytd_first_day, ytd_last_day),
        as_date(target_month or ytd_last_day),
        as_date(feed_run_date or run_date or defaults.FEED_RUN_DATE),
        holidays,
        codes,
        targets_dir,
        holidays_dir,
    )
    tables = SourceTables(spark, source_dir, codes, targets_dir, base_dir=base_dir)
    tables.check()
    output_folder = Folder(spark, resolve_output_dir(spark, output_dir))
    run_checkpoint = run.record(output_folder, fresh)
    run.publish(
        run_checkpoint,
        tables,
        lambda layout: layout.at(spark, output_folder.path),
        max_jobs,
        together=True,
    )
    return summarise_published_tables(spark, output_folder.path)


def rehearse_restart(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    stop_after: int = 2,
) -> DataFrame:
    """Test recovery on a new cluster or storage system by stopping the daily run early and resuming it."""
    output_path = resolve_output_dir(spark, output_dir)
    daily_reporting_run(spark, source_dir, output_path, max_jobs=stop_after)
    return daily_reporting_run(spark, source_dir, output_path)


def summarise_published_tables(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return each published table's row count, with the null count and sum of its summary column."""

    def summarise_table(layout: TableLayout, column: str) -> DataFrame:
        df = layout.at(spark, output_dir).read()
        numeric_value = (
            col(column)
            if dict(df.dtypes)[column] == "double"
            else lit(None).cast("double")
        )
        return df.agg(
            lit(layout.name).alias("job"),
            count("*").alias("published_rows"),
            count_if(col(column).isNull()).alias("null_values"),
            F.sum(numeric_value).alias("value_sum"),
        )

    return reduce(
        DataFrame.unionByName,
        (summarise_table(layout, column) for layout, column in SUMMARY_COLUMNS.items()),
    )


def published_rows(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return all rows of the five daily tables, labelled by job. Columns missing from a table are null."""
    return union_published_tables(lambda layout: layout.at(spark, output_dir))


def union_published_tables(destination: Destination) -> DataFrame:
    """Read and union the five daily tables from the given destination."""
    combined = union_job_results(
        {layout.name: destination(layout).read() for layout in SUMMARY_COLUMNS}
    )
    return combined.select(*PUBLISHED_COLUMNS.split())
