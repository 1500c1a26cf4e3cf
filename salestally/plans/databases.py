"""Jobs that extract data from the operational database or load it into the reporting database."""

from __future__ import annotations

from collections.abc import Sequence
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from salestally import defaults
from salestally.files import Folder
from salestally.functions.dates import Holidays, month_start
from salestally.functions.labels import BASES
from salestally.functions.money import cast_exact_amount
from salestally.functions.rules import DEFAULT_CODES, Codes
from salestally.operators.reports import union_job_results
from salestally.operators.sales import ADDRESS_KEY
from salestally.periods import DateLike, Period, as_date
from salestally.plans.daily_run import DailyRun, union_published_tables
from salestally.plans.feed import LOOKBACK_DAYS, TRACKING_FEED, recent_imports
from salestally.plans.holidays import resolve_holidays_for_year
from salestally.plans.scorecards import (
    BRANCH_SCORECARD,
    SECTOR_SCORECARD,
    branch_indicators,
    build_overwrite_predicate,
    build_branch_scorecard,
    build_sector_scorecard,
    compute_sector_indicators,
)
from salestally.plans.year_to_date import YTD_REPORT, aggregate_period_sales
from salestally.session import checkpoint, resolve_output_dir
from salestally.sinks.database import DatabaseTable
from salestally.sinks.table import TableLayout
from salestally.sources.conditions import (
    ALWAYS_TRUE,
    is_in_periods,
    is_in,
    is_within_high_water_mark,
)
from salestally.sources.connection import Database
from salestally.sources.database import read_query, read_query_file, read_table
from salestally.sources.operational import OPERATIONAL_TABLES, OperationalSource
from salestally.sources.schemas import OPTIONAL_COLUMNS
from salestally.sources.summed_extracts import (
    SUMMED_TABLES,
    read_aggregated_daily_revenue,
    read_aggregated_daily_sales,
)
from salestally.sources.tables import SourceTables
from salestally.sources.target_files import TARGET_KINDS, read_target_files

DEFAULT_READERS = 8

SUMMED_COLUMNS = "job day month sector branch basis indicator sales value id"
SECTOR_ORDER_COUNTS = TableLayout(
    "sector_order_counts",
    "month date, sector string, order_count bigint, batch_no int",
    keys=("month", "sector"),
)


def database_query_extract(
    spark: SparkSession,
    database: Database,
    sql_file: str | None = None,
    split_by: Sequence[str] = (),
    readers: int = DEFAULT_READERS,
) -> DataFrame:
    """Run a SQL file on the database. The default query returns the sector of each customer's billing address.

    The read is partitioned by the ``split_by`` columns, or by customer address for the default query.
    """
    if sql_file:
        return read_query_file(spark, database, sql_file, split_by, readers)
    sql = (
        resources.files(__package__).joinpath("customer_sectors.sql").read_text("utf-8")
    )
    return read_query(spark, database, sql, split_by or ADDRESS_KEY, readers)


def database_table_read(
    spark: SparkSession,
    database: Database,
    table: str,
    split_by: Sequence[str] = (),
    readers: int = DEFAULT_READERS,
    mark_column: str | None = None,
) -> DataFrame:
    """Read a full database table, in parallel if ``split_by`` specifies partition columns.

    ``mark_column`` is a numeric or time column that increases as rows are added. Its current maximum
    is the high-water mark for all readers, so every partition and retry uses the same cutoff.
    """
    predicate = ALWAYS_TRUE
    if mark_column:
        (high_water_mark,) = read_query(
            spark, database, f"SELECT MAX({mark_column}) AS mark FROM {table}"
        ).first()
        predicate = is_within_high_water_mark(mark_column, high_water_mark)
    return read_table(spark, database, table, split_by, readers, within=predicate)


def copy_source_tables(
    spark: SparkSession,
    database: Database,
    source_dir: str,
    readers: int = DEFAULT_READERS,
) -> None:
    """Populate a new source directory from the identically named tables or views in the operational database.

    Columns are cast to their declared types. Orders and invoices inserted after the copy starts are
    excluded along with their lines, even when an interrupted copy is resumed. The sales target tables
    are maintained manually and are not copied.
    """
    source = OperationalSource(spark, database)
    folder = Folder(spark, source_dir)
    if all(folder.exists(f"{name}.parquet") for name in OPERATIONAL_TABLES):
        raise FileExistsError(f"{source_dir} already holds a whole copy.")
    source.check()
    source.fetch(folder, {}, readers)


def database_reporting_run(
    spark: SparkSession,
    operational: Database,
    reporting: Database,
    targets_dir: str,
    work_dir: str,
    run_date: DateLike = defaults.RUN_DATE,
    ytd_first_day: DateLike = defaults.YTD_FIRST_DAY,
    ytd_last_day: DateLike = defaults.YTD_LAST_DAY,
    holidays: Holidays = defaults.HOLIDAYS,
    codes: Codes = DEFAULT_CODES,
    readers: int = DEFAULT_READERS,
    holidays_dir: str | None = None,
    fresh: bool = False,
) -> DataFrame:
    """Run the five daily jobs from the operational database into the reporting database and return all their rows.

    Nothing is written unless the operational tables and the yearly target files have the required
    columns. Documents and events for the reporting dates, with only their related lines, customers
    and routes, are then extracted once into ``work_dir``, which also holds the run checkpoint. A restart
    extracts and publishes only what is pending, while ``fresh`` starts a new run. Each table is updated in
    one transaction. A scorecard overwrites all rows for its months and indicators, so a removed sector
    or branch leaves no stale rows. The feed is append-only.
    """
    ytd_period = Period.between(ytd_first_day, ytd_last_day)
    run_day = as_date(run_date)
    run = DailyRun(
        run_day,
        ytd_period,
        ytd_period.last,
        run_day,
        holidays,
        codes,
        targets_dir,
        holidays_dir,
    )
    run_checkpoint = run.record(Folder(spark, work_dir), fresh)

    def open_reporting_table(layout: TableLayout) -> DatabaseTable:
        return DatabaseTable(spark, reporting, layout)

    if run_checkpoint.unfinished():
        source = OperationalSource(spark, operational)
        staging_folder = run_checkpoint.folder / "source"
        tables = SourceTables(spark, staging_folder.path, codes, targets_dir)
        source.check()
        tables.check(TARGET_KINDS)
        source.fetch(
            staging_folder,
            _build_source_predicates(run, source),
            readers,
            skipped=OPTIONAL_COLUMNS,
        )
        run.publish(run_checkpoint, tables, open_reporting_table)
    return union_published_tables(open_reporting_table)


def database_summed_reports(
    spark: SparkSession,
    operational: Database,
    targets_dir: str,
    output_dir: str | None = None,
    run_date: DateLike = defaults.RUN_DATE,
    ytd_first_day: DateLike = defaults.YTD_FIRST_DAY,
    ytd_last_day: DateLike = defaults.YTD_LAST_DAY,
    holidays: Holidays = defaults.HOLIDAYS,
    codes: Codes = DEFAULT_CODES,
    holidays_dir: str | None = None,
) -> DataFrame:
    """Publish both scorecards and the year-to-date report, pushing the daily aggregation down to the database.

    Use this when the database can handle the load or raw documents must not be exported. Each of the
    three extracts is computed once. The result is the union of the extracts and the reports.
    """
    mtd_period = Period.month_to_date(run_date)
    ytd_period = Period.between(ytd_first_day, ytd_last_day)
    OperationalSource(spark, operational).check(SUMMED_TABLES)
    sector_targets, branch_targets = (
        read_target_files(spark, targets_dir, kind) for kind in ("sector", "branch")
    )
    calendar = resolve_holidays_for_year(
        mtd_period.last.year, spark, holidays, holidays_dir
    )

    sales = checkpoint(
        read_aggregated_daily_sales(
            spark,
            operational,
            codes,
            mtd_period,
            mtd_period.year_earlier().whole_months(),
        )
    )
    ytd_sales = checkpoint(
        read_aggregated_daily_sales(
            spark, operational, codes, ytd_period, flagged_only=True
        )
    )
    revenue = checkpoint(
        read_aggregated_daily_revenue(spark, operational, codes, mtd_period)
    )
    branch = col("branch_id").cast("string").alias("branch")
    net_revenue = cast_exact_amount("net_revenue").alias("sales")
    results = {
        "sector_sales_extract": sales,
        "ytd_sales_snapshot": ytd_sales,
        "branch_daily_net": revenue.select("day", branch, net_revenue),
    }
    output_path = resolve_output_dir(spark, output_dir)
    for layout, report, overwrite_predicate in [
        (
            SECTOR_SCORECARD,
            build_sector_scorecard(sales, sector_targets, run_date, calendar),
            build_overwrite_predicate(run_date),
        ),
        (
            BRANCH_SCORECARD,
            build_branch_scorecard(revenue, branch_targets, run_date, calendar),
            build_overwrite_predicate(run_date),
        ),
        (YTD_REPORT, aggregate_period_sales(ytd_sales), lit(True)),
    ]:
        results[layout.name] = (
            layout.at(spark, output_path).refresh(report, overwrite_predicate).read()
        )
    return union_job_results(results).select(*SUMMED_COLUMNS.split())


def publish_to_database(
    spark: SparkSession,
    source_dir: str,
    database: Database,
    run_date: DateLike = defaults.RUN_DATE,
    holidays: Holidays = defaults.HOLIDAYS,
    codes: Codes = DEFAULT_CODES,
    targets_dir: str | None = None,
    holidays_dir: str | None = None,
) -> None:
    """Refresh both scorecards and append new feed rows in the reporting database, reading from ``source_dir``."""
    holidays = resolve_holidays_for_year(
        Period.month_to_date(run_date).last.year, spark, holidays, holidays_dir
    )
    tables = SourceTables(spark, source_dir, codes, targets_dir)
    overwrite_predicate = build_overwrite_predicate(run_date)
    DatabaseTable(spark, database, SECTOR_SCORECARD).refresh(
        compute_sector_indicators(tables, run_date, holidays), overwrite_predicate
    )
    DatabaseTable(spark, database, BRANCH_SCORECARD).refresh(
        branch_indicators(tables, run_date, holidays), overwrite_predicate
    )
    DatabaseTable(spark, database, TRACKING_FEED).insert_ignore(
        recent_imports(tables, run_date)
    )


def publish_sector_order_counts(
    orders: DataFrame, sectors: DataFrame, database: Database, batch_no: int
) -> DataFrame:
    """Count a batch of orders by issue month and sector, upsert the counts, and return the database table."""
    order_counts = (
        orders.filter(col("issue_date").isNotNull())
        .groupBy(*ADDRESS_KEY, month_start("issue_date").alias("month"))
        .count()
        .join(sectors, ADDRESS_KEY)
        .groupBy("month", "sector")
        .agg(
            F.sum(col("count") * col("copies")).alias("order_count"),
            lit(batch_no).alias("batch_no"),
        )
    )
    return (
        DatabaseTable(orders.sparkSession, database, SECTOR_ORDER_COUNTS)
        .upsert(order_counts)
        .read()
    )


def _build_source_predicates(
    run: DailyRun, source: OperationalSource
) -> dict[str, str]:
    """Build the SQL predicates that select a run's orders, invoices and events."""
    mtd_period = Period.month_to_date(run.run_date)
    event_predicate = is_in_periods(
        ["event_date"],
        Period(run.feed_run_date, run.feed_run_date).with_lead_in(LOOKBACK_DAYS),
    )
    if source.can_compare("tracking_events", "event_code"):
        event_predicate += f" AND {is_in('event_code', run.codes.import_events)}"
    return {
        "sales_orders": is_in_periods(
            BASES.values(), mtd_period, mtd_period.year_earlier(), run.year_to_date
        ),
        "invoices": is_in_periods(["issue_date"], mtd_period),
        "tracking_events": event_predicate,
    }
