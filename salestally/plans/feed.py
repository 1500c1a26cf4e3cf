"""Tracking feed jobs: publish imported, routed orders with their external reference, without duplicates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, greatest, least, lit

from salestally import defaults
from salestally.functions.dates import to_local_date
from salestally.functions.rules import DEFAULT_CODES, Codes
from salestally.operators.tracking import (
    feed_columns,
    build_feed_rows,
    import_events,
    filter_routed_events,
)
from salestally.periods import DateLike, Period
from salestally.sinks.partitions import by_dotted_month
from salestally.sinks.table import TableLayout
from salestally.sources.tables import SourceTables, Tables

# Each run processes events from its run date and this many preceding days.
LOOKBACK_DAYS = 1

TRACKING_FEED = TableLayout(
    "tracking_feed",
    "order_id string, external_ref string, status string, event_day string, first_run date",
    keys=("order_id", "external_ref", "event_day"),
    partitioning=by_dotted_month("event_day"),
    lookup="order_id",
)


def tracking_feed(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    run_date: DateLike = defaults.FEED_RUN_DATE,
    codes: Codes = DEFAULT_CODES,
) -> DataFrame:
    """Append imports from the lookback window that are not yet in the feed table, and return the feed."""
    feed_rows = recent_imports(SourceTables(spark, source_dir, codes), run_date)
    return (
        TRACKING_FEED.at(spark, output_dir)
        .insert_ignore(feed_rows)
        .read()
        .drop("first_run")
    )


def recent_imports(tables: Tables, run_date: DateLike) -> DataFrame:
    """Return the candidate feed rows for a single run."""
    lookback_period = Period.between(run_date, run_date).with_lead_in(LOOKBACK_DAYS)
    recent_events = tables["tracking_events"].filter(
        lookback_period.contains("event_date")
    )
    return build_feed_rows(
        recent_events, tables["order_routes"], tables.codes
    ).withColumn("first_run", lit(lookback_period.last))


def tracking_feed_catch_up(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    first_run: DateLike = defaults.FEED_FIRST_RUN,
    last_run: DateLike = defaults.FEED_LAST_RUN,
    codes: Codes = DEFAULT_CODES,
) -> DataFrame:
    """Backfill missed daily runs and return the feed with the run date that inserted each row.

    A run only sees events recorded on or before its date. Existing rows are never overwritten, so each
    row is attributed to the earliest run that could see it, and all runs can be replayed in one pass
    over the event log. The result is the same as running each day in turn or backfilling in smaller batches.
    """
    tables = SourceTables(
        spark, source_dir, codes, needs=["tracking_events.recorded_at"]
    )
    run_period = Period.between(first_run, last_run)
    events = tables["tracking_events"].filter(
        run_period.with_lead_in(LOOKBACK_DAYS).contains("event_date")
    )
    earliest_run = greatest(
        lit(run_period.first), col("event_date"), to_local_date("recorded_at")
    )
    latest_run = least(lit(run_period.last), date_add("event_date", LOOKBACK_DAYS))
    visible_events = (
        import_events(events, codes)
        .filter(earliest_run <= latest_run)
        .withColumn("first_run", earliest_run)
        .drop("recorded_at")
    )
    feed_rows = (
        filter_routed_events(visible_events, tables["order_routes"])
        .groupBy(*feed_columns())
        .agg(F.min("first_run").alias("first_run"))
    )
    return TRACKING_FEED.at(spark, output_dir).insert_ignore(feed_rows).read()
