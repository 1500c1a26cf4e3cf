"""Streaming jobs that update the tracking feed, order status and log throughput from the tracking log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, datediff, isnull, lit, struct

from salestally.functions.dates import to_local_date, truncate_to_hour
from salestally.functions.rules import DEFAULT_CODES, DISPATCHED_EVENT, Codes
from salestally.operators.joins import join_null_safe
from salestally.operators.tracking import build_feed_rows, filter_stage_events
from salestally.plans.feed import LOOKBACK_DAYS, TRACKING_FEED
from salestally.session import checkpoint
from salestally.sinks.partitions import by_id_block, by_month
from salestally.sinks.table import TableLayout
from salestally.sources.schemas import SOURCE_SCHEMAS
from salestally.sources.tables import SourceTables
from salestally.streaming.inbox import Inbox


def _get_latest_status(rows: DataFrame) -> DataFrame:
    latest_columns = ["last_date", "last_recorded_at", "last_code"]
    return rows.groupBy("order_id").agg(
        F.min("first_date").alias("first_date"),
        *(F.max(struct(*latest_columns))[name].alias(name) for name in latest_columns),
        bool_or("dispatched").alias("dispatched"),
    )


ORDER_STATUS = TableLayout(
    "order_status",
    "order_id string, first_date date, last_code string, last_date date, last_recorded_at timestamp_ntz, "
    "dispatched boolean",
    keys=("order_id",),
    partitioning=by_id_block("order_id"),
    combine=_get_latest_status,
)
THROUGHPUT = TableLayout(
    "tracking_throughput",
    "hour_start timestamp_ntz, event_code string, received bigint, distinct_events bigint, late_events bigint",
    keys=("hour_start", "event_code"),
)
# All distinct events seen so far, used to deduplicate redelivered events however late they arrive. Append-only.
SEEN_EVENTS = TableLayout(
    "seen_events",
    SOURCE_SCHEMAS["tracking_events"],
    partitioning=by_month("recorded_at"),
)


def stream_tracking_feed(
    spark: SparkSession,
    source_dir: str,
    inbox: Inbox,
    output_dir: str,
    codes: Codes = DEFAULT_CODES,
) -> DataFrame:
    """Publish each routed order's import event exactly once, as it arrives, and return the feed.

    The feed table is the only state. The daily feed job writes to the same table, so the two jobs are
    interchangeable given the same ``codes``; rows inserted here have a null ``first_run``.
    """
    feed = TRACKING_FEED.at(spark, output_dir)

    def process_batch(events: DataFrame, _: int) -> None:
        rows = build_feed_rows(
            events, SourceTables(spark, source_dir)["order_routes"], codes
        )
        feed.insert_ignore(rows.withColumn("first_run", lit(None)))

    inbox.consume(inbox.read(spark, "tracking_events"), feed, process_batch)
    return feed.read().drop("first_run")


def stream_order_status(
    spark: SparkSession, inbox: Inbox, output_dir: str
) -> DataFrame:
    """Maintain each order's latest tracking stage. Late or duplicate events never revert it to an earlier stage."""
    status_table = ORDER_STATUS.at(spark, output_dir)

    def process_batch(events: DataFrame, batch_id: int) -> None:
        status_updates = filter_stage_events(events).select(
            "order_id",
            col("event_date").alias("first_date"),
            col("event_code").alias("last_code"),
            col("event_date").alias("last_date"),
            col("recorded_at").alias("last_recorded_at"),
            (col("event_code") == DISPATCHED_EVENT).alias("dispatched"),
        )
        status_table.append(_get_latest_status(status_updates), batch_id)

    inbox.consume(inbox.read(spark, "tracking_events"), status_table, process_batch)
    return status_table.read()


def stream_tracking_throughput(
    spark: SparkSession, inbox: Inbox, output_dir: str
) -> DataFrame:
    """Count events per recorded hour and event code: total, distinct, and too late for the feed's lookback window."""
    report = THROUGHPUT.at(spark, output_dir)
    seen_table = SEEN_EVENTS.at(spark, output_dir)

    def process_batch(events: DataFrame, batch_id: int) -> None:
        existing_events = seen_table.read_near(events, "recorded_at").withColumn(
            "is_known", lit(True)
        )
        event_counts = checkpoint(
            join_null_safe(
                events.groupBy(*events.columns).count(),
                existing_events,
                events.columns,
                "left",
            )
        )
        is_new = isnull("is_known")
        is_late = datediff(to_local_date("recorded_at"), "event_date") > LOOKBACK_DAYS
        hourly_counts = event_counts.groupBy(
            truncate_to_hour("recorded_at").alias("hour_start"), "event_code"
        ).agg(
            F.sum("count").alias("received"),
            count_if(is_new).alias("distinct_events"),
            count_if(is_new & is_late).alias("late_events"),
        )
        # Commit the report first: once the events are stored, a retry can no longer identify them as new.
        report.accumulate(hourly_counts, batch_id, _aggregate_hourly_throughput)
        seen_table.append(event_counts.filter(is_new), batch_id)

    inbox.consume(inbox.read(spark, "tracking_events"), report, process_batch)
    return report.read()


def _aggregate_hourly_throughput(rows: DataFrame) -> DataFrame:
    sums = (
        F.sum(name).alias(name)
        for name in ("received", "distinct_events", "late_events")
    )
    return rows.groupBy(*THROUGHPUT.keys).agg(*sums)
