"""Derive the import event feed and per-order stage transitions from the order-tracking log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, floor, hour, lit, minute, struct

from salestally.functions.dates import to_local_date
from salestally.functions.rules import DEFAULT_CODES, Codes
from salestally.functions.text import format_dotted_date, slice_text, strip_commas
from salestally.operators.joins import salted_join
from salestally.operators.ordered import distinct_with_next
from salestally.operators.sieves import prefilter_by_keys

# Initial status of every feed row.
NEW_FEED_STATUS = "N"

# Sort key for an order's events. Events that match on all three columns are duplicates.
EVENT_ORDER = ["event_date", "recorded_at", "event_code"]
BLOCK_MINUTES = 5


def import_events(events: DataFrame, codes: Codes = DEFAULT_CODES) -> DataFrame:
    """Return import events with a non-null ``order_ref``, extracting ``external_ref`` from the note."""
    imports = events.filter(
        col("event_code").isin(*codes.import_events) & col("order_ref").isNotNull()
    )
    external_ref = slice_text("note", codes.ref_first_char, codes.ref_last_char)
    return imports.withColumn("external_ref", external_ref).drop("note", "event_code")


def filter_routed_events(events: DataFrame, routes: DataFrame) -> DataFrame:
    """Return distinct events whose ``order_ref`` has an exact match in ``routes``.

    Routes are prefiltered by the events' references, numeric or not. One order can be a hot key on
    both sides, so both are deduplicated, and the join is salted in case its events are all distinct.
    """
    route_refs = prefilter_by_keys(routes, events, "order_ref").select("order_ref")
    return salted_join(
        events.distinct(), route_refs.distinct(), ["order_ref"], origin=events
    )


def feed_columns() -> list[Column]:
    """Return the columns that map an import event to the feed's output schema."""
    return [
        strip_commas("order_ref").alias("order_id"),
        col("external_ref"),
        lit(NEW_FEED_STATUS).alias("status"),
        format_dotted_date("event_date").alias("event_day"),
    ]


def build_feed_rows(
    events: DataFrame, routes: DataFrame, codes: Codes = DEFAULT_CODES
) -> DataFrame:
    """Build deduplicated feed rows from import events that have an event date and a routed order."""
    imports = (
        import_events(events, codes)
        .filter(col("event_date").isNotNull())
        .drop("recorded_at")
    )
    return filter_routed_events(imports, routes).select(*feed_columns()).distinct()


def filter_stage_events(events: DataFrame) -> DataFrame:
    """Keep events with a non-null order reference, code and date, keyed by a string ``order_id``."""
    valid_events = events.dropna(subset=["order_ref", "event_code", "event_date"])
    return valid_events.select(
        strip_commas("order_ref").alias("order_id"), *EVENT_ORDER
    )


def latest_event() -> Column:
    """Aggregate to an order's latest event as a struct, regardless of arrival order."""
    return F.max(struct(*EVENT_ORDER))


def build_stage_transitions(events: DataFrame) -> DataFrame:
    """Return one row per distinct event: ``from_code``, the order's next ``to_code`` and the ``days`` between.

    The last two are null for an order's last event. Orders with many events are partitioned by recording time.
    """
    minute_of_day = hour("recorded_at") * 60 + minute("recorded_at")
    time_block = struct(
        "event_date", to_local_date("recorded_at"), floor(minute_of_day / BLOCK_MINUTES)
    )
    return distinct_with_next(
        filter_stage_events(events), ["order_id"], EVENT_ORDER, time_block, "next"
    ).select(
        "order_id",
        col("event_code").alias("from_code"),
        col("next.event_code").alias("to_code"),
        datediff("next.event_date", "event_date").alias("days"),
    )
