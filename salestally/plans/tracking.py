"""Tracking event analyses: stage durations, stalled orders, linked orders and dispatch probabilities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    datediff,
    isnotnull,
    length,
    lit,
    when,
)

from salestally import defaults
from salestally.functions.rules import (
    CANCELLED_EVENT,
    DEFAULT_CODES,
    DISPATCHED_EVENT,
    IMPORTED_EVENT,
)
from salestally.functions.text import strip_commas
from salestally.operators.graphs import connected_components
from salestally.operators.joins import salted_join
from salestally.operators.markov import compute_absorption_probabilities
from salestally.operators.series import exact_percentile, with_cumulative_frequency
from salestally.operators.tracking import (
    import_events,
    latest_event,
    filter_stage_events,
    build_stage_transitions,
)
from salestally.periods import DateLike, as_date
from salestally.session import checkpoint
from salestally.sources.tables import SourceTables


def tracking_stage_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the frequency, distinct order count, and mean and p90 duration of each stage transition."""
    tables = SourceTables(spark, source_dir, needs=["tracking_events.recorded_at"])
    transitions = build_stage_transitions(tables["tracking_events"]).filter(
        col("to_code").isNotNull()
    )
    group_keys = ["from_code", "to_code"]
    # Grouping sets compute the duration histogram and the distinct orders (rows with null days) in one pass.
    histogram = (
        transitions.groupingSets(
            [[*group_keys, "days"], [*group_keys, "order_id"]],
            *group_keys,
            "days",
            "order_id",
        )
        .count()
        .groupBy(*group_keys, "days")
        .agg(
            F.sum(when(isnotnull("days"), col("count"))).alias("moves"),
            count("order_id").alias("orders"),
        )
    )
    return (
        with_cumulative_frequency(histogram, group_keys, "days", "moves")
        .groupBy(*group_keys)
        .agg(
            F.sum("moves").alias("moves"),
            F.sum("orders").alias("order_count"),
            (F.sum(col("days") * col("moves")) / F.sum("moves")).alias("mean_days"),
            exact_percentile("days", "moves", 90).alias("p90_days"),
        )
    )


def stalled_routed_orders(
    spark: SparkSession,
    source_dir: str,
    run_date: DateLike = defaults.RUN_DATE,
    idle_limit: int = 7,
) -> DataFrame:
    """Return routed orders that were imported, are still open and have been idle for over ``idle_limit`` days."""
    tables = SourceTables(spark, source_dir, needs=["tracking_events.recorded_at"])
    as_of_date = as_date(run_date)
    event_code = col("event_code")
    open_orders = (
        filter_stage_events(
            tables["tracking_events"].filter(col("event_date") <= as_of_date)
        )
        .groupBy("order_id")
        .agg(
            F.min(when(event_code == IMPORTED_EVENT, col("event_date"))).alias(
                "imported_on"
            ),
            bool_or(event_code.isin(DISPATCHED_EVENT, CANCELLED_EVENT)).alias("closed"),
            latest_event().alias("last"),
        )
        .filter(col("imported_on").isNotNull() & ~col("closed"))
        .select(
            "order_id",
            "imported_on",
            col("last.event_code").alias("last_code"),
            col("last.event_date").alias("last_date"),
            datediff(lit(as_of_date), "last.event_date").alias("idle_days"),
        )
    )
    routed_orders = (
        tables["order_routes"]
        .select(strip_commas("order_ref").alias("order_id"))
        .distinct()
    )
    return open_orders.filter(col("idle_days") > idle_limit).join(
        routed_orders, "order_id"
    )


def linked_order_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group orders that are linked, directly or transitively, by shared external references.

    Orders sharing a reference are linked to the lowest order ID rather than pairwise,
    so the number of edges never exceeds the number of events.
    """
    order_refs = checkpoint(
        import_events(SourceTables(spark, source_dir)["tracking_events"])
        .filter(
            length("external_ref")
            == DEFAULT_CODES.ref_last_char - DEFAULT_CODES.ref_first_char + 1
        )
        .select(strip_commas("order_ref").alias("node"), "external_ref")
        .distinct()
    )
    ref_roots = order_refs.groupBy("external_ref").agg(
        F.min("node").alias("root"), count("*").alias("orders")
    )
    edges = salted_join(
        order_refs, ref_roots.filter(col("orders") > 1), ["external_ref"]
    )
    components = connected_components(
        edges.filter(col("node") != col("root")).select("node", "root")
    )
    sizes = components.groupBy("root").agg((count("*") + 1).alias("size"))
    linked_orders = salted_join(components, sizes, ["root"]).unionByName(
        sizes.withColumn("node", col("root"))
    )
    return (
        order_refs.select("node")
        .distinct()
        .join(linked_orders, "node", "left")
        .select(
            col("node").alias("order_id"),
            coalesce("root", "node").alias("group_id"),
            coalesce("size", lit(1)).alias("group_size"),
        )
    )


def tracking_dispatch_odds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the probability of eventual dispatch from each stage, accounting for rework loops.

    Stages are modelled as a Markov chain with the observed transition frequencies. An order
    whose log ends without a terminal event counts as not dispatched.
    """
    tables = SourceTables(spark, source_dir, needs=["tracking_events.recorded_at"])
    transitions = build_stage_transitions(tables["tracking_events"])
    counts = checkpoint(
        transitions.groupBy(
            col("from_code").alias("state"), col("to_code").alias("next")
        ).count()
    )
    probabilities = compute_absorption_probabilities(
        counts.filter(~col("state").isin(DISPATCHED_EVENT, CANCELLED_EVENT)),
        DISPATCHED_EVENT,
    )
    is_dispatched = (col("state") == DISPATCHED_EVENT).cast("double")
    return (
        counts.groupBy("state")
        .agg(F.sum("count").alias("event_count"))
        .join(probabilities, "state", "left")
        .withColumn("dispatch_odds", coalesce("odds", is_dispatched))
        .select(col("state").alias("event_code"), "event_count", "dispatch_odds")
    )
