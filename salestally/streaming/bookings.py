"""Streaming booked sales, with orders reversed when the tracking log reports a cancellation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, isnotnull, isnull, lit, min_by, when

from salestally.functions import rules
from salestally.functions.money import cast_exact_amount, is_priced
from salestally.functions.rules import DEFAULT_CODES, Codes
from salestally.functions.text import strip_commas
from salestally.operators.joins import salted_join
from salestally.operators.sales import (
    ADDRESS_KEY,
    address_sectors,
    prefilter_addresses,
    aggregate_order_amounts,
    filter_sale_lines,
)
from salestally.operators.sieves import prefilter_by_keys
from salestally.session import checkpoint
from salestally.sinks.partitions import by_id_block
from salestally.sinks.table import TableLayout
from salestally.sources.tables import SourceTables, Tables
from salestally.streaming.inbox import Inbox

MEASURES = ("booked_orders", "booked_sales", "cancelled_orders", "cancelled_sales")

DAILY_BOOKINGS = TableLayout(
    "live_daily_bookings",
    "day date, sector string, booked_orders bigint, booked_sales decimal(38,6), cancelled_orders bigint, "
    "cancelled_sales decimal(38,6), standing_sales decimal(38,6)",
    keys=("day", "sector"),
)
# Booked sales per order and sector. A row with a null day marks a cancellation. Append-only.
ORDER_FACTS = TableLayout(
    "live_order_facts",
    "order_id bigint, day date, sector string, sales decimal(38,6)",
    partitioning=by_id_block("order_id"),
    lookup="order_id",
)


def stream_sales_cancellations(
    spark: SparkSession,
    source_dir: str,
    inbox: Inbox,
    output_dir: str,
    codes: Codes = DEFAULT_CODES,
) -> DataFrame:
    """Update daily booked, cancelled and standing (net) sales per sector as orders and tracking events arrive.

    Orders are booked regardless of status, because the stream only sees cancellations in the tracking log.
    An order and its cancellation may arrive in either order. The exact booked amount is reversed once,
    in the batch containing whichever arrives last.
    """
    report = DAILY_BOOKINGS.at(spark, output_dir)
    facts_table = ORDER_FACTS.at(spark, output_dir)
    orders = inbox.read(spark, "sales_orders").filter(
        rules.is_reported_posting(codes) & isnotnull("issue_date")
    )
    cancellations = (
        inbox.read(spark, "tracking_events")
        .filter(col("event_code") == rules.CANCELLED_EVENT)
        .withColumn("order_id", strip_commas("order_ref").try_cast("bigint"))
        .filter(col("order_id").cast("string") == strip_commas("order_ref"))
        .select("order_id")
    )

    def process_batch(rows: DataFrame, batch_id: int) -> None:
        bookings = _compute_bookings(
            rows.filter(isnotnull("issue_date")), SourceTables(spark, source_dir, codes)
        )
        cancelled_ids = rows.filter(isnull("issue_date")).select("order_id").distinct()
        incoming_facts = checkpoint(
            bookings.unionByName(cancelled_ids, allowMissingColumns=True)
        )
        existing_facts = facts_table.read_matching(incoming_facts, "order_id")
        merged_facts = checkpoint(
            existing_facts.withColumn("is_new", lit(False))
            .unionByName(incoming_facts.withColumn("is_new", lit(True)))
            .groupBy("order_id", "day", "sector")
            .agg(
                min_by("sales", "is_new").alias("sales"),
                bool_and("is_new").alias("is_new"),
            )
        )
        # Commit the report first: once the facts are stored, a retry can no longer identify them as new.
        report.accumulate(
            _aggregate_daily_bookings(_compute_booking_deltas(merged_facts)),
            batch_id,
            _aggregate_daily_bookings,
        )
        facts_table.append(merged_facts.filter("is_new"), batch_id)

    inbox.consume(
        orders.unionByName(cancellations, allowMissingColumns=True),
        report,
        process_batch,
    )
    return report.read()


def _compute_bookings(orders: DataFrame, tables: Tables) -> DataFrame:
    """Compute booked sales per order and sector."""
    amounts = aggregate_order_amounts(
        filter_sale_lines(
            prefilter_by_keys(tables["order_lines"], orders, "order_id").filter(
                is_priced()
            ),
            tables,
        )
    )
    orders_with_sector = salted_join(
        orders, address_sectors(prefilter_addresses(tables, orders)), ADDRESS_KEY
    )
    return orders_with_sector.join(amounts, "order_id").select(
        "order_id",
        col("issue_date").alias("day"),
        "sector",
        cast_exact_amount(col("amount") * col("copies")).alias("sales"),
    )


def _compute_booking_deltas(facts: DataFrame) -> DataFrame:
    """Compute each booking's delta to the daily totals, based on which of its order's facts are new."""
    # Null for an order that is not cancelled.
    is_newly_cancelled = F.max(when(isnull("day"), col("is_new"))).over(
        Window.partitionBy("order_id")
    )
    booked_delta = col("is_new").cast("int")
    cancelled_delta = (
        is_newly_cancelled.isNotNull() & (is_newly_cancelled | col("is_new"))
    ).cast("int")
    measure_exprs = (
        booked_delta,
        booked_delta * col("sales"),
        cancelled_delta,
        cancelled_delta * col("sales"),
    )
    deltas = facts.select(
        "day",
        "sector",
        *(expr.alias(name) for name, expr in zip(MEASURES, measure_exprs)),
    )
    return deltas.filter(
        isnotnull("day") & (col("booked_orders") + col("cancelled_orders") > 0)
    )


def _aggregate_daily_bookings(rows: DataFrame) -> DataFrame:
    daily_totals = rows.groupBy(*DAILY_BOOKINGS.keys).agg(
        *(F.sum(name).alias(name) for name in MEASURES)
    )
    return daily_totals.withColumn(
        "standing_sales", col("booked_sales") - col("cancelled_sales")
    )
