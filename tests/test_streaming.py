"""Each stream ends at its SQL definition, though rows arrive shuffled and the job is killed on the way."""

import random
import re
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from salestally.functions.rules import Codes
from salestally.sources.schemas import SOURCE_SCHEMAS
from salestally.sources.snapshots import SchemaError
from salestally.streaming import (
    bookings,
    bookings_sql,
    sales,
    sales_sql,
    tracking,
    tracking_sql,
)
from salestally.streaming.inbox import Inbox
from tests.books import line
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    get_physical_plan,
    settings,
    write_tables,
)

# Each job with its definition, its streamed tables and the table whose commit the job dies before.
STREAMS_WITH_STATIC_TABLES = {
    tracking.stream_tracking_feed: (
        tracking_sql.DISTINCT_FEED_EVENTS,
        ["tracking_events"],
        "tracking_feed",
    ),
    sales.stream_sector_attainment: (
        sales_sql.MONTHLY_SECTOR_ATTAINMENT,
        ["order_lines"],
        "live_sector_attainment",
    ),
    sales.stream_branch_net_revenue: (
        sales_sql.DAILY_BRANCH_REVENUE,
        ["invoice_lines"],
        "live_line_group_parts",
    ),
    sales.stream_order_line_match: (
        sales_sql.MATCHED_ORDER_TOTALS,
        ["sales_orders", "order_lines"],
        "order_matches",
    ),
    bookings.stream_sales_cancellations: (
        bookings_sql.DAILY_BOOKINGS,
        ["sales_orders", "tracking_events"],
        "live_order_facts",
    ),
}
STREAMS = {
    **STREAMS_WITH_STATIC_TABLES,
    tracking.stream_order_status: (
        tracking_sql.CURRENT_ORDER_STATUS,
        ["tracking_events"],
        "order_status",
    ),
    tracking.stream_tracking_throughput: (
        tracking_sql.HOURLY_THROUGHPUT,
        ["tracking_events"],
        "seen_events",
    ),
}
ENTERED_AT = "2024-05-02 09:00"


@pytest.fixture
def inbox(tmp_path):
    return Inbox(str(tmp_path / "inbox"), files_per_batch=1)


def write_input_batch(inbox, table, rows):
    folder = Path(inbox.folder) / table
    folder.mkdir(parents=True, exist_ok=True)
    data = (
        make_arrow_table(rows, SOURCE_SCHEMAS[table])
        if isinstance(rows, list)
        else rows
    )
    pq.write_table(data, folder / ".arriving")
    (folder / ".arriving").rename(folder / f"{len(list(folder.iterdir()))}.parquet")


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_stream_survives_a_stop_inside_a_batch(
    spark, messy_dir, inbox, output_dir, stop_before_writing, job
):
    sql, streamed, last_table = STREAMS[job]
    run = (
        partial(job, spark, messy_dir)
        if job in STREAMS_WITH_STATIC_TABLES
        else partial(job, spark)
    )

    def deliver_third(third):
        for table in streamed:
            rows = pq.read_table(f"{messy_dir}/{table}.parquet")
            shuffled = random.Random(5).sample(range(rows.num_rows), rows.num_rows)
            write_input_batch(inbox, table, rows.take(shuffled[third::3]))

    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        deliver_third(0)
        deliver_third(1)
        with stop_before_writing(f"{last_table}/commits", nth=2):
            run(inbox, output_dir)
        deliver_third(2)
        assert_matches_sql(run(inbox, output_dir), sql, messy_dir)
        assert_matches_sql(run(inbox, output_dir), sql, messy_dir)


def test_a_late_line_is_rounded_with_its_group_and_can_lift_a_blank(
    spark, tmp_path, inbox, output_dir
):
    invoices = [(3, 1, 1, "2024-05-02", "N", "S", ENTERED_AT)]
    source = write_tables(
        tmp_path / "source", fiscal_codes=[("F", "V")], invoices=invoices
    )
    revenue = []
    for freight in (None, 0, None):
        write_input_batch(
            inbox,
            "invoice_lines",
            [(3, 1, "F", "10.005", 1, freight, 10, 0, 0, 0, "S")],
        )
        revenue.append(
            str(
                sales.stream_branch_net_revenue(spark, source, inbox, output_dir)
                .first()
                .net_revenue
            )
        )
    assert revenue == ["None", "20.01", "30.02"]


def test_an_order_is_matched_when_its_second_side_arrives(
    spark, tmp_path, inbox, output_dir
):
    source = write_tables(tmp_path / "source", fiscal_codes=[("F", "V")])
    matched = []
    for header, line in [(1, 2), (2, 3), (4, 1)]:
        write_input_batch(
            inbox,
            "sales_orders",
            [(header, None, None, None, None, "A", "S", ENTERED_AT)],
        )
        write_input_batch(inbox, "order_lines", [(line, "F", None, 1)])
        table = sales.stream_order_line_match(spark, source, inbox, output_dir)
        matched.append({row.order_id for row in table.collect()})
    assert matched == [set(), {2}, {1, 2}]


def test_an_order_is_taken_back_once_whichever_side_arrives_first(
    spark, tmp_path, inbox, output_dir
):
    source = write_tables(
        tmp_path / "source",
        fiscal_codes=[("F", "V")],
        zones=[(20, None)],
        addresses=[(1, 1, 20, "S")] * 2,
        order_lines=[(1000, "F", 10, 1), (2000, "F", 1, 1), (3000, "F", 100, 1)],
    )
    deliveries = [
        ([1000], ["2,000", "03000"]),
        ([2000, 3000], []),
        ([], ["1,000", "1000", "2000"]),
    ]
    totals = []
    for orders, cancelled in deliveries:
        write_input_batch(
            inbox,
            "sales_orders",
            [
                (order, 1, 1, "2024-05-02", None, "C", "S", ENTERED_AT)
                for order in orders
            ],
        )
        write_input_batch(
            inbox,
            "tracking_events",
            [(order_ref, None, None, "9000", ENTERED_AT) for order_ref in cancelled],
        )
        (day,) = bookings.stream_sales_cancellations(
            spark, source, inbox, output_dir
        ).collect()
        totals.append(day[2:])
    assert totals == [(1, 20, 0, 0, 20), (3, 222, 1, 2, 220), (3, 222, 2, 22, 200)]


@pytest.mark.parametrize(
    "job",
    [
        tracking.stream_order_status,
        sales.stream_order_line_match,
        sales.stream_branch_net_revenue,
    ],
)
def test_one_more_row_does_not_rewrite_a_large_state(
    spark, tmp_path, inbox, output_dir, job
):
    numbers = range(5000)
    invoices = [
        (3, number, 1, "2024-05-02", "N", "S", ENTERED_AT) for number in numbers
    ]
    source = write_tables(
        tmp_path / "source", fiscal_codes=[("F", "V")], invoices=invoices
    )
    rows = {
        "tracking_events": [
            (str(number), None, "2024-05-02", "1810", ENTERED_AT) for number in numbers
        ],
        "sales_orders": [
            (number, 1, 1, None, None, "A", "S", ENTERED_AT) for number in numbers
        ],
        "order_lines": [(number, "F", 1, 1) for number in numbers],
        "invoice_lines": [
            (3, number, "F", 1, 1, 0, 1, 0, 0, 0, "S") for number in numbers
        ],
    }
    run = (
        partial(job, spark, source)
        if job in STREAMS_WITH_STATIC_TABLES
        else partial(job, spark)
    )
    stored = []
    for count in (5000, 1):
        for table in STREAMS[job][1]:
            write_input_batch(inbox, table, rows[table][:count])
        run(inbox, output_dir)
        stored.append(
            sum(
                pq.read_metadata(file).num_rows
                for file in Path(output_dir).rglob("*.parquet")
            )
        )
    assert stored[0] >= 5000 and 1 <= stored[1] - stored[0] <= 2


@pytest.mark.parametrize(
    ("job", "table", "pushed"),
    [
        (bookings.stream_sales_cancellations, "order_lines", "EqualTo(order_id,7)"),
        (sales.stream_sector_attainment, "sales_orders", "EqualTo(order_id,7)"),
        (sales.stream_sector_attainment, "addresses", "EqualTo(customer_id,1)"),
        (sales.stream_branch_net_revenue, "invoices", "EqualTo(invoice_id,7)"),
        (tracking.stream_tracking_feed, "order_routes", "EqualTo(order_ref,7)"),
    ],
)
def test_the_keys_of_a_batch_reach_the_scan_of_the_static_table(
    spark, books, inbox, monkeypatch, job, table, pushed
):
    for number in range(1, 10):
        books.sell("2024-05-02", 10)
        books.invoice(number, "2024-05-02", line(10))
        books.track(str(number), (2, "1810"))
        books.add("order_routes", (str(number), 1))
    for streamed in STREAMS[job][1]:
        write_input_batch(inbox, streamed, books.tables[streamed][6:7])
    frame_type, plans = type(spark.range(0)), []
    checkpoint = frame_type.checkpoint
    monkeypatch.setattr(
        frame_type,
        "checkpoint",
        lambda rows: plans.append(get_physical_plan(rows)) or checkpoint(rows),
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
        job(spark, books.write(), inbox, f"{inbox.folder}-output")
    scans = re.findall(
        rf"FileScan .*/source/{table}\.parquet.*PushedFilters(.*)", "\n".join(plans)
    )
    assert scans and all(pushed in scan for scan in scans)


@pytest.mark.parametrize(
    ("job", "column", "expected"),
    [
        (tracking.stream_tracking_feed, "external_ref", "WEB"),
        (sales.stream_sector_attainment, "sales", 10),
        (sales.stream_branch_net_revenue, "net_revenue", 7),
        (sales.stream_order_line_match, "amount", 10),
        (bookings.stream_sales_cancellations, "standing_sales", 10),
    ],
)
def test_a_stream_follows_the_codes_that_it_is_given(
    spark, books, inbox, output_dir, job, column, expected
):
    books.sell("2024-05-02", 10, zone=99, flag="X", code="X")
    books.invoice(1, "2024-05-02", line(7, code="X"), branch=1)
    books.add("tracking_events", ("1", "WEB-1", "2024-05-02", "1000", ENTERED_AT))
    books.add("order_routes", ("1", 1))
    for streamed in STREAMS[job][1]:
        write_input_batch(inbox, streamed, books.tables[streamed])
    codes = Codes(["X"], [99], ["X"], [2], ["1000"], 1, 3)
    assert job(spark, books.write(), inbox, output_dir, codes).select(
        column
    ).collect() == [(expected,)]


def test_a_file_without_a_column_stops_the_stream_whenever_it_arrives(
    spark, inbox, output_dir
):
    event = make_arrow_table(
        [("1", None, "2024-05-03", "3000", ENTERED_AT)],
        SOURCE_SCHEMAS["tracking_events"],
    )
    write_input_batch(inbox, "tracking_events", event)
    opened = inbox.read(spark, "tracking_events")
    applied = []
    write_input_batch(inbox, "tracking_events", event.drop_columns("event_code"))
    fault = "tracking_events.event_code should be string but is missing"
    with pytest.raises(Exception, match=fault):
        inbox.consume(
            opened,
            tracking.ORDER_STATUS.at(spark, output_dir),
            lambda *batch: applied.append(batch),
        )
    with pytest.raises(SchemaError, match=fault):
        tracking.stream_order_status(spark, inbox, output_dir)
    assert not applied


def test_a_polling_stream_picks_up_new_files_and_never_moves_an_order_back(
    spark, inbox, output_dir
):
    status = tracking.ORDER_STATUS.at(spark, output_dir)
    write_input_batch(
        inbox, "tracking_events", [("1", None, "2024-05-03", "3000", ENTERED_AT)]
    )
    with ThreadPoolExecutor(1) as pool:
        running = pool.submit(
            tracking.stream_order_status,
            spark,
            replace(inbox, poll_seconds=1),
            output_dir,
        )

        def wait_for(batch_no):
            deadline = time.monotonic() + 120
            while not status.current().includes(batch_no):
                assert time.monotonic() < deadline and not running.done()
                time.sleep(0.2)

        try:
            wait_for(0)
            write_input_batch(
                inbox,
                "tracking_events",
                [("1", None, "2024-05-01", "1810", "2024-05-20")],
            )
            wait_for(1)
        finally:
            for query in spark.streams.active:
                query.stop()
    (order,) = running.result().collect()
    assert (order.first_date.day, order.last_code, order.dispatched) == (
        1,
        "3000",
        True,
    )


def test_a_stream_refuses_a_table_whose_position_is_lost(
    spark, inbox, output_dir, tmp_path
):
    write_input_batch(
        inbox, "tracking_events", [("1", None, "2024-05-03", "3000", ENTERED_AT)]
    )
    tracking.stream_order_status(spark, inbox, output_dir)
    copy = shutil.copytree(
        output_dir, tmp_path / "copy", ignore=shutil.ignore_patterns("stream")
    )
    with pytest.raises(FileNotFoundError, match="is lost"):
        tracking.stream_order_status(spark, inbox, str(copy))
