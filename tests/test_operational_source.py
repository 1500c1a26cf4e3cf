"""Extracts from the operational database contain only the rows a run needs, and only complete documents."""

from collections import Counter
from itertools import repeat

import pytest

from salestally.files import Folder
from salestally.functions.rules import DEFAULT_CODES, Codes
from salestally.operators.invoices import filter_tables_by_invoice_period, net_revenue
from salestally.operators.sales import address_sectors, customer_sectors, daily_sales
from salestally.periods import Period
from salestally.plans import databases, scorecards_sql, year_to_date_sql
from salestally.session import checkpoint
from salestally.sources import summed_extracts
from salestally.sources.database import MAX_READ_ATTEMPTS, read_shares, read_table
from salestally.sources.operational import OPERATIONAL_TABLES, OperationalSource
from salestally.sources.schemas import OPTIONAL_COLUMNS
from salestally.sources.snapshots import SchemaError
from salestally.sources.summed_extracts import (
    read_aggregated_daily_revenue,
    read_aggregated_daily_sales,
)
from salestally.sources.tables import SourceTables
from salestally.sources.target_files import TARGET_KINDS, write_target_files
from tests.books import line
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    execute,
    get_file_mtimes,
    populate_database,
    collect_multiset,
)

MAY = "2024-05-02"


@pytest.fixture(scope="module")
def targets_dir(spark, messy_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("targets"))
    for name, kind in TARGET_KINDS.items():
        write_target_files(SourceTables(spark, messy_dir)[name], folder, kind)
    return folder


def test_run_fetches_only_required_documents_and_related_rows(
    spark, books, database, targets_dir, tmp_path
):
    for i in range(1, 41):
        # Invoice IDs are sequenced per branch, so the branches' May invoices are at opposite ends of the ID range.
        books.invoice(
            i, MAY if i in (2, 4) else "2024-07-01", line(1), line(2), branch=3
        )
        books.invoice(i, MAY if i == 39 else "2024-01-05", line(3), branch=4)
        books.sell(
            MAY if i == 30 else "2024-01-05",
            1,
            settled=MAY if i == 3 else None,
            customer=i,
        )
        books.add("customers", (i, "S", None))
        books.add("order_routes", (f"R{i}", 1))
        books.track(f"R{i}", (23 if i == 9 else 1, "1810"), (23, "3000"))
    populate_database(spark, database, books.write())
    databases.database_reporting_run(
        spark, database, database, targets_dir, str(tmp_path / "work"), readers=2
    )

    (source_dir,) = (tmp_path / "work").rglob("source")
    fetched = SourceTables(spark, str(source_dir))
    assert collect_multiset(
        fetched["invoice_lines"].select("branch_id", "invoice_id")
    ) == {(3, 2): 2, (3, 4): 2, (4, 39): 1}
    for name in ("sales_orders", "order_lines", "customers", "addresses"):
        assert sorted(row[0] for row in fetched[name].collect()) == [3, 30]
    assert [
        row[0]
        for name in ("tracking_events", "order_routes")
        for row in fetched[name].collect()
    ] == ["R9", "R9"]


@pytest.mark.parametrize(
    "wanted",
    [{}, dict.fromkeys(["sales_orders", "invoices"], "1 = 1")],
    ids=["whole", "chosen"],
)
def test_documents_inserted_during_fetch_are_excluded_with_their_lines(
    spark, books, database, output_dir, wanted
):
    books.sell(MAY, 1, 2)
    books.invoice(500, MAY, line(1), branch=3)
    books.invoice(1, MAY, line(1), branch=4)
    books.add("customers", (1, "S", None))
    populate_database(spark, database, original_dir := books.write())
    new_ids = iter(range(2, 100))

    class ConcurrentInsertSource(OperationalSource):
        def _read(self, name, *args):
            df = super()._read(name, *args)
            new_id = next(new_ids)
            inserts_by_key = {
                "order_id": (["sales_orders", "order_lines"], f"({new_id})"),
                "customer_id": (["customers", "addresses"], f"({new_id})"),
                "branch_id, invoice_id": (
                    ["invoices", "invoice_lines"],
                    f"(4, {new_id}), (9, {new_id})",
                ),
            }
            for key, (tables, values) in inserts_by_key.items():
                execute(
                    spark,
                    database,
                    *(
                        f"INSERT INTO {table} ({key}) VALUES {values}"
                        for table in tables
                    ),
                )
            if new_id == 4:
                raise SimulatedCrash
            return df

    with pytest.raises(SimulatedCrash):
        ConcurrentInsertSource(spark, database).fetch(
            Folder(spark, output_dir), wanted, readers=2
        )
    ConcurrentInsertSource(spark, database).fetch(
        Folder(spark, output_dir), wanted, readers=2
    )
    for name in OPERATIONAL_TABLES:
        expected = SourceTables(spark, original_dir)[name].drop(*OPTIONAL_COLUMNS)
        assert collect_multiset(
            SourceTables(spark, output_dir)[name]
        ) == collect_multiset(expected)


def test_documents_modified_during_fetch_keep_their_related_rows(
    spark, books, database, output_dir
):
    for i in (1, 2, 3):
        books.sell(MAY, i, i, 10, customer=i)
        books.invoice(i, MAY, line(i), line(i))
        books.add("customers", (i, "S", None))
        books.add("order_routes", (f"R{i}", 1))
        books.track(f"R{i}", (2, "1810"))
    populate_database(spark, database, original_dir := books.write())
    edits = {
        "order_lines": [
            "UPDATE sales_orders SET issue_date = '2024-07-01' WHERE order_id = 1",
            "UPDATE sales_orders SET customer_id = 3 WHERE order_id = 2",
        ],
        "invoice_lines": [
            "UPDATE invoices SET issue_date = NULL WHERE invoice_id <> 2"
        ],
        "order_routes": ["DELETE FROM tracking_events WHERE order_ref = 'R3'"],
    }

    class ConcurrentEditSource(OperationalSource):
        def _read(self, name, *args):
            execute(spark, database, *edits.pop(name, ()))
            return super()._read(name, *args)

    date_columns = {
        "sales_orders": "issue_date",
        "invoices": "issue_date",
        "tracking_events": "event_date",
    }
    predicates = {name: f"{column} = '{MAY}'" for name, column in date_columns.items()}
    ConcurrentEditSource(spark, database).fetch(
        Folder(spark, output_dir), predicates, readers=2
    )
    assert not edits
    for name in OPERATIONAL_TABLES:
        expected = SourceTables(spark, original_dir)[name].drop(*OPTIONAL_COLUMNS)
        assert collect_multiset(
            SourceTables(spark, output_dir)[name]
        ) == collect_multiset(expected)


@pytest.fixture
def standing_order(spark, books, database):
    """Populate the database so that order 1 and invoice 1 are large enough to span several read partitions."""
    books.sell(MAY, *range(1, 41))
    books.invoice(1, MAY, *map(line, range(1, 41)))
    for i in range(2, 22):
        books.sell(MAY, 1)
        books.invoice(i, MAY, line(1))
    populate_database(spark, database, books.write())


@pytest.fixture
def edit_between_readers(spark, database, monkeypatch):
    """Run the next statement after the first partition of each multi-partition read of a table, recording those run."""

    def schedule_edits(edited_table, statements):
        statements, executed = iter(statements), []

        def read_with_edit(session, source, table, partitions):
            if (
                table != edited_table
                or len(partitions) == 1
                or not (statement := next(statements, None))
            ):
                return read_shares(session, source, table, partitions)
            first_partition_df = checkpoint(
                read_shares(session, source, table, partitions[:1])
            )
            execute(spark, database, statement)
            executed.append(statement)
            return first_partition_df.union(
                read_shares(session, source, table, partitions[1:])
            )

        monkeypatch.setattr("salestally.sources.database.read_shares", read_with_edit)
        return executed

    return schedule_edits


@pytest.mark.usefixtures("standing_order")
@pytest.mark.parametrize(
    ("table", "wanted", "edit"),
    [
        (
            "order_lines",
            {"sales_orders": "1 = 1"},
            "unit_price = 99 WHERE unit_price = 2",
        ),
        (
            "invoice_lines",
            {},
            "unit_price = 42 - unit_price WHERE unit_price IN (2, 40)",
        ),
    ],
    ids=["one line doubled", "one doubled and one lost"],
)
def test_lines_moved_between_partitions_by_an_update_are_fetched_exactly_once(
    spark, database, output_dir, edit_between_readers, caplog, table, wanted, edit
):
    executed = edit_between_readers(table, [f"UPDATE {table} SET {edit}"])
    OperationalSource(spark, database).fetch(
        Folder(spark, output_dir), wanted, readers=4
    )
    assert executed and "may mix" not in caplog.text
    assert collect_multiset(SourceTables(spark, output_dir)[table]) == collect_multiset(
        read_table(spark, database, table)
    )


@pytest.mark.usefixtures("standing_order")
def test_growing_document_uses_last_read_after_max_attempts(
    spark, database, edit_between_readers, caplog
):
    executed = edit_between_readers(
        "order_lines", repeat("INSERT INTO order_lines VALUES (1, 'V', 1, 1)")
    )
    lines_df = read_table(
        spark,
        database,
        "order_lines",
        ["order_id", "unit_price"],
        3,
        document_key=["order_id"],
    )
    assert len(executed) == MAX_READ_ATTEMPTS and "may mix old and new" in caplog.text
    assert lines_df.count() == 60 + MAX_READ_ATTEMPTS - 1
    with pytest.raises(ValueError, match="key of their documents"):
        read_table(
            spark, database, "order_lines", ["unit_price"], 3, document_key=["order_id"]
        )


@pytest.mark.parametrize("last_entry", ["'2024-05-02 10:00:00.000000500'", "NULL"])
def test_events_after_high_watermark_are_excluded_across_restart(
    spark, books, database, output_dir, last_entry
):
    populate_database(spark, database, books.write())
    format_insert = (
        "INSERT INTO tracking_events (order_ref, recorded_at) VALUES ('{}', {})".format
    )
    execute(
        spark, database, "ALTER TABLE tracking_events ADD COLUMN recorded_at TIMESTAMP"
    )
    execute(
        spark,
        database,
        format_insert("undated", "NULL"),
        format_insert("last", last_entry),
    )

    class CrashingSource(OperationalSource):
        def _read(self, *args):
            raise SimulatedCrash

    with pytest.raises(SimulatedCrash):
        CrashingSource(spark, database).fetch(Folder(spark, output_dir), {}, readers=1)
    execute(spark, database, format_insert("later", "'2024-05-02 10:00:00.000001'"))
    OperationalSource(spark, database).fetch(Folder(spark, output_dir), {}, readers=1)
    events_df = SourceTables(spark, output_dir)["tracking_events"]
    assert sorted(row.order_ref for row in events_df.collect()) == ["last", "undated"]


@pytest.mark.parametrize(
    "codes", [DEFAULT_CODES, Codes(["v", "it's", "X"], [5, 22, 27], ["X", "s"], [])]
)
def test_database_aggregates_match_spark_aggregates(spark, database, messy_dir, codes):
    populate_database(spark, database, messy_dir)
    tables = SourceTables(spark, messy_dir, codes)
    periods = (Period.year(2024), Period.month_to_date("2023-05-23"))
    for flagged_only, get_sectors in enumerate((address_sectors, customer_sectors)):
        sales_df = read_aggregated_daily_sales(
            spark, database, codes, *periods, flagged_only=flagged_only
        )
        assert (
            collect_multiset(sales_df)
            == collect_multiset(daily_sales(tables, get_sectors(tables), *periods))
            != Counter()
        )
    revenue_df = net_revenue(filter_tables_by_invoice_period(tables, periods[0]), "day")
    assert (
        collect_multiset(
            read_aggregated_daily_revenue(spark, database, codes, periods[0])
        )
        == collect_multiset(revenue_df)
        != Counter()
    )


def test_database_rounds_half_away_from_zero_and_treats_trailing_spaces_as_significant(
    spark, books, database
):
    for branch, price in enumerate(["0.005", "-0.005", "0.0049", "-2.0051"], 2):
        books.invoice(
            1,
            MAY,
            line(price),
            line(100, flag="S "),
            line(100, code="V "),
            branch=branch,
        )
    books.invoice(2, MAY, line(100), status="N ")
    books.sell(MAY, 1, status="C ")
    books.sell(MAY, 10, flag="S ")
    books.sell(MAY, 100, code="V ")
    populate_database(spark, database, books.write())
    revenue = read_aggregated_daily_revenue(
        spark, database, DEFAULT_CODES, Period.year(2024)
    ).collect()
    assert {row.branch_id: str(row.net_revenue) for row in revenue} == {
        2: "0.01",
        3: "-0.01",
        4: "0.00",
        5: "-2.01",
    }
    assert [
        row.sales
        for row in read_aggregated_daily_sales(
            spark, database, DEFAULT_CODES, Period.year(2024)
        ).collect()
    ] == [1]


def test_aggregated_reports_run_three_queries_and_materialize_results(
    spark, database, messy_dir, targets_dir, output_dir, monkeypatch
):
    with pytest.raises(SchemaError, match="sales_orders is missing"):
        databases.database_summed_reports(spark, database, targets_dir, output_dir)
    assert not get_file_mtimes(output_dir)
    populate_database(spark, database, messy_dir)
    first_result = collect_multiset(
        databases.database_summed_reports(spark, database, targets_dir, output_dir)
    )

    queries = []
    read_query = summed_extracts.read_query
    monkeypatch.setattr(
        summed_extracts,
        "read_query",
        lambda *args: queries.append(args) or read_query(*args),
    )
    result = databases.database_summed_reports(spark, database, targets_dir, output_dir)
    execute(spark, database, "DROP TABLE order_lines", "DROP TABLE invoice_lines")
    assert len(queries) == 3 and collect_multiset(result) == first_result
    for job, columns, sql in [
        (
            "sector_scorecard",
            "month sector basis indicator value id",
            scorecards_sql.SECTOR_SCORECARD,
        ),
        (
            "branch_scorecard",
            "month branch indicator value id",
            scorecards_sql.BRANCH_SCORECARD,
        ),
        ("ytd_report", "sector basis indicator value", year_to_date_sql.YTD_REPORT),
    ]:
        assert_matches_sql(
            result.filter(result.job == job).select(*columns.split()), sql, messy_dir
        )
