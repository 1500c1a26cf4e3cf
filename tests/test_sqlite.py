"""Tests for publishing to a SQLite file that Spark worker processes write and read directly."""

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit

from salestally.sinks.database import DatabaseTable
from salestally.sinks.partitions import by_id_block
from salestally.sinks.table import TableLayout
from salestally.sources.connection import SqliteTransaction, sqlite_connection
from tests.support import (
    SimulatedCrash,
    make_df,
    max_partition_fraction,
    collect_multiset,
    settings,
)

SCHEMA = "id bigint, label string"
LAYOUT = TableLayout("labels", SCHEMA, keys=("id",))


def list_tables(database):
    with sqlite_connection(database.sqlite_file) as connection:
        return [
            name
            for (name,) in connection.execute(
                "SELECT name FROM sqlite_master WHERE type = 'table'"
            )
        ]


def test_table_supports_parallel_writes_and_reads(spark, sqlite_database):
    df = spark.range(100_000, numPartitions=8).withColumn(
        "label", col("id").cast("string")
    )
    layout = replace(LAYOUT, partitioning=by_id_block("id", block_digits=4))
    stored_df = DatabaseTable(spark, sqlite_database, layout).upsert(df).read()
    assert collect_multiset(stored_df) == collect_multiset(df)
    assert max_partition_fraction(stored_df) < 0.14
    assert list_tables(sqlite_database) == ["labels"]


@pytest.mark.parametrize("stored", [[], [(1, "a")]], ids=len)
def test_crash_during_upsert_leaves_database_unchanged(
    spark, sqlite_database, monkeypatch, stored
):
    table = DatabaseTable(spark, sqlite_database, LAYOUT).upsert(
        make_df(spark, stored, SCHEMA)
    )
    tables_before = list_tables(sqlite_database)
    original_execute = SqliteTransaction.execute

    def crash_on_insert(transaction, sql):
        if sql.startswith("INSERT"):
            raise SimulatedCrash
        original_execute(transaction, sql)

    monkeypatch.setattr(SqliteTransaction, "execute", crash_on_insert)
    with pytest.raises(SimulatedCrash):
        table.upsert(make_df(spark, [(1, "b")], SCHEMA))
    assert (table.read().collect(), list_tables(sqlite_database)) == (
        stored,
        tables_before,
    )


def test_values_round_trip_without_rounding_timezone_shift_or_coercion(
    spark, sqlite_database
):
    schema = "id bigint, label string, amount decimal(38,6), day date, value double"
    rows = [
        (
            2**63 - 1,
            "007",
            Decimal("12345678901234567890123456789012.000001"),
            date(2024, 3, 10),
            0.1 + 0.2,
        ),
        (-(2**63), "1.50", Decimal("0.000000"), date(1900, 1, 1), float("inf")),
        (0, "a\0b 😀", Decimal("5.000000"), None, 3.0),
    ]
    table = DatabaseTable(
        spark, sqlite_database, TableLayout("exact", schema, keys=("id",))
    )
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        table.upsert(make_df(spark, rows, schema))
    assert sorted(table.read().collect()) == sorted(rows)


def test_nan_is_rejected_instead_of_stored_as_null(spark, sqlite_database):
    table = DatabaseTable(
        spark,
        sqlite_database,
        TableLayout("ratios", "id bigint, value double", keys=("id",)),
    )
    with pytest.raises(Exception, match="holds NaN"):
        table.upsert(spark.range(1).withColumn("value", lit(float("nan"))))
    assert list_tables(sqlite_database) == []
