"""Tests that writes to published Parquet and embedded database tables are idempotent and atomic."""

from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from salestally.files import Folder
from salestally.operators.merges import DuplicateKeyError
from salestally.sinks import table as table_module
from salestally.sinks.database import DatabaseTable
from salestally.sinks.partitions import by_id_block
from salestally.sinks.table import TableLayout
from tests.support import get_file_mtimes, make_df, collect_multiset

SCHEMA = "id bigint, label string"
LAYOUT = TableLayout(
    "labels", SCHEMA, keys=("id",), partitioning=by_id_block("id", block_digits=2)
)
STORED = [(1, "a"), (2, "b")]
BATCH = [(2, "B"), (3, "c")]


@pytest.fixture(params=["parquet", "database", "sqlite_database"])
def open_table(request, spark, output_dir):
    if request.param == "parquet":
        return lambda layout: layout.at(spark, output_dir)
    return lambda layout: DatabaseTable(
        spark, request.getfixturevalue(request.param), layout
    )


@pytest.fixture
def table(spark, output_dir):
    return LAYOUT.at(spark, output_dir).upsert(make_df(spark, STORED, SCHEMA))


def read_sorted_rows(table):
    return sorted(table.read().collect())


def test_upsert_updates_inserts_and_preserves_other_rows(spark, open_table):
    table = open_table(LAYOUT).upsert(make_df(spark, STORED, SCHEMA))
    for _ in range(2):
        assert read_sorted_rows(table.upsert(make_df(spark, BATCH, SCHEMA))) == [
            (1, "a"),
            (2, "B"),
            (3, "c"),
        ]


def test_insert_ignore_preserves_existing_rows(spark, open_table):
    table = open_table(LAYOUT).insert_ignore(make_df(spark, STORED, SCHEMA))
    for _ in range(2):
        assert read_sorted_rows(table.insert_ignore(make_df(spark, BATCH, SCHEMA))) == [
            (1, "a"),
            (2, "b"),
            (3, "c"),
        ]


def test_create_if_absent_loads_only_once(spark, open_table):
    table = open_table(LAYOUT).create_if_absent(make_df(spark, STORED, SCHEMA))
    assert (
        read_sorted_rows(table.create_if_absent(make_df(spark, BATCH, SCHEMA)))
        == STORED
    )


def test_empty_batch_does_not_create_table(spark, open_table):
    empty_df = make_df(spark, [], SCHEMA)
    table = open_table(LAYOUT).upsert(empty_df).insert_ignore(empty_df)
    assert not table.exists()
    assert (read_sorted_rows(table), table.read().dtypes) == ([], empty_df.dtypes)


def test_upsert_rejects_duplicate_keys(spark, open_table):
    table = open_table(LAYOUT).upsert(make_df(spark, STORED, SCHEMA))
    with pytest.raises(DuplicateKeyError):
        table.upsert(make_df(spark, [(2, "x"), (None, "y"), (None, "y")], SCHEMA))
    assert read_sorted_rows(table) == STORED


def test_label_keys_are_compared_exactly(spark, open_table):
    table = open_table(TableLayout("exact", SCHEMA, keys=("label",), labels=("label",)))
    labels = ["São", "SAO", "São ", "", " ", None, 'D\'Or "x"; --']
    for version in (1, 2):
        table.upsert(make_df(spark, [(version, label) for label in labels], SCHEMA))
    table.upsert(make_df(spark, [(3, "SAO")], SCHEMA))
    assert collect_multiset(table.read()) == {
        (3 if label == "SAO" else 2, label): 1 for label in labels
    }


def test_all_data_types_round_trip(spark, open_table):
    schema = "id bigint, month date, value double, amount decimal(38,6), at timestamp_ntz, done boolean, place int"
    rows = [
        (
            2**62,
            date(2024, 2, 29),
            0.1,
            Decimal("-1.000001"),
            datetime(2024, 1, 2, 3, 4, 5, 6),
            True,
            7,
        )
    ]
    rows += [(0, *[None] * 6)]
    table = open_table(TableLayout("types", schema, keys=("id",))).upsert(
        make_df(spark, rows, schema)
    )
    assert collect_multiset(table.read()) == dict.fromkeys(rows, 1)


def test_refresh_deletes_only_stale_rows_and_skips_empty_batch(spark, open_table):
    stored_rows = [(1, "b"), (2, "b "), (3, "B"), (4, None), (5, "x" * 300)]
    table = open_table(LAYOUT).upsert(make_df(spark, stored_rows, SCHEMA))
    scope = col("label") == "b"
    assert (
        read_sorted_rows(table.refresh(make_df(spark, [], SCHEMA), scope))
        == stored_rows
    )
    assert read_sorted_rows(
        table.refresh(make_df(spark, [(6, "b")], SCHEMA), scope)
    ) == [*stored_rows[1:], (6, "b")]


def test_scoped_upsert_deletes_stale_rows_across_partitions(spark, table):
    table.upsert(make_df(spark, [(500, "b"), (600, None)], SCHEMA))
    scope = col("label") == "b"
    assert read_sorted_rows(
        table.upsert(make_df(spark, [(3, "b")], SCHEMA), scope)
    ) == [(1, "a"), (3, "b"), (600, None)]
    assert read_sorted_rows(table.upsert(make_df(spark, [], SCHEMA), scope)) == [
        (1, "a"),
        (600, None),
    ]


def test_upsert_rewrites_only_affected_partitions_and_deletes_no_files(
    spark, table, output_dir
):
    initial_files = set(table.read().inputFiles())
    table.upsert(make_df(spark, [(500, "x")], SCHEMA))
    (superseded_file,) = set(table.read().inputFiles()) - initial_files
    mtimes_before = get_file_mtimes(output_dir)
    table.upsert(make_df(spark, [(500, "y")], SCHEMA))
    assert initial_files < set(table.read().inputFiles())
    assert mtimes_before.items() < get_file_mtimes(output_dir).items()
    assert table.superseded_folders() == [
        str(Path(superseded_file.removeprefix("file://")).parent)
    ]


def test_read_near_prunes_partitions_and_key_ranges(spark, table):
    table.upsert(
        make_df(spark, [(key, "x") for key in (9, 10, 11, 12, 500, 600)], SCHEMA)
    )
    pruned_df = table.read_near(
        make_df(spark, [(9, None), (11, None), (600, None)], SCHEMA), "id"
    )
    assert sorted(row.id for row in pruned_df.collect()) == [9, 10, 11, 600]


def test_read_near_applies_key_bounds_per_series(spark, output_dir):
    table = replace(LAYOUT, keys=()).at(spark, output_dir)
    table.append(
        make_df(
            spark, [(key, series) for key in range(10, 30) for series in "ab"], SCHEMA
        ),
        0,
    )
    pruned_df = table.read_near(
        make_df(spark, [(11, "a"), (12, "a"), (28, "b")], SCHEMA), "id", "label"
    )
    assert sorted(pruned_df.collect()) == [(11, "a"), (12, "a"), (28, "b")]


def test_latest_commit_is_found_without_listing_all_commits(
    spark, table, output_dir, monkeypatch
):
    commits_dir = Path(output_dir, "labels", "commits")
    first_commit = (commits_dir / "000000000001.json").read_text()
    for version in range(2, 301):
        (commits_dir / f"{version:012d}.json").write_text(
            first_commit.replace('"version": 1', f'"version": {version}')
        )
    exists_calls, original_exists = [], Folder.exists
    monkeypatch.setattr(
        Folder,
        "exists",
        lambda folder, name: exists_calls.append(name) or original_exists(folder, name),
    )
    assert (
        LAYOUT.at(spark, output_dir).current().version == table.current().version == 300
    )
    assert len(exists_calls) < 40
    exists_calls.clear()
    assert table.current().version == 300 and len(exists_calls) == 1


def test_partition_values_may_be_invalid_directory_names(spark, output_dir):
    table = TableLayout(
        "odd", SCHEMA, keys=("label",), partitioning=lambda: col("label")
    ).at(spark, output_dir)
    labels = ["a/b", "12:00", "50%", "[x]*", "", None]
    for version in (1, 2):
        table.upsert(make_df(spark, [(version, label) for label in labels], SCHEMA))
    assert collect_multiset(table.read()) == {(2, label): 1 for label in labels}


def test_no_op_batches_write_no_files(spark, table, output_dir):
    mtimes_before = get_file_mtimes(output_dir)
    table.insert_ignore(make_df(spark, STORED, SCHEMA)).upsert(
        make_df(spark, [], SCHEMA)
    )
    assert get_file_mtimes(output_dir) == mtimes_before


def test_crash_before_commit_leaves_table_unchanged(spark, table, stop_before_writing):
    with stop_before_writing("commits"):
        table.upsert(make_df(spark, BATCH, SCHEMA))
    assert read_sorted_rows(table) == STORED
    assert read_sorted_rows(table.upsert(make_df(spark, BATCH, SCHEMA))) == [
        (1, "a"),
        (2, "B"),
        (3, "c"),
    ]


def test_reader_has_snapshot_isolation(spark, table):
    snapshot_df = table.read()
    table.replace(make_df(spark, BATCH, SCHEMA))
    assert (sorted(snapshot_df.collect()), read_sorted_rows(table)) == (STORED, BATCH)


def test_stale_writer_fails_on_commit_conflict(spark, table, monkeypatch):
    stale_commit = table.current()
    table.upsert(make_df(spark, [(3, "c")], SCHEMA))
    with monkeypatch.context() as patch, pytest.raises(FileExistsError):
        patch.setattr(table, "current", lambda: stale_commit)
        table.upsert(make_df(spark, [(4, "d")], SCHEMA))
    assert read_sorted_rows(table) == [*STORED, (3, "c")]


def test_accumulate_is_idempotent_per_batch_number(spark, output_dir):
    table = replace(LAYOUT, schema="id bigint, total bigint").at(spark, output_dir)
    batch_df = make_df(spark, [(1, 5)], "id bigint, total bigint")
    for batch_no in (0, 0, 1, 0, 1):
        table.accumulate(
            batch_df,
            batch_no,
            lambda df: df.groupBy("id").agg(F.sum("total").alias("total")),
        )
    assert read_sorted_rows(table) == [(1, 10)]


def test_many_appends_are_compacted(spark, output_dir, monkeypatch):
    monkeypatch.setattr(table_module, "COMPACT_AT_FOLDERS", 2)
    table = LAYOUT.at(spark, output_dir)
    for batch_no in (0, 1, 1, 2, 3, 4):
        table.append(make_df(spark, [(batch_no, "x")], SCHEMA), batch_no)
    assert read_sorted_rows(table) == [(key, "x") for key in range(5)]
    assert len(table.read().inputFiles()) <= 2


def test_compaction_merges_partial_aggregates_and_skips_compacted_files(
    spark, output_dir, monkeypatch
):
    def sum_totals(df):
        return df.groupBy("id").agg(F.sum("total").alias("total"))

    monkeypatch.setattr(table_module, "COMPACT_AT_FOLDERS", 3)
    schema = "id bigint, total bigint"
    files_by_batch = []
    table = replace(LAYOUT, schema=schema, combine=sum_totals).at(spark, output_dir)
    for batch_no in range(6):
        table.append(make_df(spark, [(1, 5)], schema), batch_no)
        assert read_sorted_rows(table) == [(1, 5 * (batch_no + 1))]
        files_by_batch.append(set(table.read().inputFiles()))
    assert list(map(len, files_by_batch)) == [1, 2, 1, 2, 3, 2]
    assert (
        files_by_batch[2] < files_by_batch[5]
        and spark.read.parquet(*files_by_batch[5]).count() == 2
    )


def test_rename_never_replaces_directory_with_file(spark, tmp_path):
    (tmp_path / "taken").mkdir()
    (tmp_path / "new").touch()
    with pytest.raises(FileExistsError):
        Folder(spark, str(tmp_path)).rename("new", "taken", replace=True)
