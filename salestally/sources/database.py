"""Read from a SQL database over JDBC."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col

from salestally.files import Folder
from salestally.session import checkpoint
from salestally.sources.conditions import ALWAYS_TRUE, any_of
from salestally.sources.connection import Database, scratch_table, transaction
from salestally.sources.shares import (
    FULL_TABLE_SPLIT,
    QueryRunner,
    SplitBoundary,
    ReadSplit,
    build_key_predicate,
    plan_read_splits,
)
from salestally.sources.snapshots import get_numeric_digits

logger = logging.getLogger(__name__)

# Maximum number of attempts to read a document that spans multiple splits.
MAX_READ_ATTEMPTS = 3


def read_query(
    spark: SparkSession,
    database: Database,
    sql: str,
    split_by: Sequence[str] = (),
    readers: int = 1,
) -> DataFrame:
    """Run a query in the database and return its result.

    With multiple readers, the result is materialized once in a staging table so they all see the same
    snapshot. It is split as in ``read_table`` and fetched eagerly. A read-only database has to
    rerun the query for each split, and also to plan the splits.
    """
    # The newline prevents a trailing SQL comment from commenting out the closing parenthesis.
    subquery = f"({sql.strip().removesuffix(';')}\n) answer"
    if not split_by or readers <= 1 or database.read_only:
        return read_table(spark, database, subquery, split_by, readers)
    with transaction(spark, database) as txn:
        column_types = txn.result_types(f"SELECT * FROM {subquery}")
    staging_columns = {name: f"val{index}" for index, name in enumerate(column_types)}
    if missing_columns := [
        name for name in split_by if name.lower() not in column_types
    ]:
        raise ValueError(f"The answer has no column {', '.join(missing_columns)}.")
    split_by = [staging_columns[name.lower()] for name in split_by]
    with scratch_table(
        spark, database, dict(zip(staging_columns.values(), column_types.values()))
    ) as staging_table:
        with transaction(spark, database) as txn:
            txn.execute(f"INSERT INTO {staging_table} SELECT * FROM {subquery}")
            txn.execute(
                f"CREATE INDEX {staging_table}_i ON {staging_table} ({split_by[0]})"
            )
        return checkpoint(
            read_table(spark, database, staging_table, split_by, readers).toDF(
                *column_types
            )
        )


def read_query_file(
    spark: SparkSession,
    database: Database,
    sql_file: str,
    split_by: Sequence[str] = (),
    readers: int = 1,
) -> DataFrame:
    """Run the query from a UTF-8 file in the database and return its result."""
    folder, _, file_name = sql_file.rpartition("/")
    return read_query(
        spark,
        database,
        Folder(spark, folder or ".").read_text(file_name),
        split_by,
        readers,
    )


def read_table(
    spark: SparkSession,
    database: Database,
    table: str,
    split_by: Sequence[str] = (),
    readers: int = 1,
    *,
    within: str = ALWAYS_TRUE,
    matching: str = ALWAYS_TRUE,
    document_key: Sequence[str] = (),
) -> DataFrame:
    """Read a table in roughly equal splits across ``readers`` and lowercase its column names.

    Splits are ranges of the first column of ``split_by``. A skewed value with too many rows for one reader
    is split by the second column, and so on. Exact numeric, date and string columns are supported.

    Only rows that satisfy both SQL predicates are fetched. ``within`` is used to plan the splits and
    should be cheap. ``matching`` may be expensive, as it is evaluated once per row, by that row's reader.

    Readers run at different times, so a concurrent update can move a row between splits, dropping or
    duplicating it. For a table of lines, ``document_key`` names the leading columns of ``split_by``
    that identify the document. A document that spans splits is then fetched eagerly, and reread
    if it does not reconcile with control totals queried from the database afterwards.
    """
    if list(document_key) != list(split_by[: len(document_key)]):
        raise ValueError(
            "A table of lines must first be split by the key of their documents."
        )

    def run_query(sql: str) -> list[Row]:
        return read_query(spark, database, sql).collect()

    def read_splits(splits: Sequence[ReadSplit]) -> DataFrame:
        return read_shares(
            spark,
            database,
            table,
            [f"({within}) AND {split.sql()} AND ({matching})" for split in splits],
        )

    splits = (
        plan_read_splits(run_query, table, within, split_by, readers)
        if split_by and readers > 1
        else [FULL_TABLE_SPLIT]
    )
    split_keys = (
        [split.split_keys(len(document_key)) for split in splits]
        if document_key
        else []
    )
    if not any(split_keys):
        return read_splits(splits)
    splits_to_reconcile = [split for split, keys in zip(splits, split_keys) if keys]
    keys = {build_key_predicate(key): key for keys in split_keys for key in keys}
    source_clause = f"{table} WHERE ({within}) AND {any_of(keys)} AND ({matching})"
    reconciled_df = _read_until_reconciled(
        lambda: read_splits(splits_to_reconcile),
        list(keys.values()),
        run_query,
        source_clause,
    )
    remaining_splits = [split for split in splits if split not in splits_to_reconcile]
    return (
        reconciled_df.union(read_splits(remaining_splits))
        if remaining_splits
        else reconciled_df
    )


def read_shares(
    spark: SparkSession, database: Database, table: str, predicates: Sequence[str]
) -> DataFrame:
    """Read a table with one partition per SQL predicate and lowercase its column names."""
    df = database.read(spark, table, predicates)
    return df.toDF(*(name.lower() for name in df.columns))


def _read_until_reconciled(
    read_fn: Callable[[], DataFrame],
    keys: Sequence[SplitBoundary],
    run_query: QueryRunner,
    source_clause: str,
) -> DataFrame:
    """Retry the read until the row count and exact numeric column sums for ``keys`` match the source.

    Constantly changing documents must not block a run, so the last attempt is returned with a warning.
    """
    is_split_document = reduce(
        or_,
        (
            reduce(and_, (col(column).eqNullSafe(value) for column, value in key))
            for key in keys
        ),
    )
    for _ in range(MAX_READ_ATTEMPTS):
        df = checkpoint(read_fn())
        scales = {"1": 0} | {
            name: digits[1]
            for name, data_type in df.dtypes
            if (digits := get_numeric_digits(data_type))
        }
        total_exprs = [
            f"SUM(CAST({name} AS DECIMAL(31,{scale}))) AS total_{name}"
            for name, scale in scales.items()
        ]
        if df.filter(is_split_document).selectExpr(*total_exprs).collect() == run_query(
            f"SELECT {', '.join(total_exprs)} FROM {source_clause}"
        ):
            return df
    logger.warning(
        "The rows of %s changed during all %d reads, and may mix old and new.",
        source_clause,
        MAX_READ_ATTEMPTS,
    )
    return df
