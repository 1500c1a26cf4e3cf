"""SQL database sink: executors write to a staging table, which is then merged in a single transaction.

String and null comparison varies between databases, and the reporting database is deliberately
case- and accent-insensitive. Rows are therefore matched on ``ROW_KEY``, a hash of their exact key
values that serves as the table's primary key.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    length,
    lit,
    sha2,
    struct,
    to_json,
    translate,
)
from pyspark.sql.types import DecimalType, StringType, StructField, StructType

from salestally.session import checkpoint
from salestally.sinks.partitions import unpartitioned
from salestally.sinks.sqlite import append_rows, read_rows
from salestally.sinks.table import TableLayout
from salestally.sources.conditions import ALWAYS_TRUE
from salestally.sources.connection import (
    Database,
    SqliteTransaction,
    Transaction,
    scratch_table,
    transaction,
)
from salestally.sources.database import read_shares

MAX_WRITERS = 8
# Hashes are uniformly distributed, so these prefixes give balanced read partitions without table statistics.
READER_BOUNDS = "02468aceg"

_SQL_TYPES = {
    "int": "INTEGER",
    "double": "DOUBLE PRECISION",
    "timestamp_ntz": "TIMESTAMP",
}
_DERBY_DIGITS = 31
# Gives MariaDB and MySQL full Unicode support and case- and accent-insensitive label comparison.
_LABEL_COLLATION = " CHARACTER SET utf8mb4 COLLATE utf8mb4_unicode_ci"


class DatabaseTable:
    """A report table in a database, created by the first non-empty batch."""

    def __init__(
        self, spark: SparkSession, database: Database, layout: TableLayout
    ) -> None:
        self.layout = layout
        self._spark = spark
        self._database = database
        self._schema = StructType.fromDDL(layout.schema)

    def exists(self) -> bool:
        """Return whether the table exists."""
        with transaction(self._spark, self._database) as txn:
            return txn.has_table(self.layout.name)

    def read(self) -> DataFrame:
        """Read the table, in parallel if its layout is partitioned. Return an empty DataFrame if it is missing."""
        if not self.exists():
            return self.layout.empty(self._spark)
        bounds = (
            READER_BOUNDS[0] + READER_BOUNDS[-1]
            if self.layout.partitioning is unpartitioned
            else READER_BOUNDS
        )
        predicates = [
            f"ROW_KEY >= '{low}' AND ROW_KEY < '{high}'"
            for low, high in pairwise(bounds)
        ]
        return self.layout.conform(self._read(self._database, predicates))

    def create_if_absent(self, df: DataFrame) -> DatabaseTable:
        """Load ``df`` only if the table does not exist yet."""
        return self if self.exists() else self.upsert(df)

    def upsert(self, batch: DataFrame) -> DatabaseTable:
        """Overwrite rows with matching keys and insert the rest."""
        return self._apply(batch, overwrite=True)

    def refresh(self, batch: DataFrame, scope: Column) -> DatabaseTable:
        """Upsert the batch and delete unmatched rows in ``scope``. An empty batch is a no-op."""
        return self._apply(batch, overwrite=True, scope=scope)

    def insert_ignore(self, batch: DataFrame) -> DatabaseTable:
        """Insert rows with new keys, leaving existing rows unchanged."""
        return self._apply(batch, overwrite=False)

    def create_statement(self, quote: Callable[[str], str]) -> str:
        """Build the CREATE TABLE statement, using the database's ``quote`` function for column names."""
        columns = ", ".join(
            f"{quote(field.name)} {self._sql_type(field)}" for field in self._schema
        )
        options = (
            _LABEL_COLLATION
            if self._database.url.startswith(("jdbc:mariadb", "jdbc:mysql"))
            else ""
        )
        return f"CREATE TABLE {self.layout.name} (ROW_KEY CHAR(64) NOT NULL PRIMARY KEY, {columns}){options}"

    def _apply(
        self, batch: DataFrame, *, overwrite: bool, scope: Column | None = None
    ) -> DatabaseTable:
        df, affected_partitions = self.layout.check_batch(batch)
        if affected_partitions:
            self._check_widths(df)
            key_json = to_json(struct(*self.layout.keys), {"ignoreNullFields": "false"})
            df = df.withColumns({"row_key": sha2(key_json, 256), "is_new": lit(1)})
            if scope is not None and self.exists():
                df = df.unionByName(self._stored_in(scope).withColumn("is_new", lit(0)))
            with self._staged(df) as staging_table, transaction(
                self._spark, self._database
            ) as txn:
                self._merge(txn, staging_table, overwrite=overwrite)
        return self

    def _read(self, database: Database, predicates: Sequence[str]) -> DataFrame:
        if database.sqlite_file:
            schema = StructType([StructField("row_key", StringType()), *self._schema])
            return read_rows(
                self._spark, database.sqlite_file, self.layout.name, schema, predicates
            )
        return read_shares(self._spark, database, self.layout.name, predicates)

    def _stored_in(self, scope: Column) -> DataFrame:
        """Read existing rows in ``scope`` without predicate pushdown, as the database's string comparison is inexact."""
        no_pushdown_db = replace(
            self._database,
            properties={**self._database.properties, "pushDownPredicate": "false"},
        )
        return checkpoint(self._read(no_pushdown_db, [ALWAYS_TRUE]).filter(scope))

    def _check_widths(self, df: DataFrame) -> None:
        """Reject values that exceed their column's length or precision, which some databases silently truncate."""
        overflow_checks = {}
        for field in self._schema:
            if _is_string_column(field):
                overflow_checks[field.name] = (
                    length(field.name) > self.layout.text_width
                )
            elif isinstance(field.dataType, DecimalType):
                digits = length(translate(col(field.name).cast("string"), "-.", ""))
                overflow_checks[field.name] = (F.abs(field.name) >= 1) & (
                    digits > self._digits(field.dataType)
                )
        overflow_flags = df.agg(
            count("*"), *(bool_or(check) for check in overflow_checks.values())
        ).first()[1:]
        if invalid_columns := [
            name
            for name, has_overflow in zip(overflow_checks, overflow_flags)
            if has_overflow
        ]:
            raise ValueError(
                f"A batch for {self.layout.name} holds values too wide for {', '.join(invalid_columns)}."
            )

    def _digits(self, dtype: DecimalType) -> int:
        return (
            min(dtype.precision, _DERBY_DIGITS)
            if self._database.url.startswith("jdbc:derby")
            else dtype.precision
        )

    def _sql_type(self, field: StructField) -> str:
        dtype = field.dataType
        if isinstance(dtype, DecimalType):
            return (
                "TEXT"
                if self._database.sqlite_file
                else f"DECIMAL({self._digits(dtype)},{dtype.scale})"
            )
        if _is_string_column(field):
            return f"VARCHAR({self.layout.text_width})"
        return _SQL_TYPES.get(dtype.simpleString(), dtype.simpleString().upper())

    def _merge(
        self,
        txn: Transaction | SqliteTransaction,
        staging_table: str,
        *,
        overwrite: bool,
    ) -> None:
        table = self.layout.name
        quoted_columns = [txn.quote(field.name) for field in self._schema]
        if not txn.has_table(table):
            txn.execute(self.create_statement(txn.quote))
        if overwrite:
            txn.execute(
                f"DELETE FROM {table} WHERE ROW_KEY IN (SELECT ROW_KEY FROM {staging_table})"
            )
        select_exprs = [
            (
                f"CASE WHEN SET{index} = 1 THEN VAL{index} END"
                if _is_string_column(field)
                else f"VAL{index}"
            )
            for index, field in enumerate(self._schema)
        ]
        # Deduplicate, because a task retried after executor loss may have staged its rows twice.
        txn.execute(
            f"INSERT INTO {table} (ROW_KEY, {', '.join(quoted_columns)}) "
            f"SELECT DISTINCT ROW_KEY, {', '.join(select_exprs)} FROM {staging_table} staged "
            f"WHERE IS_NEW = 1 AND NOT EXISTS (SELECT 1 FROM {table} kept WHERE kept.ROW_KEY = staged.ROW_KEY)"
        )

    @contextmanager
    def _staged(self, df: DataFrame) -> Iterator[str]:
        """Write the rows to insert and delete to a temporary staging table and yield its name.

        Spark binds null strings as CLOBs, which some databases reject for VARCHAR columns, so
        strings are staged as non-null values alongside a null indicator column.
        """
        columns = {
            "ROW_KEY": (col("row_key"), "CHAR(64)"),
            "IS_NEW": (col("is_new"), "INTEGER"),
        }
        for index, field in enumerate(self._schema):
            value = col(field.name)
            if _is_string_column(field):
                columns[f"SET{index}"] = (value.isNotNull().cast("int"), "INTEGER")
                value = coalesce(value, lit(""))
            columns[f"VAL{index}"] = (value, self._sql_type(field))
        with scratch_table(
            self._spark,
            self._database,
            {name: sql_type for name, (_, sql_type) in columns.items()},
        ) as staging_table:
            staging_df = df.select(
                *(value.alias(name) for name, (value, _) in columns.items())
            )
            if self._database.sqlite_file:
                append_rows(
                    staging_df, self._database.sqlite_file, staging_table, MAX_WRITERS
                )
            else:
                staging_df.write.option("numPartitions", MAX_WRITERS).jdbc(
                    self._database.url,
                    staging_table,
                    mode="append",
                    properties=self._database.options(),
                )
            yield staging_table


def _is_string_column(field: StructField) -> bool:
    return isinstance(field.dataType, StringType)
