"""SQL database connections, and transactions for statements that Spark's reader and writer cannot execute."""

from __future__ import annotations

import sqlite3
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

DB_BATCH_SIZE = 10_000
SQLITE_PREFIX = "sqlite:"
# SQLite allows one writer at a time; other connections wait at most this long for the lock.
LOCK_TIMEOUT_SECONDS = 600


@dataclass(frozen=True)
class Database:
    """A JDBC URL and its connection properties, such as user, password and character set.

    Reads from a ``read_only`` database never create a staging table. A reporting database URL may also be
    ``sqlite:`` followed by an absolute file path, on a disk that supports file locks and is mounted by all executors.
    To access a read-only database that has no JDBC driver, override ``has_table`` and ``read``.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    read_only: bool = False

    @property
    def sqlite_file(self) -> str | None:
        """The database file path for SQLite, otherwise ``None``."""
        return (
            self.url.removeprefix(SQLITE_PREFIX)
            if self.url.startswith(f"{SQLITE_PREFIX}/")
            else None
        )

    def options(self) -> dict[str, str]:
        """Return the options for Spark's JDBC reader and writer."""
        batch_options = dict.fromkeys(("fetchsize", "batchsize"), str(DB_BATCH_SIZE))
        return {**batch_options, "preferTimestampNTZ": "true", **self.properties}

    def has_table(self, spark: SparkSession, name: str) -> bool:
        """Return whether a table with this unquoted name exists in the database."""
        with transaction(spark, self) as txn:
            return txn.has_table(name)

    def read(
        self, spark: SparkSession, table: str, predicates: Sequence[str]
    ) -> DataFrame:
        """Read a table or a parenthesized, aliased subquery, with one partition per SQL predicate."""
        return spark.read.jdbc(
            self.url, table, predicates=list(predicates), properties=self.options()
        )


class Transaction:
    """Executes statements atomically on a single JDBC connection."""

    def __init__(self, connection) -> None:
        self._connection = connection

    def execute(self, sql: str) -> None:
        """Run a statement that returns no rows."""
        statement = self._connection.createStatement()
        try:
            statement.execute(sql)
        finally:
            statement.close()

    def has_table(self, name: str) -> bool:
        """Return whether a table with this unquoted name exists in the connection's schema."""
        metadata = self._connection.getMetaData()
        stored_name = name.upper() if metadata.storesUpperCaseIdentifiers() else name
        tables = metadata.getTables(
            self._connection.getCatalog(),
            self._connection.getSchema(),
            stored_name,
            None,
        )
        try:
            while tables.next():
                if tables.getString("TABLE_NAME") == stored_name:
                    return True
            return False
        finally:
            tables.close()

    def result_types(self, query: str) -> dict[str, str]:
        """Map a query's lowercase result column names to their SQL types, without executing it."""
        statement = self._connection.prepareStatement(query)
        try:
            metadata, types = statement.getMetaData(), {}
            for index in range(1, metadata.getColumnCount() + 1):
                sql_type, precision = metadata.getColumnTypeName(
                    index
                ).upper(), metadata.getPrecision(index)
                if precision and sql_type in ("DECIMAL", "NUMERIC"):
                    sql_type += f"({precision},{metadata.getScale(index)})"
                elif (
                    precision
                    and sql_type.endswith("CHAR")
                    and not sql_type.startswith("LONG")
                ):
                    sql_type += f"({precision})"
                types[metadata.getColumnLabel(index).lower()] = sql_type
            return types
        finally:
            statement.close()

    def quote(self, column: str) -> str:
        """Quote a column name so it is valid even if it is a reserved word, such as ``MONTH``."""
        quote_char = self._connection.getMetaData().getIdentifierQuoteString()
        return f"{quote_char}{column.upper()}{quote_char}"


class SqliteTransaction:
    """SQLite implementation of the ``Transaction`` methods needed for publishing."""

    def __init__(self, connection: sqlite3.Connection) -> None:
        self._connection = connection

    def execute(self, sql: str) -> None:
        """Run a statement that returns no rows."""
        self._connection.execute(sql)

    def has_table(self, name: str) -> bool:
        """Return whether a table with this unquoted name exists in the database file."""
        return bool(
            self._connection.execute(
                "SELECT 1 FROM pragma_table_info(?)", [name]
            ).fetchall()
        )

    def quote(self, column: str) -> str:
        """Quote a column name so it is valid even if it is a reserved word."""
        return f"`{column.upper()}`"


@contextmanager
def sqlite_connection(
    file: str, *, writing: bool = False
) -> Iterator[sqlite3.Connection]:
    """Open a SQLite transaction. Writers lock immediately because they cannot wait to upgrade a read lock."""
    with closing(
        sqlite3.connect(file, timeout=LOCK_TIMEOUT_SECONDS, isolation_level=None)
    ) as connection, connection:
        connection.execute("BEGIN IMMEDIATE" if writing else "BEGIN")
        yield connection


@contextmanager
def transaction(
    spark: SparkSession, database: Database
) -> Iterator[Transaction | SqliteTransaction]:
    """Open a transaction that commits on exit, or rolls back if the block raises."""
    if database.sqlite_file:
        with sqlite_connection(database.sqlite_file, writing=True) as connection:
            yield SqliteTransaction(connection)
        return
    properties = spark._jvm.java.util.Properties()
    for name, value in database.properties.items():
        properties.setProperty(name, value)
    if "driver" in database.properties:
        registry = (
            spark._jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry
        )
        registry.register(database.properties["driver"])
    connection = spark._jvm.java.sql.DriverManager.getConnection(
        database.url, properties
    )
    try:
        connection.setAutoCommit(False)
        yield Transaction(connection)
        connection.commit()
    except BaseException:
        connection.rollback()
        raise
    finally:
        connection.close()


@contextmanager
def scratch_table(
    spark: SparkSession, database: Database, types: Mapping[str, str]
) -> Iterator[str]:
    """Create an empty staging table with the given columns, yield its name and drop it on exit."""
    name = f"staging_{uuid.uuid4().hex[:20]}"
    with transaction(spark, database) as txn:
        txn.execute(
            f"CREATE TABLE {name} ({', '.join(f'{column} {sql_type}' for column, sql_type in types.items())})"
        )
    try:
        yield name
    finally:
        with transaction(spark, database) as txn:
            txn.execute(f"DROP TABLE {name}")
