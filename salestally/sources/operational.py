"""Extracts the source tables from a live operational database that is receiving concurrent writes."""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from datetime import datetime
from functools import cache
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from salestally.files import Folder
from salestally.operators.joins import salted_join
from salestally.operators.key_ranges import compute_key_cover, is_string_key
from salestally.session import checkpoint
from salestally.sources.conditions import ALWAYS_TRUE, any_of, is_within_high_water_mark
from salestally.sources.connection import Database
from salestally.sources.database import read_query, read_table
from salestally.sources.schemas import LINE_TABLES, OPTIONAL_COLUMNS, SOURCE_SCHEMAS
from salestally.sources.snapshots import (
    find_schema_errors,
    parse_column_types,
    get_numeric_digits,
    raise_on_schema_errors,
)
from salestally.sources.tables import SourceTables

HIGH_WATER_MARK_FILE = "_high_water_mark.json"
# Events have no sequential ID, so their high-water mark is the insert timestamp, if the database stores one.
LOG, ENTRY_TIME = "tracking_events", "recorded_at"

# Maps each table to the split columns used to read it in parallel when it is large. Tables are extracted in
# this order, so rows related to a document or event are read after it and are at least as fresh.
OPERATIONAL_TABLES = {
    "fiscal_codes": (),
    "zones": (),
    "sales_orders": ("order_id",),
    "order_lines": ("order_id", "unit_price", "quantity", "fiscal_code"),
    "invoices": ("branch_id", "invoice_id"),
    "invoice_lines": (
        "branch_id",
        "invoice_id",
        "unit_price",
        "quantity",
        "book_value",
    ),
    "tracking_events": ("event_date", "order_ref", "event_code"),
    "order_routes": ("order_ref", "step_no"),
    "customers": ("customer_id",),
    "addresses": ("customer_id", "address_id"),
}


class TableDependency(NamedTuple):
    """A driving table and the join key that selects rows of a dependent table. The last key column is the ID."""

    table: str
    key: tuple[str, ...]

    def exists(self, dependent_table: str, predicate: str = ALWAYS_TRUE) -> str:
        """Build an EXISTS clause for ``dependent_table`` rows that join to a driving row matching ``predicate``."""
        join_condition = " AND ".join(
            f"{self.table}.{column} = {dependent_table}.{column}" for column in self.key
        )
        return f"EXISTS (SELECT 1 FROM {self.table} WHERE {join_condition} AND {predicate})"


# Tables whose rows are inserted together with a header row that is assigned a sequential ID on insert.
HEADER_DEPENDENCIES = {
    "order_lines": TableDependency("sales_orders", ("order_id",)),
    "invoice_lines": TableDependency("invoices", ("branch_id", "invoice_id")),
    "addresses": TableDependency("customers", ("customer_id",)),
}
# Tables whose rows the reports need only when they join to a row of the driving table.
TABLE_DEPENDENCIES = HEADER_DEPENDENCIES | {
    "order_routes": TableDependency("tracking_events", ("order_ref",)),
    "customers": TableDependency("sales_orders", ("customer_id",)),
    "addresses": TableDependency("sales_orders", ("address_id", "customer_id")),
}


class OperationalSource:
    """Reads the source tables from database tables or views with the same names."""

    def __init__(self, spark: SparkSession, database: Database) -> None:
        self._spark = spark
        self._database = database
        self._schema = cache(self._read_schema)

    def check(self, tables: Iterable[str] = OPERATIONAL_TABLES) -> None:
        """Validate the tables, raising a single ``SchemaError`` that lists all missing tables and schema mismatches."""
        errors = []
        for table in tables:
            if (schema := self._schema(table)) is None:
                errors.append(f"{table} is missing")
            else:
                stored = {table: parse_column_types(schema)}
                errors += find_schema_errors(
                    table,
                    SOURCE_SCHEMAS[table],
                    stored,
                    OPTIONAL_COLUMNS,
                    _is_compatible_type,
                ).values()
        raise_on_schema_errors(errors)

    def can_compare(self, table: str, column: str) -> bool:
        """Return whether the column exists and is not a large object (LOB), which databases cannot compare."""
        schema = self._schema(table)
        return column in schema.names and "LOB" not in schema[column].metadata.get(
            "jdbcClientType", ""
        )

    def fetch(
        self,
        folder: Folder,
        filters: Mapping[str, str],
        readers: int,
        skipped: Collection[str] = (),
    ) -> None:
        """Extract the tables missing from ``folder``, casting to the declared types and dropping ``skipped`` columns.

        ``filters`` holds SQL predicates for tables where only a subset of rows is needed. They are also
        pushed down to dependent tables as semi-joins, so unrelated rows never leave the database.

        Tables and splits are read at different times, but all are bounded by one high-water mark: the
        latest order, customer, event and per-branch invoice. It is persisted in the folder for restarts.
        A document inserted later is excluded along with all its lines. An extracted document keeps its
        lines, customer and address even if its date or customer is updated afterwards. A document's
        lines are read by a single statement or, if they span splits, are reconciled against control
        totals. Any other concurrent change is visible to readers that start after it.
        """
        mark_predicates = self._marked_rows(folder)
        predicates = {
            table: f"{mark_predicates.get(table, ALWAYS_TRUE)} AND {filters.get(table, ALWAYS_TRUE)}"
            for table in OPERATIONAL_TABLES
        }

        # Only the split plan is cached. Every action on the DataFrame queries the database again.
        @cache
        def read_filtered(
            table: str, within: str = ALWAYS_TRUE, matching: str = ALWAYS_TRUE
        ) -> DataFrame:
            return self._read(
                table, f"{predicates[table]} AND {within}", matching, readers
            ).drop(*skipped)

        for table in OPERATIONAL_TABLES:
            if folder.exists(f"{table}.parquet"):
                continue
            dependency = TABLE_DEPENDENCIES.get(table)
            header = HEADER_DEPENDENCIES.get(table)
            if (
                dependency
                and dependency.table in filters
                and self._can_follow(dependency, table)
            ):
                df = _read_related_rows(
                    SourceTables(self._spark, folder.path)[dependency.table],
                    predicates[dependency.table],
                    table,
                    read_filtered,
                )
            elif header:
                # Orphaned lines are not new inserts, so keep them even if their ID is above the high-water mark.
                df = read_filtered(
                    table,
                    matching=f"{mark_predicates[header.table]} OR NOT {header.exists(table)}",
                )
            else:
                df = read_filtered(table)
            with folder.building(f"{table}.parquet") as staging_dir:
                df.write.parquet(staging_dir.path)

    def _marked_rows(self, folder: Folder) -> dict[str, str]:
        """Return the high-water mark predicate for each bounded table. The first call persists the mark in ``folder``."""
        if not folder.exists(HIGH_WATER_MARK_FILE):
            # Query the event log first, so no event within the mark references an order beyond it.
            folder.write_text(
                HIGH_WATER_MARK_FILE,
                json.dumps(self._last_event() | self._high_water_mark()),
            )
        high_water_mark = json.loads(folder.read_text(HIGH_WATER_MARK_FILE))
        predicates = {
            header.table: _build_upper_bound_predicate(
                header.key, high_water_mark[header.table]
            )
            for header in HEADER_DEPENDENCIES.values()
        }
        if LOG in high_water_mark:
            predicates[LOG] = is_within_high_water_mark(
                ENTRY_TIME,
                high_water_mark[LOG] and datetime.fromisoformat(high_water_mark[LOG]),
            )
        return predicates

    def _last_event(self) -> dict[str, str | None]:
        if parse_column_types(self._schema(LOG)).get(ENTRY_TIME) != "timestamp_ntz":
            return {}
        (max_timestamp,) = read_query(
            self._spark,
            self._database,
            f"SELECT MAX({ENTRY_TIME}) AS last_time FROM {LOG}",
        ).first()
        return {LOG: max_timestamp and max_timestamp.isoformat()}

    def _high_water_mark(self) -> dict[str, list[list[int]]]:
        """Return the maximum key per ID series for each header table, using a single query."""
        subqueries = [
            f"SELECT {table_index} AS table_no, {''.join(series_columns) or 0} AS series_no, MAX({id_column}) AS last_no FROM {table}"
            + "".join(f" GROUP BY {column}" for column in series_columns)
            for table_index, (table, (*series_columns, id_column)) in enumerate(
                HEADER_DEPENDENCIES.values()
            )
        ]
        rows = read_query(
            self._spark, self._database, " UNION ALL ".join(subqueries)
        ).collect()
        return {
            table: [
                list(map(int, row[-len(key) :]))
                for row in rows
                if row[0] == table_index and None not in tuple(row)
            ]
            for table_index, (table, key) in enumerate(HEADER_DEPENDENCIES.values())
        }

    def _can_follow(self, dependency: TableDependency, dependent_table: str) -> bool:
        return all(
            self.can_compare(table, column)
            for table in (dependency.table, dependent_table)
            for column in dependency.key
        )

    def _read(self, table: str, within: str, matching: str, readers: int) -> DataFrame:
        split_columns = [
            column
            for column in OPERATIONAL_TABLES[table]
            if self.can_compare(table, column)
        ]
        document_key = (
            HEADER_DEPENDENCIES[table].key if table in LINE_TABLES.values() else ()
        )
        df = read_table(
            self._spark,
            self._database,
            table,
            split_columns,
            readers,
            within=within,
            matching=matching,
            document_key=document_key,
        )
        declared = parse_column_types(SOURCE_SCHEMAS[table])
        return df.select(
            *(
                col(column).cast(data_type)
                for column, data_type in declared.items()
                if column in df.columns
            )
        )

    def _read_schema(self, table: str) -> StructType | None:
        exists = self._database.has_table(self._spark, table)
        return read_table(self._spark, self._database, table).schema if exists else None


def _build_upper_bound_predicate(
    key_columns: Sequence[str], max_keys: Iterable[Sequence[int]]
) -> str:
    operators = ["="] * (len(key_columns) - 1) + ["<="]
    return any_of(
        " AND ".join(map("{} {} {:d}".format, key_columns, operators, max_key))
        for max_key in max_keys
    )


def _read_related_rows(
    driving_df: DataFrame,
    predicate: str,
    table: str,
    read_filtered: Callable[..., DataFrame],
) -> DataFrame:
    """Read the rows of ``table`` that join to ``driving_df``, which was extracted earlier using ``predicate``.

    The database can only evaluate the predicate against current data. The driving keys are therefore
    re-read afterwards, and rows for keys that no longer match are fetched again by key alone.
    """
    dependency = TABLE_DEPENDENCIES[table]
    keys_df = driving_df.select(*dependency.key).dropna()
    related_df = checkpoint(
        read_filtered(
            table,
            _build_key_range_predicate(keys_df),
            dependency.exists(table, predicate),
        )
    )
    missing_keys_df = checkpoint(
        keys_df.distinct().join(
            read_filtered(dependency.table).select(*dependency.key).distinct(),
            list(dependency.key),
            "left_anti",
        )
    )
    if missing_keys_df.isEmpty():
        return related_df
    refetched_df = salted_join(
        checkpoint(read_filtered(table, _build_key_range_predicate(missing_keys_df))),
        missing_keys_df,
        dependency.key,
        "left_semi",
    )
    return (
        salted_join(related_df, missing_keys_df, dependency.key, "left_anti")
        .unionByName(refetched_df)
        .select(*related_df.columns)
    )


def _build_key_range_predicate(keys_df: DataFrame) -> str:
    """Build a range predicate covering the keys (ID column last). String IDs are left unbounded, as collations vary."""
    *series_columns, id_column = keys_df.columns
    return (
        ALWAYS_TRUE
        if is_string_key(keys_df, id_column)
        else compute_key_cover(keys_df, id_column, *series_columns).sql()
    )


def _is_compatible_type(stored: str, declared: str) -> bool:
    """Check type compatibility. Precision varies by database, so accept any exact numeric up to the declared scale."""
    stored_digits = get_numeric_digits(stored)
    declared_digits = get_numeric_digits(declared)
    return (
        stored_digits[1] <= declared_digits[1]
        if stored_digits and declared_digits
        else stored == declared
    )
