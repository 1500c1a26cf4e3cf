"""Helpers for building source directories and comparing results."""

import math
import re
from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import spark_partition_id

from salestally.sources.conditions import literal
from salestally.sources.connection import transaction
from salestally.sources.operational import OPERATIONAL_TABLES
from salestally.sources.schemas import OPTIONAL_COLUMNS, SOURCE_SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
PARSERS = {"date": date.fromisoformat, "timestamp_ntz": datetime.fromisoformat}


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def make_arrow_table(rows, schema):
    """Build an Arrow table from rows and a DDL schema. Dates, timestamps and decimals may be strings."""
    columns = {}
    for index, (name, type_name) in enumerate(
        column.split() for column in schema.split(", ")
    ):
        values = [row[index] for row in rows]
        if type_name.startswith("decimal"):
            arrow_type, parse = (
                pa.decimal128(*map(int, re.findall(r"\d+", type_name))),
                Decimal,
            )
        else:
            arrow_type, parse = ARROW_TYPES[type_name], PARSERS.get(type_name)
        if parse:
            values = [None if value is None else parse(str(value)) for value in values]
        columns[name] = pa.array(values, arrow_type)
    return pa.table(columns)


def make_df(spark, rows, schema):
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_tables(source_dir, **tables):
    """Write the given rows as Parquet source tables; omitted tables are written empty."""
    Path(source_dir).mkdir(parents=True, exist_ok=True)
    for name, schema in SOURCE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            f"{source_dir}/{name}.parquet",
        )
    return str(source_dir)


def to_tuples(table):
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_multiset(df):
    """Collect a DataFrame's rows into a Counter for order-independent comparison."""
    return Counter(to_tuples(df.toArrow()))


def max_partition_fraction(df):
    """Return the fraction of rows in the largest partition."""
    sizes = collect_multiset(df.select(spark_partition_id())).values()
    return max(sizes) / sum(sizes)


def get_physical_plan(df):
    """Return the physical plan as a string, without truncating scan metadata."""
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "100000"}):
        return df.select("*")._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(df):
    """Execute the query and count the rows output by its Parquet scans, after data skipping."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        execution = df.select("*")._jdf.queryExecution()
        execution.toRdd().count()
    leaves = execution.executedPlan().collectLeaves()
    scans = (
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if "parquet" in leaf.nodeName()
    )
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


def count_shuffled_rows(df):
    """Execute the query and return the total number of shuffle records written."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        execution = df.select("*")._jdf.queryExecution()
        execution.toRdd().count()

    def sum_shuffle_records(node):
        node_records = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        children = node.children()
        return node_records + sum(
            sum_shuffle_records(children.apply(index))
            for index in range(children.size())
        )

    return sum_shuffle_records(execution.executedPlan())


def execute(spark, database, *statements):
    with transaction(spark, database) as txn:
        for statement in statements:
            txn.execute(statement)


def populate_database(spark, database, source_dir):
    """Load the operational tables from `source_dir` into the database and index them, omitting optional columns."""
    for name in OPERATIONAL_TABLES:
        types = dict(
            column.split()
            for column in SOURCE_SCHEMAS[name]
            .replace("string", "varchar(99)")
            .split(", ")
        )
        columns = [column for column in types if column not in OPTIONAL_COLUMNS]
        rows = to_tuples(pq.read_table(f"{source_dir}/{name}.parquet", columns=columns))
        values = [
            f"({', '.join('NULL' if value is None else literal(value) for value in row)})"
            for row in rows
        ]
        execute(
            spark,
            database,
            f"CREATE TABLE {name} ({', '.join(f'{column} {types[column]}' for column in columns)})",
            *(
                f"INSERT INTO {name} VALUES {', '.join(values[i : i + 50])}"
                for i in range(0, len(rows), 50)
            ),
            f"CREATE INDEX {name}_key ON {name} ({', '.join(columns[:2])})",
        )


def get_file_mtimes(directory):
    """Return the modification time of every file under a directory, keyed by path."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def run_sql(sql, source_dir):
    with duckdb.connect() as connection:
        for path in Path(source_dir).glob("*.parquet"):
            connection.read_parquet(
                f"{path}/*.parquet" if path.is_dir() else str(path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df, sql, source_dir, allow_empty=False):
    """Assert that column names, types and rows match the SQL. Only doubles get a tolerance, for summation order."""
    actual = df.toArrow()
    expected = run_sql(sql, source_dir)
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    assert expected.num_rows or allow_empty
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if not pa.types.is_floating(field.type)
    ]
    for got, wanted in zip(
        to_tuples(actual.sort_by(sort_keys)), to_tuples(expected.sort_by(sort_keys))
    ):
        assert got == wanted or all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12)
    return got == wanted


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session settings; a value of None unsets the key."""

    def apply_conf(conf):
        for name, value in conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)

    original_conf = {name: spark.conf.get(name, None) for name in values}
    apply_conf(values)
    try:
        yield
    finally:
        apply_conf(original_conf)
