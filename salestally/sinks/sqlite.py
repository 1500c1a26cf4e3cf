"""Read and write SQLite files from the executors, since Spark has no built-in SQLite connector.

SQLite locks its file only for the duration of a transaction, so all processes that mount the disk can
use it without a server. It has no date type and would round decimals, so both are stored as text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from salestally.session import add_package_to_worker_path
from salestally.sources.connection import DB_BATCH_SIZE, sqlite_connection


def append_rows(rows: DataFrame, file: str, table: str, num_writers: int) -> None:
    """Append rows to a table with the same column order. Writers acquire the lock one batch at a time."""
    add_package_to_worker_path(rows.sparkSession)
    storage_df = rows.select(
        *(
            col(field.name).cast(field.dataType)
            for field in _to_storage_schema(rows.schema)
        )
    )
    insert = f"INSERT INTO {table} VALUES ({', '.join('?' * len(rows.columns))})"
    storage_df.coalesce(num_writers).foreachPartition(
        partial(_insert_rows, file, insert)
    )


def read_rows(
    spark: SparkSession,
    file: str,
    table: str,
    schema: StructType,
    predicates: Sequence[str],
) -> DataFrame:
    """Read the columns in ``schema`` from a table, with one partition per SQL predicate."""
    add_package_to_worker_path(spark)
    storage_schema = _to_storage_schema(schema)
    select_list = ", ".join(f"`{name}`" for name in schema.names)
    queries = [
        f"SELECT {select_list} FROM {table} WHERE {predicate}"
        for predicate in predicates
    ]
    query_ids_df = spark.range(len(queries), numPartitions=len(queries))
    storage_df = query_ids_df.mapInArrow(
        partial(_fetch_batches, file, queries, to_arrow_schema(storage_schema)),
        storage_schema,
    )
    return storage_df.select(
        *(col(field.name).cast(field.dataType) for field in schema)
    )


def _to_storage_schema(schema: StructType) -> StructType:
    return StructType(
        [StructField(field.name, _to_storage_type(field.dataType)) for field in schema]
    )


def _to_storage_type(data_type: DataType) -> DataType:
    if isinstance(data_type, IntegralType | BooleanType):
        return LongType()
    if isinstance(data_type, FloatType | DoubleType):
        return DoubleType()
    return data_type if isinstance(data_type, BinaryType) else StringType()


def _insert_rows(file: str, insert: str, rows: Iterator[Row]) -> None:
    while batch := list(islice(rows, DB_BATCH_SIZE)):
        if any(
            isinstance(value, float) and math.isnan(value)
            for row in batch
            for value in row
        ):
            raise ValueError("A batch holds NaN, which SQLite would store as null.")
        with sqlite_connection(file, writing=True) as connection:
            connection.executemany(insert, batch)


def _fetch_batches(
    file: str,
    queries: Sequence[str],
    schema: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for query_id in (value for batch in batches for value in batch["id"].to_pylist()):
        with sqlite_connection(file) as connection:
            cursor = connection.execute(queries[query_id])
            while rows := cursor.fetchmany(DB_BATCH_SIZE):
                yield pa.record_batch(list(zip(*rows)), schema=schema)
