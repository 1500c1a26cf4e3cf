"""Reads Parquet snapshots with a declared schema, after validating every file against it.

Spark fills a column missing from a file with nulls, which would silently produce an empty or incomplete report.
"""

from __future__ import annotations

import json
import logging
import re
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from salestally.files import Folder, read_tail
from salestally.session import add_package_to_worker_path

logger = logging.getLogger(__name__)

# Above this many files, footers are read on the executors, with about this many per task.
FOOTERS_PER_TASK = 256
FOOTER_THREADS = 16

# Integer digits (precision minus scale) that a decimal needs to hold each integral type, narrowest type first.
_INTEGER_DIGITS = {"tinyint": 10, "smallint": 10, "int": 10, "bigint": 20}
_DECIMAL = re.compile(r"decimal\((\d+),(\d+)\)")
_PARTITION_FOLDER = re.compile(r"/(\w+)=[^/]*(?=/)")
# Arrow records these view types in the footer, but stores the data as ordinary string or binary columns.
_VIEW_TYPES = {"string_view": "string", "binary_view": "binary"}

# Maps lowercase column names to DDL type strings.
ColumnTypes = Mapping[str, str]


class SchemaError(ValueError):
    """Raised when source tables are missing or do not match their declared schemas."""


def read_snapshot(
    spark: SparkSession,
    path: str,
    schema: str,
    optional_columns: Collection[str] = (),
    *,
    nested: bool = False,
) -> DataFrame:
    """Read a Parquet file or directory, raising ``SchemaError`` if any file has a missing column or type mismatch.

    A type that ``widens`` to the declared type is accepted. Invalid ``optional_columns`` are dropped instead, so
    only jobs that use them fail. With ``nested``, files are listed recursively without partition discovery.
    """
    df = scan_unchecked(spark, path, schema, nested=nested)
    table = path.rstrip("/").rpartition("/")[2].removesuffix(".parquet")
    files = df.inputFiles()
    partition_columns = (
        []
        if nested or not files
        else _infer_partition_columns(Folder(spark, path), files[0])
    )
    errors = find_schema_errors(
        table, schema, read_file_schemas(spark, files), skipped=partition_columns
    )
    raise_on_schema_errors(
        [error for column, error in errors.items() if column not in optional_columns]
    )
    for error in errors.values():
        logger.info("Left out, as %s.", error)
    valid_columns = [
        column for column in parse_column_types(schema) if column not in errors
    ]
    return df if df.columns == valid_columns else df.select(*valid_columns)


def scan_unchecked(
    spark: SparkSession, path: str, schema: str, *, nested: bool = False
) -> DataFrame:
    """Read a Parquet file or directory with the given schema, skipping validation."""
    return spark.read.schema(schema).option("recursiveFileLookup", nested).parquet(path)


def parse_column_types(schema: str | StructType) -> ColumnTypes:
    """Map each column name in a schema to its DDL type string."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return {field.name: field.dataType.simpleString() for field in fields}


def widens(stored: str, declared: str) -> bool:
    """Return whether Spark can losslessly read the ``stored`` type as the ``declared`` type."""
    if {stored, declared} <= _INTEGER_DIGITS.keys():
        return list(_INTEGER_DIGITS).index(stored) <= list(_INTEGER_DIGITS).index(
            declared
        )
    if _DECIMAL.fullmatch(declared) and (stored_digits := get_numeric_digits(stored)):
        return all(
            required <= available
            for required, available in zip(stored_digits, get_numeric_digits(declared))
        )
    return stored == declared or (stored, declared) == ("float", "double")


def get_numeric_digits(data_type: str) -> tuple[int, int] | None:
    """Return the integer digits and scale of an exact numeric type, or None for any other type."""
    if match := _DECIMAL.fullmatch(data_type):
        return int(match[1]) - int(match[2]), int(match[2])
    return (_INTEGER_DIGITS[data_type], 0) if data_type in _INTEGER_DIGITS else None


def find_schema_errors(
    table: str,
    schema: str,
    stored: Mapping[str, ColumnTypes],
    skipped: Collection[str] = (),
    is_compatible: Callable[[str, str], bool] = widens,
) -> dict[str, str]:
    """Return an error message for each declared column that is missing or incompatible in any ``stored`` schema."""
    errors = {}
    for column, declared in parse_column_types(schema).items():
        for location, column_types in stored.items():
            stored_type = column_types.get(column, "missing")
            if column not in skipped and not is_compatible(stored_type, declared):
                location_suffix = f" in {location}" if len(stored) > 1 else ""
                errors.setdefault(
                    column,
                    f"{table}.{column} should be {declared} but is {stored_type}{location_suffix}",
                )
    return errors


def raise_on_schema_errors(errors: Collection[str]) -> None:
    """Raise a single ``SchemaError`` listing all the errors, if there are any."""
    if errors:
        raise SchemaError("; ".join(errors))


def read_file_schemas(
    spark: SparkSession, files: Sequence[str]
) -> dict[str, ColumnTypes]:
    """Return each distinct schema among the files, keyed by the first file that has it.

    Only footers are read, on the executors if there are many. If Arrow cannot open the filesystem,
    they are read through Spark's own filesystem instead, using a thread pool.
    """
    if not files:
        return {}
    if not _can_open_with_arrow(files[0]):
        with ThreadPoolExecutor(FOOTER_THREADS) as pool:
            file_schemas = list(
                zip(files, pool.map(partial(_read_schema_with_spark, spark), files))
            )
    elif len(files) <= FOOTERS_PER_TASK:
        file_schemas = [(file, _read_schema_with_arrow(file)) for file in files]
    else:
        add_package_to_worker_path(spark)
        num_partitions = len(files) // FOOTERS_PER_TASK + 1
        files_df = spark.createDataFrame(pa.table({"file": files})).repartition(
            num_partitions, "file"
        )
        schemas_df = files_df.mapInArrow(
            _read_schema_batches, "file string, columns string"
        )
        file_schemas = (
            schemas_df.groupBy("columns")
            .agg(F.min("file").alias("file"))
            .select("file", "columns")
            .collect()
        )
    first_file_by_schema = {}
    for file, schema_json in sorted(file_schemas):
        first_file_by_schema.setdefault(schema_json, file)
    return {
        file: json.loads(schema_json)
        for schema_json, file in first_file_by_schema.items()
    }


def _infer_partition_columns(table_dir: Folder, file: str) -> list[str]:
    """Infer partition columns from Hive-style directories such as "branch_id=3" below the table root."""
    base_path_columns = _PARTITION_FOLDER.findall(f"{table_dir.qualified().path}/")
    return _PARTITION_FOLDER.findall(unquote(file).lower())[len(base_path_columns) :]


def _can_open_with_arrow(file: str) -> bool:
    try:
        _read_schema_with_arrow(file)
    except (OSError, pa.ArrowException):
        return False
    return True


def _read_schema_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.append_column(
            "columns",
            pa.array(
                map(_read_schema_with_arrow, batch["file"].to_pylist()), pa.string()
            ),
        )


def _read_schema_with_arrow(file: str) -> str:
    filesystem, path = FileSystem.from_uri(file.replace("s3a://", "s3://", 1))
    return _serialize_footer_schema(pq.read_metadata(path, filesystem=filesystem))


def _read_schema_with_spark(spark: SparkSession, file: str) -> str:
    """Read the schema from a Parquet file's tail, which holds the footer, the footer length and the magic bytes."""
    trailer = read_tail(spark, file, 8)
    if trailer[4:] != b"PAR1":
        raise SchemaError(f"{file} is not a finished Parquet file")
    footer = read_tail(spark, file, int.from_bytes(trailer[:4], "little") + 8)
    return _serialize_footer_schema(pq.read_metadata(pa.BufferReader(footer)))


def _serialize_footer_schema(footer: pq.FileMetaData) -> str:
    def to_spark_type_name(arrow_type: pa.DataType) -> str:
        try:
            return from_arrow_type(arrow_type, prefer_timestamp_ntz=True).simpleString()
        except TypeError:
            return _VIEW_TYPES.get(str(arrow_type), str(arrow_type))

    column_types = {
        field.name.lower(): to_spark_type_name(field.type)
        for field in footer.schema.to_arrow_schema()
    }
    # Spark cannot read nanosecond timestamps, which pandas writes by default.
    nanosecond_columns = (
        column.path.lower()
        for column in footer.schema
        if "nanoseconds" in str(column.logical_type)
    )
    return json.dumps(
        column_types | dict.fromkeys(nanosecond_columns, "a time in nanoseconds")
    )
