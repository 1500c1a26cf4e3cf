"""Reads CSV with semicolon delimiters, decimal commas, quoted strings, row numbers and unquoted ``NA`` for null.

Spark's CSV reader cannot read this format losslessly: it treats the quoted string ``"NA"`` as
null, and it must read a whole file in one task if any field contains a newline. The files are
read as splittable text instead and parsed into fields with a regex.
"""

from __future__ import annotations

from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_position,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    first,
    get,
    inline,
    inline_outer,
    isnotnull,
    isnull,
    lag,
    lead,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    replace,
    row_number,
    rtrim,
    size,
    sort_array,
    split,
    struct,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from salestally.files import Folder
from salestally.functions.text import SOURCE_CHARSET, decode_text
from salestally.sources.snapshots import SchemaError

NULL_FIELD = "NA"
REJECT_SCHEMA = "file string, row_no bigint, problem string, line string"

# Embedded quotes are escaped by doubling, so the first two patterns cannot match a field's continuation line.
_HEADER_PATTERN = r'^""(;"[^";\r]+")+\r?\z'
_RECORD_START_PATTERN = r'^"[0-9]+";'
_FIELD_PATTERN = r'(?:^|;)("(?:[^"]++|"")*+"|[^;"]*+)(?=;|\z)'
# Sentinel that no line can contain. Marks a split's first and last complete line; fragments never merge across it.
_BOUNDARY_MARKER = "\n"

# Required value formats. A cast alone would misread the thousands separator in "1.234" as a decimal
# point, and the spreadsheet serial date "45383" as a year.
_DATE_PATTERN = r"[+-]?[0-9]{4,}-[0-9]{1,2}-[0-9]{1,2}"
_TYPE_PATTERNS = {
    NumericType: r"(?i)[+-]?([0-9,]+(e[+-]?[0-9]+)?|inf|infinity|nan)",
    DateType: _DATE_PATTERN,
    TimestampType | TimestampNTZType: _DATE_PATTERN + r"([ T].*)?",
}
_COLUMN_ORDER_ERROR = "Columns in another order"


class TooManyRejectsError(ValueError):
    """Raised when the reject rate exceeds the threshold, suggesting the files are not in the expected format."""


class Load(NamedTuple):
    """The result of a load: accepted typed rows, rejected records and their counts."""

    accepted: DataFrame
    rejected: DataFrame
    accepted_count: int
    rejected_count: int


def read_regional_csv(
    spark: SparkSession, path: str, schema: str, charset: str = SOURCE_CHARSET
) -> DataFrame:
    """Read a CSV file or directory into a typed DataFrame. ``schema`` excludes the row number column.

    A record with the wrong field count, or a value that is invalid for its type, fails the job.
    Numbers must have no thousands separators and are rounded to their type's scale, and dates must be
    formatted like 2024-04-01. Columns are matched by position, so header names may differ from the
    schema, but a header with a schema column name in the wrong position also fails the job.
    """
    parse_error = raise_error(concat("problem", lit(" in CSV record: "), "line"))
    validated_row = when(isnull("problem"), col("row")).otherwise(parse_error)
    return _parse_records(spark, path, schema, charset).select(
        inline(array(validated_row))
    )


def load_regional_csv(
    spark: SparkSession,
    path: str,
    schema: str,
    target_dir: str,
    charset: str = SOURCE_CHARSET,
    max_rejected_share: float = 1.0,
) -> Load:
    """Load a CSV file or directory into a new Parquet directory, quarantining malformed records instead of failing.

    Every record is either accepted, or rejected with its file, row number, error and raw text. A single
    pass counts both and writes the ``outcome=accepted/`` and ``outcome=rejected/`` partitions. The directory
    is not created if the reject rate exceeds ``max_rejected_share`` or a header shows reordered columns.
    """
    is_valid = isnull("problem")
    metrics = Observation()
    reject_details = when(~is_valid, struct(*StructType.fromDDL(REJECT_SCHEMA).names))
    first_reordered_file = F.min(
        when(col("problem") == _COLUMN_ORDER_ERROR, col("file"))
    ).alias("moved")
    outcomes_df = (
        _parse_records(spark, path, schema, charset)
        .observe(
            metrics,
            count_if(is_valid).alias("accepted"),
            count_if(~is_valid).alias("rejected"),
            first_reordered_file,
        )
        .select(
            inline_outer(array(when(is_valid, col("row")))),
            reject_details.alias("_reject"),
            when(is_valid, "accepted").otherwise("rejected").alias("outcome"),
        )
    )
    parent_dir, _, dir_name = target_dir.rstrip("/").rpartition("/")
    with Folder(spark, parent_dir or ".").building(dir_name) as staging_dir:
        outcomes_df.write.partitionBy("outcome").parquet(staging_dir.path)
        if file := metrics.get["moved"]:
            raise SchemaError(f"{file} has its columns in another order than {schema}")
        accepted_count, rejected_count = (
            metrics.get[outcome] for outcome in ("accepted", "rejected")
        )
        if rejected_count > max_rejected_share * (accepted_count + rejected_count):
            raise TooManyRejectsError(
                f"{rejected_count} of the {accepted_count + rejected_count} records in {path} are malformed."
            )
    written_df = spark.read.schema(outcomes_df.schema).parquet(target_dir)
    accepted_df = written_df.filter(col("outcome") == "accepted").drop(
        "_reject", "outcome"
    )
    return Load(
        accepted_df,
        written_df.filter(col("outcome") == "rejected").select("_reject.*"),
        accepted_count,
        rejected_count,
    )


def read_records(
    spark: SparkSession,
    path: str,
    charset: str = SOURCE_CHARSET,
    *,
    headers: bool = False,
) -> DataFrame:
    """Read raw records as ``file``, ``row_no`` (0 if missing) and ``line`` (the full record text).

    Record boundaries are detected before decoding, which works for any ASCII-compatible charset.
    """
    raw_line = col("value")
    file = col("_metadata.file_path").alias("file")
    lines_df = spark.read.text(path, lineSep="\n").select(
        raw_line, file, col("_metadata.file_block_start").alias("split")
    )
    is_complete = raw_line.rlike(_RECORD_START_PATTERN) & (_count_quotes() % 2 == 0)
    is_header = raw_line.rlike(_HEADER_PATTERN)
    records_df = lines_df.filter(
        is_complete | is_header if headers else is_complete
    ).drop("split")
    is_fragment = ~is_complete & ~is_header
    if not lines_df.filter(is_fragment).isEmpty():
        records_df = records_df.unionByName(
            _reassemble_multiline_records(lines_df, is_fragment)
        )
    return records_df.select(
        "file",
        coalesce(
            regexp_extract(raw_line, r'^"([0-9]+)"', 1).try_cast("bigint"), lit(0)
        ).alias("row_no"),
        rtrim(decode_text(raw_line.cast("binary"), charset), lit("\r\n")).alias("line"),
    )


def _count_quotes() -> Column:
    """Count the quotes in ``value``. Records only break inside quoted fields, so an even count marks a complete one."""
    return octet_length("value") - octet_length(replace("value", lit('"')))


def _reassemble_multiline_records(
    lines_df: DataFrame, is_fragment: Column
) -> DataFrame:
    """Reassemble records fragmented by newlines in quoted fields. An orphaned line remains a separate record.

    Each file split is reassembled independently. Only its last record and the lines before its first
    record are merged across splits, so no single task receives all the records of a large file.
    """
    fragments_df = (
        lines_df.withColumn("line_no", monotonically_increasing_id())
        .groupBy(
            "file",
            "split",
            when(is_fragment, struct("line_no", "value")).alias("piece"),
        )
        .agg(array_distinct(array(F.min("line_no"), F.max("line_no"))).alias("ends"))
        .select("file", "split", explode("ends").alias("line_no"), "piece.value")
        .fillna({"value": _BOUNDARY_MARKER})
    )
    split_window = Window.partitionBy("file", "split").orderBy("line_no")
    split_records_df = _merge_fragments(
        fragments_df,
        ["file", "split"],
        col("line_no") > lag("line_no").over(split_window) + 1,
    )
    may_span_splits = (col("run") == 0) | lead("line_no").over(split_window).isNull()
    scoped_df = split_records_df.withColumn(
        "scope", when(~may_span_splits, col("split"))
    )
    records_df = _merge_fragments(scoped_df, ["file", "scope"], isnotnull("scope"))
    return records_df.filter(col("value").rlike(r"[^\r\n]")).select("value", "file")


def _merge_fragments(
    fragments_df: DataFrame, partition_columns: list[str], starts_new_run: Column
) -> DataFrame:
    """Concatenate each record's first fragment with the following fragments until its quotes are balanced."""
    order_columns = ["split", "line_no"]
    is_record_start = col("value").rlike(_RECORD_START_PATTERN)
    run_window = Window.partitionBy(*partition_columns, "run").orderBy(*order_columns)
    preceding_window = run_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        fragments_df.withColumn(
            "begins",
            is_record_start | (col("value") == _BOUNDARY_MARKER) | starts_new_run,
        )
        .withColumn(
            "run",
            count_if("begins").over(
                Window.partitionBy(*partition_columns).orderBy(*order_columns)
            ),
        )
        .withColumn(
            "is_open",
            first(is_record_start).over(run_window)
            & (F.sum(_count_quotes()).over(run_window) % 2 == 1),
        )
        .withColumn(
            "stray",
            when(
                ~bool_and("is_open").over(preceding_window),
                row_number().over(run_window),
            ),
        )
        .groupBy(*partition_columns, "run", "stray")
        .agg(sort_array(collect_list(struct(*order_columns, "value"))).alias("parts"))
        .select(
            "file",
            "run",
            *(col("parts")[0][name].alias(name) for name in order_columns),
            array_join("parts.value", "\n").alias("value"),
        )
    )


def _parse_records(
    spark: SparkSession, path: str, schema: str, charset: str
) -> DataFrame:
    """Parse each record into a typed ``row`` and its first ``problem``, if any. Keep headers only if reordered."""
    columns = StructType.fromDDL(schema)
    fields = col("fields")
    raw_values = {
        column.name: get(fields, position) for position, column in enumerate(columns, 1)
    }
    row = struct(
        *(
            _parse_field(raw_values[column.name], column.dataType).alias(column.name)
            for column in columns
        )
    )
    is_header = (col("row_no") == 0) & col("line").rlike(_HEADER_PATTERN)
    header_names = split(lower("line"), ";")
    header_positions = (
        array_position(header_names, f'"{name.lower()}"') for name in columns.names
    )
    is_reordered = reduce(
        or_,
        (
            ~actual.isin(0, expected)
            for expected, actual in enumerate(header_positions, 2)
        ),
    )
    error_conditions = {
        _COLUMN_ORDER_ERROR: is_header,
        "Unpaired quotes": array_join(fields, ";") != col("line"),
        "No row number": ~col("line").rlike(_RECORD_START_PATTERN),
        f"Expected {len(columns)} values": size(fields) != len(columns) + 1,
    }
    for column in columns:
        is_invalid = col("row")[column.name].isNull() & (
            raw_values[column.name] != NULL_FIELD
        )
        error_conditions[
            f"Not a {column.dataType.simpleString()} for {column.name}"
        ] = is_invalid
    return (
        read_records(spark, path, charset, headers=True)
        .filter(~is_header | is_reordered)
        .withColumn("fields", regexp_extract_all("line", lit(_FIELD_PATTERN)))
        .withColumn("row", row)
        .withColumn(
            "problem",
            coalesce(
                *(
                    when(condition, message)
                    for message, condition in error_conditions.items()
                )
            ),
        )
    )


def _parse_field(field: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType):
        unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
        value = when(field.startswith('"'), unquoted).otherwise(field)
    else:
        value = replace(field, lit(","), lit(".")).try_cast(data_type)
    if pattern := next(
        (
            pattern
            for types, pattern in _TYPE_PATTERNS.items()
            if isinstance(data_type, types)
        ),
        None,
    ):
        value = when(field.rlike(rf"^ *{pattern} *\z"), value)
    return when(field != NULL_FIELD, value)
