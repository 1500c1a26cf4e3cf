"""CSV writer using semicolon delimiters, decimal commas, quoted strings, row numbers and unquoted ``NA`` for null.

Spark's CSV writer quotes either every field or only those that need it, so the records are built
with column expressions and written as text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    encode,
    format_number,
    lit,
    regexp_replace,
    replace,
    translate,
    when,
)
from pyspark.sql.types import (
    DecimalType,
    FractionalType,
    StringType,
    StructField,
    StructType,
)

from salestally.files import Folder
from salestally.functions.columns import ColumnOrName
from salestally.functions.text import SOURCE_CHARSET
from salestally.operators.ordered import row_index_in_partition, with_row_numbers
from salestally.operators.reports import with_row_id
from salestally.sources.regional_csv import NULL_FIELD


def write_regional_csv(df: DataFrame, path: str, charset: str = SOURCE_CHARSET) -> None:
    """Write a DataFrame of any size to a new folder in parallel, with a header in every file."""
    record = _format_record(df.schema)
    header = when(
        row_index_in_partition() == 0, _format_header(df.columns) + "\n"
    ).otherwise("")
    _write_lines(
        with_row_numbers(df, "_row_no").select(concat(header, record).alias("line")),
        path,
        charset,
    )


def write_regional_csv_file(
    report_df: DataFrame,
    order_by: Sequence[ColumnOrName],
    folder: Folder,
    file_name: str,
    charset: str = "UTF-8",
) -> None:
    """Write a small report as a single sorted file, replacing any existing file once the write completes."""
    header_df = folder.spark.range(1).select(
        col("id").alias("_row_no"), lit(_format_header(report_df.columns)).alias("line")
    )
    records_df = with_row_id(report_df, order_by, "_row_no").select(
        "_row_no", _format_record(report_df.schema).alias("line")
    )
    lines_df = (
        header_df.unionByName(records_df).repartition(1).sortWithinPartitions("_row_no")
    )
    with folder.draft() as staging_dir:
        _write_lines(lines_df, (folder / staging_dir).path, charset)
        (part_file,) = (folder / staging_dir).names()
        folder.rename(f"{staging_dir}/{part_file}", file_name, replace=True)


def _write_lines(lines_df: DataFrame, path: str, charset: str) -> None:
    # The text writer copies a string's bytes unchanged, regardless of their encoding.
    encoded_df = lines_df.select(encode("line", charset).cast("string"))
    encoded_df.write.option("maxRecordsPerFile", 0).text(path, lineSep="\n")


def _format_header(column_names: Sequence[str]) -> str:
    return ";".join(f'"{name}"' for name in ["", *column_names])


def _format_record(schema: StructType) -> Column:
    fields = (coalesce(_format_field(field), lit(NULL_FIELD)) for field in schema)
    return concat_ws(";", _quote(col("_row_no").cast("string")), *fields)


def _quote(text: Column) -> Column:
    return concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))


def _format_field(field: StructField) -> Column:
    value = col(field.name)
    data_type = field.dataType
    if isinstance(data_type, StringType):
        return _quote(value)
    if isinstance(data_type, DecimalType):
        formatted = translate(format_number(value, max(data_type.scale, 1)), ".,", ",")
        return regexp_replace(formatted, ",?0+$", "")
    if isinstance(data_type, FractionalType):
        # Casting a float to string yields only the digits needed to round-trip it.
        return translate(
            regexp_replace(value.cast("string"), r"\.0(?=E|$)", ""), ".E", ",e"
        )
    return value.cast("string")
