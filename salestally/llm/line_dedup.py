"""Deduplicate lines across documents using only built-in Spark functions."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    sequence,
    size,
    split,
    transform,
    translate,
    when,
    xxhash64,
)

from salestally.llm.frames import (
    join_lookup,
    get_columns_except,
    unpack_row_struct,
    pack_row_struct,
)
from salestally.operators.joins import join_null_safe
from salestally.session import checkpoint

WHITE_SPACE = " \t\n\v\f\r"
LINE_HASH_COLUMNS = ("hash_high", "hash_low")
# The text hash distinguishes rows with the same id.
DOCUMENT_KEYS = ("doc_id", "text_hash")
RESULT_COLUMNS = ("kept_text", "n_lines", "n_dropped")


def dedup_lines(
    documents: DataFrame,
    min_documents: int = 2,
    min_length: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate lines across documents, adding ``kept_text``, ``n_lines`` and ``n_dropped`` to each row.

    Text is split on ``\\n``. The deduplication key is the line with ASCII whitespace trimmed and A-Z
    lowercased. If a key has at least ``min_length`` code points and occurs in at least ``min_documents``
    documents, its lines are dropped from all but the document with the smallest id.

    Only a 128-bit hash and a position are shuffled per line. The text is shuffled once, to join it
    with the dropped positions. Skew from very common lines is handled by partial aggregation and salting.

    Null or empty text counts as one empty line. All lines of a very long text are checked and
    distributed as usual, then reassembled in a single task. Rows with the same id count as one
    document, as do all rows with a null id, which rank last; each row still gets its own result. Input
    columns are preserved unless they share a name with a result column. Empty input returns an empty
    DataFrame.
    """
    text = coalesce(text_column, lit(""))
    packed_df = documents.select(
        col(id_column).alias("doc_id"),
        xxhash64(text).alias("text_hash"),
        pack_row_struct(),
    )
    lines = split(coalesce(f"row.{text_column}", lit("")), "\n")
    dropped_positions_df = _find_dropped_positions(
        _hash_lines(packed_df, lines, min_length), min_documents
    )
    kept_positions = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    return (
        join_null_safe(packed_df, dropped_positions_df, DOCUMENT_KEYS, "left")
        .select(
            "row", lines.alias("lines"), coalesce("dropped", array()).alias("dropped")
        )
        .select(
            "row",
            array_join(
                transform(kept_positions, lambda position: col("lines")[position]), "\n"
            ).alias("kept_text"),
            size("lines").cast("bigint").alias("n_lines"),
            size("dropped").cast("bigint").alias("n_dropped"),
        )
        .select(
            *unpack_row_struct(get_columns_except(documents, RESULT_COLUMNS)),
            *RESULT_COLUMNS,
        )
    )


def _lower_ascii(text: Column) -> Column:
    """Lowercase A-Z only. ``lower`` is much faster but affects other alphabets, so it is used only on ASCII text."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def _hash_lines(rows: DataFrame, lines: Column, min_length: int) -> DataFrame:
    """Return the ``position`` and key hash of each line whose trimmed length is at least ``min_length``."""
    return checkpoint(
        rows.select(*DOCUMENT_KEYS, posexplode(lines).alias("position", "line"))
        .withColumn("line", btrim("line", lit(WHITE_SPACE)))
        .filter(length("line") >= min_length)
        .withColumn("key", _lower_ascii(col("line")))
        .select(
            *DOCUMENT_KEYS,
            "position",
            *(
                xxhash64(lit(hash_column), "key").alias(hash_column)
                for hash_column in LINE_HASH_COLUMNS
            ),
        )
    )


def _find_dropped_positions(lines: DataFrame, min_documents: int) -> DataFrame:
    """Collect the line positions to remove into a ``dropped`` array for each affected document."""
    duplicate_lines_df = checkpoint(
        lines.select(*LINE_HASH_COLUMNS, "doc_id")
        .distinct()
        .groupBy(*LINE_HASH_COLUMNS)
        .agg(count("*").alias("documents"), F.min("doc_id").alias("keeper"))
        .filter(col("documents") >= min_documents)
    )
    return (
        join_lookup(lines, duplicate_lines_df, LINE_HASH_COLUMNS)
        .filter(~col("doc_id").eqNullSafe(col("keeper")))
        .groupBy(*DOCUMENT_KEYS)
        .agg(collect_set("position").alias("dropped"))
    )
