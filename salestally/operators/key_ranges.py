"""Summarize any number of keys as a few ranges for predicate pushdown to file scans and database indexes."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, least, length, lit, log1p
from pyspark.sql.types import IntegralType, StringType

from salestally.functions.text import strip_commas

# Beyond this many ranges, evaluating the filter costs more than data skipping saves.
MAX_RANGES = 32
# Maximum number of key cells collected to the driver. If exceeded, keys are regrouped using the next cell size.
MAX_CELLS = 4096
CELL_SIZES = (1, 64, 64**2, 64**3)
# A block spans MIN_BLOCK_SIZE keys plus 1 / BLOCK_PRECISION of its starting key, so one month's
# share of the documents occupies a similar number of blocks regardless of data volume.
MIN_BLOCK_SIZE = 64
BLOCK_PRECISION = 500_000
# Number of leading bytes used to map a string key to a numeric position.
TEXT_PREFIX_BYTES = 32

# String keys are stored as bytes, which match Spark's sort order and preserve invalid UTF-8.
Key = int | bytes


class KeyRange(NamedTuple):
    """An inclusive range of keys from ``low`` to ``high`` within one series."""

    series: tuple[Key, ...]
    low: Key
    high: Key


@dataclass(frozen=True)
class KeyCover:
    """Sorted, disjoint ranges covering the keys in a column, with the source row count in ``rows``."""

    column: str
    series: Sequence[str]
    ranges: Sequence[KeyRange]
    rows: int

    def sql(self) -> str:
        """The condition of lying in a range. For whole numbers it is the same in every database."""
        predicates = []
        for values, low, high in self.ranges:
            series_filter = "".join(
                f"{name} = {to_sql_literal(value)} AND "
                for name, value in zip(self.series, values)
            )
            predicates.append(
                f"{series_filter}{self.column} >= {to_sql_literal(low)} AND {self.column} <= {to_sql_literal(high)}"
            )
        return f"({' OR '.join(predicates) or '1 = 0'})"

    def bisecting_sql(self) -> str:
        """Return the ``sql`` predicate nested as a binary search, for scans that evaluate it on every unpruned row."""

        def build_gap_filter(ranges: Sequence[KeyRange]) -> str:
            if len(ranges) == 1:
                return ""
            lower = ranges[: len(ranges) // 2]
            upper = ranges[len(ranges) // 2 :]
            lower_filter = f"{self.column} <= {to_sql_literal(lower[-1].high)}{build_gap_filter(lower)}"
            upper_filter = f"{self.column} >= {to_sql_literal(upper[0].low)}{build_gap_filter(upper)}"
            return f" AND ({lower_filter} OR {upper_filter})"

        predicates = []
        for values, (*ranges,) in groupby(self.ranges, attrgetter("series")):
            series_filter = "".join(
                f"{name} = {to_sql_literal(value)} AND "
                for name, value in zip(self.series, values)
            )
            bounds = f"{self.column} >= {to_sql_literal(ranges[0].low)} AND {self.column} <= {to_sql_literal(ranges[-1].high)}"
            predicates.append(f"{series_filter}{bounds}{build_gap_filter(ranges)}")
        return f"({' OR '.join(predicates) or '1 = 0'})"

    def width(self) -> int:
        """Return the number of possible keys in the ranges."""
        return sum(
            _key_to_int(high) - _key_to_int(low) + 1 for _, low, high in self.ranges
        )


def compute_key_cover(rows: DataFrame, column: str, *series: str) -> KeyCover:
    """Cover every null-free key of ``rows`` with at most ``MAX_RANGES`` ranges, split at the largest gaps.

    Each combination of ``series`` values has its own key sequence and gets its own ranges, as long as
    the limit allows. This runs eagerly and collects only each cell's bounds and row count.
    """
    keys = rows.select(*series, column).dropna()
    # Group string keys by length, because differently formatted numbers sort far apart as strings.
    key_length = (
        least(length(column), lit(TEXT_PREFIX_BYTES))
        if is_string_key(keys, column)
        else lit(0)
    )
    bounds = [as_key(keys, column, agg_fn) for agg_fn in (F.min, F.max)]
    for cell_size in CELL_SIZES:
        cell_cols = floor(key_block(keys, column) / cell_size).alias(
            "_cell"
        ), key_length.alias("_form")
        grouped = keys.groupBy(*cell_cols, *(as_key(keys, name) for name in series))
        cells = grouped.agg(*bounds, count("*")).take(MAX_CELLS + 1)
        if len(cells) <= MAX_CELLS:
            break
    else:
        return compute_key_cover(rows, column)
    ranges = [
        KeyRange(tuple(map(_to_hashable_key, values)), low, high)
        for _, _, *values, low, high, _ in cells
    ]
    if len({key_range.series for key_range in ranges}) > MAX_RANGES:
        series, ranges = (), [key_range._replace(series=()) for key_range in ranges]
    return KeyCover(
        column,
        series,
        merge_ranges(ranges, MAX_RANGES),
        sum(cell[-1] for cell in cells),
    )


def merge_ranges(ranges: Iterable[KeyRange], limit: int) -> list[KeyRange]:
    """Merge ranges across the smallest gaps until at most ``limit`` remain, or only one per series."""
    disjoint: list[KeyRange] = []
    gaps = {}
    for key_range in sorted(ranges):
        if disjoint and disjoint[-1].series == key_range.series:
            if (
                gap := _key_to_int(key_range.low) - _key_to_int(disjoint[-1].high)
            ) <= MIN_BLOCK_SIZE:
                disjoint[-1] = disjoint[-1]._replace(
                    high=max(disjoint[-1].high, key_range.high)
                )
                continue
            gaps[len(disjoint)] = gap
        disjoint.append(key_range)
    merge_indices = set(sorted(gaps, key=gaps.get)[: max(len(disjoint) - limit, 0)])
    merged = []
    for index, key_range in enumerate(disjoint):
        merged.append(
            key_range._replace(low=merged.pop().low)
            if index in merge_indices
            else key_range
        )
    return merged


def key_block(rows: DataFrame, column: str) -> Column:
    """Return a key's block index, or null for a string that is not numeric after stripping commas."""
    numeric_key = (
        strip_commas(column).try_cast("bigint")
        if is_string_key(rows, column)
        else col(column)
    )
    return floor(
        log1p(F.abs(numeric_key.cast("double")) / (MIN_BLOCK_SIZE * BLOCK_PRECISION))
        * BLOCK_PRECISION
    )


def is_string_key(rows: DataFrame, column: str) -> bool:
    """Whether a key column holds text and not whole numbers. Any other type is refused."""
    data_type = rows.schema[column].dataType
    if not isinstance(data_type, IntegralType | StringType):
        raise TypeError(f"Keys must be whole numbers or text, which {column} is not.")
    return isinstance(data_type, StringType)


def as_key(
    rows: DataFrame, column: str, column_fn: Callable[[str], Column] = col
) -> Column:
    """Prepare a key column, or an aggregate of it, for collection by casting strings to binary."""
    return (
        column_fn(column).cast("binary")
        if is_string_key(rows, column)
        else column_fn(column)
    )


def to_sql_literal(key: Key) -> str:
    """Format a key as a Spark SQL literal."""
    return str(key) if isinstance(key, int) else f"CAST(X'{key.hex()}' AS STRING)"


def _to_hashable_key(key: Key | bytearray) -> Key:
    return key if isinstance(key, int) else bytes(key)


def _key_to_int(key: Key) -> int:
    return (
        key
        if isinstance(key, int)
        else int.from_bytes(key[:TEXT_PREFIX_BYTES].ljust(TEXT_PREFIX_BYTES, b"\0"))
    )
