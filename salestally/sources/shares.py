"""Partitions a database table into roughly equal-sized splits for parallel reads.

Equal-width ranges would assign most rows to one reader when the data is skewed, so splits are
planned from a histogram computed in the database, with oversized bins subdivided recursively.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterator, Sequence
from datetime import date
from decimal import Decimal
from itertools import accumulate, pairwise
from os.path import commonprefix
from typing import NamedTuple, get_args

from salestally.sources.conditions import literal

# Number of sub-bins an oversized bin is divided into.
HISTOGRAM_FANOUT = 32
# Strings that are portable as SQL literals across databases. Other strings are never used as split boundaries.
PLAIN_TEXT = re.compile(r"[A-Za-z0-9 ,./_-]*")

SplitValue = int | Decimal | date | str | None
QueryRunner = Callable[[str], list[tuple]]
# The lower bound of a split, as (column, value) pairs for a prefix of the split columns.
SplitBoundary = list[tuple[str, SplitValue]]


class ReadSplit(NamedTuple):
    """One reader's key range, from ``start`` (inclusive) to ``stop`` (exclusive). An empty boundary is unbounded."""

    start: SplitBoundary
    stop: SplitBoundary

    def sql(self) -> str:
        """Return the SQL predicate that selects this split's rows."""
        return (
            f"{_at_or_after(self.start)} AND {_before(self.stop)}"
            if self.stop
            else _at_or_after(self.start)
        )

    def split_keys(self, key_length: int) -> list[SplitBoundary]:
        """Return the keys, made of the first ``key_length`` columns, whose rows extend into an adjacent split."""
        return [
            boundary[:key_length] for boundary in self if len(boundary) > key_length
        ]


FULL_TABLE_SPLIT = ReadSplit([], [])


class _HistogramBin(NamedTuple):
    """A bin's lower bound and row count. ``start`` holds values for a prefix of the split columns. Nulls sort first."""

    start: tuple[SplitValue, ...]
    rows: int


def plan_read_splits(
    run_query: QueryRunner,
    table: str,
    predicate: str,
    columns: Sequence[str],
    num_readers: int,
) -> list[ReadSplit]:
    """Plan splits that cover every row exactly once and roughly balance the rows matching ``predicate``."""
    buckets = _build_histogram(run_query, table, predicate, columns, num_readers)
    total_rows = sum(bucket.rows for bucket in buckets)
    split_starts = {0: ()}
    for bucket, preceding_rows in zip(
        buckets[1:], accumulate(bucket.rows for bucket in buckets)
    ):
        if all(map(_is_safe_literal, bucket.start)):
            split_starts.setdefault(
                (preceding_rows + bucket.rows // 2) * num_readers // total_rows,
                bucket.start,
            )
    boundaries = [list(zip(columns, start)) for start in split_starts.values()]
    return [ReadSplit(*bounds) for bounds in pairwise([*boundaries, []])]


def build_key_predicate(key: SplitBoundary) -> str:
    """Build a null-safe SQL equality predicate for the key."""
    return " AND ".join(_equals(column, value) for column, value in key)


def _build_histogram(
    run_query: QueryRunner,
    table: str,
    predicate: str,
    columns: Sequence[str],
    num_readers: int,
) -> list[_HistogramBin]:
    """Return ordered bins covering the matching rows. The bin count depends on ``num_readers``, not on table size."""

    def query_bin_stats(
        key_prefix: tuple[SplitValue, ...],
        range_predicate: str,
        comparisons: Sequence[str],
    ) -> list[tuple[SplitValue, SplitValue, int]]:
        """Return the min, max and row count per bin. Each row is binned by the first comparison it satisfies."""
        column = columns[len(key_prefix)]
        when_clauses = " ".join(
            f"WHEN {column} {comparison} THEN {index}"
            for index, comparison in enumerate(comparisons)
        )
        where_clause = " AND ".join(
            [f"({predicate})", *map(_equals, columns, key_prefix), range_predicate]
        )
        binned_sql = f"SELECT {column} AS val, CASE {when_clauses} ELSE {len(comparisons)} END AS part_no FROM {table} WHERE {where_clause}"
        # Use SUM(1e0) because COUNT returns a 32-bit integer in some databases.
        select_list = (
            "part_no, MIN(val) AS low_val, MAX(val) AS high_val, SUM(1e0) AS row_total"
        )
        results = run_query(
            f"SELECT {select_list} FROM ({binned_sql}) parts GROUP BY part_no"
        )
        return [
            (low, high, int(row_count)) for _, low, high, row_count in sorted(results)
        ]

    def refine_bins(
        key_prefix: tuple[SplitValue, ...],
        bin_stats: list[tuple[SplitValue, SplitValue, int]],
    ) -> Iterator[_HistogramBin]:
        column = columns[len(key_prefix)]
        for low, high, row_count in bin_stats:
            if type(low) not in get_args(SplitValue):
                raise TypeError(
                    f"Readers can share a table by an exact number, a date or text, which {column} is not."
                )
            should_subdivide = (
                row_count > max_rows_per_bin
                and _is_safe_literal(low)
                and _is_safe_literal(high)
            )
            sub_bin_stats = []
            if should_subdivide and low != high:
                comparisons = [
                    f"< {literal(split_point)}"
                    for split_point in (*_interpolate_split_points(low, high), high)
                ]
                sub_bin_stats = query_bin_stats(
                    key_prefix,
                    f"{column} BETWEEN {literal(low)} AND {literal(high)}",
                    comparisons,
                )
            if len(sub_bin_stats) > 1:
                yield from refine_bins(key_prefix, sub_bin_stats)
            elif (
                should_subdivide and low == high and len(key_prefix) + 1 < len(columns)
            ):
                yield from refine_bins(
                    (*key_prefix, low),
                    query_bin_stats((*key_prefix, low), "1 = 1", ["IS NULL"]),
                )
            else:
                yield _HistogramBin((*key_prefix, low), row_count)

    initial_stats = query_bin_stats((), "1 = 1", ["IS NULL"])
    max_rows_per_bin = max(
        1, sum(row_count for _, _, row_count in initial_stats) / num_readers / 2
    )
    return list(refine_bins((), initial_stats))


def _interpolate_split_points(low: SplitValue, high: SplitValue) -> list[SplitValue]:
    """Return split points spaced between ``low`` and ``high``. Strings are split on the first differing character."""
    if isinstance(low, str):
        prefix = commonprefix([low, high])
        alphabet = string.digits + string.ascii_uppercase + string.ascii_lowercase
        return [prefix + char for char in alphabet if low < prefix + char < high]
    if isinstance(low, Decimal):
        return [
            (low + (high - low) * step / HISTOGRAM_FANOUT).quantize(low)
            for step in range(1, HISTOGRAM_FANOUT)
        ]
    return sorted(
        {
            low + (high - low) * step // HISTOGRAM_FANOUT
            for step in range(1, HISTOGRAM_FANOUT)
        }
    )


def _at_or_after(boundary: SplitBoundary) -> str:
    """Build a SQL predicate for rows that sort at or after the boundary."""
    if not boundary:
        return "1 = 1"
    (column, value), *rest = boundary
    if value is not None and not rest:
        return f"{column} >= {literal(value)}"
    greater_than = (
        f"{column} IS NOT NULL" if value is None else f"{column} > {literal(value)}"
    )
    return f"({greater_than} OR {_equals(column, value)} AND {_at_or_after(rest)})"


def _before(boundary: SplitBoundary) -> str:
    """Build a SQL predicate for rows that sort before the boundary, the complement of ``_at_or_after``."""
    if not boundary:
        return "1 = 0"
    (column, value), *rest = boundary
    less_than = (
        "1 = 0" if value is None else f"{column} IS NULL OR {column} < {literal(value)}"
    )
    return (
        f"({less_than} OR {_equals(column, value)} AND {_before(rest)})"
        if rest
        else f"({less_than})"
    )


def _equals(column: str, value: SplitValue) -> str:
    return f"{column} IS NULL" if value is None else f"{column} = {literal(value)}"


def _is_safe_literal(value: SplitValue) -> bool:
    return not isinstance(value, str) or bool(PLAIN_TEXT.fullmatch(value))
