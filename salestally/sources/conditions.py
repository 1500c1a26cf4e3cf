"""Builders for pushdown predicates, in SQL that is portable across JDBC databases."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, timedelta
from decimal import Decimal

from salestally.periods import Period

ALWAYS_TRUE = "1 = 1"
ALWAYS_FALSE = "1 = 0"


def literal(value: int | Decimal | date | str) -> str:
    """Format a value as a SQL literal. Backslashes are rejected because databases interpret them differently."""
    if isinstance(value, datetime):
        return f"{{ts '{value}'}}"
    if isinstance(value, date):
        return f"{{d '{value}'}}"
    if not isinstance(value, str):
        return format(Decimal(value), "f")
    if "\\" in value:
        raise ValueError(f"Cannot send {value!r} to a database.")
    return "'" + value.replace("'", "''") + "'"


def any_of(predicates: Iterable[str]) -> str:
    """Combine predicates with ``OR``. Empty input gives an always-false predicate."""
    return f"({' OR '.join(predicates) or ALWAYS_FALSE})"


def is_in(expression: str, values: Iterable[int | str]) -> str:
    """Build an ``IN`` predicate that uses the database's own comparison rules."""
    in_list = ", ".join(map(literal, sorted(set(values))))
    return f"{expression} IN ({in_list})" if in_list else ALWAYS_FALSE


def is_in_exact(column: str, values: Iterable[str]) -> str:
    """Build an ``IN`` predicate for strings, appending a sentinel so the database does not ignore trailing spaces."""
    return is_in(f"{column} || '.'", (f"{value}." for value in values))


def is_within_high_water_mark(
    column: str, high_water_mark: int | Decimal | date | None
) -> str:
    """Build a predicate for rows at or below the high-water mark of an increasing column. Nulls always match."""
    if isinstance(high_water_mark, datetime):
        # A database may store timestamps at a higher precision than the microseconds it returns.
        return any_of(
            [
                f"{column} IS NULL",
                f"{column} < {literal(high_water_mark + timedelta(microseconds=1))}",
            ]
        )
    return any_of(
        [
            f"{column} IS NULL",
            (
                ALWAYS_FALSE
                if high_water_mark is None
                else f"{column} <= {literal(high_water_mark)}"
            ),
        ]
    )


def is_in_periods(columns: Iterable[str], *periods: Period) -> str:
    """Build a predicate for rows where any of the date columns falls within any of the periods."""
    between_clauses = [
        f"BETWEEN {literal(period.first)} AND {literal(period.last)}"
        for period in periods
    ]
    return any_of(
        f"{column} {clause}" for column in columns for clause in between_clauses
    )
