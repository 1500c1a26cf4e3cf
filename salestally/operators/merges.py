"""Merge a batch into existing rows by key, using exact, null-safe key comparison."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from salestally.functions.rules import fails_rule
from salestally.operators.joins import join_null_safe


class DuplicateKeyError(ValueError):
    """Raised when a batch contains duplicate keys, making the row to store ambiguous."""


def missing_rows(rows: DataFrame, others: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``rows`` whose key is not in ``others``, using a null-safe anti join."""
    return join_null_safe(rows, others.select(*keys), keys, "left_anti")


def upsert(
    existing: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    scope: Column | None = None,
) -> DataFrame:
    """Upsert ``batch`` into ``existing`` by key, first dropping any existing rows that match ``scope``."""
    out_of_scope = existing if scope is None else existing.filter(fails_rule(scope))
    return missing_rows(out_of_scope, batch, keys).unionByName(batch)
