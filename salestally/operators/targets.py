"""Monthly targets per unit, where a unit is a sector or a branch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, explode, lit

from salestally.functions.dates import month_start
from salestally.functions.labels import BASES
from salestally.functions.money import round_to_cents, strict_sum
from salestally.operators.joins import join_null_safe
from salestally.periods import Period, in_periods


def is_target_month() -> Column:
    """Check whether a target row is dated the first of a month. The monthly reports ignore all other rows."""
    return col("target_date") == month_start("target_date")


def monthly_targets(targets: DataFrame, unit_col: str, *periods: Period) -> DataFrame:
    """Count ``target_rows`` and sum ``target`` by month and unit. The sum is null if any target is null."""
    return (
        targets.filter(is_target_month() & in_periods("target_date", periods))
        .groupBy(col("target_date").alias("month"), unit_col)
        .agg(
            count("*").alias("target_rows"),
            round_to_cents(strict_sum("target")).alias("target"),
        )
    )


def targets_per_basis(targets: DataFrame) -> DataFrame:
    """Explode each target into one row per date basis."""
    return targets.withColumn("basis", explode(lit(list(BASES))))


def with_targets(actuals: DataFrame, targets: DataFrame, unit_col: str) -> DataFrame:
    """Add the monthly ``target`` aggregated from raw target rows, or null if the unit has none."""
    monthly_totals = monthly_targets(targets, unit_col).drop("target_rows")
    return join_null_safe(actuals, monthly_totals, ["month", unit_col], "left")
