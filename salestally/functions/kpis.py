"""Attainment and pace KPIs shared by sector and branch reports."""

from pyspark.sql import Column
from pyspark.sql.functions import try_divide, when

from salestally.functions.columns import ColumnOrName, as_column
from salestally.functions.money import RATIO_SCALE, safe_divide, growth_rate, ratio


def attainment(actual: ColumnOrName, target: ColumnOrName) -> Column:
    """Return the ratio of actual to target, or null if the target is null or zero."""
    return ratio(actual, target)


def expected_attainment(
    target: ColumnOrName,
    elapsed_days: ColumnOrName,
    total_days: ColumnOrName,
    *,
    rounded: bool = True
) -> Column:
    """Return the attainment expected to date, assuming sales are spread evenly over the working days."""
    elapsed_fraction = (
        ratio(elapsed_days, total_days)
        if rounded
        else try_divide(elapsed_days, total_days)
    )
    return when(as_column(target) != 0, elapsed_fraction)


def pace_variance(
    actual: ColumnOrName,
    target: ColumnOrName,
    elapsed_days: ColumnOrName,
    total_days: ColumnOrName,
) -> Column:
    """Return the relative difference between reported (rounded) attainment and unrounded expected attainment.

    The result is null before the month's first working day, when expected attainment is zero.
    """
    rounded_attainment = safe_divide(actual, target, RATIO_SCALE)
    return growth_rate(rounded_attainment * as_column(total_days), elapsed_days)
