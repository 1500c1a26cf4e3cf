"""Daily time series and distributions. Windows run over one row per day or value, never one per order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    lag,
    lead,
    lit,
    sort_array,
    when,
)

from salestally.functions.dates import date_spine
from salestally.periods import Period


def fill_missing_days(
    series: DataFrame, keys: Sequence[str], period: Period
) -> DataFrame:
    """Add a row with zeroed measures for every ``day`` of the period that is missing from each series.

    Each series must have at most one row per day and none outside the period. Each row generates
    its adjacent missing days, so the input is read once and no calendar join is needed.
    """
    day_window = Window.partitionBy(*keys).orderBy("day")
    fill_bounds = {
        "_from": when(lag("day").over(day_window).isNull(), period.first).otherwise(
            col("day")
        ),
        "_to": coalesce(date_sub(lead("day").over(day_window), 1), lit(period.last)),
    }
    measures = [name for name in series.columns if name not in (*keys, "day")]
    expanded = series.withColumns(fill_bounds).withColumn(
        "_day", date_spine(col("_from"), col("_to"))
    )
    filled_measures = (
        when(col("_day") == col("day"), col(name)).otherwise(0).alias(name)
        for name in measures
    )
    return expanded.select(*keys, col("_day").alias("day"), *filled_measures)


def array_median(values: Column, size: int) -> Column:
    """Return the exact median of an array of ``size`` decimals."""
    sorted_values = sort_array(values)
    return (sorted_values[(size - 1) // 2] + sorted_values[size // 2]) / 2


def exact_percentile(value_col: str, frequency_col: str, percent: int) -> Column:
    """Aggregate to the smallest value whose cumulative frequency is at least ``percent`` percent of the total.

    Expects the output of ``with_cumulative_frequency``.
    """
    meets_threshold = (
        col(f"{frequency_col}_so_far") * 100 >= col(f"{frequency_col}_in_all") * percent
    )
    return F.min(when(meets_threshold, col(value_col)))


def with_cumulative_frequency(
    histogram: DataFrame, keys: Sequence[str], value_col: str, frequency_col: str
) -> DataFrame:
    """Add cumulative and total frequencies for ``exact_percentile``. Expects one row per group and value."""
    group_window = Window.partitionBy(*keys)
    total = F.sum(frequency_col)
    return histogram.withColumns(
        {
            f"{frequency_col}_so_far": total.over(group_window.orderBy(value_col)),
            f"{frequency_col}_in_all": total.over(group_window),
        }
    )
