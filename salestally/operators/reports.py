"""Build reports from aggregated data: grand totals, pace metrics, indicator rows and row IDs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    grouping,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from salestally.functions import kpis
from salestally.functions.columns import ColumnOrName
from salestally.functions.dates import Holidays, elapsed_working_days, working_days
from salestally.functions.labels import GRAND_TOTAL


class Indicator(NamedTuple):
    """A report row definition. The row is emitted wherever ``present`` is true, even if its value is null."""

    label: str
    column: str
    present: Column


def aggregate_with_grand_total(
    rows: DataFrame, keys: Sequence[str], *measures: Column
) -> DataFrame:
    """Aggregate by sector and ``keys``, adding a grand total across sectors in the same pass."""
    grouped = rows.groupingSets([[*keys, "sector"], list(keys)], *keys, "sector")
    return (
        grouped.agg(grouping("sector").alias("_is_total"), *measures)
        .withColumn(
            "sector", when(col("_is_total") == 1, GRAND_TOTAL).otherwise(col("sector"))
        )
        .drop("_is_total")
    )


def with_working_days(
    rows: DataFrame, as_of: ColumnOrName, holidays: Holidays
) -> DataFrame:
    """Add the month's total ``working_days`` and the number elapsed through ``as_of`` (``elapsed_days``)."""
    return rows.withColumns(
        {
            "working_days": working_days(as_of, holidays),
            "elapsed_days": elapsed_working_days(as_of, holidays),
        }
    )


def with_pace(
    rows: DataFrame, actual: str, *, round_expected: bool = True
) -> DataFrame:
    """Add ``attainment``, ``expected`` and ``variance`` to rows that have a target and working days."""
    day_cols = ("elapsed_days", "working_days")
    return rows.withColumns(
        {
            "attainment": kpis.attainment(actual, "target"),
            "expected": kpis.expected_attainment(
                "target", *day_cols, rounded=round_expected
            ),
            "variance": kpis.pace_variance(actual, "target", *day_cols),
        }
    )


def unpivot_indicators(
    wide: DataFrame, keys: Sequence[str], indicators: Sequence[Indicator]
) -> DataFrame:
    """Unpivot measure columns into ``indicator`` and ``value``, with each indicator's list index as ``position``."""
    entries = [
        struct(
            lit(position).alias("position"),
            lit(indicator.label).alias("indicator"),
            col(indicator.column).cast("double").alias("value"),
            indicator.present.alias("_present"),
        )
        for position, indicator in enumerate(indicators)
    ]
    return (
        wide.select(*keys, inline(array(*entries))).filter("_present").drop("_present")
    )


def with_row_id(
    report: DataFrame, order_by: Sequence[ColumnOrName], output_col: str = "id"
) -> DataFrame:
    """Add sequential row IDs, starting at 1, to a final report.

    This runs in a single task, which suits reports with a few rows per sector or branch. If the row
    count grows with data volume, use ``ordered.with_row_numbers``.
    """
    return report.withColumn(
        output_col, row_number().over(Window.orderBy(*order_by)).cast("bigint")
    )


def union_job_results(results: Mapping[str, DataFrame]) -> DataFrame:
    """Union the results, tagging each row with its ``job`` name. Missing columns are filled with null."""
    tagged = (
        rows.withColumn("job", lit(job_name)) for job_name, rows in results.items()
    )
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged)
