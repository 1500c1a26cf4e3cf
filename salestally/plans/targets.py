"""Target file ingestion and reconciliation of sector targets with branch targets."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit

from salestally.functions import rules
from salestally.functions.labels import GRAND_TOTAL
from salestally.functions.money import round_to_cents, coalesce_zero, strict_sum
from salestally.operators.targets import is_target_month, monthly_targets
from salestally.sinks.table import TableLayout
from salestally.sources.tables import SourceTables, Tables
from salestally.sources.target_files import UNIT_COLUMNS, read_target_files

REJECTED_TARGETS = TableLayout(
    "targets_set_aside",
    "kind string, target_date date, unit string, target decimal(18,2), reason string",
)

FIT_TOLERANCE = 1e-13
MAX_FIT_ITERATIONS = 1_000_000


def load_target_files(
    spark: SparkSession, targets_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate the yearly target files by month and unit, and quarantine rows not dated the first of a month."""
    target_dfs = (
        read_target_files(spark, targets_dir, kind).select(
            lit(kind).alias("kind"),
            "target_date",
            col(unit_column).cast("string").alias("unit"),
            "target",
        )
        for kind, unit_column in UNIT_COLUMNS.items()
    )
    rejection_reason = rules.first_matching_reason(
        {"undated": isnull("target_date"), "not_first_of_month": ~is_target_month()}
    )
    targets = reduce(DataFrame.unionByName, target_dfs).withColumn(
        "reason", rejection_reason
    )
    REJECTED_TARGETS.at(spark, output_dir).replace(targets.where(isnotnull("reason")))
    return (
        targets.where(isnull("reason"))
        .groupBy("kind", col("target_date").alias("month"), "unit")
        .agg(
            count("*").alias("source_rows"),
            round_to_cents(strict_sum("target")).alias("target"),
        )
    )


def sector_branch_target_split(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allocate monthly targets across sectors and branches by iterative proportional fitting.

    The matrix is seeded from invoice counts per sector and branch, then its rows and columns are
    scaled alternately to match both sets of targets. Only the invoice count scales with data volume.
    Each month's matrix has one cell per sector and branch with a target and is fitted in a single task.
    """
    tables = SourceTables(spark, source_dir)

    def get_positive_targets(kind: str, condition: Column) -> DataFrame:
        unit_column = UNIT_COLUMNS[kind]
        targets = monthly_targets(tables[f"{kind}_targets"], unit_column).where(
            condition & (col("target") > 0)
        )
        return targets.select(
            "month", unit_column, col("target").cast("double").alias(f"{kind}_target")
        )

    # Nested so that it is pickled by value and executors do not need this package installed.
    def fit_allocation(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["sector", "branch_id"])
        shape = (pdf["sector"].nunique(), -1)
        matrix = pdf["weight"].to_numpy(float).reshape(shape)
        row_totals = pdf["sector_target"].to_numpy().reshape(shape)[:, :1]
        column_totals = pdf["branch_target"].to_numpy().reshape(shape)[0]
        column_totals = column_totals * row_totals.sum() / column_totals.sum()
        for _ in range(MAX_FIT_ITERATIONS):
            matrix = matrix * (column_totals / matrix.sum(axis=0))
            row_factors = row_totals / matrix.sum(axis=1, keepdims=True)
            matrix = matrix * row_factors
            if np.abs(row_factors - 1).max() < FIT_TOLERANCE:
                return pdf[["month", "sector", "branch_id", "weight"]].assign(
                    allocated=matrix.ravel()
                )
        raise ArithmeticError(f"The split for {pdf['month'].iloc[0]} did not settle.")

    return (
        get_positive_targets("sector", col("sector") != GRAND_TOTAL)
        .join(get_positive_targets("branch", col("branch_id").isNotNull()), "month")
        .join(_count_invoices_by_sector(tables), ["sector", "branch_id"], "left")
        .withColumn("weight", coalesce_zero("invoices") + 1)
        .groupBy("month")
        .applyInPandas(
            fit_allocation,
            "month date, sector string, branch_id bigint, weight bigint, allocated double",
        )
    )


def _count_invoices_by_sector(tables: Tables) -> DataFrame:
    """Count the valid invoices each branch issued to customers with a billing address in each sector."""
    billing_addresses = (
        tables["addresses"]
        .where(rules.is_billing_address())
        .join(tables["zones"], "zone_id")
    )
    return (
        tables["invoices"]
        .where(rules.is_valid_invoice())
        .groupBy("branch_id", "customer_id")
        .count()
        .join(
            billing_addresses.select("customer_id", "sector").distinct(), "customer_id"
        )
        .groupBy("sector", "branch_id")
        .agg(F.sum("count").alias("invoices"))
    )
