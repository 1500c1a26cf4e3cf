"""Customer sales reports: rankings, ABC classification and year-over-year growth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, row_number, when

from salestally import defaults
from salestally.functions.money import cast_exact_amount, coalesce_zero, ratio
from salestally.functions.rules import first_matching_reason
from salestally.operators.joins import join_null_safe
from salestally.operators.ordered import with_preceding
from salestally.operators.sales import (
    address_sectors,
    customer_sales,
    issued_sales,
    issued_sector_sales,
    aggregate_by_sector,
)
from salestally.periods import DateLike, Period
from salestally.session import checkpoint
from salestally.sources.tables import SourceTables

# A customer gets the first class whose threshold exceeds the cumulative sales percentage of higher-ranked customers.
ABC_CLASS_THRESHOLDS = {"A": 80, "B": 95, "C": 100}


def top_customers_by_sector(
    spark: SparkSession, source_dir: str, places: int = 10
) -> DataFrame:
    """Return the top customers per month and sector, with their share of the sector's sales.

    Totals are aggregated separately from the ranking so that Spark can apply the top-N limit
    within each partition before shuffling a sector's customers to a single task.
    """
    group_keys = ["month", "sector"]
    sales = issued_sector_sales(
        SourceTables(spark, source_dir), ["month", "customer_id"]
    )
    rank_window = Window.partitionBy(*group_keys).orderBy(desc("sales"), "customer_id")
    top_customers = sales.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= places
    )
    sector_totals = sales.groupBy(*group_keys).agg(F.sum("sales").alias("total"))
    share = ratio("sales", "total").alias("share")
    return join_null_safe(top_customers, sector_totals, group_keys).select(
        *group_keys, "place", "customer_id", "sales", share
    )


def customer_abc_classes(
    spark: SparkSession, source_dir: str, year: int = defaults.REPORT_YEAR
) -> DataFrame:
    """Rank all customers by annual sales and classify them as A, B or C by cumulative share."""
    tables = SourceTables(spark, source_dir)
    sales = checkpoint(
        customer_sales(tables, Period.year(year)).select("customer_id", "sales")
    )
    total_sales = sales.agg(F.sum("sales")).scalar()
    preceding_aggs = {
        "customers_above": (F.sum, lit(1)),
        "sales_above": (F.sum, col("sales")),
    }
    preceding_sales = coalesce_zero("sales_above")
    abc_class = first_matching_reason(
        {
            name: preceding_sales * 100 < col("total") * threshold
            for name, threshold in ABC_CLASS_THRESHOLDS.items()
        }
    )
    return (
        with_preceding(sales, [], [desc("sales"), col("customer_id")], preceding_aggs)
        .withColumn("total", total_sales)
        .select(
            "customer_id",
            "sales",
            (coalesce_zero("customers_above") + 1).alias("place"),
            cast_exact_amount(preceding_sales + col("sales")).alias("cumulative_sales"),
            abc_class.alias("abc_class"),
        )
    )


def customer_growth_bridge(
    spark: SparkSession, source_dir: str, run_date: DateLike = defaults.RUN_DATE
) -> DataFrame:
    """Break down each sector's year-over-year MTD sales change by gained, lost, grown, shrunk and flat customers."""
    tables = SourceTables(spark, source_dir)
    period = Period.month_to_date(run_date)
    sales = issued_sales(tables, period, period.year_earlier()).withColumn(
        "is_current", period.contains("day")
    )
    customer_totals = (
        aggregate_by_sector(
            sales, address_sectors(tables), ["customer_id", "is_current"]
        )
        .groupBy("sector", "customer_id")
        .agg(
            F.sum(when(col("is_current"), col("sales"))).alias("current"),
            F.sum(when(~col("is_current"), col("sales"))).alias("prior"),
        )
    )
    current, prior = col("current"), col("prior")
    movement = first_matching_reason(
        {
            "gained": prior.isNull(),
            "lost": current.isNull(),
            "grown": current > prior,
            "shrunk": current < prior,
            "flat": current == prior,
        }
    )
    return (
        customer_totals.groupBy("sector", movement.alias("movement"))
        .agg(
            count("*").alias("customer_count"),
            cast_exact_amount(coalesce_zero(F.sum(current))).alias("current_sales"),
            cast_exact_amount(coalesce_zero(F.sum(prior))).alias("prior_sales"),
        )
        .withColumn(
            "difference", cast_exact_amount(col("current_sales") - col("prior_sales"))
        )
    )
