"""Sector sales trends: rolling totals, daily anomalies and the dashboard cube."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    grouping,
    lag,
    lit,
    nullif,
    transform,
    when,
)

from salestally import defaults
from salestally.functions import rules
from salestally.functions.money import (
    round_to_cents,
    cast_exact_amount,
    growth_rate,
    is_priced,
    line_amount,
)
from salestally.operators.sales import (
    ADDRESS_KEY,
    address_sectors,
    explode_date_basis,
    issued_sector_sales,
    filter_sale_lines,
)
from salestally.operators.series import array_median, fill_missing_days
from salestally.periods import Period
from salestally.sources.tables import SourceTables, Tables

TRAILING_DAYS = 28
# A 52-week offset keeps weekdays aligned in year-over-year comparisons.
DAYS_IN_52_WEEKS = 364


def rolling_sector_sales(
    spark: SparkSession, source_dir: str, year: int = defaults.REPORT_YEAR
) -> DataFrame:
    """Compare each sector's rolling 28-day issued sales with the same window 52 weeks earlier."""
    period = Period.year(year)
    input_period = period.with_lead_in(DAYS_IN_52_WEEKS + TRAILING_DAYS - 1)
    daily = fill_missing_days(
        issued_sector_sales(SourceTables(spark, source_dir), ["day"], input_period),
        ["sector"],
        input_period,
    )
    window = Window.partitionBy("sector")
    rolling_sums = {
        name: cast_exact_amount(
            F.sum("sales").over(
                window.orderBy("day").rowsBetween(1 - TRAILING_DAYS - offset, -offset)
            )
        )
        for name, offset in (("sales_28d", 0), ("prior_28d", DAYS_IN_52_WEEKS))
    }
    sold_in_year = bool_or(period.contains("day") & (col("order_count") > 0)).over(
        window
    )
    return (
        daily.withColumns({**rolling_sums, "sold_in_year": sold_in_year})
        .filter(period.contains("day") & col("sold_in_year"))
        .select(
            "day",
            "sector",
            *rolling_sums,
            growth_rate("sales_28d", "prior_28d").alias("growth"),
        )
    )


def daily_sales_anomalies(
    spark: SparkSession,
    source_dir: str,
    year: int = defaults.REPORT_YEAR,
    weeks: int = 8,
    tolerance: int = 5,
) -> DataFrame:
    """Return the days on which a sector's sales are outliers against recent sales for that weekday.

    ``baseline`` is the median for the same weekday over the preceding weeks and ``spread`` is the
    median absolute deviation (MAD), so an earlier outlier does not mask a later one.
    """
    period = Period.year(year)
    input_period = period.with_lead_in(7 * weeks)
    sales = issued_sector_sales(SourceTables(spark, source_dir), ["day"], input_period)
    daily = fill_missing_days(
        sales.select("sector", "day", round_to_cents("sales").alias("sales")),
        ["sector"],
        input_period,
    )
    window = Window.partitionBy("sector").orderBy("day")
    abs_deviations = transform("recent", lambda x: F.abs(x - col("baseline")))
    return (
        daily.withColumn(
            "recent",
            array(
                *(lag("sales", 7 * week).over(window) for week in range(1, weeks + 1))
            ),
        )
        .filter(period.contains("day"))
        .withColumn("baseline", array_median(col("recent"), weeks))
        .withColumn("spread", array_median(abs_deviations, weeks))
        .filter(
            (col("spread") > 0)
            & (F.abs(col("sales") - col("baseline")) > col("spread") * tolerance)
        )
        .select(
            "day",
            "sector",
            "sales",
            cast_exact_amount("baseline"),
            cast_exact_amount("spread"),
        )
    )


def sales_rollup_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a cube of sales and exact distinct order and customer counts over month, sector and nature.

    ``rollup_level`` is a bitmask of the rolled-up dimensions: 4 for month, 2 for sector and 1 for nature.

    A plain cube with two distinct counts would expand every line into 24 rows before the shuffle.
    Instead, each dimension is rolled up at its cheapest grain: nature per order, sector per address
    and month per customer. Each order then appears once per cell, so the counts are additive.
    """
    tables = SourceTables(spark, source_dir)
    address_totals = (
        _aggregate_orders_by_nature(tables)
        .groupBy(*ADDRESS_KEY, "basis", "month", "nature")
        .agg(F.sum("amount").alias("amount"), count("*").alias("order_count"))
    )
    sectors = (
        address_sectors(tables)
        .groupingSets([[*ADDRESS_KEY, "sector"], ADDRESS_KEY], *ADDRESS_KEY, "sector")
        .agg(F.sum("copies").alias("copies"), grouping("sector").alias("all_sectors"))
    )
    group_keys = ["basis", "sector", "all_sectors", "nature"]
    customer_keys = [*group_keys, "customer_id"]
    customer_totals = (
        address_totals.join(sectors, ADDRESS_KEY)
        .groupingSets(
            [[*customer_keys, "month"], customer_keys], *customer_keys, "month"
        )
        .agg(
            F.sum(col("amount") * col("copies")).alias("sales"),
            F.sum("order_count").alias("order_count"),
        )
    )
    level = (
        4 * col("month").isNull().cast("int")
        + 2 * col("all_sectors")
        + col("nature").isNull().cast("int")
    )
    measures = {
        "sales": cast_exact_amount(F.sum("sales")),
        "order_count": F.sum("order_count"),
        "customer_count": count("*"),
    }
    return (
        customer_totals.groupBy(*group_keys, "month")
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .select(
            "basis", level.alias("rollup_level"), "month", "sector", "nature", *measures
        )
    )


def _aggregate_orders_by_nature(tables: Tables) -> DataFrame:
    """Sum each valid order's ``amount`` by basis and nature. A null nature marks the total over all natures."""
    lines = filter_sale_lines(tables["order_lines"], tables).filter(is_priced())
    natures = sorted(set(tables.codes.sale_natures))
    nature_sums = (
        F.sum(when(col("nature") == nature, line_amount())).alias(nature)
        for nature in natures
    )
    amounts = lines.groupBy("order_id").agg(
        *nature_sums, F.sum(line_amount()).alias("whole")
    )
    orders = amounts.join(
        tables["sales_orders"].filter(rules.is_valid_order()), "order_id"
    )
    return (
        explode_date_basis(orders)
        .unpivot(
            [*ADDRESS_KEY, "basis", "month"], [*natures, "whole"], "nature", "amount"
        )
        .filter(col("amount").isNotNull())
        .withColumn("nature", nullif("nature", lit("whole")))
    )
