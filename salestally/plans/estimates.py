"""Sketch-based estimates for metrics whose exact state would grow with the number of customers or orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    bit_get,
    call_function,
    ceil,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    isnull,
    lit,
    log2,
    percentile_approx,
    sequence,
    struct,
    when,
    year,
)

from salestally.functions import rules
from salestally.functions.dates import month_start
from salestally.functions.money import round_to_cents, is_priced
from salestally.operators.invoices import INVOICE_KEY
from salestally.operators.joins import salted_join
from salestally.operators.sales import (
    ADDRESS_KEY,
    address_sectors,
    aggregate_order_amounts,
    filter_sale_lines,
)
from salestally.periods import DateLike, Period
from salestally.sinks.table import TableLayout
from salestally.sources.tables import SourceTables

# 2**14 registers: about 8 kB per sketch and a standard error below 1%.
SKETCH_BITS = 14
CUSTOMER_SKETCHES = TableLayout(
    "customer_sketches", "month date, sector string, sketch binary", ("month", "sector")
)

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# At this size, a sketch's count error is under 0.1% of its invoices, and it retains every customer with 0.2% or more.
MAX_TRACKED_CUSTOMERS = 3000


def approx_active_customers(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate each sector's monthly and year-to-date count of distinct customers with orders.

    One HyperLogLog sketch per month and sector is stored, so ``active_customers_between`` can
    query any range of months without rereading the orders.
    """
    tables = SourceTables(spark, source_dir)
    orders = tables["sales_orders"].filter(
        rules.is_valid_order() & col("issue_date").isNotNull()
    )
    sketches = (
        orders.select(*ADDRESS_KEY, month_start("issue_date").alias("month"))
        .distinct()
        .join(address_sectors(tables), ADDRESS_KEY)
        .groupBy("month", "sector")
        .agg(hll_sketch_agg("customer_id", SKETCH_BITS).alias("sketch"))
    )
    ytd_window = Window.partitionBy("sector", year("month")).orderBy("month")
    stored_sketches = CUSTOMER_SKETCHES.at(spark, output_dir).replace(sketches).read()
    return stored_sketches.select(
        "month",
        "sector",
        hll_sketch_estimate("sketch").alias("month_customers"),
        hll_sketch_estimate(hll_union_agg("sketch").over(ytd_window)).alias(
            "ytd_customers"
        ),
    )


def active_customers_between(
    spark: SparkSession, output_dir: str, first_month: DateLike, last_month: DateLike
) -> DataFrame:
    """Estimate each sector's distinct customer count over a range of months using only the stored sketches."""
    period = Period.between(first_month, last_month).whole_months()
    sketches = (
        CUSTOMER_SKETCHES.at(spark, output_dir).read().filter(period.contains("month"))
    )
    return sketches.groupBy("sector").agg(
        hll_sketch_estimate(hll_union_agg("sketch")).alias("customers")
    )


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of order value per month and sector."""
    tables = SourceTables(spark, source_dir)
    orders = (
        tables["sales_orders"]
        .filter(rules.is_valid_order() & col("issue_date").isNotNull())
        .select("order_id", *ADDRESS_KEY, month_start("issue_date").alias("month"))
    )
    amounts = aggregate_order_amounts(
        filter_sale_lines(tables["order_lines"], tables).filter(is_priced())
    )
    order_value = round_to_cents(col("amount") * col("copies"))
    return (
        salted_join(orders, address_sectors(tables), ADDRESS_KEY)
        .join(amounts, "order_id")
        .groupBy("month", "sector")
        .agg(
            count("*").alias("order_count"),
            percentile_approx(
                order_value, list(QUANTILES.values()), QUANTILE_ACCURACY
            ).alias("quantiles"),
        )
        .withColumns(
            {name: col("quantiles")[index] for index, name in enumerate(QUANTILES)}
        )
        .drop("quantiles")
    )


def approx_heavy_customers(
    spark: SparkSession, source_dir: str, percent: int = 1
) -> DataFrame:
    """Return all customers with at least ``percent`` percent of a branch's invoice lines, and none below half that.

    Heavy hitters are found in one pass with fixed-size, mergeable frequent-items sketches. These do not
    support weights, so each invoice's line count is decomposed into bits, with one sketch per bit position.
    The error of the weighted sum over a branch's sketches is less than a fifth of ``percent``.
    """
    tables = SourceTables(spark, source_dir)
    invoices = tables["invoices"].filter(
        rules.is_valid_invoice() & col("customer_id").isNotNull()
    )
    line_counts = (
        tables["invoice_lines"]
        .groupBy(*INVOICE_KEY)
        .count()
        .join(invoices, INVOICE_KEY)
    )
    bit_positions = sequence(lit(0), ceil(log2("count")).cast("int"))
    bit_weight = call_function("shiftleft", lit(1).cast("bigint"), col("digit"))
    frequent_items = call_function(
        "approx_top_k", col("customer_id"), *[lit(MAX_TRACKED_CUSTOMERS)] * 2
    )
    # A sentinel entry with a null customer carries the total line count.
    total_entry = struct(
        lit(None).cast("bigint").alias("item"), count("*").alias("count")
    )
    branch_lines = F.max(when(isnull("customer_id"), col("estimated_lines")))
    return (
        line_counts.withColumn("digit", explode(bit_positions))
        .filter(bit_get("count", "digit") == 1)
        .groupBy("branch_id", "digit")
        .agg(array_append(frequent_items, total_entry).alias("counts"))
        .select("branch_id", "digit", inline("counts").alias("customer_id", "count"))
        .repartition("branch_id")
        .groupBy("branch_id", "customer_id")
        .agg(F.sum(col("count") * bit_weight).alias("estimated_lines"))
        .withColumn("branch_lines", branch_lines.over(Window.partitionBy("branch_id")))
        .filter(
            isnotnull("customer_id")
            & (col("estimated_lines") * 400 >= col("branch_lines") * 3 * percent)
        )
    )
