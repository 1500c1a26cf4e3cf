"""Build a bucketed and sorted copy of the source tables, for sources that many report jobs read."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, lit, spark_partition_id

from salestally.files import Folder, get_lookup_write_options
from salestally.functions.dates import month_start
from salestally.functions.money import round_to_cents, strict_sum
from salestally.functions.rules import DEFAULT_CODES, Codes
from salestally.operators import joins
from salestally.operators.invoices import net_revenue
from salestally.operators.sales import address_sectors, daily_sales
from salestally.session import INPUT_BYTES_PER_PARTITION, checkpoint, resolve_output_dir
from salestally.sources.buckets import write_bucketed
from salestally.sources.schemas import DOCUMENT_KEYS, LINE_TABLES, SOURCE_SCHEMAS
from salestally.sources.tables import SourceTables, Tables

# Spark's own limit.
MAX_BUCKETS = 100_000
# One task sorts and aggregates a whole bucket or file. Memory use scales with row count, not compressed size.
ROWS_PER_TASK = 500_000
# Lookup column for each large table that is not bucketed.
SORT_COLUMNS = {
    "customers": "customer_id",
    "addresses": "customer_id",
    "tracking_events": "event_date",
    "order_routes": "order_ref",
}


def arrange_source_tables(
    spark: SparkSession, source_dir: str, copy_dir: str, buckets: int | None = None
) -> None:
    """Copy the source tables into a layout that gives the same job results with less I/O and shuffling.

    Orders and invoices are co-bucketed with their lines, so they can be aggregated and joined
    without a shuffle. Other large tables are sorted, so reading one batch or day skips most files.
    By default, the bucket count is derived from the tables' row counts and sizes. An interrupted
    copy resumes with the remaining tables, but fails if the source has changed in the meantime.
    Tables missing from the source are skipped.
    """
    source = Folder(spark, source_dir)
    target = Folder(spark, copy_dir).qualified()
    tables = SourceTables(spark, source_dir)
    pending = [
        name
        for name in SOURCE_SCHEMAS
        if source.exists(f"{name}.parquet") and not target.exists(f"{name}.parquet")
    ]
    tables.check(pending)
    target.claim(
        f"arranged from {source.describe(f'{name}.parquet' for name in SOURCE_SCHEMAS)}"
    )
    for header_table, line_table in LINE_TABLES.items():
        if {header_table, line_table}.isdisjoint(pending):
            continue
        key = DOCUMENT_KEYS[header_table]
        available_tables = [
            name
            for name in (header_table, line_table)
            if source.exists(f"{name}.parquet")
        ]
        line_counts = tables[line_table].groupBy(*key).agg(count("*").alias("_lines"))
        hot_keys = checkpoint(line_counts.filter(col("_lines") >= joins.HOT_KEY_ROWS))
        num_buckets = buckets or min(
            MAX_BUCKETS,
            max(
                _estimate_task_count(source, tables, name) for name in available_tables
            ),
        )
        num_splits = ceil(col("_lines") / joins.HOT_KEY_ROWS)
        for name in filter(pending.__contains__, (header_table, line_table)):
            tagged_df = joins.salted_join(tables[name], hot_keys, key, "left")
            with target.building(f"{name}.parquet") as folder:
                write_bucketed(tagged_df, num_splits, folder, key, num_buckets)
    for name in pending:
        if not target.exists(f"{name}.parquet"):
            with target.building(f"{name}.parquet") as folder:
                _write_sorted(
                    tables[name],
                    SORT_COLUMNS.get(name),
                    folder,
                    _estimate_task_count(source, tables, name),
                )


def closing_figures(
    spark: SparkSession,
    source_dir: str,
    copy_dir: str | None = None,
    codes: Codes = DEFAULT_CODES,
) -> DataFrame:
    """Compute monthly closing sales by sector and basis, and net revenue by branch, from a bucketed copy.

    This scans the full line history, where bucketing helps most. The copy is created if it is not
    already in ``copy_dir`` and can be reused by later runs, for example with different codes.
    """
    copy_dir = resolve_output_dir(spark, copy_dir)
    arrange_source_tables(spark, source_dir, copy_dir)
    tables = SourceTables(spark, copy_dir, codes)
    sector_sales = (
        daily_sales(tables, address_sectors(tables))
        .groupBy(
            month_start("day").alias("month"),
            lit("sector").alias("kind"),
            col("sector").alias("unit"),
            "basis",
        )
        .agg(round_to_cents(strict_sum("sales")).alias("amount"))
    )
    branch_revenue = net_revenue(tables, "month").select(
        "month",
        lit("branch"),
        col("branch_id").cast("string"),
        lit(None),
        "net_revenue",
    )
    return sector_sales.union(branch_revenue)


def _estimate_task_count(source: Folder, tables: Tables, name: str) -> int:
    """Estimate a task count that caps rows and bytes per task, and uses all cores given a megabyte for each."""
    size_bytes = source.size(f"{name}.parquet")
    cores = source.spark.sparkContext.defaultParallelism
    min_tasks = max(
        tables[name].count() / ROWS_PER_TASK, size_bytes / INPUT_BYTES_PER_PARTITION
    )
    return max(1, math.ceil(min_tasks), min(cores, math.ceil(size_bytes / 2**20)))


def _write_sorted(
    rows: DataFrame, sort_col: str | None, folder: Folder, num_files: int
) -> None:
    if sort_col is None:
        rows.write.parquet(folder.path)
        return
    # Salt the range partitioning so that a hot key can span multiple files.
    salted_df = rows.withColumn("_spread", F.hash(*rows.columns, spark_partition_id()))
    sorted_df = (
        salted_df.repartitionByRange(num_files, sort_col, "_spread")
        .drop("_spread")
        .sortWithinPartitions(sort_col)
    )
    sorted_df.write.options(**get_lookup_write_options(sort_col)).parquet(folder.path)
