"""CSV export and import jobs for spreadsheets that use the Brazilian locale."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, lit

from salestally import defaults
from salestally.files import Folder
from salestally.functions.labels import ISSUED
from salestally.functions.money import strict_sum
from salestally.functions.text import SOURCE_CHARSET, decode_text
from salestally.operators.joins import salted_join
from salestally.operators.sales import (
    address_sectors,
    aggregate_order_amounts,
    order_sales,
    aggregate_by_sector,
)
from salestally.periods import DateLike, Period
from salestally.session import resolve_output_dir
from salestally.sinks.regional_csv import write_regional_csv, write_regional_csv_file
from salestally.sources.regional_csv import (
    load_regional_csv,
    read_records,
    read_regional_csv,
)
from salestally.sources.tables import SourceTables

logger = logging.getLogger(__name__)

SECTOR_SALES_FILE = "sector_sales.csv"
# CSV headers for the month, sector, basis and amount columns.
SECTOR_SALES_HEADINGS = ("MES", "SETOR", "TIPO", "VALOR")

ORDER_EXPORT_SCHEMA = (
    "order_id bigint, issue_date date, name string, amount decimal(38,6)"
)


def sector_sales_csv_export(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    run_date: DateLike = defaults.RUN_DATE,
) -> DataFrame:
    """Export month-to-date issued sales per sector to a single CSV file and return its records."""
    tables = SourceTables(spark, source_dir)
    period = Period.month_to_date(run_date)
    sales = order_sales(tables, period.contains("issue_date"), keep_unpriced=True)
    report = (
        aggregate_by_sector(sales, address_sectors(tables), ["issue_date"])
        .groupBy("sector")
        .agg(strict_sum("sales").alias("sales"))
        .select(lit(period.first), "sector", lit(ISSUED), "sales")
        .toDF(*SECTOR_SALES_HEADINGS)
    )
    folder = Folder(spark, resolve_output_dir(spark, output_dir))
    write_regional_csv_file(
        report, [asc_nulls_last("SETOR")], folder, SECTOR_SALES_FILE
    )
    return read_records(
        spark, f"{folder.path}/{SECTOR_SALES_FILE}", "UTF-8", headers=True
    ).drop("file")


def regional_csv_round_trip(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all orders with their customer name and amount as Latin-1 CSV, then read them back.

    Files are written to ``orders_csv`` in the output directory. An existing export is never overwritten.
    """
    tables = SourceTables(spark, source_dir, needs=["customers.name_latin1"])
    orders = tables["sales_orders"].select("order_id", "customer_id", "issue_date")
    customer_names = tables["customers"].select(
        "customer_id", decode_text("name_latin1").alias("name")
    )
    export_rows = (
        salted_join(orders, customer_names, ["customer_id"], "left")
        .join(aggregate_order_amounts(tables["order_lines"]), "order_id", "left")
        .select("order_id", "issue_date", "name", "amount")
    )
    path = f"{resolve_output_dir(spark, output_dir)}/orders_csv"
    write_regional_csv(export_rows, path)
    return read_regional_csv(spark, path, ORDER_EXPORT_SCHEMA)


def regional_csv_import(
    spark: SparkSession,
    csv_path: str,
    schema: str,
    target_dir: str,
    charset: str = SOURCE_CHARSET,
    max_rejected_share: float = 0.1,
) -> DataFrame:
    """Load possibly hand-edited CSV files into a new Parquet directory, quarantining invalid records.

    ``schema`` defines the columns that follow the row number column. Returns each record's ``outcome``,
    with its parsed values if accepted, or its ``problem`` and ``line`` if rejected.
    """
    result = load_regional_csv(
        spark, csv_path, schema, target_dir, charset, max_rejected_share
    )
    logger.info(
        "Accepted %d records and rejected %d.",
        result.accepted_count,
        result.rejected_count,
    )
    accepted = result.accepted.select(lit("accepted").alias("outcome"), "*")
    rejected = result.rejected.select(
        lit("rejected").alias("outcome"), "problem", "line"
    )
    return accepted.unionByName(rejected, allowMissingColumns=True)
