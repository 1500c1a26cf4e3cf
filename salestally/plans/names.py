"""Decode customer names from the source's Latin-1 bytes and detect duplicates using collation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, min_by, octet_length, rtrim

from salestally.functions.text import collate_label, decode_text
from salestally.sources.tables import SourceTables


def decode_customer_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each customer's name decoded to Unicode, with its length in characters and in UTF-8 bytes."""
    tables = SourceTables(spark, source_dir, needs=["customers.name_latin1"])
    names = tables["customers"].select(
        "customer_id", decode_text("name_latin1").alias("name")
    )
    return names.withColumns(
        {"char_count": length("name"), "utf8_bytes": octet_length("name")}
    )


def collated_name_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find duplicate customer accounts by name, ignoring case, accents and trailing spaces.

    Identical spellings are pre-aggregated so the expensive collated comparison processes each only once.
    """
    spellings = (
        decode_customer_names(spark, source_dir)
        .filter(rtrim("name") != "")
        .groupBy("name")
        .agg(F.min("customer_id").alias("customer_id"), count("*").alias("customers"))
    )
    return (
        spellings.groupBy(collate_label("name").alias("label"))
        .agg(
            F.min("customer_id").alias("first_customer_id"),
            min_by("name", "customer_id").alias("name"),
            F.sum("customers").alias("customer_count"),
            count("*").alias("spellings"),
        )
        .filter(col("customer_count") > 1)
        .drop("label")
    )
