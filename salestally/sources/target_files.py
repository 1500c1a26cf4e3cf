"""Manually maintained targets: one Parquet file per unit kind and year, under ``KIND/year=YYYY/``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.types import StructType

from salestally.files import Folder
from salestally.sources.schemas import SOURCE_SCHEMAS
from salestally.sources.snapshots import SchemaError, read_snapshot

# Maps each unit kind to its key column.
UNIT_COLUMNS = {"sector": "sector", "branch": "branch_id"}
TARGET_KINDS = {f"{kind}_targets": kind for kind in UNIT_COLUMNS}


def read_target_files(spark: SparkSession, targets_dir: str, kind: str) -> DataFrame:
    """Read all years of targets for one unit kind, using its source table schema."""
    if not Folder(spark, targets_dir).exists(kind):
        raise SchemaError(f"{kind}_targets is missing")
    return read_snapshot(
        spark, f"{targets_dir}/{kind}", SOURCE_SCHEMAS[f"{kind}_targets"], nested=True
    )


def write_target_files(targets: DataFrame, targets_dir: str, kind: str) -> None:
    """Write targets partitioned by year; the kind must not exist yet. Rows with a null date go to ``year=undated``."""
    year = coalesce(F.year("target_date").cast("string"), lit("undated"))
    schema = StructType.fromDDL(SOURCE_SCHEMAS[f"{kind}_targets"])
    columns = (col(field.name).cast(field.dataType) for field in schema)
    targets_by_year = targets.select(*columns, year.alias("year")).repartition("year")
    targets_by_year.write.partitionBy("year").parquet(f"{targets_dir}/{kind}")
