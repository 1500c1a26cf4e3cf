"""Header and line tables bucketed by document key, so they can be joined without a shuffle.

Spark cannot split a bucket across tasks, so skewed documents with very many lines are stored separately
as plain files. A table's folder contains ``size=ordinary/``, ``size=large/`` and a metadata file with
the bucket spec of the former. It is still plain Parquet to any other reader, and needs no metastore.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, pmod, spark_partition_id, when

from salestally.files import Folder, get_lookup_write_options

BUCKETS_FILE = "_buckets.json"


def write_bucketed(
    df: DataFrame,
    num_splits: Column,
    folder: Folder,
    key_columns: Sequence[str],
    num_buckets: int,
) -> None:
    """Write a new table with one sorted file per bucket. Columns prefixed with ``_`` are dropped.

    ``num_splits`` is the maximum number of files a large document is spread across, or null for an ordinary one.
    """
    columns = [name for name in df.columns if not name.startswith("_")]
    # Spark assigns buckets using this same key hash. The partition ID in the salt distinguishes duplicate rows.
    salt = pmod(F.hash(*columns, spark_partition_id()), num_splits)
    salted_hash = F.hash(*key_columns).cast("bigint") + coalesce(salt, lit(0))
    size_class = when(num_splits.isNotNull(), "large").otherwise("ordinary")
    salted_df = df.select(
        *columns,
        size_class.alias("size"),
        pmod(salted_hash, lit(num_buckets)).cast("int").alias("_task"),
    )
    writer = (
        salted_df.repartitionById(num_buckets, "_task")
        .drop("_task")
        .write.options(**get_lookup_write_options(key_columns[-1]))
    )
    with _temp_table_name(folder.spark) as table:
        writer.partitionBy("size").bucketBy(num_buckets, *key_columns).sortBy(
            *key_columns
        ).saveAsTable(table, "parquet", path=folder.path)
    folder.write_text(
        BUCKETS_FILE, json.dumps({"key": list(key_columns), "buckets": num_buckets})
    )


def read_bucketed(folder: Folder, unbucketed_df: DataFrame) -> list[DataFrame]:
    """Read ordinary documents as a bucketed table and large ones as plain Parquet, using ``unbucketed_df``'s schema."""
    spark = folder.spark
    bucket_spec = json.loads(folder.read_text(BUCKETS_FILE))
    ordinary_df = large_df = unbucketed_df.limit(0)
    if folder.exists("size=ordinary"):
        bucket_key = ", ".join(unbucketed_df.select(*bucket_spec["key"]).columns)
        location = f"{folder.path}/size=ordinary".replace("\\", "\\\\").replace(
            "'", "\\'"
        )
        with _temp_table_name(spark) as table:
            spark.sql(
                f"CREATE TABLE {table} ({unbucketed_df.schema.toDDL()}) USING parquet CLUSTERED BY ({bucket_key}) SORTED BY ({bucket_key}) "
                f"INTO {int(bucket_spec['buckets'])} BUCKETS LOCATION '{location}'"
            )
            ordinary_df = spark.table(table)
    if folder.exists("size=large"):
        large_df = spark.read.schema(unbucketed_df.schema).parquet(
            f"{folder.path}/size=large"
        )
    return [ordinary_df, large_df]


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark supports bucketing only for catalog tables. The table is external, so dropping it keeps the files.
    """
    name = f"salestally_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
