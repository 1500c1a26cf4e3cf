"""Spark session setup and the shared directory for intermediate job data."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Clean up unreferenced checkpoints. Long-running streams rely on this.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs share many stages, and reusing their generated code also preserves JIT optimizations.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Compressed Parquet expands about 4x in a shuffle, so this yields roughly 128 MB per task.
INPUT_BYTES_PER_PARTITION = 32 * 1024 * 1024
MAX_SHUFFLE_PARTITIONS = 200_000


def build_session(
    app_name: str = "salestally", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended config. Jobs also run in any other session."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**DEFAULT_SPARK_CONF, **(overrides or {})})
        .getOrCreate()
    )


def tune_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Set the shuffle partition count from the input size and core count, unless configured explicitly.

    The estimate errs high because adaptive query execution can coalesce small partitions but
    cannot split the partitions of an aggregation.
    """
    if spark.conf.get("spark.sql.shuffle.partitions", None) is None:
        num_partitions = max(
            input_bytes // INPUT_BYTES_PER_PARTITION,
            2 * spark.sparkContext.defaultParallelism,
        )
        spark.conf.set(
            "spark.sql.shuffle.partitions", min(num_partitions, MAX_SHUFFLE_PARTITIONS)
        )


def add_package_to_worker_path(spark: SparkSession) -> None:
    """Add this package to the workers' ``PYTHONPATH`` in local mode. On a cluster, use ``--py-files``."""
    sc = spark.sparkContext
    if sc.master.startswith("local"):
        paths = [
            str(Path(__file__).resolve().parents[1]),
            *sc.environment.get("PYTHONPATH", "").split(os.pathsep),
        ]
        sc.environment["PYTHONPATH"] = os.pathsep.join(
            dict.fromkeys(filter(None, paths))
        )


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="salestally-"))
    return sc.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, output_dir: str | None = None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the shared directory."""
    return output_dir or f"{get_shared_dir(spark)}/salestally-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the data survives executor loss."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_dir(spark))
    return rows.checkpoint()
