"""File-based streaming source: reads a landing directory and processes new rows in micro-batches."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from salestally.sinks.table import Table
from salestally.sources.schemas import OPTIONAL_COLUMNS, SOURCE_SCHEMAS
from salestally.sources.snapshots import (
    find_schema_errors,
    read_snapshot,
    raise_on_schema_errors,
    scan_unchecked,
    read_file_schemas,
)


@dataclass(frozen=True)
class Inbox:
    """A landing directory for fully written Parquet files, with one subdirectory per source table.

    A job polls for new files every ``poll_seconds`` until it is stopped. If that is unset, it
    processes the available files and returns, which suits scheduled runs.
    """

    folder: str
    files_per_batch: int = 1000
    poll_seconds: int | None = None
    # Maps each streamed table to its read schema and the files already validated against it.
    _checked: dict[str, tuple[str, set[str]]] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read a source table as a stream using its declared schema. A file with a schema mismatch fails the stream."""
        snapshot = read_snapshot(
            spark,
            f"{self.folder}/{table}",
            SOURCE_SCHEMAS[table],
            OPTIONAL_COLUMNS,
            nested=True,
        )
        self._checked[table] = snapshot.schema.toDDL(), set(snapshot.inputFiles())
        reader = spark.readStream.schema(snapshot.schema)
        options = {
            "recursiveFileLookup": True,
            "maxFilesPerTrigger": self.files_per_batch,
        }
        return reader.options(**options).parquet(f"{self.folder}/{table}")

    def consume(
        self,
        stream_df: DataFrame,
        table: Table,
        process_batch: Callable[[DataFrame, int], None],
    ) -> None:
        """Call ``process_batch`` with each micro-batch and its ID. A batch may be replayed after a restart.

        The streaming checkpoint is stored inside the target table, because the batch IDs
        recorded in the table are only valid for that checkpoint.
        """

        def validate_and_process(batch_df: DataFrame, batch_id: int) -> None:
            self._check_new_files(stream_df.sparkSession)
            process_batch(batch_df, batch_id)

        checkpoint_dir = table.folder / "stream"
        if table.current().last_batch is not None and not checkpoint_dir.exists():
            raise FileNotFoundError(
                f"{checkpoint_dir.path} is lost. Rebuild the table in a new output folder."
            )
        trigger = (
            {"processingTime": f"{self.poll_seconds} seconds"}
            if self.poll_seconds
            else {"availableNow": True}
        )
        query = (
            stream_df.writeStream.foreachBatch(validate_and_process)
            .trigger(**trigger)
            .start(checkpointLocation=checkpoint_dir.path)
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _check_new_files(self, spark: SparkSession) -> None:
        for table, (schema, validated_files) in list(self._checked.items()):
            new_files = sorted(
                set(
                    scan_unchecked(
                        spark, f"{self.folder}/{table}", schema, nested=True
                    ).inputFiles()
                )
                - validated_files
            )
            raise_on_schema_errors(
                find_schema_errors(
                    table, schema, read_file_schemas(spark, new_files)
                ).values()
            )
            validated_files.update(new_files)
