"""Parquet tables with atomic commits.

Plain Parquet has no merge, and overwriting it deletes the old rows before the new ones are durable.
So every write goes to a new folder and then adds a small versioned commit file, which lists the
folders that now make up the table. Only the partitions affected by a batch are read or
rewritten, and nothing is ever deleted. A table supports only one writer at a time.

A large table with small incremental updates uses merge-on-read instead of rewrites: each batch
appends its own partial rows, which are combined when the table is read.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Mapping
from dataclasses import asdict, dataclass, field
from functools import reduce
from itertools import count
from operator import and_, or_
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, nullif, pmod
from pyspark.sql.types import StructType

from salestally.files import Folder, get_lookup_write_options
from salestally.functions.text import collate_label
from salestally.operators import merges
from salestally.operators.key_ranges import MAX_RANGES
from salestally.operators.sieves import prefilter_by_keys
from salestally.session import checkpoint, resolve_output_dir
from salestally.sinks.partitions import Partitioning, unpartitioned

# This many appended folders at one level are compacted into one at the next level, so a row is
# rewritten only about once for every 16x growth of its table.
COMPACT_AT_FOLDERS = 16
# Number of tasks that can write one partition before adaptive query execution (AQE) has to split it further.
SPLITS_PER_PARTITION = 8


@dataclass(frozen=True)
class TableLayout:
    """Schema, keys and storage layout of a published table.

    ``partitioning`` must map rows with equal keys to the same partition. ``labels`` are the string
    columns that readers compare ignoring case, accents and trailing spaces. ``combine`` merges
    appended partial rows into one row per key, and must be safe to reapply to its own output.
    ``lookup`` is the column used to look up a batch's existing rows, and is one of the keys if there
    are any: files are sorted by it and have Bloom filters on it. ``text_width`` is the maximum length,
    in characters, of a string column in a database.
    """

    name: str
    schema: str
    keys: tuple[str, ...] = ()
    labels: tuple[str, ...] = ()
    partitioning: Partitioning = unpartitioned
    combine: Callable[[DataFrame], DataFrame] | None = None
    lookup: str | None = None
    text_width: int = 2000

    def at(self, spark: SparkSession, output_dir: str | None) -> Table:
        """Return this table under ``output_dir``, or under a new folder if none is given."""
        return Table(
            Folder(spark, f"{resolve_output_dir(spark, output_dir)}/{self.name}"), self
        )

    def conform(self, rows: DataFrame) -> DataFrame:
        """Select, order and cast columns to match the table schema."""
        return rows.select(
            *(
                col(column.name).cast(column.dataType)
                for column in StructType.fromDDL(self.schema)
            )
        )

    def combined(self, rows: DataFrame) -> DataFrame:
        """Merge partial rows with ``combine``, if the layout defines it."""
        return self.conform(self.combine(rows)) if self.combine else rows

    def partition(self) -> Column:
        """Return an expression for each row's partition name."""
        return coalesce(
            nullif(self.partitioning().cast("string"), lit("")), lit("none")
        )

    def check_batch(self, batch_df: DataFrame) -> tuple[DataFrame, set[str]]:
        """Return the checkpointed batch and the partitions it affects. Raise on duplicate keys."""
        rows = checkpoint(self.conform(batch_df))
        key_counts_df = rows.groupBy(self.partition().alias("_part"), *self.keys).agg(
            F.count("*").alias("_copies")
        )
        max_key_counts = dict(
            key_counts_df.groupBy("_part").agg(F.max("_copies")).collect()
        )
        if any(key_count > 1 for key_count in max_key_counts.values()):
            raise merges.DuplicateKeyError(
                f"A batch for {self.name} holds a key twice: {', '.join(self.keys)}."
            )
        return rows, set(max_key_counts)

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame with the table schema."""
        null_columns = (
            lit(None).cast(column.dataType).alias(column.name)
            for column in StructType.fromDDL(self.schema)
        )
        return spark.range(0).filter(lit(False)).select(*null_columns)


@dataclass(frozen=True)
class Commit:
    """A table snapshot: data folders per partition, the last batch number and folder compaction levels."""

    version: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    last_batch: int | None = None
    levels: dict[str, int] = field(default_factory=dict)

    def includes(self, batch_no: int) -> bool:
        """Return whether the batch has already been applied. Batches are applied in order."""
        return self.last_batch is not None and batch_no <= self.last_batch

    def folders_of(self, partitions: Collection[str]) -> list[str]:
        """Return the data folders of the given partitions."""
        return [
            name
            for partition in sorted(partitions)
            for name in self.folders.get(partition, ())
        ]


class Table:
    """A published table. The first non-empty batch creates it; until then it reads as empty."""

    def __init__(self, folder: Folder, layout: TableLayout) -> None:
        self.folder = folder
        self.layout = layout
        self._spark = folder.spark
        self._data = folder / "data"
        self._commits = folder / "commits"
        self._seen = Commit()

    def current(self) -> Commit:
        """Return the latest commit, or version 0 if the table does not exist.

        Versions are contiguous, so this runs an exponential search from the last cached commit.
        A stream needs only one existence check, regardless of the length of its history.
        """
        version, step = self._seen.version, 1
        while self._commits.exists(_commit_file_name(version + step)):
            version, step = version + step, 2 * step
        while step := step // 2:
            version += step * self._commits.exists(_commit_file_name(version + step))
        if version > self._seen.version:
            self._seen = Commit(
                **json.loads(self._commits.read_text(_commit_file_name(version)))
            )
        return self._seen

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return self.current().version > 0

    def read(self) -> DataFrame:
        """Read the table with binary collation on all string columns."""
        return self.layout.combined(self.read_parts())

    def read_parts(self) -> DataFrame:
        """Read the stored rows without combining partial rows."""
        commit = self.current()
        return self._scan(commit, commit.folders)

    def read_collated(self) -> DataFrame:
        """Read the table as dashboards do, with the stored collation applied to label columns."""
        return self._collate_labels(self.read())

    def read_matching(self, rows: DataFrame, column: str, *series: str) -> DataFrame:
        """Read a superset of the uncombined stored rows matching the keys in ``rows``. Keys must not contain nulls.

        Only the partitions of ``rows`` are scanned, and row groups without a matching key are skipped.
        """
        return prefilter_by_keys(
            self._scan(self.current(), self._partitions_of(rows)), rows, column, *series
        )

    def read_near(self, rows: DataFrame, column: str, *series: str) -> DataFrame:
        """Read a superset of the uncombined stored rows matching ``rows`` on ``column`` and ``series``.

        Only the partitions of ``rows`` are scanned. The column's range in each series and partition is
        pushed down to the scan, which skips files from older batches if the column increases over time.
        """
        bounds = (F.min(column).alias("low"), F.max(column).alias("high"))
        partition_ranges_df = checkpoint(
            rows.groupBy(self.layout.partition().alias("_part"), *series).agg(*bounds)
        )
        existing_df = self._scan(
            self.current(),
            [
                name
                for (name,) in partition_ranges_df.select("_part").distinct().collect()
            ],
        )
        data_type = existing_df.schema[column].dataType
        for ranges_df in (
            partition_ranges_df,
            partition_ranges_df.groupBy(*series).agg(
                F.min("low").alias("low"), F.max("high").alias("high")
            ),
        ):
            bound_columns = (col(bound).cast("string") for bound in ("low", "high"))
            ranges = ranges_df.select(*bound_columns, *series).take(MAX_RANGES + 1)
            if len(ranges) <= MAX_RANGES:
                predicates = (
                    reduce(
                        and_,
                        (
                            col(name).eqNullSafe(value)
                            for name, value in zip(series, values)
                        ),
                        col(column).between(
                            lit(low).cast(data_type), lit(high).cast(data_type)
                        ),
                    )
                    for low, high, *values in ranges
                )
                return existing_df.filter(reduce(or_, predicates, isnull(column)))
        return existing_df

    def replace(self, rows: DataFrame) -> Table:
        """Overwrite the entire table with ``rows``."""
        commit = self.current()
        return self._commit(
            commit, self.layout.conform(rows), commit.folders_of(commit.folders)
        )

    def create_if_absent(self, rows: DataFrame) -> Table:
        """Load ``rows`` only if the table does not exist yet."""
        return self if self.exists() else self.upsert(rows)

    def upsert(self, batch_df: DataFrame, scope: Column | None = None) -> Table:
        """Update matching keys and insert new ones. If ``scope`` is given, delete unmatched rows within it."""
        return self._upsert(*self.layout.check_batch(batch_df), scope)

    def refresh(self, batch_df: DataFrame, scope: Column) -> Table:
        """Upsert the batch and delete unmatched rows within ``scope``. An empty batch is a no-op."""
        rows, affected_partitions = self.layout.check_batch(batch_df)
        return (
            self._upsert(rows, affected_partitions, scope)
            if affected_partitions
            else self
        )

    def insert_ignore(self, batch_df: DataFrame) -> Table:
        """Insert rows whose key is not yet in the table. Existing rows are never updated.

        With a ``lookup`` column, only the row groups that may contain one of the batch's keys are read.
        """
        commit = self.current()
        rows, affected_partitions = self.layout.check_batch(batch_df)
        if affected_partitions.isdisjoint(commit.folders):
            return self._commit(commit, rows) if affected_partitions else self
        existing_df = self._scan(commit, affected_partitions)
        if lookup_column := self.layout.lookup:
            existing_df = prefilter_by_keys(
                existing_df, rows, lookup_column
            ).unionByName(existing_df.filter(isnull(lookup_column)))
        new_df = checkpoint(merges.missing_rows(rows, existing_df, self.layout.keys))
        return self if new_df.isEmpty() else self._append(commit, new_df)

    def append(self, rows: DataFrame, batch_no: int) -> Table:
        """Append a batch without checking keys. Idempotent for a given ``batch_no``."""
        commit = self.current()
        return (
            self
            if commit.includes(batch_no)
            else self._append(commit, self.layout.conform(rows), batch_no)
        )

    def accumulate(
        self,
        batch_df: DataFrame,
        batch_no: int,
        combine: Callable[[DataFrame], DataFrame],
    ) -> Table:
        """Merge a batch into a small report table. Idempotent for a given ``batch_no``.

        ``combine`` receives the union of existing and new rows and returns one complete row per key, so
        the batch may omit derived columns. The batch number is recorded in the same commit as its rows.
        """
        commit = self.current()
        if commit.includes(batch_no):
            return self
        rows = checkpoint(batch_df)
        affected_partitions = self._partitions_of(rows)
        union_df = self._scan(commit, affected_partitions).unionByName(
            rows, allowMissingColumns=True
        )
        combined_df = (
            self.layout.conform(combine(union_df)) if affected_partitions else None
        )
        return self._commit(
            commit, combined_df, commit.folders_of(affected_partitions), batch_no
        )

    def superseded_folders(self) -> list[str]:
        """List the data folders the table no longer references, for a retention job to delete between writes."""
        active_folders = {
            name for names in self.current().folders.values() for name in names
        }
        all_folders = (
            f"{write_id}/{partition_dir}"
            for write_id in self._data.names()
            for partition_dir in (self._data / write_id).names()
        )
        return [
            f"{self._data.path}/{name}"
            for name in all_folders
            if name not in active_folders
        ]

    def _upsert(
        self, rows: DataFrame, affected_partitions: set[str], scope: Column | None
    ) -> Table:
        commit = self.current()
        if scope is not None and commit.folders:
            affected_partitions |= self._partitions_of(
                self._scan(commit, commit.folders).filter(scope)
            )
        if not affected_partitions.isdisjoint(commit.folders):
            rows = merges.upsert(
                self._scan(commit, affected_partitions), rows, self.layout.keys, scope
            )
        return (
            self._commit(commit, rows, commit.folders_of(affected_partitions))
            if affected_partitions
            else self
        )

    def _append(
        self, commit: Commit, rows: DataFrame, batch_no: int | None = None
    ) -> Table:
        """Append a folder to each partition of ``rows``, compacting each full level into the next in a cascade."""
        folders_to_compact, levels = [], {}
        for partition, folders in commit.folders.items():
            for level in count():
                level_folders = [
                    name for name in folders if commit.levels.get(name, 0) == level
                ]
                if len(level_folders) + 1 < COMPACT_AT_FOLDERS:
                    break
                folders_to_compact += level_folders
            levels[partition] = level
        if folders_to_compact:
            rows = self.layout.combined(
                self._read_folders(folders_to_compact).unionByName(rows)
            )
        return self._commit(commit, rows, folders_to_compact, batch_no, levels)

    def _commit(
        self,
        previous: Commit,
        rows: DataFrame | None,
        replaced_folders: Collection[str] = (),
        batch_no: int | None = None,
        new_levels: Mapping[str, int] | None = None,
    ) -> Table:
        """Write ``rows`` to a new folder per partition, then commit those in place of ``replaced_folders``."""
        removed_folders = set(replaced_folders)
        folders = {
            partition: [name for name in names if name not in removed_folders]
            for partition, names in previous.folders.items()
        }
        levels = {
            name: level
            for name, level in previous.levels.items()
            if name not in removed_folders
        }
        if rows is not None:
            write_id = uuid.uuid4().hex
            target = self._data / write_id
            self._write(self._collate_labels(self._clustered(rows)), target)
            for name in target.names():
                partition = unquote(name.removeprefix("part="))
                folders.setdefault(partition, []).append(f"{write_id}/{name}")
                if new_levels and new_levels.get(partition):
                    levels[f"{write_id}/{name}"] = new_levels[partition]
        folders = {partition: names for partition, names in folders.items() if names}
        commit = Commit(
            previous.version + 1,
            folders,
            previous.last_batch if batch_no is None else batch_no,
            levels,
        )
        self._commits.write_text(
            _commit_file_name(commit.version), json.dumps(asdict(commit))
        )
        self._seen = commit
        return self

    def _write(self, rows: DataFrame, target: Folder) -> None:
        writer = rows.write
        if lookup_column := self.layout.lookup:
            writer = rows.sortWithinPartitions("part", lookup_column).write.options(
                **get_lookup_write_options(lookup_column)
            )
        writer.partitionBy("part").parquet(target.path)

    def _clustered(self, rows: DataFrame) -> DataFrame:
        """Add the ``part`` column and rebalance on it with a salt, so not every task writes to every partition.

        AQE then coalesces the salted splits of a small partition and further splits those of a very large one.
        """
        partitioned_df = rows.withColumn("part", self.layout.partition())
        if self.layout.partitioning is unpartitioned:
            return partitioned_df
        salt = pmod(
            F.hash(*(self.layout.keys or rows.columns)), lit(SPLITS_PER_PARTITION)
        )
        return (
            partitioned_df.withColumn("_share", salt)
            .hint("rebalance", "part", "_share")
            .drop("_share")
        )

    def _scan(self, commit: Commit, partitions: Collection[str]) -> DataFrame:
        return self._read_folders(commit.folders_of(partitions))

    def _read_folders(self, folder_names: Collection[str]) -> DataFrame:
        paths = [f"{self._data.path}/{name}" for name in folder_names]
        return (
            self._spark.read.schema(self.layout.schema).parquet(*paths)
            if paths
            else self.layout.empty(self._spark)
        )

    def _partitions_of(self, rows: DataFrame) -> set[str]:
        return {
            name
            for (name,) in rows.select(self.layout.partition()).distinct().collect()
        }

    def _collate_labels(self, rows: DataFrame) -> DataFrame:
        return rows.withColumns(
            {name: collate_label(name) for name in self.layout.labels}
        )


def _commit_file_name(version: int) -> str:
    return f"{version:012d}.json"
