"""Source tables, read from a directory containing one ``NAME.parquet`` file or directory per table."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from salestally.files import Folder
from salestally.functions.rules import DEFAULT_CODES, Codes
from salestally.sources.buckets import BUCKETS_FILE, read_bucketed
from salestally.sources.schemas import LINE_TABLES, OPTIONAL_COLUMNS, SOURCE_SCHEMAS
from salestally.sources.snapshots import (
    SchemaError,
    read_snapshot,
    raise_on_schema_errors,
)
from salestally.sources.target_files import TARGET_KINDS, read_target_files

LOOKUP_TABLES = ("fiscal_codes", "zones")
LOOKUP_BROADCAST_BYTES = 4 * 1024 * 1024


class Tables(Mapping[str, DataFrame]):
    """Operator input: lazily loaded source tables keyed by name, plus the ``codes`` used to interpret them.

    A table may be stored in multiple parts. Header and line tables with the same number of parts are
    co-partitioned, so each header part only needs to be joined to the corresponding line part.
    """

    def __init__(
        self,
        open_parts: Callable[[str], Sequence[DataFrame]],
        codes: Codes = DEFAULT_CODES,
    ) -> None:
        self.codes = codes
        self._open_parts = open_parts
        self._opened: dict[str, Sequence[DataFrame]] = {}

    def __getitem__(self, name: str) -> DataFrame:
        return reduce(DataFrame.unionByName, self._parts(name))

    def __iter__(self) -> Iterator[str]:
        return iter(SOURCE_SCHEMAS)

    def __len__(self) -> int:
        return len(SOURCE_SCHEMAS)

    def check(self, names: Iterable[str] = SOURCE_SCHEMAS) -> None:
        """Validate the named tables eagerly, raising one ``SchemaError`` for all missing tables and schema mismatches."""
        errors = []
        for name in names:
            try:
                self._parts(name)
            except SchemaError as error:
                errors.append(str(error))
        raise_on_schema_errors(errors)

    def replacing(self, **rows: DataFrame) -> Tables:
        """Return a copy with the named tables replaced by the given DataFrames."""
        return Tables(
            lambda name: [rows[name]] if name in rows else self._parts(name), self.codes
        )

    def filtering(self, **filters: Callable[[DataFrame], DataFrame]) -> Tables:
        """Return a copy with a filter applied to each part of the named tables."""
        filtered = {
            name: list(map(filter_fn, self._parts(name)))
            for name, filter_fn in filters.items()
        }
        return Tables(lambda name: filtered.get(name) or self._parts(name), self.codes)

    def per_part(
        self, headers: str, transform: Callable[[Tables], DataFrame]
    ) -> DataFrame:
        """Apply ``transform`` to each co-partitioned pair of header and line parts and union the results."""
        lines = LINE_TABLES[headers]
        if len(self._parts(headers)) != len(self._parts(lines)):
            return transform(self)
        pairs = zip(self._parts(headers), self._parts(lines))
        parts = (self.replacing(**dict(zip((headers, lines), pair))) for pair in pairs)
        return reduce(DataFrame.unionByName, map(transform, parts))

    def _parts(self, name: str) -> Sequence[DataFrame]:
        if name not in self._opened:
            self._opened[name] = self._open_parts(name)
        return self._opened[name]


class SourceTables(Tables):
    """Tables in a source directory, each validated against its declared schema on load.

    If ``targets_dir`` is set, targets are read from it. ``needs`` lists the optional columns a job requires,
    as ``table.column``; these are validated as required columns. If ``base_dir`` is set, the source
    directory holds only overrides, and all other tables are read directly from ``base_dir``.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        codes: Codes = DEFAULT_CODES,
        targets_dir: str | None = None,
        needs: Collection[str] = (),
        base_dir: str | None = None,
    ) -> None:
        super().__init__(self._open, codes)
        self._spark = spark
        self._folders = [
            Folder(spark, path) for path in (source_dir, base_dir) if path is not None
        ]
        self._targets_dir = targets_dir
        self._needs = needs

    def largest_size(self) -> int:
        """Return the size in bytes of the largest source table."""
        files = (f"{name}.parquet" for name in SOURCE_SCHEMAS)
        return max(
            (folder.size(file) for file in files if (folder := self._folder_of(file))),
            default=0,
        )

    def _folder_of(self, entry: str) -> Folder | None:
        return next((folder for folder in self._folders if folder.exists(entry)), None)

    def _open(self, name: str) -> Sequence[DataFrame]:
        if self._targets_dir and name in TARGET_KINDS:
            return [
                read_target_files(self._spark, self._targets_dir, TARGET_KINDS[name])
            ]
        entry = f"{name}.parquet"
        folder = self._folder_of(entry)
        if folder is None:
            raise SchemaError(f"{name} is missing")
        optional_columns = [
            column
            for column in OPTIONAL_COLUMNS
            if f"{name}.{column}" not in self._needs
        ]
        df = read_snapshot(
            self._spark,
            f"{folder.path}/{entry}",
            SOURCE_SCHEMAS[name],
            optional_columns,
        )
        if name in LOOKUP_TABLES:
            # Broadcast to avoid a badly skewed shuffle on a few dozen codes. Above the limit, Spark picks the join strategy.
            return [
                broadcast(df) if folder.size(entry) <= LOOKUP_BROADCAST_BYTES else df
            ]
        return (
            read_bucketed(folder / entry, df)
            if folder.exists(f"{entry}/{BUCKETS_FILE}")
            else [df]
        )
