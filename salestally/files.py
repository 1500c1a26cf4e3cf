"""File utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

# Small row groups improve data skipping for lookups and keep Bloom filters selective.
LOOKUP_ROW_GROUP_ROWS = 2**18
LOOKUP_BLOOM_FILTER_FPP = 1e-4

PURPOSE_FILE = "_purpose"


def get_lookup_write_options(column: str) -> dict[str, str]:
    """Return Parquet write options tuned for point lookups on ``column``."""
    return {
        "parquet.block.row.count.limit": str(LOOKUP_ROW_GROUP_ROWS),
        f"parquet.bloom.filter.enabled#{column}": "true",
        f"parquet.bloom.filter.fpp#{column}": str(LOOKUP_BLOOM_FILTER_FPP),
        "parquet.bloom.filter.adaptive.enabled": "true",
        f"parquet.bloom.filter.candidates.number#{column}": "8",
    }


def read_tail(spark: SparkSession, uri: str, num_bytes: int) -> bytes:
    """Read up to ``num_bytes`` bytes from the end of a file."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(
        getattr(spark._jvm, "java.net.URI")(uri)
    )
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    stream = fs.open(path)
    try:
        stream.seek(max(fs.getFileStatus(path).getLen() - num_bytes, 0))
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


class Folder:
    """A directory on HDFS, an object store or local disk. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path_class = self._hadoop_class("Path")
        self._configuration = spark._jsc.hadoopConfiguration()
        self._system = self._resolve().getFileSystem(self._configuration)

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def qualified(self) -> Folder:
        """Return this directory with a fully qualified path, independent of the working directory."""
        return Folder(
            self.spark, self._system.makeQualified(self._resolve()).toString()
        )

    def exists(self, name: str = "") -> bool:
        """Check whether the directory, or the named entry in it, exists."""
        return self._system.exists(self._resolve(name))

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory does not exist."""
        entries = self._system.listStatus(self._resolve()) if self.exists() else []
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith((".", "_")))

    def size(self, name: str) -> int:
        """Return the size of the named file or directory in bytes."""
        return self._system.getContentSummary(self._resolve(name)).getLength()

    def describe(self, names: Iterable[str]) -> str:
        """Return the qualified path with a fingerprint of the named entries' sizes and modification times.

        Modification times are included only for files, since directories may not have one.
        """
        metadata = []
        for name in filter(self.exists, names):
            status = self._system.getFileStatus(self._resolve(name))
            metadata.append(
                (
                    name,
                    self.size(name),
                    status.isFile() and status.getModificationTime(),
                )
            )
        return f"{self.qualified().path} in state {hashlib.sha256(repr(metadata).encode()).hexdigest()[:16]}"

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._system.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small UTF-8 file."""
        temp_name = f".draft-{uuid.uuid4().hex}"
        stream = self._system.create(self._resolve(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def claim(self, purpose: str) -> None:
        """Record the directory's purpose in a marker file. Raise if a different purpose is already recorded."""
        if not self.exists(PURPOSE_FILE):
            self.write_text(PURPOSE_FILE, purpose)
        elif (existing_purpose := self.read_text(PURPOSE_FILE)) != purpose:
            raise FileExistsError(f"{self.path} is {existing_purpose}, not {purpose}.")

    def rename(self, name: str, new_name: str, *, replace: bool = False) -> None:
        """Rename an entry. The target must not exist unless it is a file and ``replace`` is set."""
        source = self._resolve(name)
        target = self._resolve(new_name)
        if not self._system.exists(target):
            if not self._system.rename(source, target):
                raise OSError(f"Could not rename {name} to {new_name} in {self.path}.")
        elif replace and self._system.isFile(target):
            rename_enum = self._hadoop_class("Options$Rename")
            options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
            options[0] = rename_enum.OVERWRITE
            context = self._hadoop_class("FileContext").getFileContext(
                self._system.getUri(), self._configuration
            )
            context.rename(source, target, options)
        else:
            raise FileExistsError(f"{self.path}/{new_name}")

    @contextmanager
    def draft(self) -> Iterator[str]:
        """Yield a unique name for a hidden staging subdirectory, which is deleted on exit."""
        name = f".draft-{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self._system.delete(self._resolve(name), True)

    @contextmanager
    def building(self, name: str) -> Iterator[Folder]:
        """Yield a hidden staging directory and commit it as the new subdirectory ``name`` unless the block raises."""
        if self.exists(name):
            raise FileExistsError(f"{self.path}/{name}")
        with self.draft() as staging_name:
            yield self / staging_name
            self.rename(staging_name, name)

    def _hadoop_class(self, name: str) -> JavaClass:
        return getattr(self.spark._jvm, f"org.apache.hadoop.fs.{name}")

    def _resolve(self, name: str = "") -> JavaObject:
        return self._path_class(f"{self.path}/{name}")
