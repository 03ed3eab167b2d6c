"""Parquet writes and file operations that Spark does not expose, for any Hadoop file system."""

import json
import os
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from daybook.session import WRITE_SETTINGS, default_settings, forced_settings
from daybook.storage.columnar import (
    BATCH_SETTINGS,
    ColumnWriter,
    RunEncodedRows,
    get_logical_rows,
)

# Apart from its own scratch folders, these are the only paths that the library ever deletes.
_MADE_IN_THIS_RUN: set[str] = set()

FAST_ZSTD = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}


@dataclass(frozen=True)
class WriteStyle:
    """Parquet options and session settings for writing a table. They do not affect its contents.

    `by_column` replaces Spark's writer and its `options` when the table is on a mounted file system.
    """

    options: dict[str, str] = field(default_factory=dict)
    settings: dict[str, str] = field(default_factory=dict)
    by_column: ColumnWriter | None = None


def dictionary_encoding_options(*columns: str) -> dict[str, str]:
    """Return Parquet options that dictionary-encode only `columns`. Other columns rely on compression."""
    column_options = {
        f"parquet.enable.dictionary#{column}": "true" for column in columns
    }
    return column_options | {"parquet.enable.dictionary": "false"}


def no_statistics_options(columns: Iterable[str]) -> dict[str, str]:
    """Return Parquet options that disable statistics for columns that are not useful for data skipping."""
    column_options = {
        f"parquet.column.statistics.enabled#{column}": "false" for column in columns
    }
    return column_options | {"parquet.size.statistics.enabled": "false"}


def write_parquet(
    rows: DataFrame | RunEncodedRows,
    path: str,
    partition_by: Sequence[str] = (),
    by_column: ColumnWriter | None = None,
    **options: str,
) -> None:
    """Write rows as Parquet to a folder that must not exist yet."""
    df = get_logical_rows(rows)
    with default_settings(df.sparkSession, WRITE_SETTINGS):
        if by_column and (
            local_path := HadoopFolder(df.sparkSession, path).mounted_path()
        ):
            if os.path.exists(local_path):
                raise FileExistsError(path)
            with forced_settings(df.sparkSession, BATCH_SETTINGS):
                if by_column.write(rows, local_path, *partition_by):
                    return
            # An empty table still needs its folder and schema.
            df = df.limit(0)
        df.write.options(**options).partitionBy(*partition_by).parquet(path)


class HadoopFolder:
    """A folder on the cluster's file system, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._to_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._to_path(path)
        self._files = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def mounted_path(self) -> str | None:
        """Return the folder's local OS path, or None if it requires a Hadoop connector."""
        uri = self._files.makeQualified(self._path).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names that match a glob pattern, fetched from the JVM as a single string."""
        statuses = self._files.globStatus(self._child(pattern))
        if not statuses:
            return []
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\n")
        )
        return sorted(path.rpartition("/")[2] for path in listing.split("\n"))

    def last_name(self, pattern: str) -> str | None:
        return max(self.names(pattern), default=None)

    def new_name(self, prefix: str) -> str:
        """Generate a unique subfolder name and register it as created by this run."""
        name = f"{prefix}-{uuid4().hex}"
        _MADE_IN_THIS_RUN.add(self._child(name).toString())
        return name

    def remove_own(self, name: str) -> bool:
        """Delete a child created by this run, or a path under it. Return False without deleting otherwise."""
        if self._child(name.split("/")[0]).toString() not in _MADE_IN_THIS_RUN:
            return False
        _MADE_IN_THIS_RUN.discard(self._child(name).toString())
        return self._files.delete(self._child(name), True)

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return getattr(self._jvm, "org.apache.commons.io.IOUtils").toString(
                stream, "UTF-8"
            )
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. Raise FileExistsError if it already exists."""
        temp_name = f".draft-{uuid4().hex}"
        stream = self._files.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)
        _MADE_IN_THIS_RUN.add(self._child(name).toString())

    def has(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def rename(self, draft: str, name: str) -> None:
        """Rename a fully written file or folder. The destination must not exist."""
        if self.has(name) or not self._files.rename(
            self._child(draft), self._child(name)
        ):
            raise FileExistsError(self._child(name).toString())

    def size(self, pattern: str) -> int:
        """Return the total size in bytes of the files and folders that match a glob pattern."""
        statuses = self._files.globStatus(self._child(pattern)) or ()
        return sum(
            self._files.getContentSummary(status.getPath()).getLength()
            for status in statuses
        )

    def fingerprint(self) -> str:
        """Return a metadata-only fingerprint that changes when the folder's files are replaced."""
        status = self._files.getFileStatus(self._path)
        summary = self._files.getContentSummary(self._path)
        size = f"{summary.getFileCount()} files, {summary.getLength()} bytes"
        return f"{status.getPath().toString()}: {size}, modified at {status.getModificationTime()}"

    def new_scratch_child(self, name: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        child = self._files.makeQualified(self._child(f"{name}-{uuid4().hex}"))
        self._files.mkdirs(child)
        self._files.deleteOnExit(child)
        return child.toString()

    @contextmanager
    def passing_child(self, name: str) -> Iterator[str]:
        """Create a uniquely named subfolder that is deleted when the `with` block exits."""
        path = self.new_scratch_child(name)
        try:
            yield path
        finally:
            self._files.delete(self._to_path(path), True)
            self._files.cancelDeleteOnExit(self._to_path(path))

    def _child(self, name: str):
        return self._to_path(self._path, name)


class Journal:
    """A log of immutable, numbered JSON records in a folder. The latest record is the current state."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = HadoopFolder(spark, path)

    def latest(self) -> dict:
        """Return the highest-numbered record, or an empty dict if there is none."""
        name = self._folder.last_name("[0-9]*.json")
        return json.loads(self._folder.read_text(name)) if name else {}

    def add(self, number: int, record: dict) -> None:
        self._folder.create_text(f"{number:09d}.json", json.dumps(record))

    def trim(self, keep: int) -> list[dict]:
        """Return the latest `keep` records, oldest first, and delete any older ones written by this run."""
        if keep < 1:
            raise ValueError("the latest record must be kept")
        names = self._folder.names("[0-9]*.json")
        for name in names[:-keep]:
            self._folder.remove_own(name)
        return [json.loads(self._folder.read_text(name)) for name in names[-keep:]]
