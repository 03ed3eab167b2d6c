"""Parquet tables with atomic commits.

Overwriting a Parquet folder deletes the old rows before the new ones exist, so a job that fails
midway leaves an empty or partial table. Here each write goes to a new folder and then adds a small
commit file that lists the folders to read:

    <table>/data/write=<id>/[<column>=<value>/]   immutable data files
    <table>/commits/000000007.json                the latest commit defines the table

An interrupted write has no commit and is invisible to readers. A table supports one writer at a time.
"""

from collections.abc import Collection, Sequence
from copy import copy
from dataclasses import asdict, dataclass, field
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from daybook.session import default_settings, forced_settings
from daybook.storage.columnar import RunEncodedRows, get_logical_rows
from daybook.storage.files import HadoopFolder, Journal, WriteStyle, write_parquet
from daybook.storage.scratch import create_scratch_folder

LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# Timestamps in partition folder names would otherwise depend on the session time zone.
_PARTITION_TIME_ZONE_OPTIONS = {"timeZone": "UTC"}


@dataclass(frozen=True)
class Commit:
    """Metadata for one snapshot of a table."""

    number: int = 0
    batch: int | None = None
    schema: dict | None = None
    partition_by: str | None = None
    folders: list[str] = field(default_factory=list)

    def covers(self, batch: int | None) -> bool:
        return batch is not None and self.batch is not None and batch <= self.batch


class Table:
    """A Parquet table with at most one partition column.

    Writes accept an optional, monotonically increasing `batch` ID. Batches that are already committed
    are skipped, which makes retries idempotent.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._commits = Journal(spark, f"{path}/commits")
        self._data = HadoopFolder(spark, f"{path}/data")
        self._style = WriteStyle()

    def styled(self, style: WriteStyle) -> "Table":
        """Return a new handle to this table that writes with the given style."""
        table = copy(self)
        table._style = style
        return table

    def exists(self) -> bool:
        return self._latest().number > 0

    def last_batch(self) -> int | None:
        return self._latest().batch

    def has_batch(self, batch: int | None) -> bool:
        return self._latest().covers(batch)

    def folders(self, partitions: Collection | None = None) -> list[str]:
        """Return the current snapshot's Parquet folders, optionally filtered by partition value."""
        return self._locations(self._latest(), partitions)

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the current snapshot, optionally filtered by partition value. Later writes do not affect the result."""
        commit = self._latest()
        if not commit.number:
            raise FileNotFoundError(f"no finished table at {self.path}")
        schema = StructType.fromJson(commit.schema)
        folders = self._locations(commit, partitions)
        reader = self.spark.read.options(**_PARTITION_TIME_ZONE_OPTIONS).schema(schema)
        if commit.partition_by:
            reader = reader.option("basePath", f"{self.path}/data")
        # List partitions with one task per core instead of Spark's default of one task per partition.
        with default_settings(
            self.spark,
            {LISTING_PARALLELISM_KEY: str(self.spark.sparkContext.defaultParallelism)},
        ):
            return reader.parquet(*folders).select(schema.names)

    def replace(
        self,
        rows: DataFrame | RunEncodedRows,
        *,
        partition_by: str | None = None,
        batch: int | None = None,
    ) -> "Table":
        """Overwrite the entire table with `rows`."""
        if not self.has_batch(batch):
            self.commit(self.draft(rows, partition_by, batch))
        return self

    def append(self, rows: DataFrame, *, batch: int | None = None) -> "Table":
        latest = self._latest()
        if not latest.covers(batch):
            self.commit(
                self.draft(rows, latest.partition_by, batch), beside=latest.folders
            )
        return self

    def replace_partitions(
        self,
        rows: DataFrame | RunEncodedRows,
        partitions: Collection,
        *,
        batch: int | None = None,
    ) -> "Table":
        """Overwrite the given partitions with `rows`. Other partitions are neither read nor written."""
        latest = self._latest()
        target_partitions = set(map(str, partitions))
        if not latest.covers(batch):
            draft = self.draft(rows, latest.partition_by, batch)
            if (
                unexpected_partitions := set(map(_parse_partition_value, draft.folders))
                - target_partitions
            ):
                raise ValueError(
                    f"rows lie outside the chosen partitions of {self.path}: {sorted(unexpected_partitions)}"
                )
            self.commit(
                draft,
                beside=[
                    folder
                    for folder in latest.folders
                    if _parse_partition_value(folder) not in target_partitions
                ],
            )
        return self

    def draft(
        self,
        rows: DataFrame | RunEncodedRows,
        partition_by: str | None = None,
        batch: int | None = None,
    ) -> Commit:
        """Write the data files and return a pending commit. The rows are invisible until it is committed."""
        latest = self._latest()
        df = get_logical_rows(rows)
        write_dir = self._data.new_name(_write_prefix(latest.number + 1))
        partition_columns = [partition_by] if partition_by else []
        options = self._style.options | _PARTITION_TIME_ZONE_OPTIONS
        with forced_settings(df.sparkSession, self._style.settings):
            write_parquet(
                rows,
                f"{self.path}/data/{write_dir}",
                partition_columns,
                self._style.by_column,
                **options,
            )
        folders = (
            [f"{write_dir}/{name}" for name in self._data.names(f"{write_dir}/*=*")]
            if partition_by
            else [write_dir]
        )
        batch = latest.batch if batch is None else batch
        return Commit(
            latest.number + 1, batch, df.schema.jsonValue(), partition_by, folders
        )

    def commit(self, draft: Commit, beside: Sequence[str] = ()) -> None:
        """Commit a draft, retaining the folders in `beside`. Fail if another writer committed since it was started."""
        self._commits.add(
            draft.number, asdict(draft) | {"folders": [*beside, *draft.folders]}
        )

    def tidy(self, keep: int = 1) -> list[str]:
        """Vacuum files written by this run that the latest `keep` commits do not reference.

        Return the superseded and orphaned folders from earlier runs, which are left to a retention job.
        """
        commits = [Commit(**record) for record in self._commits.trim(keep)]
        referenced_folders = {folder for commit in commits for folder in commit.folders}
        referenced_write_dirs = {folder.split("/")[0] for folder in referenced_folders}
        # A write for a future commit may still be in progress.
        in_progress_prefix = _write_prefix(commits[-1].number + 1 if commits else 0)
        unreferenced = []
        for write_dir in self._data.names("write=*"):
            if write_dir in referenced_write_dirs:
                unreferenced += {
                    f"{write_dir}/{name}"
                    for name in self._data.names(f"{write_dir}/*=*")
                } - referenced_folders
            elif write_dir < in_progress_prefix:
                unreferenced.append(write_dir)
        return [
            f"{self.path}/data/{folder}"
            for folder in sorted(unreferenced)
            if not self._data.remove_own(folder)
        ]

    def _latest(self) -> Commit:
        return Commit(**self._commits.latest())

    def _locations(self, commit: Commit, partitions: Collection | None) -> list[str]:
        target_partitions = None if partitions is None else set(map(str, partitions))
        return [
            f"{self.path}/data/{name}"
            for name in commit.folders
            if target_partitions is None
            or _parse_partition_value(name) in target_partitions
        ]


class Warehouse:
    """A folder of tables. Defaults to a scratch folder that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        self.spark = spark
        self.path = path or create_scratch_folder(spark, "warehouse")

    def table(self, name: str) -> Table:
        return Table(self.spark, f"{self.path}/{name}")

    def inside(self, name: str) -> "Warehouse":
        return type(self)(self.spark, f"{self.path}/{name}")

    def quarantine(self, name: str) -> Table:
        """Return the table that holds a raw table's malformed rows for review."""
        return self.table(f"quarantine/{name}")

    def publish(
        self,
        name: str,
        rows: DataFrame | RunEncodedRows,
        style: WriteStyle = WriteStyle(),
    ) -> DataFrame:
        """Overwrite a table and read it back from storage."""
        return self.table(name).styled(style).replace(rows).read()


def _write_prefix(commit_number: int) -> str:
    return f"write={commit_number:09d}"


def _parse_partition_value(folder: str) -> str:
    return unquote(folder.rpartition("=")[2])
