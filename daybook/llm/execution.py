"""Utilities for running corpus-scale steps with bounded disk and memory usage."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.session import default_settings
from daybook.storage.files import write_parquet
from daybook.storage.scratch import create_scratch_folder

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_SIZE = "8m"

# Shuffle files are not needed once a table is written, but by default Spark keeps them until garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python for the rest of the session, unless already configured."""
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_SIZE)


def write_table(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write rows to a new Parquet folder and clean up their shuffle files."""
    with default_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        write_parquet(rows, path, partition_by, compression="zstd")


def materialize(rows: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    """Truncate the lineage by writing a table to shared scratch storage, which survives executor loss.

    If no folder is given, the table is retained for the lifetime of the application.
    """
    path = f"{folder or create_scratch_folder(rows.sparkSession, name)}/{name}"
    write_table(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def lookup_join(
    many: DataFrame, one: DataFrame, keys: str | Iterable[str], how: str = "inner"
) -> DataFrame:
    """Perform a many-to-one join that allows adaptive query execution to split skewed keys.

    Spark only splits a skewed join if both sides come directly from a shuffle. The no-op `coalesce`
    discards an aggregate's output partitioning, which would otherwise pin each key to a single task.
    """
    return many.join(
        one.coalesce(2**31 - 1), [keys] if isinstance(keys, str) else list(keys), how
    )


def constant_array(numbers: Iterable[float], element_type: str) -> Column:
    """Build an array literal from one string that Spark constant-folds, avoiding a slow call per element."""
    return F.split(F.lit(",".join(map(str, numbers))), ",").cast(
        f"array<{element_type}>"
    )
