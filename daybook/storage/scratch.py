"""Scratch space in the cluster's shared checkpoint folder."""

import os
import tempfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from daybook.storage.files import HadoopFolder, write_parquet

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Staged rows are unsorted, so statistics do not help data skipping, and they cost a tenth of the write time.
_NO_STATISTICS_OPTIONS = {"parquet.column.statistics.enabled": "false"}


def get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Only local sessions fall back to a temp folder."""
    root = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if spark.sparkContext.master.split("[")[0] != "local":
        raise ValueError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return os.path.join(tempfile.gettempdir(), "daybook")


def create_scratch_folder(spark: SparkSession, name: str) -> str:
    """Create an empty shared folder that is deleted when the Spark application exits."""
    return HadoopFolder(spark, get_shared_root(spark)).new_scratch_child(name)


def temporary_folder(spark: SparkSession, name: str) -> AbstractContextManager[str]:
    """Create an empty shared folder scoped to a `with` block, e.g. for one micro-batch."""
    return HadoopFolder(spark, get_shared_root(spark)).passing_child(name)


def staged(
    rows: DataFrame, name: str, folder: str | None = None, **options: str
) -> DataFrame:
    """Materialize a DataFrame for reuse, in a new scratch folder unless `folder` is given.

    The data is written as Parquet, so it survives executor loss and each reader scans
    only the columns it needs.
    """
    path = f"{folder or create_scratch_folder(rows.sparkSession, name)}/{name}"
    write_parquet(rows, path, **(_NO_STATISTICS_OPTIONS | options))
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def kept(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a `with` block. Partitions on a lost executor are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
