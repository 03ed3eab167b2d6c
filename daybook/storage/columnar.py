"""Arrow-based columnar Parquet writer for wide numeric tables.

Spark's Parquet writer encodes one value at a time, which for account-days costs several times more than
computing them. Here Spark still partitions the rows, or runs of rows, and each task writes its own with pyarrow.
"""

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from sys import modules
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(modules[__name__])

# Optional flag column, not written. When false, the run-constant columns equal those of the previous row.
RUN_START_COLUMN = "_starts_run"

# Approximate bytes of input that a task buffers before writing.
BUFFER_BYTES = 8 * 2**20
PARTITIONED_BUFFER_BYTES = 48 * 2**20

# Limit batches by row count. With any lower byte limit, Spark recomputes the size of all columns after each row.
BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "10000",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1),
}
_RUN_CONSTANTS_COLUMN = "_steady"

# Decodes a task's input into the rows to write.
_Decoder = Callable[[Iterable[pa.Table]], Iterator[pa.Table]]


@dataclass(frozen=True)
class RunEncodedRows:
    """A table's logical `rows` and the compact `runs` from which a write task can reconstruct them.

    `unfold` takes a batch of runs followed by the `lookups`, which are copied to every task and must be small.
    """

    rows: DataFrame
    runs: DataFrame
    unfold: Callable[..., Iterable[pa.Table]]
    lookups: tuple[DataFrame, ...] = ()


def get_logical_rows(rows: DataFrame | RunEncodedRows) -> DataFrame:
    """Return the rows as they will appear when the table is read."""
    return (
        rows.rows if isinstance(rows, RunEncodedRows) else rows.drop(RUN_START_COLUMN)
    )


@dataclass(frozen=True)
class ColumnWriter:
    """Writes Zstandard-compressed Parquet, with dictionary encoding and statistics for the named columns only.

    If the rows have `RUN_START_COLUMN`, the run-constant (`steady`) columns are sent from the JVM once per run.
    """

    dictionaries: tuple[str, ...]
    statistics: tuple[str, ...]
    steady: tuple[str, ...] = ()
    level: int = 1

    def write(
        self, rows: DataFrame | RunEncodedRows, folder: str, day: str | None = None
    ) -> int:
        """Write to a folder mounted on every cluster node and return the number of files written.

        `day` names a column of UTC midnight timestamps to partition by. Each task keeps one file open per day.
        """
        encoded_df, decode = (
            _serialize_as_runs(rows)
            if isinstance(rows, RunEncodedRows)
            else _serialize_as_rows(rows, self.steady)
        )
        buffer_bytes = PARTITIONED_BUFFER_BYTES if day else BUFFER_BYTES

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            decoded_tables = decode(_buffer_batches(batches, buffer_bytes))
            parts = (
                part
                for table in decoded_tables
                for part in (_partition_by_day(table, day) if day else [("", table)])
            )
            final_name = f"part-{TaskContext.get().partitionId():05d}.zstd.parquet"
            temp_name = f".draft-{uuid4().hex}"
            for output_dir in self._write_drafts(parts, folder, temp_name):
                yield pa.record_batch(
                    {
                        "draft": [os.path.join(output_dir, temp_name)],
                        "final": [os.path.join(output_dir, final_name)],
                    }
                )

        # Commit on the driver: in Python a killed task looks like end of input, and only Spark knows which attempts succeeded.
        files = encoded_df.mapInArrow(
            write_partition, "draft string, final string"
        ).collect()
        for file in files:
            os.rename(file.draft, file.final)
        return len(files)

    def _write_drafts(
        self, parts: Iterable[tuple[str, pa.Table]], folder: str, draft: str
    ) -> list[str]:
        """Write one temporary file named `draft` per subfolder and return the folder paths."""
        writers = {}
        with ExitStack() as stack:
            for subfolder, table in parts:
                output_dir = os.path.join(folder, subfolder)
                if output_dir not in writers:
                    os.makedirs(output_dir, exist_ok=True)
                    sink = stack.enter_context(
                        pa.OSFile(os.path.join(output_dir, draft), "wb")
                    )
                    writers[output_dir] = stack.enter_context(
                        self._open(sink, table.schema)
                    )
                writers[output_dir].write_table(table)
        return list(writers)

    def _open(self, sink: pa.NativeFile, schema: pa.Schema) -> pq.ParquetWriter:
        return pq.ParquetWriter(
            sink,
            schema,
            compression="zstd",
            compression_level=self.level,
            use_dictionary=list(self.dictionaries),
            write_statistics=list(self.statistics),
            write_page_checksum=True,
            write_batch_size=8192,
            store_schema=False,
        )


def _serialize_as_runs(encoded: RunEncodedRows) -> tuple[DataFrame, _Decoder]:
    expand_runs = encoded.unfold
    lookups = [lookup.toArrow().combine_chunks() for lookup in encoded.lookups]

    def decode(tables: Iterable[pa.Table]) -> Iterator[pa.Table]:
        for table in tables:
            for runs in table.combine_chunks().to_batches():
                yield from expand_runs(runs, *lookups)

    return encoded.runs, decode


def _serialize_as_rows(
    rows: DataFrame, constant_candidates: Sequence[str]
) -> tuple[DataFrame, _Decoder]:
    columns = rows.drop(RUN_START_COLUMN).columns
    constant_columns = [
        column
        for column in columns
        if column in constant_candidates and RUN_START_COLUMN in rows.columns
    ]
    if constant_columns:
        rows = rows.withColumn(
            _RUN_CONSTANTS_COLUMN,
            F.when(F.col(RUN_START_COLUMN), F.array(F.struct(*constant_columns))),
        ).drop(*constant_columns)

    def decode(tables: Iterable[pa.Table]) -> Iterator[pa.Table]:
        return (
            table.select(columns)
            for table in (
                _forward_fill_constants(tables) if constant_columns else tables
            )
        )

    return rows.drop(RUN_START_COLUMN), decode


def _buffer_batches(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= size:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _forward_fill_constants(tables: Iterable[pa.Table]) -> Iterator[pa.Table]:
    """Forward-fill the run-constant columns within each run, which may have started in an earlier table."""
    last_run: Sequence[pa.Array] = []
    for table in tables:
        packed_constants = table[_RUN_CONSTANTS_COLUMN].combine_chunks()
        runs = pa.concat_arrays([*last_run, packed_constants.flatten()])
        run_indices = pa.array(
            np.cumsum(packed_constants.is_valid().to_numpy(zero_copy_only=False))
            + len(last_run)
            - 1
        )
        for field, values in zip(runs.type, runs.flatten()):
            table = table.append_column(field.name, values.take(run_indices))
        last_run = [runs[-1:]]
        yield table


def _partition_by_day(table: pa.Table, day: str) -> Iterator[tuple[str, pa.Table]]:
    """Yield each day's Spark-compatible partition folder name and its rows, preserving row order."""
    days = table[day].combine_chunks().dictionary_encode(null_encoding="encode")
    day_indices = days.indices.to_numpy()
    data = table.drop_columns(day).combine_chunks()
    for day_index, day_str in enumerate(
        days.dictionary.cast(pa.timestamp("s")).cast(pa.string()).to_pylist()
    ):
        partition_value = (
            quote(day_str, safe=" ") if day_str else "__HIVE_DEFAULT_PARTITION__"
        )
        yield f"{day}={partition_value}", (
            data
            if len(days.dictionary) == 1
            else data.take(np.flatnonzero(day_indices == day_index))
        )
