"""Tests that the columnar writer produces the same rows as Spark's native writer."""

from pathlib import Path

import pytest

from daybook.history import daily
from daybook.storage import columnar
from daybook.storage.columnar import RUN_START_COLUMN, ColumnWriter
from daybook.storage.files import HadoopFolder, WriteStyle
from tests.expected import as_table, assert_same_rows
from tests.test_layout import get_parquet_files

WRITE_STYLE = WriteStyle(
    by_column=ColumnWriter(
        dictionaries=("label",), statistics=("id",), steady=("run", "label")
    )
)


def runs(spark, num_rows: int, run_length: int):
    return spark.range(num_rows, numPartitions=1).selectExpr(
        f"id DIV {run_length} AS run",
        "id",
        f"nullif(string(id DIV {run_length}), '1') AS label",
        f"id % {run_length} = 0 AS {RUN_START_COLUMN}",
    )


def get_parquet_writers(table) -> set[str]:
    return {
        file.metadata.created_by.split()[0]
        for folder in table.folders()
        for file in get_parquet_files(folder)
    }


@pytest.mark.parametrize("rows, length", [(0, 1), (30_000, 7), (30_000, 25_000)])
def test_run_constant_columns_are_restored_across_batches(
    spark, warehouse, monkeypatch, rows, length
):
    monkeypatch.setattr(columnar, "BUFFER_BYTES", 1)
    runs_df = runs(spark, rows, length)
    assert_same_rows(
        warehouse.publish("runs", runs_df, WRITE_STYLE),
        as_table(runs_df.drop(RUN_START_COLUMN)),
    )


def test_falls_back_to_spark_writer_when_filesystem_is_not_mounted(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(HadoopFolder, "mounted_path", lambda folder: None)
    runs_df = runs(spark, 20, 7)
    assert_same_rows(
        warehouse.publish("runs", runs_df, WRITE_STYLE),
        as_table(runs_df.drop(RUN_START_COLUMN)),
    )
    assert get_parquet_writers(warehouse.table("runs")) == {"parquet-mr"}


def test_partition_directories_match_spark_writer(spark, warehouse):
    day_expr = "timestamp_seconds(86400L * array(-719162, -1, 19000, 2932896, NULL)[int(id % 5)]) AS day"
    df = spark.range(20, numPartitions=2).selectExpr("id", day_expr)
    tables = warehouse.table("by_column").styled(WRITE_STYLE), warehouse.table("by_row")
    partition_names = [
        [
            Path(folder).name
            for folder in table.replace(df, partition_by="day").folders()
        ]
        for table in tables
    ]
    assert partition_names[0] == partition_names[1]
    actual_df, expected_df = (
        table.read().selectExpr("id", "unix_seconds(day) AS second") for table in tables
    )
    assert_same_rows(actual_df, as_table(expected_df))


def test_run_encoded_history_preserves_all_values(timeline, warehouse):
    written_df = warehouse.publish(
        "history",
        daily.full_history(timeline, in_runs=True),
        daily.HISTORY_WRITE_CONFIG,
    )
    assert_same_rows(written_df, as_table(daily.full_history(timeline)))
    assert get_parquet_writers(warehouse.table("history")) == {"parquet-cpp-arrow"}
