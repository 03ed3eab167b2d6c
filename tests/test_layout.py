"""Tests for the task and file layout of daily account tables, which determines their write cost."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from daybook.history.jobs import accounts_history_advanced
from daybook.storage.tables import Table


def get_parquet_files(folder: str) -> list[pq.ParquetFile]:
    files = map(pq.ParquetFile, Path(folder).glob("*.parquet"))
    return [file for file in files if file.metadata.num_rows]


def get_column_chunks(table: Table) -> list[pq.ColumnChunkMetaData]:
    row_groups = [
        file.metadata.row_group(0)
        for folder in table.folders()
        for file in get_parquet_files(folder)
    ]
    return [
        row_group.column(i)
        for row_group in row_groups
        for i in range(row_group.num_columns)
    ]


def assert_history_encoding(table: Table) -> None:
    chunks = get_column_chunks(table)
    assert {chunk.physical_type for chunk in chunks if chunk.has_dictionary_page} <= {
        "BYTE_ARRAY"
    }
    columns_with_stats = {
        chunk.path_in_schema
        for chunk in chunks
        if chunk.is_stats_set and chunk.statistics.has_min_max
    }
    assert columns_with_stats == {"account_id", "reporting_date"}


def test_history_limits_dictionary_encoding_to_strings_and_statistics_to_keys(
    spark, awkward, warehouse
):
    accounts_history_advanced(spark, awkward.source, warehouse.path)
    assert_history_encoding(warehouse.table("accounts_history_advanced"))
