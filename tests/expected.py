"""Helpers for running the reference SQL and comparing job output against its results."""

import math
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from daybook import specifications
from daybook.sources.schemas import SCHEMAS

TOLERANCE = 1e-9


class ReferenceDatabase:
    """A DuckDB database over one source directory that runs each reference query at most once."""

    def __init__(self, source_dir: str, **preloaded_tables: pa.Table):
        self.database = duckdb.connect()
        self.ready = set(preloaded_tables)
        for name in SCHEMAS:
            path = Path(source_dir) / f"{name}.parquet"
            self.database.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        for name, table in preloaded_tables.items():
            self.database.from_arrow(table).create(name)

    def __getitem__(self, name: str) -> pa.Table:
        for table_name in specifications.lineage(name):
            if table_name not in self.ready:
                self.database.execute(
                    f"CREATE TABLE {table_name} AS {specifications.statements()[table_name]}"
                )
                self.ready.add(table_name)
        return self.database.table(name).to_arrow_table()


def as_table(data: DataFrame | pa.Table) -> pa.Table:
    """Convert to an Arrow table with timezone-naive UTC timestamps."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    columns = [
        c.cast(pa.timestamp("us")) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    ]
    return pa.table(columns, names=table.column_names)


def to_sorted_records(data: DataFrame | pa.Table) -> list[dict]:
    return _sort_table(as_table(data)).to_pylist()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and comparing floats within `TOLERANCE`."""
    actual = _sort_table(as_table(actual))
    expected = _sort_table(as_table(expected))
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        mismatch_indices = np.flatnonzero(
            ~_compare_values(actual[name], expected[name])
        )
        assert not len(mismatch_indices), (
            f"{name} differs in {len(mismatch_indices)} rows, first:\n"
            f"  got      {actual.slice(mismatch_indices[0], 1).to_pylist()}\n"
            f"  expected {expected.slice(mismatch_indices[0], 1).to_pylist()}"
        )


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by non-float columns first, so that floating-point error rarely affects row order."""
    exact_keys = [
        f'"{field.name}"'
        for field in table.schema
        if not pa.types.is_floating(field.type)
    ]
    float_keys = [
        f'round("{field.name}", 6)'
        for field in table.schema
        if pa.types.is_floating(field.type)
    ]
    return (
        duckdb.from_arrow(table)
        .order(", ".join(exact_keys + float_keys))
        .to_arrow_table()
    )


def _compare_values(actual: pa.ChunkedArray, expected: pa.ChunkedArray) -> np.ndarray:
    if actual.equals(expected):
        return np.ones(len(actual), dtype=bool)
    if pa.types.is_floating(actual.type):
        left, right = (
            column.fill_null(math.inf).to_numpy() for column in (actual, expected)
        )
        nulls_match = actual.is_null().to_numpy() == expected.is_null().to_numpy()
        return np.isclose(left, right, rtol=TOLERANCE, atol=TOLERANCE) & nulls_match
    return np.array(
        [
            left == right
            for left, right in zip(
                actual.to_pylist(), expected.to_pylist(), strict=True
            )
        ]
    )
