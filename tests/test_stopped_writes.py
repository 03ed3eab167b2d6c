"""Test the columnar writer's output when a task fails mid-write or runs twice."""

from pathlib import Path

import pytest

from daybook.storage import columnar
from tests.expected import as_table, assert_same_rows
from tests.faults import FAILURE_MESSAGE
from tests.test_columnar import WRITE_STYLE


def test_failed_task_exposes_no_rows_and_retries_are_idempotent(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(columnar, "BUFFER_BYTES", 1)
    df = spark.range(2_000_000, numPartitions=1)
    folder = str(tmp_path)
    failing_df = df.selectExpr(
        f"IF(id < 1990000, id, raise_error('{FAILURE_MESSAGE}')) AS id"
    )
    with pytest.raises(Exception, match=FAILURE_MESSAGE):
        WRITE_STYLE.by_column.write(failing_df, folder)
    assert (
        list(Path(folder).iterdir())
        and spark.read.schema(df.schema).parquet(folder).isEmpty()
    )

    assert [WRITE_STYLE.by_column.write(df, folder) for _ in range(2)] == [1, 1]
    agg_exprs = ("count(*) AS size", "sum(id) AS total")
    assert_same_rows(
        spark.read.parquet(folder).selectExpr(*agg_exprs),
        as_table(df.selectExpr(*agg_exprs)),
    )
