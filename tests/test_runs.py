"""Test that account-day tables written from run-encoded rows exactly match the rows Spark computes."""

from dataclasses import replace

import pyarrow as pa
import pytest

from daybook.history import daily, runs
from daybook.risk import ecl
from daybook.risk.repossession import RepossessionAssumptions
from daybook.storage.columnar import RunEncodedRows
from daybook.storage.files import HadoopFolder
from tests.test_columnar import get_parquet_writers


@pytest.fixture(scope="module")
def model(timeline) -> ecl.LossModel:
    return ecl.LossModel.standard(timeline).staged()


def assert_identical(actual_df, expected_df) -> None:
    """Assert that types and rows match. Rows are compared as JSON so floats must match exactly, including signed zeros."""
    assert actual_df.dtypes == expected_df.dtypes
    actual, expected = (
        df.selectExpr("to_json(struct(*)) AS row").toArrow().sort_by("row")
        for df in (actual_df, expected_df)
    )
    assert len(actual) and actual["row"].equals(expected["row"])


@pytest.mark.parametrize("history", [daily.basic_history, daily.full_history])
def test_run_encoded_history_is_compact_and_matches_daily_rows(
    timeline, warehouse, monkeypatch, history
):
    monkeypatch.setattr(runs, "DAYS_AT_ONCE", 999)
    encoded = history(timeline, in_runs=True)
    assert (
        isinstance(encoded, RunEncodedRows)
        and 5 * encoded.runs.count() < history(timeline).count()
    )
    runs_only = replace(encoded, rows=encoded.rows.limit(0))
    assert_identical(
        warehouse.publish("history", runs_only, daily.HISTORY_WRITE_CONFIG),
        history(timeline),
    )


def test_run_encoded_history_respects_truncated_calendar(timeline, warehouse):
    truncated = timeline.without_last(200)
    stored_df = warehouse.publish(
        "history",
        daily.full_history(truncated, in_runs=True),
        daily.HISTORY_WRITE_CONFIG,
    )
    assert_identical(stored_df, daily.full_history(truncated))


@pytest.mark.parametrize("columns", [ecl.PREDICTION_COLUMNS, ecl.BOOKING_COLUMNS])
def test_run_encoded_losses_match_daily_rows(timeline, model, warehouse, columns):
    encoded = ecl.score_by_day(
        model, timeline, columns, RepossessionAssumptions(0.7, 0.3), in_runs=True
    )
    table = warehouse.table("losses").styled(ecl.DAILY_WRITE_STYLE)
    table.replace(
        replace(encoded, rows=encoded.rows.limit(0)), partition_by=ecl.PARTITION_BY
    )
    assert_identical(table.read(), encoded.rows)


def test_run_encoded_losses_match_daily_rows_with_empty_model(
    timeline, model, warehouse
):
    empty_model = ecl.LossModel(
        model.lifetime_risk.limit(0), model.lateness_risk.limit(0)
    )
    first_day = timeline.calendar.last_day - 20
    encoded = ecl.score_by_day(
        empty_model,
        timeline,
        ecl.BOOKING_COLUMNS,
        RepossessionAssumptions(),
        first_day,
        in_runs=True,
    )
    table = (
        warehouse.table("losses")
        .styled(ecl.DAILY_WRITE_STYLE)
        .replace(encoded, partition_by=ecl.PARTITION_BY)
    )
    assert_identical(table.read(), encoded.rows)


def test_run_encoded_write_falls_back_to_spark_on_unmounted_file_system(
    timeline, warehouse, monkeypatch
):
    monkeypatch.setattr(HadoopFolder, "mounted_path", lambda folder: None)
    stored_df = warehouse.publish(
        "history",
        daily.basic_history(timeline, in_runs=True),
        daily.HISTORY_WRITE_CONFIG,
    )
    assert_identical(stored_df, daily.basic_history(timeline))
    assert get_parquet_writers(warehouse.table("history")) == {"parquet-mr"}


def test_long_run_is_decoded_in_bounded_batches(monkeypatch):
    monkeypatch.setattr(runs, "DAYS_AT_ONCE", 4)
    batches = list(runs.Runs(pa.record_batch({"run_days": [1, 9, 1]})).in_order())
    assert [list(batch.run) for batch in batches] == [
        [0, 1, 1, 1],
        [1, 1, 1, 1],
        [1, 1, 2],
    ]
    assert [list(batch.gone) for batch in batches] == [
        [0, 0, 1, 2],
        [3, 4, 5, 6],
        [7, 8, 0],
    ]
