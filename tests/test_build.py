"""Tests for the full build: output tables and views, file layout, and resuming a build."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from daybook import specifications
from daybook.plans.models import TABLES, VIEWS
from daybook.risk import ecl
from daybook.risk.jobs import monthly_provisions, predict_ecls
from daybook.sources.portfolio import Portfolio
from daybook.storage.builds import BuildStore
from daybook.storage.tables import Table, Warehouse
from tests.expected import ReferenceDatabase, as_table, assert_same_rows
from tests.portfolios import make_account, day_to_datetime, make_payment, make_write_off

SMALL_PORTFOLIO = {
    "raw_accounts": [
        make_account(1),
        make_account(2, price=150),
        make_account(3, rate="n/a"),
    ],
    "raw_payments": [
        make_payment(1, day_to_datetime(0), 25),
        make_payment(2, day_to_datetime(1), 20),
        make_payment(2, day_to_datetime(6), 130),
    ],
    "raw_write_offs": [make_write_off(1, "DETACHED", day_to_datetime(6))],
}


def get_latest_warehouse(target: Warehouse) -> Warehouse:
    """Return the warehouse of the most recently started build."""
    return BuildStore(target).tables(BuildStore(target).last_begun())


def assert_models_match_sql(spark, source: str) -> None:
    """Assert that each table and view, read by name, matches its reference SQL.

    Reference queries that depend on random sampling reuse the samples drawn by Spark.
    """
    sampled_tables = {
        name: as_table(spark.table(name))
        for name in ("prepare_model_inputs", "prepare_model_outputs")
    }
    expected = ReferenceDatabase(source, **sampled_tables)
    for name in {*TABLES, *VIEWS} & specifications.names():
        assert_same_rows(spark.table(name), expected[name])
    assert_same_rows(
        sampled_tables["prepare_model_inputs"].drop_columns("rnd"),
        expected["undrawn_model_inputs"],
    )
    assert_same_rows(
        sampled_tables["prepare_model_outputs"], expected["drawn_default_rates"]
    )
    assert_same_rows(spark.table("predict_ecls"), expected["losses_from_drawn_rates"])


def scans_table(df, table_name: str) -> bool:
    return any(f"/{table_name}/data/" in path for path in df.inputFiles())


def test_files_in_daily_partition_have_disjoint_account_ranges(
    spark, portfolio_of, warehouse, monkeypatch
):
    monkeypatch.setattr(ecl, "ACCOUNTS_PER_FILE", 25)
    accounts = [make_account(i**3) for i in range(100)]
    predict_ecls(
        spark,
        portfolio_of(**SMALL_PORTFOLIO | {"raw_accounts": accounts}).source,
        warehouse.path,
    )
    partition_dirs = warehouse.table("predict_ecls").folders()
    assert len(partition_dirs) == 8
    for partition_dir in partition_dirs:
        ids_per_file = sorted(
            pq.ParquetFile(path).read(["account_id"])[0].to_pylist()
            for path in Path(partition_dir).glob("*.parquet")
        )
        assert len(ids_per_file) == 4 and sum(ids_per_file, []) == sorted(
            sum(ids_per_file, [])
        )


@pytest.fixture
def without_raw_tables(monkeypatch):
    original_table = Portfolio.table
    monkeypatch.setattr(
        Portfolio,
        "table",
        lambda self, name: (
            None if name.startswith("raw_") else original_table(self, name)
        ),
    )


# Replacements for constants in the reference SQL that apply the stricter review settings.
REVIEWED_SQL_REPLACEMENTS = {
    "cohort_points": {"% 30": "% 15"},
    "sliced_curves": {"% 30": "% 15", "// 30": "// 15"},
    "sliced_benchmarks": {"6 >": "3 >"},
    "cohorts_advanced": {
        "20 *": "10 *",
        "5 *": "10 *",
        "<= 200": "<= 300",
        "98 *": "90 *",
    },
    "history_rows": {">= 180": ">= 120"},
    "prepare_date_samples": {"20 *": "10 *"},
    "expected_default_rates": {"0.4 /": "0.5 /", "0.04": "0.05"},
    "probability_of_defaulting": {"= 270": "= 210"},
}
