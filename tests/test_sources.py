"""Test raw text parsing, quarantining and CSV extract loading. All malformed values are synthetic."""

import csv
import json
import re
from datetime import datetime

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from daybook.functions.columns import named_exprs
from daybook.functions.parsing import (
    BOOLEAN_FORMAT,
    HUNDREDTHS_FORMAT,
    TIMESTAMP_FORMAT,
)
from daybook.sources import extracts, jobs
from daybook.sources.portfolio import Portfolio
from daybook.sources.schemas import RAW_TABLES, SCHEMAS, SchemaMismatchError
from tests.expected import as_table, assert_same_rows, to_sorted_records
from tests.portfolios import make_account, day_to_datetime, make_payment, make_write_off

VALID_TIMESTAMPS = {
    "2024-02-29": datetime(2024, 2, 29),
    "  2024-03-10 02:30:00 ": datetime(2024, 3, 10, 2, 30),
    "2024-03-10T23:59:59.999999Z": datetime(2024, 3, 10, 23, 59, 59, 999999),
    "2024-03-10 10:00:00.5": datetime(2024, 3, 10, 10, 0, 0, 500000),
    "2024-03-10 10:00:00.12345 UTC": datetime(2024, 3, 10, 10, 0, 0, 123450),
    "2024-03-10T01:00:00+03:00": datetime(2024, 3, 9, 22),
    "2024-03-10T23:50:00.25-00:30": datetime(2024, 3, 11, 0, 20, 0, 250000),
    "2024-03-10 23:59:00+23:59": datetime(2024, 3, 10),
    "1969-12-31 23:59:59": datetime(1969, 12, 31, 23, 59, 59),
}
INVALID_TIMESTAMPS = [
    "2023-02-29",
    "2024-13-01",
    "0000-01-01",
    "2024-3-1",
    "10/03/2024",
    "2024-03-10Z",
    "2024-03-10 10:00",
    "2024-03-10 24:00:00",
    "2024-03-10 23:59:60",
    "2024-03-10 10:00:00.1234567",
    "2024-03-10 10:00:00+0300",
    "2024-03-10 10:00:00 CET",
    "2024-03-10\n",
    "\t2024-03-10",
]
VALID_AMOUNTS = {
    "0": 0,
    "-0": 0,
    "+7.5": 750,
    " 0.07 ": 7,
    "-1.15": -115,
    "999999999999.99": 99999999999999,
}
INVALID_AMOUNTS = [
    "NaN",
    "1e3",
    "1,200.00",
    ".5",
    "5.",
    "1.234",
    "1234567890123",
    "--1",
    "1 0",
    "１２",
    "5\n",
    "5d",
]
VALID_BOOLEANS = {"true": True, " FaLsE ": False}
INVALID_BOOLEANS = ["Y", "1", "t", "yes", "falſe", "true\t"]


@pytest.mark.parametrize(
    ("form", "good", "bad"),
    [
        (TIMESTAMP_FORMAT, VALID_TIMESTAMPS, INVALID_TIMESTAMPS),
        (HUNDREDTHS_FORMAT, VALID_AMOUNTS, INVALID_AMOUNTS),
        (BOOLEAN_FORMAT, VALID_BOOLEANS, INVALID_BOOLEANS),
    ],
    ids=["instants", "amounts", "flags"],
)
def test_parses_only_well_formed_or_blank_text(spark, form, good, bad):
    good = good | dict.fromkeys([None, "", "   "])
    text_df = spark.createDataFrame(pa.table({"text": [*good, *bad]}))
    parsed = as_table(
        text_df.select(
            "text",
            *named_exprs(readable=form.readable("text"), value=form.value("text")),
        )
    )
    assert {
        row["text"]: row["value"]
        for row in parsed.filter(pc.field("readable")).to_pylist()
    } == good
    assert set(parsed.filter(~pc.field("readable"))["text"].to_pylist()) == set(bad)


def test_cleaned_and_quarantined_payments_reconcile_with_input(
    spark, awkward, warehouse
):
    cleaned_df = jobs.cleaned_payments(spark, awkward.source, warehouse.path)
    quarantined_df = warehouse.quarantine("raw_payments").read()
    raw_df = awkward.table("raw_payments")
    assert cleaned_df.count() + quarantined_df.count() == raw_df.count()
    assert quarantined_df.select(raw_df.columns).exceptAll(raw_df).isEmpty()
    assert all(
        "amount" in row.unreadable_columns
        for row in quarantined_df.where("amount = '1e3'").collect()
    )


def test_failing_rows_are_recorded_for_each_violated_rule(
    spark, portfolio_of, warehouse
):
    accounts = [
        make_account(1),
        make_account(2, price=50, rate=0),
        make_account(3, price="NaN", rate=0),
    ]
    source = portfolio_of(raw_accounts=accounts).source
    report = to_sorted_records(
        jobs.source_quality_report(spark, source, warehouse.path)
    )
    failing_rows = warehouse.table("failing_rows").read().collect()
    violations = {
        (json.loads(row.raw_row)["account_id"], row.rule_name) for row in failing_rows
    }
    assert violations == {
        (2, "nothing_financed"),
        (2, "rate_not_positive"),
        (3, "unreadable"),
    }
    assert len(report) == 14


def test_missing_column_fails_schema_validation(portfolio_of):
    portfolio = portfolio_of()
    path = f"{portfolio.source}/raw_payments.parquet"
    pq.write_table(pq.read_table(path).drop_columns("amount"), path)
    with pytest.raises(
        SchemaMismatchError, match="amount should be string but is missing"
    ):
        portfolio.check_raw_schemas()


def write_extracts(folder, tables, headers=None, line_end="\n") -> str:
    for name in RAW_TABLES:
        columns = SCHEMAS[name].names
        with open(folder / f"{name}.csv", "w", encoding="utf-8", newline="") as file:
            writer = csv.writer(file, lineterminator=line_end)
            writer.writerow((headers or {}).get(name, columns))
            writer.writerows(
                [row.get(column) for column in columns] for row in tables.get(name, [])
            )
    return str(folder)


MEMOS = ["  padded ", " ", 'a,"b"', '"', '""', "back\\slash\\", '\\"']
MEMOS += ["two\nlines", "cr\r\nlf", "\r", "#", "żółw 🐢", "x" * 20_000]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_load_extracts_is_lossless_and_idempotent(
    spark, tmp_path, portfolio_of, warehouse, line_end
):
    received_at = datetime(2024, 3, 10, 2, 30, 0, 123456)
    tables = {
        "raw_accounts": [make_account(1, price=" 12.50  ")],
        "raw_payments": 2
        * [
            make_payment(1, day_to_datetime(0), 5, memo=memo, received=received_at)
            for memo in MEMOS
        ],
        "raw_write_offs": [make_write_off(None, None, None)],
    }
    folder = write_extracts(tmp_path, tables, line_end=line_end)
    profile = to_sorted_records(
        jobs.load_extracts(spark, folder, warehouse.path, line_end)
    )
    assert (
        to_sorted_records(jobs.load_extracts(spark, folder, warehouse.path, line_end))
        == profile
    )
    original = portfolio_of(**tables)
    loaded = Portfolio(spark, warehouse.path)
    for name in RAW_TABLES:
        assert_same_rows(loaded.table(name), original.table(name))


@pytest.mark.parametrize(
    "header",
    [
        ["account_id", "changed_date", "write_off_status", "remark", "received_at"],
        ["account_id", "write_off_status", "changed_date", "remark"],
        ["ACCOUNT_ID", "write_off_status", "changed_date", "remark", "received_at"],
    ],
    ids=["swapped", "short", "case"],
)
def test_header_mismatch_fails_load_without_replacing_tables(
    spark, tmp_path, warehouse, header
):
    folder = write_extracts(
        tmp_path,
        {"raw_accounts": [make_account(1)]},
        headers={"raw_write_offs": header},
    )
    with pytest.raises(Exception, match="(?i)header"):
        jobs.load_extracts(spark, folder, warehouse.path)
    assert not any(warehouse.table(name).exists() for name in RAW_TABLES)


def test_profiling_parallelism_scales_with_extract_size(
    spark, tmp_path, warehouse, monkeypatch, capsys
):
    def explain_and_profile(name, df):
        original_profile(name, df).explain()
        return original_profile(name, df)

    folder = write_extracts(
        tmp_path,
        {
            "raw_payments": [
                make_payment(1, day_to_datetime(day), 5) for day in range(200)
            ]
        },
    )
    original_profile = extracts.profile
    file_size = (tmp_path / "raw_payments.csv").stat().st_size
    monkeypatch.setattr(extracts, "profile", explain_and_profile)
    monkeypatch.setattr(extracts, "PROFILED_BYTES_PER_TASK", file_size // 20 + 1)
    rows = (
        jobs.load_extracts(spark, folder, warehouse.path)
        .where("table_name = 'raw_payments'")
        .collect()
    )
    distinct_counts = {row.column_name: row.distinct_values for row in rows}
    assert (
        distinct_counts["account_id"],
        distinct_counts["payment_effective_date"],
    ) == (1, 200)
    assert re.findall(
        r"hashpartitioning\(position.*, (\d+)\)", capsys.readouterr().out
    ) == ["8", "20", "8"]
