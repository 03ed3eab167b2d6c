"""Tests for daily history rules (one account per case) and credit usage against an iterative reference."""

import random
from collections import defaultdict
from datetime import timedelta

import pyarrow as pa
import pytest
from daybook.history import daily, linearization
from daybook.history.timeline import Timeline
from daybook.sources.portfolio import Portfolio
from tests.expected import to_sorted_records
from tests.portfolios import (
    make_account,
    day_to_datetime,
    make_payment,
    make_write_off,
    write_source,
)

LAST_DAY = 400
END_OF_DAY_3 = day_to_datetime(4) - timedelta(microseconds=1)

# Each case is (account terms, payments), where a payment is (timestamp, amount, is_down_payment).
CASES = {
    "sets_calendar": (
        {},
        [(day_to_datetime(0), 0, False), (day_to_datetime(LAST_DAY - 1), 0, False)],
    ),
    "older_than_calendar": ({"registered": day_to_datetime(-10)}, []),
    "after_calendar": (
        {"registered": day_to_datetime(LAST_DAY + 0.5)},
        [(day_to_datetime(5), 50, False)],
    ),
    "at_noon": (
        {"registered": day_to_datetime(2.5)},
        [
            (day_to_datetime(1), 70, False),
            (day_to_datetime(2.1), 30, False),
            (END_OF_DAY_3, 5, False),
        ],
    ),
    "two_and_a_half_rates": ({}, [(day_to_datetime(0), 25, False)]),
    "down_payment": (
        {"included_days": 3},
        [(day_to_datetime(0), 100, True), (day_to_datetime(1), 20, False)],
    ),
    "fractional_days": ({"included_days": 2.5}, [(day_to_datetime(0), 100, True)]),
    "unknown_days": ({"included_days": None}, [(day_to_datetime(0), 10, None)]),
    "refund": ({}, [(day_to_datetime(0), 30, False), (day_to_datetime(1), -20, False)]),
    "no_rate": ({"rate": None}, [(day_to_datetime(0), 30, False)]),
    "zero_rate": ({"rate": 0}, [(day_to_datetime(0), 30, False)]),
    "cents": (
        {"rate": "0.1"},
        [(day_to_datetime(0), "0.1", False), (day_to_datetime(0), "0.2", False)],
    ),
    "paid_off": (
        {"price": 120},
        [(day_to_datetime(0), 120, False), (day_to_datetime(20), -1, False)],
    ),
    "half_year": ({"included_days": 181}, []),
    "two_statuses": ({}, [(day_to_datetime(0), 50, False)]),
}
CASE_IDS = {name: account_id for account_id, name in enumerate(CASES)}


@pytest.fixture(scope="module")
def column(spark, tmp_path_factory):
    """Return a function that gets one column of a test case's history, ordered by day."""
    source = write_source(
        tmp_path_factory.mktemp("cases"),
        raw_accounts=[
            make_account(CASE_IDS[name], **terms) for name, (terms, _) in CASES.items()
        ],
        raw_payments=[
            make_payment(CASE_IDS[name], *payment)
            for name, (_, payments) in CASES.items()
            for payment in payments
        ],
        raw_write_offs=[
            make_write_off(CASE_IDS["two_statuses"], status, day_to_datetime(day))
            for status, day in [("WRITTEN_OFF", 1.5), ("DETACHED", 3), ("DETACHED", 9)]
        ],
    )
    rows = to_sorted_records(daily.full_history(Timeline.of(Portfolio(spark, source))))
    return lambda case, column_name: [
        row[column_name] for row in rows if row["account_id"] == CASE_IDS[case]
    ]


def test_calendar_spans_first_payment_to_day_after_last_payment(column):
    assert column("older_than_calendar", "reporting_date") == [
        day_to_datetime(day) for day in range(LAST_DAY + 1)
    ]
    assert column("older_than_calendar", "reporting_day")[0] == 11


def test_account_registered_after_calendar_has_one_row_with_null_date(column):
    assert column("after_calendar", "reporting_date") == [None]
    assert column("after_calendar", "paid_total") == [0]
    assert column("after_calendar", "portfolio_scope") == [None]


def test_history_starts_at_next_midnight_and_payments_lag_one_day(column):
    assert (
        column("at_noon", "reporting_date")[0],
        column("at_noon", "reporting_day")[0],
    ) == (day_to_datetime(3), 1)
    assert column("at_noon", "paid_total")[:3] == [30, 35, 35]


def test_credit_is_consumed_at_daily_rate_until_device_is_disabled(column):
    assert column("two_and_a_half_rates", "amount_lin")[:6] == [0, 10, 10, 5, 0, 0]
    assert column("two_and_a_half_rates", "days_disabled")[:6] == [
        None,
        None,
        None,
        None,
        0,
        1,
    ]
    assert [
        day for day in column("two_and_a_half_rates", "last_disablement") if day
    ] == [day_to_datetime(4)]


def test_accumulated_payments_are_credited_on_day_after_down_payment_period(column):
    assert column("down_payment", "amount_excl_dp_period")[:5] == [
        None,
        None,
        None,
        120,
        0,
    ]
    assert column("down_payment", "reporting_date_status").index("DISABLED") == 3 + 12


def test_days_disabled_is_null_when_account_never_had_credit(column):
    assert set(column("fractional_days", "amount_lin")) == {0}
    assert column("fractional_days", "reporting_date_status")[:3] == [
        "ENABLED",
        "ENABLED",
        "DISABLED",
    ]
    assert set(column("fractional_days", "days_disabled")) == {None}


def test_nulls_propagate_to_derived_columns(column):
    assert set(column("unknown_days", "account_age_excl_dp_in_days")) == {None}
    assert (
        column("unknown_days", "paid_total")[-1],
        column("unknown_days", "paid_total_excl_dp")[-1],
    ) == (10, 0)
    assert (
        set(column("no_rate", "amount_lin"))
        == set(column("no_rate", "reporting_date_status"))
        == {None}
    )
    assert (
        set(column("zero_rate", "nominal_term")),
        set(column("zero_rate", "amount_lin")),
    ) == ({None}, {0})


def test_refund_reduces_paid_total_but_not_credit(column):
    assert column("refund", "paid_total")[:3] == [0, 30, 10]
    assert column("refund", "paid_total_lin")[-1] == 30


def test_floating_point_error_leaves_no_residual_credit(column):
    assert column("cents", "amount_lin")[:5] == [0, 0.1, 0.1, 0.1, 0]


def test_credit_exhausted_while_unlocked_is_not_a_disablement(column):
    assert column("paid_off", "reporting_date_status")[20:22] == [
        "UNLOCKED",
        "DISABLED",
    ]
    assert set(column("paid_off", "days_disabled")) == {None}


def test_usage_rate_window_spans_181_rows(column):
    rates = column("half_year", "usage_rate_last_180d")
    assert (rates[180], rates[181], rates[360], rates[361]) == (
        1,
        180 / 181,
        1 / 181,
        0,
    )
    assert (
        "".join(column("half_year", "account_segmentation")[180:254])
        == 10 * "A" + 9 * "B" + 54 * "C" + "D"
    )


def test_history_has_one_row_per_day_and_write_off_status(column):
    statuses = ["DISABLED", "ENABLED", "WRITTEN_OFF", "DETACHED", "WRITTEN_OFF"]
    assert column("two_statuses", "reporting_date")[:5] == [
        day_to_datetime(0),
        day_to_datetime(1),
        day_to_datetime(2),
        day_to_datetime(3),
        day_to_datetime(3),
    ]
    assert column("two_statuses", "reporting_date_status")[:5] == statuses
    assert column("two_statuses", "usage_rate_last_180d")[:5] == [
        0,
        1 / 2,
        1 / 3,
        1 / 4,
        1 / 5,
    ]


def allocate_payments_daily(amounts: list, rates: list) -> list:
    credit_cents, daily_usage = 0, []
    for amount, rate in zip(amounts, rates, strict=True):
        credit_cents += max(round((amount or 0) * 100), 0)
        used_cents = None if rate is None else min(credit_cents, round(rate * 100))
        credit_cents -= used_cents or 0
        daily_usage.append(used_cents and used_cents / 100)
    return daily_usage


def test_closed_form_usage_matches_iterative_reference(timeline):
    rates = {
        row.account_id: row.rate_cents and row.rate_cents / 100
        for row in timeline.stretches.collect()
    }
    rows_by_account = defaultdict(list)
    for row in to_sorted_records(
        linearization.compute_daily_usage(timeline).where("reporting_date IS NOT NULL")
    ):
        rows_by_account[row["account_id"]].append(row)
    for account_id, rows in rows_by_account.items():
        amounts = [row["amount_excl_dp_period"] for row in rows]
        assert [row["amount_lin"] for row in rows] == allocate_payments_daily(
            amounts, [rates[account_id]] * len(rows)
        )
