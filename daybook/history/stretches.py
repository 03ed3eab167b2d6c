"""Split each account's history into intervals between events.

An interval starts on the account's first day, on its first billing day, on a payment's reporting
day, or on the day a write-off takes effect. Within an interval, payment totals are constant and
credit decreases linearly, so every daily row can be derived from the interval alone. All window
functions therefore run over intervals, which are far fewer than daily rows.

Payments are aggregated by account and day before sorting, so an account contributes at most one
row per calendar day to a window, regardless of its payment count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.columns import named_exprs
from daybook.functions.days import effective_day
from daybook.history import rules, usage
from daybook.history.calendar import REPORTING_DAY_OF_PAYMENT, Calendar
from daybook.operators.credit import (
    PRECEDING_WINDOW,
    ACCOUNT_WINDOW,
    CUMULATIVE_WINDOW,
    UNBOUNDED_WINDOW,
    with_opening_credit,
)
from daybook.operators.layout import spread_by

# A day with no write-off in effect has a single row with a null status.
NO_WRITE_OFF_DEFAULTS = {
    "statuses": "array(string(NULL))",
    "marks_if_on": "chr(1)",
    "marks_if_off": "chr(0)",
}

# Payment columns required to build the history.
PAYMENT_COLUMNS = ("account_id", "is_down_payment", "paid_at", "amount_cents")


def daily_payments(payments: DataFrame) -> DataFrame:
    """Aggregate payments by account and reporting day (the day after payment). Supports streaming input.

    Payments with a missing date or account are grouped under a null `day` or `account_id`, respectively.
    """
    return payments.groupBy(
        "account_id", *named_exprs(day=REPORTING_DAY_OF_PAYMENT)
    ).agg(
        *named_exprs(
            payments="count(*)",
            amount_cents="sum(coalesce(amount_cents, 0))",
            instalment_cents="sum(IF(NOT is_down_payment, coalesce(amount_cents, 0), 0))",
        )
    )


def first_history_day(calendar: Calendar) -> str:
    """Return SQL for an account's first history day within the calendar, or null if there is none."""
    first_day = f"IF(day_one < {calendar.first_day}, {calendar.first_day}, day_one)"
    return f"IF({first_day} <= {calendar.last_day}, {first_day}, NULL)"


def with_contract_days(accounts: DataFrame, calendar: Calendar) -> DataFrame:
    """Add `day_one`, `billing_day` and `first_day`."""
    return accounts.select(
        "*", *named_exprs(**rules.CONTRACT_DAYS, first_day=first_history_day(calendar))
    )


def build_payment_intervals(
    accounts: DataFrame,
    daily_totals: DataFrame,
    calendar: Calendar,
    breaks: DataFrame | None = None,
) -> DataFrame:
    """Build intervals with contract terms, running totals and top-ups from the output of `daily_payments`.

    `breaks` (account_id, day) supplies additional interval start days. An account outside the
    calendar gets a single interval with null dates.
    """
    account_terms = with_contract_days(accounts, calendar)
    start_days = account_terms.select(
        "account_id", *named_exprs(day="explode(array(first_day, billing_day))")
    )
    if breaks is not None:
        start_days = start_days.unionByName(breaks.select("account_id", "day"))
    # Shuffle only once, while rows are still narrow. The join and all windows reuse this partitioning.
    return (
        daily_totals.where("day IS NOT NULL")
        .unionByName(start_days, allowMissingColumns=True)
        .transform(spread_by, "account_id")
        .groupBy("account_id", *named_exprs(start_day="day"))
        .agg(
            *named_exprs(
                start_amount_cents="coalesce(sum(amount_cents), 0)",
                start_instalment_cents="coalesce(sum(instalment_cents), 0)",
            )
        )
        .join(account_terms, "account_id")
        .where(
            f"start_day <=> first_day OR (start_day > first_day AND start_day <= {calendar.last_day})"
        )
        .select(
            "*",
            *named_exprs(
                end_day=f"lead(start_day, 1, {calendar.last_day + 1}) OVER ({ACCOUNT_WINDOW}) - 1",
                paid_cents=f"sum(start_amount_cents) OVER ({CUMULATIVE_WINDOW})",
                repaid_cents=f"sum(start_instalment_cents) OVER ({CUMULATIVE_WINDOW})",
            ),
        )
        .select(
            "*",
            *named_exprs(
                days="coalesce(end_day - start_day + 1, 1)",
                top_up_cents=f"greatest({rules.released_credit('start_day', 'start_instalment_cents')}, 0)",
            ),
        )
    )


def with_credit(intervals: DataFrame) -> DataFrame:
    """Add the opening credit, `off_day` (the first day without credit) and `next_cut_off_day` if it is a cut-off.

    When credit lasts exactly to the end of an interval, the cut-off depends on the next interval, which
    may add a top-up or pay off the contract.
    """
    off_day = """start_day + CASE
        WHEN rate_cents > 0 THEN (opening_cents + rate_cents - 1) DIV rate_cents
        WHEN rate_cents IS NOT NULL THEN 0
    END"""
    is_cut_off = """CASE
        WHEN off_day = start_day THEN false
        WHEN off_day <= end_day THEN paid_cents < price_cents
        WHEN off_day = end_day + 1 THEN _next_unpaid
    END"""
    is_next_unpaid = (
        f"lead(top_up_cents = 0 AND paid_cents < price_cents) OVER ({ACCOUNT_WINDOW})"
    )
    return (
        with_opening_credit(intervals, _next_unpaid=is_next_unpaid)
        .select(
            "*",
            *named_exprs(
                off_day=off_day, next_cut_off_day=f"IF({is_cut_off}, off_day, NULL)"
            ),
        )
        .drop("_next_unpaid")
    )


def with_lookback_state(intervals: DataFrame) -> DataFrame:
    """Add state that depends on preceding intervals: the latest cut-off and trailing usage flags (`use_marks`).

    Flags are concatenated once per account and bounded by its history length, so they take at most a few kilobytes.
    """
    needs_no_credit = "start_day < billing_day OR paid_cents >= price_cents"
    days_in_use = f"int(IF({needs_no_credit}, days, least(coalesce(off_day - start_day, 0), days)))"
    usage_flags = f"binary(repeat(marks_if_on, {days_in_use}) || repeat(marks_if_off, int(days) - {days_in_use}))"
    row_count = "int(days) * size(statuses)"
    trailing_flags = usage.trailing_usage_flags(
        "_all_marks",
        f"({row_count} + {usage.PRECEDING_ROWS})",
        through="int(_rows_through)",
    )
    return (
        intervals.select(
            "*",
            *named_exprs(
                prior_cut_off_day=f"max(next_cut_off_day) OVER ({PRECEDING_WINDOW})",
                _all_marks=f"listagg({usage_flags}) OVER ({UNBOUNDED_WINDOW})",
                _rows_through=f"sum({row_count}) OVER ({CUMULATIVE_WINDOW})",
            ),
        )
        .select("*", *named_exprs(use_marks=trailing_flags))
        .drop(
            "top_up_cents", "marks_if_on", "marks_if_off", "_all_marks", "_rows_through"
        )
    )


def write_offs_by_effective_day(write_offs: DataFrame) -> DataFrame:
    """Return write-offs with the day they take effect, excluding those without a timestamp."""
    return write_offs.where("changed_at IS NOT NULL").select(
        "account_id", "write_off_status", *named_exprs(day=effective_day("changed_at"))
    )


def with_statuses(rows: DataFrame, bookings: DataFrame, day: str) -> DataFrame:
    """Add the write-off `statuses` in effect on `day` (sorted, nulls first) and usage flags for both device states."""
    status_periods = (
        bookings.groupBy(*named_exprs(booked_account="account_id"))
        .agg(
            *named_exprs(
                booked="sort_array(collect_list(struct(write_off_status AS status, day)))"
            )
        )
        .select("*", *named_exprs(since="explode(array_distinct(booked.day))"))
        .select(
            "booked_account",
            "since",
            *named_exprs(
                until="array_min(filter(booked.day, day -> day > since))",
                _statuses="filter(booked, booking -> booking.day <= since).status",
                _marks_if_on=usage.daily_usage_flags("_statuses", device_works=True),
                _marks_if_off=usage.daily_usage_flags("_statuses", device_works=False),
            ),
        )
    )
    join_condition = F.expr(
        f"account_id = booked_account AND since <= {day} AND ({day} >= until) IS NOT TRUE"
    )
    return rows.join(status_periods, join_condition, "left").select(
        rows["*"],
        *named_exprs(
            **{
                name: f"coalesce(_{name}, {default})"
                for name, default in NO_WRITE_OFF_DEFAULTS.items()
            }
        ),
    )
