"""Business rules for the daily account history, as SQL expressions over the timeline's columns.

The full rebuild and the nightly incremental update share these expressions to stay consistent.
"""

from daybook.functions.columns import double, sql_string_list
from daybook.functions.days import effective_day, period_start, utc_day
from daybook.functions.numbers import safe_divide

# Statuses that count as device usage, and statuses included in the active portfolio.
IN_USE_STATUSES = ("ENABLED", "UNLOCKED")
IN_SCOPE_STATUSES = ("ENABLED", "DISABLED")

# The usage rate window covers the current row and the 180 preceding rows.
USAGE_WINDOW_ROWS = 181

# Minimum usage rate for each risk segment, from lowest to highest risk.
SEGMENT_THRESHOLDS = {"A": 0.95, "B": 0.90, "C": 0.60, "D": 0.0}

# `day_one` is reporting day 1; `billing_day` is the first day that the down payment does not cover.
CONTRACT_DAYS = {
    "day_one": effective_day("registered_at"),
    "billing_day": "day_one + floor(included_centidays / 100)",
}

FINANCED_CENTS = "(price_cents - down_payment_cents)"
OUTSTANDING_CENTS = "greatest(price_cents - paid_cents, 0)"
SHARE_REPAID = safe_divide("repaid_cents", FINANCED_CENTS)


def cohort_start(period: str = "month") -> str:
    """Return SQL for the start of the account's registration month, quarter or year."""
    return period_start(utc_day("registered_at"), period)


def released_credit(day: str, instalments: str) -> str:
    """Return SQL for the amount released as credit on `day`.

    The result is null during the down payment period. All payments to date are released on the day
    after it ends. This one-time release is skipped if the period ends partway through a day.
    """
    return f"""CASE
        WHEN {day} < billing_day THEN NULL
        WHEN {day} = billing_day AND included_centidays % 100 = 0 THEN paid_cents
        ELSE {instalments}
    END"""


def device_status(day: str, uses_credit: str) -> str:
    """Return SQL for the device status, ignoring write-offs. `uses_credit` is null when usage is unknown."""
    return f"""CASE
        WHEN {day} < billing_day THEN 'ENABLED'
        WHEN paid_cents >= price_cents THEN 'UNLOCKED'
        WHEN {uses_credit} THEN 'ENABLED'
        WHEN NOT ({uses_credit}) THEN 'DISABLED'
    END"""


def is_late(uses_credit: str) -> str:
    return f"NOT ({uses_credit}) AND (paid_cents >= price_cents) IS NOT TRUE"


def daily_status_exprs(uses_credit: str) -> dict[str, str]:
    """Return SQL expressions for device status, days late and share repaid on each `day`.

    Days late are counted from `cut_off_day`, the latest day on which credit ran out, so an account that
    never used credit is never late.
    """
    return {
        "device_status": device_status("day", uses_credit),
        "days_disabled": f"IF({is_late(uses_credit)}, day - cut_off_day, NULL)",
        "perc_paid": SHARE_REPAID,
    }


def effective_status(device_status_expr: str) -> str:
    """Return SQL for the write-off status, falling back to the device status."""
    return f"coalesce(write_off_status, {device_status_expr})"


EFFECTIVE_STATUS = effective_status("device_status")


def in_scope(status: str) -> str:
    return f"{status} IN ({sql_string_list(IN_SCOPE_STATUSES)})"


def segment(usage_rate: str) -> str:
    """Return SQL that maps a usage rate to its risk segment."""
    when_clauses = (
        f"WHEN {usage_rate} >= {double(threshold)} THEN '{name}'"
        for name, threshold in SEGMENT_THRESHOLDS.items()
    )
    return f"CASE {' '.join(when_clauses)} END"


def rating(usage_rate: str) -> dict[str, str]:
    """Return SQL expressions for a history row's status, usage rate, risk segment and portfolio scope."""
    return {
        "reporting_date_status": EFFECTIVE_STATUS,
        "usage_rate_last_180d": usage_rate,
        "account_segmentation": segment("usage_rate_last_180d"),
        "portfolio_scope": in_scope("reporting_date_status"),
    }


def has_write_off_status(*statuses: str) -> str:
    """Return a SQL predicate for whether any given write-off status is in effect. It never evaluates to null."""
    condition = " OR ".join(
        f"array_contains(statuses, '{status}')" for status in statuses
    )
    return f"(({condition}) IS TRUE)"
