"""Date helpers based on UTC epoch days.

A *day* is the number of days since 1970-01-01. Date arithmetic becomes integer arithmetic, and no
result depends on the time zone of the Spark session.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from daybook.functions.columns import named_exprs
from daybook.session import forced_settings

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = SECONDS_PER_DAY * MICROS_PER_SECOND

# Sentinel epoch microseconds that sort before and after every real timestamp.
BEGINNING_MICROS, END_MICROS = -(2**62), 2**62


def epoch_day_to_date(day: int) -> date:
    return date(1970, 1, 1) + timedelta(day)


def utc_day(timestamp: str) -> str:
    """Return the UTC epoch day of a timestamp."""
    return f"floor(unix_seconds({timestamp}) / {SECONDS_PER_DAY})"


def effective_day(timestamp: str) -> str:
    """Return the first epoch day that starts at or after a timestamp."""
    previous_microsecond = f"timestamp_micros(unix_micros({timestamp}) - 1)"
    return f"({utc_day(previous_microsecond)} + 1)"


def midnight(day: str | int) -> str:
    """Return the timestamp at the start of an epoch day."""
    return f"timestamp_micros(({day}) * {MICROS_PER_DAY}L)"


def as_date(day: str | int) -> str:
    return f"date_from_unix_date(int({day}))"


def period_start(day: str, period: str = "month") -> str:
    """Return the timestamp at the start of the day's month, quarter or year."""
    return midnight(f"unix_date(trunc({as_date(day)}, '{period}'))")


def months_later(day: str, months: str) -> str:
    return f"bigint(unix_date(add_months({as_date(day)}, int({months}))))"


def select_unchecked(rows: DataFrame, *columns: str, **exprs: str) -> DataFrame:
    """Select expressions with ANSI mode disabled. They must not be able to overflow or divide by zero.

    Each ANSI check is a closure, and a loop with dozens of them has a long JIT warm-up. Skipping the checks
    is safe for arithmetic on calendar days, for example. Do not use this for sums or products of money.
    """
    with forced_settings(rows.sparkSession, {"spark.sql.ansi.enabled": "false"}):
        return rows.select(*columns, *named_exprs(**exprs))
