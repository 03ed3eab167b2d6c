"""Selectors that expand date spans into daily rows.

A span is a row with `from_day` and `to_day`, both inclusive. A `DaySelector` is a function that expands
spans into one row per selected day, in a `day` column. Days are generated in the task that holds
the span, which avoids a calendar join and a shuffle.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from daybook.functions.columns import sql_list, named_exprs
from daybook.functions.days import as_date, months_later

DaySelector = Callable[[DataFrame], DataFrame]


def every_day(spans: DataFrame) -> DataFrame:
    """Explode each span into one row per day. A span with null bounds yields one row with a null day."""
    return spans.select(
        "*", *named_exprs(day="explode_outer(sequence(from_day, to_day, 1L))")
    )


def month_starts(spans: DataFrame) -> DataFrame:
    """Select the days in each span that fall on the first of a month."""
    return (
        spans.select(
            "*",
            *named_exprs(_first=f"unix_date(last_day({as_date('from_day - 1')})) + 1"),
        )
        .select(
            "*",
            *named_exprs(
                _months=f"explode({_safe_sequence_sql('0', 'floor((to_day - _first) / 28)')})"
            ),
        )
        .transform(on_day(months_later("_first", "_months")))
        .drop("_first", "_months")
    )


def on_day(day: str | int) -> DaySelector:
    """Return a selector for one day, given as a day number or a SQL expression over the span's columns."""
    return lambda spans: spans.select("*", *named_exprs(day=f"bigint({day})")).where(
        "from_day <= day AND day <= to_day"
    )


def on_days(*day_exprs: str) -> DaySelector:
    """Return a selector for the distinct days given by SQL expressions over the span's columns."""
    candidates = f"array_distinct(array({sql_list(day_exprs)}))"
    return lambda spans: spans.select(
        "*", *named_exprs(day=f"explode({candidates})")
    ).where("from_day <= day AND day <= to_day")


def between(start: str | int, end: str | int) -> DaySelector:
    """Return a selector for the days from `start` to `end` inclusive, each a day number or a SQL expression."""
    days = _safe_sequence_sql(f"greatest(from_day, {start})", f"least(to_day, {end})")
    return lambda spans: spans.where("from_day <= to_day").select(
        "*", *named_exprs(day=f"explode({days})")
    )


def every_n_days(step: int, anchor: str) -> DaySelector:
    """Return a selector for the days whose offset from `anchor` is a multiple of `step`."""
    days = _safe_sequence_sql(
        f"from_day + pmod({anchor} - from_day, {step})", "to_day", step
    )
    return lambda spans: spans.select("*", *named_exprs(day=f"explode({days})"))


def around_period_boundaries(period: str, anchor: str, also: str) -> DaySelector:
    """Return a selector for the day nearest each period boundary and the following day.

    Boundaries fall at multiples of `period` days from `anchor`; both may be fractional. Regardless of
    floating-point rounding, one of the two candidates is the first day at or after the boundary, so callers
    can apply an exact filter. All days are selected if the period is under three days or the span contains
    the day `also`. No day is duplicated.
    """
    effective_period = (
        f"IF({period} < 3 OR {also} BETWEEN from_day AND to_day, 2D, {period})"
    )
    candidate_indices = _safe_sequence_sql(
        "2 * floor((from_day - _anchor) / _period)",
        "2 * floor((to_day + 1 - _anchor) / _period) + 1",
    )
    return lambda spans: (
        spans.select(
            "*", *named_exprs(_anchor=f"double({anchor})", _period=effective_period)
        )
        .select("*", *named_exprs(_turn=f"explode({candidate_indices})"))
        .transform(
            on_day(
                "floor(_anchor + shiftright(_turn, 1) * _period + 0.5D) + (_turn & 1)"
            )
        )
        .drop("_anchor", "_period", "_turn")
    )


def _safe_sequence_sql(start: str, end: str, step: int = 1) -> str:
    """Return SQL for a `sequence` that is null (exploding to no rows) on an empty range, where Spark would fail."""
    return f"IF({start} <= {end}, sequence({start}, {end}, {step}), NULL)"
