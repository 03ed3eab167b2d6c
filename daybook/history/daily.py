"""Schemas and builders for the published daily history tables."""

from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame

from daybook.functions.columns import named_exprs
from daybook.functions.days import midnight, select_unchecked
from daybook.functions.numbers import at_least_zero, cents_to_amount, safe_divide
from daybook.history import rules, runs
from daybook.history.calendar import Calendar
from daybook.history.timeline import (
    BYTES_PER_TASK,
    RUN_DATE_COLUMNS,
    RUN_RATING_EXPRS,
    Timeline,
)
from daybook.operators.layout import compiled_apart
from daybook.sources.cleaning import PUBLISHED_TERM_EXPRS
from daybook.storage.columnar import ColumnWriter, RunEncodedRows
from daybook.storage.files import (
    FAST_ZSTD,
    WriteStyle,
    dictionary_encoding_options,
    no_statistics_options,
)

_CENTIDAYS_BILLED = "reporting_day * 100 - included_centidays"

# Expressions for the published daily metrics that differ from the timeline's own columns.
DAILY_METRICS = {
    "reporting_date": midnight("day"),
    "amount": cents_to_amount("amount_cents"),
    "amount_excl_dp": cents_to_amount("instalment_cents"),
    "paid_total": cents_to_amount("paid_cents"),
    "paid_total_excl_dp": cents_to_amount("repaid_cents"),
    "amount_excl_dp_period": cents_to_amount("released_cents"),
    "reporting_day_excl_dp": f"IF({_CENTIDAYS_BILLED} >= 0, ({_CENTIDAYS_BILLED}) / 100D, NULL)",
    "amount_lin": cents_to_amount("used_cents"),
    "paid_total_lin": cents_to_amount("consumed_cents"),
    "credit_balance": cents_to_amount("credit_cents"),
    "last_disablement": f"IF(day = cut_off_day, {midnight('day')}, NULL)",
}

BASIC_COLUMNS = (
    "account_id",
    "reporting_date",
    *PUBLISHED_TERM_EXPRS,
    "reporting_day",
    "amount",
    "amount_excl_dp",
    "paid_total",
    "paid_total_excl_dp",
    "unlock_price_excl_dp",
    "nominal_term",
    "nominal_term_excl_dp",
    "account_age_in_days",
    "account_age_excl_dp_in_days",
    "cohort_month",
    "cohort_quarter",
    "cohort_year",
)
STATUS_COLUMNS = (
    "amount_excl_dp_period",
    "reporting_day_excl_dp",
    "amount_lin",
    "paid_total_lin",
    "last_disablement",
    "reporting_date_status",
    "days_disabled",
    "perc_paid",
    "usage_rate_last_180d",
    "account_segmentation",
    "portfolio_scope",
)

# Each run of the basic history stores the values for its first day.
_BASIC_RUN_EXPRS = {
    column: (PUBLISHED_TERM_EXPRS | DAILY_METRICS).get(column, column)
    for column in (*RUN_DATE_COLUMNS, *BASIC_COLUMNS)
    if column not in ("reporting_date", "reporting_day")
} | {
    "amount": cents_to_amount("start_amount_cents"),
    "amount_excl_dp": cents_to_amount("start_instalment_cents"),
}

# Each run of the full history also stores its credit, and its status and scope before and from `off_day` onward.
_FULL_RUN_EXPRS = {
    **_BASIC_RUN_EXPRS,
    **RUN_RATING_EXPRS,
    **{
        column: column
        for column in ("included_centidays", "opening_cents", "credited_cents")
    },
    **{column: column for column in ("prior_cut_off_day", "next_cut_off_day")},
    "charge_cents": "IF(start_day IS NULL, NULL, rate_cents)",
    "released_at_first": cents_to_amount(
        rules.released_credit("start_day", "start_instalment_cents")
    ),
    "released_later": cents_to_amount(rules.released_credit("start_day + 1", "0")),
    "perc_paid": rules.SHARE_REPAID,
    "status_on": rules.effective_status(
        rules.device_status("start_day", uses_credit="start_day < off_day")
    ),
    "status_off": rules.effective_status(
        rules.device_status("start_day", uses_credit="false")
    ),
    "scope_on": rules.in_scope("status_on"),
    "scope_off": rules.in_scope("status_off"),
}

_KEY_COLUMNS = ("account_id", "reporting_date")
_STRING_COLUMNS = ("reporting_date_status", "account_segmentation")

# Encoding dominates the cost of a history table. Numeric values mostly repeat from the previous day, which
# compression handles more cheaply than dictionary encoding, since the latter needs a lookup per value.
HISTORY_WRITE_CONFIG = WriteStyle(
    options={
        **FAST_ZSTD,
        **no_statistics_options({*BASIC_COLUMNS, *STATUS_COLUMNS} - {*_KEY_COLUMNS}),
        **dictionary_encoding_options(*_STRING_COLUMNS),
    },
    settings={"spark.sql.files.maxPartitionBytes": str(BYTES_PER_TASK)},
    by_column=ColumnWriter(
        dictionaries=_STRING_COLUMNS, statistics=_KEY_COLUMNS, level=2
    ),
)


def account_age(calendar: Calendar) -> str:
    """Return the account's reporting day at the end of the calendar, or null if it has no days in the calendar."""
    return f"IF(first_day IS NULL, NULL, {calendar.last_day} - day_one + 1)"


def published(days: DataFrame, *columns: str, **extra_exprs: str) -> DataFrame:
    """Select published columns by name from daily timeline rows; `extra_exprs` adds column definitions."""
    column_exprs = {**PUBLISHED_TERM_EXPRS, **DAILY_METRICS, **extra_exprs}
    return days.select(
        *named_exprs(**{column: column_exprs.get(column, column) for column in columns})
    )


def basic_history(
    timeline: Timeline, in_runs: bool = False
) -> DataFrame | RunEncodedRows:
    """Build one row per account per day, with contract terms, payments, age and cohorts.

    With `in_runs`, return run-encoded rows, which are much cheaper to write but cannot be used for anything else.
    """
    timeline = _with_account_metrics(timeline)
    history_df = _select_history_columns(timeline.days(), BASIC_COLUMNS)
    if not in_runs:
        return history_df
    return RunEncodedRows(
        history_df,
        select_unchecked(timeline.runs(), **_BASIC_RUN_EXPRS),
        partial(runs.basic_days, BASIC_COLUMNS),
    )


def full_history(
    timeline: Timeline, in_runs: bool = False, without: Collection[str] = ()
) -> DataFrame | RunEncodedRows:
    """Build the basic history plus daily usage, status, delinquency, share repaid, usage rate and segment."""
    timeline = _with_account_metrics(timeline)
    columns = tuple(
        column for column in (*BASIC_COLUMNS, *STATUS_COLUMNS) if column not in without
    )
    history_df = _select_history_columns(timeline.rows(), columns)
    if not in_runs:
        return history_df
    return RunEncodedRows(
        history_df,
        select_unchecked(timeline.per_status().runs(), **_FULL_RUN_EXPRS),
        partial(runs.full_days, columns),
    )


def _select_history_columns(days: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    column_exprs = PUBLISHED_TERM_EXPRS | DAILY_METRICS
    return select_unchecked(
        days, **{column: column_exprs.get(column, column) for column in columns}
    )


def _with_account_metrics(timeline: Timeline) -> Timeline:
    """Add account metrics once per interval. If fused with the daily expansion, they would be recomputed per day."""
    intervals = timeline.stretches.select(
        "*", *named_exprs(**account_metric_exprs(account_age(timeline.calendar)))
    )
    return Timeline(compiled_apart(intervals), timeline.calendar)


def account_metric_exprs(age: str) -> dict[str, str]:
    """Return expressions for the published metrics that are constant across days for an account of the given age."""
    billed_term = safe_divide(rules.FINANCED_CENTS, "rate_cents")
    billed_age = at_least_zero(f"({age}) * 100 - included_centidays")
    return {
        "unlock_price_excl_dp": cents_to_amount(rules.FINANCED_CENTS),
        "nominal_term": f"{billed_term} + included_centidays / 100D",
        "nominal_term_excl_dp": billed_term,
        "account_age_in_days": age,
        "account_age_excl_dp_in_days": f"{billed_age} / 100D",
        **{
            f"cohort_{period}": rules.cohort_start(period)
            for period in ("month", "quarter", "year")
        },
    }
