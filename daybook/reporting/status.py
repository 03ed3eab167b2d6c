"""Daily delinquency reports."""

from pyspark.sql import DataFrame

from daybook.functions.columns import named_exprs, sql_string_list
from daybook.functions.days import midnight, period_start
from daybook.functions.numbers import cents_to_amount, sum_cents_as_amount
from daybook.history.calendar import Calendar
from daybook.history.states import LATE_STATES, state_spans, states_on
from daybook.history.timeline import Timeline
from daybook.operators import spans
from daybook.operators.credit import daily_credit_exprs
from daybook.operators.quantiles import compute_exact_percentiles


def aggregate_daily_status(timeline: Timeline) -> DataFrame:
    """Aggregate account counts, balances and collections by day and state."""
    credit_cols = ("start_day", "opening_cents", "credited_cents", "rate_cents")
    state_cols = ("state", "previous_state", "outstanding_cents", "amount_cents")
    return (
        state_spans(timeline)
        .select(
            *state_cols, *credit_cols, *named_exprs(from_day="day", to_day="last_day")
        )
        .transform(spans.every_day)
        .select("*", *named_exprs(**daily_credit_exprs()))
        .groupBy(*named_exprs(reporting_date=midnight("day")), "state")
        .agg(
            *named_exprs(
                accounts="count(*)",
                entered_accounts="count_if(day = from_day AND NOT previous_state <=> state)",
                outstanding=sum_cents_as_amount("outstanding_cents"),
                collected=sum_cents_as_amount("IF(day = from_day, amount_cents, 0)"),
                consumed=sum_cents_as_amount("used_cents"),
            )
        )
    )


def build_status_periods(timeline: Timeline) -> DataFrame:
    """Collapse each account's history into periods of unchanged state.

    Only rows where the state changes are kept. Each period's duration and collected amount are then
    computed as differences between consecutive state changes.
    """
    account_window = "PARTITION BY account_id ORDER BY day"
    total_paid = f"last(paid_cents) OVER ({account_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    next_start = (
        f"lead(day, 1, {timeline.calendar.last_day + 1}) OVER ({account_window})"
    )
    return (
        state_spans(timeline)
        .select(
            "*",
            *named_exprs(
                paid_before="paid_cents - amount_cents", paid_in_all=total_paid
            ),
        )
        .where("NOT previous_state <=> state")
        .select(
            "account_id",
            *named_exprs(
                start_date=midnight("day"), end_date=midnight(f"{next_start} - 1")
            ),
            "state",
            *named_exprs(
                days=f"{next_start} - day",
                collected=cents_to_amount(
                    f"coalesce(lead(paid_before) OVER ({account_window}), paid_in_all) - paid_before"
                ),
                next_state=f"lead(state) OVER ({account_window})",
            ),
        )
    )


def compute_lateness_quantiles(timeline: Timeline) -> DataFrame:
    """Compute quantiles of days late across disabled account-days, per calendar month and segment."""
    disabled_days = (
        timeline.rows(spans.between("off_day", "to_day"))
        .where("reporting_date_status <=> 'DISABLED' AND days_disabled IS NOT NULL")
        .select(
            "account_segmentation",
            "days_disabled",
            *named_exprs(calendar_month=period_start("day")),
        )
    )
    return compute_exact_percentiles(
        disabled_days,
        ["calendar_month", "account_segmentation"],
        "days_disabled",
        {"p50_days": 50, "p90_days": 90, "p99_days": 99, "max_days": 100},
        account_days="true",
    )


def forecast_cut_offs(
    accounts: DataFrame,
    daily_totals: DataFrame,
    calendar: Calendar,
    write_offs: DataFrame,
    days_ahead: int,
) -> DataFrame:
    """Return accounts that will be cut off within `days_ahead` days of the calendar's end unless they pay again.

    The timeline is extended over the forecast horizon, which covers both exhausted credit and an expired
    down payment period. Accounts that are paid off or have a recorded write-off status are excluded.
    """
    extended_timeline = Timeline.build(
        accounts,
        daily_totals,
        Calendar(calendar.first_day, calendar.last_day + days_ahead),
        write_offs,
    )
    return (
        states_on(extended_timeline, spans.between(calendar.last_day, "to_day"))
        .select(
            "*",
            *named_exprs(
                previous_state="lag(state) OVER (PARTITION BY account_id ORDER BY day)"
            ),
        )
        .where(
            f"previous_state = 'CURRENT' AND state IN ({sql_string_list(LATE_STATES)})"
        )
        .select(
            "account_id",
            "branch_id",
            *named_exprs(
                cut_off_date=midnight("day"),
                days_left=f"day - {calendar.last_day}",
                daily_rate=cents_to_amount("rate_cents"),
                outstanding=cents_to_amount("outstanding_cents"),
            ),
        )
    )
