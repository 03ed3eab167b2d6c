"""Nightly incremental updates to the daily account history."""

from pyspark.sql import DataFrame

from daybook.functions.columns import sql_list, named_exprs, sql_string_list
from daybook.functions.days import utc_day
from daybook.history import rules, stretches, usage
from daybook.history.calendar import Calendar
from daybook.history.daily import (
    BASIC_COLUMNS,
    HISTORY_WRITE_CONFIG,
    STATUS_COLUMNS,
    account_metric_exprs,
    full_history,
    published,
)
from daybook.history.timeline import Timeline
from daybook.operators import spans
from daybook.operators.credit import credit_usage_exprs
from daybook.storage.tables import Warehouse

# Account age changes daily on every historical row, so it is computed at read time. All other columns are stored.
_AGE_COLUMNS = ("account_age_in_days", "account_age_excl_dp_in_days")

# Columns that the nightly job reports for newly appended days.
REPORTED_COLUMNS = (
    "account_id",
    "reporting_date",
    "reporting_date_status",
    "reporting_day",
    "amount",
    "paid_total",
    "amount_lin",
    "paid_total_lin",
    "days_disabled",
    "perc_paid",
    "usage_rate_last_180d",
    "account_segmentation",
    "portfolio_scope",
)

# State carried forward between nightly runs.
_STATE_COLUMNS = (
    "paid_cents",
    "repaid_cents",
    "credited_cents",
    "credit_cents",
    "used_cents",
    "cut_off_day",
    "use_marks",
)


class NightlyHistory:
    """Maintain an append-only history table and a state table with one row per account.

    Each run makes one pass over the accounts, regardless of history length. Both tables use the day as
    their batch ID, so writes are idempotent and interrupted or completed runs are safe to retry.
    """

    def __init__(self, warehouse: Warehouse):
        self.history = warehouse.table("daily_history").styled(HISTORY_WRITE_CONFIG)
        self.carry = warehouse.table("daily_history_carry")

    def start(self, timeline: Timeline) -> None:
        """Backfill the history through the timeline's last day, unless that day is already stored."""
        last_day = timeline.calendar.last_day
        self.carry.replace(_get_closing_state(timeline), batch=last_day)
        dated_timeline = timeline.where("start_day IS NOT NULL")
        self.history.replace(
            full_history(dated_timeline, in_runs=True, without=_AGE_COLUMNS),
            batch=last_day,
        )

    def add_day(
        self,
        day: int,
        accounts: DataFrame,
        daily_payments: DataFrame,
        write_offs: DataFrame,
    ) -> None:
        """Append the next reporting day, reading only that day's rows from `daily_payments`."""
        last_day = self.history.last_batch()
        if last_day is None or day > last_day + 1:
            raise ValueError(
                f"day {day} does not follow the stored history, which ends on day {last_day}"
            )
        if day <= last_day:
            return
        self.carry.replace(
            _advance_one_day(
                day, accounts, self.carry.read(), daily_payments, write_offs
            ),
            batch=day,
        )
        self.history.append(_history_rows(self.carry.read()), batch=day)

    def read(self) -> DataFrame:
        """Return the dated rows of the full history, including the computed account age columns."""
        metric_exprs = account_metric_exprs(
            age=f"reporting_day + {self.history.last_batch()} - {utc_day('reporting_date')}"
        )
        age_exprs = named_exprs(
            included_centidays="bigint(rint(down_payment_days_included * 100))",
            **{name: metric_exprs[name] for name in _AGE_COLUMNS},
        )
        return (
            self.history.read()
            .select("*", *age_exprs)
            .select(*BASIC_COLUMNS, *STATUS_COLUMNS)
        )


def _get_closing_state(timeline: Timeline) -> DataFrame:
    return timeline.days(spans.on_day(timeline.calendar.last_day)).select(
        "account_id", *_STATE_COLUMNS
    )


def _advance_one_day(
    day: int,
    accounts: DataFrame,
    state_df: DataFrame,
    daily_payments: DataFrame,
    write_offs: DataFrame,
) -> DataFrame:
    """Compute the next daily state for every account registered by `day`. New accounts start with empty state."""
    previous_state = state_df.select(
        "account_id", *named_exprs(before=f"struct({sql_list(_STATE_COLUMNS)})")
    )
    current_payments = daily_payments.where(f"day = {day}").select(
        "account_id", *named_exprs(received="struct(*)")
    )
    is_cut_off = "paid_cents < price_cents AND used_cents = 0 AND before.used_cents > 0"
    is_in_use = f"device_status IN ({sql_string_list(rules.IN_USE_STATUSES)})"
    trailing_flags = usage.trailing_usage_flags(
        "before.use_marks", usage.PRECEDING_ROWS, through="length(before.use_marks)"
    )
    return (
        stretches.with_contract_days(accounts, Calendar(day, day))
        .where("first_day IS NOT NULL")
        .join(previous_state, "account_id", "left")
        .join(current_payments, "account_id", "left")
        .transform(
            stretches.with_statuses,
            stretches.write_offs_by_effective_day(write_offs),
            str(day),
        )
        .select(
            *accounts.columns,
            "statuses",
            *named_exprs(
                day=f"{day}L",
                reporting_day="day - day_one + 1",
                amount_cents="coalesce(received.amount_cents, 0)",
                instalment_cents="coalesce(received.instalment_cents, 0)",
                paid_cents="coalesce(before.paid_cents, 0) + amount_cents",
                repaid_cents="coalesce(before.repaid_cents, 0) + instalment_cents",
                released_cents=rules.released_credit("day", "instalment_cents"),
                top_up_cents="greatest(released_cents, 0)",
                credited_cents="coalesce(before.credited_cents, 0) + top_up_cents",
                **credit_usage_exprs(
                    available="coalesce(before.credit_cents, 0) + top_up_cents"
                ),
                cut_off_day=f"IF({is_cut_off}, day, before.cut_off_day)",
                **rules.daily_status_exprs(uses_credit="used_cents > 0"),
                use_marks=f"coalesce({trailing_flags}, X'') || binary(IF({is_in_use}, marks_if_on, marks_if_off))",
            ),
        )
    )


def _history_rows(state_df: DataFrame) -> DataFrame:
    history_df = state_df.selectExpr(
        "*", "posexplode(statuses) AS (place, write_off_status)"
    ).select(
        "*",
        *named_exprs(
            mark="length(use_marks) - size(statuses) + place + 1",
            **rules.rating(usage.usage_rate("use_marks", through="mark")),
        ),
    )
    return published(
        history_df,
        *BASIC_COLUMNS,
        *STATUS_COLUMNS,
        **account_metric_exprs(age="reporting_day"),
    ).drop(*_AGE_COLUMNS)
