"""Payment linearization: daily credit usage as rows, as arrays, or at amended rates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.columns import named_exprs
from daybook.functions.days import as_date, effective_day
from daybook.functions.numbers import cents_to_amount
from daybook.functions.spreading import FUNCTION_NAME, register_spreading
from daybook.history.calendar import Calendar
from daybook.history.daily import published
from daybook.history.stretches import build_payment_intervals
from daybook.history.timeline import Timeline
from daybook.operators import spans
from daybook.operators.credit import daily_credit_exprs, with_opening_credit

_USAGE_COLUMNS = ("amount_lin", "paid_total_lin", "credit_balance")


def compute_daily_usage(timeline: Timeline) -> DataFrame:
    """Return the credit released, used and remaining for each account and day."""
    return published(
        timeline.days(),
        "account_id",
        "reporting_date",
        "reporting_day",
        "amount_excl_dp_period",
        *_USAGE_COLUMNS,
    )


def compute_usage_arrays(timeline: Timeline) -> DataFrame:
    """Return one row per account with daily values as arrays, whose size is bounded by the calendar length."""
    register_spreading(timeline.stretches.sparkSession)
    first_day = timeline.calendar.first_day
    last_day = timeline.calendar.last_day
    all_dates = (
        f"CAST(sequence({as_date(first_day)}, {as_date(last_day)}) AS ARRAY<STRING>)"
    )
    num_days = f"int({last_day} - first_day + 1)"
    interval_struct = f"struct(day, int(days) AS days, {cents_to_amount('coalesce(released_cents, 0)')} AS amount)"
    zero_padded_amounts = (
        "concat(array(stretch.amount), array_repeat(0D, stretch.days - 1))"
    )
    return (
        timeline.days(spans.on_day("start_day"))
        .groupBy("account_id", "first_day", "rate_cents")
        .agg(*named_exprs(stretches=f"sort_array(collect_list({interval_struct}))"))
        .select(
            "account_id",
            *named_exprs(
                reporting_dates=f"slice({all_dates}, int(first_day - {first_day} + 1), {num_days})",
                payment_amounts=f"flatten(transform(stretches, stretch -> {zero_padded_amounts}))",
                daily_rates=f"array_repeat({cents_to_amount('rate_cents')}, {num_days})",
            ),
        )
        .select(
            "*",
            *named_exprs(
                payment_amount_lin_excl_dp=f"{FUNCTION_NAME}(payment_amounts, daily_rates)"
            ),
        )
    )


def compute_usage_at_amended_rates(
    accounts: DataFrame,
    daily_payments: DataFrame,
    calendar: Calendar,
    amendments: DataFrame,
) -> DataFrame:
    """Compute daily credit usage at the rate of the latest amendment in effect at the start of each day."""
    rate_changes = (
        amendments.where("NOT is_deleted AND rate_cents IS NOT NULL")
        .groupBy(
            "account_id",
            *named_exprs(
                day=f"greatest({effective_day('changed_at')}, {calendar.first_day})"
            ),
        )
        .agg(*named_exprs(rate="max_by(rate_cents, struct(changed_at, amendment_id))"))
        .where(f"day <= {calendar.last_day}")
    )
    rate_schedules = rate_changes.groupBy("account_id").agg(
        *named_exprs(schedule="collect_list(struct(day, rate))")
    )
    effective_rate = "coalesce(array_max(filter(schedule, change -> change.day <= start_day)).rate, rate_cents)"
    daily_usage = (
        build_payment_intervals(accounts, daily_payments, calendar, breaks=rate_changes)
        .join(rate_schedules, "account_id", "left")
        .withColumn("rate_cents", F.expr(effective_rate))
        .transform(with_opening_credit)
        .select("*", *named_exprs(from_day="start_day", to_day="end_day"))
        .transform(spans.between("start_day", "end_day"))
        .select("*", *named_exprs(**daily_credit_exprs()))
    )
    return published(
        daily_usage, "account_id", "reporting_date", "daily_rate", *_USAGE_COLUMNS
    )
