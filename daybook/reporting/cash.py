"""Cash collection reports.

Payments are pre-aggregated by account and day before joining, which reduces skew from bulk accounts.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from daybook.functions.columns import named_exprs, sql_string_list
from daybook.functions.days import midnight, period_start, utc_day
from daybook.functions.numbers import cents_to_amount, safe_divide, sum_cents_as_amount
from daybook.history import rules
from daybook.history.calendar import Calendar
from daybook.history.states import states_on
from daybook.history.stretches import daily_payments
from daybook.history.timeline import Timeline
from daybook.operators import spans
from daybook.operators.skew import salted_join
from daybook.sources.portfolio import UNKNOWN
from daybook.sources.schemas import LOSS_STATUSES

PAYER_WINDOW_DAYS = 30


def reconcile_payments(accounts: DataFrame, payments: DataFrame) -> DataFrame:
    """Aggregate payments by month and outcome: counted in the daily history, or the reason for exclusion."""
    known_accounts = accounts.select(
        "account_id",
        *named_exprs(is_known="true", day_one=rules.CONTRACT_DAYS["day_one"]),
    )
    outcome = """CASE
        WHEN day IS NULL THEN 'undated'
        WHEN is_known IS NULL THEN 'unknown_account'
        WHEN day >= day_one THEN 'counted'
        ELSE 'outside_history'
    END"""
    return (
        daily_payments(payments)
        .join(known_accounts, "account_id", "left")
        .groupBy(*named_exprs(payment_month=period_start("day - 1"), outcome=outcome))
        .agg(
            *named_exprs(
                payments="sum(payments)", amount=sum_cents_as_amount("amount_cents")
            )
        )
    )


def compute_collection_rates(account_days: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compare instalments collected and consumed with those due, per payment month and group."""
    is_billable = "day >= billing_day AND paid_cents < price_cents"
    due, consumed = (
        f"coalesce(sum(IF({is_billable}, {column}, 0)), 0)"
        for column in ("rate_cents", "used_cents")
    )
    dated_rows = account_days.where("day IS NOT NULL")
    return dated_rows.groupBy(
        *named_exprs(payment_month=period_start("day - 1")), *by
    ).agg(
        *named_exprs(
            billable_days=f"count_if({is_billable})",
            due=cents_to_amount(due),
            consumed=cents_to_amount(consumed),
            collected=sum_cents_as_amount("instalment_cents"),
            collection_rate=safe_divide("sum(instalment_cents)", due),
            consumption_rate=safe_divide(consumed, due),
        )
    )


def aggregate_cash_by_state(timeline: Timeline, payments: DataFrame) -> DataFrame:
    """Aggregate incoming payments by month, channel and account state at the start of the payment day.

    A payment's reporting day starts a new timeline interval, so the payment day is always an interval's last day.
    """
    incoming_payments = (
        payments.where("paid_at IS NOT NULL AND amount_cents > 0")
        .groupBy(
            "account_id",
            *named_exprs(
                day=utc_day("paid_at"), channel=f"coalesce(channel, '{UNKNOWN}')"
            ),
        )
        .agg(*named_exprs(payments="count(*)", cents="sum(amount_cents)"))
    )
    states = states_on(timeline, spans.on_day("to_day")).select(
        "account_id", "day", "state"
    )
    return (
        incoming_payments.join(states, ["account_id", "day"], "left")
        .groupBy(
            *named_exprs(
                payment_month=period_start("day"),
                channel="channel",
                state="coalesce(state, 'NONE')",
            )
        )
        .agg(
            *named_exprs(
                payments="sum(payments)",
                accounts="count(DISTINCT account_id)",
                amount=sum_cents_as_amount("cents"),
            )
        )
    )


def compute_recoveries(
    accounts: DataFrame,
    payments: DataFrame,
    write_offs: DataFrame,
    repossessions: DataFrame,
    bulk_accounts: list[int],
) -> DataFrame:
    """Compute the written-off balance and recoveries from later payments and resales, per write-off month."""
    losses = (
        write_offs.where(
            f"write_off_status IN ({sql_string_list(LOSS_STATUSES)}) AND changed_at IS NOT NULL"
        )
        .groupBy("account_id")
        .agg(*named_exprs(lost_at="min(changed_at)"))
    )
    receipts = payments.select("payment_id", "account_id", "paid_at", "amount_cents")
    payment_totals = (
        salted_join(receipts, losses, "account_id", bulk_accounts)
        .groupBy("account_id")
        .agg(
            *named_exprs(
                before_cents="sum(IF(paid_at < lost_at, amount_cents, 0))",
                after_cents="sum(IF(paid_at >= lost_at, amount_cents, 0))",
            )
        )
    )
    resale_totals = repossessions.groupBy("account_id").agg(
        *named_exprs(resale_cents="sum(resale_cents)")
    )
    written_off_cents = "greatest(price_cents - coalesce(before_cents, 0), 0)"
    return (
        losses.join(accounts, "account_id")
        .join(payment_totals, "account_id", "left")
        .join(resale_totals, "account_id", "left")
        .groupBy(*named_exprs(write_off_month=period_start(utc_day("lost_at"))))
        .agg(
            *named_exprs(
                accounts="count(*)",
                written_off_amount=sum_cents_as_amount(written_off_cents),
                cash_recovered=sum_cents_as_amount("after_cents"),
                resale_recovered=sum_cents_as_amount("resale_cents"),
                recovery_rate=safe_divide(
                    "sum(coalesce(after_cents, 0) + coalesce(resale_cents, 0))",
                    f"sum({written_off_cents})",
                ),
            )
        )
    )


def count_rolling_payers(
    daily_totals: DataFrame,
    calendar: Calendar,
    by: str,
    window_days: int = PAYER_WINDOW_DAYS,
) -> DataFrame:
    """Count payments and distinct paying accounts over a trailing window, per day and group.

    `daily_totals` holds payments per account and reporting day. Each row adds 1 to the account count and
    subtracts 1 when its window expires or the account pays again, whichever comes first. A running sum of
    these deltas gives an exact distinct count and is cheaper than merging one sketch per day in the window.
    """
    next_payment = "lead(day) OVER (PARTITION BY account_id ORDER BY day)"
    deltas = f"""inline(array(
        struct(day AS from_day, payments, 1 AS accounts),
        struct(day + {window_days} AS from_day, -payments AS payments, 0 AS accounts),
        struct(least(next_payment, day + {window_days}) AS from_day, 0L AS payments, -1 AS accounts)
    ))"""
    group_window = f"PARTITION BY {by} ORDER BY from_day"
    return (
        daily_totals.select("*", *named_exprs(next_payment=next_payment))
        .selectExpr(by, deltas)
        .groupBy(by, "from_day")
        .agg(*named_exprs(payments="sum(payments)", accounts="sum(accounts)"))
        .select(
            by,
            "from_day",
            *named_exprs(
                to_day=f"lead(from_day) OVER ({group_window}) - 1",
                payments=f"sum(payments) OVER ({group_window})",
                paying_accounts=f"sum(accounts) OVER ({group_window})",
            ),
        )
        .where("payments > 0")
        .transform(spans.between(calendar.first_day, calendar.last_day))
        .select(
            *named_exprs(reporting_date=midnight("day")),
            by,
            "payments",
            "paying_accounts",
        )
    )
