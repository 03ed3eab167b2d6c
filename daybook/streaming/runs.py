"""Sessionization of payments into runs of regular activity."""

from pyspark.sql import DataFrame

from daybook.functions.columns import named_exprs
from daybook.functions.days import MICROS_PER_HOUR
from daybook.functions.numbers import floor_div, cents_to_amount
from daybook.sources.cleaning import PAYMENTS
from daybook.streaming.consumer import Consumer

# A run ends when the gap between payments exceeds this.
MAX_GAP_HOURS = 720

_MAX_GAP_MICROS = MAX_GAP_HOURS * MICROS_PER_HOUR


class PaymentRuns(Consumer):
    """Sessionizes each account's payments into runs, which a late payment may extend or merge at any time.

    Payments are bucketed into periods as long as the maximum gap, so an account's payments in one period always
    belong to the same run. State is one row per account and period, and periods are merged into runs on read.
    A session window would instead send all payments for a high-volume account to a single task.
    """

    name = "payment_periods"
    part = "period"

    def prepare(self, raw_payments: DataFrame) -> DataFrame:
        return (
            PAYMENTS.typed(raw_payments)
            .where(
                "account_id IS NOT NULL AND paid_at IS NOT NULL AND amount_cents > 0"
            )
            .select(
                "account_id",
                "amount_cents",
                *named_exprs(micros="unix_micros(paid_at)"),
            )
            .groupBy(
                "account_id",
                *named_exprs(period=floor_div("micros", str(_MAX_GAP_MICROS))),
            )
            .agg(
                *named_exprs(
                    first="min(micros)",
                    last="max(micros)",
                    payments="count(*)",
                    cents="sum(amount_cents)",
                )
            )
        )

    def store(self, rows: DataFrame, batch: int) -> None:
        self.table.upsert(rows, ["account_id", "period"], batch=batch)

    def result(self) -> DataFrame:
        window_spec = "PARTITION BY account_id ORDER BY period"
        return (
            self.table.read()
            .select(
                "*", *named_exprs(silence=f"first - lag(last) OVER ({window_spec})")
            )
            .select(
                "*",
                *named_exprs(
                    run=f"count_if(silence > {_MAX_GAP_MICROS}) OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"
                ),
            )
            .groupBy("account_id", "run")
            .agg(
                *named_exprs(
                    first_payment_at="timestamp_micros(min(first))",
                    last_payment_at="timestamp_micros(max(last))",
                    payments="sum(payments)",
                    amount=cents_to_amount("sum(cents)"),
                )
            )
            .drop("run")
        )
