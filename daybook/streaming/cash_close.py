"""Daily cash close: finalize each day's totals once and record late arrivals separately."""

from pyspark.sql import DataFrame

from daybook.functions.columns import named_exprs
from daybook.functions.days import MICROS_PER_HOUR, midnight, utc_day
from daybook.functions.numbers import sum_cents_as_amount
from daybook.sources.cleaning import PAYMENTS
from daybook.sources.portfolio import UNKNOWN
from daybook.storage.scratch import kept
from daybook.storage.tables import Warehouse
from daybook.streaming.consumer import Consumer

# Hours from the start of a day (midnight UTC) until it closes.
CLOSE_AFTER_HOURS = 96

_KEY_COLUMNS = ("payment_day", "channel")
_CLOSE_TIME_EXPR = f"timestamp_micros(unix_micros(payment_day) + {CLOSE_AFTER_HOURS * MICROS_PER_HOUR})"
_END_OF_STREAM = 2**62


class DailyCashClose(Consumer):
    """Publishes each day's on-time totals per channel once the latest arrival reaches the day's close time.

    Progress is tracked by `received_at`, so records must arrive in that order. An out-of-order record
    for a day that is already published is recorded as late, so published totals never change.
    """

    name = "running_cash_days"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.closed = warehouse.table("closed_cash_days")
        self.late = warehouse.table("late_cash")

    def prepare(self, raw_payments: DataFrame) -> DataFrame:
        return PAYMENTS.typed(raw_payments).select(
            "payment_id",
            "account_id",
            "amount_cents",
            "received_at",
            *named_exprs(
                payment_day=midnight(utc_day("paid_at")),
                channel=f"coalesce(channel, '{UNKNOWN}')",
            ),
        )

    def store(self, rows: DataFrame, batch: int) -> None:
        if self.closed.has_batch(_END_OF_STREAM):
            raise RuntimeError("the stream was ended, and all of its days are closed")
        previous_max_arrival = self._clock()
        with kept(rows.where("payment_day IS NOT NULL")) as dated_payments:
            is_late = (
                f"greatest(received_at, {previous_max_arrival}) >= {_CLOSE_TIME_EXPR}"
            )
            self.late.append(dated_payments.where(is_late), batch=batch)
            on_time_columns = named_exprs(
                payments=f"IF({is_late}, 0L, 1L)",
                cents=f"IF({is_late}, 0, amount_cents)",
            )
            cash = dated_payments.select(
                *_KEY_COLUMNS, *on_time_columns, *named_exprs(clock="received_at")
            )
            if self.table.exists():
                cash = cash.unionByName(self.table.read())
            totals = cash.groupBy(*_KEY_COLUMNS).agg(
                *named_exprs(
                    payments="sum(payments)", cents="sum(cents)", clock="max(clock)"
                )
            )
            with kept(totals):
                self._publish(
                    totals.where(
                        f"{_CLOSE_TIME_EXPR} <= {_latest_arrival_sql(totals)}"
                    ),
                    previous_max_arrival,
                    batch,
                )
                self.table.replace(totals, batch=batch)

    def end(self) -> None:
        """Close all remaining open days at the end of the stream."""
        self._publish(self.table.read(), self._clock(), _END_OF_STREAM)

    def result(self) -> DataFrame:
        late_payments = self.late.read().select(
            *_KEY_COLUMNS, *named_exprs(late_payments="1L", late_cents="amount_cents")
        )
        return (
            self.closed.read()
            .unionByName(late_payments, allowMissingColumns=True)
            .groupBy(*_KEY_COLUMNS)
            .agg(
                *named_exprs(
                    payments="coalesce(sum(payments), 0)",
                    amount=sum_cents_as_amount("cents"),
                    late_payments="count(late_payments)",
                    late_amount=sum_cents_as_amount("late_cents"),
                )
            )
        )

    def _publish(
        self, totals: DataFrame, previous_max_arrival: str, batch: int
    ) -> None:
        unpublished = totals.where(
            f"payments > 0 AND ({_CLOSE_TIME_EXPR} <= {previous_max_arrival}) IS NOT TRUE"
        )
        self.closed.append(unpublished.drop("clock"), batch=batch)

    def _clock(self) -> str:
        return _latest_arrival_sql(self.table.read()) if self.table.exists() else "NULL"


def _latest_arrival_sql(totals: DataFrame) -> str:
    """Return the latest arrival timestamp as a SQL literal."""
    micros = totals.selectExpr("unix_micros(max(clock))").collect()[0][0]
    return "NULL" if micros is None else f"timestamp_micros({micros}L)"
