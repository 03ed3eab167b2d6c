"""Ingestion of raw payment records into a typed table."""

from pyspark.sql import DataFrame

from daybook.functions.columns import named_exprs
from daybook.sources.cleaning import PAYMENTS, PUBLISHED_PAYMENT_EXPRS
from daybook.storage.parts import by_id
from daybook.storage.scratch import kept
from daybook.streaming.consumer import Consumer

_RECORD_COLUMNS = ("payment_id", "account_id", *PAYMENTS.values)


class PaymentIntake(Consumer):
    """Appends each version of a payment once, deduplicating across all history, and quarantines malformed rows.

    The target table is the only state. Each batch is compared only with the payment ID ranges that it touches.
    """

    name = "landed_payments"
    part = by_id("coalesce(payment_id, 0)")

    def prepare(self, raw_payments: DataFrame) -> DataFrame:
        return raw_payments

    def store(self, rows: DataFrame, batch: int) -> None:
        self.warehouse.quarantine(self.name).append(
            PAYMENTS.unreadable(rows), batch=batch
        )
        with kept(PAYMENTS.typed(rows).select(*_RECORD_COLUMNS).distinct()) as records:
            self.table.append(self.table.unseen(records), batch=batch)

    def result(self) -> DataFrame:
        return self.table.read().select(
            "payment_id", "account_id", *named_exprs(**PUBLISHED_PAYMENT_EXPRS)
        )
