"""Alerts for payments made after a loss was booked on the account."""

from math import ceil

from pyspark.sql import DataFrame

from daybook.functions.columns import named_exprs, sql_string_list
from daybook.functions.days import MICROS_PER_DAY, utc_day
from daybook.functions.numbers import cents_to_amount
from daybook.operators.skew import find_hot_keys, salted_join
from daybook.sources.cleaning import PAYMENTS, WRITE_OFFS
from daybook.sources.schemas import LOSS_STATUSES
from daybook.storage.parts import DAYS_PER_PART, PartedTable, by_day
from daybook.storage.scratch import temporary_folder, staged
from daybook.storage.tables import Warehouse
from daybook.streaming.consumer import Consumer

ALERT_WINDOW_DAYS = 180

_PAYMENT_COLUMNS = ("payment_id", "account_id", "paid_at", "amount_cents")
_BOOKING_COLUMNS = ("account_id", "write_off_status", "changed_at")


class PaymentsAfterWriteOff(Consumer):
    """Joins the payment feed with the write-off feed, regardless of which side arrives first.

    Payments, bookings and alerts are partitioned by date. Each new record is joined to the other feed's
    records within the 180-day window, and matches are deduplicated against existing alerts before appending.
    """

    name = "write_off_alert_payments"
    part = by_day(utc_day("paid_at"))

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.bookings = PartedTable(
            warehouse, "write_off_alert_bookings", by_day(utc_day("changed_at"))
        )
        self.alerts = PartedTable(
            warehouse, "write_off_alerts", by_day(utc_day("payment_effective_date"))
        )

    def prepare(self, raw_payments: DataFrame, raw_write_offs: DataFrame) -> DataFrame:
        payments = (
            PAYMENTS.typed(raw_payments)
            .where("amount_cents > 0")
            .select(*_PAYMENT_COLUMNS)
        )
        bookings = WRITE_OFFS.typed(raw_write_offs).where(
            f"write_off_status IN ({sql_string_list(LOSS_STATUSES)})"
        )
        return payments.dropna().unionByName(
            bookings.select(*_BOOKING_COLUMNS).dropna(), allowMissingColumns=True
        )

    def store(self, rows: DataFrame, batch: int) -> None:
        with temporary_folder(self.warehouse.spark, self.name) as scratch_dir:
            new_records = staged(rows, "records", scratch_dir)
            payments = new_records.where("paid_at IS NOT NULL").select(
                *_PAYMENT_COLUMNS
            )
            bookings = (
                new_records.where("changed_at IS NOT NULL")
                .select(*_BOOKING_COLUMNS)
                .distinct()
            )
            self.bookings.append(bookings, batch=batch)
            matches = _join_payments_to_bookings(
                payments,
                self.bookings.read(
                    _get_partitions_in_window(self.table.parts_of(payments), -1)
                ),
            )
            if self.table.exists():
                stored_payments = self.table.read(
                    _get_partitions_in_window(self.bookings.parts_of(bookings), 1)
                )
                matches = matches.unionByName(
                    _join_payments_to_bookings(stored_payments, bookings)
                )
            self.alerts.append(
                self.alerts.unseen(staged(matches.distinct(), "pairs", scratch_dir)),
                batch=batch,
            )
            self.table.append(payments, batch=batch)

    def result(self) -> DataFrame:
        return self.alerts.read()


def _get_partitions_in_window(parts: list[int], direction: int) -> set[int]:
    return {
        partition + direction * offset
        for partition in parts
        for offset in range(ceil(ALERT_WINDOW_DAYS / DAYS_PER_PART) + 1)
    }


def _join_payments_to_bookings(payments: DataFrame, bookings: DataFrame) -> DataFrame:
    delay_micros = "unix_micros(paid_at) - unix_micros(changed_at)"
    in_window = (
        f"{delay_micros} >= 0 AND {delay_micros} < {ALERT_WINDOW_DAYS * MICROS_PER_DAY}"
    )
    return (
        salted_join(
            payments,
            bookings.distinct(),
            "account_id",
            find_hot_keys(payments, "account_id"),
        )
        .where(in_window)
        .select(
            "payment_id",
            "account_id",
            *named_exprs(
                payment_effective_date="paid_at", amount=cents_to_amount("amount_cents")
            ),
            "write_off_status",
            *named_exprs(changed_date="changed_at"),
        )
    )
