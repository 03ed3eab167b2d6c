"""Parse raw text into typed rows.

Blank values are parsed as null and the row is kept. A malformed value causes the whole row to be
rejected, because guessing amounts or dates would silently distort every downstream model.
These functions support both batch and streaming DataFrames.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.columns import sql_list, named_exprs
from daybook.functions.numbers import cents_to_amount
from daybook.functions.parsing import (
    BOOLEAN_FORMAT,
    HUNDREDTHS_FORMAT,
    TIMESTAMP_FORMAT,
    TextFormat,
)
from daybook.sources.schemas import RAW_ACCOUNTS, RAW_PAYMENTS, RAW_WRITE_OFFS


@dataclass(frozen=True)
class CleaningSpec:
    """Parsing spec for a raw table, mapping each text column to its output name and format."""

    table: str
    text_columns: dict[str, tuple[str, TextFormat]]

    @property
    def readable(self) -> str:
        return " AND ".join(
            fmt.readable(column) for column, (_, fmt) in self.text_columns.items()
        )

    @property
    def values(self) -> dict[str, str]:
        return {
            name: fmt.value(column) for column, (name, fmt) in self.text_columns.items()
        }

    def typed(self, raw_df: DataFrame) -> DataFrame:
        """Return the parseable rows, with text columns replaced by typed values."""
        passthrough_columns = [
            column for column in raw_df.columns if column not in self.text_columns
        ]
        return raw_df.where(self.readable).select(
            *passthrough_columns, *named_exprs(**self.values)
        )

    def unreadable(self, raw_df: DataFrame) -> DataFrame:
        """Return the unparseable rows with their raw values and the names of the malformed columns."""
        malformed_columns_sql = sql_list(
            f"IF({fmt.readable(column)}, NULL, '{column}')"
            for column, (_, fmt) in self.text_columns.items()
        )
        return raw_df.where(f"NOT ({self.readable})").select(
            "*",
            *named_exprs(unreadable_columns=f"concat_ws(',', {malformed_columns_sql})"),
        )


ACCOUNTS = CleaningSpec(
    RAW_ACCOUNTS,
    {
        "registration_date": ("registered_at", TIMESTAMP_FORMAT),
        "unlock_price": ("price_cents", HUNDREDTHS_FORMAT),
        "down_payment": ("down_payment_cents", HUNDREDTHS_FORMAT),
        "down_payment_days_included": ("included_centidays", HUNDREDTHS_FORMAT),
        "daily_rate": ("rate_cents", HUNDREDTHS_FORMAT),
    },
)
PAYMENTS = CleaningSpec(
    RAW_PAYMENTS,
    {
        "down_payment": ("is_down_payment", BOOLEAN_FORMAT),
        "payment_effective_date": ("paid_at", TIMESTAMP_FORMAT),
        "amount": ("amount_cents", HUNDREDTHS_FORMAT),
    },
)
WRITE_OFFS = CleaningSpec(
    RAW_WRITE_OFFS, {"changed_date": ("changed_at", TIMESTAMP_FORMAT)}
)
CLEANING_SPECS = (ACCOUNTS, PAYMENTS, WRITE_OFFS)

# Expressions that convert typed columns to their published names and types.
PUBLISHED_TERM_EXPRS = {
    "registration_date": "registered_at",
    "unlock_price": cents_to_amount("price_cents"),
    "down_payment": cents_to_amount("down_payment_cents"),
    "down_payment_days_included": "included_centidays / 100D",
    "daily_rate": cents_to_amount("rate_cents"),
}
PUBLISHED_PAYMENT_EXPRS = {
    "down_payment": "is_down_payment",
    "payment_effective_date": "paid_at",
    "amount": cents_to_amount("amount_cents"),
}


def get_earliest_bookings(bookings: DataFrame) -> DataFrame:
    """Return the earliest `changed_at` per account and write-off status."""
    return bookings.groupBy("account_id", "write_off_status").agg(
        F.min("changed_at").alias("changed_at")
    )


def normalize_amendments(amendments: DataFrame) -> DataFrame:
    """Rename and scale the contract terms in the change log to match typed accounts."""
    return amendments.select(
        "amendment_id",
        "account_id",
        "changed_at",
        "is_deleted",
        "received_at",
        *named_exprs(
            registered_at="registration_date",
            price_cents="bigint(unlock_price * 100)",
            down_payment_cents="bigint(down_payment * 100)",
            included_centidays="bigint(down_payment_days_included * 100)",
            rate_cents="bigint(daily_rate * 100)",
        ),
    )


def format_accounts(accounts: DataFrame) -> DataFrame:
    return accounts.select("account_id", *named_exprs(**PUBLISHED_TERM_EXPRS))


def format_payments(payments: DataFrame) -> DataFrame:
    return payments.select("account_id", *named_exprs(**PUBLISHED_PAYMENT_EXPRS))


def format_write_offs(write_offs: DataFrame) -> DataFrame:
    return write_offs.withColumnRenamed("changed_at", "changed_date")
