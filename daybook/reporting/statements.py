"""Transaction-level reports: account statements and duplicate payment detection."""

from pyspark.sql import DataFrame

from daybook.functions.columns import named_exprs
from daybook.functions.days import BEGINNING_MICROS, MICROS_PER_SECOND
from daybook.functions.numbers import cents_to_amount
from daybook.operators.ordered import with_running_totals

DUPLICATE_WINDOW_SECONDS = 300

_PAYMENT_EXPRS = {
    "payment_effective_date": "timestamp_micros(micros)",
    "amount": cents_to_amount("amount_cents"),
}


def build_statement_lines(accounts: DataFrame, payments: DataFrame) -> DataFrame:
    """Return every dated payment for a known account, with the running total and remaining balance.

    Each account's contract is unioned in as a sentinel row that sorts before its payments. The running
    totals then propagate the contract price to every line, which avoids joining payments to accounts.
    """
    contracts = accounts.select(
        "account_id",
        "price_cents",
        *named_exprs(
            micros=str(BEGINNING_MICROS),
            known="1",
            priced="int(price_cents IS NOT NULL)",
        ),
    )
    receipts = payments.select(
        "account_id", "amount_cents", *named_exprs(micros="unix_micros(paid_at)")
    ).dropna()
    lines = with_running_totals(
        receipts.unionByName(contracts, allowMissingColumns=True).fillna(0),
        keys=["account_id"],
        order=["micros", "amount_cents"],
        sums=["amount_cents", "price_cents", "known", "priced"],
        previous=["micros"],
    )
    return lines.where("running_known = 1 AND known = 0").select(
        "account_id",
        *named_exprs(
            line_number="row_number - 1",
            **_PAYMENT_EXPRS,
            paid_to_date=cents_to_amount("running_amount_cents"),
            remaining=cents_to_amount(
                "IF(running_priced = 1, running_price_cents - running_amount_cents, NULL)"
            ),
            seconds_since_previous=f"(micros - nullif(previous_micros, {BEGINNING_MICROS})) DIV {MICROS_PER_SECOND}",
        ),
    )


def find_duplicate_payments(
    ledger: DataFrame, within_seconds: int = DUPLICATE_WINDOW_SECONDS
) -> DataFrame:
    """Return payments made within `within_seconds` of the previous payment with the same account and amount."""
    receipts = (
        ledger.where("amount_cents > 0")
        .select(
            "payment_id",
            "account_id",
            "amount_cents",
            *named_exprs(micros="unix_micros(paid_at)"),
        )
        .dropna()
    )
    sort_cols = ["micros", "payment_id"]
    return (
        with_running_totals(
            receipts, ["account_id", "amount_cents"], sort_cols, previous=sort_cols
        )
        .where(f"micros - previous_micros <= {within_seconds * MICROS_PER_SECOND}")
        .select(
            "payment_id",
            "account_id",
            *named_exprs(**_PAYMENT_EXPRS),
            "previous_payment_id",
            *named_exprs(
                seconds_apart=f"(micros - previous_micros) / {MICROS_PER_SECOND}"
            ),
        )
    )
