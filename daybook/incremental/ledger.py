"""Maintain the payment ledger, which holds the latest version of each payment."""

from pyspark.sql import DataFrame

from daybook.functions.columns import sql_list, named_exprs
from daybook.sources.cleaning import PUBLISHED_PAYMENT_EXPRS
from daybook.storage.parts import PartedTable, by_id
from daybook.storage.scratch import kept
from daybook.storage.tables import Warehouse

# Sort key for selecting the latest version of a payment. Nulls sort lowest.
VERSION_ORDER = (
    "received_at",
    "amount_cents",
    "paid_at",
    "account_id",
    "is_down_payment",
)


def latest_versions(payments: DataFrame) -> DataFrame:
    """Deduplicate typed payment records into ledger rows, keeping the latest version of each payment."""
    return _deduplicate_versions(_as_versions(payments))


def ledger_table(warehouse: Warehouse) -> PartedTable:
    return PartedTable(warehouse, "payment_ledger", by_id("payment_id"))


def merge_payments(ledger: PartedTable, payments: DataFrame) -> None:
    """Upsert a batch of typed payments into the ledger, touching only the affected `payment_id` ranges.

    Rows are resolved with max and min aggregates, so the merge is idempotent and order-independent.
    """
    with kept(latest_versions(payments)) as updates:
        if ledger.exists():
            updates = _deduplicate_versions(
                updates.unionByName(ledger.lookup(updates, ["payment_id"]))
            )
        ledger.upsert(updates, ["payment_id"])


def format_ledger_output(ledger: DataFrame) -> DataFrame:
    return ledger.select(
        "payment_id",
        "account_id",
        *named_exprs(**PUBLISHED_PAYMENT_EXPRS),
        "received_at",
        "first_received_at",
    )


def _as_versions(payments: DataFrame) -> DataFrame:
    return payments.select(
        "payment_id", *VERSION_ORDER, *named_exprs(first_received_at="received_at")
    )


def _deduplicate_versions(versions: DataFrame) -> DataFrame:
    return (
        versions.groupBy("payment_id")
        .agg(
            *named_exprs(
                best=f"max(struct({sql_list(VERSION_ORDER)}))",
                first_received_at="min(first_received_at)",
            )
        )
        .select("payment_id", "best.*", "first_received_at")
    )
