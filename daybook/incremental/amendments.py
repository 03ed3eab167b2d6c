"""Apply the change log of contract amendments to accounts."""

from pyspark.sql import DataFrame

from daybook.functions.columns import sql_list, named_exprs
from daybook.functions.days import BEGINNING_MICROS, END_MICROS
from daybook.functions.numbers import cents_to_amount
from daybook.operators.ordered import with_running_totals
from daybook.sources.cleaning import ACCOUNTS, PUBLISHED_TERM_EXPRS
from daybook.storage.parts import PartedTable, by_id
from daybook.storage.tables import Warehouse

# The first two columns order an account's versions. Both are null for the original contract.
_VERSION_COLUMNS = ("changed_at", "amendment_id", "is_deleted", *ACCOUNTS.values)


def account_table(warehouse: Warehouse) -> PartedTable:
    return PartedTable(warehouse, "current_accounts", by_id("account_id"))


def merge_signed_accounts(table: PartedTable, accounts: DataFrame) -> None:
    """Upsert original contracts as initial versions, without overwriting amendments or cancellations."""
    initial_versions = _as_initial_versions(accounts)
    if table.exists():
        amended_accounts = table.read().where("amendment_id IS NOT NULL")
        initial_versions = table.unseen(initial_versions).join(
            amended_accounts, "account_id", "left_anti"
        )
    table.upsert(initial_versions, ["account_id"])


def merge_amendments(table: PartedTable, amendments: DataFrame) -> None:
    """Upsert a batch of amendments into the account table. The merge is idempotent and order-independent.

    Cancelled contracts are kept as tombstones so that older, late-arriving changes cannot restore them.
    """
    versions = amendments.select("account_id", *_VERSION_COLUMNS).unionByName(
        table.lookup(amendments, ["account_id"])
    )
    latest_versions = versions.groupBy("account_id").agg(
        *named_exprs(latest=f"max(struct({sql_list(_VERSION_COLUMNS)}))")
    )
    table.upsert(latest_versions.select("account_id", "latest.*"), ["account_id"])


def current_accounts(table: PartedTable) -> DataFrame:
    return (
        table.read()
        .where("NOT is_deleted")
        .select("account_id", *named_exprs(**PUBLISHED_TERM_EXPRS), "amendment_id")
    )


def build_terms_history(accounts: DataFrame, amendments: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each contract's price and daily rate.

    Each event that changes the terms closes the previous version. A sentinel event at `END_MICROS`
    emits the current version, with a null `valid_to`.
    """
    terms = "IF(is_deleted, NULL, struct(price_cents, rate_cents))"
    effective_micros = f"coalesce(unix_micros(changed_at), {BEGINNING_MICROS})"
    events = (
        _as_initial_versions(accounts)
        .unionByName(amendments.select("account_id", *_VERSION_COLUMNS))
        .select(
            "*",
            *named_exprs(micros=f"explode(array({effective_micros}, {END_MICROS}))"),
        )
        .groupBy("account_id", "micros")
        .agg(*named_exprs(terms=f"max_by({terms}, coalesce(amendment_id, 0))"))
    )
    changes = (
        with_running_totals(events, ["account_id"], ["micros"], previous=["terms"])
        .where(f"NOT terms <=> previous_terms OR micros = {END_MICROS}")
        .select(
            "account_id",
            "micros",
            *named_exprs(
                closed="previous_terms", closes="bigint(previous_terms IS NOT NULL)"
            ),
        )
    )
    return (
        with_running_totals(
            changes, ["account_id"], ["micros"], sums=["closes"], previous=["micros"]
        )
        .where("closes = 1")
        .select(
            "account_id",
            *named_exprs(
                version_number="running_closes",
                valid_from=f"timestamp_micros(nullif(previous_micros, {BEGINNING_MICROS}))",
                valid_to=f"timestamp_micros(nullif(micros, {END_MICROS}))",
                unlock_price=cents_to_amount("closed.price_cents"),
                daily_rate=cents_to_amount("closed.rate_cents"),
            ),
        )
    )


def _as_initial_versions(accounts: DataFrame) -> DataFrame:
    version_defaults = named_exprs(
        changed_at="CAST(NULL AS TIMESTAMP_LTZ)",
        amendment_id="bigint(NULL)",
        is_deleted="false",
    )
    return accounts.select("account_id", *version_defaults, *ACCOUNTS.values)
