"""Streaming consumer that issues permanent device unlock orders."""

from pyspark.sql import DataFrame

from daybook.functions.columns import named_exprs
from daybook.functions.numbers import cents_to_amount
from daybook.operators.ordered import with_running_totals
from daybook.operators.skew import find_hot_keys, salted_join
from daybook.sources.cleaning import PAYMENTS
from daybook.storage.parts import PartedTable, by_id
from daybook.storage.scratch import kept, temporary_folder
from daybook.storage.tables import Warehouse
from daybook.streaming.consumer import Consumer


class UnlockOrders(Consumer):
    """Appends one unlock order per account when its cumulative payments first reach its price.

    Records must arrive in `received_at` order. Most accounts cannot be paid off in a given batch,
    so only the payments of the few candidate accounts are sorted.
    """

    name = "unlock_progress"
    part = by_id("account_id")

    def __init__(self, warehouse: Warehouse, accounts: DataFrame):
        super().__init__(warehouse)
        self.prices = accounts.select("account_id", "price_cents").dropna()
        self.orders = PartedTable(warehouse, "unlock_orders", self.part)

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        arrival_cols = named_exprs(arrival="unix_micros(received_at)")
        return PAYMENTS.typed(raw_df).select(
            "account_id", "payment_id", "amount_cents", *arrival_cols
        )

    def store(self, batch_df: DataFrame, batch: int) -> None:
        with kept(batch_df.dropna()) as payments_df, kept(
            self._standings(payments_df)
        ) as totals_df:
            candidates_df = totals_df.where(
                "cents_before + incoming_cents >= price_cents"
            )
            if self.orders.exists():
                existing_orders_df = self.orders.read(
                    self.orders.parts_of(candidates_df)
                )
                candidates_df = candidates_df.join(
                    existing_orders_df, "account_id", "left_anti"
                )
            with temporary_folder(self.warehouse.spark, self.name) as temp_dir:
                self.orders.append(
                    _find_payoff_payments(payments_df, candidates_df, temp_dir),
                    batch=batch,
                )
            state_cols = named_exprs(
                cents_before="cents_before + cents",
                payments_before="payments_before + payments",
            )
            self.table.upsert(
                totals_df.select("account_id", *state_cols), ["account_id"], batch=batch
            )

    def result(self) -> DataFrame:
        return self.orders.read()

    def _standings(self, payments_df: DataFrame) -> DataFrame:
        """Return current-batch and prior payment totals for each account in the batch that has a price."""
        agg_exprs = named_exprs(
            payments="count(*)",
            cents="sum(amount_cents)",
            incoming_cents="sum(greatest(amount_cents, 0))",
        )
        totals_df = (
            payments_df.groupBy("account_id")
            .agg(*agg_exprs)
            .join(self.prices, "account_id")
        )
        if not self.table.exists():
            return totals_df.select(
                "*", *named_exprs(cents_before="0L", payments_before="0L")
            )
        return totals_df.join(
            self.table.lookup(payments_df, ["account_id"]), "account_id", "left"
        ).fillna(0)


def _find_payoff_payments(
    payments_df: DataFrame, totals_df: DataFrame, temp_dir: str
) -> DataFrame:
    prior_totals_df = totals_df.select(
        "account_id", "price_cents", "cents_before", "payments_before"
    )
    candidates_df = salted_join(
        payments_df,
        prior_totals_df,
        "account_id",
        find_hot_keys(payments_df, "account_id"),
    )
    order_cols = ["arrival", "payment_id", "amount_cents"]
    payoff_struct = "struct(payments_before + row_number AS payments, payment_id, arrival, paid_cents)"
    return (
        with_running_totals(
            candidates_df,
            ["account_id"],
            order_cols,
            sums=["amount_cents"],
            scratch=temp_dir,
        )
        .select("*", *named_exprs(paid_cents="cents_before + running_amount_cents"))
        .where("paid_cents >= price_cents")
        .groupBy("account_id")
        .agg(*named_exprs(first=f"min({payoff_struct})"))
        .select(
            "account_id",
            "first.payment_id",
            *named_exprs(
                unlocked_at="timestamp_micros(first.arrival)",
                paid_total=cents_to_amount("first.paid_cents"),
            ),
            "first.payments",
        )
    )
