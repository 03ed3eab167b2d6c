"""Streaming payment aggregates, updated incrementally as payments arrive."""

from pyspark.sql import DataFrame

from daybook.cohorts.curves import DAYS_PER_POINT
from daybook.functions.columns import named_exprs
from daybook.functions.numbers import cents_to_amount
from daybook.history import rules
from daybook.history.daily import published
from daybook.history.stretches import PAYMENT_COLUMNS, daily_payments
from daybook.sources.cleaning import PAYMENTS
from daybook.storage.parts import by_day
from daybook.storage.tables import Warehouse
from daybook.streaming.consumer import Consumer


class DailyPayments(Consumer):
    """Aggregates payments by account and reporting day. Each batch rewrites only the affected weekly partitions."""

    name = "daily_payments"
    part = by_day("day")

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        return daily_payments(
            PAYMENTS.typed(raw_df).dropna(subset=["account_id", "paid_at"])
        )

    def store(self, batch_df: DataFrame, batch: int) -> None:
        self.table.upsert(batch_df, ["account_id", "day"], batch=batch)

    def result(self) -> DataFrame:
        return published(
            self.table.read(),
            "account_id",
            "reporting_date",
            "payments",
            "amount",
            "amount_excl_dp",
        )


class CohortCollections(Consumer):
    """Tracks cumulative payments by monthly cohort and age in months, without building a daily history.

    The stored curves are the only state: one row per cohort and month, incremented by each batch.
    """

    name = "cohort_collections"

    def __init__(self, warehouse: Warehouse, accounts: DataFrame):
        super().__init__(warehouse)
        self.cohorts = accounts.select(
            "account_id",
            *named_exprs(
                cohort_month=rules.cohort_start(),
                day_one=rules.CONTRACT_DAYS["day_one"],
            ),
        )

    def prepare(self, raw_df: DataFrame) -> DataFrame:
        return (
            PAYMENTS.typed(raw_df)
            .where("amount_cents IS NOT NULL")
            .select(*PAYMENT_COLUMNS)
        )

    def store(self, batch_df: DataFrame, batch: int) -> None:
        month_expr = f"ceil((day - day_one) / {DAYS_PER_POINT})"
        points_df = (
            daily_payments(batch_df)
            .join(self.cohorts, "account_id")
            .where("day >= day_one")
            .select(
                "cohort_month",
                *named_exprs(reporting_month=month_expr),
                "payments",
                "amount_cents",
            )
        )
        if self.table.exists():
            points_df = points_df.unionByName(self.table.read())
        curves_df = points_df.groupBy("cohort_month", "reporting_month").agg(
            *named_exprs(payments="sum(payments)", amount_cents="sum(amount_cents)")
        )
        self.table.replace(curves_df, batch=batch)

    def result(self) -> DataFrame:
        running_total_expr = "sum(amount_cents) OVER (PARTITION BY cohort_month ORDER BY reporting_month)"
        amount_cols = named_exprs(
            amount=cents_to_amount("amount_cents"),
            paid_total=cents_to_amount(running_total_expr),
        )
        return self.table.read().select(
            "cohort_month", "reporting_month", "payments", *amount_cols
        )
