"""Incremental updates to each account's remaining credit as payments arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.columns import sql_list, named_exprs
from daybook.history import stretches
from daybook.history.calendar import Calendar
from daybook.history.daily import published
from daybook.operators.credit import daily_credit_exprs, with_opening_credit
from daybook.sources.cleaning import PAYMENTS
from daybook.storage.parts import PartedTable, by_day, by_id, parts_of_days
from daybook.storage.scratch import temporary_folder, staged
from daybook.storage.tables import Warehouse
from daybook.streaming.consumer import Consumer

# The state needed to resume an account from the start of a payment interval, or to report any day in it.
_STRETCH_COLUMNS = (
    "start_day",
    "start_amount_cents",
    "start_instalment_cents",
    "rate_cents",
    "paid_cents",
    "credited_cents",
    "opening_cents",
    "brought_forward_cents",
)


class AccountCredit(Consumer):
    """Stores each account's latest payment interval (stretch), which determines its credit on any later day.

    On-time payments resume from that interval, and accounts without new payments need no write.
    Closed intervals are appended to a table partitioned by end day. That table is read only for late
    payments, from the payment day onward, to recompute from the interval that contains the payment.
    """

    name = "account_credit"
    part = by_id("account_id")

    def __init__(self, warehouse: Warehouse, accounts: DataFrame):
        super().__init__(warehouse)
        self.accounts = accounts
        self.finished = PartedTable(
            warehouse, "account_credit_stretches", by_day("end_day")
        )
        self.bounds = warehouse.table("account_credit_calendar")

    def prepare(self, raw_payments: DataFrame) -> DataFrame:
        return PAYMENTS.typed(raw_payments).select(*stretches.PAYMENT_COLUMNS)

    def store(self, rows: DataFrame, batch: int) -> None:
        previous_calendar = self._calendar(self.table.last_batch())
        with temporary_folder(self.warehouse.spark, self.name) as scratch_dir:
            new_payments = staged(
                stretches.daily_payments(rows), "arrived", scratch_dir
            )
            calendar = previous_calendar.spanning(Calendar.of(new_payments))
            self._store_calendars(previous_calendar, calendar, batch)
            accounts = staged(
                self._affected(new_payments, previous_calendar, calendar),
                "accounts",
                scratch_dir,
            )
            reopened = staged(
                self._reopened(accounts, previous_calendar, batch),
                "reopened",
                scratch_dir,
            )
            recomputed = staged(
                _recompute_stretches(accounts, reopened, new_payments, calendar),
                "redone",
                scratch_dir,
            )
            closed_intervals = recomputed.where(
                f"end_day < {calendar.last_day}"
            ).select("*", *named_exprs(batch=f"{batch}L"))
            self.finished.append(closed_intervals, batch=batch)
            self.table.upsert(
                recomputed.where(f"end_day = {calendar.last_day}").drop("end_day"),
                ["account_id"],
                batch=batch,
            )

    def result(self) -> DataFrame:
        as_of_day = self._calendar(self.table.last_batch()).last_day
        return published(
            self.table.read().select(
                "*", *named_exprs(day=f"{as_of_day}L", **daily_credit_exprs())
            ),
            "account_id",
            "paid_total",
            "amount_lin",
            "paid_total_lin",
            "credit_balance",
            "days_of_credit",
            days_of_credit="IF(rate_cents > 0, credit_cents DIV rate_cents, NULL)",
        )

    def _affected(
        self, new_payments: DataFrame, previous_calendar: Calendar, calendar: Calendar
    ) -> DataFrame:
        """Return accounts with new payments, or whose first day or first billed day is newly in the calendar.

        The `since` column is the first affected day.
        """
        first_payment_days = new_payments.groupBy("account_id").agg(
            *named_exprs(first_paid="min(day)")
        )
        billing_started = f"billing_day > greatest({previous_calendar.last_day}, first_day) AND billing_day <= {calendar.last_day}"
        change_day_exprs = (
            "IF(first_paid < first_day, first_day, first_paid)",
            f"IF(first_day <=> {stretches.first_history_day(previous_calendar)}, NULL, first_day)",
            f"IF({billing_started}, billing_day, NULL)",
        )
        return (
            stretches.with_contract_days(self.accounts, calendar)
            .where("first_day IS NOT NULL")
            .join(first_payment_days, "account_id", "left")
            .select(
                *self.accounts.columns,
                *named_exprs(since=f"least({sql_list(change_day_exprs)})"),
            )
            .where("since IS NOT NULL")
        )

    def _reopened(
        self, accounts: DataFrame, previous_calendar: Calendar, batch: int
    ) -> DataFrame:
        """Return each account's latest stored interval, plus any closed ones that end on or after `since`."""
        changed_accounts = accounts.select("account_id", "since")
        if not self.table.exists():
            return changed_accounts.limit(0).select(
                "account_id", *named_exprs(**dict.fromkeys(_STRETCH_COLUMNS, "0L"))
            )
        latest_intervals = self.table.lookup(changed_accounts, ["account_id"])
        backdated_accounts = (
            changed_accounts.join(latest_intervals, "account_id")
            .where("since < start_day")
            .select(*changed_accounts.columns)
        )
        (earliest_day,) = backdated_accounts.selectExpr("min(since)").first()
        if earliest_day is None:
            return latest_intervals
        # A recomputed interval keeps its end day, so deduplicate by account and end day, keeping the latest batch.
        return latest_intervals.unionByName(
            self.finished.read(parts_of_days(earliest_day, previous_calendar.last_day))
            .join(backdated_accounts, "account_id")
            .where(f"end_day >= since AND batch < {batch}")
            .groupBy("account_id", "end_day")
            .agg(
                *named_exprs(
                    newest=f"max_by(struct({sql_list(_STRETCH_COLUMNS)}), batch)"
                )
            )
            .select("account_id", "newest.*")
        )

    def _store_calendars(
        self, previous_calendar: Calendar, calendar: Calendar, batch: int
    ) -> None:
        """Store the new calendar bounds along with the previous ones, which are needed until the batch commits."""
        bounds = named_exprs(
            before=f"array({previous_calendar.first_day}, {previous_calendar.last_day})",
            after=f"array({calendar.first_day}, {calendar.last_day})",
        )
        self.bounds.replace(
            self.warehouse.spark.range(1, numPartitions=1).select(*bounds), batch=batch
        )

    def _calendar(self, committed_batch: int | None) -> Calendar:
        if committed_batch is None:
            return Calendar()
        bounds = self.bounds.read().collect()[0]
        return Calendar(
            *(
                bounds.after
                if self.bounds.last_batch() == committed_batch
                else bounds.before
            )
        )


def _recompute_stretches(
    accounts: DataFrame,
    reopened: DataFrame,
    new_payments: DataFrame,
    calendar: Calendar,
) -> DataFrame:
    """Recompute each account's intervals with the new payments, starting from its earliest reopened interval."""
    earliest_intervals = reopened.groupBy("account_id").agg(
        *named_exprs(oldest=f"min(struct({sql_list(_STRETCH_COLUMNS)}))")
    )
    resume_state = accounts.join(earliest_intervals, "account_id", "left").select(
        *accounts.columns,
        *named_exprs(
            resume_day="least(oldest.start_day, since)",
            paid_before="coalesce(oldest.paid_cents - oldest.start_amount_cents, 0)",
            used_before="coalesce(oldest.credited_cents - oldest.opening_cents, 0)",
            credit_before="coalesce(oldest.brought_forward_cents, 0)",
        ),
    )
    # Collapse all earlier payments into one on the first day to keep the running total correct.
    prior_totals = stretches.with_contract_days(resume_state, calendar).select(
        "account_id",
        *named_exprs(
            day="first_day", amount_cents="paid_before", instalment_cents="0L"
        ),
    )
    stored_payments = reopened.select(
        "account_id",
        *named_exprs(
            day="start_day",
            amount_cents="start_amount_cents",
            instalment_cents="start_instalment_cents",
        ),
    )
    daily_payments = (
        new_payments.drop("payments")
        .unionByName(prior_totals)
        .unionByName(stored_payments)
    )
    top_up_columns = {
        "own_top_up": F.col("top_up_cents"),
        "top_up_cents": F.expr(
            "top_up_cents + IF(start_day = resume_day, credit_before, 0)"
        ),
    }
    total_columns = {
        "credited_cents": F.expr("credited_cents + used_before"),
        "brought_forward_cents": F.expr("opening_cents - own_top_up"),
    }
    return (
        stretches.build_payment_intervals(resume_state, daily_payments, calendar)
        .where("start_day >= resume_day")
        .withColumns(top_up_columns)
        .transform(with_opening_credit)
        .withColumns(total_columns)
        .select("account_id", "end_day", *_STRETCH_COLUMNS)
    )
