"""Jobs that build the date spine and the daily account history."""

from pyspark.sql import DataFrame, SparkSession

from daybook.history import daily, linearization
from daybook.history.calendar import Calendar
from daybook.history.timeline import Timeline, daily_payments_and_calendar
from daybook.sources.portfolio import Portfolio
from daybook.storage.tables import Warehouse


def date_spine(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the date spine: one row per day from the first payment to the day after the last."""
    calendar = Calendar.of_payments(Portfolio(spark, source).payments)
    return Warehouse(spark, target).publish("date_spine", calendar.spine(spark))


def accounts_history_beginner(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write one row per account and day with contract terms, daily and cumulative payments, age and cohorts."""
    history_df = daily.basic_history(
        Timeline.of_payments(Portfolio(spark, source)), in_runs=True
    )
    return Warehouse(spark, target).publish(
        "accounts_history_beginner", history_df, daily.HISTORY_WRITE_CONFIG
    )


def accounts_history_advanced(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the full daily history, including credit usage, status, days late, usage rate and risk segment."""
    history_df = daily.full_history(Timeline.of(Portfolio(spark, source)), in_runs=True)
    return Warehouse(spark, target).publish(
        "accounts_history_advanced", history_df, daily.HISTORY_WRITE_CONFIG
    )


def payment_linearization(spark: SparkSession, source: str) -> DataFrame:
    """Linearize lump-sum payments into daily usage at the contract rate, carrying unused credit forward."""
    return linearization.compute_daily_usage(
        Timeline.of_payments(Portfolio(spark, source))
    )


def linearize_payment_arrays(spark: SparkSession, source: str) -> DataFrame:
    """Apply the `payment_linearization` SQL function to each account's payment and rate arrays."""
    return linearization.compute_usage_arrays(
        Timeline.of_payments(Portfolio(spark, source))
    )


def linearization_with_rate_changes(spark: SparkSession, source: str) -> DataFrame:
    """Linearize payments into daily usage, applying contract amendments that change the daily rate."""
    portfolio = Portfolio(spark, source)
    daily_payments, calendar = daily_payments_and_calendar(portfolio.payments)
    return linearization.compute_usage_at_amended_rates(
        portfolio.accounts, daily_payments, calendar, portfolio.amendments
    )
