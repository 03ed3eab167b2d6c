"""Jobs that replay the stored raw tables through a stream consumer and return its result."""

from pyspark.sql import DataFrame, SparkSession

from daybook.sources.portfolio import Portfolio
from daybook.sources.schemas import RAW_PAYMENTS, RAW_WRITE_OFFS
from daybook.storage.tables import Warehouse
from daybook.streaming.alerts import PaymentsAfterWriteOff
from daybook.streaming.cash_close import DailyCashClose
from daybook.streaming.consumer import Consumer
from daybook.streaming.credit import AccountCredit
from daybook.streaming.feed import replay
from daybook.streaming.intake import PaymentIntake
from daybook.streaming.runs import PaymentRuns
from daybook.streaming.totals import CohortCollections, DailyPayments
from daybook.streaming.unlocks import UnlockOrders


def stream_payment_intake(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Ingest payment records as typed rows, dropping duplicates and quarantining malformed records."""
    return _replay_and_get_result(
        Portfolio(spark, source), PaymentIntake(Warehouse(spark, target))
    )


def stream_daily_payments(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Maintain the daily payment totals used by the account history, including arbitrarily late payments."""
    return _replay_and_get_result(
        Portfolio(spark, source), DailyPayments(Warehouse(spark, target))
    )


def stream_daily_cash_close(
    spark: SparkSession, source: str, target: str | None = None, end: bool = True
) -> DataFrame:
    """Publish each day's cash per channel once, three days after it ends, and record late arrivals separately.

    `end` permanently closes all remaining open days. Set it to False if the source will receive more data.
    """
    consumer = DailyCashClose(Warehouse(spark, target))
    replay(Portfolio(spark, source), consumer)
    if end:
        consumer.end()
    return consumer.result()


def stream_account_credit(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Track each account's remaining days of credit to determine which devices should be enabled."""
    portfolio = Portfolio(spark, source)
    return _replay_and_get_result(
        portfolio, AccountCredit(Warehouse(spark, target), portfolio.accounts)
    )


def stream_unlock_events(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Issue one permanent unlock order per account as soon as the payments received reach its price."""
    portfolio = Portfolio(spark, source)
    return _replay_and_get_result(
        portfolio, UnlockOrders(Warehouse(spark, target), portfolio.accounts)
    )


def stream_payment_runs(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Sessionize each account's payments into runs separated by gaps of more than 30 days."""
    return _replay_and_get_result(
        Portfolio(spark, source), PaymentRuns(Warehouse(spark, target))
    )


def stream_payments_after_write_off(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Alert on payments made within 180 days after an account was written off or repossessed."""
    consumer = PaymentsAfterWriteOff(Warehouse(spark, target))
    replay(Portfolio(spark, source), consumer, tables=(RAW_PAYMENTS, RAW_WRITE_OFFS))
    return consumer.result()


def stream_cohort_collections(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Incrementally update cohort collection curves without building the daily history."""
    portfolio = Portfolio(spark, source)
    return _replay_and_get_result(
        portfolio, CohortCollections(Warehouse(spark, target), portfolio.accounts)
    )


def _replay_and_get_result(portfolio: Portfolio, consumer: Consumer) -> DataFrame:
    replay(portfolio, consumer)
    return consumer.result()
