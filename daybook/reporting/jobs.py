"""Portfolio reporting jobs."""

from pyspark.sql import DataFrame, SparkSession

from daybook.history.calendar import Calendar
from daybook.history.stretches import PAYMENT_COLUMNS, daily_payments
from daybook.history.timeline import Timeline, daily_payments_and_calendar
from daybook.incremental.ledger import latest_versions
from daybook.reporting import cash, closing, outlook, statements, status, yields
from daybook.sources.portfolio import Portfolio, with_category, with_market
from daybook.storage.scratch import staged
from daybook.storage.tables import Warehouse


def account_month_ends(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish every account's delinquency state and outstanding balance at each monthly close."""
    return Warehouse(spark, target).publish(
        "account_month_ends",
        closing.snapshots(_build_monthly_closes(Portfolio(spark, source))),
    )


def contractual_arrears(spark: SparkSession, source: str) -> DataFrame:
    """Compute arrears and days past due against each contract's schedule at every close, to identify slow payers."""
    return closing.arrears(Timeline.of(Portfolio(spark, source)))


def portfolio_at_risk(spark: SparkSession, source: str) -> DataFrame:
    """Compute the share of the outstanding balance that is 30, 90 and 180 days late, by branch, market and overall."""
    portfolio = Portfolio(spark, source)
    return closing.at_risk(
        with_market(_build_monthly_closes(portfolio), portfolio.branches)
    )


def roll_rates(spark: SparkSession, source: str) -> DataFrame:
    """Compute account and balance roll rates between delinquency states across consecutive monthly closes."""
    return closing.roll_rates(_build_monthly_closes(Portfolio(spark, source)))


def eventual_loss_probabilities(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the probabilities of eventual write-off and payoff, per product and state."""
    return outlook.compute_outcome_probabilities(
        outlook.count_monthly_transitions(
            _build_monthly_closes(Portfolio(spark, source))
        )
    )


def portfolio_runoff_forecast(spark: SparkSession, source: str) -> DataFrame:
    """Forecast each branch's expected account counts per delinquency state over the next two years."""
    return outlook.forecast_runoff(
        staged(
            outlook.count_monthly_transitions(
                _build_monthly_closes(Portfolio(spark, source))
            ),
            "moves",
        )
    )


def portfolio_daily_status(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate accounts, balances and collections by delinquency state for the daily dashboard."""
    return status.aggregate_daily_status(Timeline.of(Portfolio(spark, source)))


def account_status_periods(spark: SparkSession, source: str) -> DataFrame:
    """Collapse each account's history into periods of unchanged delinquency state."""
    return status.build_status_periods(Timeline.of(Portfolio(spark, source)))


def upcoming_cut_offs(
    spark: SparkSession, source: str, days_ahead: int = 7
) -> DataFrame:
    """List accounts whose device will be disabled within `days_ahead` days unless they pay, for payment reminders."""
    portfolio = Portfolio(spark, source)
    daily_totals, calendar = daily_payments_and_calendar(portfolio.payments)
    return status.forecast_cut_offs(
        portfolio.accounts, daily_totals, calendar, portfolio.write_offs, days_ahead
    )


def approx_lateness_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Compute monthly quantiles of days late by risk segment. The values have low cardinality, so results are exact."""
    return status.compute_lateness_quantiles(Timeline.of(Portfolio(spark, source)))


def payment_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile payments received against the daily history, with the reason for any exclusions."""
    portfolio = Portfolio(spark, source)
    return cash.reconcile_payments(portfolio.accounts, portfolio.payments)


def collection_rates(spark: SparkSession, source: str) -> DataFrame:
    """Compare monthly instalments collected and consumed with those due, by product category."""
    portfolio = Portfolio(spark, source)
    accounts = with_category(portfolio.accounts, portfolio.products)
    timeline = Timeline.build(
        accounts, *daily_payments_and_calendar(portfolio.payments)
    )
    return cash.compute_collection_rates(timeline.days(), by=["category"])


def payments_by_lateness(spark: SparkSession, source: str) -> DataFrame:
    """Aggregate payments by channel and by the account's delinquency state at the time of payment."""
    portfolio = Portfolio(spark, source)
    payments = staged(
        portfolio.payments.select(*PAYMENT_COLUMNS, "channel"), "payments"
    )
    calendar = Calendar.of_payments(payments)
    timeline = Timeline.build(
        portfolio.accounts, daily_payments(payments), calendar, portfolio.write_offs
    )
    return cash.aggregate_cash_by_state(timeline, payments)


def recoveries_after_write_off(spark: SparkSession, source: str) -> DataFrame:
    """Compute recoveries on written-off balances from later payments and device resales."""
    portfolio = Portfolio(spark, source)
    return cash.compute_recoveries(
        portfolio.accounts,
        portfolio.payments,
        portfolio.write_offs,
        portfolio.repossessions,
        portfolio.bulk_accounts,
    )


def approx_paying_accounts(spark: SparkSession, source: str) -> DataFrame:
    """Count distinct accounts that paid in the trailing 30 days, per day and market. Counts are exact."""
    portfolio = Portfolio(spark, source)
    payments = staged(portfolio.payments.select(*PAYMENT_COLUMNS), "payments")
    account_markets = with_market(portfolio.accounts, portfolio.branches).select(
        "account_id", "market"
    )
    incoming_payments = daily_payments(
        payments.where("paid_at IS NOT NULL AND amount_cents > 0")
    ).join(account_markets, "account_id")
    return cash.count_rolling_payers(
        incoming_payments, Calendar.of_payments(payments), by="market"
    )


def account_statements(spark: SparkSession, source: str) -> DataFrame:
    """Build statement lines for every account: each payment with the running total and remaining balance."""
    portfolio = Portfolio(spark, source)
    return statements.build_statement_lines(portfolio.accounts, portfolio.payments)


def suspected_double_payments(spark: SparkSession, source: str) -> DataFrame:
    """Find likely duplicates: separate payments with the same account and amount within five minutes."""
    return statements.find_duplicate_payments(
        latest_versions(Portfolio(spark, source).payments)
    )


def effective_interest_rates(spark: SparkSession, source: str) -> DataFrame:
    """Compute the effective interest rate of each paid-off contract from its actual instalment dates."""
    portfolio = Portfolio(spark, source)
    return yields.compute_effective_rates(
        Timeline.of_payments(portfolio), portfolio.products
    )


def _build_monthly_closes(portfolio: Portfolio) -> DataFrame:
    return closing.monthly_closes(Timeline.of(portfolio))
