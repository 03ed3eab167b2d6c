"""Jobs that compare and project cohorts."""

from pyspark.sql import DataFrame, SparkSession

from daybook.cohorts import curves, intervals, outcomes, projection
from daybook.history.timeline import Timeline
from daybook.sources.portfolio import Portfolio, with_category, with_market
from daybook.storage.scratch import staged
from daybook.storage.tables import Warehouse
from daybook.tuning import Tuning


def cohorts_beginner(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    tuning: Tuning = Tuning(),
) -> DataFrame:
    """Publish the share of its total price that each monthly cohort has paid, every 30 days of age."""
    return Warehouse(spark, target).publish(
        "cohorts_beginner", _build_curves(Portfolio(spark, source), tuning)
    )


def cohorts_advanced(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    tuning: Tuning = Tuning(),
) -> DataFrame:
    """Publish the share of the financed amount that each monthly cohort has consumed, every 5% of the term."""
    timeline = Timeline.of_payments(Portfolio(spark, source))
    return Warehouse(spark, target).publish(
        "cohorts_advanced", curves.curves_by_term(timeline, *tuning.term_grid)
    )


def cohort_curves_by_grain(spark: SparkSession, source: str) -> DataFrame:
    """Compute repayment curves for quarterly and yearly cohorts in each market."""
    portfolio = Portfolio(spark, source)
    return curves.curves_by_grain(
        with_market(_build_age_points(portfolio), portfolio.branches), by=["market"]
    )


def cohort_reference_curve(
    spark: SparkSession, source: str, tuning: Tuning = Tuning()
) -> DataFrame:
    """Compute the projection's benchmark: the mean repayment progress of the six latest cohorts at each age."""
    age_curves = _build_curves(Portfolio(spark, source), tuning)
    return projection.benchmark_curve(
        age_curves, (), tuning.benchmark_cohorts, tuning.days_per_point
    )


def cohort_projection_model(
    spark: SparkSession, source: str, tuning: Tuning = Tuning()
) -> DataFrame:
    """Project each monthly cohort's curve to the age of the oldest cohort, using the benchmark."""
    return _build_projection(Portfolio(spark, source), tuning)


def cohort_projection_by_category(spark: SparkSession, source: str) -> DataFrame:
    """Project cohort curves separately for each product category, since their terms and risks differ."""
    portfolio = Portfolio(spark, source)
    category_curves = curves.curves_by_age(
        with_category(_build_age_points(portfolio), portfolio.products), by=["category"]
    )
    return projection.project_curves(
        staged(category_curves, "curves"), by=["category"]
    ).select(
        "category",
        "cohort_month",
        "reporting_month",
        "amount_paid_percent",
        "scale_factor",
        projection.PROJECTED,
        projection.PROJECTED_SCALED,
    )


def cohort_cash_forecast(spark: SparkSession, source: str) -> DataFrame:
    """Forecast cash collections from existing contracts by calendar month, using the cohort projection."""
    portfolio = Portfolio(spark, source)
    return projection.cash_forecast(_build_projection(portfolio), portfolio.accounts)


def cohort_projection_backtest(spark: SparkSession, source: str) -> DataFrame:
    """Compare projections as of 90, 180 and 360 days ago with subsequent actual repayments."""
    return projection.backtest(_build_age_points(Portfolio(spark, source)))


def cohort_repayment_intervals(spark: SparkSession, source: str) -> DataFrame:
    """Bootstrap confidence intervals for the cohort curves, to distinguish real differences from noise."""
    return intervals.bootstrap_repayment_intervals(
        _build_age_points(Portfolio(spark, source))
    )


def cohort_default_curves(spark: SparkSession, source: str) -> DataFrame:
    """Compute vintage loss curves: each monthly cohort's cumulative default rate by age."""
    return outcomes.default_curves(Timeline.of(Portfolio(spark, source)))


def time_to_unlock(spark: SparkSession, source: str) -> DataFrame:
    """Summarize payoff counts, time to payoff and on-time payoffs by cohort quarter and category."""
    portfolio = Portfolio(spark, source)
    unlocks = with_category(
        outcomes.unlock_days(Timeline.of_payments(portfolio)), portfolio.products
    )
    return outcomes.summarize_unlock_times(unlocks, by=["cohort_quarter", "category"])


def _build_age_points(portfolio: Portfolio) -> DataFrame:
    return curves.sample_age_points(Timeline.of_payments(portfolio))


def _build_curves(portfolio: Portfolio, tuning: Tuning) -> DataFrame:
    return curves.curves_by_age(
        curves.sample_age_points(Timeline.of_payments(portfolio), tuning.days_per_point)
    )


def _build_projection(portfolio: Portfolio, tuning: Tuning = Tuning()) -> DataFrame:
    age_curves = staged(_build_curves(portfolio, tuning), "curves")
    return projection.project_curves(
        age_curves, (), tuning.benchmark_cohorts, tuning.days_per_point
    )
