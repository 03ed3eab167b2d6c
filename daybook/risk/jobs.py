"""Jobs that estimate default risk and the loss allowance."""

from pyspark.sql import DataFrame, SparkSession

from daybook.history.states import states_on
from daybook.history.timeline import Timeline
from daybook.operators import spans
from daybook.risk import (
    capital,
    defaults,
    ecl,
    lateness,
    lifetime,
    provisions,
    segments,
)
from daybook.risk.repossession import (
    RepossessionAssumptions,
    estimate_repossession_rates,
)
from daybook.sources.portfolio import Portfolio, with_category, with_market
from daybook.storage.scratch import staged
from daybook.storage.tables import Warehouse
from daybook.tuning import Tuning

BACKTEST_DAYS = 360


def history_defaults(
    spark: SparkSession, source: str, tuning: Tuning = Tuning()
) -> DataFrame:
    """Return each account's default flag and fraction repaid as of the last reporting day."""
    return defaults.format_outcomes(
        defaults.outcomes(_load_timeline(spark, source), tuning.default_days)
    )


def history_segmentations(spark: SparkSession, source: str) -> DataFrame:
    """Return each account's risk segment at registration and on first reaching each 10% repayment threshold."""
    return segments.format_segments(
        segments.get_threshold_segments(_load_timeline(spark, source))
    )


def segment_migration(spark: SparkSession, source: str) -> DataFrame:
    """Compute risk segment transitions between repayment thresholds, including accounts that do not advance."""
    return segments.compute_segment_migration(_load_timeline(spark, source))


def censoring_curve(
    spark: SparkSession, source: str, tuning: Tuning = Tuning()
) -> DataFrame:
    """Compute the fraction of censored accounts (outcome unknown) by registration cutoff date."""
    timeline = _load_timeline(spark, source)
    return lifetime.compute_censoring_curve(
        defaults.outcomes(timeline, tuning.default_days), timeline.calendar
    )


def prepare_date_samples(
    spark: SparkSession, source: str, tuning: Tuning = Tuning()
) -> DataFrame:
    """Select the latest registration cutoff within the censoring limit (5% by default) per 10% repayment chunk."""
    timeline = _load_timeline(spark, source)
    outcomes = defaults.outcomes(timeline, tuning.default_days)
    return lifetime.select_sample_dates(
        outcomes, timeline.calendar, tuning.max_censored_percent
    )


def prepare_model_inputs(
    spark: SparkSession, source: str, tuning: Tuning = Tuning()
) -> DataFrame:
    """Build training data for the lifetime default model, with a reproducible random value per row."""
    return lifetime.format_model_inputs(
        ecl.build_training_data(_load_timeline(spark, source).staged(), tuning)
    )


def prepare_model_outputs(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    tuning: Tuning = Tuning(),
) -> DataFrame:
    """Write lifetime default and loss rates, using sampled outcomes for censored accounts."""
    rates = ecl.fit_default_rates(
        _load_timeline(spark, source).staged(), drawn=True, tuning=tuning
    )
    return Warehouse(spark, target).publish("prepare_model_outputs", rates)


def expected_default_rates(
    spark: SparkSession, source: str, tuning: Tuning = Tuning()
) -> DataFrame:
    """Compute lifetime default and loss rates without sampling noise, weighting censored accounts by probability."""
    return ecl.fit_default_rates(
        _load_timeline(spark, source).staged(), drawn=False, tuning=tuning
    )


def history_disablements(spark: SparkSession, source: str) -> DataFrame:
    """Return every period in which an account was disabled, with its duration and whether it ended."""
    return lateness.format_spells(_load_spells(spark, source))


def probability_calculation_survival(spark: SparkSession, source: str) -> DataFrame:
    """Fit Kaplan-Meier curves of disablement duration by repayment bucket."""
    return lateness.fit_survival_curves(_load_spells(spark, source)).orderBy(
        *lateness.CURVE_SORT_COLUMNS
    )


def probability_of_defaulting(
    spark: SparkSession, source: str, tuning: Tuning = Tuning()
) -> DataFrame:
    """Estimate the probability of staying disabled until the horizon (270 days by default), given days disabled."""
    return ecl.fit_lateness_model(_load_timeline(spark, source), tuning)


def reactivation_curve_fit(spark: SparkSession, source: str) -> DataFrame:
    """Fit Weibull curves of disablement duration, which extrapolate to unobserved durations."""
    return lateness.fit_weibull_curves(_load_spells(spark, source))


def survival_by_segment(spark: SparkSession, source: str) -> DataFrame:
    """Fit time-to-reactivation curves by product and risk segment, with standard errors."""
    return lateness.fit_curves_by_segment(_load_timeline(spark, source).staged())


def default_rule_sensitivity(spark: SparkSession, source: str) -> DataFrame:
    """Count the accounts flagged under alternatives to the 180-day default threshold, and how many recover."""
    return lateness.compute_threshold_sensitivity(
        _load_timeline(spark, source).staged()
    )


def repossession_valuation(spark: SparkSession, source: str) -> DataFrame:
    """Compute the observed repossession probability and recovery value, by product category and overall."""
    portfolio = Portfolio(spark, source)
    defaulted = with_category(
        defaults.get_defaulted_accounts(Timeline.of(portfolio)), portfolio.products
    )
    return estimate_repossession_rates(
        defaulted, portfolio.repossessions, by="category"
    )


def predict_ecls(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    repossession: RepossessionAssumptions = RepossessionAssumptions(),
    tuning: Tuning = Tuning(),
) -> DataFrame:
    """Write the daily expected loss of every active account, partitioned by date and clustered by account."""
    timeline = _load_timeline(spark, source).staged()
    model = ecl.LossModel.standard(timeline, tuning)
    predictions = ecl.score_by_day(
        model, timeline, ecl.PREDICTION_COLUMNS, repossession, in_runs=True
    )
    table = Warehouse(spark, target).table("predict_ecls").styled(ecl.DAILY_WRITE_STYLE)
    return table.replace(predictions, partition_by=ecl.PARTITION_BY).read()


def ecl_by_current_threshold(
    spark: SparkSession,
    source: str,
    repossession: RepossessionAssumptions = RepossessionAssumptions(),
    tuning: Tuning = Tuning(),
) -> DataFrame:
    """Compute the daily provision amount per account, without sampling and with lifetime risk counted once."""
    timeline = _load_timeline(spark, source).staged()
    return _score_provisions(timeline, spans.every_day, tuning, repossession).select(
        *ecl.BOOKING_COLUMNS
    )


def monthly_provisions(
    spark: SparkSession, source: str, tuning: Tuning = Tuning()
) -> DataFrame:
    """Compute the loss allowance at each monthly close, by market and impairment stage."""
    portfolio = Portfolio(spark, source)
    scored = _score_provisions(
        Timeline.of(portfolio).staged(), spans.month_starts, tuning
    )
    return provisions.allowance(
        with_market(scored, portfolio.branches), by=["market", "stage"]
    )


def provision_movements(
    spark: SparkSession, source: str, tuning: Tuning = Tuning()
) -> DataFrame:
    """Break down each month's change in the allowance into new accounts, exits and stage transfers."""
    timeline = _load_timeline(spark, source).staged()
    return provisions.movements(
        _score_provisions(timeline, spans.month_starts, tuning),
        states_on(timeline, spans.month_starts),
    )


def provision_sensitivity(
    spark: SparkSession, source: str, tuning: Tuning = Tuning()
) -> DataFrame:
    """Compute the allowance at each monthly close under nine repossession scenarios."""
    timeline = _load_timeline(spark, source).staged()
    return provisions.sensitivity(
        _score_provisions(
            timeline, spans.month_starts, tuning, *provisions.STRESS_SCENARIOS
        )
    )


def collections_worklist(
    spark: SparkSession, source: str, tuning: Tuning = Tuning()
) -> DataFrame:
    """Return the top 20 delinquent accounts per branch by current amount at risk."""
    return provisions.worklist(
        _score_latest_provisions(_load_timeline(spark, source).staged(), tuning)
    )


def provision_audit_sample(
    spark: SparkSession, source: str, tuning: Tuning = Tuning()
) -> DataFrame:
    """Return a reproducible stratified sample of current provisions, with weights that scale it to the portfolio."""
    return provisions.audit_sample(
        _score_latest_provisions(_load_timeline(spark, source).staged(), tuning)
    )


def portfolio_loss_distribution(
    spark: SparkSession,
    source: str,
    correlation: float = capital.CORRELATION,
    tuning: Tuning = Tuning(),
) -> DataFrame:
    """Compute current total loss quantiles under correlated defaults, by market and overall, for sizing capital."""
    portfolio = Portfolio(spark, source)
    scored = _score_latest_provisions(Timeline.of(portfolio).staged(), tuning)
    return capital.compute_loss_quantiles(
        with_market(scored, portfolio.branches), correlation
    )


def default_model_backtest(
    spark: SparkSession, source: str, holdout_days: int = BACKTEST_DAYS
) -> DataFrame:
    """Backtest the loss model against defaults observed in the holdout period (the last 360 days by default)."""
    timeline = _load_timeline(spark, source).staged()
    scored = _score_latest_provisions(timeline.without_last(holdout_days), Tuning())
    return provisions.calibration(defaults.with_default_flag(scored, timeline))


def _load_timeline(spark: SparkSession, source: str) -> Timeline:
    return Timeline.of(Portfolio(spark, source))


def _load_spells(spark: SparkSession, source: str) -> DataFrame:
    return lateness.with_event_flag(
        staged(lateness.find_spell_ends(_load_timeline(spark, source)), "spells")
    )


def _score_provisions(
    timeline: Timeline,
    day_selector: spans.DaySelector,
    tuning: Tuning,
    *scenarios: RepossessionAssumptions
) -> DataFrame:
    return ecl.LossModel.bookable(timeline, tuning).score(
        ecl.get_exposures(timeline, day_selector), *scenarios
    )


def _score_latest_provisions(timeline: Timeline, tuning: Tuning) -> DataFrame:
    return _score_provisions(timeline, spans.on_day(timeline.calendar.last_day), tuning)
