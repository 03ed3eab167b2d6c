"""Jobs that fit a model, save it with its holdout metrics, and return its predictions."""

from pyspark.sql import DataFrame, SparkSession

from daybook.functions.columns import named_exprs
from daybook.functions.days import midnight
from daybook.history.timeline import Timeline
from daybook.learning import clusters, first_months, reactivation, resale
from daybook.learning.training import fit_and_predict
from daybook.sources.portfolio import Portfolio
from daybook.storage.tables import Warehouse


def early_default_scores(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Predict each account's probability of being in default on day 540 from its first 120 days."""
    examples = first_months.default_examples(Timeline.of(Portfolio(spark, source)))
    predictions = fit_and_predict(
        examples, first_months.EARLY_DEFAULT, Warehouse(spark, target)
    )
    return predictions.select(
        "account_id", "is_test", "label", *named_exprs(score="prediction")
    )


def repayment_forecast_model(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Predict each account's share repaid by day 360 from its first 120 days."""
    examples = first_months.repayment_examples(Timeline.of(Portfolio(spark, source)))
    predictions = fit_and_predict(
        examples, first_months.REPAYMENT_FORECAST, Warehouse(spark, target)
    )
    return predictions.select(
        "account_id", "is_test", *named_exprs(actual="label", predicted="prediction")
    )


def reactivation_scores(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Predict the probability that an account cut off for a week reactivates within 30 days without a visit."""
    examples = reactivation.spell_examples(Timeline.of(Portfolio(spark, source)))
    predictions = fit_and_predict(
        examples, reactivation.REACTIVATION, Warehouse(spark, target)
    )
    return predictions.select(
        "account_id",
        *named_exprs(spell_start=midnight("cut_off_day")),
        "is_test",
        "label",
        *named_exprs(score="prediction")
    )


def resale_value_model(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Predict the resale value of each repossessed device, sold or unsold, as a share of its price."""
    portfolio = Portfolio(spark, source)
    examples = resale.resale_examples(
        portfolio.repossessions, portfolio.accounts, portfolio.products
    )
    predictions = fit_and_predict(
        examples, resale.RESALE_VALUE, Warehouse(spark, target)
    )
    return predictions.select(
        "repossession_id",
        "account_id",
        "is_test",
        *named_exprs(actual="label", predicted="prediction")
    )


def payer_behaviour_clusters(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Cluster accounts into four groups by first-year usage, as a learned alternative to the fixed risk segments."""
    profiles = clusters.usage_profiles(Timeline.of(Portfolio(spark, source)))
    return clusters.cluster_profiles(
        profiles, Warehouse(spark, target).table("models/payer_clusters")
    )
