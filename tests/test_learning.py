"""Tests for ML models: training examples and labels, accuracy on held-out accounts, and data leakage."""

from decimal import Decimal

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from daybook.learning import clusters, first_months, jobs, reactivation
from daybook.learning.training import MAX_ITERATIONS, ModelSpec, fit_and_predict
from tests.expected import as_table, to_sorted_records
from tests.portfolios import make_account

LABEL_TABLES = {
    jobs.early_default_scores: "default_labels",
    jobs.repayment_forecast_model: "repayment_labels",
    jobs.reactivation_scores: "reactivation_labels",
    jobs.resale_value_model: "resale_labels",
}


@pytest.mark.parametrize(
    ("job", "model", "least_area"),
    [
        (jobs.early_default_scores, "early_default", 0.70),
        (jobs.reactivation_scores, "reactivation", 0.60),
    ],
)
def test_classifiers_meet_auc_and_calibration_targets_on_test_set(
    job, model, least_area, spark, sample_data, warehouse
):
    scores_pdf = as_table(
        job(spark, str(sample_data / "sf0.1"), warehouse.path)
    ).to_pandas()
    test_pdf = scores_pdf[scores_pdf.is_test & scores_pdf.label.notna()]
    positives = (test_pdf.label == 1).sum()
    negatives = (test_pdf.label == 0).sum()
    auc = (
        test_pdf.score.rank()[test_pdf.label == 1].sum()
        - positives * (positives + 1) / 2
    ) / (positives * negatives)
    assert auc >= least_area
    assert test_pdf.score.mean() == pytest.approx(test_pdf.label.mean(), abs=0.06)

    report = warehouse.table(f"models/{model}").read().first()
    assert (report.test_rows, report.area_under_roc) == (
        len(test_pdf),
        pytest.approx(auc, abs=1e-3),
    )
    assert 1 < report.iterations < MAX_ITERATIONS
    assert PipelineModel.load(report.model_path).stages


@pytest.mark.parametrize(
    ("job", "model", "greatest_share"),
    [
        (jobs.repayment_forecast_model, "repayment_forecast", 0.8),
        (jobs.resale_value_model, "resale_value", 0.7),
    ],
)
def test_regressors_outperform_mean_baseline_on_test_set(
    job, model, greatest_share, spark, sample_data, warehouse
):
    predictions_pdf = (
        as_table(job(spark, str(sample_data / "sf0.1"), warehouse.path))
        .to_pandas()
        .dropna()
    )
    test_pdf = predictions_pdf[predictions_pdf.is_test]
    estimates = (
        test_pdf.predicted,
        predictions_pdf[~predictions_pdf.is_test].actual.mean(),
    )
    rmse, baseline_rmse = (
        np.sqrt(((test_pdf.actual - estimate) ** 2).mean()) for estimate in estimates
    )
    assert rmse <= greatest_share * baseline_rmse
    report = warehouse.table(f"models/{model}").read().first()
    assert (report.rmse, report.baseline_rmse) == pytest.approx((rmse, baseline_rmse))


@pytest.mark.parametrize(
    "examples",
    [
        first_months.default_examples,
        first_months.repayment_examples,
        reactivation.spell_examples,
    ],
)
def test_features_do_not_leak_future_data(examples, timeline):
    earlier_features_df = examples(timeline.without_last(450)).drop("label")
    assert not earlier_features_df.isEmpty()
    assert earlier_features_df.exceptAll(examples(timeline).drop("label")).isEmpty()


def test_training_ignores_test_set_labels(spark, portfolio_of):
    repossessions = [
        {
            "repossession_id": n,
            "account_id": n,
            "resale_amount": Decimal(900) if n == 5 else None,
        }
        for n in (4, 5)
    ]
    source = portfolio_of(
        raw_accounts=[make_account(4), make_account(5)], repossessions=repossessions
    ).source
    assert [
        row["predicted"]
        for row in to_sorted_records(jobs.resale_value_model(spark, source))
    ] == [0.2, 0.2]


def test_fits_one_coefficient_per_category_without_clipping_predictions(
    spark, warehouse
):
    spec = ModelSpec(
        "levels",
        False,
        {"size": "size"},
        ["kind"],
        fallback=0,
        is_at_most_one=False,
        penalty=1e-6,
    )
    examples_df = spark.range(3000).selectExpr(
        "id AS account_id",
        "id DIV 10 AS kind",
        "id % 2 AS size",
        "double(kind) AS label",
    )
    rows = fit_and_predict(examples_df, spec, warehouse).collect()
    assert [row.prediction for row in rows] == pytest.approx(
        [row.label for row in rows], abs=0.01
    )


def assert_valid_clusters(rows: list[dict], num_clusters: int) -> None:
    profiles_by_cluster = [
        np.array([row["profile"] for row in rows if row["cluster_id"] == n])
        for n in range(num_clusters)
    ]
    assert all(map(len, profiles_by_cluster)) and sum(
        map(len, profiles_by_cluster)
    ) == len(rows)
    assert all(
        previous.mean() >= current.mean()
        for previous, current in zip(profiles_by_cluster, profiles_by_cluster[1:])
    )
    assignments = {(tuple(row["profile"]), row["cluster_id"]) for row in rows}
    assert len(assignments) == len(dict(assignments))
    centroids = [profiles.mean(axis=0) for profiles in profiles_by_cluster]
    distances = [
        np.linalg.norm(row["profile"] - centroids[row["cluster_id"]]) for row in rows
    ]
    assert [row["distance"] for row in rows] == pytest.approx(distances, abs=1e-9)


def test_clusters_explain_most_profile_variance(spark, sample_data, warehouse):
    rows = to_sorted_records(
        jobs.payer_behaviour_clusters(
            spark, str(sample_data / "sf0.01"), warehouse.path
        )
    )
    assert_valid_clusters(rows, 4)
    profiles = np.array([row["profile"] for row in rows])
    assert (
        sum(row["distance"] ** 2 for row in rows)
        <= 0.4 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    )
    assert warehouse.table("models/payer_clusters").read().count() == 4


def create_constant_profiles(spark, num_accounts: int, num_profiles: int):
    return spark.range(num_accounts).selectExpr(
        "id AS account_id", f"array_repeat(id % {num_profiles} / 30, 12) AS profile"
    )


@pytest.mark.parametrize("accounts", [0, 1, 9])
def test_one_cluster_per_distinct_profile_when_fewer_than_k(spark, warehouse, accounts):
    rows = to_sorted_records(
        clusters.cluster_profiles(
            create_constant_profiles(spark, accounts, 3), warehouse.table("centres")
        )
    )
    assert len(rows) == accounts
    assert_valid_clusters(rows, min(accounts, 3))


def test_empty_k_means_clusters_are_filled(spark, warehouse, monkeypatch):
    monkeypatch.setattr(clusters, "_k_means", lambda *_: [[0.1] * 12, [9.0] * 12])
    rows = to_sorted_records(
        clusters.cluster_profiles(
            create_constant_profiles(spark, 20, 6), warehouse.table("centres")
        )
    )
    assert_valid_clusters(rows, 4)
