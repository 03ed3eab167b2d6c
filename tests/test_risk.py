"""Test loss model behavior that SQL alone cannot express: random draws, sampling and refitting."""

import random

import numpy as np
import pyarrow.compute as pc
import pytest

from daybook.risk import ecl, jobs, lifetime
from daybook.risk.repossession import RepossessionAssumptions
from tests.expected import as_table, to_sorted_records
from tests.portfolios import generate_edge_case_tables


@pytest.fixture(scope="module")
def inputs(timeline):
    return as_table(lifetime.format_model_inputs(ecl.build_training_data(timeline)))


def test_random_draws_are_uniform_and_unique_per_account_threshold_and_chunk(inputs):
    draws = inputs["rnd"].to_numpy()
    assert 0 <= draws.min() and draws.max() < 1
    assert abs(draws.mean() - 0.5) <= 1 / np.sqrt(len(draws))
    keys = inputs.group_by(
        ["account_id", "perc_paid_current", "index_chunk"]
    ).aggregate([])
    assert len(set(draws)) == keys.num_rows


def test_random_draws_are_independent_of_input_order(spark, inputs, portfolio_of):
    shuffled = {
        name: random.Random(4).sample(rows, len(rows))
        for name, rows in generate_edge_case_tables().items()
    }
    assert to_sorted_records(
        jobs.prepare_model_inputs(spark, portfolio_of(**shuffled).source)
    ) == to_sorted_records(inputs)


def test_negative_repaid_fraction_falls_below_first_chunk(spark):
    outcomes_df = spark.sql(
        """
        SELECT 0 AS threshold, 'A' AS account_segmentation, 0L AS index_chunk, NULL AS sample_end_date, *
        FROM VALUES (0, -0.5D), (0, 0.05D), (1, -0.5D), (1, 0.05D) AS outcomes(has_defaulted, perc_paid)"""
    )
    rates = lifetime.default_rates(outcomes_df, drawn=False).first()
    assert (rates.p_churn_incr, rates.r_churn_incr) == pytest.approx(
        ((0.04 + 1) / 4, (0.04 + 0.04 + 0.95) / 4)
    )


def test_scoring_at_bucket_and_chunk_boundaries(spark):
    lifetime_rates_df = spark.sql(
        """
        SELECT 'A' AS account_segmentation, 0.25D AS p_churn_incr, 0.125D AS r_churn_incr, *
        FROM VALUES (0.1D, 0.1D), (0.1D, 0.9D), (0.5D, 0.9D) AS rates(perc_paid_current, perc_paid_chunk_start)"""
    )
    lateness_rates_df = spark.sql(
        """
        SELECT 5L AS days_since_cutoff, *
        FROM VALUES (0D, 0.1D), (0.1D, 0.2D), (0.5D, 0.5D) AS late(perc_paid_bucket_start, immediate_prob_churn)"""
    )
    exposures_df = spark.sql("""
        SELECT explode(array(0.09D, 0.1D, 0.5D, 0.99D, 1D)) AS perc_paid, 5L AS days_disabled, 'A' AS usage_segment,
            0L AS day, 100L AS financed_cents, 0L AS repaid_cents""")

    def get_scores(
        own_threshold_only: bool, column: str, *scenarios: RepossessionAssumptions
    ) -> list:
        model = ecl.LossModel.from_rates(
            lifetime_rates_df, lateness_rates_df, own_threshold_only
        )
        return [
            row[column]
            for row in to_sorted_records(
                model.score(exposures_df, *scenarios).select("perc_paid", column)
            )
        ]

    assert get_scores(False, "immediate_prob_churn") == [0.1, 0.2, 0.5, 0.5, 0]
    assert get_scores(False, "repayment_prob_churn") == [None, 0.75, 0.5, 0.5, None]
    assert get_scores(True, "repayment_prob_churn") == [None, 0.5, 0.25, None, None]
    assert get_scores(False, "immediate_ecl", RepossessionAssumptions(0.5, 0.5))[
        2:4
    ] == [0.125, 0]
