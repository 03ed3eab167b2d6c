"""Tests for Markov chains, yields and bootstrap intervals against NumPy reference calculations."""

from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pytest

from daybook.cohorts import projection
from daybook.cohorts.jobs import cohort_repayment_intervals
from daybook.reporting import jobs
from daybook.risk import capital
from tests.expected import as_table, to_sorted_records
from tests.portfolios import make_account, day_to_datetime, make_payment, make_write_off


@pytest.fixture(scope="module")
def closes(expected) -> list[dict]:
    return expected["monthly_state_pairs"].to_pylist()


def test_effective_interest_rates_for_extreme_contracts(spark, portfolio_of):
    source = portfolio_of(
        products=[{"product_id": 1, "cash_price": 1100}],
        raw_accounts=[
            make_account(n, registered, product_id=1)
            for n, registered in enumerate(
                [day_to_datetime(0), day_to_datetime(0), day_to_datetime(-29_998)]
            )
        ],
        raw_payments=[
            make_payment(0, day_to_datetime(58), 1000),
            make_payment(1, day_to_datetime(0), 9000),
            make_payment(2, day_to_datetime(0), 4000),
        ],
    ).source
    growth_factors = [
        row["growth_per_30_days"]
        for row in to_sorted_records(jobs.effective_interest_rates(spark, source))
    ]
    assert growth_factors == [1, None, pytest.approx(4**0.001)]


def test_upcoming_cut_offs_list_accounts_whose_included_days_expire(
    spark, portfolio_of
):
    source = portfolio_of(
        raw_accounts=[
            make_account(1, included_days=3.5),
            make_account(2, included_days=5),
            make_account(3, price=30),
            make_account(4),
        ],
        raw_payments=[
            make_payment(1, day_to_datetime(0), 100, down_payment=True),
            make_payment(3, day_to_datetime(0), 30),
            make_payment(4, day_to_datetime(0), 30),
        ],
        raw_write_offs=[make_write_off(4, "DETACHED", day_to_datetime(0))],
    ).source
    cut_offs = [
        (row["account_id"], row["cut_off_date"])
        for row in to_sorted_records(jobs.upcoming_cut_offs(spark, source))
    ]
    assert cut_offs == [(1, day_to_datetime(3)), (2, day_to_datetime(5))]


def test_loss_quantiles_match_monte_carlo_simulation(spark):
    rng = np.random.default_rng(0)
    market_sizes = {"large": 600, "small": 12, "single": 1}
    markets = np.repeat(list(market_sizes), list(market_sizes.values()))
    default_probs = np.r_[1.3, rng.uniform(0.02, 0.9, len(markets) - 1)]
    losses = rng.lognormal(5, 0.7, len(markets))
    losses[1] = 40_000
    provisions = losses * np.minimum(default_probs, 1)
    scored_accounts = pa.table(
        {
            "market": markets,
            "account_id": range(len(markets)),
            "total_pchurn": default_probs,
            "provision": provisions,
        }
    )
    rows = to_sorted_records(
        capital.compute_loss_quantiles(spark.createDataFrame(scored_accounts))
    )
    assert rows == to_sorted_records(
        capital.compute_loss_quantiles(
            spark.createDataFrame(scored_accounts).repartition(5)
        )
    )

    thresholds = np.array(
        [NormalDist().inv_cdf(prob) if prob < 1 else np.inf for prob in default_probs]
    )
    systematic_factor, idiosyncratic_factors = (
        rng.standard_normal((60_000, width), np.float32) for width in (1, len(markets))
    )
    defaults = (
        0.1**0.5 * systematic_factor + 0.9**0.5 * idiosyncratic_factors < thresholds
    )
    assert len(rows) == 16
    for row in rows:
        market_mask = (markets == row["market"]) | (row["market"] is None)
        confidence = row["confidence"]
        margin = 0.05 * (confidence * (1 - confidence)) ** 0.5
        low, high = np.quantile(
            defaults @ (losses * market_mask),
            [confidence - margin, confidence + margin],
        )
        assert 0.99 * low <= row["loss_at_risk"] <= 1.01 * high
        assert (row["accounts"], row["expected_loss"]) == (
            market_mask.sum(),
            pytest.approx(provisions[market_mask].sum()),
        )


def test_projection_matches_worked_example(spark):
    """Cohort 1 is first observed on day 31, cohort 2 is complete, and cohort 3 has paid half as much as cohort 2 on day 1."""
    curves_df = spark.sql("""
        SELECT * FROM VALUES
            (1, 31, 0.5D), (1, 61, 0.625D), (2, 1, 0.25D), (2, 31, 0.5D), (2, 61, 0.875D), (3, 1, 0.125D)
        AS curves(cohort_month, reporting_day, amount_paid_percent)""")
    rows = to_sorted_records(projection.project_curves(curves_df))

    def get_cohort_values(cohort: int, column_name: str) -> list:
        return [row[column_name] for row in rows if row["cohort_month"] == cohort]

    assert get_cohort_values(1, projection.INCREMENT) == [0.1875, None, 0.125]
    assert get_cohort_values(2, "scale_factor") == [None, None, None]
    assert get_cohort_values(2, projection.PROJECTED_SCALED) == [0.25, 0.5, 0.875]
    assert get_cohort_values(3, projection.PROJECTED) == [0.125, 0.375, 0.625]
    assert get_cohort_values(3, projection.PROJECTED_SCALED) == [0.125, 0.25, 0.375]
