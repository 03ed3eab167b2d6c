"""Unexpected loss under correlated defaults, using the Vasicek one-factor model.

An account defaults when a weighted sum of a systematic factor (the economic state) and an idiosyncratic factor
falls below its threshold. Defaults are conditionally independent given the economic state. Each market's
highest-variance accounts are simulated individually. The total loss of the rest uses a normal approximation,
with the mean and variance computed from a histogram of their thresholds. This covers every account while
keeping the number of random draws independent of portfolio size.
"""

from collections.abc import Sequence
from math import ceil, sqrt

from pyspark.sql import DataFrame

from daybook.functions.columns import double, sql_list, named_exprs
from daybook.functions.draws import uniform
from daybook.functions.normal import normal_cdf, normal_quantile
from daybook.functions.numbers import deterministic_sum
from daybook.operators.layout import compiled_apart, spread_by
from daybook.storage.scratch import staged

CORRELATION = 0.1
CONFIDENCE_LEVELS = (0.5, 0.9, 0.95, 0.99)

# The systematic factor is sampled at evenly spaced quantiles, each with several idiosyncratic draws.
NUM_ECONOMIC_STATES = 1000
DRAWS_PER_ECONOMIC_STATE = 12

NUM_SIMULATED_ACCOUNTS = 256
THRESHOLD_DECIMALS = 2

_FIXED_POINT_SCALE = 10_000


def compute_loss_quantiles(
    scored: DataFrame,
    correlation: float = CORRELATION,
    confidence_levels: Sequence[float] = CONFIDENCE_LEVELS,
    num_simulated_accounts: int = NUM_SIMULATED_ACCOUNTS,
) -> DataFrame:
    """Compute total loss quantiles per `market` and overall (null market), given one scored row per account."""
    exposures = scored.select(
        "market",
        "account_id",
        "provision",
        *named_exprs(chance="IF(total_pchurn > 1, 1D, total_pchurn)"),
    )
    accounts = (
        staged(exposures, "exposed")
        .where("provision IS NOT NULL AND chance > 0")
        .select(
            "*",
            *named_exprs(
                loss="provision / chance", threshold=normal_quantile("chance")
            ),
        )
    )
    variance_window = "PARTITION BY market ORDER BY loss * loss * chance * (1 - chance) DESC, account_id"
    simulated_accounts = accounts.select(
        "*", *named_exprs(rank=f"row_number() OVER ({variance_window})")
    ).where(f"rank <= {num_simulated_accounts}")
    remaining_accounts = accounts.join(simulated_accounts, "account_id", "left_anti")

    market_rollup = named_exprs(market="explode(array(market, NULL))")
    scenario_losses = (
        _simulate_account_losses(simulated_accounts, correlation)
        .unionByName(_approximate_normal_losses(remaining_accounts, correlation))
        .select(*market_rollup, "scenario", "loss")
        .groupBy("market", "scenario")
        .agg(*named_exprs(loss=deterministic_sum("loss")))
    )
    num_scenarios = NUM_ECONOMIC_STATES * DRAWS_PER_ECONOMIC_STATE
    sorted_losses = "sort_array(collect_list(loss))"
    quantile_pairs = sql_list(
        f"{double(level)}, losses[{ceil(round(level * num_scenarios, 6)) - 1}]"
        for level in confidence_levels
    )
    return (
        scenario_losses.unionByName(
            accounts.select(*market_rollup, "provision"), allowMissingColumns=True
        )
        .groupBy("market")
        .agg(
            *named_exprs(
                accounts="count(provision)",
                expected=deterministic_sum("provision"),
                losses=sorted_losses,
            )
        )
        .selectExpr(
            "*",
            f"stack({len(confidence_levels)}, {quantile_pairs}) AS (confidence, at_risk)",
        )
        .select(
            "market",
            "confidence",
            "accounts",
            *named_exprs(
                expected_loss="expected",
                loss_at_risk="at_risk",
                unexpected_loss="at_risk - expected",
            ),
        )
    )


def _explode_economic_states(df: DataFrame, correlation: float) -> DataFrame:
    """Explode rows by `economy` and derive the conditional default probability, `chance`, from `threshold`."""
    conditional_threshold = f"(threshold - {double(sqrt(correlation))} * {normal_quantile('share')}) / {double(sqrt(1 - correlation))}"
    return (
        spread_by(df, "market", "threshold")
        .select(
            "*",
            *named_exprs(economy=f"explode(sequence(0, {NUM_ECONOMIC_STATES - 1}))"),
        )
        .select(
            "*",
            *named_exprs(
                share=f"(economy + 0.5D) / {NUM_ECONOMIC_STATES}",
                margin=conditional_threshold,
                chance=normal_cdf("margin"),
            ),
        )
    )


def _explode_scenarios(df: DataFrame) -> DataFrame:
    scenario_ids = f"sequence(economy, {NUM_ECONOMIC_STATES * DRAWS_PER_ECONOMIC_STATE - 1}, {NUM_ECONOMIC_STATES})"
    return df.select("*", *named_exprs(scenario=f"explode({scenario_ids})"))


def _simulate_account_losses(accounts: DataFrame, correlation: float) -> DataFrame:
    """Simulate losses per market and scenario, using fixed-point sums for speed and order independence."""
    exposures = accounts.select(
        "market",
        "account_id",
        "threshold",
        *named_exprs(units=f"bigint(loss * {_FIXED_POINT_SCALE})"),
    )
    loss_units = f"IF({uniform(1, 'account_id', 'scenario')} < chance, units, 0)"
    scenarios = _explode_scenarios(
        compiled_apart(_explode_economic_states(exposures, correlation))
    )
    return scenarios.groupBy("market", "scenario").agg(
        *named_exprs(loss=f"sum({loss_units}) / {_FIXED_POINT_SCALE}")
    )


def _approximate_normal_losses(accounts: DataFrame, correlation: float) -> DataFrame:
    histogram = accounts.groupBy(
        "market", *named_exprs(threshold=f"round(threshold, {THRESHOLD_DECIMALS})")
    ).agg(
        *named_exprs(
            losses=deterministic_sum("loss"),
            squares="double(sum(CAST(loss * loss AS DECIMAL(38, 4))))",
        )
    )
    variance = "double(sum(CAST(squares * chance * (1 - chance) AS DECIMAL(38, 4))))"
    moments = (
        _explode_economic_states(histogram, correlation)
        .groupBy("market", "economy")
        .agg(*named_exprs(mean=deterministic_sum("losses * chance"), variance=variance))
    )
    sampled_loss_exprs = named_exprs(
        luck=uniform(2, "market", "scenario"),
        loss=f"mean + sqrt(variance) * {normal_quantile('luck')}",
    )
    return (
        _explode_scenarios(moments)
        .select("market", "scenario", *sampled_loss_exprs)
        .drop("luck")
    )
