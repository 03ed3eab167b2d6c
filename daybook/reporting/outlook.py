"""Markov chain forecasts that assume each product's observed monthly transition rates stay constant."""

from pyspark.sql import DataFrame

from daybook.functions.columns import named_exprs, sql_string_list
from daybook.history.states import FINAL_STATES, STATES
from daybook.operators import markov

FORECAST_MONTHS = 24

_STATE_NAMES = f"array({sql_string_list(STATES)})"


def count_monthly_transitions(monthly_closes: DataFrame) -> DataFrame:
    """Count transitions between state indices. Rows with a null `to_state` represent the latest close."""
    state_indices = {
        "from_state": f"int(array_position({_STATE_NAMES}, state)) - 1",
        "to_state": f"int(array_position({_STATE_NAMES}, next_state)) - 1",
    }
    return monthly_closes.groupBy(
        "product_id", "branch_id", *named_exprs(**state_indices)
    ).agg(*named_exprs(moves="count(*)"))


def compute_outcome_probabilities(transitions: DataFrame) -> DataFrame:
    """Compute the probabilities of eventual write-off and payoff, per product and state."""
    return (
        _estimate_product_matrices(transitions)
        .select("*", *named_exprs(ends=markov.absorption_probabilities_sql("matrix")))
        .select("*", *named_exprs(origin="explode(seen)"))
        .select(
            "product_id",
            *named_exprs(
                state=f"{_STATE_NAMES}[origin]",
                moves="moves[origin]",
                p_written_off=f"least(ends[origin][{STATES.index('WRITTEN_OFF')}], 1)",
                p_unlocked=f"least(ends[origin][{STATES.index('UNLOCKED')}], 1 - p_written_off)",
            ),
        )
    )


def forecast_runoff(transitions: DataFrame, months: int = FORECAST_MONTHS) -> DataFrame:
    """Forecast expected account counts per branch, state and month, starting from the latest close."""
    distributions_sql = markov.state_distributions_sql("matrix", "origin", months)
    forecasts = (
        _estimate_product_matrices(transitions)
        .select("*", *named_exprs(origin="explode(seen)"))
        .select(
            "origin",
            *named_exprs(product="product_id", path=f"flatten({distributions_sql})"),
        )
    )
    latest_close = transitions.where("to_state IS NULL")
    return (
        latest_close.join(
            forecasts,
            latest_close["product_id"].eqNullSafe(forecasts["product"])
            & (latest_close["from_state"] == forecasts["origin"]),
        )
        .selectExpr(
            "branch_id", "moves AS accounts", "posexplode(path) AS (cell, chance)"
        )
        .groupBy("branch_id", "cell")
        .agg(*named_exprs(expected_accounts="sum(accounts * chance)"))
        .select(
            "branch_id",
            *named_exprs(
                months_ahead=f"cell DIV {len(STATES)}",
                state=f"{_STATE_NAMES}[cell % {len(STATES)}]",
            ),
            "expected_accounts",
        )
    )


def _estimate_product_matrices(transitions: DataFrame) -> DataFrame:
    return markov.estimate_transition_matrices(
        transitions,
        ["product_id"],
        len(STATES),
        [STATES.index(s) for s in FINAL_STATES],
    )
