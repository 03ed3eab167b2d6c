"""Survival curves from spells with a `duration` and an `event` flag (1 observed, 0 right-censored).

Spells are first aggregated by group and duration. The estimators run on those aggregates, whose size
is bounded by the length of the calendar regardless of the number of spells in a group.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from daybook.functions.columns import sql_list, named_exprs
from daybook.functions.roots import array_sum, bisect

# Bisection bounds for the natural log of the Weibull shape parameter.
LOG_SHAPE_BOUNDS = (-20.0, 60.0)


def build_life_table(spells: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count observations (`num_obs`) and events (`num_events`) per group and duration."""
    return spells.groupBy(*by, "duration").agg(
        *named_exprs(num_obs="count(*)", num_events="sum(event)")
    )


def fit_kaplan_meier(spells: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the life table with `at_risk`, the Kaplan-Meier `survival` estimate and Greenwood's `variance_sum`.

    A duration at which all remaining spells end would take the curve to zero. Its term is excluded
    from both estimates; callers can detect this case with `num_events = at_risk`.
    """
    group_window = f"PARTITION BY {sql_list(by)}"
    running_window = f"{group_window} ORDER BY duration ROWS UNBOUNDED PRECEDING"
    return (
        build_life_table(spells, by)
        .select(
            "*",
            *named_exprs(
                at_risk=f"sum(num_obs) OVER ({group_window} ORDER BY duration DESC ROWS UNBOUNDED PRECEDING)"
            ),
        )
        .select("*", *named_exprs(_survivors="nullif(at_risk - num_events, 0)"))
        .select(
            "*",
            *named_exprs(
                survival=f"exp(sum(ln(_survivors / at_risk)) OVER ({running_window}))",
                variance_sum=f"sum(num_events / at_risk / _survivors) OVER ({running_window})",
            ),
        )
        .drop("_survivors")
    )


def fit_weibull(spells: DataFrame, by: Sequence[str]) -> DataFrame:
    """Fit a Weibull distribution per group by maximum likelihood, returning `shape`, `scale` and `log_likelihood`.

    Durations must be positive. For a given shape the optimal scale has a closed form, which leaves one
    equation in the shape (Cohen, "Maximum likelihood estimation in the Weibull distribution", 1965).
    Without an event before the longest duration the likelihood has no maximum and all three are null.
    """

    def weighted_sum_sql(shape: str, factor: str = "1") -> str:
        return array_sum(
            "cells",
            lambda cell: f"{cell}.num_obs * exp({shape} * {cell}.log_time) * {factor}",
        )

    def profile_score_sql(log_shape: str) -> str:
        shape = f"exp({log_shape})"
        return f"1 / {shape} + mean_event_log_time - {weighted_sum_sql(shape, 'element.log_time')} / {weighted_sum_sql(shape)}"

    # Normalize durations by the group maximum so that exponentiation cannot overflow.
    return (
        build_life_table(spells, by)
        .select(
            "*",
            *named_exprs(
                log_time=f"ln(duration / max(duration) OVER (PARTITION BY {sql_list(by)}))"
            ),
        )
        .groupBy(*by)
        .agg(
            *named_exprs(
                spells="sum(num_obs)",
                events="sum(num_events)",
                longest="max(duration)",
                mean_event_log_time="try_divide(sum(num_events * log_time), sum(num_events))",
                cells="sort_array(collect_list(struct(log_time, num_obs)))",
            )
        )
        .select(
            "*",
            *named_exprs(
                shape=f"IF(mean_event_log_time < 0, exp({bisect(profile_score_sql, *LOG_SHAPE_BOUNDS)}), NULL)",
                log_exposure=f"ln(try_divide({weighted_sum_sql('shape')}, events))",
                scale="longest * exp(log_exposure / shape)",
                log_likelihood="events * (ln(shape / longest) - log_exposure + (shape - 1) * mean_event_log_time - 1)",
            ),
        )
        .select(*by, "spells", "events", "shape", "scale", "log_likelihood")
    )
