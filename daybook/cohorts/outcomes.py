"""Cohort outcomes: defaults and payoffs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from daybook.cohorts.curves import (
    DAYS_PER_POINT,
    aggregate_by_cohort_age,
    with_cohort_and_age,
)
from daybook.functions.columns import named_exprs
from daybook.functions.numbers import floor_div, sum_cents_as_amount
from daybook.history import rules
from daybook.history.timeline import Timeline
from daybook.operators import spans
from daybook.operators.quantiles import compute_exact_percentiles
from daybook.risk.defaults import DEFAULT_DAYS, IN_DEFAULT_CONDITION


def default_curves(timeline: Timeline) -> DataFrame:
    """Compute cumulative defaults and exposure at default for each monthly cohort, by age."""
    is_curve_point = f"reporting_day % {DAYS_PER_POINT} = 1"
    may_enter_default = f"{IN_DEFAULT_CONDITION} AND (day = start_day OR days_disabled = {DEFAULT_DAYS})"
    exposure_at_default = f"""first(IF({IN_DEFAULT_CONDITION}, {rules.OUTSTANDING_CENTS}, NULL), true)
        OVER (PARTITION BY account_id ORDER BY day ROWS UNBOUNDED PRECEDING)"""
    points = (
        timeline.days()
        .where(f"{is_curve_point} OR ({may_enter_default})")
        .select("*", *named_exprs(owed_cents=exposure_at_default))
        .where(is_curve_point)
    )
    return aggregate_by_cohort_age(
        with_cohort_and_age(points, timeline),
        ["cohort_month"],
        accounts="count(*)",
        defaulted_accounts="count(owed_cents)",
        default_rate="count(owed_cents) / count(*)",
        defaulted_exposure=sum_cents_as_amount("owed_cents"),
    )


def unlock_days(timeline: Timeline) -> DataFrame:
    """Return the first fully paid reporting day and the nominal term of each account with reporting dates."""
    term_centidays = f"{floor_div(f'100 * {rules.FINANCED_CENTS}', 'rate_cents')} + included_centidays"
    return (
        timeline.days(spans.on_day("start_day"))
        .groupBy(
            "account_id",
            "product_id",
            "registered_at",
            *named_exprs(term_centidays=term_centidays),
        )
        .agg(
            *named_exprs(
                unlock_day="min(reporting_day) FILTER (WHERE paid_cents >= price_cents)"
            )
        )
        .select("*", *named_exprs(cohort_quarter=rules.cohort_start("quarter")))
    )


def summarize_unlock_times(unlocks: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate `unlock_days` rows into total and on-time payoff counts and time-to-payoff percentiles."""
    return compute_exact_percentiles(
        unlocks,
        by,
        "unlock_day",
        {"median_days": 50, "p90_days": 90},
        accounts="true",
        unlocked_accounts="unlock_day IS NOT NULL",
        on_time_accounts="100 * (unlock_day - 1) <= term_centidays",
    )
