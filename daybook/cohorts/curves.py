"""Cohort repayment curves, by age and by share of the contract term."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from daybook.functions.columns import sql_list, named_exprs
from daybook.functions.numbers import floor_div, cents_to_amount, safe_divide
from daybook.history import rules
from daybook.history.daily import account_age
from daybook.history.timeline import Timeline
from daybook.operators import spans
from daybook.operators.layout import compiled_apart

# Curves by age have one point every 30 days.
DAYS_PER_POINT = 30

# Curves by term have a point every 5% up to 200%, provided at least 98% of the cohort has reached it.
TERM_STEP_PERCENT = 5
TERM_HORIZON_PERCENT = 200
MIN_COVERAGE_PERCENT = 98


def with_cohort_and_age(account_days: DataFrame, timeline: Timeline) -> DataFrame:
    """Add each account's `cohort_month` and its `age` at the end of the calendar."""
    return account_days.select(
        "*",
        *named_exprs(
            cohort_month=rules.cohort_start(), age=account_age(timeline.calendar)
        ),
    )


def sample_age_points(
    timeline: Timeline, days_per_point: int = DAYS_PER_POINT
) -> DataFrame:
    """Sample each account every `days_per_point` days (by default, reporting days 1, 31, 61 and so on)."""
    return with_cohort_and_age(
        timeline.days(spans.every_n_days(days_per_point, "day_one")), timeline
    )


def aggregate_by_cohort_age(
    points: DataFrame, cohort_keys: Sequence[str], **agg_exprs: str
) -> DataFrame:
    """Aggregate per cohort and reporting day, up to the age of the cohort's youngest account."""
    return (
        points.groupBy(*cohort_keys, "reporting_day")
        .agg(*named_exprs(age="min(age)", **agg_exprs))
        .select(
            "*",
            *named_exprs(
                _youngest=f"min(age) OVER (PARTITION BY {sql_list(cohort_keys)})"
            ),
        )
        .where("reporting_day <= _youngest")
        .drop("age", "_youngest")
    )


def curves_by_age(points: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the share of its total price that each monthly cohort has paid at each age."""
    return aggregate_by_cohort_age(
        points,
        [*by, "cohort_month"],
        amount_paid_percent=safe_divide("sum(paid_cents)", "sum(price_cents)"),
    )


def curves_by_grain(
    points: DataFrame, by: Sequence[str], grains: Sequence[str] = ("quarter", "year")
) -> DataFrame:
    """Compute curves by age for several cohort grains in one pass, including each point's underlying totals."""
    cohort_structs = sql_list(
        f"struct('{grain}' AS grain, {rules.cohort_start(grain)} AS cohort_start)"
        for grain in grains
    )
    return aggregate_by_cohort_age(
        points.selectExpr("*", f"inline(array({cohort_structs}))"),
        ["grain", *by, "cohort_start"],
        accounts="count(*)",
        paid_total=cents_to_amount("sum(paid_cents)"),
        unlock_price=cents_to_amount("sum(price_cents)"),
        amount_paid_percent=safe_divide("sum(paid_cents)", "sum(price_cents)"),
    )


def curves_by_term(
    timeline: Timeline,
    step_percent: int = TERM_STEP_PERCENT,
    horizon_percent: int = TERM_HORIZON_PERCENT,
    min_coverage_percent: int = MIN_COVERAGE_PERCENT,
) -> DataFrame:
    """Compute the share of the financed amount each monthly cohort has consumed, by share of the term elapsed.

    An account is counted once per step, on its first day in that step: the day it is less than one day's
    progress past the boundary. This avoids a window function and generates only two candidate days per step.
    Integer arithmetic picks between them, since rounding would misplace the many accounts exactly on a boundary.
    """
    step_size = f"{step_percent} * {rules.FINANCED_CENTS}"
    has_negative_term = f"int((rate_cents < 0) <> ({step_size} < 0))"
    enters_step = f"pmod(abs(progress) - {has_negative_term}, nullif(abs({step_size}), 0)) < 100 * abs(rate_cents)"
    overflow_fallback = (
        f"floor(double(billed_centidays) * rate_cents / nullif({step_size}, 0))"
    )
    percent_within_horizon = f"IF(step <= {horizon_percent // step_percent}, double(step) * {step_percent}, NULL)"
    candidate_days = spans.around_period_boundaries(
        period=f"abs(try_divide({step_size}, rate_cents)) / 100",
        anchor="day_one - 1 + included_centidays / 100D",
        also="first_day",
    )
    return (
        timeline.where(
            f"included_centidays IS NOT NULL AND rate_cents <> 0 AND {step_size} <> 0"
        )
        .days(candidate_days)
        .select(
            "*",
            *named_exprs(
                billed_centidays="reporting_day * 100 - included_centidays",
                progress="try_multiply(billed_centidays, rate_cents)",
            ),
        )
        .where("billed_centidays >= 0")
        .where(
            f"day = first_day OR billed_centidays < 100 OR ({enters_step}) IS NOT FALSE"
        )
        .transform(compiled_apart)
        .select(
            "*",
            *named_exprs(
                step=f"coalesce({floor_div('progress', step_size)}, {overflow_fallback})"
            ),
        )
        .groupBy(
            *named_exprs(
                cohort_month=rules.cohort_start(),
                perc_term_elapsed_approx=percent_within_horizon,
            )
        )
        .agg(
            *named_exprs(
                accounts=f"count({percent_within_horizon})",
                amount_paid_percent=safe_divide(
                    "sum(consumed_cents)", f"sum({rules.FINANCED_CENTS})"
                ),
            )
        )
        .select(
            "*",
            *named_exprs(
                cohort_accounts="max(accounts) OVER (PARTITION BY cohort_month)"
            ),
        )
        .where(
            f"accounts > 0 AND 100 * accounts >= {min_coverage_percent} * cohort_accounts"
        )
        .drop("accounts", "cohort_accounts")
    )
