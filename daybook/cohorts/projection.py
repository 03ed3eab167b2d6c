"""Cohort curve projections, based on the repayment progress of the most recent preceding cohorts.

These functions operate on curves, whose size depends on the calendar rather than the number of accounts.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.cohorts.curves import DAYS_PER_POINT, curves_by_age
from daybook.functions.columns import sql_list, named_exprs
from daybook.functions.days import midnight, months_later, utc_day
from daybook.functions.numbers import cents_to_amount, safe_divide
from daybook.history import rules
from daybook.storage.scratch import staged

# The benchmark at each age is the mean of the six latest cohorts that have reached it.
BENCHMARK_COHORTS = 6
HOLDOUT_DAYS = (90, 180, 360)

PROJECTED = "projected_and_actual_amount_paid_percent"
PROJECTED_SCALED = f"{PROJECTED}_with_scale_factor"
INCREMENT = f"{PROJECTED}_incr"
INCREMENT_SCALED = f"{INCREMENT}_with_scale_factor"


def benchmark_curve(
    curves: DataFrame,
    by: Sequence[str] = (),
    num_cohorts: int = BENCHMARK_COHORTS,
    days_per_point: int = DAYS_PER_POINT,
) -> DataFrame:
    """Average the latest cohorts' opening share paid and monthly increment for each month of age."""
    recency_window = (
        f"PARTITION BY {sql_list([*by, 'reporting_month'])} ORDER BY cohort_month DESC"
    )
    return (
        _monthly_increments(curves, by, days_per_point)
        .select("*", *named_exprs(recency=f"row_number() OVER ({recency_window})"))
        .where(f"recency <= {num_cohorts}")
        .groupBy(*by, "reporting_month")
        .agg(
            *named_exprs(
                cohorts="count(*)",
                oldest_cohort="min(cohort_month)",
                newest_cohort="max(cohort_month)",
                projected_paid_percent_incr="avg(amount_paid_percent_incr)",
                reference_paid_percent="avg(amount_paid_percent - amount_paid_percent_incr)",
            )
        )
    )


def project_curves(
    curves: DataFrame,
    by: Sequence[str] = (),
    num_cohorts: int = BENCHMARK_COHORTS,
    days_per_point: int = DAYS_PER_POINT,
) -> DataFrame:
    """Extend each cohort to every age that any cohort has reached, filling gaps from the benchmark.

    The scaled variant multiplies the benchmark by the cohort's relative performance to date: its highest
    actual share paid divided by the benchmark's lowest opening share among the months being filled.
    """
    cohort_keys = [*by, "cohort_month"]
    month_keys = [*by, "reporting_month"]
    grid = (
        _monthly_increments(curves, by, days_per_point)
        .groupBy(*by)
        .agg(
            *named_exprs(
                cohorts="collect_set(cohort_month)",
                months="collect_set(reporting_month)",
            )
        )
        .select(*by, "months", *named_exprs(cohort_month="explode(cohorts)"))
        .select(*cohort_keys, *named_exprs(reporting_month="explode(months)"))
    )
    cohort_window = f"PARTITION BY {sql_list(cohort_keys)}"
    gap_fill_columns = named_exprs(
        projected_paid_percent_incr="IF(amount_paid_percent IS NULL, projected_paid_percent_incr, NULL)",
        reference_paid_percent="IF(amount_paid_percent IS NULL, reference_paid_percent, NULL)",
    )
    scale_factor = safe_divide(
        f"max(amount_paid_percent) OVER ({cohort_window})",
        f"min(reference_paid_percent) OVER ({cohort_window})",
    )
    increments = {
        name: f"coalesce(amount_paid_percent_incr, {factor} * projected_paid_percent_incr)"
        for name, factor in ((INCREMENT, "1"), (INCREMENT_SCALED, "scale_factor"))
    }
    running_totals = {
        name: f"sum({increment}) OVER ({cohort_window} ORDER BY reporting_month)"
        for name, increment in (
            (PROJECTED, INCREMENT),
            (PROJECTED_SCALED, INCREMENT_SCALED),
        )
    }
    return (
        grid.join(
            _monthly_increments(curves, by, days_per_point),
            [*cohort_keys, "reporting_month"],
            "left",
        )
        .join(benchmark_curve(curves, by, num_cohorts, days_per_point), month_keys)
        .select(
            *cohort_keys,
            "reporting_month",
            "amount_paid_percent",
            "amount_paid_percent_incr",
            *gap_fill_columns,
        )
        .select("*", *named_exprs(scale_factor=scale_factor))
        .select("*", *named_exprs(**increments))
        .select("*", *named_exprs(**running_totals))
        .orderBy(*cohort_keys, "reporting_month")
    )


def cash_forecast(projection: DataFrame, accounts: DataFrame) -> DataFrame:
    """Forecast cash collections from existing contracts for each calendar month after their last actuals."""
    cohort_values = accounts.groupBy(
        *named_exprs(cohort_month=rules.cohort_start())
    ).agg(*named_exprs(value=cents_to_amount("sum(price_cents)")))
    last_actual_month = "max(IF(amount_paid_percent IS NULL, NULL, reporting_month)) OVER (PARTITION BY cohort_month)"
    return (
        projection.select("*", *named_exprs(last_actual=last_actual_month))
        .where("reporting_month > last_actual")
        .join(cohort_values, "cohort_month", "left")
        .groupBy(
            *named_exprs(
                forecast_month=midnight(
                    months_later(utc_day("cohort_month"), "reporting_month")
                )
            )
        )
        .agg(
            *named_exprs(
                cohorts="count(*)",
                expected_cash=f"coalesce(sum(value * {INCREMENT}), 0)",
                expected_cash_scaled=f"coalesce(sum(value * {INCREMENT_SCALED}), 0)",
            )
        )
    )


def backtest(
    points: DataFrame, holdout_days: Sequence[int] = HOLDOUT_DAYS
) -> DataFrame:
    """Compare the projection as of each holdout cutoff with subsequent actual repayments.

    Truncating the calendar only reduces account ages, so one pass over the points yields the curves for
    every cutoff. A holdout of 0 gives the untruncated curves.
    """
    holdout_literals = sql_list(f"{days}L" for days in sorted({0, *holdout_days}))
    truncated_points = (
        points.select(
            "*", *named_exprs(holdout_days=f"explode(array({holdout_literals}))")
        )
        .withColumn("age", F.expr("age - holdout_days"))
        .where("reporting_day <= age")
    )
    curves = staged(curves_by_age(truncated_points, by=["holdout_days"]), "cut-curves")
    actuals = _monthly_increments(curves.where("holdout_days = 0"), by=()).select(
        "cohort_month",
        "reporting_month",
        *named_exprs(actual_percent="amount_paid_percent"),
    )
    return (
        project_curves(curves.where("holdout_days > 0"), by=["holdout_days"])
        .join(actuals, ["cohort_month", "reporting_month"])
        .where("amount_paid_percent IS NULL AND actual_percent IS NOT NULL")
        .select(
            "holdout_days",
            "cohort_month",
            "reporting_month",
            "actual_percent",
            *named_exprs(
                projected_percent=PROJECTED,
                projected_percent_scaled=PROJECTED_SCALED,
                miss="projected_percent - actual_percent",
                miss_scaled="projected_percent_scaled - actual_percent",
            ),
        )
    )


def _monthly_increments(
    curves: DataFrame, by: Sequence[str], days_per_point: int = DAYS_PER_POINT
) -> DataFrame:
    """Return curve points by month of age, with the increment over the previous point. Cohorts start from zero."""
    previous_share = f"lag(amount_paid_percent) OVER (PARTITION BY {sql_list([*by, 'cohort_month'])} ORDER BY reporting_day)"
    return curves.select(
        *by,
        "cohort_month",
        "amount_paid_percent",
        *named_exprs(
            reporting_month=f"double(reporting_day DIV {days_per_point})",
            amount_paid_percent_incr=f"amount_paid_percent - IF(reporting_day > 1, {previous_share}, 0)",
        ),
    )
