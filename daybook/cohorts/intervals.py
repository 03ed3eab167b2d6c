"""Bootstrap confidence intervals for cohort curves."""

from pyspark.sql import DataFrame

from daybook.cohorts.curves import aggregate_by_cohort_age
from daybook.functions.columns import double, named_exprs
from daybook.functions.draws import uniform_to_poisson, uniform
from daybook.functions.numbers import safe_divide

RESAMPLES = 200
CONFIDENCE = 0.95


def bootstrap_repayment_intervals(
    points: DataFrame,
    resamples: int = RESAMPLES,
    confidence: float = CONFIDENCE,
    seed: int = 0,
) -> DataFrame:
    """Estimate each curve point, its standard error and confidence interval from accounts with a positive price.

    Uses the Poisson bootstrap: each account gets an independent Poisson(1) weight per resample, so all
    resamples are aggregated in one pass and no cohort is collected into a single task. Resample 0 weights
    every account by 1 and gives the point estimate. One draw per account and resample covers all of the
    account's points, whose number is bounded by the calendar. A draw of zero adds no rows to the resample.
    """
    tail_probability = (1 - confidence) / 2
    resample_filter = "FILTER (WHERE resample > 0)"
    resampled_shares = (
        points.groupBy("account_id", "cohort_month", "age", "price_cents")
        .agg(*named_exprs(curve="collect_list(struct(reporting_day, paid_cents))"))
        .select("*", *named_exprs(resample=f"explode(sequence(0, {resamples}))"))
        .select(
            "*",
            *named_exprs(
                draw=uniform(seed, "account_id", "resample"),
                weight=f"IF(price_cents > 0, IF(resample = 0, 1, {uniform_to_poisson('draw')}), 0)",
            ),
        )
        .where("resample = 0 OR weight > 0")
        .selectExpr(
            "cohort_month", "age", "price_cents", "resample", "weight", "inline(curve)"
        )
        .groupBy("cohort_month", "reporting_day", "resample")
        .agg(
            *named_exprs(
                age="min(age)",
                drawn="sum(weight)",
                share=safe_divide(
                    "sum(weight * paid_cents)", "sum(weight * price_cents)"
                ),
            )
        )
    )
    return aggregate_by_cohort_age(
        resampled_shares,
        ["cohort_month"],
        accounts="min_by(drawn, resample)",
        amount_paid_percent="min_by(share, resample)",
        # Round off floating-point noise, which depends on the order in which resamples are merged.
        standard_error=f"round(stddev(share) {resample_filter}, 10)",
        lower_bound=f"percentile(share, {double(tail_probability)}) {resample_filter}",
        upper_bound=f"percentile(share, {double(1 - tail_probability)}) {resample_filter}",
    ).where("accounts > 0")
