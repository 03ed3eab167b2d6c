"""Delinquency risk: survival curves and default probabilities for spells (continuous periods of disablement)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from daybook.functions.columns import double, sql_list, named_exprs
from daybook.functions.days import midnight
from daybook.functions.numbers import safe_divide
from daybook.history.timeline import Timeline
from daybook.operators import spans
from daybook.operators.survival import fit_weibull, fit_kaplan_meier
from daybook.risk.defaults import per_status

# Spells are grouped into these buckets by fraction repaid.
REPAYMENT_BUCKETS = ((0.0, 0.1), (0.1, 0.5), (0.5, 1.0))

# An account still disabled after this many days is treated as a loss.
HORIZON_DAYS = 270

# Candidate thresholds for the sensitivity analysis of the default rule.
CANDIDATE_DEFAULT_DAYS = (30, 60, 90, 120, 180, 270, 360)

BUCKET_COLUMNS = ["perc_paid_bucket_start", "perc_paid_bucket_end"]
CURVE_SORT_COLUMNS = [*BUCKET_COLUMNS, "days_since_cutoff"]


def find_spell_ends(timeline: Timeline) -> DataFrame:
    """Return one row per disablement spell, with the account's state as of the spell's last `day`.

    Credit only decreases within a stretch, so a spell can only end on a stretch's last day.
    """
    return (
        timeline.where("off_day <= end_day")
        .days(spans.on_day("to_day"))
        .where("days_disabled IS NOT NULL")
        .select(
            "*",
            *named_exprs(
                next_spell="lead(cut_off_day) OVER (PARTITION BY account_id ORDER BY start_day)"
            ),
        )
        .where("NOT next_spell <=> cut_off_day")
        .select(
            "account_id",
            "product_id",
            "cut_off_day",
            "day",
            "device_status",
            "statuses",
            "perc_paid",
            *named_exprs(duration="days_disabled"),
        )
    )


def with_event_flag(spell_ends: DataFrame) -> DataFrame:
    """Add `event`: 1 if the spell has ended, 0 if it is right-censored at the latest day across all spells."""
    latest_day = spell_ends.selectExpr("max(day)").scalar()
    return spell_ends.withColumn("event", (spell_ends["day"] < latest_day).cast("long"))


def format_spells(spells: DataFrame) -> DataFrame:
    return per_status(spells).select(
        "account_id",
        *named_exprs(reporting_date=midnight("day")),
        "reporting_date_status",
        "perc_paid",
        "duration",
        "event",
    )


def fit_survival_curves(spells: DataFrame) -> DataFrame:
    """Fit a Kaplan-Meier curve per repayment bucket: the probability of still being disabled after each duration."""
    duration_window = f"PARTITION BY {sql_list(BUCKET_COLUMNS)} ORDER BY duration"
    return fit_kaplan_meier(_assign_repayment_buckets(spells), BUCKET_COLUMNS).select(
        "at_risk",
        "num_obs",
        "num_events",
        *named_exprs(
            censored="num_obs - num_events",
            survival_proba="survival",
            prob_cum="1 - survival",
            prob_dens=f"lag(survival, 1, 1D) OVER ({duration_window}) - survival",
            row_num=f"bigint(row_number() OVER ({duration_window}))",
        ),
        *BUCKET_COLUMNS,
        *named_exprs(days_since_cutoff="duration"),
    )


def compute_default_probabilities(
    curves: DataFrame, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Compute the probability that a spell lasts until the horizon, conditional on its duration so far.

    Falls back to the curve's minimum survival probability if no spell's duration equals the horizon.
    """
    bucket_window = f"PARTITION BY {sql_list(BUCKET_COLUMNS)}"
    horizon_survival = f"IF(days_since_cutoff = {horizon_days}, survival_proba, NULL)"
    conditional_survival = safe_divide(
        "coalesce(survival_limit_at_par270, survival_limit)", "survival_func"
    )
    return curves.select(
        *BUCKET_COLUMNS,
        "days_since_cutoff",
        *named_exprs(
            survival_limit_at_par270=f"max({horizon_survival}) OVER ({bucket_window})",
            survival_limit=f"min(survival_proba) OVER ({bucket_window})",
            survival_func="survival_proba",
        ),
    ).select(
        "*",
        *named_exprs(
            immediate_prob_churn=f"IF(days_since_cutoff <= {horizon_days}, {conditional_survival}, 1D)"
        ),
    )


def fit_weibull_curves(spells: DataFrame) -> DataFrame:
    """Fit a Weibull curve per repayment bucket. A spell that ends on its first day has a duration of one day."""
    durations = _assign_repayment_buckets(spells).select(
        *BUCKET_COLUMNS, "event", *named_exprs(duration="duration + 1")
    )
    return fit_weibull(durations, ["perc_paid_bucket_start"]).withColumnRenamed(
        "scale", "scale_days"
    )


def fit_curves_by_segment(timeline: Timeline) -> DataFrame:
    """Fit Kaplan-Meier curves with standard errors, by product and risk segment as of the disablement date."""
    group_columns = ["product_id", "account_segmentation"]
    segments = (
        timeline.rows(spans.on_days("start_day", "next_cut_off_day"))
        .where("day = cut_off_day AND place = 0")
        .select("account_id", "cut_off_day", "account_segmentation")
    )
    spells = with_event_flag(find_spell_ends(timeline)).join(
        segments, ["account_id", "cut_off_day"]
    )
    return fit_kaplan_meier(spells, group_columns).select(
        *group_columns,
        "duration",
        "at_risk",
        "num_events",
        *named_exprs(
            survival_proba="IF(num_events < at_risk, survival, 0D)",
            standard_error="IF(num_events < at_risk, survival * sqrt(variance_sum), NULL)",
        ),
    )


def compute_threshold_sensitivity(
    timeline: Timeline, thresholds: Sequence[int] = CANDIDATE_DEFAULT_DAYS
) -> DataFrame:
    """Count the spells and accounts flagged by each days-disabled threshold, and how many cured or paid off."""
    payoff_flags = timeline.days(spans.on_day(timeline.calendar.last_day)).select(
        "account_id", *named_exprs(paid_off="paid_cents >= price_cents")
    )
    thresholds_sql = (
        f"explode(array({sql_list(f'{threshold}L' for threshold in thresholds)}))"
    )
    flagged = (
        with_event_flag(find_spell_ends(timeline))
        .select("*", *named_exprs(limit_days=thresholds_sql))
        .where("duration >= limit_days")
        .groupBy("account_id", "limit_days")
        .agg(*named_exprs(spells="count(*)", cured="sum(event)"))
        .join(payoff_flags, "account_id")
    )
    zero_counts = payoff_flags.sparkSession.sql(
        f"SELECT {thresholds_sql} AS limit_days, 0L AS spells, 0L AS cured"
    )
    return (
        flagged.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("limit_days")
        .agg(
            *named_exprs(
                spells="sum(spells)",
                cured_spells="sum(cured)",
                cure_rate=safe_divide("sum(cured)", "sum(spells)"),
                accounts="count(account_id)",
                paid_off_accounts="count_if(paid_off)",
            )
        )
    )


def _assign_repayment_buckets(spells: DataFrame) -> DataFrame:
    """Explode spells by status and assign buckets. Upper bounds are inclusive; the last bucket is the fallback."""
    *bounded_buckets, last_bucket = REPAYMENT_BUCKETS

    def bucket_bound_sql(index: int) -> str:
        cases = (
            f"WHEN perc_paid <= {double(bucket[1])} THEN {double(bucket[index])}"
            for bucket in bounded_buckets
        )
        return f"CASE {' '.join(cases)} ELSE {double(last_bucket[index])} END"

    return per_status(spells).select(
        "*",
        *named_exprs(
            **{
                name: bucket_bound_sql(index)
                for index, name in enumerate(BUCKET_COLUMNS)
            }
        ),
    )
