"""Features and labels for predicting default and repayment from an account's first 120 days."""

from dataclasses import replace

from pyspark.sql import DataFrame

from daybook.functions.columns import named_exprs, sql_string_list
from daybook.functions.numbers import clamp, safe_divide
from daybook.history import rules
from daybook.history.timeline import Timeline
from daybook.learning.terms import TERM_COLUMNS, TERM_FEATURES
from daybook.learning.training import ModelSpec
from daybook.operators import spans
from daybook.risk.defaults import IN_DEFAULT_CONDITION

OBSERVED_DAYS = 120
DEFAULT_DAY = 540
REPAYMENT_DAY = 360

_DAYS_PER_MONTH = 30
_MONTHS = range(OBSERVED_DAYS // _DAYS_PER_MONTH)
_REPAID = clamp("perc_paid", 0, 1)


def _projected_share_repaid(daily_cents: str) -> str:
    """Build a SQL expression for the share repaid by the forecast day, assuming `daily_cents` is paid each day."""
    projected_increase = safe_divide(
        f"{REPAYMENT_DAY - OBSERVED_DAYS} * coalesce({daily_cents}, 0)",
        rules.FINANCED_CENTS,
    )
    return clamp(f"perc_paid + {projected_increase}", 0, 1)


_NUMERIC_FEATURES = {
    **TERM_FEATURES,
    **{f"use_{month}": f"use_{month}" for month in _MONTHS},
    "repaid": _REPAID,
    "repaid_at_recent_cash": _projected_share_repaid(
        f"recent_cents / {2 * _DAYS_PER_MONTH}"
    ),
    "repaid_at_recent_use": _projected_share_repaid(f"rate_cents * use_{_MONTHS[-1]}"),
    "repaid_at_full_rate": _projected_share_repaid("rate_cents"),
    "days_late": "log1p(days_disabled)",
    "longest_late": "log1p(longest_late)",
    "long_silent": f"days_disabled >= {_DAYS_PER_MONTH}",
    "cut_offs": "log1p(cut_offs)",
    "paying_days": "log1p(paying_days)",
    "already_in_default": "in_default",
}
_CATEGORICAL_FEATURES = ("product_id", "branch_id")

EARLY_DEFAULT = ModelSpec(
    "early_default",
    is_classifier=True,
    numbers=_NUMERIC_FEATURES,
    categories=_CATEGORICAL_FEATURES,
    fallback=0.5,
)
REPAYMENT_FORECAST = replace(
    EARLY_DEFAULT, name="repayment_forecast", is_classifier=False
)


def default_examples(timeline: Timeline) -> DataFrame:
    """Build examples for accounts with data on day 120, labelled by whether they are in default on day 540."""
    return _build_examples(timeline, DEFAULT_DAY, f"bigint({IN_DEFAULT_CONDITION})")


def repayment_examples(timeline: Timeline) -> DataFrame:
    """Build examples for accounts with a non-null share repaid on day 120, labelled with the share on day 360."""
    return _build_examples(timeline, REPAYMENT_DAY, _REPAID).where(
        "perc_paid IS NOT NULL"
    )


def _build_examples(
    timeline: Timeline, outcome_day: int, outcome_expr: str
) -> DataFrame:
    """Build one example per account.

    To prevent target leakage, features stop at the last observed day and only the label uses the outcome day.
    """

    def day_filter(first_day: int, last_day: int) -> str:
        return f"FILTER (WHERE reporting_day >= {first_day} AND reporting_day <= {last_day})"

    observation_filter = day_filter(1, OBSERVED_DAYS)
    last_day_filter = day_filter(OBSERVED_DAYS, OBSERVED_DAYS)
    in_use = f"int(device_status IN ({sql_string_list(rules.IN_USE_STATUSES)}))"
    return (
        timeline.days(spans.between("day_one", f"day_one + {outcome_day - 1}"))
        .where(f"reporting_day <= {OBSERVED_DAYS} OR reporting_day = {outcome_day}")
        .select(
            "*",
            *named_exprs(
                in_use=in_use, in_default=IN_DEFAULT_CONDITION, outcome=outcome_expr
            ),
        )
        .groupBy("account_id", *_CATEGORICAL_FEATURES, *TERM_COLUMNS)
        .agg(
            *named_exprs(
                label=f"max(outcome) {day_filter(outcome_day, outcome_day)}",
                **{
                    f"use_{m}": f"avg(in_use) {day_filter(m * _DAYS_PER_MONTH + 1, (m + 1) * _DAYS_PER_MONTH)}"
                    for m in _MONTHS
                },
                **{
                    column: f"max({column}) {last_day_filter}"
                    for column in ("perc_paid", "days_disabled", "in_default")
                },
                longest_late=f"max(days_disabled) {observation_filter}",
                cut_offs=f"count_if(day = cut_off_day) {observation_filter}",
                paying_days=f"count_if(instalment_cents > 0) {observation_filter}",
                recent_cents=f"sum(instalment_cents) {day_filter(OBSERVED_DAYS - 2 * _DAYS_PER_MONTH + 1, OBSERVED_DAYS)}",
            )
        )
        .where("in_default IS NOT NULL")
    )
