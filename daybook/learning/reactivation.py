"""Features and labels for predicting which accounts cut off for a week will reactivate without intervention."""

from pyspark.sql import DataFrame

from daybook.functions.columns import named_exprs
from daybook.functions.numbers import clamp, safe_divide
from daybook.history.timeline import Timeline
from daybook.learning.terms import TERM_COLUMNS, TERM_FEATURES
from daybook.learning.training import ModelSpec
from daybook.operators import spans
from daybook.operators.credit import CUMULATIVE_WINDOW
from daybook.risk.lateness import find_spell_ends

# A cut-off spell is scored on day 7 and labelled by whether it ends within the next 30 days.
SCORED_AFTER_DAYS = 7
RESUMES_BEFORE_DAYS = 37

_CATEGORICAL_FEATURES = ("product_id", "branch_id")

# These features affect the odds of reactivation non-linearly, so the model also includes their squares.
_QUADRATIC_FEATURES = {
    "repaid": clamp("perc_paid", 0, 1),
    "recent_use": "usage_rate_last_180d",
    "lifetime_use": clamp(
        safe_divide("credited_cents", "double(rate_cents) * reporting_day"), 0, 1
    ),
    "days_per_payment": f"log1p({safe_divide('repaid_cents', 'double(rate_cents) * paying_days')}) / 2",
    "days_last_bought": f"log1p({safe_divide('last_instalment_cents', 'rate_cents')}) / 2",
    "mean_earlier_duration": "log1p(mean_earlier_duration) / 2",
}

REACTIVATION = ModelSpec(
    name="reactivation",
    is_classifier=True,
    numbers={
        **TERM_FEATURES,
        **_QUADRATIC_FEATURES,
        **{
            f"{name}_squared": f"pow({expr}, 2)"
            for name, expr in _QUADRATIC_FEATURES.items()
        },
        "age": "log1p(reporting_day)",
        "paying_days": "log1p(paying_days)",
        "has_booking": "has_booking",
        "earlier_spells": "log1p(earlier_spells)",
        "earlier_long_spells": "log1p(earlier_long_spells)",
        "earlier_lost_months": "log1p(earlier_lost_months)",
        "long_spell_share": "earlier_long_spells / (earlier_spells + 2)",
        "previous_duration": "log1p(previous_duration)",
    },
    categories=_CATEGORICAL_FEATURES,
    fallback=0.5,
)


def spell_examples(timeline: Timeline) -> DataFrame:
    """Build one example per cut-off spell lasting at least a week, with features as of day 7.

    The label is null until 30 more days have passed.
    """
    spell_window = "PARTITION BY account_id ORDER BY cut_off_day"
    over_prior_spells = (
        f"OVER ({spell_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    is_outcome_known = (
        f"cut_off_day + {RESUMES_BEFORE_DAYS} <= {timeline.calendar.last_day}"
    )
    spells = (
        find_spell_ends(timeline)
        .select(
            "account_id",
            "cut_off_day",
            "duration",
            *named_exprs(
                day=f"cut_off_day + {SCORED_AFTER_DAYS}",
                label=f"IF({is_outcome_known}, bigint(duration < {RESUMES_BEFORE_DAYS}), NULL)",
                earlier_spells=f"count(*) {over_prior_spells}",
                earlier_long_spells=f"count_if(duration >= {SCORED_AFTER_DAYS}) {over_prior_spells}",
                earlier_lost_months=f"count_if(duration >= {RESUMES_BEFORE_DAYS}) {over_prior_spells}",
                mean_earlier_duration=f"avg(duration) {over_prior_spells}",
                previous_duration=f"lag(duration) OVER ({spell_window})",
            ),
        )
        .where(f"duration >= {SCORED_AFTER_DAYS}")
        .drop("duration")
    )
    return spells.join(_snapshot_week_after_cut_offs(timeline), ["account_id", "day"])


def _snapshot_week_after_cut_offs(timeline: Timeline) -> DataFrame:
    payment_history = timeline.stretches.select(
        "*",
        *named_exprs(
            paying_days=f"count_if(start_instalment_cents > 0) OVER ({CUMULATIVE_WINDOW})",
            last_instalment_cents=f"last(nullif(greatest(start_instalment_cents, 0), 0), true) OVER ({CUMULATIVE_WINDOW})",
        ),
    )
    scoring_days = spans.on_days(
        *(
            f"{day} + {SCORED_AFTER_DAYS}"
            for day in ("prior_cut_off_day", "next_cut_off_day")
        )
    )
    return (
        Timeline(payment_history, timeline.calendar)
        .row_at("0", scoring_days)
        .select(
            "account_id",
            "day",
            "reporting_day",
            "perc_paid",
            "repaid_cents",
            "credited_cents",
            "paying_days",
            "last_instalment_cents",
            "usage_rate_last_180d",
            *_CATEGORICAL_FEATURES,
            *TERM_COLUMNS,
            *named_exprs(has_booking="element_at(statuses, -1) IS NOT NULL"),
        )
    )
