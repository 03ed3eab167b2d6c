"""Lifetime default rates: the probability of default in each 10% chunk of an account's repayment.

Recently registered accounts have not had time to default late in repayment, so including them would bias
the rates downward. Each chunk is therefore estimated only on accounts registered early enough that almost
all of them have completed the chunk or defaulted. The few that have not are *censored*.
"""

from pyspark.sql import DataFrame

from daybook.functions.columns import double, named_exprs
from daybook.functions.days import midnight
from daybook.functions.draws import uniform
from daybook.functions.numbers import deterministic_sum
from daybook.history.calendar import Calendar
from daybook.operators import spans
from daybook.risk.defaults import PUBLISHED_OUTCOME_EXPRS
from daybook.risk.segments import NUM_CHUNKS, chunk_start_sql

# A sample may contain up to 5% censored accounts. These are assigned a 40% default probability,
# spread evenly over the remaining chunks.
MAX_CENSORED_PERCENT = 5
CENSORED_DEFAULT_PROBABILITY = 0.4

_START = chunk_start_sql("index_chunk")
_END = chunk_start_sql("index_chunk + 1")
_CHUNK_BOUNDS = {"perc_paid_chunk_start": _START, "perc_paid_chunk_end": _END}


def compute_censoring_curve(outcomes: DataFrame, calendar: Calendar) -> DataFrame:
    """Compute the cumulative account count and censored fraction per chunk and registration cutoff date."""
    return spans.every_day(_build_censoring_intervals(outcomes, calendar)).select(
        "index_chunk",
        *named_exprs(sample_end_date=midnight("day")),
        "accounts",
        "censored_accounts",
        *named_exprs(censored_percent="censored_accounts / accounts"),
    )


def select_sample_dates(
    outcomes: DataFrame,
    calendar: Calendar,
    max_censored_percent: int = MAX_CENSORED_PERCENT,
) -> DataFrame:
    """Select each chunk's latest registration cutoff date that keeps censoring within `max_censored_percent`."""
    return (
        _build_censoring_intervals(outcomes, calendar)
        .where(f"100 * censored_accounts <= {max_censored_percent} * accounts")
        .groupBy("index_chunk")
        .agg(*named_exprs(**_CHUNK_BOUNDS, sample_end_date=midnight("max(to_day)")))
    )


def build_model_inputs(
    outcomes: DataFrame, segments: DataFrame, samples: DataFrame, seed: int = 0
) -> DataFrame:
    """Build one row per outcome, threshold reached and eligible sample, with a uniform random value `rnd`."""
    all_samples = samples.selectExpr("collect_list(struct(*))").scalar()
    return (
        outcomes.join(segments, "account_id", "left")
        .withColumn("samples", all_samples)
        .selectExpr("*", "inline(samples)")
        .where("registered_at < sample_end_date")
        .select(
            "*",
            *named_exprs(
                rnd=uniform(
                    seed, "account_id", "coalesce(threshold, -1)", "index_chunk"
                )
            ),
        )
        .drop("samples")
    )


def format_model_inputs(inputs: DataFrame) -> DataFrame:
    return inputs.select(
        *named_exprs(
            **PUBLISHED_OUTCOME_EXPRS, perc_paid_current=chunk_start_sql("threshold")
        ),
        "account_segmentation",
        "index_chunk",
        *_CHUNK_BOUNDS,
        "sample_end_date",
        "rnd",
    )


def default_rates(
    inputs: DataFrame,
    drawn: bool,
    censored_default_probability: float = CENSORED_DEFAULT_PROBABILITY,
) -> DataFrame:
    """Compute the default probability (p) and loss rate (r) per threshold, segment and chunk.

    If `drawn` is set, censored outcomes are sampled using `rnd`; otherwise they are weighted by probability.
    A censored account within the chunk contributes to the loss rate but not to the default probability.
    The `_incr` columns cover a single chunk; `p_churn` and `r_churn` also include all later chunks.
    """
    chunk_probability = (
        f"({double(censored_default_probability)} / ({NUM_CHUNKS} - index_chunk))"
    )

    def imputed_defaults_sql(upper_bound: str) -> str:
        is_censored = f"has_defaulted = 0 AND perc_paid < {upper_bound}"
        return (
            f"count_if({is_censored} AND rnd < {chunk_probability})"
            if drawn
            else f"count_if({is_censored}) * {chunk_probability}"
        )

    defaulted_in_chunk = (
        f"has_defaulted = 1 AND {_START} <= perc_paid AND perc_paid < {_END}"
    )
    observed_loss = f"coalesce({deterministic_sum(f'IF({defaulted_in_chunk}, 1 - perc_paid, NULL)')}, 0)"
    imputed_loss = f"{imputed_defaults_sql(_END)} * (1 - {_START})"
    remaining_window = (
        "PARTITION BY threshold, account_segmentation ORDER BY index_chunk DESC"
    )
    return (
        inputs.groupBy(
            "threshold", "account_segmentation", "index_chunk", "sample_end_date"
        )
        .agg(
            *named_exprs(
                number_of_accounts="count(*)",
                p_churn_incr=f"(count_if({defaulted_in_chunk}) + {imputed_defaults_sql(_START)}) / count(*)",
                r_churn_incr=f"({observed_loss} + {imputed_loss}) / count(*)",
            )
        )
        .select(
            *named_exprs(perc_paid_current=chunk_start_sql("threshold")),
            "account_segmentation",
            "sample_end_date",
            *named_exprs(**_CHUNK_BOUNDS),
            "number_of_accounts",
            "p_churn_incr",
            "r_churn_incr",
            *named_exprs(
                p_churn=f"sum(p_churn_incr) OVER ({remaining_window})",
                r_churn=f"sum(r_churn_incr) OVER ({remaining_window})",
            ),
        )
    )


def _build_censoring_intervals(outcomes: DataFrame, calendar: Calendar) -> DataFrame:
    """Compute running total and censored counts per chunk, each valid from one registration date until the next."""
    registration_window = "PARTITION BY index_chunk ORDER BY first_day"
    return (
        outcomes.select(
            "*", *named_exprs(index_chunk=f"explode(sequence(0L, {NUM_CHUNKS - 1}))")
        )
        .groupBy("index_chunk", "first_day")
        .agg(
            *named_exprs(
                joined="count(*)",
                censored=f"count_if(has_defaulted = 0 AND perc_paid < {_END})",
            )
        )
        .select(
            "index_chunk",
            *named_exprs(
                from_day="first_day",
                to_day=f"lead(first_day, 1, {calendar.last_day + 1}) OVER ({registration_window}) - 1",
                accounts=f"sum(joined) OVER ({registration_window})",
                censored_accounts=f"sum(censored) OVER ({registration_window})",
            ),
        )
    )
