"""Expected credit loss (ECL) per account and day.

An active account has an immediate risk (it is disabled and never reactivates) and a lifetime risk (it defaults
later in repayment). Each comes from a small lookup table, and repossession recovers part of either loss.
Losses are fractions of the financed amount, except for monetary columns such as `exposure` and `provision`.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.columns import double, sql_list, named_exprs, sql_string_list
from daybook.functions.days import midnight, select_unchecked
from daybook.functions.numbers import at_least_zero, cents_to_amount, deterministic_sum
from daybook.history import rules
from daybook.history.timeline import RUN_DATE_COLUMNS, RUN_RATING_EXPRS, Timeline
from daybook.operators.layout import compiled_apart, repartition_by_key_range
from daybook.operators.spans import DaySelector, between, every_day
from daybook.risk import defaults, lateness, lifetime, loss_runs, segments
from daybook.risk.repossession import RepossessionAssumptions
from daybook.risk.segments import (
    AT_REGISTRATION,
    NUM_CHUNKS,
    chunk_index_sql,
    chunk_start_sql,
)
from daybook.storage.columnar import ColumnWriter, RunEncodedRows
from daybook.storage.files import (
    WriteStyle,
    dictionary_encoding_options,
    no_statistics_options,
)
from daybook.storage.scratch import staged
from daybook.tuning import Tuning

# Minimum days disabled for impairment stages 2 and 3.
STAGE_2_DAYS = 30
STAGE_3_DAYS = 180

PARTITION_BY = "reporting_date"

# Each daily partition is split into files of roughly ACCOUNTS_PER_FILE consecutive accounts. A task writes
# DAYS_PER_TASK partitions concurrently, so its memory does not grow with the portfolio or the date range.
ACCOUNTS_PER_FILE = 400_000
DAYS_PER_TASK = 16

PREDICTION_COLUMNS = (
    "account_id",
    "reporting_date",
    "reporting_day",
    "days_disabled",
    "perc_paid",
    "account_segmentation",
    "repayment_prob_churn",
    "repayment_loss",
    "repayment_recoveries",
    "immediate_prob_churn",
    "immediate_loss",
    "immediate_recoveries",
    "immediate_ecl",
    "repayment_ecl",
    "total_loss",
    "total_pchurn",
    "total_ecl",
)
BOOKING_COLUMNS = (
    "account_id",
    "reporting_date",
    "days_disabled",
    "perc_paid",
    "perc_paid_current",
    "account_segmentation",
    "repayment_prob_churn",
    "repayment_loss",
    "immediate_prob_churn",
    "immediate_loss",
    "total_pchurn",
    "total_loss",
    "total_ecl",
    "exposure",
    "provision",
    "stage",
)

# Dictionary-encode only these columns: dictionaries for the rest, across all open files, would exceed the CPU cache.
_LOW_CARDINALITY_COLUMNS = (
    "account_segmentation",
    "days_disabled",
    "perc_paid_current",
    "stage",
    "repayment_prob_churn",
    "repayment_loss",
    "immediate_prob_churn",
)

DAILY_WRITE_STYLE = WriteStyle(
    options={
        "compression": "zstd",
        **no_statistics_options(
            {*PREDICTION_COLUMNS, *BOOKING_COLUMNS} - {"account_id"}
        ),
        **dictionary_encoding_options(*_LOW_CARDINALITY_COLUMNS),
    },
    # Spark falls back to sorting a task's remaining rows once it has this many files open.
    settings={"spark.sql.maxConcurrentOutputFileWriters": str(DAYS_PER_TASK + 1)},
    by_column=ColumnWriter(
        dictionaries=_LOW_CARDINALITY_COLUMNS, statistics=("account_id",)
    ),
)


def get_exposures(
    timeline: Timeline, day_selector: DaySelector = every_day
) -> DataFrame:
    """Return the first in-scope history row for each active account on each selected day."""
    return (
        timeline.row_at(_first_in_scope_index_sql(), day_selector)
        .select(
            "account_id",
            "branch_id",
            "day",
            "reporting_day",
            "days_disabled",
            "perc_paid",
            "repaid_cents",
            *named_exprs(
                financed_cents=rules.FINANCED_CENTS,
                usage_segment="account_segmentation",
            ),
        )
        .transform(compiled_apart)
    )


@dataclass(frozen=True)
class LossModel:
    """An expected credit loss model backed by two fitted lookup tables.

    `lifetime_risk` has at most one row per segment and chunk, and `lateness_risk` one row per repayment
    bucket and calendar day. Neither grows with the portfolio, so both are broadcast.
    """

    lifetime_risk: DataFrame
    lateness_risk: DataFrame

    @classmethod
    def from_rates(
        cls, rates: DataFrame, probabilities: DataFrame, own_threshold_only: bool
    ) -> "LossModel":
        """Build a model, pre-aggregating each chunk's remaining default rates so that scoring is an equi-join.

        Rates are summed over all thresholds. If `own_threshold_only` is set, only the rates of the latest
        threshold reached by an account in that chunk are used.
        """
        chunks_at_risk = (
            f"explode(sequence(0L, bigint(rint(perc_paid_chunk_start * {NUM_CHUNKS}))))"
        )
        remaining_rates = rates.select("*", *named_exprs(chunk=chunks_at_risk))
        if own_threshold_only:
            remaining_rates = remaining_rates.where(
                f"perc_paid_current = {chunk_start_sql('chunk')}"
            )
        return cls(
            remaining_rates.groupBy("account_segmentation", "chunk").agg(
                *named_exprs(
                    repayment_prob_churn=deterministic_sum("p_churn_incr"),
                    repayment_loss=deterministic_sum("r_churn_incr"),
                )
            ),
            probabilities.selectExpr(
                "perc_paid_bucket_start AS bucket",
                "days_since_cutoff AS days_disabled",
                "immediate_prob_churn AS never_resumes",
            ),
        )

    @classmethod
    def standard(cls, timeline: Timeline, tuning: Tuning = Tuning()) -> "LossModel":
        """Fit with sampled outcomes for censored accounts, and lifetime risk summed over all thresholds."""
        rates = fit_default_rates(timeline, drawn=True, tuning=tuning)
        return cls.from_rates(
            rates, fit_lateness_model(timeline, tuning), own_threshold_only=False
        )

    @classmethod
    def bookable(cls, timeline: Timeline, tuning: Tuning = Tuning()) -> "LossModel":
        """Fit without random sampling and with lifetime risk counted once, as required for audited figures."""
        rates = fit_default_rates(timeline, drawn=False, tuning=tuning)
        return cls.from_rates(
            rates, fit_lateness_model(timeline, tuning), own_threshold_only=True
        )

    def staged(self) -> "LossModel":
        """Return a copy with materialized lookup tables, so that repeated scoring does not refit the model."""
        return LossModel(
            staged(self.lifetime_risk, "lifetime-risk"),
            staged(self.lateness_risk, "lateness-risk"),
        )

    def score(
        self, exposures: DataFrame, *scenarios: RepossessionAssumptions
    ) -> DataFrame:
        """Add loss metrics to `get_exposures` rows, once per scenario (default assumptions if none is given)."""
        join_keys = {
            "chunk": chunk_index_sql("perc_paid"),
            "bucket": _repayment_bucket_sql("perc_paid"),
            "account_segmentation": f"IF(chunk = 0, '{AT_REGISTRATION}', usage_segment)",
        }
        return (
            exposures.select("*", *named_exprs(**join_keys))
            .join(
                F.broadcast(self.lifetime_risk),
                ["account_segmentation", "chunk"],
                "left",
            )
            .join(F.broadcast(self.lateness_risk), ["bucket", "days_disabled"], "left")
            .transform(_explode_scenarios, scenarios or (RepossessionAssumptions(),))
            .select("*", *named_exprs(**_loss_exprs()))
        )

    def folded(
        self, scored: DataFrame, runs: DataFrame, repossession: RepossessionAssumptions
    ) -> RunEncodedRows:
        """Pair the output of `score` with its underlying runs of active days for a run-length encoded write."""
        constant_exprs = {
            name: expr
            for name, expr in _stretch_constant_exprs().items()
            if name in scored.columns
        }
        if "provision" in scored.columns:
            constant_exprs["financed"] = cents_to_amount("financed_cents")
        enriched_runs = runs.select(
            "*",
            *named_exprs(
                financed_cents=rules.FINANCED_CENTS,
                perc_paid=rules.SHARE_REPAID,
                chunk=chunk_index_sql("perc_paid"),
            ),
        ).select(
            "*",
            *named_exprs(bucket=_repayment_bucket_sql("perc_paid"), **constant_exprs),
        )
        encoded_runs = select_unchecked(
            enriched_runs,
            "account_id",
            "perc_paid",
            "chunk",
            "bucket",
            *RUN_DATE_COLUMNS,
            *constant_exprs,
            **RUN_RATING_EXPRS,
        )
        decode_runs = partial(
            loss_runs.scored_days,
            columns=tuple(scored.columns),
            recovery=(float(repossession.probability), float(repossession.value)),
            stage_days=(STAGE_2_DAYS, STAGE_3_DAYS),
        )
        return RunEncodedRows(
            scored, encoded_runs, decode_runs, (self.lifetime_risk, self.lateness_risk)
        )


def build_training_data(timeline: Timeline, tuning: Tuning = Tuning()) -> DataFrame:
    """Build the training data for estimating lifetime default rates."""
    outcomes = staged(defaults.outcomes(timeline, tuning.default_days), "outcomes")
    samples = lifetime.select_sample_dates(
        outcomes, timeline.calendar, tuning.max_censored_percent
    )
    return lifetime.build_model_inputs(
        outcomes, segments.get_threshold_segments(timeline), samples
    )


def fit_default_rates(
    timeline: Timeline, drawn: bool, tuning: Tuning = Tuning()
) -> DataFrame:
    return lifetime.default_rates(
        build_training_data(timeline, tuning), drawn, tuning.censored_default_chance
    )


def fit_lateness_model(timeline: Timeline, tuning: Tuning = Tuning()) -> DataFrame:
    spells = lateness.with_event_flag(
        staged(lateness.find_spell_ends(timeline), "spells")
    )
    return lateness.compute_default_probabilities(
        lateness.fit_survival_curves(spells), tuning.horizon_days
    )


def score_by_day(
    model: LossModel,
    timeline: Timeline,
    columns: tuple[str, ...],
    repossession: RepossessionAssumptions,
    first_day: int | None = None,
    in_runs: bool = False,
) -> DataFrame | RunEncodedRows:
    """Score all days, or those from `first_day` on, for a date-partitioned write with `DAILY_WRITE_STYLE`.

    Stretches are shuffled and sorted before expansion into daily rows. Each task expands one sorted account range
    for one block of days, so a partition's files are sorted by account and their ranges do not overlap.
    `in_runs` returns run-length encoded rows, which are much cheaper to write but only usable for writing.
    """
    accounts = timeline.stretches.where("start_day = first_day")
    if first_day is None:
        (first_day,) = accounts.selectExpr(
            f"coalesce(min(first_day), {timeline.calendar.last_day})"
        ).first()
    num_blocks = max(timeline.calendar.last_day - first_day, 0) // DAYS_PER_TASK + 1
    split_stretches = (
        timeline.where(f"{_first_in_scope_index_sql()} IS NOT NULL")
        .in_blocks(DAYS_PER_TASK, first_day)
        .stretches
    )
    repartitioned = repartition_by_key_range(
        split_stretches, "account_id", accounts, ACCOUNTS_PER_FILE, "block", num_blocks
    )
    sorted_timeline = Timeline(
        repartitioned.sortWithinPartitions("account_id"), timeline.calendar
    )
    scored = model.score(
        get_exposures(sorted_timeline, between("block_start", "to_day")), repossession
    ).select(*columns)
    if not in_runs:
        return scored
    runs = sorted_timeline.status_at(_first_in_scope_index_sql()).runs(
        from_day="greatest(start_day, block_start)"
    )
    return model.folded(scored, runs, repossession)


def _repayment_bucket_sql(perc_paid: str) -> str:
    cases = (
        f"WHEN {perc_paid} >= {double(start)} AND {perc_paid} < {double(end)} THEN {double(start)}"
        for start, end in lateness.REPAYMENT_BUCKETS
    )
    return f"CASE {' '.join(cases)} END"


def _first_in_scope_index_sql() -> str:
    """Return SQL for the zero-based index of a day's first in-scope history row, or null if there is none."""
    # A device may be disabled within a stretch, but that cannot change whether it is in scope.
    device_status = rules.device_status("start_day", uses_credit="start_day < off_day")
    device_position = f"IF(statuses[0] IS NULL AND {device_status} IN ({sql_string_list(rules.IN_SCOPE_STATUSES)}), 1, NULL)"
    write_off_positions = (
        f"nullif(int(array_position(statuses, '{status}')), 0)"
        for status in rules.IN_SCOPE_STATUSES
    )
    return f"(coalesce({device_position}, least({sql_list(write_off_positions)})) - 1)"


def _explode_scenarios(
    rows: DataFrame, scenarios: tuple[RepossessionAssumptions, ...]
) -> DataFrame:
    if len(scenarios) == 1:
        return rows.select("*", *named_exprs(**scenarios[0].formulas))
    return rows.select(
        "*",
        F.inline(
            F.array(
                *(F.struct(*named_exprs(**scenario.formulas)) for scenario in scenarios)
            )
        ),
    )


def _stretch_constant_exprs() -> dict[str, str]:
    return {
        "perc_paid_current": chunk_start_sql(
            f"IF(chunk = {NUM_CHUNKS}, chunk - 1, chunk)"
        ),
        "exposure": cents_to_amount("financed_cents - repaid_cents"),
    }


def _loss_exprs() -> dict[str, str]:
    exprs = {
        "reporting_date": midnight("day"),
        **_stretch_constant_exprs(),
        "stage": f"""CASE WHEN days_disabled >= {STAGE_3_DAYS} THEN 3L
            WHEN days_disabled >= {STAGE_2_DAYS} THEN 2L ELSE 1L END""",
        "immediate_prob_churn": "coalesce(never_resumes, 0D)",
        "immediate_loss": "immediate_prob_churn * (1 - perc_paid) + 0D",
    }
    for risk in ("immediate", "repayment"):
        exprs[f"{risk}_recoveries"] = (
            f"{risk}_prob_churn * probability_of_repossession * repossession_value"
        )
        exprs[f"{risk}_ecl"] = at_least_zero(f"{risk}_loss - {risk}_recoveries")
    for total_column, metric in (
        ("total_pchurn", "prob_churn"),
        ("total_loss", "loss"),
        ("total_ecl", "ecl"),
    ):
        exprs[total_column] = (
            f"immediate_{metric} + (1 - immediate_prob_churn) * repayment_{metric}"
        )
    return exprs | {
        "provision": f"total_ecl * {cents_to_amount('financed_cents')} + 0D"
    }
