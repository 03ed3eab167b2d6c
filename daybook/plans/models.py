"""Table and view definitions for a full build, each expressed in terms of its upstream models."""

from functools import cached_property

from pyspark.sql import DataFrame

from daybook.cohorts import curves, projection
from daybook.history import daily
from daybook.history.calendar import Calendar
from daybook.history.stretches import daily_payments
from daybook.history.timeline import INTERVAL_WRITE_CONFIG, Timeline
from daybook.risk import defaults, ecl, lateness, lifetime, segments
from daybook.risk.repossession import RepossessionAssumptions
from daybook.sources import cleaning
from daybook.storage.builds import (
    ACCOUNTS,
    DAILY_PAYMENTS,
    OUTCOMES,
    PAYMENTS,
    SEGMENTS,
    SPELL_ENDS,
    TIMELINE,
    WRITE_OFFS,
)
from daybook.storage.files import WriteStyle
from daybook.storage.tables import Warehouse
from daybook.tuning import Tuning

# Each build snapshots its typed inputs, so its views are unaffected by later changes to the raw tables.
INPUT_MODELS = {
    ACCOUNTS: lambda portfolio: portfolio.accounts,
    PAYMENTS: lambda portfolio: portfolio.payments.drop("memo"),
    WRITE_OFFS: lambda portfolio: portfolio.write_offs,
}

# Tables are listed in dependency order, which is also the write order.
HISTORY_MODELS = {
    DAILY_PAYMENTS: lambda models: daily_payments(models[PAYMENTS]),
    "date_spine": lambda models: models.calendar.spine(models.warehouse.spark),
    TIMELINE: lambda models: Timeline.build(
        models[ACCOUNTS], models[DAILY_PAYMENTS], models.calendar, models[WRITE_OFFS]
    ).stretches,
    "accounts_history_beginner": lambda models: daily.basic_history(
        models.timeline, in_runs=True
    ),
    "accounts_history_advanced": lambda models: daily.full_history(
        models.timeline, in_runs=True
    ),
    SEGMENTS: lambda models: segments.get_threshold_segments(models.timeline),
    SPELL_ENDS: lambda models: lateness.find_spell_ends(models.timeline),
}
TUNED_MODELS = {
    OUTCOMES: lambda models: defaults.outcomes(
        models.timeline, models.tuning.default_days
    ),
    "cohorts_beginner": lambda models: curves.curves_by_age(
        curves.sample_age_points(models.timeline, models.tuning.days_per_point)
    ),
    "cohorts_advanced": lambda models: curves.curves_by_term(
        models.timeline, *models.tuning.term_grid
    ),
    "prepare_model_outputs": lambda models: models.default_rates(drawn=True),
    "predict_ecls": lambda models: ecl.score_by_day(
        models.loss_model,
        models.timeline,
        ecl.PREDICTION_COLUMNS,
        models.repossession,
        in_runs=True,
    ),
}
SUMMARY_TABLES = (SEGMENTS, SPELL_ENDS, OUTCOMES)
TABLES = tuple(
    name
    for name in HISTORY_MODELS | TUNED_MODELS
    if name not in (DAILY_PAYMENTS, TIMELINE, *SUMMARY_TABLES)
)
PARTITION_COLUMNS = {"predict_ecls": ecl.PARTITION_BY}
WRITE_STYLES = {
    TIMELINE: INTERVAL_WRITE_CONFIG,
    "accounts_history_beginner": daily.HISTORY_WRITE_CONFIG,
    "accounts_history_advanced": daily.HISTORY_WRITE_CONFIG,
    "predict_ecls": ecl.DAILY_WRITE_STYLE,
}

VIEWS = {
    "cleaned_accounts": lambda models: cleaning.format_accounts(models[ACCOUNTS]),
    "cleaned_payments": lambda models: cleaning.format_payments(models[PAYMENTS]),
    "cleaned_write_offs": lambda models: cleaning.format_write_offs(models[WRITE_OFFS]),
    "cohort_projection_model": lambda models: projection.project_curves(
        models["cohorts_beginner"],
        (),
        models.tuning.benchmark_cohorts,
        models.tuning.days_per_point,
    ),
    "history_defaults": lambda models: defaults.format_outcomes(models.outcomes),
    "history_segmentations": lambda models: segments.format_segments(models.segments),
    "prepare_date_samples": lambda models: lifetime.select_sample_dates(
        models.outcomes, models.calendar, models.tuning.max_censored_percent
    ),
    "prepare_model_inputs": lambda models: lifetime.format_model_inputs(models.inputs),
    "history_disablements": lambda models: lateness.format_spells(models.spells),
    "probability_calculation_survival": lambda models: models.survival.orderBy(
        *lateness.CURVE_SORT_COLUMNS
    ),
    "probability_of_defaulting": lambda models: lateness.compute_default_probabilities(
        models.survival, models.tuning.horizon_days
    ),
    "repossession_valuation_parameters": lambda models: models.repossession.as_table(
        models.warehouse.spark
    ),
}

# Noise-free counterparts of the sampled rates and losses. Readable by name, but not registered as temp views.
BOOKABLE_MODELS = {
    "expected_default_rates": lambda models: models.default_rates(drawn=False),
    "ecl_by_current_threshold": lambda models: models.bookable_model.score(
        ecl.get_exposures(models.timeline), models.repossession
    ).select(*ecl.BOOKING_COLUMNS),
}


class ModelRegistry:
    """Look up a build's models by name. Tables are read from storage; views are derived from tables.

    Tuned tables are read from `warehouse`. Other tables are read from `base`, which defaults to `warehouse`.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        repossession: RepossessionAssumptions,
        tuning: Tuning,
        base: Warehouse | None = None,
    ):
        self.warehouse = warehouse
        self.repossession = repossession
        self.tuning = tuning
        self._base = base or warehouse
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            build_view = (VIEWS | BOOKABLE_MODELS).get(name)
            warehouse = self.warehouse if name in TUNED_MODELS else self._base
            # Builds published by earlier versions have no materialized summary tables, so compute them as views.
            if name in SUMMARY_TABLES and not warehouse.table(name).exists():
                build_view = (HISTORY_MODELS | TUNED_MODELS)[name]
            self._opened[name] = (
                build_view(self) if build_view else warehouse.table(name).read()
            )
        return self._opened[name]

    def store(self, name: str) -> None:
        table = self.warehouse.table(name).styled(WRITE_STYLES.get(name, WriteStyle()))
        table.replace(
            (HISTORY_MODELS | TUNED_MODELS)[name](self),
            partition_by=PARTITION_COLUMNS.get(name),
        )

    def register(self) -> None:
        """Register every model in `TABLES` and `VIEWS` as a temp view in this session."""
        for name in (*TABLES, *VIEWS):
            self[name].createOrReplaceTempView(name)

    def default_rates(self, drawn: bool) -> DataFrame:
        return lifetime.default_rates(
            self.inputs, drawn, self.tuning.censored_default_chance
        )

    @cached_property
    def calendar(self) -> Calendar:
        return Calendar.of(self[DAILY_PAYMENTS])

    @cached_property
    def timeline(self) -> Timeline:
        return Timeline(self[TIMELINE], self.calendar, is_stored=True)

    @cached_property
    def outcomes(self) -> DataFrame:
        return self[OUTCOMES]

    @cached_property
    def segments(self) -> DataFrame:
        return self[SEGMENTS]

    @cached_property
    def inputs(self) -> DataFrame:
        return lifetime.build_model_inputs(
            self.outcomes, self.segments, self["prepare_date_samples"]
        )

    @cached_property
    def spells(self) -> DataFrame:
        return lateness.with_event_flag(self[SPELL_ENDS])

    @cached_property
    def survival(self) -> DataFrame:
        return lateness.fit_survival_curves(self.spells)

    @cached_property
    def loss_model(self) -> ecl.LossModel:
        rates = self["prepare_model_outputs"]
        probabilities = self["probability_of_defaulting"]
        return ecl.LossModel.from_rates(rates, probabilities, own_threshold_only=False)

    @cached_property
    def bookable_model(self) -> ecl.LossModel:
        rates = self["expected_default_rates"]
        probabilities = self["probability_of_defaulting"]
        return ecl.LossModel.from_rates(rates, probabilities, own_threshold_only=True)
