"""Tuning parameters for the cohort and risk models, passed to jobs and builds as a single config object."""

from dataclasses import dataclass, fields

from daybook.cohorts import curves, projection
from daybook.risk import defaults, lateness, lifetime


@dataclass(frozen=True)
class Tuning:
    """Model parameters. Each default is documented in the module that defines it."""

    days_per_point: int = curves.DAYS_PER_POINT
    term_step_percent: int = curves.TERM_STEP_PERCENT
    term_horizon_percent: int = curves.TERM_HORIZON_PERCENT
    min_coverage_percent: int = curves.MIN_COVERAGE_PERCENT
    benchmark_cohorts: int = projection.BENCHMARK_COHORTS
    default_days: int = defaults.DEFAULT_DAYS
    max_censored_percent: int = lifetime.MAX_CENSORED_PERCENT
    censored_default_chance: float = lifetime.CENSORED_DEFAULT_PROBABILITY
    horizon_days: int = lateness.HORIZON_DAYS

    @classmethod
    def parse(cls, text: str) -> "Tuning":
        """Parse comma-separated overrides such as `default_days=120,horizon_days=210`."""
        field_types = {field.name: field.type for field in fields(cls)}
        overrides = dict(pair.split("=") for pair in text.split(",") if pair)
        if unknown_keys := overrides.keys() - field_types.keys():
            raise ValueError(f"unknown tuning points: {sorted(unknown_keys)}")
        return cls(
            **{name: field_types[name](value) for name, value in overrides.items()}
        )

    @property
    def term_grid(self) -> tuple[int, int, int]:
        """The step, horizon and minimum coverage percentages for term-based curves."""
        return (
            self.term_step_percent,
            self.term_horizon_percent,
            self.min_coverage_percent,
        )
