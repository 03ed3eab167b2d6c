"""Expand intervals into daily rows with Arrow, inside the write task.

Transferring a daily row from the JVM to the Parquet encoder costs more than encoding it. Spark therefore evaluates
the business rules once per *run* (consecutive days of one interval with one status) and transfers only the runs.
This module derives the values that vary by day: the date, remaining credit, days late and usage flag counts.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from sys import modules

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from daybook.functions.days import MICROS_PER_DAY
from daybook.history.rules import SEGMENT_THRESHOLDS, USAGE_WINDOW_ROWS

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(modules[__name__])

# Maximum daily rows per batch, which bounds task memory regardless of run length.
DAYS_AT_ONCE = 2**16


@dataclass
class Runs:
    """A batch of runs from `Timeline.runs`, each covering `run_days` days starting at `from_day`."""

    rows: pa.RecordBatch

    def in_order(self) -> Iterator["Days"]:
        """Yield all daily rows in run order, in batches of at most `DAYS_AT_ONCE`."""
        lengths = self.rows["run_days"].to_numpy()
        ends = np.cumsum(lengths)
        starts = ends - lengths
        for batch_start in range(0, ends[-1], DAYS_AT_ONCE):
            batch_end = min(batch_start + DAYS_AT_ONCE, ends[-1])
            run_indices = np.repeat(
                np.arange(len(ends)),
                ends.clip(batch_start, batch_end) - starts.clip(batch_start, batch_end),
            )
            yield Days(
                self,
                run_indices,
                np.arange(batch_start, batch_end) - starts[run_indices],
            )

    def by_day(self) -> Iterator["Days"]:
        """Yield one batch per day from the runs covering it. Expects non-null dates within a range of a few days."""
        start_days = self.rows["from_day"].to_numpy()
        lengths = self.rows["run_days"].to_numpy()
        end_days_exclusive = start_days + lengths
        for day in range(start_days.min(), end_days_exclusive.max()):
            if len(
                run_indices := np.flatnonzero(
                    (start_days <= day) & (day < end_days_exclusive)
                )
            ):
                yield Days(self, run_indices, day - start_days[run_indices])

    @cached_property
    def marks(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each run's offset into the `use_marks` buffer and the prefix sums of the usage flags.

        The sums overflow their narrow unsigned type, but differences within a usage window remain exact.
        """
        usage_flags = self.rows["use_marks"].cast(pa.large_binary())
        _, offsets_buffer, data_buffer = usage_flags.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(usage_flags) + 1, usage_flags.offset * 8
        )
        prefix_sums = np.zeros(offsets[-1] + 1, np.min_scalar_type(USAGE_WINDOW_ROWS))
        np.cumsum(
            np.frombuffer(data_buffer, np.uint8, offsets[-1]),
            dtype=prefix_sums.dtype,
            out=prefix_sums[1:],
        )
        return offsets, prefix_sums


@dataclass
class Days:
    """A batch of daily rows, each identified by a run index (`run`) and a day offset within the run (`gone`).

    Indexing by column name returns the run's value for each row.
    """

    runs: Runs
    run: np.ndarray
    gone: np.ndarray

    def __getitem__(self, column: str) -> pa.Array:
        return pc.take(self.runs.rows[column], self.run, boundscheck=False)

    def table(self, columns: tuple[str, ...], metrics: dict[str, pa.Array]) -> pa.Table:
        """Build a table with the given columns. Columns not in `metrics` are constant within each run."""
        return pa.table(
            {
                column: metrics[column] if column in metrics else self[column]
                for column in columns
            }
        )

    def switched(self, before: str, after: str, use_after: np.ndarray) -> pa.Array:
        """Select column `after` where `use_after` is true, else `before`. Strings stay dictionary-encoded for writing."""
        start, stop = self.run[0], self.run[-1] + 1
        combined = pa.concat_arrays(
            [self.runs.rows[column][start:stop] for column in (before, after)]
        )
        values = (
            combined
            if pa.types.is_primitive(combined.type)
            else combined.dictionary_encode()
        )
        return values.take(self.run - start + use_after * (stop - start))

    @cached_property
    def day(self) -> pa.Array:
        return pc.add(self["from_day"], self.gone)

    @cached_property
    def is_off(self) -> np.ndarray:
        return self.gone >= self["days_on"].to_numpy()

    def dates(self) -> dict[str, pa.Array]:
        return {
            "reporting_date": pc.multiply(self.day, MICROS_PER_DAY).view(
                pa.timestamp("us", "UTC")
            ),
            "reporting_day": pc.add(self["first_reporting_day"], self.gone),
        }

    def rating(self) -> dict[str, pa.Array]:
        offsets, prefix_sums = self.runs.marks
        flag_position = (
            self["first_mark"].to_numpy() + self.gone * self["marks_per_day"].to_numpy()
        )
        window_end = offsets[self.run] + flag_position
        window_size = np.minimum(flag_position, USAGE_WINDOW_ROWS)
        usage_rate = (
            prefix_sums[window_end] - prefix_sums[window_end - window_size]
        ) / window_size
        segment_indices = sum(
            (usage_rate < threshold).view(np.int8)
            for threshold in SEGMENT_THRESHOLDS.values()
        )
        return {
            "days_disabled": null_unless(
                self.is_off, pc.subtract(self.day, self["late_since"])
            ),
            "usage_rate_last_180d": pa.array(usage_rate),
            "account_segmentation": pa.DictionaryArray.from_arrays(
                segment_indices, list(SEGMENT_THRESHOLDS)
            ),
        }


def null_unless(condition: pa.Array | np.ndarray, values: pa.Array) -> pa.Array:
    return pc.if_else(condition, values, pa.scalar(None, values.type))


def from_hundredths(values: pa.Array) -> pa.Array:
    return pc.divide(values.cast(pa.float64(), safe=False), 100.0)


def basic_days(columns: tuple[str, ...], runs: pa.RecordBatch) -> Iterator[pa.Table]:
    return (
        days.table(columns, _compute_basic_metrics(days))
        for days in Runs(runs).in_order()
    )


def full_days(columns: tuple[str, ...], runs: pa.RecordBatch) -> Iterator[pa.Table]:
    return (
        days.table(columns, _compute_full_metrics(days))
        for days in Runs(runs).in_order()
    )


def _compute_basic_metrics(days: Days) -> dict[str, pa.Array]:
    is_first_day = pa.array(days.gone == 0)
    return days.dates() | {
        column: pc.if_else(is_first_day, days[column], 0.0)
        for column in ("amount", "amount_excl_dp")
    }


def _compute_full_metrics(days: Days) -> dict[str, pa.Array]:
    metrics = _compute_basic_metrics(days) | days.rating()
    daily_rate = days["charge_cents"]
    billed_centidays = pc.subtract(
        pc.multiply(metrics["reporting_day"], 100), days["included_centidays"]
    )
    balance = pc.subtract_checked(
        days["opening_cents"], pc.multiply_checked(daily_rate, days.gone)
    )
    available = pc.max_element_wise(balance, 0, skip_nulls=False)
    used = pc.min_element_wise(available, daily_rate, skip_nulls=False)
    is_cut_off = pc.or_kleene(
        *(
            pc.equal(days.day, days[column])
            for column in ("prior_cut_off_day", "next_cut_off_day")
        )
    )
    return metrics | {
        "amount_excl_dp_period": days.switched(
            "released_at_first", "released_later", days.gone > 0
        ),
        "reporting_day_excl_dp": null_unless(
            pc.greater_equal(billed_centidays, 0), from_hundredths(billed_centidays)
        ),
        "amount_lin": from_hundredths(used),
        "paid_total_lin": from_hundredths(
            pc.subtract_checked(
                days["credited_cents"], pc.subtract_checked(available, used)
            )
        ),
        "last_disablement": null_unless(is_cut_off, metrics["reporting_date"]),
        "reporting_date_status": days.switched("status_on", "status_off", days.is_off),
        "portfolio_scope": days.switched("scope_on", "scope_off", days.is_off),
    }
