"""Compact, interval-based account history that can be expanded into daily rows.

`Timeline.days` returns the columns below, with output names in parentheses. Dates are represented as day numbers.

Account columns:
    registered_at, price_cents, down_payment_cents, rate_cents, product_id, branch_id
    included_centidays  period covered by the down payment, in hundredths of a day
    day_one             reporting day 1: the first midnight at or after registration
    billing_day         first day not covered by the down payment
    first_day           first day of history, clamped to the calendar start

Interval columns:
    start_day, end_day, days
    paid_cents          cumulative payments (paid_total)
    repaid_cents        cumulative payments excluding the down payment (paid_total_excl_dp)
    off_day             first day not covered by credit; may fall after the interval ends
    statuses            write-off statuses in effect, or a single null

Daily columns:
    day, reporting_day, days_disabled, perc_paid
    amount_cents        payments reported (amount)
    instalment_cents    payments reported excluding the down payment (amount_excl_dp)
    released_cents      amount released as credit (amount_excl_dp_period)
    used_cents          credit used (amount_lin)
    consumed_cents      cumulative credit used (paid_total_lin)
    credit_cents        remaining credit (credit_balance)
    cut_off_day         latest day on which credit ran out
    device_status       ENABLED, DISABLED or UNLOCKED, regardless of write-offs
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from daybook.functions.columns import named_exprs
from daybook.functions.days import select_unchecked
from daybook.history import rules, stretches, usage
from daybook.history.calendar import Calendar
from daybook.operators.credit import daily_credit_exprs
from daybook.operators.spans import DaySelector, every_day
from daybook.sources.portfolio import Portfolio
from daybook.storage import builds
from daybook.storage.files import FAST_ZSTD, WriteStyle
from daybook.storage.scratch import staged

# Target split size for stored intervals. Each split expands to a few million daily rows, enough for one task.
BYTES_PER_TASK = 4 * 2**20

# Parquet files can only be split at row group boundaries.
INTERVAL_WRITE_CONFIG = WriteStyle(
    FAST_ZSTD | {"parquet.block.size": str(BYTES_PER_TASK)}
)

# Inputs that `history.runs` needs to compute a run's dates and, for a single-status run, its rating metrics.
RUN_DATE_COLUMNS = ("from_day", "run_days", "first_reporting_day")
RUN_RATING_EXPRS = {
    "days_on": "coalesce(off_day - from_day, run_days)",
    "late_since": f"IF({rules.is_late(uses_credit='false')}, coalesce(next_cut_off_day, prior_cut_off_day), NULL)",
    "use_marks": "use_marks",
    "first_mark": usage.usage_flag_position("from_day"),
    "marks_per_day": "size(statuses)",
}


def daily_payments_and_calendar(payments: DataFrame) -> tuple[DataFrame, Calendar]:
    """Compute daily totals and the calendar in one scan, since raw payment text is the most expensive input to read."""
    daily_payments = staged(stretches.daily_payments(payments), "daily-payments")
    return daily_payments, Calendar.of(daily_payments)


@dataclass(frozen=True)
class Timeline:
    """Account histories represented as intervals between events.

    `days` and `rows` expand only the requested days. Expansion is a narrow transformation, so the large
    account-by-day table is never shuffled, sorted or held in memory.
    """

    stretches: DataFrame
    calendar: Calendar
    is_stored: bool = False

    @classmethod
    def build(
        cls,
        accounts: DataFrame,
        daily_payments: DataFrame,
        calendar: Calendar,
        write_offs: DataFrame | None = None,
    ) -> "Timeline":
        """Build a timeline from typed accounts, daily payments and write-offs, preserving extra account columns."""
        write_off_events = (
            None
            if write_offs is None
            else stretches.write_offs_by_effective_day(write_offs)
        )
        credit_intervals = stretches.with_credit(
            stretches.build_payment_intervals(
                accounts, daily_payments, calendar, write_off_events
            )
        )
        if write_off_events is None:
            status_intervals = credit_intervals.select(
                "*", *named_exprs(**stretches.NO_WRITE_OFF_DEFAULTS)
            )
        else:
            status_intervals = stretches.with_statuses(
                credit_intervals, write_off_events, "start_day"
            )
        return cls(stretches.with_lookback_state(status_intervals), calendar)

    @classmethod
    def of(cls, portfolio: Portfolio) -> "Timeline":
        """Return the portfolio's full timeline, loading it from a completed build if available."""
        if portfolio.build:
            return cls(
                portfolio.build.table(builds.TIMELINE).read(),
                _load_daily_payments_and_calendar(portfolio)[1],
                is_stored=True,
            )
        return cls.build(
            portfolio.accounts,
            *_load_daily_payments_and_calendar(portfolio),
            portfolio.write_offs,
        )

    @classmethod
    def of_payments(cls, portfolio: Portfolio) -> "Timeline":
        """Build a timeline without write-offs, for jobs that only need payment and credit amounts."""
        return cls.build(
            portfolio.accounts, *_load_daily_payments_and_calendar(portfolio)
        )

    def staged(self) -> "Timeline":
        """Materialize the timeline to avoid recomputation in jobs that read it several times."""
        if self.is_stored:
            return self
        return Timeline(
            staged(self.stretches, "timeline", **INTERVAL_WRITE_CONFIG.options),
            self.calendar,
            is_stored=True,
        )

    def without_last(self, num_days: int) -> "Timeline":
        """Return the dated history as of `num_days` earlier. Filtering suffices, as no day depends on a later one."""
        calendar = self.calendar.without_last(num_days)
        return Timeline(
            self.stretches.where(f"start_day <= {calendar.last_day}"), calendar
        )

    def where(self, condition: str) -> "Timeline":
        """Filter intervals before expansion to avoid generating unneeded daily rows."""
        return Timeline(self.stretches.where(condition), self.calendar)

    def in_blocks(self, block_days: int, first_day: int) -> "Timeline":
        """Split each interval into one row per overlapping `block` of `block_days` days, from `first_day` onward.

        Blocks are numbered from 0, backwards from the calendar's end. Each row is valid only from `block_start`
        onward: it is truncated at the block's end and retains only the usage flags needed for those days.
        """
        last_day = self.calendar.last_day
        overlap_end = f"least(end_day, {last_day})"
        overlap_start = f"greatest(start_day, {first_day})"
        block_ids = f"sequence(({last_day} - {overlap_end}) DIV {block_days}, ({last_day} - {overlap_start}) DIV {block_days}, 1L)"
        excess_days = f"int(greatest(end_day - ({last_day} - block * {block_days}), 0))"
        max_flags = f"({block_days} * size(statuses) + {usage.PRECEDING_ROWS})"
        block_exprs = {
            "block_start": f"greatest({last_day + 1} - (block + 1) * {block_days}, {first_day})",
            "use_marks": usage.trailing_usage_flags(
                "use_marks",
                max_flags,
                f"(length(use_marks) - {excess_days} * size(statuses))",
            ),
            "days": f"days - {excess_days}",
            "end_day": f"end_day - {excess_days}",
        }
        overlapping_df = self.stretches.where(
            f"start_day IS NOT NULL AND {overlap_start} <= {overlap_end}"
        )
        exploded_df = overlapping_df.select(
            "*", *named_exprs(block=f"explode({block_ids})")
        )
        passthrough_columns = (
            column for column in exploded_df.columns if column not in block_exprs
        )
        return Timeline(
            exploded_df.select(*passthrough_columns, *named_exprs(**block_exprs)),
            self.calendar,
        )

    def days(self, day_selector: DaySelector = every_day) -> DataFrame:
        """Return one row per account and selected day with payments, credit, device status and days late."""
        bounds = named_exprs(
            from_day="start_day", to_day=f"least(end_day, {self.calendar.last_day})"
        )
        return _with_daily_state(day_selector(self.stretches.select("*", *bounds)))

    def rows(self, day_selector: DaySelector = every_day) -> DataFrame:
        """Return `days` with one row per write-off status in effect, adding usage rate, risk segment and scope."""
        return _with_rating(self.per_status().days(day_selector))

    def row_at(
        self, status_index: str, day_selector: DaySelector = every_day
    ) -> DataFrame:
        """Return only the `rows` at `status_index`, a 0-based SQL expression per interval. Null indices yield no rows."""
        return _with_rating(self.status_at(status_index).days(day_selector))

    def per_status(self) -> "Timeline":
        """Explode intervals into one row per `write_off_status` in effect, with its array index in `place`."""
        exploded_df = self.stretches.selectExpr(
            "*", "posexplode(statuses) AS (place, write_off_status)"
        )
        return Timeline(exploded_df, self.calendar)

    def status_at(self, status_index: str) -> "Timeline":
        """Select each interval's `per_status` row at `status_index`, dropping intervals where the index is null."""
        indexed_df = self.stretches.select(
            "*",
            *named_exprs(place=status_index, write_off_status="get(statuses, place)"),
        )
        return Timeline(indexed_df.where("place IS NOT NULL"), self.calendar)

    def runs(self, from_day: str = "start_day") -> DataFrame:
        """Return intervals with `RUN_DATE_COLUMNS`, which run-length encode their days starting at `from_day`."""
        run_days = (
            f"coalesce(least(end_day, {self.calendar.last_day}) - from_day + 1, 1)"
        )
        return self.stretches.select(
            "*",
            *named_exprs(
                from_day=from_day,
                run_days=run_days,
                first_reporting_day="from_day - day_one + 1",
            ),
        )


def _load_daily_payments_and_calendar(
    portfolio: Portfolio,
) -> tuple[DataFrame, Calendar]:
    if not portfolio.build:
        return daily_payments_and_calendar(portfolio.payments)
    daily_payments = portfolio.build.table(builds.DAILY_PAYMENTS).read()
    return daily_payments, Calendar.of(daily_payments)


def _with_rating(df: DataFrame) -> DataFrame:
    return select_unchecked(
        df,
        "*",
        mark=usage.usage_flag_position("day"),
        **rules.rating(usage.usage_rate("use_marks", through="mark")),
    )


def _with_daily_state(df: DataFrame) -> DataFrame:
    """Derive the account state on each row's `day` from its interval columns."""
    amounts_df = select_unchecked(df, "*", reporting_day="day - day_one + 1").select(
        "*",
        *named_exprs(
            amount_cents="IF(day > start_day, 0, start_amount_cents)",
            instalment_cents="IF(day > start_day, 0, start_instalment_cents)",
            released_cents=rules.released_credit("day", "instalment_cents"),
            **daily_credit_exprs(),
        ),
    )
    return select_unchecked(
        amounts_df,
        "*",
        cut_off_day="IF(day >= next_cut_off_day, next_cut_off_day, prior_cut_off_day)",
        **rules.daily_status_exprs(uses_credit="day < off_day"),
    )
