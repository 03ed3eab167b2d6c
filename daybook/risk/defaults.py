"""Rules for classifying accounts as defaulted."""

from pyspark.sql import DataFrame

from daybook.functions.columns import named_exprs, sql_string_list
from daybook.history import rules
from daybook.history.timeline import Timeline
from daybook.operators import spans
from daybook.sources.schemas import LOSS_STATUSES

# An account defaults when a loss is booked on it, or after being disabled for this many days.
DEFAULT_DAYS = 180

# Day-level predicate: an account is in default on a day if any of its history rows for that day is.
IN_DEFAULT_CONDITION = f"""({rules.has_write_off_status(*LOSS_STATUSES)}
    OR ((days_disabled >= {DEFAULT_DAYS}) IS TRUE AND NOT statuses <=> array('UNLOCKED')))"""

PUBLISHED_OUTCOME_EXPRS = {
    "account_id": "account_id",
    "registration_date": "registered_at",
    "perc_paid": "perc_paid",
    "has_defaulted": "has_defaulted",
}


def row_in_default_sql(default_days: int = DEFAULT_DAYS) -> str:
    """Return a SQL predicate that checks whether a single history row is in default."""
    return f"""((reporting_date_status IN ({sql_string_list(LOSS_STATUSES)})) IS TRUE
        OR ((days_disabled >= {default_days}) IS TRUE AND NOT reporting_date_status <=> 'UNLOCKED'))"""


def per_status(daily_df: DataFrame) -> DataFrame:
    """Explode each day into one row per active write-off status, matching the grain of the history table."""
    return daily_df.select(
        "*", *named_exprs(write_off_status="explode(statuses)")
    ).select("*", *named_exprs(reporting_date_status=rules.EFFECTIVE_STATUS))


def outcomes(timeline: Timeline, default_days: int = DEFAULT_DAYS) -> DataFrame:
    """Return the last day's history rows, with `has_defaulted` as 1 or 0."""
    has_defaulted = named_exprs(
        has_defaulted=f"bigint({row_in_default_sql(default_days)})"
    )
    return per_status(timeline.days(spans.on_day(timeline.calendar.last_day))).select(
        "account_id", "registered_at", "first_day", "perc_paid", *has_defaulted
    )


def format_outcomes(df: DataFrame) -> DataFrame:
    return df.select(*named_exprs(**PUBLISHED_OUTCOME_EXPRS))


def get_defaulted_accounts(timeline: Timeline) -> DataFrame:
    """Return one row per account in default on the last day, including its contract terms."""
    return timeline.days(spans.on_day(timeline.calendar.last_day)).where(
        IN_DEFAULT_CONDITION
    )


def with_default_flag(df: DataFrame, timeline: Timeline) -> DataFrame:
    """Add `has_defaulted`: 1 if the row's account is in default on the timeline's last day, else 0."""
    flags = get_defaulted_accounts(timeline).select(
        "account_id", *named_exprs(has_defaulted="1L")
    )
    return df.join(flags, "account_id", "left").fillna(0, ["has_defaulted"])
