"""Compute the trailing usage rate without a sliding window over daily rows.

Usage is encoded as *flags*: one byte per history row, 1 if the row counts as in use and 0 otherwise.
Each interval stores the flags of the 180 preceding rows followed by its own, so the usage rate of any
of its rows can be computed by counting the set bits in a slice.

The window is measured in rows, not days: a day has one row for each write-off status in effect.
"""

from daybook.functions.columns import sql_string_list
from daybook.history.rules import IN_USE_STATUSES, USAGE_WINDOW_ROWS

PRECEDING_ROWS = USAGE_WINDOW_ROWS - 1


def daily_usage_flags(statuses: str, device_works: bool) -> str:
    """Return SQL for one day's flags: whether each status is in `IN_USE_STATUSES`, or `device_works` if it is null."""
    is_in_use = (
        f"coalesce(status IN ({sql_string_list(IN_USE_STATUSES)}), {device_works})"
    )
    return f"array_join(transform({statuses}, status -> chr(int({is_in_use}))), '')"


def usage_flag_position(day: str) -> str:
    """Return SQL for the 1-based position in the interval's `use_marks` of the row at `day` and status index `place`."""
    remaining_days = f"int(days - coalesce({day} - start_day, 0))"
    return f"length(use_marks) - {remaining_days} * size(statuses) + place + 1"


def trailing_usage_flags(flags: str, max_flags: int | str, through: str) -> str:
    """Return SQL for a slice of up to `max_flags` flags ending at position `through`, inclusive."""
    return f"substr({flags}, greatest({through} - {max_flags}, 0) + 1, least({through}, {max_flags}))"


def usage_rate(flags: str, through: str) -> str:
    """Return SQL for the usage rate over the row at position `through` and up to 180 preceding rows."""
    return f"bitmap_count({trailing_usage_flags(flags, USAGE_WINDOW_ROWS, through)}) / least({through}, {USAGE_WINDOW_ROWS})"
