"""Strict parsers for the string columns of the raw extracts.

Spark's built-in casts are too lenient for financial data: they accept 'NaN', '1e3' and 'Y'. Each format
here validates the text before converting it.
"""

from collections.abc import Callable
from dataclasses import dataclass

from daybook.functions.days import midnight

# Accepted formats for timestamps, amounts and booleans.
_HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
_TIMESTAMP_PATTERN = rf"\d{{4}}-\d{{2}}-\d{{2}}(?:[ T]{_HOUR_MINUTE_PATTERN}:[0-5]\d(?:\.\d{{1,6}})?(?:Z| UTC|[+-]{_HOUR_MINUTE_PATTERN})??)?"
_AMOUNT_PATTERN = r"[+-]?\d{1,12}(?:\.\d\d?)?"
_BOOLEAN_PATTERN = r"(?i:false|true)"


@dataclass(frozen=True)
class TextFormat:
    """Validates and parses a string column. Surrounding spaces are trimmed and blank values parse as null."""

    accepts: Callable[[str], str]
    converts: Callable[[str], str]

    def readable(self, column: str) -> str:
        """Check whether the column is null, blank or well formed. The result is never null."""
        text = f"trim({column})"
        return f"({column} IS NULL OR {self.accepts(text)} OR {text} = '')"

    def value(self, column: str) -> str:
        """Parse the column into a typed value. Malformed input gives an arbitrary value, never an error."""
        return self.converts(f"trim({column})")


def _matches(text: str, pattern: str) -> str:
    return rf"{text} RLIKE r'\A{pattern}\z'"


def _is_timestamp(text: str) -> str:
    return f"({_matches(text, _TIMESTAMP_PATTERN)} AND (try_cast({text} AS DATE) >= DATE '0001-01-01') IS TRUE)"


def _parse_timestamp(text: str) -> str:
    """Parse a timestamp. Every branch specifies UTC, because naive timestamps would use the session time zone."""
    return f"""CASE
        WHEN octet_length({text}) = 19 THEN try_cast({text} || 'Z' AS TIMESTAMP_LTZ)
        WHEN octet_length({text}) <= 10 THEN {midnight(f"unix_date(try_cast({text} AS DATE))")}
        WHEN octet_length({text}) >= 25 AND substr({text}, -6, 1) IN ('+', '-')
            THEN try_cast(left({text}, octet_length({text}) - 6) || 'Z' AS TIMESTAMP_LTZ)
                - try_cast(substr({text}, -6) AS INTERVAL HOUR TO MINUTE)
        ELSE try_cast(IF(substr({text}, -1) > '9', {text}, {text} || 'Z') AS TIMESTAMP_LTZ)
    END"""


def _parse_hundredths(text: str) -> str:
    """Parse a decimal as integer hundredths. Rounding is exact, as 14 digits are well within double precision."""
    return f"try_cast(rint(try_cast({text} AS DOUBLE) * 100) AS BIGINT)"


def _parse_boolean(text: str) -> str:
    return f"try_cast({text} AS BOOLEAN)"


TIMESTAMP_FORMAT = TextFormat(_is_timestamp, _parse_timestamp)
HUNDREDTHS_FORMAT = TextFormat(
    lambda text: _matches(text, _AMOUNT_PATTERN), _parse_hundredths
)
BOOLEAN_FORMAT = TextFormat(
    lambda text: _matches(text, _BOOLEAN_PATTERN), _parse_boolean
)
