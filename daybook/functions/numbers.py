"""Exact monetary and null-preserving arithmetic.

Money is stored as integer cents in BIGINT columns and converted to double only in published results.
Account status depends on whether a balance is exactly zero, which floating-point sums cannot determine.
"""


def cents_to_amount(cents: str) -> str:
    """Convert cents to currency units, as the nearest double."""
    return f"(({cents}) / 100D)"


def sum_cents_as_amount(cents: str) -> str:
    """Sum cents exactly and convert to currency units; 0 if the group has no non-null values."""
    return cents_to_amount(f"coalesce(sum({cents}), 0)")


def safe_divide(dividend: str, divisor: str) -> str:
    """Divide, returning null for a zero divisor. Adding 0 normalizes -0.0 to 0.0."""
    return f"(try_divide({dividend}, {divisor}) + 0D)"


def at_least_zero(value: str) -> str:
    """Like greatest(value, 0), but preserves nulls."""
    return f"IF(({value}) < 0, 0, {value})"


def clamp(value: str, low: float, high: float) -> str:
    """Clamp a value to [low, high], preserving nulls."""
    return f"CASE WHEN ({value}) < {low} THEN {low} WHEN ({value}) > {high} THEN {high} ELSE {value} END"


def floor_div(dividend: str, divisor: str) -> str:
    """Floor-divide two integers exactly, returning null for a zero divisor."""
    rounded_up = f"sign(({dividend}) % ({divisor})) = -sign({divisor})"
    return (
        f"IF(({divisor}) = 0, NULL, ({dividend}) DIV ({divisor}) - int({rounded_up}))"
    )


def deterministic_sum(value: str) -> str:
    """Sum doubles as decimals with 18 places, so the result is independent of row order."""
    return f"double(sum(CAST({value} AS DECIMAL(38, 18))))"


def fast_deterministic_sum(value: str) -> str:
    """Faster `deterministic_sum` for totals over account-days. The least significant digits may differ.

    Spark casts doubles to decimals via strings, which is slow. This sums the integer part and the first
    18 decimal places separately, as integers. Doubles outside the BIGINT range have no fractional part.
    """
    integer_part = f"try_cast({value} AS BIGINT)"
    integer_sum = f"sum(coalesce(CAST({integer_part} AS DECIMAL(28)), CAST({value} AS DECIMAL(28))))"
    fractional_sum = (
        f"sum(CAST(bigint(rint((({value}) - {integer_part}) * 1E18D)) AS DECIMAL(28)))"
    )
    return f"(double({integer_sum}) + coalesce(double({fractional_sum}), 0) / 1E18D)"
