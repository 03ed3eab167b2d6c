"""SQL approximations of the standard normal distribution (Abramowitz and Stegun 26.2.17 and 26.2.23)."""

from collections.abc import Sequence
from functools import reduce

from daybook.functions.columns import double

# The published coefficients, in order of increasing degree.
_TAIL_SCALE = 0.2316419
_TAIL_COEFFICIENTS = (
    0,
    0.319381530,
    -0.356563782,
    1.781477937,
    -1.821255978,
    1.330274429,
)
_QUANTILE_NUMERATOR = (2.515517, 0.802853, 0.010328)
_QUANTILE_DENOMINATOR = (1, 1.432788, 0.189269, 0.001308)


def normal_cdf(column: str) -> str:
    """Approximate the standard normal CDF to within 1e-7."""
    density = f"exp(-{column} * {column} / 2) / sqrt(2 * pi())"
    tail = f"{density} * {_polynomial(_TAIL_COEFFICIENTS, f'(1 / (1 + {double(_TAIL_SCALE)} * abs({column})))')}"
    return f"IF({column} < 0, {tail}, 1 - {tail})"


def normal_quantile(column: str) -> str:
    """Approximate the inverse standard normal CDF to within 5e-4. The result stays finite at 0 and 1."""
    root = f"sqrt(-2 * ln(greatest(least({column}, 1 - {column}), 1e-300)))"
    correction = f"{_polynomial(_QUANTILE_NUMERATOR, root)} / {_polynomial(_QUANTILE_DENOMINATOR, root)}"
    return f"(signum({column} - 0.5D) * ({root} - {correction}))"


def _polynomial(coefficients: Sequence[float], value: str) -> str:
    return reduce(
        lambda acc, coefficient: f"({coefficient} + {value} * {acc})",
        map(double, reversed(coefficients)),
    )
