"""Deterministic random draws derived from row keys.

`rand()` depends on partitioning, so a rerun, or a task retried after an executor is lost,
would produce different values. Hashing a row's keys gives the same draw every time.
"""

import math
from itertools import accumulate

from daybook.functions.columns import double, sql_list

_MANTISSA_BITS = 53
_MAX_POISSON_DRAW = 12


def uniform(seed: int, *keys: str) -> str:
    """Return a uniform draw on [0, 1), independent across distinct seeds and non-null keys."""
    bits = f"shiftrightunsigned(xxhash64({seed}L, {sql_list(keys)}), {64 - _MANTISSA_BITS})"
    return f"({bits} * {double(2.0**-_MANTISSA_BITS)})"


def uniform_to_poisson(draw: str) -> str:
    """Convert a column of uniform draws to Poisson counts with mean 1."""
    probabilities = (
        math.exp(-1) / math.factorial(count) for count in range(_MAX_POISSON_DRAW)
    )
    cases = (
        f"WHEN {draw} < {double(bound)} THEN {count}"
        for count, bound in enumerate(accumulate(probabilities))
    )
    return f"CASE {' '.join(cases)} ELSE {_MAX_POISSON_DRAW} END"
