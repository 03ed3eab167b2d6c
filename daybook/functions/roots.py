"""Per-row root finding with SQL expressions that run inside the JVM."""

from collections.abc import Callable

from daybook.functions.columns import double

ExprBuilder = Callable[[str], str]


def array_sum(array: str, term_fn: ExprBuilder = str) -> str:
    """Sum `term_fn` over the elements of an array."""
    return f"aggregate({array}, 0D, (subtotal, element) -> subtotal + {term_fn('element')})"


def iterate_until_converged(
    step_fn: ExprBuilder, start: float, tolerance: float = 1e-13, max_steps: int = 200
) -> str:
    """Repeat an update, such as a Newton step, until the value converges or `max_steps` is reached."""
    return f"""aggregate(
        sequence(1, {max_steps}),
        named_struct('now', {double(start)}, 'before', double('inf')),
        (guess, attempt) -> IF(
            abs(guess.now - guess.before) <= {double(tolerance)} * greatest(abs(guess.now), 1),
            guess,
            named_struct('now', {step_fn("guess.now")}, 'before', guess.now)
        ),
        guess -> guess.now
    )"""


def bisect(decreasing_fn: ExprBuilder, low: float, high: float, steps: int = 60) -> str:
    """Find the root of a decreasing function between `low` and `high` by bisection."""
    midpoint = "((bracket.low + bracket.high) / 2)"
    return f"""aggregate(
        sequence(1, {steps}),
        named_struct('low', {double(low)}, 'high', {double(high)}),
        (bracket, attempt) -> IF(
            {decreasing_fn(midpoint)} > 0,
            named_struct('low', {midpoint}, 'high', bracket.high),
            named_struct('low', bracket.low, 'high', {midpoint})
        ),
        bracket -> {midpoint}
    )"""
