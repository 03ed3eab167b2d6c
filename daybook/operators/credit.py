"""Amortization of lump-sum payments into daily credit usage.

Each day an account's balance increases by that day's top-up and decreases by the daily rate, floored
at zero. This recurrence has a closed form (Lindley, "The theory of queues with a single server",
1952): the balance is cumulative credits minus cumulative charges plus the maximum shortfall so far,
which is the amount of charges that credit did not cover. It is computed with running sums and a
running maximum, and only for days with an event.

Each row is an interval (`stretches`): `days` consecutive days from `start_day` at a constant
`rate_cents`, with a non-negative `top_up_cents` on the first day only. A null rate charges nothing.
"""

from pyspark.sql import DataFrame

from daybook.functions.columns import named_exprs

ACCOUNT_WINDOW = "PARTITION BY account_id ORDER BY start_day"
CUMULATIVE_WINDOW = f"{ACCOUNT_WINDOW} ROWS UNBOUNDED PRECEDING"
PRECEDING_WINDOW = f"{ACCOUNT_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
UNBOUNDED_WINDOW = (
    f"{ACCOUNT_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
)


def with_opening_credit(stretches: DataFrame, **alongside: str) -> DataFrame:
    """Add `credited_cents` (cumulative top-ups) and `opening_cents` (the balance after the interval's top-up).

    `alongside` holds additional named window expressions with the same ordering, computed in the same pass.
    """
    return (
        stretches.select(
            "*",
            *named_exprs(
                credited_cents=f"sum(top_up_cents) OVER ({CUMULATIVE_WINDOW})",
                _charged=f"coalesce(sum(rate_cents * days) OVER ({PRECEDING_WINDOW}), 0)",
                **alongside,
            ),
        )
        .select(
            "*",
            *named_exprs(
                opening_cents=f"""credited_cents - _charged
                    + max(_charged - (credited_cents - top_up_cents)) OVER ({CUMULATIVE_WINDOW})"""
            ),
        )
        .drop("_charged")
    )


def daily_credit_exprs() -> dict[str, str]:
    """Return SQL expressions for usage, remaining credit and cumulative usage on a `day` within an interval."""
    return credit_usage_exprs(
        available="opening_cents - coalesce(rate_cents, 0) * (day - start_day)"
    )


def credit_usage_exprs(available: str) -> dict[str, str]:
    """Return SQL usage expressions for a `day` that starts with `available` credit; all are null if `day` is null."""
    return {
        "available_cents": f"IF(day IS NULL, NULL, greatest({available}, 0))",
        "used_cents": "IF(day IS NULL OR rate_cents IS NULL, NULL, least(available_cents, rate_cents))",
        "credit_cents": "available_cents - coalesce(used_cents, 0)",
        "consumed_cents": "IF(used_cents IS NULL, NULL, credited_cents - credit_cents)",
    }
