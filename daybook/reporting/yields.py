"""Realized effective interest rates of paid-off contracts."""

from pyspark.sql import DataFrame

from daybook.functions.columns import double, named_exprs
from daybook.functions.numbers import cents_to_amount
from daybook.functions.roots import iterate_until_converged
from daybook.history.timeline import Timeline
from daybook.operators import spans

PERIOD_DAYS = 30

# Per-period growth factors outside these bounds likely indicate bad data and are set to null.
GROWTH_BOUNDS = (0.001, 1000.0)


def compute_effective_rates(timeline: Timeline, products: DataFrame) -> DataFrame:
    """Compute the 30-day growth factor (1 + IRR) that discounts a contract's instalments to its cash advance."""
    inflow_filter = "FILTER (WHERE instalment_cents > 0)"
    periods = f"reporting_day / {PERIOD_DAYS}"
    min_growth, max_growth = map(double, GROWTH_BOUNDS)
    contracts = (
        timeline.days(spans.on_day("start_day"))
        .groupBy("account_id", "product_id", "price_cents", "down_payment_cents")
        .agg(
            *named_exprs(
                paid_cents="sum(amount_cents)",
                repaid_cents=f"sum(instalment_cents) {inflow_filter}",
                earliest=f"min({periods}) {inflow_filter}",
                latest=f"max({periods}) {inflow_filter}",
                schedule=f"collect_list(struct({periods} AS periods, double(instalment_cents) AS cents)) {inflow_filter}",
            )
        )
        .where("paid_cents >= price_cents AND repaid_cents IS NOT NULL")
        .join(products.select("product_id", "cash_price_cents"), "product_id")
        .select(
            "*", *named_exprs(advance_cents="cash_price_cents - down_payment_cents")
        )
        .where("advance_cents > 0")
    )
    return contracts.select(
        "*",
        *named_exprs(
            growth=f"exp({iterate_until_converged(_newton_step_sql, start=0.0)})"
        ),
    ).select(
        "account_id",
        *named_exprs(
            advance=cents_to_amount("advance_cents"),
            flows="bigint(size(schedule))",
            repaid=cents_to_amount("repaid_cents"),
            growth_per_30_days=f"IF({min_growth} <= growth AND growth <= {max_growth}, growth, NULL)",
        ),
    )


def _newton_step_sql(log_growth: str) -> str:
    """Return SQL for one Newton step on the log present value, which is convex, so any initial guess converges.

    Cash flows are discounted relative to the one with the largest discount factor to avoid overflow in `exp`.
    """
    reference_period = f"IF({log_growth} < 0, latest, earliest)"
    discounted_value = (
        f"flow.cents * exp({log_growth} * ({reference_period} - flow.periods))"
    )
    return f"""aggregate(
        schedule,
        named_struct('worth', 0D, 'timed', 0D),
        (sums, flow) -> named_struct('worth', sums.worth + {discounted_value}, 'timed', sums.timed + {discounted_value} * flow.periods),
        sums -> {log_growth} + (ln(sums.worth / advance_cents) - {log_growth} * {reference_period}) * sums.worth / sums.timed
    )"""
