"""Split a log into batches by arrival time."""

from itertools import pairwise

from pyspark.sql import DataFrame

from daybook.functions.columns import sql_list
from daybook.functions.days import BEGINNING_MICROS

NUM_BATCHES = 3

ARRIVAL_MICROS_EXPR = f"coalesce(unix_micros(received_at), {BEGINNING_MICROS})"


def build_arrival_filters(
    log_df: DataFrame, num_batches: int = NUM_BATCHES
) -> list[str]:
    """Return filters on `received_at`, oldest first, that split a log into roughly equal batches.

    The filters cover all rows, and rows with the same arrival time fall in the same batch. Boundaries are
    approximate, so filters from different calls must not be mixed.
    """
    if num_batches == 1:
        return ["true"]
    fractions_sql = sql_list(
        str(index / num_batches) for index in range(1, num_batches)
    )
    quantiles = log_df.selectExpr(
        f"approx_percentile(unix_micros(received_at), array({fractions_sql}), 100)"
    ).collect()[0][0]
    boundaries = [
        f"timestamp_micros({micros}L)"
        for micros in quantiles or [0] * (num_batches - 1)
    ]
    inner_filters = [
        f"received_at >= {start} AND received_at < {end}"
        for start, end in pairwise(boundaries)
    ]
    return [
        f"received_at < {boundaries[0]} OR received_at IS NULL",
        *inner_filters,
        f"received_at >= {boundaries[-1]}",
    ]
