"""Helpers for partitioning rows across tasks."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.columns import double, sql_list


def spread_by(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by key into the session's configured number of shuffle partitions.

    Adaptive query execution (AQE) coalesces partitions by input size, which underestimates the work
    of a subsequent step that multiplies rows, so the partition count is set explicitly.
    """
    return rows.repartition(get_shuffle_partitions(rows), *keys)


def repartition_by_key_range(
    rows: DataFrame,
    key: str,
    keys: DataFrame,
    keys_per_range: int,
    bucket_expr: str,
    num_buckets: int,
) -> DataFrame:
    """Repartition so each task gets one range of an integer key for one `bucket_expr` value in [0, `num_buckets`).

    Each range covers about `keys_per_range` rows of `keys`. `repartitionByRange` would evaluate `rows` twice
    to find the bounds.
    """
    num_ranges = max(1, ceil(keys.count() / keys_per_range))
    range_index = "0"
    if num_ranges > 1:
        quantiles = sql_list(double(i / num_ranges) for i in range(1, num_ranges))
        (bounds,) = keys.selectExpr(
            f"approx_percentile({key}, array({quantiles}), {100 * num_ranges})"
        ).first()
        exceeds_bound = f"get(array({sql_list(f'{bound}L' for bound in bounds)}), found + step - 1) < {key}"
        search_steps = sql_list(
            2**power for power in reversed(range(len(bounds).bit_length()))
        )
        range_index = f"aggregate(array({search_steps}), 0, (found, step) -> IF({exceeds_bound}, found + step, found))"
    return rows.repartitionById(
        num_ranges * num_buckets,
        F.expr(f"int({bucket_expr} * {num_ranges} + {range_index})"),
    )


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def compiled_apart(rows: DataFrame) -> DataFrame:
    """Insert a whole-stage codegen boundary without a shuffle.

    Spark fuses consecutive operators into one Java method, and the JVM does not JIT-compile methods over
    8,000 bytes, which then run many times slower. A no-op `coalesce` splits the generated code.
    """
    return rows.coalesce(2**31 - 1)
