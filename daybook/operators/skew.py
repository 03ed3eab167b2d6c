"""Hot key detection and salted joins for skewed data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.columns import sql_list, named_exprs
from daybook.operators.layout import get_shuffle_partitions

# Minimum fraction of rows for a hot key, so there are at most 100. Adaptive query execution handles milder skew.
HOT_KEY_FRACTION = 0.01

SALTS_PER_PARTITION = 4
MAX_SALTS = 4096


def find_hot_keys(df: DataFrame, key: str) -> list[int]:
    """Return all hot values of an integer key in one pass without shuffling rows. May include false positives."""
    (frequent_keys,) = (
        df.where(f"{key} IS NOT NULL").freqItems([key], HOT_KEY_FRACTION).collect()[0]
    )
    return sorted(frequent_keys)


def salted_join(
    many: DataFrame, few: DataFrame, key: str, hot: list[int], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join, salting hot and null keys in `many` to distribute them across all tasks.

    Only hot-key rows of `few` are replicated. The choice of hot keys does not affect the result.
    """
    num_salts = min(SALTS_PER_PARTITION * get_shuffle_partitions(many), MAX_SALTS)
    is_hot = f"{key} IN ({sql_list(hot)})" if hot else "false"
    # The partition ID spreads duplicate rows across salts. Unlike a random number, it is stable across task retries.
    salt = f"pmod(hash(hash(*), spark_partition_id()), {num_salts})"
    salted = many.select(
        "*", *named_exprs(_salt=f"IF({key} IS NULL OR {is_hot}, {salt}, 0)")
    )
    replicated = few.withColumn(
        "_salt", F.expr(f"explode(sequence(0, IF({is_hot}, {num_salts - 1}, 0)))")
    )
    return salted.join(replicated, [key, "_salt"], how).drop("_salt")
