"""Skew-tolerant running totals.

A window partitioned by key sorts each key's rows in one task, and one bulk account may hold a third
of all payments. This module samples the data to detect hot keys and splits their rows into blocks of
consecutive rows. Windows run within each block, which is then offset by the totals of preceding blocks.
Sampling only determines the block boundaries; the result is always exact.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.columns import sql_list, named_exprs
from daybook.operators.layout import get_shuffle_partitions
from daybook.storage.scratch import staged

BLOCKS_PER_PARTITION = 4
MAX_BLOCKS = 8192
MIN_BLOCK_ROWS = 10_000
SAMPLES_PER_BLOCK = 16

_UNSPLIT_BLOCK = -1


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    sums: Sequence[str] = (),
    previous: Sequence[str] = (),
    min_block_rows: int = MIN_BLOCK_ROWS,
    scratch: str | None = None,
) -> DataFrame:
    """Add `row_number`, `running_<column>` for `sums` and `previous_<column>` for `previous`, per key.

    The `keys`, `order` and `sums` columns must be non-null integers. Ties are broken arbitrarily.
    The input is staged first, in the `scratch` directory if one is given.
    """
    staged_df = staged(
        df.withColumn("_tie", F.monotonically_increasing_id()), "ordered", scratch
    )
    sort_cols = [*order, "_tie"]
    boundaries = _find_block_boundaries(staged_df, keys, sort_cols, min_block_rows)
    blocks = staged_df.select(
        "*", *named_exprs(_block=_block_number_sql(boundaries, keys, sort_cols))
    )

    block_window = (
        f"PARTITION BY {sql_list(keys)}, _block ORDER BY {sql_list(sort_cols)}"
    )
    running_window = f"{block_window} ROWS UNBOUNDED PRECEDING"
    totals = {"row_number": f"count(*) OVER ({running_window})"} | {
        f"running_{c}": f"sum({c}) OVER ({running_window})" for c in sums
    }
    lags = {
        f"previous_{column}": f"lag({column}) OVER ({block_window})"
        for column in previous
    }
    windowed = blocks.select("*", *named_exprs(**totals, **lags))
    if not boundaries:
        return windowed.drop("_tie", "_block")

    # Safe to broadcast: only split keys have offsets, so there are at most two rows per boundary.
    offsets = F.broadcast(
        _compute_block_offsets(
            blocks.where(_is_split_key_sql(boundaries, keys)),
            keys,
            sort_cols,
            sums,
            previous,
        )
    )
    return windowed.join(offsets, [*keys, "_block"], "left").select(
        *df.columns,
        *named_exprs(
            **{name: f"{name} + coalesce(_{name}, 0)" for name in totals},
            **{name: f"IF(row_number = 1, _{name}, {name})" for name in lags},
        ),
    )


def _find_block_boundaries(
    df: DataFrame, keys: Sequence[str], sort_cols: Sequence[str], min_block_rows: int
) -> list[tuple]:
    """Return sorted block boundaries, sampled only for keys large enough to fill a block."""
    row_count = df.count()
    num_blocks = min(
        BLOCKS_PER_PARTITION * get_shuffle_partitions(df),
        MAX_BLOCKS,
        row_count // min_block_rows,
    )
    if num_blocks < 2:
        return []
    fraction = min(1.0, num_blocks * SAMPLES_PER_BLOCK / row_count)
    sample = sorted(
        map(tuple, df.select(*keys, *sort_cols).sample(fraction, seed=0).collect())
    )
    candidates = sample[::SAMPLES_PER_BLOCK]
    return [
        curr
        for prev, curr in pairwise(candidates)
        if prev[: len(keys)] == curr[: len(keys)]
    ]


def _is_split_key_sql(boundaries: list[tuple], keys: Sequence[str]) -> str:
    return f"array({sql_list(keys)}) IN ({_array_literals_sql(sorted({boundary[: len(keys)] for boundary in boundaries}))})"


def _block_number_sql(
    boundaries: list[tuple], keys: Sequence[str], sort_cols: Sequence[str]
) -> str:
    """Return SQL that counts the boundaries at or before each row of a split key, using binary search."""
    if not boundaries:
        return str(_UNSPLIT_BLOCK)
    steps = sql_list(
        2**power for power in reversed(range(len(boundaries).bit_length()))
    )
    boundary_reached = f"get(array({_array_literals_sql(boundaries)}), found + step - 1) <= array({sql_list([*keys, *sort_cols])})"
    binary_search = f"aggregate(array({steps}), 0, (found, step) -> IF({boundary_reached}, found + step, found))"
    return (
        f"IF({_is_split_key_sql(boundaries, keys)}, {binary_search}, {_UNSPLIT_BLOCK})"
    )


def _compute_block_offsets(
    blocks: DataFrame,
    keys: Sequence[str],
    sort_cols: Sequence[str],
    sums: Sequence[str],
    previous: Sequence[str],
) -> DataFrame:
    """For each block, return the totals and last values of the preceding blocks with the same key."""
    key_window = f"PARTITION BY {sql_list(keys)} ORDER BY _block"
    preceding_window = f"{key_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    last_row = f"max(struct({sql_list(dict.fromkeys([*sort_cols, *previous]))}))"
    summaries = blocks.groupBy(*keys, "_block").agg(
        *named_exprs(
            _rows="count(*)",
            _last=last_row,
            **{column: f"sum({column})" for column in sums},
        )
    )
    return summaries.select(
        *keys,
        "_block",
        *named_exprs(
            _row_number=f"sum(_rows) OVER ({preceding_window})",
            **{
                f"_running_{column}": f"sum({column}) OVER ({preceding_window})"
                for column in sums
            },
            **{
                f"_previous_{column}": f"lag(_last.{column}) OVER ({key_window})"
                for column in previous
            },
        ),
    )


def _array_literals_sql(rows: Sequence[tuple]) -> str:
    return sql_list(
        f"array({sql_list(f'{number}L' for number in row)})" for row in rows
    )
