"""Exact quantiles of a low-cardinality column, such as a number of days."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from daybook.functions.columns import sql_list, named_exprs


def compute_exact_percentiles(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    **count_conditions: str,
) -> DataFrame:
    """Compute exact nearest-rank percentiles of `value_col` per group, ignoring nulls.

    Rows are aggregated into a histogram before the shuffle, so a large group is never sorted.
    `count_conditions` maps additional output columns to predicates whose matches are counted per group.
    """
    group_window = f"PARTITION BY {sql_list(by)}"
    histogram = df.groupBy(*by, value_col).agg(
        *named_exprs(
            _rows=f"count({value_col})",
            **{
                name: f"count_if({condition})"
                for name, condition in count_conditions.items()
            },
        )
    )
    cumulative_counts = histogram.select(
        "*",
        *named_exprs(
            _through=f"sum(_rows) OVER ({group_window} ORDER BY {value_col})",
            _all=f"sum(_rows) OVER ({group_window})",
        ),
    )
    return cumulative_counts.groupBy(*by).agg(
        *named_exprs(
            **{name: f"sum({name})" for name in count_conditions},
            **{
                name: f"min({value_col}) FILTER (WHERE 100 * _through >= {percent} * _all)"
                for name, percent in percentiles.items()
            },
        )
    )
