"""Partition documents into shards of nearly equal byte size, co-locating those with similar metadata.

A k-d tree is built level by level. Each node is split along its widest dimension, relative to the
whole table, at the byte-weighted median; a node with an odd number of shards is split proportionally.
A hash of id and text breaks ties between equal values, so a split can divide a skewed value, such as a
source that makes up a third of the corpus.

All medians in a level are computed together by iterative histogram refinement. The histograms aggregate
a narrow table of all documents: nothing is sampled or sorted, and only one row per node is collected.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil, inf
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from daybook.functions.columns import double, sql_list, named_exprs
from daybook.llm.documents import (
    ROW_KEY,
    TEXT,
    pack_input_columns,
    unpack_input_columns,
)
from daybook.llm.execution import constant_array, materialize, write_table
from daybook.operators.ordered import with_running_totals
from daybook.storage.scratch import temporary_folder

# A document's size is the byte length of its text plus this many bytes for its id.
ID_BYTES = 8

# Limits the tree, which is sent to every task, to about 10 MB.
MAX_SHARDS = 2**18

HISTOGRAM_BINS = 1024

# A median search stops once its candidate bin holds at most this fraction of a shard's bytes.
TOLERANCE = 0.001

_TIEBREAK_RANGE = 2**48


class Split(NamedTuple):
    """A split point. Documents with a greater (value, tie) go right. The default routes all documents left."""

    axis: int = 0
    value: float = inf
    tie: int = 0


class _MedianSearch(NamedTuple):
    """Search bounds for a node's median, and how many bytes within them go left. The default range is empty."""

    axis: int = 0
    low: float = inf
    high: float = inf
    low_tie: int = 0
    high_tie: int = _TIEBREAK_RANGE
    wanted: int = 0


@dataclass(frozen=True)
class KdTree:
    """A k-d tree stored as the splits of each level and the shard of each leaf. Node n has children 2n and 2n + 1."""

    dimensions: tuple[str, ...]
    lowest: tuple[float, ...]
    levels: tuple[tuple[Split, ...], ...]
    leaf_shards: tuple[int, ...]

    def assign(self, docs: DataFrame) -> DataFrame:
        """Add `size` and `shard` columns without a shuffle. Also works on documents the tree was not fitted on."""
        points = _assign_nodes(
            _fill_null_coordinates(_to_points(docs, self.dimensions), self.lowest),
            self.levels,
        )
        assigned = points.withColumn(
            "shard", constant_array(self.leaf_shards, "int")[F.col("node")]
        )
        return unpack_input_columns(assigned, size="size", shard="shard")

    def write(self, docs: DataFrame, folder: str) -> None:
        """Write documents to a new folder, partitioned by shard and sorted in slot order, using a single shuffle."""
        shards = self.assign(docs).repartitionById(max(self.leaf_shards) + 1, "shard")
        write_table(
            shards.sortWithinPartitions("shard", *map(F.expr, ROW_KEY.values())),
            folder,
            ["shard"],
        )


def fit_tree(
    docs: DataFrame,
    dimensions: Sequence[str],
    *,
    shards: int | None = None,
    target_bytes: int | None = None,
) -> KdTree:
    """Fit a k-d tree with either `shards` leaves or enough leaves to bring each down to `target_bytes`.

    Dimensions can be numeric, temporal or string columns; only the first six bytes of a string are used. Null,
    NaN and infinite values are treated as the dimension's minimum, and null text as empty. Rows with the same id,
    text and dimensions share a shard. Shards may be empty if there are few documents or some exceed the shard size.
    """
    if (shards is None) == (target_bytes is None) or not dimensions:
        raise ValueError(
            "give at least one dimension, and either shards or target_bytes"
        )
    axes = range(len(dimensions))
    with temporary_folder(docs.sparkSession, "kd_tree") as scratch:
        points = materialize(
            _to_points(docs, dimensions).drop("carried"), "points", scratch
        )
        root = points.agg(*_extent_aggregates(axes)).first()
        total_bytes = root.bytes or 0
        shards = max(1, ceil(total_bytes / target_bytes)) if shards is None else shards
        if not 1 <= shards <= MAX_SHARDS:
            raise ValueError(
                f"the number of shards must be from 1 to {MAX_SHARDS}, not {shards}"
            )
        min_values = tuple(root.lows)
        spans = [high - low or inf for low, high in zip(root.lows, root.highs)]

        levels, shard_ranges = [], [range(shards)]
        while any(len(shard_range) > 1 for shard_range in shard_ranges):
            routed = _assign_nodes(_fill_null_coordinates(points, min_values), levels)
            extents = routed.groupBy("node").agg(*_extent_aggregates(axes)).collect()
            nodes_to_split = (
                node for node in extents if len(shard_ranges[node.node]) > 1
            )
            searches = {
                node.node: _init_median_search(
                    node, spans, len(shard_ranges[node.node])
                )
                for node in nodes_to_split
            }
            levels.append(
                _find_median_splits(
                    routed,
                    searches,
                    len(shard_ranges),
                    TOLERANCE * total_bytes / shards,
                )
            )
            shard_ranges = [
                half
                for shard_range in shard_ranges
                for half in _split_shard_range(shard_range)
            ]
    return KdTree(
        tuple(dimensions),
        min_values,
        tuple(levels),
        tuple(min(shard_range.start, shards - 1) for shard_range in shard_ranges),
    )


def with_slots(assigned: DataFrame) -> DataFrame:
    """Add `slot`, each document's zero-based position in its `shard` by id. Large shards are numbered in parallel.

    The rows are materialized, so drop unneeded columns first. Without the `text` column, the order of rows
    with the same id is nondeterministic.
    """
    sort_keys = ROW_KEY if "text" in assigned.columns else {"id_key": ROW_KEY["id_key"]}
    numbered = with_running_totals(
        pack_input_columns(assigned, shard="bigint(shard)", **sort_keys),
        ["shard"],
        list(sort_keys),
    )
    return unpack_input_columns(numbered, slot="row_number - 1")


def _split_shard_range(shard_range: range) -> tuple[range, range]:
    middle = (len(shard_range) + 1) // 2
    return shard_range[:middle], shard_range[middle:]


def _init_median_search(node: Row, spans: list[float], shards: int) -> _MedianSearch:
    widest_axis = max(
        range(len(spans)),
        key=lambda axis: (node.highs[axis] - node.lows[axis]) / spans[axis],
    )
    left_shards, _ = _split_shard_range(range(shards))
    return _MedianSearch(
        widest_axis,
        node.lows[widest_axis],
        node.highs[widest_axis],
        wanted=node.bytes * len(left_shards) // shards,
    )


def _find_median_splits(
    routed: DataFrame,
    searches: dict[int, _MedianSearch],
    num_nodes: int,
    tolerance_bytes: float,
) -> tuple[Split, ...]:
    splits = [Split()] * num_nodes
    while searches:
        for bin_row in _find_median_bins(
            routed, [searches.get(node, _MedianSearch()) for node in range(num_nodes)]
        ):
            axis = searches.pop(bin_row.node).axis
            if bin_row.bytes > tolerance_bytes and (bin_row.low, bin_row.low_tie) != (
                bin_row.high,
                bin_row.high_tie,
            ):
                searches[bin_row.node] = _MedianSearch(
                    axis,
                    bin_row.low,
                    bin_row.high,
                    bin_row.low_tie,
                    bin_row.high_tie,
                    bin_row.wanted,
                )
            elif 2 * bin_row.wanted >= bin_row.bytes:
                splits[bin_row.node] = Split(axis, bin_row.high, bin_row.high_tie)
            else:
                splits[bin_row.node] = Split(axis, bin_row.low, bin_row.low_tie - 1)
    return tuple(splits)


def _find_median_bins(routed: DataFrame, searches: list[_MedianSearch]) -> list[Row]:
    """Return the median's histogram bin for each searched node. Bin by value, or by tiebreaker if one value remains."""
    relative_position = "IF(high > low, (value - low) / (high - low), (tie - low_tie) / (high_tie - low_tie + 1))"
    preceding_bytes = "sum(bytes) OVER (PARTITION BY node ORDER BY bin ROWS UNBOUNDED PRECEDING) - bytes"
    return (
        routed.select(
            "*",
            *(
                column.alias(name)
                for name, column in _lookup_node_fields(searches).items()
            ),
        )
        .withColumn("value", F.expr("point[axis]"))
        .where("value BETWEEN low AND high AND tie BETWEEN low_tie AND high_tie")
        .groupBy(
            "node",
            "wanted",
            *named_exprs(bin=f"floor({HISTOGRAM_BINS} * {relative_position})"),
        )
        .agg(
            *named_exprs(
                bytes="sum(size)",
                low="min(value)",
                high="max(value)",
                low_tie="min(tie)",
                high_tie="max(tie)",
            )
        )
        .withColumn("wanted", F.expr(f"wanted - ({preceding_bytes})"))
        .where("wanted >= 0 AND wanted < bytes")
        .collect()
    )


def _assign_nodes(points: DataFrame, levels: Sequence[Sequence[Split]]) -> DataFrame:
    """Add the `node` that each point reaches after traversing the given levels."""
    splits = [Split(), *(split for level in levels for split in level)]

    def select_child(node: Column, _: Column) -> Column:
        split = _lookup_node_fields(splits, node)
        value = F.col("point")[split["axis"]]
        return 2 * node + (
            (value > split["value"])
            | ((value == split["value"]) & (F.col("tie") > split["tie"]))
        ).cast("int")

    # In the flattened list of splits, the root is at index 1 and each level starts at a power of two.
    node = F.aggregate(
        F.array_repeat(F.lit(0), len(levels)), F.lit(1), select_child
    ) - 2 ** len(levels)
    # Using `explode` prevents Spark from inlining the traversal into every downstream filter.
    return points.select("*", F.explode(F.array(node)).alias("node"))


def _lookup_node_fields(
    records: Sequence[tuple], node: Column | None = None
) -> dict[str, Column]:
    """Look up the record for each row's node and return its fields as columns."""
    node = F.col("node") if node is None else node
    return {
        name: constant_array(
            values, "double" if isinstance(values[0], float) else "long"
        )[node]
        for name, values in zip(records[0]._fields, zip(*records))
    }


def _to_points(docs: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    dtypes = dict(docs.dtypes)
    return pack_input_columns(
        docs,
        size=f"octet_length({TEXT}) + {ID_BYTES}L",
        tie=f"pmod(xxhash64({sql_list(ROW_KEY.values())}), {_TIEBREAK_RANGE}L)",
        point=f"array({sql_list(_coordinate(name, dtypes[name]) for name in dimensions)})",
    )


def _coordinate(name: str, data_type: str) -> str:
    """Return a SQL expression that maps the column to an order-preserving finite double, or null."""
    column = f"`{name}`"
    if data_type in ("string", "binary"):
        return f"double(conv(hex(rpad(binary({column}), 6, x'00')), 16, 10))"
    numeric_expr = (
        f"double(timestamp({column}))"
        if data_type in ("date", "timestamp_ntz")
        else f"double({column})"
    )
    return f"IF(abs({numeric_expr}) < 1e300, {numeric_expr}, NULL)"


def _fill_null_coordinates(points: DataFrame, min_values: Sequence[float]) -> DataFrame:
    coordinates = sql_list(
        f"coalesce(point[{axis}], {double(low)})" for axis, low in enumerate(min_values)
    )
    return points.withColumn("point", F.expr(f"array({coordinates})"))


def _extent_aggregates(axes: range) -> list[Column]:
    def aggregate_per_axis(function: str) -> str:
        return f"array({sql_list(f'coalesce({function}(point[{axis}]), 0D)' for axis in axes)})"

    return named_exprs(
        bytes="sum(size)",
        lows=aggregate_per_axis("min"),
        highs=aggregate_per_axis("max"),
    )
