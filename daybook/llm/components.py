"""Connected components by alternating small-star and large-star steps (Kiveris et al. 2014)."""

from itertools import count
from uuid import uuid4

from pyspark.sql import DataFrame

from daybook.functions.columns import named_exprs
from daybook.llm.execution import lookup_join, materialize


def connected_components(input_edges: DataFrame, scratch_dir: str) -> DataFrame:
    """Label each `node` of a two-column numeric edge list with its `component`, the smallest connected node id.

    The smallest node of each component has no output row. The number of iterations is logarithmic in the longest
    path, and each is materialized in `scratch_dir`. Neighbours are never collected into a list: their minimum is
    aggregated and joined back, so there is no limit on node degree.
    """
    src_col, dst_col = input_edges.columns
    table_prefix = f"components-{uuid4().hex}"
    edges = input_edges.where(f"{src_col} <> {dst_col}").select(
        *named_exprs(
            node=f"greatest({src_col}, {dst_col})",
            component=f"least({src_col}, {dst_col})",
        )
    )
    for iteration in count():
        edges = materialize(
            edges.distinct(), f"{table_prefix}-{iteration}", scratch_dir
        )
        if _is_star_forest(edges):
            return edges
        edges = _large_star(_small_star(edges))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, component, false) AS (node, points)"
    )
    return (
        endpoints.groupBy("node")
        .agg(*named_exprs(tangled="any(points) AND count(*) > 1"))
        .where("tangled")
        .count()
        == 0
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(*named_exprs(least="min(component)"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    rewire_exprs = named_exprs(
        node="IF(component = least, node, component)", component="least"
    )
    return (
        lookup_join(edges, _min_neighbours(edges), "node")
        .select(*rewire_exprs)
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its target's minimum neighbour, if the target has a smaller neighbour."""
    target_minimums = _min_neighbours(edges).withColumnRenamed("node", "component")
    rewire_exprs = named_exprs(component="coalesce(least, component)")
    return lookup_join(edges, target_minimums, "component", "left").select(
        "node", *rewire_exprs
    )
