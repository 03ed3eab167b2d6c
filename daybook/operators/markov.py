"""Markov chains with small state spaces, one chain per row.

Each chain is a square transition `matrix` stored as nested arrays, so any number of chains can be
estimated and solved in parallel. States are numbered from 0.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from daybook.functions.columns import sql_list, named_exprs
from daybook.functions.roots import array_sum


def estimate_transition_matrices(
    transitions: DataFrame,
    group_keys: Sequence[str],
    num_states: int,
    absorbing_states: Sequence[int],
) -> DataFrame:
    """Estimate a transition `matrix` per group from the `moves` counts between `from_state` and `to_state`.

    A null `to_state` marks a state observed without a successor. `seen` lists the observed states, and
    `moves` counts each state's outgoing transitions. Absorbing states and states with no outgoing
    transitions get a self-loop with probability 1.
    """
    all_states = f"sequence(0, {num_states - 1})"
    is_absorbing = (
        f"array_contains(array({sql_list(absorbing_states)}), i) OR moves[i] = 0"
    )
    probability = f"IF({is_absorbing}, double(i = j), n / moves[i])"
    cell = f"struct(from_state * {num_states} + to_state, moves)"
    return (
        transitions.groupBy(*group_keys, "from_state", "to_state")
        .agg(*named_exprs(moves="sum(moves)"))
        .groupBy(*group_keys)
        .agg(
            *named_exprs(
                seen="collect_set(from_state)",
                cells=f"map_from_entries(collect_list({cell}) FILTER (WHERE to_state IS NOT NULL))",
            )
        )
        .select(
            *group_keys,
            "seen",
            *named_exprs(
                counts=f"""transform({all_states}, i ->
                    transform({all_states}, j -> coalesce(try_element_at(cells, i * {num_states} + j), 0)))""",
                moves=f"transform(counts, out -> bigint({array_sum('out')}))",
                matrix=f"transform(counts, (out, i) -> transform(out, (n, j) -> {probability}))",
            ),
        )
        .drop("counts")
    )


def absorption_probabilities_sql(matrix: str) -> str:
    """Build SQL for a matrix in which each absorbing state's column holds its absorption probabilities.

    States are eliminated one at a time by redistributing their incoming probability to their successors.
    This needs no subtraction, so it is numerically stable even for nearly absorbing states
    (Grassmann, Taksar and Heyman, 1985). Closed classes of states retain their probability mass.
    """
    exit_probability = array_sum("filter(chain[k], (p, j) -> j <> k)")
    reduced_matrix = f"transform(chain, out -> transform(out, (p, j) -> IF(j = k, 0D, p + out[k] * chain[k][j] / {exit_probability})))"
    return f"aggregate(sequence(0, size({matrix}) - 1), {matrix}, (chain, k) -> IF({exit_probability} = 0, chain, {reduced_matrix}))"


def state_distributions_sql(matrix: str, initial_state: str, num_steps: int) -> str:
    """Build SQL for the state distributions after 0, 1, ... `num_steps` transitions from `initial_state`."""
    next_probability = array_sum(
        f"zip_with(element_at(path, -1), {matrix}, (share, out) -> share * out[j])"
    )
    return f"""aggregate(
        array_repeat(0, {num_steps}),
        array(transform({matrix}, (out, j) -> double(j = {initial_state}))),
        (path, step) -> concat(path, array(transform({matrix}, (unused, j) -> {next_probability})))
    )"""
