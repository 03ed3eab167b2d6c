"""Test the shared operators against brute-force reference implementations."""

import random
from collections import Counter
from datetime import date, timedelta
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
import pytest

from daybook.functions.columns import named_exprs
from daybook.functions.numbers import floor_div
from daybook.operators import markov, spans
from daybook.operators.ordered import with_running_totals
from daybook.operators.skew import find_hot_keys, salted_join
from daybook.operators.survival import fit_weibull, fit_kaplan_meier
from daybook.session import default_settings
from tests.expected import assert_same_rows, to_sorted_records


def create_df(spark, column_names: str, rows: list[tuple]):
    return spark.createDataFrame(
        pa.table(dict(zip(column_names.split(), zip(*rows), strict=True)))
    )


@pytest.fixture(scope="module")
def skewed_rows() -> list[tuple]:
    """Generate skewed data where one key has most of the rows, about half of them identical."""
    rng = random.Random(2)
    keys = [rng.choice([7, rng.randrange(-3, 60)]) for _ in range(4000)]
    return [(key, rng.randrange(500), rng.randrange(-5, 9)) for key in keys] + 2000 * [
        (7, 250, 3)
    ]


@pytest.mark.parametrize("min_block_rows", [50, 10**6], ids=["cut", "whole"])
def test_running_totals_are_exact_regardless_of_block_size(
    spark, skewed_rows, min_block_rows
):
    expected = []
    for _, group in groupby(sorted(skewed_rows), key=lambda row: row[0]):
        rows = list(group)
        totals, lagged = accumulate(row[2] for row in rows), [(None, None, None), *rows]
        expected += [
            (*row, n + 1, total, *lagged[n][1:])
            for n, (row, total) in enumerate(zip(rows, totals))
        ]
    df = create_df(spark, "key time cents", skewed_rows)
    order_cols = ["time", "cents"]
    result = with_running_totals(
        df,
        ["key"],
        order_cols,
        sums=["cents"],
        previous=order_cols,
        min_block_rows=min_block_rows,
    )
    assert sorted(map(tuple, result.collect())) == expected


def test_running_totals_distribute_hot_key_across_tasks(spark, skewed_rows):
    df = create_df(spark, "key time cents", skewed_rows)
    result = with_running_totals(df, ["key"], ["time", "cents"], min_block_rows=50)
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        rows = result.selectExpr("*", "spark_partition_id() AS task").collect()
    rows_per_task = Counter(row.task for row in rows if row.key == 7)
    assert max(rows_per_task.values()) < rows_per_task.total() / 2


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, skewed_rows, how):
    skewed_df = create_df(spark, "key time cents", [*skewed_rows, (None, 1, 1)])
    lookup_df = create_df(
        spark, "key name", [(7, "a"), (7, "b"), (1, "c"), (None, "d")]
    )
    assert 7 in find_hot_keys(skewed_df, "key")
    for hot_keys in ([], [7, -2]):
        assert_same_rows(
            salted_join(skewed_df, lookup_df, "key", hot_keys, how),
            skewed_df.join(lookup_df, "key", how),
        )


def test_floor_div_matches_python_floor_division(spark):
    pairs = [(a, b) for a in (-7, -6, 0, 6, 7, 2**62 + 1) for b in (-3, 0, 3)]
    rows = (
        create_df(spark, "a b", pairs)
        .select("*", *named_exprs(quotient=floor_div("a", "b")))
        .collect()
    )
    assert all(row.quotient == (row.a // row.b if row.b else None) for row in rows)


@pytest.mark.parametrize(
    ("pick", "is_picked"),
    [
        (spans.month_starts, lambda day: (date(1970, 1, 1) + timedelta(day)).day == 1),
        (spans.every_n_days(30, "-4"), lambda day: (day + 4) % 30 == 0),
        (spans.between(-2, 31), lambda day: -2 <= day <= 31),
        (spans.on_days("31L", "30 + 1L", "59L", "NULL"), lambda day: day in (31, 59)),
    ],
)
def test_day_selectors_match_equivalent_filters(spark, pick, is_picked):
    bounds = [(-400, -1), (0, 0), (1, 30), (31, 59), (60, 800)]
    selected_rows = pick(
        create_df(spark, "from_day to_day", [*bounds, (None, 5)])
    ).collect()
    assert sorted(row.day for row in selected_rows) == list(
        filter(is_picked, range(-400, 801))
    )


def test_kaplan_meier_matches_worked_example(spark):
    spells_df = create_df(
        spark,
        "arm duration event",
        [(0, 1, 1), (0, 1, 0), (0, 2, 1), (0, 3, 0), (0, 5, 1), (1, 4, 1)],
    )
    curve = [
        (row["at_risk"], row["survival"])
        for row in to_sorted_records(fit_kaplan_meier(spells_df, ["arm"]))
    ]
    plateau = pytest.approx(0.8 * 2 / 3)
    assert curve == [
        (5, pytest.approx(0.8)),
        (3, plateau),
        (2, plateau),
        (1, plateau),
        (1, None),
    ]


def weibull_log_likelihood(spells: list[tuple], shape: float, scale: float) -> float:
    times, events = np.array(spells, dtype=float).T
    return np.sum(
        events * (np.log(shape / scale) + (shape - 1) * np.log(times / scale))
        - (times / scale) ** shape
    )


def test_weibull_fit_maximizes_likelihood(spark):
    durations = (
        np.ceil(np.random.default_rng(3).weibull(0.8, 3000) * 200).astype(int).tolist()
    )
    groups = {
        "drawn": [(min(duration, 400), int(duration <= 400)) for duration in durations],
        "steep": [(999, 1), (1000, 1), (1000, 0)],
        "no events": [(3, 0), (9, 0)],
        "events only at the end": [(3, 0), (9, 1)],
    }
    spells_df = create_df(
        spark,
        "name duration event",
        [(name, *spell) for name, group in groups.items() for spell in group],
    )
    fits = {row.name: row for row in fit_weibull(spells_df, ["name"]).collect()}
    assert (fits["drawn"].shape, fits["drawn"].scale) == pytest.approx(
        (0.8, 200), rel=0.08
    )
    for name in ("drawn", "steep"):
        fit, factors = fits[name], (0.9999, 1, 1.0001)
        log_likelihoods = [
            weibull_log_likelihood(groups[name], fit.shape * a, fit.scale * b)
            for a in factors
            for b in factors
        ]
        assert np.argmax(log_likelihoods) == 4 and fit.log_likelihood == pytest.approx(
            log_likelihoods[4]
        )
    for name in ("no events", "events only at the end"):
        assert (fits[name].shape, fits[name].scale, fits[name].log_likelihood) == (
            None,
            None,
            None,
        )


def test_absorption_probabilities_with_closed_class_and_near_absorbing_state(spark):
    """State 4 is absorbing, states 2 and 3 form a closed class, and state 1 has an exit probability of about 1e-9."""
    counts = [
        (0, 1, 1),
        (0, 2, 3),
        (1, 1, 10**9),
        (1, 4, 1),
        (2, 3, 5),
        (3, 2, 5),
        (4, 0, 9),
    ]
    transitions_df = create_df(
        spark, "chain_id from_state to_state moves", [(0, *count) for count in counts]
    )
    probabilities = (
        markov.estimate_transition_matrices(transitions_df, ["chain_id"], 5, [4])
        .selectExpr(markov.absorption_probabilities_sql("matrix"))
        .first()[0]
    )
    assert [row[4] for row in probabilities] == pytest.approx(
        [0.25, 1, 0, 0, 1], abs=1e-12
    )
