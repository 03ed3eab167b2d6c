from collections import Counter, defaultdict
from itertools import accumulate
from math import ceil

import numpy as np
import pytest

from daybook.llm.packing import pack, sequences, tokenize_into_pieces
from daybook.llm.patterns import (
    best_fit_decreasing,
    exact_patterns,
    fit_layouts,
    nonnegative_least_squares,
    build_packing_plan,
)
from tests.llm.corpora import collect_row_counts, with_conflicting_columns


def assert_tightly_packed(
    placements: list[tuple[int, int, int]], capacity: int
) -> None:
    """Assert that (sequence, offset, length) placements have no gaps or overflow and a near-minimal sequence count."""
    pieces_by_sequence = defaultdict(list)
    for sequence_id, offset, length in sorted(placements):
        pieces_by_sequence[sequence_id].append((offset, length))
    assert list(pieces_by_sequence) == list(range(len(pieces_by_sequence)))
    for offsets, lengths in (zip(*pieces) for pieces in pieces_by_sequence.values()):
        assert (
            list(offsets) == [0, *accumulate(lengths[:-1])] and sum(lengths) <= capacity
        )
    assert len(pieces_by_sequence) <= 1.02 * ceil(
        sum(length for *_, length in placements) / capacity
    )


@pytest.mark.parametrize("seed", range(5))
def test_nnls_solution_satisfies_kkt_conditions(seed):
    patterns = exact_patterns(40)
    histogram = np.r_[
        0, np.random.default_rng(seed).integers(0, 1000, 40) // np.arange(1, 41) ** seed
    ]
    matrix = np.array([np.bincount(pattern, minlength=41) for pattern in patterns]).T[
        1:
    ]
    counts = nonnegative_least_squares(patterns, histogram.astype(float))
    neg_gradient = matrix.T @ (
        np.arange(1, 41) / 40 * (histogram[1:] - matrix @ counts)
    )
    assert (
        counts.min() >= 0
        and neg_gradient.max() < 1e-4
        and np.abs(neg_gradient[counts > 0]).max() < 1e-4
    )


def test_pattern_packing_outperforms_best_fit_decreasing():
    histogram = {40: 3000, 30: 6000}
    assert fit_layouts(histogram, 100, 100) == ([((40, 30, 30), 3000)], Counter())
    assert (
        sum(layout.repeats for layout in best_fit_decreasing([], histogram, 100))
        == 3500
    )


@pytest.mark.parametrize(
    ("capacity", "classes", "most"),
    [(1, 8, 5), (2, 8, 5), (37, 8, 3), (100, 100, 50), (512, 64, 10**12)],
)
def test_packing_plan_covers_histogram_exactly(capacity, classes, most):
    histogram = +Counter(
        dict(
            enumerate(
                np.random.default_rng(1).integers(0, most, capacity).tolist(), start=1
            )
        )
    )
    planned_counts = Counter()
    for lengths, repeats in build_packing_plan(histogram, capacity, classes):
        assert sum(lengths) <= capacity
        planned_counts.update(
            {length: count * repeats for length, count in Counter(lengths).items()}
        )
    assert planned_counts == histogram


def test_documents_round_trip_through_packed_sequences(
    docs, rows, vocabulary, library_ids
):
    packed_df = pack(
        tokenize_into_pieces(docs, vocabulary, end_id=0, capacity=256), 256
    )
    pieces = packed_df.collect()
    ids_by_sequence = {
        row.sequence_id: row.ids for row in sequences(packed_df).collect()
    }
    assert_tightly_packed(
        [(row.sequence_id, row.offset, row.length) for row in pieces], 256
    )

    expected = Counter()
    for doc_id, text in rows:
        ids = np.array([*library_ids(text), 0], "<u4")
        for piece, end in enumerate(reversed(range(len(ids), 0, -256))):
            expected[
                doc_id, piece, max(end - 256, 0), ids[max(end - 256, 0) : end].tobytes()
            ] += 1
    actual = (
        (
            row.doc_id,
            row.piece,
            row.start,
            ids_by_sequence[row.sequence_id][4 * row.offset :][: 4 * row.length],
        )
        for row in pieces
    )
    assert Counter(actual) == expected


def test_packs_skewed_length_distribution(spark):
    pieces_df = spark.range(9000).selectExpr(
        "nullif(id DIV 2, 7) AS doc_id",
        "0 AS piece",
        "IF(id % 3 = 0, 20, 1 + id % 61) AS length",
    )
    assert_tightly_packed(
        list(
            collect_row_counts(
                pack(with_conflicting_columns(pieces_df), 64),
                "sequence_id",
                "offset",
                "length",
            ).elements()
        ),
        64,
    )
    with pytest.raises(ValueError):
        pack(pieces_df, 60)


def test_empty_input(no_docs, vocabulary):
    assert pack(tokenize_into_pieces(no_docs, vocabulary, end_id=0)).collect() == []
