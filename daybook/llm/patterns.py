"""Build a packing plan from the length histogram alone, so its cost is independent of corpus size.

A pattern is a combination of up to three lengths that fills a sequence exactly. Non-negative least squares
(NNLS) finds the repeat count for each pattern that best reproduces the histogram (Krell et al. 2021).
The counts are rounded, and the residual pieces are packed with best-fit decreasing.
"""

from bisect import bisect_left, insort
from collections import Counter
from math import inf
from typing import NamedTuple

import numpy as np

# Lengths are rounded up into at most this many classes, since the fit takes cubic time in the number of classes.
LENGTH_CLASSES = 512

# Long residual pieces may have no short pieces to pair with. While the padding ratio exceeds this tolerance, retry
# with a growing fraction of the fitted layouts (those with the shortest pieces) moved into the residual.
PADDING_TOLERANCE = 0.005
RELEASED_SHARES = (0, 1 / 8, 1 / 4, 1 / 2)

_PRECISION = 1e-9


class Layout(NamedTuple):
    """The ordered piece lengths of a sequence, and the number of sequences packed that way."""

    lengths: tuple[int, ...]
    repeats: int


def build_packing_plan(
    histogram: dict[int, int], capacity: int, length_classes: int = LENGTH_CLASSES
) -> list[Layout]:
    """Return layouts holding exactly `histogram[length]` pieces of each length, with at most a few layouts per length."""
    if not all(0 < length <= capacity for length in histogram):
        raise ValueError(f"lengths must be from 1 to {capacity}")
    fitted, residual = fit_layouts(histogram, capacity, length_classes)
    plans = []
    total_tokens = sum(length * count for length, count in histogram.items())
    for fraction in RELEASED_SHARES:
        num_retained = len(fitted) - int(fraction * len(fitted))
        unassigned = Counter(residual)
        for lengths, repeats in fitted[num_retained:]:
            unassigned.update(
                {
                    length: per_sequence * repeats
                    for length, per_sequence in Counter(lengths).items()
                }
            )
        plans.append(best_fit_decreasing(fitted[:num_retained], unassigned, capacity))
        if total_tokens >= (1 - PADDING_TOLERANCE) * capacity * sequence_count(
            plans[-1]
        ):
            break
    return min(plans, key=sequence_count)


def sequence_count(plan: list[Layout]) -> int:
    return sum(layout.repeats for layout in plan)


def fit_layouts(
    histogram: dict[int, int], capacity: int, length_classes: int
) -> tuple[list[Layout], Counter]:
    """Fill the fitted patterns with available lengths, longest first. Return the layouts and the residual histogram."""
    class_width = -(-capacity // length_classes)
    num_classes = capacity // class_width
    class_ranges = [
        range(0),
        *(
            range(class_idx * class_width, (class_idx - 1) * class_width, -1)
            for class_idx in range(1, num_classes + 1)
        ),
    ]
    remaining = Counter(histogram)
    patterns = exact_patterns(num_classes)
    counts = nonnegative_least_squares(
        patterns,
        np.array(
            [sum(remaining[n] for n in class_range) for class_range in class_ranges],
            float,
        ),
    )

    layouts = []
    for pattern_idx in sorted(
        np.flatnonzero(np.rint(counts)),
        key=lambda pattern_idx: -patterns[pattern_idx, 0],
    ):
        pending_repeats = round(counts[pattern_idx])
        while pending_repeats and (
            lengths := _longest_available_lengths(
                [
                    class_ranges[class_idx]
                    for class_idx in patterns[pattern_idx]
                    if class_idx
                ],
                remaining,
            )
        ):
            required = Counter(lengths)
            repeats = min(
                pending_repeats,
                *(
                    remaining[length] // per_sequence
                    for length, per_sequence in required.items()
                ),
            )
            remaining.subtract(
                {
                    length: per_sequence * repeats
                    for length, per_sequence in required.items()
                }
            )
            layouts.append(Layout(lengths, repeats))
            pending_repeats -= repeats
    return layouts, +remaining


def exact_patterns(total: int) -> np.ndarray:
    """Return all non-increasing triples that sum to `total`. Zero marks an unused slot."""
    second, third = np.tril_indices(total // 2 + 1)
    first = total - second - third
    return np.column_stack([first, second, third])[first >= second]


def nonnegative_least_squares(
    patterns: np.ndarray, class_counts: np.ndarray
) -> np.ndarray:
    """Solve for the pattern counts that best match `class_counts`, using the Lawson-Hanson active set method.

    Each class's squared error is weighted by its length, since short pieces are easier to omit or place
    later. The solution has at most as many nonzero counts as there are classes, so rounding error stays small.
    The inverse Gram matrix is updated incrementally as patterns enter and leave the basis.
    """
    scale = max(class_counts.max(), 1.0)
    target = class_counts / scale
    weights = np.linspace(0, 1, len(class_counts))
    basis = np.empty(0, int)
    counts = np.empty(0)
    inverse_gram = np.empty((0, 0))

    def compute_class_usage(
        pattern_indices: np.ndarray, repeats: np.ndarray
    ) -> np.ndarray:
        usage = np.bincount(
            patterns[pattern_indices].ravel(),
            np.repeat(repeats, patterns.shape[1]),
            len(target),
        )
        usage[0] = 0
        return usage

    error = inf
    while error > (
        error := float(
            weights @ (residual := target - compute_class_usage(basis, counts)) ** 2
        )
    ):
        gains = sum((weights * residual)[class_indices] for class_indices in patterns.T)
        entering = gains.argmax(keepdims=True)
        column = compute_class_usage(entering, np.ones(1))
        gram_column = (weights * column)[patterns[basis]].sum(axis=1)
        direction = np.append(inverse_gram @ gram_column, -1.0)
        schur_complement = weights @ column**2 - gram_column @ direction[:-1]
        if gains[entering] < _PRECISION or schur_complement < _PRECISION:
            break
        inverse_gram = np.pad(inverse_gram, (0, 1)) + np.outer(
            direction, direction / schur_complement
        )
        basis = np.append(basis, entering)
        counts = np.append(counts, 0.0)

        while (
            unconstrained := inverse_gram
            @ (weights * target)[patterns[basis]].sum(axis=1)
        ).min(initial=0) < 0:
            step_sizes = np.where(
                unconstrained < 0,
                counts / np.where(unconstrained < 0, counts - unconstrained, 1),
                inf,
            )
            leaving = step_sizes.argmin()
            keep_mask = np.arange(len(basis)) != leaving
            basis = basis[keep_mask]
            counts = (counts + step_sizes[leaving] * (unconstrained - counts))[
                keep_mask
            ]
            inverse_gram -= np.outer(
                inverse_gram[leaving],
                inverse_gram[leaving] / inverse_gram[leaving, leaving],
            )
            inverse_gram = inverse_gram[keep_mask][:, keep_mask]
        counts = unconstrained
    return np.bincount(basis, counts * scale, len(patterns))


def best_fit_decreasing(
    layouts: list[Layout], histogram: dict[int, int], capacity: int
) -> list[Layout]:
    """Place pieces, longest first, where they leave the least free space. Equal-length pieces are placed in bulk."""
    bins = sorted(
        (capacity - sum(layout.lengths), layout)
        for layout in [*layouts, Layout((), inf)]
    )
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            free_space, layout = bins.pop(bisect_left(bins, (length,)))
            per_sequence = min(free_space // length, count)
            num_sequences = min(layout.repeats, count // per_sequence)
            insort(
                bins,
                (
                    free_space - per_sequence * length,
                    Layout(layout.lengths + (length,) * per_sequence, num_sequences),
                ),
            )
            if num_sequences < layout.repeats:
                insort(
                    bins,
                    (
                        free_space,
                        Layout(layout.lengths, layout.repeats - num_sequences),
                    ),
                )
            count -= per_sequence * num_sequences
    return [layout for _, layout in bins if layout.lengths]


def _longest_available_lengths(
    class_ranges: list[range], remaining: Counter
) -> tuple[int, ...]:
    """Return the longest remaining length in each class, or an empty tuple if any class is exhausted."""
    lengths = []
    for class_range in class_ranges:
        lengths += [
            length
            for length in class_range
            if remaining[length] > lengths.count(length)
        ][:1]
    return tuple(lengths) if len(lengths) == len(class_ranges) else ()
