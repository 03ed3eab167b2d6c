"""Test day selection around period boundaries against exact rational arithmetic."""

from collections import defaultdict
from fractions import Fraction
from itertools import product
from math import ceil, floor

from daybook.operators import spans

DAYS = range(-50, 250)
SPAN_DAYS = 10


def test_around_period_boundaries_selects_each_period_start_with_few_extra_days(spark):
    cases = list(
        product([1, 41, 42, 43, 62, 63, 70, 147, 385, 21000], [-1, 0, 49, 50, 51, 700])
    )
    rows = [
        (*case, start, start + SPAN_DAYS - 1)
        for case in cases
        for start in DAYS[::SPAN_DAYS]
    ]
    spans_df = spark.createDataFrame(
        rows, "period long, anchor long, from_day long, to_day long"
    )
    selected_days = defaultdict(list)
    for row in spans.around_period_boundaries("period / 21", "anchor / 100", also="33")(
        spans_df
    ).collect():
        selected_days[row.period, row.anchor].append(row.day)

    for period, anchor in cases:
        days, period_days = selected_days[period, anchor], Fraction(period, 21)
        boundaries = [
            Fraction(anchor, 100) + i * period_days
            for i in range(floor(-60 / period_days), ceil(260 / period_days))
        ]
        required_days = {
            33,
            *map(ceil, boundaries),
            *(floor(boundary) + 1 for boundary in boundaries),
        }
        assert required_days.intersection(DAYS) <= set(days) <= set(DAYS)
        assert len(set(days)) == len(days)
        if period_days < 3:
            assert len(days) == len(DAYS)
        else:
            assert len(days) <= 2 * len(boundaries) + SPAN_DAYS
