"""Tests for deterministic floating-point sums that are independent of row order."""

from math import fsum

import pytest

from daybook.functions.columns import double, sql_list
from daybook.functions.numbers import fast_deterministic_sum


def total(spark, values: list[float]) -> float | None:
    df = spark.sql(
        f"SELECT explode(array({sql_list(['double(NULL)', *map(double, values)])})) AS value"
    )
    return df.selectExpr(fast_deterministic_sum("value")).first()[0]


@pytest.mark.parametrize(
    "values",
    [[1e17, 0.1, -1e17, -2.75], [5e19, 0.3, -5e19], 40 * [0.999], [9e18, 9e18]],
)
def test_fast_deterministic_sum_is_accurate_and_order_independent(spark, values):
    assert (
        total(spark, values)
        == total(spark, sorted(values))
        == pytest.approx(fsum(values), rel=1e-15)
    )


def test_fast_deterministic_sum_of_nulls_is_null(spark):
    assert total(spark, []) is None
