"""Tests that incremental updates match a full rebuild, even when reordered, replayed or interrupted."""

import pyarrow.compute as pc
import pytest
from daybook.incremental import amendments
from daybook.sources.arrivals import build_arrival_filters
from tests.portfolios import make_account, day_to_datetime, make_payment, make_write_off


def test_arrival_filters_split_log_into_batches_without_losing_rows(awkward):
    batch_sizes = [
        awkward.amendments.where(predicate).count()
        for predicate in build_arrival_filters(awkward.amendments, 4)
    ]
    assert sum(batch_sizes) == awkward.amendments.count()
    assert len(batch_sizes) == 4 and min(batch_sizes) > max(batch_sizes) / 2


@pytest.fixture
def eventful_week(portfolio_of):
    """Build a six-day portfolio covering registration, down payment period expiry, disablement, payoff and write-off."""
    return portfolio_of(
        raw_accounts=[
            make_account(1, included_days=2),
            make_account(2, day_to_datetime(2.5)),
            make_account(3, price=150),
            make_account(4, rate=None),
        ],
        raw_payments=[
            make_payment(1, day_to_datetime(0), 15, down_payment=True),
            make_payment(2, day_to_datetime(2.6), 10),
            make_payment(3, day_to_datetime(1), 10),
            make_payment(3, day_to_datetime(4), 140),
            make_payment(4, day_to_datetime(2), 30),
        ],
        raw_write_offs=[
            make_write_off(1, None, day_to_datetime(2)),
            make_write_off(1, "DETACHED", day_to_datetime(2.5)),
        ],
    )
