"""Test how streaming consumers handle failures, restarts and late-arriving records."""

from types import SimpleNamespace

import pytest
from pyspark.errors import StreamingQueryException
from daybook.session import default_settings
from daybook.sources.portfolio import Portfolio
from daybook.storage.tables import Table
from daybook.streaming import alerts
from daybook.streaming.alerts import PaymentsAfterWriteOff
from daybook.streaming.cash_close import DailyCashClose
from daybook.streaming.credit import AccountCredit
from daybook.streaming.feed import Feed, replay
from daybook.streaming.intake import PaymentIntake
from daybook.streaming.runs import PaymentRuns
from daybook.streaming.totals import CohortCollections, DailyPayments
from daybook.streaming.unlocks import UnlockOrders
from tests.expected import assert_same_rows, to_sorted_records
from tests.faults import FAILURE_MESSAGE
from tests.portfolios import make_account, day_to_datetime, make_payment, make_write_off

CONSUMERS = {
    "stream_payment_intake": PaymentIntake,
    "stream_daily_payments": DailyPayments,
    "stream_daily_cash_close": DailyCashClose,
    "stream_account_credit": AccountCredit,
    "stream_unlock_events": UnlockOrders,
    "stream_payment_runs": PaymentRuns,
    "stream_payments_after_write_off": PaymentsAfterWriteOff,
    "stream_cohort_collections": CohortCollections,
}


@pytest.fixture
def deliver(spark, portfolio_of, warehouse):
    """Return a function that appends payments to the feed, runs a consumer and returns its sorted output."""
    feed = Feed(spark, f"{warehouse.path}/feed", "raw_payments")

    def deliver_payments(consumer, *payments: dict) -> list[dict]:
        feed.deliver(portfolio_of(raw_payments=list(payments)).table("raw_payments"))
        consumer.start(feed.stream()).awaitTermination()
        return to_sorted_records(consumer.result())

    return deliver_payments


def test_intake_keeps_corrections_and_quarantines_every_malformed_record(
    deliver, warehouse
):
    intake = PaymentIntake(warehouse)
    original = make_payment(None, day_to_datetime(0), "5")
    malformed = make_payment(1, day_to_datetime(0), "NaN")
    assert len(deliver(intake, original, original, malformed)) == 1
    redelivered = original | {"amount": " 5.00", "received_at": day_to_datetime(900)}
    assert [
        row["amount"]
        for row in deliver(intake, redelivered, original | {"amount": "6"}, malformed)
    ] == [5, 6]
    assert [
        row.amount for row in warehouse.quarantine(intake.name).read().collect()
    ] == ["NaN", "NaN"]


@pytest.mark.parametrize(
    ("consumer", "amounts"), [(PaymentIntake, [5, 6]), (DailyPayments, [10, 6])]
)
def test_state_recovers_after_failure_between_write_and_checkpoint(
    consumer, amounts, deliver, warehouse
):
    class FailAfterWriteConsumer(consumer):
        def store(self, df, batch):
            super().store(df, batch)
            raise OSError(FAILURE_MESSAGE)

    first = make_payment(1, day_to_datetime(0), 5)
    second = make_payment(1, day_to_datetime(1), 6)
    with pytest.raises(StreamingQueryException, match=FAILURE_MESSAGE):
        deliver(FailAfterWriteConsumer(warehouse), first)
    assert [
        row["amount"] for row in deliver(consumer(warehouse), first, second)
    ] == amounts


def test_checkpoint_behind_sink_table_is_rejected(spark, deliver, warehouse):
    consumer = DailyPayments(warehouse)
    consumer.table.append(spark.range(1).toDF("day"), batch=3)
    with pytest.raises(StreamingQueryException, match="back at batch 0"):
        deliver(consumer, make_payment(1, day_to_datetime(0), 5))


def test_daily_total_is_published_on_close_and_unchanged_by_late_payments(
    deliver, warehouse
):
    def get_daily_amounts(rows: list[dict]) -> list[tuple]:
        return [(row["payment_day"], row["amount"], row["late_amount"]) for row in rows]

    cash_close = DailyCashClose(warehouse)
    assert (
        deliver(
            cash_close,
            make_payment(1, day_to_datetime(0), 10),
            make_payment(1, day_to_datetime(0), 5, received=day_to_datetime(3.99)),
        )
        == []
    )
    assert get_daily_amounts(
        deliver(cash_close, make_payment(1, day_to_datetime(4), 7))
    ) == [(day_to_datetime(0), 15, 0)]
    out_of_order = make_payment(1, day_to_datetime(0), 2, received=day_to_datetime(1))
    assert get_daily_amounts(
        deliver(
            cash_close,
            make_payment(1, day_to_datetime(0), 1, received=day_to_datetime(4)),
            out_of_order,
        )
    ) == [(day_to_datetime(0), 15, 3)]
    cash_close.end()
    assert get_daily_amounts(to_sorted_records(cash_close.result())) == [
        (day_to_datetime(0), 15, 3),
        (day_to_datetime(4), 7, 0),
    ]


def test_unlock_order_is_emitted_in_same_batch_and_not_revoked_by_refund(
    deliver, portfolio_of, warehouse
):
    orders = UnlockOrders(
        warehouse, portfolio_of(raw_accounts=[make_account(1, price=100)]).accounts
    )
    assert deliver(orders, make_payment(1, day_to_datetime(0), 60)) == []
    issued = deliver(
        orders,
        make_payment(1, day_to_datetime(1), 40, payment_id=2),
        make_payment(1, day_to_datetime(2), -50, payment_id=3),
    )
    assert issued == [
        {
            "account_id": 1,
            "payment_id": 2,
            "unlocked_at": day_to_datetime(1),
            "paid_total": 100,
            "payments": 2,
        }
    ]
    assert (
        deliver(orders, make_payment(1, day_to_datetime(3), 500, payment_id=4))
        == issued
    )


def test_late_arriving_payment_merges_two_runs(deliver, warehouse):
    runs = PaymentRuns(warehouse)
    assert [
        run["payments"]
        for run in deliver(
            runs,
            make_payment(1, day_to_datetime(0), 5),
            make_payment(1, day_to_datetime(60), 5),
        )
    ] == [1, 1]
    assert [
        run["payments"]
        for run in deliver(
            runs,
            make_payment(1, day_to_datetime(30), 5),
            make_payment(1, day_to_datetime(90.0001), 5),
        )
    ] == [3, 1]


@pytest.fixture
def folders_read(monkeypatch) -> list[str]:
    """Record the folders accessed by every `Table.read` call."""
    folders, original_read = [], Table.read

    def record_read(table: Table, partitions=None):
        folders.extend(table.folders(partitions))
        return original_read(table, partitions)

    monkeypatch.setattr(Table, "read", record_read)
    return folders


def get_partition_values(folders: list[str], table: Table) -> set[str]:
    return {
        folder.rpartition("=")[2]
        for folder in folders
        if folder.startswith(f"{table.path}/")
    }


def test_write_off_prunes_month_partitions_and_salts_hot_account(
    portfolio_of, warehouse, folders_read, monkeypatch
):
    def store_batch(batch_id: int, **tables) -> None:
        portfolio = portfolio_of(**tables)
        consumer.store(
            consumer.prepare(
                portfolio.table("raw_payments"), portfolio.table("raw_write_offs")
            ),
            batch_id,
        )

    consumer = PaymentsAfterWriteOff(warehouse)
    hot_keys = []
    original_join = alerts.salted_join
    store_batch(
        0,
        raw_payments=[
            make_payment(7, day_to_datetime(day), 1, payment_id=day)
            for day in range(600)
        ],
    )
    store_batch(1, raw_payments=[make_payment(7, day_to_datetime(600), 1)])
    assert not get_partition_values(folders_read, consumer.table)

    monkeypatch.setattr(
        alerts,
        "salted_join",
        lambda *args: hot_keys.extend(args[3]) or original_join(*args),
    )
    store_batch(2, raw_write_offs=[make_write_off(7, "DETACHED", day_to_datetime(110))])
    assert (len(get_partition_values(folders_read, consumer.table)), hot_keys) == (
        7,
        [7],
    )
    assert [row["payment_id"] for row in to_sorted_records(consumer.result())] == list(
        range(110, 290)
    )


def test_feed_resumes_with_different_partitioning_and_ingests_appended_rows(
    spark, sample_data, warehouse, tmp_path
):
    payments_df = Portfolio(spark, str(sample_data / "sf0.01")).table("raw_payments")
    initial_filter = "year(received_at) < 2025 AND payment_id % 100 > 0"
    payments_df.where(initial_filter).repartition(16).write.parquet(
        f"{tmp_path}/raw_payments.parquet"
    )
    feed = Feed(spark, f"{warehouse.path}/feeds/idle/raw_payments", "raw_payments")

    def run_replay(min_partitions: int, on_delivery=lambda: None) -> None:
        query = SimpleNamespace(awaitTermination=on_delivery)
        stub_consumer = SimpleNamespace(
            name="idle", warehouse=warehouse, start=lambda *_: query
        )
        with default_settings(
            spark, {"spark.sql.files.minPartitionNum": str(min_partitions)}
        ):
            replay(Portfolio(spark, str(tmp_path)), stub_consumer)

    with pytest.raises(ZeroDivisionError):
        run_replay(8, on_delivery=lambda: 1 / 0)
    run_replay(4)
    assert_same_rows(feed.delivered(), payments_df.where(initial_filter))

    payments_df.where(f"NOT ({initial_filter})").write.mode("append").parquet(
        f"{tmp_path}/raw_payments.parquet"
    )
    run_replay(8)
    deliveries = feed.deliveries()
    run_replay(4)
    assert feed.deliveries() == deliveries
    assert_same_rows(feed.delivered(), payments_df)
