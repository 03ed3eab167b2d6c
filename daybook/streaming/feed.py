"""File-based streaming sources for raw tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from daybook.sources.arrivals import (
    ARRIVAL_MICROS_EXPR,
    NUM_BATCHES,
    build_arrival_filters,
)
from daybook.sources.portfolio import Portfolio
from daybook.sources.schemas import RAW_PAYMENTS, SCHEMAS, to_utc_timestamp_schema
from daybook.storage.files import HadoopFolder, write_parquet
from daybook.streaming.consumer import Consumer


class Feed:
    """A landing folder for one raw table. Each delivery is a subfolder of Parquet files."""

    def __init__(self, spark: SparkSession, path: str, table: str):
        self.spark = spark
        self.path = path
        self.table = table
        self._schema = to_utc_timestamp_schema(SCHEMAS[table])
        self._folder = HadoopFolder(spark, path)

    def stream(self) -> DataFrame:
        return self.spark.readStream.schema(self._schema).parquet(
            f"{self.path}/delivery-*"
        )

    def deliveries(self) -> int:
        last_delivery = self._folder.last_name("delivery-[0-9]*")
        return int(last_delivery.removeprefix("delivery-")) + 1 if last_delivery else 0

    def delivered(self) -> DataFrame:
        return self.spark.read.schema(self._schema).parquet(f"{self.path}/delivery-*")

    def deliver(self, rows: DataFrame) -> None:
        """Atomically add `rows` as the next delivery."""
        temp_name = self._folder.new_name("draft")
        write_parquet(rows, f"{self.path}/{temp_name}")
        self._folder.rename(temp_name, f"delivery-{self.deliveries():09d}")

    def undelivered(self, source: DataFrame) -> DataFrame:
        """Return the rows of an append-only source that are not yet in the feed, preserving duplicates.

        Progress is derived from the delivered data, so earlier batch boundaries and interruptions do not matter.
        Rows are compared only if counts show that the source changed at or before the latest delivered arrival.
        """
        if not self.deliveries():
            return source
        delivered = self.delivered()
        delivered_count, max_arrival = delivered.selectExpr(
            "count(*)", f"max({ARRIVAL_MICROS_EXPR})"
        ).first()
        if not delivered_count:
            return source
        older_rows = source.where(f"{ARRIVAL_MICROS_EXPR} <= {max_arrival}")
        newer_rows = source.where(f"{ARRIVAL_MICROS_EXPR} > {max_arrival}")
        return (
            newer_rows
            if older_rows.count() == delivered_count
            else newer_rows.unionByName(older_rows.exceptAll(delivered))
        )


def replay(
    portfolio: Portfolio,
    consumer: Consumer,
    tables: Sequence[str] = (RAW_PAYMENTS,),
    num_batches: int = NUM_BATCHES,
) -> None:
    """Replay undelivered rows from the stored raw tables through a consumer, in arrival order.

    After each delivery, the consumer resumes from its checkpoint and runs until it has caught up,
    like a scheduled streaming job.
    """
    feeds = [
        Feed(
            portfolio.spark,
            f"{consumer.warehouse.path}/feeds/{consumer.name}/{name}",
            name,
        )
        for name in tables
    ]
    pending = [feed.undelivered(portfolio.table(feed.table)) for feed in feeds]

    def run_consumer() -> None:
        consumer.start(*(feed.stream() for feed in feeds)).awaitTermination()

    if all(feed.deliveries() and rows.isEmpty() for feed, rows in zip(feeds, pending)):
        run_consumer()
        return
    for arrival_filter in build_arrival_filters(pending[0], num_batches):
        for feed, rows in zip(feeds, pending):
            feed.deliver(rows.where(arrival_filter))
        run_consumer()
