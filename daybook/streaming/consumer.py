"""Base class and shared settings for stream consumers."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from daybook.session import default_settings
from daybook.storage.parts import PartedTable
from daybook.storage.tables import Table, Warehouse

# State is never evicted, so store it on disk in RocksDB and checkpoint changelogs instead of full snapshots.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# A running stream retains superseded files for this many batches so that active readers can finish.
RETAINED_BATCHES = 60


class Consumer(ABC):
    """A streaming query with an idempotent sink.

    Spark replays a micro-batch if the query stopped before committing it. `store` tags every write with
    the batch ID and writes `table` last, so a replay performs only the missing writes.
    That last write must consume the whole batch, since Spark saves its state only as rows are computed.
    """

    name: str
    # Partition expression for `table`. Set it if the table grows with the portfolio.
    part: str | None = None

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.table = (
            PartedTable(warehouse, self.name, self.part)
            if self.part
            else warehouse.table(self.name)
        )

    @abstractmethod
    def prepare(self, *raw_streams: DataFrame) -> DataFrame:
        """Apply the streaming transformations to the raw feeds."""

    @abstractmethod
    def store(self, rows: DataFrame, batch: int) -> None:
        """Write one micro-batch of prepared rows to the consumer's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the published result as of the last committed batch."""

    def start(self, *raw_streams: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the query. `trigger` is passed to Spark; by default the query stops once caught up."""
        writer = (
            self.prepare(*raw_streams)
            .writeStream.outputMode("update")
            .option(
                "checkpointLocation", f"{self.warehouse.path}/checkpoints/{self.name}"
            )
            .trigger(**(trigger or {"availableNow": True}))
            .foreachBatch(self._store_once)
        )
        with default_settings(self.warehouse.spark, STATE_STORE_SETTINGS):
            return writer.start()

    def _store_once(self, rows: DataFrame, batch: int) -> None:
        last_batch = self.table.last_batch()
        if last_batch is None or batch > last_batch:
            self.store(rows, batch)
            if batch and batch % RETAINED_BATCHES == 0:
                self._tidy()
        elif batch == last_batch:
            rows.write.format("noop").mode("append").save()
        else:
            raise RuntimeError(
                f"{self.name} holds batch {last_batch}, but its checkpoint is back at batch {batch}"
            )

    def _tidy(self) -> None:
        for table in vars(self).values():
            if isinstance(table, Table):
                table.tidy(RETAINED_BATCHES)
