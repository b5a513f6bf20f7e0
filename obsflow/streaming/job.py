"""Run streaming queries that write to warehouse tables."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from obsflow.session import set_defaults
from obsflow.storage.warehouse import Warehouse

# State is unbounded without a watermark, so keep it on disk in RocksDB unless configured otherwise.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and its ``foreachBatch`` handler.

    Spark replays the last micro-batch after a failure, so ``apply_batch`` must be idempotent.
    For a streaming aggregation, each micro-batch contains only the updated groups.
    """

    warehouse: Warehouse
    name: str
    stream: DataFrame
    apply_batch: Callable[[DataFrame, int], None]

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Resume from the checkpoint, running once or at a trigger interval like ``"5 minutes"``."""
        set_defaults(self.stream.sparkSession, _STATE_STORE_DEFAULTS)
        return (
            self.stream.writeStream.outputMode("update")
            .foreachBatch(self.apply_batch)
            .option("checkpointLocation", self.warehouse.checkpoint_path(self.name))
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
            .start()
        )

    def catch_up(self) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start().awaitTermination()
