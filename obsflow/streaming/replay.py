"""Replay stored tables through a streaming job to backfill it or test restart recovery."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsflow.storage.scratch import scratch_folder
from obsflow.storage.warehouse import Warehouse
from obsflow.streaming.job import StreamJob

NUM_REPLAY_BATCHES = 3


class ReplaySource:
    """A table hash-partitioned into batches that can be released to a stream one at a time.

    Rows with the same ``partition_key`` share a batch; arrival order is otherwise unspecified.
    """

    def __init__(self, rows: DataFrame, partition_key: Column) -> None:
        folder = scratch_folder(rows.sparkSession, "replay")
        self._waiting = folder / "waiting"
        self._released = folder / "released"
        self._schema = rows.schema
        batched_rows = rows.withColumn(
            "instalment", F.pmod(F.xxhash64(partition_key), F.lit(NUM_REPLAY_BATCHES))
        )
        batched_rows.write.partitionBy("instalment").parquet(self._waiting.path)
        self._released.create()

    def stream(self) -> DataFrame:
        """Return the released rows as a file stream with the table's schema."""
        reader = self._released.spark.readStream.schema(self._schema)
        return reader.option("recursiveFileLookup", "true").parquet(self._released.path)

    def release_next(self) -> None:
        """Move the next pending batch, if any, into the stream's input directory."""
        for name in self._waiting.names()[:1]:
            (self._waiting / name).move_to(self._released / name)


def replay(
    job_factory: Callable[..., StreamJob], warehouse: Warehouse, *sources: ReplaySource
) -> None:
    """Run a job over the sources, stopping after each batch and resuming from persisted state."""
    for _ in range(NUM_REPLAY_BATCHES):
        for source in sources:
            source.release_next()
        job_factory(warehouse, *(source.stream() for source in sources)).catch_up()
