"""Storage for intermediate results that tolerates executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from obsflow.session import temporary_defaults
from obsflow.storage.folder import Folder

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def scratch_folder(spark: SparkSession, purpose: str) -> Folder:
    """A new, unused folder below the shared directory named by ``spark.checkpoint.dir``.

    All scratch folders of one Spark application lie in one directory named after it. They are
    left in place, because the frames handed to the caller read from them.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        shared_dir = tempfile.gettempdir()
    return (
        Folder(spark, shared_dir)
        / f"obsflow-{sc.applicationId}"
        / f"{purpose}-{uuid4().hex}"
    )


def materialise(frame: DataFrame, purpose: str, bulky: bool = False) -> DataFrame:
    """Write a DataFrame to scratch space and read it back.

    This truncates the lineage, keeps the rows stable across actions, and gives the planner size
    statistics. With ``bulky``, the output is compressed with zstd and shuffle files are cleaned up
    after the write, so a multi-step job only needs disk space for one step at a time.
    """
    spark = frame.sparkSession
    path = scratch_folder(spark, purpose).path
    with temporary_defaults(spark, _SHUFFLE_CLEANUP_CONF if bulky else {}):
        frame.write.parquet(path, compression="zstd" if bulky else None)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a ``with`` block. Lost partitions are recomputed from lineage."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
