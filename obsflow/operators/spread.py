"""Repartitioning helpers that scale the partition count with the row count.

Spark starts with a fixed number of shuffle partitions and coalesces them by compressed size. In
both cases, the data each task must sort or hash grows with the input. These helpers keep the number
of rows per task roughly constant.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from obsflow.functions.timestamps import epoch_micros

STRAND = "_strand"
_HOUR_MICROSECONDS = 3_600_000_000
# 2**39 microseconds is about six days.
_STRAND_BITS = 39

ROWS_PER_TASK = 500_000
# Up to this many narrow rows fit safely in a single task or a broadcast.
SMALL_ROWS = 100_000
# A series partition key is hot when its row count exceeds this fraction of ROWS_PER_TASK.
_CROWDED_SHARE = 0.1


def is_small(size: int) -> bool:
    """Return whether the row count is small enough to skip repartitioning."""
    return size <= SMALL_ROWS


def estimate_task_count(spark: SparkSession, size: int) -> int:
    """Return the number of tasks needed to process ``size`` rows and use every core."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(size / ROWS_PER_TASK))


def spread(rows: DataFrame, keys: Sequence[str], size: int) -> DataFrame:
    """Repartition by ``keys`` into enough partitions for ``size`` rows, unless ``size`` is small."""
    return (
        rows
        if is_small(size)
        else rows.repartition(estimate_task_count(rows.sparkSession, size), *keys)
    )


def with_join_hint(rows: DataFrame, size: int) -> DataFrame:
    """Hint a broadcast join if ``size``, the maximum row count, is small, or else a sort-merge join.

    Spark would otherwise decide by file size and could collect millions of highly compressible IDs
    on the driver.
    """
    return rows.hint("broadcast" if is_small(size) else "merge")


def spread_strands(rows: DataFrame, entity: str, time: str, size: int) -> DataFrame:
    """Add the series partition key as column ``STRAND`` and repartition by it with :func:`spread`.

    Operations whose keys include this column need no further shuffle. The key groups an entity's
    rows that fall within a few days and are whole hours apart. These rows are similar, so they
    compress well together at any partition count. Each group covers at most about 150 timestamps,
    so a hot entity is distributed as evenly as if partitioned by timestamp.
    """
    return spread(
        rows.withColumn(STRAND, series_partition_key(entity, time)), [STRAND], size
    )


def series_partition_key(entity: str, time: str) -> Column:
    """Return the non-null partition key used by :func:`spread_strands`."""
    timestamp_micros = epoch_micros(F.col(time))
    return F.hash(
        entity,
        F.shiftright(timestamp_micros, _STRAND_BITS),
        timestamp_micros % _HOUR_MICROSECONDS,
    )


def is_hot_key(size: Column) -> Column:
    """Return whether a series partition key with ``size`` rows would skew its partition.

    A key can only reach this size through duplicates.
    """
    return size > _CROWDED_SHARE * ROWS_PER_TASK
