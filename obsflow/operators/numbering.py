"""Row ID generation that avoids moving all rows to a single partition.

Both operators assign the same IDs when a failed task is retried.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from obsflow.storage.scratch import materialise

# Larger than any practical partition count for a Spark stage.
_ID_STRIDE = 1 << 20

# monotonically_increasing_id() stores the position within a partition in its low 33 bits.
_POSITION_BITS = 33


def with_unique_ids(
    rows: DataFrame, keys: Sequence[str], id_col: str, after: int
) -> DataFrame:
    """Assign unique, non-consecutive IDs greater than ``after`` to rows with distinct keys.

    Rows are numbered in key order within each partition, and the sequences are interleaved across
    partitions. Input that was just aggregated by these keys needs no additional shuffle or sort.
    """
    partition_id = F.spark_partition_id()
    position = F.monotonically_increasing_id() % (1 << _POSITION_BITS)
    partition_id = F.when(partition_id < _ID_STRIDE, partition_id).otherwise(
        F.raise_error("too many partitions to number")
    )
    return rows.sortWithinPartitions(*keys).withColumn(
        id_col, position * _ID_STRIDE + partition_id + (after + 1)
    )


def with_sequential_ids(
    rows: DataFrame, order: Sequence[str], id_col: str, after: int = 0
) -> DataFrame:
    """Assign consecutive IDs starting at ``after + 1``, sorted by ``order``, which must have no ties.

    Rows are range partitioned, sorted and materialised with their position in the partition. Each
    position is then offset by the row count of the preceding partitions; the offset table has one
    row per shuffle partition. Sampling the range boundaries costs an extra scan of ``rows``.
    """
    sorted_df = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    indexed_df = materialise(
        sorted_df.withColumn("_place", F.monotonically_increasing_id()), "numbering"
    )
    indexed_df = indexed_df.withColumn("_range", F.shiftright("_place", _POSITION_BITS))
    preceding_row_count = F.sum("count").over(Window.orderBy("_range")) - F.col("count")
    offsets_df = (
        indexed_df.groupBy("_range")
        .count()
        .select("_range", preceding_row_count.alias("_offset"))
    )
    position = F.col("_place") - F.shiftleft("_range", _POSITION_BITS)
    row_id = F.col("_offset") + position + (after + 1)
    return indexed_df.join(F.broadcast(offsets_df), "_range").select(
        *rows.columns, row_id.alias(id_col)
    )
