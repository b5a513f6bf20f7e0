"""Range bucketing of hot entities, so that a window never sends a whole one to a single task.

As in range partitioning, bucket boundaries are chosen from a sample. Every row is then assigned a
bucket (``_slot``), and results do not depend on where the boundaries fall.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsflow.functions.columns import single_bit
from obsflow.functions.timestamps import epoch_micros
from obsflow.operators.spread import spread, estimate_task_count
from obsflow.session import get_shuffle_partitions
from obsflow.storage.scratch import cached, materialise

# A bucket is hot if it contains more than this many sampled rows.
HOT_BUCKET_ROWS = 1000
# Size the sample so that an average task's rows would fill this many buckets to the hot threshold.
_BUCKETS_PER_TASK = 4
# Splits target the threshold divided by this factor, so one pass suffices despite uneven density.
_HEADROOM = 8


def with_slots(
    rows: DataFrame, entity: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add ``_slot``, the key of a size-bounded bucket that ascends with ``order`` within an entity.

    ``order`` must name timestamp or integer columns; rows that tie on all of them share a bucket.
    Hot buckets are repeatedly split into equal-width ranges of the first non-constant column, so a
    one-second burst is distributed as evenly as a steady stream. Large inputs are repartitioned by
    entity and bucket, with the partition count based on the row count.
    """
    start_cols = {name: f"_{name}_from" for name in order}
    bucket_keys = [*entity, *start_cols.values()]
    bucketed_df = rows.withColumns(dict.fromkeys(start_cols.values(), F.lit(0)))

    spark, row_count = rows.sparkSession, rows.count()
    sample_size = (
        HOT_BUCKET_ROWS
        * _BUCKETS_PER_TASK
        * max(get_shuffle_partitions(spark), estimate_task_count(spark, row_count))
    )
    sample_fraction = sample_size / max(sample_size, row_count)
    with cached(
        bucketed_df.sample(sample_fraction, seed=0).select(*bucket_keys, *order)
    ) as sample_df:
        while not (
            splits_df := materialise(
                _plan_bucket_splits(sample_df, bucket_keys, order), "cuts"
            )
        ).isEmpty():
            sample_df, bucketed_df = (
                _split_buckets(df, splits_df, bucket_keys, start_cols)
                for df in (sample_df, bucketed_df)
            )
    bucket_id = (
        F.struct(*start_cols.values())
        if len(order) > 1
        else F.col(start_cols[order[0]])
    )
    return spread(
        bucketed_df.select(*rows.columns, bucket_id.alias("_slot")),
        [*entity, "_slot"],
        row_count,
    )


def _plan_bucket_splits(
    sample_df: DataFrame, bucket_keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """For each hot bucket, choose the ordering ``column`` to split on and the new bucket ``width``."""

    def build_split(col_index: int, name: str) -> Column:
        min_value, max_value = (
            _to_numeric_position(sample_df, name, agg_fn(name))
            for agg_fn in (F.min, F.max)
        )
        target_width = (
            (max_value.cast("double") - min_value)
            * HOT_BUCKET_ROWS
            / (F.count("*") * _HEADROOM)
        )
        # Round down to a power of two so that the new buckets nest within their parent.
        width = single_bit(F.log2(F.greatest(target_width, F.lit(1))).cast("int"))
        return F.when(
            min_value < max_value,
            F.struct(F.lit(col_index).alias("column"), width.alias("width")),
        )

    split = F.coalesce(
        *(build_split(col_index, name) for col_index, name in enumerate(order))
    )
    is_hot_bucket = F.count("*") > HOT_BUCKET_ROWS
    return (
        sample_df.groupBy(*bucket_keys)
        .agg(F.when(is_hot_bucket, split).alias("_cut"))
        .dropna()
    )


def _split_buckets(
    rows: DataFrame,
    splits_df: DataFrame,
    bucket_keys: list[str],
    start_cols: Mapping[str, str],
) -> DataFrame:
    split, new_starts = F.col("_cut"), {}
    for col_index, (name, start_col) in enumerate(start_cols.items()):
        position = _to_numeric_position(rows, name, F.col(name))
        new_starts[start_col] = (
            F.when(split.column == col_index, position.bitwiseAND(-split.width))
            # An earlier column was constant in the sample, but may vary in unsampled rows.
            .when(split.column > col_index, position).otherwise(F.col(start_col))
        )
    # Safe to broadcast: the sample size allows only a few hot buckets per task.
    return (
        rows.join(F.broadcast(splits_df), bucket_keys, "left")
        .withColumns(new_starts)
        .drop("_cut")
    )


def _to_numeric_position(rows: DataFrame, col_name: str, value: Column) -> Column:
    is_timestamp = dict(rows.dtypes)[col_name] == "timestamp_ntz"
    return epoch_micros(value) if is_timestamp else value.cast("long")
