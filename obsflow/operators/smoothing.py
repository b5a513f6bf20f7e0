"""Exponential smoothing of daily values, using window functions instead of a loop."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Weights within a block of days span at most this many orders of magnitude.
_BLOCK_DECADES = 100


def with_exponential_moving_average(
    daily_df: DataFrame,
    entity: Sequence[str],
    date_col: str,
    value_col: str,
    decay: float,
    output_col: str,
) -> DataFrame:
    """Add an exponential moving average with a daily ``decay`` factor, seeded with the first value.

    After a gap of g days, the average is w * previous + (1 - w) * value, where w = decay ** g. This
    recurrence unrolls to a cumulative sum of contributions scaled by decay ** -day. The scale resets
    in each block of days to avoid overflow; contributions from two or more blocks back are far below
    double precision and are ignored.
    """
    if not 0 < decay < 1:
        raise ValueError("decay must lie between 0 and 1")
    block_days = math.ceil(_BLOCK_DECADES / -math.log10(decay))
    entity_window = Window.partitionBy(*entity)
    date_window = entity_window.orderBy(date_col)

    previous_weight = F.pow(
        F.lit(decay), F.datediff(date_col, F.lag(date_col).over(date_window))
    )
    scale = F.pow(F.lit(decay), F.col("_day") % block_days)
    current_block_sum = F.sum("_share").over(
        Window.partitionBy(*entity, "_block").orderBy(date_col)
    )
    previous_block_sum = F.sum("_share").over(
        entity_window.orderBy("_block").rangeBetween(-1, -1)
    )
    carryover = F.coalesce(previous_block_sum, F.lit(0.0)) * decay**block_days
    return (
        daily_df.withColumn(
            "_day", F.datediff(date_col, F.min(date_col).over(date_window))
        )
        .withColumn("_block", F.floor(F.col("_day") / block_days))
        .withColumn(
            "_share",
            F.coalesce(1 - previous_weight, F.lit(1.0)) * F.col(value_col) / scale,
        )
        .select(
            *daily_df.columns,
            ((current_block_sum + carryover) * scale).alias(output_col)
        )
    )
