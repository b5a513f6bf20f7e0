"""Sigma clipping: iteratively remove outliers until none remain."""

import math
from collections.abc import Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow.functions.exact import from_fixed_point, round_fixed_point, to_fixed_point

_STATS_SCHEMA = "kept long, removed long, rounds int, total double, stddev double, min double, max double"


def compute_sigma_clipped_stats(
    df: DataFrame, key_cols: Sequence[str], value_col: str, sigma: int = 3
) -> DataFrame:
    """Return ``kept``, ``removed``, ``rounds``, ``mean``, ``stddev``, ``min`` and ``max`` per key.

    Each iteration removes values more than ``sigma`` population standard deviations from the mean
    of the remaining values. Each group is first aggregated into a histogram of distinct values,
    whose size is bounded by sensor resolution even for hot keys, so iterations need no shuffle.
    """

    def clip_group(histogram: pa.Table) -> pa.Table:
        # Use arbitrary-precision integers so that a value exactly on the threshold is kept.
        values = np.array(
            [*map(int, np.nan_to_num(histogram["units"].to_pylist()))], object
        )
        counts = histogram["count"].to_numpy().astype(object)
        initial_count = int(counts.sum())
        for iteration in count():
            n, total = int(counts.sum()), int(values @ counts)
            scaled_variance = n * (values @ (values * counts)) - total**2
            scaled_threshold = math.isqrt(sigma**2 * scaled_variance)
            is_inlier = (-((scaled_threshold - total) // n) <= values) & (
                values <= (total + scaled_threshold) // n
            )
            if is_inlier.all():
                break
            values = values[is_inlier]
            counts = counts[is_inlier]
        stats = {
            "kept": n,
            "removed": initial_count - n,
            "rounds": np.int32(iteration),
            "total": float(total),
            "stddev": math.sqrt(scaled_variance) / n,
            "min": float(values.min()),
            "max": float(values.max()),
        }
        key = {name: histogram[name][:1] for name in key_cols}
        return pa.table(key | {name: np.array([stat]) for name, stat in stats.items()})

    non_null_df = df.filter(F.isnotnull(value_col))
    value_counts = non_null_df.groupBy(
        *key_cols, to_fixed_point(value_col).alias("units")
    ).count()
    key_schema = ", ".join(
        f"{name} {dtype}" for name, dtype in df.select(*key_cols).dtypes
    )
    clipped = value_counts.groupBy(*key_cols).applyInArrow(
        clip_group, f"{key_schema}, {_STATS_SCHEMA}"
    )
    return clipped.select(
        *key_cols,
        "kept",
        "removed",
        "rounds",
        round_fixed_point("total", F.col("kept")).alias("mean"),
        *(from_fixed_point(name).alias(name) for name in ("stddev", "min", "max")),
    )
