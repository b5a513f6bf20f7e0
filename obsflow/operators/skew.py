"""Joins that handle data skew by salting hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsflow.session import get_shuffle_partitions
from obsflow.storage.scratch import materialise

# Salt a key when its row count exceeds the average rows per task divided by this factor.
_PARTS_PER_TASK = 4
# Keys with at most this many rows are not worth salting.
MAX_BROADCAST_ROWS = 2000


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Run an inner, left or semi join, salting hot keys in ``rows`` with a hash of ``spread_by``.

    A hot key's rows in ``lookup`` are replicated for each salt value. ``counts`` holds each key and
    its exact or estimated ``count`` in ``rows``, and is computed if omitted. The hot keys are
    broadcast, since the threshold allows at most four per shuffle partition.
    """
    salted_df, replicated_df, salted_keys = salt_hot_keys(
        rows, lookup, keys, spread_by, counts
    )
    return salted_df.join(replicated_df, salted_keys, how).drop("_salt")


def salt_hot_keys(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    counts: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Return both sides of :func:`salted_join` and the join keys, for joins with extra conditions."""
    if counts is None:
        counts = rows.groupBy(*keys).count()
    total_rows, max_key_rows = (
        counts.agg(F.sum("count"), F.max("count")).fillna(0).first()
    )
    rows_per_salt = max(
        total_rows / (_PARTS_PER_TASK * get_shuffle_partitions(rows.sparkSession)),
        MAX_BROADCAST_ROWS,
    )
    if max_key_rows <= rows_per_salt:
        return rows, lookup, list(keys)
    salt_counts_df = counts.select(
        *keys, F.ceil(F.col("count") / rows_per_salt).cast("int").alias("_parts")
    )
    hot_keys_df = F.broadcast(salt_counts_df.filter(F.col("_parts") > 1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(hot_keys_df, list(keys), "left")
            .withColumn("_salt", salt)
            .drop("_parts")
        )

    salt_count = F.coalesce("_parts", F.lit(1))
    # Null join keys never match, so those rows can go to any partition.
    has_null_key = F.array_contains(F.array(*map(F.isnull, keys)), True)
    row_salt = F.pmod(F.xxhash64(*spread_by), salt_count).cast("int")
    salted_df = add_salt(
        rows, F.when(has_null_key, F.hash(*spread_by)).otherwise(row_salt)
    )
    replicated_df = add_salt(lookup, F.explode(F.sequence(F.lit(0), salt_count - 1)))
    return salted_df, replicated_df, [*keys, "_salt"]


def join_repeated_keys(
    rows: DataFrame,
    key: str,
    spread_by: Sequence[str],
    how: str = "inner",
    **aggregates: Column,
) -> DataFrame:
    """Return rows with a duplicate key, joined with that key's ``count`` and aggregates.

    This is equivalent to a window partitioned by the key, but avoids sending a hot key to a single
    task. A left join also keeps rows with unique keys, with null aggregates. ``rows`` is scanned twice.
    """
    key_stats_df = rows.groupBy(key).agg(
        F.count("*").alias("count"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    duplicate_keys_df = materialise(
        key_stats_df.filter(F.col("count") > 1), "repeated-keys", bulky=True
    )
    return salted_join(
        rows, duplicate_keys_df, [key], spread_by, how, counts=duplicate_keys_df
    )


def broadcast_if_small(df: DataFrame, max_rows: int = 2_000_000) -> DataFrame:
    """Count a narrow DataFrame and add a broadcast hint if it has at most ``max_rows`` rows."""
    return F.broadcast(df) if df.count() <= max_rows else df
