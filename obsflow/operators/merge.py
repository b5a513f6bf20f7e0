"""Deduplication, anti join and upsert operators for keyed data."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsflow.operators.layout import conform_to_schema
from obsflow.operators.sieve import sift
from obsflow.operators.spread import is_small, spread
from obsflow.storage.scratch import materialise


def get_latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the latest row per key by ``order``, plus any aggregates over all rows of that key.

    An aggregate replaces the column of the same name. Unlike a ranking window, this uses partial
    aggregation before the shuffle, so even a hot key shuffles only one row per task.
    """
    payload_cols = [
        name for name in rows.columns if name not in (*keys, *order, *aggregates)
    ]
    latest_df = rows.groupBy(*keys).agg(
        F.max(F.struct(*order, *payload_cols)).alias("_latest"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    flattened_df = latest_df.select(*keys, "_latest.*", *aggregates)
    return flattened_df.select(*dict.fromkeys([*rows.columns, *aggregates]))


def drop_superseded(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate like :func:`get_latest_per_key`, optimised for data with few duplicate keys.

    For most rows, only the key columns are shuffled.
    """
    key_counts_df = rows.groupBy(*keys).count()
    duplicate_keys_df = materialise(
        key_counts_df.filter(F.col("count") > 1), "repeated-keys"
    )
    if not (duplicate_key_count := duplicate_keys_df.count()):
        return rows
    candidates_df, unique_df = sift(rows, duplicate_keys_df, keys, duplicate_key_count)
    return unique_df.unionByName(get_latest_per_key(candidates_df, keys, order))


def anti_join(
    rows: DataFrame,
    exclude_df: DataFrame,
    keys: Sequence[str],
    size: int,
    sparse: bool = True,
) -> DataFrame:
    """Anti join ``rows`` with ``exclude_df``, which has at most ``size`` rows.

    A small ``exclude_df`` is broadcast; a large one uses a shuffle hash join with bounded partition
    sizes. Set ``sparse`` when few rows are expected to match: only rows that pass a Bloom filter
    are then shuffled, at the cost of a second scan.
    """
    exclude_df = exclude_df.select(*keys)
    if is_small(size):
        return rows.join(F.broadcast(exclude_df), list(keys), "left_anti")
    if sparse:
        candidates_df, unmatched_df = sift(rows, exclude_df, keys, size)
        return unmatched_df.unionByName(
            anti_join(candidates_df, exclude_df, keys, size, sparse=False)
        )
    flagged_keys_df = (
        spread(exclude_df, keys, size).distinct().withColumn("_gone", F.lit(True))
    )
    # Use a left join because Spark would push an anti join below the repartition intended for it.
    joined_df = spread(rows, keys, size).join(
        flagged_keys_df.hint("shuffle_hash"), list(keys), "left"
    )
    return joined_df.filter(F.isnull("_gone")).drop("_gone")


def merge_by_key(stored: DataFrame, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Union ``rows`` with the stored rows that have no matching key, using the schema of ``rows``."""
    return rows.unionByName(
        conform_to_schema(anti_join(stored, rows, keys, rows.count()), rows.schema)
    )


def upsert(
    stored: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    keep: Collection[str] = (),
    unless_older_by: str | None = None,
) -> DataFrame:
    """Upsert ``changes`` into ``stored`` and return only the inserted or modified rows.

    ``changes`` must be unique by key. Its values, including nulls, overwrite the stored ones, except
    for columns listed in ``keep`` or missing from ``changes``. If ``unless_older_by`` is set, a change
    is ignored when the stored row has a greater value in that column. The result has the columns of
    ``stored``.
    """
    target_df = stored.withColumn("_present", F.lit(True)).alias("held")
    source_df = changes.alias("offered")
    update_condition = "true"
    if unless_older_by:
        update_condition = (
            f"(offered.{unless_older_by} < held.{unless_older_by}) IS NOT TRUE"
        )

    def build_merge_expr(name: str) -> str:
        if name in keys:
            return name
        if name not in changes.columns:
            return f"held.{name}"
        use_source = "held._present IS NULL" if name in keep else update_condition
        return f"if({use_source}, offered.{name}, held.{name})"

    # Force a sort-merge join: file size is too poor an estimate of row count to risk a broadcast.
    joined_df = target_df.hint("merge").join(source_df, list(keys), "right")
    equality_checks = (
        f"{build_merge_expr(name)} <=> held.{name}"
        for name in stored.columns
        if name not in keys
    )
    changed_df = joined_df.filter(
        f"({' AND '.join(['held._present', *equality_checks])}) IS NOT TRUE"
    )
    return changed_df.selectExpr(
        *(f"{build_merge_expr(name)} AS {name}" for name in stored.columns)
    )
