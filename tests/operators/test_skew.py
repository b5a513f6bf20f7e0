import pytest
from pyspark.sql import functions as F

from obsflow.operators.skew import broadcast_if_small, join_repeated_keys, salted_join
from obsflow.session import temporary_defaults
from tests.support.compare import assert_same_rows, values

NO_AQE_OR_BROADCAST_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame in which half of the rows have key 0 and some keys are null."""
    key = F.when(F.col("id") % 2 == 0, 0).when(F.col("id") % 99 > 0, F.col("id"))
    return spark.range(60_000).select("id", key.alias("key"))


def test_salted_join_distributes_hot_key_and_matches_plain_join(spark, rows):
    lookup_df = spark.range(30_000).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )
    with temporary_defaults(spark, NO_AQE_OR_BROADCAST_CONF):
        joined_df = salted_join(rows, lookup_df, ["key"], ["id"], "left")
        partition_sizes = values(
            joined_df.groupBy(F.spark_partition_id()).count(), "count"
        )

    assert max(partition_sizes) < 60_000 / 3
    assert_same_rows(joined_df, rows.join(lookup_df, "key", "left"))


def test_joins_aggregates_to_rows_with_duplicate_keys(rows):
    duplicates_df = join_repeated_keys(rows, "key", ["id"], last=F.max("id"))
    assert (
        values(duplicates_df, "key", "count", "last") == [(0, 30_000, 59_998)] * 30_000
    )


def test_adds_broadcast_hint_only_within_row_limit(rows):
    assert broadcast_if_small(rows, 59_999) is rows
    assert broadcast_if_small(rows, 60_000) is not rows
