"""Tests that joins on (city, day) stay balanced when one hot key holds half of all rows."""

import pytest
from pyspark.sql import functions as F

from obsflow import catalog
from obsflow.plans import repair
from obsflow.session import temporary_defaults
from tests.operators.test_skew import NO_AQE_OR_BROADCAST_CONF
from tests.support.compare import assert_same_rows, values

NUM_ROWS = 40_000


def make_skewed_readings(spark, hot_city):
    """Build one reading per second from the start of 5 March, every other one in the hot city."""
    town = F.concat(F.lit("Town "), F.col("id") % 1000)
    return spark.range(NUM_ROWS).select(
        F.when(F.col("id") % 2 == 0, F.lit(hot_city))
        .otherwise(town)
        .alias("city_name"),
        F.expr("timestampadd(SECOND, id, TIMESTAMP_NTZ '2024-03-05')").alias(
            "observed_at"
        ),
    )


def max_partition_rows(df):
    return max(values(df.groupBy(F.spark_partition_id()).count(), "count"))


def test_large_load_spreads_hot_day_across_partitions(spark, warehouse, monkeypatch):
    monkeypatch.setattr(repair, "_BROADCAST_BYTES", 0)
    table = warehouse.open(catalog.FEED_READINGS)
    loaded_df = table.append(make_skewed_readings(spark, "Hot")).filter(
        "city_name != 'Town 1'"
    )
    with temporary_defaults(spark, NO_AQE_OR_BROADCAST_CONF):
        affected_df = repair.AffectedDays(loaded_df).readings_in(table)
        assert max_partition_rows(affected_df) < NUM_ROWS / 3

    assert_same_rows(affected_df, loaded_df)
