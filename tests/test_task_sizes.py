"""Tests that reports scale to large inputs by increasing partition count, not partition size."""

import pytest
from pyspark.sql import functions as F

from obsflow.forecasting.forecast_errors import error_by_lead
from obsflow.quality import sensors
from tests.support.compare import values
from tests.support.plans import get_shuffle_partition_counts


@pytest.fixture
def readings(spark, small_tasks):
    """Build 60 hours of readings for 10 towns (20 partitions), a degree warmer every 10 hours."""
    return spark.range(600).select(
        F.concat(F.lit("Town "), F.col("id") % 10).alias("city_name"),
        F.expr("timestampadd(HOUR, id div 10, TIMESTAMP_NTZ '2024-03-05')").alias(
            "observed_at"
        ),
        F.expr("double(id div 100)").alias("temperature_celsius"),
    )


def test_stuck_runs_uses_bounded_partitions(readings):
    runs_df = sensors.stuck_runs(readings)

    assert get_shuffle_partition_counts(runs_df)[0] == 20
    assert values(runs_df, "readings") == [10] * 60


def test_hourly_grid_uses_bounded_partitions(readings):
    grid_df = sensors.hourly_grid(readings)

    assert get_shuffle_partition_counts(grid_df) == [20, 20]
    assert values(grid_df, "origin") == ["observed"] * 600


def test_forecasts_are_matched_to_actuals_in_one_shuffle_with_bounded_partitions(
    readings,
):
    def make_deliveries(offset_hours, error):
        run_at = F.expr(f"timestampadd(HOUR, {offset_hours}, observed_at)")
        measure_cols = {"temperature_celsius": F.col("temperature_celsius") + error}
        metadata_cols = dict(
            run_at=run_at, fetched_at=run_at, response_id=F.lit(1), array_index=F.lit(0)
        )
        return readings.withColumns(measure_cols | metadata_cols)

    errors_df = error_by_lead(
        make_deliveries(-3, 1.5).union(make_deliveries(1, 0)), size=1200
    )

    assert get_shuffle_partition_counts(errors_df)[:-1] == [40]
    assert values(errors_df, "lead_hours", "pairs", "bias_celsius") == [(3, 600, 1.5)]
