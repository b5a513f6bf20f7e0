"""Fault detection for each city's temperature series: outages, spikes and stuck sensors."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from obsflow.catalog import CITY_KEY
from obsflow.functions.columns import single_bit
from obsflow.functions.exact import (
    exact_difference,
    exact_mean,
    round_fixed_point,
    to_fixed_point,
)
from obsflow.functions.timestamps import epoch_days, epoch_hours, from_epoch_hours
from obsflow.operators.series import find_constant_runs, with_lag_and_lead
from obsflow.operators.spread import spread
from obsflow.plans.models import valid_readings
from obsflow.sources.schemas import READING_KEY


def outages(raw: DataFrame) -> DataFrame:
    """Find runs of clock hours with no valid reading between each city's first and last reading.

    Each day's covered hours are shuffled as a single bitmask. Only hours adjacent to a missing
    hour or to midnight are expanded back into rows.
    """
    daily_masks = (
        valid_readings(raw)
        .groupBy(*CITY_KEY, epoch_days("observed_at").cast("long").alias("day"))
        .agg(F.bit_or(single_bit(F.hour("observed_at"))).alias("covered"))
    )
    next_mask = F.shiftright("covered", 1)
    prev_mask = F.shiftleft("covered", 1)
    boundary_mask = F.col("covered").bitwiseAND(
        F.bitwise_not(next_mask.bitwiseAND(prev_mask))
    )
    next_hour = F.lead("hour").over(Window.partitionBy(*CITY_KEY).orderBy("hour"))
    boundaries = (
        daily_masks.withColumn("clock", F.explode(F.sequence(F.lit(0), F.lit(23))))
        .filter(F.getbit(boundary_mask, "clock") == 1)
        .withColumn("hour", F.col("day") * 24 + F.col("clock"))
        .withColumn("resumed", next_hour)
    )
    gap_start = F.col("hour") + 1
    gap_end = F.col("resumed")
    return boundaries.filter(
        (F.getbit(next_mask, "clock") == 0) & (gap_end > gap_start)
    ).select(
        *CITY_KEY,
        from_epoch_hours(gap_start).alias("gap_start"),
        from_epoch_hours(gap_end).alias("gap_end"),
        (gap_end - gap_start).alias("missing_hours"),
    )


def hourly_grid(raw: DataFrame, longest_bridge_hours: int = 6) -> DataFrame:
    """Resample each city's temperatures to hourly, linearly interpolating short gaps.

    Readings are aggregated by hour first, so high-volume cities don't skew the window partitions.
    """
    city_window = Window.partitionBy(*CITY_KEY).orderBy("hour")
    readings = valid_readings(raw).withColumn("hour", epoch_hours("observed_at"))
    row_count = raw.count()
    hourly_means = (
        spread(readings, [*CITY_KEY, "hour"], row_count)
        .groupBy(*CITY_KEY, "hour")
        .agg(
            F.count("*").alias("readings"),
            exact_mean("temperature_celsius").alias("mean"),
        )
        .transform(spread, CITY_KEY, row_count)
        .withColumns(
            {
                f"next_{name}": F.lead(name).over(city_window)
                for name in ("hour", "mean")
            }
        )
    )
    span = F.coalesce(F.col("next_hour") - F.col("hour"), F.lit(1))
    step = F.col("step")
    grid = hourly_means.withColumn("step", F.explode(F.sequence(F.lit(0), span - 1)))
    is_observed = step == 0
    is_short_gap = span - 1 <= longest_bridge_hours
    interpolated = round_fixed_point(
        to_fixed_point("mean") * (span - step) + to_fixed_point("next_mean") * step,
        span,
    )
    origin = (
        F.when(is_observed, "observed")
        .when(is_short_gap, "interpolated")
        .otherwise("missing")
    )
    return grid.select(
        *CITY_KEY,
        from_epoch_hours(F.col("hour") + step).alias("hour_start"),
        F.when(is_observed, F.col("readings")).otherwise(0).alias("readings"),
        F.when(is_observed, F.col("mean"))
        .when(is_short_gap, interpolated)
        .alias("temperature_celsius"),
        origin.alias("origin"),
    )


def spikes(
    raw: DataFrame, jump_celsius: float = 10, within: timedelta = timedelta(hours=2)
) -> DataFrame:
    """Find readings more than ``jump_celsius`` above both adjacent readings, or below both.

    The previous and next readings must each be no further away in time than ``within``.
    """
    readings = valid_readings(raw).select("id", *READING_KEY, "temperature_celsius")
    ts = F.col("observed_at")
    prev_row = F.col("previous")
    next_row = F.col("next")
    in_time_range = (prev_row.observed_at >= ts - within) & (
        next_row.observed_at <= ts + within
    )
    adjacent_temps = (prev_row.temperature_celsius, next_row.temperature_celsius)
    deltas = [
        exact_difference("temperature_celsius", neighbour)
        for neighbour in adjacent_temps
    ]
    is_spike = (F.least(*deltas) > jump_celsius) | (F.greatest(*deltas) < -jump_celsius)
    value_cols = ["observed_at", "temperature_celsius"]
    return with_lag_and_lead(
        readings, CITY_KEY, ["observed_at"], value_cols, where=in_time_range & is_spike
    ).select(
        *readings.columns,
        prev_row.temperature_celsius.alias("previous_celsius"),
        next_row.temperature_celsius.alias("next_celsius"),
    )


def stuck_runs(
    raw: DataFrame,
    max_step: timedelta = timedelta(hours=1),
    min_duration: timedelta = timedelta(hours=5),
) -> DataFrame:
    """Find runs of consecutive readings in which a city reported exactly the same temperature."""
    runs = find_constant_runs(
        valid_readings(raw),
        CITY_KEY,
        "observed_at",
        "temperature_celsius",
        max_step,
        min_duration,
    )
    return runs.select(
        *CITY_KEY,
        F.col("start").alias("run_start"),
        F.col("end").alias("run_end"),
        F.col("rows").alias("readings"),
        "temperature_celsius",
    )
