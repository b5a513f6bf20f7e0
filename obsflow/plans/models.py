"""Model definitions that derive each layer from its upstream layer."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsflow.catalog import CITY_KEY, CITY_DAY_KEY
from obsflow.operators.ranking import Criterion, top_on_any
from obsflow.operators.summaries import (
    Metric,
    Max,
    Min,
    Mean,
    Range,
    Sum,
    daily_summary,
    lifetime_summary,
)
from obsflow.sources.schemas import COORDINATES, MEASURES

DAILY_METRICS: Mapping[str, Metric] = {
    "avg_temp_celsius": Mean("temperature_celsius"),
    "max_temp_celsius": Max("temperature_celsius"),
    "min_temp_celsius": Min("temperature_celsius"),
    "avg_apparent_temp_celsius": Mean("apparent_temperature"),
    "max_apparent_temp_celsius": Max("apparent_temperature"),
    "min_apparent_temp_celsius": Min("apparent_temperature"),
    "avg_relative_humidity_pct": Mean("relative_humidity_pct"),
    "total_precipitation_mm": Sum("precipitation_mm"),
    "avg_wind_speed_kmh": Mean("wind_speed_kmh"),
}

LIFETIME_METRICS: Mapping[str, Metric] = {
    "avg_temp_celsius": Mean("avg_temp_celsius"),
    "all_time_max_temp_celsius": Max("max_temp_celsius"),
    "all_time_min_temp_celsius": Min("min_temp_celsius"),
    "temp_range_celsius": Range("max_temp_celsius", down_to="min_temp_celsius"),
    "avg_apparent_temp_celsius": Mean("avg_apparent_temp_celsius"),
    "all_time_max_apparent_temp_celsius": Max("max_apparent_temp_celsius"),
    "all_time_min_apparent_temp_celsius": Min("min_apparent_temp_celsius"),
    "avg_relative_humidity_pct": Mean("avg_relative_humidity_pct"),
    "total_precipitation_mm": Sum("total_precipitation_mm"),
    "avg_wind_speed_kmh": Mean("avg_wind_speed_kmh"),
}

# The non-key columns of the city mart, all of which are tracked in its history.
CITY_STATS_COLUMNS = (
    "days_tracked",
    "tracking_start_date",
    "tracking_end_date",
    *LIFETIME_METRICS,
)

EXTREME_DAY_CRITERIA = (
    Criterion("hottest", "max_temp_celsius"),
    Criterion("coldest", "min_temp_celsius", lowest_first=True),
    Criterion("wettest", "total_precipitation_mm"),
    Criterion("most_humid", "avg_relative_humidity_pct"),
    Criterion("windiest", "avg_wind_speed_kmh"),
)
EXTREME_DAYS_TOP_N = 5


def measures_with_defaults() -> dict[str, Column]:
    """Return expressions that fill nulls in the optional measures.

    Apparent temperature defaults to the actual temperature, and the other measures to 0.
    """
    defaults = {
        "apparent_temperature": F.col("temperature_celsius"),
        "relative_humidity_pct": F.lit(0.0),
        "precipitation_mm": F.lit(0.0),
        "wind_speed_kmh": F.lit(0.0),
    }
    return {name: F.coalesce(name, default) for name, default in defaults.items()}


def valid_readings(readings: DataFrame) -> DataFrame:
    """Return the readings with a non-null observation time and temperature."""
    return readings.filter(
        F.isnotnull("observed_at") & F.isnotnull("temperature_celsius")
    )


def clean_readings(readings: DataFrame) -> DataFrame:
    """Keep valid readings and fill null measures. Out-of-range values are left to data tests."""
    return valid_readings(readings).withColumns(measures_with_defaults())


def staging_model(raw: DataFrame) -> DataFrame:
    """Return the cleaned raw readings, keyed by ``observation_id``."""
    key = F.col("id").alias("observation_id")
    columns = ("city_name", *COORDINATES, "observed_at", *MEASURES, "ingested_at")
    return clean_readings(raw).select(key, *columns)


def daily_model(cleaned_readings: DataFrame) -> DataFrame:
    """Aggregate cleaned readings to one row per city and day."""
    return daily_summary(
        cleaned_readings,
        CITY_KEY,
        "observed_at",
        DAILY_METRICS,
        "observation_date",
        "hourly_readings",
    )


def daily_from_raw(raw: DataFrame) -> DataFrame:
    """Compute daily aggregates directly from raw readings. Spark prunes unused metrics."""
    return daily_model(clean_readings(raw))


def city_stats_model(daily: DataFrame) -> DataFrame:
    """Compute lifetime statistics per city, weighting days equally regardless of reading count."""
    return lifetime_summary(daily, CITY_KEY, "observation_date", LIFETIME_METRICS)


def extreme_days_model(daily: DataFrame, top_n: int = EXTREME_DAYS_TOP_N) -> DataFrame:
    """Return each city's hottest, coldest, wettest, most humid and windiest days with all ranks."""
    excluded_metrics = ("avg_temp_celsius", "avg_apparent_temp_celsius")
    days = daily.select(
        *CITY_DAY_KEY, *(name for name in DAILY_METRICS if name not in excluded_metrics)
    )
    return top_on_any(days, CITY_KEY, EXTREME_DAY_CRITERIA, top_n).withColumn(
        "is_notable_day", F.lit(True)
    )
