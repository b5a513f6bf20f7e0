"""Entry points that run the weather reports on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from obsflow import catalog
from obsflow.analytics import (
    climate,
    extremes,
    indices,
    normals,
    other_entities,
    periods,
    sketches,
)
from obsflow.plans.models import city_stats_model, clean_readings, daily_from_raw
from obsflow.sources.inputs import Inputs
from obsflow.storage.warehouse import Warehouse


def monthly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily aggregates by city and month, with subtotals for each and a grand total."""
    return periods.monthly_rollup(_build_daily_aggregates(spark, data_dir))


def monthly_climate_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute degree days, frost and summer days and the longest dry spell per city and month."""
    return indices.monthly_indices(_build_daily_aggregates(spark, data_dir))


def rolling_week_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing seven-day temperature and precipitation metrics per city and date."""
    return periods.trailing_week(_build_daily_aggregates(spark, data_dir))


def local_day_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily aggregates from midnight to midnight in each city's local solar time."""
    return periods.solar_days(clean_readings(Inputs(spark, data_dir).raw))


def diurnal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's mean conditions by UTC hour of day."""
    return periods.diurnal_profile(clean_readings(Inputs(spark, data_dir).raw))


def record_breaking_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a city set a record, along with the previous record."""
    return extremes.record_breaking_days(_build_daily_aggregates(spark, data_dir))


def daily_city_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five hottest, coldest, wettest, most humid and windiest cities for each date."""
    return extremes.city_leaders(_build_daily_aggregates(spark, data_dir))


def warm_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of three or more consecutive days that are among their city's warmest 20%."""
    return extremes.warm_spells(_build_daily_aggregates(spark, data_dir))


def peak_rain_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each city's peak rainfall over 3, 24 and 72 hours, which daily totals can obscure."""
    return extremes.peak_rain(Inputs(spark, data_dir).raw)


def clipped_city_normals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's temperature normals, removing outliers by sigma clipping."""
    return normals.clipped_normals(Inputs(spark, data_dir).raw)


def smoothed_daily_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an exponential moving average of each city's daily mean temperature."""
    return normals.smoothed_temperature(_build_daily_aggregates(spark, data_dir))


def city_temperature_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each city's warming or cooling rate by linear regression on its daily means."""
    return normals.temperature_trend(_build_daily_aggregates(spark, data_dir))


def unusual_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days that are multivariate outliers for a city, even if no single metric is extreme."""
    return normals.unusual_days(_build_daily_aggregates(spark, data_dir))


def climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the cities into five climate types by their lifetime statistics."""
    return climate.climate_clusters(
        city_stats_model(_build_daily_aggregates(spark, data_dir))
    )


def approx_city_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles per city and measure, as a robust complement to all-time extremes."""
    return sketches.city_percentiles(Inputs(spark, data_dir).raw)


def approx_monthly_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly temperature percentiles per latitude band from stored daily sketches."""
    daily_sketches = sketches.build_temperature_sketches(Inputs(spark, data_dir).raw)
    stored_sketches = Warehouse.scratch(spark).store(
        catalog.TEMPERATURE_SKETCHES, daily_sketches
    )
    return sketches.monthly_percentiles(stored_sketches)


def approx_distinct_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the feed's distinct cities and readings per day, and distinct readings to date."""
    return sketches.distinct_coverage(Inputs(spark, data_dir).feed)


def event_lifetime_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lifetime statistics for each event type, using the same logic as for cities."""
    return other_entities.event_type_stats(Inputs(spark, data_dir).read("events"))


def supplier_extreme_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each supplier's most extreme shipping days, using the same logic as for cities."""
    return other_entities.supplier_extreme_days(
        Inputs(spark, data_dir).read("lineitem")
    )


def _build_daily_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_from_raw(Inputs(spark, data_dir).raw)
