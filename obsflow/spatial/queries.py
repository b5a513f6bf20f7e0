"""Entry points for the spatial reports, run against a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from obsflow.plans.models import clean_readings, daily_from_raw
from obsflow.sources.inputs import Inputs
from obsflow.spatial import neighbours, regions


def neighbour_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each city's daily mean temperature against the cities within 100 km."""
    inputs = Inputs(spark, data_dir)
    return neighbours.neighbour_check(daily_from_raw(inputs.raw), inputs.cities)


def nearest_reporting_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each city's three nearest reporting cities, as fallbacks for outages and new cities."""
    inputs = Inputs(spark, data_dir)
    return neighbours.nearest_reporting(inputs.cities, inputs.raw)


def neighbour_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each city's missing daily mean temperatures from its three nearest reporting cities."""
    inputs = Inputs(spark, data_dir)
    nearest_df = neighbours.nearest_reporting(inputs.cities, inputs.raw)
    return neighbours.fill_from_neighbours(daily_from_raw(inputs.raw), nearest_df)


def grid_cell_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily weather on a five-degree grid."""
    return regions.grid_cell_daily(clean_readings(Inputs(spark, data_dir).raw))


def metro_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cities transitively linked within 25 km, to find locations tracked more than once."""
    return regions.metro_areas(Inputs(spark, data_dir).cities)


def rain_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify rain systems by clustering the wet days of nearby cities in space and time."""
    inputs = Inputs(spark, data_dir)
    return regions.rain_systems(inputs.raw, inputs.cities)
