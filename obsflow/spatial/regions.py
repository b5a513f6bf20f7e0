"""Group cities into regions by grid cell, proximity or shared rainfall."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow.catalog import CITY_KEY
from obsflow.functions.exact import exact_mean, exact_sum
from obsflow.functions.geo import floor_to_grid, is_latitude, is_longitude
from obsflow.functions.timestamps import date_of, epoch_days
from obsflow.operators.summaries import daily_summary
from obsflow.operators.vicinity import with_clusters
from obsflow.plans.models import DAILY_METRICS
from obsflow.sources.cities import get_geolocated_cities
from obsflow.sources.schemas import COORDINATES


def grid_cell_daily(cleaned: DataFrame, cell_degrees: int = 5) -> DataFrame:
    """Aggregate daily weather per grid cell, weighting cities equally regardless of reading count."""
    cell_cols = {
        f"cell_{name}": floor_to_grid(name, cell_degrees) for name in COORDINATES
    }
    gridded_df = cleaned.filter(
        is_latitude("latitude") & is_longitude("longitude")
    ).withColumns(cell_cols)
    daily_df = daily_summary(
        gridded_df,
        [*cell_cols, *CITY_KEY],
        "observed_at",
        DAILY_METRICS,
        "observation_date",
    )
    return daily_df.groupBy(*cell_cols, "observation_date").agg(
        F.count("*").alias("city_count"),
        F.sum("readings").alias("readings"),
        exact_mean("avg_temp_celsius").alias("avg_temp_celsius"),
        exact_mean("total_precipitation_mm").alias("avg_precipitation_mm"),
        F.max("max_temp_celsius").alias("max_temp_celsius"),
        F.min("min_temp_celsius").alias("min_temp_celsius"),
    )


def metro_areas(cities: DataFrame, link_km: float = 25) -> DataFrame:
    """Assign each geolocated city to a metro area by single-linkage clustering at ``link_km``."""
    clustered_df = with_clusters(get_geolocated_cities(cities), link_km)
    areas_df = clustered_df.groupBy("cluster").agg(
        F.min("city_name").alias("area_name"), F.count("*").alias("area_size")
    )
    return clustered_df.join(areas_df, "cluster").select(
        *CITY_KEY, "area_name", "area_size"
    )


def rain_systems(
    raw: DataFrame, cities: DataFrame, link_km: float = 50, wet_day_mm: float = 5
) -> DataFrame:
    """Summarise clusters of wet days linked by nearby cities and the same or adjacent dates."""
    wet_days_df = (
        raw.filter(F.col("precipitation_mm") > 0)
        .groupBy(*CITY_KEY, date_of("observed_at").alias("date"))
        .agg(exact_sum("precipitation_mm").alias("rain_mm"))
        .filter(F.col("rain_mm") >= wet_day_mm)
        .join(get_geolocated_cities(cities), list(CITY_KEY))
    )
    first_wet_day = F.min(F.struct("date", "city_name"))
    return (
        with_clusters(wet_days_df, link_km, step=epoch_days("date"))
        .groupBy("cluster")
        .agg(
            first_wet_day["date"].alias("start_date"),
            first_wet_day["city_name"].alias("first_city"),
            F.max("date").alias("end_date"),
            F.count_distinct("city_name").alias("city_count"),
            F.count("*").alias("city_days"),
            exact_sum("rain_mm").alias("total_mm"),
        )
        .drop("cluster")
    )
