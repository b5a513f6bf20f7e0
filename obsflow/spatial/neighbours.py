"""Comparisons between cities and their geographic neighbours."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from obsflow.catalog import CITY_KEY, CITY_DAY_KEY
from obsflow.functions.exact import exact_mean, from_fixed_point, to_fixed_point
from obsflow.functions.geo import distance_km
from obsflow.operators.proximity import SiteIndex
from obsflow.operators.vicinity import with_neighbour_median
from obsflow.plans.models import valid_readings
from obsflow.sources.cities import get_geolocated_cities
from obsflow.storage.scratch import materialise


def neighbour_check(
    daily: DataFrame,
    cities: DataFrame,
    radius_km: float = 100,
    suspect_celsius: float = 5,
) -> DataFrame:
    """Compare each city's daily mean temperature with the median of its neighbours.

    Days with fewer than two neighbours within ``radius_km`` are excluded.
    """
    means = daily.join(get_geolocated_cities(cities), list(CITY_KEY)).select(
        *CITY_DAY_KEY, "site", to_fixed_point("avg_temp_celsius").alias("units")
    )
    with_median = with_neighbour_median(means, "observation_date", "units", radius_km)
    deviation = from_fixed_point(F.col("units") - F.col("median"))
    return with_median.filter(F.col("neighbours") >= 2).select(
        *CITY_DAY_KEY,
        from_fixed_point("units").alias("avg_temp_celsius"),
        "neighbours",
        from_fixed_point("median").alias("neighbour_median_celsius"),
        deviation.alias("deviation_celsius"),
        (F.abs(deviation) > suspect_celsius).alias("is_suspect"),
    )


def nearest_reporting(cities: DataFrame, raw: DataFrame, count: int = 3) -> DataFrame:
    """Find each geolocated city's ``count`` nearest neighbours that have data.

    Neighbours are ranked by distance in whole metres, with ties broken by name.
    """
    geolocated = get_geolocated_cities(cities)
    cities_with_data = valid_readings(raw).select(*CITY_KEY).distinct()
    # Keep one extra candidate for the self-match. Only the first k names at a site can be selected.
    k = count + 1
    reporting = materialise(
        _top_n_per_group(
            geolocated.join(cities_with_data, list(CITY_KEY)), "site", "city_name", k
        ),
        "reporting",
    )
    distance = distance_km("probe", "site")
    candidate = F.struct(F.round(distance * 1000), "city_name", distance.alias("km"))
    candidates = (
        SiteIndex(reporting)
        .nearest_candidates(geolocated, k, slack_km=0.002)
        .join(reporting, "site")
        .select(F.col("probe").alias("site"), candidate.alias("choice"))
    )
    nearest_by_site = (
        _top_n_per_group(candidates, "site", "choice", k)
        .groupBy("site")
        .agg(F.sort_array(F.collect_list("choice")).alias("shortlist"))
    )
    neighbours = F.filter(
        "shortlist", lambda entry: entry.city_name != F.col("city_name")
    )
    ranked = geolocated.join(nearest_by_site, "site").select(
        *CITY_KEY,
        F.posexplode(F.slice(neighbours, 1, count)).alias("position", "choice"),
    )
    return ranked.select(
        *CITY_KEY,
        (F.col("position") + 1).alias("neighbour_rank"),
        F.col("choice.city_name").alias("neighbour_name"),
        F.col("choice.km").alias("distance_km"),
    )


def fill_from_neighbours(daily: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Impute the mean temperature for dates missing between each city's first and last date.

    ``neighbours`` has a few rows per city, each with a ``neighbour_name``. Each neighbour
    contributes its own mean for the date, offset by how much warmer the city is on average on days
    when both have data. A date with no contributions gets 0 ``neighbours`` and a null estimate.
    """
    means = materialise(
        daily.select(*CITY_DAY_KEY, F.col("avg_temp_celsius").alias("own")), "means"
    )
    neighbour_means = means.toDF("neighbour_name", "observation_date", "theirs")
    offsets = (
        means.join(neighbours, list(CITY_KEY))
        .join(neighbour_means, ["neighbour_name", "observation_date"])
        .groupBy(*CITY_KEY, "neighbour_name")
        .agg(exact_mean(F.col("own") - F.col("theirs")).alias("offset"))
    )
    city_window = Window.partitionBy(*CITY_KEY).orderBy("observation_date")
    gap_dates = F.sequence(
        F.date_add("observation_date", 1), F.date_sub("following", 1)
    )
    missing_days = (
        means.withColumn("following", F.lead("observation_date").over(city_window))
        .filter(F.datediff("following", "observation_date") > 1)
        .select(*CITY_KEY, F.explode(gap_dates).alias("observation_date"))
    )
    estimate = F.col("theirs") + F.col("offset")
    return (
        missing_days.join(offsets, list(CITY_KEY), "left")
        .join(neighbour_means, ["neighbour_name", "observation_date"], "left")
        .groupBy(*CITY_DAY_KEY)
        .agg(
            F.count(estimate).alias("neighbours"),
            exact_mean(estimate).alias("estimated_celsius"),
        )
    )


def _top_n_per_group(
    df: DataFrame, group_col: str, order_col: str, count: int
) -> DataFrame:
    """Return the first ``count`` rows of each group, ordered by ``order_col``.

    Spark also applies the limit before the shuffle, so large groups stay cheap.
    """
    row_num = F.row_number().over(Window.partitionBy(group_col).orderBy(order_col))
    return (
        df.withColumn("_place", row_num).filter(F.col("_place") <= count).drop("_place")
    )
