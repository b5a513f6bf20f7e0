"""Clustering of cities into climate types based on their lifetime statistics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow.catalog import CITY_KEY
from obsflow.operators.kmeans import fit_kmeans
from obsflow.operators.numbering import with_sequential_ids
from obsflow.storage.scratch import cached

FEATURES = (
    "avg_temp_celsius",
    "temp_range_celsius",
    "avg_relative_humidity_pct",
    "avg_wind_speed_kmh",
)


def climate_clusters(city_stats: DataFrame, clusters: int = 5) -> DataFrame:
    """Assign each city a ``cluster_id`` using k-means on its standardised features.

    Clusters are initialised from equal-frequency buckets of mean temperature, so IDs are ordered
    roughly from cold to warm and the result is deterministic.
    """
    cities = city_stats.select(*CITY_KEY, *FEATURES)
    ranked = with_sequential_ids(
        cities, ["avg_temp_celsius", *CITY_KEY], "rank", after=-1
    )
    city_count, means, stddevs = ranked.agg(
        F.count("*"),
        F.array(*map(F.avg, FEATURES)),
        F.array(*map(F.stddev_pop, FEATURES)),
    ).first()
    z_scores = {
        f"{name}_score": (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, mean, stddev in zip(FEATURES, means, stddevs)
    }
    initial_cluster = (F.col("rank") * clusters / max(city_count, 1)).cast("int")
    with cached(ranked.withColumns({**z_scores, "band": initial_cluster})) as points:
        cluster_id = fit_kmeans(points, list(z_scores), "band")
    return points.select(*cities.columns, cluster_id.alias("cluster_id"))
