"""K-means clustering from a given initial assignment.

Spark ML always initialises centroids randomly. Starting from an explicit assignment makes the
result independent of partitioning, and its cost never exceeds that of the initial assignment.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_Centroids = Mapping[int, Sequence[float]]

# Squared distances below this are treated as floating-point error.
_SQUARED_DISTANCE_TOLERANCE = 1e-18


def fit_kmeans(
    points: DataFrame,
    feature_cols: Sequence[str],
    initial_cluster_col: str,
    min_stable_fraction: float = 0.99,
) -> Column:
    """Fit k-means and return a cluster assignment expression using ``initial_cluster_col``'s ids.

    Stops when at least ``min_stable_fraction`` of the points are nearest to their own cluster's
    centroid. Each iteration is a single aggregation of ``points`` to one row per cluster and
    reduces the sum of squared distances, so convergence is guaranteed.
    """
    mean = F.array(*map(F.avg, feature_cols)).alias("mean")
    centroids = dict(points.groupBy(initial_cluster_col).agg(mean).collect())
    if not centroids:
        return F.col(initial_cluster_col)
    prev_assignment = F.lit(None)
    while True:
        nearest = _find_nearest_centroid(feature_cols, centroids)
        assigned = points.withColumns(
            {"_nearest": nearest, "_previous": prev_assignment}
        )
        clusters = (
            assigned.groupBy(F.col("_nearest.cluster").alias("cluster"))
            .agg(
                mean,
                F.count("*").alias("size"),
                F.count_if(F.col("_nearest.cluster") == F.col("_previous")).alias(
                    "stayed"
                ),
                F.max(F.array("_nearest.distance", *feature_cols)).alias("outlier"),
            )
            .collect()
        )
        if sum(c.stayed for c in clusters) >= min_stable_fraction * sum(
            c.size for c in clusters
        ):
            return prev_assignment
        prev_assignment = nearest.cluster
        new_centroids = {cluster.cluster: cluster.mean for cluster in clusters}
        # Reinitialise empty clusters from points that are far from their assigned centroid.
        outliers = sorted(
            (c.outlier for c in clusters if c.outlier[0] > _SQUARED_DISTANCE_TOLERANCE),
            reverse=True,
        )
        for empty_cluster, outlier in zip(
            sorted(centroids.keys() - new_centroids.keys()), outliers
        ):
            new_centroids[empty_cluster], prev_assignment = outlier[1:], F.lit(None)
        centroids = centroids | new_centroids


def _find_nearest_centroid(
    feature_cols: Sequence[str], centroids: _Centroids
) -> Column:
    """Return a struct with the squared ``distance`` and ``cluster`` id of the nearest centroid."""
    candidates = []
    for cluster, centroid in centroids.items():
        distance = " + ".join(
            f"pow(`{name}` - {coord!r}D, 2)"
            for name, coord in zip(feature_cols, centroid)
        )
        candidates.append(f"struct({distance} AS distance, {cluster} AS cluster)")
    return F.expr(f"array_min(array({', '.join(candidates)}))")
