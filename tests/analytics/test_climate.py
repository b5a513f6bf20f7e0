import numpy as np

from obsflow.analytics import queries
from obsflow.analytics.climate import FEATURES, climate_clusters
from tests.support.compare import values
from tests.support.rows import make_df


def squared_distances_to_means(points, labels):
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def test_clusters_converge_with_inertia_no_higher_than_temperature_bands(sample):
    cities = (
        sample.run(queries.climate_clusters)
        .orderBy(FEATURES[0], "city_name")
        .toPandas()
    )
    features = cities[list(FEATURES)].to_numpy()
    cluster_ids = cities.cluster_id.to_numpy()
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    indices = np.arange(len(points))
    band_ids = indices * 5 // len(points)

    assert set(cluster_ids) == set(range(5))
    distances = squared_distances_to_means(points, cluster_ids)
    assert (distances.argmin(axis=1) == cluster_ids).mean() >= 0.95
    band_inertia = squared_distances_to_means(points, band_ids)[indices, band_ids].sum()
    assert distances[indices, cluster_ids].sum() <= band_inertia


def test_identical_cities_share_a_cluster_with_zero_variance_features(spark):
    schema = ", ".join(["city_name string", *(f"{name} double" for name in FEATURES)])
    stats = [(f"city {n}", 30.0 * (n % 2), 5.1, 60.1, 0.0) for n in range(12)]
    clustered = climate_clusters(make_df(spark, schema, stats))

    assignments = set(values(clustered, "avg_temp_celsius", "cluster_id"))
    assert len(assignments) == len({cluster_id for _, cluster_id in assignments}) == 2


def test_empty_input_returns_no_rows(empty):
    assert empty.run(queries.climate_clusters).isEmpty()
