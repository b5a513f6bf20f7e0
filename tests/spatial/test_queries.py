from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from obsflow.operators import vicinity
from obsflow.plans.models import daily_from_raw
from obsflow.spatial import queries, sql
from obsflow.spatial.neighbours import fill_from_neighbours
from tests.support.dataset import parametrize_queries_with_sql
from tests.support.rows import city, march, make_reading


@pytest.fixture(scope="module")
def crowded(tables):
    """Cities at varying spatial densities, from identical coordinates to a global spread."""
    rng = Random(5)

    def generate_cluster(latitude, longitude, stddev_degrees, count):
        for _ in range(count):
            wrapped_longitude = (
                longitude + rng.gauss(0, stddev_degrees) + 180
            ) % 360 - 180
            yield latitude + rng.gauss(0, stddev_degrees), wrapped_longitude

    positions = [
        *[(50.0, 8.0)] * 60,
        *generate_cluster(50.0, 8.0, 1e-6, 40),
        *generate_cluster(50.0, 8.3, 0.01, 60),
        *generate_cluster(-20.0, 180.0, 0.7, 90),
        *((rng.uniform(89.2, 90), rng.uniform(-180, 180)) for _ in range(40)),
        *((0.0 * (-1) ** i, 0.2 * i) for i in range(40)),
        *((rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(40)),
    ]
    cities = [city(f"{rng.random():.9f}", *position) for position in positions]
    readings = [
        make_reading(
            march(day), rng.randint(0, 24) / 2, precipitation_mm=rain_mm, **city_row
        )
        for city_row in cities
        for day in (1, 2, 4)
        if (rain_mm := rng.choice([None, None, 0.0, 4.99, 5.0])) is not None
    ]
    return tables(cities=cities, raw_observations=readings)


@parametrize_queries_with_sql(queries, sql)
def test_queries_match_brute_force_sql(dataset, query, statement):
    dataset.assert_agree(query, statement)


@parametrize_queries_with_sql(queries, sql)
def test_queries_match_brute_force_sql_on_dense_clusters(crowded, query, statement):
    crowded.assert_agree(query, statement)


def test_neighbour_imputation_beats_previous_day_baseline_on_holdout(sample):
    daily_df = daily_from_raw(sample.inputs.raw)
    is_holdout = F.xxhash64("city_name", "observation_date") % 10 == 0
    estimates_df = fill_from_neighbours(
        daily_df.where(~is_holdout), sample.run(queries.nearest_reporting_cities)
    )
    previous_day_temp = F.lag("avg_temp_celsius").over(
        Window.partitionBy("city_name").orderBy("observation_date")
    )
    holdout_df = daily_df.withColumn("day_before", previous_day_temp).where(is_holdout)
    joined_pdf = holdout_df.join(
        estimates_df, ["city_name", "observation_date"]
    ).toPandas()

    imputation_mae = (
        (joined_pdf.estimated_celsius - joined_pdf.avg_temp_celsius).abs().mean()
    )
    assert (
        imputation_mae
        < (joined_pdf.day_before - joined_pdf.avg_temp_celsius).abs().mean()
    )


@pytest.mark.parametrize("rim_sites", [1000, 2])
def test_medians_are_independent_of_tiling(crowded, monkeypatch, rim_sites):
    monkeypatch.setattr(vicinity, "_TILE_SITES", 8)
    monkeypatch.setattr(vicinity, "_RIM_SITES", rim_sites)
    monkeypatch.setattr(vicinity, "_MATRIX_CELLS", 100)
    crowded.assert_agree(queries.neighbour_check, sql.NEIGHBOUR_CHECK)


def test_gap_fill_reports_missing_day_without_neighbours(tables):
    dataset = tables(
        cities=[city()],
        raw_observations=[make_reading(march(1)), make_reading(march(3))],
    )
    filled_rows = dataset.run(queries.neighbour_gap_fill).collect()

    assert [(row.observation_date.day, *row[2:]) for row in filled_rows] == [
        (2, 0, None)
    ]


def test_metro_areas_are_exact_when_only_interior_sites_of_two_cells_are_in_range(
    tables,
):
    rng = Random(2)
    cities = [
        city(
            f"{pair} {offset} {n}",
            30 + pair + offset + rng.gauss(0, 0.01),
            rng.gauss(40, 0.01),
        )
        for pair in range(25)
        for offset in (0, 0.26)
        for n in range(30)
    ]
    tables(cities=cities).assert_agree(queries.metro_areas, sql.METRO_AREAS)
