import math

import pytest
from pyspark.sql import functions as F

from obsflow.functions.geo import EARTH_RADIUS_KM, distance_km, floor_to_grid
from tests.support.rows import make_df

SITE_SCHEMA = "struct<latitude: double, longitude: double>"


@pytest.mark.parametrize(
    ("first", "second", "degrees_apart"),
    [
        ((12.5, 30.0), (12.5, 30.0), 0),
        ((0.0, 179.5), (0.0, -179.5), 1),
        ((89.0, 0.0), (89.0, 180.0), 2),
        ((30.0, 10.0), (-30.0, -170.0), 180),
    ],
)
def test_distance_follows_shortest_great_circle_arc(
    spark, first, second, degrees_apart
):
    pair = make_df(spark, f"a {SITE_SCHEMA}, b {SITE_SCHEMA}", [(first, second)])
    actual_km = pair.select(distance_km("a", "b")).first()[0]
    assert actual_km == pytest.approx(math.radians(degrees_apart) * EARTH_RADIUS_KM)


def test_floor_to_grid_rounds_down_including_negative_coordinates(spark):
    cells = (floor_to_grid(F.lit(degrees), 5) for degrees in (-0.1, 0.0, 4.99, 90.0))
    assert tuple(spark.range(1).select(*cells).first()) == (-5, 0, 0, 90)
