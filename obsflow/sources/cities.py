"""The configured list of tracked cities."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from obsflow.functions.columns import any_of
from obsflow.functions.geo import is_latitude, is_longitude
from obsflow.sources.schemas import COORDINATES, MAX_NAME_LENGTH


def validate_cities(cities: DataFrame) -> DataFrame:
    """Flag whether each city's name fits the raw table and its coordinates are in range."""
    errors = _error_conditions()
    flagged = cities.withColumns({**errors, "is_valid": ~any_of(errors.values())})
    return flagged.select("city_name", *errors, "is_valid")


def filter_valid_cities(cities: DataFrame) -> DataFrame:
    """Return the cities that pass :func:`validate_cities`."""
    return cities.filter(~any_of(_error_conditions().values()))


def get_geolocated_cities(cities: DataFrame) -> DataFrame:
    """Return the cities with valid coordinates, with the coordinates in a ``site`` struct."""
    geolocated = cities.filter(is_latitude("latitude") & is_longitude("longitude"))
    return geolocated.select("city_name", F.struct(*COORDINATES).alias("site"))


def _error_conditions() -> dict[str, Column]:
    return {
        "empty_name": F.length("city_name") == 0,
        "long_name": F.length("city_name") > MAX_NAME_LENGTH,
        "bad_latitude": ~is_latitude("latitude"),
        "bad_longitude": ~is_longitude("longitude"),
    }
