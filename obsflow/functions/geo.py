"""Coordinate and distance functions for a spherical Earth model."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from obsflow.functions.columns import ColumnOrName, to_column

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def is_latitude(degrees: ColumnOrName) -> Column:
    """Check that a value is non-null and within [-90, 90]."""
    return to_column(degrees).isNotNull() & to_column(degrees).between(-90, 90)


def is_longitude(degrees: ColumnOrName) -> Column:
    """Check that a value is non-null and within [-180, 180]."""
    return to_column(degrees).isNotNull() & to_column(degrees).between(-180, 180)


def floor_to_grid(degrees: ColumnOrName, step: int) -> Column:
    """Round a coordinate down to a multiple of ``step`` degrees."""
    return (F.floor(to_column(degrees) / step) * step).cast("int")


def distance_km(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the haversine distance between two structs of ``latitude`` and ``longitude``."""
    start, end = to_column(start), to_column(end)
    sin_half_dlat = F.sin(F.radians(end.latitude - start.latitude) / 2)
    sin_half_dlon = F.sin(F.radians(end.longitude - start.longitude) / 2)
    cos_product = F.cos(F.radians(start.latitude)) * F.cos(F.radians(end.latitude))
    haversine = F.least(
        sin_half_dlat * sin_half_dlat + cos_product * sin_half_dlon * sin_half_dlon,
        F.lit(1.0),
    )
    return F.asin(F.sqrt(haversine)) * (2 * EARTH_RADIUS_KM)


def unit_vector(position: ColumnOrName) -> dict[str, Column]:
    """Convert a position to Cartesian ``x``, ``y`` and ``z`` on the unit sphere.

    This avoids special cases at the antimeridian and the poles.
    """
    latitude = F.radians(to_column(position).latitude)
    longitude = F.radians(to_column(position).longitude)
    return {
        "x": F.cos(latitude) * F.cos(longitude),
        "y": F.cos(latitude) * F.sin(longitude),
        "z": F.sin(latitude),
    }


def chord_length(kilometres: float) -> float:
    """Convert a great-circle distance to the Euclidean distance between two unit vectors."""
    return 2 * math.sin(min(kilometres / EARTH_RADIUS_KM, math.pi) / 2)
