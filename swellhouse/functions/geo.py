"""Distances on a spherical Earth."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import asin, cos, radians, sin, when

from swellhouse.functions.columns import Expression, as_column

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def cartesian_km(latitude: Expression, longitude: Expression) -> dict[str, Column]:
    """Convert latitude and longitude to Earth-centred Cartesian coordinates in km.

    Euclidean distance in these coordinates gives the same ordering as great-circle distance, with
    no special handling needed for the antimeridian or the poles.
    """
    lat_rad = radians(as_column(latitude))
    lon_rad = radians(as_column(longitude))
    axis_distance = cos(lat_rad) * EARTH_RADIUS_KM
    return {
        "x": axis_distance * cos(lon_rad),
        "y": axis_distance * sin(lon_rad),
        "z": sin(lat_rad) * EARTH_RADIUS_KM,
    }


def chord_km(surface_km: float) -> float:
    """Convert a great-circle distance to a chord length, both in km."""
    return (
        2
        * EARTH_RADIUS_KM
        * math.sin(min(surface_km / (2 * EARTH_RADIUS_KM), math.pi / 2))
    )


def great_circle_km(chord: Expression) -> Column:
    """Convert a chord length to a great-circle distance, both in km."""
    half_angle_sine = as_column(chord) / (2 * EARTH_RADIUS_KM)
    return (
        asin(when(half_angle_sine > 1, 1.0).otherwise(half_angle_sine))
        * 2
        * EARTH_RADIUS_KM
    )
