"""Compass arithmetic. Directions are degrees clockwise from north."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import atan2, floor, hypot, least, lit, pmod, when

from swellhouse.functions.columns import Expression, as_column

MIN_RESULTANT_LENGTH = 1e-6


def normalize_bearing(degrees: Expression) -> Column:
    """Normalize an angle to [0, 360)."""
    return pmod(as_column(degrees), lit(360.0))


def clockwise_angle(start: Expression, end: Expression) -> Column:
    """Return the clockwise angle from `start` to `end`, in [0, 360)."""
    return normalize_bearing(as_column(end) - as_column(start))


def signed_angle_difference(start: Expression, end: Expression) -> Column:
    """Return the shortest signed angle from `start` to `end`, in [-180, 180)."""
    return normalize_bearing(as_column(end) - as_column(start) + 180) - 180


def angle_between(first: Expression, second: Expression) -> Column:
    """Return the smallest angle between two directions, in [0, 180]."""
    diff = F.abs(as_column(first) - as_column(second)) % 360
    return least(diff, 360 - diff)


def arc_midpoint(start: Expression, end: Expression) -> Column:
    """Return the midpoint of a clockwise arc. The arc crosses north if `start` exceeds `end`."""
    start, end = as_column(start), as_column(end)
    return normalize_bearing((start + end) / 2 + when(start > end, 180).otherwise(0))


def compass_sector(direction: Expression, num_sectors: int) -> Column:
    """Bucket a direction into one of `num_sectors` equal clockwise sectors. Sector 0 is centred on north."""
    width = 360 / num_sectors
    return pmod(
        floor((as_column(direction) + width / 2) / width), lit(num_sectors)
    ).cast("int")


def vector_bearing(east: Expression, north: Expression) -> Column:
    """Return the bearing of a mean unit vector, or null if the averaged directions cancel out."""
    east, north = as_column(east), as_column(north)
    degrees = F.round(F.degrees(atan2(east, north)), 9)
    return when(hypot(east, north) >= MIN_RESULTANT_LENGTH, normalize_bearing(degrees))
