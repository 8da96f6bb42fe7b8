"""Geospatial column expressions.

Positions are 3D Cartesian coordinates. Chord length increases with great-circle distance, so a regular grid
is enough for neighbour search, including across the antimeridian and at the poles.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import asin, cos, least, lit, radians, sin

from shortlist.functions.records import VALID_RANGE

EARTH_RADIUS_M = 6_371_000.0
AXES = ("x", "y", "z")


def has_valid_coordinates(latitude: Column, longitude: Column) -> Column:
    """Check that coordinates are in range and aren't the placeholder (0, 0)."""
    in_range = latitude.between(*VALID_RANGE["latitude"]) & longitude.between(
        *VALID_RANGE["longitude"]
    )
    return in_range & ((latitude != 0) | (longitude != 0))


def position(latitude: Column, longitude: Column) -> dict[str, Column]:
    """Convert latitude and longitude to Earth-centred ``x``, ``y`` and ``z`` columns, in metres."""
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    return {
        "x": EARTH_RADIUS_M * cos(lat_rad) * cos(lon_rad),
        "y": EARTH_RADIUS_M * cos(lat_rad) * sin(lon_rad),
        "z": EARTH_RADIUS_M * sin(lat_rad),
    }


def chord_length(distance_m: float) -> float:
    """Convert a great-circle distance to a chord length, in metres."""
    return 2 * EARTH_RADIUS_M * math.sin(distance_m / (2 * EARTH_RADIUS_M))


def arc_length(chord_m: Column) -> Column:
    """Convert a chord length to a great-circle distance, in metres."""
    return 2 * EARTH_RADIUS_M * asin(least(chord_m / (2 * EARTH_RADIUS_M), lit(1.0)))
