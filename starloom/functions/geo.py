"""Geospatial distance expressions.

Locations are Earth-centered Cartesian ``(x, y, z)`` points in kilometers. Chord distance preserves
the ordering of great-circle distance and needs no special handling at the poles or the antimeridian.
"""

from pyspark.sql import Column
from pyspark.sql.functions import asin, cos, expr, radians, sin, sqrt, struct, when

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")


def to_point(latitude: Column | str, longitude: Column | str) -> Column:
    """Convert latitude and longitude in degrees to a Cartesian point."""
    lat = radians(latitude)
    lng = radians(longitude)
    return struct(
        (cos(lat) * cos(lng) * EARTH_RADIUS_KM).alias("x"),
        (cos(lat) * sin(lng) * EARTH_RADIUS_KM).alias("y"),
        (sin(lat) * EARTH_RADIUS_KM).alias("z"),
    )


def chord_km(a: str, b: str) -> Column:
    """Compute the chord (Euclidean) distance between two point columns."""
    squared_diffs = (
        f"({a}.{axis} - {b}.{axis}) * ({a}.{axis} - {b}.{axis})" for axis in AXES
    )
    return sqrt(expr(" + ".join(squared_diffs)))


def arc_km(chord: Column) -> Column:
    """Convert a chord length to great-circle distance, preserving nulls."""
    sine = chord / (2 * EARTH_RADIUS_KM)
    return asin(when(sine > 1, 1.0).otherwise(sine)) * (2 * EARTH_RADIUS_KM)


def distance_km(a: str, b: str) -> Column:
    """Compute the great-circle distance between two point columns."""
    return arc_km(chord_km(a, b))
