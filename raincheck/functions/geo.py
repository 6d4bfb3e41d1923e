"""Geospatial expressions using a spherical Earth model.

Spatial searches use 3D Cartesian coordinates, so the poles and the antimeridian need no special handling.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def distance_km(lat: str, lng: str, other_lat: str, other_lng: str) -> Column:
    """Compute the great-circle distance with the haversine formula, which is exactly 0 for identical points."""
    haversine = (
        f"pow(sin(radians({other_lat} - {lat}) / 2), 2)"
        f" + cos(radians({lat})) * cos(radians({other_lat})) * pow(sin(radians({other_lng} - {lng}) / 2), 2)"
    )
    return F.expr(
        f"{2 * EARTH_RADIUS_KM}D * asin(sqrt(greatest(0D, least(1D, {haversine}))))"
    )


def arc_to_chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to the corresponding straight-line (chord) distance."""
    return 2 * EARTH_RADIUS_KM * math.sin(min(arc_km / EARTH_RADIUS_KM, math.pi) / 2)


def position(lat: str, lng: str, unit_km: float) -> Column:
    """Convert latitude and longitude to a geocentric ``struct<x, y, z>`` in units of ``unit_km``."""
    radius = f"{EARTH_RADIUS_KM / unit_km!r}D"
    return F.expr(f"""struct({radius} * cos(radians({lat})) * cos(radians({lng})) AS x,
                   {radius} * cos(radians({lat})) * sin(radians({lng})) AS y,
                   {radius} * sin(radians({lat})) AS z)""")


def solar_offset_hours(lng: str) -> Column:
    """Return the UTC offset of solar time at a longitude, rounded to the nearest hour."""
    return F.expr(f"cast(round({lng} / 15) AS bigint)")
