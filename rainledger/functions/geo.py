"""Distances on a spherical Earth."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import expr

EARTH_RADIUS_KM = 6371


def distance_km(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    """Compute the great-circle distance using the haversine formula."""
    haversine = f"""
        pow(sin(radians({lat2} - {lat1}) / 2), 2)
        + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2)
    """
    return expr(f"2 * {EARTH_RADIUS_KM} * asin(sqrt(least({haversine}, 1)))")


def to_cartesian(lat: str = "lat", lon: str = "lon") -> dict[str, Column]:
    """Convert to Earth-centred ``x``, ``y`` and ``z`` in km, avoiding edge cases at the poles and antimeridian."""
    return {
        "x": expr(f"{EARTH_RADIUS_KM} * cos(radians({lat})) * cos(radians({lon}))"),
        "y": expr(f"{EARTH_RADIUS_KM} * cos(radians({lat})) * sin(radians({lon}))"),
        "z": expr(f"{EARTH_RADIUS_KM} * sin(radians({lat}))"),
    }


def chord_km(arc_km: float) -> float:
    """Return the straight-line distance between two points that are ``arc_km`` apart on the surface."""
    return 2 * EARTH_RADIUS_KM * math.sin(min(arc_km / EARTH_RADIUS_KM, math.pi) / 2)


def inverse_square_weight(distance: str = "distance_km") -> Column:
    """Return the inverse-distance weight 1/d^2, with the distance clamped to a minimum of 1 km."""
    return expr(f"1 / pow(greatest({distance}, 1), 2)")
