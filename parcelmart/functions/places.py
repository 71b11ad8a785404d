"""Distances on the earth."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def distance_km(latitude: str, longitude: str, other_latitude: str, other_longitude: str) -> Column:
    """Great-circle distance between two points in degrees, by the haversine formula; NULL if one is unknown."""
    lat, other_lat = F.radians(latitude), F.radians(other_latitude)
    half = lambda a, b: F.pow(F.sin((b - a) / 2), F.lit(2.0))
    h = half(lat, other_lat) + F.cos(lat) * F.cos(other_lat) * half(F.radians(longitude), F.radians(other_longitude))
    # Rounding can carry the value for opposite points just past 1; least() alone would turn NULL into 1.
    return F.when(h.isNotNull(), 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0)))))
