"""Captured locations and distances between them on a sphere."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_KM = 6371.0
#: 0,0 is what a device reports without a fix.
HAS_PLACE = "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0)"


def half_chord_squared(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Square of half the straight line between two places, for a sphere of radius 1."""
    up, along = F.sin(F.radians(lat2 - lat1) / 2), F.sin(F.radians(lon2 - lon1) / 2)
    return up * up + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * along * along


def distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in kilometres; NULL if a place is missing."""
    half = half_chord_squared(lat1, lon1, lat2, lon2)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.when(half > 1, 1.0).otherwise(half)))
