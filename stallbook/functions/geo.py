"""Geospatial distance functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, radians, sin, sqrt, when

EARTH_RADIUS_KM = 6371


def great_circle_km(start: Column, end: Column) -> Column:
    """Return the haversine distance between two structs of ``lat`` and ``lng`` in degrees."""
    delta_lat = radians(end.lat - start.lat)
    delta_lng = radians(end.lng - start.lng)
    cos_lat_product = cos(radians(start.lat)) * cos(radians(end.lat))
    haversine = sin(delta_lat / 2) ** 2 + cos_lat_product * sin(delta_lng / 2) ** 2
    # Rounding error can push the haversine just outside [0, 1], where the formula is undefined.
    clamped = when(haversine > 1, 1.0).otherwise(F.abs(haversine))
    return 2 * EARTH_RADIUS_KM * asin(sqrt(clamped))
