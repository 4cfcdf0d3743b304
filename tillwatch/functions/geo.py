"""Geospatial distance functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def great_circle_km(
    from_x: Column, from_y: Column, to_x: Column, to_y: Column
) -> Column:
    """Return the haversine distance in km, or null if any input is null. x is longitude and y is latitude, in degrees."""

    def haversine(degrees: Column) -> Column:
        return F.pow(F.sin(F.radians(degrees) / 2), 2)

    term = haversine(to_y - from_y) + F.cos(F.radians(from_y)) * F.cos(
        F.radians(to_y)
    ) * haversine(to_x - from_x)
    # Clamp to [0, 1] to guard against floating-point error. Unlike least and greatest, this preserves nulls.
    clamped = F.when(term < 0, 0.0).when(term > 1, 1.0).otherwise(term)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(clamped))
