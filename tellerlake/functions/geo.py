"""Geographic distances between terminals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def great_circle_km(start: Column, end: Column) -> Column:
    """Return the haversine distance in km between two structs of ``latitude`` and ``longitude``."""
    sin_half_dlat = F.sin(F.radians(end["latitude"] - start["latitude"]) / 2)
    sin_half_dlon = F.sin(F.radians(end["longitude"] - start["longitude"]) / 2)
    cos_lat_product = F.cos(F.radians(start["latitude"])) * F.cos(
        F.radians(end["latitude"])
    )
    haversine = F.abs(
        F.pow(sin_half_dlat, 2) + cos_lat_product * F.pow(sin_half_dlon, 2)
    )
    # Clamp to 1, since floating-point error can push the value just above it for antipodal points.
    half_chord = F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine))
    return 2 * EARTH_RADIUS_KM * F.asin(half_chord)
