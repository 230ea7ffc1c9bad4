"""Coordinate validation and great-circle distance."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def is_valid_coordinate(latitude: Column, longitude: Column) -> Column:
    """Check that a latitude and longitude, in degrees, are within their valid ranges."""
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def great_circle_km(a: Column, b: Column) -> Column:
    """Return the haversine distance between two ``latitude``/``longitude`` structs in degrees."""
    sin_half_dlat = F.sin(F.radians(b["latitude"] - a["latitude"]) / 2)
    sin_half_dlon = F.sin(F.radians(b["longitude"] - a["longitude"]) / 2)
    cos_lat_product = F.cos(F.radians(a["latitude"])) * F.cos(F.radians(b["latitude"]))
    haversine = (
        sin_half_dlat * sin_half_dlat + cos_lat_product * sin_half_dlon * sin_half_dlon
    )
    # For antipodal points, rounding can push the value just above 1, where arcsine is undefined.
    return (
        2
        * EARTH_RADIUS_KM
        * F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine)))
    )
