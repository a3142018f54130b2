"""Bearings, turns, cardinal directions and distances on a sphere. Angles are in degrees, clockwise from north."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, least, when

_EARTH_MEAN_RADIUS = 6371008.8


def bearing(start_lon: str, start_lat: str, end_lon: str, end_lat: str) -> Column:
    """Compute the initial great-circle bearing in [0, 360) from the named columns. Identical points return 0."""
    delta_lon = f"(radians({end_lon}) - radians({start_lon}))"
    lat1 = f"radians({start_lat})"
    lat2 = f"radians({end_lat})"
    eastward = f"sin({delta_lon}) * cos({lat2})"
    northward = (
        f"cos({lat1}) * sin({lat2}) - sin({lat1}) * cos({lat2}) * cos({delta_lon})"
    )
    return expr(f"(degrees(atan2({eastward}, {northward})) + 360) % 360")


def distance_in_metres(
    start_lon: str, start_lat: str, end_lon: str, end_lat: str
) -> Column:
    """Compute the great-circle distance from the named columns using the haversine formula."""
    hav_lat, hav_lon = (
        f"pow(sin(radians({b} - {a}) / 2), 2)"
        for a, b in ((start_lat, end_lat), (start_lon, end_lon))
    )
    haversine = (
        f"{hav_lat} + cos(radians({start_lat})) * cos(radians({end_lat})) * {hav_lon}"
    )
    return expr(f"asin(sqrt({haversine}))") * (2 * _EARTH_MEAN_RADIUS)


def turn_angle(from_bearing: Column, to_bearing: Column) -> Column:
    """Return the smaller angle between two bearings, in [0, 180]."""
    abs_diff = F.abs(from_bearing - to_bearing)
    return least(abs_diff, 360.0 - abs_diff)


def cardinal_direction(bearing_deg: Column) -> Column:
    """Bucket a bearing into 'N', 'E', 'S' or 'W'. Lower bounds are inclusive, and null maps to 'N'."""
    return (
        when(bearing_deg < 45, "N")
        .when(bearing_deg < 135, "E")
        .when(bearing_deg < 225, "S")
        .when(bearing_deg < 315, "W")
        .otherwise("N")
    )
