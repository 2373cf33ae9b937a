"""Geospatial expressions: coordinate validation, distance and grid coordinates for neighbour search."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0


def has_coordinates(lat: Column, lon: Column) -> Column:
    """Check that both coordinates are non-null and not the (0, 0) placeholder. Never returns null."""
    return lat.isNotNull() & lon.isNotNull() & ((lat != 0) | (lon != 0))


def is_valid_point(lat: Column, lon: Column) -> Column:
    """Check that latitude and longitude are present and within range. Never returns null."""
    return has_coordinates(lat, lon) & (F.abs(lat) <= 90) & (F.abs(lon) <= 180)


def distance_m(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Compute the great-circle distance in metres using the haversine formula."""
    sin_lat = F.sin(F.radians(lat_b - lat_a) / 2)
    sin_lon = F.sin(F.radians(lon_b - lon_a) / 2)
    haversine = (
        sin_lat * sin_lat
        + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * sin_lon * sin_lon
    )
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(haversine, F.lit(1.0))))


def to_cartesian_m(lat: Column, lon: Column) -> tuple[Column, Column, Column]:
    """Convert latitude and longitude to Earth-centred Cartesian coordinates in metres.

    Two points differ by at most their distance on each axis, so a grid over these values needs no
    special case for the poles or the antimeridian.
    """
    xy_radius = EARTH_RADIUS_M * F.cos(F.radians(lat))
    return (
        xy_radius * F.cos(F.radians(lon)),
        xy_radius * F.sin(F.radians(lon)),
        EARTH_RADIUS_M * F.sin(F.radians(lat)),
    )
