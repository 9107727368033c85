"""Expressions for parsing order coordinates and computing distances."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    expr,
    least,
    lit,
    radians,
    regexp_extract,
    sin,
    sqrt,
    when,
)

EARTH_RADIUS_M = 6_371_000


def parse_degree_hundredths(degrees: Column, max_degrees: int) -> Column:
    """Parse decimal degrees into hundredths, rounded down; null if malformed or outside +/- ``max_degrees``.

    The string is truncated rather than cast to double, as floating-point error would put 0.29 in grid cell 28.
    """
    truncated = regexp_extract(degrees, r"\A-?0*(\d{1,3}(?:\.\d\d?|\z))\d*\z", 1)
    abs_floor = (truncated.try_cast("decimal(5,2)") * 100).cast("int")
    abs_ceil = abs_floor + degrees.rlike(r"\.\d\d0*[1-9]").cast("int")
    return when(
        abs_ceil <= max_degrees * 100,
        when(degrees.startswith("-"), -abs_ceil).otherwise(abs_floor),
    )


def is_placeholder_position() -> Column:
    """Check whether the ``longitude`` and ``latitude`` strings both represent zero."""
    return col("longitude").rlike(r"\A[-0.]+\z") & col("latitude").rlike(r"\A[-0.]+\z")


def position() -> Column:
    """Return an order's (``lon``, ``lat``) struct in degrees; null if either is invalid or both are zero."""
    is_valid = (
        parse_degree_hundredths(col("longitude"), 180).isNotNull()
        & parse_degree_hundredths(col("latitude"), 90).isNotNull()
    )
    coordinates = expr(
        "struct(try_cast(longitude AS double) AS lon, try_cast(latitude AS double) AS lat)"
    )
    return when(is_valid & ~is_placeholder_position(), coordinates)


def to_cartesian(point: Column) -> list[Column]:
    """Convert a point to Earth-centred Cartesian coordinates (x, y, z) in metres."""
    lon = radians(point["lon"])
    lat = radians(point["lat"])
    return [
        EARTH_RADIUS_M * axis
        for axis in (cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat))
    ]


def haversine_metres(start: Column, end: Column) -> Column:
    """Return the great-circle distance between two points in metres, using the haversine formula."""
    lat_term, lon_term = (
        sin(radians(end[field] - start[field]) / 2) ** 2 for field in ("lat", "lon")
    )
    haversine = (
        lat_term + cos(radians(start["lat"])) * cos(radians(end["lat"])) * lon_term
    )
    return 2 * EARTH_RADIUS_M * asin(sqrt(least(haversine, lit(1.0))))
