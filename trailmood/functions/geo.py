"""Positions and distances on a spherical Earth. Coordinates are in degrees."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    col,
    cos,
    degrees,
    greatest,
    hypot,
    lit,
    radians,
    sin,
    sqrt,
    when,
)

from trailmood.functions.columns import ColumnOrName, as_column

# Earth radius used for all reported distances.
EARTH_RADIUS_KM = 6372.8
ANTIPODE_KM = math.pi * EARTH_RADIUS_KM

AXES = ("x", "y", "z")


def has_valid_coordinates(
    lat: ColumnOrName = "lat", lon: ColumnOrName = "lon"
) -> Column:
    """True if latitude and longitude are in range; never true for null or NaN."""
    return as_column(lat).between(-90.0, 90.0) & as_column(lon).between(-180.0, 180.0)


def haversine_km(
    from_lat: ColumnOrName,
    from_lon: ColumnOrName,
    to_lat: ColumnOrName,
    to_lon: ColumnOrName,
) -> Column:
    """Return the great-circle distance: exactly 0 for equal points, null if any input is null."""

    def haversine(start: ColumnOrName, end: ColumnOrName) -> Column:
        return F.pow(sin(radians(as_column(end) - as_column(start)) * 0.5), 2.0)

    cos_lat_product = cos(radians(from_lat)) * cos(radians(to_lat))
    hav_angle = haversine(from_lat, to_lat) + cos_lat_product * haversine(
        from_lon, to_lon
    )
    # Clamp to avoid NaN: rounding can push the haversine slightly above 1 near antipodes.
    complement = greatest(1.0 - hav_angle, lit(0.0))
    return 2 * EARTH_RADIUS_KM * atan2(sqrt(hav_angle), sqrt(complement))


def unit_vector(
    lat: ColumnOrName = "lat", lon: ColumnOrName = "lon"
) -> dict[str, Column]:
    """Convert to Cartesian ``x``, ``y``, ``z``, avoiding pole and antimeridian edge cases."""
    phi, lam = radians(lat), radians(lon)
    return {"x": cos(phi) * cos(lam), "y": cos(phi) * sin(lam), "z": sin(phi)}


def mean_vector(weight_col: str) -> list[Column]:
    """Aggregate ``lat`` and ``lon`` into the weighted mean of their unit vectors (x, y, z)."""
    return [
        (F.sum(component * col(weight_col)) / F.sum(weight_col)).alias(axis)
        for axis, component in unit_vector().items()
    ]


def direction(min_norm: float = 1e-9) -> tuple[Column, Column]:
    """Convert ``x``, ``y``, ``z`` to (lat, lon); null if the vector norm is below ``min_norm``."""
    xy_norm = hypot("x", "y")
    is_defined = hypot(xy_norm, "z") >= min_norm
    return (
        when(is_defined, degrees(atan2("z", xy_norm))),
        when(is_defined, degrees(atan2("y", "x"))),
    )


def chord_length(km: float) -> float:
    """Convert a great-circle distance in km to a chord length on the unit sphere."""
    return 2 * math.sin(min(km, ANTIPODE_KM) / (2 * EARTH_RADIUS_KM))
