"""Geospatial expressions.

Spatial searches use Earth-centred Cartesian coordinates in metres. Chord distance gives the same
ordering as great-circle distance, and a 3D grid needs no special handling
at the poles or the antimeridian.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    asin,
    coalesce,
    cos,
    floor,
    least,
    lit,
    radians,
    shiftleft,
    sin,
    sqrt,
)

# The mean radius of the Earth.
EARTH_RADIUS_METRES = 6_371_008.8

AXES = ("x", "y", "z")

# Shifts and masks that spread 32 bits over the even bit positions of a 64-bit integer.
_BIT_SPREAD = (
    (16, 0x0000FFFF0000FFFF),
    (8, 0x00FF00FF00FF00FF),
    (4, 0x0F0F0F0F0F0F0F0F),
    (2, 0x3333333333333333),
    (1, 0x5555555555555555),
)


def is_valid_position(lon: Column, lat: Column) -> Column:
    """Check that coordinates are in range and not (0, 0), the sentinel for a missing fix. Never returns null."""
    in_range = lon.between(-180, 180) & lat.between(-90, 90)
    return coalesce(in_range & ((lon != 0) | (lat != 0)), lit(False))


def to_cartesian(lon: Column, lat: Column) -> dict[str, Column]:
    """Convert longitude and latitude to Cartesian `x`, `y` and `z` columns."""
    xy_radius = cos(radians(lat)) * EARTH_RADIUS_METRES
    return {
        "x": xy_radius * cos(radians(lon)),
        "y": xy_radius * sin(radians(lon)),
        "z": sin(radians(lat)) * EARTH_RADIUS_METRES,
    }


def arc_to_chord(arc_metres: float) -> float:
    """Convert a great-circle distance to its chord length."""
    return 2 * EARTH_RADIUS_METRES * math.sin(arc_metres / (2 * EARTH_RADIUS_METRES))


def chord_distance(point_a: Column, point_b: Column) -> Column:
    """Return the Euclidean distance between two structs with fields `x`, `y` and `z`."""
    dx, dy, dz = (point_a[axis] - point_b[axis] for axis in AXES)
    return sqrt(dx * dx + dy * dy + dz * dz)


def great_circle_metres(point_a: Column, point_b: Column) -> Column:
    """Return the haversine distance between two structs with fields `lon` and `lat`."""
    sin_half_dlat = sin(radians(point_b["lat"] - point_a["lat"]) / 2)
    sin_half_dlon = sin(radians(point_b["lon"] - point_a["lon"]) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + cos(radians(point_a["lat"]))
        * cos(radians(point_b["lat"]))
        * sin_half_dlon
        * sin_half_dlon
    )
    return 2 * EARTH_RADIUS_METRES * asin(sqrt(least(haversine, lit(1.0))))


def z_order(lon: Column, lat: Column) -> Column:
    """Return a Z-order (Morton) key that interleaves the coordinates' bits so nearby points sort together."""

    def spread_bits(degrees: Column) -> Column:
        bits = floor((degrees + 180) / 360 * (2**31 - 1))
        for shift, mask in _BIT_SPREAD:
            bits = bits.bitwiseOR(shiftleft(bits, shift)).bitwiseAND(mask)
        return bits

    return spread_bits(lon).bitwiseOR(shiftleft(spread_bits(lat), 1))
