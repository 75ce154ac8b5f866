"""Geospatial helpers for a spherical Earth. Coordinates are in degrees, distances in metres."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0


class Box(NamedTuple):
    """A longitude/latitude bounding box with inclusive bounds."""

    west: float
    east: float
    south: float
    north: float

    def holds(self, lat: Column, lon: Column) -> Column:
        return lon.between(self.west, self.east) & lat.between(self.south, self.north)


WORLD = Box(west=-180.0, east=180.0, south=-90.0, north=90.0)


def in_box(box: Box) -> Column:
    """Check whether a row's ``lat`` and ``lon`` are within the bounding box."""
    return box.holds(F.col("lat"), F.col("lon"))


def has_valid_coordinates() -> Column:
    """Check whether a row's ``lat`` and ``lon`` are in range. Null and NaN are invalid."""
    return in_box(WORLD)


def distance_m(
    lat1: Column,
    lon1: Column,
    lat2: Column,
    lon2: Column,
    earth_radius: float = EARTH_RADIUS_M,
) -> Column:
    """Compute the great-circle distance using the haversine formula."""
    sin_half_dlat = F.sin(F.radians(lat2 - lat1) / 2)
    sin_half_dlon = F.sin(F.radians(lon2 - lon1) / 2)
    haversine = F.pow(sin_half_dlat, 2) + F.cos(F.radians(lat1)) * F.cos(
        F.radians(lat2)
    ) * F.pow(sin_half_dlon, 2)
    return F.asin(F.sqrt(F.least(haversine, F.lit(1.0)))) * (2 * earth_radius)


def cartesian() -> dict[str, Column]:
    """Convert a row's ``lat`` and ``lon`` to Earth-centred ``x``, ``y`` and ``z`` in metres."""
    lat, lon = F.radians("lat"), F.radians("lon")
    return {
        "x": F.cos(lat) * F.cos(lon) * EARTH_RADIUS_M,
        "y": F.cos(lat) * F.sin(lon) * EARTH_RADIUS_M,
        "z": F.sin(lat) * EARTH_RADIUS_M,
    }


def chord_length_m(arc_length_m: float) -> float:
    """Convert a great-circle distance to the straight-line (chord) distance."""
    return (
        2 * EARTH_RADIUS_M * math.sin(min(arc_length_m / EARTH_RADIUS_M, math.pi) / 2)
    )


def degree_cell() -> dict[str, Column]:
    """Return a row's one-degree grid cell as ``cell_lat`` and ``cell_lon``."""
    return {
        "cell_lat": F.floor("lat").cast("int"),
        "cell_lon": F.floor("lon").cast("int"),
    }
