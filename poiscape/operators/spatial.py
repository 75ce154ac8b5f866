"""Spatial distance joins, implemented as equi-joins on the cells of a spherical grid."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from poiscape.functions.geo import EARTH_RADIUS_M, distance_m
from poiscape.operators.skew import tiled_join

OTHER_POSITION_RENAMES = {"lat": "other_lat", "lon": "other_lon"}

# Added to every search radius, so that no cell is missed because of floating-point error.
_MARGIN_M = 0.5


class Grid:
    """A spatial grid whose cells are at least as tall and wide as a search circle.

    Each circle intersects about four cells. The sphere is divided into latitude bands, which have
    fewer cells towards the poles, down to a single polar cap. Cells wrap at the antimeridian.
    """

    def __init__(self, radius_m: float, earth_radius: float = EARTH_RADIUS_M) -> None:
        self.reach = min(
            math.degrees((max(radius_m, 0) + _MARGIN_M) / earth_radius), 180.0
        )
        self._bands = max(math.floor(90 / self.reach), 1)

    def with_cell(self, df: DataFrame) -> DataFrame:
        """Add the ``cell`` that contains each row's coordinates."""
        band = self._band(F.col("lat"))
        return df.withColumn("cell", self._cell(band, self._slot(band, F.col("lon"))))

    def with_cells_in_reach(self, df: DataFrame) -> DataFrame:
        """Explode each row into one row per ``cell`` that its search circle may intersect."""
        lat, lon, span, band = map(F.col, ("lat", "lon", "_span", "_band"))
        lon_delta = F.degrees(
            F.asin(math.sin(math.radians(self.reach)) / F.cos(F.radians(lat)))
        )
        contains_pole = (F.abs(lat) + self.reach >= 90) | F.isnan(lon_delta)
        west = self._slot(band, lon - span)
        east = F.least(self._slot(band, lon + span), west + self._slots(band) - 1)
        bands = F.sequence(self._band(lat - self.reach), self._band(lat + self.reach))
        return (
            df.withColumn("_span", F.when(contains_pole, 180.0).otherwise(lon_delta))
            .withColumn("_band", F.explode(bands))
            .withColumn("_slot", F.explode(F.sequence(west, east)))
            .select(*df.columns, self._cell(band, F.col("_slot")).alias("cell"))
        )

    def _band(self, lat: Column) -> Column:
        band = F.floor((lat + 90) * (self._bands / 180))
        return F.greatest(F.least(band, F.lit(self._bands - 1)), F.lit(0))

    def _slots(self, band: Column) -> Column:
        return F.greatest(4 * F.least(band, self._bands - 1 - band), F.lit(1))

    def _slot(self, band: Column, lon: Column) -> Column:
        return F.floor((lon + 180) / 360 * self._slots(band))

    def _cell(self, band: Column, slot: Column) -> Column:
        return F.pmod(slot, self._slots(band)) * self._bands + band


def distance_to_other(earth_radius: float = EARTH_RADIUS_M) -> Column:
    """Return the distance from a row's ``lat`` and ``lon`` to ``other_lat`` and ``other_lon``."""
    coords = map(F.col, OTHER_POSITION_RENAMES)
    other_coords = map(F.col, OTHER_POSITION_RENAMES.values())
    return distance_m(*coords, *other_coords, earth_radius)


def radius_join(
    left: DataFrame,
    right: DataFrame,
    radius_m: float,
    *,
    on: Sequence[str] = (),
    inclusive: bool = False,
    earth_radius: float = EARTH_RADIUS_M,
) -> DataFrame:
    """Join geolocated rows that match on the ``on`` columns and are closer than ``radius_m``.

    The right side's coordinates become ``other_lat`` and ``other_lon``, and ``distance_m`` is
    added. For neighbour counts or nearest-neighbour search, use ``PointTree``, which avoids
    enumerating the pairs.
    """
    grid = Grid(radius_m, earth_radius)
    candidates = tiled_join(
        grid.with_cells_in_reach(left),
        grid.with_cell(right).withColumnsRenamed(OTHER_POSITION_RENAMES),
        [*on, "cell"],
    )
    distance = F.col("distance_m")
    return (
        candidates.filter(F.abs(F.col("lat") - F.col("other_lat")) <= grid.reach)
        .withColumn("distance_m", distance_to_other(earth_radius))
        .filter(distance <= radius_m if inclusive else distance < radius_m)
        .drop("cell")
    )
