"""Radius aggregation and nearest-neighbour search without enumerating all pairs in dense areas.

Points are first assigned to grid cells. A cell with too many points is recursively split into
bounding boxes until every leaf is small or holds a single position. Each tree level is a DataFrame,
and query sites traverse the levels through joins. A box fully inside a site's radius contributes
its pre-aggregated totals and a box fully outside is pruned, so only points near the boundary are
checked individually. Without dense cells the tree has no levels and a search is a single equi-join.

Splitting limits the points per box, but not the number of sites that match it. Such skewed boxes
are salted at each step, which spreads their sites across tasks and replicates only a few box rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import add
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from poiscape.functions.geo import cartesian, chord_length_m
from poiscape.operators.skew import (
    any_is_broadcastable,
    skew_aware_join,
    get_shuffle_partitions,
)
from poiscape.operators.spatial import OTHER_POSITION_RENAMES, Grid, distance_to_other
from poiscape.workspace import as_table, materialize

LEAF_POINTS = 256

_AXES = ("x", "y", "z")
_SPLITS_PER_AXIS = 4
# Boxes below this size are not split. Distance bounds are padded by the same amount.
_TOLERANCE_M = 0.001


class RadiusCover(NamedTuple):
    """Points and whole boxes within each site's radius. Each match is in exactly one of the two."""

    points: DataFrame
    boxes: DataFrame | None


class PointTree:
    """Spatial index for searches up to ``radius_m`` among rows with matching ``on`` columns.

    Expects one row per position and point type, with counts as columns. Sites should also be
    deduplicated, and share no column names with the points except ``lat``, ``lon`` and ``on``.
    """

    def __init__(
        self, points: DataFrame, radius_m: float = math.inf, on: Sequence[str] = ()
    ) -> None:
        self._radius_m = radius_m
        self._grid = Grid(radius_m)
        self._on = list(on)
        # A box is keyed by its grid cell and a path with one character per level.
        self.address = [*on, "cell", "path"]
        self._levels: list[DataFrame] = []
        self.points = self._split(
            self._grid.with_cell(points).withColumn("path", F.lit(""))
        )

    def _split(self, points: DataFrame) -> DataFrame:
        """Build the tree levels and return the points with their leaf paths."""
        exceeds_capacity = F.col("n_points") > LEAF_POINTS
        leaves = []
        points = materialize(points)
        dense_boxes = as_table(self._boxes(points).filter(exceeds_capacity))
        while not dense_boxes.isEmpty():
            leaves.append(
                skew_aware_join(points, dense_boxes, self.address, "left_anti")
            )
            dense_points = skew_aware_join(
                points, dense_boxes, self.address
            ).withColumns(cartesian())
            points = materialize(
                dense_points.withColumn("path", _child_path()).select(*points.columns)
            )
            self._levels.append(as_table(self._boxes(points)))
            dense_boxes = self._levels[-1].filter(
                exceeds_capacity & (_longest_side() > _TOLERANCE_M)
            )
        return (
            materialize(reduce(DataFrame.unionByName, leaves, points))
            if leaves
            else points
        )

    def _boxes(self, points: DataFrame) -> DataFrame:
        return points.groupBy(*self.address).agg(
            F.count("*").alias("n_points"),
            *(F.min(value).alias(f"{axis}_min") for axis, value in cartesian().items()),
            *(F.max(value).alias(f"{axis}_max") for axis, value in cartesian().items()),
        )

    def _join_boxes(
        self,
        sites: DataFrame,
        frontier: DataFrame,
        box_rows: DataFrame,
        how: str = "inner",
        also_on: Sequence[str] = (),
    ) -> DataFrame:
        """Join the search ``frontier`` of ``sites`` to ``box_rows``, which has few rows per box."""
        join_keys = [*self.address, *also_on]
        if any_is_broadcastable(sites, box_rows):
            return frontier.join(box_rows, join_keys, how)
        return skew_aware_join(materialize(frontier), box_rows, join_keys, how)

    def _descend(
        self, sites: DataFrame, frontier: DataFrame, level: DataFrame, wanted: Column
    ) -> DataFrame:
        """Expand each non-leaf box matching ``wanted`` into its children, with distance bounds."""
        children = level.select(
            *self.address[:-1],
            F.left("path", F.length("path") - 1).alias("path"),
            F.col("path").alias("child"),
            F.lit(True).alias("is_wanted"),
            *(f"{axis}_{bound}" for axis in _AXES for bound in ("min", "max")),
        )
        flagged_frontier = frontier.withColumn("is_wanted", wanted)
        updates = {
            "path": F.col("child"),
            "least_m": _min_box_distance(),
            "most_m": _max_box_distance(),
        }
        has_child = F.col("child").isNotNull()
        return (
            self._join_boxes(
                sites, flagged_frontier, children, "left", also_on=["is_wanted"]
            )
            .withColumns(
                {
                    k: F.when(has_child, v).otherwise(F.col(k))
                    for k, v in updates.items()
                }
            )
            .select(*frontier.columns)
        )

    def _roots(self, sites: DataFrame) -> DataFrame:
        root_columns = {
            "path": F.lit(""),
            "least_m": F.lit(0.0),
            "most_m": F.lit(math.inf),
        }
        for name in self._on:
            sites = sites.filter(F.col(name).isNotNull())
        sites = sites.repartition(get_shuffle_partitions(sites), *sites.columns)
        return self._grid.with_cells_in_reach(
            sites.withColumns(cartesian())
        ).withColumns(root_columns)

    def _points_in_reach(self, sites: DataFrame, frontier: DataFrame) -> DataFrame:
        return (
            self._join_boxes(
                sites, frontier, self.points.withColumnsRenamed(OTHER_POSITION_RENAMES)
            )
            .filter(F.abs(F.col("lat") - F.col("other_lat")) <= self._grid.reach)
            .withColumn("distance_m", distance_to_other())
            .filter(F.col("distance_m") < self._radius_m)
        )

    def cover(self, sites: DataFrame) -> RadiusCover:
        """Match sites to the individual points and whole boxes strictly inside their radius."""
        frontier = self._roots(sites)
        if not self._levels:
            return RadiusCover(self._points_in_reach(sites, frontier), None)
        chord_radius_m = chord_length_m(self._radius_m)
        is_inside = F.col("most_m") < chord_radius_m
        for level in self._levels:
            frontier = self._descend(sites, frontier, level, ~is_inside)
            frontier = frontier.filter(F.col("least_m") <= chord_radius_m)
        frontier = materialize(
            frontier.select(*sites.columns, "cell", "path", "most_m")
        )
        boxes = frontier.filter(is_inside).drop("most_m")
        return RadiusCover(
            self._points_in_reach(sites, frontier.filter(~is_inside)), boxes
        )

    def contents(self) -> DataFrame:
        """Return one row per point and enclosing box, keyed by the box's ``address``."""
        depths = F.explode(F.sequence(F.lit(1), F.length("path")))
        exploded = self.points.filter(F.col("path") != "").withColumn("depth", depths)
        return exploded.withColumn("path", F.left("path", "depth")).drop("depth")

    def totals(
        self, sites: DataFrame, measures: Sequence[str], by: Sequence[str] = ()
    ) -> DataFrame:
        """Sum the ``measures`` of the points within the radius, grouped by site and ``by``."""
        sums = [F.sum(name).alias(name) for name in measures]
        columns = [*sites.columns, *by, *measures]
        points, boxes = self.cover(sites)
        matches = points.select(*columns)
        if boxes is not None:
            box_totals = as_table(
                self.contents().groupBy(*self.address, *by).agg(*sums)
            )
            matches = matches.union(
                self._join_boxes(sites, boxes, box_totals).select(*columns)
            )
        return matches.groupBy(*sites.columns, *by).agg(*sums)

    def nearest(self, sites: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Return each site with ``distance_m`` and ``columns`` of its nearest point in the radius.

        Ties are broken by ``columns`` in ascending order.
        """
        return (
            self.contenders(sites)
            .groupBy(*sites.columns)
            .agg(F.min(F.struct("distance_m", *columns)).alias("nearest"))
            .select(*sites.columns, "nearest.*")
        )

    def contenders(self, sites: DataFrame) -> DataFrame:
        """Return each site's nearest-neighbour candidates within the radius.

        The candidates include every point whose distance is within 1 mm of the minimum.
        """
        frontier = self._roots(sites)
        upper_bound = F.least(
            F.min("most_m").over(Window.partitionBy(*sites.columns)),
            F.lit(chord_length_m(self._radius_m)),
        )
        for level in self._levels:
            frontier = self._descend(sites, frontier, level, F.lit(True)).withColumn(
                "best_m", upper_bound
            )
            frontier = frontier.filter(F.col("least_m") <= F.col("best_m")).drop(
                "best_m"
            )
        return self._points_in_reach(sites, frontier)


def _longest_side() -> Column:
    return F.greatest(*(F.col(f"{axis}_max") - F.col(f"{axis}_min") for axis in _AXES))


def _child_path() -> Column:
    """Return a point's path with the index of its child cube appended as one character."""
    edge_length = (_longest_side() + _TOLERANCE_M) / _SPLITS_PER_AXIS
    index = F.lit(0)
    for axis in _AXES:
        index = index * _SPLITS_PER_AXIS + (
            (F.col(axis) - F.col(f"{axis}_min")) / edge_length
        ).cast("int")
    return F.concat("path", F.char(index + ord("0")))


def _offsets() -> list[tuple[Column, Column]]:
    """Return a site's signed offsets below a box's minimum and above its maximum, per axis."""
    return [(F.col(f"{a}_min") - F.col(a), F.col(a) - F.col(f"{a}_max")) for a in _AXES]


def _length(deltas: list[Column]) -> Column:
    return F.sqrt(reduce(add, (delta * delta for delta in deltas)))


def _min_box_distance() -> Column:
    deltas = [F.greatest(below, above, F.lit(0.0)) for below, above in _offsets()]
    return _length(deltas) - _TOLERANCE_M


def _max_box_distance() -> Column:
    return (
        _length([F.least(below, above) for below, above in _offsets()]) + _TOLERANCE_M
    )
