"""Cluster POIs by location into arbitrarily shaped dense areas with DBSCAN (Ester et al. 1996).

A POI with enough neighbours is a *core* point. Neighbouring core points form one area, and non-core
POIs within the radius of a core point are its *border* points. All other POIs are *noise*.

Neighbour pairs are never materialized. Space is partitioned into cubes small enough that all core
points in a cube are neighbours (Gunawan 2013), and each position only looks up the cubes with a
core point within its radius. There are at most a few dozen of these, regardless of density. Areas
are the connected components of the cubes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poiscape.functions.geo import cartesian, chord_length_m, has_valid_coordinates
from poiscape.operators.graphs import connected_components
from poiscape.operators.neighbourhoods import RADIUS_M
from poiscape.operators.point_tree import PointTree
from poiscape.operators.skew import salted_lookup
from poiscape.workspace import as_table

MIN_POIS = 10

# Cube side length as a fraction of the radius, chosen to keep the diagonal just below the radius.
_CUBE_SIDE_RATIO = 0.577
_POSITION = ["lat", "lon"]


def dense_areas(
    pois: DataFrame, radius_m: float = RADIUS_M, min_pois: int = MIN_POIS
) -> DataFrame:
    """Return the POIs with valid coordinates, adding ``role``, ``area_id`` and ``area_size``.

    A core point has at least ``min_pois`` POIs strictly within the radius, including itself. An
    area's id is its minimum core POI id. A border point is assigned to the neighbouring area with
    the lowest id, and noise has no area.
    """
    if radius_m <= 0:
        raise ValueError("the radius must be positive")
    pois = pois.filter(has_valid_coordinates())
    locations = pois.groupBy(_POSITION).agg(
        F.min("poi_id").alias("least"), F.count("*").alias("count")
    )
    locations = as_table(locations)
    sites = locations.select(_POSITION)
    neighbour_counts = PointTree(locations, radius_m).totals(sites, ["count"])
    cores = locations.join(
        neighbour_counts.filter(F.col("count") >= min_pois), _POSITION, "left_semi"
    )
    cores = _assign_cubes(as_table(cores), radius_m)

    nearby_cubes = as_table(
        PointTree(cores, radius_m).totals(sites, ["count"], by=["cube"])
    )
    nearby_cubes = nearby_cubes.drop("count")
    candidate_areas = salted_lookup(
        nearby_cubes, _assign_cube_areas(cores, nearby_cubes), "cube"
    )
    assignments = candidate_areas.groupBy(_POSITION).agg(
        F.min("area_id").alias("area_id")
    )
    assignments = as_table(locations.join(assignments, _POSITION))
    sizes = assignments.groupBy("area_id").agg(
        F.sum("count").alias("area_size"), F.count("*").alias("count")
    )
    with_sizes = salted_lookup(
        assignments.select(*_POSITION, "area_id"), as_table(sizes), "area_id"
    )

    is_core = F.col("cube").isNotNull()
    has_area = F.col("area_id").isNotNull()
    role = (
        F.when(is_core, "core")
        .when(has_area, "border")
        .otherwise("noise")
        .alias("role")
    )
    join_key = F.struct(*_POSITION).alias("spot")
    classified = (
        locations.join(with_sizes.drop("count"), _POSITION, "left")
        .join(cores.drop("count"), _POSITION, "left")
        .select(join_key, "count", role, "area_id", "area_size")
    )
    return salted_lookup(pois.select("*", join_key), as_table(classified), "spot").drop(
        "spot", "count"
    )


def _assign_cubes(cores: DataFrame, radius_m: float) -> DataFrame:
    """Assign each core position to a ``cube``, identified by its minimum core POI id."""
    side = chord_length_m(radius_m) * _CUBE_SIDE_RATIO
    corner = F.array(*(F.floor(axis / side) for axis in cartesian().values())).alias(
        "corner"
    )
    binned = cores.select(*_POSITION, "least", corner)
    cubes = binned.groupBy("corner").agg(
        F.min("least").alias("cube"), F.count("*").alias("count")
    )
    return as_table(
        salted_lookup(binned, as_table(cubes), "corner").drop("corner", "least")
    )


def _assign_cube_areas(cores: DataFrame, nearby_cubes: DataFrame) -> DataFrame:
    """Return each ``cube`` with its ``area_id`` and the ``count`` of neighbouring positions."""
    source_cubes = cores.select(*_POSITION, F.col("cube").alias("src"))
    edges = (
        nearby_cubes.join(source_cubes, _POSITION)
        .select("src", F.col("cube").alias("dst"))
        .distinct()
    )
    components = connected_components(as_table(edges)).withColumnRenamed(
        "vertex", "cube"
    )
    area_ids = components.groupBy("component").agg(
        F.min("cube").alias("area_id"), F.count("*").alias("count")
    )
    cube_areas = salted_lookup(components, as_table(area_ids), "component").select(
        "cube", "area_id"
    )
    return as_table(cube_areas.join(nearby_cubes.groupBy("cube").count(), "cube"))
