"""Stay points: midpoints between two nearby places where users repeatedly dwell in sequence.

A route with more than one visit pair across all users produces a stay point at its midpoint.
Its pair count is the ``support``. See :mod:`poiscape.operators.visit_pairs` for terminology.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from poiscape.operators.graphs import connected_components
from poiscape.operators.skew import skew_aware_join, lookup, with_row_index, top_k
from poiscape.operators.visit_pairs import (
    MAX_STEP_M,
    ROUTE_KEY,
    find_consecutive_pairs,
    count_candidate_pairs,
    aggregate_user_routes,
    materialize_visits,
)
from poiscape.operators.visits import filter_long_visits
from poiscape.workspace import as_table, materialize


def filter_stay_points(routes: DataFrame) -> DataFrame:
    """Keep the routes with ``support`` above 1 and add their midpoint as ``lat`` and ``lon``."""
    return routes.filter(F.col("support") > 1).select(
        *ROUTE_KEY,
        ((F.col("lat1") + F.col("lat2")) / 2).alias("lat"),
        ((F.col("lon1") + F.col("lon2")) / 2).alias("lon"),
        *routes.drop(*ROUTE_KEY).columns,
    )


def stay_points(visits: DataFrame, max_metres: float = MAX_STEP_M) -> DataFrame:
    """Find stay points by pairing each long visit with every later one by the same user."""
    pairs = count_candidate_pairs(materialize_visits(visits), max_metres)
    return filter_stay_points(
        pairs.groupBy(*ROUTE_KEY).agg(F.sum("n_pairs").alias("support"))
    )


def support_sort_order() -> list[Column]:
    """Return the sort order for stay point reports: descending support, then route key."""
    return [F.desc("support"), *map(F.asc, ROUTE_KEY)]


def get_top_stay_points(
    visits: DataFrame, k: int, max_metres: float = MAX_STEP_M
) -> DataFrame:
    """Return the top ``k`` stay points by support, with their ``rank`` and ``n_users``."""
    routes = (
        aggregate_user_routes(
            count_candidate_pairs(materialize_visits(visits), max_metres)
        )
        .groupBy(*ROUTE_KEY)
        .agg(F.sum("n_pairs").alias("support"), F.count("*").alias("n_users"))
    )
    points = filter_stay_points(routes)
    return top_k(points, [], support_sort_order(), k).select("rank", *points.columns)


def sweep_thresholds(
    visits: DataFrame, minutes: Sequence[int], metres: Sequence[int]
) -> DataFrame:
    """Compute the stay point count and total support per minimum dwell time and maximum distance.

    Pairs are counted once per dwell time at the largest distance, then filtered for smaller ones.
    """
    minutes, metres = sorted(set(minutes)), sorted(set(metres))
    dwell_visits = materialize_visits(visits).withColumn(
        "min_minutes", F.explode(F.lit(minutes))
    )
    dwell_visits = filter_long_visits(dwell_visits, F.col("min_minutes"))
    routes = (
        count_candidate_pairs(dwell_visits, metres[-1], ["min_minutes", "user_id"])
        .groupBy("min_minutes", *ROUTE_KEY)
        .agg(F.sum("n_pairs").alias("support"), F.max("distance_m").alias("distance_m"))
    )
    points = (
        filter_stay_points(routes)
        .withColumn("max_metres", F.explode(F.lit(metres)))
        .filter(F.col("distance_m") <= F.col("max_metres"))
        .select("min_minutes", "max_metres", "support")
    )
    zero_rows = [
        F.struct(*map(F.lit, (*thresholds, 0)))
        for thresholds in product(minutes, metres)
    ]
    threshold_grid = visits.sparkSession.range(1).select(F.inline(F.array(*zero_rows)))
    return (
        points.union(threshold_grid)
        .groupBy("min_minutes", "max_metres")
        .agg(
            F.count_if(F.col("support") > 0).alias("n_stay_points"),
            F.sum("support").alias("total_support"),
        )
    )


def consecutive_stay_points(
    visits: DataFrame, max_metres: float = MAX_STEP_M
) -> DataFrame:
    """Find stay points using only pairs of consecutive visits."""
    pairs = find_consecutive_pairs(visits, max_metres)
    return filter_stay_points(
        pairs.groupBy(*ROUTE_KEY).agg(F.count("*").alias("support"))
    )


def build_stay_regions(points: DataFrame) -> DataFrame:
    """Group the places linked by stay points into regions using connected components.

    Returns one row per place. Each region is identified by its minimum ``(lat, lon)``.
    """
    src_place, dst_place = (
        F.struct(F.col(f"lat{end}").alias("lat"), F.col(f"lon{end}").alias("lon"))
        for end in "12"
    )
    links = materialize(
        points.select(src_place.alias("first"), dst_place.alias("second"), "support")
    )
    endpoints = links.select(F.col("first").alias("place"), "support").union(
        links.select("second", F.lit(0))
    )
    # Assigning vertex ids in latitude order keeps most of a region in one graph partition.
    places = with_row_index(
        endpoints.groupBy("place").agg(F.sum("support").alias("support")), ["place"]
    )
    vertex_ids = as_table(places.select("place", "position"))
    edges = skew_aware_join(links, vertex_ids.toDF("first", "src"), ["first"])
    edges = skew_aware_join(edges, vertex_ids.toDF("second", "dst"), ["second"])
    place_components = materialize(
        places.join(connected_components(edges), F.col("position") == F.col("vertex"))
    )
    regions = place_components.groupBy("component").agg(
        F.min("place")["lat"].alias("region_lat"),
        F.min("place")["lon"].alias("region_lon"),
        F.count("*").alias("n_places"),
        F.sum("support").alias("region_support"),
    )
    return lookup(
        place_components.select("place.*", "component"), regions, ["component"]
    ).drop("component")
