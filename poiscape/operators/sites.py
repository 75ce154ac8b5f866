"""Evaluate candidate sites for a new business based on nearby competitors.

Competitors are matched on category label text. Matching is sensitive to case, whitespace and
Unicode normalization form.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from poiscape.functions.geo import has_valid_coordinates
from poiscape.operators.point_tree import PointTree
from poiscape.operators.skew import lookup, tiled_join
from poiscape.workspace import materialize

_NGRAM_LENGTH = 3

# Half-width in degrees of a site's bounding box, centred on its position rounded to three decimals.
HALF_WIDTH = 0.05
_DECIMALS = 3
_STEPS_PER_DEGREE = 10**_DECIMALS

# A site is unsuitable if a nearby competitor is rated above this.
MAX_COMPETITOR_RATING = 3.0

_CENTRE_COLUMNS = ("site_lat", "site_lon")


def escape_regex(text: str) -> str:
    """Return a pattern that matches ``text`` literally."""
    return re.escape(text)


def match_category(pois: DataFrame, patterns: Mapping[str, str]) -> DataFrame:
    """Run named regular expressions against each label of each POI, all in one scan.

    Returns ``search_name``, ``poi_id`` and the ``matched`` labels wherever at least one matches.
    """

    def match_pattern(name: str, pattern: str) -> Column:
        matched = F.filter("categories", lambda label: label.rlike(pattern))
        return F.struct(
            F.lit(name).alias("search_name"), "poi_id", matched.alias("matched")
        )

    results = F.array(
        *(match_pattern(name, pattern) for name, pattern in patterns.items())
    )
    return pois.select(F.inline(results)).filter(F.size("matched") > 0)


def find_competitors(pois: DataFrame, queries: DataFrame) -> DataFrame:
    """Return one row per POI and ``queries.category`` that is a substring of one of its labels.

    The substring match runs as an n-gram equi-join of the distinct labels and categories: a label
    can only contain a category if it contains the category's first three characters.
    """
    labels = pois.select(F.explode("categories").alias("label")).distinct()
    ngrams = [
        F.regexp_extract_all("label", F.lit(f"(?s)(?=(.{{{length}}}))"), 1)
        for length in range(_NGRAM_LENGTH + 1)
    ]
    categories = queries.select("category").distinct()
    label_categories = (
        labels.withColumn("gram", F.explode(F.array_distinct(F.concat(*ngrams))))
        .join(categories, F.col("gram") == F.substring("category", 1, _NGRAM_LENGTH))
        .filter(F.col("label").contains(F.col("category")))
        .select("label", "category")
    )
    matches = lookup(
        pois.withColumn("label", F.explode("categories")), label_categories, ["label"]
    )
    first_match = F.get(
        F.filter("categories", lambda label: label.contains(F.col("category"))), 0
    )
    return matches.filter(F.col("label") == first_match).drop("label")


def _with_site_centre(sites: DataFrame) -> DataFrame:
    centre = {f"site_{axis}": F.round(axis, _DECIMALS) for axis in ("lat", "lon")}
    return sites.filter(has_valid_coordinates()).withColumns(centre)


def _cell(degrees: Column, half_width: float) -> Column:
    """Return a coordinate's grid cell index. Cells are slightly narrower than a bounding box."""
    return F.floor(degrees / (1.9 * half_width))


def _build_cluster_outlines(members: DataFrame, half_width: float) -> DataFrame:
    """Aggregate members into a bounded number of ``strips`` per cluster and grid cell.

    A strip groups the members between two consecutive latitudes at which a box edge can fall.
    Since a cell is narrower than a box, a box contains a member of a strip if and only if it
    contains the westernmost or easternmost one.
    """
    lat, lon = F.col("lat"), F.col("lon")

    def floor_edge_index(offset: float) -> Column:
        step = F.rint((lat - offset) * _STEPS_PER_DEGREE)
        return F.when(step / _STEPS_PER_DEGREE + offset <= lat, step).otherwise(
            step - 1
        )

    return (
        members.filter(has_valid_coordinates())
        .withColumns({"row": _cell(lat, half_width), "column": _cell(lon, half_width)})
        .groupBy(
            "cluster_id",
            "row",
            "column",
            *map(floor_edge_index, (-half_width, half_width)),
        )
        .agg(
            F.min(lat).alias("lat"), F.min(lon).alias("west"), F.max(lon).alias("east")
        )
        .groupBy("cluster_id", "row", "column")
        .agg(F.collect_list(F.struct("lat", "west", "east")).alias("strips"))
    )


def _join_boxes_to_clusters(
    boxes: DataFrame, members: DataFrame, half_width: float
) -> DataFrame:
    """Return one row per bounding box and ``cluster_id`` with a member inside that box.

    Only the southern edge is inclusive, and boxes do not wrap at the antimeridian.
    """
    if half_width <= 0:
        raise ValueError(f"half_width must be positive, not {half_width}")
    south = F.col("site_lat") - half_width
    north = F.col("site_lat") + half_width
    west = F.col("site_lon") - half_width
    east = F.col("site_lon") + half_width

    def explode_cells(low: Column, high: Column) -> Column:
        return F.explode(F.sequence(_cell(low, half_width), _cell(high, half_width)))

    def is_inside(strip: Column) -> Column:
        west_inside, east_inside = (
            (strip[end] > west) & (strip[end] < east) for end in ("west", "east")
        )
        return (
            (strip["lat"] >= south)
            & (strip["lat"] < north)
            & (west_inside | east_inside)
        )

    box_cells = boxes.withColumn("row", explode_cells(south, north)).withColumn(
        "column", explode_cells(west, east)
    )
    return (
        tiled_join(
            box_cells,
            materialize(_build_cluster_outlines(members, half_width)),
            ["row", "column"],
        )
        .filter(F.exists("strips", is_inside))
        .select(*boxes.columns, "cluster_id")
        .distinct()
    )


def find_nearby_clusters(
    sites: DataFrame, members: DataFrame, half_width: float = HALF_WIDTH
) -> DataFrame:
    """Return one row per site and ``cluster_id`` with a member in the site's bounding box.

    Sites without valid coordinates are dropped.
    """
    sites = _with_site_centre(sites)
    return lookup(
        sites,
        _join_boxes_to_clusters(
            sites.select(*_CENTRE_COLUMNS).distinct(), members, half_width
        ),
        _CENTRE_COLUMNS,
    )


def evaluate_sites(
    sites: DataFrame,
    members: DataFrame,
    max_competitor_rating: float = MAX_COMPETITOR_RATING,
    half_width: float = HALF_WIDTH,
) -> DataFrame:
    """Evaluate each site with valid coordinates for a business in its ``category``.

    Competitors are the members of nearby clusters, at any distance from the site, with a label that
    contains the category. Adds ``site_lat``, ``site_lon``, ``n_clusters``, ``n_competitors``,
    ``best_rating`` and ``good_site``, which is null if no cluster is nearby. ``members`` is read
    three times, so materialize it if it is expensive to compute.
    """
    sites = _with_site_centre(sites)
    key_cols = [*_CENTRE_COLUMNS, "category"]
    boxes = materialize(sites.select(*key_cols).distinct())
    competitor_stats = (
        find_competitors(members, boxes)
        .groupBy("cluster_id", "category")
        .agg(F.count("*").alias("n_competitors"), F.max("rating").alias("best_rating"))
    )
    evaluations = (
        lookup(
            _join_boxes_to_clusters(boxes, members, half_width),
            competitor_stats,
            ["cluster_id", "category"],
            "left",
        )
        .groupBy(*key_cols)
        .agg(
            F.count("*").alias("n_clusters"),
            F.sum("n_competitors").alias("n_competitors"),
            F.max("best_rating").alias("best_rating"),
            F.coalesce(
                F.max("best_rating") <= max_competitor_rating, F.lit(True)
            ).alias("good_site"),
        )
    )
    return lookup(sites, evaluations, key_cols, "left").fillna(
        0, ["n_clusters", "n_competitors"]
    )


def find_nearest_competitor(sites: DataFrame, venues: DataFrame) -> DataFrame:
    """Add the ``distance_m``, ``poi_id`` and ``rating`` of each site's nearest competitor.

    There is no distance limit, and ties go to the smallest id. All three columns are null if there
    is no competitor. Sites without valid coordinates are dropped.
    """
    sites = sites.filter(has_valid_coordinates())
    key_cols = ["category", "lat", "lon"]
    competitors = (
        find_competitors(venues.filter(has_valid_coordinates()), sites)
        .groupBy(*key_cols)
        .agg(
            F.min("poi_id").alias("poi_id"),
            F.min_by("rating", "poi_id").alias("rating"),
        )
    )
    queries = sites.select(*key_cols).dropna().distinct()
    nearest = PointTree(competitors, on=["category"]).nearest(
        queries, ["poi_id", "rating"]
    )
    return lookup(sites, nearest, key_cols, "left")
