"""Metrics for existing venues, based on nearby venues, stay points and visits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poiscape.functions.geo import degree_cell, has_valid_coordinates
from poiscape.operators.neighbourhoods import (
    METRIC_COLUMNS,
    RADIUS_M,
    with_competitor_pct,
)
from poiscape.operators.overlaps import OverlapSums
from poiscape.operators.point_tree import PointTree
from poiscape.operators.skew import lookup, with_row_index, top_k
from poiscape.operators.visits import dwell_seconds
from poiscape.workspace import materialize


def compute_venue_neighbourhoods(
    venues: DataFrame, radius_m: float = RADIUS_M
) -> DataFrame:
    """Compute density, diversity and competition around each venue with valid coordinates.

    The metrics exclude the venue itself. ``n_kinds`` counts distinct labels, and a competitor is
    a neighbour that shares a label. Venues with the same coordinates and labels are grouped into
    one *place*. Labels are encoded as bitmaps, so their union over a neighbourhood is a bitwise OR.
    """
    place_keys = ["lat", "lon", "categories"]
    venues = venues.filter(has_valid_coordinates()).select("poi_id", *place_keys)
    places = materialize(
        venues.groupBy(*place_keys).agg(
            F.min("poi_id").alias("place"), F.count("*").alias("n")
        )
    )
    tree = PointTree(
        lookup(places, _build_label_bitmaps(places), ["categories"]), radius_m
    )
    aliases = {
        name: f"own_{name}" for name in ("place", "categories", "bitmap", *tree.address)
    }
    points, boxes = tree.cover(
        tree.points.select("lat", "lon", *aliases).withColumnsRenamed(aliases)
    )

    contributions = _compute_point_contributions(points)
    if boxes is not None:
        contributions = contributions.unionByName(
            _compute_box_contributions(tree, boxes)
        )
    # Every bitmap contains word 0, so take counts from that word only.
    counts = (
        contributions.groupBy(F.col("own_place").alias("place"), "word")
        .agg(
            F.sum("n").alias("n"),
            F.sum("rivals").alias("rivals"),
            F.bit_or("bits").alias("bits"),
        )
        .groupBy("place")
        .agg(
            F.sum(F.when(F.col("word") == 0, F.col("n"))).alias("n_neighbours"),
            F.sum(F.bit_count("bits")).alias("n_kinds"),
            F.sum(F.when(F.col("word") == 0, F.col("rivals"))).alias("n_competitors"),
        )
    )
    venue_metrics = lookup(
        venues, places.drop("n").join(counts, "place"), place_keys, "left"
    )
    return with_competitor_pct(venue_metrics).select("poi_id", *METRIC_COLUMNS)


def _build_label_bitmaps(places: DataFrame) -> DataFrame:
    """Build a sparse ``bitmap`` per category set: word 0 plus any other non-zero 64-bit words.

    Frequent labels get the lowest bit positions, so most sets need only one or two words.
    """
    set_labels = places.select("categories").distinct()
    set_labels = set_labels.withColumn("label", F.explode_outer("categories"))
    label_rarity = (
        set_labels.dropna().groupBy("label").agg((-F.count("*")).alias("rarity"))
    )
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (F.col("position") % 64).cast("int")
    )
    label_masks = with_row_index(label_rarity, ["rarity", "label"]).select(
        "label", F.floor(F.col("position") / 64).alias("word"), bit_mask.alias("bits")
    )
    empty_word = F.struct(F.lit(0).alias("word"), F.lit(0).alias("bits"))
    return (
        lookup(set_labels, label_masks, ["label"], "left")
        .fillna(0)
        .select("categories", F.inline(F.array(F.struct("word", "bits"), empty_word)))
        .groupBy("categories", "word")
        .agg(F.bit_or("bits").alias("bits"))
        .groupBy("categories")
        .agg(F.collect_list(F.struct("word", "bits")).alias("bitmap"))
    )


def _compute_point_contributions(points: DataFrame) -> DataFrame:
    """Compute each place's contribution to a neighbourhood, excluding the venue itself."""
    n_neighbours = F.col("n") - (F.col("place") == F.col("own_place")).cast("long")
    n_competitors = F.when(
        F.arrays_overlap("categories", "own_categories"), n_neighbours
    )
    return (
        points.filter(n_neighbours > 0)
        .select(
            "own_place",
            n_neighbours.alias("n"),
            n_competitors.alias("rivals"),
            "bitmap",
        )
        .select("own_place", "n", "rivals", F.inline("bitmap"))
    )


def _compute_box_contributions(tree: PointTree, boxes: DataFrame) -> DataFrame:
    """Compute each fully covered box's neighbourhood contribution, excluding the venue itself."""
    box_keys = tree.address
    box_counts = materialize(
        tree.contents()
        .groupBy(*box_keys, "categories", "bitmap")
        .agg(F.sum("n").alias("n"))
    )
    contains_venue = (F.col("own_cell") == F.col("cell")) & F.col(
        "own_path"
    ).startswith(F.col("path"))
    own_bits = F.when(contains_venue, F.map_from_entries("own_bitmap")[F.col("word")])
    exclusive_bits = F.coalesce(own_bits, F.lit(0)).bitwiseAND(F.col("carried_once"))
    n_other_venues = F.col("n") - contains_venue.cast("long")
    neighbours = lookup(
        boxes, _build_box_bitmaps(box_counts, box_keys), box_keys
    ).select(
        "own_place",
        n_other_venues.alias("n"),
        "word",
        F.col("bits").bitwiseXOR(exclusive_bits).alias("bits"),
    )

    queries = boxes.withColumn("categories", F.col("own_categories"))
    join_keys = [*box_keys, "categories"]
    category_sets = materialize(
        queries.select(join_keys).union(box_counts.select(join_keys)).distinct()
    )
    overlap_counts = OverlapSums(category_sets, "categories", box_keys).of(
        box_counts, lambda *_: 1, n=F.col("n")
    )
    competitors = lookup(
        queries, overlap_counts.withColumn("n", F.col("n").cast("long")), join_keys
    ).select("own_place", F.lit(0).alias("word"), n_other_venues.alias("rivals"))
    return neighbours.unionByName(competitors, allowMissingColumns=True)


def _build_box_bitmaps(box_counts: DataFrame, box_keys: list[str]) -> DataFrame:
    """Aggregate label bitmaps by box and word.

    ``bits`` is their union, ``carried_once`` holds the bits set by exactly one venue, and ``n``
    is the number of venues whose bitmap contains the word.
    """
    one = F.lit(1).cast("long")
    masked_bits = F.transform(
        F.sequence(F.lit(0), F.lit(63)),
        lambda shift: F.col("bits").bitwiseAND(
            F.call_function("shiftleft", one, shift)
        ),
    )
    set_bits = F.filter(masked_bits, lambda bit: bit != 0)
    return (
        box_counts.select(*box_keys, "n", F.inline("bitmap"))
        .withColumn("bit", F.explode(F.array_append(set_bits, 0)))
        .groupBy(*box_keys, "word", "bit")
        .agg(F.sum("n").alias("n"))
        .groupBy(*box_keys, "word")
        .agg(
            F.max("n").alias("n"),
            F.bit_or("bit").alias("bits"),
            F.bit_or(F.when(F.col("n") == 1, F.col("bit")).otherwise(0)).alias(
                "carried_once"
            ),
        )
    )


def rank_interesting_venues(
    venues: DataFrame,
    stay_points: DataFrame,
    min_rating: float,
    k: int,
    radius_m: float = RADIUS_M,
) -> DataFrame:
    """Return the top ``k`` venues per one-degree cell, ranked by nearby stay point support.

    Only venues rated above ``min_rating`` are considered.
    """
    location_totals = stay_points.groupBy("lat", "lon").agg(
        F.count("*").alias("n_stay_points"), F.sum("support").alias("total_support")
    )
    eligible_venues = venues.filter(
        has_valid_coordinates() & (F.col("rating") > min_rating)
    )
    nearby_totals = PointTree(location_totals, radius_m).totals(
        eligible_venues.select("lat", "lon").distinct(),
        ["n_stay_points", "total_support"],
    )
    cell_columns = degree_cell()
    candidates = lookup(eligible_venues, nearby_totals, ["lat", "lon"]).withColumns(
        cell_columns
    )
    top_venues = top_k(
        candidates,
        list(cell_columns),
        [F.desc("total_support"), F.desc("rating"), "poi_id"],
        k,
    )
    return top_venues.select(
        "poi_id", *cell_columns, "rank", "rating", "n_stay_points", "total_support"
    )


def compute_venue_footfall(
    visits: DataFrame, venues: DataFrame, radius_m: float = RADIUS_M
) -> DataFrame:
    """Aggregate visits, distinct users and dwell time by the nearest venue within the radius."""
    visit_totals = materialize(
        visits.groupBy("lat", "lon", "user_id").agg(
            F.count("*").alias("n_visits"),
            F.sum(dwell_seconds()).alias("dwell_seconds"),
        )
    )
    venue_locations = (
        venues.filter(has_valid_coordinates())
        .groupBy("lat", "lon")
        .agg(F.min("poi_id").alias("poi_id"))
    )
    nearest = PointTree(venue_locations, radius_m).nearest(
        visit_totals.select("lat", "lon").distinct(), ["poi_id"]
    )
    return (
        lookup(visit_totals, nearest.drop("distance_m"), ["lat", "lon"])
        .groupBy("poi_id")
        .agg(
            F.sum("n_visits").alias("n_visits"),
            F.count_distinct("user_id").alias("n_users"),
            F.sum("dwell_seconds").alias("dwell_seconds"),
        )
    )
