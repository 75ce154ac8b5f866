"""Neighbourhood metrics for a location: density, diversity and competition within a radius.

POIs are built from open map data nodes and have a single ``amenity`` instead of a category set.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from poiscape.functions.columns import evaluate_once
from poiscape.functions.geo import distance_m, has_valid_coordinates
from poiscape.functions.literals import equals_ignoring_case, parse_id, parse_point
from poiscape.functions.ntriples import literal_text
from poiscape.operators.point_tree import PointTree
from poiscape.operators.skew import lookup, tiled_join, top_k
from poiscape.vocabulary import DEFAULT_VOCABULARY, Vocabulary
from poiscape.workspace import materialize

RADIUS_M = 200.0
COUNT_COLUMNS = ("n_neighbours", "n_kinds", "n_competitors")
METRIC_COLUMNS = (*COUNT_COLUMNS, "competitor_pct")


def extract_node_facts(
    triples: DataFrame, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Extract ``poi_id`` with either a ``point`` or an ``amenity``, skipping ways and relations."""
    subject = F.col("subject")
    predicate = F.col("predicate")
    node_prefix = vocabulary.node_prefix
    is_amenity = predicate.contains(vocabulary.amenity)
    is_location = equals_ignoring_case(predicate, vocabulary.geometry)
    parsed_values = evaluate_once(
        F.when(is_amenity, parse_id(subject, node_prefix))
        .otherwise(parse_id(subject, node_prefix, vocabulary.node_geometry_suffix))
        .alias("poi_id"),
        F.when(~is_amenity, parse_point(literal_text())).alias("point"),
        F.when(is_amenity, literal_text()).alias("amenity"),
    )
    node_triples = triples.filter(
        subject.startswith(node_prefix) & (is_amenity | is_location)
    )
    return node_triples.select(parsed_values).filter(F.col("poi_id").isNotNull())


def get_node_coordinates(facts: DataFrame) -> DataFrame:
    """Return ``poi_id``, ``lon`` and ``lat`` for each node location triple, keeping duplicates."""
    locations = facts.filter(F.col("point").isNotNull())
    return locations.select("*", "point.*").drop("point", "amenity")


def get_node_amenities(facts: DataFrame) -> DataFrame:
    """Return ``poi_id`` and ``amenity`` for each node amenity triple, keeping duplicates."""
    return facts.filter(F.col("amenity").isNotNull()).drop("point")


def build_map_pois(
    triples: DataFrame, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Join each node's location triples to its amenity triples, returning one row per pair."""
    # A unique row ID lets the tiled join spread even duplicate triples across different tiles.
    facts = extract_node_facts(triples, vocabulary).withColumn(
        "copy", F.monotonically_increasing_id()
    )
    facts = materialize(facts)
    return tiled_join(
        get_node_coordinates(facts), get_node_amenities(facts), ["poi_id"]
    ).drop("copy")


def count_map_pois(
    triples: DataFrame, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Return the distinct rows of :func:`build_map_pois` with their occurrence count as ``n``.

    Duplicates are counted before the join and the counts multiplied, so they cause no join fan-out.
    """
    facts = extract_node_facts(triples, vocabulary)
    facts = materialize(facts.groupBy(facts.columns).count())
    locations = get_node_coordinates(facts).withColumnRenamed("count", "n_locations")
    return tiled_join(locations, get_node_amenities(facts), ["poi_id"]).select(
        "poi_id",
        "lon",
        "lat",
        "amenity",
        (F.col("n_locations") * F.col("count")).alias("n"),
    )


def with_competitor_pct(counts: DataFrame) -> DataFrame:
    """Add ``competitor_pct``, rounded down to an integer, or null if there are no neighbours."""
    competitor_pct = F.floor(
        F.try_divide(100 * F.col("n_competitors"), F.col("n_neighbours"))
    )
    return counts.fillna(0, COUNT_COLUMNS).withColumn("competitor_pct", competitor_pct)


def _amenity_counts(planned_amenity: Column) -> list[Column]:
    """Build the count aggregates. Expects one row per ``amenity`` with neighbour count ``n``."""
    return [
        F.sum("n").alias("n_neighbours"),
        F.count("n").alias("n_kinds"),
        F.sum(F.when(F.col("amenity").contains(planned_amenity), F.col("n"))).alias(
            "n_competitors"
        ),
    ]


def build_site_report(
    map_pois: DataFrame,
    lat: float,
    lon: float,
    amenity: str,
    radius_m: float = RADIUS_M,
) -> DataFrame:
    """Return one row with a site's neighbourhood metrics and the map-wide POI count ``n_pois``.

    ``map_pois`` is the output of :func:`count_map_pois`. A neighbour is a competitor if its amenity
    contains the planned ``amenity`` as a substring.
    """
    is_in_radius = (
        distance_m(F.lit(lat), F.lit(lon), F.col("lat"), F.col("lon")) < radius_m
    )
    amenity_totals = map_pois.groupBy(
        F.when(is_in_radius, F.col("amenity")).alias("amenity")
    ).agg(F.sum("n").alias("n_pois"))
    counts = amenity_totals.withColumn(
        "n", F.when(F.col("amenity").isNotNull(), F.col("n_pois"))
    ).agg(
        F.coalesce(F.sum("n_pois"), F.lit(0)).alias("n_pois"),
        *_amenity_counts(F.lit(amenity)),
    )
    return with_competitor_pct(counts)


class AmenityIndex:
    """Spatial index over map POI counts, built once and reused across site queries."""

    def __init__(self, map_pois: DataFrame, radius_m: float = RADIUS_M) -> None:
        poi_counts = map_pois.groupBy("lat", "lon", "amenity").agg(
            F.sum("n").alias("n")
        )
        self._tree = PointTree(poi_counts, radius_m)

    def report(self, sites: DataFrame) -> DataFrame:
        """Add the neighbourhood metrics of :func:`build_site_report` for each site's ``amenity``.

        Sites without valid coordinates are dropped.
        """
        sites = sites.filter(has_valid_coordinates()).withColumn(
            "planned", F.col("amenity")
        )
        join_keys = ["lat", "lon", "planned"]
        amenity_totals = self._tree.totals(
            sites.select(*join_keys).distinct(), ["n"], by=["amenity"]
        )
        counts = amenity_totals.groupBy(*join_keys).agg(
            *_amenity_counts(F.col("planned"))
        )
        return with_competitor_pct(lookup(sites, counts, join_keys, "left")).drop(
            "planned"
        )


def rank_sites(reports: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` sites per amenity by lowest ``competitor_pct``, then most neighbours."""
    eligible_sites = reports.filter(
        (F.col("n_neighbours") > 0) & F.col("amenity").isNotNull()
    )
    sort_order = [
        "competitor_pct",
        F.desc("n_neighbours"),
        F.desc("n_kinds"),
        "target_id",
    ]
    return top_k(eligible_sites, ["amenity"], sort_order, k)
