"""Link a provider's POIs to the open map nodes that likely describe the same place.

A POI and a node are *candidates* if they are within the link radius and share a ``kind``: a POI
label matches a node amenity, ignoring ASCII case and treating underscores as spaces. Only mutual
nearest neighbours are linked, so each POI and each node has at most one link.

Each side queries a spatial tree of the other side's distinct locations per kind, which avoids
enumerating all candidate pairs in dense areas.
"""

from __future__ import annotations

from functools import partial
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from poiscape.functions.categories import collect_labels
from poiscape.operators.point_tree import PointTree
from poiscape.operators.skew import tiled_join
from poiscape.vocabulary import DEFAULT_VOCABULARY, Vocabulary
from poiscape.workspace import as_table, run_concurrently

LINK_RADIUS_M = 100.0
SAME_AS = "http://www.w3.org/2002/07/owl#sameAs"

# Distances within this tolerance of the minimum are tied. Ties are broken by the smallest id.
_TIE_TOLERANCE_M = 1e-6
_LOCATION_KEY = ["kind", "lat", "lon"]


def build_map_nodes(facts: DataFrame) -> DataFrame:
    """Build POIs from located nodes, using the minimum position and amenities as ``categories``."""
    nodes = facts.groupBy("poi_id").agg(
        F.min("point").alias("point"),
        collect_labels(F.col("amenity")).alias("categories"),
    )
    return nodes.filter(F.col("point").isNotNull()).select(
        "poi_id", "point.*", "categories"
    )


def link_nearest(
    pois: DataFrame, nodes: DataFrame, radius_m: float = LINK_RADIUS_M
) -> DataFrame:
    """Return ``poi_id``, ``node_id`` and ``distance_m`` for mutually nearest candidates."""
    pois, nodes = (as_table(_explode_kinds(side)) for side in (pois, nodes))
    searches = (
        partial(_find_nearest, *sides, radius_m)
        for sides in ((pois, nodes), (nodes, pois))
    )
    poi_to_node, node_to_poi = run_concurrently(pois.sparkSession, *searches)
    return poi_to_node.toDF("poi_id", "node_id", "distance_m").join(
        node_to_poi.toDF("node_id", "poi_id", "distance_m"),
        ["poi_id", "node_id"],
        "left_semi",
    )


def _explode_kinds(pois: DataFrame) -> DataFrame:
    kinds = F.transform(
        "categories",
        lambda label: F.translate(label, ascii_uppercase + "_", ascii_lowercase + " "),
    )
    kind = F.explode(F.array_except(kinds, F.lit([""]))).alias("kind")
    return pois.select("poi_id", "lat", "lon", kind)


def _find_nearest(asking: DataFrame, others: DataFrame, radius_m: float) -> DataFrame:
    """Return the nearest ``other`` and its ``distance_m`` for each ``poi_id`` with a candidate."""
    locations = others.groupBy(_LOCATION_KEY).agg(F.min("poi_id").alias("other"))
    candidates = PointTree(locations, radius_m, on=["kind"]).contenders(
        asking.select(_LOCATION_KEY).distinct()
    )
    per_location = as_table(
        _filter_nearest_ties(
            candidates.select(*_LOCATION_KEY, "other", "distance_m"), _LOCATION_KEY
        )
    )
    nearest = _filter_nearest_ties(
        tiled_join(asking, per_location, _LOCATION_KEY), ["poi_id"]
    )
    return nearest.groupBy("poi_id").agg(
        F.min("other"), F.min_by("distance_m", "other")
    )


def _filter_nearest_ties(candidates: DataFrame, partition_cols: list[str]) -> DataFrame:
    min_distance = F.min("distance_m").over(Window.partitionBy(*partition_cols))
    flagged = candidates.withColumn(
        "is_tied", F.col("distance_m") <= min_distance + _TIE_TOLERANCE_M
    )
    return flagged.filter(F.col("is_tied")).drop("is_tied")


def links_to_triples(
    links: DataFrame,
    predicate: str = SAME_AS,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Convert each link to an RDF triple with the POI as subject and the node as object."""
    poi_id, node_id = (F.col(name).cast("string") for name in ("poi_id", "node_id"))
    return links.select(
        F.concat(F.lit(vocabulary.poi_prefix), poi_id).alias("subject"),
        F.lit(predicate).alias("predicate"),
        F.concat(F.lit(vocabulary.node_prefix), node_id).alias("object"),
        F.lit("iri").alias("object_kind"),
        F.lit(None).cast("string").alias("datatype"),
        F.lit(None).cast("string").alias("lang"),
    )
