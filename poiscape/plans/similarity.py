"""Venue similarity queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from poiscape.operators import similarity
from poiscape.operators.clusters import (
    explode_document_entries,
    deduplicate_document_pois,
)
from poiscape.operators.graphs import build_similarity_edges, threshold_components
from poiscape.operators.neighbourhoods import RADIUS_M
from poiscape.operators.pois import clean_venues
from poiscape.operators.power_iteration import (
    compute_category_scores,
    compute_graph_scores,
)
from poiscape.operators.skew import repartition_if_small
from poiscape.sources.cluster_json import parse_documents
from poiscape.sources.tables import (
    CLUSTER_DOCS_SCHEMA,
    VENUE_PAIRS_SCHEMA,
    VENUES_SCHEMA,
)

MIN_SIMILARITY = 0.5
TOP_K = 5
STRONG_EDGE_THRESHOLD = 0.8


def jaccard_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Jaccard similarity between venues, once per pair of overlapping category sets."""
    raw_venues = spark.read.schema(VENUES_SCHEMA).parquet(f"{data_dir}/venues.parquet")
    category_sets = similarity.build_category_sets(clean_venues(raw_venues))
    return similarity.compute_jaccard_pairs(category_sets)


def approx_similar_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find category set pairs that meet ``MIN_SIMILARITY``, avoiding a costly all-pairs join."""
    raw_venues = spark.read.schema(VENUES_SCHEMA).parquet(f"{data_dir}/venues.parquet")
    category_sets = similarity.build_category_sets(clean_venues(raw_venues))
    return similarity.find_similar_sets(category_sets, MIN_SIMILARITY)


def jaccard_distance_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the full category Jaccard distance matrix for each district's cluster document."""
    cluster_docs = spark.read.schema(CLUSTER_DOCS_SCHEMA).parquet(
        f"{data_dir}/cluster_docs.parquet"
    )
    entries = explode_document_entries(
        parse_documents(repartition_if_small(cluster_docs)), "doc_id"
    )
    return similarity.compute_distance_matrices(
        deduplicate_document_pois(entries, "doc_id"), per=["doc_id"]
    )


def similar_venues_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``TOP_K`` most similar venues for each venue."""
    raw_venues = spark.read.schema(VENUES_SCHEMA).parquet(f"{data_dir}/venues.parquet")
    return similarity.find_most_similar(clean_venues(raw_venues), TOP_K)


def similar_venues_nearby(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find direct competitors: venue pairs within ``RADIUS_M`` that have similar categories."""
    raw_venues = spark.read.schema(VENUES_SCHEMA).parquet(f"{data_dir}/venues.parquet")
    return similarity.find_similar_nearby(
        clean_venues(raw_venues), RADIUS_M, MIN_SIMILARITY
    )


def similarity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of the recommender graph, using only high-similarity edges."""
    pairs = spark.read.schema(VENUE_PAIRS_SCHEMA).parquet(
        f"{data_dir}/venue_pairs.parquet"
    )
    return threshold_components(build_similarity_edges(pairs), STRONG_EDGE_THRESHOLD)


def power_iteration_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a one-dimensional embedding of the recommender graph by power iteration."""
    pairs = spark.read.schema(VENUE_PAIRS_SCHEMA).parquet(
        f"{data_dir}/venue_pairs.parquet"
    )
    return compute_graph_scores(build_similarity_edges(pairs)).select(
        "poi_id", "degree", "score"
    )


def category_power_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each categorized venue's degree (total similarity) and power iteration score."""
    raw_venues = spark.read.schema(VENUES_SCHEMA).parquet(f"{data_dir}/venues.parquet")
    venues = clean_venues(raw_venues).select("poi_id", "categories")
    scores = compute_category_scores(similarity.build_category_sets(venues))
    return similarity.spread_to_pois(venues, scores).select("poi_id", "degree", "score")
