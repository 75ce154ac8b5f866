"""Queries that build POI tables from the provider, review and open map dumps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from poiscape.functions.geo import Box, in_box
from poiscape.jobs import places
from poiscape.operators import neighbourhoods, pois
from poiscape.operators.skew import repartition_if_small
from poiscape.operators.triples import merge_reviews
from poiscape.sources.ntriples import parse_dump
from poiscape.sources.tables import LINES_SCHEMA
from poiscape.sources.text_files import unpack_lines
from poiscape.workspace import materialize, make_scratch_path

# Bounding box used by the single-city queries.
CITY_BBOX = Box(west=16.192851, east=16.593533, south=48.104194, north=48.316388)


def poi_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one coordinate pair for each POI with a valid geometry."""
    poi_lines = spark.read.schema(LINES_SCHEMA).parquet(f"{data_dir}/poi_lines.parquet")
    graph = parse_dump(repartition_if_small(poi_lines))
    return pois.get_poi_coordinates(pois.extract_poi_facts(graph, kinds=("location",)))


def pois_in_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the POIs within the city's bounding box."""
    return poi_coordinates(spark, data_dir).filter(in_box(CITY_BBOX))


def category_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the links from POIs to category terms."""
    poi_lines = spark.read.schema(LINES_SCHEMA).parquet(f"{data_dir}/poi_lines.parquet")
    graph = parse_dump(repartition_if_small(poi_lines))
    return pois.get_category_links(pois.extract_poi_facts(graph, kinds=("link",)))


def term_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels of each category term."""
    poi_lines = spark.read.schema(LINES_SCHEMA).parquet(f"{data_dir}/poi_lines.parquet")
    graph = parse_dump(repartition_if_small(poi_lines))
    return pois.get_term_labels(pois.extract_poi_facts(graph, kinds=("term_label",)))


def poi_term_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category term ids of each POI that has coordinates."""
    poi_lines = spark.read.schema(LINES_SCHEMA).parquet(f"{data_dir}/poi_lines.parquet")
    graph = parse_dump(repartition_if_small(poi_lines))
    return pois.get_poi_term_ids(
        pois.extract_poi_facts(graph, kinds=("location", "link"))
    )


def build_pois(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build POIs with coordinates and category labels, using only the provider dump."""
    poi_lines = spark.read.schema(LINES_SCHEMA).parquet(f"{data_dir}/poi_lines.parquet")
    graph = parse_dump(repartition_if_small(poi_lines))
    facts = materialize(pois.extract_poi_facts(graph, kinds=pois.PROVIDER_KINDS))
    return pois.build_pois(facts)


def poi_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the review categories and maximum rating of each reviewed POI."""
    poi_lines = spark.read.schema(LINES_SCHEMA).parquet(f"{data_dir}/poi_lines.parquet")
    review_lines = spark.read.schema(LINES_SCHEMA).parquet(
        f"{data_dir}/review_lines.parquet"
    )
    graph = merge_reviews(
        parse_dump(repartition_if_small(poi_lines)),
        parse_dump(repartition_if_small(review_lines)),
    )
    return pois.get_complete_reviews(
        pois.extract_poi_facts(graph, kinds=pois.REVIEW_KINDS)
    )


def enrich_pois(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the review-enriched POI table used as clustering input."""
    poi_lines = spark.read.schema(LINES_SCHEMA).parquet(f"{data_dir}/poi_lines.parquet")
    review_lines = spark.read.schema(LINES_SCHEMA).parquet(
        f"{data_dir}/review_lines.parquet"
    )
    graph = merge_reviews(
        parse_dump(repartition_if_small(poi_lines)),
        parse_dump(repartition_if_small(review_lines)),
    )
    facts = materialize(pois.extract_poi_facts(graph, kinds=pois.KINDS))
    return pois.build_reviewed_pois(facts)


def poi_build_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why each source POI is included in or excluded from the review-enriched table."""
    poi_lines = spark.read.schema(LINES_SCHEMA).parquet(f"{data_dir}/poi_lines.parquet")
    review_lines = spark.read.schema(LINES_SCHEMA).parquet(
        f"{data_dir}/review_lines.parquet"
    )
    graph = merge_reviews(
        parse_dump(repartition_if_small(poi_lines)),
        parse_dump(repartition_if_small(review_lines)),
    )
    facts = materialize(pois.extract_poi_facts(graph, kinds=pois.KINDS))
    return pois.audit_pois(facts)


def dataset_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the record counts used to reconcile a data load."""
    poi_lines = spark.read.schema(LINES_SCHEMA).parquet(f"{data_dir}/poi_lines.parquet")
    review_lines = spark.read.schema(LINES_SCHEMA).parquet(
        f"{data_dir}/review_lines.parquet"
    )
    graph = merge_reviews(
        parse_dump(repartition_if_small(poi_lines)),
        parse_dump(repartition_if_small(review_lines)),
    )
    return pois.compute_dataset_counts(graph)


def node_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return map node coordinates, including nodes without an amenity."""
    map_lines = spark.read.schema(LINES_SCHEMA).parquet(f"{data_dir}/map_lines.parquet")
    facts = neighbourhoods.extract_node_facts(
        parse_dump(repartition_if_small(map_lines))
    )
    return neighbourhoods.get_node_coordinates(facts)


def node_amenities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return map node amenities, including nodes without coordinates."""
    map_lines = spark.read.schema(LINES_SCHEMA).parquet(f"{data_dir}/map_lines.parquet")
    facts = neighbourhoods.extract_node_facts(
        parse_dump(repartition_if_small(map_lines))
    )
    return neighbourhoods.get_node_amenities(facts)


def build_map_pois(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build POIs from map nodes that have both coordinates and an amenity."""
    map_lines = spark.read.schema(LINES_SCHEMA).parquet(f"{data_dir}/map_lines.parquet")
    return neighbourhoods.build_map_pois(parse_dump(repartition_if_small(map_lines)))


def link_pois_to_map(
    spark: SparkSession, data_dir: str, *, output_path: str | None = None
) -> DataFrame:
    """Write RDF links for same-category POIs and map nodes that are mutual nearest neighbours."""
    poi_lines = spark.read.schema(LINES_SCHEMA).parquet(f"{data_dir}/poi_lines.parquet")
    map_lines = spark.read.schema(LINES_SCHEMA).parquet(f"{data_dir}/map_lines.parquet")
    pois_path = unpack_lines(poi_lines)
    map_path = unpack_lines(map_lines)
    output_path = output_path or make_scratch_path(spark, "links")
    return places.link_pois_to_map(spark, pois_path, map_path, output_path)
