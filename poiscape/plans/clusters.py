"""Queries that describe, extend, validate and export stored clustering runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poiscape.jobs import clustering as jobs
from poiscape.operators import clusters, triples
from poiscape.operators.clusters import (
    explode_document_entries,
    compute_silhouettes,
    validate_documents,
)
from poiscape.operators.pois import clean_venues
from poiscape.operators.skew import repartition_if_small
from poiscape.sources import csv_files
from poiscape.sources.cluster_json import parse_documents, read_export, write_export
from poiscape.sources.ntriples import write_ntriples
from poiscape.sources.tables import (
    CLUSTER_DOCS_SCHEMA,
    VENUE_CLUSTERS_SCHEMA,
    VENUES_SCHEMA,
)
from poiscape.sources.text_files import extract_doc_id, unpack_documents
from poiscape.workspace import materialize, make_scratch_path

# Run names of the stored clusterings by business sector and by location.
SECTOR_RUN = "sector"
LOCAL_RUN = "trade_area"

N_PROFILE_LABELS = 5


def attach_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each run's cluster assignments to the full venue rows."""
    venue_clusters = spark.read.schema(VENUE_CLUSTERS_SCHEMA).parquet(
        f"{data_dir}/venue_clusters.parquet"
    )
    raw_venues = spark.read.schema(VENUES_SCHEMA).parquet(f"{data_dir}/venues.parquet")
    return clusters.attach_clusters(venue_clusters, clean_venues(raw_venues))


def cluster_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the venue ids in each trade area."""
    venue_clusters = spark.read.schema(VENUE_CLUSTERS_SCHEMA).parquet(
        f"{data_dir}/venue_clusters.parquet"
    )
    raw_venues = spark.read.schema(VENUES_SCHEMA).parquet(f"{data_dir}/venues.parquet")
    trade_areas = venue_clusters.filter(F.col("run_name") == LOCAL_RUN)
    members = clusters.attach_clusters(trade_areas, clean_venues(raw_venues))
    return clusters.collect_cluster_members(members)


def clusters_by_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each run's clusters by ascending size."""
    venue_clusters = spark.read.schema(VENUE_CLUSTERS_SCHEMA).parquet(
        f"{data_dir}/venue_clusters.parquet"
    )
    raw_venues = spark.read.schema(VENUES_SCHEMA).parquet(f"{data_dir}/venues.parquet")
    members = clusters.attach_clusters(venue_clusters, clean_venues(raw_venues))
    return clusters.rank_clusters_by_size(members)


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent category labels in each cluster."""
    venue_clusters = spark.read.schema(VENUE_CLUSTERS_SCHEMA).parquet(
        f"{data_dir}/venue_clusters.parquet"
    )
    raw_venues = spark.read.schema(VENUES_SCHEMA).parquet(f"{data_dir}/venues.parquet")
    members = clusters.attach_clusters(venue_clusters, clean_venues(raw_venues))
    return clusters.build_cluster_profiles(members, N_PROFILE_LABELS)


def assign_new_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each venue without a sector to the nearest sector."""
    venue_clusters = spark.read.schema(VENUE_CLUSTERS_SCHEMA).parquet(
        f"{data_dir}/venue_clusters.parquet"
    )
    raw_venues = spark.read.schema(VENUES_SCHEMA).parquet(f"{data_dir}/venues.parquet")
    venues = clean_venues(raw_venues)
    members = clusters.attach_clusters(
        venue_clusters.filter(F.col("run_name") == SECTOR_RUN), venues
    )
    return clusters.assign_new_pois(venues, members)


def venue_silhouettes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each venue's silhouette score in its sector and find the nearest other sector."""
    venue_clusters = spark.read.schema(VENUE_CLUSTERS_SCHEMA).parquet(
        f"{data_dir}/venue_clusters.parquet"
    )
    raw_venues = spark.read.schema(VENUES_SCHEMA).parquet(f"{data_dir}/venues.parquet")
    sectors = venue_clusters.filter(F.col("run_name") == SECTOR_RUN)
    members = clusters.attach_clusters(sectors, clean_venues(raw_venues))
    return compute_silhouettes(members).select(
        "poi_id", "cluster_id", "nearest_cluster_id", "silhouette"
    )


def read_cluster_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the stored cluster documents into one row per POI entry."""
    cluster_docs = spark.read.schema(CLUSTER_DOCS_SCHEMA).parquet(
        f"{data_dir}/cluster_docs.parquet"
    )
    return explode_document_entries(
        parse_documents(repartition_if_small(cluster_docs)), "doc_id"
    )


def validate_cluster_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each stored cluster document is parseable and internally consistent."""
    cluster_docs = spark.read.schema(CLUSTER_DOCS_SCHEMA).parquet(
        f"{data_dir}/cluster_docs.parquet"
    )
    return validate_documents(
        parse_documents(repartition_if_small(cluster_docs)), "doc_id"
    )


def cluster_json_to_csv(
    spark: SparkSession, data_dir: str, *, output_path: str | None = None
) -> DataFrame:
    """Convert each document's first cluster from JSON files to CSV, and return the written rows."""
    cluster_docs = spark.read.schema(CLUSTER_DOCS_SCHEMA).parquet(
        f"{data_dir}/cluster_docs.parquet"
    )
    output_path = output_path or make_scratch_path(spark, "csv")
    csv_rows = jobs.cluster_json_to_csv(
        spark, unpack_documents(cluster_docs), output_path
    )
    return csv_rows.select(extract_doc_id(F.col("document")).alias("doc_id"), "*").drop(
        "document"
    )


def write_clusters_json(
    spark: SparkSession, data_dir: str, *, output_path: str | None = None
) -> DataFrame:
    """Export every run as JSON, then read back and return the output."""
    venue_clusters = spark.read.schema(VENUE_CLUSTERS_SCHEMA).parquet(
        f"{data_dir}/venue_clusters.parquet"
    )
    raw_venues = spark.read.schema(VENUES_SCHEMA).parquet(f"{data_dir}/venues.parquet")
    members = clusters.attach_clusters(venue_clusters, clean_venues(raw_venues))
    output_path = output_path or make_scratch_path(spark, "json")
    write_export(members, output_path)
    return read_export(spark, output_path)


def write_clusters_csv(
    spark: SparkSession, data_dir: str, *, output_path: str | None = None
) -> DataFrame:
    """Export each sector's venues as CSV, then read back and return the output."""
    venue_clusters = spark.read.schema(VENUE_CLUSTERS_SCHEMA).parquet(
        f"{data_dir}/venue_clusters.parquet"
    )
    raw_venues = spark.read.schema(VENUES_SCHEMA).parquet(f"{data_dir}/venues.parquet")
    sectors = venue_clusters.filter(F.col("run_name") == SECTOR_RUN)
    members = clusters.attach_clusters(sectors, clean_venues(raw_venues))
    output_path = output_path or make_scratch_path(spark, "csv")
    csv_files.write_clusters_csv(members, output_path)
    csv_rows = csv_files.read_clusters_csv(spark, output_path)
    return csv_rows.select(
        "poi_id", "cluster_id", "latitude", "longitude", "categories"
    )


def clusters_to_triples(
    spark: SparkSession, data_dir: str, *, output_path: str | None = None
) -> DataFrame:
    """Write the sectors as N-Triples partitioned by ``cluster_id``, and return the triples."""
    venue_clusters = spark.read.schema(VENUE_CLUSTERS_SCHEMA).parquet(
        f"{data_dir}/venue_clusters.parquet"
    )
    raw_venues = spark.read.schema(VENUES_SCHEMA).parquet(f"{data_dir}/venues.parquet")
    sectors = venue_clusters.filter(F.col("run_name") == SECTOR_RUN)
    members = clusters.attach_clusters(sectors, clean_venues(raw_venues))
    graph = triples.clusters_to_triples(
        materialize(members.hint("rebalance", "cluster_id"))
    )
    write_ntriples(
        graph, output_path or make_scratch_path(spark, "triples"), ["cluster_id"]
    )
    return graph.select("subject", "predicate", "object", "cluster_id")
