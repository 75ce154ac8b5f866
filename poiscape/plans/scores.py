"""Queries that score stored clusterings against category sets and against each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poiscape.operators import metrics
from poiscape.operators.clusters import attach_clusters, explode_document_entries
from poiscape.operators.pois import clean_venues
from poiscape.operators.skew import repartition_if_small
from poiscape.sources.cluster_json import parse_documents
from poiscape.sources.csv_files import read_scores_csv, write_scores_csv
from poiscape.sources.tables import (
    CLUSTER_DOCS_SCHEMA,
    VENUE_CLUSTERS_SCHEMA,
    VENUES_SCHEMA,
)
from poiscape.workspace import make_scratch_path


def cluster_contingency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each run's contingency table of clusters by category set, with marginal totals."""
    assignments = spark.read.schema(VENUE_CLUSTERS_SCHEMA).parquet(
        f"{data_dir}/venue_clusters.parquet"
    )
    raw_venues = spark.read.schema(VENUES_SCHEMA).parquet(f"{data_dir}/venues.parquet")
    members = attach_clusters(assignments, clean_venues(raw_venues))
    return metrics.with_marginal_totals(metrics.build_contingency_table(members))


def cluster_purity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute purity per run: the fraction of members with their cluster's top category set."""
    assignments = spark.read.schema(VENUE_CLUSTERS_SCHEMA).parquet(
        f"{data_dir}/venue_clusters.parquet"
    )
    raw_venues = spark.read.schema(VENUES_SCHEMA).parquet(f"{data_dir}/venues.parquet")
    members = attach_clusters(assignments, clean_venues(raw_venues))
    scores = metrics.compute_scores(metrics.build_contingency_table(members))
    return scores.select("run_name", "n_pois", "n_clusters", "n_majority", "purity")


def cluster_nmi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's normalized mutual information between clusters and category sets."""
    assignments = spark.read.schema(VENUE_CLUSTERS_SCHEMA).parquet(
        f"{data_dir}/venue_clusters.parquet"
    )
    raw_venues = spark.read.schema(VENUES_SCHEMA).parquet(f"{data_dir}/venues.parquet")
    members = attach_clusters(assignments, clean_venues(raw_venues))
    scores = metrics.compute_scores(metrics.build_contingency_table(members))
    return scores.select(
        "run_name", "cluster_entropy", "label_entropy", "mutual_information", "nmi"
    )


def cluster_pair_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's pair confusion matrix, Rand index, precision, recall and F-score."""
    assignments = spark.read.schema(VENUE_CLUSTERS_SCHEMA).parquet(
        f"{data_dir}/venue_clusters.parquet"
    )
    raw_venues = spark.read.schema(VENUES_SCHEMA).parquet(f"{data_dir}/venues.parquet")
    members = attach_clusters(assignments, clean_venues(raw_venues))
    scores = metrics.compute_scores(metrics.build_contingency_table(members))
    count_cols = [F.col(name).cast("long") for name in ("tp", "fp", "fn", "tn")]
    return scores.select(
        "run_name",
        *count_cols,
        "rand_index",
        "pair_precision",
        "pair_recall",
        "f_score",
    )


def cluster_f_score_majority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's majority-label F-score.

    A pair split across clusters is a false negative only if its shared category set is the
    most common one in at least one of the two clusters.
    """
    assignments = spark.read.schema(VENUE_CLUSTERS_SCHEMA).parquet(
        f"{data_dir}/venue_clusters.parquet"
    )
    raw_venues = spark.read.schema(VENUES_SCHEMA).parquet(f"{data_dir}/venues.parquet")
    members = attach_clusters(assignments, clean_venues(raw_venues))
    scores = metrics.majority_f_score(metrics.build_contingency_table(members))
    count_cols = [F.col(name).cast("long") for name in ("tp", "fp", "fn")]
    return scores.select("run_name", *count_cols, "f_score")


def write_metrics_csv(
    spark: SparkSession, data_dir: str, *, output_path: str | None = None
) -> DataFrame:
    """Write the scores of all runs to CSV, and return the rows read back from the output."""
    assignments = spark.read.schema(VENUE_CLUSTERS_SCHEMA).parquet(
        f"{data_dir}/venue_clusters.parquet"
    )
    raw_venues = spark.read.schema(VENUES_SCHEMA).parquet(f"{data_dir}/venues.parquet")
    members = attach_clusters(assignments, clean_venues(raw_venues))
    scores = metrics.compute_scores(metrics.build_contingency_table(members))
    output_path = output_path or make_scratch_path(spark, "scores")
    write_scores_csv(scores, output_path)
    return read_scores_csv(spark, output_path)


def score_cluster_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute clustering scores for each stored cluster document."""
    cluster_docs = spark.read.schema(CLUSTER_DOCS_SCHEMA).parquet(
        f"{data_dir}/cluster_docs.parquet"
    )
    entries = explode_document_entries(
        parse_documents(repartition_if_small(cluster_docs)), "doc_id"
    )
    members = entries.withColumn("cluster_id", F.col("cluster_pos"))
    scores = metrics.compute_scores(
        metrics.build_contingency_table(members, ["doc_id"]), ["doc_id"]
    )
    return scores.select(
        "doc_id", "n_pois", "n_clusters", "purity", "nmi", "rand_index", "f_score"
    )


def run_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Rand index and NMI for each pair of runs over their shared venues."""
    assignments = spark.read.schema(VENUE_CLUSTERS_SCHEMA).parquet(
        f"{data_dir}/venue_clusters.parquet"
    )
    raw_venues = spark.read.schema(VENUES_SCHEMA).parquet(f"{data_dir}/venues.parquet")
    members = attach_clusters(assignments, clean_venues(raw_venues))
    return metrics.compute_run_agreement(members).select(
        "run_a", "run_b", "n_pois", "rand_index", "nmi"
    )
