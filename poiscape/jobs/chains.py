"""Chained jobs that cluster a POI dump, export the clusters and feed the export to a downstream job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poiscape.jobs.clustering import MDS, PIC, cluster_json_to_csv
from poiscape.jobs.graphs import read_pois
from poiscape.jobs.mobility import recommend_sites
from poiscape.operators.clusters import rank_clusters_by_size
from poiscape.operators.kmeans import CLUSTERS, MAX_ITERATIONS, kmeans
from poiscape.operators.mds import encode_mds, xy_columns
from poiscape.operators.power_iteration import compute_category_scores, cluster_scores
from poiscape.operators.similarity import build_category_sets
from poiscape.sources.cluster_json import read_export, write_export
from poiscape.vocabulary import DEFAULT_VOCABULARY, Vocabulary
from poiscape.workspace import as_table


def cluster_dumps_to_csv(
    spark: SparkSession,
    pois_path: str,
    reviews_path: str,
    output_path: str,
    *,
    n_clusters: int = CLUSTERS,
    iterations: int = MAX_ITERATIONS,
    strict: bool = False,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Cluster POIs by power iteration, export to ``clusters`` and write the smallest one to ``csv``.

    Returns each POI with its exported cluster assignment. POIs in the first (smallest) cluster also
    have ``latitude``, ``longitude`` and ``categories`` read back from the CSV.
    """
    pois = read_pois(spark, pois_path, reviews_path, strict, vocabulary)
    clustered = cluster_scores(
        compute_category_scores(build_category_sets(pois), iterations), n_clusters
    )
    export_path = f"{output_path}/clusters"
    _export_cluster_members(
        pois, clustered.select("categories", "n", "cluster_id"), PIC, export_path
    )
    csv_df = cluster_json_to_csv(spark, export_path, f"{output_path}/csv").drop(
        "document"
    )
    export_df = read_export(spark, export_path)
    assignments = export_df.select(
        "poi_id", F.col("cluster_id").cast("int"), "cluster_pos"
    )
    return assignments.join(csv_df, "poi_id", "left")


def advise_sites_from_dumps(
    spark: SparkSession,
    pois_path: str,
    reviews_path: str,
    visits_path: str,
    output_path: str,
    *,
    category: str,
    n_clusters: int = CLUSTERS,
    strict: bool = False,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
    **limits: float,
) -> DataFrame:
    """Cluster POIs with MDS and k-means, export to ``clusters`` and evaluate stay points as sites.

    ``category`` is a regular expression, and ``limits`` are passed to :func:`recommend_sites`.
    Returns clustered POIs (``section`` is ``poi``) and site evaluations (``section`` is ``site``).
    """
    pois = read_pois(spark, pois_path, reviews_path, strict, vocabulary)
    clustered = kmeans(encode_mds(build_category_sets(pois)), n_clusters)
    clustered = clustered.select("categories", "n", *xy_columns(), "cluster_id")
    export_path = f"{output_path}/clusters"
    members = _export_cluster_members(pois, clustered, MDS, export_path)
    options = {
        "category": category,
        "regex": True,
        "strict": strict,
        "vocabulary": vocabulary,
    }
    evaluations = recommend_sites(spark, visits_path, export_path, **options, **limits)
    assignments = members.select(
        F.lit("poi").alias("section"), "poi_id", "x", "y", "cluster_id"
    )
    sites = evaluations.drop("site_lat", "site_lon").withColumn(
        "section", F.lit("site")
    )
    return assignments.unionByName(sites, allowMissingColumns=True)


def _export_cluster_members(
    pois: DataFrame, clustered_sets: DataFrame, run_name: str, path: str
) -> DataFrame:
    clustered_sets = as_table(clustered_sets.withColumn("run_name", F.lit(run_name)))
    members = pois.join(clustered_sets, "categories")
    write_export(members, path, rank_clusters_by_size(clustered_sets, F.col("n")))
    return members
