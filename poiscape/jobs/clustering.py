"""Jobs that cluster POIs by their categories, and convert and align the results."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poiscape.jobs.graphs import read_pois
from poiscape.operators import metrics
from poiscape.operators.clusters import (
    attach_clusters,
    rank_clusters_by_size,
    match_clusters,
)
from poiscape.operators.encoders import multi_hot
from poiscape.operators.kmeans import CLUSTERS, MAX_ITERATIONS, kmeans
from poiscape.operators.label_vectors import LabelVectors, TrainingConfig
from poiscape.operators.mds import DIMENSIONS, encode_mds
from poiscape.operators.pois import clean_venues
from poiscape.operators.power_iteration import compute_category_scores, cluster_scores
from poiscape.operators.similarity import build_category_sets
from poiscape.operators.skew import skew_aware_join
from poiscape.operators.triples import clusters_to_triples
from poiscape.sources.cluster_json import read_entries, write_documents, write_export
from poiscape.sources.csv_files import (
    read_documents_csv,
    write_documents_csv,
    write_scores_csv,
)
from poiscape.sources.ntriples import write_ntriples
from poiscape.sources.tables import VENUE_CLUSTERS_SCHEMA, VENUES_SCHEMA
from poiscape.vocabulary import DEFAULT_VOCABULARY, Vocabulary
from poiscape.workspace import as_table, materialize, run_concurrently

# Algorithm names used in all outputs. Downstream consumers depend on this exact spelling.
MULTI_HOT = "OntHot KM"
WORD2VEC = "Word2Vec KM"
PIC = "PIC"
MDS = "MDS KM"

SCORES = ("purity", "nmi", "rand_index", "f_score")


@dataclass(frozen=True)
class AlgorithmParams:
    """Number of clusters and maximum iterations for one algorithm."""

    clusters: int = CLUSTERS
    iterations: int = MAX_ITERATIONS


@dataclass(frozen=True)
class ClusteringSettings:
    """Settings for the four clustering algorithms."""

    multi_hot: AlgorithmParams = AlgorithmParams()
    word2vec: AlgorithmParams = AlgorithmParams()
    pic: AlgorithmParams = AlgorithmParams()
    mds: AlgorithmParams = AlgorithmParams()
    mds_dimensions: int = DIMENSIONS
    mds_add_constant: bool = True
    training: TrainingConfig = TrainingConfig()


DEFAULT_SETTINGS = ClusteringSettings()


def run_clustering_algorithms(
    pois: DataFrame, settings: ClusteringSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row per category set and ``run_name``, with its count ``n`` and ``cluster_id``."""
    category_sets = build_category_sets(pois)

    def run_kmeans(points: DataFrame, params: AlgorithmParams) -> DataFrame:
        return kmeans(points, params.clusters, params.iterations)

    algorithms: dict[str, Callable[[], DataFrame]] = {
        MULTI_HOT: lambda: run_kmeans(multi_hot(category_sets), settings.multi_hot),
        WORD2VEC: lambda: run_kmeans(
            LabelVectors(category_sets, settings.training).encode(category_sets),
            settings.word2vec,
        ),
        PIC: lambda: cluster_scores(
            compute_category_scores(category_sets, settings.pic.iterations),
            settings.pic.clusters,
        ),
        MDS: lambda: run_kmeans(
            encode_mds(
                category_sets,
                settings.mds_dimensions,
                add_constant=settings.mds_add_constant,
            ),
            settings.mds,
        ),
    }
    results = run_concurrently(pois.sparkSession, *algorithms.values())
    runs = [
        clustered.select(F.lit(name).alias("run_name"), "cluster_id", "categories", "n")
        for name, clustered in zip(algorithms, results, strict=True)
    ]
    return as_table(reduce(DataFrame.union, runs))


def compare_clusterings(
    spark: SparkSession,
    pois_path: str,
    reviews_path: str | None,
    output_path: str,
    *,
    settings: ClusteringSettings = DEFAULT_SETTINGS,
    single_documents: bool = False,
    strict: bool = False,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Build POIs from RDF, cluster them with four algorithms, then score and export each result.

    If ``reviews_path`` is None, reviews are assumed to be merged into the POI dump already. Writes
    to ``output_path``: ``clusters`` (a JSON export, or one document per algorithm with
    ``single_documents``), ``triples`` (the multi-hot clustering as N-Triples) and ``scores`` (one
    CSV row per algorithm).
    Returns one row per POI and ``algorithm``, with its ``cluster_id`` and that algorithm's scores.
    """
    pois = read_pois(spark, pois_path, reviews_path, strict, vocabulary)
    clustered_sets = run_clustering_algorithms(pois, settings)
    members = skew_aware_join(pois, clustered_sets.drop("n"), ["categories"])
    contingency_table = metrics.build_contingency_table(
        clustered_sets, weight=F.col("n")
    )
    scores = materialize(
        metrics.compute_scores(contingency_table).select("run_name", *SCORES)
    )

    def write_json() -> None:
        path = f"{output_path}/clusters"
        if single_documents:
            write_documents(members, path)
        else:
            write_export(
                members, path, rank_clusters_by_size(clustered_sets, F.col("n"))
            )

    cluster_triples = clusters_to_triples(
        members.filter(F.col("run_name") == MULTI_HOT), vocabulary
    )
    run_concurrently(
        spark,
        write_json,
        lambda: write_ntriples(
            cluster_triples, f"{output_path}/triples", partition_by=["cluster_id"]
        ),
        lambda: write_scores_csv(scores, f"{output_path}/scores"),
    )
    # Safe to broadcast: scores has only one row per algorithm.
    return members.join(F.broadcast(scores), "run_name").select(
        F.col("run_name").alias("algorithm"),
        "poi_id",
        "categories",
        "cluster_id",
        *SCORES,
    )


def cluster_json_to_csv(
    spark: SparkSession, clusters_path: str, output_path: str, *, cluster_pos: int = 0
) -> DataFrame:
    """Convert one cluster from each readable document and each exported run to CSV.

    Defaults to the first cluster, which is the smallest in a well-formed document. Output files are
    named after their document. Returns the written rows with their source ``document``.
    """
    entries = read_entries(spark, clusters_path).filter(
        F.col("cluster_pos") == cluster_pos
    )
    write_documents_csv(entries, output_path)
    return read_documents_csv(spark, output_path)


def align_clusters(
    spark: SparkSession,
    clusters_path: str,
    venues_path: str,
    assignments_path: str,
    *,
    run: str,
) -> DataFrame:
    """Match each stored cluster to the most similar cluster in a catalogue-wide ``run``.

    Per-district clusterings assign arbitrary cluster ids; aligning them makes the results
    comparable. Returns ``document``, ``cluster_pos`` and ``n_entries``, with the run's
    ``cluster_id`` and the ``similarity``. Unreadable documents and empty clusters are skipped.
    """
    venues = clean_venues(spark.read.schema(VENUES_SCHEMA).parquet(venues_path))
    assignments = spark.read.schema(VENUE_CLUSTERS_SCHEMA).parquet(assignments_path)
    members = attach_clusters(assignments.filter(F.col("run_name") == run), venues)
    return match_clusters(
        read_entries(spark, clusters_path), ["document", "cluster_pos"], members
    )
