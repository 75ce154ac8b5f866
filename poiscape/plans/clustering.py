"""Queries that encode venues as vectors and cluster them."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poiscape.jobs import chains, places
from poiscape.jobs import clustering as jobs
from poiscape.jobs import features as feature_jobs
from poiscape.operators import mds
from poiscape.operators.encoders import multi_hot
from poiscape.operators.graphs import build_similarity_edges
from poiscape.operators.kmeans import (
    CLUSTERS,
    prepare_features,
    evaluate_k_values,
    kmeans,
)
from poiscape.operators.label_vectors import LabelVectors
from poiscape.operators.pois import clean_venues
from poiscape.operators.power_iteration import (
    compute_category_scores,
    cluster_scores,
    compute_graph_scores,
)
from poiscape.operators.similarity import build_category_sets, spread_to_pois
from poiscape.sources.tables import (
    EMBEDDINGS_SCHEMA,
    LINES_SCHEMA,
    VENUE_PAIRS_SCHEMA,
    VENUES_SCHEMA,
)
from poiscape.sources.text_files import unpack_lines
from poiscape.workspace import materialize, make_scratch_path

CLUSTER_COUNTS = (5, 10, 20, 40)
EMBEDDING_SIZE = 64


def encode_multi_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multi-hot encode each venue's labels, returning the vector size and non-zero indices."""
    raw_venues = spark.read.schema(VENUES_SCHEMA).parquet(f"{data_dir}/venues.parquet")
    venues = clean_venues(raw_venues)
    encoded = multi_hot(materialize(venues.select("categories").distinct())).drop(
        "features"
    )
    return spread_to_pois(venues, encoded).select("poi_id", "n_dims", "indices")


def category_word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn an embedding for each label, so that co-occurring labels have similar vectors."""
    raw_venues = spark.read.schema(VENUES_SCHEMA).parquet(f"{data_dir}/venues.parquet")
    return LabelVectors(build_category_sets(clean_venues(raw_venues))).table()


def encode_word2vec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each categorized venue as the mean of its label embeddings."""
    raw_venues = spark.read.schema(VENUES_SCHEMA).parquet(f"{data_dir}/venues.parquet")
    venues = clean_venues(raw_venues).select("poi_id", "categories")
    category_sets = build_category_sets(venues)
    set_features = (
        LabelVectors(category_sets)
        .encode(category_sets)
        .withColumn("features", vector_to_array("features"))
    )
    n_labels = F.size("categories").alias("n_labels")
    return spread_to_pois(venues, set_features).select("poi_id", n_labels, "features")


def encode_mds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each categorized venue in 2D with MDS, so distance reflects label dissimilarity."""
    raw_venues = spark.read.schema(VENUES_SCHEMA).parquet(f"{data_dir}/venues.parquet")
    venues = clean_venues(raw_venues).select("poi_id", "categories")
    points = mds.encode_mds(build_category_sets(venues))
    set_coordinates = points.select("categories", *mds.xy_columns())
    return spread_to_pois(venues, set_coordinates).drop("categories")


def mds_from_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed the recommender graph's vertices in 2D, treating missing pairs as unrelated."""
    pairs = spark.read.schema(VENUE_PAIRS_SCHEMA).parquet(
        f"{data_dir}/venue_pairs.parquet"
    )
    distances = build_similarity_edges(pairs).withColumn(
        "distance", 1 - F.col("weight")
    )
    return mds.mds_from_pairs(distances).select("poi_id", *mds.xy_columns())


def kmeans_pair_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-means on an MDS embedding of the recommender graph, with distances made Euclidean."""
    pairs = spark.read.schema(VENUE_PAIRS_SCHEMA).parquet(
        f"{data_dir}/venue_pairs.parquet"
    )
    distances = build_similarity_edges(pairs).withColumn(
        "distance", 1 - F.col("weight")
    )
    points = mds.mds_from_pairs(distances, add_constant=True)
    return kmeans(points).select(
        "poi_id", "added_constant", *mds.xy_columns(), "cluster_id"
    )


def kmeans_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-means on a table of precomputed embeddings."""
    embeddings = spark.read.schema(EMBEDDINGS_SCHEMA).parquet(
        f"{data_dir}/embeddings.parquet"
    )
    points = prepare_features(embeddings, "embedding", EMBEDDING_SIZE)
    return kmeans(points).select("vec_id", "cluster_id")


def kmeans_multi_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-means on the venues' multi-hot label vectors."""
    raw_venues = spark.read.schema(VENUES_SCHEMA).parquet(f"{data_dir}/venues.parquet")
    venues = clean_venues(raw_venues).select("poi_id", "categories")
    clustered = kmeans(multi_hot(build_category_sets(venues)))
    set_clusters = clustered.select("categories", "cluster_id")
    return spread_to_pois(venues, set_clusters).drop("categories")


def kmeans_word2vec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-means on the venues' learned embeddings, returning the embeddings and cluster ids."""
    raw_venues = spark.read.schema(VENUES_SCHEMA).parquet(f"{data_dir}/venues.parquet")
    venues = clean_venues(raw_venues).select("poi_id", "categories")
    category_sets = build_category_sets(venues)
    clustered = kmeans(LabelVectors(category_sets).encode(category_sets))
    features = vector_to_array("features").alias("features")
    set_clusters = clustered.select("categories", features, "cluster_id")
    return spread_to_pois(venues, set_clusters).drop("categories")


def kmeans_mds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run k-means on the venues' 2D MDS coordinates, returning the coordinates and cluster ids."""
    raw_venues = spark.read.schema(VENUES_SCHEMA).parquet(f"{data_dir}/venues.parquet")
    venues = clean_venues(raw_venues).select("poi_id", "categories")
    clustered = kmeans(mds.encode_mds(build_category_sets(venues)))
    set_clusters = clustered.select("categories", *mds.xy_columns(), "cluster_id")
    return spread_to_pois(venues, set_clusters).drop("categories")


def kmeans_choose_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run multi-hot k-means for several values of k and report the cost of each fit."""
    raw_venues = spark.read.schema(VENUES_SCHEMA).parquet(f"{data_dir}/venues.parquet")
    venues = clean_venues(raw_venues).select("poi_id", "categories")
    fits = evaluate_k_values(build_category_sets(venues), CLUSTER_COUNTS)
    set_clusters = fits.select("categories", "k", "cluster_id", "cost")
    return spread_to_pois(venues, set_clusters).select(
        "k", "poi_id", "cluster_id", "cost"
    )


def pic_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run power iteration clustering on the category similarity graph of all venues."""
    raw_venues = spark.read.schema(VENUES_SCHEMA).parquet(f"{data_dir}/venues.parquet")
    venues = clean_venues(raw_venues).select("poi_id", "categories")
    clustered = cluster_scores(
        compute_category_scores(build_category_sets(venues)), CLUSTERS
    )
    set_clusters = clustered.select("categories", "cluster_id")
    return spread_to_pois(venues, set_clusters).drop("categories")


def pic_pair_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run power iteration clustering on the recommender graph."""
    pairs = spark.read.schema(VENUE_PAIRS_SCHEMA).parquet(
        f"{data_dir}/venue_pairs.parquet"
    )
    scores = compute_graph_scores(build_similarity_edges(pairs))
    return cluster_scores(scores, CLUSTERS).select("poi_id", "cluster_id")


def compare_clusterings(
    spark: SparkSession, data_dir: str, *, output_path: str | None = None
) -> DataFrame:
    """Cluster the reviewed POIs in the dumps with four methods, then score and export each."""
    poi_lines = spark.read.schema(LINES_SCHEMA).parquet(f"{data_dir}/poi_lines.parquet")
    review_lines = spark.read.schema(LINES_SCHEMA).parquet(
        f"{data_dir}/review_lines.parquet"
    )
    pois_path = unpack_lines(poi_lines)
    reviews_path = unpack_lines(review_lines)
    output_path = output_path or make_scratch_path(spark, "clusterings")
    return jobs.compare_clusterings(spark, pois_path, reviews_path, output_path)


def cluster_dumps_to_csv(
    spark: SparkSession, data_dir: str, *, output_path: str | None = None
) -> DataFrame:
    """Cluster and export the reviewed POIs, then read the smallest cluster back from CSV."""
    poi_lines = spark.read.schema(LINES_SCHEMA).parquet(f"{data_dir}/poi_lines.parquet")
    review_lines = spark.read.schema(LINES_SCHEMA).parquet(
        f"{data_dir}/review_lines.parquet"
    )
    pois_path = unpack_lines(poi_lines)
    reviews_path = unpack_lines(review_lines)
    output_path = output_path or make_scratch_path(spark, "listing")
    return chains.cluster_dumps_to_csv(spark, pois_path, reviews_path, output_path)


def export_poi_features(
    spark: SparkSession, data_dir: str, *, output_path: str | None = None
) -> DataFrame:
    """Export and return the reviewed POIs' multi-hot, mean label embedding and MDS features."""
    poi_lines = spark.read.schema(LINES_SCHEMA).parquet(f"{data_dir}/poi_lines.parquet")
    review_lines = spark.read.schema(LINES_SCHEMA).parquet(
        f"{data_dir}/review_lines.parquet"
    )
    output_path = output_path or make_scratch_path(spark, "features")
    exported_features = feature_jobs.export_poi_features(
        spark,
        unpack_lines(poi_lines),
        output_path,
        reviews_path=unpack_lines(review_lines),
    )
    return exported_features.select("*", *mds.xy_columns()).drop("coordinates")


def find_dense_areas(
    spark: SparkSession, data_dir: str, *, output_path: str | None = None
) -> DataFrame:
    """Find dense areas such as high streets, labelling geolocated venues core, border or noise."""
    output_path = output_path or make_scratch_path(spark, "areas")
    return places.find_dense_areas(spark, f"{data_dir}/venues.parquet", output_path)
