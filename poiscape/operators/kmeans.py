"""Weighted k-means over ``features`` vectors, where each row represents ``n`` identical points."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from poiscape.functions.categories import explode_labels_with_total
from poiscape.functions.columns import hash_columns
from poiscape.operators.encoders import SEED, multi_hot
from poiscape.operators.skew import BucketedRows, lookup, top_k
from poiscape.workspace import as_table, discard, materialize, run_concurrently

CLUSTERS = 10
MAX_ITERATIONS = 5
# Dense centroids are broadcast up to this many values in total. Larger models use a sparse table.
BROADCAST_NUMBERS = 10**7

# Sentinel dimension with a zero for every point, so that each point joins to every centroid.
_ALL_POINTS_DIMENSION = -1


def prepare_features(df: DataFrame, column: str, dimensions: int) -> DataFrame:
    """Convert an array column to ``features``, keeping arrays of ``dimensions`` finite values."""
    is_finite = F.forall(column, lambda value: F.abs(value) < float("inf"))
    valid_rows = df.filter((F.size(column) == dimensions) & is_finite)
    return valid_rows.withColumns(
        {"features": array_to_vector(column), "n": F.lit(1)}
    ).drop(column)


def kmeans(
    points: DataFrame,
    k: int = CLUSTERS,
    max_iterations: int = MAX_ITERATIONS,
    seed: int = SEED,
) -> DataFrame:
    """Add ``cluster_id``. Fewer than ``k`` distinct vectors give fewer clusters."""
    return _fit(materialize(points), k, max_iterations, seed)


def _fit(points: DataFrame, k: int, max_iterations: int, seed: int) -> DataFrame:
    sample_rows = points.select("features").take(k)
    k = len(sample_rows)
    if k < 2:
        return points.withColumn("cluster_id", F.lit(0))
    if k * sample_rows[0].features.size > BROADCAST_NUMBERS:
        return _fit_with_joins(points, k, max_iterations, seed)
    estimator = KMeans(
        k=k,
        maxIter=max_iterations,
        seed=seed,
        tol=0.0,
        weightCol="n",
        predictionCol="cluster_id",
    )
    return estimator.fit(points).transform(points)


def _fit_with_joins(
    points: DataFrame, k: int, max_iterations: int, seed: int
) -> DataFrame:
    """Run Lloyd's algorithm using joins on non-zero coordinates.

    The initial centroids are a weighted random sample of ``k`` points.
    """
    vector = F.unwrap_udt("features")
    keyed_points = points.withColumn("point", hash_columns(vector))
    weight = F.sum("n").alias("n")
    weighted_sum = F.sum(F.col("n") * F.col("value")).alias("total")
    distinct_points = as_table(
        keyed_points.groupBy("point").agg(weight, F.first(vector).alias("v"))
    )

    def to_coordinate(value: Column, index: Column) -> Column:
        dimension = F.coalesce(F.col("v.indices")[index], index)
        return F.struct(dimension.alias("dimension"), value.alias("value"))

    sentinel = F.struct(
        F.lit(_ALL_POINTS_DIMENSION).alias("dimension"), F.lit(0.0).alias("value")
    )
    coordinates = F.inline(
        F.array_append(F.transform("v.values", to_coordinate), sentinel)
    )
    entries = distinct_points.select("point", "n", coordinates)
    by_point = BucketedRows(entries, "point")
    by_dimension = BucketedRows(entries, "dimension", salt_by=F.col("point"))

    uniform = (F.pmod(F.xxhash64("point", F.lit(seed)), 2**53) + 1) / 2**53
    initial_points = top_k(
        distinct_points, [], [-F.log(uniform) / F.col("n"), "point"], k
    )
    clusters = as_table(
        initial_points.select("point", (F.col("rank") - 1).alias("cluster_id"))
    )
    # Squared distance to a centroid, minus the point's own squared norm.
    distance = (F.max("sq_length") - 2 * F.sum(F.col("value") * F.col("mean"))).alias(
        "distance"
    )
    for _ in range(max_iterations + 1):
        members = by_point.join(clusters)
        sums = as_table(
            members.groupBy("cluster_id", "dimension").agg(weight, weighted_sum)
        )
        distances = (
            by_dimension.join(_compute_centroids(sums))
            .groupBy("point", "cluster_id")
            .agg(distance)
        )
        nearest = top_k(distances, ["point"], ["distance", "cluster_id"], 1)
        previous_clusters = clusters
        clusters = as_table(nearest.select("point", "cluster_id"))
        discard(sums, previous_clusters)
    return keyed_points.join(clusters, "point").drop("point")


def _compute_centroids(sums: DataFrame) -> DataFrame:
    size, total = F.max("n"), F.col("total")
    cluster_stats = sums.groupBy("cluster_id").agg(
        size.alias("size"), (F.sum(total * total) / size / size).alias("sq_length")
    )
    mean = (total / F.col("size")).alias("mean")
    centroids = lookup(sums, cluster_stats, ["cluster_id"])
    return centroids.select("cluster_id", "dimension", mean, "sq_length")


def evaluate_k_values(
    sets: DataFrame,
    k_values: Sequence[int],
    max_iterations: int = MAX_ITERATIONS,
    seed: int = SEED,
) -> DataFrame:
    """Cluster the multi-hot vectors of category sets once per ``k``, adding each fit's ``cost``.

    The cost is the within-cluster sum of squares for the returned assignments. For binary
    vectors, a label present in ``c`` of a cluster's ``m`` POIs contributes ``c - c * c / m``.
    """
    points = materialize(multi_hot(sets))

    def fit(k: int) -> DataFrame:
        clustered = _fit(points, k, max_iterations, seed)
        return clustered.select(F.lit(k).alias("k"), "cluster_id", *sets.columns)

    results = run_concurrently(sets.sparkSession, *(partial(fit, k) for k in k_values))
    assignments = materialize(reduce(DataFrame.union, results))
    label_count = F.when(F.col("label").isNotNull(), F.col("n"))
    costs = (
        assignments.withColumn("label", explode_labels_with_total(F.col("categories")))
        .groupBy("k", "cluster_id", "label")
        .agg(F.sum("n").cast("double").alias("n"))
        .groupBy("k", "cluster_id")
        .agg(
            (F.sum(label_count) - F.sum(label_count * label_count) / F.max("n")).alias(
                "cost"
            )
        )
        .groupBy("k")
        .agg(F.sum("cost").alias("cost"))
    )
    # Safe to broadcast: there is only one row per value of k.
    return assignments.join(F.broadcast(costs), "k")
