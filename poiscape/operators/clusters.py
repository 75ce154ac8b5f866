"""Profile, extend and validate clusterings stored as tables or parsed cluster documents.

A *run* is one clustering, identified by ``run_name``. Its *members* are POI rows with a
``cluster_id``. Silhouette scores (Rousseeuw 1987) use Jaccard distance and are computed exactly
without a pairwise join of the members.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from poiscape.functions.categories import (
    collect_union,
    jaccard_of_sizes,
    explode_labels_with_total,
)
from poiscape.operators.overlaps import OverlapSums
from poiscape.operators.similarity import filter_categorized, spread_to_pois
from poiscape.operators.skew import lookup, with_row_index, tiled_join, top_k
from poiscape.workspace import as_table, materialize

CLUSTER_KEY = ("run_name", "cluster_id")

# Squared distances, mean distances or cosine similarities within this tolerance count as tied.
_TIE_TOLERANCE = 1e-9


def attach_clusters(assignments: DataFrame, pois: DataFrame) -> DataFrame:
    """Inner-join assignments to POIs, keeping the lowest ``cluster_id`` per run and POI."""
    deduplicated = (
        assignments.filter(F.col("cluster_id").isNotNull())
        .groupBy("run_name", "poi_id")
        .agg(F.min("cluster_id").alias("cluster_id"))
    )
    return deduplicated.join(pois, "poi_id").select(
        *deduplicated.columns, *pois.drop("poi_id").columns
    )


def rank_clusters_by_size(members: DataFrame, weight: Column | int = 1) -> DataFrame:
    """Return each cluster's ``cluster_size``, ascending ``size_rank`` and per-run ``n_clusters``.

    A run can have as many clusters as POIs, so ranks come from a distributed sort, not a window.
    Each input row counts as ``weight`` members.
    """
    sizes = members.groupBy(*CLUSTER_KEY).agg(
        F.sum(F.lit(weight)).alias("cluster_size")
    )
    ordered = with_row_index(sizes, ["run_name", "cluster_size", "cluster_id"])
    run_stats = ordered.groupBy("run_name").agg(
        F.min("position").alias("first"), F.count("*").alias("n_clusters")
    )
    rank = (F.col("position") - F.col("first") + 1).alias("size_rank")
    return lookup(ordered, run_stats, ["run_name"]).select(
        *sizes.columns, rank, "n_clusters"
    )


def collect_cluster_members(members: DataFrame) -> DataFrame:
    """Return sorted ``poi_ids``, ``cluster_size`` and ``n_clusters`` for each cluster of one run.

    Each member list must fit in a single row, so this suits small, local clusters. Export clusters
    that grow with the dataset instead.
    """
    member_lists = materialize(
        members.groupBy("cluster_id").agg(
            F.sort_array(F.collect_list("poi_id")).alias("poi_ids"),
            F.count("*").alias("cluster_size"),
        )
    )
    return member_lists.withColumn(
        "n_clusters", F.lit(member_lists.count()).cast("long")
    )


def _count_labels(members: DataFrame) -> DataFrame:
    """Count ``n_venues`` per cluster and ``label``. The null label holds the cluster total."""
    exploded = members.select(
        *CLUSTER_KEY, explode_labels_with_total(F.col("categories")).alias("label")
    )
    return exploded.groupBy(*CLUSTER_KEY, "label").agg(F.count("*").alias("n_venues"))


def build_cluster_profiles(members: DataFrame, k: int) -> DataFrame:
    """Return each cluster's ``k`` most common labels and the ``share`` of members with each."""
    # The total row sorts first, which makes the cluster size available to the window function.
    top_labels = top_k(
        _count_labels(members), CLUSTER_KEY, [F.desc("n_venues"), "label"], k + 1
    )
    cluster_size = F.max("n_venues").over(Window.partitionBy(*CLUSTER_KEY))
    return top_labels.select(
        *CLUSTER_KEY,
        (F.col("rank") - 1).alias("rank"),
        "label",
        "n_venues",
        (F.col("n_venues") / cluster_size).alias("share"),
    ).filter(F.col("rank") > 0)


def assign_new_pois(pois: DataFrame, members: DataFrame) -> DataFrame:
    """Assign each categorized POI missing from a run to the cluster with the nearest centroid.

    Centroids are means of multi-hot vectors. Returns ``poi_id``, ``cluster_id`` and
    ``sq_distance``, breaking ties by lowest cluster id. Each category set is compared only with
    centroids that share a label with it and with the minimum-norm centroids, since no other
    centroid can be nearer.
    """
    members = materialize(members.select(*CLUSTER_KEY, "poi_id", "categories"))
    new_pois = materialize(
        filter_categorized(pois)
        .select("poi_id", "categories")
        .join(members, "poi_id", "left_anti")
    )
    category_sets = new_pois.select("categories").distinct()
    exploded = category_sets.withColumn(
        "label", explode_labels_with_total(F.col("categories"))
    )
    distances = (
        lookup(exploded, _compute_centroids(members), ["label"])
        .groupBy("categories", "cluster_id")
        .agg(
            (F.size("categories") - 2 * F.sum("share") + F.max("sq_length")).alias(
                "sq_distance"
            )
        )
    )
    min_distance = F.min("sq_distance").over(Window.partitionBy("categories"))
    tied = distances.withColumn("gap", F.col("sq_distance") - min_distance).filter(
        F.col("gap") <= _TIE_TOLERANCE
    )
    nearest = top_k(tied, ["categories"], ["cluster_id"], 1).select(*distances.columns)
    return spread_to_pois(new_pois, nearest).drop("categories")


def _compute_centroids(members: DataFrame) -> DataFrame:
    """Return each centroid's non-zero coordinates (``label``, ``share``) and its ``sq_length``.

    Minimum-norm centroids also get a null-label row so that every category set joins to them.
    """
    has_label = F.col("label").isNotNull()
    n_venues = F.col("n_venues")
    label_count = F.when(has_label, n_venues).otherwise(0)
    counts = materialize(_count_labels(members))
    norms = counts.groupBy("cluster_id").agg(
        F.max(n_venues).alias("size"),
        (F.sum(F.pow(label_count, 2)) / F.pow(F.max(n_venues), 2)).alias("sq_length"),
    )
    centroids = lookup(counts, norms, ["cluster_id"])
    min_sq_norm = centroids.agg(F.min("sq_length")).first()[0] or 0.0
    return centroids.filter(
        has_label | (F.col("sq_length") <= min_sq_norm + 2 * _TIE_TOLERANCE)
    ).select(
        "cluster_id", "label", (label_count / F.col("size")).alias("share"), "sq_length"
    )


def match_clusters(
    entries: DataFrame, key_cols: Sequence[str], members: DataFrame
) -> DataFrame:
    """Match each cluster in ``entries`` to the most similar ``cluster_id`` in one run.

    A cluster's profile is its POI count per label, and ``similarity`` is the cosine similarity of
    two profiles. Ties go to the lowest id, and both columns are null if no label is shared.
    ``key_cols`` identifies a cluster in ``entries``, and ``n_entries`` is its size. Profiles are
    joined on label, so only those that overlap are compared.
    """
    entry_labels = entries.select(
        *key_cols, explode_labels_with_total(F.col("categories")).alias("label")
    )
    counts = as_table(entry_labels.groupBy(*key_cols, "label").count())
    member_labels = members.select("cluster_id", F.explode("categories").alias("label"))
    entry_profiles = _normalize_profiles(
        counts.filter(F.col("label").isNotNull()), key_cols, "share"
    )
    run_profiles = _normalize_profiles(
        member_labels.groupBy("cluster_id", "label").count(), ["cluster_id"], "other"
    )

    scores = tiled_join(entry_profiles, run_profiles, ["label"]).groupBy(
        *key_cols, "cluster_id"
    )
    scores = scores.agg(F.sum(F.col("share") * F.col("other")).alias("similarity"))
    gap = F.max("similarity").over(Window.partitionBy(*key_cols)) - F.col("similarity")
    matches = top_k(
        scores.withColumn("gap", gap).filter(F.col("gap") <= _TIE_TOLERANCE),
        key_cols,
        ["cluster_id"],
        1,
    )
    sizes = counts.filter(F.col("label").isNull()).select(
        *key_cols, F.col("count").alias("n_entries")
    )
    return sizes.join(matches.select(scores.columns), list(key_cols), "left")


def _normalize_profiles(
    counts: DataFrame, key_cols: Sequence[str], output_col: str
) -> DataFrame:
    norm = F.sqrt(F.sum(F.pow("count", 2)).over(Window.partitionBy(*key_cols)))
    return as_table(
        counts.select(*key_cols, "label", (F.col("count") / norm).alias(output_col))
    )


def compute_silhouettes(members: DataFrame) -> DataFrame:
    """Compute ``nearest_cluster_id`` and ``silhouette`` for each categorized member of one run.

    The score ranges from -1 (the member fits the nearest other cluster far better than its own)
    to 1. It is 0 for singleton clusters, and null if there is no other cluster. Ties for the
    nearest cluster go to the lowest id.
    """
    members = as_table(
        filter_categorized(members).select("poi_id", "cluster_id", "categories")
    )
    category_sets = members.groupBy("cluster_id", "categories").agg(
        F.min("poi_id").alias("set_id"), F.count("*").alias("n")
    )
    category_sets = as_table(category_sets)
    other_sets = category_sets.withColumnRenamed("cluster_id", "other_id")
    sizes = as_table(other_sets.groupBy("other_id").agg(F.sum("n").alias("size")))
    overlap_sums = OverlapSums(category_sets).of(
        other_sets, jaccard_of_sizes, ["other_id"], n=F.col("n")
    )

    # Clusters that share no label with a set all tie at distance 1, so only the lowest id matters.
    fallback_ids = [row.other_id for row in sizes.orderBy("other_id").take(2)]
    fallbacks = category_sets.select(
        "set_id", F.explode(F.lit(fallback_ids).cast("array<long>")), F.lit(0.0)
    )
    totals = (
        overlap_sums.union(fallbacks)
        .groupBy("set_id", "other_id")
        .agg(F.sum("n").alias("similarity"))
        .join(sizes, "other_id")
        .join(category_sets.select("set_id", "cluster_id"), "set_id")
    )

    is_own_cluster = F.col("other_id") == F.col("cluster_id")
    mean_dist = F.try_divide(
        F.col("size") - F.col("similarity"), F.col("size") - is_own_cluster.cast("int")
    )
    intra_dist = F.col("own")
    nearest_dist = F.col("nearest")
    inter_dist = F.when(~is_own_cluster, mean_dist)
    distances = (
        totals.withColumn(
            "nearest", F.min(inter_dist).over(Window.partitionBy("set_id"))
        )
        .groupBy("set_id", "nearest")
        .agg(
            F.max(F.when(is_own_cluster, mean_dist)).alias("own"),
            F.min(
                F.when(inter_dist <= nearest_dist + _TIE_TOLERANCE, F.col("other_id"))
            ).alias("other_id"),
        )
    )
    score = F.when(
        F.abs(nearest_dist - intra_dist) > _TIE_TOLERANCE,
        (nearest_dist - intra_dist) / F.greatest(nearest_dist, intra_dist),
    )
    set_scores = category_sets.join(distances, "set_id").select(
        *("cluster_id", "categories", F.col("other_id").alias("nearest_cluster_id")),
        F.when(nearest_dist.isNotNull(), score.otherwise(0.0)).alias("silhouette"),
    )
    return lookup(members, set_scores, ["cluster_id", "categories"]).drop("categories")


def explode_document_entries(documents: DataFrame, key_col: str) -> DataFrame:
    """Return one POI row per entry, with its ``key_col``, ``cluster_pos`` and ``entry_pos``.

    Clusters are identified by position, since a file's ``cluster_id`` may be duplicated or missing.
    """
    clusters = documents.select(
        key_col, F.posexplode("clusters").alias("cluster_pos", "cluster")
    )
    entries = clusters.select(
        key_col,
        "cluster_pos",
        F.posexplode("cluster.entries").alias("entry_pos", "entry"),
        "cluster.cluster_id",
    )
    return entries.select(key_col, "cluster_pos", "entry_pos", "cluster_id", "entry.*")


def deduplicate_document_pois(entries: DataFrame, key_col: str) -> DataFrame:
    """Deduplicate POIs within each document, taking the union of their ``categories``."""
    return (
        entries.filter(F.col("poi_id").isNotNull())
        .groupBy(key_col, "poi_id")
        .agg(collect_union(F.col("categories")).alias("categories"))
    )


def validate_documents(documents: DataFrame, key_col: str) -> DataFrame:
    """Validate each document and return its actual ``n_clusters`` and ``n_entries``.

    ``status`` is the first failed check, or ``ok`` if all checks pass.
    """
    entries = F.col("clusters.entries")
    enriched = documents.withColumns(
        {
            "sizes": F.transform(entries, lambda cluster: F.size(cluster)),
            "ids": F.flatten(entries)["poi_id"],
        }
    )
    sizes = F.col("sizes")
    non_null_ids = F.array_compact("ids")
    status = (
        F.when(~F.col("readable"), "unreadable")
        .when(~F.col("declared_count").eqNullSafe(F.array_size(sizes)), "wrong_count")
        .when(F.col("declared_sizes") != sizes, "wrong_sizes")
        .when(
            F.size(F.array_distinct(non_null_ids)) < F.size(non_null_ids),
            "repeated_poi",
        )
        .when(sizes != F.sort_array(sizes), "unsorted")
        .otherwise("ok")
    )
    return enriched.select(
        key_col,
        F.array_size(sizes).cast("long").alias("n_clusters"),
        F.array_size("ids").cast("long").alias("n_entries"),
        status.alias("status"),
    )
