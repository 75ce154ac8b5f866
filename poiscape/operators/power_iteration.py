"""Power iteration clustering (Lin and Cohen 2010), initialized from the vertex degrees.

Each iteration replaces a vertex's score with the weighted mean of its neighbours' scores. Scores of
well-connected vertices converge quickly, so splitting the scores into ranges yields the clusters.
Unlike Spark ML's estimator, this implementation exposes the scores, keeps isolated vertices, is
deterministic, and can run on the category graph without materializing its edges.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poiscape.functions.categories import jaccard_of_sizes
from poiscape.operators.graphs import symmetrize_edges
from poiscape.operators.overlaps import OverlapSums
from poiscape.operators.skew import BucketedRows
from poiscape.workspace import materialize

ITERATIONS = 5

_ITERATIONS_PER_PLAN = 5
# Degrees and relative score standard deviations below these thresholds are floating-point noise.
_MIN_DEGREE = 1e-9
_MIN_SPREAD = 1e-12
# Histogram bins per standard deviation near the mean score. Bins widen further from the mean.
_BINS_PER_UNIT = 64


def compute_graph_scores(edges: DataFrame, iterations: int = ITERATIONS) -> DataFrame:
    """Return ``poi_id``, ``degree`` and ``score`` per vertex. Scores sum to 1 unless all are 0."""
    symmetric_edges = materialize(symmetrize_edges(edges))
    edges_by_dst = BucketedRows(symmetric_edges, "dst", salt_by=F.col("src"))
    degree = F.sum("weight").alias("degree")

    def sum_neighbours(scores: DataFrame) -> DataFrame:
        neighbour_scores = scores.select(F.col("src").alias("dst"), "score")
        weighted_sum = F.sum(F.col("weight") * F.col("score")).alias("total")
        return (
            edges_by_dst.join(neighbour_scores).groupBy("src").agg(degree, weighted_sum)
        )

    scores = _iterate(
        symmetric_edges.groupBy("src").agg(degree), sum_neighbours, iterations
    )
    return _normalize_scores(
        scores.withColumnRenamed("src", "poi_id").withColumn("n", F.lit(1))
    )


def compute_category_scores(sets: DataFrame, iterations: int = ITERATIONS) -> DataFrame:
    """Add ``degree`` and ``score`` to category sets, using the similarity graph of their POIs.

    Every pair of POIs has an edge weighted by Jaccard similarity. POIs with the same category set
    are interchangeable, so each set has a single score and weight ``n``. One POI is subtracted from
    a set's contribution to itself to exclude self-loops.
    """
    n = F.col("n")
    overlap_sums = OverlapSums(
        sets.withColumn("set", F.struct("set_id", "n")), "set", own_share=-1 / n
    )
    weight = F.col("set.n")
    degree = F.when(F.col("degree") > _MIN_DEGREE, F.col("degree")).otherwise(0.0)

    def sum_neighbours(scores: DataFrame) -> DataFrame:
        totals = overlap_sums.of(
            scores, jaccard_of_sizes, degree=weight, total=weight * F.col("score")
        )
        return totals.withColumn("degree", degree)

    zero_scores = sets.select(
        F.struct("set_id", "n").alias("set"), F.lit(0.0).alias("score")
    )
    scores = _iterate(sum_neighbours(zero_scores), sum_neighbours, iterations)
    return _normalize_scores(
        sets.join(scores.select("set.set_id", "degree", "score"), "set_id")
    )


def _iterate(
    degrees: DataFrame,
    sum_neighbours: Callable[[DataFrame], DataFrame],
    iterations: int,
) -> DataFrame:
    """Run the power iterations, several per query plan. Only scores are shuffled, never edges."""
    scores = degrees.withColumn("score", F.col("degree"))
    weighted_mean = F.coalesce(F.try_divide("total", "degree"), F.lit(0.0))
    for iteration in range(iterations):
        if iteration and iteration % _ITERATIONS_PER_PLAN == 0:
            scores = materialize(scores)
        scores = sum_neighbours(scores).withColumn("score", weighted_mean).drop("total")
    return scores


def _normalize_scores(scores: DataFrame) -> DataFrame:
    """Scale the scores so that their sum, weighted by ``n``, is 1 unless all are 0.

    The iteration is linear, so normalizing once at the end equals normalizing after every step.
    """
    scores = materialize(scores)
    total = scores.agg(F.sum(F.col("n") * F.col("score"))).first()[0]
    return scores.withColumn("score", F.col("score") / (total or 1.0))


def cluster_scores(scores: DataFrame, k: int) -> DataFrame:
    """Add ``cluster_id`` by splitting ``score`` into at most ``k`` ranges, in ascending order.

    Rows are weighted by ``n``. Spark aggregates the scores into a histogram of a few hundred bins,
    whose number grows only logarithmically with the row count. Dynamic programming on the histogram
    then finds the ranges that minimize the squared deviation. Unlike k-means, it needs no seed and
    cannot get stuck in a local optimum.
    """
    n, score = F.col("n"), F.col("score")
    weight = F.sum(n)
    mean = scores.agg(F.sum(n * score) / weight).first()[0] or 0.0
    stddev = (
        scores.agg(F.sqrt(F.sum(n * F.pow(score - mean, 2)) / weight)).first()[0] or 0.0
    )
    if stddev <= _MIN_SPREAD * abs(mean):
        return scores.withColumn("cluster_id", F.lit(0))
    z_score = (score - mean) / stddev
    bin_id = F.floor(F.asinh(z_score) * _BINS_PER_UNIT)
    histogram = scores.groupBy(bin_id).agg(weight, F.sum(n * z_score)).collect()
    bins, weights, totals = np.array(sorted(histogram), dtype=float).T
    break_flags = [
        (bin_id >= int(bins[start])).cast("int")
        for start in _find_optimal_breaks(weights, totals, k)
    ]
    return scores.withColumn("cluster_id", sum(break_flags, F.lit(0)))


def _find_optimal_breaks(weights: np.ndarray, totals: np.ndarray, k: int) -> list[int]:
    """Return the start bin index of each range but the first, maximizing between-range variance."""
    cum_weights, cum_totals = (np.append(0, np.cumsum(x)) for x in (weights, totals))
    range_weight = cum_weights[None, :] - cum_weights[:, None]
    range_total = cum_totals[None, :] - cum_totals[:, None]
    gain = np.divide(
        range_total**2,
        range_weight,
        out=np.full_like(range_weight, -np.inf),
        where=range_weight > 0,
    )
    best_gain, backpointers = gain[0], []
    for _ in range(min(k, len(weights)) - 1):
        candidate_gains = best_gain[:, None] + gain
        backpointers.append(candidate_gains.argmax(axis=0))
        best_gain = candidate_gains.max(axis=0)
    breaks = [len(weights)]
    for best_starts in reversed(backpointers):
        breaks.append(int(best_starts[breaks[-1]]))
    return breaks[1:]
