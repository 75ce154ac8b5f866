"""Hard negative mining for contrastive training, pruned with a spanning tree of the anchors.

A hard negative has a different label from its anchor, and a score within a window below the score
of one of the anchor's positives. Scores are exact inner products of integer-quantised vectors.

For anchors a and p and a candidate c, the scores a.c and p.c differ by at most |a - p| * |c|
(Cauchy-Schwarz). Anchors are connected by a minimum spanning tree, and each one bounds its scores
by widening its parent's by that margin. Only candidates whose bounds overlap a window are rescored.
Pruning is more effective when anchors are close together; the result is always exact.

Similar anchors are grouped into blocks, and candidates are hash-partitioned into shards. Each tile
(one block and one shard) is searched in one task and emits only its top k rows per window. Blocks
are ordered by label, so the positive search replicates a candidate only to blocks with its label.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from poiscape.llm.batches import Batches, rebatch_by_group
from poiscape.operators.skew import (
    lookup,
    with_row_index,
    get_shuffle_partitions,
    top_k,
)
from poiscape.workspace import staged

BLOCK_ANCHORS = 4_096
# Approximate total number of vector components per shard.
SHARD_NUMBERS = 4_000_000

# Inner products cannot overflow a long while squared norms stay below this limit.
_MAX_SQUARED_LENGTH = 9e18
# Pad edge lengths by this fraction of the largest anchor norm to cover rounding in the bounds.
_TOLERANCE = 1e-9
# Run one task per tile, capped at this multiple of the session's shuffle partition count.
_MAX_WAVES = 64
_RESULT_COLUMNS = ("anchor_id", "positive_id", "positive_score", "vec_id", "score")


@dataclass(frozen=True)
class MiningConfig:
    """Positive and negative counts, and the score window as a percentage of a positive's score."""

    positives: int = 5
    negatives: int = 10
    low_percent: int = 30
    high_percent: int = 90
    scale: float = 256

    def __post_init__(self) -> None:
        if min(self.positives, self.negatives) < 1:
            raise ValueError("take at least one positive and one negative")
        if not 0 <= self.low_percent <= self.high_percent <= 100:
            raise ValueError("the window must lie between 0 and 100 percent")


def mine_hard_negatives(
    embeddings: DataFrame, is_anchor: Column, rule: MiningConfig = MiningConfig()
) -> DataFrame:
    """Return (anchor, positive, negative) triplets for the rows where ``is_anchor`` is true.

    The input needs ``vec_id``, ``embedding`` and ``label`` columns. Each component x is quantised
    to floor(``scale`` * x). An anchor's positives are the top-scoring other rows with its label.
    Each positive is paired with the top-scoring rows of other labels in its score window, which is
    empty if its score is negative. Ties are broken by lowest id. The output columns are
    ``anchor_id``, ``positive_id``, ``rank`` (1-based), ``negative_id``, ``positive_score`` and
    ``negative_score``.

    A row is dropped if its id, label or vector is null, if a component is null or not finite, or if
    its squared norm would overflow a long. Vectors may have any length; short or empty ones are
    zero-padded. Rows are deduplicated by id, keeping the minimum by label and vector. Other columns
    are ignored, and empty input returns no rows.
    """
    vectors_df = staged(_quantise_embeddings(embeddings, is_anchor, rule.scale))
    stats = vectors_df.agg(
        F.count("*"), F.count_if("is_anchor"), F.max(F.size("vector"))
    ).first()
    grid = _CandidateGrid(vectors_df.drop("is_anchor"), *stats)

    signs_df = vectors_df.withColumn(
        "signs", F.transform("vector", lambda component: component < 0)
    )
    indexed_df = with_row_index(
        signs_df.filter(F.col("is_anchor")), ["label", "signs", "vec_id"]
    )
    block = F.floor(F.col("position") / BLOCK_ANCHORS).alias("block")
    anchors_df = indexed_df.select("vec_id", "label", "vector", block)

    unbounded_windows = F.array(
        _build_score_window(F.lit(0), F.lit(0), F.lit(-(2**63) + 1), F.lit(2**63 - 1))
    )
    positive_queries_df = anchors_df.withColumn("windows", unbounded_windows)
    positives_df = grid.best(positive_queries_df, rule.positives, same_label=True)

    one_percent = F.col("score").cast("decimal(20, 0)") / 100
    low = F.ceil(one_percent * rule.low_percent)
    high = F.floor(one_percent * rule.high_percent)
    windows_df = (
        positives_df.filter(low <= high)
        .groupBy("anchor_id")
        .agg(
            F.collect_list(
                _build_score_window(F.col("vec_id"), F.col("score"), low, high)
            ).alias("windows")
        )
    )
    negative_queries_df = anchors_df.join(
        staged(windows_df).toDF("vec_id", "windows"), "vec_id"
    )
    return grid.best(negative_queries_df, rule.negatives, same_label=False).select(
        *("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id")),
        *("positive_score", F.col("score").alias("negative_score")),
    )


def _quantise_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: float
) -> DataFrame:
    scaled = F.transform(
        "embedding", lambda component: component.cast("double") * scale
    )
    scaled_df = embeddings.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("label").cast("string").alias("label"),
        scaled.alias("scaled"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    )
    # The norm filter also drops vectors with null or NaN components: a null makes the sum null,
    # and Spark orders NaN above every number.
    squared_norm = F.aggregate("scaled", F.lit(0.0), lambda acc, x: acc + x * x)
    valid_df = scaled_df.dropna().filter(squared_norm < _MAX_SQUARED_LENGTH)
    vector = F.transform("scaled", lambda component: F.floor(component)).alias("vector")
    deduplicated_df = valid_df.groupBy("vec_id").agg(
        F.min(F.struct("label", vector, "is_anchor")).alias("row")
    )
    return deduplicated_df.select("vec_id", "row.*")


def _build_score_window(
    positive_id: Column, positive_score: Column, low: Column, high: Column
) -> Column:
    fields = {"id": positive_id, "score": positive_score, "low": low, "high": high}
    return F.struct(*(value.cast("long").alias(name) for name, value in fields.items()))


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1).cast("long")))


class _CandidateGrid:
    """Partitions the search into tiles, one per (anchor block, candidate shard) pair."""

    def __init__(
        self, candidates_df: DataFrame, n_rows: int, n_anchors: int, width: int | None
    ) -> None:
        self._rows = candidates_df
        self._width = width or 1
        self._blocks = max(math.ceil(n_anchors / BLOCK_ANCHORS), 1)
        shards_for_parallelism = (
            candidates_df.sparkSession.sparkContext.defaultParallelism / self._blocks
        )
        self._shards = math.ceil(
            max(n_rows * self._width / SHARD_NUMBERS, shards_for_parallelism)
        )

    def candidates(self, anchors_df: DataFrame, *, same_label: bool) -> DataFrame:
        """Replicate each candidate to every anchor ``block`` it must be compared with."""
        if same_label:
            return lookup(
                self._rows, anchors_df.select("label", "block").distinct(), ["label"]
            )
        return self._rows.withColumn("block", _explode_range(self._blocks))

    def best(self, anchors_df: DataFrame, k: int, *, same_label: bool) -> DataFrame:
        """Return the top ``k`` rows per anchor window with their ``rank``, excluding the anchor."""

        def search_tiles(batches: Batches) -> Batches:
            return (
                _search_top_k(tile, width, k, same_label)
                for tile in rebatch_by_group(batches, "tile")
            )

        width = self._width
        shard = F.pmod(F.xxhash64("vec_id"), F.lit(self._shards))
        candidates_df = self.candidates(anchors_df, same_label=same_label).withColumn(
            "shard", shard
        )
        replicated_anchors_df = anchors_df.withColumn(
            "shard", _explode_range(self._shards)
        )
        n_partitions = min(
            self._blocks * self._shards, _MAX_WAVES * get_shuffle_partitions(anchors_df)
        )
        tile_results_df = (
            replicated_anchors_df.unionByName(candidates_df, allowMissingColumns=True)
            .withColumn("tile", F.col("block") * self._shards + F.col("shard"))
            .drop("block", "shard")
            .repartitionById(n_partitions, (F.col("tile") % n_partitions).cast("int"))
            .sortWithinPartitions("tile", "vec_id")
            .mapInArrow(
                search_tiles, ", ".join(f"{name} long" for name in _RESULT_COLUMNS)
            )
        )
        return top_k(
            tile_results_df,
            ["anchor_id", "positive_id"],
            [F.desc("score"), "vec_id"],
            k,
        )


def _search_top_k(
    tile: pa.RecordBatch, width: int, k: int, same_label: bool
) -> pa.RecordBatch:
    """Return the top ``k`` candidates per window in a tile. Rows must be sorted by id."""
    is_anchor = np.array(pc.is_valid(tile["windows"]))
    ids, vectors = tile["vec_id"].to_numpy(), _to_matrix(tile["vector"], width)
    labels = tile["label"].dictionary_encode().indices.to_numpy()
    anchor_ids = ids[is_anchor]
    anchor_labels = labels[is_anchor]
    ids, labels = ids[~is_anchor], labels[~is_anchor]
    windows = tile["windows"].drop_null().to_pylist()

    def select_candidates(
        anchor: int, lower: np.ndarray, upper: np.ndarray
    ) -> np.ndarray:
        eligible = ((labels == anchor_labels[anchor]) == same_label) & (
            ids != anchor_ids[anchor]
        )
        score_ranges = [(window["low"], window["high"]) for window in windows[anchor]]
        return top_k_candidate_mask(lower, upper, eligible, score_ranges, k)

    results = [np.zeros((len(_RESULT_COLUMNS), 0), np.int64)]
    for anchor, indices, scores in score_with_tree_pruning(
        vectors[is_anchor], vectors[~is_anchor], select_candidates
    ):
        for window in windows[anchor]:
            matches = np.flatnonzero(
                (window["low"] <= scores) & (scores <= window["high"])
            )
            matches = matches[
                scores[matches] >= _kth_greatest(scores[matches], k, window["low"])
            ]
            top_matches = matches[np.argsort(-scores[matches], kind="stable")[:k]]
            query_fields = anchor_ids[anchor], window["id"], window["score"]
            results.append(
                np.array(
                    np.broadcast_arrays(
                        *query_fields, ids[indices[top_matches]], scores[top_matches]
                    )
                )
            )
    return pa.record_batch(list(np.hstack(results)), _RESULT_COLUMNS)


def top_k_candidate_mask(
    lower: np.ndarray,
    upper: np.ndarray,
    eligible: np.ndarray,
    windows: list[tuple[int, int]],
    k: int,
) -> np.ndarray:
    """Return a mask of the eligible candidates that could rank in any window's top ``k``.

    If ``k`` candidates are guaranteed to be in a window, scores below their lower bounds are pruned.
    """
    overlaps = np.zeros(len(eligible), bool)
    for low, high in windows:
        guaranteed_lower = lower[eligible & (lower >= low) & (upper <= high)]
        overlaps |= (upper >= _kth_greatest(guaranteed_lower, k, low)) & (lower <= high)
    return overlaps & eligible


def score_with_tree_pruning(
    anchors: np.ndarray,
    candidates: np.ndarray,
    wanted: Callable[[int, np.ndarray, np.ndarray], np.ndarray],
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (anchor, candidate indices, scores) for the candidates ``wanted`` selects by bounds.

    The root's parent is the origin, where all scores are 0. A parent's bounds stay in memory until
    its last child is visited. Visiting the largest subtree last keeps few in memory at a time.
    """
    edge_lengths, children = build_spanning_tree(anchors.astype(float))
    candidate_norms = np.linalg.norm(candidates, axis=1)
    max_anchor_norm = np.linalg.norm(anchors, axis=1).max(initial=0)
    edge_lengths += _TOLERANCE * max_anchor_norm
    exact_dtype = _select_exact_dtype(max_anchor_norm * candidate_norms.max(initial=0))
    anchors = anchors.astype(exact_dtype)
    candidates = candidates.astype(exact_dtype)
    stack = [(0, 0.0, 0.0)][: len(anchors)]
    while stack:
        anchor, lower, upper = stack.pop()
        margin = edge_lengths[anchor] * candidate_norms
        lower, upper = lower - margin, upper + margin
        indices = np.flatnonzero(wanted(anchor, lower, upper))
        scores = (candidates.take(indices, axis=0) @ anchors[anchor]).astype(np.int64)
        lower[indices] = upper[indices] = scores
        yield anchor, indices, scores
        stack += [(child, lower, upper) for child in children[anchor]]


def _select_exact_dtype(max_sum: float) -> type:
    """Return the fastest dtype that sums integers up to ``max_sum`` without rounding."""
    float_dtypes = (
        dtype
        for dtype in (np.float32, np.float64)
        if max_sum < 2 ** np.finfo(dtype).nmant
    )
    return next(float_dtypes, np.int64)


def build_spanning_tree(points: np.ndarray) -> tuple[np.ndarray, list[list[int]]]:
    """Build a minimum spanning tree rooted at point 0 using Prim's algorithm.

    Return each point's distance to its parent, and its children by descending subtree size.
    """
    squared_norms = (points**2).sum(axis=1)
    parents = np.zeros(len(points), int)
    min_sq_dists = np.full(len(points), np.inf)
    is_unvisited = np.ones(len(points), bool)
    visit_order = []
    for _ in points:
        visit_order.append(current := int(min_sq_dists.argmin()))
        is_unvisited[current], min_sq_dists[current] = False, np.inf
        sq_dists = (
            squared_norms + squared_norms[current] - 2 * (points @ points[current])
        )
        is_closer = is_unvisited & (sq_dists < min_sq_dists)
        parents[is_closer], min_sq_dists[is_closer] = current, sq_dists[is_closer]

    subtree_sizes = np.ones(len(points), int)
    children = [[] for _ in points]
    for point in visit_order[:0:-1]:
        subtree_sizes[parents[point]] += subtree_sizes[point]
    for point in sorted(visit_order[1:], key=lambda point: -subtree_sizes[point]):
        children[parents[point]].append(point)
    edge_vectors = points - points[parents]
    edge_vectors[:1] = points[:1]
    return np.linalg.norm(edge_vectors, axis=1), children


def _kth_greatest(values: np.ndarray, k: int, default: int) -> float:
    return np.partition(values, -k)[-k] if len(values) >= k else default


def _to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width), np.int64)
    has_value = (
        np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, np.newaxis]
    )
    matrix[has_value] = pc.list_flatten(vectors).to_numpy()
    return matrix
