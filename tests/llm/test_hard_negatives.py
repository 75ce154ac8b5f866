import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from poiscape.llm import hard_negatives
from poiscape.llm.hard_negatives import (
    MiningConfig,
    top_k_candidate_mask,
    mine_hard_negatives,
    score_with_tree_pruning,
    build_spanning_tree,
)
from tests.support import assert_same_rows, make_df


def run_mining(spark, rows, anchor_stride, config=MiningConfig()):
    df = make_df(
        spark, "vec_id long, embedding array<double>, label int", rows
    ).repartition(3)
    conflicting_columns = {
        name: F.lit(0) for name in ("vector", "score", "rank", "block", "is_anchor")
    }
    return mine_hard_negatives(
        df.withColumns(conflicting_columns),
        F.col("vec_id") % anchor_stride == 0,
        config,
    )


def brute_force_hard_negatives(rows, anchor_stride, config=MiningConfig()):
    quantised = [
        (i, [math.floor(config.scale * x) for x in vector], label)
        for i, vector, label in rows
    ]
    triples = []
    for anchor, anchor_vector, label in (
        row for row in quantised if row[0] % anchor_stride == 0
    ):
        scored = [
            (sum(a * b for a, b in zip(anchor_vector, v)), i, candidate_label)
            for i, v, candidate_label in quantised
        ]
        scored.sort(key=lambda row: (-row[0], row[1]))
        positives = [
            (s, i)
            for s, i, candidate_label in scored
            if candidate_label == label and i != anchor
        ]
        for positive_score, positive in positives[: config.positives]:
            low, high = (
                config.low_percent * positive_score,
                config.high_percent * positive_score,
            )
            negatives = [
                (s, i)
                for s, i, candidate_label in scored
                if candidate_label != label and low <= 100 * s <= high
            ]
            for rank, (score, negative) in enumerate(negatives[: config.negatives], 1):
                triples.append(
                    (anchor, positive, rank, negative, positive_score, score)
                )
    return triples


def generate_clustered_vectors(n_rows, noise):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 8))
    return centres[rng.integers(6, size=n_rows)] + noise * rng.normal(size=(n_rows, 8))


@pytest.mark.parametrize(
    "noise, rule",
    [
        (0.02, MiningConfig()),
        (1.0, MiningConfig()),
        (0.3, MiningConfig(2, 3, 0, 100, scale=2)),
    ],
    ids=["tight", "loose", "ties"],
)
def test_mining_matches_brute_force(spark, monkeypatch, noise, rule):
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 40)
    monkeypatch.setattr(hard_negatives, "SHARD_NUMBERS", 1_500)
    rows = [
        (i - 50, list(v), i % 4 % 3)
        for i, v in enumerate(generate_clustered_vectors(600, noise))
    ]
    expected = brute_force_hard_negatives(rows, 5, rule)
    assert len(expected) > 500
    assert_same_rows(run_mining(spark, rows, 5, rule), expected)


def test_positive_candidates_are_replicated_only_to_same_label_blocks(
    spark, monkeypatch, crowded
):
    original_candidates = hard_negatives._CandidateGrid.candidates
    captured = {}

    def spy_candidates(grid, anchors, *, same_label):
        captured[same_label] = original_candidates(grid, anchors, same_label=same_label)
        return captured[same_label]

    monkeypatch.setattr(hard_negatives._CandidateGrid, "candidates", spy_candidates)
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", 6)
    # Label 0 has a third of the rows and fills three blocks. Label 99 has no anchor.
    labels = [99 if i % 30 == 1 else max(i // 30 - 2, 0) for i in range(270)]
    rows = [
        (i, list(v), labels[i])
        for i, v in enumerate(generate_clustered_vectors(270, 0.3))
    ]
    assert_same_rows(run_mining(spark, rows, 5), brute_force_hard_negatives(rows, 5))
    assert captured[True].count() == 3 * 87 + 6 * 29


def test_bounds_hold_and_prune_most_candidates_for_clustered_anchors():
    anchors = np.floor(256 * generate_clustered_vectors(300, 0.01)).astype(int)
    candidates = np.floor(256 * generate_clustered_vectors(3_000, 1.0)).astype(int)
    exact = anchors @ candidates.T
    eligible_mask = np.ones(len(candidates), bool)

    def select_candidates(anchor, lower, upper):
        assert (lower <= exact[anchor]).all() and (exact[anchor] <= upper).all()
        max_score = exact[anchor].max()
        return top_k_candidate_mask(
            lower, upper, eligible_mask, [(0.3 * max_score, 0.9 * max_score)], 10
        )

    results = list(score_with_tree_pruning(anchors, candidates, select_candidates))
    assert sorted(anchor for anchor, *_ in results) == list(range(300))
    assert all(
        (scores == exact[anchor, rows]).all() for anchor, rows, scores in results
    )
    assert sum(len(rows) for _, rows, _ in results) < 0.1 * exact.size


@pytest.mark.parametrize("bits", [9, 12, 24, 29])
def test_scores_are_exact_across_component_bit_widths(bits):
    vectors = np.random.default_rng(bits).integers(
        2 ** (bits - 1), 2**bits, size=(40, 8)
    )
    results = score_with_tree_pruning(
        vectors[:5], vectors, lambda *_: np.ones(40, bool)
    )
    assert all(
        (scores == vectors @ vectors[anchor]).all() for anchor, _, scores in results
    )


def test_builds_minimum_spanning_tree_over_anchors():
    edge_lengths, children = build_spanning_tree(
        np.array([[3.0, 4], [3, 14], [3, 5], [0, 0], [3, 5], [3, 7]])
    )
    assert list(edge_lengths) == [5, 7, 1, 5, 0, 2]
    assert children == [[2, 3], [], [5, 4], [], [], [1]]


def test_score_range_bounds_are_inclusive(spark):
    values = {0: 1, 1: 100, 2: 29, 3: 30, 4: 90, 5: 91}
    rows = [(i, [value], int(i > 1)) for i, value in values.items()]
    actual = run_mining(spark, rows, 100, MiningConfig(scale=1))
    assert_same_rows(actual, [(0, 1, 1, 4, 100, 90), (0, 1, 2, 3, 100, 30)])


def test_handles_edge_case_rows(spark):
    valid = [
        (i, list(v), i % 2) for i, v in enumerate(generate_clustered_vectors(40, 0.5))
    ]
    valid += [(40, [], 0), (41, [1.0], 1), (42, [0.5] * 3_000, 0), (44, [0.0] * 8, 5)]
    valid += [
        (48, [4e6 + 0.25] * 2, 7),
        (49, [4e6 + 0.75] * 2, 7),
        (50, [3e6 + 0.125] * 2, 8),
    ]
    invalid = [
        (52, None, 0),
        (56, [1.0] * 8, None),
        (None, [1.0] * 8, 0),
        (60, [1.0, None], 1),
    ]
    invalid += [
        (64, [math.nan], 0),
        (68, [-math.inf], 1),
        (72, [1e30], 1),
        (4, [9.0] * 8, 1),
    ]
    assert_same_rows(
        run_mining(spark, valid + invalid + valid[:9], 4),
        brute_force_hard_negatives(valid, 4),
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, [1.0], 0)], [(0, [1.0], 0)], [(0, [], 0), (1, [], 0)]]
)
def test_too_few_rows_return_no_triples(spark, rows):
    actual = run_mining(spark, rows, 2)
    assert actual.collect() == [] and dict(actual.dtypes)["rank"] == "int"
