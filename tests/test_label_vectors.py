"""Tests for count-based skip-gram: co-occurrence counts, gradients and embedding quality."""

from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from poiscape.operators import label_vectors
from poiscape.operators.label_vectors import (
    LabelVectors,
    SkipGram,
    count_co_occurrences,
)
from poiscape.operators.pois import clean_venues
from poiscape.operators.similarity import build_category_sets
from tests import dense
from tests.support import assert_same_rows, make_df, collect_tuples

SETS_SCHEMA = "set_id long, categories array<string>, n long"
SAMPLE_SETS = [
    (1, ["a", "b", "c"], 3),
    (2, ["a", "b"], 2),
    (3, ["c", "d e"], 1),
    (4, ["alone"], 9),
]


def train_label_vectors(sets) -> np.ndarray:
    return np.array(
        [vector for *_, vector in sorted(collect_tuples(LabelVectors(sets).table()))]
    )


def test_co_occurrences_are_counted_once_per_poi_and_scale_linearly_with_set_size(
    spark,
):
    pair_counts = Counter(
        pair for _, labels, n in SAMPLE_SETS for pair in n * [*permutations(labels, 2)]
    )
    expected = [(*pair, n) for pair, n in pair_counts.items()]
    assert_same_rows(
        count_co_occurrences(make_df(spark, SETS_SCHEMA, SAMPLE_SETS), 10), expected
    )
    large_set_pairs = collect_tuples(
        count_co_occurrences(
            make_df(spark, SETS_SCHEMA, [(1, [*map(str, range(500))], 1)]), 10
        )
    )
    assert all(
        {*Counter(row[side] for row in large_set_pairs).values()} == {10}
        for side in (0, 1)
    )


def test_skip_gram_gradient_matches_finite_differences():
    words, contexts, counts = np.array([[0, 0, 1, 2], [0, 1, 1, 0], [5, 1, 2, 7]])
    word_counts = np.array([6, 2, 7])
    context_counts = np.array([12, 3])
    noise_probs = context_counts**0.75 / (context_counts**0.75).sum()

    def objective(vectors):
        scores = vectors[:3] @ vectors[3:].T
        positive_loss = counts @ np.log1p(np.exp(-scores[words, contexts]))
        return -positive_loss - 5 * word_counts @ np.log1p(np.exp(scores)) @ noise_probs

    vectors = np.random.default_rng(1).normal(size=(5, 4))
    deltas = 1e-6 * np.eye(20).reshape(20, 5, 4)
    expected = [
        (objective(vectors + dx) - objective(vectors - dx)) / 2e-6 for dx in deltas
    ]
    model = SkipGram(words, contexts, counts, negatives=5)
    actual = (
        model.gradient(vectors[:3], vectors[3:], np.arange(2)) * model.weights[:, None]
    )
    assert np.allclose(actual.ravel(), expected, atol=1e-4)


def test_training_is_invariant_to_count_scaling(spark):
    sets = make_df(spark, SETS_SCHEMA, SAMPLE_SETS)
    assert np.allclose(
        train_label_vectors(sets),
        train_label_vectors(sets.withColumn("n", F.col("n") * 2**40)),
        atol=1e-4,
    )


@pytest.mark.parametrize(
    "tile_pairs, noise", [(10**6, 512), (1_000, 32)], ids=["whole", "tiled"]
)
def test_co_occurring_labels_are_more_similar(
    spark, sample_dir, monkeypatch, tile_pairs, noise
):
    monkeypatch.setattr(label_vectors, "TILE_PAIRS", tile_pairs)
    monkeypatch.setattr(label_vectors, "_NOISE_CONTEXTS", noise)
    venues = clean_venues(spark.read.parquet(f"{sample_dir}/../sf0.1/venues.parquet"))
    label_sets = [labels for (labels,) in collect_tuples(venues.select("categories"))]
    assert (
        dense.cosine_gap(label_sets, train_label_vectors(build_category_sets(venues)))
        > 0.3
    )
