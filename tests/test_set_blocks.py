"""Tests for the MDS additive constant search when category sets span many blocks."""

from collections import Counter

import numpy as np

from poiscape.operators import mds, set_blocks
from poiscape.workspace import materialize
from tests import dense
from tests.support import make_df


def compute_min_eigenvalue(similarities, weights, constant) -> float:
    """Return the smallest eigenvalue of the MDS matrix; ``weights`` are the POI counts per set."""
    sqrt_weights = np.sqrt(weights)
    centring = (
        np.eye(len(weights)) - np.outer(sqrt_weights, sqrt_weights) / weights.sum()
    )
    squared = (1 - similarities + constant) ** 2 * np.outer(sqrt_weights, sqrt_weights)
    squared -= constant**2 * np.eye(len(weights))
    return np.linalg.eigvalsh(-centring @ squared @ centring / 2)[0]


def test_skewed_sets_across_many_blocks_converge_in_few_iterations(spark, monkeypatch):
    monkeypatch.setattr(set_blocks, "BLOCK_SETS", 256)
    rng = np.random.default_rng(3)
    label_weights = 1 / np.arange(1, 25) ** 1.5
    samples = rng.choice(24, (40_000, 3), p=label_weights / label_weights.sum())
    counts = Counter(
        tuple(sorted({f"l{label}" for label in sample})) for sample in samples
    )
    rows = [
        (set_id, list(labels), n) for set_id, (labels, n) in enumerate(counts.items())
    ]
    sets = materialize(
        make_df(spark, "set_id long, categories array<string>, n long", rows)
    )

    constant = (
        mds.encode_mds(sets, add_constant=True, max_iterations=12)
        .first()
        .added_constant
    )
    dense_inputs = dense.jaccard_matrix(list(counts)), np.array([*counts.values()])
    margin = 0.002 * (1 + constant)
    assert compute_min_eigenvalue(*dense_inputs, constant + margin) > -1e-6
    assert compute_min_eigenvalue(*dense_inputs, constant - margin) < -1e-6


def test_constant_is_not_converged_while_it_can_still_increase():
    def has_converged(history, axis_error=0.0):
        *previous, latest = np.array(history)
        estimate = mds._Estimate(latest[0], latest, 0.5, axis_error, None, None, None)
        return mds._has_converged(estimate, previous, mds.TOLERANCE)

    stable_history = [(1.2, 0.9)] * 5
    assert has_converged(stable_history)
    assert not has_converged(stable_history[:4])
    assert not has_converged(stable_history, axis_error=0.02)
    assert not has_converged([(1.2 + 0.003 * step, 0.9) for step in range(5)])
    assert not has_converged([(1.2, 0.9 + 0.03 * step) for step in range(5)])
