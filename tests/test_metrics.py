"""Tests for clustering metrics against known values."""

import pytest
from pyspark.sql import functions as F

from poiscape.operators import metrics
from tests.support import make_df

# The worked example in Manning, Raghavan and Schütze, Introduction to Information Retrieval, 16.3.
TEXTBOOK_CONTINGENCY = [
    (cluster, label, members.count(label))
    for cluster, members in enumerate(["xxxxxo", "xooood", "xxddd"])
    for label in set(members)
]
LARGE_COUNT = 10**11

CASES = {
    "textbook": (
        TEXTBOOK_CONTINGENCY,
        {
            "purity": 0.705882,
            "cluster_entropy": 1.095078,
            "label_entropy": 1.055102,
            "mutual_information": 0.391937,
            "nmi": 0.364562,
            "tp": 20,
            "fp": 20,
            "fn": 24,
            "tn": 72,
            "rand_index": 0.676471,
            "f_score": 0.467626,
        },
    ),
    "one cluster of one class": (
        [(1, "a;b", 2)],
        {"purity": 1, "nmi": 1, "mutual_information": 0, "rand_index": 1, "f_score": 1},
    ),
    "one cluster of two classes": (
        [(1, "a", 3), (1, "b", 7)],
        {"mutual_information": 0, "nmi": 0},
    ),
    "one item": (
        [(1, "a", 1)],
        {"nmi": 1, "rand_index": None, "pair_recall": None, "f_score": None},
    ),
    "singletons": (
        [(1, "a", 1), (2, "a", 1)],
        {"pair_precision": None, "pair_recall": 0},
    ),
    "more pairs than a long holds": (
        [(1, "a", LARGE_COUNT), (2, "b", LARGE_COUNT + 1)],
        {
            "tp": LARGE_COUNT**2,
            "tn": LARGE_COUNT * (LARGE_COUNT + 1),
            "fn": 0,
            "rand_index": 1,
        },
    ),
}


@pytest.fixture(scope="module")
def cells(spark):
    rows = [
        (name, *cell)
        for name, (contingency, _) in CASES.items()
        for cell in contingency
    ]
    return make_df(
        spark, "run_name string, cluster_id long, label string, n long", rows
    )


@pytest.fixture(scope="module")
def scores(cells):
    return {row.run_name: row for row in metrics.compute_scores(cells).collect()}


@pytest.mark.parametrize("case", CASES)
def test_scores_match_known_values(scores, case):
    for metric, value in CASES[case][1].items():
        expected = pytest.approx(value, abs=1e-6) if isinstance(value, float) else value
        assert scores[case][metric] == expected, metric


def test_majority_f_score_ignores_splits_among_minority_members(cells):
    row = (
        metrics.majority_f_score(cells).filter(F.col("run_name") == "textbook").first()
    )
    assert row[1:] == (20, 20, 22, pytest.approx(0.483271, abs=1e-6))
