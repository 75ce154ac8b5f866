"""Check counts of end-before-start event pairs against brute force."""

import random

import pytest

from poiscape.operators import timelines
from tests.support import assert_same_rows, make_df

EVENTS_SCHEMA = "array<struct<tick: long, n: long>>"


def assert_counts_all_pairs(spark, cases):
    rows = [(case_id, *case) for case_id, case in enumerate(cases)]
    events = make_df(
        spark, f"id long, ends {EVENTS_SCHEMA}, starts {EVENTS_SCHEMA}", rows
    ).coalesce(1)
    expected = [
        (case_id, sum(n * m for end, n in ends for start, m in starts if end < start))
        for case_id, ends, starts in rows
    ]
    assert_same_rows(
        timelines.with_n_pairs(timelines.with_running_counts(events)), expected
    )


@pytest.mark.parametrize("lopsided", [1, 4, 1_000])
def test_pair_counts_are_exact_with_ties_weights_and_extreme_times(
    spark, monkeypatch, lopsided
):
    monkeypatch.setattr(timelines, "LOPSIDED", lopsided)
    rng = random.Random(1)
    ticks = [-(2**63) // 10**6, *range(-5, 6), 2**63 // 10**6]

    def make_events(size):
        return [(rng.choice(ticks), rng.randint(1, 10**6)) for _ in range(size)]

    sizes = 1, 2, 3, 7, 8, 9, 32
    assert_counts_all_pairs(
        spark,
        [
            (make_events(n_ends), make_events(n_starts))
            for n_ends in sizes
            for n_starts in sizes
        ],
    )


def test_skewed_pair_avoids_full_scan_of_longer_timeline(spark, monkeypatch):
    def add_pairs_stub(batch):
        assert len(batch["ends"].flatten()) == len(batch["starts"].flatten()) == 0
        return batch.select(["id", "n_pairs"])

    monkeypatch.setattr(timelines, "_add_pairs", add_pairs_stub)
    long_timeline = [(tick, 2) for tick in range(5_000)]
    short_timeline = [(1_234, 1), (4_999, 3)]
    assert_counts_all_pairs(
        spark, [(long_timeline, short_timeline), (short_timeline, long_timeline)]
    )
