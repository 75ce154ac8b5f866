"""Tests for the visit pairing rules and for counting pairs without materializing them."""

from bisect import bisect_left, bisect_right
from datetime import UTC, datetime, timedelta

import pytest

from poiscape.operators import stay_points as stays
from poiscape.operators.visit_pairs import summarize_user_pairs
from poiscape.operators.visits import filter_long_visits
from poiscape.plans.mobility import approx_dwell_quantiles
from poiscape.plans.mobility_sql import DWELLS_PER_REGION
from tests.support import (
    assert_same_rows,
    make_df,
    run_sql,
    shuffled_rows,
    collect_tuples,
)

SCHEMA = "visit_id long, user_id string, lat double, lon double, start_ts timestamp, end_ts timestamp"
PLACES = {
    "A": (48.2, 0.0),
    "B": (48.21, 0.0),
    "same latitude": (48.2, 0.005),
    "far": (48.3, 0.0),
}


def make_hourly_visits(*places):
    return [(place, 60 * hour, 10) for hour, place in enumerate(places)]


# Per scenario: each user's (place, start, minutes) visits and the expected A-to-B support per method.
SCENARIOS = {
    "a single pair is too few": ([make_hourly_visits("A", "B")], None, None),
    "users add up": ([make_hourly_visits("A", "B")] * 2, 2, 2),
    "all later visits count": ([make_hourly_visits("A", "B", "A", "B")], 3, 2),
    "latitudes must differ": (
        [make_hourly_visits("A", "same latitude")] * 2,
        None,
        None,
    ),
    "places must be near": ([make_hourly_visits("A", "far")] * 2, None, None),
    "a detour breaks only direct moves": (
        [make_hourly_visits("A", "far", "B")] * 2,
        2,
        None,
    ),
    "five minutes are too short": ([[("A", 0, 5), ("B", 60, 10)]] * 2, None, None),
    "visits must not touch": ([[("A", 0, 10), ("B", 10, 10)]] * 2, None, None),
}


@pytest.fixture(scope="module")
def found(spark):
    """Return the stay points from both methods, isolating scenarios by longitude offset."""
    rows = []
    for lon_offset, (users, *_) in enumerate(SCENARIOS.values()):
        for user, visits in enumerate(users):
            for place, start, minutes in visits:
                lat, lon = PLACES[place]
                start_ts = datetime(2024, 3, 1, tzinfo=UTC) + timedelta(minutes=start)
                interval = (start_ts, start_ts + timedelta(minutes=minutes))
                rows.append(
                    (
                        len(rows),
                        f"{lon_offset}-{user}",
                        lat,
                        lon + lon_offset,
                        *interval,
                    )
                )
    visits = filter_long_visits(make_df(spark, SCHEMA, rows))
    return [
        method(visits).collect()
        for method in (stays.stay_points, stays.consecutive_stay_points)
    ]


@pytest.mark.parametrize("scenario", SCENARIOS)
def test_pairing_rules(found, scenario):
    lon = list(SCENARIOS).index(scenario)
    for points, support in zip(found, SCENARIOS[scenario][1:], strict=True):
        actual = [tuple(point) for point in points if round(point.lon) == lon]
        expected = (48.2, lon, 48.21, lon, pytest.approx(48.205), lon, support)
        assert actual == ([expected] if support else [])


def test_high_volume_user_support_does_not_overflow_32_bits(spark):
    """One user alternates between two places: ten billion pairs, none of them materialized."""
    n_cycles = 100_000
    visits = spark.range(2 * n_cycles).selectExpr(
        "'kiosk' AS user_id",
        "id % 2 * 1e-3 AS lat",
        "0e0 AS lon",
        "timestamp_seconds(id * 400) AS start_ts",
        "timestamp_seconds(id * 400 + 301) AS end_ts",
    )
    expected = [
        (0.0, n_cycles * (n_cycles + 1) // 2),
        (0.001, n_cycles * (n_cycles - 1) // 2),
    ]
    assert_same_rows(stays.stay_points(visits).select("lat1", "support"), expected)


def test_simultaneous_visits_of_high_volume_user_are_counted_without_collecting(spark):
    visits = spark.range(60_000).selectExpr(
        "'kiosk' AS user_id",
        "id % 2 * 1e-3 AS lat",
        "0e0 AS lon",
        "timestamp_seconds(id % 2 * 1000) AS start_ts",
        "timestamp_seconds(id % 2 * 1000 + 600) AS end_ts",
    )
    assert_same_rows(stays.stay_points(visits).select("support"), [(30_000**2,)])


def test_trajectory_of_unique_positions_avoids_self_join(spark):
    """Two visits at the origin are followed by 50,000 at distinct positions, all within range."""
    visits = spark.range(-1, 50_001).selectExpr(
        "'courier' AS user_id",
        "greatest(id, 0) * 1e-7 AS lat",
        "0e0 AS lon",
        "timestamp_seconds(id * 400) AS start_ts",
        "timestamp_seconds(id * 400 + 301) AS end_ts",
    )
    points = stays.stay_points(visits).groupBy("lat1", "support").count()
    assert_same_rows(points, [(0.0, 2, 50_000)])


def test_trajectory_routes_are_aggregated_before_shuffle(spark):
    n_visits = 2_000
    visits = spark.range(n_visits).selectExpr(
        "'courier' AS user_id",
        "0.01 + id * 1e-7 AS lat",
        "0.01e0 AS lon",
        "timestamp_seconds(id * 400) AS start_ts",
        "timestamp_seconds(id * 400 + 301) AS end_ts",
    )
    with shuffled_rows(spark) as shuffle_counts:
        ((*counts, mean_distance),) = collect_tuples(summarize_user_pairs(visits))
    assert counts == ["courier", n_visits, *2 * [n_visits * (n_visits - 1) // 2]]
    assert mean_distance == pytest.approx((n_visits + 1) / 3 * 0.0111226, rel=1e-4)
    assert sum(shuffle_counts) < 30 * n_visits


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_approx_dwell_quantiles_are_observed_values_within_rank_tolerance(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    estimates = sorted(collect_tuples(approx_dwell_quantiles(spark, data_dir)))
    regions = sorted(collect_tuples(run_sql(data_dir, DWELLS_PER_REGION)))
    for estimate, (*cell, dwell_times) in zip(estimates, regions, strict=True):
        assert estimate[:3] == (*cell, len(dwell_times))
        for quantile, dwell_time in zip((0.25, 0.5, 0.9), estimate[3:], strict=True):
            assert dwell_time in dwell_times
            assert (
                bisect_left(dwell_times, dwell_time)
                <= (quantile + 0.01) * len(dwell_times) + 1
            )
            assert (
                bisect_right(dwell_times, dwell_time)
                >= (quantile - 0.01) * len(dwell_times) - 1
            )
