"""Check distance and bounding-box searches against brute force."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from poiscape.operators import skew
from poiscape.operators.point_tree import PointTree
from poiscape.operators.sites import find_nearby_clusters, evaluate_sites
from poiscape.operators.spatial import radius_join
from tests.support import (
    NO_BROADCAST_OR_AQE,
    assert_same_rows,
    make_df,
    haversine,
    sql_settings,
)

SITES_SCHEMA = "site long, lat double, lon double"
POINTS_SCHEMA = "point long, lat double, lon double"
MEMBERS_SCHEMA = (
    "cluster_id long, lat double, lon double, categories array<string>, rating double"
)


def generate_positions(
    seed: int, count: int, stddev: float
) -> list[tuple[int, float, float]]:
    """Generate (id, lat, lon) rows around a city, the antimeridian and both poles."""
    rng = random.Random(seed)
    rows = [(0, 90.0, 12.0), (1, 10.0, 180.0), (2, 10.0, -180.0)]
    while len(rows) < count:
        lat, lon = rng.choice(
            [(48.2, 16.4), (10, 180), (70, -180), (90, None), (-90, None)]
        )
        lat += rng.gauss(0, stddev)
        lon = rng.uniform(-180, 180) if lon is None else lon + rng.gauss(0, stddev)
        if abs(lat) <= 90:
            rows.append((len(rows), lat, (lon + 180) % 360 - 180))
    return rows


def within(sites, points, radius):
    pairs = (
        (site, point, haversine(a, b)) for site, *a in sites for point, *b in points
    )
    return [pair for pair in pairs if pair[2] < radius]


@pytest.mark.parametrize("radius", [0.5, 200, 300_000, 6_000_000, 25_000_000])
def test_radius_join_finds_every_pair_once(spark, radius):
    stddev = min(radius / 100_000, 40)
    sites = generate_positions(1, 120, stddev)
    points = generate_positions(2, 200, stddev)
    pairs = radius_join(
        make_df(spark, SITES_SCHEMA, sites),
        make_df(spark, POINTS_SCHEMA, points),
        radius,
    )
    expected = [(site, point) for site, point, _ in within(sites, points, radius)]
    assert_same_rows(pairs.select("site", "point"), expected)


def test_radius_join_includes_boundary_only_when_inclusive(spark):
    site = make_df(spark, SITES_SCHEMA, [(1, 48.2, 16.37)])
    point = make_df(spark, POINTS_SCHEMA, [(2, 48.21, 16.37)])
    distance_m = (
        radius_join(site, point, 2_000, earth_radius=6_372_800).first().distance_m
    )
    assert distance_m == pytest.approx(1_112.26, abs=0.01)
    assert radius_join(site, point, distance_m, earth_radius=6_372_800).isEmpty()
    assert not radius_join(
        site, point, distance_m, earth_radius=6_372_800, inclusive=True
    ).isEmpty()


@pytest.mark.parametrize("radius", [200, 3_000_000])
def test_tree_totals_match_brute_force(spark, crowded, radius):
    sites = generate_positions(3, 100, radius / 150_000)
    points = generate_positions(4, 900, radius / 150_000)
    totals = PointTree(make_df(spark, POINTS_SCHEMA, points), radius).totals(
        make_df(spark, SITES_SCHEMA, sites), ["point"]
    )
    expected = Counter()
    for site, point, _ in within(sites, points, radius):
        expected[site] += point
    assert_same_rows(totals.select("site", "point"), expected.items())


@pytest.mark.parametrize("radius", [500, math.inf])
def test_tree_finds_nearest_neighbour_at_any_distance(spark, crowded, radius):
    sites = generate_positions(5, 60, 0.01)[3:] + [
        (100 + n, *coords) for n, *coords in generate_positions(6, 60, 40)[3:]
    ]
    points = generate_positions(7, 600, 0.01)
    nearest = PointTree(make_df(spark, POINTS_SCHEMA, points), radius).nearest(
        make_df(spark, SITES_SCHEMA, sites), ["point"]
    )
    farthest_first = sorted(within(sites, points, radius), key=lambda p: (-p[2], -p[1]))
    expected = {site: point for site, point, _ in farthest_first}
    assert_same_rows(nearest.select("site", "point"), expected.items())


def test_dense_points_within_radius_are_counted_without_pairwise_join(spark):
    dense_points = spark.range(40_000).selectExpr(
        "id % 200 * 2e-6 AS lat", "id div 200 * 2e-6 AS lon"
    )
    tree = PointTree(dense_points.selectExpr("*", "1 AS n"), 200)
    assert tree.cover(dense_points).points.isEmpty()
    assert_same_rows(
        tree.totals(dense_points, ["n"]).groupBy("n").count(), [(40_000, 40_000)]
    )


def test_dense_sites_around_one_point_are_spread_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(skew, "SALT_ROWS", 400)
    sites = [(site, 48.2 + site * 1e-8, 16.4) for site in range(20_000)]
    with sql_settings(spark, NO_BROADCAST_OR_AQE):
        tree = PointTree(
            make_df(spark, POINTS_SCHEMA, [(1, 48.2, 16.4), (2, 10.0, 10.0)]), 200
        )
        pairs = tree.cover(make_df(spark, SITES_SCHEMA, sites)).points
        actual = pairs.select(
            "site", "point", F.spark_partition_id().alias("task")
        ).toArrow()
    assert_same_rows(actual.drop_columns("task"), [(site, 1) for site, *_ in sites])
    assert max(Counter(actual["task"].to_pylist()).values()) < len(sites) / 2


def test_null_join_key_never_matches(spark, crowded):
    rows = [(1, 0.0, 0.0, "bar"), (2, 0.0, 0.0, None)]
    tree = PointTree(make_df(spark, f"{POINTS_SCHEMA}, kind string", rows), on=["kind"])
    nearest = tree.nearest(
        make_df(spark, f"{SITES_SCHEMA}, kind string", rows), ["point"]
    )
    assert_same_rows(nearest.select("site", "point"), [(1, 1)])


@pytest.mark.parametrize("half_width", [0.05, 0.0012])
def test_bounding_box_search_matches_brute_force_at_boundaries(spark, half_width):
    rng = random.Random(8)

    def sample_centre():
        return round(rng.uniform(-2, 2) * half_width, 3)

    def sample_near_edge():
        edge = sample_centre() + rng.choice([-half_width, half_width])
        return rng.choice(
            [edge, math.nextafter(edge, 1), math.nextafter(edge, -1), edge + 3e-4]
        )

    sites = [(site, sample_centre(), sample_centre()) for site in range(300)]
    members = [
        (rng.randrange(150), sample_near_edge(), sample_near_edge(), [], None)
        for _ in range(500)
    ]
    expected = {
        (site, cluster)
        for site, y, x in sites
        for cluster, lat, lon, *_ in members
        if y - half_width <= lat < y + half_width
        and x - half_width < lon < x + half_width
    }
    actual = find_nearby_clusters(
        make_df(spark, SITES_SCHEMA, sites),
        make_df(spark, MEMBERS_SCHEMA, members),
        half_width,
    )
    assert_same_rows(actual.select("site", "cluster_id"), expected)


def test_evaluate_sites_reports_competitors_and_suitability(spark):
    members = [
        (1, 10.0, 10.0, ["Bakery"], 3.0),
        (1, None, None, ["Bar", "Wine Bar"], 3.5),
        (1, 50.0, 50.0, ["Barber"], None),
    ]
    sites = [
        (10.0005, 10.0, category) for category in ("Bar", "Bakery", "bar", None)
    ] + [(0, 0, "Bar")]
    evaluations = evaluate_sites(
        make_df(spark, "lat double, lon double, category string", sites),
        make_df(spark, MEMBERS_SCHEMA, members),
    )
    assert_same_rows(
        evaluations.select(
            "site_lat", "category", "n_competitors", "best_rating", "good_site"
        ),
        [
            (10.001, "Bar", 2, 3.5, False),
            (10.001, "Bakery", 1, 3.0, True),
            (10.001, "bar", 0, None, True),
            (10.001, None, 0, None, True),
            (0.0, "Bar", 0, None, None),
        ],
    )
