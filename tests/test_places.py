"""Tests comparing dense areas, map links, footfall and exported features with reference results."""

import json
import random

import numpy as np
import pytest

from poiscape.operators.dense_areas import dense_areas
from poiscape.operators.footfall import FEATURES, FootfallModel
from poiscape.operators.map_links import SAME_AS, link_nearest
from poiscape.plans import clustering, pois, sites
from poiscape.plans.pois_sql import ENRICH_POIS
from poiscape.plans.sites_sql import SITE_FEATURES_AND_VISITS
from poiscape.sources.cluster_json import read_export
from poiscape.vocabulary import DEFAULT_VOCABULARY as WORDS
from tests import dense
from tests.awkward import write_tables
from tests.support import (
    assert_same_rows,
    make_df,
    haversine,
    run_sql,
    collect_tuples,
    read_output_lines,
)

# Degrees of latitude per metre.
DEGREES_PER_METRE = 1 / 111_194.9266


def brute_force_dbscan(points, radius_m, min_pois):
    neighbours = {
        i: [j for j in points if haversine(points[i], points[j]) < radius_m]
        for i in points
    }
    core_labels = {i: i for i in points if len(neighbours[i]) >= min_pois}

    def get_min_label(i):
        return min(
            (core_labels[j] for j in neighbours[i] if j in core_labels), default=None
        )

    while core_labels != (updated := {i: get_min_label(i) for i in core_labels}):
        core_labels = updated
    labels = [get_min_label(i) for i in points]
    return [
        (
            (i, "noise", None, None)
            if label is None
            else (
                i,
                "core" if i in core_labels else "border",
                label,
                labels.count(label),
            )
        )
        for i, label in zip(points, labels)
    ]


def test_dense_areas_match_brute_force_dbscan_at_antimeridian_and_pole(spark, crowded):
    rng = random.Random(4)
    offsets_m = [(rng.gauss(0, 40), rng.gauss(0, 700)) for _ in range(200)]
    positions = [
        (north * DEGREES_PER_METRE, east * DEGREES_PER_METRE % 360 - 180)
        for north, east in offsets_m
    ]
    polar_lats = (90 - rng.uniform(0, 250) * DEGREES_PER_METRE for _ in range(70))
    positions += [(lat, rng.uniform(-180, 180)) for lat in polar_lats]
    positions += [(5.0, 5.0)] * 30 + [(6.0, 6.0)] * 5
    points = dict(zip(rng.sample(range(-500, 500), len(positions)), positions))
    expected = brute_force_dbscan(points, 60, 6)
    assert (
        len({row[2] for row in expected}) > 4 and len({row[1] for row in expected}) == 3
    )
    rows = [*((i, *position) for i, position in points.items()), (999, None, 0.0)]
    actual = dense_areas(
        make_df(spark, "poi_id long, lat double, lon double", rows), 60, 6
    )
    assert_same_rows(actual.drop("lat", "lon"), expected)


def test_border_venue_gets_lowest_area_id_without_merging_areas(spark, tmp_path):
    offsets_m = {0: 0, 30: -190, 20: 190, 99: 5_000}
    offsets_m |= dict.fromkeys(range(31, 39), -380) | dict.fromkeys(range(21, 29), 380)
    venues = [
        (i, 0.0, north * DEGREES_PER_METRE, ["a"], 1.0)
        for i, north in offsets_m.items()
    ]
    data_dir = write_tables(tmp_path, {"venues": venues})
    output_dir = str(tmp_path / "areas")
    actual = clustering.find_dense_areas(spark, data_dir, output_path=output_dir)
    expected = [(0, "border", 20, 10), (20, "core", 20, 10), (30, "core", 30, 9)]
    expected += [(i, "border", 20, 10) for i in range(21, 29)]
    expected += [(i, "border", 30, 9) for i in range(31, 39)]
    assert_same_rows(actual, [*expected, (99, "noise", None, None)])
    exported = read_export(spark, output_dir).select(
        "poi_id", "cluster_id", "cluster_size"
    )
    assert_same_rows(exported, [(i, *area) for i, _, *area in expected])


def test_links_only_mutual_nearest_neighbours(spark):
    def make_pois_df(specs):
        rows = [
            (i, north * DEGREES_PER_METRE, 0.0, labels) for i, north, *labels in specs
        ]
        return make_df(
            spark, "poi_id long, lat double, lon double, categories array<string>", rows
        )

    provider_pois = [
        (1, 0, "Fast Food"),
        (2, 30, "fast_food"),
        (3, 1_000, "a", "b"),
        (4, 2_000, ""),
    ]
    provider_pois += [
        (5, 3_000, "CAFÉ"),
        (7, 4_000, "a"),
        (6, 4_000, "a"),
        (8, 5_000, "a"),
    ]
    map_pois = [
        (1, 10, "FAST_food"),
        (2, 90, "fast food"),
        (4, 995, "a"),
        (3, 1_005 + 5e-7, "b"),
    ]
    map_pois += [(5, 2_000, ""), (6, 3_000, "café"), (7, 4_001, "a"), (8, 5_100.1, "a")]
    links = sorted(
        collect_tuples(
            link_nearest(make_pois_df(provider_pois), make_pois_df(map_pois))
        )
    )
    assert links == [pytest.approx(link) for link in [(1, 1, 10), (3, 3, 5), (6, 7, 1)]]


def test_links_are_exported_as_triples(spark, sample_dir, tmp_path):
    links = collect_tuples(
        pois.link_pois_to_map(spark, sample_dir, output_path=str(tmp_path))
    )
    lines = [
        f"<{WORDS.poi_prefix}{i}> <{SAME_AS}> <{WORDS.node_prefix}{j}> ."
        for i, j, _ in links
    ]
    assert links and sorted(read_output_lines(tmp_path)) == sorted(lines)


def test_leave_one_out_predictions_match_refitting(spark, sample_dir, tmp_path):
    table = np.array(collect_tuples(run_sql(sample_dir, SITE_FEATURES_AND_VISITS)))
    inputs = np.c_[np.ones(len(table)), table[:, 1:4]]
    targets = np.log1p(table[:, 4])

    def fit_ridge(rows):
        normal_matrix = inputs[rows].T @ inputs[rows] + np.diag([0, 1, 1, 1])
        return np.linalg.solve(normal_matrix, inputs[rows].T @ targets[rows])

    indices = np.arange(len(table))
    held_out = np.array([inputs[i] @ fit_ridge(indices != i) for i in indices])
    rmse = np.sqrt(np.mean((held_out - targets) ** 2))
    actual = sites.predict_site_footfall(spark, sample_dir, output_path=str(tmp_path))
    columns = [
        table[:, 0],
        table[:, 4],
        inputs @ fit_ridge(indices),
        held_out,
        np.full(len(table), rmse),
    ]
    assert_same_rows(actual, zip(*(column.tolist() for column in columns)))
    (model,) = map(json.loads, read_output_lines(tmp_path))
    assert [model["intercept"], *map(model["weights"].get, FEATURES)] == pytest.approx(
        fit_ridge(indices)
    )
    assert model["rmse"] == pytest.approx(rmse)


def test_single_site_is_fitted_exactly_and_has_null_held_out_prediction(spark):
    schema = ", ".join(f"{name} long" for name in (*FEATURES, "n_visits"))
    site = make_df(spark, schema, [(0, 0, None, 3)])
    model = FootfallModel.fit(site)
    assert_same_rows(
        site.select(model.fitted(), model.held_out()), [(float(np.log(4)), None)]
    )


def test_exported_features_satisfy_encoding_invariants(spark, sample_dir, tmp_path):
    exported = clustering.export_poi_features(
        spark, sample_dir, output_path=str(tmp_path)
    )
    columns = exported.toArrow().sort_by("poi_id").to_pydict()
    sets = run_sql(sample_dir, ENRICH_POIS).sort_by("poi_id")["categories"].to_pylist()
    labels = dict(collect_tuples(spark.read.parquet(f"{tmp_path}/dimensions")))
    assert (
        [[labels[i] for i in ids] for ids in columns["indices"]]
        == columns["categories"]
        == sets
    )
    assert {*columns["n_dims"]} == {len(labels)}

    vectors = {
        label: v
        for label, _, v in collect_tuples(
            spark.read.parquet(f"{tmp_path}/label_vectors")
        )
    }
    assert np.allclose(
        columns["features"], [np.mean([*map(vectors.get, s)], 0) for s in sets]
    )

    (constant,), distances = {*columns["added_constant"]}, 1 - dense.jaccard_matrix(
        sets
    )
    assert constant == pytest.approx(dense.find_additive_constant(distances), abs=0.005)
    distances += constant * (1 - np.eye(len(sets)))
    points = np.c_[columns["x"], columns["y"]]
    assert dense.scaling_quality(distances, points, np.ones(len(sets))) > 0.99
