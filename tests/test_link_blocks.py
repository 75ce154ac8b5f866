"""Tests for multidimensional scaling (MDS) of graphs whose edges span multiple blocks."""

from contextlib import suppress
from pathlib import Path

import numpy as np
from pyspark.sql import functions as F

from poiscape.operators import link_blocks
from poiscape.operators.mds import mds_from_pairs
from poiscape.workspace import as_table
from tests import dense
from tests.support import make_df

PAIRS_SCHEMA = "src long, dst long, distance double"


def test_matrix_products_are_exact_with_adjacent_hubs(spark, monkeypatch):
    monkeypatch.setattr(link_blocks, "BLOCK_LINKS", 80)
    rng = np.random.default_rng(1)
    adjacency = rng.random((60, 60)) < 0.03
    adjacency[:2] = True
    weights = np.triu(adjacency * rng.random((60, 60)), 1)
    rows = [
        (f"v{src:02}", f"v{dst:02}", weights[src, dst])
        for src, dst in np.argwhere(weights)
    ]
    edges = as_table(make_df(spark, "src string, dst string, w double", rows))
    weight_cols = [F.col("w"), F.col("w") ** 2]
    blocks = link_blocks.LinkBlocks(edges, len(rows), weight_cols, [1, 3], np.float64)

    state = blocks.advance(blocks.random_state(2, seed=1), np.eye(3), 2)
    actual = np.stack(
        blocks.values(state, np.eye(7)).toArrow().sort_by("vertex")[1].to_numpy()
    )
    vectors, weights = actual[:, 1:3], weights + weights.T
    assert np.allclose(actual[:, 3:5], weights @ vectors + vectors, rtol=0, atol=1e-12)
    assert np.allclose(
        actual[:, 5:], weights**2 @ vectors + 3 * vectors, rtol=0, atol=1e-12
    )


def make_landmark_distances(n_points: int) -> np.ndarray:
    """Build the distance matrix of a sparse graph with two high-degree landmark vertices."""
    rng = np.random.default_rng(2)
    weights = 0.2 * (rng.random((n_points, n_points)) < 3 / n_points)
    weights[0, ::2], weights[1, 1::2] = 0.9, 0.6
    weights = np.triu(weights, 1)
    return 1 - weights - weights.T - np.eye(n_points)


def run_mds(spark, distances, **options):
    rows = [
        (*pair, distances[*pair]) for pair in np.argwhere(np.triu(distances < 1, 1))
    ]
    embedding = mds_from_pairs(make_df(spark, PAIRS_SCHEMA, rows), **options)
    return embedding.drop("features").toArrow().sort_by("poi_id").to_pandas()


def test_block_mds_finds_minimal_additive_constant(spark, monkeypatch):
    monkeypatch.setattr(link_blocks, "BLOCK_LINKS", 400)
    distances = make_landmark_distances(300)
    off_diagonal = 1 - np.eye(300)
    embedding = run_mds(spark, distances, add_constant=True)
    (constant,), points = {*embedding.added_constant}, np.stack(embedding.coordinates)
    assert list(embedding.poi_id) == list(range(300))
    assert dense.is_euclidean(distances + 1.001 * constant * off_diagonal)
    assert not dense.is_euclidean(distances + 0.999 * constant * off_diagonal)
    assert (
        dense.scaling_quality(distances + constant * off_diagonal, points, np.ones(300))
        > 0.99
    )


def test_block_mds_bounds_shuffle_bytes_per_edge_and_retains_one_state(
    spark, monkeypatch
):
    monkeypatch.setattr(link_blocks, "BLOCK_LINKS", 2_000)
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for d in disk_manager.localDirsString()
            for file in Path(d).rglob("*.data")
        }

    distances = make_landmark_distances(1_500)
    files_before = list_shuffle_files()
    tables_before = set(checkpoint_dir.glob("*/*"))
    points = np.stack(run_mds(spark, distances).coordinates)
    shuffle_bytes = 0
    for file in list_shuffle_files() - files_before:
        # Spark may clean up a finished shuffle at any time.
        with suppress(FileNotFoundError):
            shuffle_bytes += file.stat().st_size
    assert shuffle_bytes < 150 * np.sum(distances < 1)
    assert len(set(checkpoint_dir.glob("*/*")) - tables_before) == 2
    assert dense.scaling_quality(distances, points, np.ones(1_500)) > 0.99


def test_iterations_stay_exact_and_write_under_half_the_state_on_average(
    spark, monkeypatch
):
    monkeypatch.setattr(link_blocks, "BLOCK_LINKS", 8_000)
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    dirs = [
        Path(spark.conf.get("spark.checkpoint.dir")),
        *map(Path, disk_manager.localDirsString()),
    ]

    def list_data_files() -> set[Path]:
        patterns = ("*.parquet", "*.data")
        return {file for d in dirs for pattern in patterns for file in d.rglob(pattern)}

    def collect_state(state) -> np.ndarray:
        return np.stack(
            blocks.values(state, np.eye(16)).toArrow().sort_by("vertex")[1].to_numpy()
        )

    n_points = 10_000
    n_steps = 14
    rng = np.random.default_rng(3)
    ring_edges = [(point, (point + 1) % n_points) for point in range(n_points)]
    edges = as_table(make_df(spark, "src long, dst long", ring_edges))
    blocks = link_blocks.LinkBlocks(edges, n_points, [F.lit(0.25)], [1], np.float64)
    state = blocks.random_state(15, seed=1)
    expected = collect_state(state)
    files_before = list_data_files()
    file_sizes = {}
    for _ in range(n_steps):
        projection = np.linalg.qr(rng.normal(size=(16, 14))).Q
        state, vectors = blocks.advance(state, projection, 2), expected @ projection
        products = vectors + 0.25 * (
            np.roll(vectors, 1, axis=0) + np.roll(vectors, -1, axis=0)
        )
        expected = np.hstack([vectors, products[:, -2:]])
        for file in list_data_files() - files_before:
            # Spark may clean up a finished shuffle at any time.
            with suppress(FileNotFoundError):
                file_sizes[file] = file.stat().st_size
    assert np.allclose(collect_state(state), expected, rtol=0, atol=1e-12)
    assert sum(file_sizes.values()) < n_steps * expected.nbytes / 2
    assert len(state.tables) < n_steps
