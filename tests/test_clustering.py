"""Encoding and clustering tests: small known-answer cases and quality checks on sample data."""

import random
from itertools import combinations
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from poiscape.jobs import clustering as clustering_job
from poiscape.operators import mds, set_blocks
from poiscape.operators import kmeans as kmeans_module
from poiscape.operators.encoders import multi_hot
from poiscape.operators.graphs import build_similarity_edges
from poiscape.operators.kmeans import prepare_features, kmeans
from poiscape.operators.label_vectors import LabelVectors
from poiscape.operators.mds import NotConvergedError, mds_from_pairs
from poiscape.operators.pois import clean_venues
from poiscape.operators.power_iteration import (
    compute_category_scores,
    cluster_scores,
    compute_graph_scores,
)
from poiscape.operators.similarity import (
    filter_categorized,
    build_category_sets,
    spread_to_pois,
)
from poiscape.plans import clustering
from poiscape.plans.pois_sql import ENRICH_POIS
from poiscape.plans.scores_sql import WRITE_METRICS_CSV
from poiscape.plans.similarity_sql import POWER_ITERATION_SCORES
from poiscape.sources.cluster_json import read_export
from poiscape.sources.csv_files import read_scores_csv
from tests import dense
from tests.awkward import write_tables
from tests.support import (
    assert_same_rows,
    make_df,
    run_sql,
    shuffled_rows,
    collect_tuples,
    read_output_lines,
)

POIS_SCHEMA = "poi_id long, categories array<string>"
PAIRS_SCHEMA = "src long, dst long, distance double"


def to_sorted_pandas(df, sort_key="poi_id") -> pd.DataFrame:
    vector_cols = [name for name, dtype in df.dtypes if dtype == "vector"]
    return df.drop(*vector_cols).toArrow().sort_by(sort_key).to_pandas()


def groups(assignments: pd.DataFrame) -> set[frozenset]:
    return {frozenset(ids) for _, ids in assignments.groupby("cluster_id").poi_id}


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def venues(spark, data_dir) -> pd.DataFrame:
    raw_venues = spark.read.parquet(f"{data_dir}/venues.parquet")
    return to_sorted_pandas(filter_categorized(clean_venues(raw_venues)))


def build_distance_matrix(edges, sorted_ids) -> np.ndarray:
    edges = edges.toPandas()
    assert {*sorted_ids} == {*edges.src, *edges.dst}
    src, dst = (np.searchsorted(sorted_ids, edges[column]) for column in ("src", "dst"))
    distances = 1 - np.eye(len(sorted_ids))
    distances[src, dst] = distances[dst, src] = 1 - edges.weight
    return distances


def assert_good_kmeans(points, clusters, k=10):
    clusters = np.asarray(clusters)
    assert {*clusters} <= {*range(k)} and len({*clusters}) >= k / 2
    assert len({*zip(map(tuple, points), clusters, strict=True)}) == len(
        {*map(tuple, points)}
    )
    assert dense.nearest_centroid_fraction(points, clusters) >= 0.85


class TestEncoders:
    def test_multi_hot_has_one_sorted_dimension_per_label(self, spark):
        pois = make_df(
            spark,
            POIS_SCHEMA,
            [(1, ["a", "b"]), (2, ["b", "c"]), (3, ["b", "d"]), (4, [])],
        )
        vectors = {
            row.poi_id: row.features.toArray().tolist()
            for row in multi_hot(pois).collect()
        }
        assert vectors == {
            1: [1, 1, 0, 0],
            2: [0, 1, 1, 0],
            3: [0, 1, 0, 1],
            4: [0, 0, 0, 0],
        }

    def test_single_label_has_nonzero_vector(self, spark):
        (row,) = (
            LabelVectors(
                build_category_sets(make_df(spark, POIS_SCHEMA, [(1, ["only"])]))
            )
            .table()
            .collect()
        )
        assert row[:2] == ("only", 1) and len(row.vector) == 100 and any(row.vector)

    def test_every_label_has_finite_vector(self, spark, data_dir, venues):
        labels = to_sorted_pandas(
            clustering.category_word_vectors(spark, data_dir), "label"
        )
        assert list(labels.n_venues) == list(
            dense.multi_hot(venues.categories).sum(axis=0)
        )
        assert np.isfinite(np.stack(labels.vector)).all()

    def test_cooccurring_labels_have_higher_cosine_similarity(self, spark, sample_dir):
        raw_venues = spark.read.parquet(f"{sample_dir}/venues.parquet")
        label_sets = to_sorted_pandas(clean_venues(raw_venues)).categories
        labels = to_sorted_pandas(
            clustering.category_word_vectors(spark, sample_dir), "label"
        )
        assert dense.cosine_gap(label_sets, np.stack(labels.vector)) > 0.3

    def test_venue_embedding_is_mean_of_label_vectors(self, spark, data_dir, venues):
        encoded = to_sorted_pandas(clustering.encode_word2vec(spark, data_dir))
        features = np.stack(encoded.features)
        weights = (
            dense.multi_hot(venues.categories) / encoded.n_labels.to_numpy()[:, None]
        )
        assert features.shape == (len(venues), 100) and features.any(axis=1).all()
        assert (
            np.abs(weights @ np.linalg.lstsq(weights, features)[0] - features).max()
            < 1e-6
        )


class TestScaling:
    def test_preserves_distances_between_three_points(self, spark):
        pairs = make_df(spark, PAIRS_SCHEMA, [(0, 2, 0.5), (0, 3, 1.0), (2, 3, 1.0)])
        points = np.abs(np.stack(to_sorted_pandas(mds_from_pairs(pairs)).coordinates))
        assert np.allclose(
            points, [[0.322749, 0.25], [0.322749, 0.25], [0.645497, 0]], atol=1e-6
        )

    def test_two_points_embed_in_one_dimension(self, spark):
        embedding = to_sorted_pandas(
            mds_from_pairs(make_df(spark, PAIRS_SCHEMA, [(1, 2, 0.4)]))
        )
        assert np.allclose(
            np.abs(np.stack(embedding.coordinates)), [[0.2, 0], [0.2, 0]]
        )

    def test_converges_to_dense_mds_with_high_degree_vertex(self, spark, awkward_dir):
        venue_pairs = spark.read.parquet(f"{awkward_dir}/venue_pairs.parquet")
        edges = build_similarity_edges(venue_pairs)
        pairs = edges.withColumn("distance", 1 - F.col("weight"))
        embedding = to_sorted_pandas(mds_from_pairs(pairs, tolerance=1e-4))
        points = np.stack(embedding.coordinates)
        distances = build_distance_matrix(edges, embedding.poi_id)
        assert dense.scaling_quality(
            distances, points, np.ones(len(embedding))
        ) == pytest.approx(1)

    def test_sparse_graph_approximates_dense_mds(self, spark, sample_dir):
        embedding = to_sorted_pandas(clustering.mds_from_pairs(spark, sample_dir))
        venue_pairs = spark.read.parquet(f"{sample_dir}/venue_pairs.parquet")
        distances = build_distance_matrix(
            build_similarity_edges(venue_pairs), embedding.poi_id
        )
        points = embedding[["x", "y"]].to_numpy()
        assert dense.scaling_quality(distances, points, np.ones(len(embedding))) > 0.99

    def test_weighted_category_sets_match_dense_mds(self, spark, awkward_dir):
        raw_venues = spark.read.parquet(f"{awkward_dir}/venues.parquet")
        pois = clean_venues(raw_venues)
        venues = to_sorted_pandas(filter_categorized(pois))
        embedding = mds.encode_mds(build_category_sets(pois), tolerance=1e-4).drop(
            "features"
        )
        points = np.stack(to_sorted_pandas(spread_to_pois(pois, embedding)).coordinates)
        assert dense.category_scaling_quality(
            venues.categories, points
        ) == pytest.approx(1)

    @pytest.mark.parametrize("n_labels", [500, 2_000])
    def test_maintains_quality_with_uniformly_distributed_labels(self, spark, n_labels):
        rng = random.Random(1)
        sizes = (rng.randint(2, 5) for _ in range(2_500))
        label_sets = [
            sorted({f"l{rng.randrange(n_labels)}" for _ in range(size)})
            for size in sizes
        ]
        pois = make_df(spark, POIS_SCHEMA, enumerate(label_sets))
        embedding = spread_to_pois(
            pois, mds.encode_mds(build_category_sets(pois)).drop("features")
        )
        assert (
            dense.category_scaling_quality(
                label_sets, np.stack(to_sorted_pandas(embedding).coordinates)
            )
            > 0.98
        )

    def test_raises_when_not_converged(self, spark, awkward_dir):
        venue_pairs = spark.read.parquet(f"{awkward_dir}/venue_pairs.parquet")
        edges = build_similarity_edges(venue_pairs)
        with pytest.raises(NotConvergedError):
            mds_from_pairs(
                edges.withColumn("distance", 1 - F.col("weight")), max_iterations=2
            )

    def test_minimal_additive_constant_restores_triangle_inequality(self, spark):
        pairs = make_df(spark, PAIRS_SCHEMA, [(1, 2, 0.1), (2, 3, 0.2)])
        embedding = to_sorted_pandas(mds_from_pairs(pairs, add_constant=True))
        assert np.allclose(embedding.added_constant, 0.7)
        assert np.allclose(
            dense.pairwise_distances(np.stack(embedding.coordinates))[0], [0, 0.8, 1.7]
        )

    def test_additive_constant_makes_distances_euclidean(self, spark):
        label_sets = [
            list(labels)
            for size in (1, 2, 3, 4)
            for labels in combinations("abcd", size)
        ]
        embedding = mds.encode_mds(
            build_category_sets(make_df(spark, POIS_SCHEMA, enumerate(label_sets))),
            len(label_sets),
            add_constant=True,
        )
        points = np.stack(
            to_sorted_pandas(embedding.drop("features"), "set_id").coordinates
        )
        offsets = dense.pairwise_distances(points) - (
            1 - dense.jaccard_matrix(label_sets)
        )
        offsets = offsets[np.triu_indices(len(label_sets), 1)]
        assert offsets[0] > 0 and np.allclose(offsets, offsets[0])

    def test_blocking_speeds_up_additive_constant_search_without_changing_result(
        self, spark, monkeypatch
    ):
        monkeypatch.setattr(set_blocks, "BLOCK_SETS", 100)
        rng = random.Random(2)
        label_sets = [
            sorted(rng.sample("abcdefghij", rng.randint(1, 4))) for _ in range(400)
        ]
        pois = make_df(spark, POIS_SCHEMA, enumerate(label_sets))
        embedding = mds.encode_mds(
            build_category_sets(pois), add_constant=True, max_iterations=12
        )
        min_constant = dense.find_additive_constant(
            1 - dense.jaccard_matrix(label_sets)
        )
        assert embedding.first().added_constant == pytest.approx(
            min_constant, abs=0.005
        )

    def test_iteration_shuffles_vectors_not_edges_and_deletes_previous_checkpoint(
        self, spark
    ):
        edges = spark.range(300 * 300).selectExpr(
            "id div 300 AS src", "id % 300 AS dst"
        )
        pairs = edges.where("src < dst").withColumn(
            "distance", (F.col("dst") - F.col("src")) / 300
        )
        checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
        existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
        with shuffled_rows(spark) as shuffle_counts:
            embedding = mds_from_pairs(pairs, dimensions=1)
        assert len(shuffle_counts) > 5 and max(shuffle_counts) <= 8 * 300
        assert len(set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints) <= 2
        coordinates = np.stack(to_sorted_pandas(embedding).coordinates)[:, 0]
        assert np.allclose(np.abs(np.diff(coordinates)), 1 / 300)


class TestKMeans:
    def test_recovers_synthetic_clusters(self, spark):
        rng = random.Random(1)
        rows = [(i, [rng.gauss(100 * (i % 3), 1), rng.gauss(0, 1)]) for i in range(90)]
        clustered = kmeans(
            prepare_features(
                make_df(spark, "poi_id long, v array<double>", rows), "v", 2
            ),
            3,
        )
        actual = groups(to_sorted_pandas(clustered.drop("features")))
        assert actual == {frozenset(range(start, 90, 3)) for start in range(3)}

    @pytest.mark.parametrize(
        "values", [[1], [1, 1], [1, 2, 3], [1] * 30, [1, 2, 3] * 10]
    )
    def test_cluster_count_is_capped_by_distinct_vectors(self, spark, values):
        df = make_df(spark, "v array<double>", [([value],) for value in values])
        distinct_clusters = set(
            collect_tuples(kmeans(prepare_features(df, "v", 1)).select("cluster_id"))
        )
        assert len(distinct_clusters) == len({*values})

    def test_drops_invalid_vectors(self, spark, awkward_dir):
        clustered = to_sorted_pandas(
            clustering.kmeans_vectors(spark, awkward_dir), "vec_id"
        )
        embeddings = spark.read.parquet(f"{awkward_dir}/embeddings.parquet")
        vectors = to_sorted_pandas(embeddings, "vec_id")
        assert list(clustered.vec_id) == list(range(155))
        assert_good_kmeans(np.stack(vectors.embedding[:155]), clustered.cluster_id)

    def test_multi_hot(self, spark, data_dir, venues):
        clustered = to_sorted_pandas(clustering.kmeans_multi_hot(spark, data_dir))
        assert list(clustered.poi_id) == list(venues.poi_id)
        assert_good_kmeans(dense.multi_hot(venues.categories), clustered.cluster_id)

    def test_word2vec(self, spark, data_dir, venues):
        clustered = to_sorted_pandas(clustering.kmeans_word2vec(spark, data_dir))
        assert list(clustered.poi_id) == list(venues.poi_id)
        assert_good_kmeans(np.stack(clustered.features), clustered.cluster_id)

    def test_mds(self, spark, data_dir, venues):
        clustered = to_sorted_pandas(clustering.kmeans_mds(spark, data_dir))
        points = clustered[["x", "y"]].to_numpy()
        assert dense.category_scaling_quality(venues.categories, points) > 0.95
        assert_good_kmeans(points, clustered.cluster_id)

    def test_accepts_mds_from_pairs_output(self, spark):
        pairs = make_df(spark, PAIRS_SCHEMA, [(1, 2, 0.5), (1, 3, 1.0), (2, 3, 1.0)])
        clustered = to_sorted_pandas(kmeans(mds_from_pairs(pairs), 2))
        assert groups(clustered) == {frozenset({1, 2}), frozenset({3})}

    def test_pair_graph_with_additive_constant(self, spark, sample_dir):
        clustered = to_sorted_pandas(clustering.kmeans_pair_graph(spark, sample_dir))
        venue_pairs = spark.read.parquet(f"{sample_dir}/venue_pairs.parquet")
        distances = build_distance_matrix(
            build_similarity_edges(venue_pairs), clustered.poi_id
        )
        (constant,), off_diagonal = {*clustered.added_constant}, 1 - np.eye(
            len(distances)
        )
        margin = 0.005 * (1 + constant)
        assert dense.is_euclidean(distances + (constant + margin) * off_diagonal)
        assert not dense.is_euclidean(distances + (constant - margin) * off_diagonal)
        points = clustered[["x", "y"]].to_numpy()
        weights = np.ones(len(distances))
        assert (
            dense.scaling_quality(distances + constant * off_diagonal, points, weights)
            > 0.99
        )
        assert_good_kmeans(points, clustered.cluster_id)

    def test_uses_centroid_table_above_broadcast_threshold(
        self, spark, monkeypatch, crowded
    ):
        monkeypatch.setattr(kmeans_module, "BROADCAST_NUMBERS", 3)
        monkeypatch.delattr(kmeans_module, "KMeans")
        rng = random.Random(1)
        label_groups = [[f"{prefix} {i}" for i in range(6)] for prefix in "abc"]
        label_sets = [
            sorted(rng.sample(rng.choice(label_groups), 4)) for _ in range(200)
        ]
        pois = make_df(spark, POIS_SCHEMA, enumerate(label_sets))
        clustered = kmeans(
            multi_hot(build_category_sets(pois)), 4, max_iterations=1
        ).drop("features")
        assert_good_kmeans(
            dense.multi_hot(label_sets),
            to_sorted_pandas(spread_to_pois(pois, clustered)).cluster_id,
            4,
        )

        df = make_df(
            spark, "poi_id long, v array<double>", enumerate([[1, 0], [0, 0], [1, 0]])
        )
        assert groups(to_sorted_pandas(kmeans(prepare_features(df, "v", 2), 3, 0))) == {
            frozenset({0, 2}),
            frozenset({1}),
        }

    def test_reported_cost_matches_returned_clusters(self, spark, data_dir, venues):
        results_by_k = to_sorted_pandas(
            clustering.kmeans_choose_k(spark, data_dir)
        ).groupby("k")
        points = dense.multi_hot(venues.categories)
        assert list(results_by_k.groups) == [5, 10, 20, 40]
        for k, result in results_by_k:
            assert_good_kmeans(points, result.cluster_id, k)
            assert np.allclose(
                result.cost, dense.clustering_cost(points, result.cluster_id.to_numpy())
            )


class TestPowerIteration:
    def test_vertex_with_only_zero_weights_forms_own_cluster(self, spark):
        edges = make_df(
            spark,
            "src long, dst long, weight double",
            [(1, 2, 1), (1, 3, 0), (2, 3, 0)],
        )
        clustered = to_sorted_pandas(
            cluster_scores(compute_graph_scores(edges, iterations=1), 2)
        )
        assert groups(clustered) == {frozenset({1, 2}), frozenset({3})}

    def test_all_zero_weights_give_zero_scores_and_one_cluster(self, spark):
        edges = make_df(spark, "src long, dst long, weight double", [(1, 2, 0)])
        clustered = cluster_scores(compute_graph_scores(edges, iterations=7), 10)
        assert_same_rows(clustered.select("score", "cluster_id"), [(0.0, 0)] * 2)

    def test_category_set_scores_match_full_poi_graph(self, spark, awkward_dir):
        extra_pois = make_df(
            spark, POIS_SCHEMA, [(-1, ["x", "y", "z"]), (-2, ["twin"]), (-3, ["twin"])]
        )
        raw_venues = spark.read.parquet(f"{awkward_dir}/venues.parquet")
        venues = filter_categorized(clean_venues(raw_venues))
        pois = venues.select(*extra_pois.columns).union(extra_pois)
        scored = to_sorted_pandas(
            spread_to_pois(pois, compute_category_scores(build_category_sets(pois)))
        )
        expected = dense.power_iteration(dense.jaccard_matrix(scored.categories))
        assert np.allclose(scored.score, expected, rtol=1e-9, atol=0)

    def test_score_ranges_minimize_within_cluster_variance(self, spark):
        values = np.sort(np.random.default_rng(1).permutation(60)[:14] ** 1.5)
        scores = make_df(spark, "score double", zip(values)).withColumn("n", F.lit(1))
        clusters = to_sorted_pandas(
            cluster_scores(scores, 4), "score"
        ).cluster_id.to_numpy()
        all_splits = (
            np.digitize(range(14), boundaries)
            for boundaries in combinations(range(1, 14), 3)
        )
        min_ratio = min(
            dense.unexplained_variance_ratio(values, split) for split in all_splits
        )
        assert dense.unexplained_variance_ratio(values, clusters) == pytest.approx(
            min_ratio
        )

    def test_category_graph(self, spark, data_dir, venues):
        clusters = to_sorted_pandas(
            clustering.pic_jaccard(spark, data_dir)
        ).cluster_id.to_numpy()
        scores = dense.power_iteration(dense.jaccard_matrix(venues.categories))
        assert {*clusters} == {*range(10)} and dense.unexplained_variance_ratio(
            scores, clusters
        ) < 0.05

    def test_pair_graph(self, spark, sample_dir):
        clusters = to_sorted_pandas(
            clustering.pic_pair_graph(spark, sample_dir)
        ).cluster_id.to_numpy()
        scores = (
            run_sql(sample_dir, POWER_ITERATION_SCORES)
            .sort_by("poi_id")["score"]
            .to_numpy()
        )
        assert {*clusters} == {*range(10)} and dense.unexplained_variance_ratio(
            scores, clusters
        ) < 0.05


@pytest.fixture(scope="module")
def comparison(spark, sample_dir, tmp_path_factory):
    """Compare the four algorithms; return the result, directory and k-means inputs by dimension."""
    output_dir = tmp_path_factory.mktemp("comparison")
    inputs_by_dim = {}

    def kmeans_spy(points, *args):
        rows = points.select("categories", "features").collect()
        inputs_by_dim[rows[0].features.size] = {
            tuple(labels): vector.toArray() for labels, vector in rows
        }
        return kmeans(points, *args)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(clustering_job, "kmeans", kmeans_spy)
        result = clustering.compare_clusterings(
            spark, sample_dir, output_path=f"{output_dir}/out"
        )
    return result, output_dir, inputs_by_dim


def test_each_compared_algorithm_meets_quality_thresholds(comparison):
    result, _, inputs_by_dim = comparison
    runs = dict(iter(to_sorted_pandas(result).groupby("algorithm")))
    label_sets = runs["PIC"].categories
    word2vec_points, mds_points = (
        np.array([inputs_by_dim[dim][tuple(labels)] for labels in label_sets])
        for dim in (100, 2)
    )
    assert_good_kmeans(dense.multi_hot(label_sets), runs["OntHot KM"].cluster_id)
    assert_good_kmeans(word2vec_points, runs["Word2Vec KM"].cluster_id)
    assert_good_kmeans(mds_points, runs["MDS KM"].cluster_id)
    distances = 1 - dense.jaccard_matrix(label_sets)
    adjusted_distances = distances + dense.find_additive_constant(distances) * (
        1 - np.eye(len(label_sets))
    )
    assert (
        dense.scaling_quality(adjusted_distances, mds_points, np.ones(len(label_sets)))
        > 0.99
    )
    assert dense.category_scaling_quality(label_sets, mds_points) < 0.95
    scores = dense.power_iteration(dense.jaccard_matrix(label_sets))
    assert (
        dense.unexplained_variance_ratio(scores, runs["PIC"].cluster_id.to_numpy())
        < 0.05
    )


def test_comparison_scores_and_exports_match_returned_clusters(
    spark, sample_dir, comparison
):
    result, output_dir, _ = comparison
    pois = collect_tuples(run_sql(sample_dir, ENRICH_POIS))
    algorithms = ("OntHot KM", "Word2Vec KM", "PIC", "MDS KM")
    assert_same_rows(
        result.select("algorithm", "poi_id", "categories"),
        [(algorithm, poi[0], poi[3]) for algorithm in algorithms for poi in pois],
    )

    assignments = collect_tuples(result.select("poi_id", "algorithm", "cluster_id"))
    tables_dir = write_tables(
        output_dir, {"venues": pois, "venue_clusters": assignments}
    )
    scores = run_sql(tables_dir, WRITE_METRICS_CSV)
    assert_same_rows(result.select(*scores.column_names).distinct(), scores)
    assert_same_rows(read_scores_csv(spark, f"{output_dir}/out/scores"), scores)

    exported = read_export(spark, f"{output_dir}/out/clusters")
    assert_same_rows(exported.select("poi_id", "run_name", "cluster_id"), assignments)
    for cluster_id in range(10):
        lines = read_output_lines(
            output_dir / "out" / "triples" / f"cluster_id={cluster_id}"
        )
        members = [
            poi_id
            for poi_id, *cluster_key in assignments
            if cluster_key == ["OntHot KM", cluster_id]
        ]
        subjects = [f"<http://clustering.example/poi/{poi_id}>" for poi_id in members]
        assert sorted(line.split()[0] for line in lines) == sorted(subjects * 2)
