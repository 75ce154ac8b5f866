"""Set similarity with other settings than the ready-made queries use, against brute force."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from poiscape.functions.categories import jaccard_of_sizes
from poiscape.operators import frequent_subsets, overlaps, similarity, skew
from poiscape.operators.clusters import compute_silhouettes
from poiscape.operators.overlaps import OverlapSums
from tests import dense
from tests.support import assert_same_rows, make_df, shuffled_rows

SCHEMA = "poi_id long, categories array<string>"


def jaccard(one, other):
    return len({*one} & {*other}) / len({*one} | {*other})


@pytest.fixture(scope="module")
def sets():
    """Distinct sets on both sides of the limit between narrow and wide."""
    chance = random.Random(3)
    sizes = (chance.randint(1, 11) for _ in range(120))
    drawn = {tuple(sorted(chance.sample("abcdefghijkl", size))) for size in sizes}
    return list(enumerate(map(list, sorted(drawn))))


def test_distances_include_zeros_and_two_empty_sets_give_null(spark):
    pois = make_df(
        spark, SCHEMA, [(1, ["a", "b"]), (2, ["b", "c", "d"]), (3, []), (4, [])]
    )
    matrix = similarity.compute_distance_matrices(
        pois.withColumn("town", F.lit(1)), ["town"]
    ).drop("town")
    zeros = [(src, dst, 0.0, 1.0) for src in (1, 2) for dst in (3, 4)]
    assert_same_rows(matrix, [(1, 2, 0.25, 0.75), (3, 4, None, None), *zeros])


@pytest.mark.parametrize("threshold", [0.1, 1 / 3, 0.8])
def test_similar_sets_are_exact_at_any_threshold(spark, sets, threshold):
    found = similarity.find_similar_sets(
        similarity.build_category_sets(make_df(spark, SCHEMA, sets)), threshold
    )
    pairs = [
        (i, j, jaccard(one, other)) for (i, one), (j, other) in combinations(sets, 2)
    ]
    assert_same_rows(found, [pair for pair in pairs if pair[2] >= threshold])


def test_a_threshold_of_zero_is_refused(spark, sets):
    with pytest.raises(ValueError, match="min_similarity"):
        similarity.find_similar_sets(make_df(spark, SCHEMA, sets), 0)


def assert_exact_top_k(spark, pois, k):
    expected = []
    for poi, labels in pois:
        scored = sorted(
            (-jaccard(labels, theirs), other) for other, theirs in pois if other != poi
        )
        expected += [
            (poi, i + 1, other, -s) for i, (s, other) in enumerate(scored[:k]) if s
        ]
    assert_same_rows(
        similarity.find_most_similar(make_df(spark, SCHEMA, pois), k), expected
    )


@pytest.mark.parametrize("k", [1, 12])
def test_most_similar_is_exact_with_ties_and_copies(spark, sets, k):
    copies = [(1_000 + i, labels) for i, (_, labels) in enumerate(sets[:3] * 7)]
    assert_exact_top_k(spark, sets + copies, k)


def spy_on_join(monkeypatch, join, *modules):
    """The list that will get the results of a kind of join in these modules."""
    results = []

    def recording(*arguments):
        results.append(join(*arguments))
        return results[-1]

    for module in modules:
        monkeypatch.setattr(module, join.__name__, recording)
    return results


def test_searches_do_not_pair_the_wide_sets_of_a_common_label(spark, monkeypatch):
    joins = spy_on_join(monkeypatch, skew.tiled_join, similarity, frequent_subsets)
    pois = [
        (
            i,
            sorted(
                [
                    "common",
                    f"town {i % 5}",
                    *make_unique_labels(i, 1 + i % 4),
                    *make_unique_labels(~i // 3, 6),
                ]
            ),
        )
        for i in range(600)
    ]
    assert_exact_top_k(spark, pois, 5)
    pairs = [
        (i, j, jaccard(one, other)) for (i, one), (j, other) in combinations(pois, 2)
    ]
    found = similarity.find_similar_sets(
        similarity.build_category_sets(make_df(spark, SCHEMA, pois)), 0.5
    )
    assert_same_rows(found, [pair for pair in pairs if pair[2] >= 0.5])
    # In each search, a set meets at most the three carriers of each of its rare labels.
    n_rare = sum(len(labels) - 2 for _, labels in pois)
    assert sum(join.count() for join in joins) <= 2 * 3 * n_rare


@pytest.mark.parametrize(
    "kernel", [jaccard_of_sizes, lambda *_: 1], ids=["jaccard", "any"]
)
def test_overlap_sums_equal_the_sum_over_all_pairs(spark, sets, kernel):
    held = make_df(spark, SCHEMA, sets[40:])
    sums = OverlapSums(make_df(spark, SCHEMA, sets), "poi_id").of(
        held, kernel, total=F.col("poi_id")
    )

    def total(labels):
        met = (
            (poi, len({*labels} & {*theirs}), len(theirs)) for poi, theirs in sets[40:]
        )
        return sum(
            weight * kernel(n, len(labels), size) for weight, n, size in met if n
        )

    expected = [(poi, float(total(labels))) for poi, labels in sets if total(labels)]
    assert_same_rows(sums.select("poi_id", "total"), expected)


def test_wide_sets_are_not_paired_with_the_narrow_sets_they_overlap(spark):
    narrow = [["common", f"rare {i}"] for i in range(2_000)]
    wide = [
        sorted(["common", *(f"rare {i + k}" for k in range(30))]) for i in range(100)
    ]
    links = OverlapSums(
        make_df(spark, SCHEMA, enumerate(narrow + wide)), "poi_id"
    ).links
    assert links.count() == 2_000 * 3 + 100 * (31 + 30) + 100 * 100


@pytest.mark.parametrize("n_rare", [7, 40], ids=["by pairs", "by labels"])
def test_common_labels_do_not_make_every_narrow_subset_a_candidate(
    spark, monkeypatch, n_rare
):
    joins = spy_on_join(monkeypatch, skew.lookup, overlaps)
    narrow = [["a", "b", f"rare {i}"] for i in range(1_000)]
    wide = [
        sorted(["a", "b", *(f"rare {i + k}" for k in range(n_rare))])
        for i in range(200)
    ]
    met = overlaps.explode_candidate_subsets(
        make_df(spark, SCHEMA, enumerate(narrow + wide))
    )
    n_longer = 200 * (1 + 3 * n_rare)
    assert met.count() == 1_000 * 7 + 200 * (2 + n_rare) + n_longer
    assert joins[-1].count() == n_longer


def make_unique_labels(owner, count):
    return [f"rare {owner}-{k}" for k in range(count)]


def assert_exact_sums(spark, sets):
    pois = make_df(spark, SCHEMA, enumerate(map(sorted, sets)))
    sums = OverlapSums(pois, "poi_id")
    with shuffled_rows(spark) as shuffled:
        found = sums.of(pois, jaccard_of_sizes, total=F.col("poi_id")).toArrow()
    assert_same_rows(
        found, enumerate(map(float, dense.jaccard_matrix(sets) @ range(len(sets))))
    )
    return sums.links.count(), shuffled


@pytest.mark.parametrize(
    "labels_of",
    [
        lambda i: [
            "common" if i % 3 else "other",
            *make_unique_labels(i, 4),
            *make_unique_labels(-1 - i // 2, 4),
        ],
        lambda i: [
            *make_unique_labels(f"chain {i % 2}", 14),
            *make_unique_labels(i, 1),
        ],
    ],
    ids=["one common label", "two large cores"],
)
def test_twice_the_wide_sets_take_twice_the_links(spark, labels_of):
    links = [
        assert_exact_sums(spark, [*map(labels_of, range(count))])[0]
        for count in (300, 600)
    ]
    assert links[1] == 2 * links[0] < 3 * len(labels_of(0)) * 600


def test_sums_are_exact_through_frequent_rare_and_tangled_members(spark, monkeypatch):
    monkeypatch.setattr(frequent_subsets, "FEW_MEMBERS", 20)
    chance = random.Random(5)
    labels = [f"l{i}" for i in range(60)]
    sets = [["hot"][: i % 2] + chance.sample(labels, 9 - i % 2) for i in range(600)]
    sets += [chance.sample(labels, size) for size in (3, 40) for _ in range(20)]
    rows = [(i, len(each), each) for i, each in enumerate(sets)]
    members = make_df(spark, "owner long, size int, categories array<string>", rows)
    root = next(frequent_subsets.iter_subset_levels(members, F.lit(b"root")))
    assert root.filter("is_paired").count() == 20
    assert_exact_sums(spark, sets)


def test_a_sum_shuffles_fewer_rows_than_there_are_links(spark):
    n_links, shuffled = assert_exact_sums(spark, list(combinations("abcdefghijk", 7)))
    assert n_links == 330 * 127 and max(shuffled) < n_links / 3


def test_silhouettes_equal_those_from_all_distances(spark, sets):
    members = [
        (poi, poi % 4, labels) for poi, (_, labels) in enumerate(sets + sets[:30])
    ]
    members += [(500, 7, ["x"]), (501, 7, ["x"]), (502, 0, ["y"]), (503, 9, ["a"])]
    expected = []
    for poi, cluster, labels in members:
        distances = {}
        for other, other_cluster, theirs in members:
            if other != poi:
                distances.setdefault(other_cluster, []).append(
                    1 - jaccard(labels, theirs)
                )
        means = {each: sum(values) / len(values) for each, values in distances.items()}
        own = means.pop(cluster, None)
        far, nearest = min((mean, each) for each, mean in means.items())
        fit = 0.0 if own is None else (far - own) / max(far, own)
        expected.append((poi, cluster, nearest, fit))
    schema = "poi_id long, cluster_id long, categories array<string>"
    assert_same_rows(
        compute_silhouettes(make_df(spark, schema, [*members, (600, -1, [])])), expected
    )
    assert_same_rows(
        compute_silhouettes(make_df(spark, schema, members[:1])), [(0, 0, None, None)]
    )
