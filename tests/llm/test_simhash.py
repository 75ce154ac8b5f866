import itertools
import random

import numpy as np
import pytest
import xxhash

from poiscape.llm import simhash
from poiscape.llm.simhash import (
    allocate_thresholds,
    group_correlated_bits,
    drop_near_duplicates,
    near_duplicate_groups,
    simhash_groups,
    find_spanning_edges,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    ascii_lower,
    make_documents_df,
    generate_prose,
    read_sample_rows,
    words,
)
from tests.support import assert_same_rows, make_df, collect_tuples


def compute_reference_simhash(text):
    found = words(ascii_lower(text))
    shingles = [found[i : i + 4] for i in range(max(len(found) - 3, bool(found)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    votes = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(axis=0)
    return sum(1 << bit for bit in range(64) if 2 * votes[bit] > len(hashes))


def signed(value):
    return value - (value >> 63 << 64)


def find_reference_components(vertices, edges):
    group = {vertex: {vertex} for vertex in vertices}
    for one, other in edges:
        if other not in group[one]:
            merged = group[one] | group[other]
            group.update(dict.fromkeys(merged, merged))
    return {vertex: min(members) for vertex, members in group.items()}


def brute_force_hamming_pairs(prints, distance):
    pairs = itertools.combinations(prints, 2)
    return ((a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= distance)


def compute_reference_groups(rows):
    prints = [compute_reference_simhash(text) for _, text in rows]
    group = find_reference_components(prints, brute_force_hamming_pairs(set(prints), 4))
    named = sorted(
        (i, group[value]) for (i, _), value in zip(rows, prints) if i is not None
    )
    least = {name: doc_id for doc_id, name in reversed(named)}
    return [
        (doc_id, value, least.get(group[value]))
        for (doc_id, _), value in zip(rows, prints)
    ]


@pytest.mark.parametrize("distance, partitions, tile_side", [(4, 3, 16), (3, 2, 1_024)])
def test_links_connect_what_all_pairs_connect(
    spark, monkeypatch, distance, partitions, tile_side
):
    monkeypatch.setattr(simhash, "TILE_SIDE", tile_side)
    monkeypatch.setattr(simhash, "_partition_count", lambda *_: partitions)
    rng = random.Random(distance)
    values = [rng.getrandbits(64) for _ in range(100)] + [
        rng.getrandbits(26) for _ in range(400)
    ]
    for _ in range(700):
        flips = rng.sample(range(64), rng.choice([distance, distance + 1]))
        values.append(rng.choice(values) ^ sum(1 << bit for bit in flips))
    prints = set(map(signed, values))
    links = collect_tuples(
        find_spanning_edges(make_df(spark, "fingerprint long", zip(prints)), distance)
    )
    assert find_reference_components(prints, links) == find_reference_components(
        prints, brute_force_hamming_pairs(prints, distance)
    )


def test_a_dense_group_does_not_yield_its_pairs(spark):
    prints = [
        a | b for a, b in itertools.combinations([1 << bit for bit in range(50)], 2)
    ]
    links = find_spanning_edges(make_df(spark, "fingerprint long", zip(prints)), 4)
    assert links.count() < 40 * len(prints)


def test_thresholds_are_the_cheapest_that_keep_the_pigeonhole_bound():
    costs = list(np.random.default_rng(1).exponential(size=(3, 50, 5)).cumsum(axis=2))
    allowed = [
        ts for ts in itertools.product(range(-1, 5), repeat=3) if sum(ts) == 4 - 3 + 1
    ]
    for row, chosen in enumerate(allocate_thresholds(costs).T):
        prices = {
            ts: sum(cost[row, t] for cost, t in zip(costs, ts) if t >= 0)
            for ts in allowed
        }
        assert tuple(chosen) == min(prices, key=prices.get)


def test_correlated_bits_share_a_partition():
    bits = np.random.default_rng(1).integers(2, size=(500, 2))[:, np.arange(64) % 2]
    groups = group_correlated_bits(bits.T @ bits / 500, 2)
    assert sorted(map(sorted, groups)) == [list(range(0, 64, 2)), list(range(1, 64, 2))]


def test_odd_rows_are_grouped_like_any_other(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (30, generate_prose(5, 30_000).upper()),
        (31, "one two three"),
    ]
    expected = [
        (i, signed(value), group) for i, value, group in compute_reference_groups(rows)
    ]
    assert expected[-3][2] == 30
    assert_same_rows(near_duplicate_groups(make_documents_df(spark, rows)), expected)


def test_exactly_one_row_of_each_group_stays(spark):
    a, b, c = (generate_prose(seed, 200) for seed in range(3))
    rows = [
        (3, a),
        (2, a),
        (2, a),
        (None, a),
        (None, b),
        (None, b),
        (2, c),
        (9, None),
        (8, ""),
    ]
    kept = drop_near_duplicates(make_documents_df(spark, rows))
    assert_same_rows(
        kept,
        collect_tuples(make_documents_df(spark, [(2, a), (None, b), (2, c), (8, "")])),
    )


def test_an_empty_table_gives_no_rows(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).collect() == []


def test_the_query_equals_comparing_all_pairs(spark, sample_dir):
    groups = compute_reference_groups([row[:2] for row in read_sample_rows(sample_dir)])
    expected = [(doc_id, f"{value:016x}", group) for doc_id, value, group in groups]
    assert_same_rows(simhash_groups(spark, sample_dir), expected)
