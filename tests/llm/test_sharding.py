import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from poiscape.llm.batches import mix
from poiscape.llm.sharding import (
    ShardGroup,
    Shard,
    assign_shards,
    build_uniform_tree,
    shard_placement,
    with_slots,
    write_shards,
)
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, read_sample_rows
from tests.support import assert_same_rows, collect_tuples

KEYS = np.arange(60_000)


def make_two_region_topology(weights):
    shards = [Shard(number, weight) for number, weight in enumerate(weights)]
    racks = [
        ShardGroup(f"rack {n}", tuple(shards[2 * n : 2 * n + 2])) for n in range(4)
    ]
    return ShardGroup(
        "root",
        (ShardGroup("east", tuple(racks[:2])), ShardGroup("west", tuple(racks[2:]))),
    )


def assert_contiguous_slots(shard_slot_pairs):
    slots_by_shard = defaultdict(list)
    for shard, slot in shard_slot_pairs:
        slots_by_shard[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_placement_matches_per_key_reference_traversal():
    def mix_scalar(value):
        return int(mix(np.array([value], np.uint64))[0])

    def rendezvous_score(node, seed):
        hash_value = mix_scalar(seed ^ xxhash.xxh64_intdigest(node.name.encode())) >> 11
        return -math.log((hash_value + 0.5) / 2**53) / node.weight

    def place_key(key):
        candidates = {
            region: (rendezvous_score(region, key), key) for region in tree.children
        }
        while True:
            node = region = min(candidates, key=candidates.get)
            score, seed = candidates[region]
            while isinstance(node, ShardGroup):
                node = min(
                    node.children, key=lambda child: rendezvous_score(child, seed)
                )
            if node.in_service:
                return node.number
            candidates[region] = score + rendezvous_score(
                region, mix_scalar(seed)
            ), mix_scalar(seed)

    for tree in (
        build_uniform_tree(37),
        make_two_region_topology([1, 2, 3, 4, 1, 1, 0.5, 7.5]),
    ):
        assert list(tree.place(KEYS[:500])) == [place_key(key) for key in range(500)]


def test_shard_sizes_are_proportional_to_weights():
    weights = np.array([1, 2, 3, 4, 1, 1, 0.5, 7.5])
    fractions = np.bincount(make_two_region_topology(weights).place(KEYS)) / len(KEYS)
    assert fractions == pytest.approx(weights / weights.sum(), rel=0.08)


def test_increasing_shard_weight_moves_keys_only_into_subtrees_containing_it():
    before = make_two_region_topology([1] * 8).place(KEYS)
    after = make_two_region_topology([3] + [1] * 7).place(KEYS)
    old_shards = before[before != after]
    new_shards = after[before != after]
    assert len(new_shards) and (new_shards < 4).all()
    assert (new_shards[old_shards < 4] < 2).all() and (
        new_shards[old_shards < 2] == 0
    ).all()


@pytest.mark.parametrize("count", [1, 4, 15, 16, 40, 41])
def test_adding_shard_rebalances_evenly_and_moves_keys_only_to_new_shard(count):
    before = build_uniform_tree(count).place(KEYS)
    after = build_uniform_tree(count + 1).place(KEYS)
    assert set(after[before != after]) == {count}
    assert np.bincount(after) == pytest.approx(
        [len(KEYS) / (count + 1)] * (count + 1), rel=0.12
    )


def test_rejects_tree_without_active_shards():
    with pytest.raises(ValueError):
        build_uniform_tree(0).place(KEYS)


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS + [(77, "same")] * 200])
def test_assigns_unique_slot_to_each_row(spark, rows):
    sharded_df = with_slots(
        assign_shards(make_documents_df(spark, rows), build_uniform_tree(3))
    )
    actual = collect_tuples(
        sharded_df.select("doc_id", "text", "position", "shard", "slot")
    )
    assert Counter(row[:3] for row in actual) == Counter(
        (*row, "position") for row in rows
    )
    assert_contiguous_slots(row[3:] for row in actual)
    assert len({(row[0], row[3]) for row in actual}) == len(
        {doc_id for doc_id, _ in rows}
    )


def test_written_shards_contain_assigned_rows(spark, tmp_path):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS)
    tree = build_uniform_tree(5)
    write_shards(docs_df, tree, str(tmp_path / "out"))
    written = (
        spark.read.parquet(str(tmp_path / "out")).toArrow().select(docs_df.columns)
    )
    assert_same_rows(written, collect_tuples(assign_shards(docs_df, tree)))
    write_shards(make_documents_df(spark, []), tree, str(tmp_path / "out"))
    assert [path.name for path in tmp_path.glob("out/[!.]*")] == ["_SUCCESS"]


def test_query_shards_all_documents_by_key(spark, sample_dir):
    actual = shard_placement(spark, sample_dir).collect()
    texts = {doc_id: text.encode() for doc_id, text, *_ in read_sample_rows(sample_dir)}
    expected = [
        (doc_id, len(raw) + 16, zlib.crc32(raw), "key") for doc_id, raw in texts.items()
    ]
    assert sorted(row[:4] for row in actual) == sorted(expected)
    assert {row.shard for row in actual} == set(range(40))
    assert {row.grown_shard for row in actual if row.grown_shard != row.shard} == {40}
    assert_contiguous_slots((row.shard, row.slot) for row in actual)
