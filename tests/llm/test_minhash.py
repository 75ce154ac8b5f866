import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from poiscape.llm import hyperminhash, minhash
from poiscape.llm.hyperminhash import band_hashes, estimate_jaccard, compute_sketches
from poiscape.llm.minhash import (
    MINHASH_GROUPS_SQL,
    MinHashConfig,
    drop_minhash_duplicates,
    minhash_groups,
    find_minhash_duplicates,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    ascii_lower,
    run_corpus_sql,
    make_documents_df,
    generate_prose,
    words,
)
from tests.support import assert_same_rows, collect_tuples


def brute_force_deduplicate(rows, threshold_percent=80, shingle_size=5):
    tokenized = (words(ascii_lower(text)) for _, text in rows)
    shingle_sets = [
        set(zip(*(words[k:] for k in range(min(shingle_size, len(words))))))
        for words in tokenized
    ]
    groups = [{i} for i in range(len(rows))]
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= threshold_percent * len(left | right):
            for member in (merged := groups[i] | groups[j]):
                groups[member] = merged
    ids = [doc_id for doc_id, _ in rows]
    group_ids = [
        min({ids[i] for i in group} - {None}, default=None) for group in groups
    ]
    return [
        (i, len(shingles), group_id, i == group_id)
        for i, shingles, group_id in zip(ids, shingle_sets, group_ids)
    ]


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def sketches(*hash_sets):
    return compute_sketches(
        pa.array([np.sort(hashes) for hashes in hash_sets], pa.list_(pa.int64()))
    )


def generate_hashes(rng, *shape):
    return rng.integers(-(2**63), 2**63, shape)


def test_register_encodes_leading_zero_count_and_mantissa():
    hashes = generate_hashes(np.random.default_rng(1), 400)
    expected = [0] * 256
    for bits in sorted(
        (f"{value % 2**64:064b}" for value in hashes.tolist()), reverse=True
    ):
        zeros, _, rest = bits[8:].partition("1")
        expected[int(bits[:8], 2)] = (len(zeros) + 1) * 1024 + int(rest[:10], 2)
    assert sketches(hashes, []).tolist() == [expected, [0] * 256]


@pytest.mark.parametrize("size", [40, 600, 5_000])
def test_corrected_estimates_are_unbiased_with_frequent_register_collisions(
    monkeypatch, size
):
    monkeypatch.setattr(hyperminhash, "MANTISSA_BITS", 1)
    pools = generate_hashes(np.random.default_rng(size), 300, 5, size // 3)
    sizes = np.array([3 * (size // 3)])
    pairs = (sketches(pool[:3].ravel(), pool[2:].ravel()) for pool in pools)
    estimates = [
        estimate_jaccard(pair[0], sizes[0], pair[1:], sizes)[0] for pair in pairs
    ]
    assert np.mean(estimates) == pytest.approx(0.2, abs=0.006)


@pytest.mark.parametrize("size", [10, 2_000])
def test_band_collision_rate_matches_expected_probability(size):
    pools = generate_hashes(np.random.default_rng(size), 200, size)
    pairs = (band_hashes(sketches(pool, pool[size // 5 :]), 64, 4) for pool in pools)
    assert np.mean([left == right for left, right in pairs]) == pytest.approx(
        0.8**4, abs=0.02
    )


@pytest.mark.parametrize("percent, size", [(85, 5), (60, 2)])
def test_duplicate_groups_match_brute_force(spark, percent, size):
    rng, texts = random.Random(1), []
    for seed in range(60):
        texts.append(generate_prose(seed, rng.choice([12, 60, 150, 900])))
        texts += [
            apply_random_edits(rng.choice(texts[-2:]), rng.randint(0, 4), rng)
            for _ in range(4)
        ]
    rows = list(enumerate(rng.sample(texts, len(texts))))
    expected = brute_force_deduplicate(rows, percent, size)
    assert 60 < sum(is_kept for *_, is_kept in expected) < 220
    actual = find_minhash_duplicates(
        make_documents_df(spark, rows), MinHashConfig(size, percent / 100)
    )
    assert_same_rows(actual, expected)


def test_skewed_buckets_keep_all_matches_and_prune_boilerplate_only_candidates(
    spark, monkeypatch, crowded
):
    rng = random.Random(2)
    base_text = generate_prose(1, 200)
    boilerplate = generate_prose(2, 150)
    compared_sizes = []
    near_duplicates = [
        apply_random_edits(base_text, rng.randint(1, 5), rng) for _ in range(150)
    ]
    chain = [
        " ".join(generate_prose(3, 1_200).split()[start:][:204])
        for start in range(0, 1_000, 20)
    ]
    non_duplicates = [
        f"{boilerplate} {generate_prose(100 + i, 51)}" for i in range(150)
    ]
    rows = list(
        enumerate(near_duplicates + chain + non_duplicates + [base_text.upper()] * 100)
    )

    def spy_exhaustive_tiles(skewed_buckets, original_tiles=minhash._exhaustive_tiles):
        compared_sizes.extend(row.n_shingles for row in skewed_buckets.collect())
        return original_tiles(skewed_buckets)

    monkeypatch.setattr(minhash, "TILE_WEIGHT", 4_000)
    monkeypatch.setattr(minhash, "_exhaustive_tiles", spy_exhaustive_tiles)
    assert_same_rows(
        find_minhash_duplicates(make_documents_df(spark, rows)),
        brute_force_deduplicate(rows),
    )
    assert 196 in compared_sizes and 197 not in compared_sizes


def test_exhaustive_tiles_find_matches_missed_by_random_tiles(spark, monkeypatch):
    rng = random.Random(3)
    base_text = generate_prose(1, 200)
    calls = []
    rows = list(
        enumerate(
            apply_random_edits(base_text, rng.randint(1, 4), rng) for _ in range(80)
        )
    )

    def skip_first_pass(tiles, *args, original_links=minhash._links):
        calls.append(tiles)
        return original_links(tiles if len(calls) > 1 else tiles.limit(0), *args)

    monkeypatch.setattr(minhash, "TILE_WEIGHT", 4_000)
    monkeypatch.setattr(minhash, "_links", skip_first_pass)
    assert_same_rows(
        find_minhash_duplicates(make_documents_df(spark, rows)),
        brute_force_deduplicate(rows),
    )


def test_similarity_threshold_is_inclusive(spark):
    texts = [
        " ".join(generate_prose(seed, 104).split()[:n])
        for seed in (1, 2)
        for n in (104, 90 - seed)
    ]
    actual = find_minhash_duplicates(
        make_documents_df(spark, enumerate(texts)), MinHashConfig(threshold=0.85)
    )
    expected = [
        (0, 100, 0, True),
        (1, 85, 0, False),
        (2, 100, 2, True),
        (3, 84, 3, True),
    ]
    assert_same_rows(actual, expected)


def test_handles_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(
            ["ONE", "a b a b a b a b", "b a b a b a", generate_prose(5, 29_000)], 7
        ),
    ]
    docs = make_documents_df(spark, rows)
    expected = brute_force_deduplicate(rows)
    assert_same_rows(find_minhash_duplicates(docs), expected)
    deduplicated_rows = {row for row, result in zip(rows, expected) if result[3]}
    assert_same_rows(
        drop_minhash_duplicates(docs),
        [row for row in collect_tuples(docs) if row[:2] in deduplicated_rows],
    )


def test_empty_input_returns_no_rows(spark):
    assert find_minhash_duplicates(make_documents_df(spark, [])).collect() == []


def test_rejects_threshold_too_low_for_sketch_size():
    with pytest.raises(ValueError, match="too short"):
        MinHashConfig(threshold=0.1)


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_corpus_sql(sample_dir, MINHASH_GROUPS_SQL)
    assert not all(expected["kept"].to_pylist())
    assert_same_rows(minhash_groups(spark, sample_dir), expected)
