"""Near-duplicate document detection with SimHash (Charikar 2002).

Texts are tokenised on ASCII whitespace, with A-Z lowercased. A fingerprint has the bits that are
set in more than half of the XXH64 shingle hashes, duplicates included. Fingerprints within a given
Hamming distance share an edge, and each connected component is a duplicate group. Edges are found
by generalised pigeonhole search:

Split the bits into m partitions and give partition i a threshold t(i) of -1 or more. If the
thresholds sum to d - m + 1, two fingerprints within distance d differ by at most t(i) in some
partition (Qin et al. 2018). Any such allocation is exact, so each fingerprint uses the cheapest
one: a large search radius where its bits are rare and a small one where they are common.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poiscape.llm.batches import (
    Batches,
    expand_ranges,
    run_starts,
    rebatch_by_text_size,
)
from poiscape.llm.columns import ROW_KEY_SCHEMA, select_keyed_rows, select_keyed_texts
from poiscape.operators.graphs import connected_components, merge_edges
from poiscape.operators.skew import (
    skew_aware_join,
    lookup,
    get_shuffle_partitions,
    top_k,
)
from poiscape.workspace import staged

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_HASH_SEED = 42

# A bucket with more members or probes than this is split into tiles of about this many of each.
TILE_SIDE = 1_024
# Shuffling one probe costs about as much as verifying this many candidates.
PROBE_COST = 50

_BITS = 64
# Each fingerprint fans out to dozens of probes, so tasks must be much smaller than a file split.
_FINGERPRINTS_PER_TASK = 100_000
# Candidate counts are estimated from exact histograms of slices of at most this many bits.
_SLICE_BITS = 11


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and its group's minimum id, at Hamming distance <= 4."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    groups = near_duplicate_groups(docs, shingle_words=4, max_distance=4)
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` (long) and ``component_id`` (min id in group).

    A text shorter than a shingle is treated as one shingle. A null or wordless text has fingerprint
    zero, which is matched like any other. Null ids are ignored in the minimum, so ``component_id``
    is null only if all ids in the group are. Texts are never truncated, duplicate rows are
    preserved, other columns are ignored, and empty input returns no rows.
    """
    members = _assign_duplicate_groups(docs, shingle_words, max_distance)
    min_ids = members.groupBy("group").agg(F.min("key.doc_id").alias("component_id"))
    return lookup(members, min_ids, ["group"]).select(
        "key.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group, the one with the lowest ``doc_id``, with all its columns.

    Null ids sort last. Ties are broken by the text hash, then by the row hash.
    """
    key_counts = (
        _assign_duplicate_groups(docs, shingle_words, max_distance)
        .groupBy("group", "key")
        .count()
    )
    first_key = F.min(F.struct(F.col("key.doc_id").isNull(), "key", "count")).alias(
        "first"
    )
    canonical_keys = staged(
        key_counts.groupBy("group").agg(first_key).select("first.key", "first.count")
    )
    unique_keys = canonical_keys.filter(F.col("count") == 1)
    duplicate_keys = canonical_keys.filter(F.col("count") > 1)
    deduplicated = select_keyed_rows(docs).join(unique_keys, "key", "left_semi")
    if not duplicate_keys.isEmpty():
        duplicate_rows = select_keyed_rows(docs).join(
            staged(duplicate_keys), "key", "left_semi"
        )
        canonical_rows = top_k(
            duplicate_rows, ["key"], [F.xxhash64(F.col("row").cast("string"))], 1
        )
        deduplicated = deduplicated.union(canonical_rows.drop("rank"))
    return deduplicated.select("row.*")


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and ``group``, searching distinct hashes only."""

    def compute_fingerprints(batches: Batches) -> Batches:
        for batch in rebatch_by_text_size(batches):
            texts = batch["text"].cast(pa.binary()).to_pylist()
            values = pa.array(
                (_compute_fingerprint(text, shingle_words) for text in texts),
                pa.int64(),
            )
            yield pa.record_batch({"key": batch["key"], "fingerprint": values})

    fingerprints = staged(
        select_keyed_texts(docs).mapInArrow(
            compute_fingerprints, f"key {ROW_KEY_SCHEMA}, fingerprint long"
        )
    )
    distinct_fingerprints = staged(fingerprints.select("fingerprint").distinct())
    components = connected_components(
        staged(find_spanning_edges(distinct_fingerprints, max_distance))
    )
    components = components.withColumnRenamed("vertex", "fingerprint")
    members = skew_aware_join(fingerprints, components, ["fingerprint"], "left")
    group = F.coalesce("component", "fingerprint").alias("group")
    return members.select("key", "fingerprint", group)


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[k:] for k in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2), "little", signed=True
    )


def find_spanning_edges(prints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges (``src``, ``dst``) that span the connected components of the similarity graph.

    ``prints`` is a materialised table of distinct ``fingerprint`` values. Every candidate pair is
    verified, but tasks emit only a spanning forest to avoid listing all pairs of a dense group.
    """
    plan = SearchPlan.fit(prints, max_distance)
    parallelism = prints.sparkSession.sparkContext.defaultParallelism
    repartitioned = prints.repartition(
        max(parallelism, plan.n_prints // _FINGERPRINTS_PER_TASK), "fingerprint"
    )
    entries = repartitioned.mapInArrow(
        plan.entries, "bucket long, fingerprint long, is_probe boolean"
    )
    tiles = _assign_tiles(entries).repartition(get_shuffle_partitions(prints), "tile")

    def verify_candidates(batches: Batches) -> Batches:
        for batch in _rebatch_by_tile(batches):
            for probes, members in _iter_candidate_pairs(batch):
                is_match = (
                    np.bitwise_count((probes ^ members).view(np.uint64)) <= max_distance
                )
                is_match &= probes > members
                vertices, roots = merge_edges(
                    np.stack([probes[is_match], members[is_match]])
                )
                yield pa.record_batch({"src": vertices, "dst": roots}).filter(
                    vertices != roots
                )

    # Sort deterministically so that a retried task emits the same spanning forest.
    sorted_tiles = tiles.sortWithinPartitions("tile", "fingerprint", "is_probe")
    return sorted_tiles.mapInArrow(verify_candidates, "src long, dst long").distinct()


@dataclass(frozen=True)
class BitPartition:
    """The bit positions of one partition, split into slices.

    ``nearby[s][v, d]`` is the fraction of fingerprints whose slice s is d bits from value v.
    """

    slices: list[np.ndarray]
    nearby: list[np.ndarray]

    @property
    def bits(self) -> np.ndarray:
        return np.concatenate(self.slices)

    def share_within(self, prints: np.ndarray) -> np.ndarray:
        """Estimate selectivity per fingerprint and threshold, assuming independent slices."""
        first, *others = (
            table[_project(prints, s)] for s, table in zip(self.slices, self.nearby)
        )
        distribution = first
        for other in others:
            convolved = [
                (distribution[:, : d + 1] * other[:, d::-1]).sum(1)
                for d in range(first.shape[1])
            ]
            distribution = np.column_stack(convolved)
        return distribution.cumsum(axis=1)


@dataclass(frozen=True)
class SearchPlan:
    """Fixed-size statistics over all fingerprints, used to plan the probes for each one."""

    partitions: list[BitPartition]
    n_prints: int
    max_distance: int

    @classmethod
    def fit(cls, prints: DataFrame, max_distance: int) -> SearchPlan:
        n_fingerprints = max(prints.count(), 1)
        cooccurrence = (
            _sum_count_vectors(prints, _count_bit_pairs).reshape(_BITS, _BITS)
            / n_fingerprints
        )
        bit_groups = group_correlated_bits(
            cooccurrence, _partition_count(n_fingerprints, max_distance)
        )
        partition_slices = [
            np.array_split(bits, math.ceil(len(bits) / _SLICE_BITS))
            for bits in bit_groups
        ]

        def compute_histograms(values: np.ndarray) -> np.ndarray:
            projections = (
                _project(values, bits) for slices in partition_slices for bits in slices
            )
            return np.concatenate(
                [np.bincount(bins, minlength=1 << _SLICE_BITS) for bins in projections]
            )

        histograms = iter(
            _sum_count_vectors(prints, compute_histograms).reshape(-1, 1 << _SLICE_BITS)
            / n_fingerprints
        )
        partitions = [
            BitPartition(
                slices,
                [
                    _histogram_by_distance(next(histograms), max_distance)
                    for _ in slices
                ],
            )
            for slices in partition_slices
        ]
        return cls(partitions, n_fingerprints, max_distance)

    def entries(self, batches: Batches) -> Batches:
        """Emit each fingerprint as a member of one bucket per bit partition, plus its probes."""
        for batch in batches:
            fingerprints = batch["fingerprint"].to_numpy()
            costs = [
                self.n_prints * partition.share_within(fingerprints)
                + PROBE_COST
                * _hamming_ball_sizes(len(partition.bits), self.max_distance)
                for partition in self.partitions
            ]
            for partition_idx, thresholds in enumerate(allocate_thresholds(costs)):
                bits = self.partitions[partition_idx].bits
                member_buckets = (
                    _project(fingerprints, bits) | partition_idx << _BITS // 2
                )
                yield _build_entry_batch(member_buckets, fingerprints, is_probe=False)
                for distance in range(thresholds.max(initial=-1) + 1):
                    flip_masks = _masks(len(bits), distance)
                    should_probe = thresholds >= distance
                    probe_buckets = (
                        member_buckets[should_probe, np.newaxis] ^ flip_masks
                    ).ravel()
                    yield _build_entry_batch(
                        probe_buckets,
                        fingerprints[should_probe].repeat(len(flip_masks)),
                        is_probe=True,
                    )


def group_correlated_bits(cooccurrence: np.ndarray, n_groups: int) -> list[np.ndarray]:
    """Split the bits into evenly sized groups by correlation, given their co-occurrence rates.

    Correlated bits cause bucket skew. Grouping them confines the skew to one partition, and a
    fingerprint in a hot bucket there can allocate its threshold budget to the other partitions.
    """
    means = cooccurrence.diagonal()
    stddevs = np.sqrt(np.maximum(means * (1 - means), 1e-12))
    correlation = np.abs(cooccurrence - np.outer(means, means)) / np.outer(
        stddevs, stddevs
    )
    np.fill_diagonal(correlation, 0)
    unassigned, groups = list(range(len(means))), []
    for remaining_groups in range(n_groups, 0, -1):
        group: list[int] = []
        for _ in range(len(unassigned) // remaining_groups):
            group.append(
                unassigned.pop(
                    correlation[np.ix_(unassigned, group or unassigned)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        groups.append(np.array(group))
    return groups


def allocate_thresholds(costs: list[np.ndarray]) -> np.ndarray:
    """Find the cheapest exact-search thresholds (partitions x fingerprints) by dynamic programming.

    ``costs[i][f, t]`` is the cost of threshold t = 0..d in partition i for fingerprint f. The full
    budget of d + 1 units must be allocated. Threshold t uses t + 1 units, and -1 costs nothing.
    """
    n_fingerprints, budget = costs[0].shape
    costs_by_units = [
        np.column_stack([np.zeros(n_fingerprints), cost]) for cost in costs
    ]
    min_costs, choices = costs_by_units[0], [
        np.tile(np.arange(budget + 1), (n_fingerprints, 1))
    ]
    for cost in costs_by_units[1:]:
        splits = [
            cost[:, : used + 1] + min_costs[:, used::-1] for used in range(budget + 1)
        ]
        choices.append(np.column_stack([split.argmin(axis=1) for split in splits]))
        min_costs = np.column_stack([split.min(axis=1) for split in splits])
    remaining = np.full(n_fingerprints, budget)
    allocations = []
    for choice in reversed(choices):
        allocations.append(choice[np.arange(n_fingerprints), remaining])
        remaining = remaining - allocations[-1]
    return np.stack(allocations[::-1]) - 1


def _partition_count(n_fingerprints: int, max_distance: int) -> int:
    """Choose the cheapest bit partition count for uniform fingerprints. Results are unaffected."""

    def estimate_cost(n_partitions: int) -> float:
        width = _BITS // n_partitions
        threshold_costs = _hamming_ball_sizes(width, max_distance) * (
            PROBE_COST + n_fingerprints / 2**width
        )
        thresholds = allocate_thresholds([threshold_costs[np.newaxis]] * n_partitions)[
            :, 0
        ]
        return (
            n_partitions * PROBE_COST
            + threshold_costs[thresholds[thresholds >= 0]].sum()
        )

    return min((2, 3), key=estimate_cost)


def _assign_tiles(entries: DataFrame) -> DataFrame:
    """Assign a ``tile`` to entries, salting hot buckets so each probe-member pair shares one."""
    is_probe = F.col("is_probe")
    grid_sizes = entries.groupBy("bucket").agg(
        F.ceil(F.count_if(is_probe) / TILE_SIDE).alias("rows"),
        F.ceil(F.count_if(~is_probe) / TILE_SIDE).alias("columns"),
    )
    with_grid = lookup(
        entries,
        grid_sizes.filter(F.greatest("rows", "columns") > 1),
        ["bucket"],
        "left",
    )
    n_rows, n_columns = (F.greatest(name, F.lit(1)) for name in ("rows", "columns"))
    salt = F.pmod(
        F.xxhash64("fingerprint"), F.when(is_probe, n_rows).otherwise(n_columns)
    )
    other_salts = F.sequence(
        F.lit(0), F.when(is_probe, n_columns).otherwise(n_rows) - 1
    )
    tile_coords = F.when(is_probe, F.array(salt, "other")).otherwise(
        F.array("other", salt)
    )
    replicated = with_grid.withColumn("other", F.explode(other_salts))
    return replicated.select(
        F.xxhash64("bucket", tile_coords).alias("tile"), "fingerprint", "is_probe"
    )


def _rebatch_by_tile(batches: Batches) -> Batches:
    """Realign sorted batches so that no tile spans a batch boundary."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        last_tile_start = run_starts(combined["tile"].to_numpy()).max(initial=0)
        yield combined.slice(0, last_tile_start)
        pending = [combined.slice(last_tile_start)]
    yield from pending


def _iter_candidate_pairs(
    batch: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all probe-member pairs within each tile, for a bounded number of probes at a time."""
    tiles, fingerprints, is_probe = (
        column.to_numpy(zero_copy_only=False) for column in batch.columns
    )
    probes = fingerprints[is_probe]
    members = fingerprints[~is_probe]
    probe_tiles = tiles[is_probe]
    member_tiles = tiles[~is_probe]
    starts = member_tiles.searchsorted(probe_tiles, "left")
    ends = member_tiles.searchsorted(probe_tiles, "right")
    for offset in range(0, len(probes), TILE_SIDE):
        chunk = slice(offset, offset + TILE_SIDE)
        sizes = ends[chunk] - starts[chunk]
        yield probes[chunk].repeat(sizes), members[expand_ranges(starts[chunk], sizes)]


def _build_entry_batch(
    buckets: np.ndarray, prints: np.ndarray, is_probe: bool
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "bucket": buckets,
            "fingerprint": prints,
            "is_probe": np.full(len(prints), is_probe),
        }
    )


def _sum_count_vectors(
    prints: DataFrame, count_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum the fixed-length count vectors returned by ``count_fn`` over all fingerprints."""
    zero_counts = count_fn(np.zeros(0, np.int64))

    def aggregate_partition(batches: Batches) -> Batches:
        counts = sum(
            (count_fn(batch["fingerprint"].to_numpy()) for batch in batches),
            zero_counts,
        )
        yield pa.record_batch({"cell": np.arange(len(counts)), "n": counts}).filter(
            counts > 0
        )

    totals = (
        prints.mapInArrow(aggregate_partition, "cell long, n long")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    return np.bincount(totals[0].to_numpy(), totals[1].to_numpy(), len(zero_counts))


def _count_bit_pairs(prints: np.ndarray) -> np.ndarray:
    bits = (prints[:, np.newaxis] >> np.arange(_BITS) & 1).astype(float)
    return (bits.T @ bits).ravel().astype(np.int64)


def _project(prints: np.ndarray, bits: np.ndarray) -> np.ndarray:
    return (prints[:, np.newaxis] >> bits & 1) @ (1 << np.arange(len(bits)))


def _histogram_by_distance(histogram: np.ndarray, max_distance: int) -> np.ndarray:
    values = np.arange(len(histogram))[:, np.newaxis]
    bins_by_distance = (
        histogram[values ^ _masks(_SLICE_BITS, d)] for d in range(max_distance + 1)
    )
    return np.column_stack([bins.sum(axis=1) for bins in bins_by_distance])


def _masks(width: int, n_set_bits: int) -> np.ndarray:
    powers = [1 << bit for bit in range(width)]
    return np.fromiter(map(sum, combinations(powers, n_set_bits)), np.int64)


def _hamming_ball_sizes(width: int, max_distance: int) -> np.ndarray:
    return np.cumsum(
        [math.comb(width, distance) for distance in range(max_distance + 1)]
    )
