"""Near-duplicate document detection by shingle Jaccard similarity, using HyperMinHash.

Identical shingle sets are deduplicated first. Each distinct set is hashed to one LSH bucket per
band of its registers. Sets that share a bucket are candidates, which are filtered by estimated
similarity and then verified exactly. Duplicate groups are the connected components of the matches.

Candidate pairs are never shuffled. Each bucket is assigned to its minimum set id, the *host*, so
near-duplicates, which share most of their buckets, are shuffled only once or twice. The host's task
skips pairs that are already connected and emits a spanning forest.

A skewed host has too many members for one task (``crowds`` in the code). They are first compared
within random tiles, which connects a large cluster of near-duplicates at linear cost. Members that
share too few shingles with all other groups combined, such as only boilerplate, are then pruned.
The rest are compared exhaustively, except for pairs within the host's largest group.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from poiscape.llm.batches import (
    Batches,
    lengths_to_offsets,
    expand_ranges,
    rebatch_by_text_size,
    rebatch_by_group,
)
from poiscape.llm.columns import ROW_KEY_SCHEMA, select_keyed_rows, select_keyed_texts
from poiscape.llm.hyperminhash import (
    BUCKETS,
    band_hashes,
    estimate_jaccard,
    hash_shingles,
    compute_sketches,
)
from poiscape.operators.graphs import connected_components
from poiscape.operators.skew import salted_lookup, get_shuffle_partitions
from poiscape.workspace import discard, staged

# Target total weight per tile. A set's weight is its shingle count plus a fixed overhead.
TILE_WEIGHT = 2_000_000
_SET_WEIGHT = 2_000
# The bands that a set shares with its host are stored as a bitmask in a single long.
_MAX_BANDS = 64


def minhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's distinct five-word shingle count and its group at 85% similarity."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return find_minhash_duplicates(docs, MinHashConfig(shingle_words=5, threshold=0.85))


@dataclass(frozen=True)
class MinHashConfig:
    """Match criteria and the false negative rate of banding or estimation at the threshold."""

    shingle_words: int = 5
    threshold: float = 0.8
    miss_chance: float = 1e-8

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold < 1:
            raise ValueError(
                "shingles need a word, and the threshold must be in (0, 1)"
            )
        self.banding()

    def banding(self) -> tuple[int, int]:
        """Return ``(bands, rows)`` with the most rows per band that ``miss_chance`` allows."""
        for rows in range(BUCKETS, 0, -1):
            bands = min(BUCKETS // rows, _MAX_BANDS)
            if (1 - self.threshold**rows) ** bands <= self.miss_chance:
                return bands, rows
        raise ValueError(
            "the sketches are too short for so low a threshold and chance of a miss"
        )

    def is_met[N: (np.ndarray, Column)](self, shared: N, total: N) -> N:
        """Check whether ``shared / total`` meets the threshold, using integer arithmetic."""
        min_ratio = Fraction(self.threshold).limit_denominator(10**6)
        return shared * min_ratio.denominator >= total * min_ratio.numerator

    def is_plausible(self, estimates: np.ndarray, n_buckets: np.ndarray) -> np.ndarray:
        """Check whether a true match could have an estimate this low, using the Chernoff bound."""
        observed = np.clip(estimates, 1e-9, self.threshold)
        expected = self.threshold
        divergence = observed * np.log(observed / expected) + (1 - observed) * np.log(
            (1 - observed) / (1 - expected)
        )
        return n_buckets * divergence <= -math.log(self.miss_chance)


def find_minhash_duplicates(
    docs: DataFrame, rule: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

    Text is split on ASCII whitespace, with A-Z lowercased, and is never truncated. A text shorter
    than the shingle size yields one shingle. A null or blank text has no shingles and forms its own
    group. The similarity threshold is inclusive.

    ``component_id`` is the group's minimum non-null id, and ``kept`` flags the rows with that id.
    A group with only null ids gets a null ``component_id`` and is kept. Duplicate input rows yield
    duplicate output rows, other columns are ignored, and empty input returns no rows.
    """
    return _assign_duplicate_groups(docs, rule).select(
        "key.doc_id", "n_shingles", "component_id", "kept"
    )


def drop_minhash_duplicates(
    docs: DataFrame, rule: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return the rows that :func:`find_minhash_duplicates` flags as ``kept``, with all columns."""
    duplicate_keys = staged(
        _assign_duplicate_groups(docs, rule)
        .filter(~F.col("kept"))
        .select("key")
        .distinct()
    )
    return (
        select_keyed_rows(docs).join(duplicate_keys, "key", "left_anti").select("row.*")
    )


def _assign_duplicate_groups(docs: DataFrame, rule: MinHashConfig) -> DataFrame:
    docs = select_keyed_texts(docs)
    sketches = staged(_sketch_documents(docs, rule))
    deduplicated = sketches.groupBy("digest", "n_shingles", "registers").agg(
        F.min("key").alias("key"),
        F.min("key.doc_id").alias("doc_id"),
        F.count("*").alias("count"),
    )
    sets = staged(deduplicated.withColumn("set_id", F.monotonically_increasing_id()))

    members = _with_group(
        sets.withColumnRenamed("count", "n_rows"), _find_components(docs, sets, rule)
    )
    members = staged(members.select("digest", "doc_id", "n_rows", "group"))
    component_ids = members.groupBy("group").agg(
        F.min("doc_id").alias("component_id"), F.count("*").alias("count")
    )
    digest_components = salted_lookup(members, staged(component_ids), "group")
    digest_components = staged(
        digest_components.select(
            "digest", "component_id", F.col("n_rows").alias("count")
        )
    )
    discard(sets, members)

    doc_id = F.col("key.doc_id")
    component_id = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(
        doc_id
    )
    labelled_docs = salted_lookup(
        sketches.drop("registers"), digest_components, "digest"
    )
    return labelled_docs.withColumns(
        {"component_id": component_id, "kept": doc_id.eqNullSafe(component_id)}
    )


def _sketch_documents(docs: DataFrame, rule: MinHashConfig) -> DataFrame:
    """Compute each row's sketch ``registers`` and a 128-bit ``digest`` to deduplicate its set."""

    def sketch_batches(batches: Batches) -> Batches:
        for batch in rebatch_by_text_size(batches):
            sets = hash_shingles(batch["text"], rule.shingle_words)
            hashes_per_doc = np.split(
                sets.flatten().to_numpy(), sets.offsets.to_numpy()[1:-1]
            )
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "digest": [
                        xxhash.xxh3_128_digest(hashes) for hashes in hashes_per_doc
                    ],
                    "n_shingles": sets.value_lengths().cast(pa.int64()),
                    "registers": [
                        registers.tobytes() for registers in compute_sketches(sets)
                    ],
                }
            )

    return docs.mapInArrow(
        sketch_batches,
        f"key {ROW_KEY_SCHEMA}, digest binary, n_shingles long, registers binary",
    )


def _find_components(
    docs: DataFrame, sets: DataFrame, rule: MinHashConfig
) -> DataFrame:
    """Return the connected ``component`` of each ``vertex``, the id of a set that has a match."""
    candidates = _assign_candidates_to_hosts(sets, rule)
    contents = staged(
        _compute_candidate_shingles(
            docs, sets.join(candidates, "set_id", "left_semi"), rule
        )
    )
    hosts = candidates.groupBy("host").agg(
        F.ceil(F.sum(_weight()) / TILE_WEIGHT).alias("parts"),
        F.count("*").alias("count"),
    )
    hosts = staged(hosts)
    is_skewed = F.col("parts") > 1

    salts = (
        F.pmod(F.xxhash64("host", "set_id", F.lit(seed)), 2 * F.col("parts"))
        for seed in range(2)
    )
    tile_ids = F.when(is_skewed, F.array_distinct(F.array(*salts))).otherwise(
        F.lit([0])
    )
    tiles = salted_lookup(candidates, hosts, "host").withColumn(
        "tile", F.explode(tile_ids)
    )
    tiles = tiles.withColumns({"group": F.col("set_id"), "asks": F.lit(True)})
    edges = staged(_links(tiles, contents, rule))
    components = connected_components(edges)
    if hosts.filter(is_skewed).isEmpty():
        return components

    skewed_candidates = salted_lookup(
        candidates, hosts.filter(is_skewed), "host"
    ).select(candidates.columns)
    unresolved = _find_unresolved_members(
        staged(_with_group(skewed_candidates, components)), contents, rule
    )
    extra_edges = staged(_links(_exhaustive_tiles(staged(unresolved)), contents, rule))
    return (
        components
        if extra_edges.isEmpty()
        else connected_components(edges.union(extra_edges))
    )


def _weight() -> Column:
    return F.col("n_shingles") + _SET_WEIGHT


def _with_group(sets: DataFrame, components: DataFrame) -> DataFrame:
    joined = sets.join(components, F.col("set_id") == F.col("vertex"), "left")
    return joined.select(
        *sets.columns, F.coalesce("component", "set_id").alias("group")
    )


def _assign_candidates_to_hosts(sets: DataFrame, rule: MinHashConfig) -> DataFrame:
    """Return one row per candidate set and ``host``, with a bitmask of their shared ``bands``."""
    n_bands, n_rows = rule.banding()

    def assign_buckets(batches: Batches) -> Batches:
        for batch in batches:
            hashes = band_hashes(_decode_registers(batch), n_bands, n_rows).view(
                np.int64
            )
            buckets = hashes & -_MAX_BANDS | np.arange(n_bands)
            exploded = batch.drop_columns("registers").take(
                np.arange(len(batch)).repeat(n_bands)
            )
            yield exploded.append_column("bucket", pa.array(buckets.ravel()))

    # Skip sets too small to match: similarity to a different set is at most size / (size + 1).
    size = F.col("n_shingles")
    eligible_sets = sets.filter(rule.is_met(size, size + 1)).select(
        "set_id", "n_shingles", "registers"
    )
    entries = eligible_sets.mapInArrow(
        assign_buckets, "set_id long, n_shingles long, bucket long"
    )
    buckets = entries.groupBy("bucket").agg(
        F.min("set_id").alias("host"), F.count("*").alias("count")
    )
    shared_buckets = staged(buckets.filter(F.col("count") > 1))
    band_index = F.pmod("bucket", F.lit(_MAX_BANDS)).cast("int")
    band_mask = F.bit_or(
        F.call_function("shiftleft", F.lit(1).cast("long"), band_index)
    ).alias("bands")
    collisions = salted_lookup(entries, shared_buckets, "bucket")
    candidates = staged(
        collisions.groupBy("host", "set_id", "n_shingles").agg(band_mask)
    )
    discard(shared_buckets)
    return candidates


def _compute_candidate_shingles(
    docs: DataFrame, sets: DataFrame, rule: MinHashConfig
) -> DataFrame:
    """Recompute the full ``shingles`` of the given sets; they are too large to store for all."""

    def shingle_batches(batches: Batches) -> Batches:
        for batch in rebatch_by_text_size(batches):
            shingles = hash_shingles(batch["text"], rule.shingle_words)
            yield batch.drop_columns("text").append_column("shingles", shingles)

    candidates = staged(sets.select("key", "count", "set_id", "registers"))
    texts = (
        salted_lookup(docs, candidates, "key")
        .select("set_id", "registers", "text")
        .distinct()
    )
    return texts.mapInArrow(
        shingle_batches, "set_id long, registers binary, shingles array<long>"
    )


def _find_unresolved_members(
    crowds: DataFrame, contents: DataFrame, rule: MinHashConfig
) -> DataFrame:
    """Return members of skewed hosts that share enough shingles with other groups to match one."""
    member_cols = ["set_id", "group", "n_shingles"]
    sets = staged(
        crowds.select(member_cols).distinct().join(contents.drop("registers"), "set_id")
    )
    exploded = sets.select(*member_cols, F.explode("shingles").alias("shingle"))
    shingle_stats = exploded.groupBy("shingle").agg(
        (F.min("group") != F.max("group")).alias("is_shared"),
        F.count("*").alias("count"),
    )
    shared = salted_lookup(
        exploded, staged(shingle_stats.filter(F.col("is_shared"))), "shingle"
    )
    eligible_sets = (
        shared.groupBy(member_cols)
        .count()
        .filter(rule.is_met(F.col("count"), F.col("n_shingles")))
    )
    return crowds.join(eligible_sets, "set_id", "left_semi")


def _exhaustive_tiles(crowds: DataFrame) -> DataFrame:
    """Build tiles where each member outside its host's largest group probes (``asks``) the rest."""
    groups = crowds.groupBy("host", "group").agg(
        F.sum(_weight()).alias("weight"), F.count("*").alias("count")
    )
    half_tile = TILE_WEIGHT / 2
    grids = groups.groupBy("host").agg(
        F.max_by("group", "weight").alias("largest"),
        F.ceil((F.sum("weight") - F.max("weight")) / half_tile).alias("rows"),
        F.ceil(F.sum("weight") / half_tile).alias("columns"),
        F.sum("count").alias("count"),
    )
    with_grid = salted_lookup(crowds, staged(grids.filter(F.col("rows") > 0)), "host")
    is_outside_largest = F.col("group") != F.col("largest")
    probe_flags = F.when(is_outside_largest, F.lit([False, True])).otherwise(
        F.lit([False])
    )

    n_rows, n_cols, is_probe, other_idx = map(
        F.col, ("rows", "columns", "asks", "other")
    )
    block_idx = F.pmod(F.xxhash64("set_id"), F.when(is_probe, n_rows).otherwise(n_cols))
    other_indices = F.sequence(F.lit(0), F.when(is_probe, n_cols).otherwise(n_rows) - 1)
    tile = F.when(is_probe, block_idx * n_cols + other_idx).otherwise(
        other_idx * n_cols + block_idx
    )
    replicated = with_grid.withColumn("asks", F.explode(probe_flags)).withColumn(
        "other", F.explode(other_indices)
    )
    return replicated.withColumn("tile", tile)


def _links(tiles: DataFrame, contents: DataFrame, rule: MinHashConfig) -> DataFrame:
    """Return the ``src``, ``dst`` edges of a spanning forest of matches per host and ``tile``."""

    def find_edges(batches: Batches) -> Batches:
        for tile in rebatch_by_group(batches, "tile"):
            if forest := _build_spanning_forest(tile, rule):
                yield pa.record_batch(list(np.array(forest).T), ["src", "dst"])

    tile_key = F.xxhash64("host", "tile").alias("tile")
    assignments = tiles.select(tile_key, "set_id", "group", "bands", "asks")
    partitioned = assignments.join(contents, "set_id").repartition(
        get_shuffle_partitions(tiles), "tile"
    )
    # Sort deterministically so that a retried task emits the same forest.
    ordered = partitioned.sortWithinPartitions("tile", "set_id", "asks")
    return ordered.mapInArrow(find_edges, "src long, dst long").distinct()


def _build_spanning_forest(
    tile: pa.RecordBatch, rule: MinHashConfig
) -> list[tuple[int, int]]:
    ids, bands, groups = (np.array(tile[name]) for name in ("set_id", "bands", "group"))
    registers = _decode_registers(tile)
    sizes = tile["shingles"].value_lengths().to_numpy().astype(int)
    encoded = tile["shingles"].flatten().dictionary_encode()
    shingles = encoded.indices.to_numpy()
    offsets = lengths_to_offsets(sizes)
    probe_by_shingle = np.full(len(encoded.dictionary), -1, np.int32)
    forest = []

    visited = np.zeros(len(ids), bool)
    for probe in np.flatnonzero(np.array(tile["asks"])):
        visited[probe] = True
        candidates = np.flatnonzero(
            (bands & bands[probe] != 0) & (groups != groups[probe]) & ~visited
        )
        if candidates.size:
            estimate = estimate_jaccard(
                registers[probe], sizes[probe], registers[candidates], sizes[candidates]
            )
            candidates = candidates[rule.is_plausible(*estimate)]
        if not candidates.size:
            continue
        probe_by_shingle[shingles[offsets[probe] : offsets[probe + 1]]] = probe
        is_shared = (
            probe_by_shingle[
                shingles[expand_ranges(offsets[candidates], sizes[candidates])]
            ]
            == probe
        )
        n_shared = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes[candidates])[:-1], dtype=int
        )
        matches = candidates[
            rule.is_met(n_shared, sizes[probe] + sizes[candidates] - n_shared)
        ]
        matched_groups, first_indices = np.unique(groups[matches], return_index=True)
        forest += [(ids[probe], ids[other]) for other in matches[first_indices]]
        groups[np.isin(groups, matched_groups)] = groups[probe]
    return forest


def _decode_registers(batch: pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(b"".join(batch["registers"].to_pylist()), "<u2").reshape(
        -1, BUCKETS
    )


# Brute-force reference implementation of minhash_groups in DuckDB SQL.
MINHASH_GROUPS_SQL = r"""
WITH RECURSIVE spelled AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
held AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]
    ) AS shingle
    FROM spelled WHERE len(words) > 0
),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN held USING (doc_id) GROUP BY doc_id
),
sized AS (SELECT * FROM held JOIN sizes USING (doc_id)),
links AS (
    SELECT a.doc_id AS src, b.doc_id AS dst
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n_shingles, b.n_shingles
    HAVING 100 * count(*) >= 85 * (a.n_shingles + b.n_shingles - count(*))
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, dst FROM reached JOIN links ON src = other
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""
