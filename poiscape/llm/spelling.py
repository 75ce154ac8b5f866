"""Spelling variant detection using range searches in k-d trees of letter counts.

Two words are *neighbours* if their edit distance is one (an insertion, deletion or substitution).
Their letter count vectors then have an L1 distance of at most two if the lengths are equal, and of
one otherwise. Each word length has a k-d tree (Bentley 1975) of count vectors, queried by words of
that length and one letter longer, pruning bounding boxes that are out of range. Counts ignore
letter order, so candidates are verified against the words themselves.

The upper tree levels partition the vocabulary into cells. A word is a *member* of one cell and is
routed as a *probe* to the few cells in range. Each task builds the lower levels for its cell.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from poiscape.llm.batches import (
    Batches,
    lengths_to_offsets,
    mix,
    expand_ranges,
    run_starts,
    split_by_label,
    rebatch_by_text_size,
    rebatch_by_group,
)
from poiscape.llm.columns import ascii_lower, find_all, sanitize_text
from poiscape.operators.skew import lookup, get_shuffle_partitions
from poiscape.workspace import discard, staged

# Regex character class matching the letters of a word.
LETTERS = r"[A-Za-zÀ-ÿ]"

# Approximate sample size for fitting the upper tree levels. Affects cell balance, not results.
SAMPLE_WORDS = 100_000
CELL_WORDS = 20_000
# A cell whose members or probes exceed this many letters is split into tiles of about this many
# letters per side.
TILE_LETTERS = 1_000_000

_LONGEST_SAMPLE = 64
_AXES = 32
_LEAF_VECTORS = 8
_PROBE_BATCH_SIZE = 4_096
_MEMBER, _EQUALLY_LONG, _LONGER = range(3)
# Per role, the maximum letter deletions and insertions allowed to match a member's counts.
_SEARCH_BOUNDS = {_MEMBER: (0, 0), _EQUALLY_LONG: (1, 1), _LONGER: (1, 0)}

Pairs = tuple[np.ndarray, np.ndarray]


def find_spelling_variants(
    docs: DataFrame,
    min_letters: int = 6,
    min_count: int = 5,
    dominance: float = 5,
    letters: str = LETTERS,
) -> DataFrame:
    """Return one row per word: ``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n``.

    Words are maximal runs of at least ``min_letters`` ``letters``, with A-Z lowercased, that occur
    ``n`` >= ``min_count`` times. A word's ``form`` is the most frequent of its ``n_near``
    neighbours, if that has ``form_n`` >= ``dominance * n`` occurrences, and otherwise null. Ties
    are broken by ascending code-point order. The ``root`` is the end of the chain of forms, or the
    word itself if it has no form.

    Null and empty texts have no words, duplicate rows are each counted, and texts and words are
    never truncated. Only ``text`` is read. Empty input returns no rows.
    """
    if min_letters < 1 or dominance <= 1:
        raise ValueError(
            "words need a letter, and a form must be more frequent than its variants"
        )
    tokens = docs.select(
        F.explode(find_all(sanitize_text(), f"{letters}{{{min_letters},}}")).alias(
            "run"
        )
    )
    counts = tokens.groupBy(ascii_lower(F.col("run")).alias("word")).agg(
        F.count("*").alias("n")
    )
    words = staged(counts.filter(F.col("n") >= min_count))
    n_words, min_freq, max_freq = words.agg(
        F.count("*"), F.min("n"), F.max("n")
    ).first()

    best_freq = -F.col("best.rarity")
    is_dominant = best_freq >= dominance * F.col("n")
    form_columns = {
        "form": F.when(is_dominant, F.col("best.near")),
        "form_n": F.when(is_dominant, best_freq),
    }
    word_forms = staged(
        _find_similar_words(words, n_words).withColumns(form_columns).drop("best")
    )
    max_chain_length = math.log(max_freq / min_freq, dominance) if n_words else 0
    # Fall back to the word itself, as null join keys would all be shuffled to one task.
    join_key = F.coalesce("form", "word")
    with_roots = word_forms.join(
        _roots(word_forms, max_chain_length), join_key == F.col("of"), "left"
    )
    root = F.coalesce("root", "form", "word").alias("root")
    return with_roots.select("word", "form", root, "n", "n_near", "form_n")


def _roots(word_forms: DataFrame, max_chain_length: float) -> DataFrame:
    """Map each form that has a form itself (``of``) to its ``root`` by pointer jumping."""
    forms = word_forms.select(F.col("form").alias("word")).distinct()
    intermediate_forms = word_forms.filter(F.col("form").isNotNull()).join(
        forms, "word", "left_semi"
    )
    roots = staged(
        intermediate_forms.select(
            F.col("word").alias("of"), F.col("form").alias("root")
        )
    )
    for _ in range(math.ceil(math.log2(max(max_chain_length, 1)))):
        next_hops = roots.join(roots.toDF("root", "further"), "root", "left")
        roots = staged(
            next_hops.select("of", F.coalesce("further", "root").alias("root"))
        )
    return roots


def _find_similar_words(words: DataFrame, n_words: int) -> DataFrame:
    """Add ``n_near`` and the ``best`` neighbour, a struct of ``rarity`` (-n) and ``near``."""
    index = LetterIndex.fit(words, n_words)
    entries = staged(
        words.mapInArrow(index.route, "word string, n long, cell long, role int")
    )
    tiles = _assign_tiles(entries).repartition(get_shuffle_partitions(words), "tile")
    tile_matches = tiles.sortWithinPartitions("tile", F.desc("n"), "word").mapInArrow(
        index.search, "word string, n long, n_near long, near string, near_n long"
    )
    candidate = F.when(
        F.col("n_near") > 0, F.struct((-F.col("near_n")).alias("rarity"), "near")
    )
    aggregations = [F.sum("n_near").alias("n_near"), F.min(candidate).alias("best")]
    word_matches = staged(tile_matches.groupBy("word", "n").agg(*aggregations))
    discard(entries)
    return word_matches


def _assign_tiles(entries: DataFrame) -> DataFrame:
    """Assign a ``tile`` to entries, salting oversized cells.

    The trees cannot split anagrams, so cell size is unbounded.
    """
    is_probe = F.col("role") != _MEMBER
    length = F.length("word")
    grid_sizes = entries.groupBy("cell").agg(
        F.ceil(F.sum(F.when(is_probe, length)) / TILE_LETTERS).alias("rows"),
        F.ceil(F.sum(F.when(~is_probe, length)) / TILE_LETTERS).alias("columns"),
    )
    with_grid = lookup(
        entries, grid_sizes.filter(F.greatest("rows", "columns") > 1), ["cell"], "left"
    )

    def explode_salts(size_column: str, is_salted_side: Column) -> Column:
        n_salts = F.coalesce(size_column, F.lit(1))
        salt = F.array(F.pmod(F.xxhash64("word"), n_salts))
        return F.explode(
            F.when(is_salted_side, salt).otherwise(F.sequence(F.lit(0), n_salts - 1))
        )

    replicated = with_grid.withColumn("row", explode_salts("rows", is_probe))
    replicated = replicated.withColumn("column", explode_salts("columns", ~is_probe))
    return replicated.select(
        F.xxhash64("cell", "row", "column").alias("tile"), "word", "n", "role"
    )


class KdTree:
    """A k-d tree over count vectors, with breadth-first search vectorised across probes.

    Points whose count on a node's ``axis`` is at most its ``split`` go to child ``left``, and the
    rest to ``left + 1``. On that axis, the node's bounding box spans ``lower`` to ``upper``.
    """

    def __init__(self, points: np.ndarray, leaf_size: float) -> None:
        self._points = points
        self._order = np.arange(len(points))
        nodes, boxes = [], [(0, len(points), {})]
        for start, end, box in boxes:
            rows = self._order[start:end]
            if (
                len(rows) <= leaf_size
                or not (variances := points[rows].var(axis=0)).any()
            ):
                nodes.append((0, 0, 0, 0, 0, start, end))
                continue
            axis = variances.argmax()
            split = int(points[rows, axis].mean())
            is_above = points[rows, axis] > split
            rows[:] = rows[is_above.argsort(kind="stable")]
            middle, (lower, upper) = end - is_above.sum(), box.get(axis, (0, 2**31))
            nodes.append((len(boxes), axis, split, lower, upper, start, end))
            boxes.append((start, middle, box | {axis: (lower, split)}))
            boxes.append((middle, end, box | {axis: (split + 1, upper)}))
        self._nodes = np.array(nodes, np.int64).T

    def leaves(self, probes: np.ndarray, max_deletes: int, max_inserts: int) -> Pairs:
        """Return (probe, leaf) index pairs for leaves whose box is within the edit budget."""
        frontier = np.array(
            np.broadcast_arrays(np.arange(len(probes)), 0, max_deletes, max_inserts)
        )
        leaf_pairs = [frontier[:2, :0]]
        while frontier.size:
            is_leaf = self._nodes[0, frontier[1]] == 0
            leaf_pairs.append(frontier[:2, is_leaf])
            probe, node, delete_budget, insert_budget = frontier[:, ~is_leaf]
            left, axis, split, lower, upper = self._nodes[:5, node]
            count = np.clip(probes[probe, axis], lower, upper)
            left_frontier = [
                probe,
                left,
                delete_budget - np.maximum(count - split, 0),
                insert_budget,
            ]
            right_frontier = [
                probe,
                left + 1,
                delete_budget,
                insert_budget - np.maximum(split + 1 - count, 0),
            ]
            frontier = np.hstack([left_frontier, right_frontier])
            frontier = frontier[:, (frontier[2] >= 0) & (frontier[3] >= 0)]
        return tuple(np.hstack(leaf_pairs))

    def within(self, probes: np.ndarray, max_deletes: int, max_inserts: int) -> Pairs:
        """Return (probe, point) pairs from :meth:`leaves` with L1 distance <= the total budget."""
        probe, leaf = self.leaves(probes, max_deletes, max_inserts)
        start, end = self._nodes[5:, leaf]
        probe = probe.repeat(end - start)
        point = self._order[expand_ranges(start, end - start)]
        in_range = (
            np.abs(probes[probe] - self._points[point]).sum(axis=1)
            <= max_deletes + max_inserts
        )
        return probe[in_range], point[in_range]

    def without_points(self) -> KdTree:
        """Drop the points in place and return the tree. :meth:`leaves` needs only the boxes."""
        self._points = self._order = None
        return self


@dataclass(frozen=True)
class LetterIndex:
    """The most frequent letters, one per axis, and the upper tree levels for each word length.

    A rarer letter shares the axis of the next letter in the alphabet. This can only reduce
    distances, so it causes no false negatives.
    """

    alphabet: np.ndarray
    trees: dict[int, KdTree]

    @classmethod
    def fit(cls, words: DataFrame, n_words: int) -> LetterIndex:
        is_sampled = F.pmod(F.xxhash64("word"), F.lit(max(n_words, 1))) < SAMPLE_WORDS
        sample = words.filter(
            is_sampled & (F.length("word") <= _LONGEST_SAMPLE)
        ).select("word")
        sample_batch = pa.record_batch(
            {"word": sample.toArrow()["word"].combine_chunks().sort()}
        )
        top_letters = Counter("".join(sample_batch["word"].to_pylist())).most_common(
            _AXES - 1
        )
        index = cls(np.array(sorted(ord(letter) for letter, _ in top_letters)), {})
        leaf_size = CELL_WORDS * SAMPLE_WORDS / max(n_words, SAMPLE_WORDS)
        for length, group in _group_by_length(sample_batch):
            index.trees[length] = KdTree(
                index.counts(_letters(group)), leaf_size
            ).without_points()
        return index

    def counts(self, letters: np.ndarray) -> np.ndarray:
        """Return each word's letter count vector. Capping at 127 can only reduce distances."""
        bins = (
            self.alphabet.searchsorted(letters)
            + _AXES * np.arange(len(letters))[:, np.newaxis]
        )
        counts = np.bincount(bins.ravel(), minlength=_AXES * len(letters))
        return np.minimum(counts, 127).astype(np.int8).reshape(-1, _AXES)

    def route(self, batches: Batches) -> Batches:
        """Emit each word once per target ``cell`` and ``role``."""
        single_cell_tree = KdTree(np.zeros((0, _AXES)), 0)
        for batch in rebatch_by_text_size(batches, "word"):
            for length, words in _group_by_length(batch):
                counts = self.counts(_letters(words))
                for role, (max_deletes, max_inserts) in _SEARCH_BOUNDS.items():
                    target_length = length - max_deletes + max_inserts
                    rows, leaves = self.trees.get(
                        target_length, single_cell_tree
                    ).leaves(counts, max_deletes, max_inserts)
                    routed = words.take(rows).append_column(
                        "cell", pa.array(target_length << 32 | leaves)
                    )
                    yield routed.append_column(
                        "role", pa.array(np.full(len(rows), role, np.int32))
                    )

    def search(self, batches: Batches) -> Batches:
        """Yield each word's neighbour count and best neighbour per tile.

        Rows within a tile must be sorted by descending frequency.
        """
        for tile in rebatch_by_group(batches, "tile"):
            members, same_length, longer = (
                tile.filter(pc.field("role") == role) for role in _SEARCH_BOUNDS
            )
            if members.num_rows:
                cell = _Cell(self, _letters(members))
                # Same-length pairs are found from both sides. Other pairs are found only by the
                # longer word, so those matches are recorded for both words.
                same_length_stats, _ = cell.tally(same_length, _EQUALLY_LONG)
                longer_stats, member_stats = cell.tally(longer, _LONGER)
                yield _build_result_batch(members, longer, *member_stats)
                for probes, stats in (
                    (same_length, same_length_stats),
                    (longer, longer_stats),
                ):
                    yield _build_result_batch(probes, members, *stats).filter(
                        stats[0] > 0
                    )


class _Cell:
    """Member words of one length, indexed by a k-d tree of their distinct count vectors."""

    def __init__(self, index: LetterIndex, letters: np.ndarray) -> None:
        self._index, self._letters = index, letters
        vectors, vector_ids = _deduplicate_rows(index.counts(letters))
        self._tree = KdTree(vectors, _LEAF_VECTORS)
        self._shelves = [
            _SortedJoinIndex(half_hash + mix(vector_ids))
            for half_hash in self._halves(letters)
        ]

    def tally(self, probes: pa.RecordBatch, role: int) -> list[Pairs]:
        """Return (neighbour counts, first neighbour indices) for the probes and for the members."""
        sizes = (probes.num_rows, len(self._letters))
        stats = [
            (np.zeros(size, np.int64), np.full(size, max(sizes))) for size in sizes
        ]
        for pairs in (
            self._near_pairs(_letters(probes), role) if probes.num_rows else ()
        ):
            for (match_counts, first_match_idx), word_idx, match_idx in zip(
                stats, pairs, pairs[::-1]
            ):
                np.add.at(match_counts, word_idx, 1)
                np.minimum.at(first_match_idx, word_idx, match_idx)
        return stats

    def _near_pairs(self, letters: np.ndarray, role: int) -> Iterator[Pairs]:
        """Verify the tree's candidates and yield (probe, member) index pairs at edit distance one.

        A single edit leaves one half of a word unchanged. Joining on a hash of each half first
        avoids comparing all pairs of anagrams for two count vectors.
        """
        vectors, vector_ids = _deduplicate_rows(self._index.counts(letters))
        probes_by_vector = _SortedJoinIndex(vector_ids)
        half_hashes = self._halves(letters)
        batch_size = max(TILE_LETTERS // letters.shape[1], 1)
        length = self._letters.shape[1]
        for start in range(0, len(vectors), _PROBE_BATCH_SIZE):
            probe_vector_ids, member_vector_ids = self._tree.within(
                vectors[start:][:_PROBE_BATCH_SIZE], *_SEARCH_BOUNDS[role]
            )
            for pair_idx, probe_idx in probes_by_vector.meet(
                start + probe_vector_ids, batch_size
            ):
                for is_suffix, (join_index, half_hash) in enumerate(
                    zip(self._shelves, half_hashes)
                ):
                    for key_idx, member_idx in join_index.meet(
                        half_hash[probe_idx] + mix(member_vector_ids[pair_idx]),
                        batch_size,
                    ):
                        probes = letters[probe_idx[key_idx]]
                        members = self._letters[member_idx]
                        prefix_len = _common_prefix_lengths(probes[:, :length], members)
                        suffix_len = _common_prefix_lengths(
                            probes[:, ::-1][:, :length], members[:, ::-1]
                        )
                        is_match = (prefix_len + suffix_len + 1 >= probes.shape[1]) & (
                            prefix_len < probes.shape[1]
                        )
                        is_match &= (prefix_len < length // 2) == is_suffix
                        yield probe_idx[key_idx[is_match]], member_idx[is_match]

    def _halves(self, letters: np.ndarray) -> list[np.ndarray]:
        """Hash each word's prefix and suffix, sized to match the two halves of a member."""
        length = self._letters.shape[1]
        halves = letters[:, : length // 2], letters[:, length // 2 - length :]
        return [mix(half @ mix(np.arange(half.shape[1]))) for half in halves]


class _SortedJoinIndex:
    """A sorted key index for in-memory equi-joins."""

    def __init__(self, keys: np.ndarray) -> None:
        self._order = keys.argsort()
        self._keys = keys[self._order]

    def meet(self, keys: np.ndarray, batch_size: int) -> Iterator[Pairs]:
        """Yield (position in ``keys``, matching row) pairs in batches of about ``batch_size``."""
        match_starts = self._keys.searchsorted(keys, "left")
        sizes = self._keys.searchsorted(keys, "right") - match_starts
        for start, end in pairwise(
            [*run_starts(lengths_to_offsets(sizes)[:-1] // batch_size), len(keys)]
        ):
            rows = self._order[expand_ranges(match_starts[start:end], sizes[start:end])]
            yield np.arange(start, end).repeat(sizes[start:end]), rows


def _group_by_length(words: pa.RecordBatch) -> Iterator[tuple[int, pa.RecordBatch]]:
    lengths = pc.utf8_length(words["word"]).to_numpy()
    return zip(
        np.unique(lengths).tolist(),
        split_by_label(words.take(lengths.argsort()), np.sort(lengths)),
    )


def _letters(words: pa.RecordBatch) -> np.ndarray:
    """Convert same-length words to a matrix of code points, one word per row."""
    encoded = "".join(words["word"].to_pylist()).encode("utf-32-le")
    return np.frombuffer(encoded, "<u4").reshape(words.num_rows, -1)


def _deduplicate_rows(counts: np.ndarray) -> Pairs:
    """Return the distinct rows and the inverse index mapping each input row to one of them."""
    _, unique_idx, inverse = np.unique(
        counts.view(f"V{_AXES}"), return_index=True, return_inverse=True
    )
    return counts[unique_idx], inverse.ravel()


def _common_prefix_lengths(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Return the common prefix length of each pair of rows."""
    return np.logical_and.accumulate(one == other, axis=1).sum(axis=1)


def _build_result_batch(
    words: pa.RecordBatch,
    candidates: pa.RecordBatch,
    match_counts: np.ndarray,
    first_match_idx: np.ndarray,
) -> pa.RecordBatch:
    best_matches = candidates.take(pa.array(first_match_idx, mask=match_counts == 0))
    columns = [
        words["word"],
        words["n"],
        match_counts,
        best_matches["word"],
        best_matches["n"],
    ]
    return pa.record_batch(columns, ["word", "n", "n_near", "near", "near_n"])
