"""Exact substring deduplication across documents, using seed-and-extend matching.

A word is removed if it is part of a sequence of at least ``min_words`` words that also occurs in a
document with a smaller id. Words are split on ASCII whitespace and compared exactly.

1. *Seed.* Winnowing (Schleimer et al. 2003) selects the n-gram with the minimum hash in every
   window of ``min_words`` words, so identical windows have the same anchor. Anchors that occur in
   multiple documents become seeds.
2. *Join.* Each seed is paired only with the first occurrence of its anchor, so the number of pairs
   is linear in the number of copies of a passage rather than quadratic.
3. *Extend.* Each pair is joined to a bounded chunk of the surrounding text from both documents,
   and the match is extended word by word in both directions.
4. *Resolve.* Two later documents may still match each other after both diverge from the first.
   To keep the result exact, windows around a seed that its match did not cover are compared with
   each other.
5. *Merge.* Overlapping or adjacent matches are merged into maximal duplicate spans.

A passage shared by much of the corpus turns its anchors, source chunk and windows into hot keys.
All three joins are salted to handle the skew.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from poiscape.llm.batches import (
    Batches,
    mix,
    expand_ranges,
    run_starts,
    split_words,
    rebatch_by_text_size,
)
from poiscape.llm.columns import ROW_KEY_SCHEMA, select_keyed_texts
from poiscape.operators.skew import HotKeySalter, salted_lookup
from poiscape.workspace import discard, staged

# Chunk size in words. Seeds that share a chunk in both documents are extended together.
STRETCH_WORDS = 128

# Matches any whitespace sequence other than a single space.
_IRREGULAR_WHITESPACE = r"\s(?:\s+|(?<! ))"
_SPANS_SCHEMA = "array<struct<start: int, end: int>>"


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate spans of 13+ words and return each document's word counts and text hash."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    normalized_text = F.trim(F.regexp_replace("text", _IRREGULAR_WHITESPACE, " "))
    return remove_repeats(docs, min_words=13).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


@dataclass(frozen=True)
class _MatchLengths:
    window: int
    seed: int

    @property
    def reach(self) -> int:
        """Maximum offset of a seed from the start of a window that contains it."""
        return self.window - self.seed


def remove_repeats(
    docs: DataFrame, min_words: int = 13, seed_words: int = 6
) -> DataFrame:
    """Remove spans of at least ``min_words`` words that also occur in an earlier document.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``repeats`` and the remaining ``text`` per row.
    ``repeats`` holds end-exclusive ranges of word positions. Duplicates are detected against the
    original input, not the deduplicated text, and are removed with their trailing whitespace.

    Rows with the same id are not deduplicated against each other, and rows with a null id are
    excluded from matching. Null text is treated as empty, long text is not truncated, other columns
    are ignored, and empty input returns no rows. ``seed_words`` only affects performance: longer
    seeds are denser, while shorter ones produce more false positives.
    """
    if not 1 <= seed_words <= min_words:
        raise ValueError("seed_words must be between 1 and min_words")
    lengths = _MatchLengths(min_words, seed_words)
    docs = select_keyed_texts(docs)
    pairs = _find_seed_pairs(docs.filter(F.col("key.doc_id").isNotNull()), lengths)
    extended = _extend_seed_pairs(docs, pairs, lengths)

    unresolved = extended.filter(F.col("window").isNotNull())
    window_stats = unresolved.groupBy("window").agg(
        F.min("key.doc_id").alias("first"),
        F.max("key.doc_id").alias("last"),
        F.count("*").alias("count"),
    )
    window_stats = staged(window_stats.filter(F.col("first") < F.col("last")))
    duplicates = salted_lookup(unresolved, window_stats, "window").filter(
        F.col("key.doc_id") > F.col("first")
    )
    matches = extended.filter(F.col("window").isNull()).union(
        duplicates.select(extended.columns)
    )
    span = F.struct("start", "end")
    spans = staged(matches.groupBy("key").agg(F.collect_set(span).alias("spans")))
    discard(pairs, extended, window_stats)
    return docs.join(spans, "key", "left").mapInArrow(
        _remove_spans,
        f"doc_id long, n_words long, n_removed long, repeats {_SPANS_SCHEMA}, text string",
    )


def _find_seed_pairs(docs: DataFrame, lengths: _MatchLengths) -> DataFrame:
    """Pair each seed with its first occurrence (``source``), grouped by chunk in both documents."""

    def count_anchors(batches: Batches) -> Batches:
        for batch in rebatch_by_text_size(batches):
            rows, _, anchors = _winnow(batch["text"], lengths)
            _, first_indices, counts = np.unique(
                anchors + rows, return_index=True, return_counts=True
            )
            yield pa.record_batch(
                {"anchor": anchors[first_indices], "n": counts.astype(np.int32)}
            )

    def locate_anchors(batches: Batches) -> Batches:
        for batch in rebatch_by_text_size(batches):
            rows, positions, anchors = _winnow(batch["text"], lengths)
            yield pa.record_batch(
                {"key": batch["key"].take(rows), "at": positions, "anchor": anchors}
            )

    anchor_counts = docs.select("text").mapInArrow(count_anchors, "anchor long, n int")
    anchor_counts = anchor_counts.groupBy("anchor").agg(
        F.count("*").alias("n_texts"), F.sum("n").alias("count")
    )
    shared_anchors = staged(anchor_counts.filter(F.col("n_texts") > 1).drop("n_texts"))
    salter = HotKeySalter(shared_anchors, "anchor")
    anchors = docs.mapInArrow(
        locate_anchors, f"key {ROW_KEY_SCHEMA}, at int, anchor long"
    )
    anchors = salter.dealt(anchors, F.struct("key", "at", F.spark_partition_id()))
    seeds = staged(anchors.join(salter.copied(shared_anchors), salter.on, "left_semi"))
    first_seen = F.min(
        F.struct(F.col("key").alias("source"), F.col("at").alias("source_at"))
    )
    sources = staged(
        seeds.groupBy("anchor")
        .agg(first_seen.alias("first"))
        .select("anchor", "first.*")
    )

    is_source = (F.col("key") == F.col("source")) & (F.col("at") == F.col("source_at"))
    chunk, source_chunk = (
        F.floor(F.col(name) / STRETCH_WORDS).cast("int") for name in ("at", "source_at")
    )
    pairs = (
        seeds.join(salter.copied(sources), salter.on)
        .filter(~is_source)
        .groupBy(
            "key", chunk.alias("own_stretch"), "source", source_chunk.alias("stretch")
        )
        .agg(F.sort_array(F.collect_set(F.struct("at", "source_at"))).alias("seeds"))
    )
    pairs = staged(
        pairs.select("key", "source", "stretch", "seeds.at", "seeds.source_at")
    )
    discard(shared_anchors, seeds, sources)
    return pairs


def _winnow(
    texts: pa.Array, lengths: _MatchLengths
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each anchor's row, word position and hash. Ties in a window go to the leftmost."""
    vocab, codes, bounds = split_words(texts)
    vocab_bytes = vocab.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64)[
        codes
    ]
    word_hashes = np.pad(word_hashes, (0, lengths.window))
    hashes = np.zeros(len(word_hashes) - lengths.seed + 1, np.uint64)
    for offset in range(lengths.seed):
        hashes = mix(hashes + word_hashes[offset : offset + len(hashes)])
    windows = expand_ranges(
        bounds[:-1], np.maximum(np.diff(bounds) - lengths.window + 1, 0)
    )
    positions = (
        windows + sliding_window_view(hashes, lengths.reach + 1).argmin(axis=1)[windows]
    )
    positions = positions[run_starts(positions)]
    rows = bounds.searchsorted(positions, "right") - 1
    return (
        rows,
        (positions - bounds[rows]).astype(np.int32),
        hashes[positions].view(np.int64),
    )


def _extend_seed_pairs(
    docs: DataFrame, pairs: DataFrame, lengths: _MatchLengths
) -> DataFrame:
    """Return spans per ``key``: matches with an earlier text, and unresolved ``window`` hashes."""

    def context_span(first_seed: Column, last_seed: Column) -> Column:
        start = F.greatest(first_seed - lengths.reach, F.lit(0))
        end = last_seed + lengths.window
        return F.struct(start.alias("start"), end.alias("end"))

    chunk_start = F.col("stretch") * STRETCH_WORDS
    pairs = pairs.withColumns(
        {
            "span": context_span(F.array_min("at"), F.array_max("at")),
            "source_span": context_span(chunk_start, chunk_start + STRETCH_WORDS - 1),
        }
    )
    required_spans = pairs.select("key", "span").union(
        pairs.select("source", "source_span")
    )
    required_spans = staged(
        required_spans.groupBy("key").agg(F.collect_set("span").alias("spans"))
    )
    extracted = docs.join(required_spans, "key").mapInArrow(
        _extract_span_texts,
        f"key {ROW_KEY_SCHEMA}, span struct<start: int, end: int>, words binary",
    )
    span_texts = staged(extracted.distinct())

    def extend(batches: Batches) -> Batches:
        for batch in batches:
            results = [
                (row, *result)
                for row, pair in enumerate(zip(*map(_as_list, batch.columns[1:])))
                for result in _extend_seeds(lengths, *pair)
            ]
            if results:
                rows, starts, ends, windows = zip(*results)
                columns = [
                    batch["key"].take(list(rows)),
                    pa.array(windows, pa.binary()),
                ]
                columns += [
                    pa.array(positions, pa.int32()) for positions in (starts, ends)
                ]
                yield pa.record_batch(columns, ["key", "window", "start", "end"])

    candidates = _join_span_texts(pairs, span_texts).select(
        *("key", "words", "at", "source_words", "source_at"),
        F.col("span.start").alias("offset"),
        F.col("source_span.start").alias("source_offset"),
        (F.col("source.doc_id") < F.col("key.doc_id")).alias("source_is_earlier"),
    )
    extended = staged(
        candidates.mapInArrow(
            extend, f"key {ROW_KEY_SCHEMA}, window binary, start int, end int"
        )
    )
    discard(required_spans, span_texts)
    return extended


def _join_span_texts(pairs: DataFrame, span_texts: DataFrame) -> DataFrame:
    """Join each pair to the text of its span (``words``) and source span (``source_words``)."""
    source_cols = ["source", "source_span"]
    source_hash = F.xxhash64(*source_cols).alias("origin")
    salter = HotKeySalter.sampled(pairs.select(source_hash), "origin")
    salted_pairs = salter.dealt(
        pairs.join(span_texts, ["key", "span"]).select("*", source_hash), F.col("key")
    )
    source_texts = salter.copied(
        span_texts.toDF(*source_cols, "source_words").select("*", source_hash)
    )
    return salted_pairs.join(source_texts, [*salter.on, *source_cols])


def _as_list(column: pa.Array) -> list:
    """Convert a column with no nulls to a list, using NumPy to avoid creating Arrow scalars."""
    values = column.to_numpy(zero_copy_only=False).tolist()
    return (
        [value.tolist() for value in values]
        if pa.types.is_list(column.type)
        else values
    )


class _TextLayout:
    """A batch of texts in one contiguous byte buffer, with the offset of each text and word."""

    def __init__(self, texts: pa.Array) -> None:
        raw = _as_list(texts.cast(pa.binary()))
        self.data = b"".join(raw)
        self.text_starts = np.cumsum([0, *map(len, raw)])
        codes = np.frombuffer(self.data, np.uint8)
        is_space = (codes == ord(" ")) | ((codes >= ord("\t")) & (codes <= ord("\r")))
        is_boundary = np.append(True, is_space)
        is_boundary[self.text_starts] = True
        self._word_starts = np.append(
            np.flatnonzero(is_boundary[:-1] & ~is_space), len(codes)
        )
        self.first_words = self._word_starts.searchsorted(self.text_starts)

    def byte_of(self, rows: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the byte offset of each (row, word position), clamped to the end of its text."""
        word_indices = np.minimum(
            self.first_words[rows] + positions, self.first_words[rows + 1]
        )
        return np.minimum(self._word_starts[word_indices], self.text_starts[rows + 1])

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        return [
            self.data[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        ]


def _flatten_spans(spans: pa.ListArray) -> tuple[np.ndarray, ...]:
    """Flatten lists of spans into arrays of row indices, starts and ends."""
    columns = spans.value_parent_indices(), *spans.flatten().flatten()
    return tuple(column.to_numpy() for column in columns)


def _extract_span_texts(batches: Batches) -> Batches:
    for batch in rebatch_by_text_size(batches):
        layout, (rows, starts, ends) = _TextLayout(batch["text"]), _flatten_spans(
            batch["spans"]
        )
        span_texts = layout.slices(
            layout.byte_of(rows, starts), layout.byte_of(rows, ends)
        )
        keys = batch["key"].take(rows)
        yield pa.record_batch(
            {"key": keys, "span": batch["spans"].flatten(), "words": span_texts}
        )


def _extend_seeds(
    lengths: _MatchLengths,
    words: bytes,
    at: list[int],
    source_words: bytes,
    source_at: list[int],
    offset: int,
    source_offset: int,
    source_is_earlier: bool,
) -> Iterator[tuple[int, int, bytes | None]]:
    """Extend the seeds shared by two chunks, yielding matches and then any uncovered windows.

    Sets of windows are stored as integer bitmasks, with one bit per start position.
    """
    target = words.split()
    source = source_words.split()
    max_seed_offset = lengths.reach
    last_window = len(target) - lengths.window
    seeded_mask = covered_mask = 0
    for position, source_position in zip(at, source_at):
        start = end = position - offset
        window_mask = (2 << min(start, last_window)) - (
            1 << max(start - max_seed_offset, 0)
        )
        seeded_mask |= window_mask
        if not source_is_earlier or window_mask & covered_mask == window_mask:
            continue
        shift = source_position - source_offset - start
        min_start = max(0, -shift)
        max_end = min(len(target), len(source) - shift)
        while start > min_start and target[start - 1] == source[start - 1 + shift]:
            start -= 1
        while end < max_end and target[end] == source[end + shift]:
            end += 1
        if end - start >= lengths.window:
            covered_mask |= (2 << (end - lengths.window)) - (1 << start)
            yield offset + start, offset + end, None
    unresolved_mask = seeded_mask & ~covered_mask
    while unresolved_mask:
        start = unresolved_mask.bit_length() - 1
        unresolved_mask ^= 1 << start
        end = start + lengths.window
        yield offset + start, offset + end, xxhash.xxh3_128_digest(
            b" ".join(target[start:end])
        )


def _remove_spans(batches: Batches) -> Batches:
    for batch in rebatch_by_text_size(batches):
        layout = _TextLayout(batch["text"])
        rows, starts, ends = _merge_spans(*_flatten_spans(batch["spans"]))
        span_offsets = rows.searchsorted(np.arange(len(batch) + 1)).astype(np.int32)
        spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        byte_starts = layout.byte_of(rows, starts)
        byte_ends = layout.byte_of(rows, ends)
        retained_slices = layout.slices(
            np.append(0, byte_ends), np.append(byte_starts, len(layout.data))
        )
        text_offsets = (
            layout.text_starts
            - np.append(0, np.cumsum(byte_ends - byte_starts))[span_offsets]
        )
        buffers = pa.py_buffer(text_offsets.astype(np.int32)), pa.py_buffer(
            b"".join(retained_slices)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["key"].field("doc_id"),
                "n_words": np.diff(layout.first_words),
                "n_removed": np.diff(
                    np.append(0, np.cumsum(ends - starts))[span_offsets]
                ),
                "repeats": pa.ListArray.from_arrays(span_offsets, spans),
                "text": pa.StringArray.from_buffers(len(batch), *buffers),
            }
        )


def _merge_spans(
    rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent spans within each row, and sort them by row and start."""
    # Pack the row index into the upper 32 bits of each bound to merge all rows in a single pass.
    starts, ends = (rows.astype(np.int64) << 32 | bounds for bounds in (starts, ends))
    order = starts.argsort()
    starts, max_ends = starts[order], np.maximum.accumulate(ends[order])
    is_new_span = starts > np.append(-1, max_ends)[:-1]
    starts, ends = starts[is_new_span], max_ends[np.roll(is_new_span, -1)]
    return starts >> 32, starts.astype(np.int32), ends.astype(np.int32)


# Brute-force reference implementation of substring_dedup in DuckDB SQL.
SUBSTRING_DEDUP_SQL = r"""
WITH split AS (
    SELECT row_number() OVER () AS row_id, doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
windows AS (
    SELECT row_id, doc_id, start, array_to_string(words[start:start + 12], ' ') AS passage
    FROM (SELECT *, unnest(range(1, len(words) - 11)) AS start FROM split)
),
late AS (
    SELECT row_id, start FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)
),
removed AS (SELECT DISTINCT row_id, unnest(range(start, start + 13)) AS place FROM late),
kept AS (
    SELECT row_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM (SELECT row_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split)
    ANTI JOIN removed USING (row_id, place)
    GROUP BY row_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM split LEFT JOIN kept USING (row_id)
"""
