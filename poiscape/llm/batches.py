"""Vectorised helpers for the work that tasks do on Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A task works on about this much text at a time, which bounds its memory.
BLOCK_BYTES = 6 << 20

Batches = Iterator[pa.RecordBatch]


class TokenizedTexts(NamedTuple):
    """The words of many texts. Text i has ``distinct[codes[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts at ASCII white space."""
    pieces = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(pieces.flatten()).to_numpy() > 0
    coded = pieces.flatten().filter(is_word).dictionary_encode()
    bounds = lengths_to_offsets(is_word)[pieces.offsets.to_numpy()]
    return TokenizedTexts(coded.dictionary, coded.indices.to_numpy(), bounds)


def rebatch_by_text_size(batches: Batches, column: str = "text") -> Batches:
    """The same rows, in batches of about :data:`BLOCK_BYTES` of text. No text is cut."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy()
        yield from split_by_label(batch, lengths_to_offsets(sizes)[:-1] // BLOCK_BYTES)
    # The worker goes on to other tasks, whose NumPy arrays cannot use what Arrow holds back.
    pa.default_memory_pool().release_unused()


def split_by_label(batch: pa.RecordBatch, labels: np.ndarray) -> Batches:
    """Cut a batch wherever the label of a row differs from that of the row before."""
    for start, end in pairwise([*run_starts(labels), len(labels)]):
        yield batch.slice(start, end - start)


def rebatch_by_group(batches: Batches, column: str) -> Batches:
    """One batch per value of a numeric column that the rows are sorted by."""
    pieces = (
        piece
        for batch in batches
        for piece in split_by_label(batch, batch[column].to_numpy())
    )
    for _, own in groupby(pieces, lambda piece: piece[column][0].as_py()):
        yield pa.concat_batches(list(own))


def run_starts(labels: np.ndarray) -> np.ndarray:
    """The first position of each run of equal labels."""
    return np.flatnonzero(np.r_[len(labels) > 0, labels[1:] != labels[:-1]])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The n + 1 boundaries of n consecutive ranges."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the given ranges, one range after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def mix(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of 64-bit integers. The constants are those of SplitMix64."""
    mixed = values.astype(np.uint64) + 0x9E3779B97F4A7C15
    mixed = (mixed ^ (mixed >> 30)) * 0xBF58476D1CE4E5B9
    mixed = (mixed ^ (mixed >> 27)) * 0x94D049BB133111EB
    return mixed ^ (mixed >> 31)
