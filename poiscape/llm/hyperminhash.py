"""HyperMinHash sketches (Yu and Weber 2017) of shingle sets, vectorised over Arrow batches.

The top bits of a shingle's hash select one of 256 buckets. Each bucket stores its minimum hash in a
16-bit register: the number of leading zeros in the remaining bits, and the ten bits after the first
set bit. The probability that two sets share a bucket's minimum hash is their Jaccard similarity.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from poiscape.llm.batches import (
    lengths_to_offsets,
    mix,
    expand_ranges,
    run_starts,
    split_words,
)

BUCKET_BITS = 8
MANTISSA_BITS = 10
BUCKETS = 1 << BUCKET_BITS
# Number of hash bits used after the bucket bits, limited to what a double represents exactly.
_FRACTION_BITS = 53


def hash_shingles(texts: pa.Array, shingle_words: int) -> pa.ListArray:
    """Return the sorted, distinct 64-bit shingle hashes of each text after ASCII lowercasing.

    A text with fewer than ``shingle_words`` words yields one shingle, or none if it has no words.
    """
    words = split_words(pc.ascii_lower(texts))
    word_bytes = words.distinct.cast(pa.binary()).to_pylist()
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64)[
        words.codes
    ]
    n_words = np.diff(words.bounds)

    # Zero-pad each text so that a window starting in a short text cannot extend into the next.
    padded_offsets = lengths_to_offsets(n_words + shingle_words)
    padded = np.zeros(padded_offsets[-1] + shingle_words, np.uint64)
    padded[expand_ranges(padded_offsets[:-1], n_words)] = word_hashes
    window_hashes = np.zeros(padded_offsets[-1], np.uint64)
    for shift in range(shingle_words):
        window_hashes = mix(window_hashes ^ padded[shift : shift + padded_offsets[-1]])

    n_windows = np.maximum(n_words - shingle_words + 1, n_words > 0)
    hashes = window_hashes[expand_ranges(padded_offsets[:-1], n_windows)].view(np.int64)
    offsets = lengths_to_offsets(n_windows)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    is_first = np.zeros(len(hashes), bool)
    is_first[run_starts(hashes)] = is_first[offsets[:-1][n_windows > 0]] = True
    return pa.ListArray.from_arrays(
        lengths_to_offsets(is_first)[offsets], hashes[is_first]
    )


def compute_sketches(hash_sets: pa.ListArray) -> np.ndarray:
    """Return one row of registers per set of sorted hashes, with 0 for empty buckets."""
    hashes = hash_sets.flatten().to_numpy().view(np.uint64)
    set_indices = np.arange(len(hash_sets)).repeat(hash_sets.value_lengths().to_numpy())
    register_indices = set_indices * BUCKETS + (hashes >> 64 - BUCKET_BITS).astype(
        np.int64
    )
    min_indices = run_starts(register_indices)
    fractions = hashes[min_indices] << BUCKET_BITS >> 64 - _FRACTION_BITS
    significands, bit_lengths = np.frexp(fractions.astype(float))
    mantissas = np.ldexp(significands, MANTISSA_BITS + 1).astype(int) % (
        1 << MANTISSA_BITS
    )
    registers = np.zeros(len(hash_sets) * BUCKETS, "<u2")
    registers[register_indices[min_indices]] = (
        _FRACTION_BITS - bit_lengths + 1
    ) << MANTISSA_BITS | mantissas
    return registers.reshape(-1, BUCKETS)


def band_hashes(registers: np.ndarray, n_bands: int, rows_per_band: int) -> np.ndarray:
    """Hash each non-empty sketch into ``n_bands`` LSH bands of ``rows_per_band`` registers.

    Sketches are densified first (Shrivastava 2017): each empty bucket copies the first non-empty
    one in its own fixed probe order. Otherwise all short texts would collide on empty buckets.
    """
    probe_order = mix(np.arange(BUCKETS**2)).reshape(BUCKETS, BUCKETS).argsort(axis=0)
    tagged_registers = np.where(
        registers > 0, registers.astype(np.int64) * BUCKETS + np.arange(BUCKETS), 0
    )
    densified = tagged_registers[:, : n_bands * rows_per_band].copy()
    sketches, buckets = np.nonzero(densified == 0)
    for probe in probe_order:
        densified[sketches, buckets] = fill_values = tagged_registers[
            sketches, probe[buckets]
        ]
        sketches = sketches[fill_values == 0]
        buckets = buckets[fill_values == 0]
    hashes = mix(np.arange(n_bands))
    for row in range(rows_per_band):
        hashes = mix(hashes ^ densified[:, row::rows_per_band].astype(np.uint64))
    return hashes


def expected_collisions(
    size: int, other_sizes: np.ndarray, shared: np.ndarray
) -> np.ndarray:
    """Estimate the accidental register collisions between sets with ``shared`` hashes in common.

    A collision occurs when a bucket's minimum hash is in only one set and the other set has a hash
    in the range encoded by the same register value. With k leading zeros, that range has width
    2^-(k + 1 + mantissa bits). The minimum hash is exponentially distributed, with a rate equal to
    the number of shingles per bucket.
    """
    union_sizes = size + other_sizes - shared
    bin_edges = 0.5 ** np.arange(
        int(union_sizes.max(initial=0)).bit_length() + BUCKET_BITS
    )
    tail_probs = np.exp(-np.outer(union_sizes / BUCKETS, bin_edges))
    mean_range = np.diff(tail_probs, axis=1) @ bin_edges[1:] / (1 << MANTISSA_BITS)
    collision_candidates = (
        (size - shared) * other_sizes + (other_sizes - shared) * size
    ) / union_sizes
    return collision_candidates * mean_range / 2


def estimate_jaccard(
    registers: np.ndarray,
    size: int,
    other_registers: np.ndarray,
    other_sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the Jaccard similarity between one non-empty set and each of the other sets.

    Return the estimates, corrected for expected collisions, and the number of buckets each uses.
    """
    n_used = ((other_registers | registers) > 0).sum(axis=1)
    n_equal = (other_registers == registers).sum(axis=1) - (BUCKETS - n_used)
    estimated_intersection = (size + other_sizes) * n_equal / (n_used + n_equal)
    shared = np.minimum(estimated_intersection, np.minimum(size, other_sizes))
    return (n_equal - expected_collisions(size, other_sizes, shared)) / n_used, n_used
