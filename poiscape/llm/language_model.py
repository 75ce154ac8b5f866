"""Train an unpruned n-gram language model on a full corpus and score documents with it.

The model is an Elias-Fano trie, sharded by the first two words of each n-gram, so no machine loads
all of it. Each block of documents sends its distinct n-grams to their shards, a task memory-maps
the shard file and returns quantised probabilities, and the block aggregates them per document.
A *common* word pair would skew its shard, so its n-grams are sharded by their first three words.

Probabilities are interpolated. With N training tokens, a vocabulary of size V, and kinds(h)
distinct successors of context h:

    p(w)     = (c(w) + 0.5) / (N + 0.5 (V + 1))
    p(w | v) = (c(v w) + prior p(w)) / (c(v) + prior)
    p(w | h) = (max(c(h w) - discount, 0) + discount kinds(h) p(w | shorter h)) / c(h)

The Dirichlet prior for one-word contexts requires no cross-shard statistics.

Text is ASCII-lowercased, split on ASCII whitespace and terminated with an end token. Token ids
start at 1 in descending frequency order; 0 is reserved for out-of-vocabulary words.

Level n of a shard (Pibiri and Venturini 2017) stores n-grams in lexicographic order, so the
successors of a context are contiguous:

* ``pointers n`` stores the offset of the first successor of each node in level n - 1;
* ``words n`` stores their last words, each added to the value preceding its context's range, which
  makes the whole level one monotonic sequence;
* ``own n`` and ``backoff n`` store one byte per node: the n-gram's probability before
  interpolation, and the node's backoff weight when it is used as a context.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import asdict, dataclass, replace
from functools import cached_property, partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from poiscape.filesystem import FileSystem
from poiscape.llm import array_files
from poiscape.llm.array_files import compress_matrix, decompress_matrix
from poiscape.llm.batches import (
    Batches,
    lengths_to_offsets,
    mix,
    expand_ranges,
    split_words,
    rebatch_by_text_size,
)
from poiscape.llm.columns import sanitize_text
from poiscape.llm.parcels import (
    LANE_RECORDS,
    SHUFFLE_BLOCK_SCHEMA,
    ShuffleRouter,
    unpack_records,
)
from poiscape.operators.skew import with_row_index, get_shuffle_partitions
from poiscape.workspace import discard, make_scratch_path, staged

# Words are never empty, so the end token cannot collide with one.
END_TOKEN = ""

_BLOCK_SCHEMA = (
    "doc_ids array<long>, held_out array<boolean>, lengths array<long>, tokens binary"
)

# Target number of training tokens per shard, which bounds task memory.
SHARD_TOKENS = 750_000
# Capped because every task holds the common pairs. Any pair beyond the cap accounts for at most
# 1 / MAX_COMMON_PAIRS of the tokens.
MAX_COMMON_PAIRS = 500_000

# Expected sample count for a pair at the common-pair threshold, which is a quarter of a shard.
_COMMON_DRAWS = 256
_ID_BITS = 31
_SLOT_COUNT_SCHEMA = "slot long, n long"
_SCORES_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
    "base_score double, score double"
)

# Quantisation codebook: probabilities from 1 down to 2^-48, with the finest precision near 1,
# followed by zero. It is fixed so that scores do not depend on how the model is sharded.
_FLOOR_BITS = 48
_ONE, _SMALLEST, _ZERO = 0, 254, 255
PROBABILITIES = np.append(
    2.0 ** (-_FLOOR_BITS * (np.arange(_ZERO) / _SMALLEST) ** 2), 0.0
)

_NOT_FOUND = -1
# Small enough for the working arrays to fit in the CPU cache.
_SEARCH_BATCH_SIZE = 32_768

_HEADER_WORDS = 3


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a trigram model on 80% of the corpus and return each document's log10 probability."""
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    corpus = encode_corpus(docs_df, held_out)
    return score_corpus(
        corpus, train_model(corpus, make_scratch_path(spark, "language-model"))
    )


@dataclass(frozen=True)
class EncodedCorpus:
    """Staged ``blocks`` of about a million tokens each, and the ``vocabulary`` (word, id, count)."""

    blocks: DataFrame
    vocabulary: DataFrame


@dataclass(frozen=True)
class WordCounts:
    """Unigram counts by word id, run-length encoded as the first id of each distinct count.

    N tokens have fewer than sqrt(2N) distinct counts, so this fits in task memory at any scale.
    """

    first_ids: np.ndarray
    counts: np.ndarray
    n_words: int
    n_tokens: int

    @classmethod
    def of(cls, vocabulary: DataFrame) -> WordCounts:
        runs = vocabulary.groupBy("count").agg(
            F.min("id").alias("first"), F.count("*").alias("n")
        )
        runs = runs.toArrow().sort_by("first")
        first_ids, counts, run_lengths = (
            runs[name].to_numpy() for name in ("first", "count", "n")
        )
        return cls(
            np.append(0, first_ids),
            np.append(0, counts),
            int(run_lengths.sum()),
            int(counts @ run_lengths),
        )

    def __getitem__(self, ids: np.ndarray) -> np.ndarray:
        return self.counts[np.searchsorted(self.first_ids, ids, "right") - 1]


def encode_corpus(
    docs_df: DataFrame,
    held_out: Column | bool = False,
    vocabulary: DataFrame | None = None,
) -> EncodedCorpus:
    """Encode all documents as token ids, building a vocabulary from the training rows if needed.

    Only each block's distinct words are joined to the vocabulary, so a frequent word costs one row
    per block. A null ``held_out`` is treated as false, and null text encodes to just the end token.
    """
    input_df = docs_df.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        sanitize_text().alias("text"),
        F.coalesce(F.lit(held_out), F.lit(False)).alias("held_out"),
    )
    tokenised_df = input_df.mapInArrow(
        _tokenise, f"{_BLOCK_SCHEMA}, words array<string>, counts array<long>"
    )
    tokenised_df = staged(
        tokenised_df.withColumn("block", F.monotonically_increasing_id())
    )
    if vocabulary is None:
        vocabulary = _build_vocabulary(tokenised_df)

    slots_df = tokenised_df.select("block", F.posexplode("words").alias("slot", "word"))
    slots_df = staged(slots_df.join(vocabulary, "word").select("block", "slot", "id"))
    cogrouped = (
        tokenised_df.drop("words", "counts")
        .groupBy("block")
        .cogroup(slots_df.groupBy("block"))
    )
    blocks_df = staged(
        cogrouped.applyInArrow(_map_to_vocabulary_ids, f"{_BLOCK_SCHEMA}, block long")
    )
    discard(tokenised_df, slots_df)
    return EncodedCorpus(blocks_df, vocabulary)


def _build_vocabulary(tokenised_df: DataFrame) -> DataFrame:
    block_counts_df = tokenised_df.select(
        F.inline(F.arrays_zip("words", "counts"))
    ).where(F.col("counts") > 0)
    totals_df = block_counts_df.groupBy(F.col("words").alias("word")).agg(
        F.sum("counts").alias("count")
    )
    totals_df = staged(totals_df)
    ranked_df = with_row_index(
        totals_df.withColumn("rarity", -F.col("count")), ["rarity", "word"]
    )
    discard(totals_df)
    return staged(
        ranked_df.select("word", (F.col("position") + 1).alias("id"), "count")
    )


def _tokenise(batches: Batches) -> Batches:
    """Yield one row per block, with tokens dictionary-encoded against the block's word list."""
    for block in rebatch_by_text_size(batches):
        distinct_words, codes, offsets = split_words(pc.ascii_lower(block["text"]))
        tokens = np.insert(codes, offsets[1:], len(distinct_words))
        lengths = np.diff(offsets) + 1
        is_training = ~block["held_out"].to_numpy(zero_copy_only=False).repeat(lengths)
        words = pa.concat_arrays(
            [distinct_words, pa.array([END_TOKEN], distinct_words.type)]
        )
        yield pa.record_batch(
            {
                "doc_ids": _to_single_row_array(block["doc_id"]),
                "held_out": _to_single_row_array(block["held_out"]),
                "lengths": _to_single_row_array(lengths),
                "tokens": [compress_matrix(tokens[np.newaxis])],
                "words": _to_single_row_array(words),
                "counts": _to_single_row_array(
                    np.bincount(tokens[is_training], minlength=len(words))
                ),
            }
        )


def _to_single_row_array(values: pa.Array | np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _map_to_vocabulary_ids(block: pa.Table, slots: pa.Table) -> pa.Table:
    tokens = decompress_matrix(block["tokens"][0].as_py())
    vocabulary_ids = slots["id"].to_numpy()
    slot_to_id = np.zeros(
        tokens.max() + 1,
        np.int32 if vocabulary_ids.max(initial=0) < 2**31 else np.int64,
    )
    slot_to_id[slots["slot"].to_numpy()] = vocabulary_ids
    return block.set_column(
        block.column_names.index("tokens"),
        "tokens",
        [[compress_matrix(slot_to_id[tokens])]],
    )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model, stored in ``folder`` as a vocabulary and one trie file per shard."""

    folder: str
    order: int
    discount: float
    prior: float
    n_shards: int

    @classmethod
    def open(cls, folder: str) -> LanguageModel:
        return cls(**array_files.read_manifest(folder) | {"folder": folder})

    def vocabulary(self, spark: SparkSession) -> DataFrame:
        """Load the vocabulary. Pass it to ``encode_corpus`` to score unseen documents."""
        return spark.read.parquet(f"{self.folder}/vocabulary")

    def shard_file(self, shard: int) -> tuple[str, str]:
        return f"{self.folder}/trie", f"shard-{shard:06d}.bin"

    def pairs_file(self) -> tuple[str, str]:
        return f"{self.folder}/trie", "common-pairs.bin"


@dataclass(frozen=True)
class CommonPairs:
    """Sorted ``keys`` of the common word pairs (hot keys), with their cross-shard statistics.

    ``counts`` holds occurrence counts and ``kinds`` holds distinct successor counts. Both are
    exact: sampling only determines which pairs are common, which does not affect scores.
    """

    keys: np.ndarray
    counts: np.ndarray
    kinds: np.ndarray

    def find(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of n-grams that start with a common pair, and those pairs' slots."""
        keys = _pair_keys(ngrams)
        slots = self.keys.searchsorted(keys)
        matches = np.flatnonzero(np.append(self.keys, _NOT_FOUND)[slots] == keys)
        return matches, slots[matches]

    def shards(self, ngrams: np.ndarray, n_shards: int) -> np.ndarray:
        """Assign each n-gram to a shard using multiply-shift hashing."""
        coeff1, coeff2, coeff3 = mix(np.arange(3)) | 1
        hashes = (
            ngrams[0].astype(np.uint64) * coeff1 + ngrams[1].astype(np.uint64) * coeff2
        )
        if len(self.keys):
            matches, _ = self.find(ngrams)
            hashes[matches] += ngrams[2, matches].astype(np.uint64) * coeff3
        return ((hashes >> 32) * n_shards >> 32).astype(np.min_scalar_type(n_shards))

    def tally(self, ngrams: np.ndarray) -> pa.RecordBatch:
        """Count the n-grams that start with each common pair, keyed by ``slot``."""
        counts = np.bincount(self.find(ngrams)[1])
        return pa.record_batch(
            {"slot": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    def completed(self, pairs: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return corpus-wide pair counts, given the local ``counts`` of one shard."""
        matches, slots = self.find(pairs)
        counts = counts.copy()
        counts[matches] = self.counts[slots]
        return counts


def _find_common_pairs(blocks_df: DataFrame, order: int) -> CommonPairs:
    """Find the common pairs in the training rows, leaving ``kinds`` for the caller to populate."""
    sample_fraction = min(4 * _COMMON_DRAWS / SHARD_TOKENS, 1)

    def sample_pairs(batches: Batches) -> Batches:
        for block in _iter_blocks(batches):
            pairs = block.training_pairs()
            is_sampled = (
                np.random.default_rng(block.number).random(pairs.shape[1])
                < sample_fraction
            )
            yield pa.record_batch({"key": _pair_keys(pairs[:, is_sampled])})

    def count_pairs(batches: Batches) -> Batches:
        return (
            common_pairs.tally(block.training_pairs())
            for block in _iter_blocks(batches)
        )

    keys = np.zeros(0, np.int64)
    if order > 2:
        sample_counts_df = (
            blocks_df.mapInArrow(sample_pairs, "key long").groupBy("key").count()
        )
        frequent_df = sample_counts_df.where(
            F.col("count") >= sample_fraction * SHARD_TOKENS / 4
        )
        keys = np.sort(
            frequent_df.orderBy(F.desc("count"))
            .limit(MAX_COMMON_PAIRS)
            .toArrow()["key"]
        )
    common_pairs = CommonPairs(keys, np.zeros_like(keys), np.zeros_like(keys))
    if not len(keys):
        return common_pairs
    return replace(
        common_pairs,
        counts=_sum_slot_counts(
            blocks_df.mapInArrow(count_pairs, _SLOT_COUNT_SCHEMA), len(keys)
        ),
    )


def _sum_slot_counts(partial_counts_df: DataFrame, n_slots: int) -> np.ndarray:
    """Sum the partial counts from all tasks by slot."""
    sums_df = staged(partial_counts_df.groupBy("slot").agg(F.sum("n").alias("n")))
    sums = sums_df.toArrow()
    totals = np.zeros(n_slots, np.int64)
    discard(sums_df)
    totals[sums["slot"].to_numpy()] = sums["n"].to_numpy()
    return totals


def _pair_keys(ngrams: np.ndarray) -> np.ndarray:
    """Pack the first two word ids into one key. Ids are capped far above those of common pairs."""
    first, second = np.minimum(ngrams[:2], (1 << _ID_BITS) - 1)
    return first.astype(np.int64) << _ID_BITS | second


def train_model(
    corpus: EncodedCorpus,
    folder: str,
    order: int = 3,
    discount: float = 0.75,
    prior: float = 500.0,
) -> LanguageModel:
    """Count all n-grams in the rows that are not held out, and write the model to a new folder.

    Rows are not deduplicated. Counts are pre-aggregated in each block and at each shuffle relay, so
    even the most frequent n-gram reaches its shard as a few hundred records.
    """
    if order < 2 or not 0 < discount < 1 or prior <= 0:
        raise ValueError(
            "need an order of 2 or more, a discount in (0, 1) and a positive prior"
        )
    spark = corpus.blocks.sparkSession
    unigrams = WordCounts.of(corpus.vocabulary)
    common_pairs = _find_common_pairs(corpus.blocks, order)
    n_shards = max(
        math.ceil(unigrams.n_tokens / SHARD_TOKENS),
        get_shuffle_partitions(corpus.blocks),
    )
    folder = FileSystem(spark, folder).absolute(folder)
    model = LanguageModel(folder, order, discount, prior, n_shards)
    corpus.vocabulary.write.parquet(f"{folder}/vocabulary")
    assign_shards = partial(common_pairs.shards, n_shards=n_shards)
    router = ShuffleRouter(
        corpus.blocks.count(), n_shards, assign_shards, _sum_ngram_counts
    )

    def count_ngrams(batches: Batches) -> Batches:
        for block in _iter_blocks(batches):
            ngrams, inverse = _deduplicate_ngrams(
                block.grams(order)[:, block.is_training()]
            )
            yield router.send(np.vstack([ngrams, np.bincount(inverse)]), block.number)

    def write_shard(shuffle_blocks: pa.Table) -> pa.Table:
        totals = _sum_ngram_counts(unpack_records(shuffle_blocks))
        ngrams, counts = totals[:-1], totals[-1]
        levels = build_trie_levels(
            ngrams,
            counts,
            lambda words: unigrams[words] + prior,
            common_pairs.completed,
            discount,
        )
        array_files.write_arrays(
            *model.shard_file(shuffle_blocks["goal"][0].as_py()), levels
        )
        successors, _ = _deduplicate_ngrams(ngrams[:3, common_pairs.find(ngrams)[0]])
        return pa.table(common_pairs.tally(successors))

    counts_df = router.delivered(
        corpus.blocks.mapInArrow(count_ngrams, SHUFFLE_BLOCK_SCHEMA)
    )
    empty_records = F.lit(compress_matrix(np.zeros((order + 1, 0), np.int64)))
    shuffle_blocks_df = counts_df.select("goal", "records").union(
        spark.range(n_shards).select("id", empty_records)
    )
    n_successors = _sum_slot_counts(
        shuffle_blocks_df.groupBy("goal").applyInArrow(write_shard, _SLOT_COUNT_SCHEMA),
        len(common_pairs.keys),
    )
    array_files.write_arrays(
        *model.pairs_file(), asdict(replace(common_pairs, kinds=n_successors))
    )
    array_files.write_manifest(folder, asdict(model))
    return model


def score_corpus(corpus: EncodedCorpus, model: LanguageModel) -> DataFrame:
    """Return each document's log10 probability under the model and the unigram baseline p(w).

    The columns are ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens`` (N), ``base_score`` and ``score``. Null or empty text is scored as a single end
    token, long text is never truncated, and duplicate rows get identical scores. Empty input
    returns no rows. If the training set was empty, every token is unknown and all scores are zero.
    """
    unigrams = WordCounts.of(corpus.vocabulary)
    common_pairs = CommonPairs(**array_files.map_arrays(*model.pairs_file()))
    block_tokens = F.aggregate("lengths", F.lit(0).cast("long"), lambda acc, n: acc + n)
    n_blocks, n_tokens = corpus.blocks.agg(F.count("*"), F.sum(block_tokens)).first()
    assign_shards = partial(common_pairs.shards, n_shards=model.n_shards)
    request_router = ShuffleRouter(n_blocks, model.n_shards, assign_shards)
    n_lanes = max(model.n_shards, (n_tokens or 0) // LANE_RECORDS)
    response_router = ShuffleRouter(n_lanes, n_blocks, lambda responses: responses[0])

    def build_requests(batches: Batches) -> Batches:
        for block in _iter_blocks(batches):
            ngrams, _ = _deduplicate_ngrams(block.grams(model.order))
            requests = np.vstack([ngrams, np.full(ngrams.shape[1], block.number)])
            yield request_router.send(requests, block.number)

    def look_up_ngrams(shuffle_blocks: pa.Table) -> pa.Table:
        shard = shuffle_blocks["goal"][0].as_py()
        lane = shuffle_blocks["lane"][0].as_py()
        requests = unpack_records(shuffle_blocks)
        ngrams, inverse = _deduplicate_ngrams(requests[:-1])
        codes = Trie(array_files.map_arrays(*model.shard_file(shard))).look_up(ngrams)
        matches, slots = common_pairs.find(ngrams)
        if len(matches):
            counts = common_pairs.counts[slots]
            codes[0, matches] = quantise(
                counts / (unigrams[ngrams[0, matches]] + model.prior)
            )
            codes[1, matches] = quantise(
                model.discount * common_pairs.kinds[slots] / counts
            )
        responses = np.vstack(
            [requests[-1], np.full(len(inverse), shard), codes.take(inverse, axis=1)]
        )
        return pa.table(response_router.send(responses, lane * model.n_shards + shard))

    def aggregate_scores(block_table: pa.Table, shuffle_blocks: pa.Table) -> pa.Table:
        (block,) = _iter_blocks(block_table.to_batches())
        ngrams, inverse = _deduplicate_ngrams(block.grams(model.order))
        shard_ids = assign_shards(ngrams)
        responses = unpack_records(shuffle_blocks)
        response_indices = np.empty(len(shard_ids), np.int64)
        response_indices[shard_ids.argsort(kind="stable")] = (
            responses[1].astype(shard_ids.dtype).argsort(kind="stable")
        )
        codes = responses[2:].astype(np.uint8).take(response_indices[inverse], axis=1)
        return _score_block(block, codes, unigrams, model)

    requests_df = request_router.delivered(
        corpus.blocks.mapInArrow(build_requests, SHUFFLE_BLOCK_SCHEMA)
    )
    responses_df = staged(
        response_router.delivered(
            requests_df.groupBy("goal", "lane").applyInArrow(
                look_up_ngrams, SHUFFLE_BLOCK_SCHEMA
            )
        )
    )
    cogrouped = corpus.blocks.groupBy("block").cogroup(responses_df.groupBy("goal"))
    return cogrouped.applyInArrow(aggregate_scores, _SCORES_SCHEMA)


@dataclass(frozen=True)
class _Block:
    number: int
    doc_ids: pa.Array
    held_out: np.ndarray
    lengths: np.ndarray
    tokens: np.ndarray

    def grams(self, order: int) -> np.ndarray:
        """Return the n-gram starting just before each token. End tokens pad texts on both sides."""
        doc_ends = (np.cumsum(self.lengths) - 1).repeat(self.lengths)
        positions = np.arange(len(self.tokens))
        return np.stack(
            [
                self.tokens[np.minimum(positions + k, doc_ends)]
                for k in range(-1, order - 1)
            ]
        )

    def is_training(self) -> np.ndarray:
        return ~self.held_out.repeat(self.lengths)

    def training_pairs(self) -> np.ndarray:
        is_training = self.is_training()
        return np.stack(
            [np.roll(self.tokens, 1)[is_training], self.tokens[is_training]]
        )


def _iter_blocks(batches: Batches) -> Iterator[_Block]:
    for batch in batches:
        for row in range(len(batch)):
            yield _Block(
                batch["block"][row].as_py(),
                batch["doc_ids"][row].values,
                batch["held_out"][row].values.to_numpy(zero_copy_only=False),
                batch["lengths"][row].values.to_numpy(),
                decompress_matrix(batch["tokens"][row].as_py())[0],
            )


def _score_block(
    block: _Block, codes: np.ndarray, unigrams: WordCounts, model: LanguageModel
) -> pa.Table:
    counts = unigrams[block.tokens]
    unigram_probs = (counts + 0.5) / (unigrams.n_tokens + 0.5 * (unigrams.n_words + 1))
    codebook = PROBABILITIES
    token_probs = codebook[codes[0]] + unigram_probs * model.prior / (
        np.roll(counts, 1) + model.prior
    )
    positions = expand_ranges(np.zeros_like(block.lengths), block.lengths)
    for lag in range(1, model.order - 1):
        backoff, discounted_probs = codebook[
            np.roll(codes[2 * lag - 1 : 2 * lag + 1], lag, axis=1)
        ]
        token_probs = np.where(
            positions >= lag, discounted_probs + backoff * token_probs, token_probs
        )
    doc_starts = lengths_to_offsets(block.lengths)[:-1]
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "held_out": block.held_out,
            "n_tokens": block.lengths,
            "n_known": np.add.reduceat(counts > 0, doc_starts, dtype=np.int64),
            "train_tokens": np.full(len(doc_starts), unigrams.n_tokens),
            "base_score": np.add.reduceat(np.log10(unigram_probs), doc_starts),
            "score": np.add.reduceat(np.log10(np.minimum(token_probs, 1)), doc_starts),
        }
    )


def _deduplicate_ngrams(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams in lexicographic order, and each input's index among them."""
    keys, _ = pd.factorize(ngrams[0], sort=True)
    for words in ngrams[1:]:
        radix = int(words.max(initial=0)) + 1
        if (int(keys.max(initial=0)) + 1) * radix >= 1 << 63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * radix + words
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    unique_indices = np.empty(len(unique_keys), np.int64)
    unique_indices[inverse] = np.arange(len(inverse))
    return ngrams.take(unique_indices, axis=1), inverse


def _sum_ngram_counts(counted: np.ndarray) -> np.ndarray:
    """Sum counts by distinct n-gram. The last row of the input and output holds the counts."""
    ngrams, inverse = _deduplicate_ngrams(counted[:-1])
    return np.vstack([ngrams, np.bincount(inverse, counted[-1]).astype(np.int64)])


def quantise(probabilities: np.ndarray) -> np.ndarray:
    """Map values in (0, 1] to the indices of the nearest entries in :data:`PROBABILITIES`."""
    codes = np.rint(_SMALLEST * np.sqrt(-np.log2(probabilities) / _FLOOR_BITS))
    return np.minimum(codes, _SMALLEST).astype(np.uint8)


def build_trie_levels(
    ngrams: np.ndarray,
    counts: np.ndarray,
    get_word_totals: Callable[[np.ndarray], np.ndarray],
    get_pair_totals: Callable[[np.ndarray, np.ndarray], np.ndarray],
    discount: float,
) -> dict[str, np.ndarray]:
    """Build trie levels from sorted, distinct n-grams given as columns of an order x n matrix.

    A shard holds only some of the n-grams that start with a given word or common pair, so global
    bigram counts come from ``get_pair_totals`` and are divided by ``get_word_totals`` of the first
    word. Higher-order counts are reduced by ``discount`` and divided by their context's count.
    """
    levels = {}
    is_first = np.arange(len(counts)) == 0
    cumulative_counts = lengths_to_offsets(counts)
    parents = np.zeros(1, np.int64)
    parent_counts = cumulative_counts[-1:]
    for n, word_ids in enumerate(ngrams, start=1):
        is_first[1:] |= word_ids[1:] != word_ids[:-1]
        nodes = np.flatnonzero(is_first)
        node_counts = np.diff(cumulative_counts[np.append(nodes, len(counts))])
        pointers = np.append(lengths_to_offsets(is_first)[parents], len(nodes))
        fanout = np.diff(pointers)

        gaps = np.diff(word_ids[nodes], prepend=0)
        first_children = pointers[:-1][fanout > 0]
        gaps[first_children] = word_ids[nodes[first_children]] + 1
        levels[f"pointers {n}"] = EliasFano.encode(pointers)
        levels[f"words {n}"] = EliasFano.encode(lengths_to_offsets(gaps))

        if n == 2:
            node_counts = get_pair_totals(ngrams[:2, nodes], node_counts)
            levels["own 2"] = quantise(node_counts / get_word_totals(ngrams[0, nodes]))
        elif n > 2:
            levels[f"own {n}"] = quantise(
                (node_counts - discount) / parent_counts.repeat(fanout)
            )
            levels[f"backoff {n - 1}"] = quantise(discount * fanout / parent_counts)
        parents, parent_counts = nodes, node_counts
    return levels


class Trie:
    """Searches the output of :func:`build_trie_levels` in place, e.g. in a memory-mapped file."""

    def __init__(self, levels: Mapping[str, np.ndarray]) -> None:
        self._levels = levels
        names = (name for name in levels if name.startswith(("pointers", "words")))
        self._sequences = {name: EliasFano(levels[name]) for name in names}

    def look_up(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the codes along each n-gram's path, as rows own 2, backoff 2, own 3, ..., own n.

        A prefix missing from the trie gets probability 0 and backoff weight 1.
        Sorted input is fastest because each level is then accessed sequentially.
        """
        chunks = np.array_split(
            ngrams, ngrams.shape[1] // _SEARCH_BATCH_SIZE + 1, axis=1
        )
        return np.hstack([self._codes(chunk) for chunk in chunks])

    def _codes(self, ngrams: np.ndarray) -> np.ndarray:
        order, n_queries = ngrams.shape
        codes = np.full((2 * order - 3, n_queries), _ONE, np.uint8)
        codes[::2] = _ZERO
        matches = np.arange(n_queries)
        nodes = np.zeros(n_queries, np.int64)
        for n, word_ids in enumerate(ngrams, start=1):
            nodes = self._successors(n, nodes, word_ids[matches])
            matches = matches[nodes != _NOT_FOUND]
            nodes = nodes[nodes != _NOT_FOUND]
            if n >= 2:
                codes[2 * n - 4, matches] = self._levels[f"own {n}"][nodes]
            if 2 <= n < order:
                codes[2 * n - 3, matches] = self._levels[f"backoff {n}"][nodes]
        return codes

    def _successors(
        self, n: int, contexts: np.ndarray, words: np.ndarray
    ) -> np.ndarray:
        """Find the level-n node for each (context, word). Adjacent duplicates share one search."""
        is_first = (np.diff(contexts, prepend=-1) != 0) | (
            np.diff(words, prepend=-1) != 0
        )
        contexts = contexts[is_first]
        words = words[is_first]
        pointers = self._sequences[f"pointers {n}"]
        level = self._sequences[f"words {n}"]
        targets = level[pointers[contexts]] + words + 1
        positions = np.minimum(level.successor(targets), pointers[contexts + 1])
        return np.where(level[positions] == targets, positions - 1, _NOT_FOUND)[
            np.cumsum(is_first) - 1
        ]


class EliasFano:
    """An Elias-Fano encoded sequence with vectorised random access and successor search.

    The low bits of the values are bit-packed and read in place. The high bits are stored as
    unary-coded gaps, with a select index built lazily on first use.
    """

    def __init__(self, encoded: np.ndarray) -> None:
        self._length, self._low_bits, n_low_words = map(int, encoded[:_HEADER_WORDS])
        self._lows = encoded[_HEADER_WORDS : _HEADER_WORDS + n_low_words]
        self._unary = encoded[_HEADER_WORDS + n_low_words :].view(np.uint8)

    @staticmethod
    def encode(values: np.ndarray) -> np.ndarray:
        """Encode one or more non-negative, non-decreasing integers as 64-bit words."""
        length, max_value = len(values), int(values[-1])
        low_bits = max((max_value // length).bit_length() - 1, 0)

        low_parts = (values & (1 << low_bits) - 1).astype(np.uint64)
        word_index, shift = _bit_address(np.arange(length) * low_bits)
        packed_lows = np.zeros(word_index[-1] + 2, np.uint64)
        np.add.at(packed_lows, word_index, low_parts << shift)
        np.add.at(packed_lows, word_index + 1, low_parts >> 1 >> 63 - shift)

        unary = np.zeros(64 * ((length + (max_value >> low_bits) + 1) // 64 + 1), bool)
        unary[(values >> low_bits) + np.arange(length)] = True
        header = np.array([length, low_bits, len(packed_lows)], np.uint64)
        return np.concatenate([header, packed_lows, np.packbits(unary).view(np.uint64)])

    def __len__(self) -> int:
        return self._length

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (self._ones[positions] - positions) << self._low_bits | self._low(
            positions
        )

    def successor(self, targets: np.ndarray) -> np.ndarray:
        """Return the index of the first value >= each target, or the length if there is none."""
        bucket = np.minimum(targets >> self._low_bits, len(self._buckets) - 2)
        start = self._buckets[bucket]
        end = self._buckets[bucket + 1]
        target_lows = targets & (1 << self._low_bits) - 1
        active = np.flatnonzero(start < end)
        while active.size:
            middle = (start[active] + end[active]) >> 1
            is_below = self._low(middle) < target_lows[active]
            start[active[is_below]] = middle[is_below] + 1
            end[active[~is_below]] = middle[~is_below]
            active = active[start[active] < end[active]]
        return start

    @cached_property
    def _ones(self) -> np.ndarray:
        return np.flatnonzero(np.unpackbits(self._unary).view(bool))

    @cached_property
    def _buckets(self) -> np.ndarray:
        """Start offset of each high-bits bucket. The last bucket is always empty."""
        zeros = np.flatnonzero(np.unpackbits(~self._unary).view(bool))
        return np.concatenate([[0], zeros - np.arange(len(zeros))])

    def _low(self, positions: np.ndarray) -> np.ndarray:
        word_index, shift = _bit_address(positions * self._low_bits)
        bits = (
            self._lows[word_index] >> shift
            | self._lows[word_index + 1] << 1 << 63 - shift
        )
        return bits.view(np.int64) & (1 << self._low_bits) - 1


def _bit_address(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return bits >> 6, (bits & 63).view(np.uint64)
