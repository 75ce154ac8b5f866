"""Binary storage for token ids, with sequential reads and constant-time lookup by document key.

Directory layout:

* ``payload/shard-N.bin``: raw little-endian token ids only. Read in order of N, the shards contain
  the whole corpus sorted by ``doc_id``, and can be memory-mapped directly for training.
* ``index/part-N.bin``: a minimal perfect hash table mapping keys to shard, offset and length.
* ``keys``: the keys as Parquet, since the index cannot enumerate them.
* ``manifest``: written last as a commit marker, so any store that can be opened is complete.

A key consists of a ``doc_id`` and a ``copy`` number, which is 0 unless the id is duplicated. Tasks
write whole files with deterministic names, so retries are idempotent.

The perfect hash maps n keys to slots 0 to n - 1 using about five bits per key.

Each level is a bit array with two bits per key. Keys that do not collide set their bit, and
colliding keys move to the next level. A key's slot is the rank of its bit (Limasset et al. 2017).
About 60% of the remaining keys are placed at each level, so lookups take constant time on average.
"""

from __future__ import annotations

import math
import os
import zlib
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import asdict, dataclass
from functools import lru_cache, partial
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from poiscape.filesystem import FileSystem
from poiscape.functions.columns import number_array
from poiscape.llm import array_files
from poiscape.llm.batches import (
    BLOCK_BYTES,
    Batches,
    lengths_to_offsets,
    mix,
    split_by_label,
    split_words,
    rebatch_by_text_size,
)
from poiscape.llm.columns import select_texts
from poiscape.llm.word_cache import (
    ID_LISTS,
    WordTokenCache,
    encode_batch,
    set_tokenizer_threads,
)
from poiscape.operators.skew import lookup, with_row_index, get_shuffle_partitions
from poiscape.task_files import create_file, open_file
from poiscape.workspace import discard, make_scratch_path, staged

# Target number of keys per index partition, which bounds task memory.
KEYS_PER_PARTITION = 1_000_000

_LOCATION_COLUMNS = ("shard", "offset", "length")
_SPARK_HASH_SEED = 42
_ENCODE_BATCH_SIZE = 64
# Samples per shard used to estimate boundaries. This balances shard sizes to within about 3%.
_SAMPLES_PER_SHARD = 1_024
# Covers every kind of whitespace that a tokenizer must drop to support per-word encoding.
_WHITESPACE_SAMPLE = " Some words,\twith\nall\r\nkinds  of\x0bspaces\x0c"

NOT_FOUND = -1

_MAX_LEVELS = 64

WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 2


def token_files(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to a token store, then read each back by key and summarize it."""

    @F.arrow_udf("long")
    def crc32(rows: pa.Array) -> pa.Array:
        checksums = (zlib.crc32(row.values.to_numpy().astype("<u4")) for row in rows)
        return pa.array(checksums, pa.int64())

    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], WORD_TOKENIZER
    )
    folder = make_scratch_path(spark, "tokens")
    store = write_token_store(docs, folder, tokenizer_path, END_ID, by_word=True)
    return store.fetch(store.keys(spark)).select(
        "doc_id",
        "start",
        F.size("ids").cast("long").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


@dataclass(frozen=True)
class TokenStore:
    """Token store reader. ``starts`` holds each shard's global token offset, then the total."""

    folder: str
    dtype: str
    starts: list[int]
    n_parts: int
    empty_parts: list[int]

    @classmethod
    def open(cls, folder: str) -> TokenStore:
        return cls(**array_files.read_manifest(folder) | {"folder": folder})

    def keys(self, spark: SparkSession) -> DataFrame:
        """Return the ``doc_id`` and ``copy`` of every stored document."""
        return spark.read.parquet(f"{self.folder}/keys")

    def get(self, doc_id: int | None, copy: int = 0) -> np.ndarray | None:
        """Return a document's token ids, or None if not found. Does not need a Spark session."""
        key = f"{copy}" if doc_id is None else f"{doc_id}/{copy}"
        digest = xxhash.xxh64_digest(key.encode(), _SPARK_HASH_SEED)
        part = int.from_bytes(digest, signed=True) % self.n_parts
        if part in self.empty_parts:
            return None
        table = array_files.map_arrays(*_index_file(self.folder, part))
        (slot,) = find_slots(table, hash_keys([key]))
        if slot == NOT_FOUND:
            return None
        shard, offset, length = (int(table[field][slot]) for field in _LOCATION_COLUMNS)
        return self._read(shard, [offset], [length])

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``copy``, global ``start`` and ``ids`` per distinct key found."""

        def locate(batches: Batches) -> Batches:
            load_index = lru_cache(maxsize=1)(array_files.map_arrays)
            for batch in batches:
                for group in split_by_label(batch, batch["part"].to_numpy()):
                    table = load_index(
                        *_index_file(self.folder, group["part"][0].as_py())
                    )
                    hashes = hash_keys(group["name"].to_pylist())
                    slots = find_slots(table, hashes)
                    location_cols = {
                        field: table[field][slots].astype(np.int64)
                        for field in _LOCATION_COLUMNS
                    }
                    key_cols = {"doc_id": group["doc_id"], "copy": group["copy"]}
                    yield pa.record_batch(key_cols | location_cols).filter(
                        slots != NOT_FOUND
                    )

        def read(batches: Batches) -> Batches:
            for batch in batches:
                for block in split_by_label(
                    batch, np.cumsum(batch["length"].to_numpy()) * 4 // BLOCK_BYTES
                ):
                    yield from map(
                        self._documents,
                        split_by_label(block, block["shard"].to_numpy()),
                    )

        lookup_keys = keys.select(
            F.col("doc_id").cast("long"), F.col("copy").cast("long")
        )
        lookup_keys = _assign_index_partitions(
            lookup_keys.dropna(subset="copy").distinct(), self.n_parts
        )
        locations = (
            lookup_keys.filter(~F.col("part").isin(self.empty_parts))
            .repartition("part")
            .sortWithinPartitions("part")
            .mapInArrow(
                locate, "doc_id long, copy long, shard long, offset long, length long"
            )
        )
        n_partitions = max(len(self.starts), get_shuffle_partitions(keys))
        return (
            locations.repartitionByRange(n_partitions, "shard", "offset")
            .sortWithinPartitions("shard", "offset")
            .mapInArrow(read, "doc_id long, copy long, start long, ids array<int>")
        )

    def _documents(self, locations: pa.RecordBatch) -> pa.RecordBatch:
        shards, offsets, lengths = (
            locations[field].to_numpy() for field in _LOCATION_COLUMNS
        )
        ids = self._read(shards[0], offsets.tolist(), lengths.tolist()).astype(np.int32)
        return pa.record_batch(
            {
                "doc_id": locations["doc_id"],
                "copy": locations["copy"],
                "start": self.starts[shards[0]] + offsets,
                "ids": pa.ListArray.from_arrays(lengths_to_offsets(lengths), ids),
            }
        )

    def _read(self, shard: int, offsets: list[int], lengths: list[int]) -> np.ndarray:
        itemsize = np.dtype(self.dtype).itemsize
        with open_file(*_payload_file(self.folder, shard)) as file:
            chunks = [
                file.read_at(itemsize * n, itemsize * offset)
                for offset, n in zip(offsets, lengths)
            ]
        return np.frombuffer(b"".join(chunks), self.dtype)


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    by_word: bool = False,
    shard_bytes: int = 256 << 20,
) -> TokenStore:
    """Tokenize each row, append ``end_id``, and write a store to ``folder``, which must not exist.

    ``tokenizer_file`` is a JSON file in the tokenizers library format. ``by_word`` is several times
    faster and produces the same ids for tokenizers that drop whitespace. This is validated against
    a whitespace sample and one text per batch. Each shard covers about ``shard_bytes`` of text.

    Null or empty text encodes to just ``end_id``, and long text is not truncated. Null ids sort
    first, rows with the same id are ordered by text hash, and duplicate rows are preserved. Other
    columns are ignored, and empty input produces an empty store.
    """
    spark = docs.sparkSession
    docs = select_texts(docs)
    fs = FileSystem(spark, folder)
    if fs.exists(folder):
        raise FileExistsError(folder)
    folder = fs.absolute(folder)
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    max_token_id = max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values())
    dtype = "<u2" if max_token_id < 2**16 else "<u4"
    writer = _ShardWriter(folder, tokenizer_json, end_id, by_word, dtype)

    schema = "doc_id long, shard long, row long, offset long, length long"
    locations = staged(
        _partition_by_bytes(docs, shard_bytes).mapInArrow(writer.write, schema)
    )

    sizes = locations.groupBy("shard").agg(F.count("*"), F.sum("length")).toArrow()
    shard_counts = np.zeros((2, sizes["shard"].to_numpy().max(initial=0) + 1), np.int64)
    shard_counts[:, sizes["shard"].to_numpy()] = (
        sizes[1].to_numpy(),
        sizes[2].to_numpy(),
    )
    row_offsets, token_offsets = (
        lengths_to_offsets(counts).tolist() for counts in shard_counts
    )

    ranked = locations.withColumn(
        "rank", number_array(row_offsets)[F.col("shard")] + F.col("row")
    )
    min_ranks = ranked.groupBy("doc_id").agg(F.min("rank").alias("first"))
    copy_index = F.col("rank") - F.col("first")
    index_entries = staged(
        lookup(ranked, min_ranks, ["doc_id"]).withColumn("copy", copy_index)
    )
    index_entries.select("doc_id", "copy").write.parquet(f"{folder}/keys")
    n_parts = max(
        math.ceil(row_offsets[-1] / KEYS_PER_PARTITION), get_shuffle_partitions(docs)
    )
    store = TokenStore(
        folder,
        dtype,
        token_offsets,
        n_parts,
        _write_index(index_entries, folder, n_parts),
    )
    discard(locations, index_entries)
    array_files.write_manifest(folder, asdict(store))
    return store


def _partition_by_bytes(docs: DataFrame, shard_bytes: int) -> DataFrame:
    """Range-partition and sort the rows, balancing partitions by bytes rather than row count."""
    sort_keys = {
        "has_id": F.col("doc_id").isNotNull().cast("long"),
        "id": F.coalesce("doc_id", F.lit(0)),
        "digest": F.xxhash64("text"),
        # Tiebreaker that lets a partition boundary fall between identical rows.
        "origin": F.spark_partition_id().cast("long"),
    }
    docs = docs.withColumns(sort_keys)
    sizes = staged(docs.select(*sort_keys, (F.octet_length("text") + 1).alias("size")))
    total_bytes = sizes.agg(F.sum("size")).first()[0] or 1
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    n_shards = max(math.ceil(total_bytes / shard_bytes), parallelism)

    n_samples = F.col("size") * (n_shards * _SAMPLES_PER_SHARD / total_bytes) + F.rand(
        0
    )
    samples = sizes.select(
        *sort_keys, F.explode(F.array_repeat(F.lit(0), n_samples.cast("int")))
    )
    samples = with_row_index(samples, list(sort_keys))
    step = samples.count() // n_shards + 1
    bounds = (
        samples.filter((F.col("position") + 1) % step == 0)
        .toArrow()
        .sort_by("position")
    )
    discard(sizes)

    def bisect_step(index: Column, stride: Column) -> Column:
        bound_arrays = (
            number_array([0, *bounds[name].to_pylist()]) for name in sort_keys
        )
        bound = F.array(*(F.get(values, index + stride) for values in bound_arrays))
        exceeds_bound = (index + stride <= len(bounds)) & (bound < F.array(*sort_keys))
        return F.when(exceeds_bound, index + stride).otherwise(index)

    strides = [2**power for power in reversed(range(n_shards.bit_length()))]
    shard = F.aggregate(F.lit(strides), F.lit(0), bisect_step)
    partitioned = docs.withColumn("shard", shard).repartitionById(n_shards, "shard")
    return partitioned.sortWithinPartitions("doc_id", "digest").select("doc_id", "text")


@dataclass(frozen=True)
class _ShardWriter:
    folder: str
    definition: str
    end_id: int
    by_word: bool
    dtype: str

    def write(self, batches: Batches) -> Batches:
        """Write the partition to a single payload file and yield the location of each row."""
        shard = TaskContext.get().partitionId()
        n_rows = 0
        n_tokens = 0
        with create_file(*_payload_file(self.folder, shard)) as file:
            for doc_ids, ids in self._encoded(batches):
                offsets = ids.offsets.to_numpy().astype(np.int64)
                stream = np.insert(ids.flatten().to_numpy(), offsets[1:], self.end_id)
                file.write(stream.astype(self.dtype))
                rows = np.arange(len(ids))
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        "shard": np.full(len(ids), shard),
                        "row": n_rows + rows,
                        "offset": n_tokens + offsets[:-1] + rows,
                        "length": np.diff(offsets) + 1,
                    }
                )
                n_rows, n_tokens = n_rows + len(ids), n_tokens + len(stream)

    def _encoded(self, batches: Batches) -> Iterator[tuple[pa.Array, pa.ListArray]]:
        set_tokenizer_threads(TaskContext.get().cpus())
        encode = partial(encode_batch, Tokenizer.from_str(self.definition))
        cache = WordTokenCache(encode)

        def encode_by_word(texts: pa.Array) -> pa.ListArray:
            ids = cache.encode(split_words(texts))
            if ids[:1].to_pylist() != encode(texts[:1].to_pylist()):
                raise ValueError("this tokenizer cannot be used word by word")
            return ids

        if self.by_word:
            encode_by_word(pa.array([_WHITESPACE_SAMPLE]))
        for batch in rebatch_by_text_size(batches):
            if self.by_word:
                ids = encode_by_word(batch["text"])
            else:
                text_batches = batched(batch["text"].to_pylist(), _ENCODE_BATCH_SIZE)
                ids = pa.concat_arrays(
                    [pa.array(encode(texts), ID_LISTS) for texts in text_batches]
                )
            yield batch["doc_id"], ids


def _write_index(index_entries: DataFrame, folder: str, n_parts: int) -> list[int]:
    """Write a hash table for each non-empty index partition and return the empty partition ids."""

    def write_partition(entries: pa.Table) -> pa.Table:
        location_cols = {
            field: entries[field].to_numpy() for field in _LOCATION_COLUMNS
        }
        downcast_cols = {
            name: col.astype(np.min_scalar_type(col.max()))
            for name, col in location_cols.items()
        }
        table = build_hash_table(hash_keys(entries["name"].to_pylist()), downcast_cols)
        array_files.write_arrays(
            *_index_file(folder, entries["part"][0].as_py()), table
        )
        return entries.select(["part"])[:1]

    parts = (
        _assign_index_partitions(index_entries, n_parts)
        .select("part", "name", *_LOCATION_COLUMNS)
        .groupBy("part")
    )
    written_parts = (
        parts.applyInArrow(write_partition, "part long").toArrow()["part"].to_numpy()
    )
    return np.setdiff1d(np.arange(n_parts), written_parts).tolist()


def _assign_index_partitions(keys: DataFrame, n_parts: int) -> DataFrame:
    key = F.concat_ws("/", "doc_id", "copy")
    return keys.withColumns(
        {"name": key, "part": F.pmod(F.xxhash64(key), F.lit(n_parts))}
    )


def _payload_file(folder: str, shard: int) -> tuple[str, str]:
    return f"{folder}/payload", f"shard-{shard:07d}.bin"


def _index_file(folder: str, part: int) -> tuple[str, str]:
    return f"{folder}/index", f"part-{part:07d}.bin"


def hash_keys(keys: Iterable[str]) -> np.ndarray:
    """Return an n x 2 array containing the two halves of each key's 128-bit hash."""
    digests = b"".join(xxhash.xxh3_128_digest(key.encode()) for key in keys)
    return np.frombuffer(digests, "<u8").reshape(-1, 2)


def build_hash_table(
    hashes: np.ndarray, values: Mapping[str, np.ndarray]
) -> dict[str, np.ndarray]:
    """Build the arrays of a minimal perfect hash table, with ``values`` in slot order.

    Requires one or more distinct keys. The keys themselves are not stored; a 64-bit fingerprint
    per slot is used to reject unknown keys.
    """
    levels, pending = [], hashes
    while len(pending):
        if len(levels) == _MAX_LEVELS:
            raise ValueError("the keys are not distinct")
        size = 64 * (len(pending) // 32 + 1)
        bit_positions = _hash_to_bit_positions(pending, len(levels), size)
        levels.append(np.bincount(bit_positions, minlength=size) == 1)
        pending = pending[~levels[-1][bit_positions]]
    bits = np.packbits(np.concatenate(levels), bitorder="little").view("<u8")
    table = {
        "levels": lengths_to_offsets([len(level) for level in levels]),
        "bits": bits,
        "ranks": lengths_to_offsets(np.bitwise_count(bits)).astype("<u4"),
    }
    order = np.argsort(_first_set_bit(table, hashes))
    columns = {"fingerprints": hashes[:, 1], **values}
    return table | {name: column[order] for name, column in columns.items()}


def find_slots(table: Mapping[str, np.ndarray], hashes: np.ndarray) -> np.ndarray:
    """Return the slot of each key, or :data:`NOT_FOUND` for missing keys."""
    slots = _first_set_bit(table, hashes)
    return np.where(table["fingerprints"][slots] == hashes[:, 1], slots, NOT_FOUND)


def _first_set_bit(table: Mapping[str, np.ndarray], hashes: np.ndarray) -> np.ndarray:
    slots = np.full(len(hashes), NOT_FOUND)
    pending = np.arange(len(hashes))
    for level, size in enumerate(np.diff(table["levels"]).tolist()):
        if not pending.size:
            break
        word, bit = np.divmod(
            table["levels"][level]
            + _hash_to_bit_positions(hashes[pending], level, size),
            64,
        )
        prefix_bits = table["bits"][word] << (63 - bit).astype(np.uint64)
        is_set = prefix_bits >> 63 == 1
        ranks = (
            table["ranks"][word].astype(np.int64) + np.bitwise_count(prefix_bits) - 1
        )
        slots[pending[is_set]] = ranks[is_set]
        pending = pending[~is_set]
    return slots


def _hash_to_bit_positions(hashes: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(hashes[:, 0] ^ mix(hashes[:, 1] + level)) % size).astype(np.int64)
