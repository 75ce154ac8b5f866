"""Shard assignment by weighted rendezvous hashing over a tree of regions and racks.

At each level, every child draws an exponential arrival time seeded by the document id and the
child's name, with its weight as the rate. The earliest arrival is selected (CRUSH, Weil et al.
2006). Draws are independent of siblings, so changing a node's weight only moves documents into or
out of the subtrees that contain it.

A tree may include planned shards that are not yet in service. If a document maps to one, another
draw is added to that region's arrival time and selection is retried. As a result, bringing a shard
into service only moves documents to that shard.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poiscape.llm.batches import mix
from poiscape.operators.skew import lookup, with_row_index
from poiscape.sources.files import publish
from poiscape.workspace import as_table

_UNASSIGNED = -1

N_SHARDS = 40


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's key-based shard and slot with 40 shards, and its shard with 41."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    raw = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    summary_df = docs.select(
        "doc_id",
        (F.length(raw).cast("long") + 16).alias("size"),
        F.crc32(raw).alias("text_crc32"),
    )
    scaled_out_df = assign_shards(summary_df, build_uniform_tree(N_SHARDS + 1))
    sharded_df = assign_shards(
        scaled_out_df.withColumnRenamed("shard", "grown_shard"),
        build_uniform_tree(N_SHARDS),
    )
    return with_slots(as_table(sharded_df)).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("key").alias("law"),
        "shard",
        "slot",
        "grown_shard",
    )


@dataclass(frozen=True)
class Shard:
    """A leaf node whose expected share of the documents is proportional to its weight."""

    number: int
    weight: float = 1.0
    in_service: bool = True

    def __post_init__(self) -> None:
        if self.number < 0 or self.weight <= 0:
            raise ValueError("a shard needs a number from 0 and a positive weight")

    @property
    def name(self) -> str:
        return f"shard {self.number}"

    def descend(self, seeds: np.ndarray) -> np.ndarray:
        return np.full(len(seeds), self.number if self.in_service else _UNASSIGNED)


@dataclass(frozen=True)
class ShardGroup:
    """A rack, region or root node. Its name seeds the hash, so it must be unique and stable."""

    name: str
    children: tuple[ShardGroup | Shard, ...]

    @property
    def weight(self) -> float:
        return sum(child.weight for child in self.children)

    @property
    def in_service(self) -> bool:
        return any(child.in_service for child in self.children)

    def descend(self, seeds: np.ndarray) -> np.ndarray:
        """Traverse from this node to a leaf for each seed, without retrying."""
        selected = np.argmin(
            [_draw_exponential(child, seeds) for child in self.children], axis=0
        )
        shards = np.empty(len(seeds), np.int32)
        for index, child in enumerate(self.children):
            shards[selected == index] = child.descend(seeds[selected == index])
        return shards

    def place(self, keys: np.ndarray) -> np.ndarray:
        """Map each 64-bit key hash to an in-service shard, treating this group as the root."""
        if not self.in_service:
            raise ValueError("no shard is in service")
        seeds = np.tile(keys.view(np.uint64), (len(self.children), 1))
        arrival_times = np.stack(
            [_draw_exponential(*pair) for pair in zip(self.children, seeds)]
        )
        shards = np.full(len(keys), _UNASSIGNED, np.int32)
        while (unassigned := np.flatnonzero(shards == _UNASSIGNED)).size:
            selected = arrival_times[:, unassigned].argmin(axis=0)
            for index, region in enumerate(self.children):
                rows = unassigned[selected == index]
                shards[rows] = region.descend(seeds[index, rows])
                seeds[index, rows] = mix(seeds[index, rows])
                arrival_times[index, rows] += _draw_exponential(
                    region, seeds[index, rows]
                )
        return shards


def build_uniform_tree(
    n_shards: int, shards_per_rack: int = 4, racks_per_region: int = 4
) -> ShardGroup:
    """Build a tree of equally weighted shards, with 0 to ``n_shards - 1`` in service.

    The last region is padded to full size with planned shards.
    """
    shards_per_region = shards_per_rack * racks_per_region
    shard_ids = range(shards_per_region * math.ceil(n_shards / shards_per_region))
    nodes = [Shard(shard_id, in_service=shard_id < n_shards) for shard_id in shard_ids]
    for kind, size in (("rack", shards_per_rack), ("region", racks_per_region)):
        nodes = [
            ShardGroup(f"{kind} {n}", children)
            for n, children in enumerate(batched(nodes, size))
        ]
    return ShardGroup("root", tuple(nodes))


def assign_shards(docs: DataFrame, tree: ShardGroup) -> DataFrame:
    """Add or replace the ``shard`` column, preserving all rows and other columns.

    Assignment depends only on ``doc_id`` and the tree, so rows with the same id share a shard, as
    do all rows with a null id.
    """

    @F.arrow_udf("int")
    def assign_shard(keys: pa.Array) -> pa.Array:
        return pa.array(tree.place(keys.to_numpy()))

    return docs.withColumn(
        "shard", assign_shard(F.xxhash64(F.col("doc_id").cast("long")))
    )


def with_slots(sharded_df: DataFrame) -> DataFrame:
    """Add or replace ``slot``, a contiguous zero-based row number per shard, ordered by ``doc_id``.

    Null ids sort first, and duplicate rows get distinct slots. Numbering uses a range-partitioned
    sort across all shards, so a skewed shard or id is not forced into a single task. This reads the
    input twice, so materialize it first. Empty input returns no rows.
    """
    indexed_df = sharded_df.drop("slot").select(
        "shard",
        "doc_id",
        F.spark_partition_id().alias("origin"),
        F.struct("*").alias("row"),
    )
    indexed_df = with_row_index(indexed_df, ["shard", "doc_id", "origin"])
    offsets_df = indexed_df.groupBy("shard").agg(F.min("position").alias("first"))
    slot = (F.col("position") - F.col("first")).alias("slot")
    return lookup(indexed_df, offsets_df, ["shard"]).select("row.*", slot)


def write_shards(docs: DataFrame, tree: ShardGroup, path: str) -> None:
    """Write the documents as evenly sized Parquet files, partitioned into ``shard=N`` directories.

    All rows and columns are preserved, including duplicates, but any existing ``shard`` column is
    replaced. Empty shards have no directory, so empty input writes only the success marker.
    """
    rebalanced_df = assign_shards(docs, tree).hint("rebalance", "shard")
    publish(
        docs.sparkSession,
        rebalanced_df.write.format("parquet").partitionBy("shard"),
        path,
    )


def _draw_exponential(node: ShardGroup | Shard, seeds: np.ndarray) -> np.ndarray:
    bits = mix(seeds ^ xxhash.xxh64_intdigest(node.name.encode())) >> 11
    return -np.log((bits + 0.5) / 2.0**53) / node.weight
