"""Undirected weighted graphs, represented as edge lists of ``src``, ``dst`` and ``weight``."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from poiscape.operators.skew import skew_aware_join, lookup
from poiscape.workspace import as_table, materialize

# A task merges this many Arrow batches of edges at a time, which bounds its memory.
BATCHES_PER_MERGE = 256

Batches = Iterator[pa.RecordBatch]


def build_similarity_edges(pairs: DataFrame) -> DataFrame:
    """Build one edge per unordered pair of ids, weighted by the pair's maximum similarity.

    Self-loops and similarities outside [0, 1] are dropped.
    """
    valid_pairs = pairs.where(
        (F.col("src") != F.col("dst")) & F.col("similarity").between(0.0, 1.0)
    )
    return valid_pairs.groupBy(
        F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
    ).agg(F.max("similarity").alias("weight"))


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions."""
    reversed_edge = F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"))
    endpoints = F.inline(F.array(F.struct("src", "dst"), reversed_edge))
    return edges.select(endpoints, *edges.drop("src", "dst").columns)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``vertex`` in ``edges`` and its ``component``, identified by an arbitrary member.

    The graph is contracted until no edges remain. In each pass, tasks merge the connected vertices
    in their own range partition of the edges, and the merged groups form the next graph. A group's
    root is its minimum-hash vertex, so even paths that cross partitions at every edge shrink by a
    constant factor per pass (Bögeholz, Brand and Todor 2020). A high-degree vertex is split across
    several partitions.
    """
    parents: list[DataFrame] = []
    while not parents or not edges.isEmpty():
        partitioned = symmetrize_edges(edges.select("src", "dst")).repartitionByRange(
            "src", "dst"
        )
        # Sort within partitions so that a retried task produces the same groups.
        local_components = partitioned.sortWithinPartitions("src", "dst").mapInArrow(
            _make_partition_merger(salt=len(parents)), "vertex long, root long"
        )
        roots = as_table(
            local_components.groupBy("vertex").agg(F.collect_set("root").alias("roots"))
        )
        parent = F.array_min("roots")
        parents.append(roots.select("vertex", parent.alias("component")))
        boundary_vertices = roots.where(F.size("roots") > 1)
        root_edges = boundary_vertices.select(
            parent.alias("src"), F.explode("roots").alias("dst")
        )
        edges = root_edges.where(F.col("src") != F.col("dst")).distinct()

    components = parents.pop()
    for level in reversed(parents):
        merged = skew_aware_join(
            level, components.toDF("component", "final"), ["component"], "left"
        )
        components = as_table(
            merged.select("vertex", F.coalesce("final", "component").alias("component"))
        )
    return components


def merge_edges(edges: np.ndarray, salt: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Return the vertices of a 2 x n edge array and the root of each.

    A root is the vertex with the minimum hash in its connected component.
    """
    # The hash is one-to-one, so this indexes the vertices in pseudorandom order.
    hashes = pd.util.hash_array(edges.ravel() + salt)
    _, first_indices, vertex_indices = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    vertices = edges.ravel()[first_indices]
    active_edges = vertex_indices.reshape(edges.shape)
    root = np.arange(len(vertices))
    while active_edges.size:
        np.minimum.at(root, active_edges.max(axis=0), active_edges.min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
        active_edges = root[active_edges]
        active_edges = active_edges[:, active_edges[0] != active_edges[1]]
    return vertices, vertices[root]


def _make_partition_merger(salt: int) -> Callable[[Batches], Batches]:
    def merge_partition(batches: Batches) -> Batches:
        while chunk := list(islice(batches, BATCHES_PER_MERGE)):
            edges = np.stack(
                [column.to_numpy() for column in pa.Table.from_batches(chunk).columns]
            )
            yield pa.record_batch(list(merge_edges(edges, salt)), ["vertex", "root"])

    return merge_partition


def threshold_components(edges: DataFrame, min_weight: float) -> DataFrame:
    """Return each vertex's component id and size, using edges of weight at least ``min_weight``.

    A component's id is its minimum vertex id. A vertex with no such edge is a singleton component.
    """
    edges = materialize(edges)
    components = connected_components(edges.where(F.col("weight") >= min_weight))
    component_stats = components.groupBy("component").agg(
        F.min("vertex").alias("least"), F.count("*").alias("size")
    )
    vertices = symmetrize_edges(edges).select(F.col("src").alias("vertex")).distinct()
    return vertices.join(
        lookup(components, component_stats, ["component"]), "vertex", "left"
    ).select(
        F.col("vertex").alias("poi_id"),
        F.coalesce("least", "vertex").alias("component_id"),
        F.coalesce("size", F.lit(1)).alias("component_size"),
    )
