"""Block-partitioned sparse matrix-vector multiplication for iterative algorithms on large graphs.

Vertices are hash-partitioned into blocks. A block's links and its vertices' ``terms`` are one row
each, in identically bucketed tables, so neither is shuffled again. For each multiplication, a block
sends each *peer* block one message with the vectors that the peer's links need. Both sides list
those vertices in the same order, so messages contain only values and no vertex ids.

A *hub* is a vertex with too many links for one block. Its neighbours' blocks compute partial sums
of its product and send them to the hub's block, which stores one placeholder (*stub*) per peer
instead of those links.

Most steps persist only their *images*, the matrix-vector products. All other terms are recomputed
from the block's earlier terms to avoid writing them on every iteration.
"""

from __future__ import annotations

import io
import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from poiscape.functions.vectors import as_lists, as_matrix
from poiscape.operators.graphs import symmetrize_edges
from poiscape.operators.skew import BROADCAST_KEYS
from poiscape.workspace import as_bucketed_table, as_table, discard

# Target number of links per block.
BLOCK_LINKS = 250_000

# A vertex is a hub if its degree exceeds this fraction of BLOCK_LINKS.
_HUB_SHARE = 1 / 8
# Expected number of sampled links for a vertex whose degree is at the hub threshold.
_HUB_DRAWS = 200
_MAX_BUCKETS = 50_000
# Checkpoint all terms after this many steps to bound how much a block reads and recomputes.
_REPEATED_STEPS = 7

_SENDING, _RECEIVING = "sending", "receiving"
_MESSAGE_SCHEMA = "block long, sender long, vectors binary, sums binary"
_STATE_SCHEMA = "block long, terms binary, products array<double>"


class _IterationStep(NamedTuple):
    """Linear transform of the terms into retained terms, then ``width`` vectors to multiply."""

    mix: np.ndarray
    width: int

    def kept(self, terms: np.ndarray) -> np.ndarray:
        return (terms @ self.mix[:, : -self.width]).astype(terms.dtype)

    def vectors(self, terms: np.ndarray) -> np.ndarray:
        return (terms @ self.mix[:, -self.width :]).astype(terms.dtype)


class IterationState(NamedTuple):
    """Persisted ``tables``: a checkpoint of ``n_terms`` terms, then the images of each step."""

    tables: tuple[DataFrame, ...]
    n_terms: int
    steps: tuple[_IterationStep, ...] = ()

    @property
    def products(self) -> DataFrame:
        """The pairwise inner ``products`` (Gram matrix) of each block's latest terms."""
        return self.tables[-1].select("products")


class LinkBlocks:
    """Symmetric sparse matrices built from ``n_edges`` persisted edges (``src``, ``dst``).

    Each of the ``weights`` defines one matrix, with the corresponding value of ``diagonals`` on its
    diagonal. An :class:`IterationState` holds the blocks' terms as values of type ``dtype``.
    """

    def __init__(
        self,
        edges: DataFrame,
        n_edges: int,
        weights: Sequence[Column],
        diagonals: Sequence[float],
        dtype: DTypeLike,
    ) -> None:
        n_blocks = math.ceil(2 * n_edges / BLOCK_LINKS)
        self._n_buckets = min(n_blocks, _MAX_BUCKETS)
        self._diagonals = list(diagonals)
        self._dtype = dtype
        links = symmetrize_edges(
            edges.select("src", "dst", F.array(*weights).alias("weights"))
        )
        hubs = _find_hubs(links)
        self._id_type = dict(links.dtypes)["src"]
        index_fields = f"{_SENDING} binary, {_RECEIVING} binary"
        schema = f"block long, vertices array<{self._id_type}>, {index_fields}"
        partitioned = _partition_links(links, hubs, n_blocks).repartition(
            self._n_buckets, "block"
        )
        indexed = partitioned.groupBy("block").applyInArrow(_build_block_index, schema)
        self._blocks = self._stored(indexed)
        discard(hubs)

    def random_state(self, width: int, seed: int) -> IterationState:
        """Return an initial state whose terms are a constant 1 and ``width`` random vectors."""
        dtype = self._dtype

        def initialize_block(row: dict[str, pa.Scalar]) -> pa.RecordBatch:
            rng = np.random.default_rng([seed % 2**64, row["block"].as_py()])
            terms = rng.uniform(-1, 1, (row["size"].as_py(), 1 + width)).astype(dtype)
            terms[:, 0] = 1
            return _build_state_row(row["block"], terms)

        sizes = self._blocks.select("block", F.size("vertices").alias("size"))
        initial = _map_blocks(
            sizes.repartition(self._n_buckets, "block"), initialize_block, _STATE_SCHEMA
        )
        return IterationState((self._stored(initial),), 1 + width)

    def advance(
        self, state: IterationState, transform: np.ndarray, width: int
    ) -> IterationState:
        """Transform the terms, then append each matrix times the last ``width`` resulting columns.

        The returned state may share tables with the input state.
        """
        read_terms = self._reader(state)
        step = _IterationStep(transform, width)
        diagonals = self._diagonals
        is_checkpoint = len(state.steps) >= _REPEATED_STEPS
        n_transformed = transform.shape[1]

        def send(row: dict[str, pa.Scalar]) -> pa.RecordBatch:
            vectors = step.vectors(read_terms(row["parts"]))
            return _parcels(
                row["block"].as_py(), vectors, **_deserialize_arrays(row[_SENDING])
            )

        def receive(row: dict[str, pa.Scalar]) -> pa.RecordBatch:
            terms = read_terms(row["parts"])
            vectors = step.vectors(terms)
            index = _deserialize_arrays(row[_RECEIVING])
            images = _multiply_block(row["parcels"].values, vectors, diagonals, **index)
            terms = np.hstack([step.kept(terms), vectors, images], dtype=terms.dtype)
            return _build_state_row(
                row["block"], terms, first_stored=0 if is_checkpoint else n_transformed
            )

        block_state = self._with_links(_parts(state))
        messages = _map_blocks(
            block_state.select("block", "parts", _SENDING), send, _MESSAGE_SCHEMA
        )
        sorted_messages = F.sort_array(
            F.collect_list(F.struct("sender", "vectors", "sums"))
        )
        by_receiver = messages.repartition(self._n_buckets, "block").groupBy("block")
        joined = block_state.join(
            by_receiver.agg(sorted_messages.alias("parcels")).hint("merge"), "block"
        )
        joined = joined.select("block", "parts", "parcels", _RECEIVING)
        table = self._stored(_map_blocks(joined, receive, _STATE_SCHEMA))
        if is_checkpoint:
            return IterationState((table,), n_transformed + width * len(diagonals))
        return IterationState(
            (*state.tables, table), state.n_terms, (*state.steps, step)
        )

    def values(self, state: IterationState, transform: np.ndarray) -> DataFrame:
        """Return each ``vertex`` with its terms times ``transform`` as ``values``.

        The values are persisted independently of ``state``.
        """
        read_terms = self._reader(state)

        def compute_values(row: dict[str, pa.Scalar]) -> pa.RecordBatch:
            values = np.matmul(read_terms(row["parts"]), transform, dtype=float)
            return pa.record_batch(
                {"block": [row["block"].as_py()], "values": [values.tobytes()]}
            )

        def decode_values(row: dict[str, pa.Scalar]) -> pa.RecordBatch:
            values = _decode_matrix([row["values"]], float, transform.shape[1])
            return pa.record_batch(
                {"vertex": row["vertices"].values, "values": as_lists(values)}
            )

        stored = self._stored(
            _map_blocks(_parts(state), compute_values, "block long, values binary")
        )
        joined = self._with_links(stored).select("vertices", "values")
        return _map_blocks(
            joined, decode_values, f"vertex {self._id_type}, values array<double>"
        )

    def _reader(self, state: IterationState) -> Callable[[pa.Scalar], np.ndarray]:
        return partial(
            _replay_terms, dtype=self._dtype, n_terms=state.n_terms, steps=state.steps
        )

    def _with_links(self, rows: DataFrame) -> DataFrame:
        return self._blocks.hint("merge").join(rows, "block")

    def _stored(self, rows: DataFrame) -> DataFrame:
        return as_bucketed_table(rows, self._n_buckets, ["block"], is_partitioned=True)


def _parts(state: IterationState) -> DataFrame:
    """Join the state's tables on ``block`` and list their terms, in order, as ``parts``."""
    names = [f"part{index}" for index in range(len(state.tables))]
    joined, *remaining = (
        table.select("block", F.col("terms").alias(name))
        for table, name in zip(state.tables, names)
    )
    for table in remaining:
        joined = joined.join(table.hint("merge"), "block")
    return joined.select("block", F.array(*names).alias("parts"))


def _replay_terms(
    parts: pa.Scalar, dtype: DTypeLike, n_terms: int, steps: Sequence[_IterationStep]
) -> np.ndarray:
    """Rebuild a block's latest terms by replaying the steps with their persisted images."""
    checkpoint, *image_parts = parts.values
    terms = _decode_matrix([checkpoint], dtype, n_terms)
    for step, part in zip(steps, image_parts, strict=True):
        images = np.frombuffer(part.as_buffer(), dtype).reshape(len(terms), -1)
        terms = np.hstack([step.kept(terms), step.vectors(terms), images])
    return terms


def _find_hubs(links: DataFrame) -> DataFrame:
    """Find high-degree vertices by sampling. The selection does not affect the matrix products."""
    degree_threshold = _HUB_SHARE * BLOCK_LINKS
    fraction = min(_HUB_DRAWS / degree_threshold, 1.0)
    sampled_degrees = (
        links.select("src").sample(fraction, seed=0).groupBy("src").count()
    )
    hubs = sampled_degrees.filter(F.col("count") > degree_threshold * fraction).orderBy(
        F.desc("count")
    )
    return as_table(
        hubs.limit(BROADCAST_KEYS).select("src", F.lit(True).alias("is_hub"))
    )


def _partition_links(links: DataFrame, hubs: DataFrame, n_blocks: int) -> DataFrame:
    """Hash each link's ``src`` to a ``block`` and ``dst`` to a ``peer``. Stubs have no ``dst``."""
    for endpoint, block_col, flag in (
        ("src", "block", "from_hub"),
        ("dst", "peer", "to_hub"),
    ):
        links = links.join(
            F.broadcast(hubs.toDF(endpoint, flag)), endpoint, "left"
        ).fillna({flag: False})
        links = links.withColumn(block_col, F.pmod(F.xxhash64(endpoint), n_blocks))
    from_hub = F.col("from_hub")
    to_hub = F.col("to_hub")
    stubs = links.filter(from_hub & ~to_hub).select("block", "peer", "src").distinct()
    retained = links.filter(to_hub | ~from_hub).withColumn(
        "is_summed", to_hub & ~from_hub
    )
    return retained.drop("from_hub", "to_hub").unionByName(
        stubs, allowMissingColumns=True
    )


def _build_block_index(rows: pa.Table) -> pa.Table:
    """Build a block's ``vertices`` and its routing indexes for outgoing and incoming messages."""
    vertices, src_idx = np.unique(rows["src"].to_numpy(), return_inverse=True)
    peers, peer_idx = np.unique(rows["peer"].to_numpy(), return_inverse=True)
    is_link = rows["dst"].is_valid().to_numpy()
    is_summed = rows["is_summed"].fill_null(False).to_numpy()
    links = rows.filter(is_link)
    is_summed_link = is_summed[is_link]
    dst_idx = np.unique(links["dst"].to_numpy(), return_inverse=True)[1]
    weights = as_matrix(links["weights"]) if len(links) else np.empty((0, 0))

    vector_peers, sent, _ = _index_peer_vertices(
        peer_idx[~is_summed], src_idx[~is_summed]
    )
    sum_peers, _, sum_slots = _index_peer_vertices(
        peer_idx[is_summed], dst_idx[is_summed_link]
    )
    send_index = _packed(
        peers=peers,
        sent=sent,
        sent_counts=np.bincount(vector_peers, minlength=len(peers)),
        sum_counts=np.bincount(sum_peers, minlength=len(peers)),
        cells=np.stack([sum_slots, src_idx[is_summed]], dtype=np.int32),
        weights=weights[is_summed_link],
    )
    receive_index = _packed(
        stubs=_index_peer_vertices(peer_idx[~is_link], src_idx[~is_link])[1],
        cells=np.stack(
            [src_idx[is_link], _index_peer_vertices(peer_idx[is_link], dst_idx)[2]],
            dtype=np.int32,
        ),
        weights=weights,
    )
    ids = pa.ListArray.from_arrays(
        [0, len(vertices)], pa.array(vertices, rows["src"].type)
    )
    indexes = {_SENDING: [send_index], _RECEIVING: [receive_index]}
    return pa.table({"block": rows["block"][:1], "vertices": ids, **indexes})


def _index_peer_vertices(
    peers: np.ndarray, vertices: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the distinct (peer, vertex) pairs in message order, and each input pair's index."""
    pairs, inverse = np.unique(peers << 32 | vertices, return_inverse=True)
    return pairs >> 32, pairs.astype(np.int32), inverse


def _parcels(
    sender: int,
    vectors: np.ndarray,
    *,
    peers: np.ndarray,
    sent: np.ndarray,
    sent_counts: np.ndarray,
    sum_counts: np.ndarray,
    cells: np.ndarray,
    weights: np.ndarray,
) -> pa.RecordBatch:
    def serialize_by_peer(values: np.ndarray, counts: np.ndarray) -> list[bytes]:
        return [part.tobytes() for part in np.split(values, counts.cumsum()[:-1])]

    sums = np.zeros(
        (sum_counts.sum(), weights.shape[1] * vectors.shape[1]), vectors.dtype
    )
    _add_products(sums, cells, weights, vectors)
    payloads = {
        "vectors": serialize_by_peer(vectors[sent], sent_counts),
        "sums": serialize_by_peer(sums, sum_counts),
    }
    return pa.record_batch(
        {"block": peers, "sender": np.full(len(peers), sender), **payloads}
    )


def _multiply_block(
    messages: pa.StructArray,
    vectors: np.ndarray,
    diagonals: Sequence[float],
    *,
    stubs: np.ndarray,
    cells: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Multiply each matrix by the vectors, for the vertices of the block receiving the messages."""
    images = np.hstack([diagonal * vectors.astype(float) for diagonal in diagonals])
    received = _decode_matrix(
        messages.field("vectors"), vectors.dtype, vectors.shape[1]
    )
    _add_products(images, cells, weights, received)
    np.add.at(
        images,
        stubs,
        _decode_matrix(messages.field("sums"), vectors.dtype, images.shape[1]),
    )
    return images


def _add_products(
    totals: np.ndarray, cells: np.ndarray, weights: np.ndarray, vectors: np.ndarray
) -> None:
    """Add sparse matrix-vector products to ``totals`` in place.

    Each column of ``weights`` is a COO matrix whose row and column indices are in ``cells``.
    """
    rows, columns = cells.astype(np.intp)
    for total, (weight, vector) in zip(
        totals.T, product(weights.T, vectors[columns].T)
    ):
        total += np.bincount(rows, weight * vector, len(totals))


def _map_blocks(
    blocks: DataFrame,
    func: Callable[[dict[str, pa.Scalar]], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for values in zip(*batch.columns):
                yield func(dict(zip(batch.schema.names, values)))

    return blocks.mapInArrow(map_partition, schema)


def _build_state_row(
    block: pa.Scalar, terms: np.ndarray, first_stored: int = 0
) -> pa.RecordBatch:
    terms_f64 = terms.astype(float)
    products = as_lists((terms_f64.T @ terms_f64).reshape(1, -1))
    serialized = terms[:, first_stored:].tobytes()
    return pa.record_batch(
        {"block": [block.as_py()], "terms": [serialized], "products": products}
    )


def _decode_matrix(
    parts: Iterable[pa.Scalar], dtype: DTypeLike, width: int
) -> np.ndarray:
    return np.frombuffer(b"".join(part.as_buffer() for part in parts), dtype).reshape(
        -1, width
    )


def _packed(**arrays: np.ndarray) -> bytes:
    buffer = io.BytesIO()
    np.savez(buffer, **arrays)
    return buffer.getvalue()


def _deserialize_arrays(serialized: pa.Scalar) -> dict[str, np.ndarray]:
    return dict(np.load(io.BytesIO(serialized.as_py())))
