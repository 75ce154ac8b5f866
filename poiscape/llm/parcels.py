"""Multi-hop shuffle of integer records in compressed blocks that stay large at any task count.

A direct shuffle from n senders to n receivers produces n * n blocks, which shrink as n grows. To
avoid this, each task writes at most about :data:`FAN_OUT` blocks. With more receivers than that, a
block goes to a relay task for a group of receivers, which merges the blocks of many senders and
repartitions them. Each hop is one ``groupBy``, and three hops support sixteen million receivers.

Blocks for one destination (``goal``) are salted into a size-dependent number of sub-partitions
(``lanes``), so a hot destination is processed by many tasks. Records are the columns of a k x n
matrix. Records from one sender to one receiver arrive together and in their original order.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from itertools import count, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from poiscape.llm.array_files import compress_matrix, decompress_matrix
from poiscape.llm.batches import lengths_to_offsets, mix

FAN_OUT = 256
# Target number of records per salted sub-partition, which bounds task memory.
LANE_RECORDS = 750_000

SHUFFLE_BLOCK_SCHEMA = "goal long, lane long, lanes long, records binary"


class ShuffleRouter:
    """Routes each record from its sender to the receiver chosen by ``partitioner``.

    Relay tasks apply ``combiner`` to pre-aggregate their records, for example by summing counts.
    """

    def __init__(
        self,
        n_senders: int,
        n_receivers: int,
        partitioner: Callable[[np.ndarray], np.ndarray],
        combiner: Callable[[np.ndarray], np.ndarray] = np.asarray,
    ) -> None:
        self._n_senders = n_senders
        self._address = partitioner
        self._condense = combiner
        self._hops = next(hops for hops in count(1) if FAN_OUT**hops >= n_receivers)
        self._fan_out = math.ceil(n_receivers ** (1 / self._hops))

    def send(self, records: np.ndarray, sender: int) -> pa.RecordBatch:
        """Pack one sender's records into blocks for the first hop. Runs inside a task."""
        return self._parcels(records, 1, sender, self._n_senders)

    def delivered(self, blocks: DataFrame) -> DataFrame:
        """Apply the remaining hops and return blocks whose ``goal`` is their final receiver."""
        for hop in range(2, self._hops + 1):
            blocks = blocks.groupBy("goal", "lane").applyInArrow(
                self._relay(hop), SHUFFLE_BLOCK_SCHEMA
            )
        return blocks

    def _relay(self, hop: int) -> Callable[[pa.Table], pa.Table]:
        def forward(blocks: pa.Table) -> pa.Table:
            salt = blocks["lane"][0].as_py()
            n_salts = blocks["lanes"].to_numpy().max()
            return pa.table(
                self._parcels(
                    self._condense(unpack_records(blocks)), hop, salt, n_salts
                )
            )

        return forward

    def _parcels(
        self, records: np.ndarray, hop: int, sender: int, peers: int
    ) -> pa.RecordBatch:
        destinations = self._address(records)
        if hop < self._hops:
            destinations = mix(destinations) % self._fan_out**hop
        codes, destinations = pd.factorize(destinations.astype(np.int64, copy=False))
        order = np.argsort(
            codes.astype(np.min_scalar_type(len(destinations))), kind="stable"
        )
        sizes, payloads = np.bincount(codes), []
        for start, end in pairwise(lengths_to_offsets(sizes)):
            matrix = records.take(order[start:end], axis=1)
            # Delta-encode the first field. Records are usually sorted, so the deltas are small.
            matrix[0, 1:] = np.diff(matrix[0])
            payloads.append(compress_matrix(matrix))
        n_salts = np.maximum(np.rint(sizes * peers / LANE_RECORDS), 1).astype(np.int64)
        salts = mix(mix(destinations) + sender).view(np.int64) % n_salts
        columns = [destinations, salts, n_salts, pa.array(payloads, pa.binary())]
        return pa.record_batch(columns, ["goal", "lane", "lanes", "records"])


def unpack_records(blocks: pa.Table) -> np.ndarray:
    """Decompress and delta-decode one or more shuffle blocks into a single record matrix."""
    matrices = [decompress_matrix(payload) for payload in blocks["records"].to_pylist()]
    for matrix in matrices:
        np.cumsum(matrix[0], out=matrix[0])
    return np.hstack(matrices)
