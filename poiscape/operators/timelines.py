"""Count visits to one location that end before visits to another start, using binary search.

A timeline is a sorted array of ticks (``ends`` or ``starts``) with a parallel array of inclusive
cumulative visit counts (``n_ended`` or ``n_started``).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

# Length ratio above which a route's longer timeline is searched in the JVM, not sent to Python.
LOPSIDED = 128

_TIMELINE_COLUMNS = ("ends", "n_ended", "starts", "n_started")
# Any timestamp's epoch seconds fit in this many bits, leaving the high bits for a row index.
_TICK_BITS = 45
_MAX_ROWS = 2 ** (62 - _TICK_BITS)

Batches = Iterator[pa.RecordBatch]


def with_running_counts(events: DataFrame) -> DataFrame:
    """Convert ``ends`` and ``starts`` from unsorted arrays of ``(tick, n)`` structs to timelines."""

    def convert_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        passthrough = batch.drop_columns(["ends", "starts"])
        timelines = *_build_timeline(batch["ends"]), *_build_timeline(batch["starts"])
        return pa.record_batch(
            [*passthrough.columns, *timelines],
            [*passthrough.schema.names, *_TIMELINE_COLUMNS],
        )

    timeline_fields = [
        StructField(name, ArrayType(LongType())) for name in _TIMELINE_COLUMNS
    ]
    return _map_batches(
        events,
        convert_batch,
        StructType([*events.drop(*_TIMELINE_COLUMNS).schema, *timeline_fields]),
    )


def with_n_pairs(routes: DataFrame) -> DataFrame:
    """Replace both timelines with ``n_pairs``, the number of visit pairs where end < start.

    The cost per route scales with its shorter timeline, so a frequently visited location is not
    rescanned for each rarely visited neighbour.
    """
    has_few_ends = F.size("ends") * LOPSIDED < F.size("starts")
    has_few_starts = F.size("starts") * LOPSIDED < F.size("ends")

    def count_starts_after(tick: Column) -> Column:
        return F.element_at("n_started", -1) - _count_before(
            "starts", "n_started", tick + 1
        )

    def count_ends_before(tick: Column) -> Column:
        return _count_before("ends", "n_ended", tick)

    skewed_pair_count = (
        F.when(has_few_ends, _sum_over_timeline("ends", "n_ended", count_starts_after))
        .when(
            has_few_starts, _sum_over_timeline("starts", "n_started", count_ends_before)
        )
        .otherwise(0)
    )
    is_counted = has_few_ends | has_few_starts
    pending_timelines = {
        name: F.when(is_counted, F.array()).otherwise(F.col(name))
        for name in _TIMELINE_COLUMNS
    }
    routes = routes.withColumn("n_pairs", skewed_pair_count).withColumns(
        pending_timelines
    )
    return _map_batches(routes, _add_pairs, routes.drop(*_TIMELINE_COLUMNS).schema)


def _sum_over_timeline(
    ticks: str, counts: str, value_fn: Callable[[Column], Column]
) -> Column:
    def weighted_value(tick: Column, index: Column) -> Column:
        return (_count_at(counts, index) - _count_at(counts, index - 1)) * value_fn(
            tick
        )

    return F.aggregate(
        F.transform(ticks, weighted_value),
        F.lit(0).cast("long"),
        lambda acc, n: acc + n,
    )


def _count_before(ticks: str, counts: str, tick: Column) -> Column:
    def search_step(index: Column, bit: Column) -> Column:
        candidate = index + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(F.get(ticks, candidate) < tick, candidate).otherwise(index)

    bits = F.sequence(F.ceil(F.log2(F.size(ticks))).cast("int"), F.lit(0))
    return _count_at(counts, F.aggregate(bits, F.lit(-1), search_step))


def _count_at(counts: str, index: Column) -> Column:
    return F.coalesce(F.get(counts, index), F.lit(0))


def _map_batches(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: StructType,
) -> DataFrame:
    def process_partition(batches: Batches) -> Batches:
        for batch in batches:
            for offset in range(0, len(batch), _MAX_ROWS):
                yield batch_fn(batch.slice(offset, _MAX_ROWS))

    return df.mapInArrow(process_partition, schema)


def _build_timeline(events: pa.ListArray) -> tuple[pa.ListArray, pa.ListArray]:
    row_indices, offsets = _get_list_layout(events)
    ticks, counts = (field.to_numpy() for field in events.flatten().flatten())
    order = np.argsort((row_indices << _TICK_BITS) + ticks)
    running_counts = np.append(0, counts[order].cumsum())
    running_counts = running_counts[1:] - running_counts[offsets[row_indices]]
    return tuple(
        pa.ListArray.from_arrays(offsets, values)
        for values in (ticks[order], running_counts)
    )


def _add_pairs(batch: pa.RecordBatch) -> pa.RecordBatch:
    ends, n_ended, starts, n_started = (
        batch[name].flatten().to_numpy() for name in _TIMELINE_COLUMNS
    )
    (end_rows, end_offsets), (start_rows, start_offsets) = _get_list_layout(
        batch["ends"]
    ), _get_list_layout(batch["starts"])
    insertion_points = np.searchsorted(
        (end_rows << _TICK_BITS) + ends, (start_rows << _TICK_BITS) + starts
    )
    n_ended_before = np.where(
        insertion_points > end_offsets[start_rows], n_ended[insertion_points - 1], 0
    )

    has_starts = np.diff(start_offsets) > 0
    first_indices = start_offsets[:-1][has_starts]
    weights = np.diff(n_started, prepend=0)
    weights[first_indices] = n_started[first_indices]
    n_pairs = batch["n_pairs"].to_numpy().copy()
    n_pairs[has_starts] += np.add.reduceat(n_ended_before * weights, first_indices)
    return batch.drop_columns([*_TIMELINE_COLUMNS, "n_pairs"]).append_column(
        "n_pairs", pa.array(n_pairs)
    )


def _get_list_layout(list_array: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the parent row index of each flattened element, and the list offsets."""
    sizes = pc.list_value_length(list_array).to_numpy()
    return np.repeat(np.arange(len(list_array)), sizes), np.append(0, sizes.cumsum())
