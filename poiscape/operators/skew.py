"""Join, ranking and row-ordering operators that handle data skew."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from poiscape.functions.columns import number_array
from poiscape.workspace import as_bucketed_table, as_table, materialize

# A join key that would produce more pairs than this is split into tiles.
TILE_PAIRS = 250_000
TILES_PER_PARTITION = 8
# The table of split keys has three longs per row; it is broadcast up to this many rows.
BROADCAST_KEYS = 100_000
# A key known to exceed this row count is salted into groups of about this size.
SALT_ROWS = 200_000
# Rows per window partition when comparing adjacent rows.
BLOCK_ROWS = 4_096

_MIN_BUCKET_ROWS = 8_192
# Expected number of sampled rows for a key at the salting threshold.
_HOT_KEY_SAMPLES = 200
# monotonically_increasing_id stores the row number in this many low bits, below the partition id.
_ROW_BITS = 33


def is_underpartitioned(stored: DataFrame) -> bool:
    """Return whether a table or checkpoint has at most half as many partitions as cores."""
    return (
        2 * stored.rdd.getNumPartitions()
        <= stored.sparkSession.sparkContext.defaultParallelism
    )


def repartition_if_small(stored: DataFrame) -> DataFrame:
    """Repartition a small but compute-heavy input across all cores. Large inputs are unchanged."""
    n_cores = stored.sparkSession.sparkContext.defaultParallelism
    return stored.repartition(n_cores) if is_underpartitioned(stored) else stored


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the configured number of shuffle partitions.

    Repartition to this number to stop Spark from coalescing a small input that is about to grow.
    """
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def lookup(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a derived table that has few rows per key, using null-safe equality.

    The table is written out first, so that :func:`skew_aware_join` sees its actual size.
    """
    return skew_aware_join(rows, as_table(table), on, how)


def skew_aware_join(
    rows: DataFrame, stored: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a null-safe join (inner or any left type) to a stored table with few rows per key.

    Spark broadcasts a small table, so ``rows`` is not shuffled. For a large table, an extra pass
    over ``rows`` samples the join keys, and hot keys are salted.
    """
    salt_cols: list[str] = []
    if not _is_broadcast(stored):
        # Equal values only hash equally if they have the same data type.
        dtypes = dict(rows.dtypes)
        key_hash = F.xxhash64(*(F.col(key).try_cast(dtypes[key]) for key in on)).alias(
            "_key"
        )
        salter = HotKeySalter.sampled(rows.select(key_hash), "_key")
        rows = salter.dealt(rows.select("*", key_hash), F.spark_partition_id()).drop(
            "_key"
        )
        stored, salt_cols = (
            salter.copied(stored.select("*", key_hash)).drop("_key"),
            salter.on[1:],
        )
    aliases = {key: f"_lookup_{key}" for key in (*on, *salt_cols)}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    joined = rows.join(stored.withColumnsRenamed(aliases), conditions, how)
    return joined.drop(*aliases.values(), *salt_cols)


def any_is_broadcastable(*tables: DataFrame) -> bool:
    """Return whether plan statistics show that any table is small enough to broadcast."""
    return any(map(_is_broadcast, tables))


def _is_broadcast(stored: DataFrame) -> bool:
    conf = stored.sparkSession._jsparkSession.sessionState().conf()
    size_bytes = stored._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return size_bytes <= conf.autoBroadcastJoinThreshold()


class HotKeySalter:
    """Salts the hot values of the ``key`` column, based on the row ``count`` in ``sizes``.

    Salt the skewed side with :meth:`dealt`, replicate the other side with :meth:`copied`, and join
    the two on :attr:`on`. Only the ``BROADCAST_KEYS`` hottest keys are broadcast. No other key can
    account for more than ``1 / BROADCAST_KEYS`` of the rows.
    """

    def __init__(self, sizes: DataFrame, key: str) -> None:
        salt_counts = sizes.select(
            key, F.ceil(F.col("count") / SALT_ROWS).alias("_parts")
        )
        hottest = (
            salt_counts.filter(F.col("_parts") > 1)
            .orderBy(F.desc("_parts"))
            .limit(BROADCAST_KEYS)
        )
        hot_keys = hottest.collect()
        self._key, self._parts = key, None
        self.on = [key, "_salt"] if hot_keys else [key]
        if hot_keys:
            self._parts = F.broadcast(
                sizes.sparkSession.createDataFrame(hot_keys, salt_counts.schema)
            )

    @classmethod
    def sampled(cls, rows: DataFrame, key: str) -> HotKeySalter:
        """Build a salter from sampled key counts, in one pass over ``rows`` and a small shuffle."""
        fraction = min(_HOT_KEY_SAMPLES / SALT_ROWS, 1.0)
        grouped_sample = rows.select(key).sample(fraction, seed=0).groupBy(key)
        return cls(grouped_sample.agg((F.count("*") / fraction).alias("count")), key)

    def dealt(self, rows: DataFrame, by: Column) -> DataFrame:
        """Assign each row one of its key's salts by hashing ``by``."""
        return self._salted(rows, lambda n_salts: F.pmod(F.xxhash64(by), n_salts))

    def copied(self, rows: DataFrame) -> DataFrame:
        """Replicate each row for every salt of its key."""
        return self._salted(
            rows, lambda n_salts: F.explode(F.sequence(F.lit(0), n_salts - 1))
        )

    def _salted(self, rows: DataFrame, salt: Callable[[Column], Column]) -> DataFrame:
        if self._parts is None:
            return rows
        joined = rows.join(self._parts, self._key, "left")
        return joined.withColumn("_salt", salt(F.coalesce("_parts", F.lit(1)))).drop(
            "_parts"
        )


def salted_lookup(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Join ``rows`` to a stored table with one row per ``key`` and that key's row ``count``.

    Rows are salted by their source partition id, so even duplicate rows are distributed.
    """
    salter = HotKeySalter(table, key)
    salted = salter.dealt(rows, F.spark_partition_id())
    return salted.join(salter.copied(table), salter.on).drop(*salter.on[1:])


class BucketedRows:
    """A bucketed copy of stored rows for iterative joins on the same key.

    The rows are rewritten once, bucketed by that key, so later joins shuffle only the other side.
    Adaptive query execution cannot split a bucket, so pass ``salt_by`` for a single-column ``key``
    that may be skewed.
    """

    def __init__(
        self, rows: DataFrame, *key: str, salt_by: Column | None = None
    ) -> None:
        n_rows = rows.count()
        self._n_buckets = min(
            n_rows // _MIN_BUCKET_ROWS + 1, get_shuffle_partitions(rows)
        )
        self._on = list(key)
        self._copied = lambda values: values
        if salt_by is not None and n_rows > SALT_ROWS:
            salter = HotKeySalter(rows.groupBy(*key).count(), *key)
            rows = salter.dealt(rows, salt_by)
            self._on = salter.on
            self._copied = salter.copied
        self.rows = as_bucketed_table(rows, self._n_buckets, self._on)

    def join(self, values: DataFrame) -> DataFrame:
        """Inner join the bucketed rows to a table that has few rows per key."""
        repartitioned = self._copied(values).repartition(self._n_buckets, *self._on)
        return self.rows.hint("merge").join(repartitioned, self._on)


def tiled_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Run an inner equi-join on keys that may be skewed on both sides.

    Adaptive query execution detects skew by input bytes, so it misses a key whose few thousand rows
    produce millions of pairs. Such a key is split into a grid of tiles: each row is hashed to one
    split of its own side and replicated to every split of the other (Okcan and Riedewald 2011).
    Each pair is produced in exactly one tile. Both sides are read twice, so materialize any that
    are expensive to compute.
    """
    n_partitions = get_shuffle_partitions(left)
    left, right = (side.withColumn("_key", F.xxhash64(*on)) for side in (left, right))
    grids = _plan_tile_grids(left, right, TILES_PER_PARTITION * n_partitions)
    collected_grids = grids.limit(BROADCAST_KEYS + 1).toArrow()
    if collected_grids.num_rows == 0:
        return left.drop("_key").join(right.drop("_key"), list(on))
    if collected_grids.num_rows <= BROADCAST_KEYS:
        grids = F.broadcast(left.sparkSession.createDataFrame(collected_grids))
    else:
        grids = as_table(grids)
    tile_keys = [*on, "_left", "_right"]

    def assign_tiles(
        side: DataFrame, split_col: str, other_split_col: str
    ) -> DataFrame:
        n_splits, n_other_splits = (
            F.coalesce(f"{name}_parts", F.lit(1))
            for name in (split_col, other_split_col)
        )
        replicated = side.join(grids, "_key", "left").select(
            *side.drop("_key").columns,
            F.pmod(F.xxhash64(*side.columns), n_splits).alias(split_col),
            F.explode(F.sequence(F.lit(0), n_other_splits - 1)).alias(other_split_col),
        )
        return replicated.repartition(n_partitions, *tile_keys)

    pairs = assign_tiles(left, "_left", "_right").join(
        assign_tiles(right, "_right", "_left"), tile_keys
    )
    return pairs.drop("_left", "_right")


def _plan_tile_grids(left: DataFrame, right: DataFrame, max_tiles: int) -> DataFrame:
    """Compute the splits per side for each skewed key so that its tiles are nearly square."""
    keys = left.select("_key", F.lit(1.0).alias("is_left")).union(
        right.select("_key", F.lit(0.0))
    )
    key_counts = keys.groupBy("_key").agg(
        F.sum("is_left").alias("n_left"), F.sum(1 - F.col("is_left")).alias("n_right")
    )
    n_pairs = F.col("n_left") * F.col("n_right")
    n_tiles = F.least(F.ceil(n_pairs / TILE_PAIRS), F.lit(max_tiles))
    left_splits = F.least(
        F.ceil(F.sqrt(n_tiles * F.col("n_left") / F.col("n_right"))), n_tiles
    )
    return key_counts.filter(n_pairs > TILE_PAIRS).select(
        "_key",
        left_splits.alias("_left_parts"),
        F.ceil(n_tiles / left_splits).alias("_right_parts"),
    )


def top_k(
    rows: DataFrame, per: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows per group (overall if ``per`` is empty) with a 1-based ``rank``.

    Spark applies the limit before and after the shuffle, so a task sends at most ``k`` rows per
    group, regardless of group size.
    """
    if not per:
        rows = rows.orderBy(*order).limit(k)
    rank = F.row_number().over(Window.partitionBy(*per).orderBy(*order))
    return rows.withColumn("rank", rank).filter(F.col("rank") <= k)


def with_row_index(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``position``, a 0-based row index in sort order, without using a global window.

    Rows are range-partitioned, then sorted and numbered within each partition. Only the row count
    of each partition is collected to compute the offsets.
    """
    sorted_df = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    sorted_df = materialize(
        sorted_df.withColumn("position", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("position", _ROW_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0
    )
    local_index = F.col("position") % (1 << _ROW_BITS)
    return sorted_df.withColumn(
        "position", number_array(list(offsets))[partition_id] + local_index
    )


def with_next_row(
    rows: DataFrame, per: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add the following row as the struct ``next``, dropping the last row of each group.

    The window is partitioned by fixed-size blocks of sorted rows instead of by group. Each block's
    first row is replicated to the previous block, so no pair is lost at a block boundary.
    """
    position = F.col("position")
    block = F.floor(position / BLOCK_ROWS)
    blocks = F.when(position % BLOCK_ROWS == 0, F.array(block, block - 1)).otherwise(
        F.array(block)
    )
    next_row = F.lead(F.struct(*rows.columns)).over(
        Window.partitionBy("block").orderBy(position)
    )
    pairs = (
        with_row_index(rows, [*per, *order])
        .withColumn("block", F.explode(blocks))
        .select(*rows.columns, next_row.alias("next"))
    )
    same_group = F.struct(*per) == F.struct(*(f"next.{key}" for key in per))
    return pairs.filter(F.col("next").isNotNull() & same_group)
