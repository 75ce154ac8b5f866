"""Benchmark decontamination using size-partitioned MinHash containment search.

An item has leaked into a document that contains at least ``threshold`` of its distinct shingles.
Their Jaccard similarity can still be very low, and no single signature suits all item sizes. Items
are therefore partitioned by size (following Zhu et al. 2016), and each partition has its own:

* shingle width: an item shorter than a shingle becomes a single shingle of its own length;
* bottom-k MinHash signature length: k is one more than the number of shingles a leak may miss;
* document signatures: all hashes up to the maximum in the partition's item signatures, which is a
  small fraction for long items. Documents too short to contain a leak from the partition have none.

Every leak therefore has a hash in both signatures. Each candidate pair is then verified by
comparing shingles.

Words are lowercased runs of letters and digits, so matching ignores whitespace, case and
punctuation. Only native Spark expressions are used.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from poiscape.functions.columns import evaluate_once
from poiscape.llm.columns import (
    find_all,
    select_keyed_rows,
    row_key,
    shingles,
    sanitize_text,
)
from poiscape.operators.skew import skew_aware_join, lookup
from poiscape.workspace import as_table

# Broadcast row limit for tables of at most three numeric columns. Larger tables are shuffled.
BROADCAST_SHINGLES = 1_000_000
# Shingles in more items than this are common phrases, left out of signatures where possible.
COMMON_PHRASE_ITEM_THRESHOLD = 16
# Maximum size, in 64-bit words (8 MB), of the Bloom filter applied to hashes before a shuffle.
FILTER_WORDS = 1 << 20


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains at least 80% of a benchmark item's 5-word shingles."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return contamination_report(docs, items)


@dataclass(frozen=True)
class ContainmentConfig:
    """Leak detection settings. Items shorter than ``min_words`` are ignored as common phrases."""

    shingle_words: int = 5
    threshold: float = 0.8
    min_words: int = 1

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need a word, and the threshold must be in (0, 1]"
            )

    def needed(self, size: Column) -> Column:
        """Return how many of an item's ``size`` shingles must match to count as a leak."""
        return F.greatest(F.ceil(size * self.threshold - 1e-9), F.lit(1))


def find_leaks(
    docs: DataFrame, items: DataFrame, rule: ContainmentConfig = ContainmentConfig()
) -> DataFrame:
    """Return ``doc_id``, ``item_id`` and ``containment`` per leak of ``items`` (item_id, text).

    Duplicate rows in either table count once. An item shorter than a shingle matches wherever all
    its words appear consecutively. Items with null text or no words never match.
    """
    item_ids = items.select(_item_key(), "item_id").distinct()
    leaks = lookup(_find_verified_leaks(docs, items, rule), item_ids, ["item"])
    return leaks.select("key.doc_id", "item_id", "containment")


def contamination_report(
    docs: DataFrame, items: DataFrame, rule: ContainmentConfig = ContainmentConfig()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` leaked and maximum ``containment`` per row.

    Items with the same words count as one. Rows without a leak, including null and empty texts, get
    zeros. Duplicate rows and null ids are evaluated normally, other columns are ignored, and texts
    are never truncated. Empty ``docs`` produces no rows, and empty ``items`` produces no leaks.
    """
    leak_stats = (
        _find_verified_leaks(docs, items, rule)
        .groupBy("key")
        .agg(F.count("*").alias("n_items"), F.max("containment").alias("containment"))
    )
    doc_stats = docs.select(row_key().alias("key")).join(
        as_table(leak_stats), "key", "left"
    )
    return doc_stats.select(
        "key.doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        F.coalesce("containment", F.lit(0.0)).alias("containment"),
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rule: ContainmentConfig = ContainmentConfig()
) -> DataFrame:
    """Drop the rows that :func:`contamination_report` flags, preserving all columns."""
    contaminated_keys = as_table(
        _find_verified_leaks(docs, items, rule).select("key").distinct()
    )
    return (
        select_keyed_rows(docs)
        .join(contaminated_keys, "key", "left_anti")
        .select("row.*")
    )


def _find_verified_leaks(
    docs: DataFrame, items: DataFrame, rule: ContainmentConfig
) -> DataFrame:
    """Return verified (document ``key``, ``item``) pairs with their ``containment``."""
    docs = docs.select(row_key().alias("key"), "text")
    index = as_table(_build_shingle_index(items, rule))
    partition_stats = _collect_partition_stats(index, rule)
    can_broadcast = (
        sum(stats.n_shingles for stats in partition_stats) <= BROADCAST_SHINGLES
    )
    widths = sorted({stats.width for stats in partition_stats}) or [rule.shingle_words]

    def join_index(
        df: DataFrame, wanted: DataFrame, on: list[str], how: str
    ) -> DataFrame:
        """Join to a subset of the index. For a large index, prefilter and salt skewed hashes."""
        if can_broadcast:
            return df.join(F.broadcast(wanted), on, how)
        return skew_aware_join(
            as_table(df.filter(_might_contain_hash(wanted))), wanted, on, how
        )

    join_keys = ["partition", "hash"]
    signatures = index.filter(F.col("in_signature")).select(*join_keys, "item")
    matches = join_index(
        _build_document_signatures(docs, partition_stats, widths),
        signatures,
        join_keys,
        "inner",
    )
    candidates = as_table(matches.select("key", "item").distinct())

    candidate_docs = docs.join(candidates, "key", "left_semi").select(
        "key", evaluate_once(_words())
    )
    all_shingles = F.concat(
        *(F.array_distinct(shingles(F.col("words"), width)) for width in widths)
    )
    doc_shingles = candidate_docs.select(
        "key", F.explode(all_shingles).alias("shingle")
    )
    doc_shingles = doc_shingles.withColumn("hash", F.xxhash64("shingle"))
    doc_shingles = join_index(
        doc_shingles, index.select("hash"), ["hash"], "left_semi"
    ).drop("hash")
    item_shingles = skew_aware_join(
        candidates, index.select("item", "size", "shingle"), ["item"]
    )
    overlap = item_shingles.join(
        doc_shingles.distinct(), ["key", "shingle"], "left_semi"
    )
    overlap = overlap.groupBy("key", "item", "size").count()
    return overlap.filter(F.col("count") >= rule.needed(F.col("size"))).select(
        "key", "item", (F.col("count") / F.col("size")).alias("containment")
    )


def _words() -> Column:
    return find_all(F.lower(sanitize_text()), r"[\p{L}\p{M}\p{N}]+").alias("words")


def _item_key() -> Column:
    return F.xxhash64(_words()).alias("item")


def _build_shingle_index(items: DataFrame, rule: ContainmentConfig) -> DataFrame:
    """Build one row per distinct item and shingle, with ``partition`` and ``in_signature`` columns.

    There is one partition per shorter shingle width, then one per power-of-two size bucket. Common
    phrases rank last; otherwise questions with the same opening would all become candidates for
    every document that contains it.
    """
    tokenized = items.select(_item_key(), _words()).filter(
        F.size("words") >= rule.min_words
    )
    width = F.least(F.size("words"), F.lit(rule.shingle_words)).alias("width")
    distinct_shingles = F.array_distinct(
        shingles(F.col("words"), rule.shingle_words)
    ).alias("all")
    shingle_sets = tokenized.select("item", width, distinct_shingles).distinct()
    index = shingle_sets.select(
        "*", F.size("all").alias("size"), F.explode("all").alias("shingle")
    )
    index = index.drop("all").withColumn("hash", F.xxhash64("shingle"))
    hash_counts = index.groupBy("hash").agg(F.count("*").alias("stock_uses"))
    index = lookup(
        index,
        hash_counts.filter(F.col("stock_uses") > COMMON_PHRASE_ITEM_THRESHOLD),
        ["hash"],
        "left",
    )

    rank_window = Window.partitionBy("item").orderBy(
        F.asc_nulls_first("stock_uses"), "hash"
    )
    size_bucket = F.ceil(F.log2("size"))
    max_size = F.greatest(F.pow(2, size_bucket), "size")
    return index.withColumns(
        {
            "partition": (F.col("width") + size_bucket).cast("int"),
            "in_signature": F.row_number().over(rank_window)
            <= max_size - rule.needed(max_size) + 1,
        }
    )


def _collect_partition_stats(index: DataFrame, rule: ContainmentConfig) -> list[Row]:
    """Collect each partition's minimum required overlap, maximum signature hash and shingle count.

    There are at most a few dozen partitions.
    """
    partition_stats = index.groupBy("partition", "width").agg(
        F.min(rule.needed(F.col("size"))).alias("fewest"),
        F.max(F.when(F.col("in_signature"), F.col("hash"))).alias("last_hash"),
        F.count("*").alias("n_shingles"),
    )
    return partition_stats.collect()


def _build_document_signatures(
    docs: DataFrame, partition_stats: Sequence[Row], widths: Sequence[int]
) -> DataFrame:
    """Return one row per document ``key``, ``partition`` and signature ``hash``."""

    def hash_shingles(width: int) -> Column:
        hashes = F.transform(
            shingles(F.col("words"), width), lambda shingle: F.xxhash64(shingle)
        )
        return F.struct(
            F.lit(width).alias("width"), F.array_distinct(hashes).alias("hashes")
        )

    def match_partition(stats: Row) -> Column:
        is_eligible = (F.col("width") == stats.width) & (F.col("size") >= stats.fewest)
        return F.when(is_eligible & (F.col("hash") <= stats.last_hash), stats.partition)

    tokenized = docs.select("key", evaluate_once(_words()))
    hash_sets = tokenized.select("key", F.inline(F.array(*map(hash_shingles, widths))))
    hashes = hash_sets.select("key", "width", F.size("hashes").alias("size"), "hashes")
    hashes = hashes.withColumn("hash", F.explode("hashes"))
    partition_exprs = [*map(match_partition, partition_stats)] or [
        F.lit(None).cast("int")
    ]
    partition_id = F.stack(F.lit(len(partition_exprs)), *partition_exprs).alias(
        "partition"
    )
    return hashes.select("key", "hash", partition_id).filter(
        F.col("partition").isNotNull()
    )


def _might_contain_hash(wanted: DataFrame) -> Column:
    """Test ``hash`` against a single-hash Bloom filter of ``wanted``. May give false positives."""
    n_words = min(wanted.count() + 1, FILTER_WORDS)
    word_index = F.pmod(F.shiftright("hash", 6), n_words)
    bit_index = F.pmod("hash", F.lit(64)).cast("int")
    bit_masks = wanted.select(
        word_index, F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
    )
    padded_masks = (
        wanted.sparkSession.range(n_words).withColumn("bits", F.lit(0)).union(bit_masks)
    )
    bitset_words = padded_masks.groupBy("id").agg(F.bit_or("bits").alias("bits"))
    bitset = bitset_words.agg(
        F.sort_array(F.collect_list(F.struct("id", "bits")))["bits"]
    )
    return F.bit_get(F.get(bitset.scalar(), word_index.cast("int")), bit_index) == 1


# Brute-force reference implementation of benchmark_leaks in DuckDB SQL.
BENCHMARK_LEAKS_SQL = r"""
WITH docs AS (SELECT row_number() OVER () AS row_id, doc_id, text FROM documents),
spelled AS (
    SELECT DISTINCT row_id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS words
    FROM (SELECT row_id, text FROM docs UNION ALL SELECT NULL, text FROM benchmark)
),
sets AS (
    SELECT row_id, width, len(words) AS n_words, list_distinct(
        [array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]
    ) AS shingles
    FROM (SELECT *, unnest(range(1, 6)) AS width FROM spelled)
    WHERE width IN (SELECT least(len(words), 5) FROM spelled WHERE row_id ISNULL)
),
held AS (SELECT row_id, unnest(shingles) AS shingle FROM sets WHERE row_id NOTNULL),
items AS (
    SELECT item, len(shingles) AS size, unnest(shingles) AS shingle
    FROM (
        SELECT row_number() OVER () AS item, shingles
        FROM sets WHERE row_id ISNULL AND width = least(n_words, 5)
    )
),
leaks AS (
    SELECT row_id, count(*) / size AS containment
    FROM held JOIN items USING (shingle)
    GROUP BY row_id, item, size HAVING 5 * count(*) >= 4 * size
)
SELECT doc_id, count(containment) > 0 AS contaminated, count(containment) AS n_items,
       coalesce(max(containment), 0) AS containment
FROM docs LEFT JOIN leaks USING (row_id)
GROUP BY row_id, doc_id
"""
