"""Mine frequent subsets of large sets, to aggregate over their overlaps without a full self-join.

A large set has too many subsets to enumerate, so subsets are extended one label at a time, and only
while they are frequent. A *node* is a subset of ``order`` labels. Its members are the sets that
contain it, each with its remaining candidate labels in ``rest``. A node covers every subset that
two members share and that has the node's labels as a prefix, in one of two ways:

* by aggregating over its members for its own subset, leaving longer subsets to its children;
* by joining its members pairwise, which resolves all those subsets at once.

Rare nodes are joined pairwise, and frequent nodes are aggregated. Labels are added in ascending
order of frequency, so a very common label never generates a pair. Labels common to all members need
no child node and are only counted in ``shared``.

Some members have *high overlap*: they intersect most other members, and their shared subsets
outnumber those members. Pairing them is cheaper than extending their subsets. They are flagged
``is_paired`` from then on, and propagate to child nodes only to be matched with unpaired members.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from poiscape.functions.categories import explode_labels_with_total
from poiscape.functions.columns import hash_columns
from poiscape.operators.skew import salted_lookup, tiled_join
from poiscape.workspace import as_table, discard

# A node is rare if at most this many of its members are not yet paired with each other.
RARE_SET_THRESHOLD = 8
# A level with at most this many members across all its nodes is joined pairwise directly.
FEW_MEMBERS = 256

_MEMBER_COLUMNS = ("owner", "size", "node", "order", "shared", "was_paired")


def iter_subset_levels(sets: DataFrame, root: Column) -> Iterator[DataFrame]:
    """Yield a materialized table of all node members for each ``order``, starting at 0.

    ``sets`` has ``owner``, ``size`` and ``categories`` columns. Only sets with the same ``root``
    are compared. Each row has the node's ``is_frequent`` flag and the member's ``is_paired`` and
    ``was_paired`` flags.
    """
    root_columns = {
        "node": root,
        "order": F.lit(0),
        "shared": F.lit(0),
        "was_paired": F.lit(False),
    }
    members = sets.withColumns(root_columns).select(
        *_MEMBER_COLUMNS, F.col("categories").alias("rest")
    )
    while (n_members := members.count()) > FEW_MEMBERS:
        yield (level := _classify_members(members))
        members = _children(level)
    if n_members:
        yield as_table(
            members.withColumns({"is_frequent": F.lit(False), "is_paired": F.lit(True)})
        )


def get_resolved_pairs(level: DataFrame) -> DataFrame:
    """Return each member with every ``other`` it is paired with in its node, including itself.

    ``shared`` counts their common labels, excluding the node's own. Disjoint pairs are dropped.
    """
    paired = level.filter(F.col("is_paired"))
    join_flags = F.when(F.col("was_paired"), F.lit([False])).otherwise(
        F.lit([False, True])
    )
    others = paired.select(
        *("node", F.col("owner").alias("other"), F.col("rest").alias("other_rest")),
        F.explode(join_flags).alias("was_paired"),
    )
    shared = F.col("shared") + F.size(F.array_intersect("rest", "other_rest"))
    pairs = tiled_join(paired, others, ["node", "was_paired"]).withColumn(
        "shared", shared
    )
    return pairs.filter(F.col("order") + F.col("shared") > 0)


def _classify_members(members: DataFrame) -> DataFrame:
    """Count the labels in each node, then flag the frequent nodes and the members to pair."""
    exploded = members.select(
        *_MEMBER_COLUMNS, explode_labels_with_total(F.col("rest")).alias("label")
    )
    exploded = exploded.withColumn("child", hash_columns("node", "label"))
    counts = exploded.groupBy("child").agg(
        F.count("*").alias("count"),
        F.count_if(~F.col("was_paired")).alias("n_open"),
        F.bit_xor(F.xxhash64("node", "owner")).alias("carriers"),
    )
    # "twins" counts the labels that occur in exactly the same members. The child node of one such
    # label counts the later ones as shared.
    counts = as_table(
        counts.withColumn("twins", F.count("*").over(Window.partitionBy("carriers")))
    )
    label_stats = F.when(
        F.col("label").isNotNull(), F.struct("count", "label", "n_open", "twins")
    )
    member_stats = (
        salted_lookup(exploded, counts, "child")
        .filter(F.col("n_open") > 0)
        .groupBy(*_MEMBER_COLUMNS)
        .agg(
            F.max("count").alias("n_members"),
            (F.max("n_open") > RARE_SET_THRESHOLD).alias("is_frequent"),
            F.sort_array(F.collect_list(label_stats)).alias("labels"),
        )
    )

    n_members = F.col("n_members")
    remaining_labels = F.filter("labels", lambda x: x["count"] < n_members)

    def sum_over_labels(metric: Callable[[Column], Column]) -> Column:
        terms = F.transform(remaining_labels, lambda x: metric(x) / x["twins"])
        return F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + F.zeroifnull(x))

    n_overlaps = sum_over_labels(lambda x: x["count"] - 1)
    log_subsets = sum_over_labels(
        lambda x: F.when(x["n_open"] > RARE_SET_THRESHOLD, F.log1p(x["twins"]))
    )
    has_high_overlap = (2 * n_overlaps >= n_members) & (log_subsets > F.log(n_members))
    updated_columns = {
        "shared": F.col("shared") + F.size("labels") - F.size(remaining_labels),
        "rest": remaining_labels["label"],
        "is_paired": F.col("was_paired") | ~F.col("is_frequent") | has_high_overlap,
    }
    level = as_table(
        member_stats.withColumns(updated_columns).drop("labels", "n_members")
    )
    discard(counts)
    return level


def _children(level: DataFrame) -> DataFrame:
    next_label = F.posexplode("rest").alias("place", "label")
    child_columns = {
        "node": hash_columns("node", "label"),
        "order": F.col("order") + 1,
        "was_paired": F.col("is_paired"),
        "rest": F.slice("rest", F.col("place") + 2, F.size("rest")),
    }
    members = level.filter(F.col("is_frequent")).select("*", next_label)
    return members.withColumns(child_columns).select(*_MEMBER_COLUMNS, "rest")
