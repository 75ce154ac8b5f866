"""Building blocks for comparing category sets without an all-pairs comparison.

Most sets are *narrow*: they have few enough labels to enumerate all their subsets. Sets are joined
on shared subsets, so the cost scales with the number of sets rather than the number of pairs.
A *wide* set is expanded only to the subsets it can share with a narrow set. Overlaps between two
wide sets are handled by :mod:`poiscape.operators.frequent_subsets`.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import cache, partial, reduce
from math import comb
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from poiscape.functions.categories import jaccard_of_sizes
from poiscape.functions.columns import hash_columns, number_array, evaluate_once
from poiscape.operators.frequent_subsets import get_resolved_pairs, iter_subset_levels
from poiscape.operators.skew import BucketedRows, lookup, tiled_join
from poiscape.workspace import as_table, discard, run_concurrently

NARROW_LABELS = 8
# Wide sets up to this size look up subsets by label pair; larger sets look them up by single label.
PAIRED_LABELS = 32

# A function of (intersection size, size, other size) that accepts both integers and columns.
Kernel = Callable[[Any, Any, Any], Any]


def is_narrow(categories: str = "categories") -> Column:
    """Return whether a set is small enough to enumerate its subsets."""
    return F.size(categories) <= NARROW_LABELS


def _full_mask(categories: str) -> Column:
    return F.pow(F.lit(2), F.size(categories)).cast("int") - 1


def _apply_mask(categories: str) -> Column:
    return F.filter(categories, lambda _, i: F.bit_get("mask", i) == 1)


def explode_subsets(sets: DataFrame, categories: str = "categories") -> DataFrame:
    """Explode each narrow set into one row per non-empty ``subset`` of its labels."""
    return (
        sets.filter(is_narrow(categories) & (F.size(categories) > 0))
        .withColumn("mask", F.explode(F.sequence(F.lit(1), _full_mask(categories))))
        .select(*sets.columns, _apply_mask(categories).alias("subset"))
    )


def sort_labels_by_frequency(
    sets: DataFrame, among: DataFrame, on: Sequence[str] = ()
) -> DataFrame:
    """Sort each set's labels by ascending frequency in the matching ``on`` group of ``among``.

    Labels missing from that group are dropped. The columns other than ``categories`` must uniquely
    identify each set.
    """
    label = F.explode("categories").alias("label")
    label_counts = among.select(*on, label).groupBy(*on, "label").count()
    key_columns = sets.drop("categories").columns
    labels_with_counts = lookup(
        sets.select(*key_columns, label), label_counts, [*on, "label"]
    )
    sorted_labels = F.sort_array(F.collect_set(F.struct("count", "label")))["label"]
    return labels_with_counts.groupBy(*key_columns).agg(
        sorted_labels.alias("categories")
    )


def explode_candidate_subsets(sets: DataFrame, on: Sequence[str] = ()) -> DataFrame:
    """Explode each set into one row per ``subset`` it can share with a narrow set in its group.

    Uses prefix filtering: subsets of narrow sets are indexed by ``handle``, the one or two of their
    labels that are rarest among wide sets. This prevents a frequent label from joining every wide
    set to every subset that contains it.
    """
    narrow_subsets = explode_subsets(sets)
    wide_sets = sets.filter(~is_narrow())
    narrow_sets = sets.filter(is_narrow()).select(
        *on, "categories", F.col("categories").alias("whole")
    )
    ranked = explode_subsets(
        sort_labels_by_frequency(narrow_sets, wide_sets, on)
    ).filter(F.size("subset") > 1)
    prefixes = F.array(
        *(F.sort_array(F.slice("subset", 1, length)) for length in (1, 2))
    )
    prefix_index = (
        ranked.select(*on, "subset")
        .distinct()
        .withColumn("handle", F.explode(prefixes))
    )
    prefix_index = prefix_index.withColumn("subset", F.sort_array("subset"))

    wide_labels = wide_sets.select(
        "*", F.posexplode("categories").alias("place", "label")
    )
    size = F.size("categories")
    singleton = F.array("label")
    remaining_labels = F.slice("categories", F.col("place") + 2, size)
    label_pairs = F.transform(
        remaining_labels, lambda other_label: F.array("label", other_label)
    )
    probe_key = F.explode(
        F.when(size <= PAIRED_LABELS, label_pairs).otherwise(F.array(singleton))
    )
    candidates = lookup(
        wide_labels.withColumn("handle", probe_key), prefix_index, [*on, "handle"]
    )
    is_subset = F.forall("subset", lambda label: F.array_contains("categories", label))
    matched_subsets = candidates.filter(is_subset).select(narrow_subsets.columns)
    return narrow_subsets.union(wide_labels.select(*sets.columns, singleton)).union(
        matched_subsets
    )


def shared_labels() -> Column:
    """Return the intersection of a pair's category sets, in sorted order."""
    return F.array_intersect("categories", "other_categories")


def join_on_shared_labels(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str] = (),
    where: Column | None = None,
) -> DataFrame:
    """Join rows whose ``categories`` and ``other_categories`` overlap, adding ``n_shared``.

    A pair matches once per shared label. Only the match on the first label is kept, which
    deduplicates pairs without a shuffle. ``where`` is a cheap filter applied before that check.
    """
    pairs = tiled_join(
        _explode_labels(left, "categories", "rest"),
        _explode_labels(right, "other_categories", "other_rest"),
        [*on, "label"],
    )
    if where is not None:
        pairs = pairs.filter(where)
    bitmasks_overlap = F.col("rest").bitwiseAND(F.col("other_rest")) != 0
    shared = F.col("shared")
    return (
        pairs.select(
            "*",
            evaluate_once(F.when(bitmasks_overlap, shared_labels()).alias("shared")),
        )
        .filter(shared.isNull() | (shared[0] == F.col("label")))
        .withColumn("n_shared", F.coalesce(F.array_size(shared), F.lit(1)))
        .drop("label", "rest", "other_rest", "shared")
    )


def _explode_labels(sets: DataFrame, categories: str, rest: str) -> DataFrame:
    """Explode each set by ``label``, hashing its other labels into the 64-bit mask ``rest``.

    Most pairs share only one label, and disjoint bitmasks prove that without comparing strings.
    """

    def set_label_bit(bitmask: Column, label: Column) -> Column:
        bit = F.call_function(
            "shiftleft", F.lit(1).cast("long"), F.pmod(F.hash(label), 64)
        )
        return F.when(label == F.col("label"), bitmask).otherwise(
            bitmask.bitwiseOR(bit)
        )

    exploded = sets.withColumn("label", F.explode(categories))
    return exploded.withColumn(
        rest, F.aggregate(categories, F.lit(0).cast("long"), set_label_bit)
    )


def pair_value(kernel: Kernel = jaccard_of_sizes) -> Column:
    """Evaluate ``kernel`` (default: Jaccard similarity) on a :func:`join_on_shared_labels` row."""
    return F.lit(
        kernel(F.col("n_shared"), F.size("categories"), F.size("other_categories"))
    )


class OverlapSums:
    """Compute, for each set A, the exact sum of ``kernel(A, B) * weight(B)`` over all sets B.

    For fixed set sizes, a kernel that is 0 on disjoint sets expands into a Newton series with one
    term per common subset of A and B: the forward difference whose order is the subset's size.
    Weights are therefore aggregated per subset, and each set looks up the totals of its subsets.
    With a constant kernel this reduces to inclusion-exclusion.

    Sets are linked to aggregation targets. A target is either a subset or a single wide set that
    other sets are paired with. ``offers`` links contribute a set's weight to a target, and
    ``reads`` links fetch a target's total. Both link types are stored once, bucketed by their join
    key, so computing a sum shuffles weights and totals but never links.

    ``key`` identifies a set within its group, and ``on`` lists the grouping columns. ``own_share``
    is added to the kernel value between a set and itself.
    """

    def __init__(
        self,
        sets: DataFrame,
        key: str = "set_id",
        on: Sequence[str] = (),
        own_share: Column | None = None,
    ) -> None:
        self._key = [*on, key]
        sets = sets.withColumns(
            {"owner": F.struct(*self._key), "size": F.size("categories")}
        )
        subset_hash = hash_columns(F.lit("subset"), *on, "subset")
        links = [
            _links(
                explode_candidate_subsets(sets, on),
                subset_hash,
                F.size("subset"),
                apart=~is_narrow(),
            )
        ]

        wide_sets = sets.filter(~is_narrow())
        levels = list(
            iter_subset_levels(wide_sets, root=hash_columns(F.lit("wide"), *on))
        )
        order, shared = F.col("order"), F.col("shared")
        for level in levels:
            frequent_subsets = level.filter(F.col("is_frequent") & (order + shared > 0))
            links.append(
                _links(
                    frequent_subsets,
                    F.col("node"),
                    order,
                    shared,
                    apart=F.col("is_paired"),
                )
            )
            links.append(
                _links(
                    get_resolved_pairs(level),
                    hash_columns("other"),
                    order,
                    shared,
                    offers=False,
                )
            )
        links.append(_links(wide_sets, hash_columns("owner"), reads=False))
        if own_share is not None:
            links.append(
                _links(sets, hash_columns(F.lit("own"), "owner"), share=own_share)
            )

        link_table = as_table(reduce(DataFrame.union, links))
        offer_links = link_table.filter(F.col("offers")).select(
            *self._key, "target", "size", "apart"
        )
        offer_links = offer_links.withColumnsRenamed(
            {"size": "other_size", "apart": "other_apart"}
        )
        read_links = link_table.filter(F.col("reads")).drop("offers", "reads")
        self._offers, self._reads = run_concurrently(
            sets.sparkSession,
            lambda: BucketedRows(offer_links, *self._key),
            lambda: BucketedRows(read_links, "target", salt_by=F.struct(*self._key)),
        )
        discard(link_table, *levels)
        self.links = self._reads.rows
        self._factor = cache(
            partial(_factor, max_order=max(NARROW_LABELS, len(levels)))
        )

    def of(
        self,
        weighted_sets: DataFrame,
        kernel: Kernel,
        by: Sequence[str] = (),
        **weights: Column,
    ) -> DataFrame:
        """Return the keys of sets overlapping any of ``weighted_sets``, with one sum per weight.

        ``weighted_sets`` holds the keys of some of the indexed sets. Sums are computed separately
        for each value of its ``by`` columns.
        """
        return self.of_each(weighted_sets, {"": kernel}, by, **weights)

    def of_each(
        self,
        weighted_sets: DataFrame,
        kernels: Mapping[str, Kernel],
        by: Sequence[str] = (),
        **weights: Column,
    ) -> DataFrame:
        """Compute :meth:`of` for several kernels in one pass, prefixing sums with the kernel name."""
        totals = (
            self._offers.join(weighted_sets)
            .groupBy("target", "other_size", "other_apart", *by)
            .agg(*(F.sum(weight).alias(name) for name, weight in weights.items()))
        )
        factors = {
            f"{prefix}factor": self._factor(kernel)
            for prefix, kernel in kernels.items()
        }
        sums = [
            F.sum(F.col(f"{prefix}factor") * F.col(name)).alias(prefix + name)
            for prefix in kernels
            for name in weights
        ]
        joined = self._reads.join(totals).filter(
            ~(F.col("apart") & F.col("other_apart"))
        )
        return joined.withColumns(factors).groupBy(*self._key, *by).agg(*sums)


def _links(
    df: DataFrame,
    target: Column,
    order: Column | int = 0,
    shared: Column | int = 0,
    *,
    apart: Column | bool = False,
    share: Column | None = None,
    offers: bool = True,
    reads: bool = True,
) -> DataFrame:
    """Build links from each ``owner`` to ``target``.

    Two links both flagged ``apart`` are not matched on this target; their pair is counted elsewhere.
    """
    fields = {
        "order": order,
        "shared": shared,
        "apart": apart,
        "offers": offers,
        "reads": reads,
    }
    return df.select(
        *(
            "owner.*",
            "size",
            target.alias("target"),
            F.lit(share).cast("double").alias("share"),
        ),
        *(F.lit(value).alias(name) for name, value in fields.items()),
    )


def _factor(kernel: Kernel, max_order: int) -> Column:
    """Return the weight multiplier: the kernel's ``order``-th forward difference at ``shared``."""
    order, shared, size, other_size = map(
        F.col, ("order", "shared", "size", "other_size")
    )

    def compute_term(coefficient: Column, step: Column) -> Column:
        value = coefficient * kernel(shared + step, size, other_size)
        return F.when(shared + step > 0, value).otherwise(0.0)

    # Unrolling the terms into a single sum would generate a method too large for the JVM to compile.
    coefficients = (
        [(-1) ** (k + i) * comb(k, i) for i in range(k + 1)]
        for k in range(max_order + 1)
    )
    terms = F.transform(F.array(*map(number_array, coefficients))[order], compute_term)
    return F.coalesce("share", F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x))
