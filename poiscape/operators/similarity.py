"""Jaccard similarity between POIs.

There are far fewer distinct category sets than POIs, so results are computed per set wherever
possible and then joined back to the POIs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from poiscape.functions.categories import jaccard, jaccard_of_sizes
from poiscape.functions.columns import hash_columns
from poiscape.functions.geo import has_valid_coordinates
from poiscape.operators import overlaps
from poiscape.operators.frequent_subsets import get_resolved_pairs, iter_subset_levels
from poiscape.operators.overlaps import (
    is_narrow,
    join_on_shared_labels,
    explode_candidate_subsets,
    pair_value,
    sort_labels_by_frequency,
    shared_labels,
    explode_subsets,
)
from poiscape.operators.skew import (
    is_underpartitioned,
    lookup,
    repartition_if_small,
    tiled_join,
    top_k,
)
from poiscape.operators.spatial import radius_join
from poiscape.workspace import materialize

# Stops floating-point error from rounding a whole count, such as 0.1 * 30, up to the next integer.
_EPSILON = 1e-9


def filter_categorized(pois: DataFrame) -> DataFrame:
    """Return the POIs that have at least one label."""
    return pois.filter(F.size("categories") > 0)


def build_category_sets(pois: DataFrame) -> DataFrame:
    """Return each distinct non-empty set with its minimum POI id ``set_id`` and POI count ``n``.

    The result is materialized, since every operator on sets reads it several times.
    """
    sets = pois.groupBy("categories").agg(
        F.min("poi_id").alias("set_id"), F.count("*").alias("n")
    )
    sets = materialize(filter_categorized(sets))
    return (
        materialize(repartition_if_small(sets)) if is_underpartitioned(sets) else sets
    )


def spread_to_pois(pois: DataFrame, per_set: DataFrame) -> DataFrame:
    """Join the results in ``per_set`` back to the POIs on ``categories``."""
    return lookup(pois, per_set.drop("set_id", "n"), ["categories"])


def _similarity() -> Column:
    return jaccard(F.col("categories"), F.col("other_categories"))


def _is_ordered() -> Column:
    return F.col("src") < F.col("dst")


def _is_first_shared() -> Column:
    return F.get(shared_labels(), 0) == F.col("label")


def _prefix_labels(min_similarity: float) -> Column:
    """Explode a set's prefix into ``label`` rows for prefix filtering.

    Under any fixed label order, sets that meet the threshold have overlapping prefixes.
    """
    size = F.size("categories")
    min_overlap = F.ceil(size * min_similarity - _EPSILON).cast("int")
    return F.explode(F.slice("categories", 1, size - min_overlap + 1)).alias("label")


def _build_join_sides(df: DataFrame, id_column: str) -> tuple[DataFrame, DataFrame]:
    return (
        df.withColumnsRenamed({id_column: "src", "n": "n_src"}),
        df.withColumnsRenamed(
            {id_column: "dst", "n": "n_dst", "categories": "other_categories"}
        ),
    )


def _check_threshold(min_similarity: float) -> None:
    if not 0 < min_similarity <= 1:
        raise ValueError(f"min_similarity must be in (0, 1], not {min_similarity}")


def compute_jaccard_pairs(sets: DataFrame) -> DataFrame:
    """Compute ``similarity`` for every pair of sets that share a label. Omitted pairs score 0."""
    pairs = join_on_shared_labels(
        *_build_join_sides(sets, "set_id"), where=_is_ordered()
    )
    return pairs.select(
        "src", "dst", pair_value().alias("similarity"), "n_src", "n_dst"
    )


def find_similar_sets(sets: DataFrame, min_similarity: float) -> DataFrame:
    """Find pairs of sets with at least ``min_similarity``, at a cost roughly linear in the output.

    The two set sizes and the threshold determine a pair's minimum overlap. Narrow sets are joined
    on both sizes and on subsets of exactly that many labels, so there are no false positives.
    """
    _check_threshold(min_similarity)
    min_overlap = F.ceil(
        (F.col("size") + F.col("other_size")) * (min_similarity / (1 + min_similarity))
        - _EPSILON
    )

    def build_signatures(
        df: DataFrame, set_col: str, size_col: str, other_size_col: str
    ) -> DataFrame:
        return (
            explode_subsets(df, set_col)
            .withColumn(size_col, F.size(set_col))
            .withColumn(
                other_size_col,
                F.explode(F.sequence(F.lit(1), F.lit(overlaps.NARROW_LABELS))),
            )
            .filter(
                (F.size("subset") == F.greatest(min_overlap, F.lit(1)))
                & (min_overlap <= F.col(other_size_col))
            )
        )

    left, right = _build_join_sides(sets, "set_id")
    narrow = tiled_join(
        build_signatures(
            left, "categories", size_col="size", other_size_col="other_size"
        ),
        build_signatures(
            right, "other_categories", size_col="other_size", other_size_col="size"
        ),
        ["subset", "size", "other_size"],
    ).filter(
        _is_ordered()
        & (F.slice(shared_labels(), 1, F.size("subset")) == F.col("subset"))
    )
    wide = _find_wide_candidates(sets, min_similarity).filter(
        _similarity() >= min_similarity
    )
    columns = ["src", "dst", _similarity().alias("similarity")]
    return narrow.select(*columns).union(wide.select(*columns))


def _find_wide_candidates(sets: DataFrame, min_similarity: float) -> DataFrame:
    """Find candidate pairs with at least one wide set, using size and prefix filtering.

    Labels are sorted rarest first, so very frequent labels appear in few prefixes.
    """
    near_wide = sets.filter(
        F.size("categories") > overlaps.NARROW_LABELS * min_similarity
    )
    ranked = materialize(
        sort_labels_by_frequency(
            near_wide.select("set_id", "categories"), among=near_wide
        )
    )
    # Sizes close enough to meet the threshold fall in the same band or in adjacent bands.
    band = F.floor(F.log(1 / min_similarity + 0.01, F.size("categories"))).alias("band")
    left, right = _build_join_sides(
        ranked.select("*", band, _prefix_labels(min_similarity)), "set_id"
    )
    right = right.withColumn(
        "band", F.explode(F.sequence(F.col("band") - 1, F.col("band") + 1))
    )
    left_flags = F.when(is_narrow("other_categories"), F.lit([False])).otherwise(
        F.lit([False, True])
    )
    return tiled_join(
        left.withColumn("left_is_narrow", is_narrow()),
        right.withColumn("left_is_narrow", F.explode(left_flags)),
        ["label", "band", "left_is_narrow"],
    ).filter(_is_ordered() & _is_first_shared())


def find_most_similar(pois: DataFrame, k: int) -> DataFrame:
    """Find each POI's top ``k`` neighbours with positive similarity. Ties go to the smallest id."""
    pois = pois.select("poi_id", "categories")
    # Keep one extra candidate per set, since a POI matches itself.
    length = k + 1
    candidates = (
        _build_candidate_lists(
            materialize(
                filter_categorized(_collect_smallest_ids(pois, ["categories"], length))
            ),
            length,
        )
        .select("categories", "similarity", F.explode("ids").alias("other_id"))
        .groupBy("categories", "other_id")
        .agg(F.max("similarity").alias("similarity"))
    )
    top_matches = (
        top_k(candidates, ["categories"], [F.desc("similarity"), "other_id"], length)
        .groupBy("categories")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("rank", "other_id", "similarity"))
            ).alias("best")
        )
    )
    own_rank = F.array_position(F.col("best.other_id"), F.col("poi_id"))
    rank = F.col("rank") - F.col("own_rank").between(1, F.col("rank")).cast("int")
    return (
        spread_to_pois(pois, top_matches)
        .withColumn("own_rank", own_rank)
        .select("poi_id", "own_rank", F.inline("best"))
        .select("poi_id", rank.alias("rank"), "other_id", "similarity")
        .filter((F.col("other_id") != F.col("poi_id")) & (F.col("rank") <= k))
    )


def _collect_smallest_ids(
    pois: DataFrame, per: Sequence[str], length: int
) -> DataFrame:
    smallest = top_k(pois, per, ["poi_id"], length)
    return smallest.groupBy(*per).agg(F.collect_list("poi_id").alias("ids"))


def _build_candidate_lists(sets: DataFrame, length: int) -> DataFrame:
    """Build lists of candidate ``ids`` for each set, with a lower bound on their ``similarity``.

    Among POIs whose sets have a given size and contain a given subset, only the smallest ids can
    qualify through that subset. Each of a set's top ``length`` POIs therefore appears in a list
    where its bound is exact.
    """
    is_full = F.size("ids") >= length
    subsets = explode_candidate_subsets(repartition_if_small(sets))
    postings = subsets.select(
        "subset",
        F.size("categories").alias("other_size"),
        F.explode("ids").alias("poi_id"),
    )
    lower_bound = jaccard_of_sizes(
        F.size("subset"), F.size("categories"), F.col("other_size")
    )
    inverted_index = _collect_smallest_ids(postings, ["subset", "other_size"], length)
    narrow = lookup(subsets.filter(~is_full).drop("ids"), inverted_index, ["subset"])
    candidates = reduce(
        DataFrame.union,
        [
            *_iter_wide_candidate_lists(sets.filter(~is_narrow()), length),
            sets.select("*", F.lit(1.0)),
        ],
        narrow.select("categories", "ids", lower_bound.alias("similarity")),
    )
    # Once a set has a full list, any list with a lower similarity can be pruned.
    cutoff = F.max(F.when(is_full, F.col("similarity")).otherwise(0.0))
    candidates = candidates.withColumn(
        "assured", cutoff.over(Window.partitionBy("categories"))
    )
    return candidates.filter(F.col("similarity") >= F.col("assured"))


def _iter_wide_candidate_lists(
    wide_sets: DataFrame, length: int
) -> Iterator[DataFrame]:
    """Yield candidates among wide sets: smallest ids per frequent subset, pairs for rare ones."""
    size = F.size("categories").alias("size")
    wide_sets = wide_sets.select(
        "categories", size, F.struct("ids", size).alias("owner")
    )
    query_sets = wide_sets.filter(F.size("owner.ids") < length).drop("size")
    overlap = F.col("order") + F.col("shared")
    lower_bound = jaccard_of_sizes(overlap, F.col("size"), F.col("other_size")).alias(
        "similarity"
    )
    for level in iter_subset_levels(wide_sets, root=hash_columns(F.lit("wide"))):
        frequent = level.filter(F.col("is_frequent") & (overlap > 0))
        postings = frequent.select(
            "node",
            F.col("size").alias("other_size"),
            F.explode("owner.ids").alias("poi_id"),
        )
        id_lists = lookup(
            frequent,
            _collect_smallest_ids(postings, ["node", "other_size"], length),
            ["node"],
        )

        other_cols = {"ids": F.col("other.ids"), "other_size": F.col("other.size")}
        pairs = (
            get_resolved_pairs(level)
            .withColumns(other_cols)
            .select("owner", "node", "ids", lower_bound)
        )
        top_pairs = top_k(
            pairs, ["owner", "node"], [F.desc("similarity"), F.array_min("ids")], length
        )
        candidates = id_lists.select("owner", "ids", lower_bound).union(
            top_pairs.drop("node", "rank")
        )
        yield candidates.join(query_sets, "owner").select(
            "categories", "ids", "similarity"
        )


def find_similar_nearby(
    pois: DataFrame, radius_m: float, min_similarity: float
) -> DataFrame:
    """Find pairs of POIs that are closer than ``radius_m`` and have at least ``min_similarity``.

    Matching sets must share a label in their prefixes (prefix filtering), so POIs are joined on
    both location and prefix label. Pairs are deduplicated by keeping only the first shared label.
    """
    _check_threshold(min_similarity)
    valid_pois = pois.filter(has_valid_coordinates())
    prefixes = valid_pois.select(
        "poi_id", "lat", "lon", "categories", _prefix_labels(min_similarity)
    )
    return (
        radius_join(*_build_join_sides(prefixes, "poi_id"), radius_m, on=["label"])
        .filter(_is_ordered() & _is_first_shared())
        .select("src", "dst", _similarity().alias("similarity"), "distance_m")
        .filter(F.col("similarity") >= min_similarity)
    )


def compute_distance_matrices(pois: DataFrame, per: Sequence[str]) -> DataFrame:
    """Compute each group's upper triangle of ``similarity`` and ``distance``, including zeros.

    The output is inherently quadratic in group size, so large groups are split into tiles. Two
    empty sets give null. Use :func:`compute_jaccard_pairs` if a sparse result is enough.
    """
    if not per:
        raise ValueError(
            "name the columns of a group; one matrix of all POIs does not scale"
        )
    pois = materialize(pois.select(*per, "poi_id", "categories"))
    return (
        tiled_join(*_build_join_sides(pois, "poi_id"), per)
        .filter(_is_ordered())
        .select(*per, "src", "dst", _similarity().alias("similarity"))
        .withColumn("distance", 1 - F.col("similarity"))
    )
