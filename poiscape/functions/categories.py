"""Column expressions for category sets: sorted arrays of distinct, non-null labels."""

from __future__ import annotations

from typing import TypeVar

from pyspark.sql import Column
from pyspark.sql import functions as F

Count = TypeVar("Count", int, Column)


def empty_category_set() -> Column:
    """Return an empty category set."""
    return F.array().cast("array<string>")


def category_set(labels: Column) -> Column:
    """Deduplicate and sort an array of labels, dropping nulls. A null array becomes an empty set."""
    distinct_labels = F.array_except(labels, F.array(F.lit(None).cast("string")))
    return F.coalesce(F.sort_array(distinct_labels), empty_category_set())


def collect_labels(label: Column) -> Column:
    """Aggregate individual labels into a category set."""
    return F.sort_array(F.collect_set(label))


def collect_union(categories: Column) -> Column:
    """Aggregate category sets into their union."""
    return category_set(F.flatten(F.collect_set(categories)))


def explode_labels_with_total(categories: Column) -> Column:
    """Explode a category set into one row per label plus one null row.

    Grouping by the result gives per-label aggregates and a grand total under the null key,
    so proportions can be computed without a join.
    """
    return F.explode(F.concat(categories, F.array(F.lit(None).cast("string"))))


def format_category_set(categories: Column) -> Column:
    """Format a category set as the semicolon-delimited string used in exports and scores."""
    return F.array_join(categories, ";")


def jaccard_of_sizes(shared: Count, size: Count, other_size: Count) -> float | Column:
    """Compute Jaccard similarity from intersection and set sizes. The sets must not both be empty."""
    return shared / (size + other_size - shared)


def jaccard(categories: Column, other: Column) -> Column:
    """Return the Jaccard similarity of two category sets, or null if both are empty."""
    intersection_size = F.size(F.array_intersect(categories, other))
    return F.try_divide(
        intersection_size, F.size(categories) + F.size(other) - intersection_size
    )
