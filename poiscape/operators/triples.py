"""Filter, merge and validate RDF graphs, and extract subgraphs."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from poiscape.functions.literals import (
    equals_ignoring_case,
    parse_id,
    anchor_pattern,
    shortest_decimal,
)
from poiscape.functions.ntriples import (
    TRIPLE_FIELDS,
    is_side_file,
    classify_line,
    object_iri,
)
from poiscape.operators.skew import lookup
from poiscape.vocabulary import DEFAULT_VOCABULARY, Vocabulary
from poiscape.workspace import materialize

# Sketches are exact up to 2**14 distinct values, with a standard error of 0.8% above that.
_SKETCH_BITS = 14
_SKETCH_MERGE_BUCKETS = 512


def filter_triples(
    triples: DataFrame,
    *,
    predicate_ignoring_case: str | None = None,
    predicate_contains: str | None = None,
    predicate_in: Sequence[str] | None = None,
    subject_contains: str | None = None,
    subject_lacks: Sequence[str] = (),
) -> DataFrame:
    """Return the triples that match all the given conditions."""
    subject = F.col("subject")
    predicate = F.col("predicate")
    if predicate_ignoring_case is not None:
        triples = triples.filter(
            equals_ignoring_case(predicate, predicate_ignoring_case)
        )
    if predicate_contains is not None:
        triples = triples.filter(predicate.contains(predicate_contains))
    if predicate_in is not None:
        triples = triples.filter(predicate.isin(list(predicate_in)))
    if subject_contains is not None:
        triples = triples.filter(subject.contains(subject_contains))
    for substring in subject_lacks:
        triples = triples.filter(~subject.contains(substring))
    return triples


def filter_review_triples(
    reviews: DataFrame, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Return the review triples to merge: exact matches on the category or rating predicate."""
    return filter_triples(
        reviews, predicate_in=[vocabulary.review_category, vocabulary.rating]
    )


def merge_reviews(
    pois: DataFrame, reviews: DataFrame, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Union the POI graph with review categories and ratings. Both must use the same POI ids."""
    return pois.unionByName(filter_review_triples(reviews, vocabulary))


def drop_datatypes(triples: DataFrame) -> DataFrame:
    """Convert typed literals to plain literals, preserving language tags."""
    return triples.withColumn("datatype", F.lit(None).cast("string"))


def deduplicate_triples(triples: DataFrame, *aggregates: Column) -> DataFrame:
    """Deduplicate triples, adding a ``copies`` count and any extra aggregates per triple."""
    return triples.groupBy(*TRIPLE_FIELDS).agg(
        F.count("*").alias("copies"), *aggregates
    )


def profile_predicates(triples: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Count triples and estimate distinct subjects and object strings for each predicate.

    Only sketches are shuffled. A theta sketch depends only on the set of values, so duplicates,
    row order and input partitioning do not affect the estimates.
    """
    fields = ("subject", "object")
    # Merge in two stages so no single task reads every partial sketch of a frequent predicate.
    partial_sketches = (
        triples.withColumn("share", F.spark_partition_id() % _SKETCH_MERGE_BUCKETS)
        .groupBy(*per, "predicate", "share")
        .agg(
            F.count("*").alias("n_triples"),
            *(
                F.theta_sketch_agg(F.xxhash64(field), _SKETCH_BITS).alias(field)
                for field in fields
            ),
        )
    )
    estimates = [
        F.theta_sketch_estimate(F.theta_union_agg(field, _SKETCH_BITS)).alias(
            f"approx_{field}s"
        )
        for field in fields
    ]
    return partial_sketches.groupBy(*per, "predicate").agg(
        F.sum("n_triples").alias("n_triples"), *estimates
    )


def validate_files(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validate the syntax of ``source``, ``file_name``, ``line_id`` and ``line`` rows in one scan.

    Returns a report with one row per file, and the malformed lines of the rejected files.
    """
    file_keys = ["source", "file_name"]
    kind = F.col("kind")
    is_ignored = is_side_file(F.col("file_name"))
    is_malformed = kind == "malformed"
    error_columns = [
        F.when(is_malformed, F.col(name)).alias(name) for name in ("line_id", "line")
    ]
    line_counts = materialize(
        lines.withColumn("kind", classify_line(F.col("line")))
        .groupBy(*file_keys, kind, *error_columns)
        .count()
    )

    def count_lines(line_kind: str) -> Column:
        return F.sum(F.when(kind == line_kind, F.col("count")).otherwise(0)).alias(
            f"n_{line_kind}"
        )

    report = line_counts.groupBy(*file_keys).agg(
        F.sum("count").alias("n_lines"),
        count_lines("well_formed"),
        count_lines("empty"),
        count_lines("malformed"),
        F.min("line_id").alias("first_bad_line_id"),
        F.when(is_ignored, "ignored")
        .when(F.bool_or(is_malformed), "rejected")
        .otherwise("accepted")
        .alias("status"),
    )
    return report, line_counts.filter(is_malformed & ~is_ignored).select(
        *file_keys, "line_id", "line"
    )


def parse_requested_ids(requests: DataFrame, column: str) -> DataFrame:
    """Parse a manually maintained list into ``poi_id`` rows, dropping invalid entries."""
    return requests.select(parse_id(F.col(column)).alias("poi_id")).dropna()


def extract_poi_subgraph(
    triples: DataFrame, ids: DataFrame, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Return the triples about the POIs in ``ids.poi_id`` and their parts, keeping duplicates."""
    parts_pattern = "|".join(map(re.escape, vocabulary.poi_parts))
    subject_pattern = anchor_pattern(
        f"{re.escape(vocabulary.poi_prefix)}([0-9]+)(?:{parts_pattern})?"
    )
    poi_triples = triples.filter(
        F.col("subject").startswith(vocabulary.poi_prefix)
    ).withColumn("owner", F.regexp_extract("subject", subject_pattern, 1))
    requested_ids = ids.select(F.col("poi_id").cast("string").alias("owner")).distinct()
    return lookup(poi_triples, requested_ids, ["owner"], "left_semi").drop("owner")


def extract_linked_term_triples(
    triples: DataFrame, subgraph: DataFrame, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Return the distinct triples about the category terms that ``subgraph`` links to."""
    links = subgraph.filter(F.col("predicate") == vocabulary.category)
    terms = links.select(object_iri().alias("subject")).distinct()
    return lookup(triples, terms, ["subject"], "left_semi").distinct()


def extract_subgraph(
    triples: DataFrame, ids: DataFrame, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Extract a self-contained subgraph for the given POIs. ``section`` is ``poi`` or ``term``."""
    pois = materialize(extract_poi_subgraph(triples, ids, vocabulary))
    terms = materialize(extract_linked_term_triples(triples, pois, vocabulary))
    return pois.select(F.lit("poi").alias("section"), *TRIPLE_FIELDS).unionByName(
        terms.withColumn("section", F.lit("term"))
    )


def clusters_to_triples(
    members: DataFrame, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Emit a category triple per member, plus a ``(lat,lon)`` triple if it has coordinates.

    The output includes ``cluster_id`` in addition to the six triple fields.
    """
    lat, lon = (shortest_decimal(F.col(name)) for name in ("lat", "lon"))
    poi_id = F.col("poi_id").cast("string")
    objects_by_predicate = F.create_map(
        F.lit(vocabulary.cluster_categories),
        F.array_join("categories", ","),
        F.lit(vocabulary.cluster_coordinate),
        F.concat(F.lit("("), lat, F.lit(","), lon, F.lit(")")),
    )
    return members.select(
        F.concat(F.lit(vocabulary.cluster_poi_prefix), poi_id).alias("subject"),
        F.explode(objects_by_predicate).alias("predicate", "object"),
        F.lit("literal").alias("object_kind"),
        F.lit(None).cast("string").alias("datatype"),
        F.lit(None).cast("string").alias("lang"),
        "cluster_id",
    ).filter(F.col("object").isNotNull())
