"""Build POI tables from RDF graphs.

A POI row has ``poi_id``, ``lon``, ``lat``, a ``categories`` set and a ``rating``. The graph is
parsed once by :func:`extract_poi_facts` into narrow typed rows, from which the other tables derive.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from poiscape.functions.categories import category_set, collect_labels, collect_union
from poiscape.functions.columns import evaluate_once
from poiscape.functions.geo import has_valid_coordinates
from poiscape.functions.literals import (
    equals_ignoring_case,
    parse_id,
    parse_number,
    parse_point,
)
from poiscape.functions.ntriples import literal_text, object_iri
from poiscape.operators.skew import lookup
from poiscape.vocabulary import DEFAULT_VOCABULARY, Vocabulary
from poiscape.workspace import materialize

POI_COLUMNS = ("poi_id", "lon", "lat", "categories", "rating")
UNRATED = 0.0

PROVIDER_KINDS = ("link", "location", "term_label")
REVIEW_KINDS = ("review_category", "rating")
KINDS = (*PROVIDER_KINDS, *REVIEW_KINDS)


def _predicate_conditions(vocabulary: Vocabulary) -> dict[str, Column]:
    predicate = F.col("predicate")
    return {
        "link": equals_ignoring_case(predicate, vocabulary.category),
        "location": equals_ignoring_case(predicate, vocabulary.geometry),
        "term_label": equals_ignoring_case(predicate, vocabulary.term_label),
        "review_category": equals_ignoring_case(predicate, vocabulary.review_category),
        "rating": predicate.contains(vocabulary.rating),
    }


def _parse_triple_values(triples: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return one row per triple with its predicate ``kind`` and any values that can be parsed."""
    conditions = _predicate_conditions(vocabulary)
    kind = F.col("kind")
    subject = F.col("subject")
    text = literal_text()
    poi_prefix = vocabulary.poi_prefix
    term_prefix = vocabulary.term_prefix
    kind_expr = F.coalesce(
        *(F.when(condition, name) for name, condition in conditions.items())
    )
    parsed_values = evaluate_once(
        F.when(
            kind == "location",
            parse_id(subject, poi_prefix, vocabulary.poi_geometry_suffix),
        )
        .when(kind != "term_label", parse_id(subject, poi_prefix))
        .alias("poi_id"),
        F.when(kind == "link", parse_id(object_iri(), term_prefix))
        .when(kind == "term_label", parse_id(subject, term_prefix))
        .alias("term_id"),
        F.when(kind == "location", parse_point(text)).alias("point"),
        F.when(kind == "term_label", text).alias("label"),
        F.when(kind == "review_category", text).alias("review_category"),
        F.when(kind == "rating", parse_number(text)).alias("rating"),
    )
    return triples.select("*", evaluate_once(kind_expr.alias("kind"))).select(
        kind, parsed_values
    )


def extract_poi_facts(
    triples: DataFrame,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
    kinds: Sequence[str] = KINDS,
) -> DataFrame:
    """Parse the triples that describe POIs and their category terms into typed columns.

    Each row links a ``poi_id`` to a ``point``, ``term_id``, ``review_category`` or ``rating``, or a
    ``term_id`` to a ``label``, as indicated by ``kind``. Unparseable IDs and values become null.
    Restrict ``kinds`` to skip parsing the others. Materialize the result when building more than
    one table from it.
    """
    conditions = _predicate_conditions(vocabulary)
    return _parse_triple_values(
        triples.filter(reduce(or_, (conditions[kind] for kind in kinds))), vocabulary
    )


def _select_facts(
    facts: DataFrame, kind: str, key_column: str, value_column: str
) -> DataFrame:
    has_key_and_value = F.col(key_column).isNotNull() & F.col(value_column).isNotNull()
    return facts.filter((F.col("kind") == kind) & has_key_and_value).select(
        key_column, value_column
    )


def get_poi_coordinates(facts: DataFrame) -> DataFrame:
    """Return one position per POI, choosing the smallest ``lon``, then ``lat``, if it has several."""
    locations = _select_facts(facts, "location", "poi_id", "point")
    deduplicated = locations.groupBy("poi_id").agg(F.min("point").alias("point"))
    return deduplicated.select("poi_id", "point.lon", "point.lat")


def get_category_links(facts: DataFrame) -> DataFrame:
    """Return ``poi_id`` and ``term_id`` for each category triple, keeping duplicates."""
    return _select_facts(facts, "link", "poi_id", "term_id")


def get_term_labels(facts: DataFrame) -> DataFrame:
    """Collect the ``labels`` of each ``term_id`` that has at least one."""
    labels = _select_facts(facts, "term_label", "term_id", "label")
    return labels.groupBy("term_id").agg(collect_labels(F.col("label")).alias("labels"))


def get_poi_term_ids(facts: DataFrame) -> DataFrame:
    """Return the sorted ``term_ids`` of each POI that has a position and a category."""
    poi_facts = facts.filter(
        F.col("kind").isin("location", "link") & F.col("poi_id").isNotNull()
    )
    pois = poi_facts.groupBy("poi_id").agg(
        F.sort_array(F.collect_set("term_id")).alias("term_ids"),
        F.count("point").alias("n_points"),
    )
    return pois.filter((F.col("n_points") > 0) & (F.size("term_ids") > 0)).drop(
        "n_points"
    )


def get_poi_categories(facts: DataFrame) -> DataFrame:
    """Return each POI's ``categories`` as the union of its terms' labels."""
    labelled_links = lookup(
        get_category_links(facts), get_term_labels(facts), ["term_id"]
    )
    return labelled_links.groupBy("poi_id").agg(
        collect_union(F.col("labels")).alias("categories")
    )


def build_pois(facts: DataFrame) -> DataFrame:
    """Build the POIs that have a position and a labelled category, with rating ``UNRATED``."""
    pois = get_poi_coordinates(facts).join(get_poi_categories(facts), "poi_id")
    return pois.withColumn("rating", F.lit(UNRATED))


def aggregate_reviews(facts: DataFrame) -> DataFrame:
    """Aggregate each POI's review ``categories`` and highest ``rating``, even if one is missing."""
    reviews = facts.filter(
        F.col("kind").isin(*REVIEW_KINDS) & F.col("poi_id").isNotNull()
    )
    return reviews.groupBy("poi_id").agg(
        collect_labels(F.col("review_category")).alias("categories"),
        F.max("rating").alias("rating"),
    )


def _is_complete(categories_column: str, rating_column: str) -> Column:
    return (F.size(categories_column) > 0) & F.col(rating_column).isNotNull()


def get_complete_reviews(facts: DataFrame) -> DataFrame:
    """Return the review ``categories`` and highest ``rating`` of each POI that has both."""
    return aggregate_reviews(facts).filter(_is_complete("categories", "rating"))


def apply_review(pois: DataFrame) -> DataFrame:
    """Merge the categories and overwrite the rating from the ``review`` struct, if complete."""
    is_reviewed = _is_complete("review.categories", "review.rating")
    merged_categories = F.sort_array(F.array_union("categories", "review.categories"))
    return pois.withColumns(
        {
            "categories": F.when(is_reviewed, merged_categories).otherwise(
                F.col("categories")
            ),
            "rating": F.when(is_reviewed, F.col("review.rating")).otherwise(
                F.col("rating")
            ),
            "reviewed": is_reviewed,
        }
    )


def enrich_pois(
    pois: DataFrame, reviews: DataFrame, keep_unreviewed: bool = False
) -> DataFrame:
    """Enrich POIs with review categories and ratings, flagging enriched rows as ``reviewed``."""
    reviews = reviews.select("poi_id", F.struct("categories", "rating").alias("review"))
    joined = pois.join(reviews, "poi_id", "left" if keep_unreviewed else "inner")
    return apply_review(joined).drop("review")


def build_reviewed_pois(facts: DataFrame) -> DataFrame:
    """Build the clustering input: reviewed POIs, or all POIs if there are no complete reviews."""
    reviews = materialize(get_complete_reviews(facts))
    return enrich_pois(build_pois(facts), reviews, reviews.isEmpty()).select(
        *POI_COLUMNS
    )


def audit_pois(facts: DataFrame) -> DataFrame:
    """Count each POI's distinct facts by kind and report its first failed completeness check."""
    value_columns = ["point", "term_id", "review_category", "rating"]
    poi_facts = facts.filter(F.col("poi_id").isNotNull()).select(
        "poi_id", *value_columns
    )
    labelled_terms = get_term_labels(facts).select(
        "term_id", F.lit(True).alias("is_labelled")
    )
    distinct_facts = poi_facts.dropna(how="all", subset=value_columns).distinct()
    counts = (
        lookup(distinct_facts, labelled_terms, ["term_id"], "left")
        .groupBy("poi_id")
        .agg(
            F.count("point").alias("n_points"),
            F.count("term_id").alias("n_terms"),
            F.count("is_labelled").alias("n_labelled_terms"),
            F.count("review_category").alias("n_review_categories"),
            F.count("rating").alias("n_ratings"),
        )
    )
    outcome = (
        F.when(F.col("n_points") == 0, "no_location")
        .when(F.col("n_labelled_terms") == 0, "no_category")
        .when(F.least("n_review_categories", "n_ratings") == 0, "no_review")
        .otherwise("complete")
    )
    return counts.withColumn("outcome", outcome)


def compute_dataset_counts(
    triples: DataFrame, vocabulary: Vocabulary = DEFAULT_VOCABULARY
) -> DataFrame:
    """Return one row counting a merged graph's triples, review triples, reviews and POIs."""
    facts = _parse_triple_values(triples, vocabulary)
    fact_counts = materialize(facts.groupBy(facts.columns).count())
    kind = F.col("kind")
    combined_counts = (
        fact_counts.select(F.lit("triples").alias("table"), kind, "count")
        .union(
            get_complete_reviews(fact_counts).select(
                F.lit("reviews"), F.lit(None), F.lit(1)
            )
        )
        .union(
            build_reviewed_pois(fact_counts).select(
                F.lit("pois"), F.lit(None), F.lit(1)
            )
        )
    )

    def sum_counts_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))

    return combined_counts.agg(
        sum_counts_where(F.col("table") == "triples").alias("n_triples"),
        sum_counts_where(kind == "review_category").alias("n_review_categories"),
        sum_counts_where(kind == "rating").alias("n_ratings"),
        sum_counts_where(F.col("table") == "reviews").alias("n_reviewed_pois"),
        sum_counts_where(F.col("table") == "pois").alias("n_pois"),
    )


def clean_venues(venues: DataFrame) -> DataFrame:
    """Convert a raw venue catalogue to POI rows, nulling out invalid coordinates and ratings."""
    return venues.select(
        "poi_id",
        F.when(has_valid_coordinates(), F.col("lon")).alias("lon"),
        F.when(has_valid_coordinates(), F.col("lat")).alias("lat"),
        category_set(F.col("categories")).alias("categories"),
        F.when(F.abs("rating") < math.inf, F.col("rating")).alias("rating"),
    )
