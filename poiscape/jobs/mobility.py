"""Site selection jobs: stay point detection, competitor analysis and neighbourhood reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poiscape.jobs.graphs import read_dump
from poiscape.operators.facts import MAP_FACTS, VISIT_FACTS
from poiscape.operators.neighbourhoods import (
    METRIC_COLUMNS,
    RADIUS_M,
    AmenityIndex,
    count_map_pois,
    build_site_report,
)
from poiscape.operators.pois import POI_COLUMNS
from poiscape.operators.sites import HALF_WIDTH, MAX_COMPETITOR_RATING, evaluate_sites
from poiscape.operators.stay_points import (
    support_sort_order,
    consecutive_stay_points,
    stay_points,
)
from poiscape.operators.visit_pairs import MAX_STEP_M
from poiscape.operators.visits import (
    MIN_DWELL_MINUTES,
    filter_long_visits,
    visits_from_triples,
)
from poiscape.sources.cluster_json import read_entries
from poiscape.sources.tables import SITE_TARGETS_SCHEMA
from poiscape.vocabulary import DEFAULT_VOCABULARY, Vocabulary
from poiscape.workspace import materialize, run_concurrently


def detect_stay_points(
    spark: SparkSession,
    visits_path: str,
    *,
    min_minutes: float = MIN_DWELL_MINUTES,
    max_metres: float = MAX_STEP_M,
    consecutive: bool = False,
    strict: bool = False,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Detect stay points in a visit dump, ordered by descending support.

    Each long visit is paired with every later long visit by the same user, or only with the next
    one if ``consecutive`` is set.
    """
    triples = read_dump(spark, visits_path, VISIT_FACTS, strict, vocabulary)
    visits = filter_long_visits(visits_from_triples(triples, vocabulary), min_minutes)
    detect_fn = consecutive_stay_points if consecutive else stay_points
    return detect_fn(
        visits.withColumnRenamed("subject", "visit_id"), max_metres
    ).orderBy(*support_sort_order())


def recommend_sites(
    spark: SparkSession,
    visits_path: str,
    clusters_path: str,
    *,
    category: str,
    min_minutes: float = MIN_DWELL_MINUTES,
    max_metres: float = MAX_STEP_M,
    max_rival_rating: float = MAX_COMPETITOR_RATING,
    half_width: float = HALF_WIDTH,
    regex: bool = False,
    strict: bool = False,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Evaluate each stay point as a business site based on the ratings of nearby competitors.

    ``clusters_path`` contains cluster documents (unreadable ones are skipped) or exports from the
    clustering job. A POI is a competitor if one of its labels contains ``category``, which is
    treated as a regular expression if ``regex`` is set.
    """
    triples = read_dump(spark, visits_path, VISIT_FACTS, strict, vocabulary)
    visits = filter_long_visits(visits_from_triples(triples, vocabulary), min_minutes)
    points, members = run_concurrently(
        spark,
        lambda: materialize(stay_points(visits, max_metres)),
        lambda: materialize(_read_cluster_members(spark, clusters_path)),
    )
    if regex:
        matching_labels = F.filter("categories", lambda label: label.rlike(category))
        members = members.withColumn("categories", matching_labels)
    # In regex mode the labels are already filtered, and the empty string matches all of them.
    sites = points.withColumn("category", F.lit("" if regex else category))
    evaluations = evaluate_sites(sites, members, max_rival_rating, half_width)
    return evaluations.drop("lat", "lon", "category")


def _read_cluster_members(spark: SparkSession, path: str) -> DataFrame:
    """Read the POIs of all stored clusters, with a ``cluster_id`` that is unique across files."""
    cluster_id = F.struct("document", "cluster_pos").alias("cluster_id")
    return read_entries(spark, path).select(cluster_id, *POI_COLUMNS)


def neighbourhood_report(
    spark: SparkSession,
    map_path: str,
    *,
    lon: float,
    lat: float,
    amenity: str,
    radius_m: float = RADIUS_M,
    strict: bool = False,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Report density, diversity and competition around a single candidate site."""
    map_pois = count_map_pois(
        read_dump(spark, map_path, MAP_FACTS, strict, vocabulary), vocabulary
    )
    return build_site_report(map_pois, lat, lon, amenity, radius_m)


def target_reports(
    spark: SparkSession,
    map_path: str,
    targets_path: str,
    *,
    radius_m: float = RADIUS_M,
    strict: bool = False,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Report density, diversity and competition for a table of candidate sites.

    ``targets_path`` is a Parquet table with ``target_id``, ``lon``, ``lat`` and ``amenity``.
    """
    map_pois = count_map_pois(
        read_dump(spark, map_path, MAP_FACTS, strict, vocabulary), vocabulary
    )
    targets = spark.read.schema(SITE_TARGETS_SCHEMA).parquet(targets_path)
    return (
        AmenityIndex(map_pois, radius_m)
        .report(targets)
        .select("target_id", *METRIC_COLUMNS)
    )
