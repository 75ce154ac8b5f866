"""Queries for visit analysis and stay point detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from poiscape.jobs import mobility as jobs
from poiscape.operators import visits
from poiscape.operators import stay_points as stays
from poiscape.operators import visit_pairs as pairs
from poiscape.operators.skew import repartition_if_small
from poiscape.sources.ntriples import parse_dump
from poiscape.sources.tables import LINES_SCHEMA, VISITS_SCHEMA
from poiscape.sources.text_files import unpack_lines

TOP_STAY_POINTS = 100
SWEEP_MINUTES = (5, 15, 30)
SWEEP_RADII_M = (200, 500, 1_500)


def visits_from_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the complete visit records from the visit dump."""
    visit_lines = spark.read.schema(LINES_SCHEMA).parquet(
        f"{data_dir}/visit_lines.parquet"
    )
    return visits.visits_from_triples(parse_dump(repartition_if_small(visit_lines)))


def detect_stay_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stay points from the visit dump files, ordered by descending support."""
    visit_lines = spark.read.schema(LINES_SCHEMA).parquet(
        f"{data_dir}/visit_lines.parquet"
    )
    return jobs.detect_stay_points(spark, unpack_lines(visit_lines))


def long_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visits longer than five minutes, with a ``dwell_minutes`` column."""
    raw_visits = spark.read.schema(VISITS_SCHEMA).parquet(f"{data_dir}/visits.parquet")
    filtered_visits = visits.filter_long_visits(visits.clean_visits(raw_visits))
    return filtered_visits.withColumn("dwell_minutes", visits.dwell_seconds() / 60)


def approx_dwell_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate dwell time quantiles per region, to help choose a minimum dwell time."""
    raw_visits = spark.read.schema(VISITS_SCHEMA).parquet(f"{data_dir}/visits.parquet")
    return visits.compute_dwell_quantiles(visits.clean_visits(raw_visits))


def visit_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pairs of long visits for each user and route between nearby locations."""
    raw_visits = spark.read.schema(VISITS_SCHEMA).parquet(f"{data_dir}/visits.parquet")
    filtered_visits = visits.filter_long_visits(visits.clean_visits(raw_visits))
    return pairs.count_visit_pairs(filtered_visits)


def visit_pairs_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the visit pairs that each user contributes to stay point detection."""
    raw_visits = spark.read.schema(VISITS_SCHEMA).parquet(f"{data_dir}/visits.parquet")
    filtered_visits = visits.filter_long_visits(visits.clean_visits(raw_visits))
    return pairs.summarize_user_pairs(filtered_visits)


def consecutive_visit_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's pairs of consecutive long visits to nearby locations."""
    raw_visits = spark.read.schema(VISITS_SCHEMA).parquet(f"{data_dir}/visits.parquet")
    filtered_visits = visits.filter_long_visits(visits.clean_visits(raw_visits))
    return pairs.find_consecutive_pairs(filtered_visits)


def stay_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stay points from the visits table."""
    raw_visits = spark.read.schema(VISITS_SCHEMA).parquet(f"{data_dir}/visits.parquet")
    filtered_visits = visits.filter_long_visits(visits.clean_visits(raw_visits))
    return stays.stay_points(filtered_visits)


def stay_points_consecutive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect stay points using only consecutive visit pairs."""
    raw_visits = spark.read.schema(VISITS_SCHEMA).parquet(f"{data_dir}/visits.parquet")
    filtered_visits = visits.filter_long_visits(visits.clean_visits(raw_visits))
    return stays.consecutive_stay_points(filtered_visits)


def top_stay_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 stay points by support."""
    raw_visits = spark.read.schema(VISITS_SCHEMA).parquet(f"{data_dir}/visits.parquet")
    filtered_visits = visits.filter_long_visits(visits.clean_visits(raw_visits))
    return stays.get_top_stay_points(filtered_visits, TOP_STAY_POINTS)


def stay_point_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stay points for each combination of minimum dwell time and maximum distance."""
    raw_visits = spark.read.schema(VISITS_SCHEMA).parquet(f"{data_dir}/visits.parquet")
    filtered_visits = visits.filter_long_visits(visits.clean_visits(raw_visits))
    return stays.sweep_thresholds(filtered_visits, SWEEP_MINUTES, SWEEP_RADII_M)


def stay_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group locations linked by stay points into regions (connected components)."""
    raw_visits = spark.read.schema(VISITS_SCHEMA).parquet(f"{data_dir}/visits.parquet")
    filtered_visits = visits.filter_long_visits(visits.clean_visits(raw_visits))
    return stays.build_stay_regions(stays.stay_points(filtered_visits))
