"""Tests for predicate pushdown, column pruning and single evaluation of expensive expressions."""

import re

from pyspark.sql import functions as F

from poiscape.operators.clusters import attach_clusters
from poiscape.operators.pois import clean_venues
from poiscape.plans import mobility, pois, scores, sites
from tests.support import sql_settings


def get_physical_plan(df) -> str:
    with sql_settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": 10_000}):
        return df._jdf.queryExecution().sparkPlan().toString()


def get_scanned_columns(df) -> set[str]:
    schemas = re.findall(r"ReadSchema: struct<(.*)>", get_physical_plan(df))
    return set(re.findall(r"(\w+):", ",".join(schemas)))


def get_pushed_filters(df) -> str:
    return " ".join(
        re.findall(r"PushedFilters: \[(.*?)\], ReadSchema", get_physical_plan(df))
    )


def test_scores_prune_coordinate_and_rating_columns(spark, sample_dir):
    scanned_columns = get_scanned_columns(scores.cluster_purity(spark, sample_dir))
    assert scanned_columns == {"poi_id", "categories", "run_name", "cluster_id"}


def test_radius_search_scans_only_ids_and_coordinates(spark, sample_dir):
    scanned_columns = get_scanned_columns(sites.venues_within_radius(spark, sample_dir))
    assert scanned_columns == {"target_id", "poi_id", "lat", "lon"}


def test_visit_validity_and_run_name_filters_are_pushed_down(spark, sample_dir):
    assert "LessThanOrEqual(lat,90.0)" in get_pushed_filters(
        mobility.long_visits(spark, sample_dir)
    )
    assignments = spark.read.parquet(f"{sample_dir}/venue_clusters.parquet")
    venues = clean_venues(spark.read.parquet(f"{sample_dir}/venues.parquet"))
    members = attach_clusters(assignments.filter(F.col("run_name") == "sector"), venues)
    assert "EqualTo(run_name,sector)" in get_pushed_filters(members)


def test_full_parse_regex_runs_once_after_predicate_prefilter(spark, sample_dir):
    plan = get_physical_plan(pois.poi_coordinates(spark, sample_dir))
    _, upstream_plan = plan.split("regexp_extract_all(line")
    assert "asWKT" in upstream_plan
