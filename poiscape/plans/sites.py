"""Neighbourhood analysis queries for candidate sites, stay points and venues."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poiscape.functions.geo import has_valid_coordinates
from poiscape.jobs import chains, places
from poiscape.jobs import mobility as jobs
from poiscape.operators import neighbourhoods, sites, venues
from poiscape.operators.clusters import attach_clusters
from poiscape.operators.neighbourhoods import (
    METRIC_COLUMNS,
    RADIUS_M,
    AmenityIndex,
    count_map_pois,
)
from poiscape.operators.pois import clean_venues
from poiscape.operators.skew import repartition_if_small
from poiscape.operators.spatial import radius_join
from poiscape.operators.stay_points import stay_points
from poiscape.operators.visit_pairs import ROUTE_KEY
from poiscape.operators.visits import filter_long_visits, clean_visits
from poiscape.plans.clusters import LOCAL_RUN
from poiscape.sources.ntriples import parse_dump
from poiscape.sources.tables import (
    CLUSTER_DOCS_SCHEMA,
    LINES_SCHEMA,
    SITE_TARGETS_SCHEMA,
    VENUE_CLUSTERS_SCHEMA,
    VENUES_SCHEMA,
    VISITS_SCHEMA,
)
from poiscape.sources.text_files import unpack_documents, unpack_lines
from poiscape.workspace import materialize, make_scratch_path, run_concurrently

# A city-centre site, and planned business types as a map amenity and a venue category
# (the "Resturant" misspelling matches the label in the venue catalogue).
SITE_LON, SITE_LAT = 16.3738346, 48.20817324
PLANNED_AMENITY = "bar"
PLANNED_CATEGORY = "Indian Resturant"

SHORTLIST_SIZE = 10
MIN_INTERESTING_RATING = 3.0
CATEGORY_PATTERNS = {
    "restaurant": PLANNED_CATEGORY,
    "drinks": "^(Wine|Beer)[ ,]",
    "bar": sites.escape_regex("Bar"),
}


def neighbourhood_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute density, diversity and competition around one planned bar from the map dump."""
    map_lines = spark.read.schema(LINES_SCHEMA).parquet(f"{data_dir}/map_lines.parquet")
    return jobs.neighbourhood_report(
        spark,
        unpack_lines(map_lines),
        lon=SITE_LON,
        lat=SITE_LAT,
        amenity=PLANNED_AMENITY,
    )


def neighbourhood_report_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute density, diversity and competition around each candidate site from the map dump."""
    map_lines = spark.read.schema(LINES_SCHEMA).parquet(f"{data_dir}/map_lines.parquet")
    targets_path = f"{data_dir}/site_targets.parquet"
    return jobs.target_reports(spark, unpack_lines(map_lines), targets_path)


def rank_candidate_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten candidate sites for each amenity type."""
    targets = spark.read.schema(SITE_TARGETS_SCHEMA).parquet(
        f"{data_dir}/site_targets.parquet"
    )
    map_lines = spark.read.schema(LINES_SCHEMA).parquet(f"{data_dir}/map_lines.parquet")
    map_pois = count_map_pois(parse_dump(repartition_if_small(map_lines)))
    reports = AmenityIndex(map_pois).report(targets.filter(has_valid_coordinates()))
    ranked_sites = neighbourhoods.rank_sites(reports, SHORTLIST_SIZE)
    return ranked_sites.select("amenity", "rank", "target_id", *METRIC_COLUMNS)


def stay_point_neighbourhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute neighbourhood metrics for each visit feed stay point as a candidate bar site."""
    raw_visits = spark.read.schema(VISITS_SCHEMA).parquet(f"{data_dir}/visits.parquet")
    map_lines = spark.read.schema(LINES_SCHEMA).parquet(f"{data_dir}/map_lines.parquet")
    points, amenity_index = run_concurrently(
        spark,
        lambda: materialize(stay_points(filter_long_visits(clean_visits(raw_visits)))),
        lambda: AmenityIndex(
            count_map_pois(parse_dump(repartition_if_small(map_lines)))
        ),
    )
    candidate_sites = points.withColumn("amenity", F.lit(PLANNED_AMENITY))
    return amenity_index.report(candidate_sites).select(
        *ROUTE_KEY, "support", *METRIC_COLUMNS
    )


def venue_neighbourhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute density, diversity and competition around each existing venue."""
    raw_venues = spark.read.schema(VENUES_SCHEMA).parquet(f"{data_dir}/venues.parquet")
    return venues.compute_venue_neighbourhoods(clean_venues(raw_venues))


def venues_within_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the venues within ``RADIUS_M`` of each candidate site."""
    targets = spark.read.schema(SITE_TARGETS_SCHEMA).parquet(
        f"{data_dir}/site_targets.parquet"
    )
    raw_venues = spark.read.schema(VENUES_SCHEMA).parquet(f"{data_dir}/venues.parquet")
    target_locations = targets.filter(has_valid_coordinates()).select(
        "target_id", "lat", "lon"
    )
    venue_locations = raw_venues.filter(has_valid_coordinates()).select(
        "poi_id", "lat", "lon"
    )
    return radius_join(target_locations, venue_locations, RADIUS_M).select(
        "target_id", "poi_id", "distance_m"
    )


def interesting_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's top ten well-rated venues by total support of nearby stay points."""
    raw_venues = spark.read.schema(VENUES_SCHEMA).parquet(f"{data_dir}/venues.parquet")
    raw_visits = spark.read.schema(VISITS_SCHEMA).parquet(f"{data_dir}/visits.parquet")
    cleaned_venues = clean_venues(raw_venues)
    points = stay_points(filter_long_visits(clean_visits(raw_visits)))
    return venues.rank_interesting_venues(
        cleaned_venues, points, MIN_INTERESTING_RATING, SHORTLIST_SIZE
    )


def venue_footfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate long visits into visit count, distinct users and total dwell time per venue."""
    raw_visits = spark.read.schema(VISITS_SCHEMA).parquet(f"{data_dir}/visits.parquet")
    raw_venues = spark.read.schema(VENUES_SCHEMA).parquet(f"{data_dir}/venues.parquet")
    return venues.compute_venue_footfall(
        filter_long_visits(clean_visits(raw_visits)), raw_venues
    )


def match_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the venues with a matching category label for each of ``CATEGORY_PATTERNS``."""
    raw_venues = spark.read.schema(VENUES_SCHEMA).parquet(f"{data_dir}/venues.parquet")
    return sites.match_category(clean_venues(raw_venues), CATEGORY_PATTERNS)


def nearest_competitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest venue in each candidate site's category, with no distance limit."""
    targets = spark.read.schema(SITE_TARGETS_SCHEMA).parquet(
        f"{data_dir}/site_targets.parquet"
    )
    raw_venues = spark.read.schema(VENUES_SCHEMA).parquet(f"{data_dir}/venues.parquet")
    competitors = sites.find_nearest_competitor(
        targets.filter(has_valid_coordinates()), clean_venues(raw_venues)
    )
    return competitors.select("target_id", "poi_id", "distance_m", "rating")


def clusters_near(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the trade areas with a member inside each candidate site's bounding box."""
    targets = spark.read.schema(SITE_TARGETS_SCHEMA).parquet(
        f"{data_dir}/site_targets.parquet"
    )
    assignments = spark.read.schema(VENUE_CLUSTERS_SCHEMA).parquet(
        f"{data_dir}/venue_clusters.parquet"
    )
    raw_venues = spark.read.schema(VENUES_SCHEMA).parquet(f"{data_dir}/venues.parquet")
    trade_areas = assignments.filter(F.col("run_name") == LOCAL_RUN)
    members = attach_clusters(trade_areas, clean_venues(raw_venues))
    nearby_clusters = sites.find_nearby_clusters(
        targets.filter(has_valid_coordinates()), members
    )
    return nearby_clusters.select("target_id", "cluster_id")


def site_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each candidate site has no highly rated competitors in nearby trade areas."""
    targets = spark.read.schema(SITE_TARGETS_SCHEMA).parquet(
        f"{data_dir}/site_targets.parquet"
    )
    assignments = spark.read.schema(VENUE_CLUSTERS_SCHEMA).parquet(
        f"{data_dir}/venue_clusters.parquet"
    )
    raw_venues = spark.read.schema(VENUES_SCHEMA).parquet(f"{data_dir}/venues.parquet")
    trade_areas = assignments.filter(F.col("run_name") == LOCAL_RUN)
    members = attach_clusters(trade_areas, clean_venues(raw_venues))
    evaluations = sites.evaluate_sites(
        targets.filter(has_valid_coordinates()), materialize(members)
    )
    return evaluations.select(
        "target_id", "n_clusters", "n_competitors", "best_rating", "good_site"
    )


def recommend_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the visit dump's stay points as restaurant sites using stored cluster documents."""
    visit_lines = spark.read.schema(LINES_SCHEMA).parquet(
        f"{data_dir}/visit_lines.parquet"
    )
    cluster_docs = spark.read.schema(CLUSTER_DOCS_SCHEMA).parquet(
        f"{data_dir}/cluster_docs.parquet"
    )
    input_dirs = run_concurrently(
        spark, lambda: unpack_lines(visit_lines), lambda: unpack_documents(cluster_docs)
    )
    return jobs.recommend_sites(spark, *input_dirs, category=PLANNED_CATEGORY)


def advise_sites_from_dumps(
    spark: SparkSession, data_dir: str, *, output_path: str | None = None
) -> DataFrame:
    """Cluster and export the reviewed POIs, then evaluate stay points against the export."""
    poi_lines = spark.read.schema(LINES_SCHEMA).parquet(f"{data_dir}/poi_lines.parquet")
    review_lines = spark.read.schema(LINES_SCHEMA).parquet(
        f"{data_dir}/review_lines.parquet"
    )
    visit_lines = spark.read.schema(LINES_SCHEMA).parquet(
        f"{data_dir}/visit_lines.parquet"
    )
    dump_dirs = [
        unpack_lines(lines) for lines in (poi_lines, review_lines, visit_lines)
    ]
    output_path = output_path or make_scratch_path(spark, "advice")
    return chains.advise_sites_from_dumps(
        spark, *dump_dirs, output_path, category=PLANNED_CATEGORY
    )


def predict_site_footfall(
    spark: SparkSession, data_dir: str, *, output_path: str | None = None
) -> DataFrame:
    """Model long visit counts per candidate site from neighbourhood features and report the fit."""
    map_lines = spark.read.schema(LINES_SCHEMA).parquet(f"{data_dir}/map_lines.parquet")
    table_paths = f"{data_dir}/site_targets.parquet", f"{data_dir}/visits.parquet"
    output_path = output_path or make_scratch_path(spark, "model")
    return places.predict_site_footfall(
        spark, unpack_lines(map_lines), *table_paths, output_path
    )
