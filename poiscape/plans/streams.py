"""Queries that replay a table through a streaming job and return the job's output table.

Each returns the same rows as a batch computation over the full input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from poiscape.functions.geo import has_valid_coordinates
from poiscape.operators.neighbourhoods import AmenityIndex, count_map_pois
from poiscape.operators.skew import repartition_if_small
from poiscape.sources.ntriples import parse_dump
from poiscape.sources.tables import LINES_SCHEMA, SITE_TARGETS_SCHEMA, VISITS_SCHEMA
from poiscape.streaming.graphs import ReviewUpsert, TripleIngest, VisitAssembly
from poiscape.streaming.job import replay
from poiscape.streaming.mobility import StayPointUpdates, TargetFootfall, TargetReports
from poiscape.workspace import make_scratch_path

REPLAY_BATCHES = 3


def stream_ingest_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally ingest the POI dump into a deduplicated table of triples."""
    poi_lines = spark.read.schema(LINES_SCHEMA).parquet(f"{data_dir}/poi_lines.parquet")
    return TripleIngest(spark, make_scratch_path(spark, "ingest")).run(
        replay(poi_lines, REPLAY_BATCHES)
    )


def stream_visit_assembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble visit records from the visit dump as their triples arrive."""
    visit_lines = spark.read.schema(LINES_SCHEMA).parquet(
        f"{data_dir}/visit_lines.parquet"
    )
    return VisitAssembly(spark, make_scratch_path(spark, "assembly")).run(
        replay(visit_lines, REPLAY_BATCHES)
    )


def stream_review_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming reviews into the provider's POI table."""
    poi_lines = spark.read.schema(LINES_SCHEMA).parquet(f"{data_dir}/poi_lines.parquet")
    review_lines = spark.read.schema(LINES_SCHEMA).parquet(
        f"{data_dir}/review_lines.parquet"
    )
    job = ReviewUpsert(spark, make_scratch_path(spark, "reviews"))
    job.initialize(parse_dump(repartition_if_small(poi_lines)))
    return job.run(replay(review_lines, REPLAY_BATCHES))


def stream_stay_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update stay points from each micro-batch of the visit feed."""
    raw_visits = spark.read.schema(VISITS_SCHEMA).parquet(f"{data_dir}/visits.parquet")
    return StayPointUpdates(spark, make_scratch_path(spark, "stay-points")).run(
        replay(raw_visits, REPLAY_BATCHES)
    )


def stream_target_footfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update daily visit and visitor counts near each candidate site on every micro-batch."""
    targets = spark.read.schema(SITE_TARGETS_SCHEMA).parquet(
        f"{data_dir}/site_targets.parquet"
    )
    raw_visits = spark.read.schema(VISITS_SCHEMA).parquet(f"{data_dir}/visits.parquet")
    job = TargetFootfall(
        spark,
        make_scratch_path(spark, "footfall"),
        targets.filter(has_valid_coordinates()),
    )
    return job.run(replay(raw_visits, REPLAY_BATCHES))


def stream_neighbourhood_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute neighbourhood metrics for each candidate site as it arrives."""
    targets = spark.read.schema(SITE_TARGETS_SCHEMA).parquet(
        f"{data_dir}/site_targets.parquet"
    )
    map_lines = spark.read.schema(LINES_SCHEMA).parquet(f"{data_dir}/map_lines.parquet")
    map_pois = count_map_pois(parse_dump(repartition_if_small(map_lines)))
    job = TargetReports(
        spark, make_scratch_path(spark, "reports"), AmenityIndex(map_pois)
    )
    return job.run(replay(targets, REPLAY_BATCHES))
