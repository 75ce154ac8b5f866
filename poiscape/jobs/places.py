"""Spatial jobs: density-based clustering, POI-to-map linking and site footfall prediction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poiscape.jobs.graphs import read_dump
from poiscape.operators.dense_areas import MIN_POIS, dense_areas
from poiscape.operators.facts import MAP_FACTS, POI_FACTS
from poiscape.operators.footfall import (
    FEATURES,
    L2_PENALTY,
    FootfallModel,
    target_column,
    with_visit_counts,
)
from poiscape.operators.map_links import (
    LINK_RADIUS_M,
    SAME_AS,
    link_nearest,
    links_to_triples,
    build_map_nodes,
)
from poiscape.operators.neighbourhoods import (
    RADIUS_M,
    AmenityIndex,
    count_map_pois,
    extract_node_facts,
)
from poiscape.operators.pois import (
    PROVIDER_KINDS,
    build_pois,
    clean_venues,
    extract_poi_facts,
)
from poiscape.operators.visits import (
    MIN_DWELL_MINUTES,
    filter_long_visits,
    clean_visits,
)
from poiscape.sources.cluster_json import write_export
from poiscape.sources.files import publish
from poiscape.sources.ntriples import write_ntriples
from poiscape.sources.tables import SITE_TARGETS_SCHEMA, VENUES_SCHEMA, VISITS_SCHEMA
from poiscape.vocabulary import DEFAULT_VOCABULARY, Vocabulary
from poiscape.workspace import as_table, materialize

AREAS_RUN = "dense areas"


def find_dense_areas(
    spark: SparkSession,
    venues_path: str,
    output_path: str,
    *,
    radius_m: float = RADIUS_M,
    min_pois: int = MIN_POIS,
) -> DataFrame:
    """Cluster a Parquet table of venues by location and export the areas as one clustering run.

    Returns ``role``, ``area_id`` and ``area_size`` for each venue with coordinates.
    """
    venues = clean_venues(spark.read.schema(VENUES_SCHEMA).parquet(venues_path))
    assignments = as_table(dense_areas(venues, radius_m, min_pois))
    members = assignments.filter(F.col("area_id").isNotNull())
    run_columns = {"run_name": F.lit(AREAS_RUN), "cluster_id": F.col("area_id")}
    write_export(members.withColumns(run_columns), output_path)
    return assignments.select("poi_id", "role", "area_id", "area_size")


def link_pois_to_map(
    spark: SparkSession,
    pois_path: str,
    map_path: str,
    output_path: str,
    *,
    radius_m: float = LINK_RADIUS_M,
    predicate: str = SAME_AS,
    strict: bool = False,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Match the POIs in a dump one-to-one with map nodes and write the links as N-Triples.

    Returns ``poi_id``, ``node_id`` and ``distance_m`` for each link.
    """
    poi_triples = read_dump(spark, pois_path, POI_FACTS, strict, vocabulary)
    map_triples = read_dump(spark, map_path, MAP_FACTS, strict, vocabulary)
    pois = build_pois(
        materialize(extract_poi_facts(poi_triples, vocabulary, PROVIDER_KINDS))
    )
    links = as_table(
        link_nearest(
            pois, build_map_nodes(extract_node_facts(map_triples, vocabulary)), radius_m
        )
    )
    write_ntriples(links_to_triples(links, predicate, vocabulary), output_path)
    return links


def predict_site_footfall(
    spark: SparkSession,
    map_path: str,
    targets_path: str,
    feed_path: str,
    output_path: str,
    *,
    radius_m: float = RADIUS_M,
    min_minutes: float = MIN_DWELL_MINUTES,
    penalty: float = L2_PENALTY,
    strict: bool = False,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Fit and save a model that predicts a site's long visits from its neighbourhood features.

    The model is saved as one JSON line with ``intercept``, per-feature ``weights``, ``n_sites`` and
    ``rmse``, the leave-one-out root mean square error. Returns each site that has coordinates, with
    ``n_visits``, the ``fitted`` and ``held_out`` predictions of ln(1 + n_visits), and ``rmse``.
    """
    map_pois = count_map_pois(
        read_dump(spark, map_path, MAP_FACTS, strict, vocabulary), vocabulary
    )
    targets = spark.read.schema(SITE_TARGETS_SCHEMA).parquet(targets_path)
    visits = filter_long_visits(
        clean_visits(spark.read.schema(VISITS_SCHEMA).parquet(feed_path)), min_minutes
    )
    site_features = as_table(AmenityIndex(map_pois, radius_m).report(targets))
    sites = as_table(with_visit_counts(site_features, visits, radius_m))

    model = FootfallModel.fit(sites, penalty)
    rmse_value = sites.agg(
        F.sqrt(F.avg((model.held_out() - target_column()) ** 2))
    ).first()[0]
    rmse = F.lit(rmse_value).cast("double").alias("rmse")
    weights = (
        F.lit(weight).alias(name)
        for name, weight in zip(FEATURES, model.weights.tolist())
    )
    summary = spark.range(0, 1, numPartitions=1).select(
        F.lit(model.intercept).alias("intercept"),
        F.struct(*weights).alias("weights"),
        F.lit(model.n_sites).alias("n_sites"),
        rmse,
    )
    publish(
        spark, summary.write.format("json").options(ignoreNullFields=False), output_path
    )
    predictions = model.fitted().alias("fitted"), model.held_out().alias("held_out")
    return sites.select("target_id", "n_visits", *predictions, rmse)
