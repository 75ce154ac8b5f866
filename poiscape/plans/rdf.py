"""Queries that read, validate, merge, filter and write RDF dumps."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from poiscape.functions.ntriples import TRIPLE_FIELDS
from poiscape.jobs import graphs as jobs
from poiscape.operators import facts, triples
from poiscape.operators.skew import repartition_if_small
from poiscape.plans.pois import CITY_BBOX
from poiscape.sources import ntriples
from poiscape.sources.files import publish
from poiscape.sources.tables import LINE_TABLES, LINES_SCHEMA, POI_REQUESTS_SCHEMA
from poiscape.sources.text_files import decode_file_name, unpack_lines
from poiscape.vocabulary import DEFAULT_VOCABULARY
from poiscape.workspace import make_scratch_path


def read_ntriples(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Parse well-formed review lines from all files into triples, keeping ``line_id``."""
    review_lines = spark.read.schema(LINES_SCHEMA).parquet(
        f"{data_dir}/review_lines.parquet"
    )
    return ntriples.parse_lines(
        repartition_if_small(review_lines), strict=strict, keep=["line_id"]
    )


def read_ntriples_dir(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Read the POI dump from a directory of text files, with each triple's ``file_name``."""
    poi_lines = spark.read.schema(LINES_SCHEMA).parquet(f"{data_dir}/poi_lines.parquet")
    dump_dir = unpack_lines(poi_lines)
    graph = ntriples.read_ntriples(spark, dump_dir, strict=strict, with_file_name=True)
    return graph.withColumn("file_name", decode_file_name(F.col("file_name")))


def validate_ntriples(
    spark: SparkSession, data_dir: str, *, quarantine_path: str | None = None
) -> DataFrame:
    """Report whether each file in the four dumps would pass a strict load.

    Malformed lines from rejected files are written to a Parquet table at ``quarantine_path``.
    """
    dumps = []
    for table_name in LINE_TABLES:
        lines = spark.read.schema(LINES_SCHEMA).parquet(
            f"{data_dir}/{table_name}.parquet"
        )
        dumps.append(
            repartition_if_small(lines).select(F.lit(table_name).alias("source"), "*")
        )
    report, malformed_lines = triples.validate_files(reduce(DataFrame.union, dumps))
    quarantine_path = quarantine_path or make_scratch_path(spark, "quarantine")
    publish(spark, malformed_lines.write.format("parquet"), quarantine_path)
    return report


def validate_facts(
    spark: SparkSession,
    data_dir: str,
    *,
    quarantine_path: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Return well-formed triples from the four dumps that have an invalid ID, geometry or value.

    Write them to a Parquet table at ``quarantine_path``, or raise on the first one if ``strict``.
    """
    fact_types_per_dump = (
        facts.POI_FACTS,
        facts.REVIEW_FACTS,
        facts.MAP_FACTS,
        facts.VISIT_FACTS,
    )
    lineage_cols = ["line_id", "file_name"]
    invalid_per_dump = []
    for table_name, fact_types in zip(LINE_TABLES, fact_types_per_dump, strict=True):
        lines = spark.read.schema(LINES_SCHEMA).parquet(
            f"{data_dir}/{table_name}.parquet"
        )
        graph = ntriples.parse_dump(repartition_if_small(lines), keep=lineage_cols)
        invalid_per_dump.append(
            facts.find_invalid_facts(graph, fact_types).withColumn(
                "source", F.lit(table_name)
            )
        )
    invalid_facts = reduce(DataFrame.union, invalid_per_dump).select(
        "source", *lineage_cols, "fact", "reason", "subject", "predicate", "object"
    )
    if strict:
        facts.raise_on_invalid_facts(invalid_facts)
    quarantine_path = quarantine_path or make_scratch_path(spark, "quarantine")
    publish(spark, invalid_facts.write.format("parquet"), quarantine_path)
    return spark.read.schema(invalid_facts.schema).parquet(quarantine_path)


def write_ntriples(
    spark: SparkSession, data_dir: str, *, output_path: str | None = None
) -> DataFrame:
    """Write the POI dump in canonical form, and return the written lines."""
    poi_lines = spark.read.schema(LINES_SCHEMA).parquet(f"{data_dir}/poi_lines.parquet")
    output_path = output_path or make_scratch_path(spark, "triples")
    ntriples.write_ntriples(
        ntriples.parse_dump(repartition_if_small(poi_lines)), output_path
    )
    return ntriples.read_lines(spark.read, output_path).select("line")


def match_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw node geometry, amenity and review triples, tagged with the matched ``pattern``."""
    map_lines = spark.read.schema(LINES_SCHEMA).parquet(f"{data_dir}/map_lines.parquet")
    review_lines = spark.read.schema(LINES_SCHEMA).parquet(
        f"{data_dir}/review_lines.parquet"
    )
    map_graph = ntriples.parse_dump(repartition_if_small(map_lines))
    vocabulary = DEFAULT_VOCABULARY
    geometries = triples.filter_triples(
        map_graph,
        predicate_ignoring_case=vocabulary.geometry,
        subject_lacks=[vocabulary.way_prefix, vocabulary.relation_prefix],
    )
    amenities = triples.filter_triples(
        map_graph,
        predicate_contains=vocabulary.amenity,
        subject_contains=vocabulary.node_prefix.rstrip("/"),
    )
    reviews = triples.filter_review_triples(
        ntriples.parse_dump(repartition_if_small(review_lines))
    )
    return (
        geometries.withColumn("pattern", F.lit("geometry"))
        .unionByName(amenities.withColumn("pattern", F.lit("amenity")))
        .unionByName(reviews.withColumn("pattern", F.lit("review")))
        .select("pattern", "subject", "predicate", "object")
    )


def distinct_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the POI dump, returning each triple's first line ID and count (``copies``)."""
    poi_lines = spark.read.schema(LINES_SCHEMA).parquet(f"{data_dir}/poi_lines.parquet")
    graph = ntriples.parse_dump(repartition_if_small(poi_lines), keep=["line_id"])
    deduplicated = triples.deduplicate_triples(
        graph, F.min("line_id").alias("first_line_id")
    )
    return deduplicated.select("first_line_id", *TRIPLE_FIELDS, "copies")


def approx_graph_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile predicate usage in each dump to help choose the vocabulary for a load."""
    graphs = []
    for table_name in LINE_TABLES:
        lines = spark.read.schema(LINES_SCHEMA).parquet(
            f"{data_dir}/{table_name}.parquet"
        )
        graphs.append(
            ntriples.parse_dump(repartition_if_small(lines)).withColumn(
                "source", F.lit(table_name)
            )
        )
    return triples.profile_predicates(reduce(DataFrame.union, graphs), per=["source"])


def merge_review_graph(
    spark: SparkSession, data_dir: str, *, output_path: str | None = None
) -> DataFrame:
    """Merge the reviews into the POI dump, and return the written graph."""
    poi_lines = spark.read.schema(LINES_SCHEMA).parquet(f"{data_dir}/poi_lines.parquet")
    review_lines = spark.read.schema(LINES_SCHEMA).parquet(
        f"{data_dir}/review_lines.parquet"
    )
    pois_path = unpack_lines(poi_lines)
    reviews_path = unpack_lines(review_lines)
    output_path = output_path or make_scratch_path(spark, "merged")
    return jobs.merge_review_graph(spark, pois_path, reviews_path, output_path)


def extract_poi_subgraph(
    spark: SparkSession, data_dir: str, *, output_path: str | None = None
) -> DataFrame:
    """Extract the requested POIs and their category terms from the POI dump."""
    poi_lines = spark.read.schema(LINES_SCHEMA).parquet(f"{data_dir}/poi_lines.parquet")
    requests = spark.read.schema(POI_REQUESTS_SCHEMA).parquet(
        f"{data_dir}/poi_requests.parquet"
    )
    poi_ids = triples.parse_requested_ids(requests, "poi_ref")
    output_path = output_path or make_scratch_path(spark, "subgraph")
    return jobs.extract_poi_subgraph(
        spark, unpack_lines(poi_lines), poi_ids, output_path
    )


def extract_region_subgraph(
    spark: SparkSession, data_dir: str, *, output_path: str | None = None
) -> DataFrame:
    """Extract the POIs within ``CITY_BBOX`` and their category terms from the POI dump."""
    poi_lines = spark.read.schema(LINES_SCHEMA).parquet(f"{data_dir}/poi_lines.parquet")
    output_path = output_path or make_scratch_path(spark, "subgraph")
    return jobs.extract_region_subgraph(
        spark, unpack_lines(poi_lines), CITY_BBOX, output_path
    )
