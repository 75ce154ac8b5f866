"""RDF dump readers shared by jobs, and jobs that merge dumps or extract subgraphs."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from poiscape.functions.geo import Box, in_box
from poiscape.operators.facts import (
    POI_FACTS,
    REVIEW_FACTS,
    raise_on_invalid_facts,
    find_invalid_facts,
)
from poiscape.operators.pois import (
    get_poi_coordinates,
    extract_poi_facts,
    build_reviewed_pois,
)
from poiscape.operators.triples import drop_datatypes, extract_subgraph, merge_reviews
from poiscape.sources.ntriples import read_ntriples, write_ntriples
from poiscape.vocabulary import DEFAULT_VOCABULARY, Vocabulary
from poiscape.workspace import materialize


def read_dump(
    spark: SparkSession,
    path: str,
    fact_kinds: Collection[str],
    strict: bool,
    vocabulary: Vocabulary,
) -> DataFrame:
    """Read the triples of an RDF dump that is expected to contain ``fact_kinds``.

    With ``strict``, a malformed line or an invalid id, geometry or value fails the job before any
    output is written, so a wrong vocabulary prefix raises an error instead of returning no rows.
    """
    triples = read_ntriples(spark, path, strict=strict, with_file_name=strict)
    if strict:
        raise_on_invalid_facts(find_invalid_facts(triples, fact_kinds, vocabulary))
    return triples.drop("file_name")


def read_pois(
    spark: SparkSession,
    path: str,
    reviews_path: str | None,
    strict: bool,
    vocabulary: Vocabulary,
) -> DataFrame:
    """Read the POIs to cluster. Without ``reviews_path``, reviews must already be merged in."""
    triples = read_dump(spark, path, POI_FACTS, strict, vocabulary)
    if reviews_path is not None:
        reviews = read_dump(spark, reviews_path, REVIEW_FACTS, strict, vocabulary)
        triples = merge_reviews(triples, reviews, vocabulary)
    return materialize(
        build_reviewed_pois(materialize(extract_poi_facts(triples, vocabulary)))
    )


def merge_review_graph(
    spark: SparkSession,
    pois_path: str,
    reviews_path: str,
    output_path: str,
    *,
    keep_datatypes: bool = False,
    strict: bool = False,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Merge the categories and ratings of a review dump into a POI dump.

    Returns the written graph.
    """
    merged = merge_reviews(
        read_dump(spark, pois_path, POI_FACTS, strict, vocabulary),
        read_dump(spark, reviews_path, REVIEW_FACTS, strict, vocabulary),
        vocabulary,
    )
    write_ntriples(merged if keep_datatypes else drop_datatypes(merged), output_path)
    return read_ntriples(spark, output_path)


def extract_poi_subgraph(
    spark: SparkSession,
    pois_path: str,
    ids: DataFrame,
    output_path: str,
    *,
    strict: bool = False,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Extract the listed POIs and their category terms from a POI dump.

    ``ids`` must have a ``poi_id`` column. Writes each section to a subdirectory and returns both.
    """
    triples = read_dump(spark, pois_path, POI_FACTS, strict, vocabulary)
    return _write_subgraph(extract_subgraph(triples, ids, vocabulary), output_path)


def extract_region_subgraph(
    spark: SparkSession,
    pois_path: str,
    box: Box,
    output_path: str,
    *,
    strict: bool = False,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
) -> DataFrame:
    """Extract the POIs within a bounding box and their category terms from a POI dump."""
    triples = read_dump(spark, pois_path, POI_FACTS, strict, vocabulary)
    pois_in_box = get_poi_coordinates(
        extract_poi_facts(triples, vocabulary, ["location"])
    ).filter(in_box(box))
    return _write_subgraph(
        extract_subgraph(triples, pois_in_box, vocabulary), output_path
    )


def _write_subgraph(subgraph: DataFrame, output_path: str) -> DataFrame:
    write_ntriples(subgraph, output_path, partition_by=["section"])
    return subgraph
