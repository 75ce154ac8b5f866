"""Tests for parsing triples into typed values and POI tables."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from poiscape.functions import literals
from poiscape.functions.geo import Box, in_box
from poiscape.operators import neighbourhoods, pois
from poiscape.operators.triples import extract_subgraph
from poiscape.sources.ntriples import parse_lines
from poiscape.vocabulary import Vocabulary
from poiscape.workspace import materialize
from tests.support import assert_same_rows, make_df, collect_tuples

SHORT_VOCABULARY = Vocabulary(
    poi_prefix="poi/",
    term_prefix="term/",
    node_prefix="node/",
    geometry="asWKT",
    category="category",
    term_label="label",
    review_category="tag",
    rating="stars",
    amenity="amenity",
)
PROVIDER_LINES = [
    '<poi/0/geometry> <asWKT> "POINT(2 1)" .',
    '<poi/0/geometry> <ASWKT> "POINT (1 9)" .',
    "<poi/0> <category> <term/1> .",
    "<poi/0> <category> <term/1> .",
    "<poi/0> <category> <term/2> .",
    '<poi/4294967296/geometry> <asWKT> "POINT(3 4)" .',
    "<poi/4294967296> <category> <term/1> .",
    '<poi/5/geometry> <asWKT> "POINT(5 5)" .',
    "<poi/5> <category> <term/2> .",
    "<poi/6> <category> <term/1> .",
    '<term/1> <label> "Cafe"@en .',
    '<term/1> <label> "Cafe"@de .',
    '<term/1> <label> "Bar" .',
    '<term/1> <label> "Bar" .',
]
REVIEW_LINES = [
    '<poi/0> <tag> "Cosy" .',
    '<poi/0> <stars> "9" .',
    '<poi/0> <stars> "10"^^<int> .',
    '<poi/4294967296> <tag> "No rating" .',
]


def parse_graph(spark, lines):
    return parse_lines(make_df(spark, "line string", [(line,) for line in lines]))


@pytest.fixture(scope="module")
def facts(spark):
    return materialize(
        pois.extract_poi_facts(
            parse_graph(spark, PROVIDER_LINES + REVIEW_LINES), SHORT_VOCABULARY
        )
    )


@pytest.mark.parametrize(
    ("parse", "accepted", "rejected"),
    [
        (
            literals.parse_id,
            {"0": 0, "007": 7, "9" * 18: 10**18 - 1},
            ["", "-1", "1\n", "1" * 19],
        ),
        (
            literals.parse_number,
            {"+1": 1.0, "-2.5E1": -25.0},
            ["1.", "NaN", "1e999", " 1", "1d"],
        ),
        (
            literals.parse_point,
            {
                "POINT(1 2)": {"lon": 1, "lat": 2},
                "POINT (-1.8e2 90)": {"lon": -180, "lat": 90},
            },
            [
                "POINT(1  2)",
                "point(1 2)",
                "POINT(0 91)",
                "POINT(1 2 3)",
                "LINESTRING(1 2)",
            ],
        ),
        (
            literals.parse_time,
            {"2024-02-29T23:59:59.999Z": datetime(2024, 2, 29, 23, 59, 59)},
            ["2023-02-29T00:00:00", "2024-01-01T24:00:00", "2024-01-01T00:00:00+01:00"],
        ),
    ],
    ids=["id", "number", "point", "time"],
)
def test_literals_parse_strictly(spark, parse, accepted, rejected):
    df = make_df(spark, "text string", [(text,) for text in [*accepted, *rejected]])
    parsed = dict(collect_tuples(df.select("text", parse(F.col("text")))))
    assert parsed == {**accepted, **dict.fromkeys(rejected)}


def test_poi_requires_coordinates_and_a_labelled_term(facts):
    expected = [
        (0, 1.0, 9.0, ["Bar", "Cafe"], 0.0),
        (2**32, 3.0, 4.0, ["Bar", "Cafe"], 0.0),
    ]
    assert_same_rows(pois.build_pois(facts), expected)


def test_reviewed_pois_require_a_complete_review_and_use_max_rating(facts):
    assert_same_rows(
        pois.build_reviewed_pois(facts), [(0, 1.0, 9.0, ["Bar", "Cafe", "Cosy"], 10.0)]
    )


def test_keeps_all_pois_when_no_review_is_complete(spark):
    facts = pois.extract_poi_facts(
        parse_graph(spark, PROVIDER_LINES + REVIEW_LINES[-1:]), SHORT_VOCABULARY
    )
    assert_same_rows(
        pois.build_reviewed_pois(facts).select("poi_id", "rating"),
        [(0, 0.0), (2**32, 0.0)],
    )


def test_audit_reports_first_missing_attribute(facts):
    expected = [
        (0, "complete"),
        (2**32, "no_review"),
        (5, "no_category"),
        (6, "no_location"),
    ]
    assert_same_rows(pois.audit_pois(facts).select("poi_id", "outcome"), expected)


def test_bounding_box_includes_all_four_edges(facts):
    pois_in_box = pois.get_poi_coordinates(facts).filter(
        in_box(Box(west=1, east=3, south=4, north=9))
    )
    assert_same_rows(pois_in_box.select("poi_id"), [(0,), (2**32,)])


def test_subgraph_deduplicates_term_triples_but_not_poi_triples(spark):
    poi_ids = make_df(spark, "poi_id long", [(99,), (0,), (0,)])
    subgraph = extract_subgraph(
        parse_graph(spark, PROVIDER_LINES), poi_ids, SHORT_VOCABULARY
    )
    assert_same_rows(subgraph.groupBy("section").count(), [("poi", 5), ("term", 3)])


def test_duplicate_map_triples_fan_out_and_ways_are_ignored(spark):
    node_lines = ['<node/1/geom> <asWKT> "POINT (1 2)" .', '<node/1> <amenity> "bar" .']
    triples = parse_graph(
        spark, node_lines * 2 + [line.replace("node", "way") for line in node_lines]
    )
    assert_same_rows(
        neighbourhoods.build_map_pois(triples, SHORT_VOCABULARY),
        [(1, 1.0, 2.0, "bar")] * 4,
    )
    assert_same_rows(
        neighbourhoods.count_map_pois(triples, SHORT_VOCABULARY),
        [(1, 1.0, 2.0, "bar", 4)],
    )
