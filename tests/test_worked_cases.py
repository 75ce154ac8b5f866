"""Test queries on a small synthetic town against results hand-computed from the query definitions.

All points lie on the prime meridian, where 0.001 degrees of latitude is 111.2 m. The cases cover
each query's boundary conditions and ties.
"""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime, timedelta

import pytest

from poiscape.plans import clusters, mobility, pois, rdf, scores, similarity, sites
from poiscape.vocabulary import DEFAULT_VOCABULARY as WORDS
from tests.awkward import write_tables
from tests.support import assert_same_rows

# Latitudes exactly representable as floats: A to B is 217 m, B to C is 1,304 m, and A to C is 1,521 m.
A, B, C = 0.0, 2 / 1024, 14 / 1024
MIDDLE, FAR = (A + B) / 2, 50.0


def degrees_to_metres(degrees, radius=6_371_000):
    return math.radians(degrees) * radius


def make_visit(visit_id, user, lat, start_minute, duration_minutes):
    start = datetime(2024, 3, 1, tzinfo=UTC) + timedelta(minutes=start_minute)
    return (
        visit_id,
        user,
        lat,
        0.0,
        start,
        start + timedelta(minutes=duration_minutes),
        start,
    )


def lines(*triples):
    return [
        (i, "a.nt", "<{}> <{}> {} .".format(*triple))
        for i, triple in enumerate(triples)
    ]


def node(node_id, lat, amenity):
    subject = f"{WORDS.node_prefix}{node_id}"
    yield f"{subject}/geom", WORDS.geometry, f'"POINT(0 {lat})"'
    yield subject, WORDS.amenity, f'"{amenity}"'


POI, TERM = WORDS.poi_prefix, WORDS.term_prefix
NODES = [*node(1, A, "bar"), *node(2, B, "cafe")]
TABLES = {
    "venues": [
        (1, 0.0, A, ["Wine Bar", "Shop", None, "Shop"], 4.0),
        (2, 0.0, A, ["Shop"], 3.0),
        (3, 0.0, MIDDLE, ["Shop", "Wine Bar", "bar"], 4.0),
        (4, 0.0, B, [], 4.5),
        (5, 0.0, FAR, ["Barber"], None),
        (6, None, None, ["Shop", "Indian Resturant"], 5.0),
    ],
    "venue_clusters": [
        *(
            (poi, "sector", cluster)
            for poi, cluster in [(1, 7), (1, 9), (3, 7), (2, 8), (4, 8)]
        ),
        *(
            (poi, "trade_area", area)
            for poi, area in [(3, 1), (2, 1), (1, 1), (1, 1), (4, 2)]
        ),
        (5, "trade_area", None),
        (99, "trade_area", 3),
    ],
    # Ann visits A, B, A, B. Bob visits A, B, C, C, but his visit to B starts exactly when A's ends.
    "visits": [
        *(make_visit(i, "ann", lat, 100 * i, 15) for i, lat in enumerate([A, B, A, B])),
        make_visit(3, "ann", B, 300, 15),
        make_visit(10, "bob", A, 0, 31),
        make_visit(11, "bob", B, 31, 31),
        make_visit(12, "bob", C, 100, 31),
        make_visit(13, "bob", C, 200, 30),
        make_visit(20, "cy", A, 0, 5),
        make_visit(21, "cy", B, 100, 6),
    ],
    "site_targets": [
        (1, 0.0, A, "bar", "Shop"),
        (2, 0.0, MIDDLE, "bar", "Barb"),
        (3, 0.0, B, "bar", "barb"),
        (4, 0.0, B, "bar", None),
        (5, 0.0, FAR, "bar", "bar"),
        (6, 0.0, A, "pub", ""),
        (7, 0.0, MIDDLE, "pub", "Indian"),
    ],
    "venue_pairs": [
        (5, 2, 0.8),
        (2, 9, 0.1),
        (9, 2, 1.0),
        (9, 1, 0.79),
        (1, 3, 1.5),
        (4, 4, 1.0),
    ],
    "map_lines": lines(
        *NODES, (f"{WORDS.way_prefix}1/geom", WORDS.geometry, '"POINT(0 0)"')
    ),
    "poi_lines": lines(
        (f"{POI}1/geometry", WORDS.geometry, '"POINT(0 0)"'),
        (f"{POI}1", WORDS.category, f"<{TERM}10>"),
        (f"{POI}1", WORDS.category, f"<{TERM}9>"),
        (f"{POI}2", WORDS.category, f"<{TERM}9>"),
        (f"{TERM}9", WORDS.term_label, '"A"'),
        (f"{TERM}9", WORDS.term_label, r'"\u0041"'),
        (f"{TERM}9", WORDS.term_label, '"A"@en'),
    ),
    "review_lines": lines(
        *((f"{POI}{poi}", WORDS.review_category, '"B"') for poi in (1, 2)),
        *((f"{POI}{poi}", WORDS.rating, '"4"') for poi in (1, 2, "x")),
        (f"{POI}1", WORDS.rating.upper(), '"5"'),
    ),
}

STAY_POINT_EARTH_RADIUS_M = 6_372_800
# The four venues in both runs split 2:2 by sector, 3:1 by trade area, and 2:1:1 jointly.
ENTROPIES = math.log(2), math.log(4) - 0.75 * math.log(3)
MUTUAL_INFORMATION = sum(ENTROPIES) - 1.5 * math.log(2)

EXPECTED = {
    # The centroids are (Shop 1, Wine Bar 1, bar 1/2) and (Shop 1/2).
    clusters.assign_new_venues: [(5, 8, 1.25), (6, 8, 1.25)],
    clusters.cluster_members: [(1, [1, 2, 3], 3, 2), (2, [4], 1, 2)],
    clusters.cluster_profiles: [
        ("sector", 7, 1, "Shop", 2, 1.0),
        ("sector", 7, 2, "Wine Bar", 2, 1.0),
        ("sector", 7, 3, "bar", 1, 0.5),
        ("sector", 8, 1, "Shop", 1, 0.5),
        ("trade_area", 1, 1, "Shop", 3, 1.0),
        ("trade_area", 1, 2, "Wine Bar", 2, 2 / 3),
        ("trade_area", 1, 3, "bar", 1, 1 / 3),
    ],
    # Venues 1 and 3 are at distance 1/3 from each other, and 1/2 and 2/3 from venue 2 (a singleton).
    clusters.venue_silhouettes: [(1, 7, 8, 1 / 3), (3, 7, 8, 0.5), (2, 8, 7, 0.0)],
    scores.cluster_contingency: [
        ("sector", 7, "Shop;Wine Bar", 1, 2, 1, 4),
        ("sector", 7, "Shop;Wine Bar;bar", 1, 2, 1, 4),
        ("sector", 8, "Shop", 1, 2, 1, 4),
        ("sector", 8, "", 1, 2, 1, 4),
        ("trade_area", 1, "Shop;Wine Bar", 1, 3, 1, 4),
        ("trade_area", 1, "Shop;Wine Bar;bar", 1, 3, 1, 4),
        ("trade_area", 1, "Shop", 1, 3, 1, 4),
        ("trade_area", 2, "", 1, 1, 1, 4),
    ],
    scores.run_agreement: [
        ("sector", "trade_area", 4, 3 / 6, 2 * MUTUAL_INFORMATION / sum(ENTROPIES))
    ],
    mobility.visit_pairs: [
        ("ann", A, 0.0, B, 0.0, 3, degrees_to_metres(B - A, STAY_POINT_EARTH_RADIUS_M)),
        ("ann", B, 0.0, A, 0.0, 1, degrees_to_metres(B - A, STAY_POINT_EARTH_RADIUS_M)),
        ("bob", B, 0.0, C, 0.0, 2, degrees_to_metres(C - B, STAY_POINT_EARTH_RADIUS_M)),
    ],
    mobility.visit_pairs_per_user: [
        ("ann", 4, 4, 2, degrees_to_metres(B - A, STAY_POINT_EARTH_RADIUS_M)),
        ("bob", 4, 2, 1, degrees_to_metres(C - B, STAY_POINT_EARTH_RADIUS_M)),
        ("cy", 1, 0, 0, None),
    ],
    mobility.top_stay_points: [
        (1, A, 0.0, B, 0.0, MIDDLE, 0.0, 3, 1),
        (2, B, 0.0, C, 0.0, (B + C) / 2, 0.0, 2, 1),
    ],
    mobility.stay_regions: [(lat, 0.0, A, 0.0, 3, 5) for lat in (A, B, C)],
    mobility.stay_point_threshold_sweep: [
        *[(5, 200, 0, 0), (5, 500, 1, 3), (5, 1_500, 2, 5)],
        *[(15, 200, 0, 0), (15, 500, 0, 0), (15, 1_500, 1, 2)],
        *[(30, 200, 0, 0), (30, 500, 0, 0), (30, 1_500, 0, 0)],
    ],
    sites.venue_neighbourhoods: [
        (1, 2, 3, 2, 100),
        (2, 2, 3, 2, 100),
        (3, 3, 2, 2, 66),
        (4, 1, 3, 0, 0),
        (5, 0, 0, 0, None),
    ],
    sites.interesting_venues: [
        (4, 0, 0, 1, 4.5, 1, 3),
        (1, 0, 0, 2, 4.0, 1, 3),
        (3, 0, 0, 3, 4.0, 1, 3),
    ],
    sites.venue_footfall: [(1, 3, 2, 61 * 60), (4, 4, 3, 67 * 60)],
    sites.rank_candidate_sites: [
        ("bar", 1, 3, 1, 1, 0, 0),
        ("bar", 2, 4, 1, 1, 0, 0),
        ("bar", 3, 2, 2, 2, 1, 50),
        ("bar", 4, 1, 1, 1, 1, 100),
        ("pub", 1, 7, 2, 2, 0, 0),
        ("pub", 2, 6, 1, 1, 0, 0),
    ],
    sites.nearest_competitor: [
        (1, 1, 0.0, 4.0),
        (2, 5, degrees_to_metres(FAR - MIDDLE), None),
        (5, 3, degrees_to_metres(FAR - MIDDLE), 4.0),
        (6, 1, 0.0, 4.0),
        *((target, None, None, None) for target in (3, 4, 7)),
    ],
    sites.match_category: [
        ("restaurant", 6, ["Indian Resturant"]),
        *(
            (search, poi, ["Wine Bar"])
            for search in ("drinks", "bar")
            for poi in (1, 3)
        ),
        ("bar", 5, ["Barber"]),
    ],
    similarity.similar_venues_nearby: [
        (1, 2, 0.5, 0.0),
        (1, 3, 2 / 3, degrees_to_metres(MIDDLE)),
    ],
    similarity.similarity_components: [(1, 1, 1), (2, 2, 3), (5, 2, 3), (9, 2, 3)],
    rdf.match_triples: [
        *(("geometry", s, p, o.strip('"')) for s, p, o in NODES[0::2]),
        *(("amenity", s, p, o.strip('"')) for s, p, o in NODES[1::2]),
        *(("review", f"{POI}{poi}", WORDS.review_category, "B") for poi in (1, 2)),
        *(("review", f"{POI}{poi}", WORDS.rating, "4") for poi in (1, 2, "x")),
    ],
    rdf.distinct_triples: [
        (0, f"{POI}1/geometry", WORDS.geometry, "POINT(0 0)", "literal", None, None, 1),
        (1, f"{POI}1", WORDS.category, f"{TERM}10", "iri", None, None, 1),
        (2, f"{POI}1", WORDS.category, f"{TERM}9", "iri", None, None, 1),
        (3, f"{POI}2", WORDS.category, f"{TERM}9", "iri", None, None, 1),
        (4, f"{TERM}9", WORDS.term_label, "A", "literal", None, None, 2),
        (6, f"{TERM}9", WORDS.term_label, "A", "literal", None, "en", 1),
    ],
    pois.poi_term_ids: [(1, [9, 10])],
    pois.dataset_counts: [(12, 2, 3, 2, 1)],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("town"), TABLES)
    with ThreadPoolExecutor(6) as pool:
        return {
            query: pool.submit(lambda q: q(spark, data_dir).toArrow(), query)
            for query in EXPECTED
        }


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_matches_hand_computed_result(results, query):
    assert_same_rows(results[query].result(), EXPECTED[query])
