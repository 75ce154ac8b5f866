"""DuckDB SQL equivalents of the POI queries."""

from poiscape.plans.inputs_sql import (
    NUMERIC_OBJECT,
    REVIEW_PREDICATES,
    category_set,
    distance,
    extract_id,
    locations_query,
    predicate_is,
    triples_subquery,
)

POI_PREFIX = "http://poi.example/id/poi/"
_TERM_PREFIX = "http://poi.example/id/term/"
_NODE_PREFIX = "http://map.example/node/"
_IS_REVIEW_CATEGORY = predicate_is("http://poi.example/hasReviewCategory")
_IS_RATING = "contains(predicate, 'http://poi.example/hasRating')"

POI_CTES = f"""
provider AS MATERIALIZED {triples_subquery("poi_lines")},
merged AS MATERIALIZED (
    SELECT * FROM provider
    UNION ALL SELECT * FROM {triples_subquery("review_lines")} WHERE predicate IN {REVIEW_PREDICATES}),
locations AS ({locations_query("provider", POI_PREFIX, "/geometry")}),
coordinates AS (
    SELECT * FROM locations QUALIFY row_number() OVER (PARTITION BY poi_id ORDER BY lon, lat) = 1),
in_city AS (
    SELECT * FROM coordinates
    WHERE lon BETWEEN 16.192851e0 AND 16.593533e0 AND lat BETWEEN 48.104194e0 AND 48.316388e0),
links AS (
    SELECT {extract_id("subject", POI_PREFIX)} AS poi_id, {extract_id("object", _TERM_PREFIX)} AS term_id FROM provider
    WHERE {predicate_is("http://poi.example/def#category")} AND object_kind = 'iri'
      AND poi_id IS NOT NULL AND term_id IS NOT NULL),
term_texts AS (
    SELECT DISTINCT {extract_id("subject", _TERM_PREFIX)} AS term_id, object AS label FROM provider
    WHERE {predicate_is("http://poi.example/def#termValue")} AND object_kind = 'literal'
      AND term_id IS NOT NULL),
pois AS (
    SELECT poi_id, lon, lat, {category_set("list(label)")} AS categories, 0e0 AS rating
    FROM coordinates JOIN links USING (poi_id) JOIN term_texts USING (term_id)
    GROUP BY poi_id, lon, lat),
review_texts AS (
    SELECT {extract_id("subject", POI_PREFIX)} AS poi_id, object AS label FROM merged
    WHERE {_IS_REVIEW_CATEGORY} AND object_kind = 'literal' AND poi_id IS NOT NULL),
ratings AS (
    SELECT {extract_id("subject", POI_PREFIX)} AS poi_id, {NUMERIC_OBJECT} AS rating FROM merged
    WHERE {_IS_RATING} AND poi_id IS NOT NULL AND rating IS NOT NULL),
reviews AS (
    SELECT poi_id, {category_set("list(label)")} AS categories, max(rating) AS rating
    FROM review_texts JOIN ratings USING (poi_id) GROUP BY poi_id),
enriched AS (
    SELECT poi_id, lon, lat, {category_set("p.categories || r.categories")} AS categories, r.rating
    FROM pois p JOIN reviews r USING (poi_id)),
clustering_input AS (
    SELECT * FROM enriched
    UNION ALL SELECT * FROM pois WHERE NOT EXISTS (SELECT 1 FROM reviews))"""

MAP_CTES = f"""
map_graph AS MATERIALIZED {triples_subquery("map_lines")},
node_locations AS ({locations_query("map_graph", _NODE_PREFIX, "/geom")}),
node_amenities AS (
    SELECT {extract_id("subject", _NODE_PREFIX)} AS poi_id, object AS amenity FROM map_graph
    WHERE contains(predicate, 'http://map.example/wiki/Key:amenity') AND object_kind = 'literal'
      AND poi_id IS NOT NULL),
map_pois AS MATERIALIZED (SELECT * FROM node_locations JOIN node_amenities USING (poi_id))"""

POI_COORDINATES = f"WITH {POI_CTES} SELECT * FROM coordinates"

POIS_IN_BOX = f"WITH {POI_CTES} SELECT * FROM in_city"

CATEGORY_LINKS = f"WITH {POI_CTES} SELECT * FROM links"

TERM_LABELS = f"""WITH {POI_CTES}
SELECT term_id, list(label ORDER BY label) AS labels FROM term_texts GROUP BY term_id"""

POI_TERM_IDS = f"""WITH {POI_CTES}
SELECT poi_id, list(DISTINCT term_id ORDER BY term_id) AS term_ids
FROM links JOIN coordinates USING (poi_id) GROUP BY poi_id"""

BUILD_POIS = f"WITH {POI_CTES} SELECT * FROM pois"

POI_REVIEWS = f"WITH {POI_CTES} SELECT * FROM reviews"

ENRICH_POIS = f"WITH {POI_CTES} SELECT * FROM clustering_input"

POI_BUILD_AUDIT = f"""WITH {POI_CTES},
facts AS (
    SELECT poi_id, [lon + 0, lat + 0] AS point FROM locations
    UNION ALL BY NAME SELECT *, term_id IN (SELECT term_id FROM term_texts) AS labelled FROM links
    UNION ALL BY NAME SELECT * FROM review_texts
    UNION ALL BY NAME SELECT * FROM ratings)
SELECT poi_id, count(DISTINCT point) AS n_points, count(DISTINCT term_id) AS n_terms,
       count(DISTINCT term_id) FILTER (labelled) AS n_labelled_terms,
       count(DISTINCT label) AS n_review_categories, count(DISTINCT rating) AS n_ratings,
       CASE WHEN n_points = 0 THEN 'no_location'
            WHEN n_labelled_terms = 0 THEN 'no_category'
            WHEN n_review_categories = 0 OR n_ratings = 0 THEN 'no_review'
            ELSE 'complete' END AS outcome
FROM facts GROUP BY poi_id"""

DATASET_COUNTS = f"""WITH {POI_CTES}
SELECT count(*) AS n_triples, count(*) FILTER ({_IS_REVIEW_CATEGORY}) AS n_review_categories,
       count(*) FILTER ({_IS_RATING}) AS n_ratings,
       (SELECT count(*) FROM reviews) AS n_reviewed_pois,
       (SELECT count(*) FROM clustering_input) AS n_pois
FROM merged"""

NODE_COORDINATES = f"WITH {MAP_CTES} SELECT * FROM node_locations"

NODE_AMENITIES = f"WITH {MAP_CTES} SELECT * FROM node_amenities"

BUILD_MAP_POIS = f"WITH {MAP_CTES} SELECT * FROM map_pois"

_NORMALIZED_LABEL = "translate(label, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ_', 'abcdefghijklmnopqrstuvwxyz ') AS kind"

MAP_LINKS = f"""WITH {POI_CTES}, {MAP_CTES},
poi_kinds AS (SELECT *, {_NORMALIZED_LABEL} FROM (SELECT *, unnest(categories) AS label FROM pois)),
node_kinds AS (
    SELECT poi_id AS node_id, lon, lat, amenity AS label, {_NORMALIZED_LABEL}
    FROM node_locations JOIN node_amenities USING (poi_id)
    QUALIFY rank() OVER (PARTITION BY poi_id ORDER BY lon, lat) = 1),
candidates AS (
    SELECT DISTINCT poi_id, node_id, {distance("p", "n")} AS distance_m
    FROM poi_kinds p JOIN node_kinds n USING (kind) WHERE kind <> '' AND distance_m < 100),
tied AS (
    SELECT *, distance_m <= min(distance_m) OVER (PARTITION BY poi_id) + 1e-6 AS suits_poi,
           distance_m <= min(distance_m) OVER (PARTITION BY node_id) + 1e-6 AS suits_node
    FROM candidates)
SELECT poi_id, node_id, distance_m FROM tied
QUALIFY node_id = min(node_id) FILTER (suits_poi) OVER (PARTITION BY poi_id)
    AND poi_id = min(poi_id) FILTER (suits_node) OVER (PARTITION BY node_id)"""
