"""DuckDB SQL equivalents of the RDF queries."""

from poiscape.plans.inputs_sql import (
    TRIPLE_COLUMNS,
    IS_EMPTY,
    IS_SIDECAR_FILE,
    IS_WELL_FORMED,
    REVIEW_PREDICATES,
    extract_id,
    predicate_is,
    triples_subquery,
)
from poiscape.plans.pois_sql import POI_PREFIX, POI_CTES
from poiscape.sources.tables import LINE_TABLES

READ_NTRIPLES = (
    f"SELECT line_id, {TRIPLE_COLUMNS} FROM {triples_subquery('review_lines', 'true')}"
)

READ_NTRIPLES_DIR = (
    f"SELECT file_name, {TRIPLE_COLUMNS} FROM {triples_subquery('poi_lines')}"
)

_ALL_LINES = " UNION ALL ".join(
    f"SELECT '{table_name}' AS source, * FROM {table_name}"
    for table_name in LINE_TABLES
)

VALIDATE_NTRIPLES = f"""
SELECT source, file_name, count(*) AS n_lines, count(*) FILTER (is_triple) AS n_well_formed,
       count(*) FILTER (is_empty) AS n_empty, n_lines - n_well_formed - n_empty AS n_malformed,
       min(line_id) FILTER (NOT is_triple AND NOT is_empty) AS first_bad_line_id,
       CASE WHEN {IS_SIDECAR_FILE} THEN 'ignored' WHEN n_malformed > 0 THEN 'rejected'
            ELSE 'accepted' END AS status
FROM (SELECT *, {IS_WELL_FORMED} AS is_triple, {IS_EMPTY} AS is_empty FROM ({_ALL_LINES}))
GROUP BY source, file_name"""

WRITE_NTRIPLES = rf"""
SELECT concat_ws(' ',
    CASE WHEN regexp_full_match(subject, '_:\w+') THEN subject ELSE '<' || subject || '>' END,
    '<' || predicate || '>',
    CASE object_kind WHEN 'iri' THEN '<' || object || '>' WHEN 'blank' THEN object
    ELSE concat('"',
        object.replace('\', '\\').replace('"', '\"').replace(chr(10), '\n').replace(chr(13), '\r'),
        '"', '@' || lang, '^^<' || datatype || '>') END,
    '.') AS line
FROM {triples_subquery("poi_lines")}"""

MATCH_TRIPLES = f"""
WITH map_graph AS MATERIALIZED {triples_subquery("map_lines")}
SELECT 'geometry' AS pattern, subject, predicate, object FROM map_graph
WHERE {predicate_is("http://geo.example/ont#asWKT")}
  AND NOT contains(subject, 'http://map.example/way/')
  AND NOT contains(subject, 'http://map.example/relation/')
UNION ALL SELECT 'amenity', subject, predicate, object FROM map_graph
WHERE contains(predicate, 'http://map.example/wiki/Key:amenity')
  AND contains(subject, 'http://map.example/node')
UNION ALL SELECT 'review', subject, predicate, object FROM {triples_subquery("review_lines")}
WHERE predicate IN {REVIEW_PREDICATES}"""

DISTINCT_TRIPLES = f"""
SELECT min(line_id) AS first_line_id, {TRIPLE_COLUMNS}, count(*) AS copies
FROM {triples_subquery("poi_lines")} GROUP BY ALL"""

# Exact counts for the values that approx_graph_profile estimates.
EXACT_GRAPH_PROFILE = " UNION ALL ".join(
    f"""SELECT '{table_name}' AS source, predicate, count(*) AS n_triples,
               count(DISTINCT subject) AS n_subjects, count(DISTINCT object) AS n_objects
        FROM {triples_subquery(table_name)} GROUP BY predicate"""
    for table_name in LINE_TABLES
)

MERGE_REVIEW_GRAPH = f"""WITH {POI_CTES}
SELECT subject, predicate, object, object_kind, NULL::VARCHAR AS datatype, lang FROM merged"""


def _build_subgraph_sql(poi_ids_query: str) -> str:
    return f"""WITH {POI_CTES},
    about_pois AS (
        SELECT {TRIPLE_COLUMNS} FROM provider WHERE subject IN (
            SELECT '{POI_PREFIX}' || poi_id || unnest(
                ['', '/address', '/phone', '/geometry', '/name', '/accuracy_info', '/brandname'])
            FROM ({poi_ids_query})))
    SELECT 'poi' AS section, * FROM about_pois
    UNION ALL SELECT DISTINCT 'term', {TRIPLE_COLUMNS} FROM provider WHERE subject IN (
        SELECT object FROM about_pois
        WHERE predicate = 'http://poi.example/def#category' AND object_kind = 'iri')"""


EXTRACT_POI_SUBGRAPH = _build_subgraph_sql(
    f"SELECT {extract_id('poi_ref', '')} AS poi_id FROM poi_requests"
)

EXTRACT_REGION_SUBGRAPH = _build_subgraph_sql("SELECT poi_id FROM in_city")
