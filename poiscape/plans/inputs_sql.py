"""Common table expressions that the SQL twins of the queries start from, in DuckDB's dialect.

Each table of a data folder is expected as a view under its own name, in a UTC session.
"""

from __future__ import annotations

_IRI = r'<([^\x00-\x20<>"{}|^`\\]+)>'
_BLANK = r"(_:[A-Za-z0-9_]+)"
_HEX = "[0-9a-fA-F]"
_BMP_CODE_POINT = f"(?:[0-9a-cA-CefEF]{_HEX}|[dD][0-7]){_HEX}{{2}}"
_ESCAPE = rf"\\(?:[tbnrf\x22\x27\\]|(?:u|U0000){_BMP_CODE_POINT}|U00(?:0[1-9a-fA-F]|10){_HEX}{{4}})"
_LITERAL = (
    rf'"((?:[^"\\\n\r]|{_ESCAPE})*)"(?:@([A-Za-z]+(?:-[A-Za-z0-9]+)*)|\^\^{_IRI})?'
)
_LINE = r"[ \t]*".join(
    [
        "^",
        f"(?:{_IRI}|{_BLANK})",
        _IRI,
        f"(?:{_IRI}|{_BLANK}|{_LITERAL})",
        r"\.",
        "(?:#(?s:.*))?$",
    ]
)
_NUMBER = r"[+-]?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"

IS_WELL_FORMED = f"regexp_matches(line, '{_LINE}')"
IS_EMPTY = r"regexp_full_match(line, '[ \t]*(#(?s:.*))?')"
IS_SIDECAR_FILE = (
    r"(contains(file_name, 'SUCCESS') OR regexp_matches(file_name, '\.[cC][rR][cC]$'))"
)
# Parquet statistics leave out NaN, so DuckDB may skip a range test alone as always true.
IS_LOCATED = (
    "(isfinite(lon + lat) AND lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90)"
)
TRIPLE_COLUMNS = "subject, predicate, object, object_kind, datatype, lang"
REVIEW_PREDICATES = (
    "('http://poi.example/hasReviewCategory', 'http://poi.example/hasRating')"
)


def triples_subquery(table: str, condition: str = f"NOT {IS_SIDECAR_FILE}") -> str:
    """A subquery with the ``line_id``, ``file_name`` and six fields of a table's triples."""
    return rf"""(
    SELECT line_id, file_name, m.iri || m.blank AS subject, m.predicate AS predicate,
           m.object_iri || m.object_blank || coalesce(array_to_string(list_transform(
               regexp_extract_all(m.text, '[^\\]+|\\u....|\\U........|\\.'),
               lambda piece: CASE
                   WHEN piece[1] <> '\' THEN piece
                   WHEN piece[2] IN ('u', 'U') THEN chr(try_cast('0x' || piece[3:] AS INTEGER))
                   ELSE translate(piece[2], 'tbnrf', E'\t\b\n\r\f')
               END), ''), '') AS object,
           CASE WHEN m.object_iri <> '' THEN 'iri' WHEN m.object_blank <> '' THEN 'blank'
                ELSE 'literal' END AS object_kind,
           nullif(m.datatype, '') AS datatype, nullif(m.lang, '') AS lang
    FROM (SELECT line_id, file_name,
                 regexp_extract(line, '{_LINE}', ['iri', 'blank', 'predicate', 'object_iri',
                                                  'object_blank', 'text', 'lang', 'datatype']) AS m
          FROM {table} WHERE {condition} AND {IS_WELL_FORMED}))"""


def predicate_is(iri: str) -> str:
    """The predicate is ``iri`` in any ASCII case."""
    return f"(lower(predicate) = '{iri.lower()}' AND strlen(predicate) = {len(iri)})"


def extract_id(text: str, prefix: str, suffix: str = "") -> str:
    pattern = rf"^\Q{prefix}\E([0-9]{{1,18}}){suffix}$"
    return f"try_cast(regexp_extract({text}, '{pattern}', 1) AS BIGINT)"


NUMERIC_OBJECT = f"""CASE WHEN object_kind = 'literal' AND regexp_full_match(object, '{_NUMBER}')
    AND isfinite(try_cast(object AS DOUBLE)) THEN try_cast(object AS DOUBLE) END"""


def locations_query(graph: str, prefix: str, suffix: str) -> str:
    """A query for ``poi_id``, ``lon`` and ``lat`` of each usable geometry triple."""
    point = rf"regexp_extract(object, '^POINT ?\(({_NUMBER}) ({_NUMBER})\)$', ['lon', 'lat'])"
    return f"""
    SELECT * FROM (
        SELECT {extract_id("subject", prefix, suffix)} AS poi_id,
               try_cast({point}.lon AS DOUBLE) AS lon, try_cast({point}.lat AS DOUBLE) AS lat
        FROM {graph}
        WHERE {predicate_is("http://geo.example/ont#asWKT")} AND object_kind = 'literal')
    WHERE poi_id IS NOT NULL AND {IS_LOCATED}"""


def distance(one: str, other: str, earth_radius: int = 6_371_000) -> str:
    """Great-circle metres between the ``lat`` and ``lon`` of two table aliases."""
    return f"""(2 * {earth_radius} * asin(sqrt(least(1,
        pow(sin(radians({other}.lat - {one}.lat) / 2), 2)
        + cos(radians({one}.lat)) * cos(radians({other}.lat))
        * pow(sin(radians({other}.lon - {one}.lon) / 2), 2)))))"""


def within_200_m(one: str, other: str) -> str:
    return f"""{other}.lat BETWEEN {one}.lat - 0.002 AND {one}.lat + 0.002
        AND {distance(one, other)} < 200"""


def category_set(labels: str) -> str:
    return f"coalesce(list_sort(list_distinct({labels})), []::VARCHAR[])"


SET_LABEL = "coalesce(array_to_string(categories, ';'), '')"

VENUES_CTE = f"""
catalogue AS (
    SELECT poi_id, CASE WHEN {IS_LOCATED} THEN lon END AS lon,
           CASE WHEN {IS_LOCATED} THEN lat END AS lat, {category_set("categories")} AS categories,
           CASE WHEN isfinite(rating) THEN rating END AS rating
    FROM venues),
located_venues AS (SELECT * FROM catalogue WHERE lat IS NOT NULL)"""

MEMBERS_CTE = f"""{VENUES_CTE},
members AS (
    SELECT run_name, poi_id, cluster_id, lon, lat, categories, rating
    FROM (SELECT run_name, poi_id, min(cluster_id) AS cluster_id FROM venue_clusters
          WHERE cluster_id IS NOT NULL GROUP BY ALL)
    JOIN catalogue USING (poi_id))"""

TARGETS_CTE = f"targets AS (SELECT * FROM site_targets WHERE {IS_LOCATED})"

VISITS_CTE = f"""
usable AS (
    SELECT *, epoch(end_ts)::BIGINT - epoch(start_ts)::BIGINT AS dwell
    FROM (SELECT DISTINCT visit_id, user_id, lat, lon,
                 date_trunc('second', start_ts::TIMESTAMP) AS start_ts,
                 date_trunc('second', end_ts::TIMESTAMP) AS end_ts
          FROM visits
          WHERE {IS_LOCATED} AND user_id IS NOT NULL AND start_ts IS NOT NULL
            AND end_ts IS NOT NULL)),
lingering AS (SELECT * FROM usable WHERE dwell > 300)"""

_ENTRY_PATH = "$.clusters[*].poi_in_cluster[*]"
_INTEGER_TYPES = "'BIGINT', 'UBIGINT'"
_JSON_TYPES = {
    "$.numOfClusters": _INTEGER_TYPES,
    "$.clusterSizes": "'ARRAY'",
    "$.clusterSizes[*]": _INTEGER_TYPES,
    "$.clusters": "'ARRAY'",
    "$.clusters[*]": "'OBJECT'",
    "$.clusters[*].cluster_id": _INTEGER_TYPES,
    "$.clusters[*].poi_in_cluster": "'ARRAY'",
    _ENTRY_PATH: "'OBJECT'",
    f"{_ENTRY_PATH}.poi_id": _INTEGER_TYPES,
    f"{_ENTRY_PATH}.coordinate": "'OBJECT'",
    f"{_ENTRY_PATH}.coordinate.longitude": f"{_INTEGER_TYPES}, 'DOUBLE'",
    f"{_ENTRY_PATH}.coordinate.latitude": f"{_INTEGER_TYPES}, 'DOUBLE'",
    f"{_ENTRY_PATH}.categories": "'OBJECT'",
    f"{_ENTRY_PATH}.categories.categories": "'ARRAY'",
    f"{_ENTRY_PATH}.categories.categories[*]": "'VARCHAR'",
    f"{_ENTRY_PATH}.review": f"{_INTEGER_TYPES}, 'DOUBLE'",
}
_IS_WELL_TYPED = " AND ".join(
    (
        f"list_has_all([{types}, 'NULL'], json_type(doc, '{path}'))"
        if "*" in path
        else f"coalesce(json_type(doc, '{path}'), 'NULL') IN ({types}, 'NULL')"
    )
    for path, types in _JSON_TYPES.items()
)

DOCUMENTS_CTE = f"""
documents AS (
    SELECT doc_id, doc,
           list_filter(json_extract(doc, '$.clusters[*]'),
                       lambda c: json_type(c) = 'OBJECT') AS listed
    FROM (SELECT doc_id, CASE WHEN json_valid(body) THEN body END AS doc FROM cluster_docs)
    WHERE json_type(doc) = 'OBJECT' AND {_IS_WELL_TYPED}),
document_clusters AS (
    SELECT doc_id, cluster_pos, (c ->> 'cluster_id')::INTEGER AS cluster_id,
           list_filter(json_extract(c, '$.poi_in_cluster[*]'),
                       lambda e: json_type(e) = 'OBJECT') AS listed
    FROM (SELECT doc_id, unnest(range(len(listed)))::INTEGER AS cluster_pos, unnest(listed) AS c
          FROM documents)),
entries AS (
    SELECT doc_id, cluster_pos, entry_pos, cluster_id, (e ->> 'poi_id')::BIGINT AS poi_id,
           (e ->> '$.coordinate.longitude')::DOUBLE AS lon,
           (e ->> '$.coordinate.latitude')::DOUBLE AS lat,
           {category_set("json_extract_string(e, '$.categories.categories[*]')")} AS categories,
           (e ->> 'review')::DOUBLE AS rating
    FROM (SELECT doc_id, cluster_pos, cluster_id,
                 unnest(range(len(listed)))::INTEGER AS entry_pos, unnest(listed) AS e
          FROM document_clusters))"""
