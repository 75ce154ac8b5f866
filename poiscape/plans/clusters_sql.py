"""DuckDB SQL equivalents of the queries on stored clustering runs."""

from poiscape.plans.inputs_sql import DOCUMENTS_CTE, MEMBERS_CTE, SET_LABEL

_SIZES_CTE = f"""{MEMBERS_CTE},
sizes AS (
    SELECT run_name, cluster_id, count(*) AS cluster_size,
           row_number() OVER (PARTITION BY run_name ORDER BY cluster_size, cluster_id) AS size_rank,
           count(*) OVER (PARTITION BY run_name) AS n_clusters
    FROM members GROUP BY run_name, cluster_id)"""

_SECTORS_CTE = (
    f"{MEMBERS_CTE}, sectors AS (SELECT * FROM members WHERE run_name = 'sector')"
)

_CSV_COLUMNS = (
    f"lat AS latitude, lon AS longitude, nullif({SET_LABEL}, '') AS categories"
)


def _format_double(expr: str) -> str:
    """Build SQL that formats a double as its shortest decimal string.

    Nonzero magnitudes below 0.001 use scientific notation, e.g. 1.5E-4.
    """
    digits = rf"ltrim(regexp_replace(abs({expr})::VARCHAR, '\.|e.*', '', 'g'), '0')"
    exponent = f"split_part(printf('%.15e', {expr}), 'e', 2)::INTEGER"
    return f"""CASE WHEN {expr} = 0 OR abs({expr}) >= 0.001e0 THEN {expr}::VARCHAR
        ELSE if({expr} < 0, '-', '') || {digits}[1] || '.'
             || coalesce(nullif({digits}[2:], ''), '0') || 'E' || {exponent} END"""


ATTACH_CLUSTERS = f"WITH {MEMBERS_CTE} SELECT * FROM members"

CLUSTER_MEMBERS = f"""WITH {MEMBERS_CTE}
SELECT cluster_id, list(poi_id ORDER BY poi_id) AS poi_ids, count(*) AS cluster_size,
       count(*) OVER () AS n_clusters
FROM members WHERE run_name = 'trade_area' GROUP BY cluster_id"""

CLUSTERS_BY_SIZE = f"WITH {_SIZES_CTE} SELECT * FROM sizes"

CLUSTER_PROFILES = f"""WITH {_SIZES_CTE}
SELECT run_name, cluster_id, (row_number() OVER (
           PARTITION BY run_name, cluster_id ORDER BY count(*) DESC, label))::INTEGER AS rank,
       label, count(*) AS n_venues, count(*) / cluster_size AS share
FROM (SELECT run_name, cluster_id, unnest(categories) AS label FROM members)
JOIN sizes USING (run_name, cluster_id)
GROUP BY run_name, cluster_id, label, cluster_size
QUALIFY rank <= 5"""

ASSIGN_NEW_VENUES = f"""WITH {_SECTORS_CTE},
sizes AS (SELECT cluster_id, count(*) AS size FROM sectors GROUP BY cluster_id),
centres AS (
    SELECT cluster_id, label, count(label) / size AS share
    FROM sizes LEFT JOIN (SELECT cluster_id, unnest(categories) AS label FROM sectors)
    USING (cluster_id) GROUP BY cluster_id, label, size),
distances AS (
    SELECT poi_id, cluster_id,
           len(categories) + sum(pow(share - has, 2) - has) AS sq_distance
    FROM (SELECT *, coalesce(list_contains(categories, label), false)::INTEGER AS has
          FROM catalogue JOIN centres
            ON len(categories) > 0 AND poi_id NOT IN (SELECT poi_id FROM sectors))
    GROUP BY poi_id, categories, cluster_id
    QUALIFY sq_distance <= min(sq_distance) OVER (PARTITION BY poi_id) + 1e-9)
SELECT * FROM distances QUALIFY row_number() OVER (PARTITION BY poi_id ORDER BY cluster_id) = 1"""

READ_CLUSTER_DOCS = f"WITH {DOCUMENTS_CTE} SELECT * FROM entries"

VALIDATE_CLUSTER_DOCS = f"""WITH {DOCUMENTS_CTE},
listed_sizes AS (
    SELECT doc_id, doc, coalesce(
        list(len(c.listed) ORDER BY cluster_pos) FILTER (cluster_pos IS NOT NULL), []) AS sizes
    FROM documents LEFT JOIN document_clusters c USING (doc_id) GROUP BY doc_id, doc)
SELECT doc_id, len(sizes) AS n_clusters,
       CASE WHEN sizes IS NOT NULL THEN coalesce(list_sum(sizes), 0)::BIGINT END AS n_entries,
       CASE WHEN doc IS NULL THEN 'unreadable'
            WHEN (doc ->> 'numOfClusters')::INTEGER IS DISTINCT FROM len(sizes) THEN 'wrong_count'
            WHEN json_extract_string(doc, '$.clusterSizes[*]')::BIGINT[] IS DISTINCT FROM sizes
                THEN 'wrong_sizes'
            WHEN doc_id IN (SELECT doc_id FROM entries GROUP BY doc_id
                            HAVING count(poi_id) > count(DISTINCT poi_id)) THEN 'repeated_poi'
            WHEN sizes <> list_sort(sizes) THEN 'unsorted'
            ELSE 'ok' END AS status
FROM cluster_docs LEFT JOIN listed_sizes USING (doc_id)"""

CLUSTER_JSON_TO_CSV = f"""WITH {DOCUMENTS_CTE}
SELECT doc_id, poi_id, {_CSV_COLUMNS} FROM entries WHERE cluster_pos = 0"""

WRITE_CLUSTERS_JSON = f"""WITH {_SIZES_CTE}
SELECT run_name, poi_id, n_clusters, size_rank - 1 AS cluster_pos, cluster_id, cluster_size,
       lon, lat, categories, rating
FROM members JOIN sizes USING (run_name, cluster_id)"""

WRITE_CLUSTERS_CSV = (
    f"WITH {_SECTORS_CTE} SELECT poi_id, cluster_id, {_CSV_COLUMNS} FROM sectors"
)

CLUSTERS_TO_TRIPLES = f"""WITH {_SECTORS_CTE}
SELECT 'http://clustering.example/poi/' || poi_id AS subject,
       'http://clustering.example/hasCategories' AS predicate,
       coalesce(array_to_string(categories, ','), '') AS object, cluster_id
FROM sectors
UNION ALL
SELECT 'http://clustering.example/poi/' || poi_id, 'http://clustering.example/hasCoordinate/',
       '(' || {_format_double("lat")} || ',' || {_format_double("lon")} || ')', cluster_id
FROM sectors WHERE lat IS NOT NULL"""
