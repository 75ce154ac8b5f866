"""DuckDB SQL equivalents of the similarity queries, using brute-force pairwise comparison."""

from poiscape.plans.inputs_sql import (
    DOCUMENTS_CTE,
    VENUES_CTE,
    category_set,
    distance,
    within_200_m,
)

_JACCARD = """len(list_intersect(a.categories, b.categories))
    / nullif(len(list_distinct(a.categories || b.categories)), 0)"""

_LINKS_CTE = """
links AS (
    SELECT src, dst, max(similarity) AS weight
    FROM (SELECT src, dst, similarity FROM venue_pairs
          UNION ALL SELECT dst, src, similarity FROM venue_pairs)
    WHERE src <> dst AND isfinite(similarity) AND similarity BETWEEN 0 AND 1 GROUP BY src, dst)"""

JACCARD_PAIRS = f"""WITH {VENUES_CTE},
sets AS (SELECT categories, min(poi_id) AS id, count(*) AS n FROM catalogue GROUP BY categories)
SELECT a.id AS src, b.id AS dst, {_JACCARD} AS similarity, a.n AS n_src, b.n AS n_dst
FROM sets a JOIN sets b ON a.id < b.id AND list_has_any(a.categories, b.categories)"""

SIMILAR_SETS = (
    f"SELECT src, dst, similarity FROM ({JACCARD_PAIRS}) WHERE similarity >= 0.5"
)

JACCARD_DISTANCE_MATRIX = f"""WITH {DOCUMENTS_CTE},
pois AS (
    SELECT doc_id, poi_id, {category_set("flatten(list(categories))")} AS categories
    FROM entries WHERE poi_id IS NOT NULL GROUP BY doc_id, poi_id)
SELECT doc_id, a.poi_id AS src, b.poi_id AS dst, {_JACCARD} AS similarity,
       1 - similarity AS distance
FROM pois a JOIN pois b USING (doc_id) WHERE a.poi_id < b.poi_id"""

SIMILAR_VENUES_TOP_K = f"""WITH {VENUES_CTE},
carried AS (SELECT poi_id, len(categories) AS size, unnest(categories) AS label FROM catalogue)
SELECT poi_id,
       (row_number() OVER (
           PARTITION BY poi_id ORDER BY similarity DESC, other_id))::INTEGER AS rank,
       other_id, similarity
FROM (SELECT a.poi_id, b.poi_id AS other_id, count(*) / (a.size + b.size - count(*)) AS similarity
      FROM carried a JOIN carried b ON a.label = b.label AND a.poi_id <> b.poi_id
      GROUP BY a.poi_id, b.poi_id, a.size, b.size)
QUALIFY rank <= 5"""

SIMILAR_VENUES_NEARBY = f"""WITH {VENUES_CTE}
SELECT a.poi_id AS src, b.poi_id AS dst, {_JACCARD} AS similarity,
       {distance("a", "b")} AS distance_m
FROM located_venues a JOIN located_venues b ON {within_200_m("a", "b")}
WHERE src < dst AND similarity >= 0.5"""

SIMILARITY_COMPONENTS = f"""WITH RECURSIVE {_LINKS_CTE},
reached (poi_id, component_id) USING KEY (poi_id) AS (
    SELECT DISTINCT src, src FROM links
    UNION ALL
    SELECT l.dst, min(r.component_id)
    FROM reached r JOIN links l ON l.src = r.poi_id AND l.weight >= 0.8e0
    JOIN recurring.reached known ON known.poi_id = l.dst AND r.component_id < known.component_id
    GROUP BY l.dst)
SELECT *, count(*) OVER (PARTITION BY component_id) AS component_size FROM reached"""

_SELECT_NORMALIZED_SCORES = "SELECT poi_id, degree, coalesce(raw / nullif(sum(raw) OVER (), 0), 0) AS score FROM"
_ITERATION_CTES = ", ".join(
    f"""step{step + 1} AS ({_SELECT_NORMALIZED_SCORES} (
        SELECT src AS poi_id, sum(weight) AS degree,
               sum(weight * score) / nullif(sum(weight), 0) AS raw
        FROM links JOIN step{step} ON dst = poi_id GROUP BY src))"""
    for step in range(5)
)

_SCORES = f"""
step0 AS ({_SELECT_NORMALIZED_SCORES} (
    SELECT src AS poi_id, sum(weight) AS degree, sum(weight) AS raw FROM links GROUP BY src)),
{_ITERATION_CTES}
SELECT * FROM step5"""

POWER_ITERATION_SCORES = f"WITH {_LINKS_CTE}, {_SCORES}"

CATEGORY_POWER_SCORES = f"""WITH {VENUES_CTE},
carried AS (SELECT poi_id, len(categories) AS size, unnest(categories) AS label FROM catalogue),
links AS MATERIALIZED (
    SELECT a.poi_id AS src, b.poi_id AS dst,
           count(*) FILTER (a.poi_id <> b.poi_id) / (a.size + b.size - count(*)) AS weight
    FROM carried a JOIN carried b USING (label) GROUP BY a.poi_id, b.poi_id, a.size, b.size),
{_SCORES}"""
