"""DuckDB reference SQL for the encoding and clustering queries with a unique correct result."""

from poiscape.plans.inputs_sql import VENUES_CTE, within_200_m

ENCODE_MULTI_HOT = f"""WITH {VENUES_CTE},
vocabulary AS (SELECT list_sort(list_distinct(flatten(list(categories)))) AS words FROM catalogue)
SELECT poi_id, len(words)::INTEGER AS n_dims,
       list_transform(categories, lambda label: list_position(words, label) - 1) AS indices
FROM (SELECT *, (SELECT words FROM vocabulary) AS words FROM catalogue)"""

DENSE_AREAS = f"""WITH RECURSIVE {VENUES_CTE},
close AS MATERIALIZED (
    SELECT a.poi_id, b.poi_id AS other
    FROM located_venues a JOIN located_venues b ON {within_200_m("a", "b")}),
cores AS (SELECT poi_id FROM close GROUP BY poi_id HAVING count(*) >= 10),
steps AS MATERIALIZED (SELECT * FROM close WHERE other IN (FROM cores)),
reached(poi_id, area_id) AS (
    SELECT poi_id, poi_id FROM steps GROUP BY poi_id HAVING min(other) = poi_id
    UNION SELECT s.poi_id, area_id FROM reached r JOIN steps s ON s.other = r.poi_id),
areas AS (
    SELECT poi_id, min(area_id) AS area_id, count(*) OVER (PARTITION BY min(area_id)) AS area_size
    FROM reached GROUP BY poi_id)
SELECT poi_id,
       CASE WHEN poi_id IN (FROM cores) THEN 'core' WHEN area_id IS NULL THEN 'noise'
            ELSE 'border' END AS role,
       area_id, area_size
FROM located_venues LEFT JOIN areas USING (poi_id)"""
