"""The visit and stay point queries as DuckDB SQL, by listing every pair of visits."""

from poiscape.plans.inputs_sql import (
    IS_LOCATED,
    NUMERIC_OBJECT,
    VISITS_CTE,
    distance,
    triples_subquery,
)

_PAIR_DISTANCE = distance("a", "b", earth_radius=6_372_800)
_PAIR_CONDITION = f"a.user_id = b.user_id AND a.end_ts < b.start_ts AND a.lat <> b.lat AND {_PAIR_DISTANCE} <= 1500"
_PAIR_COORDINATES = "a.lat AS lat1, a.lon AS lon1, b.lat AS lat2, b.lon AS lon2"
_VISIT_SUBJECT_PATTERN = r"^http://track\.example/user/([^/]+)/visit/[0-9]{1,18}$"
_TIMESTAMP_EXPR = r"""CASE WHEN object_kind = 'literal' AND NOT starts_with(object, '0000')
    AND regexp_full_match(object, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?Z?')
    THEN try_cast(object[:19] AS TIMESTAMP) END"""

GRAPH_VISITS = f"""
graph_visits AS MATERIALIZED (
    SELECT subject, regexp_extract(subject, '{_VISIT_SUBJECT_PATTERN}', 1) AS user_id,
           max({NUMERIC_OBJECT}) FILTER (predicate = 'http://track.example/def#latitude') AS lat,
           max({NUMERIC_OBJECT}) FILTER (predicate = 'http://track.example/def#longitude') AS lon,
           max({_TIMESTAMP_EXPR}) FILTER (predicate = 'http://track.example/def#startTime') AS start_ts,
           max({_TIMESTAMP_EXPR}) FILTER (predicate = 'http://track.example/def#endTime') AS end_ts
    FROM {triples_subquery("visit_lines")} WHERE regexp_matches(subject, '{_VISIT_SUBJECT_PATTERN}') GROUP BY subject
    HAVING {IS_LOCATED} AND start_ts IS NOT NULL AND end_ts IS NOT NULL),
lingering AS (
    SELECT *, epoch(end_ts) - epoch(start_ts) AS dwell FROM graph_visits WHERE dwell > 300)"""


def _build_stay_points_sql(pairs: str) -> str:
    return f"""
    SELECT lat1, lon1, lat2, lon2, (lat1 + lat2) / 2 AS lat, (lon1 + lon2) / 2 AS lon,
           count(*) AS support
    FROM {pairs} GROUP BY lat1, lon1, lat2, lon2 HAVING support > 1"""


STAY_POINT_CTES = f"""
pairs AS (
    SELECT a.user_id, {_PAIR_COORDINATES}, {_PAIR_DISTANCE} AS distance_m, least(a.dwell, b.dwell) AS dwell
    FROM lingering a JOIN lingering b ON {_PAIR_CONDITION}),
points AS MATERIALIZED ({_build_stay_points_sql("pairs")})"""

_CONSECUTIVE_PAIR_CTES = f"""{VISITS_CTE},
ordered AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY start_ts, end_ts, visit_id) AS turn
    FROM lingering),
steps AS (
    SELECT a.visit_id, b.visit_id AS next_visit_id, a.user_id, {_PAIR_COORDINATES}, {_PAIR_DISTANCE} AS distance_m
    FROM ordered a JOIN ordered b ON b.turn = a.turn + 1 AND {_PAIR_CONDITION})"""

VISITS_FROM_TRIPLES = f"WITH {GRAPH_VISITS} SELECT * FROM graph_visits"

DETECT_STAY_POINTS = f"WITH {GRAPH_VISITS}, {STAY_POINT_CTES} SELECT * FROM points"

LONG_VISITS = f"WITH {VISITS_CTE} SELECT * EXCLUDE (dwell), dwell / 60 AS dwell_minutes FROM lingering"

# The dwells whose percentiles are estimated.
DWELLS_PER_REGION = f"""WITH {VISITS_CTE}
SELECT floor(lat)::INTEGER AS cell_lat, floor(lon)::INTEGER AS cell_lon,
       list(dwell ORDER BY dwell) AS dwells
FROM usable WHERE dwell >= 0 GROUP BY ALL"""

VISIT_PAIRS = f"""WITH {VISITS_CTE}, {STAY_POINT_CTES}
SELECT user_id, lat1, lon1, lat2, lon2, count(*) AS n_pairs, max(distance_m) AS distance_m
FROM pairs GROUP BY ALL"""

VISIT_PAIRS_PER_USER = f"""WITH {VISITS_CTE}, {STAY_POINT_CTES}
SELECT user_id, n_long_visits, coalesce(n_pairs, 0) AS n_pairs, coalesce(n_routes, 0) AS n_routes,
       mean_distance_m
FROM (SELECT user_id, count(*) AS n_long_visits FROM lingering GROUP BY user_id)
LEFT JOIN (SELECT user_id, count(*) AS n_pairs,
                  count(DISTINCT (lat1, lon1, lat2, lon2)) AS n_routes,
                  favg(distance_m) AS mean_distance_m
           FROM pairs GROUP BY user_id) USING (user_id)"""

CONSECUTIVE_VISIT_PAIRS = f"WITH {_CONSECUTIVE_PAIR_CTES} SELECT * FROM steps"

STAY_POINTS = f"WITH {VISITS_CTE}, {STAY_POINT_CTES} SELECT * FROM points"

STAY_POINTS_CONSECUTIVE = (
    f"WITH {_CONSECUTIVE_PAIR_CTES} {_build_stay_points_sql('steps')}"
)

TOP_STAY_POINTS = f"""WITH {VISITS_CTE}, {STAY_POINT_CTES}
SELECT (row_number() OVER (ORDER BY support DESC, lat1, lon1, lat2, lon2))::INTEGER AS rank, *
FROM points
JOIN (SELECT lat1, lon1, lat2, lon2, count(DISTINCT user_id) AS n_users FROM pairs GROUP BY ALL)
USING (lat1, lon1, lat2, lon2)
QUALIFY rank <= 100"""

STAY_POINT_THRESHOLD_SWEEP = f"""WITH {VISITS_CTE}, {STAY_POINT_CTES},
limits AS (
    SELECT min_minutes, unnest([200, 500, 1500]) AS max_metres
    FROM (SELECT unnest([5, 15, 30]) AS min_minutes)),
found AS (
    SELECT min_minutes, max_metres, count(*) AS support
    FROM limits JOIN pairs ON dwell > 60 * min_minutes AND distance_m <= max_metres
    GROUP BY min_minutes, max_metres, lat1, lon1, lat2, lon2 HAVING support > 1)
SELECT min_minutes, max_metres, count(support) AS n_stay_points,
       coalesce(sum(support), 0)::BIGINT AS total_support
FROM limits LEFT JOIN found USING (min_minutes, max_metres) GROUP BY ALL"""

STAY_REGIONS = f"""WITH RECURSIVE {VISITS_CTE}, {STAY_POINT_CTES},
links AS (
    SELECT [lat1, lon1] AS place, [lat2, lon2] AS other, support FROM points
    UNION ALL SELECT [lat2, lon2], [lat1, lon1], 0 FROM points),
reachable AS (
    SELECT place, other FROM links
    UNION SELECT r.place, l.other FROM reachable r JOIN links l ON l.place = r.other)
SELECT place[1] AS lat, place[2] AS lon, region[1] AS region_lat, region[2] AS region_lon,
       count(*) OVER (PARTITION BY region) AS n_places,
       (sum(outgoing) OVER (PARTITION BY region))::BIGINT AS region_support
FROM (SELECT place, min(other) AS region FROM reachable GROUP BY place)
JOIN (SELECT place, sum(support) AS outgoing FROM links GROUP BY place) USING (place)"""
