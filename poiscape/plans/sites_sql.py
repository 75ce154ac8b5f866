"""DuckDB SQL equivalents of the neighbourhood and site queries, using brute-force joins."""

from poiscape.plans.inputs_sql import (
    DOCUMENTS_CTE,
    IS_LOCATED,
    MEMBERS_CTE,
    TARGETS_CTE,
    VENUES_CTE,
    VISITS_CTE,
    distance,
    within_200_m,
)
from poiscape.plans.mobility_sql import GRAPH_VISITS, STAY_POINT_CTES
from poiscape.plans.pois_sql import MAP_CTES

_COMPETITOR_PCT = "100 * n_competitors // nullif(n_neighbours, 0) AS competitor_pct"


def _build_neighbourhood_sql(sites_relation: str, group_keys: str) -> str:
    return f"""
    SELECT {group_keys}, count(m.amenity) AS n_neighbours, count(DISTINCT m.amenity) AS n_kinds,
           count(*) FILTER (contains(m.amenity, s.amenity)) AS n_competitors, {_COMPETITOR_PCT}
    FROM {sites_relation} s LEFT JOIN map_pois m ON {within_200_m("s", "m")} GROUP BY {group_keys}"""


def _build_competitor_condition(venue_alias: str, site_alias: str) -> str:
    return f"len(list_filter({venue_alias}.categories, lambda l: contains(l, {site_alias}.category))) > 0"


def _build_verdict_ctes(sites_query: str, members_query: str) -> str:
    """Build the ``boxes``, ``clustered``, ``near`` and ``verdicts`` CTEs.

    ``sites_query`` must return ``id``, ``category``, ``lat`` and ``lon`` columns.
    """
    centre_cols = ", ".join(
        f"round({axis}::VARCHAR::DECIMAL(38, 30), 3)::VARCHAR::DOUBLE AS site_{axis}"
        for axis in ("lat", "lon")
    )
    return f"""
    boxes AS (SELECT *, {centre_cols} FROM ({sites_query})),
    clustered AS ({members_query}),
    near AS (
        SELECT DISTINCT id, cluster_id
        FROM boxes JOIN (SELECT * FROM clustered WHERE {IS_LOCATED}) m
          ON m.lat >= site_lat - 0.05e0 AND m.lat < site_lat + 0.05e0
         AND m.lon > site_lon - 0.05e0 AND m.lon < site_lon + 0.05e0),
    verdicts AS (
        SELECT id, count(DISTINCT cluster_id) AS n_clusters,
               count(*) FILTER ({_build_competitor_condition("m", "s")}) AS n_competitors,
               max(m.rating) FILTER ({_build_competitor_condition("m", "s")}) AS best_rating,
               CASE WHEN n_clusters > 0 THEN coalesce(best_rating <= 3, true) END AS good_site
        FROM boxes s LEFT JOIN near USING (id) LEFT JOIN clustered m USING (cluster_id)
        GROUP BY id)"""


_ONE_SITE = (
    "(SELECT 1 AS id, 16.3738346e0 AS lon, 48.20817324e0 AS lat, 'bar' AS amenity)"
)

NEIGHBOURHOOD_REPORT = f"""WITH {MAP_CTES}
SELECT (SELECT count(*) FROM map_pois) AS n_pois, * EXCLUDE (id)
FROM ({_build_neighbourhood_sql(_ONE_SITE, "id")})"""

NEIGHBOURHOOD_REPORT_TARGETS = f"""WITH {MAP_CTES}, {TARGETS_CTE}
{_build_neighbourhood_sql("targets", "target_id")}"""

# Training data for the footfall model.
SITE_FEATURES_AND_VISITS = f"""WITH {MAP_CTES}, {TARGETS_CTE}, {VISITS_CTE}
SELECT target_id, n_neighbours, n_kinds, coalesce(competitor_pct, 0) AS competitor_pct, n_visits
FROM ({_build_neighbourhood_sql("targets", "target_id")})
JOIN (SELECT target_id, count(visit_id) AS n_visits
      FROM targets t LEFT JOIN lingering l ON {within_200_m("t", "l")} GROUP BY target_id)
USING (target_id) ORDER BY target_id"""

RANK_CANDIDATE_SITES = f"""WITH {MAP_CTES}, {TARGETS_CTE}
SELECT amenity, (row_number() OVER (
           PARTITION BY amenity
           ORDER BY competitor_pct, n_neighbours DESC, n_kinds DESC, target_id))::INTEGER AS rank,
       r.*
FROM ({_build_neighbourhood_sql("targets", "target_id")}) r JOIN targets USING (target_id)
WHERE n_neighbours > 0 AND amenity IS NOT NULL
QUALIFY rank <= 10"""

STAY_POINT_NEIGHBOURHOODS = f"""WITH {MAP_CTES}, {VISITS_CTE}, {STAY_POINT_CTES}
{_build_neighbourhood_sql("(SELECT *, 'bar' AS amenity FROM points)", "lat1, lon1, lat2, lon2, support")}"""

VENUE_NEIGHBOURHOODS = f"""WITH {VENUES_CTE}
SELECT a.poi_id, count(b.poi_id) AS n_neighbours,
       len(list_distinct(flatten(list(b.categories)))) AS n_kinds,
       count(*) FILTER (list_has_any(a.categories, b.categories)) AS n_competitors, {_COMPETITOR_PCT}
FROM located_venues a
LEFT JOIN located_venues b ON a.poi_id <> b.poi_id AND {within_200_m("a", "b")}
GROUP BY a.poi_id"""

VENUES_WITHIN_RADIUS = f"""WITH {VENUES_CTE}, {TARGETS_CTE}
SELECT target_id, poi_id, {distance("t", "v")} AS distance_m
FROM targets t JOIN located_venues v ON {within_200_m("t", "v")}"""

INTERESTING_VENUES = f"""WITH {VENUES_CTE}, {VISITS_CTE}, {STAY_POINT_CTES}
SELECT poi_id, cell_lat, cell_lon, (row_number() OVER (
           PARTITION BY cell_lat, cell_lon
           ORDER BY total_support DESC, rating DESC, poi_id))::INTEGER AS rank,
       rating, n_stay_points, total_support
FROM (SELECT poi_id, floor(v.lat)::INTEGER AS cell_lat, floor(v.lon)::INTEGER AS cell_lon, rating,
             count(*) AS n_stay_points, sum(support)::BIGINT AS total_support
      FROM located_venues v JOIN points p ON {within_200_m("v", "p")}
      WHERE rating > 3 GROUP BY ALL)
QUALIFY rank <= 10"""

VENUE_FOOTFALL = f"""WITH {VENUES_CTE}, {VISITS_CTE}
SELECT poi_id, count(*) AS n_visits, count(DISTINCT user_id) AS n_users,
       sum(dwell)::BIGINT AS dwell_seconds
FROM (SELECT poi_id, user_id, dwell
      FROM lingering l JOIN located_venues v ON {within_200_m("l", "v")}
      QUALIFY row_number() OVER (PARTITION BY visit_id ORDER BY {distance("l", "v")}, poi_id) = 1)
GROUP BY poi_id"""

MATCH_CATEGORY = f"""WITH {VENUES_CTE},
carried AS (SELECT poi_id, unnest(categories) AS label FROM catalogue)
SELECT search_name, poi_id, list(label ORDER BY label) AS matched
FROM (SELECT 'restaurant' AS search_name, * FROM carried WHERE contains(label, 'Indian Resturant')
      UNION ALL SELECT 'drinks', * FROM carried WHERE regexp_matches(label, '^(Wine|Beer)[ ,]')
      UNION ALL SELECT 'bar', * FROM carried WHERE contains(label, 'Bar'))
GROUP BY ALL"""

NEAREST_COMPETITOR = f"""WITH {VENUES_CTE}, {TARGETS_CTE},
rivals AS (
    SELECT category, v.*
    FROM (SELECT DISTINCT category FROM targets) c JOIN located_venues v ON {_build_competitor_condition("v", "c")})
SELECT target_id, poi_id, CASE WHEN poi_id IS NOT NULL THEN {distance("t", "v")} END AS distance_m,
       rating
FROM targets t LEFT JOIN rivals v USING (category)
QUALIFY row_number() OVER (PARTITION BY target_id ORDER BY distance_m, poi_id) = 1"""

_TRADE_AREA_CTES = _build_verdict_ctes(
    "SELECT target_id AS id, * FROM targets",
    "SELECT * FROM members WHERE run_name = 'trade_area'",
)

CLUSTERS_NEAR = f"""WITH {MEMBERS_CTE}, {TARGETS_CTE}, {_TRADE_AREA_CTES}
SELECT id AS target_id, cluster_id FROM near"""

SITE_VERDICTS = f"""WITH {MEMBERS_CTE}, {TARGETS_CTE}, {_TRADE_AREA_CTES}
SELECT id AS target_id, * EXCLUDE (id) FROM verdicts"""

_DISTRICT_CTES = _build_verdict_ctes(
    "SELECT [lat1, lon1, lat2, lon2] AS id, 'Indian Resturant' AS category, * FROM points",
    "SELECT * REPLACE ([doc_id, cluster_pos] AS cluster_id) FROM entries",
)

RECOMMEND_SITES = f"""WITH {GRAPH_VISITS}, {STAY_POINT_CTES}, {DOCUMENTS_CTE}, {_DISTRICT_CTES}
SELECT lat1, lon1, lat2, lon2, support, site_lat, site_lon, verdicts.* EXCLUDE (id)
FROM boxes JOIN verdicts USING (id)"""
