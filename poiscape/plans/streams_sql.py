"""DuckDB SQL for the final output tables of streaming jobs that have no equivalent batch query."""

from poiscape.plans.inputs_sql import (
    TRIPLE_COLUMNS,
    TARGETS_CTE,
    VISITS_CTE,
    triples_subquery,
    within_200_m,
)
from poiscape.plans.pois_sql import POI_CTES

INGESTED_TRIPLES = (
    f"SELECT DISTINCT {TRIPLE_COLUMNS} FROM {triples_subquery('poi_lines')}"
)

POIS_WITH_REVIEWS = f"""WITH {POI_CTES}
SELECT *, true AS reviewed FROM enriched
UNION ALL SELECT *, false FROM pois ANTI JOIN enriched USING (poi_id)"""

TARGET_FOOTFALL = f"""WITH {VISITS_CTE}, {TARGETS_CTE}
SELECT target_id, start_ts::DATE AS visit_date, count(*) AS n_visits,
       count(DISTINCT user_id) AS n_users
FROM targets t JOIN lingering v ON {within_200_m("t", "v")} GROUP BY ALL"""
