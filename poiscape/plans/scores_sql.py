"""DuckDB SQL equivalents of the scoring queries, using the standard metric definitions."""

from poiscape.plans.inputs_sql import DOCUMENTS_CTE, MEMBERS_CTE, SET_LABEL

_F_SCORE = "CASE WHEN tp > 0 THEN 3.25e0 * tp / (3.25e0 * tp + 2.25e0 * fn + fp) END AS f_score"


def _build_score_ctes(members_query: str) -> str:
    """Build the ``cells``, ``sums`` and ``scores`` CTEs.

    ``members_query`` must return ``run_name``, ``cluster_id`` and ``label`` columns.
    """
    return f"""
    cells AS (
        SELECT run_name, cluster_id, label, count(*) AS n,
               (sum(n) OVER (PARTITION BY run_name, cluster_id))::BIGINT AS cluster_size,
               (sum(n) OVER (PARTITION BY run_name, label))::BIGINT AS label_total,
               (sum(n) OVER (PARTITION BY run_name))::BIGINT AS n_pois,
               row_number() OVER (PARTITION BY run_name, cluster_id ORDER BY n DESC, label) = 1
                   AS leads
        FROM ({members_query}) GROUP BY run_name, cluster_id, label),
    sums AS (
        SELECT run_name, n_pois, count(DISTINCT cluster_id) AS n_clusters,
               (sum(n) FILTER (leads))::BIGINT AS n_majority,
               fsum(n / n_pois * ln(n_pois / cluster_size)) AS cluster_entropy,
               fsum(n / n_pois * ln(n_pois / label_total)) AS label_entropy,
               fsum(n / n_pois * ln(n_pois * n / (cluster_size * label_total)))
                   AS mutual_information,
               (sum(n * (n - 1)) // 2)::BIGINT AS tp,
               (sum(n * (cluster_size - n)) // 2)::BIGINT AS fp,
               (sum(n * (label_total - n)) // 2)::BIGINT AS fn,
               (sum(n * (n_pois - cluster_size - label_total + n)) // 2)::BIGINT AS tn
        FROM cells GROUP BY run_name, n_pois),
    scores AS (
        SELECT *, n_majority / n_pois AS purity,
               coalesce(mutual_information / nullif((cluster_entropy + label_entropy) / 2, 0), 1)
                   AS nmi,
               (tp + tn) / nullif(tp + fp + fn + tn, 0) AS rand_index,
               tp / nullif(tp + fp, 0) AS pair_precision, tp / nullif(tp + fn, 0) AS pair_recall,
               {_F_SCORE}
        FROM sums)"""


_RUN_SCORE_CTES = f"{MEMBERS_CTE}, {_build_score_ctes(f'SELECT *, {SET_LABEL} AS label FROM members')}"

CLUSTER_CONTINGENCY = f"WITH {_RUN_SCORE_CTES} SELECT * EXCLUDE (leads) FROM cells"

CLUSTER_PURITY = f"WITH {_RUN_SCORE_CTES} SELECT run_name, n_pois, n_clusters, n_majority, purity FROM scores"

CLUSTER_NMI = f"""WITH {_RUN_SCORE_CTES}
SELECT run_name, cluster_entropy, label_entropy, mutual_information, nmi FROM scores"""

CLUSTER_PAIR_SCORES = f"""WITH {_RUN_SCORE_CTES}
SELECT run_name, tp, fp, fn, tn, rand_index, pair_precision, pair_recall, f_score FROM scores"""

CLUSTER_F_SCORE_MAJORITY = f"""WITH {_RUN_SCORE_CTES}
SELECT *, {_F_SCORE} FROM (
    SELECT run_name, tp, fp, coalesce(missed, 0)::BIGINT AS fn
    FROM scores LEFT JOIN (
        SELECT run_name, sum(a.n * b.n) AS missed FROM cells a JOIN cells b USING (run_name, label)
        WHERE a.cluster_id < b.cluster_id AND (a.leads OR b.leads) GROUP BY run_name
    ) USING (run_name))"""

WRITE_METRICS_CSV = f"""WITH {_RUN_SCORE_CTES}
SELECT run_name AS algorithm, purity, nmi, rand_index, f_score FROM scores"""

_LABELLED_ENTRIES = f"""
    SELECT doc_id AS run_name, cluster_pos AS cluster_id, {SET_LABEL} AS label FROM entries"""

SCORE_CLUSTER_DOCS = f"""WITH {DOCUMENTS_CTE}, {_build_score_ctes(_LABELLED_ENTRIES)}
SELECT run_name AS doc_id, n_pois, n_clusters, purity, nmi, rand_index, f_score FROM scores"""

_SHARED_MEMBERS = """
    SELECT [a.run_name, b.run_name] AS run_name, a.cluster_id, b.cluster_id AS label
    FROM members a JOIN members b USING (poi_id) WHERE a.run_name < b.run_name"""

RUN_AGREEMENT = f"""WITH {MEMBERS_CTE}, {_build_score_ctes(_SHARED_MEMBERS)}
SELECT run_name[1] AS run_a, run_name[2] AS run_b, n_pois, rand_index, nmi FROM scores"""
