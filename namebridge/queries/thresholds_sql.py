"""DuckDB SQL for the quality and cost metrics of similarity-only linking."""

from namebridge.queries import steps_sql as steps
from namebridge.queries.steps_sql import build_query


def _build_cost_ctes(thresholds: str) -> str:
    """Return the labelled CTEs plus ``outcomes`` (per record and threshold) and ``curve`` (counts per threshold)."""
    return f"""{steps.labelled()},
    outcomes AS (
        SELECT *, CASE WHEN tfidf_similarity >= {thresholds}[step + 1]
                       THEN if(candidate_company_id = company_id, 'tp', 'fp')
                       ELSE if(company_id = -1, 'tn', 'fn') END AS outcome
        FROM (SELECT id, company_id, candidate_company_id, tfidf_similarity, unnest(range(len({thresholds}))) AS step
              FROM links)),
    curve AS (
        SELECT step::int AS step, {thresholds}[step + 1] AS threshold, 5 * fp + fn AS cost, fp, fn, tp, tn
        FROM (SELECT step, count(*) FILTER (outcome = 'fp') AS fp, count(*) FILTER (outcome = 'fn') AS fn,
                     count(*) FILTER (outcome = 'tp') AS tp, count(*) FILTER (outcome = 'tn') AS tn
              FROM range(len({thresholds})) sweep(step) LEFT JOIN outcomes USING (step) GROUP BY step))"""


_THRESHOLD_SWEEP_CTES = _build_cost_ctes(
    "list_transform(range(500), lambda i: i / 499)"
)

BEST_CANDIDATES = build_query(
    steps.labelled(),
    """SELECT train_index, company_id AS true_company_id, links.candidate_company_id, links.tfidf_similarity,
              next.candidate_company_id AS runner_up_company_id, next.tfidf_similarity AS runner_up_similarity
       FROM links LEFT JOIN (FROM candidates WHERE candidate_rank = 2) next USING (id)""",
)

SIMILARITY_ROC_AUC = build_query(
    steps.labelled(),
    """ranked AS (
        SELECT match, rank() OVER (ORDER BY tfidf_similarity)
                      + (count(*) OVER (PARTITION BY tfidf_similarity) - 1) / 2 AS mid_rank
        FROM pairs)""",
    """SELECT count(*) FILTER (match = 1) AS positives, count(*) FILTER (match = 0) AS negatives,
              (sum(match * mid_rank) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS roc_auc
       FROM ranked""",
)

COST_AT_THRESHOLD = build_query(
    _build_cost_ctes("[0.7::double]"), "SELECT * EXCLUDE (step) FROM curve"
)

COST_CURVE = build_query(_THRESHOLD_SWEEP_CTES, "SELECT * EXCLUDE (tn) FROM curve")

BEST_THRESHOLD = f"{COST_CURVE} ORDER BY cost, step LIMIT 1"

COST_RATIO_THRESHOLDS = build_query(
    _THRESHOLD_SWEEP_CTES,
    """SELECT fp_weight, step, threshold, fp_weight * fp + fn AS cost, fp, fn, tp,
              tp / nullif(tp + fp, 0) AS link_precision,
              tp / nullif((SELECT count(*) FROM checked WHERE status != 'no_match'), 0) AS link_recall
       FROM (SELECT *, unnest([1, 2, 5, 10, 20]) AS fp_weight FROM curve)
       QUALIFY row_number() OVER (PARTITION BY fp_weight ORDER BY fp_weight * fp + fn, step) = 1""",
)

LINK_ERROR_CAUSES = build_query(
    _THRESHOLD_SWEEP_CTES,
    """SELECT outcome AS error,
              CASE WHEN status != 'matchable' THEN status WHEN candidate_rank IS NULL THEN 'blocking'
                   WHEN candidate_rank > 1 THEN 'ranking' ELSE 'threshold' END AS cause,
              count(*) AS records, sum(if(outcome = 'fp', 5, 1))::bigint AS cost
       FROM outcomes JOIN checked ON id = train_index
       LEFT JOIN (SELECT id, candidate_rank FROM pairs WHERE match = 1) USING (id)
       WHERE outcome IN ('fp', 'fn') AND step = (SELECT step FROM curve ORDER BY cost, step LIMIT 1)
       GROUP BY ALL""",
)
