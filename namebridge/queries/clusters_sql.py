"""DuckDB reference SQL for near-duplicate detection and clustering."""

from namebridge.queries import steps_sql as steps
from namebridge.queries.steps_sql import build_query


def _build_clusters_cte(vocabulary_table: str, min_similarity: float) -> str:
    """Build the ``clusters`` CTE, which assigns each row of ``members`` the lowest id in its connected component."""
    return f"""member_vectors AS MATERIALIZED {steps.vectors("members", vocabulary_table)},
    edges AS MATERIALIZED (
        SELECT id, candidate_company_id AS neighbour FROM {steps.similarities("member_vectors", "member_vectors")}
        WHERE tfidf_similarity >= {min_similarity}::double
        UNION SELECT a.id, b.id FROM members a JOIN members b USING (name_clean) WHERE name_clean != ''),
    reached AS (
        SELECT id, id AS origin FROM members
        UNION SELECT neighbour, origin FROM reached JOIN edges USING (id) WHERE origin < neighbour),
    clusters AS (SELECT id, name_clean, min(origin) AS cluster_id FROM members JOIN reached USING (id) GROUP BY ALL)"""


NEAR_DUPLICATE_COMPANIES = build_query(
    steps.index(),
    f"""SELECT id AS company_id, candidate_company_id AS other_company_id, tfidf_similarity
        FROM {steps.similarities("vectors", "vectors")}
        WHERE id < candidate_company_id AND tfidf_similarity >= 0.8::double""",
)

COMPANY_CLUSTERS = build_query(
    steps.index(),
    "members AS (SELECT company_id AS id, name_clean FROM statuses)",
    _build_clusters_cte("vocabulary", 0.8),
    "SELECT id AS company_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM clusters",
)

UNMATCHED_NAME_CLUSTERS = build_query(
    steps.SOURCE_LINKS,
    "members AS MATERIALIZED (SELECT id, name_clean FROM links WHERE link = -1 AND name_clean != '')",
    "names AS (SELECT min(id) AS id, name_clean FROM members GROUP BY ALL)",
    f"own_vocabulary AS {steps.vocabulary('names', min_df=1)}",
    _build_clusters_cte("own_vocabulary", 0.7),
    """SELECT id AS test_index, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size,
              first_value(name_clean) OVER (PARTITION BY cluster_id ORDER BY copies DESC, name_clean) AS proposed_name
       FROM (SELECT *, count(*) OVER (PARTITION BY name_clean) AS copies FROM clusters)""",
)
