"""DuckDB reference SQL for similarity-based linking."""

from namebridge.queries import steps_sql as steps
from namebridge.queries.steps_sql import build_query

SIMILARITY_LINKS = build_query(
    steps.SOURCE_LINKS,
    "SELECT test_index, link AS company_id, tfidf_similarity FROM links",
)

LINK_FILE_LINES = build_query(
    steps.SOURCE_LINKS,
    """SELECT 1::bigint AS line_no, 'test_index|company_id' AS line
       UNION ALL SELECT 1 + row_number() OVER (ORDER BY test_index), test_index || '|' || link FROM links""",
)

FEED_BACKFILL = build_query(
    steps.FEED_LINKS,
    """SELECT message_id, test_index, link AS company_id, if(link = -1, NULL, tfidf_similarity) AS tfidf_similarity
       FROM links""",
)

COMPANY_ALIASES = build_query(
    steps.SOURCE_LINKS,
    "linked AS (SELECT *, count(*) OVER (PARTITION BY name) AS copies FROM links WHERE link != -1)",
    """SELECT company_id, companies.name AS company_name, count(*) AS records,
              count(DISTINCT linked.name) AS spellings, count(DISTINCT source_system) AS senders,
              first(linked.name ORDER BY copies DESC, linked.name) AS top_spelling,
              min(tfidf_similarity) AS min_similarity
       FROM linked JOIN companies ON company_id = link GROUP BY ALL""",
)
