"""DuckDB SQL for the final state of the streaming jobs after all input is processed."""

from namebridge.queries import steps_sql as steps
from namebridge.queries.steps_sql import build_query

LINK_LOG = build_query(
    steps.FEED_LINKS,
    "SELECT message_id, test_index, link AS company_id, tfidf_similarity FROM links",
)

CURRENT_LINKS = build_query(
    steps.FEED_LINKS,
    """SELECT test_index, message_id, coalesce(sent_at, received_at) AS event_time, link AS company_id,
              count(*) OVER (PARTITION BY test_index) AS messages
       FROM links
       QUALIFY row_number() OVER (PARTITION BY test_index ORDER BY event_time DESC, message_id DESC) = 1""",
)

HOURLY_MATCH_RATE = build_query(
    steps.FEED_LINKS,
    """SELECT to_timestamp(floor(epoch(coalesce(sent_at, received_at)) / 3600) * 3600) AS hour_start, source_system,
              count(*) AS messages, count(*) FILTER (link != -1) AS linked,
              count(*) FILTER (received_at > sent_at + INTERVAL 1 HOUR) AS late, linked / messages AS match_rate
       FROM links GROUP BY hour_start, source_system""",
)

UNMATCHED_NAMES = build_query(
    steps.FEED_LINKS,
    """SELECT name_clean, count(*) AS messages, count(DISTINCT source_system) AS senders,
              min(received_at) AS first_seen, max(received_at) AS last_seen,
              min(candidate_company_id) AS nearest_company_id, min(tfidf_similarity) AS tfidf_similarity
       FROM links WHERE link = -1 AND name_clean != '' GROUP BY name_clean""",
)

COMPANY_VALIDITY = build_query(
    steps.CHANGED_REGISTER,
    steps.statuses(register="changed"),
    "SELECT company_id, name_clean, status FROM statuses",
)
