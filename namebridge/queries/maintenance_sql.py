"""DuckDB reference SQL for the register, the index and the links after changes are applied."""

from namebridge.queries import steps_sql as steps
from namebridge.queries.steps_sql import build_query

_NEW_INDEX_CTES = f"{steps.CHANGED_REGISTER}, {steps.index('_new', 'changed')}"

CHANGED_REGISTER = build_query(steps.CHANGED_REGISTER, "SELECT * FROM changed")

STALE_INDEX_ENTRIES = build_query(
    steps.statuses(),
    _NEW_INDEX_CTES,
    """SELECT company_id,
              CASE WHEN a.status = 'valid' THEN
                       CASE WHEN b.status IS NULL THEN 'deleted' WHEN b.status != 'valid' THEN 'invalidated'
                            WHEN a.name_clean != b.name_clean THEN 'renamed' END
                   WHEN b.status = 'valid' THEN if(a.status IS NULL, 'added', 'revived') END AS reason,
              a.name_clean AS old_name_clean, b.name_clean AS new_name_clean
       FROM statuses a FULL JOIN statuses_new b USING (company_id) WHERE reason IS NOT NULL""",
)

REFRESHED_VECTORS = build_query(
    _NEW_INDEX_CTES, "SELECT id AS company_id, gram, weight FROM vectors_new"
)

CHANGED_LINKS = build_query(
    steps.SOURCE_LINKS,
    _NEW_INDEX_CTES,
    "records_new AS (FROM records)",
    steps.candidates("_new"),
    """SELECT test_index, a.link AS old_company_id, b.link AS new_company_id,
              CASE WHEN a.link = -1 THEN 'gained' WHEN b.link = -1 THEN 'lost' ELSE 'moved' END AS outcome
       FROM links a JOIN links_new b USING (test_index) WHERE a.link != b.link""",
)

MERGED_LINKS = build_query(
    steps.SOURCE_LINKS,
    steps.index("_feed"),
    """latest AS (
        FROM name_feed QUALIFY row_number() OVER (
            PARTITION BY test_index ORDER BY coalesce(sent_at, received_at) DESC, message_id DESC) = 1)""",
    steps.records("latest", "test_index", "_feed"),
    steps.candidates("_feed"),
    """SELECT test_index, coalesce(b.link, a.link) AS company_id, message_id,
              CASE WHEN b.link IS NULL THEN 'kept' WHEN a.link IS NULL THEN 'inserted'
                   WHEN a.link = b.link THEN 'confirmed' ELSE 'updated' END AS outcome
       FROM links a FULL JOIN links_feed b USING (test_index)""",
)
