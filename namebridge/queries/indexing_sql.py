"""DuckDB reference SQL for n-grams, the vocabulary and TF-IDF vectors."""

from namebridge.queries import steps_sql as steps
from namebridge.queries.steps_sql import build_query

_SOURCE_RECORDS_CTE = steps.records("source_names", "test_index")

GRAM_COUNTS = build_query(
    steps.index(), f"SELECT id AS company_id, gram, tf FROM {steps.grams('valid')}"
)

GRAM_VOCABULARY = build_query(steps.index(), "SELECT * FROM vocabulary")

COMPANY_VECTORS = build_query(
    steps.index(), "SELECT id AS company_id, gram, weight FROM vectors"
)

SOURCE_VECTORS = build_query(
    steps.index(),
    _SOURCE_RECORDS_CTE,
    f"SELECT id AS test_index, gram, weight FROM {steps.vectors('records')}",
)

GRAM_BLOCK_SIZES = build_query(
    steps.index(),
    _SOURCE_RECORDS_CTE,
    f"""blocks AS (
        SELECT gram, df AS company_count, count(*) AS record_count, df * count(*) AS comparisons
        FROM {steps.grams("records")} JOIN vocabulary USING (gram) GROUP BY gram, df)""",
    """SELECT *, sum(comparisons) OVER (ORDER BY comparisons DESC) / sum(comparisons) OVER () AS cumulative_share
       FROM blocks""",
)

VOCABULARY_COVERAGE = build_query(
    steps.index(),
    steps.records("name_feed", "message_id"),
    f"""counted AS (
        SELECT id, sum(tf) AS total, sum(tf) FILTER (df > 0) AS known
        FROM {steps.grams("records")} LEFT JOIN vocabulary USING (gram) GROUP BY id)""",
    """SELECT source_system, count(*) AS messages, coalesce(sum(total), 0)::bigint AS grams,
              coalesce(sum(known), 0)::bigint AS known_grams, coalesce(sum(known), 0) / sum(total) AS coverage,
              count(*) - count(known) AS blind_messages
       FROM records LEFT JOIN counted USING (id) GROUP BY source_system""",
)
