"""DuckDB reference SQL for the cleaning and validation jobs."""

from namebridge.queries import steps_sql as steps
from namebridge.queries.steps_sql import build_query

_ALL_NAMES = """names AS (
    SELECT 'companies' AS origin, company_id AS record_id, name FROM companies
    UNION SELECT 'labelled_names', train_index, name FROM labelled_names
    UNION SELECT 'source_names', test_index, name FROM source_names)"""
_CLEANED_CTE = f"cleaned AS (SELECT *, {steps.clean('name')} AS name_clean FROM names)"

NORMALIZED_NAMES = build_query(
    _ALL_NAMES,
    f"SELECT origin, record_id, {steps.normalized('name')} AS name_norm FROM names",
)

CLEAN_NAMES = build_query(_ALL_NAMES, _CLEANED_CTE, "SELECT * FROM cleaned")

STRICT_NAMES = build_query(
    _ALL_NAMES,
    _CLEANED_CTE,
    f"""SELECT origin, record_id, name_strict,
               (len({steps.words("name_clean")}) - len({steps.words("name_strict")}))::int AS dropped_words
        FROM (SELECT *, {steps.long_words("name_clean")} AS name_strict FROM cleaned)""",
)

COMPANY_STATUS = build_query(
    steps.statuses(), "SELECT company_id, name_clean, status FROM statuses"
)

AMBIGUOUS_NAME_GROUPS = build_query(
    steps.statuses(),
    """SELECT name_clean, count(DISTINCT company_id) AS company_count, min(company_id) AS first_company_id,
              count(DISTINCT statuses.name) AS raw_spellings, count(train_index) AS labelled_records
       FROM statuses LEFT JOIN labelled_names USING (company_id)
       WHERE status = 'ambiguous' GROUP BY name_clean""",
)

LEGAL_FORM_USAGE = build_query(
    steps.statuses(),
    f"""used AS (
        SELECT company_id, name_clean, unnest(words) AS legal_form, generate_subscripts(words, 1) < len(words) AS early
        FROM (SELECT *, {steps.words(steps.normalized("name"))} AS words FROM statuses))""",
    f"""SELECT legal_form, count(company_id) AS occurrences, count(DISTINCT company_id) AS company_count,
               count(DISTINCT company_id) FILTER (early) AS not_last,
               count(DISTINCT company_id) FILTER (name_clean = '') AS emptied
        FROM (SELECT unnest({steps.LEGAL_FORM_LIST}) AS legal_form) LEFT JOIN used USING (legal_form)
        GROUP BY legal_form""",
)

LABEL_STATUS = build_query(
    steps.statuses(), steps.label_statuses(), "SELECT * FROM checked"
)

CONFLICTING_LABELS = build_query(
    steps.records("labelled_names", "train_index"),
    """SELECT name_clean, sum(votes)::bigint AS records, count(*) AS label_count,
              first(company_id ORDER BY votes DESC, company_id) AS top_company_id, max(votes) AS top_records
       FROM (SELECT name_clean, company_id, count(*) AS votes FROM records
             WHERE name_clean != '' AND company_id IS NOT NULL GROUP BY ALL)
       GROUP BY name_clean HAVING count(*) > 1""",
)
