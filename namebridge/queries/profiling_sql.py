"""DuckDB SQL for the exact profiling jobs."""

from namebridge.queries import steps_sql as steps
from namebridge.queries.profiling import PROFILED_KEYS
from namebridge.queries.steps_sql import build_query
from namebridge.sources.tables import SCHEMAS

_NAME_FORMS_CTES = f"""{steps.statuses()},
    forms AS (SELECT 'raw' AS form, name FROM statuses UNION ALL SELECT 'clean', name_clean FROM statuses)"""
_HAS_DIGIT = r"regexp_matches(name, '\p{Nd}')"

COMPANY_PROFILE = build_query(
    _NAME_FORMS_CTES,
    "counted AS (SELECT form, name, count(*) AS copies FROM forms GROUP BY ALL)",
    f"""SELECT count(*) AS row_count, count(DISTINCT company_id) AS distinct_ids,
               count(*) - count(name) AS null_names, count(*) FILTER (name_clean = '') AS empty_clean_names,
               count(*) - (SELECT count(*) FROM counted WHERE form = 'raw') AS surplus_raw,
               count(*) - (SELECT count(*) FROM counted WHERE form = 'clean') AS surplus_clean,
               (SELECT count(name) FROM counted WHERE form = 'raw' AND copies = 1) AS single_raw,
               (SELECT count(name) FROM counted WHERE form = 'clean' AND copies = 1) AS single_clean,
               count(*) FILTER (length(name) <= 3) AS short_names, avg({_HAS_DIGIT}::int) AS digit_share
        FROM statuses""",
)

_NULL_COUNTS_UNION = " UNION ALL ".join(
    f"SELECT '{table}' AS origin, '{column}' AS column_name, count(*) - count({column}) AS null_count FROM {table}"
    for table in PROFILED_KEYS
    for column in SCHEMAS[table]
)
NULL_COUNTS = f"""
    SELECT *, row_number() OVER (PARTITION BY origin ORDER BY null_count DESC, column_name)::int AS place
    FROM ({_NULL_COUNTS_UNION})"""

KEY_UNIQUENESS = " UNION ALL ".join(
    f"""SELECT '{table}' AS origin, coalesce(sum(copies), 0)::bigint AS row_count, count(*) AS distinct_keys,
               count(*) FILTER (copies > 1) AS repeated_keys, count(*) FILTER (names > 1) AS conflicting_keys,
               coalesce(max(copies), 0) AS max_rows_per_key
        FROM (SELECT count(*) AS copies, count(DISTINCT [name]) AS names FROM {table} GROUP BY {key})"""
    for table, key in PROFILED_KEYS.items()
)

REPEATED_NAME_ROWS = """
    SELECT row_number() OVER (ORDER BY name NULLS LAST, company_id)::int AS place, company_id, name, name_count
    FROM (SELECT *, count(*) OVER (PARTITION BY name) AS name_count FROM companies)
    WHERE name_count > 1 QUALIFY place <= 20"""

NAME_LENGTH_STATS = build_query(
    _NAME_FORMS_CTES,
    """SELECT form, count(size) AS name_count, avg(size) AS mean_length, stddev_samp(size) AS std_length,
              min(size)::int AS min_length, quantile_cont(size, 0.25) AS q25, quantile_cont(size, 0.5) AS q50,
              quantile_cont(size, 0.75) AS q75, max(size)::int AS max_length
       FROM (SELECT form, length(name) AS size FROM forms UNION ALL VALUES ('raw', NULL), ('clean', NULL))
       GROUP BY form""",
)

CLEAN_LENGTH_HISTOGRAM = build_query(
    steps.statuses(),
    "sizes AS (SELECT length(name_clean)::double AS size FROM statuses)",
    """bins AS (
        SELECT unnest(generate_series(1, 30)) AS bin, low - if(low = high, 0.5, 0) AS start,
               greatest(high - low, 1) AS span
        FROM (SELECT min(size) AS low, max(size) AS high FROM sizes) WHERE low IS NOT NULL)""",
    """SELECT bin::int AS bin, start + (bin - 1) * span / 30 AS lower_edge, start + bin * span / 30 AS upper_edge,
              (SELECT count(*) FROM sizes WHERE 30 * (size - start) >= (bin - 1) * span
                                            AND (30 * (size - start) < bin * span OR bin = 30)) AS company_count
       FROM bins""",
)

WORD_COUNT_DISTRIBUTION = build_query(
    _NAME_FORMS_CTES,
    r"""SELECT len(regexp_extract_all(name, '[^\t-\r\x{85}\pZ]+'))::int AS word_count,
               count(*) FILTER (form = 'raw') AS raw_count, count(*) FILTER (form = 'clean') AS clean_count
        FROM forms WHERE name IS NOT NULL GROUP BY ALL ORDER BY word_count LIMIT 15""",
)

FREQUENT_NAMES = build_query(
    _NAME_FORMS_CTES,
    """SELECT form, row_number() OVER (PARTITION BY form ORDER BY count(*) DESC, name)::int AS place,
              name, count(*) AS company_count
       FROM forms WHERE name IS NOT NULL GROUP BY form, name QUALIFY place <= 20""",
)

NAME_EXAMPLES = build_query(
    steps.statuses(),
    f"""listed AS (
        SELECT 'preview' AS topic, 5 AS places, * FROM statuses
        UNION ALL SELECT 'short', 10, * FROM statuses WHERE length(name) <= 3
        UNION ALL SELECT 'digit', 20, * FROM statuses WHERE {_HAS_DIGIT})""",
    """SELECT topic, row_number() OVER (PARTITION BY topic ORDER BY company_id)::int AS place,
              company_id, name, name_clean
       FROM listed QUALIFY place <= places""",
)
