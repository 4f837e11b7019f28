"""Shared CTEs and expressions for the DuckDB queries in the ``*_sql`` modules.

These are naive reference implementations, using unpruned joins and windows, that validate the optimized Spark jobs.
"""

from namebridge.functions.cleaning import EXPANSIONS, FOLD_FROM, FOLD_TO, LEGAL_FORMS
from namebridge.functions.delimited import NULL_MARKERS

LEGAL_FORM_LIST = repr(list(LEGAL_FORMS))
MISSING_NAME_LIST = repr(list(NULL_MARKERS))


def build_query(*parts: str) -> str:
    """Build a query from CTE definitions followed by a final SELECT."""
    *ctes, select = parts
    return "WITH RECURSIVE " + ",\n".join(ctes) + "\n" + select


def normalized(name_expr: str) -> str:
    folded = f"translate(lower(coalesce({name_expr}, '')), '{FOLD_FROM}', '{FOLD_TO}')"
    for char, replacement in EXPANSIONS.items():
        folded = f"replace({folded}, '{char}', '{replacement}')"
    token_pattern = r"(?:(?:[a-z][./])+[a-z][./]?|[\pL\pM\p{Nd}_])[\pL\pM\p{Nd}_]*"
    return f"translate({_concat_words(f'regexp_extract_all({folded}, $${token_pattern}$$)')}, './', '')"


def words(name_expr: str) -> str:
    return f"list_filter(string_split({name_expr}, ' '), lambda word: word != '')"


def clean(name_expr: str) -> str:
    return _concat_words(
        f"list_filter({words(normalized(name_expr))}, lambda kept: kept NOT IN {LEGAL_FORM_LIST})"
    )


def long_words(clean_expr: str) -> str:
    filtered_expr = _concat_words(
        f"list_filter({words(clean_expr)}, lambda long: length(long) > 1)"
    )
    return f"coalesce(nullif({filtered_expr}, ''), {clean_expr})"


def _concat_words(list_expr: str) -> str:
    return f"coalesce(list_aggregate({list_expr}, 'string_agg', ' '), '')"


def statuses(
    cte_name: str = "statuses",
    register: str = "companies",
    clean_expr: str = clean("name"),
) -> str:
    return f"""{cte_name} AS MATERIALIZED (
        SELECT *, CASE WHEN name_clean = '' THEN 'empty'
                       WHEN count(*) OVER (PARTITION BY name_clean) > 1 THEN 'ambiguous'
                       ELSE 'valid' END AS status
        FROM (SELECT company_id, name, {clean_expr} AS name_clean FROM {register}))"""


def word_sets(table: str) -> str:
    """Return a subquery with one row per ``id`` and distinct ``word``, plus the distinct word count ``size``.

    ``table`` must have ``id`` and ``name_clean`` columns.
    """
    return f"""(
        SELECT id, len(words) AS size, unnest(words) AS word
        FROM (SELECT id, list_distinct({words("name_clean")}) AS words FROM {table}))"""


def grams(table: str, min_length: int = 3) -> str:
    """Return a subquery of character n-gram counts with columns ``id``, ``gram`` and ``tf``.

    ``table`` must have ``id`` and ``name_clean`` columns.
    """
    return f"""(
        SELECT id, substr(padded, start, size) AS gram, count(*) AS tf
        FROM (SELECT *, unnest(generate_series(1, length(padded) - size + 1)) AS start
              FROM (SELECT *, unnest(generate_series(least({min_length}, length(padded)), 5)) AS size
                    FROM (SELECT id, ' ' || unnest({words("name_clean")}) || ' ' AS padded FROM {table})))
        GROUP BY ALL)"""


def vocabulary(table: str, min_length: int = 3, min_df: int = 2) -> str:
    return f"""(
        SELECT gram, count(*) AS df, ln((1 + (SELECT count(*) FROM {table})) / (1 + count(*))) + 1 AS idf
        FROM {grams(table, min_length)} GROUP BY gram HAVING count(*) >= {min_df})"""


def vectors(
    table: str, vocabulary_table: str = "vocabulary", min_length: int = 3
) -> str:
    return f"""(
        SELECT id, gram, tf * idf / sqrt(sum(tf * idf * tf * idf) OVER (PARTITION BY id)) AS weight
        FROM {grams(table, min_length)} JOIN {vocabulary_table} USING (gram))"""


def similarities(left: str, right: str) -> str:
    return f"""(
        SELECT s.id, g.id AS candidate_company_id, round(sum(s.weight * g.weight), 9) AS tfidf_similarity
        FROM {left} s JOIN {right} g USING (gram) GROUP BY ALL)"""


def index(
    suffix: str = "",
    register: str = "companies",
    clean_expr: str = clean("name"),
    min_length: int = 3,
    min_df: int = 2,
) -> str:
    """Return the ``statuses``, ``valid``, ``vocabulary`` and ``vectors`` CTEs, with ``suffix`` added to each name."""
    return f"""{statuses(f"statuses{suffix}", register, clean_expr)},
        valid{suffix} AS (SELECT company_id AS id, name_clean FROM statuses{suffix} WHERE status = 'valid'),
        vocabulary{suffix} AS MATERIALIZED {vocabulary(f"valid{suffix}", min_length, min_df)},
        vectors{suffix} AS MATERIALIZED {vectors(f"valid{suffix}", f"vocabulary{suffix}", min_length)}"""


def records(
    table: str, key: str, suffix: str = "", clean_expr: str = clean("name")
) -> str:
    """Return the ``records`` CTE: the deduplicated rows of a table, with ``key`` as ``id`` and the cleaned name."""
    return f"""records{suffix} AS MATERIALIZED (
        SELECT *, {key} AS id, {clean_expr} AS name_clean FROM (SELECT DISTINCT * FROM {table}))"""


def candidates(suffix: str = "", min_length: int = 3) -> str:
    """Return the ``candidates`` and ``links`` CTEs for the records and index with the same ``suffix``."""
    return f"""candidates{suffix} AS MATERIALIZED (
        SELECT *, row_number() OVER (
            PARTITION BY id ORDER BY tfidf_similarity DESC, candidate_company_id)::int AS candidate_rank
        FROM {similarities(vectors(f"records{suffix}", f"vocabulary{suffix}", min_length), f"vectors{suffix}")}
        WHERE tfidf_similarity > 0 QUALIFY candidate_rank <= 25),
    links{suffix} AS (
        SELECT *, if(tfidf_similarity >= 0.7::double, candidate_company_id, -1) AS link
        FROM records{suffix} LEFT JOIN (FROM candidates{suffix} WHERE candidate_rank = 1) USING (id))"""


def label_statuses(suffix: str = "") -> str:
    return f"""checked{suffix} AS (
        SELECT train_index, company_id AS true_company_id,
               CASE WHEN company_id IS NULL THEN 'missing' WHEN company_id = -1 THEN 'no_match'
                    WHEN s.status IS NULL THEN 'unknown_company' WHEN s.status != 'valid' THEN 'invalid_company'
                    ELSE 'matchable' END AS status
        FROM labelled_names LEFT JOIN statuses{suffix} s USING (company_id))"""


def labelled(
    suffix: str = "",
    clean_expr: str = clean("name"),
    min_length: int = 3,
    min_df: int = 2,
) -> str:
    """Return all CTEs for the labelled records, ending with ``pairs`` and the single-row ``recall``."""
    return f"""{index(suffix, "companies", clean_expr, min_length, min_df)},
    {records("labelled_names", "train_index", suffix, clean_expr)}, {candidates(suffix, min_length)}, {label_statuses(suffix)},
    pairs{suffix} AS (
        SELECT *, (candidate_company_id IS NOT DISTINCT FROM true_company_id)::int AS match
        FROM candidates{suffix} JOIN checked{suffix} ON id = train_index),
    recall{suffix} AS (
        SELECT (SELECT count(*) FROM checked{suffix} WHERE status = 'matchable') AS matchable, count(*) AS pairs,
               count(*) FILTER (match = 1 AND status = 'matchable') AS found
        FROM pairs{suffix})"""


SOURCE_LINKS = f"{index()}, {records('source_names', 'test_index')}, {candidates()}"
FEED_LINKS = f"{index()}, {records('name_feed', 'message_id')}, {candidates()}"

CHANGED_REGISTER = """deciding AS (
        FROM company_changes
        QUALIFY row_number() OVER (PARTITION BY company_id ORDER BY changed_at DESC, change_id DESC) = 1),
    changed AS (
        SELECT company_id, name, change_id FROM deciding WHERE change_kind != 'delete'
        UNION ALL SELECT company_id, name, NULL FROM companies ANTI JOIN deciding USING (company_id))"""
