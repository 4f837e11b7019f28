"""DuckDB SQL for the recall reports."""

from namebridge.queries import steps_sql as steps
from namebridge.queries.steps_sql import build_query

_RECALL_EXPR = "found / nullif(matchable, 0) AS recall"

BLOCKING_RECALL = build_query(
    steps.labelled(),
    f"SELECT (SELECT count(*) FROM checked) AS records, *, {_RECALL_EXPR} FROM recall",
)

RECALL_AT_K = build_query(
    steps.labelled(),
    """counted AS (
        SELECT k::int AS k, (SELECT count(*) FROM pairs WHERE candidate_rank <= k) AS pairs,
               (SELECT count(*) FROM pairs WHERE candidate_rank <= k AND match = 1 AND status = 'matchable') AS found,
               (SELECT matchable FROM recall) AS matchable
        FROM generate_series(1, 25) counts(k))""",
    f"SELECT k, pairs, found, {_RECALL_EXPR} FROM counted",
)

BLOCKING_MISSES = build_query(
    steps.labelled(),
    f"record_vectors AS MATERIALIZED {steps.vectors('records')}",
    f"""SELECT train_index, company_id AS true_company_id, r.name_clean AS s_name_clean,
               v.name_clean AS g_name_clean, coalesce(tfidf_similarity, 0) AS true_similarity,
               CASE WHEN r.name_clean = '' THEN 'empty_name'
                    WHEN r.id NOT IN (SELECT id FROM record_vectors) THEN 'no_known_gram'
                    WHEN true_similarity = 0 THEN 'no_shared_gram' ELSE 'outranked' END AS cause
        FROM records r JOIN valid v ON v.id = company_id
        LEFT JOIN {steps.similarities("record_vectors", "vectors")} s ON s.id = r.id AND candidate_company_id = v.id
        WHERE company_id != -1 AND r.id NOT IN (SELECT id FROM pairs WHERE match = 1)""",
)

_CLEANING_EXPRS = {
    "normalized": steps.normalized("name"),
    "clean": steps.clean("name"),
    "strict": steps.long_words(steps.clean("name")),
}
CLEANING_VARIANT_RECALL = build_query(
    *(
        steps.labelled(f"_{variant}", clean_expr)
        for variant, clean_expr in _CLEANING_EXPRS.items()
    ),
    " UNION ALL ".join(
        f"""SELECT '{variant}' AS variant, (SELECT count(*) FROM valid_{variant}) AS valid_companies, *, {_RECALL_EXPR}
            FROM recall_{variant}"""
        for variant in _CLEANING_EXPRS
    ),
)

_GRAM_SETTINGS = [(length, min_df) for length in (3, 4) for min_df in (1, 2)]
GRAM_SETTINGS_RECALL = build_query(
    *(
        steps.labelled(f"_{length}_{min_df}", min_length=length, min_df=min_df)
        for length, min_df in _GRAM_SETTINGS
    ),
    " UNION ALL ".join(f"""SELECT {length} AS min_length, {min_df} AS min_df,
                   (SELECT count(*) FROM vocabulary_{length}_{min_df}) AS vocabulary_size, pairs, found, {_RECALL_EXPR}
            FROM recall_{length}_{min_df}""" for length, min_df in _GRAM_SETTINGS),
)
