"""DuckDB reference SQL for candidate generation."""

from namebridge.queries import steps_sql as steps
from namebridge.queries.steps_sql import build_query

_RANKED_CANDIDATES = "SELECT id AS test_index, candidate_company_id, candidate_rank, tfidf_similarity FROM candidates"

TOP_CANDIDATES = build_query(steps.SOURCE_LINKS, _RANKED_CANDIDATES)

STRONG_CANDIDATES = build_query(
    steps.SOURCE_LINKS, f"{_RANKED_CANDIDATES} WHERE tfidf_similarity >= 0.6::double"
)

PADDED_CANDIDATES = build_query(
    steps.SOURCE_LINKS,
    """offered AS (
        SELECT id, candidate_company_id, max(tfidf_similarity) AS tfidf_similarity
        FROM (SELECT id, candidate_company_id, tfidf_similarity FROM candidates
              UNION ALL SELECT id, unnest((SELECT min(id, 50) FROM valid)), 0 FROM records)
        GROUP BY ALL)""",
    """SELECT test_index, candidate_company_id,
              row_number() OVER (
                  PARTITION BY test_index ORDER BY tfidf_similarity DESC, candidate_company_id)::int AS candidate_rank,
              tfidf_similarity, records.name_clean AS s_name_clean, valid.name_clean AS g_name_clean
       FROM offered JOIN records USING (id) JOIN valid ON valid.id = candidate_company_id
       QUALIFY candidate_rank <= 25""",
)

LABELLED_CANDIDATES = build_query(
    steps.labelled(),
    """SELECT train_index, candidate_company_id, candidate_rank, tfidf_similarity,
              records.name_clean AS s_name_clean, valid.name_clean AS g_name_clean, true_company_id, match
       FROM pairs JOIN records USING (train_index) JOIN valid ON valid.id = candidate_company_id""",
)

WORD_OVERLAP_CANDIDATES = build_query(
    steps.index(),
    steps.records("source_names", "test_index"),
    f"""shared AS (
        SELECT s.id AS test_index, g.id AS candidate_company_id, count(*) / (s.size + g.size - count(*)) AS jaccard
        FROM {steps.word_sets("records")} s JOIN {steps.word_sets("valid")} g USING (word)
        GROUP BY s.id, g.id, s.size, g.size)""",
    """SELECT test_index, candidate_company_id,
              row_number() OVER (
                  PARTITION BY test_index ORDER BY jaccard DESC, candidate_company_id)::int AS candidate_rank,
              jaccard
       FROM shared WHERE jaccard > 0.5 QUALIFY candidate_rank <= 25""",
)
