"""DuckDB reference SQL for the features that do not require character alignment."""

from namebridge.queries import steps_sql as steps
from namebridge.queries.steps_sql import build_query

OVERLAP_LENGTH_SCORES = build_query(
    steps.statuses(),
    steps.records("labelled_names", "train_index"),
    f"""pairs AS (
        SELECT train_index, company_id, length(s.name_clean) AS m, length(g.name_clean) AS n,
               {steps.words("s.name_clean")} AS a, {steps.words("g.name_clean")} AS b
        FROM records s JOIN statuses g USING (company_id))""",
    """SELECT train_index, company_id,
              len(list_intersect(a, b)) / greatest(len(list_distinct(a || b)), 1) AS jaccard,
              least(m, n) / greatest(m, n, 1) AS len_ratio, abs(m - n)::double AS len_diff
       FROM pairs""",
)
