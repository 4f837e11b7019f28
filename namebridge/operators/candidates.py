"""Generate record-company candidate pairs.

The search runs once per distinct clean name, regardless of how many records share it. ``records`` is the
output of ``BlockingIndex.clean``, and all of its columns are passed through.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namebridge.operators.features import FEATURES, with_features
from namebridge.operators.index import CANDIDATES, BlockingIndex
from namebridge.plans.joins import salted_join
from namebridge.plans.staging import materialize

LABELLED_COLUMNS = ("train_index", "company_id AS true_company_id", "name")


def labelled_records(labelled: DataFrame, index: BlockingIndex) -> DataFrame:
    """Clean labelled names and rename the label column to ``true_company_id``."""
    return index.clean(labelled.selectExpr(*LABELLED_COLUMNS))


def generate_candidates(
    records: DataFrame, index: BlockingIndex, k: int = CANDIDATES, floor: float = 0.0
) -> DataFrame:
    """Pair each record with its ``k`` most similar companies. Records without candidates are dropped."""
    return salted_join(records, index.nearest(records, k, floor), "name_clean")


def generate_candidate_lists(
    records: DataFrame, index: BlockingIndex, k: int = CANDIDATES
) -> DataFrame:
    """Return one row per ``name_clean``, with its candidates' ``ids`` and ``similarities`` ordered by rank."""
    ranked_expr = "sort_array(collect_list(struct(candidate_rank, candidate_company_id, tfidf_similarity))) AS ranked"
    return (
        index.nearest(records, k)
        .groupBy("name_clean")
        .agg(F.expr(ranked_expr))
        .selectExpr(
            "name_clean",
            "ranked.candidate_company_id AS ids",
            "ranked.tfidf_similarity AS similarities",
        )
    )


def generate_padded_candidates(
    records: DataFrame, index: BlockingIndex, k: int = CANDIDATES
) -> DataFrame:
    """Pair each record with exactly ``k`` companies, padding with the lowest ids at similarity 0."""
    # The k lowest ids always provide enough padding, even if they overlap with a name's own candidates.
    padding_rows = (
        index.companies.frame.select("company_id").orderBy("company_id").take(k)
    )
    padding_expr = f"CAST(array({', '.join(f'{row.company_id}L' for row in padding_rows)}) AS array<bigint>)"
    padded_ids_expr = (
        f"slice(coalesce(array_union(ids, {padding_expr}), {padding_expr}), 1, {k})"
    )
    return (
        salted_join(
            records, generate_candidate_lists(records, index, k), "name_clean", "left"
        )
        .selectExpr("*", f"posexplode({padded_ids_expr}) AS (position, company)")
        .select(
            *records.columns,
            F.expr("company AS candidate_company_id"),
            F.expr("position + 1 AS candidate_rank"),
            F.expr("coalesce(get(similarities, position), 0D) AS tfidf_similarity"),
        )
    )


def with_pair_names(pairs: DataFrame, index: BlockingIndex) -> DataFrame:
    """Rename the record's clean name to ``s_name_clean`` and add the candidate's as ``g_name_clean``."""
    companies = index.companies.renamed(
        company_id="candidate_company_id", name_clean="g_name_clean"
    )
    if not companies.fits_broadcast:
        pairs = materialize(pairs)
    return companies.join_to(
        pairs.withColumnRenamed("name_clean", "s_name_clean"), "candidate_company_id"
    )


def with_match_label(pairs: DataFrame) -> DataFrame:
    """Add ``match``: 1 if the candidate equals the record's label, 0 if it differs or the label is null."""
    return pairs.withColumn(
        "match", F.expr("int(candidate_company_id <=> true_company_id)")
    )


def build_training_pairs(
    records: DataFrame, index: BlockingIndex, k: int = CANDIDATES
) -> DataFrame:
    """Return labelled candidate pairs with both names and ``match``. True pairs missed by blocking are not added."""
    return with_match_label(
        with_pair_names(generate_candidates(records, index, k), index)
    )


def compute_name_features(
    records: DataFrame, index: BlockingIndex, k: int = CANDIDATES
) -> DataFrame:
    """Return the features of every distinct ``name_clean`` against each of its candidates."""
    pairs = with_features(
        index.nearest(records, k, named=True).withColumnRenamed(
            "name_clean", "s_name_clean"
        )
    )
    return pairs.selectExpr(
        "s_name_clean AS name_clean", "candidate_company_id", *FEATURES
    )


def build_training_matrix(
    records: DataFrame, index: BlockingIndex, k: int = CANDIDATES
) -> DataFrame:
    """Return the features and ``match`` of every labelled record against each of its candidates."""
    pairs = with_match_label(
        salted_join(records, compute_name_features(records, index, k), "name_clean")
    )
    return pairs.select("train_index", "candidate_company_id", *FEATURES, "match")
