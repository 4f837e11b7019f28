"""Evaluate similarity-only linking on the labelled records and tune its threshold."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namebridge.operators import costs, diagnostics, evaluation
from namebridge.operators.candidates import generate_candidates, with_match_label
from namebridge.operators.decisions import SIMILARITY_THRESHOLD, SimilarityLinker
from namebridge.plans.joins import salted_join
from namebridge.plans.parallel import run_concurrently
from namebridge.plans.staging import materialize
from namebridge.queries.cleaning import label_status
from namebridge.queries.inputs import InputTables, resolve_work_dir
from namebridge.sources.versions import Versions

FP_WEIGHTS = (1, 2, 5, 10, 20)
# Similarity lower bounds for the candidate search, tried in order until no lower threshold could reduce the cost.
SEARCH_FLOORS = (0.6, 0.0)


def best_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top two candidates for each labelled record, to show the margin between them.

    Returns one row per record, with nulls for missing candidates.
    """
    inputs = InputTables(spark, data_dir)
    index, records = inputs.index_and(inputs.labelled)
    top_two = (
        index.nearest(records, k=2)
        .groupBy("name_clean")
        .agg(
            F.expr(
                "max(if(candidate_rank = 1, candidate_company_id, NULL)) AS candidate_company_id"
            ),
            F.expr(
                "max(if(candidate_rank = 1, tfidf_similarity, NULL)) AS tfidf_similarity"
            ),
            F.expr(
                "max(if(candidate_rank = 2, candidate_company_id, NULL)) AS runner_up_company_id"
            ),
            F.expr(
                "max(if(candidate_rank = 2, tfidf_similarity, NULL)) AS runner_up_similarity"
            ),
        )
    )
    return salted_join(records, top_two, "name_clean", "left").drop("name_clean")


def similarity_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC-AUC of similarity over the candidate pairs, as a baseline for the classifier.

    Returns one row. Ties count as 0.5, and the ROC-AUC is null unless both classes are present.
    """
    inputs = InputTables(spark, data_dir)
    index, records = inputs.index_and(inputs.labelled)
    pairs = with_match_label(generate_candidates(records, index))
    return evaluation.roc_auc(pairs, "tfidf_similarity").select(
        "positives", "negatives", "roc_auc"
    )


def cost_at_threshold(
    spark: SparkSession, data_dir: str, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Compute the confusion matrix and cost at one threshold, weighting a false positive as five false negatives.

    Returns one row, where ``fp``, ``fn``, ``tp`` and ``tn`` sum to the number of labelled records.
    """
    return costs.compute_cost_at_threshold(
        _find_best_candidates(InputTables(spark, data_dir), floor=threshold),
        "tfidf_similarity",
        threshold,
    )


def cost_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the linking cost at each of 500 thresholds from 0 to 1.

    Returns one row per ``step``. Records without a candidate stay unlinked even at threshold 0.
    """
    return costs.compute_cost_curve(
        _find_best_candidates(InputTables(spark, data_dir)), "tfidf_similarity"
    )


def best_threshold(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Select the minimum-cost similarity threshold and save it for later runs to read with ``load_threshold``.

    Returns the corresponding row of the cost curve. Ties are broken by the lowest threshold.
    """
    with Versions(
        spark, f"{resolve_work_dir(spark, work_dir)}/threshold"
    ).publish() as version:
        return version.write_table(
            "threshold", costs.select_min_cost(cost_curve(spark, data_dir))
        ).frame


def load_threshold(spark: SparkSession, work_dir: str) -> float:
    """Load the latest threshold that ``best_threshold`` saved in ``work_dir``."""
    return (
        Versions(spark, f"{work_dir}/threshold")
        .current()
        .table("threshold")
        .frame.first()
        .threshold
    )


def cost_ratio_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the minimum-cost threshold, precision and recall for each false positive weight.

    Returns one row per ``fp_weight`` (1, 2, 5, 10 and 20), the cost of a false positive relative to a false negative.
    """
    curve, linkable_count = run_concurrently(
        spark,
        lambda: cost_curve(spark, data_dir),
        InputTables(spark, data_dir).labelled().where(costs.HAS_TRUE_MATCH).count,
    )
    return costs.select_min_cost_by_fp_weight(curve, FP_WEIGHTS).selectExpr(
        "*",
        "try_divide(tp, tp + fp) AS link_precision",
        f"try_divide(tp, {linkable_count}) AS link_recall",
    )


def link_error_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the cost at the optimal threshold by cause: labels, register, blocking, ranking or threshold.

    Returns one row per ``error`` ('fp' or 'fn') and ``cause``. The largest ``cost`` shows what to improve first.
    """
    inputs = InputTables(spark, data_dir)
    (index, records), label_statuses = run_concurrently(
        spark,
        lambda: inputs.index_and(inputs.labelled),
        lambda: label_status(spark, data_dir),
    )
    for floor in SEARCH_FLOORS:
        outcomes = evaluation.compute_blocking_outcomes(records, index, floor=floor)
        outcomes = materialize(outcomes.drop("name_clean", "g_name_clean"))
        min_cost_row = costs.select_min_cost(
            costs.compute_cost_curve(outcomes, "tfidf_similarity")
        ).first()
        if min_cost_row.cost < costs.min_cost_below_threshold(
            outcomes, "tfidf_similarity", floor
        ):
            break
    return diagnostics.attribute_error_causes(
        outcomes, label_statuses, min_cost_row.threshold
    )


def _find_best_candidates(inputs: InputTables, floor: float = 0.0) -> DataFrame:
    """Return each labelled record with its most similar company, if the similarity is at least ``floor``."""
    index, records = inputs.index_and(inputs.labelled)
    return SimilarityLinker(index, floor, near_misses=False).link_cleaned(records)
