"""Measure blocking recall and compare cleaning, n-gram and blocking strategies."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from namebridge.functions.cleaning import Cleaning
from namebridge.operators import evaluation, multi_stage
from namebridge.operators.candidates import with_match_label
from namebridge.operators.index import BlockingIndex, clean_records
from namebridge.operators.tfidf import GramSettings
from namebridge.plans.parallel import map_concurrently, run_concurrently
from namebridge.queries.inputs import InputTables, resolve_work_dir
from namebridge.sources.versions import Versions

SAMPLE_SIZE = 2000
CLEANING_VARIANTS = {
    "normalized": Cleaning(legal_forms=()),
    "clean": Cleaning(),
    "strict": Cleaning(drop_single_characters=True),
}
SCRIPT_VARIANTS = {"clean": Cleaning(), "transliterated": Cleaning(transliterate=True)}
GRAM_VARIANTS = [
    GramSettings(min_length=length, min_df=min_df)
    for length in (3, 4)
    for min_df in (1, 2)
]


def blocking_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of matchable records whose true company is among their top 25 candidates.

    Returns one row. A record is matchable if its label is a valid company. The classifier cannot recover
    matches that blocking misses.
    """
    return evaluation.blocking_recall(
        _build_index_and_outcomes(InputTables(spark, data_dir))[1]
    )


def recall_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report recall and pair count for the top 1 to 25 candidates, to help choose how many to score.

    Returns one row per candidate count ``k``.
    """
    return evaluation.recall_by_candidate_count(
        _build_index_and_outcomes(InputTables(spark, data_dir))[1]
    )


def blocking_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the matchable records whose true company is not among their candidates, with the cause.

    ``cause`` is 'empty_name', 'no_known_gram', 'no_shared_gram' or 'outranked'.
    """
    index, outcomes = _build_index_and_outcomes(InputTables(spark, data_dir))
    return evaluation.blocking_misses(outcomes, index)


def sampled_blocking_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate recall from 2,000 random matchable records, as a quick check before training.

    Returns one row. The sample is deterministic and is matched against the full register.
    """
    inputs = InputTables(spark, data_dir)
    return evaluation.estimate_recall(
        inputs.table("labelled_names"),
        BlockingIndex.fit(inputs.companies()),
        SAMPLE_SIZE,
    )


def cleaning_variant_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare name cleaning variants by valid company count and blocking recall.

    Returns one row per ``variant``: 'normalized' keeps legal forms, 'clean' drops them, and 'strict' also drops
    single-character tokens.
    """
    return _compute_recall_by_cleaning(InputTables(spark, data_dir), CLEANING_VARIANTS)


def transliteration_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare valid company count and blocking recall with and without ASCII transliteration.

    Returns one row per ``variant``: 'clean' and 'transliterated'.
    """
    return _compute_recall_by_cleaning(InputTables(spark, data_dir), SCRIPT_VARIANTS)


def gram_settings_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare n-gram lengths and minimum document frequencies by vocabulary size and recall.

    Returns one row per combination of ``min_length`` (3 or 4) and ``min_df`` (1 or 2).
    """
    inputs = InputTables(spark, data_dir)
    companies, records = run_concurrently(
        spark, inputs.valid_companies, lambda: clean_records(inputs.labelled())
    )

    def compute_recall(gram_settings: GramSettings) -> DataFrame:
        index = BlockingIndex.of_distinct_names(companies, grams=gram_settings)
        return evaluation.blocking_recall(
            evaluation.compute_blocking_outcomes(records, index)
        ).selectExpr(
            f"{gram_settings.min_length} AS min_length",
            f"{gram_settings.min_df} AS min_df",
            f"{index.vocabulary.rows}L AS vocabulary_size",
            "pairs",
            "found",
            "recall",
        )

    return reduce(
        DataFrame.union, map_concurrently(spark, compute_recall, GRAM_VARIANTS)
    )


def multi_stage_blocking(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the union of candidates from four blocking methods, and report the pairs and recall each one adds.

    Returns one row per ``stage``: 1 exact match, 2 TF-IDF, 3 edit distance, 4 token overlap. ``found`` is cumulative.
    """
    inputs = InputTables(spark, data_dir)
    index, records = inputs.index_and(inputs.labelled)
    pairs, matchable_count = run_concurrently(
        spark,
        lambda: with_match_label(
            multi_stage.generate_multi_stage_candidates(records, index)
        ),
        lambda: evaluation.with_true_company(records, index).where("matchable").count(),
    )
    with Versions(
        spark, f"{resolve_work_dir(spark, work_dir)}/candidates"
    ).publish() as version:
        pairs_table = version.write_table(
            "pairs", pairs.drop("name_clean", "true_company_id")
        )
    return multi_stage.compute_stage_gains(pairs_table.frame, matchable_count)


def _build_index_and_outcomes(
    inputs: InputTables, cleaning: Cleaning = Cleaning()
) -> tuple[BlockingIndex, DataFrame]:
    index, records = inputs.index_and(inputs.labelled, cleaning)
    return index, evaluation.compute_blocking_outcomes(records, index)


def _compute_recall_by_cleaning(
    inputs: InputTables, variants: dict[str, Cleaning]
) -> DataFrame:
    def compute_recall(variant: str) -> DataFrame:
        index, outcomes = _build_index_and_outcomes(inputs, variants[variant])
        variant_exprs = (
            f"'{variant}' AS variant",
            f"{index.companies.rows}L AS valid_companies",
        )
        return evaluation.blocking_recall(outcomes).selectExpr(
            *variant_exprs, "matchable", "pairs", "found", "recall"
        )

    return reduce(
        DataFrame.union, map_concurrently(inputs.spark, compute_recall, variants)
    )
