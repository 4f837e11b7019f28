"""Every job that can be expressed in SQL returns the same rows as its reference query in DuckDB."""

import pytest

from namebridge.queries import (
    cleaning,
    cleaning_sql,
    clusters,
    clusters_sql,
    files,
    files_sql,
    indexing,
    indexing_sql,
    maintenance,
    maintenance_sql,
    profiling,
    profiling_sql,
    recall,
    recall_sql,
    thresholds,
    thresholds_sql,
)
from tests.helpers import assert_equals_sql, write_tables
from tests.odd_rows import NOON

SQL_BY_JOB = {
    cleaning.normalize_names: cleaning_sql.NORMALIZED_NAMES,
    cleaning.clean_names: cleaning_sql.CLEAN_NAMES,
    cleaning.drop_single_characters: cleaning_sql.STRICT_NAMES,
    cleaning.validate_companies: cleaning_sql.COMPANY_STATUS,
    cleaning.ambiguous_name_groups: cleaning_sql.AMBIGUOUS_NAME_GROUPS,
    cleaning.legal_form_usage: cleaning_sql.LEGAL_FORM_USAGE,
    cleaning.label_status: cleaning_sql.LABEL_STATUS,
    cleaning.conflicting_labels: cleaning_sql.CONFLICTING_LABELS,
    profiling.profile_companies: profiling_sql.COMPANY_PROFILE,
    profiling.null_counts: profiling_sql.NULL_COUNTS,
    profiling.key_uniqueness: profiling_sql.KEY_UNIQUENESS,
    profiling.repeated_name_rows: profiling_sql.REPEATED_NAME_ROWS,
    profiling.name_length_stats: profiling_sql.NAME_LENGTH_STATS,
    profiling.clean_length_histogram: profiling_sql.CLEAN_LENGTH_HISTOGRAM,
    profiling.word_count_distribution: profiling_sql.WORD_COUNT_DISTRIBUTION,
    profiling.frequent_names: profiling_sql.FREQUENT_NAMES,
    profiling.name_examples: profiling_sql.NAME_EXAMPLES,
    files.load_training_files: files_sql.LOADED_TRAINING_ROWS,
    indexing.gram_counts: indexing_sql.GRAM_COUNTS,
    indexing.gram_vocabulary: indexing_sql.GRAM_VOCABULARY,
    indexing.source_vectors: indexing_sql.SOURCE_VECTORS,
    indexing.build_blocking_index: indexing_sql.COMPANY_VECTORS,
    indexing.gram_block_sizes: indexing_sql.GRAM_BLOCK_SIZES,
    indexing.vocabulary_coverage: indexing_sql.VOCABULARY_COVERAGE,
    recall.blocking_recall: recall_sql.BLOCKING_RECALL,
    recall.recall_at_k: recall_sql.RECALL_AT_K,
    recall.blocking_misses: recall_sql.BLOCKING_MISSES,
    recall.cleaning_variant_recall: recall_sql.CLEANING_VARIANT_RECALL,
    recall.gram_settings_recall: recall_sql.GRAM_SETTINGS_RECALL,
    thresholds.best_candidates: thresholds_sql.BEST_CANDIDATES,
    thresholds.similarity_roc_auc: thresholds_sql.SIMILARITY_ROC_AUC,
    thresholds.cost_at_threshold: thresholds_sql.COST_AT_THRESHOLD,
    thresholds.cost_curve: thresholds_sql.COST_CURVE,
    thresholds.best_threshold: thresholds_sql.BEST_THRESHOLD,
    thresholds.cost_ratio_thresholds: thresholds_sql.COST_RATIO_THRESHOLDS,
    thresholds.link_error_causes: thresholds_sql.LINK_ERROR_CAUSES,
    maintenance.apply_company_changes: maintenance_sql.CHANGED_REGISTER,
    maintenance.stale_index_entries: maintenance_sql.STALE_INDEX_ENTRIES,
    maintenance.refresh_blocking_index: maintenance_sql.REFRESHED_VECTORS,
    maintenance.relink_after_changes: maintenance_sql.CHANGED_LINKS,
    maintenance.merge_feed_links: maintenance_sql.MERGED_LINKS,
    clusters.near_duplicate_companies: clusters_sql.NEAR_DUPLICATE_COMPANIES,
    clusters.company_clusters: clusters_sql.COMPANY_CLUSTERS,
    clusters.unmatched_name_clusters: clusters_sql.UNMATCHED_NAME_CLUSTERS,
}

# Together, these jobs cover every code path specific to tables that are too large to broadcast.
LARGE_TABLE_JOBS = [
    indexing.vocabulary_coverage,
    recall.blocking_misses,
    clusters.company_clusters,
]
EMPTY_TABLE_JOBS = [
    cleaning.legal_form_usage,
    profiling.profile_companies,
    profiling.key_uniqueness,
    profiling.name_length_stats,
    profiling.clean_length_histogram,
    files.load_training_files,
    recall.recall_at_k,
    thresholds.similarity_roc_auc,
    thresholds.cost_ratio_thresholds,
]
NULL_NAME_JOBS = [
    profiling.profile_companies,
    profiling.name_length_stats,
    profiling.clean_length_histogram,
    thresholds.link_error_causes,
    clusters.company_clusters,
]


def job_name(job) -> str:
    return job.__name__


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=job_name)
def test_matches_sql_with_edge_case_rows(spark, data_dir, job):
    assert_equals_sql(job(spark, data_dir), SQL_BY_JOB[job], data_dir)


@pytest.mark.parametrize("job", LARGE_TABLE_JOBS, ids=job_name)
def test_matches_sql_without_broadcasts(spark, data_dir, job, without_broadcasts):
    assert_equals_sql(job(spark, data_dir), SQL_BY_JOB[job], data_dir)


@pytest.mark.parametrize("job", EMPTY_TABLE_JOBS, ids=job_name)
def test_matches_sql_on_empty_tables(spark, tmp_path, job):
    tables_dir = write_tables(tmp_path)
    assert_equals_sql(job(spark, tables_dir), SQL_BY_JOB[job], tables_dir)


@pytest.mark.parametrize("job", NULL_NAME_JOBS, ids=job_name)
def test_matches_sql_when_register_has_only_null_names(spark, tmp_path, job):
    tables_dir = write_tables(
        tmp_path,
        companies=[(1, None)],
        labelled_names=[(1, "Zelmor", 1)],
        source_names=[(1, "Zelmor", None)],
        name_feed=[(1, 1, "Zelmor", None, None, None, NOON)],
    )
    assert_equals_sql(job(spark, tables_dir), SQL_BY_JOB[job], tables_dir)
