"""Tests that the recall jobs return exact results without running candidate generation."""

import pytest

from namebridge.operators import search
from namebridge.queries import recall, recall_sql
from tests.helpers import (
    assert_equals_sql,
    assert_rows_equal,
    collect_rows,
    run_sql,
    write_tables,
)
from tests.invented_names import generate_names


@pytest.fixture
def tables(tmp_path, monkeypatch):
    """Write synthetic companies and labelled records with truncated names, and patch candidate generation to fail."""

    def fail_on_search(*_):
        raise AssertionError("Candidates were listed.")

    monkeypatch.setattr(search, "_search_task", fail_on_search)
    companies = list(enumerate(generate_names(300)))
    labelled = [
        (row_id, name[: row_id % 20], row_id if row_id % 7 else -1)
        for row_id, name in companies
    ]
    return write_tables(tmp_path, companies=companies, labelled_names=labelled)


def test_transliteration_recall(spark, tables):
    columns = ["matchable", "pairs", "found", "recall"]
    clean_df = (
        recall.transliteration_recall(spark, tables)
        .where("variant = 'clean'")
        .select(columns)
    )
    assert_rows_equal(
        clean_df,
        collect_rows(run_sql(recall_sql.BLOCKING_RECALL, tables).select(columns)),
    )


def test_blocking_misses(spark, tables):
    assert_equals_sql(
        recall.blocking_misses(spark, tables), recall_sql.BLOCKING_MISSES, tables
    )


def test_recall_at_k(spark, tables):
    assert_equals_sql(recall.recall_at_k(spark, tables), recall_sql.RECALL_AT_K, tables)


def test_blocking_recall(spark, tables):
    assert_equals_sql(
        recall.blocking_recall(spark, tables), recall_sql.BLOCKING_RECALL, tables
    )
