"""Tests for search partitioning. Every task scans the whole index, so each should get a full block of names."""

import re

import pytest

from namebridge.operators.search import SearchContext
from namebridge.operators.tfidf import GramSettings
from tests.helpers import get_physical_plan


@pytest.mark.parametrize("rows, tasks", [(10, 4), (1_000_000, 12), (10**9, 148)])
def test_task_count_targets_one_block_per_task_in_multiples_of_parallelism(
    spark, rows, tasks
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 150)
    names_df = session.range(rows).selectExpr("string(id) AS name_clean")
    hits_df = SearchContext(list, list, GramSettings()).nearest(
        names_df, "name_clean", 25, 0.0, False
    )
    assert re.findall(
        r"RoundRobinPartitioning\((\d+)\)", get_physical_plan(hits_df)
    ) == [str(tasks)]
