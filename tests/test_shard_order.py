"""Tests that shards are ordered by ascending company name length and are balanced in size."""

from itertools import pairwise

import pytest

from namebridge.operators import search, shards
from namebridge.operators.index import BlockingIndex
from namebridge.plans.joins import BROADCAST_SETTING
from tests.helpers import frame
from tests.invented_names import generate_names


def get_name_sizes_by_shard(session, names) -> list[list[int]]:
    """Return the byte length of each name, grouped by shard in scan order."""
    index = BlockingIndex.fit(
        frame(session, enumerate(names), "company_id bigint, name string")
    )
    sizes = [
        [len(name.encode()) for name in shard.names.to_pylist()]
        for shard in search._iter_shards(index._search.shards)
    ]
    assert sum(map(len, sizes)) == index.companies.rows and len(sizes) > 3
    return sizes


@pytest.mark.parametrize("limit", ["0", "1g"])
def test_search_scans_shortest_names_first(spark, limit, monkeypatch):
    monkeypatch.setattr(shards, "SHARD_POSTINGS", 20_000)
    session = spark.newSession()
    session.conf.set(BROADCAST_SETTING, limit)
    sizes = get_name_sizes_by_shard(session, generate_names(3000))
    assert all(max(earlier) <= min(later) for earlier, later in pairwise(sizes))
    for metric in (sum, len):
        assert max(map(metric, sizes)) < 1.6 * sum(map(metric, sizes)) / len(sizes)


def test_equal_length_names_are_balanced_across_shards(spark, monkeypatch):
    monkeypatch.setattr(shards, "SHARD_POSTINGS", 20_000)
    counts = list(
        map(
            len,
            get_name_sizes_by_shard(
                spark, [f"vessel {number}" for number in range(1000, 4000)]
            ),
        )
    )
    assert max(counts) < 1.3 * min(counts)
