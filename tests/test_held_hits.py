"""A shard scan does not re-sort all accumulated hits for every shard that adds only a few."""

from namebridge.functions import sparse
from tests import brute_force
from tests.helpers import assert_rows_equal
from tests.test_shared_pieces import COMPANIES, NAMES, nearest


def test_hits_from_later_shards_are_sorted_in_batches(monkeypatch):
    names = NAMES[2:62]
    companies = [company for start in range(40) for company in COMPANIES[start::40]]
    register = brute_force.CompanyIndex(list(enumerate(companies)))
    original_best = sparse.Hits.best
    full_sort_flags = []

    def spy_best(hits, k):
        full_sort_flags.append(len(set(hits.names)) > 10)
        return original_best(hits, k)

    # With these batch sizes, only the shard scan sorts hits for more than ten names at once.
    monkeypatch.setattr(sparse, "NAMES_AT_ONCE", 10)
    monkeypatch.setattr(sparse, "MERGED_AT_ONCE", 10)
    monkeypatch.setattr(sparse.Hits, "best", spy_best)
    expected = [
        (row, *hit)
        for row, name in enumerate(names)
        for hit in register.nearest(name, 5)
    ]
    assert_rows_equal(
        nearest(names, companies, 5, 0.0, shard_size=len(companies) // 80), expected
    )
    assert sum(full_sort_flags) < 40
