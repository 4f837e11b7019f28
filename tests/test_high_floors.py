"""With a high similarity floor, most names skip dense scoring against every company and results stay exact."""

import pytest

from namebridge.functions import sparse
from tests import brute_force
from tests.helpers import assert_rows_equal, random_texts
from tests.test_shared_pieces import COMPANIES, LONG_NAMES, NAMES, nearest


@pytest.mark.parametrize("few", [0.2, 1000])
@pytest.mark.parametrize("k, floor", [(1, 0.0), (3, 0.7), (None, 0.5), (None, 1.0)])
def test_sorted_postings_search_matches_brute_force(k, floor, few, monkeypatch):
    monkeypatch.setattr(sparse, "FEW_POSTINGS", few)
    register = brute_force.CompanyIndex(list(enumerate(COMPANIES)))
    names = NAMES[:150] + COMPANIES[::40] + LONG_NAMES
    expected = [
        (row, *hit)
        for row, name in enumerate(names)
        for hit in register.nearest(name, k, floor)
    ]
    assert_rows_equal(nearest(names, COMPANIES, k, floor), expected)


def test_most_names_skip_dense_scoring(monkeypatch):
    original_gather = sparse.Postings._gather
    dense_batch_sizes = []

    def spy_gather(postings, pieces, *args):
        dense_batch_sizes.append(len(pieces.uses))
        return original_gather(postings, pieces, *args)

    monkeypatch.setattr(sparse.Postings, "_gather", spy_gather)
    # Synthetic names, each with one rare word and one common word.
    words = random_texts(
        [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"],
        5000,
        longest=6,
    )
    companies = sorted({f"{word} holding" for word in words if len(word) > 4})
    names = companies[::20]
    assert len(nearest(names, companies, 1, 0.7, shard_size=len(companies))) == len(
        names
    )
    assert sum(dense_batch_sizes) < len(names) / 10
