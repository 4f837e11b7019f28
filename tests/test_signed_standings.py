"""Tests that ranking a low-similarity true company also uses signature filtering, without changing the ranks."""

import pytest

from namebridge.operators import search
from tests import brute_force
from tests.helpers import assert_rows_equal
from tests.test_signatures import (
    VARIED_NAMES,
    force_signature_search,
    spy_on_full_scans,
)
from tests.test_standings import (
    COMPANY_NAMES,
    labelled_names,
    expected_rank_stats,
    standings,
)


@pytest.mark.parametrize("k", [1, 25])
def test_rank_stats_with_signatures_match_brute_force(k, monkeypatch):
    force_signature_search(monkeypatch, 5)
    monkeypatch.setattr(search, "BLOCK_NAMES", 100)
    reference_index = brute_force.CompanyIndex(list(enumerate(COMPANY_NAMES)))
    pairs = labelled_names(reference_index)
    expected = [
        (row, *expected_rank_stats(reference_index, *pair, k))
        for row, pair in enumerate(pairs)
    ]
    assert_rows_equal(standings(pairs, COMPANY_NAMES, k, 400), expected)


def test_few_names_with_low_similarity_true_company_need_full_scan(monkeypatch):
    # Companies whose IDs differ by 300 share only their common word.
    full_scan_counts = spy_on_full_scans(monkeypatch)
    pairs = [(VARIED_NAMES[i], i - 300) for i in range(600, 1600)]
    assert len(standings(pairs, VARIED_NAMES, 25, 1 + len(VARIED_NAMES) // 3)) == len(
        pairs
    )
    assert sum(full_scan_counts) < len(pairs) / 20
