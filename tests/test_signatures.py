"""Tests that bit-signature filtering avoids a full scan for most names while keeping the results exact."""

from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from namebridge.functions import signatures, sparse
from namebridge.operators import search, shards
from tests import brute_force
from tests.helpers import assert_rows_equal, random_texts, collect_rows
from tests.invented_names import grams_by_word, build_company_index
from tests.test_search import COUNT_MATRIX_STRATEGY, to_unit_vectors
from tests.test_shared_pieces import LONG_NAMES, NAMES
from tests.test_standings import COMPANY_NAMES

# Synthetic names with one rare and one common word. Every common word occurs more than ten times in each third of the list.
WORDS = [
    word
    for word in dict.fromkeys(random_texts(list(ascii_lowercase), 25_000, longest=10))
    if len(word) > 3
]
VARIED_NAMES = [f"{word} {WORDS[i % 300]}" for i, word in enumerate(WORDS)]


def nearest(names, companies, k, floor, shard_size):
    table, vocabulary = build_company_index(companies)
    serialized_shards = [
        shard
        for batch in table.to_batches(shard_size)
        for shard in shards._serialize_shard(vocabulary, [batch])
    ]
    word_grams = pa.array(map(grams_by_word, names), pa.list_(pa.list_(pa.string())))
    batches = pa.table({"row": range(len(names)), "grams": word_grams}).to_batches()
    result_batches = search._search_task(
        vocabulary, lambda: serialized_shards, "row", k, floor, True, batches
    )
    return collect_rows(pa.Table.from_batches(result_batches))


def force_signature_search(monkeypatch, rare_idf):
    monkeypatch.setattr(signatures, "RARE_IDF", rare_idf)
    for setting, value in {
        "FROM": 0,
        "POSTINGS": 10**6,
        "FLOOR": 2,
        "GRAMS": 10**6,
        "AT_ONCE": 50,
    }.items():
        monkeypatch.setattr(sparse, f"SIGNED_{setting}", value)


def spy_on_full_scans(monkeypatch) -> list[int]:
    """Return a list that records, for each full scan of a shard, the number of names scored."""
    original_search = sparse.Postings._search
    counts = []

    def search_spy(postings, names, pieces, *args):
        counts.append(len(pieces.uses))
        return original_search(postings, names, pieces, *args)

    monkeypatch.setattr(sparse.Postings, "_search", search_spy)
    return counts


@pytest.fixture(scope="module")
def register():
    return brute_force.CompanyIndex(list(enumerate(COMPANY_NAMES)))


@pytest.mark.parametrize("rare_idf, shard_size", [(0, 400), (5, 40), (100, 400)])
@pytest.mark.parametrize("k, floor", [(25, 0.0), (1, 0.7), (None, 0.3)])
def test_signature_search_matches_brute_force(
    register, k, floor, rare_idf, shard_size, monkeypatch
):
    force_signature_search(monkeypatch, rare_idf)
    monkeypatch.setattr(sparse, "COMPANIES_AT_ONCE", 64)
    names = [
        *NAMES[:100],
        *[""] * 100,
        *COMPANY_NAMES[::60],
        *LONG_NAMES,
        "marine supply",
    ]
    expected = [
        (row, company_id, rank if k else None, similarity, COMPANY_NAMES[company_id])
        for row, name in enumerate(names)
        for rank, (company_id, similarity) in enumerate(
            register.nearest(name, k, floor), start=1
        )
    ]
    assert_rows_equal(nearest(names, COMPANY_NAMES, k, floor, shard_size), expected)


@given(
    COUNT_MATRIX_STRATEGY,
    COUNT_MATRIX_STRATEGY,
    st.sampled_from([0, 4, 100]),
    st.sampled_from([0.01, 0.5, 0.8, 1.0]),
)
def test_signature_filter_has_no_false_negatives(names, companies, rare_idf, floor):
    idf = np.array([9.0, 14.0, 6.5, 3.0, 3.5, 1.0])
    names, companies = idf * names, idf * companies
    normalized = [
        matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-9)
        for matrix in (names, companies)
    ]
    scores = np.round(normalized[0] @ normalized[1].T, 9)
    expected = [
        (row, company, float(scores[row, company]))
        for row, company in np.argwhere(scores >= floor)
    ]

    vectors = to_unit_vectors(names)
    postings = sparse.Postings.of(to_unit_vectors(companies))
    codes = np.where(companies.any(axis=0), np.arange(6), -1)
    floors = np.full(len(names), floor)
    with pytest.MonkeyPatch.context() as patch:
        force_signature_search(patch, rare_idf)
        hits = postings.search(
            vectors, floors, None, None, codes, lambda: vectors.signed(len(names), idf)
        )
        assert_rows_equal(zip(*sparse.Hits.joined(*hits)), expected)


def test_pairs_do_not_collide_in_very_large_shard(monkeypatch):
    force_signature_search(monkeypatch, 0)
    companies = np.arange(600_000)
    names = np.arange(100)
    postings = sparse.Postings.of(
        sparse.Vectors(companies, companies, np.ones(len(companies)))
    )
    vectors = sparse.Vectors(names, 6000 * names, np.ones(len(names)))
    idf = np.full(len(companies), 9.0)
    hits = postings.search(
        vectors,
        np.full(len(names), 0.3),
        1,
        signatures=lambda: vectors.signed(len(names), idf),
    )
    assert_rows_equal(
        zip(*sparse.Hits.joined(*hits)), [(name, 6000 * name, 1.0) for name in names]
    )


def test_few_names_need_full_scan_after_first_shard(monkeypatch):
    full_scan_counts = spy_on_full_scans(monkeypatch)
    names = VARIED_NAMES[::20]
    assert len(
        nearest(names, VARIED_NAMES, 10, 0.0, 1 + len(VARIED_NAMES) // 3)
    ) == 10 * len(names)
    assert sum(full_scan_counts) < 1.5 * len(names)
