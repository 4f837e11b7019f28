"""Tests that partial scores for common words and suffixes are computed once without changing the results."""

import numpy as np
import pyarrow as pa
import pytest

from namebridge.functions import sparse
from namebridge.operators import search, shards
from tests import brute_force
from tests.helpers import assert_rows_equal, read_rows
from tests.invented_names import grams_by_word, generate_names, build_company_index

# The score sums for these names overflow 16 bits, both by repeating a shared word and with one long shared word.
LONG_NAMES = [
    " ".join(["holding"] * 300),
    *(f"{'zo' * 400} {word}" for word in ("da", "ke", "mo", "holding")),
]
COMPANIES = [*filter(None, generate_names(1200)), *LONG_NAMES]
NAMES = ["", "qqq", *generate_names(400, seed=2)]


def nearest(names, companies, k, floor, shared=True, shard_size=400):
    table, vocabulary = build_company_index(companies)
    serialized_shards = [
        shard
        for batch in table.to_batches(shard_size)
        for shard in shards._serialize_shard(vocabulary, [batch])
    ]
    word_grams = pa.chunked_array(
        [list(map(grams_by_word, names))], pa.list_(pa.list_(pa.string()))
    )
    vectors, grams, pieces = shards.vectorize_words(word_grams, vocabulary)
    results = search._search_shards(
        vectors,
        grams,
        lambda: serialized_shards,
        np.full(len(names), floor),
        k,
        pieces if shared else None,
    )
    return [hit for hits, _ in results for hit in zip(*hits)]


@pytest.fixture
def postings_read(monkeypatch):
    original_terms = sparse.Postings._terms
    read_counts = []

    def terms_spy(postings, vectors, sizes, dtype):
        read_counts.append(sizes.sum())
        return original_terms(postings, vectors, sizes, dtype)

    monkeypatch.setattr(sparse.Postings, "_terms", terms_spy)
    return read_counts


@pytest.mark.parametrize("names", [NAMES, NAMES[:40] + LONG_NAMES, [""], ["qqq"] * 5])
@pytest.mark.parametrize("k, floor", [(25, 0.0), (1, 0.7), (None, 0.5)])
def test_search_matches_brute_force(names, k, floor):
    reference_index = brute_force.CompanyIndex(list(enumerate(COMPANIES)))
    expected = [
        (row, *hit)
        for row, name in enumerate(names)
        for hit in reference_index.nearest(name, k, floor)
    ]
    assert_rows_equal(nearest(names, COMPANIES, k, floor), expected)


def test_sharing_partial_scores_reduces_postings_read(postings_read):
    baseline_hits = nearest(NAMES, COMPANIES, 25, 0.0, shared=False)
    baseline_reads = sum(postings_read)
    postings_read.clear()
    assert (
        nearest(NAMES, COMPANIES, 25, 0.0) == baseline_hits
        and sum(postings_read) < baseline_reads / 2
    )


def test_postings_and_entries_read_grow_sublinearly_with_index_size(
    data_root, postings_read, monkeypatch
):
    original_score = sparse.Postings._score

    def score_spy(postings, names, pairs):
        postings_read.append(np.diff(postings.row_starts)[pairs.companies].sum())
        return original_score(postings, names, pairs)

    def count_reads(tables_dir):
        companies = list(
            brute_force.CompanyIndex(read_rows(tables_dir, "companies")).valid.values()
        )
        names = [
            brute_force.clean(row[1])
            for row in read_rows(tables_dir, "source_names")[:150]
        ]
        postings_read.clear()
        nearest(names, companies, 25, 0.0, shard_size=len(companies))
        return sum(postings_read)

    monkeypatch.setattr(sparse.Postings, "_score", score_spy)
    assert count_reads(data_root / "sf0.1") < 3 * count_reads(data_root / "sf0.01")
