"""Tests that ranking a record's true company gives the same outcomes as candidate generation with far fewer reads."""

import pyarrow as pa
import pytest

from namebridge.operators import evaluation, search, shards
from namebridge.operators.index import BlockingIndex
from tests import brute_force
from tests.helpers import assert_rows_equal, frame, get_physical_plan, collect_rows
from tests.invented_names import grams_by_word, build_company_index
from tests.test_shared_pieces import COMPANIES, LONG_NAMES, NAMES

# Synthetic companies that differ only by one unique word, so they tie on similarity for any name.
TIED_NAMES = [f"marine supply {chr(0x4E00 + i)}" for i in range(40)]
COMPANY_NAMES = [*COMPANIES, *TIED_NAMES, "uniq one", "uniq two"]


def labelled_names(reference_index):
    """Return (name, company ID) pairs, labelling each synthetic name with None and with companies from first to last rank."""
    pairs = []
    for name in [
        *NAMES[:60],
        *COMPANIES[::100],
        *LONG_NAMES[:2],
        "marine supply",
        "uniq",
    ]:
        ranked = reference_index.ranked(name, reference_index.cosine) or [(0, 0)] * 30
        pairs += [
            (name, None),
            *((name, ranked[position][0]) for position in (0, 1, 2, 24, 25, -1)),
        ]
    return pairs


def expected_rank_stats(reference_index, name, true_company_id, k):
    hits = reference_index.nearest(name, k)
    matches = (
        (rank, similarity)
        for rank, (company_id, similarity) in enumerate(hits, start=1)
        if company_id == true_company_id
    )
    return len(hits), *next(matches, (None, None))


def standings(pairs, companies, k, shard_size):
    table, vocabulary = build_company_index(companies)
    serialized_shards = [
        shard
        for batch in table.to_batches(shard_size)
        for shard in shards._serialize_shard(vocabulary, [batch])
    ]
    names, ids = zip(*pairs)
    ids = pa.array(ids, pa.int64())
    word_grams = pa.array(map(grams_by_word, names), pa.list_(pa.list_(pa.string())))
    columns = {
        "pair": range(len(ids)),
        "company_id": ids,
        "grams": word_grams,
        "company_grams": table["grams"].take(ids),
    }
    result_batches = search._rank_partition(
        vocabulary,
        lambda: serialized_shards,
        "pair",
        k,
        pa.table(columns).to_batches(50),
    )
    return collect_rows(pa.Table.from_batches(result_batches))


@pytest.fixture(scope="module")
def register():
    return brute_force.CompanyIndex(list(enumerate(COMPANY_NAMES)))


@pytest.mark.parametrize(
    "k, shard_size", [(25, 20), (25, 400), (25, 5000), (1, 400), (3, 400)]
)
def test_rank_stats_match_brute_force(register, k, shard_size, monkeypatch):
    monkeypatch.setattr(search, "BLOCK_NAMES", 100)
    pairs = labelled_names(register)
    expected = [
        (row, *expected_rank_stats(register, *pair, k))
        for row, pair in enumerate(pairs)
    ]
    assert_rows_equal(standings(pairs, COMPANY_NAMES, k, shard_size), expected)


@pytest.mark.parametrize("pair", [("", None), ("", 3), ("qqq", 3)])
def test_block_without_known_ngrams_has_no_candidates(pair):
    assert standings([pair], COMPANY_NAMES, 25, 400) == [(0, 0, None, None)]


def test_candidates_ranked_below_true_company_are_pruned(monkeypatch):
    original_identified = shards.Shard.identified
    hit_counts = []

    def identified_spy(shard, hits):
        hit_counts.append(len(hits.names))
        return original_identified(shard, hits)

    monkeypatch.setattr(shards.Shard, "identified", identified_spy)
    pairs = [
        (name, company_id)
        for company_id, name in enumerate(COMPANIES)
        if "holding" in name
    ]
    assert {row[1] for row in standings(pairs, COMPANIES, 25, 400)} == {25}
    assert len(pairs) <= sum(hit_counts) < 2 * len(pairs)


@pytest.mark.parametrize("copies", [1, 500])
def test_outcomes_are_complete_and_recall_skips_top_candidate_search(
    spark, register, without_broadcasts, copies
):
    pairs = [
        *labelled_names(register),
        ("uniq", -1),
        ("uniq", 10**9),
        *[("marine supply", 7)] * copies,
    ]
    index = BlockingIndex.fit(
        frame(spark, enumerate(COMPANY_NAMES), "company_id bigint, name string")
    )
    outcomes_df = evaluation.compute_blocking_outcomes(
        frame(spark, pairs, "name_clean string, true_company_id bigint"), index
    )
    columns = (
        "name_clean",
        "true_company_id",
        "candidates",
        "true_rank",
        "candidate_company_id",
        "tfidf_similarity",
    )
    expected = [
        (
            *pair,
            *expected_rank_stats(register, *pair, 25)[:2],
            *[*register.nearest(pair[0]), (None, None)][0],
        )
        for pair in pairs
    ]
    assert_rows_equal(outcomes_df.select(*columns), expected)
    assert "MapInArrow" not in get_physical_plan(
        evaluation.blocking_recall(outcomes_df)
    )
