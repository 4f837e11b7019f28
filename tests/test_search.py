"""Tests that the similarity join matches brute force, whether the index is broadcast or read from storage."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from namebridge.functions import sparse
from namebridge.operators import search, shards
from namebridge.operators.decisions import SimilarityLinker
from namebridge.operators.index import BlockingIndex
from namebridge.plans.joins import BROADCAST_SETTING
from tests import brute_force
from tests.helpers import (
    assert_rows_equal,
    frame,
    jobs_started,
    get_physical_plan,
    random_texts,
    read_rows,
)

# A small syllable set and one very common word produce high-frequency n-grams and many ties.
SYLLABLES = ["zel", "mor", "tar", "vik", "on", "dra", "u", " ", " ", " holding "]
COMPANIES = [
    (1000 - 7 * i, name)
    for i, name in enumerate(random_texts(SYLLABLES, 500, longest=7))
]
NAMES = sorted(
    {
        brute_force.clean(name)
        for name in random_texts([*SYLLABLES, "qq"], 150, longest=7, seed=2)
    }
)
SEARCH_PARAMS = [(25, 0.0), (1, 0.0), (3, 0.3), (2, 0.6), (None, 0.8)]


@pytest.fixture(scope="module")
def index(spark):
    return BlockingIndex.fit(frame(spark, COMPANIES, "company_id bigint, name string"))


@pytest.fixture(scope="module")
def register():
    return brute_force.CompanyIndex(COMPANIES)


def make_names_df(spark, names):
    return frame(spark, [(name,) for name in names], "name_clean string")


def expected_candidates(reference_index, k, min_similarity):
    return [
        (name, company_id, rank, similarity)
        for name in NAMES
        for rank, (company_id, similarity) in enumerate(
            reference_index.nearest(name, k, min_similarity), start=1
        )
    ]


def test_worked_example(spark):
    rows = enumerate(["a b", "a c", "a", "b", "d"], start=1)
    small_index = BlockingIndex.fit(
        frame(spark, rows, "company_id bigint, name string")
    )
    assert_rows_equal(
        small_index.vocabulary.frame,
        [(" a ", 3, 1.405465), (" b ", 2, 1.693147)],
        tolerance=1e-6,
    )
    expected = [
        ("a a b", 1, 1, 0.944136),
        ("a a b", 2, 2, 0.856606),
        ("a a b", 3, 3, 0.856606),
        ("a a b", 4, 4, 0.515971),
    ]
    expected += [("b z", 4, 1, 1.0), ("b z", 1, 2, 0.769447)]
    assert_rows_equal(
        small_index.nearest(make_names_df(spark, ["a a b", "b z", "b z", "d", ""])),
        expected,
        tolerance=1e-6,
    )


@pytest.mark.parametrize("k, floor", SEARCH_PARAMS)
def test_broadcast_search(spark, index, register, k, floor):
    assert_rows_equal(
        index.nearest(make_names_df(spark, NAMES), k, floor),
        expected_candidates(register, k, floor),
    )


@pytest.fixture(scope="module")
def saved(spark, tmp_path_factory):
    """Save the index in multiple shards and return its path."""
    path = str(tmp_path_factory.mktemp("saved index"))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(shards, "SHARD_POSTINGS", 1500)
        assert (
            BlockingIndex.build(
                frame(spark, COMPANIES, "company_id bigint, name string"), path
            ).shards.count()
            > 3
        )
    return path


@pytest.mark.parametrize("limit", ["0", "1g"])
@pytest.mark.parametrize("k, floor", SEARCH_PARAMS)
def test_new_session_searches_saved_shards_without_rebuilding(
    spark, saved, register, k, floor, limit, monkeypatch
):
    monkeypatch.delattr(sparse.Postings, "of")
    monkeypatch.setattr(search, "BLOCK_NAMES", 10)
    monkeypatch.setattr("namebridge.operators.index.VOCABULARY_PAGE", 50)
    session = spark.newSession()
    session.conf.set(BROADCAST_SETTING, limit)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    candidates_df = BlockingIndex.load(session, saved).nearest(
        make_names_df(session, NAMES), k, floor, named=True
    )
    assert "parquet" not in get_physical_plan(candidates_df).lower()
    assert_rows_equal(
        candidates_df,
        [
            (*hit, register.valid[hit[1]])
            for hit in expected_candidates(register, k, floor)
        ],
    )


def test_index_above_broadcast_limit_is_not_collected(spark, saved, without_broadcasts):
    with jobs_started(spark) as jobs:
        SimilarityLinker(BlockingIndex.load(spark, saved)).link(
            frame(spark, [], "test_index bigint, name string")
        )
    assert not jobs


def test_link_is_lazy_and_scans_source_once(spark, index, data_dir):
    source_df = spark.read.parquet(f"{data_dir}/source_names.parquet")
    linker = SimilarityLinker(index)
    linker.link(
        source_df.selectExpr(
            "test_index", "string(raise_error('read too early')) AS name"
        )
    )
    with jobs_started(spark) as jobs:
        links_df = linker.link(source_df)
    links_df.collect()
    final_plan = get_physical_plan(links_df).split("== Initial Plan ==")[0]
    assert (
        not jobs and final_plan.count("FileScan") == final_plan.count("MapInArrow") == 1
    )


@pytest.mark.parametrize("companies", [COMPANIES, COMPANIES[:1], []])
def test_unsaved_index_above_broadcast_limit_is_written_before_search(
    spark, companies, without_broadcasts
):
    unsaved_index = BlockingIndex.fit(
        frame(spark, companies, "company_id bigint, name string")
    )
    assert_rows_equal(
        unsaved_index.nearest(make_names_df(spark, NAMES)),
        expected_candidates(brute_force.CompanyIndex(companies), 25, 0.0),
    )


def test_index_size_estimate_is_a_tight_upper_bound(index):
    actual_bytes = sum(
        df.toArrow().nbytes for df in (index._shards(), index.vocabulary.frame)
    )
    assert (
        actual_bytes
        <= shards.estimate_max_index_bytes(
            index.companies, index.vocabulary, index.grams
        )
        < 2 * actual_bytes
    )


def test_rejects_unbounded_search(spark, index):
    with pytest.raises(ValueError):
        index.nearest(make_names_df(spark, NAMES), k=None)


def to_unit_vectors(matrix: np.ndarray) -> sparse.Vectors:
    rows, grams = np.nonzero(matrix)
    return sparse.Vectors(rows, grams, matrix[rows, grams].astype(float)).unit()


COUNT_MATRIX_STRATEGY = st.lists(
    st.lists(st.sampled_from([0, 0, 0, 1, 2, 5]), min_size=6, max_size=6),
    min_size=1,
    max_size=20,
)


@given(
    COUNT_MATRIX_STRATEGY,
    COUNT_MATRIX_STRATEGY,
    st.sampled_from([1, 3, None]),
    st.sampled_from([0.0, 0.1, 0.5, 0.8, 1.0]),
)
def test_shard_search_matches_dense_matrix_product(names, companies, k, floor):
    names, companies = np.array(names), np.array(companies)
    normalized = [
        matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-9)
        for matrix in (names, companies)
    ]
    expected = []
    for row, scores in enumerate(np.round(normalized[0] @ normalized[1].T, 9)):
        ranked = [
            company
            for company in np.argsort(-scores, kind="stable")
            if scores[company] >= max(floor, 1e-9)
        ]
        expected += [(row, company, float(scores[company])) for company in ranked[:k]]

    vectors = to_unit_vectors(names)
    in_vocab_vectors = vectors.take(companies.any(axis=0)[vectors.grams])
    postings = sparse.Postings.of(to_unit_vectors(companies))
    hits = sparse.Hits.joined(
        *postings.search(in_vocab_vectors, np.full(len(names), floor), k)
    )
    assert_rows_equal(zip(*hits.take(hits.best(k))), expected)


def test_entries_read_per_name_grow_sublinearly_with_index_size(
    spark, data_root, monkeypatch
):
    original_runs, read_counts = sparse._runs, []

    def count_entries_read(tables_dir):
        index = BlockingIndex.fit(spark.read.parquet(f"{tables_dir}/companies.parquet"))
        reference_index = brute_force.CompanyIndex(read_rows(tables_dir, "companies"))
        names = [
            brute_force.clean(row[1])
            for row in read_rows(tables_dir, "source_names")[:150]
        ]
        grams = (
            make_names_df(spark, names)
            .select(index.grams.of("name_clean"))
            .toArrow()[0]
        )
        vectors = shards.vectorize(grams, index._search.vocabulary)
        read_counts.clear()
        [(top_hits, _)] = search._search_shards(
            *vectors, index._search.shards, np.zeros(len(names)), 25
        )
        assert_rows_equal(
            zip(*top_hits),
            [
                (row, *hit)
                for row, name in enumerate(names)
                for hit in reference_index.nearest(name)
            ],
        )
        return sum(read_counts)

    monkeypatch.setattr(
        sparse,
        "_runs",
        lambda starts, sizes: read_counts.append(sizes.sum())
        or original_runs(starts, sizes),
    )
    assert count_entries_read(data_root / "sf0.1") < 3 * count_entries_read(
        data_root / "sf0.01"
    )
