"""Report tests on tables small enough to compute every expected value by hand."""

from datetime import timedelta
from math import sqrt
from pathlib import Path

import pytest

from namebridge.queries import cleaning, profiling, recall, thresholds
from tests.helpers import assert_rows_equal, write_tables
from tests.odd_rows import NOON

SQRT_HALF = 0.707106781

PROFILE_INPUT_ROWS = list(
    enumerate(["a", "a", None, None, "b7 Ltd", "AG Kiel Ltd", "Ltd"], start=1)
)
EXPECTED_PROFILES = {
    profiling.profile_companies: [(7, 7, 2, 3, 2, 3, 3, 2, 3, 1 / 5)],
    profiling.repeated_name_rows: [
        (1, 1, "a", 2),
        (2, 2, "a", 2),
        (3, 3, None, 2),
        (4, 4, None, 2),
    ],
    profiling.name_length_stats: [
        ("raw", 5, 4.4, sqrt(17.8), 1, 1.0, 3.0, 6.0, 11),
        ("clean", 7, 8 / 7, sqrt(15 / 7), 0, 0.0, 1.0, 1.5, 4),
    ],
    profiling.word_count_distribution: [(0, 0, 3), (1, 3, 4), (2, 1, 0), (3, 1, 0)],
    profiling.frequent_names: [
        *[
            ("raw", 1, "a", 2),
            ("raw", 2, "AG Kiel Ltd", 1),
            ("raw", 3, "Ltd", 1),
            ("raw", 4, "b7 Ltd", 1),
        ],
        *[
            ("clean", 1, "", 3),
            ("clean", 2, "a", 2),
            ("clean", 3, "b7", 1),
            ("clean", 4, "kiel", 1),
        ],
    ],
    profiling.name_examples: [
        *[
            ("preview", 1, 1, "a", "a"),
            ("preview", 2, 2, "a", "a"),
            ("preview", 3, 3, None, ""),
        ],
        *[
            ("preview", 4, 4, None, ""),
            ("preview", 5, 5, "b7 Ltd", "b7"),
            ("digit", 1, 5, "b7 Ltd", "b7"),
        ],
        *[
            ("short", 1, 1, "a", "a"),
            ("short", 2, 2, "a", "a"),
            ("short", 3, 7, "Ltd", ""),
        ],
    ],
}

# A one-letter word yields a single n-gram. Each of a, b, c and d occurs in two valid companies, so their IDF weights are equal.
TOKEN_CYCLE_COMPANIES = [(1, "a b"), (2, "a c"), (3, "b d"), (4, "c d")]
LINKAGE_TABLES = {
    "companies": [*TOKEN_CYCLE_COMPANIES, (5, "z Ltd"), (6, "Z"), (7, None)],
    "labelled_names": [
        *[(1, "a b", 1), (2, "a b", -1), (3, "a b", None), (4, "a", 2)],
        *[(5, "a d", 1), (6, "q", 3), (7, "z", 5), (8, "q", 99)],
    ],
    "source_names": [
        *[(1, "a b", "x"), (1, "a b", "x"), (2, "A  B", "y"), (3, "a", None)],
        *[(4, "a c", "x"), (5, "c d", "x"), (6, "z ltd", "x"), (7, "a b", "x")],
    ],
    "company_changes": [
        *[
            (1, 6, "delete", None, NOON),
            (2, 2, "update", "a b c", NOON),
            (3, 8, "insert", "c d", NOON),
        ],
        *[(4, 9, "insert", "d z", NOON), (5, 3, "delete", None, NOON)],
    ],
    "name_feed": [
        (1, 1, "c d", "x", "", NOON, NOON),
        (2, 1, "a b qq", "x", "", NOON - timedelta(hours=1), NOON),
        (3, 2, "a b", None, "", None, NOON),
        (4, 8, None, "y", "", NOON, NOON),
    ],
}


@pytest.fixture(scope="module")
def profiled(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("profiled"), companies=PROFILE_INPUT_ROWS
    )


@pytest.fixture(scope="module")
def linked(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("linked"), **LINKAGE_TABLES)


@pytest.mark.parametrize("job", EXPECTED_PROFILES)
def test_profiles(spark, profiled, job):
    assert_rows_equal(job(spark, profiled), EXPECTED_PROFILES[job])


def test_length_histogram_populates_four_of_30_bins(spark, profiled):
    non_empty_bins_df = profiling.clean_length_histogram(spark, profiled).where(
        "company_count > 0"
    )
    assert_rows_equal(
        non_empty_bins_df,
        [
            (1, 0.0, 4 / 30, 3),
            (8, 28 / 30, 32 / 30, 2),
            (16, 2.0, 64 / 30, 1),
            (30, 116 / 30, 4.0, 1),
        ],
    )


def test_legal_form_usage(spark, profiled):
    usage_df = cleaning.legal_form_usage(spark, profiled).where("occurrences > 0")
    assert_rows_equal(usage_df, [("ltd", 3, 3, 0, 1), ("ag", 1, 1, 1, 0)])


def test_null_counts_per_column(spark, linked):
    expected = [("companies", "name", 1, 1), ("labelled_names", "company_id", 1, 1)]
    expected += [("source_names", "source_system", 1, 1)]
    expected += [
        ("name_feed", "name", 1, 1),
        ("name_feed", "sent_at", 1, 2),
        ("name_feed", "source_system", 1, 3),
    ]
    assert_rows_equal(
        profiling.null_counts(spark, linked).where("null_count > 0"), expected
    )


def test_rewrites_require_shared_word_and_single_substitution(spark, tmp_path):
    companies = [
        (1, "Zelmor Holding B.V."),
        (2, "Tarvik Holding"),
        (3, "Hldg Ondra"),
        (4, "Holding"),
    ]
    labelled = [
        ("Zelmor Hldg", 1),
        ("hldg zelmor hldg", 1),
        ("Tarvik Hldg", 2),
        ("Zelmr Holding", 1),
    ]
    labelled += [
        ("Hldg Ondra", 3),
        ("Hldg", 4),
        ("Tarvk Hldg", 2),
        ("Zelmor Hldg", -1),
        (None, 1),
    ]
    data_dir = write_tables(
        tmp_path,
        companies=companies,
        labelled_names=[(i, *row) for i, row in enumerate(labelled)],
    )
    expected = [("hldg", "holding", 3, 2, 3 / 6, 1), ("zelmr", "zelmor", 1, 1, 1.0, 0)]
    assert_rows_equal(cleaning.word_rewrites(spark, data_dir), expected)


def test_transliteration_improves_recall_but_causes_name_collision(spark, tmp_path):
    names = [
        "Tarvik Holding",
        "Tarvik Trading",
        "Sakura Holding",
        "Sakura Trading",
        "Zelmor",
        "Зелмор",
    ]
    labelled = [
        (1, "Tarvik Holding", 1),
        (2, "Тарвик", 2),
        (3, "サクラ", 3),
        (4, "qqq", 4),
    ]
    data_dir = write_tables(
        tmp_path, companies=enumerate(names, start=1), labelled_names=labelled
    )
    recall_df = recall.transliteration_recall(spark, data_dir).drop("pairs")
    assert_rows_equal(
        recall_df, [("clean", 6, 4, 1, 1 / 4), ("transliterated", 4, 4, 3, 3 / 4)]
    )
