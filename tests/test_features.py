import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from namebridge.functions import alignment
from namebridge.operators.features import with_features
from tests import brute_force
from tests.helpers import (
    assert_rows_equal,
    frame,
    get_physical_plan,
    random_texts,
    read_rows,
    write_tables,
)

PAIR_SCHEMA = "s_name_clean string, g_name_clean string"
WORKED_EXAMPLES = [
    ("zelm", "zelm", 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 0.0),
    ("zeltra", "zelrta", 0.961111, 0.833333, 0.833333, 0.833333, 0.0, 1.0, 0.0),
    ("acme holding", "holding acme", 0.611111, 1.0, 1.0, 0.736842, 1.0, 1.0, 0.0),
    ("acme", "acme holding", 0.866667, 1.0, 0.5, 1.0, 0.5, 0.333333, 8.0),
    (
        "north sea oil",
        "north sea gas",
        0.907692,
        0.818182,
        0.692308,
        0.869565,
        0.5,
        1.0,
        0.0,
    ),
    ("abcd", "cdxxxx", 0.611111, 0.4, 0.4, 0.666667, 0.0, 0.666667, 2.0),
    (None, "zelm", 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 4.0),
    ("", "", 1.0, 0.0, 1.0, 1.0, 0.0, 0.0, 0.0),
]


def test_features_match_known_examples(spark):
    assert_rows_equal(
        with_features(frame(spark, WORKED_EXAMPLES, PAIR_SCHEMA)),
        WORKED_EXAMPLES,
        tolerance=1e-6,
    )


def test_features_match_reference_on_random_pairs(spark):
    names = [
        " ".join(text.split())
        for text in random_texts([*"aabc  ", "𐐨", "ｚ"], 6000, longest=14)
    ]
    pairs = list(zip(names[::2], names[1::2]))
    assert_rows_equal(
        with_features(frame(spark, pairs, PAIR_SCHEMA)),
        [(s, g, *brute_force.name_features(s, g)) for s, g in pairs],
    )


def test_long_names_are_not_truncated(spark):
    text = "".join(random_texts("abcdefg", 200, longest=20))
    pairs = [
        (text[:m], text[400 : 400 + n])
        for m, n in [(63, 64), (65, 65), (20, 255), (256, 30), (40, 257), (3, 900)]
    ]
    assert_rows_equal(
        with_features(frame(spark, pairs, PAIR_SCHEMA)),
        [(s, g, *brute_force.name_features(s, g)) for s, g in pairs],
    )


TEXT_STRATEGY = st.text("abc 𐐨", min_size=1, max_size=45)


@given(st.lists(st.tuples(TEXT_STRATEGY, TEXT_STRATEGY), min_size=2, max_size=12))
def test_pair_scores_are_independent_of_batch(pairs):
    left, right = (pa.array(side)[1:] for side in zip(*pairs))
    for vectorized_fn, reference_fn in [
        (alignment.jaro_winkler_similarity, brute_force.jaro_winkler),
        (alignment.common_subsequence_length, brute_force.common_subsequence),
    ]:
        assert vectorized_fn(left, right).to_pylist() == [
            reference_fn(*pair) for pair in pairs[1:]
        ]


def test_features_use_single_python_udf_stage_only_when_needed(spark, data_dir):
    pairs = spark.read.parquet(f"{data_dir}/companies.parquet").selectExpr(
        "name AS s_name_clean", "name AS g_name_clean"
    )
    plan = get_physical_plan(with_features(pairs))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
    assert "Python" not in get_physical_plan(
        with_features(pairs, ["jaccard", "len_diff"])
    )


@pytest.fixture(scope="module")
def short_names(data_dir, tmp_path_factory):
    """Test tables without the few long names, whose sliding windows take minutes in the brute-force reference."""
    tables = {
        t: [row for row in read_rows(data_dir, t) if len(row[1] or "") < 60]
        for t in ("companies", "labelled_names")
    }
    return write_tables(tmp_path_factory.mktemp("short"), **tables)


@pytest.fixture(scope="module")
def matrix(short_names):
    register = brute_force.CompanyIndex(read_rows(short_names, "companies"))
    records = [
        (key, brute_force.clean(name), label)
        for key, name, label in read_rows(short_names, "labelled_names")
    ]
    return [
        (
            key,
            company_id,
            similarity,
            *brute_force.name_features(name, register.valid[company_id]),
            int(company_id == label),
        )
        for key, name, label in records
        for company_id, similarity in register.nearest(name)
    ]
