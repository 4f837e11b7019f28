"""Edit-distance and token-overlap blocking miss no candidates, even when block sizes are skewed."""

import pytest

from namebridge.operators import edit_join
from namebridge.operators.edit_join import (
    top_k_by_edit_distance,
    generate_edit_candidates,
    edit_distance_join,
)
from namebridge.operators.evaluation import estimate_recall
from namebridge.operators.index import BlockingIndex
from namebridge.operators.overlap_join import top_k_by_jaccard
from namebridge.plans.staging import materialize
from namebridge.queries import recall
from namebridge.sources.tables import read_table
from namebridge.sources.versions import Versions
from tests import brute_force
from tests.helpers import (
    assert_rows_equal,
    frame,
    random_texts,
    read_rows,
    collect_rows,
)


@pytest.fixture(scope="module")
def register(data_dir):
    return brute_force.CompanyIndex(read_rows(data_dir, "companies"))


@pytest.mark.parametrize("max_edits, crowded", [(2, 1000), (2, 8), (1, 3), (3, 60)])
def test_edit_distance_join_matches_brute_force(spark, max_edits, crowded):
    names, targets = (
        set(random_texts(["a", "b", "𐐨", " ", " hold"], 300, longest=6, seed=seed))
        for seed in (1, 2)
    )
    input_dfs = (
        frame(spark, [(name,) for name in side], "name_clean string")
        for side in (names, targets)
    )
    distances = (
        (name, target, brute_force.edits(name, target))
        for name in names
        for target in targets
    )
    assert_rows_equal(
        edit_distance_join(*input_dfs, max_edits, crowded),
        [row for row in distances if row[2] <= max_edits],
    )


def test_names_differing_only_by_number_are_split_in_few_iterations(spark, monkeypatch):
    calls = []
    original_choose_cuts = edit_join._telling_cuts
    monkeypatch.setattr(
        edit_join,
        "_telling_cuts",
        lambda *args: calls.append(1) or original_choose_cuts(*args),
    )
    make_name = "tarvik harbour and offshore services vessel {} holding".format
    target_numbers = [str(number) for number in range(1000, 3000)]
    query_numbers = ["1234", "234", "91234", "x"]
    input_dfs = (
        frame(spark, [(make_name(number),) for number in side], "name_clean string")
        for side in (query_numbers, target_numbers)
    )
    distances = (
        (make_name(a), make_name(b), brute_force.edits(a, b))
        for a in query_numbers
        for b in target_numbers
    )
    assert_rows_equal(
        edit_distance_join(*input_dfs, max_edits=2),
        [row for row in distances if row[2] <= 2],
    )
    assert len(calls) <= 3


@pytest.mark.parametrize("short", [0, 3, 8])
def test_jaccard_top_k_matches_brute_force_for_short_and_long_names(spark, short):
    words = [f"w{number} " for number in range(14)] + ["holding "] * 4
    companies = brute_force.CompanyIndex(
        enumerate(random_texts(words, 600, longest=16))
    )
    names = {
        brute_force.clean(name)
        for name in random_texts([*words, "unknown "], 200, longest=16, seed=2)
    }
    actual = top_k_by_jaccard(
        frame(spark, [(name,) for name in names], "name_clean string"),
        frame(spark, companies.valid.items(), "company_id bigint, name_clean string"),
        k=3,
        short=short,
    )
    expected = [
        (name, company_id, rank, jaccard)
        for name in names
        for rank, (company_id, jaccard) in enumerate(
            companies.sharing_most_words(name, 3), start=1
        )
    ]
    assert_rows_equal(actual, expected)


@pytest.mark.parametrize("template", ["a b c d {}", "a b c d e f g h i j {}"])
def test_jaccard_top_k_avoids_quadratic_self_join_on_similar_names(spark, template):
    similar_names = spark.range(30_000).selectExpr(
        "id AS company_id", f"replace('{template}', '{{}}', id) AS name_clean"
    )
    id_sums_by_rank = (
        top_k_by_jaccard(similar_names, similar_names, k=2)
        .groupBy("candidate_rank")
        .sum("candidate_company_id")
    )
    assert_rows_equal(id_sums_by_rank, [(1, sum(range(30_000))), (2, 1)])


def test_multi_stage_blocking(spark, data_dir, register, tmp_path):
    labelled = read_rows(data_dir, "labelled_names")
    true_pairs = {
        (train_index, label)
        for train_index, _, label in labelled
        if label in register.valid
    }

    def find_exact_matches(name):
        return [pair for pair in register.valid.items() if pair[1] == name]

    first_stage, expected_report = {}, []
    for stage, find_candidates in enumerate(
        (
            find_exact_matches,
            register.nearest,
            register.within_two_edits,
            register.sharing_most_words,
        ),
        1,
    ):
        pairs = {
            (key, company_id)
            for key, name, _ in labelled
            for company_id, _ in find_candidates(brute_force.clean(name))
        }
        new_pairs = pairs - first_stage.keys()
        first_stage |= dict.fromkeys(new_pairs, stage)
        found_count = len(true_pairs & first_stage.keys())
        expected_report.append(
            (
                stage,
                len(pairs),
                len(new_pairs),
                found_count,
                found_count / len(true_pairs),
            )
        )

    assert_rows_equal(
        recall.multi_stage_blocking(spark, data_dir, str(tmp_path)), expected_report
    )
    stored_pairs = (
        Versions(spark, f"{tmp_path}/candidates").current().table("pairs").frame
    )
    assert_rows_equal(
        stored_pairs.select("train_index", "candidate_company_id", "first_stage"),
        [(*pair, stage) for pair, stage in first_stage.items()],
    )


def test_full_sample_gives_exact_recall(spark, data_dir):
    exact = recall.blocking_recall(spark, data_dir).first()
    expected = (exact.matchable, exact.matchable, exact.found, exact.recall)
    assert_rows_equal(recall.sampled_blocking_recall(spark, data_dir), [expected])


def test_sampled_recall_is_close_to_exact_and_deterministic(spark, data_root):
    tables_dir = str(data_root / "sf0.01")
    labelled = read_table(spark, tables_dir, "labelled_names")
    index = BlockingIndex.fit(read_table(spark, tables_dir, "companies"))
    estimate = estimate_recall(labelled, index, size=400).first()
    assert estimate.sampled == 400
    assert estimate.recall == pytest.approx(
        recall.blocking_recall(spark, tables_dir).first().recall, abs=0.04
    )
    assert estimate_recall(labelled.repartition(3), index, size=400).first() == estimate


def find_nearest_companies(names, companies, k):
    ranked = {
        name: sorted(
            (brute_force.edits(name, company_name), company_id)
            for company_id, company_name in companies
        )
        for name in names
    }
    top_k = [
        (name, company_id, rank, distance)
        for name in names
        for rank, (distance, company_id) in enumerate(ranked[name][:k], 1)
    ]
    return [row for row in top_k if row[-1] <= 2]


def make_blocking_inputs(spark, names, companies):
    register = frame(spark, companies, "company_id bigint, name_clean string")
    return materialize(frame(spark, zip(names), "name_clean string")), materialize(
        register
    )


@pytest.mark.parametrize("ending", ["", " holding"])
def test_edit_candidates_include_nearest_companies_for_short_blocks(spark, ending):
    names, company_names = (
        sorted({text + ending for text in random_texts("abcdef", 150, 4, seed) if text})
        for seed in (1, 2)
    )
    companies = [(i * 37 % 151, name) for i, name in enumerate(company_names)]
    input_dfs = make_blocking_inputs(spark, names, companies)
    candidates = generate_edit_candidates(
        *input_dfs, k=2, max_edits=2, crowded=3
    ).select("name_clean", "candidate_company_id")
    assert {row[:2] for row in find_nearest_companies(names, companies, 2)} <= set(
        collect_rows(candidates)
    )


def test_two_character_names_do_not_produce_cross_join(spark):
    def make_name(number):
        return chr(0x4E00 + number % 5003) + chr(0x4E00 + number * number % 4999)

    names = [make_name(n) for n in range(15_000, 45_000)]
    companies = [(n, make_name(n)) for n in range(30_000)]
    input_dfs = make_blocking_inputs(spark, names, companies)
    assert generate_edit_candidates(*input_dfs, k=25, max_edits=2).count() < 100 * len(
        names
    )
    actual = top_k_by_edit_distance(*input_dfs, k=25)
    assert_rows_equal(
        actual.where(actual.name_clean.isin(names[::5000])),
        find_nearest_companies(names[::5000], companies, 25),
    )
