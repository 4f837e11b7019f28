"""Tests for longest-match replacement of readings in names, and for persisting readings with the index."""

import pytest

from namebridge import BlockingIndex, Cleaning, Linker, Readings, TreeSettings
from namebridge.functions.cleaning import with_clean_name
from namebridge.linker import TrainingRun
from tests import brute_force
from tests.helpers import assert_rows_equal, frame, jobs_started, random_texts

READINGS = {
    "中国": "zhongguo",
    "银行": "yinhang",
    "银": "yin",
    "行": "xing",
    "国银行业": "never first",
    "𠀀": "he",
}
READINGS |= {"х": "kh", "холдинг": "holding", "ь": "", "ab": "b", "b": "ab", "。": "."}
COMPANIES = [
    (1, "中国银行 Ltd"),
    (2, "Zhongguo Steel"),
    (3, "Zelmor 银行"),
    (4, "Zelmor Steel"),
]
SOURCE_ROWS = [
    (1, "ZhongguoYinhang", "a"),
    (2, "中国 Steel", "a"),
    (3, None, "a"),
    (4, "行银", "a"),
]


def table(spark, rows):
    return frame(spark, rows, "text string, spelling string")


@pytest.mark.parametrize("broadcast", [True, False])
def test_applies_longest_matching_reading_left_to_right(spark, broadcast, request):
    if not broadcast:
        request.getfixturevalue("without_broadcasts")
    names = [
        None,
        "银行" * 500,
        *random_texts([*"中国银行业𠀀ХьaBé。 \n", "олдинг", " Ltd"], 2000, longest=8),
    ]
    cleaning = Cleaning(
        readings=Readings.of(
            table(spark, [*reversed(READINGS.items()), ("银", "yin"), ("ь", None)])
        )
    )
    with jobs_started(spark) as jobs:
        cleaned_df = with_clean_name(
            frame(spark, enumerate(names), "id int, name string"), cleaning
        )
    expected = [
        (*row, brute_force.clean(brute_force.read(row[1], READINGS)))
        for row in enumerate(names)
    ]
    assert_rows_equal(cleaned_df, expected)
    assert not jobs


@pytest.mark.parametrize(
    "rows", [[("", "x")], [(None, "x")], [("行", "xing"), ("行", "hang")]]
)
def test_rejects_empty_or_conflicting_readings(spark, rows):
    with pytest.raises(ValueError, match="empty or has several spellings"):
        Readings.of(table(spark, rows))


def test_readings_are_applied_before_transliteration(spark):
    cleaning = Cleaning(
        transliterate=True, readings=Readings.of(table(spark, [("中国", "Zhōngguó")]))
    )
    cleaned_df = with_clean_name(
        frame(spark, [("中国 Банк",)], "name string"), cleaning
    )
    assert_rows_equal(cleaned_df, [("中国 Банк", "zhongguo bank")])


def test_training_persists_readings_and_reuses_stages_only_if_unchanged(
    spark, tmp_path
):
    companies_df = frame(spark, COMPANIES, "company_id bigint, name string")
    labelled_df = companies_df.selectExpr("company_id AS train_index", "*")

    def make_training_run(rows):
        linker = Linker(
            Cleaning(readings=Readings.of(table(spark, rows))),
            trees=TreeSettings(trees=1),
        )
        return TrainingRun(linker, companies_df, labelled_df, str(tmp_path))

    original = make_training_run(READINGS.items())
    reordered = make_training_run(reversed(READINGS.items()))
    changed = make_training_run([("银", "yin")])
    assert (
        original.pairing.dependencies
        == reordered.pairing.dependencies
        != changed.pairing.dependencies
    )
    assert repr(original.pairing.dependencies) == repr(reordered.pairing.dependencies)
    original.finish()
    assert BlockingIndex.load(spark, str(tmp_path)).cleaning == original.linker.cleaning
