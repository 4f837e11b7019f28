import pytest

from namebridge.llm.substrings import SubstringDedup
from tests.helpers import assert_rows_equal, random_texts, collect_rows
from tests.llm.corpus import documents, make_edge_case_rows, generate_text, split_words
from tests.llm.plain import remove_duplicate_spans


def make_numbered_words(start, stop):
    return " ".join(f"w{number}" for number in range(start, stop))


@pytest.mark.parametrize("min_words, anchor_words", [(20, 8), (7, 2)])
def test_span_removal_matches_brute_force(
    spark, without_broadcasts, min_words, anchor_words
):
    # With such a small vocabulary, most anchors first occur in a different context.
    repetitive_texts = random_texts(["a ", "a ", "a ", "a ", "b ", "B\n"], 150, 80)
    overlapping_texts = [
        f"{generate_text(number % 9, number)} {make_numbered_words(number % 7, 45 - number % 23)} end"
        for number in range(250)
    ]
    rows = [
        *enumerate(repetitive_texts + overlapping_texts),
        *make_edge_case_rows(),
        (None, make_numbered_words(0, 30)),
    ]
    cleaned_df = SubstringDedup(min_words, anchor_words).remove(documents(spark, rows))
    actual = collect_rows(cleaned_df.select("doc_id", "n_removed", "text"))
    assert_rows_equal(
        [(*row[:2], " ".join(split_words(row[2]))) for row in actual],
        remove_duplicate_spans(rows, min_words),
    )


def test_repeats_returns_maximal_spans_with_their_source(spark):
    rows = [
        (1, make_numbered_words(0, 200)),
        (2, f"x y {make_numbered_words(50, 173)} z {make_numbered_words(0, 19)}"),
        (3, make_numbered_words(180, 200)),
    ]
    assert_rows_equal(
        SubstringDedup().repeats(documents(spark, rows)),
        [(2, 2, 125, 1, 50), (3, 0, 20, 1, 180)],
    )


def test_deduplicate_preserves_whitespace_and_columns_and_drops_emptied_rows(spark):
    passage = make_numbered_words(0, 20)
    docs = documents(
        spark,
        [
            (1, passage),
            (2, f" Title\n\n{passage}\nthe\tend "),
            (3, f" {passage}"),
            (4, None),
        ],
    )
    deduped_df = SubstringDedup().deduplicate(docs)
    assert deduped_df.columns == docs.columns
    expected = [
        (1, passage, "extra"),
        (2, " Title\n\nthe\tend ", "extra"),
        (4, None, "extra"),
    ]
    assert_rows_equal(deduped_df.select("doc_id", "text", "place"), expected)


def test_empty_input_returns_no_rows(spark):
    assert SubstringDedup().remove(documents(spark, [])).isEmpty()
