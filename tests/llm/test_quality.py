import pytest

from namebridge.llm import quality
from tests.helpers import (
    assert_rows_equal,
    get_physical_plan,
    random_texts,
    collect_rows,
)
from tests.llm.corpus import documents, make_edge_case_rows, generate_text, split_words
from tests.llm.plain import compute_quality_metrics

CLEAN_WORDS = split_words(generate_text(120, seed=1))
FAILING_TEXTS_BY_RULE = {
    "too_few_words": " ".join(CLEAN_WORDS[:19]),
    "repeated_passages": " ".join(CLEAN_WORDS[:60] + CLEAN_WORDS[:20]),
    "short_words": " ".join("abcdefghijklmnopqrstuvwxyz"),
    "long_words": " ".join(word * 21 for word in CLEAN_WORDS),
    "symbols": " ".join(
        word + "#" * (position % 2) for position, word in enumerate(CLEAN_WORDS)
    ),
    "duplicate_lines": " ".join(CLEAN_WORDS) + "\nread more" * 4,
    "few_letters": " ".join(str(number * 37) for number in range(10, 50)),
    "shouting": " ".join(CLEAN_WORDS).upper(),
    "bullet_lines": "\n".join(
        f"- {first} {second}"
        for first, second in zip(CLEAN_WORDS[::2], CLEAN_WORDS[1::2])
    ),
    "cut_off_lines": "...\n".join(
        " ".join(CLEAN_WORDS[start : start + 10]) for start in range(0, 120, 10)
    ),
    "stutter": " ".join(word for word in CLEAN_WORDS for _ in range(3)),
}


def test_metrics_match_reference(spark):
    rows = [
        *enumerate(
            random_texts(["a ", "a ", "b ", "\n", "#", "🙂\t", "\r\n"], 300, 90)
        ),
        *make_edge_case_rows(),
    ]
    audit_df = quality.write_ledger(documents(spark, rows))
    metrics_df = audit_df.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert_rows_equal(
        metrics_df, [(doc_id, *compute_quality_metrics(text)) for doc_id, text in rows]
    )


def test_each_rule_sets_its_own_failure_bit(spark):
    rows = [
        (0, " ".join(CLEAN_WORDS)),
        *(
            (quality.RULE_BITS[rule], FAILING_TEXTS_BY_RULE[rule])
            for rule in quality.RULES
        ),
        (1, None),
    ]
    audit_df = quality.write_ledger(documents(spark, rows))
    assert_rows_equal(
        audit_df.select("doc_id", "failures"), [(bit, bit) for bit, _ in rows]
    )


def test_policy_filter_preserves_passing_rows_without_python_udfs_or_shuffle(spark):
    docs = documents(
        spark,
        [
            (1, " ".join(CLEAN_WORDS)),
            (1, " ".join(CLEAN_WORDS)),
            (2, FAILING_TEXTS_BY_RULE["shouting"]),
            (3, None),
        ],
    )
    docs = docs.checkpoint()
    filtered_df = quality.filter_by_policy(docs)
    assert_rows_equal(filtered_df, collect_rows(docs.where("doc_id = 1")))
    assert_rows_equal(
        quality.filter_by_policy(docs, quality.BASE_POLICY),
        collect_rows(docs.where("doc_id < 3")),
    )
    assert not any(
        node in get_physical_plan(filtered_df)
        for node in ("Python", "Arrow", "Pandas", "Exchange")
    )


def test_ablations_report_impact_of_toggling_each_rule(spark):
    texts = [
        " ".join(CLEAN_WORDS),
        FAILING_TEXTS_BY_RULE["shouting"],
        FAILING_TEXTS_BY_RULE["shouting"],
        "STOP IT",
        "too short",
    ]
    audit_df = quality.write_ledger(documents(spark, enumerate(texts)))
    assert_rows_equal(
        quality.ablations(audit_df).where("failing_docs > 0"),
        [
            ("v1", "too_few_words", True, 2, 2, 4, 0),
            ("v1", "shouting", False, 3, 2, 240, 0),
            ("v2", "too_few_words", True, 2, 1, 2, 0),
            ("v2", "shouting", True, 3, 2, 240, 0),
        ],
    )


def test_empty_input_returns_no_rows(spark):
    audit_df = quality.write_ledger(documents(spark, []))
    assert audit_df.isEmpty() and quality.ablations(audit_df).isEmpty()


def test_policy_rejects_unknown_rule():
    with pytest.raises(ValueError, match="too_short"):
        quality.Policy("draft", ("too_short",))
