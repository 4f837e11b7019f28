"""Test PII regex matches against a reference, and CRF tagging of what regexes miss. All personal data is synthetic."""

import hashlib
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from namebridge.llm import crf, queries
from namebridge.llm.personal_data import PersonalDataTagger
from namebridge.llm.planted_examples import generate_synthetic_examples
from tests.helpers import (
    assert_rows_equal,
    frame,
    random_texts,
    read_rows,
    collect_rows,
)
from tests.llm.corpus import documents, make_edge_case_rows, generate_text

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Synthetic fragments that combine into matches, near misses and overlaps.
TEXT_FRAGMENTS = [
    *"a_@.0 -(é🙂",
    "b.c",
    "1.",
    "255.",
    "256",
    "+4",
    "123456789",
    "4" + "1" * 15,
]


def find_reference_matches(text):
    def is_valid(kind, value):
        digits = [int(char) for char in reversed(value) if char.isdigit()]
        luhn_sum = sum(digits[::2]) + sum(
            2 * digit - 9 * (digit > 4) for digit in digits[1::2]
        )
        if kind == "ip":
            return max(map(int, value.split("."))) <= 255
        return {
            "card": 12 <= len(digits) <= 19 and luhn_sum % 10 == 0,
            "phone": 9 <= len(digits) <= 15,
        }.get(kind, True)

    matches = [
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    ]
    return sorted(
        ((kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])),
        key=lambda span: span[1],
    )


def corpus(spark, seeds):
    return documents(
        spark, [(seed, generate_text(80, seed).capitalize()) for seed in seeds]
    )


@pytest.fixture(scope="module")
def tagger(spark):
    return PersonalDataTagger.fit(
        generate_synthetic_examples(corpus(spark, range(200)))
    )


def test_regex_spans_match_reference_and_model_spans_do_not_overlap(spark, tagger):
    rows = [
        *make_edge_case_rows(5000),
        *enumerate(random_texts(TEXT_FRAGMENTS, 3000, longest=14)),
        (-1, "a@b.c_d@e.f 1.2.3.0004.5"),
    ]
    tagged_rows = collect_rows(tagger.find(documents(spark, rows)))
    matches = [
        (
            doc_id,
            str([tuple(span.values())[:3] for span in spans if span["by_pattern"]]),
        )
        for doc_id, spans in tagged_rows
    ]
    assert_rows_equal(
        matches, [(doc_id, str(find_reference_matches(text))) for doc_id, text in rows]
    )
    assert {
        span[0] for _, text in rows for span in find_reference_matches(text)
    } == set(REFERENCE_PATTERNS)
    for _, spans in tagged_rows:
        model_spans = [span for span in spans if not span["by_pattern"]]
        assert all(
            a is b or a["end"] <= b["start"] or b["end"] <= a["start"]
            for a in model_spans
            for b in spans
        )


def test_detects_held_out_spans_with_exact_offsets(spark, tagger):
    examples = collect_rows(
        generate_synthetic_examples(corpus(spark, range(200, 260)), count=900, seed=1)
    )
    tagged_df = tagger.find(documents(spark, enumerate(text for text, _ in examples)))
    expected = {
        (doc_id, *span.values())
        for doc_id, (_, spans) in enumerate(examples)
        for span in spans
    }
    predicted = {
        (doc_id, *tuple(span.values())[:3])
        for doc_id, spans in collect_rows(tagged_df)
        for span in spans
    }
    assert len(expected & predicted) > 0.95 * max(len(expected), len(predicted))


def test_no_false_positives_on_clean_texts(spark, tagger):
    assert (
        tagger.find(corpus(spark, range(300, 500))).where("size(spans) > 0").count()
        == 0
    )


def test_redaction_replaces_only_detected_spans(spark, tagger):
    pii_text = "né à 🙂 so Dr. Vora Tumi, of 12 Kalo Street, call (555) 010-4477 or vora@kalo.example in 1987 version 2.1"
    redacted = "né à 🙂 so Dr. [NAME], of [ADDRESS], call [PHONE] or [EMAIL] in 1987 version 2.1"
    rows = [
        (1, pii_text),
        (2, None),
        (3, ""),
        (4, "to 10.0.0.1@mail.example now"),
        (5, generate_text(30_000, 1) + " " + pii_text),
    ]
    expected = [
        (1, redacted),
        (2, None),
        (3, ""),
        (4, "to [EMAIL] now"),
        (5, generate_text(30_000, 1) + " " + redacted),
    ]
    assert_rows_equal(
        tagger.redact(documents(spark, rows)).select("doc_id", "text"), expected
    )


def test_long_character_runs_take_linear_time(spark, tagger):
    rows = enumerate(
        [
            "a" * 500_000 + " @",
            "7" * 500_000,
            "1." + "0" * 9000 + "7.2.3",
            "+1" + "(" * 500_000,
        ]
    )
    counts_df = tagger.find(documents(spark, rows)).selectExpr(
        "doc_id", "size(filter(spans, span -> span.by_pattern))"
    )
    assert_rows_equal(counts_df, [(0, 0), (1, 0), (2, 1), (3, 0)])


def test_untrained_tagger_uses_only_regexes(spark):
    untrained = PersonalDataTagger.fit(
        generate_synthetic_examples(documents(spark, [(1, None), (2, "")]))
    )
    spans_df = untrained.find(
        documents(spark, [(1, "Dr. Vora Tumi a@b.c")])
    ).selectExpr("inline(spans)")
    assert_rows_equal(spans_df, [("email", 14, 19, True)])
    assert untrained.find(documents(spark, [])).count() == 0


def test_learns_custom_entity_types_from_labelled_data(spark):
    rows = [
        (f"ka lo Q{number}/{number} mi", "badge", 6, 12) for number in range(10, 40)
    ]
    rows += [("ka 12 mi", None, None, None), (None, "badge", 0, 1), ("", "badge", 3, 2)]
    annotations_df = frame(spark, rows, "text string, kind string, start int, end int")
    labelled_df = annotations_df.selectExpr(
        "text", "if(text = '', NULL, array(struct(kind, start, end))) AS spans"
    )
    tagged_df = PersonalDataTagger.fit(labelled_df).find(
        documents(spark, [(1, "tu Q77/10, ren 12 os")])
    )
    assert_rows_equal(tagged_df.selectExpr("inline(spans)"), [("badge", 3, 9, False)])
    with pytest.raises(Exception, match="at most 5 characters"):
        PersonalDataTagger.fit(labelled_df, max_example_chars=5)


def path_scores(emissions, transitions):
    paths = np.array(list(product(range(len(transitions)), repeat=len(emissions))))
    padded = np.pad(paths, ((0, 0), (1, 1)))
    return paths, emissions[np.arange(len(emissions)), paths].sum(1) + transitions[
        padded[:, :-1], padded[:, 1:]
    ].sum(1)


@given(st.lists(st.integers(1, 5), min_size=1, max_size=4), st.integers(0, 1000))
def test_crf_decoding_matches_brute_force(lengths, seed):
    rng = np.random.default_rng(seed)
    bounds = np.cumsum([0, *lengths])
    emissions = 3 * rng.normal(size=(bounds[-1], 3))
    transitions = rng.normal(size=(3, 3))
    scored_paths = [
        path_scores(seq_emissions, transitions)
        for seq_emissions in np.split(emissions, bounds[1:-1])
    ]
    expected = np.concatenate(
        [paths[scores.argmax()] for paths, scores in scored_paths]
    )
    assert (
        crf.ChainModel(None, transitions).decode(emissions, bounds).tolist()
        == expected.tolist()
    )


def test_crf_fit_reaches_local_loss_minimum():
    rng = np.random.default_rng(3)
    lengths = np.array([3, 1, 4, 2, 4])
    features = rng.integers(0, 4, (lengths.sum(), 2))
    labels = rng.integers(0, 3, lengths.sum())
    model = crf.ChainModel.fit(
        features, labels, lengths, (4, 3), penalty=0.5, steps=100
    )

    def compute_loss(weights, transitions):
        total = 0.25 * ((weights**2).sum() + (transitions**2).sum())
        for seq_features, seq_labels in zip(
            *(
                np.split(values, np.cumsum(lengths)[:-1])
                for values in (features, labels)
            )
        ):
            paths, scores = path_scores(weights[seq_features].sum(axis=1), transitions)
            total += (
                np.logaddexp.reduce(scores)
                - scores[(paths == seq_labels).all(axis=1)][0]
            )
        return total

    fitted_loss = compute_loss(model.weights, model.transitions)
    for _ in range(30):
        perturbed = (
            values + 1e-3 * rng.normal(size=values.shape)
            for values in (model.weights, model.transitions)
        )
        assert compute_loss(*perturbed) > fitted_loss


def test_personal_data_job_on_sample_corpus(spark, data_root):
    sf_dir = str(data_root / "sf0.01")
    texts = dict(row[:2] for row in read_rows(sf_dir, "documents"))
    actual = queries.personal_data(spark, sf_dir).collect()
    expected = []
    for doc_id, text in texts.items():
        spans = find_reference_matches(text)
        digest = hashlib.sha256(
            ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans).encode()
        ).hexdigest()
        expected.append(
            (
                doc_id,
                *(
                    sum(span[0] == kind for span in spans)
                    for kind in REFERENCE_PATTERNS
                ),
                digest,
            )
        )
    assert_rows_equal([row[:-1] for row in actual], expected)

    secret_rows = [
        row for row in actual if re.search("[0-9a-f]{40}", texts[row.doc_id])
    ]
    clean_rows = [row for row in actual if not re.search("[0-9@]", texts[row.doc_id])]
    assert secret_rows and all("secret:" in row.spans for row in secret_rows)
    assert sum(row.spans != "" for row in clean_rows) <= 0.005 * len(clean_rows)
