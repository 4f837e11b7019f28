import math
import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from namebridge.llm.compression import extract_windows
from namebridge.llm.toxicity import FEATURE_COLUMNS, Calibration, ToxicityClassifier
from tests import brute_force
from tests.helpers import assert_rows_equal, frame, collect_rows
from tests.llm.corpus import documents, make_edge_case_rows, generate_text, split_words

# Synthetic insults, and a non-toxic word that contains one as a substring.
INSULTS = ("grubnik", "zwoddle", "fexquib", "blargh")
NON_TOXIC_WORD = "grubnikton"
SCHEMA = "doc_id bigint, text string, toxic int"


def labelled(doc_id):
    rng = random.Random(doc_id)
    is_toxic = doc_id % 5 == 0
    words = split_words(generate_text(rng.randint(20, 300), doc_id))
    for term in rng.sample(INSULTS, 2) if is_toxic else [NON_TOXIC_WORD] * (doc_id % 2):
        words.insert(rng.randrange(len(words)), term)
    return doc_id, " ".join(words), int(is_toxic)


@pytest.fixture(scope="module")
def classifier(spark):
    edge_case_rows = (
        [(doc_id, text, 0) for doc_id, text in make_edge_case_rows()]
        + [(1, "unlabelled", None)]
        + [labelled(5)] * 200
    )
    return ToxicityClassifier.fit(
        documents(spark, [*map(labelled, range(400)), *edge_case_rows], SCHEMA)
    )


def test_held_out_documents_are_classified_correctly(spark, classifier):
    rows = [labelled(doc_id) for doc_id in range(2000, 2200)]
    scores = dict(
        collect_rows(
            classifier.score(documents(spark, rows, SCHEMA)).select("doc_id", "score")
        )
    )
    assert [int(scores[doc_id] >= 0.7) for doc_id, _, _ in rows] == [
        label for _, _, label in rows
    ]


def test_scores_full_text_and_does_not_flag_edge_case_rows(spark, classifier):
    rows = [
        (1, f"{generate_text(20_000, seed=1)} GRUBNIK, zwoddle!"),
        *make_edge_case_rows(),
    ]
    scores = collect_rows(
        classifier.score(documents(spark, rows)).select("doc_id", "score")
    )
    assert all(0 <= score <= 1 for _, score in scores)
    assert_rows_equal(
        [(doc_id, score >= 0.7) for doc_id, score in scores],
        [(doc_id, doc_id == 1) for doc_id, _ in rows],
    )


def with_phrase(doc_id):
    """Generate a labelled row containing five fixed words, inserted as one phrase if toxic and scattered otherwise."""
    rng = random.Random(doc_id)
    is_toxic = doc_id % 4 == 0
    phrase = ["gob", "wex", "into", "the", "quag"]
    words = split_words(generate_text(rng.randint(20, 300), doc_id))
    for term in [" ".join(phrase)] if is_toxic else phrase:
        words.insert(rng.randrange(len(words)), term)
    return doc_id, " ".join(words), int(is_toxic)


def test_detects_toxic_phrase_of_non_toxic_words(spark):
    model = ToxicityClassifier.fit(
        documents(spark, map(with_phrase, range(600)), SCHEMA)
    )
    rows = [with_phrase(doc_id) for doc_id in range(2000, 2400)]
    scores = dict(
        collect_rows(
            model.score(documents(spark, rows, SCHEMA)).select("doc_id", "score")
        )
    )
    flagged_by_label = Counter(
        label for doc_id, _, label in rows if scores[doc_id] >= 0.7
    )
    assert (
        brute_force.roc_auc([(scores[doc_id], label) for doc_id, _, label in rows])
        > 0.97
    )
    assert flagged_by_label[1] >= 0.8 * 100 and flagged_by_label[0] <= 0.03 * 300


def test_scores_match_reference(spark, classifier):
    def compute_bytes_saved(pair, window):
        return int(pair.ordinary.lengths([window])[0] - pair.toxic.lengths([window])[0])

    def compute_reference_score(text):
        (word_pair, passage_pair), normalized = classifier.dictionaries, re.sub(
            rb"[\s,.]", b" ", text.lower().encode()
        )
        savings = [
            compute_bytes_saved(word_pair, word) for word in set(normalized.split())
        ]
        passages = [
            normalized[start : start + 96]
            for start in range(0, max(len(normalized) - 32, 1), 64)
        ]
        counts = [
            sum(saved >= threshold for saved in savings) for threshold in range(1, 7)
        ]
        counts += [
            sum(
                compute_bytes_saved(passage_pair, passage) >= threshold
                for passage in passages
            )
            for threshold in (3, 5, 7, 10)
        ]
        size_bits = sorted(
            [len(savings).bit_length(), *classifier.calibration.usual_sizes]
        )[1]
        features = 1, size_bits, *(min(count.bit_length(), 4) for count in counts)
        return 1 / (
            1
            + math.exp(
                -sum(
                    a * b for a, b in zip(features, classifier.calibration.coefficients)
                )
            )
        )

    rows = [labelled(doc_id) for doc_id in range(3000, 3030)]
    scores_df = classifier.score(documents(spark, rows, SCHEMA)).select(
        "doc_id", "score"
    )
    assert_rows_equal(
        scores_df, [(doc_id, compute_reference_score(text)) for doc_id, text, _ in rows]
    )


def test_short_length_alone_does_not_predict_toxicity(spark):
    def make_row(size_bits, label):
        return dict.fromkeys(FEATURE_COLUMNS, label) | {
            "size_bits": size_bits,
            "toxic": label,
            "count": 1000,
        }

    calibration = Calibration.fit(
        pa.Table.from_pylist(
            [make_row(6, 1), make_row(6, 0), make_row(7, 1) | {"toxic": 0}]
        )
    )
    zero_features_df = frame(
        spark,
        [[0] * len(FEATURE_COLUMNS)],
        ", ".join(f"{name} int" for name in FEATURE_COLUMNS),
    )
    assert zero_features_df.select(calibration.probability()).first()[0] < 0.1


def test_long_word_is_split_into_overlapping_windows():
    windows, rows, indices = extract_windows(
        pa.array([None, "Ab, ab-É " + "x" * 20 + "y" * 20])
    )
    assert set(rows) == {1}
    assert windows.take(indices).to_pylist() == [
        b"ab",
        "é".encode(),
        b"x" * 20 + b"y" * 12,
        b"x" * 4 + b"y" * 20,
    ]


def test_single_class_training_set_predicts_that_class(spark):
    rows = [(doc_id, generate_text(30, doc_id), 0) for doc_id in range(20)]
    scores_df = ToxicityClassifier.fit(documents(spark, rows, SCHEMA)).score(
        documents(spark, [(1, "text"), (2, None)])
    )
    assert all(row.score < 0.1 for row in scores_df.collect())


def test_untrained_classifier_scores_one_half(spark):
    untrained = ToxicityClassifier.fit(documents(spark, [], SCHEMA))
    assert_rows_equal(
        untrained.score(documents(spark, [(1, "text")])).select("score"), [(0.5,)]
    )
    assert untrained.score(documents(spark, [])).isEmpty()
