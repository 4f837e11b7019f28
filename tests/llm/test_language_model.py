import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from namebridge.llm import gru, language_model
from namebridge.llm.language_model import RecurrentScorer
from tests.helpers import assert_rows_equal, collect_rows
from tests.llm.corpus import ascii_lower, documents, make_edge_case_rows, split_words

HOLDOUT_FILTER = "doc_id % 7 = 2"


def random_weights():
    rng = np.random.default_rng(1)
    return {
        name: rng.normal(0, 0.5, initial.shape)
        for name, initial in gru.init_weights(np.ones(9), 4, 0).items()
    }


def make_sequential_text(seed):
    start = random.Random(seed).randrange(30)
    return " ".join(f"N{(start + step) % 30}" for step in range(60))


def test_gradients_match_finite_differences():
    weights = random_weights()
    rng = np.random.default_rng(2)
    batch = (
        rng.integers(0, 9, (6, 3)),
        rng.integers(0, 9, (6, 3)),
        rng.uniform(-1, 1, (4, 3)),
    )
    for name, gradient in gru.ForwardPass(weights, *batch).gradients().items():
        delta = 1e-6 * rng.normal(size=gradient.shape)
        plus, minus = (
            gru.ForwardPass(weights | {name: weights[name] + step}, *batch)
            for step in (delta, -delta)
        )
        central_difference = (
            minus.log_probabilities().mean() - plus.log_probabilities().mean()
        ) / 2
        assert central_difference == pytest.approx((gradient * delta).sum(), rel=1e-4)


def test_token_probabilities_sum_to_one():
    forward = gru.ForwardPass(
        random_weights(), np.full((1, 9), 5), np.arange(9)[None], np.full((4, 9), 0.3)
    )
    assert np.exp(forward.log_probabilities()).sum() == pytest.approx(1)


def test_frequent_tokens_get_small_classes_and_untrained_model_matches_unigram_distribution():
    counts = np.append(1000 / np.arange(1, 2001), [1e-9, 500])
    weights = gru.init_weights(counts, 4, 0)
    token_ids = np.arange(len(counts))[None]
    class_sizes = np.array(
        [len(matrix) for name, matrix in weights.items() if name.startswith("member")]
    )
    # Equal-sized softmax classes would need at least 2 * sqrt(vocabulary size) logits per token.
    assert (
        len(class_sizes) + np.average(class_sizes.repeat(class_sizes), weights=counts)
        < 1.5 * len(counts) ** 0.5
    )
    forward = gru.ForwardPass(
        weights, token_ids, token_ids, np.zeros((4, len(counts)), np.float32)
    )
    assert forward.log_probabilities()[0] == pytest.approx(
        np.log(counts / counts.sum()), rel=1e-5
    )


def test_document_score_is_independent_of_window_size_and_batching():
    weights = random_weights()
    rng = np.random.default_rng(3)
    sequences = [
        np.append(rng.integers(1, 9, length), gru.END_TOKEN)
        for length in (0, 50, 3, 17, 0, 31, 8)
    ]
    unbatched = [
        gru.log_likelihoods(weights, seq, np.array([0, len(seq)]), window=100)[0]
        for seq in sequences
    ]
    batched = gru.log_likelihoods(
        weights,
        np.concatenate(sequences),
        np.cumsum([0, *map(len, sequences)]),
        window=4,
    )
    assert batched == pytest.approx(unbatched, rel=1e-5)


@pytest.mark.parametrize("memory", [0, 9])
def test_long_document_score_is_independent_of_lane_count(monkeypatch, memory):
    weights = random_weights()
    rng = np.random.default_rng(5)
    # A large update-gate bias gives the GRU a long memory, so every estimate of a lane's initial state is wrong.
    weights["gate_bias"][:4] += memory
    sequences = [
        np.append(rng.integers(1, 9, length), gru.END_TOKEN)
        for length in (5, 9000, 0, 2500)
    ]
    corpus = np.concatenate(sequences), np.cumsum([0, *map(len, sequences)])
    multi_lane_scores = gru.log_likelihoods(weights, *corpus, window=12)
    monkeypatch.setattr(gru, "LANES", 1)
    assert multi_lane_scores == pytest.approx(
        gru.log_likelihoods(weights, *corpus, window=12), rel=1e-6
    )


def test_trained_model_score_matches_per_token_reference():
    def log_softmax(logits):
        return logits - np.logaddexp.reduce(logits)

    token_ids = np.append(
        1 + np.random.default_rng(4).integers(1, 3, 3000).cumsum() % 8, gru.END_TOKEN
    )
    untrained = gru.init_weights(np.ones(9), 4, 0)
    weights = gru.train(untrained, token_ids, window=6, rate=0.1)
    state = np.zeros(4)
    prev_token = gru.END_TOKEN
    expected = 0
    for token_id in token_ids:
        input_proj = (
            weights["input"] @ weights["embedding"][prev_token]
            + weights["gate_bias"][:, 0]
        ).reshape(3, 4)
        hidden_proj = (weights["recurrent"] @ state).reshape(3, 4)
        update, reset = 1 / (1 + np.exp(-input_proj[:2] - hidden_proj[:2]))
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        prev_token = target = token_id
        for level in gru.SOFTMAX_LEVELS:
            class_id = 0
            while target >= len(matrix := weights[f"{level}_{class_id:04}"]):
                target = target - len(matrix)
                class_id = class_id + 1
            expected += log_softmax(matrix[:, :-1] @ state + matrix[:, -1])[target]
            target = class_id
    scores = [
        gru.log_likelihoods(model, token_ids, np.array([0, len(token_ids)]), 6)[0]
        for model in (weights, untrained)
    ]
    assert scores[0] == pytest.approx(expected, rel=1e-4) and scores[0] > scores[1] / 2


def test_counts_and_base_scores_are_exact_when_vocabulary_exceeds_broadcast_limit(
    spark, monkeypatch, without_broadcasts
):
    monkeypatch.setattr(language_model, "COMMON_WORDS", 20)
    rows = [
        (2, "unseen KA ka N1"),
        (9, None),
        (3, make_sequential_text(3)),
        *make_edge_case_rows(1001),
    ]
    tokenized = [[*split_words(ascii_lower(text)), None] for _, text in rows]
    holdout_mask = [doc_id is not None and doc_id % 7 == 2 for doc_id, _ in rows]
    counts = Counter(
        token
        for tokens, is_holdout in zip(tokenized, holdout_mask)
        if not is_holdout
        for token in tokens
    )
    smoothed_total = counts.total() + len(counts) + 1
    expected = [
        (
            doc_id,
            is_holdout,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
            base_score,
        )
        for (doc_id, _), is_holdout, tokens in zip(rows, holdout_mask, tokenized)
        for base_score in [
            sum(math.log10((counts[token] + 1) / smoothed_total) for token in tokens)
        ]
    ]
    actual = collect_rows(
        RecurrentScorer(learning_rate=0).score(
            documents(spark, rows), F.expr(HOLDOUT_FILTER)
        )
    )
    assert_rows_equal([row[:-1] for row in actual], expected, tolerance=1e-6)
    # An untrained model also predicts unigram probabilities, but each shared unit reserves mass for unknown words.
    oov_correction = math.log10(
        smoothed_total / (smoothed_total - 1 + language_model.NUM_SHARED_UNITS)
    )
    assert [row[-1] for row in actual] == pytest.approx(
        [row[-2] + row[2] * oov_correction for row in actual], rel=1e-5
    )


def test_model_learns_word_order_regardless_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr(language_model, "COPIES_PER_AVERAGE", 2)
    reversed_text = " ".join(reversed(split_words(make_sequential_text(2))))
    docs_df = documents(
        spark,
        [
            *((doc_id, make_sequential_text(doc_id)) for doc_id in range(700)),
            (702, reversed_text),
        ],
    )
    scorer = RecurrentScorer(shard_tokens=5000)
    scores_df = (
        scorer.score(docs_df, F.expr(HOLDOUT_FILTER))
        .where("held_out")
        .select("doc_id", "base_score", "score")
    )
    *sequential_rows, (_, base_score, reversed_score) = scored_rows = sorted(
        collect_rows(scores_df)
    )
    assert (
        all(score > base_score / 3 for _, base_score, score in sequential_rows)
        and reversed_score < base_score
    )
    repartitioned_scores_df = scorer.score(
        docs_df.repartition(5), F.expr(HOLDOUT_FILTER)
    )
    assert_rows_equal(
        repartitioned_scores_df.where("held_out").select(scores_df.columns),
        scored_rows,
        tolerance=1e-3,
    )


def test_unit_count_scales_with_vocabulary_to_distinguish_thousands_of_words(spark):
    # All words have the same suffix, so shared units carry no signal. Each document samples one half of the vocabulary.
    vocab_halves = [[f"{prefix}{i}xx" for i in range(1000)] for prefix in "ab"]
    rows = [
        (
            doc_id,
            " ".join(
                random.Random(doc_id).choices(vocab_halves[doc_id % 4 == 0], k=200)
            ),
        )
        for doc_id in range(1500)
    ]

    def gain_per_token(scorer):
        scores_df = scorer.score(documents(spark, rows), F.expr(HOLDOUT_FILTER)).where(
            "held_out AND doc_id % 4 = 0"
        )
        return scores_df.selectExpr("sum(score - base_score) / sum(n_tokens)").first()[
            0
        ]

    assert (
        gain_per_token(RecurrentScorer())
        > 0.5 * math.log10(4)
        > gain_per_token(RecurrentScorer(units=256))
    )


def test_handles_empty_training_set_and_empty_input(spark):
    row = RecurrentScorer().score(documents(spark, [(2, "a b")]), F.lit(True)).first()
    assert row[:6] == (2, True, 3, 0, 0, 0.0) and -math.inf < row.score < 0
    assert RecurrentScorer().score(documents(spark, []), F.lit(False)).isEmpty()
