"""Tests that a task prepares each holdout fold once, regardless of how many fits are evaluated on it."""

from namebridge.operators import validation
from namebridge.operators.boosting import to_feature_matrix
from tests.test_shared_draws import (
    FOLDS,
    mock_broadcast,
    make_pairs_and_forests,
    spy_on_prepared_sizes,
)


def test_fits_with_same_holdout_fold_share_validation_blocks(monkeypatch):
    (batch, forests), sizes = make_pairs_and_forests(), spy_on_prepared_sizes(
        monkeypatch
    )
    scored_batches = list(
        validation._score_folds(
            mock_broadcast(forests), FOLDS, validation._append_scores, [batch]
        )
    )
    assert sizes == [300] * 3

    features = to_feature_matrix(batch["features"])
    expected = {
        fit: forests[fit].probabilities(features[:, fold::3]).tolist()
        for fit, fold in enumerate(FOLDS)
    }
    assert {
        scored["fit"][0].as_py(): scored["match_prob"].to_pylist()
        for scored in scored_batches
    } == expected
