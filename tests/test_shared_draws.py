"""Tests that a task prepares its pairs once per fold, regardless of how many fits sample from them."""

from types import SimpleNamespace

import numpy as np
import pyarrow as pa

from namebridge.functions import trees
from namebridge.functions.trees import Forest, TreeSettings, grow_trees
from namebridge.operators import boosting

FOLDS = [0, 1, 2] * 4


def make_pairs_and_forests():
    """Return a batch of synthetic pairs and a distinct forest for each entry in ``FOLDS``."""
    features = np.random.default_rng(1).random((2, 900), np.float32)
    labels = (features[0] > features[1]).astype(int)
    batch = pa.record_batch(
        {"features": list(features.T), "match": labels, "fold": np.arange(900) % 3}
    )
    training_data = features, labels, np.ones(900), np.zeros(900)
    return batch, [
        Forest(grow_trees(*training_data, TreeSettings(), range(1 + fit), 1), 2)
        for fit in range(len(FOLDS))
    ]


def mock_broadcast(forests):
    return SimpleNamespace(value=[vars(forest) for forest in forests])


def spy_on_prepared_sizes(monkeypatch):
    original_order, sizes = trees._alike_first, []
    monkeypatch.setattr(
        trees,
        "_alike_first",
        lambda features: sizes.append(features.shape[1]) or original_order(features),
    )
    return sizes


def test_fits_with_same_holdout_fold_share_training_blocks(monkeypatch):
    monkeypatch.setattr(
        boosting.TaskContext, "get", lambda: SimpleNamespace(partitionId=lambda: 0)
    )
    (batch, forests), sizes = make_pairs_and_forests(), spy_on_prepared_sizes(
        monkeypatch
    )

    def sample_pairs(folds, fold_forests):
        plans = [
            (boosting.FitSpec(TreeSettings(), fold), range(20, 30)) for fold in folds
        ]
        return [
            sample["pairs"]
            for sample in boosting._sample_partitions(
                plans, mock_broadcast(fold_forests), 50, 1, [batch]
            )
        ]

    batched_samples = sample_pairs(FOLDS, forests)
    assert sizes == [600] * 3
    assert batched_samples == [
        sample_pairs([fold], [forest])[0] for fold, forest in zip(FOLDS, forests)
    ]
