"""Peak memory tests: growing a tree must not copy all training pairs once per feature."""

import numpy as np

from namebridge.functions.trees import TreeSettings, grow_trees
from tests.memory import measure_peak_memory


def test_peak_memory_per_pair_is_bounded():
    num_pairs = 100_001
    features = np.random.default_rng(1).random((8, num_pairs), np.float32)
    training_data = (
        features,
        (features[0] > features[1]).astype(float),
        np.ones(num_pairs),
        np.zeros(num_pairs),
    )
    expected_leaves = grow_trees(*training_data, TreeSettings(), range(1), seed=1)
    leaves, peak_bytes = measure_peak_memory(
        lambda: grow_trees(*training_data, TreeSettings(), range(1), seed=1)
    )
    assert leaves == expected_leaves and peak_bytes < 200 * num_pairs


def test_deep_tree_does_not_retain_full_size_array_per_leaf():
    num_pairs, rng = 200_000, np.random.default_rng(1)
    features = rng.random((2, num_pairs), np.float32)
    training_data = (
        features,
        features.mean(axis=0, dtype=float),
        np.full(num_pairs, 1e4),
        np.zeros(num_pairs),
    )
    leaves, peak_bytes = measure_peak_memory(
        lambda: grow_trees(*training_data, TreeSettings(max_depth=11), range(1), seed=1)
    )
    assert len(leaves) > 1500 and peak_bytes < 250 * num_pairs
