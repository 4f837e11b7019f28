"""Large forests are cheap to initialize in each task, and their scores do not depend on batch size."""

import numpy as np
import pyarrow as pa
import pytest

from namebridge.functions.trees import Forest, TreeSettings, grow_trees
from tests.memory import measure_peak_memory
from tests.test_trees import traverse_trees


@pytest.fixture(scope="module")
def leaves():
    """Deep trees trained on synthetic pairs over several rounds, each with its own split thresholds."""
    rng = np.random.default_rng(1)
    settings = TreeSettings(max_depth=16, min_leaf_weight=0.1)
    rounds = []
    for start in range(0, 16, 4):
        features = rng.standard_normal((8, 3000), np.float32)
        labels = rng.integers(0, 2, 3000).astype(float)
        tree_ids = range(start, start + 4)
        rounds.append(
            grow_trees(
                features,
                labels,
                np.ones(3000),
                np.zeros(3000),
                settings,
                tree_ids,
                seed=1,
            )
        )
    return pa.concat_tables(rounds)


def test_forest_initialization_uses_bounded_memory_per_leaf(leaves):
    Forest(leaves, 8)
    assert measure_peak_memory(lambda: Forest(leaves, 8))[1] < 200 * len(leaves)


@pytest.mark.parametrize("count", [0, 1, 8, 65, 150])
def test_margins_match_tree_traversal_for_any_batch_size(leaves, count, monkeypatch):
    monkeypatch.setattr(Forest, "MOST_PAIRS", 67)
    pairs = np.random.default_rng(2).standard_normal((8, count), np.float32)
    leaf_rows = leaves.to_pylist()
    assert max(leaf["leaf"] for leaf in leaf_rows) > 256
    assert Forest(leaves, 8).margins(pairs).tolist() == [
        traverse_trees(leaf_rows, pair) for pair in pairs.T.tolist()
    ]
