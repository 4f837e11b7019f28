"""Scoring visits only the leaves reachable from each cell of similar pairs, and matches a plain tree traversal."""

import numpy as np
import pyarrow as pa
import pytest

from namebridge.functions.trees import (
    CELL_PAIRS,
    LEAF_SCHEMA,
    Forest,
    TreeSettings,
    grow_trees,
)
from tests.test_trees import traverse_trees


@pytest.fixture(scope="module")
def leaves():
    """Deep trees trained on synthetic pairs, followed by a single-leaf tree."""
    rng = np.random.default_rng(1)
    training_data = (
        rng.random((3, 3000), np.float32),
        rng.integers(0, 2, 3000) * 1.0,
        np.ones(3000),
        np.zeros(3000),
    )
    deep_trees = grow_trees(
        *training_data,
        TreeSettings(max_depth=14, min_leaf_weight=0.1),
        range(3),
        seed=1,
    )
    single_leaf_tree = grow_trees(
        *training_data, TreeSettings(min_split_gain=1e9), range(3, 4), seed=1
    )
    return pa.concat_tables([deep_trees, single_leaf_tree])


def test_cells_visit_small_fraction_of_leaves(leaves, monkeypatch):
    original_descend = Forest._descend
    visit_counts = []

    def spy_descend(forest, reachable):
        levels = list(original_descend(forest, reachable))
        visit_counts.extend(len(visited) for visited, _, _ in levels)
        return levels

    monkeypatch.setattr(Forest, "_descend", spy_descend)
    Forest(leaves, 3).margins(
        np.random.default_rng(2).random((3, 128 * CELL_PAIRS), np.float32)
    )
    assert 0 < sum(visit_counts) < 128 * len(leaves) / 5


@pytest.mark.parametrize("count", [255, 4097, 70_001])
def test_margins_match_tree_traversal_for_ties_and_special_floats(leaves, count):
    values = np.float32(
        [*leaves["threshold"].to_pylist()[:40], np.nan, np.inf, -np.inf, -0.0, 1e30]
    )
    pairs = np.random.default_rng(3).choice(values, (3, count))
    leaf_rows = leaves.to_pylist()
    step = count // 100
    expected = [traverse_trees(leaf_rows, pair) for pair in pairs.T[::step].tolist()]
    assert Forest(leaves, 3).margins(pairs)[::step].tolist() == expected


def test_empty_forest_returns_zero_probabilities():
    assert Forest(LEAF_SCHEMA.empty_table(), 3).probabilities(
        np.ones((3, 2), np.float32)
    ).tolist() == [0, 0]
