"""Check tree training against an exhaustive recursive split search, and scoring against naive tree traversal."""

import numpy as np
import pyarrow.compute as pc
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from namebridge.functions import trees
from namebridge.functions.trees import Forest, TreeSettings, grow_trees
from namebridge.operators import boosting
from namebridge.operators.boosting import Examples, FitSpec, fit_boosted_trees
from namebridge.operators.classifier import PairClassifier
from namebridge.plans.joins import materialize_with_size
from tests.faults import losing_shuffles

FEATURES = ("first", "second")


def fit_reference_tree(features, neg_gradients, hessians, settings, depth=0):
    """Fit one tree by exhaustive split search and return each pair's leaf value."""

    def score_node(mask):
        return neg_gradients[mask].sum() ** 2 / (hessians[mask].sum() + 1)

    splits = (
        [row >= value for row in features for value in np.unique(row)]
        if depth < settings.max_depth
        else []
    )
    valid_splits = [
        mask
        for mask in splits
        if min(hessians[mask].sum(), hessians[~mask].sum()) >= settings.min_leaf_weight
    ]
    best_split = max(
        valid_splits,
        key=lambda mask: score_node(mask) + score_node(~mask),
        default=None,
    )
    values = np.full(
        len(neg_gradients),
        settings.learning_rate * neg_gradients.sum() / (hessians.sum() + 1),
    )
    if best_split is not None and score_node(best_split) + score_node(
        ~best_split
    ) - score_node(...) > max(settings.min_split_gain, 1e-6):
        for mask in (best_split, ~best_split):
            values[mask] = fit_reference_tree(
                features[:, mask],
                neg_gradients[mask],
                hessians[mask],
                settings,
                depth + 1,
            )
    return values


def traverse_trees(leaves, feature_vector):
    """Apply each tree's splits in creation order and sum the values of the leaves reached."""
    leaf_by_tree = {}
    for leaf in leaves:
        satisfies_split = (
            feature_vector[leaf["feature"]] >= leaf["threshold"]
        ) == leaf["upper"]
        if leaf["leaf"] == 0 or (
            satisfies_split and leaf_by_tree[leaf["tree"]]["leaf"] == leaf["parent"]
        ):
            leaf_by_tree[leaf["tree"]] = leaf
    return sum(leaf["value"] for leaf in leaf_by_tree.values())


@given(
    st.integers(0, 1000),
    st.integers(1, 4),
    st.sampled_from([0.5, 3.0]),
    st.sampled_from([0.0, 0.4]),
)
def test_trees_match_exhaustive_split_search(
    seed, depth, min_leaf_weight, min_split_gain
):
    rng = np.random.default_rng(seed)
    features = rng.integers(0, 6, (3, 150)).astype(np.float32)
    weights = rng.uniform(0.5, 2, 150)
    labels = (features[0] * features[1] > rng.uniform(0, 25, 150)).astype(float)
    settings = TreeSettings(
        1, depth, 0.2, 3, min_leaf_weight, min_split_gain=min_split_gain
    )
    margins = np.full(150, trees.log_odds(labels, weights))
    for _ in range(settings.trees):
        probs = 1 / (1 + np.exp(-margins))
        margins += fit_reference_tree(
            features,
            weights * (labels - probs),
            weights * probs * (1 - probs),
            settings,
        )
    leaves = grow_trees(
        features, labels, weights, np.zeros(150), settings, range(3), seed
    )
    assert Forest(leaves, 3).margins(features) == pytest.approx(margins, abs=1e-5)


def test_large_tree_scores_match_naive_traversal():
    rng = np.random.default_rng(1)
    features = rng.random((4, 3000), np.float32)
    labels = rng.integers(0, 2, 3000).astype(float)
    settings = TreeSettings(
        max_depth=12, trees=30, min_leaf_weight=0.1, row_share=0.8, feature_share=0.5
    )
    leaves = grow_trees(
        features, labels, np.ones(3000), np.zeros(3000), settings, range(30), seed=1
    )
    features_per_tree = (
        leaves.filter(pc.field("leaf") > 0)
        .group_by("tree")
        .aggregate([("feature", "count_distinct")])
    )
    assert len(leaves) > 30 * 128 and set(
        features_per_tree["feature_count_distinct"].to_pylist()
    ) == {2}

    pairs = np.hstack([features[:, :280], np.float32([[-1e9, 1e9]] * 4)])
    leaf_rows = leaves.to_pylist()
    assert Forest(leaves, 4).margins(pairs).tolist() == [
        traverse_trees(leaf_rows, pair) for pair in pairs.T.tolist()
    ]


@pytest.fixture(scope="module")
def matrix(spark):
    """Synthetic, class-imbalanced pairs whose true match probability is in the ``truth`` column."""
    uniform_exprs = [
        f"pmod(xxhash64(id, '{name}'), 1000) / 1000 AS {name}"
        for name in (*FEATURES, "luck")
    ]
    pairs_df = spark.range(200_000).selectExpr(
        "id AS train_index", "0L AS candidate_company_id", *uniform_exprs
    )
    true_prob_expr = (
        "CASE WHEN first < 0.9 THEN 0.002D WHEN second < 0.5 THEN 0.2D ELSE 0.8D END"
    )
    return materialize_with_size(
        pairs_df.selectExpr(
            "*", f"{true_prob_expr} AS truth", f"int(luck < {true_prob_expr}) AS match"
        )
    )


def test_downsampling_preserves_probability_calibration(matrix, monkeypatch):
    def grow_trees_with_size_limit(features, *args):
        if features.shape[1] > 8000:
            raise MemoryError
        return grow_trees(features, *args)

    monkeypatch.setattr(boosting, "grow_trees", grow_trees_with_size_limit)
    classifier = PairClassifier.fit(
        Examples.of(matrix, sample_pairs=8000), TreeSettings(max_depth=2), FEATURES
    )
    mean_probs = dict(
        classifier.score(matrix.frame).groupBy("truth").avg("match_prob").collect()
    )
    assert mean_probs == pytest.approx(
        {true_prob: true_prob for true_prob in (0.002, 0.2, 0.8)}, abs=0.002, rel=0.1
    )


def test_model_is_unaffected_by_batching_and_shuffle_loss(spark, matrix):
    examples = Examples.of(matrix)
    fold = F.expr("train_index % 2")
    fit_specs = [
        FitSpec(TreeSettings(trees=5, row_share=0.7), 0),
        FitSpec(TreeSettings(trees=2, learning_rate=0.01), 1),
    ]
    with losing_shuffles(spark) as injected_faults:
        batched_models = fit_boosted_trees(examples, fit_specs, FEATURES, fold, seed=1)
    assert injected_faults and batched_models == [
        fit_boosted_trees(examples, [spec], FEATURES, fold, seed=1)[0]
        for spec in fit_specs
    ]
