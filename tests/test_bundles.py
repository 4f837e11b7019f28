"""Hyperparameter search prepares its pairs once and reuses them in every pass, without changing trees or scores."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from namebridge.functions import trees
from namebridge.functions.trees import TreeSettings
from namebridge.operators import bundles, classifier
from namebridge.operators.boosting import Examples, FitSpec, fit_boosted_trees
from namebridge.operators.features import FEATURES
from namebridge.operators.validation import (
    cross_validate_auc,
    assign_fold,
    bundle_examples,
)
from namebridge.plans.joins import materialize_with_size

FIT_CONFIGS = [
    FitSpec(TreeSettings(match_weight=weight, trees=5, row_share=0.8), fold)
    for weight in (1, 3)
    for fold in (0, 1)
]


@pytest.fixture(scope="module")
def examples(spark):
    """Synthetic training pairs in three partitions."""
    features = [
        f"pmod(xxhash64(id, '{name}'), 1000) / 1000 AS {name}" for name in FEATURES
    ]
    pairs = spark.range(20_000).selectExpr(
        "id DIV 5 AS train_index", "id % 5 AS candidate_company_id", *features
    )
    return Examples.of(
        materialize_with_size(
            pairs.selectExpr("*", "int(jaccard * len_ratio > 0.6) AS match")
        ),
        sample_pairs=3000,
    )


def test_bundled_examples_give_same_results_without_reordering_pairs(
    examples, monkeypatch
):
    def fit_and_cross_validate(dataset):
        return fit_boosted_trees(
            dataset, FIT_CONFIGS, FEATURES, assign_fold(2, 1), 1
        ), sorted(cross_validate_auc(dataset, FIT_CONFIGS, 2, 1).collect())

    monkeypatch.setattr(bundles, "BUNDLE_PARTITIONS", 2)
    expected = fit_and_cross_validate(examples)
    bundled = bundle_examples(examples, 2, 1)
    sizes = (
        bundled.bundles.stored.groupBy(F.spark_partition_id())
        .agg(F.count_distinct("part"))
        .collect()
    )
    assert sorted(size for _, size in sizes) == [1, 2]

    monkeypatch.setattr(trees, "_alike_first", None)
    assert fit_and_cross_validate(bundled) == expected


def test_bundles_are_not_reused_for_different_folds_or_filtered_pairs(examples):
    bundled = bundle_examples(examples, 2, 1)
    fold = assign_fold(2, 2)
    predicate = F.expr("train_index < 500")
    assert fit_boosted_trees(
        bundled, FIT_CONFIGS[:1], FEATURES, fold, 1
    ) == fit_boosted_trees(examples, FIT_CONFIGS[:1], FEATURES, fold, 1)
    assert bundled.where(predicate).bundles is None


def test_small_batches_are_coalesced_to_target_size(monkeypatch):
    monkeypatch.setattr(classifier, "SCORED_AT_ONCE", 25)
    batches = list(
        classifier._coalesce_batches(map(pa.array, np.arange(70).reshape(7, 10)))
    )
    assert [len(batch) for batch in batches] == [30, 30, 10] and np.concatenate(
        batches
    ).tolist() == list(range(70))
