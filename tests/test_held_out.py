"""Holdout evaluation materializes only counts and top pairs, which give the same metrics as all scored pairs."""

import numpy as np
from pyspark.sql import functions as F

from namebridge.functions.trees import TreeSettings, grow_trees
from namebridge.operators import validation
from namebridge.operators.classifier import PairClassifier
from namebridge.operators.costs import (
    select_min_cost,
    compute_cost_at_threshold,
    compute_cost_curve,
)
from namebridge.operators.evaluation import roc_auc
from namebridge.plans.staging import materialize


def test_holdout_metrics_match_full_evaluation_with_few_materialized_rows(
    spark, monkeypatch
):
    settings = TreeSettings(max_depth=4, trees=5)
    similarities = np.linspace(0, 1, 2000, dtype=np.float32)
    labels = (np.random.default_rng(1).random(2000) < similarities) * 1.0
    leaves = grow_trees(
        similarities[None],
        labels,
        np.ones(2000),
        np.zeros(2000),
        settings,
        range(5),
        seed=1,
    )
    classifier = PairClassifier(leaves, settings, ("tfidf_similarity",))
    is_holdout = F.expr("train_index % 5 = 0")
    # Synthetic records with 25 candidates each; candidate 3 is the true match. The last ten have no candidates.
    records = spark.range(810).selectExpr("id AS train_index", "3L AS true_company_id")
    pairs = spark.range(0, 20_000, numPartitions=3).selectExpr(
        "id DIV 25 AS train_index",
        "id % 25 AS candidate_company_id",
        "int(id % 25 = 3) AS match",
        "pow(pmod(xxhash64(id), 100) / 100, if(id % 25 = 3, 0.05, 20)) AS tfidf_similarity",
    )
    scored = materialize(classifier.score(pairs).withColumn("held_out", is_holdout))
    aucs = dict(
        roc_auc(scored, "match_prob", ["held_out"])
        .select("held_out", "roc_auc")
        .collect()
    )
    best = materialize(
        validation.with_most_probable_candidate(records.where(is_holdout), scored)
    )
    cost_metrics = compute_cost_at_threshold(
        best,
        "match_prob",
        select_min_cost(compute_cost_curve(best, "match_prob")).first().threshold,
    ).first()

    materialized = []
    monkeypatch.setattr(
        validation,
        "materialize",
        lambda df: materialized.append(materialize(df)) or materialized[-1],
    )
    actual = validation.evaluate_holdout(classifier, pairs, records, is_holdout)
    assert actual == {
        "train_auc": aucs[False],
        "validation_auc": aucs[True],
        "records": 162,
        **cost_metrics.asDict(),
    }
    assert cost_metrics.tp and sum(df.count() for df in materialized) < 2000
