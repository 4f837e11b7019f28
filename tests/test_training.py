"""Tests for classifier training and validation, evaluated on held-out records."""

from dataclasses import replace
from inspect import signature

import pytest

from namebridge.__main__ import parse
from namebridge.functions.trees import TreeSettings
from namebridge.linker import LinkerModel
from namebridge.operators.boosting import FitSpec
from namebridge.operators.features import FEATURES
from namebridge.queries import thresholds_sql, training
from namebridge.sources.versions import Versions
from tests import brute_force
from tests.helpers import (
    assert_rows_equal,
    read_rows,
    collect_rows,
    run_sql,
    write_tables,
)

SHALLOW_TREE_SETTINGS = TreeSettings(trees=2, max_depth=2, row_share=0.8)


@pytest.fixture(scope="module")
def tables(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def similarity(tables):
    return run_sql(thresholds_sql.SIMILARITY_ROC_AUC, tables).to_pylist()[0]


def test_saved_classifier_beats_similarity_roc_auc(spark, tables, similarity, tmp_path):
    scored = collect_rows(
        training.score_pairs(spark, tables, str(tmp_path)).select("match_prob", "match")
    )
    assert len(scored) == similarity["positives"] + similarity["negatives"]
    assert all(0 <= probability <= 1 for probability, _ in scored)
    assert brute_force.roc_auc(scored) > similarity["roc_auc"]
    assert Versions(spark, f"{tmp_path}/classifier").current().manifest[
        "features"
    ] == list(FEATURES)


def test_out_of_fold_links(spark, tables):
    links = training.out_of_fold_links(spark, tables).collect()
    baseline_links = collect_rows(run_sql(thresholds_sql.BEST_CANDIDATES, tables))
    assert sorted(link[:2] for link in links) == sorted(
        row[:2] for row in baseline_links
    )
    assert all(
        0.25 <= sum(link.fold == fold for link in links) / len(links) <= 0.42
        for fold in range(3)
    )
    assert all(
        link.label_prob is None or link.label_prob <= link.match_prob for link in links
    )
    assert all((link.candidates == 0) == (link.match_prob is None) for link in links)
    correct_count = sum(
        link.candidates > 0 and link.candidate_company_id == link.true_company_id
        for link in links
    )
    assert correct_count >= sum(
        label is not None and label == candidate
        for _, label, candidate, *_ in baseline_links
    )


def test_probabilities_are_calibrated_on_unseen_records(spark, tables, similarity):
    bins = sorted(training.probability_calibration(spark, tables).collect())
    assert [row.bin for row in bins] == list(range(10))
    assert (
        sum(row.pairs for row in bins)
        == similarity["positives"] + similarity["negatives"]
    )
    assert sum(row.matches for row in bins) == similarity["positives"]
    lower_match_rate, upper_match_rate = (
        sum(row.matches for row in half) / sum(row.pairs for row in half)
        for half in (bins[:5], bins[5:])
    )
    assert lower_match_rate < 0.05 and upper_match_rate > 0.5


def test_threshold_is_tuned_on_holdout_without_label_leakage(spark, tables, tmp_path):
    links = training.holdout_threshold_links(spark, tables, str(tmp_path)).collect()
    held_out = {link.train_index: link for link in links if link.split == "validation"}
    best_candidates = [
        (link.match_prob, link.candidate_company_id, link.true_company_id)
        for link in held_out.values()
    ]
    threshold = brute_force.find_min_cost_threshold(best_candidates)
    assert 0.15 <= len(held_out) / len(links) <= 0.25
    assert {link.threshold for link in links} == {threshold}
    assert LinkerModel.load(spark, f"{tmp_path}/holdout_linker").threshold == threshold
    assert (
        brute_force.cost(best_candidates, threshold)[0]
        <= 0.9 * brute_force.cost(best_candidates, 2)[0]
    )

    relabelled = [
        (key, name, -1 if key in held_out else label)
        for key, name, label in read_rows(tables, "labelled_names")
    ]
    data_dir = write_tables(
        tmp_path / "relabelled",
        companies=read_rows(tables, "companies"),
        labelled_names=relabelled,
    )
    rescored_df = training.holdout_threshold_links(spark, data_dir).select(
        "train_index", "match_prob"
    )
    assert_rows_equal(
        rescored_df,
        [(link.train_index, link.match_prob) for link in links],
        tolerance=0,
    )


def test_classifier_has_lower_cost_than_similarity_baseline(spark, tables):
    curve = sorted(training.model_cost_curve(spark, tables).collect())
    baseline = sorted(collect_rows(run_sql(thresholds_sql.COST_CURVE, tables)))
    assert [(row.step, row.threshold, row.similarity_cost) for row in curve] == [
        row[:3] for row in baseline
    ]
    assert all(
        a.fp >= b.fp and a.tp >= b.tp and a.fn <= b.fn for a, b in zip(curve, curve[1:])
    )
    [best] = [row for row in curve if row.is_best]
    assert best == min(curve, key=lambda row: row.cost)
    assert best.cost < min(row.similarity_cost for row in curve)


def test_feature_importances_are_ranked_and_normalized(spark, tables):
    ranked = sorted(
        training.feature_importance(spark, tables, SHALLOW_TREE_SETTINGS).collect(),
        key=lambda row: row.place,
    )
    importances = [row.importance for row in ranked]
    assert {row.feature for row in ranked} == set(FEATURES)
    assert importances == sorted(importances, reverse=True) and sum(
        importances
    ) == pytest.approx(1)
    assert ranked[0].auc_drop > 0 and (ranked[-1].importance, ranked[-1].auc_drop) == (
        0,
        0,
    )


@pytest.fixture(scope="module")
def search_folder(tmp_path_factory):
    return str(tmp_path_factory.mktemp("search"))
