"""Tests that per-task score histograms give the exact ROC-AUC from a small number of rows."""

import numpy as np
import pyarrow as pa
import pytest

from namebridge.functions import tallies
from namebridge.operators.evaluation import roc_auc_from_histograms
from tests import brute_force


def test_histogram_row_count_is_bounded():
    rng = np.random.default_rng(1)
    assert len(tallies.tally(rng.random(200_000), rng.integers(0, 2, 200_000))) == 124


def test_incremental_merge_matches_single_merge(monkeypatch):
    rng = np.random.default_rng(1)
    histograms = [
        tallies.tally(rng.integers(0, 30, 40) / 1e9, rng.integers(0, 2, 40))
        for _ in range(9)
    ]
    serialized = pa.concat_tables(histograms)["tally"].to_pylist()
    expected = tallies._aggregate_wins(serialized)
    monkeypatch.setattr(tallies, "MERGE_FROM", 1)
    assert tallies._aggregate_wins(serialized) == expected


def test_histograms_from_multiple_tasks_give_exact_roc_auc(spark):
    rng = np.random.default_rng(1)
    scores = rng.choice([0, 1, 1e-9, 2e-9, *(rng.random(60) ** 6).round(9)], 600)
    labels = [(rng.random(600) < 0.2 + scores).astype(int), np.zeros(600, int)]
    histograms = []
    for fit, fit_labels in enumerate(labels):
        for task in range(3):
            histogram = tallies.tally(scores[task::3], fit_labels[task::3])
            histograms.append(
                histogram.append_column("fit", pa.repeat(fit, len(histogram)))
            )
    mixed, all_negative = sorted(
        roc_auc_from_histograms(
            spark.createDataFrame(pa.concat_tables(histograms)), "fit"
        ).collect()
    )
    assert mixed[:3] == (
        0,
        labels[0].sum(),
        600 - labels[0].sum(),
    ) and all_negative == (1, 0, 600, None)
    assert mixed.roc_auc == pytest.approx(
        brute_force.roc_auc([*zip(scores.tolist(), labels[0].tolist())]), abs=1e-12
    )
