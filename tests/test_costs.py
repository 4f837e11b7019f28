import math
import random

import pytest

from namebridge.operators.costs import (
    Costs,
    select_min_cost,
    compute_cost_at_threshold,
    compute_cost_curve,
)
from namebridge.operators.decisions import (
    PROBABILITY_ORDER,
    select_best_candidate,
    apply_threshold,
)
from namebridge.operators.evaluation import calibration, roc_auc
from tests import brute_force
from tests.helpers import assert_rows_equal, frame

BEST_CANDIDATE_SCHEMA = (
    "match_prob double, candidate_company_id bigint, true_company_id bigint"
)
SCORED_PAIR_SCHEMA = "match_prob double, match int"
RECORDS = [
    (0.9, 1, 1),
    (0.8, 2, 3),
    (0.6, 4, 4),
    (0.4, 5, -1),
    (0.2, 6, 6),
    (0.1, 7, -1),
]


def test_threshold_is_inclusive_and_wrong_links_are_not_counted_as_missed(spark):
    assert_rows_equal(
        compute_cost_at_threshold(
            frame(spark, RECORDS, BEST_CANDIDATE_SCHEMA), "match_prob", 0.4
        ),
        [(0.4, 11, 2, 1, 2, 1)],
    )


def test_min_cost_ties_break_by_lowest_threshold(spark):
    assert_rows_equal(
        select_min_cost(
            compute_cost_curve(
                frame(spark, RECORDS, BEST_CANDIDATE_SCHEMA), "match_prob"
            )
        ),
        [(400, 400 / 499, 3, 0, 3, 1)],
    )


def test_costs_and_steps_are_configurable(spark):
    curve = compute_cost_curve(
        frame(spark, RECORDS, BEST_CANDIDATE_SCHEMA),
        "match_prob",
        Costs(wrong_link=1, missed_link=3, steps=3),
    )
    assert_rows_equal(
        curve, [(0, 0.0, 3, 3, 0, 3), (1, 0.5, 4, 1, 1, 2), (2, 1.0, 12, 0, 4, 0)]
    )


def test_cost_curve_matches_reference_at_threshold_boundaries(spark):
    rng = random.Random(1)
    thresholds = [step / 499 for step in range(500)]
    scores = [
        math.nextafter(threshold, direction)
        for threshold in thresholds
        for direction in (0, threshold, 1)
    ]
    records = [(score, 1, rng.choice([1, 2, -1, None])) for score in scores]
    records += [(None, None, label) for label in (1, -1, None)]
    expected = [
        (step, threshold, *brute_force.cost(records, threshold))
        for step, threshold in enumerate(thresholds)
    ]
    assert_rows_equal(
        compute_cost_curve(frame(spark, records, BEST_CANDIDATE_SCHEMA), "match_prob"),
        expected,
        tolerance=0,
    )


def test_candidate_ties_break_by_higher_similarity_then_lower_id(spark):
    pairs = [
        (1, 5, 0.5, 0.9),
        (1, 4, 0.5, 0.8),
        (2, 7, 0.4, 0.5),
        (2, -(2**63), 0.4, 0.5),
        (3, None, None, None),
    ]
    schema = "record bigint, candidate_company_id bigint, match_prob double, tfidf_similarity double"
    links = apply_threshold(
        select_best_candidate(
            frame(spark, pairs, schema), ["record"], PROBABILITY_ORDER
        ),
        "match_prob",
        0.5,
    )
    assert_rows_equal(
        links.select("record", "candidate_company_id", "company_id"),
        [(1, 5, 5), (2, -(2**63), -1), (3, None, -1)],
    )


@pytest.mark.parametrize(
    "scored, expected",
    [
        ([(0.9, 1), (0.8, 0), (0.6, 1), (0.6 + 1e-12, 0), (0.1, 0)], 0.75),
        ([(0.9, 1)], None),
        ([], None),
    ],
)
def test_roc_auc_counts_ties_as_half_and_requires_both_classes(spark, scored, expected):
    assert (
        roc_auc(frame(spark, scored, SCORED_PAIR_SCHEMA), "match_prob").first().roc_auc
        == expected
    )


def test_roc_auc_matches_reference_within_and_across_buckets(spark):
    rng = random.Random(1)
    scored = [
        (rng.randint(-50, 50) * rng.choice([1e-9, 1e-5, 1.0]), rng.randint(0, 1))
        for _ in range(2000)
    ]
    actual = roc_auc(frame(spark, scored, SCORED_PAIR_SCHEMA), "match_prob").first()
    assert actual.roc_auc == pytest.approx(brute_force.roc_auc(scored))


def test_calibration_keeps_empty_bins_and_last_bin_includes_upper_bound(spark):
    scored = frame(spark, [(0.0, 0), (0.2, 1), (0.75, 1), (1.0, 1)], SCORED_PAIR_SCHEMA)
    expected = [
        (0, 2, 1, 0.1, 0.5),
        (1, 0, 0, None, None),
        (2, 0, 0, None, None),
        (3, 2, 2, 0.875, 1.0),
    ]
    assert_rows_equal(calibration(scored, bins=4), expected)
