"""Low-similarity best candidates are searched only if the minimum-cost threshold could fall in their range."""

import pytest

from namebridge.operators.index import BlockingIndex
from namebridge.queries import thresholds, thresholds_sql
from tests import brute_force
from tests.helpers import assert_equals_sql, write_tables
from tests.invented_names import generate_names

COMPANIES = list(enumerate(generate_names(300)))


def make_labelled_records(min_similarity):
    """Generate records labelled with their best candidate if it reaches `min_similarity`, otherwise as unmatched."""
    register = brute_force.CompanyIndex(COMPANIES)
    return [
        (
            row,
            name,
            next(
                (
                    company_id
                    for company_id, _ in register.nearest(name, 1, min_similarity)
                ),
                -1,
            ),
        )
        for row, name in enumerate(generate_names(300, seed=2))
    ]


@pytest.mark.parametrize("right_from, floors", [(0.8, [0.6]), (0.45, [0.6, 0.0])])
def test_similarity_floor_is_lowered_until_min_cost_threshold_is_determined(
    spark, tmp_path, monkeypatch, right_from, floors
):
    original_nearest = BlockingIndex.nearest
    searched_floors = []

    def spy_nearest(index, records, k, floor=0.0):
        searched_floors.append(floor)
        return original_nearest(index, records, k, floor)

    monkeypatch.setattr(BlockingIndex, "nearest", spy_nearest)
    tables_dir = write_tables(
        tmp_path, companies=COMPANIES, labelled_names=make_labelled_records(right_from)
    )
    assert_equals_sql(
        thresholds.link_error_causes(spark, tables_dir),
        thresholds_sql.LINK_ERROR_CAUSES,
        tables_dir,
    )
    assert searched_floors == floors
