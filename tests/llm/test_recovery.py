"""Test that jobs that write files from tasks or assign row numbers give the same result after stage retries."""

import pytest

from namebridge.llm import queries
from tests.faults import losing_shuffles
from tests.helpers import assert_rows_equal, collect_rows


@pytest.mark.parametrize("job", [queries.token_files, queries.packed_pieces])
def test_result_is_unchanged_after_shuffle_output_loss(spark, data_root, job):
    sf_dir = str(data_root / "sf0.001")
    with losing_shuffles(spark) as injected_faults:
        recovered_rows = collect_rows(job(spark, sf_dir))
    assert injected_faults
    assert_rows_equal(recovered_rows, collect_rows(job(spark, sf_dir)))
