"""Cost-based hyperparameter search emits only the pairs that could be their record's best candidate."""

import numpy as np
import pyarrow as pa

from namebridge.operators import validation
from tests.helpers import collect_rows


def test_keeps_top_scoring_pairs_per_record_including_ties():
    large_id = 2**60
    record_ids = [1, 1, 1, None, None, large_id, large_id + 1, large_id + 1]
    pairs = pa.table({"train_index": record_ids, "candidate_company_id": range(8)})
    top_pairs = validation._keep_top_pairs(
        pairs, 4, np.array([0.5, 0.2, 0.5, 0.1, 0.3, 0.9, 0.0, 0.4])
    )
    expected = [
        (1, 0, 4, 0.5),
        (1, 2, 4, 0.5),
        (None, 4, 4, 0.3),
        (large_id, 5, 4, 0.9),
        (large_id + 1, 7, 4, 0.4),
    ]
    assert collect_rows(top_pairs) == expected
