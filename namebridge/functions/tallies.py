"""Exact histograms of a task's predicted probabilities, packed into binary values to minimize shuffled rows.

A tally is a sorted list of keys, each with its pair count. A key is twice the quantized score, plus 1 for a match.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa

# Scores are compared at nine decimal places.
SCORE_SCALE = 1e9
# Width on the square root of the quantized score. Gives 124 buckets, narrowest near 0, where most probabilities lie.
BUCKET_WIDTH = 256
MERGE_FROM = 1 << 20
TALLY_SCHEMA = "bucket bigint, tally binary"


def tally(probabilities: np.ndarray, labels: np.ndarray) -> pa.Table:
    """Count pairs by score and label, and return one row with a packed tally per non-empty bucket."""
    keys, counts = np.unique(
        (2 * np.rint(probabilities * SCORE_SCALE) + labels).astype("<u4"),
        return_counts=True,
    )
    buckets, bucket_starts = np.unique(
        np.sqrt(keys >> 1).astype(int) // BUCKET_WIDTH, return_index=True
    )
    parts = np.split(np.column_stack([keys, counts]).astype("<u4"), bucket_starts)[1:]
    return pa.table(
        {
            "bucket": buckets,
            "tally": pa.array([part.tobytes() for part in parts], pa.binary()),
        }
    )


def wins_by_bucket(
    by: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge tallies sorted by the ``by`` column and bucket, and count per group how often a match outscores a non-match."""
    rows = (row for batch in batches for row in batch.to_pylist())
    merged = [
        {by: key, "bucket": bucket, **_aggregate_wins(row["tally"] for row in group)}
        for (key, bucket), group in groupby(rows, lambda row: (row[by], row["bucket"]))
    ]
    if merged:
        yield pa.RecordBatch.from_pylist(merged)


def _aggregate_wins(tallies: Iterable[bytes]) -> dict:
    """Count positives, negatives and wins (Mann-Whitney U), merging incrementally to bound memory by the bucket width."""
    buffer, num_unmerged = [], 0
    for packed in tallies:
        buffer.append(np.frombuffer(packed, "<u4").reshape(-1, 2))
        if (num_unmerged := num_unmerged + len(buffer[-1])) > max(
            MERGE_FROM, len(buffer[0])
        ):
            buffer, num_unmerged = [_merge_tallies(buffer)], 0
    keys, counts = _merge_tallies(buffer).T
    positives = counts * (keys & 1)
    negatives = counts - positives
    tied_negatives = np.roll(negatives, 1) * (np.roll(keys, 1) == keys - 1)
    wins = (positives * (negatives.cumsum() - tied_negatives / 2)).sum()
    return {
        "positives": int(positives.sum()),
        "negatives": int(negatives.sum()),
        "wins": float(wins),
    }


def _merge_tallies(tallies: list[np.ndarray]) -> np.ndarray:
    keys, counts = np.concatenate(tallies, dtype=np.int64).T
    order = np.argsort(keys, kind="stable")
    (group_starts,) = np.diff(keys[order], prepend=-1).nonzero()
    return np.column_stack(
        [keys[order[group_starts]], np.add.reduceat(counts[order], group_starts)]
    )
