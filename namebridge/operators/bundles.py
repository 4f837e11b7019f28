"""A storage layout for training pairs, optimized for the dozens of scans in a hyperparameter search.

Tree scoring is faster when the pairs in a block are similar, and larger sets contain more similar pairs. A bounded
number of partitions are therefore combined into a bundle, whose block positions are computed once and reused by every
scan. Each partition is stored as one row of serialized Arrow data, so tasks read it with no per-pair overhead.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namebridge.functions.trees import assign_block_positions
from namebridge.plans.staging import materialize

# Maximum partitions per bundle: about 1.3 million pairs, or 70 MB.
BUNDLE_PARTITIONS = 16
BUNDLE_SCHEMA = "part int, pairs binary"

ArrowBatchFn = Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]


@dataclass(frozen=True)
class Bundles:
    """Training pairs with ``features`` and ``fold`` columns, plus a copy materialized as ``count`` bundles."""

    pairs: DataFrame
    stored: DataFrame
    count: int

    @classmethod
    def of(cls, pairs: DataFrame, num_partitions: int) -> "Bundles":
        num_bundles = -(-num_partitions // BUNDLE_PARTITIONS)
        bundled_df = pairs.mapInArrow(_bundle_partition, BUNDLE_SCHEMA).repartitionById(
            num_bundles, F.col("part") % num_bundles
        )
        return cls(
            pairs,
            materialize(bundled_df.mapInArrow(_place, BUNDLE_SCHEMA)),
            num_bundles,
        )

    def map(self, map_fn: ArrowBatchFn, schema: str) -> DataFrame:
        """Apply ``map_fn`` to each bundle. It receives each partition's pairs in order, with ``part`` and ``place``."""
        return self.stored.mapInArrow(
            lambda batches: map_fn(_deserialize_bundles(batches)), schema
        )

    def shares(self, folds: Sequence[int]) -> list[list[int]]:
        """Group model indices by fold, splitting the groups so that bundles times groups is about one task per core."""
        by_fold = [
            [
                model_id
                for model_id, model_fold in enumerate(folds)
                if model_fold == fold
            ]
            for fold in dict.fromkeys(folds)
        ]
        num_splits = max(
            1,
            round(
                self.stored.sparkSession.sparkContext.defaultParallelism
                / self.count
                / len(by_fold)
            ),
        )
        return [
            model_ids[i::num_splits]
            for model_ids in by_fold
            for i in range(min(num_splits, len(model_ids)))
        ]


def to_feature_matrix(arrays: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a matrix with one row per feature."""
    return np.asarray(pc.list_flatten(arrays)).reshape(len(arrays), -1).T.copy()


def get_bundle_positions(pairs: pa.Table) -> np.ndarray | None:
    """Return the precomputed block positions of the pairs, or None if they do not come from a bundle."""
    return pairs["place"].to_numpy() if "place" in pairs.column_names else None


def _bundle_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if batches := [batch for batch in batches if len(batch)]:
        pairs = pa.Table.from_batches(batches)
        partition_id = pa.scalar(TaskContext.get().partitionId(), pa.int32())
        yield _serialize_bundle(
            pairs.append_column("part", pa.repeat(partition_id, len(pairs)))
        )


def _place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if partitions := list(_deserialize_bundles(batches)):
        pairs = pa.Table.from_batches(partitions)
        positions = assign_block_positions(
            to_feature_matrix(pairs["features"]), pairs["fold"].to_numpy()
        )
        for partition in pairs.append_column("place", pa.array(positions)).to_batches():
            yield _serialize_bundle(pa.table(partition))


def _serialize_bundle(pairs: pa.Table) -> pa.RecordBatch:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, pairs.schema) as writer:
        writer.write_table(pairs.combine_chunks())
    return pa.record_batch(
        {
            "part": pa.repeat(pairs["part"][0], 1),
            "pairs": [sink.getvalue().to_pybytes()],
        }
    )


def _deserialize_bundles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for payload in batch["pairs"]:
            yield from pa.ipc.open_stream(payload.as_buffer())
