"""Partition vectors into cells by cosine similarity, so that a query only needs to probe the nearest cells.

Centroids are fitted on a sample with spherical k-means (Dhillon and Modha, 2001). They only control partitioning: every
vector is assigned to a cell, even if the sample is unrepresentative.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namebridge.llm.staging import broadcast

# A cell ID stores the cell index in this many low bits and the vector dimension in the high bits.
CELL_BITS = 32
SAMPLES_PER_CELL = 20
KMEANS_ITERATIONS = 10
VECTOR_BATCH_SIZE = 1024


@dataclass(frozen=True)
class Centres:
    """Cell IDs and unit-norm centroids, keyed by vector dimension. A dimension with no entry has a single cell."""

    cells: dict[int, np.ndarray]
    directions: dict[int, np.ndarray]

    @classmethod
    def fit(cls, df: DataFrame, cell_size: int, sample_size: int) -> "Centres":
        """Fit centroids on at most ``sample_size`` rows, targeting ``cell_size`` rows per cell if the sample allows."""
        cells, centroids, n_rows = {}, {}, df.count()
        if n_rows >= 2 * cell_size:
            sample = hash_sample(df, sample_size, n_rows)["embedding"].combine_chunks()
            for dimension, _, vectors in group_by_dimension(sample):
                unique_vectors = np.unique(_l2_normalize(vectors), axis=0)
                n_cells = min(
                    len(vectors) * n_rows // len(sample) // cell_size,
                    len(unique_vectors) // SAMPLES_PER_CELL,
                )
                if n_cells > 1:
                    cells[dimension] = (dimension << CELL_BITS) + np.arange(n_cells)
                    centroids[dimension] = _k_means(unique_vectors, n_cells)
        return cls(cells, centroids)

    @classmethod
    def of(cls, shards: DataFrame) -> "Centres":
        """Load the centroids from the ``cell`` and ``centre`` columns stored with each shard."""
        stored = (
            shards.where("size(centre) > 0")
            .select("cell", "centre")
            .distinct()
            .toArrow()
            .sort_by("cell")
        )
        groups = list(group_by_dimension(stored["centre"].combine_chunks()))
        cells = {
            dimension: stored["cell"].to_numpy()[indices]
            for dimension, indices, _ in groups
        }
        return cls(cells, {dimension: centroids for dimension, _, centroids in groups})

    def centre(self, cell: int) -> np.ndarray:
        """Return a cell's centroid, or an empty array if its dimension is not partitioned."""
        if (dimension := cell >> CELL_BITS) not in self.cells:
            return np.empty(0, np.float32)
        return self.directions[dimension][np.searchsorted(self.cells[dimension], cell)]

    def nearest(self, vectors: np.ndarray, n_probes: int | None = None) -> np.ndarray:
        """Return each vector's ``n_probes`` nearest cells (all by default), nearest first."""
        if (dimension := vectors.shape[1]) not in self.cells:
            return np.full((len(vectors), 1), dimension << CELL_BITS)
        return self.cells[dimension][
            _nearest(_l2_normalize(vectors), self.directions[dimension], n_probes)
        ]

    def route(self, df: DataFrame, probes_by_dimension: Mapping[int, int]) -> DataFrame:
        """Add each row's nearest ``cells``, limited by ``probes_by_dimension``. Unlisted dimensions get all their cells."""
        if not self.cells:
            return df.withColumn(
                "cells",
                F.array(F.shiftleft(F.col("dimension").cast("bigint"), CELL_BITS)),
            )
        centroids_bc = broadcast(df.sparkSession, self)

        @F.arrow_udf("array<bigint>")
        def nearest_cells(embeddings: pa.Array) -> pa.Array:
            cells = [None] * len(embeddings)
            for dimension, indices, vectors in group_by_dimension(embeddings):
                for index, cell_ids in zip(
                    indices,
                    centroids_bc.value.nearest(
                        vectors, probes_by_dimension.get(dimension)
                    ),
                ):
                    cells[index] = cell_ids
            return pa.array(cells, pa.list_(pa.int64()))

        return df.withColumn("cells", nearest_cells("embedding"))


def hash_sample(df: DataFrame, sample_size: int, n_rows: int) -> pa.Table:
    """Collect a deterministic sample of at most ``sample_size`` out of ``n_rows`` rows, independent of row order."""
    row_hash = F.xxhash64(F.lit("sample"), "vec_id", "embedding")
    return (
        df.where(F.pmod(row_hash, F.lit(max(n_rows, 1))) < sample_size)
        .orderBy(row_hash)
        .limit(sample_size)
        .toArrow()
    )


def group_by_dimension(
    embeddings: pa.Array,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(dimension, row indices, vector matrix)`` for each distinct embedding dimension."""
    dimensions = pc.list_value_length(embeddings).to_numpy()
    for dimension in np.unique(dimensions).tolist():
        indices = np.flatnonzero(dimensions == dimension)
        yield dimension, indices, embeddings.take(indices).flatten().to_numpy().reshape(
            -1, dimension
        )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    scaled = (vectors / np.abs(vectors).max(axis=1, keepdims=True)).astype(np.float32)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _nearest(vectors: np.ndarray, centroids: np.ndarray, k: int | None) -> np.ndarray:
    top_indices = []
    for start in range(0, len(vectors), VECTOR_BATCH_SIZE):
        scores = vectors[start : start + VECTOR_BATCH_SIZE] @ centroids.T
        top_indices.append(
            scores.argmax(axis=1, keepdims=True)
            if k == 1
            else np.argsort(-scores)[:, :k].copy()
        )
    return np.concatenate(top_indices)


def _k_means(vectors: np.ndarray, n_clusters: int) -> np.ndarray:
    centroids = np.random.default_rng(0).choice(vectors, n_clusters, replace=False)
    for _ in range(KMEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, _nearest(vectors, centroids, 1)[:, 0], vectors)
        non_empty = sums.any(axis=1)
        centroids[non_empty] = _l2_normalize(sums[non_empty])
    return centroids
