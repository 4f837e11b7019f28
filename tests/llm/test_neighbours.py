from collections import defaultdict
from itertools import chain

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from namebridge.llm import neighbours
from namebridge.llm.hnsw import NO_LINK, Graph
from namebridge.llm.neighbours import NeighbourIndex
from tests.helpers import assert_rows_equal, frame, collect_rows

SCHEMA = "vec_id bigint, embedding array<double>"


def generate_vectors(distribution, count, dimension=24):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(count, dimension))
    if distribution == "uneven lengths":
        vectors *= rng.lognormal(0, 1, (count, 1))
    if distribution == "tight clusters":
        vectors = (
            rng.normal(size=(40, dimension))[rng.integers(0, 40, count)]
            + 0.05 * vectors
        )
    if distribution == "near copies":
        vectors[::3] = vectors[0] + 0.01 * vectors[::3]
    return vectors


@pytest.mark.parametrize(
    "shape", ["even", "uneven lengths", "tight clusters", "near copies"]
)
def test_hnsw_recall_is_at_least_90_percent(shape):
    vectors = generate_vectors(shape, 3000).astype(np.float32)
    graph = Graph.build(vectors, links=16, beam=64)
    queries = vectors[::20]
    ground_truth = np.argsort(-queries @ vectors.T, axis=1)[:, :20]
    assert (
        np.mean(
            [
                np.isin(expected, actual)
                for expected, actual in zip(ground_truth, graph.search(queries, 160))
            ]
        )
        >= 0.9
    )
    assert graph.layer_sizes.tolist() == [3000, 187, 11]
    assert all(
        NO_LINK <= layer.min() and layer.max() < len(layer) for layer in graph.layers()
    )


def test_search_merges_top_k_across_shards_and_query_blocks_with_exact_scores(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(neighbours, "QUERY_BLOCK", 40)
    vectors = generate_vectors("even", 2400)
    vectors[::3] = vectors[0]
    vectors_df = frame(spark, enumerate(vectors.tolist()), SCHEMA).withColumns(
        {"shard": F.lit("x"), "score": F.lit(0)}
    )
    NeighbourIndex.build(vectors_df, f"{tmp_path}/index", shard_size=900)
    index = NeighbourIndex(spark.read.parquet(f"{tmp_path}/index"))
    results, hits = defaultdict(list), 0
    for query_id, rank, vec_id, score in sorted(
        collect_rows(index.search(vectors_df.where("vec_id % 20 = 0"), k=20))
    ):
        results[query_id].append((-score, vec_id))
        assert rank == len(results[query_id]) and score == pytest.approx(
            vectors[query_id] @ vectors[vec_id], abs=1e-12
        )
    for query_id, ranked in results.items():
        ground_truth = np.argsort(
            -(vectors @ vectors[query_id]).round(9), kind="stable"
        )
        hits += len(
            {vec_id for _, vec_id in ranked}
            & set(ground_truth[ground_truth != query_id][:20])
        )
        assert ranked == sorted(ranked) and len(ranked) == 20
    assert index.shards.count() == 3 and len(results) == 120 and hits >= 0.95 * 120 * 20


@pytest.mark.parametrize("dimension", [64, 384, 768])
def test_beam_width_grows_to_meet_target_recall_in_high_dimensions(spark, dimension):
    vectors = generate_vectors("even", 3000, dimension)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors_df = spark.createDataFrame(
        pa.table({"vec_id": range(3000), "embedding": list(vectors)})
    )
    index = NeighbourIndex.build(vectors_df, shard_size=1000)
    queries_df = vectors_df.where("vec_id % 20 = 0")
    ground_truth = {
        (query_id, vec_id)
        for query_id in range(0, 3000, 20)
        for vec_id in np.argsort(-vectors @ vectors[query_id])[1:21]
    }

    def measure_recall(**search_kwargs):
        results = collect_rows(
            index.search(queries_df, k=20, beam=21, **search_kwargs).select(
                "query_id", "vec_id"
            )
        )
        return len(ground_truth.intersection(results)) / len(ground_truth)

    assert (
        measure_recall(recall=0) < measure_recall() >= 0.9
        and measure_recall(recall=1) == 1
    )


def test_probe_count_is_low_for_clustered_vectors_and_preserves_recall_otherwise(spark):
    distributions = {64: "even", 384: "tight clusters", 48: "near copies"}
    vectors_by_dim = {
        dimension: generate_vectors(distribution, 2000, dimension)
        for dimension, distribution in distributions.items()
    }
    ids = [
        10_000 * dimension + row for dimension in distributions for row in range(2000)
    ]
    vectors_df = spark.createDataFrame(
        pa.table({"vec_id": ids, "embedding": list(chain(*vectors_by_dim.values()))})
    )
    index = NeighbourIndex.build(vectors_df, shard_size=100, sample_size=3000)
    queries_df = vectors_df.where("vec_id % 20 = 0")

    cell_counts = dict(
        collect_rows(index.shards.groupBy("dimension").agg(F.count_distinct("cell")))
    )
    probe_counts = index.cells_to_visit(queries_df, k=20, share=0.98)
    assert (
        min(cell_counts.values()) >= 9
        and probe_counts[384] <= 2
        and probe_counts[64] > cell_counts[64] / 2
    )
    shard_sizes = [
        size for (size,) in collect_rows(index.shards.select(F.size("member_ids")))
    ]
    assert sum(shard_sizes) == 6000 and max(shard_sizes) < 150

    results = set(
        collect_rows(index.search(queries_df, k=20).select("query_id", "vec_id"))
    )
    for dimension, vectors in vectors_by_dim.items():
        ground_truth = {
            row: np.argsort(-vectors @ vectors[row]) for row in range(0, 2000, 20)
        }
        pairs = np.array(
            [
                (row, neighbour)
                for row, ranking in ground_truth.items()
                for neighbour in ranking[ranking != row][:20]
            ]
        )
        assert len(
            results.intersection(map(tuple, pairs + 10_000 * dimension))
        ) >= 0.9 * len(pairs)


def test_ignores_invalid_rows_and_breaks_ties_by_smaller_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (2, [2.0, -5.0]),
        (2, [2.0, -5.0]),
        (4, [-1e200, 0.0]),
        (4, [0.5, 0.0]),
    ]
    vectors_df = frame(
        spark,
        [
            *valid_rows,
            (5, [1.0, 1.0, 1.0]),
            (None, [9.0, 9.0]),
            *enumerate(invalid_vectors, 10),
        ],
        SCHEMA,
    )
    result_df = NeighbourIndex.build(vectors_df).search(
        vectors_df.where("vec_id = 1 OR vec_id >= 5"), k=20
    )
    assert_rows_equal(result_df, [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, 0.5)])


def test_empty_index_returns_no_rows(spark):
    assert (
        NeighbourIndex.build(frame(spark, [], SCHEMA))
        .search(frame(spark, [(0, [1.0])], SCHEMA), k=20)
        .isEmpty()
    )
