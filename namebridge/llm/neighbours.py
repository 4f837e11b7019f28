"""Approximate nearest neighbour search by inner product, using one HNSW graph per shard and merging their results.

Vectors are assigned to cells by direction, and each cell is hash-partitioned into shards, so neither a dense cluster
nor a heavily duplicated vector causes skew. Within a shard, identical vectors share one node. Queries probe only their
nearest cells, in blocks of bounded size. The probe count is calibrated on the data: few cells for clustered vectors,
and nearly all for uniformly distributed ones.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from namebridge.llm.batches import sizes_to_offsets, concat_ranges
from namebridge.llm.hnsw import NO_LINK, SEARCH_BATCH_SIZE, Graph
from namebridge.llm.routing import Centres, group_by_dimension, hash_sample
from namebridge.llm.staging import broadcast, stage
from namebridge.plans.joins import Measured, materialize_with_size
from namebridge.plans.parallel import get_max_parallelism

SHARD_SIZE = 8192
SHARDS_PER_CELL = 2
QUERY_BLOCK = 4096
RECALL_CHECK_QUERIES = 100
# Number of queries searched exactly to calibrate the probe count. A dimension with too few of them probes every cell.
CALIBRATION_QUERIES = 300
MIN_CALIBRATION_QUERIES = 50

SHARD_SCHEMA = (
    "dimension int, cell bigint, shard bigint, centre array<float>, vectors array<double>, layer_sizes array<int>, "
    "neighbours array<int>, member_bounds array<bigint>, member_ids array<bigint>"
)
SEARCH_RESULT_SCHEMA = "query_id bigint, vec_id bigint, score double"


@dataclass(frozen=True)
class NeighbourIndex:
    """A materialized index with one row of flat arrays per shard. Load a saved index by wrapping its Parquet table.

    Inputs have ``vec_id`` and ``embedding`` columns. A row is skipped if its id is null, or its vector is null, all
    zero, or has a null or non-finite component. Only vectors of the same dimension are compared. Rows that share an id
    are deduplicated in the results, keeping the highest score. Other columns are ignored.
    """

    shards: DataFrame

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        path: str | None = None,
        shard_size: int = SHARD_SIZE,
        links: int = 16,
        beam: int = 64,
        sample_size: int = 20_000,
    ) -> "NeighbourIndex":
        """Index every valid row. More ``links`` and a wider ``beam`` improve graph quality at a higher cost.

        Cell centroids are fitted on at most ``sample_size`` rows, with at most one cell per twenty sampled rows.
        """
        spark = vectors.sparkSession
        valid_df = _filter_valid_vectors(vectors)
        centres = Centres.fit(valid_df, SHARDS_PER_CELL * shard_size, sample_size)
        rows, _ = _partition_cells(
            centres.route(valid_df.distinct(), dict.fromkeys(centres.cells, 1)),
            "shard",
            shard_size,
        )
        num_tasks = get_max_parallelism(spark)
        build_fn = partial(_build_shard, broadcast(spark, centres), links, beam)
        assigned_df = rows.withColumn(
            "task", F.expr(f"int((cell * {SHARDS_PER_CELL + 1} + shard) % {num_tasks})")
        )
        by_shard = assigned_df.repartitionById(num_tasks, "task").groupBy(
            "task", "cell", "shard"
        )
        return cls(
            stage(
                by_shard.applyInArrow(lambda shard: build_fn(shard), SHARD_SCHEMA), path
            )
        )

    def search(
        self, queries: DataFrame, k: int, beam: int = 160, recall: float = 0.94
    ) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's top ``k`` hits, excluding its own id.

        Scores are computed in double precision on the original vectors. Ties are broken by the smaller id. A third of
        the misses that ``recall`` allows may come from unprobed cells. A sample of each query batch is checked against
        a brute-force search of the shard, and ``beam`` is widened until its misses fit the remaining budget.
        With ``recall=1`` every cell is probed, the graphs are not traversed, and the result is exact.
        """
        centres = Centres.of(self.shards)
        valid_df = _filter_valid_vectors(queries)
        probe_counts, routing_recall = _calibrate_probe_counts(
            self.shards, centres, valid_df, k, recall ** (1 / 3)
        )
        rows, block_counts = _partition_cells(
            centres.route(valid_df.distinct(), probe_counts), "block", QUERY_BLOCK
        )
        shard_counts = materialize_with_size(
            self.shards.groupBy("cell").agg((F.max("shard") + 1).alias("parts")), stage
        )
        keys = ["cell", "shard", "block"]
        num_tasks = get_max_parallelism(queries.sparkSession)
        shards = _replicate_to_parts(self.shards, block_counts, "block").repartition(
            num_tasks, *keys
        )
        blocks = _replicate_to_parts(rows, shard_counts, "shard").repartition(
            num_tasks, *keys
        )
        search_fn = partial(
            _search_shard, k=k, beam=max(beam, k + 1), recall=recall / routing_recall
        )
        cogrouped = shards.groupBy(*keys).cogroup(blocks.groupBy(*keys))
        candidates = cogrouped.applyInArrow(
            lambda shard, block: search_fn(shard, block), SEARCH_RESULT_SCHEMA
        )
        deduped_df = (
            candidates.repartition("query_id")
            .groupBy("query_id", "vec_id")
            .agg(F.max("score").alias("score"))
        )
        return _rank_top_k(deduped_df, k).select("query_id", "rank", "vec_id", "score")

    def cells_to_visit(
        self, queries: DataFrame, k: int, share: float
    ) -> dict[int, int]:
        """Return, per dimension, how many cells to probe to cover a fraction ``share`` of the ``k`` true neighbours.

        This determines the cost of a search. For a dimension missing from the result, every cell is probed.
        """
        return _calibrate_probe_counts(
            self.shards,
            Centres.of(self.shards),
            _filter_valid_vectors(queries),
            k,
            share,
        )[0]


def _calibrate_probe_counts(
    shards: DataFrame, centres: Centres, queries: DataFrame, k: int, share: float
) -> tuple[dict, float]:
    """Search a query sample exactly in one scan. Return the probe count per dimension and the lowest routing recall."""
    probe_counts, min_recall = {}, 1.0
    if not centres.cells or share >= 1:
        return probe_counts, min_recall
    sample = hash_sample(queries, CALIBRATION_QUERIES, queries.count())
    exact_df = shards.mapInArrow(
        partial(_search_shards_exact, broadcast(shards.sparkSession, sample), k),
        f"{SEARCH_RESULT_SCHEMA}, cell bigint",
    )
    hit_query_ids, hit_cells = (
        column.to_numpy()
        for column in _rank_top_k(exact_df, k).select("query_id", "cell").toArrow()
    )
    for dimension, indices, vectors in group_by_dimension(
        sample["embedding"].combine_chunks()
    ):
        routes = zip(sample["vec_id"].to_numpy()[indices], centres.nearest(vectors))
        cumulative_hits = sum(
            (cells[:, None] == hit_cells[hit_query_ids == query_id]).sum(axis=1)
            for query_id, cells in routes
        ).cumsum()
        if len(indices) >= MIN_CALIBRATION_QUERIES and cumulative_hits[-1]:
            probe_counts[dimension] = 1 + int(
                np.searchsorted(cumulative_hits, max(share * cumulative_hits[-1], 1))
            )
            min_recall = min(
                min_recall,
                cumulative_hits[probe_counts[dimension] - 1] / cumulative_hits[-1],
            )
    return probe_counts, min_recall


def _search_shards_exact(
    trial: Broadcast, k: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard in (
        pa.table(batch.slice(row, 1)) for batch in batches for row in range(len(batch))
    ):
        queries = trial.value.filter(
            pc.equal(trial.value["dimension"], shard["dimension"][0])
        )
        hits = _search_shard(shard, queries, k, beam=0, recall=1)
        yield from hits.append_column(
            "cell", pa.repeat(shard["cell"][0], len(hits))
        ).to_batches()


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return candidates.withColumn("rank", F.row_number().over(rank_window)).where(
        F.col("rank") <= k
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_df = vectors.select(
        F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    valid_df = typed_df.where(
        F.isnotnull("vec_id")
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return valid_df.withColumn("dimension", F.size("embedding"))


def _partition_cells(
    routed_df: DataFrame, part: str, size: int
) -> tuple[DataFrame, Measured]:
    """Explode each row by its ``cells``, then hash-partition each cell into parts of about ``size`` rows."""
    rows = stage(routed_df).withColumn("cell", F.explode("cells")).drop("cells")
    part_counts = materialize_with_size(
        rows.groupBy("cell").agg(F.ceil(F.count("*") / size).alias("parts")), stage
    )
    partitioned_df = part_counts.join_to(rows, "cell").withColumn(
        part, F.pmod(F.xxhash64("vec_id", "embedding"), "parts")
    )
    return partitioned_df.drop("parts"), part_counts


def _replicate_to_parts(rows: DataFrame, part_counts: Measured, part: str) -> DataFrame:
    part_ids = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    return part_counts.join_to(rows, "cell").withColumn(part, part_ids).drop("parts")


def _to_matrix(values: pa.ChunkedArray, dimension: int) -> np.ndarray:
    return _flatten_to_numpy(values).reshape(-1, dimension)


def _flatten_to_numpy(values: pa.ChunkedArray) -> np.ndarray:
    return values.combine_chunks().flatten().to_numpy()


def _scale_to_float32_range(vectors: np.ndarray, axis: int | None = None) -> np.ndarray:
    """Scale vectors into the float32 range used for graph traversal. Scaling does not affect any query's ranking."""
    return (vectors / np.abs(vectors).max(axis=axis, keepdims=True)).astype(np.float32)


def _build_shard(centres: Broadcast, links: int, beam: int, rows: pa.Table) -> pa.Table:
    ids = rows["vec_id"].to_numpy()
    unique_vectors, inverse = np.unique(
        _to_matrix(rows["embedding"], rows["dimension"][0].as_py()),
        axis=0,
        return_inverse=True,
    )
    order = np.random.default_rng(0).permutation(len(unique_vectors))
    vectors = unique_vectors[order]
    nodes = np.argsort(order)[inverse]
    graph = Graph.build(_scale_to_float32_range(vectors), links, beam)
    arrays = {
        "centre": centres.value.centre(rows["cell"][0].as_py()),
        "vectors": vectors.ravel(),
        "layer_sizes": graph.layer_sizes,
        "neighbours": graph.neighbours,
        "member_bounds": sizes_to_offsets(np.bincount(nodes)),
        "member_ids": ids[np.lexsort((ids, nodes))],
    }
    list_columns = {
        name: pa.ListArray.from_arrays([0, len(values)], values)
        for name, values in arrays.items()
    }
    return pa.table(
        {name: rows[name][:1] for name in ("dimension", "cell", "shard")} | list_columns
    )


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, beam: int, recall: float
) -> pa.Table:
    results = [
        _top_k_per_query(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0), k)
    ]
    if not len(shard) or not len(block):
        return results[0]
    dimension = shard["dimension"][0].as_py()
    block = block.sort_by("vec_id")
    vectors = _to_matrix(shard["vectors"], dimension)
    all_queries = _to_matrix(block["embedding"], dimension)
    graph = Graph(
        _scale_to_float32_range(vectors),
        _flatten_to_numpy(shard["layer_sizes"]),
        _flatten_to_numpy(shard["neighbours"]),
    )
    member_bounds = _flatten_to_numpy(shard["member_bounds"])
    member_ids = _flatten_to_numpy(shard["member_ids"])
    query_ids = block["vec_id"].to_numpy()
    for batch_start in range(0, len(block), SEARCH_BATCH_SIZE):
        queries = all_queries[batch_start : batch_start + SEARCH_BATCH_SIZE]
        if recall < 1:
            candidates, beam = _search_with_adaptive_beam(
                graph, _scale_to_float32_range(queries, axis=1), k + 1, beam, recall
            )
            nodes_per_query = [nodes[nodes != NO_LINK] for nodes in candidates]
        else:
            nodes_per_query = list(
                map(np.flatnonzero, _top_k_mask(queries @ vectors.T, k + 1))
            )
        query_idx = np.repeat(np.arange(len(queries)), list(map(len, nodes_per_query)))
        node_idx = np.concatenate(nodes_per_query)
        scores = np.concatenate(
            [
                np.einsum("ij,j->i", vectors[nodes], query)
                for nodes, query in zip(nodes_per_query, queries)
            ]
        )
        # Rows of one node tie on score, so only its lowest ids can rank. Take k + 1, as one may be the query itself.
        sizes = np.minimum(np.diff(member_bounds)[node_idx], k + 1)
        candidate_ids = member_ids[concat_ranges(member_bounds[node_idx], sizes)]
        results.append(
            _top_k_per_query(
                np.repeat(query_ids[batch_start + query_idx], sizes),
                candidate_ids,
                np.repeat(scores, sizes),
                k,
            )
        )
    merged = (
        pa.concat_tables(results)
        .group_by(["query_id", "vec_id"], use_threads=False)
        .aggregate([("score", "max")])
    )
    return merged.rename_columns({"score_max": "score"})


def _search_with_adaptive_beam(
    graph: Graph, queries: np.ndarray, k: int, beam: int, recall: float
) -> tuple[np.ndarray, int]:
    """Widen the beam until a query sample reaches ``recall``. Return the candidate nodes and the final beam width."""
    sample_slice = slice(None, None, 1 + len(queries) // RECALL_CHECK_QUERIES)
    expected_hits = min(k, len(graph.vectors))
    is_top_k = np.pad(
        _top_k_mask(queries[sample_slice] @ graph.vectors.T, k), [(0, 0), (0, 1)]
    )
    while True:
        candidates = graph.search(queries, beam)
        sample_recall = (
            np.take_along_axis(is_top_k, candidates[sample_slice], axis=1)
            .sum(axis=1)
            .clip(max=expected_hits)
            .mean()
            / expected_hits
        )
        if sample_recall >= recall or beam >= len(graph.vectors):
            return candidates, beam
        beam += 1 + beam // 2


def _top_k_mask(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of each row's top ``k`` scores, including any within rounding error of the k-th."""
    kth_score = np.partition(scores, -min(k, scores.shape[1]), axis=1)[
        :, -min(k, scores.shape[1]), None
    ]
    return scores >= kth_score - 16 * np.spacing(np.abs(kth_score))


def _top_k_per_query(
    query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> pa.Table:
    """Return each query's top ``k`` distinct ids with their highest scores, excluding self-matches."""
    order = np.lexsort((-scores, ids, query_ids))
    order = order[ids[order] != query_ids[order]]
    is_duplicate = (ids[order[1:]] == ids[order[:-1]]) & (
        query_ids[order[1:]] == query_ids[order[:-1]]
    )
    order = np.delete(order, np.flatnonzero(is_duplicate) + 1)
    order = order[np.lexsort((-scores[order], query_ids[order]))]
    order = order[
        np.arange(len(order)) - np.searchsorted(query_ids[order], query_ids[order]) < k
    ]
    return pa.table(
        {"query_id": query_ids[order], "vec_id": ids[order], "score": scores[order]}
    )
