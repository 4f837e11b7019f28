"""Connected components and shortest paths via iterative joins. Each step is materialized to avoid recomputation."""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namebridge.plans.joins import salted_join
from namebridge.plans.staging import new_staging_path, write_and_read

MAX_EDGES_PER_BATCH = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of an edge list to its ``root``, the minimum node id in its connected component.

    ``edges`` has two id columns and is treated as undirected. Root nodes have no output row. Uses the
    large-star/small-star algorithm (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014), whose
    iteration count is logarithmic in the longest path length. Each task first contracts its own edges locally.
    """
    edges = edges.toDF("node", "root")
    while True:
        edges = edges.where("node != root").distinct()
        edges = write_and_read(
            edges.mapInArrow(_contract_edges, "node bigint, root bigint").distinct()
        )
        if _is_star_forest(edges):
            return edges
        symmetric_edges = edges.union(edges.select("root", "node"))
        large_star = (
            _with_min_neighbour(symmetric_edges)
            .where("root > node")
            .selectExpr("root AS node", "least(node, lowest) AS root")
        )
        small_star = _with_min_neighbour(write_and_read(large_star.distinct()))
        edges = small_star.selectExpr(
            "explode(array(node, root)) AS node", "lowest AS root"
        )


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add each node's minimum neighbour as ``lowest``. The join is salted as hubs of large components are hot keys."""
    return salted_join(
        edges, edges.groupBy("node").agg(F.expr("min(root) AS lowest")), "node"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a root has exactly one and is not itself the root of another node."""
    endpoints = edges.selectExpr("stack(2, node, 1, root, 0) AS (id, roots)")
    degrees = endpoints.groupBy("id").agg(
        F.expr("sum(roots) AS roots"), F.expr("count(*) AS edges")
    )
    return degrees.where("roots > 0 AND edges > 1").isEmpty()


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract edges into stars with the same connectivity, buffering a bounded number of edges at a time."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += len(batch)
        if row_count >= MAX_EDGES_PER_BATCH:
            yield _to_star_edges(pa.Table.from_batches(buffer))
            buffer, row_count = [], 0
    if row_count:
        yield _to_star_edges(pa.Table.from_batches(buffer))


def _to_star_edges(edges: pa.Table) -> pa.RecordBatch:
    node_ids, endpoints = np.unique(
        np.concatenate([edges["node"], edges["root"]]), return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(node_ids))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    non_root_mask = roots != np.arange(len(node_ids))
    return pa.record_batch(
        {"node": node_ids[non_root_mask], "root": node_ids[roots[non_root_mask]]}
    )


def find_nearest_sources(sources: DataFrame, edges: DataFrame) -> DataFrame:
    """Run a multi-source breadth-first search with no depth limit.

    ``sources`` has ``node`` and ``label``. ``edges`` has ``node`` and ``neighbour`` and must be materialized and
    symmetric, although edges into a source may be omitted. Returns each reachable node with its distance in
    ``hops`` and the ``lowest`` and ``highest`` label among the sources at that distance.
    """
    spark = sources.sparkSession
    staging_path = new_staging_path(spark, "frontiers")
    frontier = sources.selectExpr("node", "label AS lowest", "label AS highest")
    previous_frontier = frontier.limit(0)
    for hops in count():
        frontier = write_and_read(frontier, f"{staging_path}/hops={hops}")
        if frontier.isEmpty():
            return spark.read.schema(f"{frontier.schema.toDDL()}, hops int").parquet(
                staging_path
            )
        neighbours = (
            edges.join(frontier, "node")
            .groupBy(F.col("neighbour").alias("node"))
            .agg(F.expr("min(lowest) AS lowest"), F.expr("max(highest) AS highest"))
        )
        # An edge leads back at most one BFS level, so the anti join only needs the last two frontiers.
        previous_frontier, frontier = frontier, neighbours.join(
            frontier.union(previous_frontier), "node", "anti"
        )
