"""Exact Hamming-radius search over 64-bit fingerprints using vantage-point trees (Yianilos, 1993).

A node splits fingerprints by whether they lie within ``cut`` bits of its vantage point. By the triangle inequality, a
query at distance ``d`` from that point has no neighbor inside if ``d > cut + radius``, and none outside if
``d <= cut - radius``. The top levels of a tree partition the fingerprints into shards of bounded size, and each task
builds the subtree for its shard. A fingerprint near a boundary is also sent as a query to the shards on the other side.

Over all 64 bits, distances concentrate around 32, and two thirds of queries lie within four bits of a cut. The search
therefore uses several trees, each measuring distance on its own band of bits. A matching pair has a smaller distance in
at least one band, and that band's tree finds it with a radius small enough for effective pruning.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namebridge.llm.staging import broadcast
from namebridge.plans.parallel import get_max_parallelism

SHARD_SIZE = 32_768
LEAF_SIZE = 64
QUERY_BATCH_SIZE = 65_536
# Sampling only affects shard balance, not which fingerprints are linked. Past MAX_SHARDS, the shard size grows instead.
SAMPLE_PER_SHARD = 64
MAX_SHARDS = 32_768
VANTAGE_TRIALS = 4
# A split is too unbalanced if either side gets less than this fraction of the points.
MIN_SPLIT_FRACTION = 1 / 8

ROUTED_SCHEMA = "tree int, shard int, visiting boolean, fingerprints binary"


@dataclass(frozen=True)
class Band:
    """A bit mask over fingerprints and the Hamming radius to search within the masked bits."""

    mask: np.uint64
    radius: int

    def distances(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.bitwise_count((left ^ right) & self.mask)


@dataclass(frozen=True)
class Leaf:
    """The half-open index range ``[first, last)`` into a tree's points."""

    first: int
    last: int


@dataclass(frozen=True)
class Split:
    band: Band
    vantage: np.uint64
    cut: int
    inside: "Split | Leaf"
    outside: "Split | Leaf"


def get_forest_bands(radius: int) -> list[tuple[Band, Band]]:
    """Return each tree's primary band and the full 64-bit band.

    Primary bands are disjoint, so a pair that exceeds the radius of every one differs in more than ``radius`` bits.
    """
    radii = [1] * ((radius + 1) // 2) + [0] * ((radius + 1) % 2)
    cum_weights = list(
        accumulate((band_radius + 2 for band_radius in radii), initial=0)
    )
    masks = [
        2**end - 2**start
        for start, end in pairwise(
            64 * weight // cum_weights[-1] for weight in cum_weights
        )
    ]
    return [
        (Band(np.uint64(mask), band_radius), Band(np.uint64(2**64 - 1), radius))
        for mask, band_radius in zip(masks, radii)
    ]


def build_tree(
    points: np.ndarray, bands: tuple[Band, Band], leaf_size: int, offset: int = 0
) -> Split | Leaf:
    """Build a tree over distinct fingerprints, reordering them in place so that each leaf is a contiguous slice.

    Fingerprints that are too similar in the primary band, such as near-duplicates, are split on all 64 bits instead.
    """
    if len(points) <= leaf_size:
        return Leaf(offset, offset + len(points))
    candidates = points[np.linspace(0, len(points) - 1, VANTAGE_TRIALS, dtype=int)]
    for band in bands:
        distances = band.distances(candidates[:, None], points)
        # Pick the vantage point with the highest distance variance, so that fewer queries lie near the cut.
        best = distances.var(axis=1).argmax()
        cum_counts = np.bincount(distances[best]).cumsum()
        cut = int(np.abs(2 * cum_counts - len(points)).argmin())
        num_inside = int(cum_counts[cut])
        if min(num_inside, len(points) - num_inside) >= MIN_SPLIT_FRACTION * len(
            points
        ):
            break
    points[:] = points[np.argsort(distances[best] > cut, kind="stable")]
    inside = build_tree(points[:num_inside], bands, leaf_size, offset)
    return Split(
        band,
        candidates[best],
        cut,
        inside,
        build_tree(points[num_inside:], bands, leaf_size, offset + num_inside),
    )


def find_candidate_leaves(
    node: Split | Leaf, queries: np.ndarray
) -> Iterator[tuple[Leaf, np.ndarray]]:
    """Yield each leaf with the queries that remain for it after pruning by the triangle inequality."""
    if not len(queries):
        return
    if isinstance(node, Leaf):
        yield node, queries
        return
    distances = node.band.distances(queries, node.vantage)
    yield from find_candidate_leaves(
        node.inside, queries.compress(distances <= node.cut + node.band.radius)
    )
    yield from find_candidate_leaves(
        node.outside, queries.compress(distances > node.cut - node.band.radius)
    )


def build_hamming_edges(
    fingerprints: DataFrame, radius: int, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return ``node``, ``root`` edges with the same connected components as all pairs within ``radius`` bits.

    ``fingerprints`` must be materialized and have distinct ``fingerprint`` values. Every pair is found, but a task only
    emits one edge per linked fingerprint, so a dense cluster of near-duplicates does not produce quadratic output.
    """
    spark = fingerprints.sparkSession
    points_df = fingerprints.select("fingerprint")
    sample_interval = (
        max(shard_size, points_df.count() // MAX_SHARDS) // SAMPLE_PER_SHARD or 1
    )
    sample = (
        points_df.where(F.xxhash64("fingerprint") % sample_interval == 0)
        .toArrow()["fingerprint"]
        .to_numpy()
    )
    sample = np.sort(sample).view(np.uint64)
    routing_trees = broadcast(
        spark,
        [
            build_tree(sample.copy(), bands, SAMPLE_PER_SHARD)
            for bands in get_forest_bands(radius)
        ],
    )
    return (
        points_df.mapInArrow(partial(_route_to_shards, routing_trees), ROUTED_SCHEMA)
        .repartition(
            max(get_max_parallelism(spark), 4 * len(sample) // SAMPLE_PER_SHARD),
            "tree",
            "shard",
        )
        .sortWithinPartitions("tree", "shard", "visiting")
        .mapInArrow(partial(_build_shard_edges, radius), "node bigint, root bigint")
    )


def _route_to_shards(
    tops: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for fingerprints in _coalesce_arrays(
        batch["fingerprint"].to_numpy().view(np.uint64)
        for batch in filter(len, batches)
    ):
        for tree_id, routing_tree in enumerate(tops.value):
            shard_ids, query_flags, chunks = zip(
                *_assign_shards(routing_tree, fingerprints)
            )
            yield pa.record_batch(
                {
                    "tree": np.full(len(shard_ids), tree_id, np.int32),
                    "shard": pa.array(shard_ids, pa.int32()),
                    "visiting": query_flags,
                    "fingerprints": [chunk.tobytes() for chunk in chunks],
                }
            )


def _assign_shards(
    node: Split | Leaf, points: np.ndarray
) -> Iterator[tuple[int, bool, np.ndarray]]:
    """Assign points to their own shard, and replicate those near a boundary to other shards as queries.

    Points are only replicated from inside a split to outside, so a cross-shard pair is compared once per tree.
    """
    if not len(points):
        return
    if isinstance(node, Leaf):
        yield node.first, False, points
        return
    distances = node.band.distances(points, node.vantage)
    is_inside = distances <= node.cut
    yield from _assign_shards(node.inside, points[is_inside])
    yield from _assign_shards(node.outside, points[~is_inside])
    for leaf, queries in find_candidate_leaves(
        node.outside, points[is_inside & (distances > node.cut - node.band.radius)]
    ):
        yield leaf.first, True, queries


def _build_shard_edges(
    radius: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Index one shard at a time, then query it in batches with its own points followed by those from other shards."""
    bands = get_forest_bands(radius)
    rows = (row for batch in batches for row in batch.to_pylist())
    for (tree_id, _), shard_rows in groupby(rows, key=itemgetter("tree", "shard")):
        for is_query, chunk_rows in groupby(shard_rows, key=itemgetter("visiting")):
            chunks = (
                np.frombuffer(row["fingerprints"], np.uint64) for row in chunk_rows
            )
            if not is_query:
                points = np.sort(np.concatenate(list(chunks)))
                tree = build_tree(points, bands[tree_id], LEAF_SIZE)
                chunks = np.split(
                    points, range(QUERY_BATCH_SIZE, len(points), QUERY_BATCH_SIZE)
                )
            for queries in _coalesce_arrays(chunks):
                yield _build_spanning_edges(
                    tree, points, np.sort(queries), bands[: tree_id + 1]
                )


def _coalesce_arrays(chunks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, size = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        size += len(chunk)
        if size >= QUERY_BATCH_SIZE:
            yield np.concatenate(buffer)
            buffer, size = [], 0
    if buffer:
        yield np.concatenate(buffer)


def _build_spanning_edges(
    tree: Split | Leaf,
    points: np.ndarray,
    queries: np.ndarray,
    tree_bands: list[tuple[Band, Band]],
) -> pa.RecordBatch:
    """Merge matching query-point pairs with union-find and return node-to-root edges. ``queries`` must be sorted."""
    nodes = np.concatenate([points, queries]).view(np.int64)
    parents = np.arange(len(nodes))
    for leaf, leaf_queries in find_candidate_leaves(tree, queries):
        point_indices, query_indices = _find_pairs_for_tree(
            points[leaf.first : leaf.last], leaf_queries, tree_bands
        )
        _union_components(
            parents,
            leaf.first + point_indices,
            len(points) + np.searchsorted(queries, leaf_queries[query_indices]),
        )
    roots = nodes[_find_roots(parents, np.arange(len(nodes)))]
    return pa.record_batch(
        {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
    )


def _find_pairs_for_tree(
    points: np.ndarray, queries: np.ndarray, tree_bands: list[tuple[Band, Band]]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the point and query indices of the matching pairs assigned to the last tree in ``tree_bands``.

    Each pair is assigned to the first tree that is guaranteed to find it.
    """
    *earlier_bands, (primary_band, full_band) = tree_bands
    # Subtracting 1 wraps a distance of 0 around to 255, which excludes self-matches.
    match_indices = np.flatnonzero(
        np.bitwise_count(points[:, None] ^ queries) - 1 < full_band.radius
    )
    if not len(match_indices):
        return match_indices, match_indices
    point_indices, query_indices = np.divmod(match_indices, len(queries))
    left = points[point_indices]
    right = queries[query_indices]
    is_assigned = primary_band.distances(left, right) <= primary_band.radius
    for band, _ in earlier_bands:
        is_assigned &= band.distances(left, right) > band.radius
    return point_indices[is_assigned], query_indices[is_assigned]


def _union_components(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find_roots(parents, left)
        right = _find_roots(parents, right)
        left, right = left[left != right], right[left != right]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))


def _find_roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    roots = parents[nodes]
    while ((ancestors := parents[roots]) != roots).any():
        roots = ancestors
    parents[nodes] = roots
    return roots
