"""A per-shard hierarchical navigable small-world graph (Malkov and Yashunin, 2018) for maximum inner product search.

The graph is stored in flat arrays. Searches and insertions are batched so that they can be vectorized with NumPy.
"""

from dataclasses import dataclass

import numpy as np

NO_LINK = -1
SEARCH_BATCH_SIZE = 256
EXPANSIONS_PER_STEP = 8


@dataclass(frozen=True)
class Graph:
    """Layer ``l`` holds the first ``layer_sizes[l]`` vectors. ``neighbours`` concatenates the layers' adjacency lists."""

    vectors: np.ndarray
    layer_sizes: np.ndarray
    neighbours: np.ndarray

    @classmethod
    def build(cls, vectors: np.ndarray, links: int, beam: int) -> "Graph":
        """Index pre-shuffled float32 vectors. Each node is inserted with ``links`` links and can hold twice as many."""
        sizes = [len(vectors)]
        while sizes[-1] > 2 * links:
            sizes.append(sizes[-1] // links)
        graph = cls(
            vectors,
            np.array(sizes, np.int32),
            np.full(sum(sizes) * 2 * links, NO_LINK, np.int32),
        )
        num_inserted = 1
        while num_inserted < len(vectors):
            batch = np.arange(
                num_inserted,
                min(num_inserted + min(num_inserted, SEARCH_BATCH_SIZE), len(vectors)),
                dtype=np.int32,
            )
            graph._insert(batch, links, beam)
            num_inserted += len(batch)
        return graph

    def layers(self) -> list[np.ndarray]:
        """Return each layer's adjacency table, with one row per node, starting from the bottom layer."""
        return np.split(
            self.neighbours.reshape(self.layer_sizes.sum(), -1),
            self.layer_sizes.cumsum()[:-1],
        )

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return up to ``beam`` approximate nearest neighbours per query, padded with ``NO_LINK``."""
        nearest = np.zeros((len(queries), 1), np.int32)
        for level, layer in reversed(list(enumerate(self.layers()))):
            nearest = self._explore(
                layer, queries, nearest, EXPANSIONS_PER_STEP if level else beam
            )
        return nearest

    def _insert(self, batch: np.ndarray, links: int, beam: int) -> None:
        nearest = np.zeros((len(batch), 1), np.int32)
        for layer in reversed(self.layers()):
            new_nodes = batch[batch < len(layer)]
            nearest = self._explore(
                layer,
                self.vectors[batch],
                nearest,
                beam if len(new_nodes) else EXPANSIONS_PER_STEP,
            )
            if len(new_nodes):
                # Nodes in the same batch are not yet reachable through the graph, so compare them directly.
                similarities = self.vectors[new_nodes] @ self.vectors[new_nodes].T
                peers = new_nodes[_top_k_indices(similarities, links)]
                candidates = np.hstack(
                    [
                        nearest[: len(new_nodes)],
                        np.where(peers == new_nodes[:, None], NO_LINK, peers),
                    ]
                )
                layer[new_nodes, :links] = self._diverse(new_nodes, candidates, links)
                self._link_back(layer, new_nodes, links)

    def _explore(
        self, layer: np.ndarray, queries: np.ndarray, nodes: np.ndarray, beam: int
    ) -> np.ndarray:
        """Run a beam search on one layer until each query's top ``beam`` nodes have all been expanded."""
        rows = np.arange(len(queries))[:, None]
        # The last column represents NO_LINK. Each cell stores the slot that reached its node, to deduplicate within a step.
        visited = np.full((len(queries), len(layer) + 1), -1, np.int16)
        visited[rows, nodes] = visited[:, NO_LINK] = 0
        scores = self._scores(queries, nodes)
        frontier = scores.copy()
        while frontier.max() > -np.inf:
            to_expand = _top_k_indices(frontier, EXPANSIONS_PER_STEP)
            candidates = np.where(
                frontier[rows, to_expand, None] > -np.inf,
                layer[nodes[rows, to_expand]],
                NO_LINK,
            )
            candidates, frontier[rows, to_expand] = (
                candidates.reshape(len(queries), -1),
                -np.inf,
            )
            query_ids, slots = np.nonzero(visited[rows, candidates] < 0)
            node_ids = candidates[query_ids, slots]
            visited[query_ids, node_ids] = slots
            dedup_mask = visited[query_ids, node_ids] == slots
            query_ids = query_ids[dedup_mask]
            slots = slots[dedup_mask]
            node_ids = node_ids[dedup_mask]
            new_scores = np.full(candidates.shape, -np.inf, np.float32)
            new_scores[query_ids, slots] = np.einsum(
                "ij,ij->i", queries.take(query_ids, 0), self.vectors.take(node_ids, 0)
            )
            nodes, scores, frontier = map(
                np.hstack,
                ([nodes, candidates], [scores, new_scores], [frontier, new_scores]),
            )
            top_k = _top_k_indices(scores, beam)
            nodes = nodes[rows, top_k]
            scores = scores[rows, top_k]
            frontier = frontier[rows, top_k]
        return np.where(scores > -np.inf, nodes, NO_LINK)

    def _scores(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return np.where(
            nodes == NO_LINK,
            -np.inf,
            np.einsum("ij,ikj->ik", queries, self.vectors[nodes]),
        )

    def _diverse(self, nodes: np.ndarray, candidates: np.ndarray, k: int) -> np.ndarray:
        """Select ``k`` neighbours, nearest first. Candidates closer to a selected neighbour than to the node rank last."""
        rows = np.arange(len(nodes))[:, None]
        candidates = np.pad(
            candidates,
            [(0, 0), (0, max(k - candidates.shape[1], 0))],
            constant_values=NO_LINK,
        )
        scores = self._scores(self.vectors[nodes], candidates)
        order = np.argsort(-scores, axis=1)
        candidates = candidates[rows, order]
        scores = scores[rows, order]
        vectors = self.vectors[candidates]
        dominates = (
            vectors @ np.ascontiguousarray(vectors.transpose(0, 2, 1))
            > scores[:, None, :]
        )
        is_pruned = candidates == NO_LINK
        for rank in range(candidates.shape[1] - 1):
            is_pruned[:, rank + 1 :] |= (
                dominates[:, rank, rank + 1 :] & ~is_pruned[:, rank, None]
            )
        return candidates[rows, np.argsort(is_pruned, axis=1, kind="stable")[:, :k]]

    def _link_back(self, layer: np.ndarray, new_nodes: np.ndarray, links: int) -> None:
        """Add reverse links to the new nodes, pruning any adjacency list that would exceed the maximum degree."""
        rows, slots = np.nonzero(layer[new_nodes, :links] != NO_LINK)
        order = np.argsort(layer[new_nodes[rows], slots], kind="stable")
        sources = new_nodes[rows[order]]
        targets = layer[new_nodes[rows], slots][order]
        nodes, starts, counts = np.unique(
            targets, return_index=True, return_counts=True
        )
        # Bucket nodes by incoming link count, so that each bucket is processed as one fixed-width array.
        widths = 2 ** np.ceil(np.log2(np.maximum(counts, 4))).astype(int)
        for width in np.unique(widths):
            bucket = np.flatnonzero(widths == width)
            columns = np.arange(width)
            incoming = sources.take(starts[bucket, None] + columns, mode="clip")
            incoming[columns >= counts[bucket, None]] = NO_LINK
            bucket_nodes = nodes[bucket]
            max_degree = layer.shape[1]
            candidates = -np.sort(-np.hstack([layer[bucket_nodes], incoming]), axis=1)
            overflows = candidates[:, max_degree] != NO_LINK
            candidates[overflows, :max_degree] = self._diverse(
                bucket_nodes[overflows], candidates[overflows], max_degree
            )
            layer[bucket_nodes] = candidates[:, :max_degree]


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the column indices of each row's ``k`` highest scores, unsorted."""
    return np.argpartition(scores, -min(k, scores.shape[1]), axis=1)[:, -k:]
