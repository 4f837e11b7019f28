"""Task-local gradient boosting: train trees on a task's sample of pairs, or score pairs with trained trees.

Split gains and leaf values use the second-order approximation of Chen and Guestrin (2016). Trees are stored as a table
with one row per leaf. Leaf 0 initially holds all pairs, and every other leaf is split from a ``parent`` at a given
``depth``. It takes the pairs with ``feature >= threshold`` if ``upper`` is true, and the remaining pairs otherwise.

Sets of pairs are stored as bitsets, so one bitwise operation applies a split to many pairs.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa

LEAF_SCHEMA = pa.schema(
    {
        "tree": "int32",
        "leaf": "int32",
        "depth": "int8",
        "parent": "int32",
        "feature": "int16",
        "threshold": "float32",
        "upper": "bool",
        "gain": "float32",
        "value": "float32",
    }
)
LEAF_BYTES = 28

# Number of quantile bins per feature. Quantiles come from the current sample, which is dominated by uncertain pairs.
NUM_BINS = 64
# L2 regularization: added to each leaf's hessian sum, which shrinks the values of low-weight leaves towards 0.
L2_PENALTY = 1.0
# Cap on leaf values. Matches are rare, so at a high learning rate the first steps would otherwise overshoot.
MAX_DELTA_STEP = 1.5
# Leaf values are rounded to multiples of this, so their sums are exact in any order.
LEAF_VALUE_PRECISION = 2.0**-20
# Leaves per batch in the split search, small enough to fit in the CPU cache.
LEAF_BATCH_SIZE = 24
MAX_BITSET_SPLITS = 40
# For scoring, pairs are grouped into slabs, which are subdivided into cells. These sizes only affect performance.
SLAB_PAIRS = 4096
CELL_PAIRS = 256
CELLS_AT_ONCE = 16
BLOCK_POSITION_BITS = 32
CELL_BITSET_DTYPE = np.dtype((np.void, CELL_PAIRS // 8))
BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


@dataclass(frozen=True)
class TreeSettings:
    """Hyperparameters of the gradient-boosted trees.

    Attributes:
        match_weight: Sample weight of a matching pair; other pairs have weight 1.
        min_leaf_weight: Minimum hessian sum of a leaf: the sum of weight * p * (1 - p) over its pairs.
        row_share: Fraction of the pairs sampled for each tree.
        feature_share: Fraction of the features sampled for each tree.
        min_split_gain: Gain that a split must exceed, where gain is twice the expected reduction in log loss.
    """

    match_weight: float = 1.0
    max_depth: int = 5
    learning_rate: float = 0.1
    trees: int = 100
    min_leaf_weight: float = 1.0
    row_share: float = 1.0
    feature_share: float = 1.0
    min_split_gain: float = 0.0

    def __post_init__(self):
        if (
            min(
                self.max_depth,
                self.trees,
                self.learning_rate,
                self.row_share,
                self.feature_share,
            )
            <= 0
        ):
            raise ValueError(
                "Depth, trees, learning rate and both shares must be positive."
            )


def probability(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.maximum(margins, -700)))


def log_odds(labels: np.ndarray, weights: np.ndarray) -> float:
    """Return the smoothed, weighted log-odds of a match, used as the base margin."""
    return float(np.log((weights @ labels + 0.5) / (weights @ (1 - labels) + 0.5)))


def grow_trees(
    features: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    margins: np.ndarray,
    settings: TreeSettings,
    tree_ids: range,
    seed: int,
) -> pa.Table:
    """Train one tree per id in ``tree_ids``, boosting from the current ``margins``, and return their leaf table."""
    quantiles = np.quantile(
        features, np.arange(NUM_BINS) / NUM_BINS, axis=1, method="higher"
    ).T
    bins = np.stack(
        [
            edges[1:].searchsorted(row, "right").astype(np.uint8)
            for edges, row in zip(quantiles, features)
        ]
    )
    base_margin = log_odds(labels, weights) if tree_ids.start == 0 else 0
    bin_bitsets = _pack_conditions(
        (row > bin_id for row in bins for bin_id in range(NUM_BINS)),
        len(bins) * NUM_BINS,
        len(labels),
    )
    margins, trees = margins + base_margin, []
    for tree_id in tree_ids:
        rng = np.random.default_rng([seed, tree_id])
        probs = probability(margins)
        feature_ids = rng.permutation(len(features))[
            : max(1, int(settings.feature_share * len(features)))
        ]
        row_weights = weights * (rng.random(len(weights)) < settings.row_share)
        # Pack the negative gradient (real) and the hessian (imaginary) into one complex number to sum both in one pass.
        grad_hess = np.empty(len(row_weights), complex)
        grad_hess.real, grad_hess.imag = row_weights * (
            labels - probs
        ), row_weights * probs * (1 - probs)
        leaf_ids, totals, (depth, parent, feature, split_bin, upper, gain) = _grow_tree(
            bins, bin_bitsets, feature_ids, grad_hess, settings
        )
        values = (
            settings.learning_rate * totals.real / (totals.imag + L2_PENALTY)
        ).clip(-MAX_DELTA_STEP, MAX_DELTA_STEP)
        margins += values.take(leaf_ids)
        values = (
            np.rint(
                (values + (base_margin if tree_id == 0 else 0)) / LEAF_VALUE_PRECISION
            )
            * LEAF_VALUE_PRECISION
        )
        split_columns = (
            depth,
            parent,
            feature_ids[feature],
            quantiles[feature_ids[feature], split_bin + 1],
            upper,
            gain,
        )
        trees.append(
            (
                np.full(len(values), tree_id),
                np.arange(len(values)),
                *split_columns,
                values,
            )
        )
    columns = zip(LEAF_SCHEMA.types, map(np.concatenate, zip(*trees)))
    return pa.table(
        [values.astype(arrow_type.to_pandas_dtype()) for arrow_type, values in columns],
        schema=LEAF_SCHEMA,
    )


def _grow_tree(
    bins: np.ndarray,
    bin_bitsets: np.ndarray,
    feature_ids: np.ndarray,
    grad_hess: np.ndarray,
    settings: TreeSettings,
) -> tuple[np.ndarray, np.ndarray, Iterator]:
    """Grow one tree level by level. Return each pair's leaf id, each leaf's gradient and hessian sums, and the splits.

    The side of a split with the smaller hessian sum becomes the new leaf. Only its histogram is rebuilt; the parent's
    is obtained by subtraction. ``bin_bitsets`` holds the pairs above each bin of each feature, so the new leaf's pairs
    are found without scanning the others. Once a level has more than ``MAX_BITSET_SPLITS`` splits, it and all later
    levels use a full scan, which is then cheaper than a bitset per leaf.
    """
    num_features = len(feature_ids)
    num_pairs = len(grad_hess)
    leaf_ids = np.zeros(num_pairs, int)
    active_leaves = np.zeros(1, int)
    hist = np.zeros((1, num_features, NUM_BINS), complex)
    for feature_hist, feature_id in zip(hist[0], feature_ids):
        np.add.at(feature_hist, bins[feature_id].astype(int), grad_hess)
    hist = hist.cumsum(axis=2)
    leaf_bitsets = _pack_conditions([np.ones(num_pairs, bool)], 1, num_pairs)
    totals = hist[:, 0, -1].copy()
    splits = [([0], [0], [0], [0], [False], [0.0])]
    for depth in range(1, settings.max_depth + 1):
        best_splits, best_scores = _find_best_splits(hist, settings.min_leaf_weight)
        gain = best_scores - _structure_score(totals[active_leaves])
        (selected,) = (gain > max(settings.min_split_gain, 1e-6)).nonzero()
        if not len(selected):
            break
        parents, split_ids, (feature, split_bin) = (
            active_leaves[selected],
            np.arange(len(selected)),
            np.divmod(best_splits[selected], NUM_BINS),
        )
        left_sums = hist[selected, feature, split_bin]
        right_sums = hist[selected, feature, -1] - left_sums
        upper = right_sums.imag < left_sums.imag
        child_sums = np.where(upper, right_sums, left_sums)
        splits.append(
            (
                [depth] * len(split_ids),
                parents,
                feature,
                split_bin,
                upper,
                gain[selected],
            )
        )

        if leaf_bitsets is None or len(split_ids) > MAX_BITSET_SPLITS:
            leaf_bitsets = None
            moved = _find_moved_pairs(
                bins,
                leaf_ids,
                len(totals),
                parents,
                feature_ids[feature],
                split_bin,
                upper,
            )
        else:
            prev_bitsets = leaf_bitsets
            leaf_bitsets = np.empty(
                (2 * len(split_ids), leaf_bitsets.shape[1]), np.uint64
            )
            parent_bitsets = prev_bitsets.take(
                selected, axis=0, out=leaf_bitsets[: len(split_ids)], mode="clip"
            )
            child_bitsets = bin_bitsets.take(
                feature_ids[feature] * NUM_BINS + split_bin,
                axis=0,
                out=leaf_bitsets[len(split_ids) :],
                mode="clip",
            )
            child_bitsets ^= (upper - np.uint64(1))[:, None]
            child_bitsets &= parent_bitsets
            parent_bitsets ^= child_bitsets
            (moved,) = (
                np.unpackbits(
                    np.bitwise_or.reduce(child_bitsets, axis=0).view(np.uint8)
                )
                .view(bool)
                .nonzero()
            )

        leaf_to_split = np.zeros(len(totals), int)
        leaf_to_split[parents] = split_ids
        moved_split_ids = leaf_to_split.take(leaf_ids.take(moved))
        active_leaves = np.concatenate([parents, len(totals) + split_ids])
        leaf_ids[moved] = len(totals) + moved_split_ids
        totals[parents] -= child_sums
        totals = np.concatenate([totals, child_sums])
        if depth < settings.max_depth:
            prev_hist = hist
            hist = np.zeros((len(active_leaves), num_features, NUM_BINS), complex)
            child_hist = hist[len(split_ids) :]
            offsets = moved_split_ids * (num_features * NUM_BINS)
            moved_grad_hess = grad_hess.take(moved)
            for i, feature_id in enumerate(feature_ids):
                np.add.at(
                    child_hist.ravel()[i * NUM_BINS :],
                    offsets + bins[feature_id].take(moved),
                    moved_grad_hess,
                )
            np.subtract(
                prev_hist.take(selected, axis=0),
                child_hist.cumsum(axis=2, out=child_hist),
                out=hist[: len(split_ids)],
            )
    return leaf_ids, totals, map(np.concatenate, zip(*splits))


def _find_moved_pairs(
    bins: np.ndarray,
    leaf_ids: np.ndarray,
    num_leaves: int,
    parents: np.ndarray,
    *splits: np.ndarray,
) -> np.ndarray:
    """Return the indices of the pairs that move to a new leaf. A per-leaf bias makes their bins negative as int8."""
    (feature, split_bin, upper), row_offsets, biases = (
        splits,
        np.zeros(num_leaves, int),
        np.zeros(num_leaves, np.uint8),
    )
    row_offsets[parents], biases[parents] = (
        feature * len(leaf_ids),
        np.where(upper, 127, 255) - split_bin,
    )
    indices = row_offsets.take(leaf_ids, mode="clip")
    indices += np.arange(len(indices), dtype=np.int32)
    return np.flatnonzero(
        (bins.take(indices, mode="clip") + biases.take(leaf_ids, mode="clip")).view(
            np.int8
        )
        < 0
    )


def _find_best_splits(
    cumulative_hist: np.ndarray, min_leaf_weight: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each leaf's best split as a flat (feature, bin) index, and the summed structure score of its two sides."""
    best_splits = np.zeros(len(cumulative_hist), int)
    best_scores = np.zeros(len(cumulative_hist))
    (splittable,) = (
        cumulative_hist[:, :, -1].imag.max(axis=1) >= 2 * min_leaf_weight - 1e-9
    ).nonzero()
    for start in range(0, len(splittable), LEAF_BATCH_SIZE):
        batch = splittable[start : start + LEAF_BATCH_SIZE]
        left = cumulative_hist.take(batch, axis=0)
        right = left[:, :, -1:] - left
        scores = (_structure_score(left) + _structure_score(right)) * (
            np.minimum(left.imag, right.imag) >= min_leaf_weight
        )
        scores = scores.reshape(len(batch), -1)
        best_splits[batch], best_scores[batch] = scores.argmax(axis=1), scores.max(
            axis=1
        )
    return best_splits, best_scores


def _structure_score(grad_hess: np.ndarray) -> np.ndarray:
    return grad_hess.real**2 / (grad_hess.imag + L2_PENALTY)


def _pack_conditions(
    conditions: Iterable[np.ndarray], rows: int, pairs: int
) -> np.ndarray:
    """Pack each boolean mask over the pairs into a bitset, stored as one row of 64-bit words."""
    packed = np.zeros((rows, -(-pairs // 64)), np.uint64)
    for row, mask in zip(packed.view(np.uint8), conditions):
        row[: -(-pairs // 8)] = np.packbits(mask)
    return packed


def assign_block_positions(features: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Assign each pair a position in a block of similar pairs from the same group. The high bits hold the block id."""
    points = _standardize(features)
    positions = np.empty(len(groups), np.int64)
    block_id = 0
    pending = [np.flatnonzero(groups == group) for group in np.unique(groups)]
    while pending:
        if len(indices := pending.pop()) > Forest.MOST_PAIRS:
            split_values = points[
                points.take(indices[::16], axis=1).var(axis=1).argmax()
            ]
            pending += np.array_split(
                indices.take(split_values.take(indices).argsort()), 2
            )
        else:
            order = indices.take(_alike_first(points.take(indices, axis=1)))
            positions[order], block_id = (
                block_id << BLOCK_POSITION_BITS | np.arange(len(order)),
                block_id + 1,
            )
    return positions


def _standardize(features: np.ndarray) -> np.ndarray:
    points = np.nan_to_num(features, posinf=0, neginf=0)
    points /= points.std(axis=1, keepdims=True, dtype=float) + 1e-9
    return points


def _alike_first(features: np.ndarray) -> np.ndarray:
    """Return an ordering that keeps similar pairs adjacent. The last slab is padded by repeating the last pair.

    Pairs are sorted by the sum of their standardized features and split into slabs. Each slab is then recursively
    bisected on its highest-variance feature, as in a k-d tree.
    """
    num_pairs = features.shape[1]
    points = _standardize(features)
    size = min(SLAB_PAIRS, max(CELL_PAIRS, 1 << (num_pairs - 1).bit_length()))
    order = np.pad(points.sum(axis=0).argsort(), (0, -num_pairs % size), "edge")
    while size > 32:
        order = order.reshape(-1, size)
        split_features = (
            points.take(order[:, :: max(4, size // 32)].T, axis=1)
            .var(axis=1)
            .argmax(axis=0)
        )
        size //= 2
        order = np.take_along_axis(
            order,
            points.take(order + num_pairs * split_features[:, None]).argsort(axis=1),
            axis=1,
        )
    return order.ravel()


class PairBlock:
    """A block of pairs, grouped into cells in the given order and presorted by each feature. Reusable across forests."""

    def __init__(self, features: np.ndarray, order: np.ndarray):
        self.order = np.pad(order, (0, -len(order) % CELL_PAIRS), "edge")
        negated = -features.take(self.order, axis=1)
        sort_indices = negated.argsort(axis=1)
        self.negated = [
            row.take(indices) for row, indices in zip(negated, sort_indices)
        ]
        sort_indices = sort_indices.astype(np.min_scalar_type(len(self.order) - 1))
        self.bytes = sort_indices >> 3
        self.bits = np.uint8(1) << (sort_indices & 7).astype(np.uint8)

    def reaching(self, thresholds: list[np.ndarray]) -> np.ndarray:
        """Return per-cell bitsets of the pairs at or above each threshold. Each feature's thresholds must be descending."""
        offsets = np.cumsum(
            [len(feature_thresholds) for feature_thresholds in thresholds]
        )
        num_bytes = len(self.order) // 8
        bitsets = np.zeros((offsets[-1], num_bytes), np.uint8)
        for feature, (feature_thresholds, feature_bitsets) in enumerate(
            zip(thresholds, np.split(bitsets, offsets))
        ):
            ends = np.where(
                np.isnan(feature_thresholds),
                0,
                self.negated[feature].searchsorted(-feature_thresholds, "right"),
            )
            byte_indices = (num_bytes * np.arange(len(feature_thresholds))).repeat(
                np.diff(ends, prepend=0)
            )
            byte_indices += self.bytes[feature, : len(byte_indices)]
            np.add.at(
                feature_bitsets.ravel(),
                byte_indices,
                self.bits[feature, : len(byte_indices)],
            )
            for higher, lower in pairwise(feature_bitsets):
                lower |= higher
        return bitsets.view(CELL_BITSET_DTYPE).T


class PairFeatureMatrix:
    """A float32 matrix with one row per feature and one column per pair. Blocks are built lazily on first use.

    Pass ``positions`` to reuse the result of ``assign_block_positions``. They only affect performance.
    """

    def __init__(self, features: np.ndarray, positions: np.ndarray | None = None):
        self.features, self.places = features, positions

    @cached_property
    def blocks(self) -> list[PairBlock]:
        positions = self.places
        if positions is None:
            positions = assign_block_positions(
                self.features, np.zeros(self.features.shape[1], bool)
            )
        order = positions.argsort()
        (block_ends,) = np.diff(positions.take(order) >> BLOCK_POSITION_BITS).nonzero()
        return [
            PairBlock(self.features, indices)
            for indices in np.split(order, block_ends + 1)
        ]


class Forest:
    """A tree ensemble that scores bitsets of pairs by traversing all trees together, level by level.

    Each bitset covers one cell. Pairs in a cell are similar, so they reach few leaves, and empty bitsets are pruned.
    A split's node id is the row index of the leaf it created; a leaf's is its row index plus the number of leaves.
    """

    # Maximum pairs per block, and the target number of bitsets at the start of a traversal.
    MOST_PAIRS, SETS_AT_ONCE = 1 << 16, 1 << 12

    def __init__(self, leaves: pa.Table, num_features: int):
        _, leaf, depth, parent, feature, threshold, upper, _, value = (
            leaves[name].to_numpy() for name in LEAF_SCHEMA.names
        )
        encoded = pa.array(
            threshold.view(np.int32).astype(np.int64) * num_features + feature
        ).dictionary_encode()
        thresholds, features = np.divmod(encoded.dictionary.to_numpy(), num_features)
        thresholds = thresholds.astype(np.int32).view(np.float32)
        order = np.lexsort((thresholds, -features))[::-1]
        self.thresholds = np.split(
            thresholds[order], features[order].searchsorted(np.arange(1, num_features))
        )
        self.comparisons = np.int32(order.argsort())[encoded.indices.to_numpy()]
        self.values = value.astype(float)

        # Build the child pointers bottom-up. ``next_node`` is the node that each leaf's pairs visit next.
        row_indices = np.arange(len(leaf))
        parents = row_indices - leaf + parent
        next_node = row_indices + len(leaf)
        self.children = np.zeros((2, len(leaf)), int)
        for level in range(depth.max(initial=0), 0, -1):
            (split_ids,) = (depth == level).nonzero()
            children = next_node.take([split_ids, parents[split_ids]])
            self.children[:, split_ids], next_node[parents[split_ids]] = (
                np.where(upper[split_ids], children, children[::-1]),
                split_ids,
            )
        self.roots = next_node[leaf == 0]

    @classmethod
    def of_arrays(cls, arrays: dict) -> "Forest":
        """Restore a forest from its ``vars``, which can be broadcast to executors that do not have this package."""
        forest = cls.__new__(cls)
        vars(forest).update(arrays)
        return forest

    def margins(self, pairs: PairFeatureMatrix | np.ndarray) -> np.ndarray:
        """Return the sum of leaf values for each pair. A plain feature array suffices if no other forest scores it."""
        pairs = (
            pairs if isinstance(pairs, PairFeatureMatrix) else PairFeatureMatrix(pairs)
        )
        margins = np.zeros(pairs.features.shape[1])
        for block in pairs.blocks if pairs.features.size and len(self.roots) else ():
            margins[block.order] = self._margins(block)
        return margins

    def probabilities(self, pairs: PairFeatureMatrix | np.ndarray) -> np.ndarray:
        return probability(self.margins(pairs)) * (len(self.roots) > 0)

    def _margins(self, block: PairBlock) -> np.ndarray:
        split_masks = block.reaching(self.thresholds)
        batch_size = min(CELLS_AT_ONCE, 1 + self.SETS_AT_ONCE // len(self.roots))
        return np.concatenate(
            [
                self._sums(split_masks[start : start + batch_size].copy())
                for start in range(0, len(split_masks), batch_size)
            ]
        )

    def _sums(self, split_masks: np.ndarray) -> np.ndarray:
        """Return the margins for a batch of cells. Leaf values are summed per bitset byte, then expanded to its bits."""
        leaves, cells, bitsets = map(np.concatenate, zip(*self._descend(split_masks)))
        bitset_bytes = bitsets.view(np.uint8)
        (byte_indices,) = (bitset_bytes != 0).nonzero()
        bitset_indices = byte_indices // CELL_BITSET_DTYPE.itemsize
        buckets = ((cells - np.arange(len(cells))) * CELL_BITSET_DTYPE.itemsize).take(
            bitset_indices
        )
        buckets += byte_indices
        buckets <<= 8
        buckets |= bitset_bytes.take(byte_indices)
        values = self.values.take(leaves - len(self.values)).take(bitset_indices)
        totals = np.bincount(
            buckets, values, len(split_masks) * CELL_BITSET_DTYPE.itemsize * 256
        )
        return (totals.reshape(len(split_masks), -1, 256) @ BYTE_TO_BITS).ravel()

    def _descend(
        self, split_masks: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Traverse the trees for a batch of cells, yielding each level's reached leaves with their cells and bitsets."""
        nodes = self.roots.repeat(len(split_masks))
        cells = np.tile(np.arange(len(split_masks)), len(self.roots))
        bitsets = np.full(len(nodes) * CELL_BITSET_DTYPE.itemsize, 255, np.uint8).view(
            CELL_BITSET_DTYPE
        )
        while len(nodes):
            non_empty = (bitsets.view(np.uint64) != 0).view(f"u{CELL_PAIRS // 64}") != 0
            is_leaf = nodes >= len(self.values)
            (finished,), (active,) = (non_empty & is_leaf).nonzero(), (
                non_empty > is_leaf
            ).nonzero()
            yield nodes.take(finished), cells.take(finished), bitsets.take(finished)
            nodes = nodes.take(active)
            cells = cells.take(active)
            child_bitsets = np.empty((2, len(active)), CELL_BITSET_DTYPE)
            split_masks.take(
                cells * split_masks.shape[1] + self.comparisons.take(nodes),
                out=child_bitsets[0],
                mode="clip",
            )
            bitsets.take(active, out=child_bitsets[1], mode="clip")
            right, left = child_bitsets.view(np.uint64)
            right &= left
            left ^= right
            nodes = self.children.take(nodes, axis=1).ravel()
            cells = np.append(cells, cells)
            bitsets = child_bitsets.ravel()
