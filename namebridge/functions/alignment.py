"""String similarity metrics that Spark lacks, vectorized over Arrow batches of name pairs.

Pairs are bucketed by length and stored as the columns of two code point matrices, so each step of a
comparison is a single array operation over the whole batch. Names are never truncated.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Winkler prefix bonus: scaling factor per common prefix character, maximum prefix length, and Jaro score threshold.
PREFIX_BONUS = 0.1
MAX_PREFIX = 4
BONUS_ABOVE = 0.7

MAX_MATRIX_CELLS = 1 << 17
# Length buckets grow by a factor of LENGTH_SPREAD. Names of up to SHORT characters share the first bucket.
LENGTH_SPREAD, SHORT = 1.5, 16

ComparisonFn = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def common_subsequence_length(left: pa.Array, right: pa.Array) -> pa.Array:
    """Return the length of each pair's longest common subsequence (LCS)."""
    return _compare(
        left,
        right,
        lambda a, b, _m, _n: (_semi_local_lcs_thresholds(a, b) == 0).sum(axis=0),
    )


def best_window_ratio(shorter: pa.Array, longer: pa.Array) -> pa.Array:
    """Return the best LCS ratio of ``shorter`` to a sliding window of ``longer``, including partial end windows."""
    return _compare(shorter, longer, _best_window_score)


def jaro_winkler_similarity(left: pa.Array, right: pa.Array) -> pa.Array:
    """Return the Jaro-Winkler similarity of each pair."""
    return _compare(left, right, _jaro_winkler)


def _compare(left: pa.Array, right: pa.Array, compare_fn: ComparisonFn) -> pa.Array:
    """Apply ``compare_fn`` to batched matrices ``a`` and ``b`` with lengths ``m`` and ``n``. Empty names score 0."""
    (left_points, left_offsets, m), (right_points, right_offsets, n) = _to_code_points(
        left
    ), _to_code_points(right)
    scores = np.zeros(len(m))
    bucket_keys = np.where(
        (m > 0) & (n > 0), _length_bucket(m) << 8 | _length_bucket(n), -1
    )
    for bucket_key in np.unique(bucket_keys[bucket_keys >= 0]):
        pair_indices = np.flatnonzero(bucket_keys == bucket_key)
        batch_size = max(
            1, MAX_MATRIX_CELLS // max(m[pair_indices].max(), n[pair_indices].max())
        )
        for batch in np.split(
            pair_indices, range(batch_size, len(pair_indices), batch_size)
        ):
            a = _to_padded_matrix(
                left_points, left_offsets[batch], m[batch], padding=-1
            )
            b = _to_padded_matrix(
                right_points, right_offsets[batch], n[batch], padding=-2
            )
            scores[batch] = compare_fn(a, b, m[batch], n[batch])
    return pa.array(scores)


def _to_code_points(names: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated code points of all names, along with each name's offset and length."""
    names = names.cast(pa.large_string()).fill_null("")
    name_list = pa.LargeListArray.from_arrays([0, len(names)], names)
    text = pc.binary_join(name_list, pa.scalar("", names.type))[0].as_py()
    lengths = pc.utf8_length(names).to_numpy()
    return (
        np.frombuffer(text.encode("utf-32-le"), "<i4"),
        np.cumsum(lengths) - lengths,
        lengths,
    )


def _length_bucket(lengths: np.ndarray) -> np.ndarray:
    return np.ceil(np.emath.logn(LENGTH_SPREAD, np.maximum(lengths / SHORT, 1))).astype(
        int
    )


def _to_padded_matrix(
    code_points: np.ndarray, offsets: np.ndarray, lengths: np.ndarray, padding: int
) -> np.ndarray:
    positions = np.arange(lengths.max())[:, None]
    return np.where(
        positions < lengths, code_points.take(offsets + positions, mode="clip"), padding
    )


def _semi_local_lcs_thresholds(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute the LCS thresholds of ``a`` against all substrings of ``b`` (Alves, Caceres and Song, 2008).

    Position ``j`` of ``b`` extends the LCS of ``a`` and the substring starting at ``s`` if and only if
    ``thresholds[j] <= s``. The grid is traversed by antidiagonals, whose cells are independent.
    """
    num_rows, num_cols = len(a), len(b)
    dtype = np.min_scalar_type(num_cols)
    thresholds = np.repeat(
        np.arange(1, num_cols + 1, dtype=dtype)[:, None], b.shape[1], axis=1
    )
    row_state = np.zeros(a.shape, dtype)
    a_reversed = np.ascontiguousarray(a[::-1])
    for offset in range(1 - num_rows, num_cols):
        low = max(offset, 0)
        high = min(offset + num_rows, num_cols)
        horizontal = row_state[low - offset : high - offset]
        vertical = thresholds[low:high]
        should_swap = (a_reversed[low - offset : high - offset] == b[low:high]) | (
            horizontal > vertical
        )
        xor_mask = (horizontal ^ vertical) * should_swap
        horizontal ^= xor_mask
        vertical ^= xor_mask
    return thresholds


def _best_window_score(
    a: np.ndarray, b: np.ndarray, m: np.ndarray, n: np.ndarray
) -> np.ndarray:
    thresholds = _semi_local_lcs_thresholds(a, b)
    positions = np.arange(len(b))[:, None]
    pair_indices = np.arange(len(m))
    prefix_scores = (
        2 * np.cumsum(thresholds == 0, axis=0) * (positions < m) / (m + positions + 1)
    )

    # Position j contributes to the LCS of windows that start between min_start[j] and j.
    min_start = np.maximum(thresholds, positions - m + 1)
    start_counts = np.bincount(
        (min_start * len(m) + pair_indices).ravel(), minlength=b.size
    )[: b.size].reshape(b.shape)
    lcs_lengths = np.cumsum(start_counts, axis=0) - positions
    window_scores = 2 * lcs_lengths / (m + np.clip(n - positions, 1, m))
    return np.maximum(prefix_scores, window_scores).max(axis=0)


def _jaro_winkler(
    a: np.ndarray, b: np.ndarray, m: np.ndarray, n: np.ndarray
) -> np.ndarray:
    match_radius = np.maximum(np.maximum(m, n) // 2 - 1, 0)
    max_radius = match_radius.max()
    pair_indices = np.arange(len(m))
    in_window = np.abs(np.arange(-max_radius, max_radius + 1))[:, None] <= match_radius
    # Number the unmatched positions of b in descending order, so that max() selects the leftmost one.
    unmatched = np.repeat(
        np.arange(len(b), 0, -1, dtype=np.min_scalar_type(len(b)))[:, None],
        len(m),
        axis=1,
    )
    matched = np.zeros(a.shape, bool)
    for i in range(min(len(a), len(b) + max_radius)):
        low = max(i - max_radius, 0)
        high = min(i + max_radius + 1, len(b))
        eligible = (b[low:high] == a[i]) & in_window[
            low - i + max_radius : high - i + max_radius
        ]
        first_match = (eligible * unmatched[low:high]).max(axis=0)
        matched[i] = has_match = first_match > 0
        unmatched[len(b) - first_match[has_match], pair_indices[has_match]] = 0

    matches = matched.sum(axis=0)
    out_of_order = a.T[matched.T] != b.T[unmatched.T == 0]
    transpositions = (
        np.bincount(np.repeat(pair_indices, matches), out_of_order, len(m)) // 2
    )
    jaro = (
        matches / m + matches / n + (matches - transpositions) / np.maximum(matches, 1)
    ) / 3
    prefix_limit = min(len(a), len(b), MAX_PREFIX)
    prefix_length = np.cumprod(a[:prefix_limit] == b[:prefix_limit], axis=0).sum(axis=0)
    return np.where(
        jaro > BONUS_ABOVE, jaro + PREFIX_BONUS * prefix_length * (1 - jaro), jaro
    )
