"""Helpers for processing Arrow batches as flat NumPy arrays within a task."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays take about 30 times as much memory as the input text.
TEXT_BATCH_BYTES = 2 << 20
REMEMBERED_BYTES = 48 << 20
NEW_WORD_BATCH_SIZE = 16_384


def split_batches(
    batches: Iterable[pa.RecordBatch], size: int = TEXT_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``size`` bytes of ``text``."""
    for batch in batches:
        for start, end in chunk_by_size(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), size
        ):
            yield batch.slice(start, end - start)


def chunk_by_size(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Return ``(start, end)`` ranges of consecutive items, each totalling at most ``target_size`` plus its first item."""
    chunk_starts = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes)[1:] // target_size, prepend=-1)
    )
    return pairwise([*chunk_starts.tolist(), len(sizes)])


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of contiguous items with the given sizes, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def segment_sums(values: np.ndarray, offsets: np.ndarray, dtype: type) -> np.ndarray:
    """Sum each segment delimited by ``offsets``, which must cover all of ``values``. Empty segments sum to 0."""
    sums = np.zeros(len(offsets) - 1, dtype)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return sums


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of a string or binary array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap the segments of a flat array, delimited by ``offsets``, in an Arrow binary array without copying them."""
    offsets_buffer = pa.array(offsets * values.itemsize).cast(pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(values)]
    )


@dataclass(frozen=True)
class Words:
    """The words of several texts in one flat array: text ``i`` has ``values[bounds[i]:bounds[i + 1]]``."""

    values: pa.Array
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace. A null text has no words."""
        trimmed = pc.ascii_trim_whitespace(texts.cast(pa.string()))
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        return cls(
            word_lists.flatten(),
            sizes_to_offsets(pc.list_value_length(word_lists).fill_null(0).to_numpy()),
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def spaced(self) -> tuple[bytes, np.ndarray]:
        """Return the words as bytes, each with one trailing space, and their byte offsets followed by the total size."""
        data, offsets = flatten_bytes(pc.binary_join_element_wise(self.values, "", " "))
        return data.tobytes(), offsets


class WordCache:
    """Memoizes an expensive per-word function in flat arrays of bounded size."""

    def __init__(self, result_type: pa.DataType):
        self._words = pa.array([], pa.binary())
        self._results = pa.array([], result_type)

    def recall(
        self, words: pa.Array, compute: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the result for each word, computing it once per distinct uncached word."""
        num_cached = len(self._words)
        encoded = pa.concat_arrays(
            [self._words, words.cast(pa.binary())]
        ).dictionary_encode()
        distinct = encoded.dictionary
        uncached_batches = (
            distinct.slice(start, NEW_WORD_BATCH_SIZE)
            for start in range(num_cached, len(distinct), NEW_WORD_BATCH_SIZE)
        )
        results = pa.concat_arrays([self._results, *map(compute, uncached_batches)])
        # Frequent words tend to appear early, so evict the newer half when the cache is full.
        num_retained = (
            len(results) // 2
            if distinct.nbytes + results.nbytes > REMEMBERED_BYTES
            else len(results)
        )
        self._words, self._results = distinct[:num_retained], results[:num_retained]
        return results.take(encoded.indices[num_cached:])
