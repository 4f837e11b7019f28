"""Split text into windows and measure their compressed size under zstandard dictionaries."""

from collections import Counter
from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from namebridge.llm.batches import (
    WordCache,
    Words,
    to_binary_array,
    flatten_bytes,
    concat_ranges,
)

WINDOW_BYTES = 32
# Passages overlap so that any phrase of up to 32 bytes is fully contained in one of them.
PASSAGE_BYTES, PASSAGE_STEP = 96, 64
# Pad each window, which alone is too short for zstandard to compress. The padding costs the same under any dictionary.
WINDOW_TEMPLATE = b"=" * 32 + b" %b " + b"=" * 32

# Pinned because parameters derived from dictionary size would make compressed sizes incomparable across dictionaries.
ZSTD_PARAMS = {
    "window_log": 20,
    "hash_log": 17,
    "chain_log": 19,
    "search_log": 6,
    "min_match": 4,
    "target_length": 32,
    "strategy": zstandard.STRATEGY_BTLAZY2,
    "write_dict_id": False,
}
# The trainer requires several samples, each longer than the byte sequences it counts.
TRAINING_COPIES = 8
SEQUENCE_BYTES = 6
TABLE_BYTES = 4096

PASSAGE_ZSTD_PARAMS = ZSTD_PARAMS | {
    "chain_log": 16,
    "search_log": 3,
    "min_match": 6,
    "strategy": zstandard.STRATEGY_LAZY,
}
NON_TOXIC_BYTES = 32 << 10
# Toxic dictionary size per salient passage, and its minimum size. Spare capacity would fill up with non-toxic text.
TOXIC_BYTES_EACH, LEAST_TOXIC_BYTES = 2, 1 << 10
# A passage is salient if one of its word trigrams is this many times as frequent in toxic passages as in non-toxic ones.
SALIENCE_THRESHOLD = 10

PUNCTUATION_TO_SPACE = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)], np.uint8
)


def extract_windows(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct windows, and the text and window indices of each distinct (text, window) pair.

    A window is a lowercased word without ASCII punctuation. In longer windows, random matches would outweigh the few
    bytes saved on a toxic word. Words over ``WINDOW_BYTES``, as in scripts without spaces, are split with 50% overlap.
    """
    words = Words.of(to_binary_array(*_normalize_texts(texts)).view(pa.string()))
    windows = words.values.view(pa.binary())
    rows = np.repeat(np.arange(len(texts)), words.counts)
    is_long = pc.binary_length(windows).to_numpy() > WINDOW_BYTES
    if is_long.any():
        stride = WINDOW_BYTES // 2
        long_words = zip(rows[is_long], windows.filter(is_long).to_pylist())
        chunks = [
            (row, word[i : i + WINDOW_BYTES])
            for row, word in long_words
            for i in range(0, len(word) - stride, stride)
        ]
        windows = pa.concat_arrays(
            [windows.filter(~is_long), pa.array([chunk for _, chunk in chunks])]
        )
        rows = np.append(rows[~is_long], [row for row, _ in chunks])
    encoded = windows.dictionary_encode()
    pairs = np.sort(rows << 32 | encoded.indices.to_numpy())
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return encoded.dictionary, pairs >> 32, pairs & 0xFFFFFFFF


def extract_passages(texts: pa.Array) -> tuple[list[bytes], np.ndarray]:
    """Return overlapping passages, lowercased and without punctuation, and the index of each one's source text."""
    data, offsets = _normalize_texts(texts)
    lengths = np.diff(offsets)
    counts = (lengths > 0) * (1 - (PASSAGE_BYTES - lengths).clip(max=0) // PASSAGE_STEP)
    rows, data = np.repeat(np.arange(len(texts)), counts), data.tobytes()
    starts = offsets[rows] + PASSAGE_STEP * concat_ranges(np.zeros_like(counts), counts)
    ends = np.minimum(starts + PASSAGE_BYTES, offsets[rows + 1])
    return [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())], rows


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(pc.utf8_lower(texts.fill_null("")))
    return PUNCTUATION_TO_SPACE[data], offsets


class Dictionary:
    """A zstandard dictionary with its compression parameters and the template used to pad inputs."""

    def __init__(self, data: bytes, settings: dict, template: bytes = b"%b"):
        self.data = data
        self.settings = settings
        self.frame = template

    @classmethod
    def of_words(cls, windows: Sequence[bytes]) -> "Dictionary":
        """Train a dictionary large enough to hold all the given windows."""
        text = (
            b"|" * 2 * SEQUENCE_BYTES
            + b"".join(b" %b " % window for window in windows)
            + b"|" * SEQUENCE_BYTES
        )
        trained = zstandard.train_dictionary(
            2 * len(text) + TABLE_BYTES,
            [text] * TRAINING_COPIES,
            k=len(text),
            d=SEQUENCE_BYTES,
            split_point=1.0,
        )
        return cls(trained.as_bytes(), ZSTD_PARAMS, WINDOW_TEMPLATE)

    def __getstate__(self) -> dict:
        return {
            name: value for name, value in vars(self).items() if name != "_compressor"
        }

    @cached_property
    def _compressor(self) -> zstandard.ZstdCompressor:
        params = zstandard.ZstdCompressionParameters(**self.settings)
        dictionary = zstandard.ZstdCompressionDict(self.data)
        dictionary.precompute_compress(compression_params=params)
        return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)

    def lengths(self, windows: Sequence[bytes]) -> np.ndarray:
        compress = self._compressor.compress
        template = self.frame
        return np.fromiter(
            (len(compress(template % window)) for window in windows),
            np.int16,
            len(windows),
        )


class PassageDictionaryPair:
    """Toxic and non-toxic passage dictionaries, for detecting toxic phrases made up of individually harmless words.

    Random matches would mask the few bytes saved on a phrase. To prevent this, the toxic dictionary ends with the
    non-toxic one, and both start with a byte that makes zstandard ignore their entropy tables. As a result, only toxic
    text saves bytes.
    """

    def __init__(self, toxic: Sequence[bytes], non_toxic: Sequence[bytes]):
        base_dict = _train_dictionary(non_toxic, NON_TOXIC_BYTES)
        salient = _extract_salient_passages(toxic, non_toxic)
        toxic_dict = _train_dictionary(
            salient, max(TOXIC_BYTES_EACH * len(salient), LEAST_TOXIC_BYTES)
        )
        self.toxic, self.ordinary = (
            Dictionary(b"|" + prefix + base_dict, PASSAGE_ZSTD_PARAMS)
            for prefix in (toxic_dict, b"")
        )

    def savings(self, passages: Sequence[bytes]) -> np.ndarray:
        """Return the bytes saved per passage by the toxic dictionary relative to the non-toxic one."""
        return self.ordinary.lengths(passages) - self.toxic.lengths(passages)


def _train_dictionary(passages: Sequence[bytes], dict_size: int) -> bytes:
    samples = [*passages, *[b"|" * PASSAGE_BYTES] * TRAINING_COPIES]
    return zstandard.train_dictionary(
        dict_size, samples, k=PASSAGE_BYTES // 2, d=8, split_point=1.0
    ).as_bytes()


def _extract_salient_passages(
    toxic: Sequence[bytes], non_toxic: Sequence[bytes]
) -> list[bytes]:
    """Return the salient toxic passages, each trimmed to the span from its first to its last salient trigram."""

    def get_trigrams(words: list[bytes]) -> list[tuple]:
        return list(zip(words, words[1:], words[2:]))

    toxic_counts, non_toxic_counts = (
        Counter(gram for text in texts for gram in set(get_trigrams(text.split())))
        for texts in (toxic, non_toxic)
    )
    class_ratio = len(toxic) / max(len(non_toxic), 1)
    spans = []
    for words in map(bytes.split, toxic):
        positions = [
            i
            for i, gram in enumerate(get_trigrams(words))
            if toxic_counts[gram]
            >= SALIENCE_THRESHOLD * (1 + class_ratio * non_toxic_counts[gram])
        ]
        if positions:
            spans.append(b" %b " % b" ".join(words[positions[0] : positions[-1] + 3]))
    return spans


class WordDictionaryPair:
    """Toxic and non-toxic word dictionaries, with a cache of per-window results."""

    def __init__(self, toxic: Sequence[bytes], non_toxic: Sequence[bytes]):
        self.toxic = Dictionary.of_words(toxic)
        self.ordinary = Dictionary.of_words(non_toxic)
        self._known = WordCache(pa.int16())

    def savings(self, windows: pa.Array) -> np.ndarray:
        """Return the bytes saved per window by the toxic dictionary relative to the non-toxic one."""
        return self._known.recall(windows, self._compare).to_numpy()

    def _compare(self, windows: pa.Array) -> pa.Array:
        values = windows.to_numpy(zero_copy_only=False)
        return pa.array(self.ordinary.lengths(values) - self.toxic.lengths(values))
