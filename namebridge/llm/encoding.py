"""Encode texts with a ``tokenizers`` vocabulary, tokenizing each distinct word only once.

A tokenizer that splits on word boundaries gives a word the same ids regardless of context. Texts are therefore split
where such a tokenizer always splits, and each Python worker caches the ids per word. This gives the same ids as
encoding the whole text, at a fraction of the cost. Texts are passed unsplit unless every tokenizer step is known to
respect those boundaries, at least one step splits on them, and a probe text encodes identically both ways.
"""

import json
import os
from functools import cached_property, partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from namebridge.llm.batches import (
    WordCache,
    to_binary_array,
    sizes_to_offsets,
    flatten_bytes,
)

TEXT_BATCH_BYTES = 6 << 20
WORDS_PER_CALL = 64
WORD_CACHE_SIZE = 100_000

PROBE_TEXT = "It's 12,50:  so,\tthey'll\n\n go!? Éte\u0301.\u0301 ΟΔΟΣ. a\u00a0 b \u3000 c\r\n日本語 x;y... end. "

# Normalizer and pre-tokenizer steps: WORD_LOCAL_STEPS never look across whitespace, SPLITTING_STEPS also split on it.
SPLITTING_STEPS = (
    {"type": "ByteLevel", "use_regex": True},
    {"type": "Whitespace"},
    {"type": "BertPreTokenizer"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)
WORD_LOCAL_STEPS = (
    *SPLITTING_STEPS,
    *(
        {"type": kind}
        for kind in ("NFC", "NFD", "Lowercase", "ByteLevel", "Digits", "Punctuation")
    ),
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """A caching tokenizer loaded on the driver. Broadcast it so that its cache persists across tasks.

    No special tokens are added. Those that appear literally in a text map to their ids unless ``special_as_text`` is
    set. With ``whole_texts``, each text is encoded unsplit regardless of the tokenizer, bypassing the word cache.
    """

    def __init__(
        self, path: str, special_as_text: bool = False, whole_texts: bool = False
    ):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._special_as_text = special_as_text
        self._whole_texts = whole_texts
        self._known_ids = WordCache(pa.binary())
        self._known_spans = WordCache(pa.binary())
        self.dtype = np.dtype(
            "<u2" if max(self._tokenizer.get_vocab().values()) < 2**16 else "<u4"
        )
        can_split = not whole_texts and _always_splits_words(
            json.loads(self._definition)
        )
        self._splits_words = can_split and self._passes_probe()

    def __getstate__(self) -> dict:
        return {
            name: value for name, value in vars(self).items() if name != "_tokenizer"
        }

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self._special_as_text
        # The post-processor would only trim spans here, and trimming depends on a token's position in the text.
        tokenizer.post_processor = None
        # The library's own cache only adds overhead when words are already deduplicated.
        if hasattr(tokenizer.model, "_resize_cache"):
            tokenizer.model._resize_cache(WORD_CACHE_SIZE if self._whole_texts else 0)
        return tokenizer

    def ids(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` appended to each text, and the text offsets."""
        words, word_offsets = self._words(texts)
        packed, byte_offsets = flatten_bytes(
            self._recall(self._known_ids, words, spans=False)
        )
        offsets = byte_offsets[word_offsets] // self.dtype.itemsize
        return np.insert(
            packed.view(self.dtype), offsets[1:], end_id
        ), offsets + np.arange(len(offsets))

    def spans(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's start and end, and the text offsets in tokens and in characters.

        Character positions are code point indices into the concatenated texts.
        """
        words, word_offsets = self._words(texts)
        packed, byte_offsets = flatten_bytes(
            self._recall(self._known_spans, words, spans=True)
        )
        token_offsets = byte_offsets // 8
        char_offsets = _character_offsets(words)
        spans = (
            packed.view("<i4").reshape(-1, 2)
            + np.repeat(char_offsets[:-1], np.diff(token_offsets))[:, None]
        )
        return spans, token_offsets[word_offsets], char_offsets[word_offsets]

    def _words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into words. Return the words, and each text's first word index followed by the total count."""
        data, offsets = flatten_bytes(texts.fill_null(""))
        is_boundary = self._cuts(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)

    def _recall(self, cache: WordCache, words: pa.Array, spans: bool) -> pa.Array:
        if self._splits_words:
            return cache.recall(words, partial(self._encode, spans=spans))
        texts = words.view(pa.string()).to_pylist()
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False) for text in texts
        )
        rows = (
            chain.from_iterable(encoding.offsets) if spans else encoding.ids
            for encoding in encodings
        )
        return pa.array(
            [
                np.fromiter(row, "<i4" if spans else self.dtype).tobytes()
                for row in rows
            ],
            pa.binary(),
        )

    def _encode(self, words: pa.Array, spans: bool) -> pa.Array:
        """Return each word's packed ids or spans. Words are concatenated where safe to reduce tokenizer calls."""
        data, byte_offsets = flatten_bytes(words)
        can_join = self._cuts(data)[byte_offsets] & (
            np.arange(len(byte_offsets)) % WORDS_PER_CALL > 0
        )
        batch_offsets = np.flatnonzero(~can_join)
        char_offsets = _character_offsets(words)
        ids, token_spans = [], []
        for text, start in zip(
            to_binary_array(data, byte_offsets[batch_offsets])
            .view(pa.string())
            .to_pylist(),
            char_offsets[batch_offsets],
        ):
            encoding = self._tokenizer.encode(text, add_special_tokens=False)
            ids += encoding.ids
            token_spans.append(
                start + np.fromiter(chain.from_iterable(encoding.offsets), np.int64)
            )
        token_spans = np.concatenate(token_spans).reshape(-1, 2)
        word_indices = (
            np.searchsorted(char_offsets, token_spans[:, 0], side="right") - 1
        )
        token_offsets = sizes_to_offsets(
            np.bincount(word_indices, minlength=len(words))
        )
        if spans:
            return to_binary_array(
                (token_spans - char_offsets[word_indices, None]).astype("<i4").ravel(),
                2 * token_offsets,
            )
        return to_binary_array(np.array(ids, self.dtype), token_offsets)

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        return (
            _mark_word_starts(data)
            if self._splits_words
            else np.zeros(len(data) + 1, bool)
        )

    def _passes_probe(self) -> bool:
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        text = PROBE_TEXT + " a ".join(added_tokens) + " a"
        data = np.frombuffer(text.encode(), np.uint8)
        words = [
            word.tobytes().decode()
            for word in np.split(data, np.flatnonzero(_mark_word_starts(data)))
        ]
        text_ids, *word_ids = (
            self._tokenizer.encode(part, add_special_tokens=False).ids
            for part in [text, *words]
        )
        return text_ids == list(chain.from_iterable(word_ids))


def _always_splits_words(config: dict) -> bool:
    """Return whether the tokenizer config guarantees that no merge spans two words, regardless of vocabulary."""
    stages = filter(None, map(config.get, ("normalizer", "pre_tokenizer")))
    steps = [
        step
        for stage in stages
        for step in stage.get("normalizers", stage.get("pretokenizers", [stage]))
    ]

    def matches_any(step: dict, patterns: tuple[dict, ...]) -> bool:
        return any(step == step | pattern for pattern in patterns)

    return all(matches_any(step, WORD_LOCAL_STEPS) for step in steps) and any(
        matches_any(step, SPLITTING_STEPS) for step in steps
    )


def _character_offsets(words: pa.Array) -> np.ndarray:
    return sizes_to_offsets(pc.utf8_length(words.view(pa.string())).to_numpy())


def _mark_word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of positions where whitespace begins, or where a comma or period follows an ASCII letter."""
    is_boundary = np.zeros(len(data) + 1, bool)
    prev_bytes, next_bytes = data[:-1], data[1:]
    is_boundary[1:-1] = ((next_bytes == ord(" ")) | (next_bytes == ord("\n"))) & (
        prev_bytes > ord(" ")
    )
    # All non-ASCII whitespace starts with one of these UTF-8 lead bytes, and whitespace runs must not be split.
    is_boundary[2:] &= prev_bytes != 0xC2
    is_boundary[3:] &= data[:-2] - np.uint8(0xE1) > 2
    is_letter = (prev_bytes | 0x20) - np.uint8(ord("a")) < 26
    is_boundary[1:-1] |= is_letter & (
        (next_bytes == ord(",")) | (next_bytes == ord("."))
    )
    return is_boundary
