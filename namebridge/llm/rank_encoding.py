"""Tokenize whole texts with a ``tiktoken`` rank file and map each token to its character offsets.

Byte-level tokenization is lossless, so the cumulative sum of token lengths gives each token's byte offsets. No
alignment is tracked during encoding, which makes this several times cheaper than requesting offsets from a tokenizer.
"""

import base64
from collections.abc import Mapping
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken

from namebridge.llm.batches import sizes_to_offsets, flatten_bytes

# Pre-tokenization pattern for byte-level BPE: contractions, letters, digits, other symbols and whitespace.
BYTE_LEVEL_SPLIT_PATTERN = (
    r"'(?:s|t|re|ve|m|ll|d)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
)


class RankEncoder:
    """Tokenizer backed by a rank file (one base64 token and its rank per line) that is read on the driver.

    No special tokens are added. Any of ``special_tokens`` that appears literally in a text is encoded as one token.
    """

    def __init__(self, path: str, special_tokens: Mapping[str, int] | None = None):
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._special_tokens = dict(special_tokens or {})
        if any(bytes([byte]) not in self._ranks for byte in range(256)):
            raise ValueError(
                f"{path} lacks a token for some byte, so it cannot spell every text."
            )

    def __getstate__(self) -> dict:
        return {"_ranks": self._ranks, "_special_tokens": self._special_tokens}

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "ranks",
            pat_str=BYTE_LEVEL_SPLIT_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens=self._special_tokens,
        )

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        vocab = self._ranks | {
            token.encode(): token_id for token, token_id in self._special_tokens.items()
        }
        byte_lengths = np.zeros(1 + max(vocab.values()), np.int32)
        byte_lengths[list(vocab.values())] = list(map(len, vocab))
        return byte_lengths

    def spans(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's character span, and the text boundaries as token offsets and as character offsets.

        Character offsets count code points across the concatenated texts. A token that contains only some bytes of a
        character spans the whole character. Null text is treated as empty.
        """
        texts = texts.fill_null("")
        ids = [self._ids(text) for text in texts.to_pylist()]
        token_byte_offsets = sizes_to_offsets(
            self._token_bytes[np.concatenate([np.zeros(0, np.uint32), *ids])]
        )
        data, text_byte_offsets = flatten_bytes(texts)
        byte_to_char = sizes_to_offsets(data & 0xC0 != 0x80)
        spans = np.stack(
            [
                byte_to_char[token_byte_offsets[:-1] + 1] - 1,
                byte_to_char[token_byte_offsets[1:]],
            ],
            axis=1,
        )
        return (
            spans,
            sizes_to_offsets(np.fromiter(map(len, ids), np.int64)),
            byte_to_char[text_byte_offsets],
        )

    def _ids(self, text: str) -> np.ndarray:
        encode = partial(self._encoding.encode_to_numpy, allowed_special="all")
        try:
            return encode(text)
        except ValueError:
            # tiktoken's regex engine fails on a run of a million whitespace characters. Pre-tokenizing with the same
            # pattern produces the same tokens.
            return np.concatenate([encode(piece) for piece in self._split(text)])

    def _split(self, text: str) -> list[str]:
        parts = (
            regex.split(r"(\L<special>)", text, special=self._special_tokens)
            if self._special_tokens
            else [text]
        )
        return [
            piece
            for part in parts
            for piece in (
                [part]
                if part in self._special_tokens
                else regex.findall(BYTE_LEVEL_SPLIT_PATTERN, part)
            )
        ]
