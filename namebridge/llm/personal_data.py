"""Detect personal data (PII) using strict regexes for fixed formats and a sequence tagger for everything else.

The regexes match e-mail and IP addresses, card numbers and international phone numbers. The tagger is a conditional
random field (CRF) over the shapes of each word and its neighbours, such as ``Xxxx`` or ``ddd-dd-dddd``. It learns
arbitrary PII kinds from a small labelled table, and adds only spans that do not overlap a regex match.

Spans are structs of ``kind``, ``start``, ``end`` (code point offsets, end exclusive) and ``by_pattern``. A null text is
treated as empty and has no spans. Each input row produces one output row regardless of its id, and empty input gives
empty output. Only ``doc_id`` and ``text`` are read, so other column names cannot collide. Texts of any length are
scanned in full, in linear time.
"""

import re
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namebridge.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    flatten_bytes,
    split_batches,
)
from namebridge.llm.crf import OUTSIDE_TAG, ChainModel
from namebridge.llm.staging import broadcast

# A run that fails to match also fails from every later position in it. (*SKIP) avoids retries without changing matches.
PII_PATTERNS = {
    "email": regex.compile(
        rb"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": regex.compile(rb"[0-9]++(*SKIP)(?:\.[0-9]++){3}"),
    "card": regex.compile(rb"[0-9](?:[ -]?[0-9])++"),
    "phone": regex.compile(rb"\+[0-9][ ().0-9-]+[0-9]"),
}

# Words that often appear in or next to PII. These are the tagger's only lexical features; other words use shape alone.
CUE_WORDS = tuple(
    "account address at ave avenue born call card dear dob dot dr fax iban ip key lane mail mobile mr mrs ms name "
    "passport password phone prof rd road secret ssn st street tel token".split()
)
CONTEXT_OFFSETS = (-2, -1, 0, 1, 2)
SPANS_SCHEMA = (
    "array<struct<kind string, start bigint, end bigint, by_pattern boolean>>"
)

_SPAN_TYPE = pa.list_(
    pa.struct(
        {"kind": "string", "start": "int64", "end": "int64", "by_pattern": "bool"}
    )
)
_IS_WHITESPACE = np.array([bytes([byte]).isspace() for byte in range(256)])
_NON_DIGIT_BYTES = bytes(byte for byte in range(256) if not bytes([byte]).isdigit())
# Surrounding punctuation is trimmed from a span, except a leading plus or a parenthesis that closes inside the span.
_PUNCTUATION_BYTES = bytes(byte for byte in range(33, 127) if not chr(byte).isalnum())
_SPAN_START_PATTERN = re.compile(rb"(?:\+|\(\+?(?=[^()]*\)))?[A-Za-z0-9\x80-\xFF]")
_NUM_WORD_FEATURES = 4
_MAX_SHAPE_LENGTH = 24


@dataclass(frozen=True)
class PersonalDataTagger:
    """A fitted BIO tagger. Label ``2 * i + 1`` begins a span of ``kinds[i]``, and label ``2 * i + 2`` continues it.

    Attributes:
        traits: Maps each known word feature to its id; 0 is reserved for unknown features.
    """

    kinds: tuple[str, ...]
    traits: dict[str, int]
    model: ChainModel
    cues: tuple[str, ...] = CUE_WORDS

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        cues: Sequence[str] = CUE_WORDS,
        max_examples: int = 4_000,
        max_example_chars: int = 2_000,
        penalty: float = 0.2,
        steps: int = 50,
    ) -> "PersonalDataTagger":
        """Train on a hash-based sample of at most ``max_examples`` rows of ``text`` and ``spans``.

        A passage longer than ``max_example_chars`` raises an error. A word belongs to any span it overlaps. Null spans
        are ignored, and a tagger trained without any spans returns only regex matches.
        """
        length_error = F.raise_error(
            F.lit(
                f"Cut labelled texts into passages of at most {max_example_chars} characters."
            )
        )
        text = (
            F.when(F.length("text") > max_example_chars, length_error)
            .otherwise(F.col("text"))
            .alias("text")
        )
        valid_spans = F.expr(
            "filter(spans, span -> span.kind IS NOT NULL AND span.start < span.end) AS spans"
        )
        sample = (
            labelled.select(text, valid_spans)
            .orderBy(F.xxhash64("text", "spans"))
            .limit(max_examples)
            .toArrow()
        )

        words = _Words.of(sample["text"].combine_chunks())
        spans = sample["spans"].to_pylist()
        kinds = tuple(
            sorted({span["kind"] for row_spans in spans for span in row_spans or ()})
        )
        word_types, type_features = words.described(tuple(cues))
        counts = Counter(
            feature for word_type in word_types for feature in type_features[word_type]
        )
        vocabulary = [
            *type_features[-1],
            *sorted(feature for feature, count in counts.items() if count > 1),
        ]
        feature_index = {
            feature: feature_id
            for feature_id, feature in enumerate(vocabulary, start=1)
        }

        feature_ids = np.array(
            [
                [feature_index.get(feature, 0) for feature in word]
                for word in type_features
            ]
        )
        context = enumerate(words.around(word_types))
        features = np.hstack(
            [
                feature_ids[types] + slot * (len(feature_index) + 1)
                for slot, types in context
            ]
        )
        shape = (len(CONTEXT_OFFSETS) * (len(feature_index) + 1), 2 * len(kinds) + 1)
        lengths = np.diff(words.bounds)
        model = ChainModel.fit(
            features,
            words.labels(spans, kinds),
            lengths[lengths > 0],
            shape,
            penalty,
            steps,
        )
        return cls(kinds, feature_index, model, tuple(cues))

    def find(self, docs: DataFrame) -> DataFrame:
        """Return each ``doc_id`` with its ``spans``, sorted by start offset and then by ``PII_PATTERNS`` order."""
        return self._search(docs, redacting=False)

    def redact(self, docs: DataFrame) -> DataFrame:
        """Like ``find``, plus ``text`` with each span replaced by ``[KIND]``. Overlapping spans share a placeholder."""
        return self._search(docs, redacting=True)

    def _search(self, docs: DataFrame, redacting: bool) -> DataFrame:
        broadcast_tagger = broadcast(docs.sparkSession, self)

        def tag_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches):
                spans = broadcast_tagger.value._spans(batch["text"])
                columns = {
                    "doc_id": batch["doc_id"],
                    "spans": pa.array(spans, _SPAN_TYPE),
                }
                if redacting:
                    columns["text"] = pa.array(
                        map(_redact_spans, batch["text"].to_pylist(), spans),
                        pa.string(),
                    )
                yield pa.record_batch(columns)

        texts = docs.select(
            F.col("doc_id").cast("bigint"), F.col("text").cast("string")
        )
        return texts.mapInArrow(
            tag_batches,
            f"doc_id bigint, spans {SPANS_SCHEMA}" + ", text string" * redacting,
        )

    def _spans(self, texts: pa.Array) -> list[list[tuple]]:
        words = _Words.of(texts)
        matches = [
            (kind, start, end, True) for kind, start, end in words.pattern_matches()
        ]
        is_matched = np.zeros(len(words.data), bool)
        for _, start, end, _ in matches:
            is_matched[start:end] = True
        matches += [
            (kind, start, end, False)
            for kind, start, end in self._tagged(words)
            if not is_matched[start:end].any()
        ]

        matches.sort(key=lambda span: span[1])
        rows, char_ranges = words.in_characters(
            np.array([span[1:3] for span in matches], int).reshape(-1, 2)
        )
        spans = [[] for _ in texts]
        for (kind, _, _, by_pattern), row, (start, end) in zip(
            matches, rows, char_ranges.tolist()
        ):
            spans[row].append((kind, start, end, by_pattern))
        return spans

    def _tagged(self, words: "_Words") -> Iterator[tuple[str, int, int]]:
        """Yield the kind and byte range of each span in the highest-scoring label sequence."""
        word_types, type_features = words.described(self.cues)
        feature_ids = np.array(
            [
                [self.traits.get(feature, 0) for feature in word]
                for word in type_features
            ]
        )
        weights = self.model.weights.reshape(
            len(CONTEXT_OFFSETS), len(self.traits) + 1, -1
        ).astype(np.float32)
        emissions = np.zeros((len(word_types), weights.shape[2]), np.float32)
        for slot_weights, types in zip(weights, words.around(word_types)):
            emissions += slot_weights[feature_ids].sum(axis=1).take(types, axis=0)
        labels = self.model.decode(emissions, words.bounds)

        continues_span = np.concatenate(
            [[False], labels[1:] == (labels[:-1] + 1) // 2 * 2, [False]]
        )[: len(labels) + 1]
        continues_span[words.bounds] = False
        in_span = labels != OUTSIDE_TAG
        for first, last in zip(
            np.flatnonzero(in_span & ~continues_span[:-1]),
            np.flatnonzero(in_span & ~continues_span[1:]),
        ):
            start = words.starts[first]
            span_bytes = (
                words.data[start : words.ends[last]]
                .tobytes()
                .rstrip(_PUNCTUATION_BYTES)
            )
            if start_match := _SPAN_START_PATTERN.search(span_bytes):
                yield self.kinds[
                    (labels[first] - 1) // 2
                ], start + start_match.start(), start + len(span_bytes)


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


@dataclass(frozen=True)
class _Words:
    """The concatenated bytes of several texts and their word offsets. ``bounds`` delimits each text's words."""

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Words":
        data, text_bounds = flatten_bytes(texts.fill_null(""))
        in_word = ~_IS_WHITESPACE[data]
        continues_word = np.concatenate([[False], in_word[1:] & in_word[:-1], [False]])[
            : len(data) + 1
        ]
        continues_word[text_bounds] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        inclusive_ends = np.flatnonzero(in_word & ~continues_word[1:])
        return cls(
            data,
            text_bounds,
            starts,
            inclusive_ends + 1,
            np.searchsorted(starts, text_bounds),
        )

    def pattern_matches(self) -> Iterator[tuple[str, int, int]]:
        """Yield the kind and byte range of each valid regex match. Texts with no digit or at sign cannot match."""
        candidate_positions = np.flatnonzero(
            (self.data - np.uint8(ord("0")) < 10) | (self.data == ord("@"))
        )
        for row in np.unique(
            np.searchsorted(self.text_bounds, candidate_positions, "right") - 1
        ):
            offset = int(self.text_bounds[row])
            text = self.data[offset : self.text_bounds[row + 1]].tobytes()
            for kind, pattern in PII_PATTERNS.items():
                matches = (
                    pattern.finditer(text) if kind != "email" or b"@" in text else ()
                )
                yield from (
                    (kind, offset + hit.start(), offset + hit.end())
                    for hit in matches
                    if _is_valid_match(kind, hit[0])
                )

    def described(
        self, cues: tuple[str, ...]
    ) -> tuple[np.ndarray, list[tuple[str, ...]]]:
        """Return each word's type id and each type's features. The last type represents a text boundary."""
        word_bytes = self.data[~_IS_WHITESPACE[self.data]]
        offsets = sizes_to_offsets(self.ends - self.starts)
        encoded_words = to_binary_array(word_bytes, offsets).dictionary_encode()
        normalized = pc.ascii_trim(
            pc.ascii_lower(encoded_words.dictionary.view(pa.string())),
            _PUNCTUATION_BYTES.decode(),
        )
        cue_ids = (
            pc.index_in(normalized, pa.array(cues, pa.string()))
            .fill_null(len(cues))
            .to_numpy()
        )
        shapes = _word_shapes(encoded_words.dictionary).dictionary_encode()
        pairs, types = np.unique(
            shapes.indices.to_numpy() * np.int64(len(cues) + 1) + cue_ids,
            return_inverse=True,
        )
        shape_names = shapes.dictionary.to_pylist()
        cue_names = (*cues, "")
        type_features = [
            _word_features(shape_names[shape], cue_names[cue])
            for shape, cue in zip(*divmod(pairs, len(cue_names)))
        ]
        return types[encoded_words.indices.to_numpy()], [
            *type_features,
            tuple(f"edge {slot}" for slot in range(_NUM_WORD_FEATURES)),
        ]

    def around(self, word_types: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the word types at each offset in ``CONTEXT_OFFSETS``, with -1 for positions outside the text."""
        pad_width = max(CONTEXT_OFFSETS)
        num_texts = len(self.bounds) - 1
        positions = np.arange(len(word_types)) + pad_width * np.repeat(
            np.arange(1, num_texts + 1), np.diff(self.bounds)
        )
        padded = np.full(len(word_types) + pad_width * (num_texts + 1), -1)
        padded[positions] = word_types
        return (padded[positions + offset] for offset in CONTEXT_OFFSETS)

    def in_characters(self, byte_ranges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Convert byte ranges to row indices and code point ranges relative to the start of each row's text."""
        continuations = np.flatnonzero((self.data & 0xC0) == 0x80)
        rows = np.searchsorted(self.text_bounds, byte_ranges[:, 0], "right") - 1
        positions = np.column_stack([self.text_bounds[rows], byte_ranges])
        positions -= np.searchsorted(continuations, positions)
        return rows, positions[:, 1:] - positions[:, :1]

    def labels(
        self, spans: list[list[dict] | None], kinds: tuple[str, ...]
    ) -> np.ndarray:
        """Return the BIO label of each word, given each text's spans."""
        _, char_ranges = self.in_characters(np.column_stack([self.starts, self.ends]))
        labels = np.full(len(char_ranges), OUTSIDE_TAG)
        for start, end, row_spans in zip(self.bounds, self.bounds[1:], spans):
            for span in row_spans or ():
                overlaps = (char_ranges[start:end, 0] < span["end"]) & (
                    char_ranges[start:end, 1] > span["start"]
                )
                word_indices = start + np.flatnonzero(overlaps)
                begin_label = 2 * kinds.index(span["kind"]) + 1
                labels[word_indices], labels[word_indices[:1]] = (
                    begin_label + 1,
                    begin_label,
                )
        return labels


def _word_shapes(words: pa.Array) -> pa.Array:
    """Map each character to its class, truncating runs of the same class to four."""
    data, offsets = flatten_bytes(words)
    char_starts = np.flatnonzero((data & 0xC0) != 0x80)
    first = data[char_starts].astype(np.uint16)
    second = data.take(char_starts + 1, mode="clip")
    code_points = np.where(
        first >> 5 == 0b110,
        (first & 0x1F) << 6 | second & 0x3F,
        np.where(first < 0x80, first, ord("x")),
    )
    classes = _CHAR_CLASS_TABLE[code_points]
    offsets = np.searchsorted(char_starts, offsets)
    is_excess = np.ones(len(classes), bool)
    for lag in range(1, 5):
        is_excess[lag:] &= classes[lag:] == classes[:-lag]
        prefix_positions = offsets[:-1] + lag - 1
        is_excess[prefix_positions[prefix_positions < len(classes)]] = False
    return to_binary_array(classes[~is_excess], sizes_to_offsets(~is_excess)[offsets])


def _char_class(char: str) -> str:
    """Map uppercase letters to X, digits to d and other letters to x. ASCII punctuation is unchanged."""
    return (
        "X"
        if char.isupper()
        else (
            "d"
            if char.isdigit()
            else char if char.isascii() and not char.isalpha() else "x"
        )
    )


# Covers one- and two-byte UTF-8 characters, which include the Latin, Greek and Cyrillic uppercase letters.
_CHAR_CLASS_TABLE = np.array(
    [ord(_char_class(chr(code_point))) for code_point in range(0x800)], np.uint8
)


def _word_features(shape: bytes, cue: str) -> tuple[str, ...]:
    """Return a word's features: trimmed shape, collapsed shape, character classes, and cue or trailing punctuation."""
    trimmed = shape.strip(_PUNCTUATION_BYTES).decode()
    collapsed = re.sub(r"(.)\1+", r"\1", trimmed)
    class_signature = "".join(sorted(set(trimmed))) + str(len(collapsed).bit_length())
    cue_or_punct = cue or shape[-1:].decode().strip("xXd")
    return (
        f"shape {trimmed[:_MAX_SHAPE_LENGTH]}",
        f"outline {collapsed[:_MAX_SHAPE_LENGTH]}",
        f"mix {class_signature}",
        f"cue {cue_or_punct}",
    )


def _is_valid_match(kind: str, match: bytes) -> bool:
    if kind == "ip":
        return all(
            (len(octet), octet) <= (3, b"255")
            for octet in (octet.lstrip(b"0") for octet in match.split(b"."))
        )
    digits = match.translate(None, _NON_DIGIT_BYTES)
    if kind == "card":
        return 12 <= len(digits) <= 19 and passes_luhn(digits.decode())
    return kind != "phone" or 9 <= len(digits) <= 15


def passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) << index % 2, 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def _redact_spans(text: str | None, spans: list[tuple]) -> str | None:
    parts, cursor = [], 0
    for kind, start, end, _ in spans:
        if start >= cursor:
            parts += text[cursor:start], f"[{kind.upper()}]"
        cursor = max(cursor, end)
    return text and "".join([*parts, text[cursor:]])
