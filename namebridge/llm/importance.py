"""Select the documents most similar to a target corpus using importance resampling (Xie et al., 2023).

Both corpora are summarized as hashed word n-gram counts. Their log ratio is a small array (``gains``) that tasks use to
compute document importance weights. Adding Gumbel noise and taking the top k scores samples without replacement. The
cutoff is found by binary search, using count jobs over the staged scores, so only the sampled rows are sorted.

A null text has no words and a weight of 0. A null id is hashed as an empty string for the noise and loses ties.
Duplicate rows are counted and sampled independently. Empty input returns no rows, and an empty target is treated as
uniform. Only ``doc_id`` and ``text`` are read, so other column names cannot conflict. Very long texts are hashed in
batches of words.
"""

import zlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namebridge.llm.batches import sizes_to_offsets, flatten_bytes, split_batches
from namebridge.llm.columns import MAX_DOC_ID
from namebridge.llm.staging import stage
from namebridge.plans.ordering import running_total
from namebridge.plans.parallel import map_concurrently

WORD_BATCH_SIZE = 1 << 16
# Longer words are rare, so their remaining bytes are checksummed one word at a time.
SHORT_WORD_BYTES = 32

_LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
# CRC-32 lookup table: the result of feeding each byte value into a zeroed register.
_CRC_TABLE = ~np.array(
    [zlib.crc32(bytes([byte]), 0xFFFFFFFF) for byte in range(256)], np.uint32
)


@dataclass(frozen=True)
class ImportanceResampler:
    """Score and sample documents using hashed word n-gram features.

    A word is a sequence of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.

    Attributes:
        buckets: Number of hash buckets. An n-gram's bucket is the CRC-32 of its space-joined words modulo this value.
        longest_run: Maximum n-gram length. All n-grams from one to this many words are used as features.
        min_words: Documents with fewer words are scored but never sampled.
    """

    buckets: int = 10_000
    longest_run: int = 3
    min_words: int = 20
    seed: int = 42

    def resample(
        self, docs: DataFrame, target: DataFrame, percent: float = 5
    ) -> DataFrame:
        """Score all documents and assign a 1-based ``rank`` to the top ``percent`` of those that meet ``min_words``.

        Ties are broken in favor of the smaller id. The other columns are the same as those returned by ``score``.
        """
        if not 0 <= percent <= 100:
            raise ValueError("percent must lie between 0 and 100.")
        scores = self.score(docs, self.gains(docs, target))
        sort_keys = {
            "shortfall": -F.col("score"),
            "place": F.coalesce("doc_id", F.lit(MAX_DOC_ID)),
            "row": F.monotonically_increasing_id(),
        }
        staged = stage(scores.withColumns(sort_keys))
        is_eligible = F.col("n_words") >= self.min_words
        sample_size = int(percent * staged.where(is_eligible).count() // 100)
        is_sampled = is_eligible & top_k_filter(
            staged.where(is_eligible), list(sort_keys), sample_size
        )

        ranked = running_total(
            staged.where(is_sampled).withColumn("one", F.lit(1)), "one", *sort_keys
        )
        unranked = staged.where(~is_sampled).select(
            *scores.columns, F.lit(None).cast("bigint")
        )
        return ranked.select(
            *scores.columns, F.col("running_total").alias("rank")
        ).union(unranked)

    def gains(self, docs: DataFrame, target: DataFrame) -> np.ndarray:
        """Return each bucket's log ratio of smoothed target to corpus frequency, scaled by 1000 and rounded down."""
        doc_hist, target_hist = map_concurrently(
            docs.sparkSession, self._bucket_counts, [docs, target]
        )
        ratios = (
            (target_hist + 1)
            * (doc_hist.sum() + self.buckets)
            / ((doc_hist + 1) * (target_hist.sum() + self.buckets))
        )
        return np.floor(1000 * np.log(ratios)).astype(np.int64)

    def score(self, docs: DataFrame, gains: np.ndarray) -> DataFrame:
        """Return ``doc_id``, ``n_features``, ``weight`` (sum of gains), ``score`` (weight + noise) and ``n_words``."""
        texts = docs.select(
            F.col("doc_id").cast("bigint"), F.col("text").cast("string")
        )
        schema = "doc_id bigint, n_features bigint, weight bigint, n_words bigint"
        weighted = texts.mapInArrow(
            partial(_compute_importance_weights, gains, self.longest_run), schema
        )
        score = (F.col("weight") + self._noise()).alias("score")
        return weighted.select("doc_id", "n_features", "weight", score, "n_words")

    def _noise(self) -> Column:
        """Return Gumbel noise scaled by 1000, derived deterministically from the seed and ``doc_id``."""
        digest = F.sha2(
            F.concat_ws("", F.lit(f"{self.seed}:"), F.col("doc_id").cast("string")), 256
        )
        uniform = (
            F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5
        ) / 2**32
        return F.floor(-1000 * F.log(-F.log(uniform)))

    def _bucket_counts(self, docs: DataFrame) -> np.ndarray:
        count_fn = partial(_count_ngram_buckets, self.buckets, self.longest_run)
        partial_counts = docs.select(F.col("text").cast("string")).mapInArrow(
            count_fn, "bucket bigint, count bigint"
        )
        totals = (
            partial_counts.groupBy("bucket")
            .agg(F.sum("count").alias("count"))
            .toArrow()
        )
        return np.bincount(
            totals["bucket"].to_numpy(), totals["count"].to_numpy(), self.buckets
        ).astype(float)


def top_k_filter(df: DataFrame, keys: Sequence[str], k: int) -> Column:
    """Return a predicate matching exactly the first ``k`` rows of a materialized DataFrame, without sorting it.

    ``keys`` must be non-null integer columns that together identify a row. The cutoff on the first key is found by
    binary search, and ties at the cutoff are resolved recursively on the remaining keys.
    """
    if k <= 0:
        return F.lit(False)
    key = F.col(keys[0])
    low, high, row_count = df.agg(F.min(key), F.max(key), F.count("*")).first()
    if k >= row_count:
        return F.lit(True)
    # Invariant: ``k`` rows remain to be selected from [low, high]. Both bounds are always values present in the data.
    while low < high:
        in_lower_half = key <= (low + high) // 2
        split_aggs = (
            F.count_if(in_lower_half),
            F.max(F.when(in_lower_half, key)),
            F.min(F.when(~in_lower_half, key)),
        )
        lower_count, lower_max, upper_min = (
            df.where(key.between(low, high)).agg(*split_aggs).first()
        )
        if lower_count == k:
            return key <= lower_max
        if lower_count > k:
            high = lower_max
        else:
            low, k = upper_min, k - lower_count
    return (key < low) | (
        (key == low) & top_k_filter(df.where(key == low), keys[1:], k)
    )


def _count_ngram_buckets(
    buckets: int, longest_run: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(buckets, np.int64)
    for batch in split_batches(batches):
        for _, checksums in _Words.of(batch["text"]).runs(longest_run):
            counts += np.bincount(checksums % buckets, minlength=buckets)
    yield pa.record_batch(
        {"bucket": np.flatnonzero(counts), "count": counts[counts > 0]}
    )


def _compute_importance_weights(
    gains: np.ndarray, longest_run: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = _Words.of(batch["text"])
        feature_counts, weights = np.zeros((2, len(batch)), np.int64)
        for row_indices, checksums in words.runs(longest_run):
            offsets = np.searchsorted(row_indices, np.arange(len(batch) + 1))
            feature_counts += np.diff(offsets)
            weights += np.diff(sizes_to_offsets(gains[checksums % len(gains)])[offsets])
        columns = {
            "n_features": feature_counts,
            "weight": weights,
            "n_words": np.diff(words.bounds),
        }
        yield pa.record_batch({"doc_id": batch["doc_id"], **columns})


@dataclass(frozen=True)
class _Words:
    """Word positions in the lowercased bytes of a batch of texts; ``bounds`` holds each text's word offsets."""

    data: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Words":
        data, text_offsets = flatten_bytes(texts.fill_null(""))
        in_word = _IS_WORD_BYTE[data]
        continues_word = np.concatenate([[False], in_word[1:] & in_word[:-1], [False]])[
            : len(data) + 1
        ]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:])
        return cls(
            _LOWERCASE_TABLE[data],
            starts,
            ends + 1 - starts,
            np.searchsorted(starts, text_offsets),
        )

    def runs(self, max_n: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield sorted row indices and checksums for all n-grams. Each checksum extends that of its (n-1)-gram."""
        for start in range(0, len(self.starts), WORD_BATCH_SIZE):
            word_indices = np.arange(
                max(start - max_n + 1, 0),
                min(start + WORD_BATCH_SIZE, len(self.starts)),
            )
            row_indices = np.searchsorted(self.bounds, word_indices, "right") - 1
            positions_in_row = word_indices - self.bounds[row_indices]
            registers = np.full(len(word_indices), 0xFFFFFFFF, np.uint32)
            for prefix_length in range(max_n):
                registers = self._fed_into(registers, word_indices)
                is_valid = (positions_in_row >= prefix_length) & (word_indices >= start)
                yield row_indices[is_valid], ~registers[is_valid]
                registers = np.roll(_crc_step(registers, np.uint8(ord(" "))), 1)

    def _fed_into(self, registers: np.ndarray, word_indices: np.ndarray) -> np.ndarray:
        """Update each CRC-32 register with one word, vectorized across words one byte position at a time."""
        padding = (
            (SHORT_WORD_BYTES + 1 - self.sizes[word_indices]).clip(0).astype(np.uint8)
        )
        longest_first = np.argsort(padding, kind="stable")
        sorted_indices = word_indices[longest_first]
        state = registers[longest_first]
        starts = self.starts[sorted_indices]
        *active_counts, num_long_words = np.cumsum(
            np.bincount(padding, minlength=SHORT_WORD_BYTES + 1)
        )[::-1]
        for offset, count in enumerate(active_counts):
            state[:count] = _crc_step(
                state[:count], self.data[offset:].take(starts[:count])
            )
        for i in range(num_long_words):
            tail = self.data[
                starts[i] + SHORT_WORD_BYTES : starts[i] + self.sizes[sorted_indices[i]]
            ]
            state[i] = zlib.crc32(tail, ~state[i]) ^ 0xFFFFFFFF
        updated = np.empty_like(state)
        updated[longest_first] = state
        return updated


def _crc_step(registers: np.ndarray, data: np.ndarray) -> np.ndarray:
    return _CRC_TABLE.take(registers.astype(np.uint8) ^ data) ^ (registers >> 8)
