"""Score whole documents with a recurrent language model trained on the full training set.

A token is either a word, with A to Z lowercased, or the end-of-document marker. The network predicts each token's unit
(word class): words frequent enough to learn from get a dedicated unit, and the rest are hashed into shared units by
suffix. Within a shared unit, a word's probability is proportional to its corpus count plus one, with one extra
pseudocount for all unknown words. Every corpus word thus has its own probability, and the vocabulary grows with the
corpus.

Training is data parallel. Each phase takes a new set of shards, trains a model replica on each, and averages the
replicas. Sharding depends only on the data, so the cluster size does not affect the model.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namebridge.llm import gru
from namebridge.llm.batches import (
    Words,
    to_binary_array,
    sizes_to_offsets,
    flatten_bytes,
    split_batches,
    segment_sums,
)
from namebridge.llm.staging import broadcast, stage
from namebridge.plans.joins import salted_join

NUM_SHARED_UNITS = 251
UNUSED_UNIT_PSEUDOCOUNT = 1e-9

# Limits on the number and byte length of words whose counts are broadcast. All other counts are looked up with a join.
COMMON_WORDS = 2**18
MAX_COMMON_WORD_BYTES = 64

TEXT_BATCH_BYTES = 6 << 20
MAX_BUFFERED_COUNTS = 1_000_000
COPIES_PER_AVERAGE = 8

REPLICA_SCHEMA = "shard int, tokens bigint, weights binary"
TOKENIZED_SCHEMA = (
    "row_id bigint, doc_id bigint, held_out boolean, draw bigint, units binary, n_tokens bigint, "
    "n_known bigint, log_counts double, log_unit_totals double, rare_words array<string>"
)


@dataclass(frozen=True)
class RecurrentScorer:
    """Train a GRU language model and score documents with it.

    The hidden size is ``hidden``, and backpropagation is truncated to ``window`` tokens. Each task trains on one shard.

    Attributes:
        units: Number of output units. By default it is derived from the vocabulary, with a dedicated unit for every
            word that occurs at least ``min_count`` times per shard of training text on average. The cost per token
            grows at most with the square root of this number.
    """

    hidden: int = 16
    window: int = 12
    learning_rate: float = 0.04
    shard_tokens: int = 2_000_000
    phases: int = 3
    seed: int = 0
    units: int | None = None
    min_count: int = 20

    def score(self, docs: DataFrame, held_out: Column) -> DataFrame:
        """Train on the rows that are not ``held_out``, then score every row.

        Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (seen in training), ``train_tokens``, and two log10
        probabilities of the whole text: ``base_score`` from an add-one smoothed unigram model, and ``score`` from the
        recurrent model. A null text contains only the end token. Rows with null or duplicate ids are all included.
        Without training rows, the network stays untrained. Very long texts are scored in full, carrying the hidden
        state throughout. Other columns are not read.
        """
        rows = docs.select(
            F.monotonically_increasing_id().alias("row_id"),
            F.col("doc_id").cast("bigint"),
            F.coalesce(held_out, F.lit(False)).alias("held_out"),
            F.xxhash64(F.lit(self.seed), "doc_id", "text").alias("draw"),
            "text",
        )
        partial_counts = (
            rows.where("NOT held_out")
            .select("text")
            .mapInArrow(_count_words, "word string, ending int, n bigint")
        )
        counts = stage(
            partial_counts.groupBy("word", "ending").agg(F.sum("n").alias("n"))
        )
        vocabulary = _Vocabulary.of(
            counts, rows.where("NOT held_out").count(), self._unit_count
        )
        tokenized = stage(
            rows.mapInArrow(
                partial(_tokenize, broadcast(docs.sparkSession, vocabulary)),
                TOKENIZED_SCHEMA,
            )
        )
        weights = broadcast(
            docs.sparkSession, self._train(tokenized.where("NOT held_out"), vocabulary)
        )

        units_df = tokenized.drop("draw", "rare_words")
        schema = f"{units_df.drop('units').schema.toDDL()}, log_units double"
        scored = units_df.mapInArrow(
            partial(_score_units, weights, self.window), schema
        )
        # Salt the join: very long or out-of-vocabulary words count as rare however frequent they are, causing skew.
        rare_word_stats = (
            salted_join(
                tokenized.select("row_id", F.explode("rare_words").alias("word")),
                counts,
                "word",
            )
            .groupBy("row_id")
            .agg(
                F.count("*").alias("n_rare"),
                F.sum(F.log10(F.col("n") + 1)).alias("log_rare_counts"),
            )
        )
        log_counts = F.col("log_counts") + F.coalesce("log_rare_counts", F.lit(0))
        return scored.join(rare_word_stats, "row_id", "left").select(
            "doc_id",
            "held_out",
            "n_tokens",
            (F.col("n_known") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
            F.lit(vocabulary.tokens).cast("bigint").alias("train_tokens"),
            (
                log_counts
                - F.col("n_tokens")
                * math.log10(vocabulary.tokens + vocabulary.size + 1)
            ).alias("base_score"),
            (F.col("log_units") + log_counts - F.col("log_unit_totals")).alias("score"),
        )

    def _unit_count(self, word_counts: np.ndarray, tokens: int) -> int:
        num_frequent = np.count_nonzero(
            word_counts >= self.min_count * max(tokens / self.shard_tokens, 1)
        )
        return (
            1 + num_frequent + NUM_SHARED_UNITS
            if self.units is None
            else max(self.units, 1 + NUM_SHARED_UNITS)
        )

    def _train(self, train_df: DataFrame, vocabulary: "_Vocabulary") -> gru.Weights:
        """Train for one epoch. Phases grow in size, since replicas only average well from already trained weights."""
        weights = gru.init_weights(vocabulary.unit_totals, self.hidden, self.seed)
        shards = max(self.phases, math.ceil(vocabulary.tokens / self.shard_tokens))
        sharded = train_df.select(
            F.pmod("draw", F.lit(shards)).alias("shard"), "draw", "units"
        )
        phase_ends = {
            round(shards ** (phase / max(self.phases - 1, 1)))
            for phase in range(self.phases)
        }
        for phase, (start, end) in enumerate(
            pairwise(sorted({0, *phase_ends, shards}))
        ):
            train_fn = partial(
                _train_shard, weights, self.window, self.learning_rate / (phase + 1)
            )
            phase_df = sharded.where(F.col("shard").between(start, end - 1)).withColumn(
                "shard", F.col("shard") - start
            )
            replicas = _apply_per_shard(phase_df, end - start, train_fn)
            if (average := _tree_average_replicas(replicas, end - start)) is not None:
                weights = gru.unflatten(average, weights)
        return weights


@dataclass(frozen=True)
class _Vocabulary:
    """Word statistics broadcast to tasks: the common words by descending frequency, and totals over all words."""

    words: pa.Array
    counts: np.ndarray
    unit_totals: np.ndarray
    documents: int
    tokens: int
    size: int

    @classmethod
    def of(
        cls,
        counts: DataFrame,
        documents: int,
        unit_count_fn: Callable[[np.ndarray, int], int],
    ) -> "_Vocabulary":
        short_words = counts.where(F.octet_length("word") <= MAX_COMMON_WORD_BYTES)
        histogram = (
            short_words.groupBy("n")
            .count()
            .orderBy(F.desc("n"))
            .limit(COMMON_WORDS + 1)
            .toArrow()
        )
        excluded_counts = histogram["n"].to_numpy()[
            histogram["count"].to_numpy().cumsum() > COMMON_WORDS
        ]
        common = short_words.where(
            F.col("n") > int(excluded_counts.max(initial=0))
        ).toArrow()
        common = common.sort_by([("n", "descending"), ("word", "ascending")])

        shared_totals = np.ones(NUM_SHARED_UNITS)
        tokens = documents
        size = int(documents > 0)
        for bucket, occurrences, num_distinct in (
            counts.groupBy("ending").agg(F.sum("n"), F.count("*")).collect()
        ):
            shared_totals[bucket] += occurrences + num_distinct
            tokens = tokens + occurrences
            size = size + num_distinct
        dedicated_totals = np.full(
            unit_count_fn(common["n"].to_numpy(), tokens) - 1 - NUM_SHARED_UNITS,
            UNUSED_UNIT_PSEUDOCOUNT,
        )
        dedicated_words = common[: len(dedicated_totals)]
        dedicated_totals[: len(dedicated_words)] = dedicated_words["n"].to_numpy() + 1
        np.subtract.at(
            shared_totals,
            dedicated_words["ending"].to_numpy(),
            dedicated_totals[: len(dedicated_words)],
        )
        unit_totals = np.concatenate([[documents + 1], dedicated_totals, shared_totals])
        return cls(
            common["word"].combine_chunks(),
            common["n"].to_numpy(),
            unit_totals,
            documents,
            tokens,
            size,
        )


def _suffix_buckets(words: pa.Array) -> np.ndarray:
    """Hash the last two bytes of each word to a shared unit index."""
    data, offsets = flatten_bytes(words)
    next_to_last = np.where(np.diff(offsets) > 1, data[offsets[1:] - 2], 0).astype(
        np.int32
    )
    return (31 * next_to_last + data[offsets[1:] - 1]) % NUM_SHARED_UNITS


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def merge_counts(partial_counts: list[pa.StructArray]) -> list[pa.RecordBatch]:
        table = pa.Table.from_struct_array(pa.concat_arrays(partial_counts))
        words, sums = (
            table.group_by("values", use_threads=False)
            .aggregate([("counts", "sum")])
            .columns
        )
        return pa.table(
            {
                "word": words,
                "ending": _suffix_buckets(words.combine_chunks()),
                "n": sums,
            }
        ).to_batches()

    buffer = []
    for batch in split_batches(batches, TEXT_BATCH_BYTES):
        buffer.append(Words.of(pc.ascii_lower(batch["text"])).values.value_counts())
        if sum(map(len, buffer)) > MAX_BUFFERED_COUNTS:
            yield from merge_counts(buffer)
            buffer = []
    if buffer:
        yield from merge_counts(buffer)


def _tokenize(
    shared: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode texts as unit ids and sum the log counts of each text's common words and end token."""
    vocabulary = shared.value
    log_counts = np.log10(np.append(vocabulary.counts, 0) + 1)
    log_totals = np.log10(vocabulary.unit_totals)
    first_shared = len(log_totals) - NUM_SHARED_UNITS
    dtype = gru.unit_dtype(len(log_totals))
    for batch in split_batches(batches, TEXT_BATCH_BYTES):
        words = Words.of(pc.ascii_lower(batch["text"]))
        ranks = pc.index_in(words.values, vocabulary.words).fill_null(-1).to_numpy()
        is_rare = ranks < 0
        units = np.where(
            is_rare | (ranks + 1 >= first_shared),
            first_shared + _suffix_buckets(words.values),
            ranks + 1,
        )
        units = np.insert(units.astype(dtype), words.bounds[1:], gru.END_TOKEN)
        offsets = sizes_to_offsets(words.counts + 1)
        rare_counts = segment_sums(is_rare, words.bounds, np.int64)
        yield pa.record_batch(
            {
                **{
                    name: batch[name]
                    for name in ("row_id", "doc_id", "held_out", "draw")
                },
                "units": to_binary_array(units, offsets),
                "n_tokens": words.counts + 1,
                "n_known": words.counts - rare_counts + (vocabulary.documents > 0),
                "log_counts": segment_sums(log_counts[ranks], words.bounds, float)
                + np.log10(vocabulary.documents + 1),
                "log_unit_totals": segment_sums(log_totals[units], offsets, float),
                "rare_words": pa.ListArray.from_arrays(
                    sizes_to_offsets(rare_counts), words.values.filter(is_rare)
                ),
            }
        )


def _apply_per_shard(
    rows: DataFrame, shards: int, func: Callable[[pa.Table], pa.Table]
) -> DataFrame:
    """Apply ``func`` to each shard in its own task, producing one model replica per shard."""
    partitioned = rows.withColumn("shard", F.col("shard").cast("int")).repartitionById(
        shards, "shard"
    )
    return partitioned.groupBy("shard").applyInArrow(
        lambda shard: func(shard), REPLICA_SCHEMA
    )


def _unpack_units(
    packed: pa.Array, weights: gru.Weights
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated unit ids of a batch of documents and the document offsets."""
    (data, offsets), dtype = flatten_bytes(packed), gru.unit_dtype(
        len(weights["embedding"])
    )
    return data.view(dtype), offsets // dtype.itemsize


def _train_shard(
    weights: gru.Weights, window: int, rate: float, shard: pa.Table
) -> pa.Table:
    units, _ = _unpack_units(shard.sort_by("draw")["units"].combine_chunks(), weights)
    trained_weights = gru.flatten(gru.train(weights, units, window, rate))
    return pa.table(
        {
            "shard": shard["shard"][:1],
            "tokens": [len(units)],
            "weights": [trained_weights.tobytes()],
        }
    )


def _tree_average_replicas(copies: DataFrame, count: int) -> np.ndarray | None:
    """Return the token-weighted average of the replicas.

    Tree aggregation ensures that each task merges only a few replicas and only one is collected to the driver.
    """
    while count > 1:
        count = math.ceil(count / COPIES_PER_AVERAGE)
        copies = _apply_per_shard(
            copies.withColumn("shard", F.col("shard") % count), count, _merge_replicas
        )
    table = copies.toArrow()
    return (
        np.frombuffer(_merge_replicas(table)["weights"][0].as_py(), np.float32)
        if len(table)
        else None
    )


def _merge_replicas(copies: pa.Table) -> pa.Table:
    copies = copies.sort_by("weights")
    weights = (
        flatten_bytes(copies["weights"].combine_chunks())[0]
        .view(np.float32)
        .reshape(len(copies), -1)
    )
    tokens = copies["tokens"].to_numpy()
    mean = np.average(weights, axis=0, weights=tokens).astype(np.float32)
    return pa.table(
        {
            "shard": copies["shard"][:1],
            "tokens": [tokens.sum()],
            "weights": [mean.tobytes()],
        }
    )


def _score_units(
    weights: Broadcast, window: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        log_probs = gru.log_likelihoods(
            weights.value, *_unpack_units(batch["units"], weights.value), window
        )
        yield batch.drop_columns("units").append_column(
            "log_units", pa.array(log_probs / math.log(10))
        )
