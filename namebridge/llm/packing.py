"""Pack documents into training sequences, shortest pack first (Krell et al., "Efficient Sequence Packing", 2021).

The plan is computed from the length histogram, so its size depends only on the sequence length, not on the corpus.
Pieces are then joined to their slot in the plan by rank. The padding budget limits the number of sequences. Once that
limit is reached, a piece that fits in no sequence is split to fill the shortest one, and the remainder is added back
to the histogram.
"""

import heapq
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from namebridge.llm.batches import to_binary_array, concat_ranges, split_batches
from namebridge.llm.encoding import TEXT_BATCH_BYTES, Encoder
from namebridge.llm.staging import broadcast, stage
from namebridge.plans.ordering import running_total
from namebridge.sources.tables import create_small_dataframe

# The (length, repeat count) pairs that make up a sequence, longest first.
PackingPattern = tuple[tuple[int, int], ...]

# Maximum placement rows per task for a shuffle hash join, which avoids sorting the token ids.
MAX_HASH_JOIN_ROWS = 1_000_000

PIECE_SCHEMA = "doc_id bigint, row_id bigint, doc_tokens bigint, start bigint, length bigint, ids binary"
PART_SCHEMA = "length bigint, first_rank bigint, end_rank bigint, skipped bigint, taken bigint, new_rank bigint"
SLOT_SCHEMA = "length bigint, first_rank bigint, end_rank bigint, times bigint, first_sequence bigint, first_offset bigint"


class PackingPlan(NamedTuple):
    """The number of sequences per pattern and, for each piece length, the number of splits per prefix length."""

    patterns: Counter[PackingPattern]
    cuts: dict[int, Counter[int]]


def pack_documents(
    docs: DataFrame,
    encoder: Encoder,
    end_id: int,
    max_length: int = 4096,
    max_padding: float = 0.01,
) -> DataFrame:
    """Tokenize each row, append ``end_id``, and assign every token to exactly one sequence.

    Each output piece holds ``length`` of the ``doc_tokens`` tokens of ``doc_id``, beginning at ``start``, and is placed
    at ``offset`` in ``sequence_id``; its ``ids`` are packed as ``encoder.dtype``. A null text yields only ``end_id``,
    and a long text spans as many sequences as needed. Rows with null or duplicate ids are all packed, distinguished by
    ``row_id``. Other columns are ignored, and empty input gives empty output.

    Excluding the last sequence, padding is at most the fraction ``max_padding`` of all positions. A document that fits
    in one sequence is split only to meet that limit (never with ``max_padding=1``), and each split fills a sequence.
    """
    if not 0 <= max_padding <= 1:
        raise ValueError("max_padding must lie between 0 and 1.")
    spark = docs.sparkSession
    rows = docs.select(
        F.col("doc_id").cast("bigint"),
        F.monotonically_increasing_id().alias("row_id"),
        "text",
    )
    pieces = stage(
        rows.mapInArrow(
            partial(_cut, broadcast(spark, encoder), end_id, max_length), PIECE_SCHEMA
        )
    )
    histogram = dict(pieces.groupBy("length").count().collect())
    plan = shortest_pack_first(histogram, max_length, max_padding)

    lengths = pieces.select(
        "length", "doc_id", "start", "row_id", F.lit(1).alias("one")
    )
    ranked_df = running_total(
        lengths, "one", F.desc("length"), "doc_id", "start", "row_id"
    )
    parts = _join_by_rank(
        ranked_df.withColumn("rank", F.col("running_total") - 1),
        _plan_parts(histogram, plan.cuts),
        PART_SCHEMA,
    )
    parts = parts.selectExpr(
        "row_id", "start", "skipped", "taken AS length", "new_rank + turn AS rank"
    )
    placements = stage(
        _join_by_rank(parts, _plan_slots(plan.patterns), SLOT_SCHEMA).selectExpr(
            "row_id",
            "start",
            "skipped",
            "length",
            "first_sequence + turn DIV times AS sequence_id",
            "first_offset + turn % times * length AS offset",
        )
    )
    num_placements = sum(histogram.values()) + sum(
        prefix_counts.total() for prefix_counts in plan.cuts.values()
    )
    if num_placements <= MAX_HASH_JOIN_ROWS * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    ):
        placements = placements.hint("shuffle_hash")
    joined_df = pieces.drop("length").join(placements, ["row_id", "start"])
    token_bytes = encoder.dtype.itemsize
    return joined_df.selectExpr(
        "doc_id",
        "row_id",
        "doc_tokens",
        "start + skipped AS start",
        "length",
        "sequence_id",
        "offset",
        f"substring(ids, int(skipped * {token_bytes} + 1), int(length * {token_bytes})) AS ids",
    )


def build_sequences(
    pieces: DataFrame, encoder: Encoder, pad_id: int, max_length: int = 4096
) -> DataFrame:
    """Concatenate pieces into one row per ``sequence_id``, with its ``length``, padded ``ids`` and piece ``offsets``.

    A sequence whose length is a power of two is already suitable for training and is not padded.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    grouped_df = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_pieces.alias("pieces")
    )
    concatenated = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded = F.rpad(
        concatenated,
        max_length * encoder.dtype.itemsize,
        F.lit(np.array(pad_id, encoder.dtype).tobytes()),
    )
    ids = F.when(F.bit_count("length") == 1, concatenated).otherwise(padded)
    return grouped_df.select(
        "sequence_id",
        "length",
        ids.alias("ids"),
        F.col("pieces.offset").alias("offsets"),
    )


def shortest_pack_first(
    histogram: Mapping[int, int], max_length: int, max_padding: float = 1
) -> PackingPlan:
    """Compute a packing plan from a histogram of piece lengths.

    Lengths are placed longest first, each into the sequences with the most free space. Sequences that share a pattern
    are updated together, and each length adds at most three patterns, so there are at most ``3 * max_length`` patterns.
    """
    total_tokens = sum(length * count for length, count in histogram.items())
    sequence_budget = (
        int(total_tokens // (max_length * (1 - max_padding)))
        if max_padding < 1
        else total_tokens
    )
    pending = Counter(histogram)
    cuts = defaultdict(Counter)
    packs: list[tuple[int, PackingPattern, int]] = []
    for length in range(max(histogram, default=0), 0, -1):
        while remaining := pending[length]:
            free_space = max_length - packs[0][0] if packs else 0
            if free_space < length and (sequence_budget > 0 or not free_space):
                # A new sequence is always the shortest, so it takes as many pieces of this length as fit.
                repeats = min(max_length // length, remaining)
                count = min(remaining // repeats, max(sequence_budget, 1))
                heapq.heappush(packs, (repeats * length, ((length, repeats),), count))
                pending[length] -= repeats * count
                sequence_budget -= count
                continue
            used_tokens, pattern, count = heapq.heappop(packs)
            placed_length = min(length, free_space)
            num_placed = min(count, remaining)
            heapq.heappush(
                packs,
                (
                    used_tokens + placed_length,
                    _extend_pattern(pattern, placed_length),
                    num_placed,
                ),
            )
            if num_placed < count:
                heapq.heappush(packs, (used_tokens, pattern, count - num_placed))
            pending[length] -= num_placed
            if placed_length < length:
                cuts[length][placed_length] += num_placed
                pending[length - placed_length] += num_placed
    patterns = Counter()
    for _, pattern, count in packs:
        patterns[pattern] += count
    return PackingPlan(patterns, dict(cuts))


def _extend_pattern(pattern: PackingPattern, length: int) -> PackingPattern:
    shortest, repeats = pattern[-1]
    return (
        (*pattern[:-1], (length, repeats + 1))
        if shortest == length
        else (*pattern, (length, 1))
    )


def _count_pattern_tokens(pattern: PackingPattern) -> int:
    return sum(length * repeats for length, repeats in pattern)


def _plan_parts(
    histogram: Mapping[int, int], cuts: Mapping[int, Counter[int]]
) -> Iterator[dict]:
    """Yield the parts that each rank range of pieces is split into, re-ranked by descending length."""
    pending, parts, rank = defaultdict(list), [], 0
    for length in range(max(histogram, default=0), 0, -1):
        rank_ranges = pending.pop(length, [])
        if count := histogram.get(length):
            # Splits consume the list from the end, so inserting at the front keeps whole pieces intact where possible.
            rank_ranges.insert(
                0,
                {
                    "length": length,
                    "first_rank": rank,
                    "end_rank": rank + count,
                    "skipped": 0,
                },
            )
            rank += count
        for prefix_length, remaining in cuts.get(length, {}).items():
            while remaining:
                rank_range = rank_ranges.pop()
                if rank_range["first_rank"] + remaining < rank_range["end_rank"]:
                    rank_ranges.append(
                        rank_range
                        | {"first_rank": rank_range["first_rank"] + remaining}
                    )
                    rank_range["end_rank"] = rank_range["first_rank"] + remaining
                parts.append(rank_range | {"taken": prefix_length})
                pending[length - prefix_length].append(
                    rank_range | {"skipped": rank_range["skipped"] + prefix_length}
                )
                remaining -= rank_range["end_rank"] - rank_range["first_rank"]
        parts += [rank_range | {"taken": length} for rank_range in rank_ranges]
    rank = 0
    for part in sorted(parts, key=lambda part: -part["taken"]):
        yield part | {"new_rank": rank}
        rank += part["end_rank"] - part["first_rank"]


def _plan_slots(patterns: Counter[PackingPattern]) -> Iterator[dict]:
    """Assign sequence ids, fullest first, and map each length in each pattern to a range of part ranks."""
    slots, sequence_id, rank = [], 0, 0
    for _, pattern in sorted(
        ((_count_pattern_tokens(pattern), pattern) for pattern in patterns),
        reverse=True,
    ):
        offset = 0
        for length, repeats in pattern:
            slot = {
                "length": length,
                "times": repeats,
                "first_sequence": sequence_id,
                "first_offset": offset,
            }
            slots.append((slot, patterns[pattern]))
            offset += length * repeats
        sequence_id += patterns[pattern]
    for slot, count in sorted(slots, key=lambda entry: -entry[0]["length"]):
        yield slot | {"first_rank": rank, "end_rank": rank + count * slot["times"]}
        rank += count * slot["times"]


def _join_by_rank(df: DataFrame, entries: Iterable[dict], schema: str) -> DataFrame:
    """Join rows to plan entries on ``length`` and ``rank`` range; ``turn`` is the row's index within its entry."""
    joined_df = df.join(
        F.broadcast(create_small_dataframe(df.sparkSession, list(entries), schema)),
        "length",
    )
    return joined_df.where("rank >= first_rank AND rank < end_rank").withColumn(
        "turn", F.expr("rank - first_rank")
    )


def _cut(
    encoder: Broadcast, end_id: int, max_length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator:
    for batch in split_batches(batches, TEXT_BATCH_BYTES):
        ids, doc_offsets = encoder.value.ids(batch["text"], end_id)
        doc_tokens = np.diff(doc_offsets)
        piece_counts = -(-doc_tokens // max_length)
        row_indices = np.repeat(np.arange(len(batch)), piece_counts)
        starts = concat_ranges(np.zeros_like(piece_counts), piece_counts) * max_length
        piece_offsets = np.append(doc_offsets[row_indices] + starts, len(ids))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "row_id": batch["row_id"].take(row_indices),
                "doc_tokens": doc_tokens[row_indices],
                "start": starts,
                "length": np.diff(piece_offsets),
                "ids": to_binary_array(ids, piece_offsets),
            }
        )
