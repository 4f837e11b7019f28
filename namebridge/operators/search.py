"""Exact similarity join: each task scans the index shards for blocks of names and emits only the top matches.

Distinct names are partitioned across tasks. A task holds one block of names with their current top-k companies, and
loads one shard at a time. Results from earlier shards raise the similarity threshold for the next, so progressively
more postings are pruned. The index is never shuffled: it is broadcast if its measured size is small enough, and
otherwise each task reads it directly from its files. Setting up a search triggers no Spark job on the names.

To rank a given company among a name's top matches, the same scan uses that company's similarity as the initial
threshold, since lower-scoring candidates cannot affect its rank.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from namebridge.functions.sparse import MARGIN, Hits, Pieces, SignatureFactory, Vectors
from namebridge.operators.shards import (
    Shard,
    prepare_signatures,
    vectorize,
    vectorize_words,
)
from namebridge.operators.tfidf import GramSettings
from namebridge.plans.joins import Measured
from namebridge.plans.pages import BatchSource
from namebridge.plans.parallel import estimate_task_count

# Larger blocks mean fewer scans of the index.
BLOCK_NAMES = 50_000
# Approximate compressed size of one block of names.
BLOCK_BYTES = 1 << 20
# Ranking a given company retains few hits per name, so this many blocks can share one index scan.
RANKING_BLOCKS_PER_PASS = 3
# Merge buffered hits into the top k once they exceed this fraction of its size. Thresholds only update on a merge.
MERGE_THRESHOLD = 0.1
HITS_PER_BATCH = 20_000
HIT_SCHEMA = "candidate_company_id bigint, candidate_rank int, tfidf_similarity double"
RANK_SCHEMA = "candidates int, company_rank bigint, company_similarity double"


@dataclass(frozen=True)
class SearchContext:
    """Gives tasks access to the vocabulary and shards of an index."""

    vocabulary: BatchSource
    shards: BatchSource
    grams: GramSettings

    def nearest(
        self, names: DataFrame, key: str, k: int | None, floor: float, named: bool
    ) -> DataFrame:
        """Return the ``key`` of each row in ``names`` with the companies most similar to its ``name_clean``."""
        schema = (
            f"{key} {dict(names.dtypes)[key]}, {HIT_SCHEMA}"
            + ", g_name_clean string" * named
        )
        hits_df = (
            names.repartition(_get_num_tasks(names))
            .select(key, self.grams.by_word("name_clean").alias("grams"))
            .mapInArrow(
                partial(
                    _search_task, self.vocabulary, self.shards, key, k, floor, named
                ),
                schema,
            )
        )
        rank_window = Window.partitionBy(key).orderBy(
            F.desc("tfidf_similarity"), "candidate_company_id"
        )
        return (
            hits_df
            if k
            else hits_df.withColumn("candidate_rank", F.row_number().over(rank_window))
        )

    def standings(self, pairs: Measured, key: str, k: int) -> DataFrame:
        """Return the ``key`` of each pair with its company's rank among the top ``k`` matches for its name."""
        pairs_df = pairs.frame
        num_cores = pairs.frame.sparkSession.sparkContext.defaultParallelism
        schema = f"{key} {dict(pairs_df.dtypes)[key]}, {RANK_SCHEMA}"
        gram_cols = self.grams.by_word("name_clean").alias("grams"), self.grams.of(
            "g_name_clean"
        ).alias("company_grams")
        return (
            pairs_df.repartition(
                num_cores
                * (
                    1
                    + pairs.rows // (num_cores * RANKING_BLOCKS_PER_PASS * BLOCK_NAMES)
                )
            )
            .select(key, F.col("company_id").cast("bigint"), *gram_cols)
            .mapInArrow(
                partial(_rank_partition, self.vocabulary, self.shards, key, k), schema
            )
        )


def _get_num_tasks(names: DataFrame) -> int:
    """Return a task count giving about one block per task, rounded down to a multiple of the core count.

    Every task scans all shards, regardless of how few names it has.
    """
    num_tasks = estimate_task_count(names, BLOCK_BYTES)
    return num_tasks - num_tasks % names.sparkSession.sparkContext.defaultParallelism


def _search_task(
    vocabulary: BatchSource,
    shards: BatchSource,
    key: str,
    k: int | None,
    floor: float,
    named: bool,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block in _iter_blocks(batches):
        name_vectors, grams, pieces = vectorize_words(block["grams"], vocabulary)
        signatures = prepare_signatures(name_vectors, len(block), grams, vocabulary)
        for hits, company_names in _search_shards(
            name_vectors,
            grams,
            shards,
            np.full(len(block), floor),
            k,
            pieces,
            signatures,
        ):
            columns = {
                key: block[key].take(hits.names),
                "candidate_company_id": hits.companies,
                "candidate_rank": (
                    hits.ranks().astype(np.int32)
                    if k
                    else pa.nulls(len(hits.names), pa.int32())
                ),
                "tfidf_similarity": hits.similarities,
            }
            yield from pa.table(
                columns | ({"g_name_clean": company_names} if named else {})
            ).to_batches(HITS_PER_BATCH)


def _rank_partition(
    vocabulary: BatchSource,
    shards: BatchSource,
    key: str,
    k: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    accumulators = map(
        partial(_RankAccumulator, vocabulary, key, k), _iter_blocks(batches)
    )
    while active_accumulators := list(islice(accumulators, RANKING_BLOCKS_PER_PASS)):
        for shard in _iter_shards(shards):
            for accumulator in active_accumulators:
                accumulator.meet(shard)
            del shard
        while active_accumulators:
            yield from active_accumulators.pop().table().to_batches(HITS_PER_BATCH)


class _RankAccumulator:
    """Accumulates the top candidates across shards for a block of names, each with an optional target company.

    Attributes:
        aims: Unrounded similarity between each name and its target company. Ranks use only the rounded hits.
        full: Whether each name is known to have ``k`` candidates. Until then it is searched without a threshold.
    """

    def __init__(self, vocabulary: BatchSource, key: str, k: int, block: pa.Table):
        # Copy the columns, since they share memory with the batch's n-grams.
        self.pairs = block.select([key, "company_id"]).take(np.arange(len(block)))
        self.names, self.grams, self.pieces = vectorize_words(
            block["grams"], vocabulary
        )
        self.signatures = prepare_signatures(
            self.names, len(block), self.grams, vocabulary
        )
        company_vectors, company_grams = vectorize(block["company_grams"], vocabulary)
        self.aims = self.names.dot(
            company_vectors.recoded(_encode_grams(company_grams, self.grams)),
            len(block),
        )
        self.k = k
        self.best = Hits.joined()
        self.full = np.zeros(len(block), bool)

    def meet(self, shard: Shard) -> None:
        codes = _encode_grams(self.grams, shard.grams)
        kth_similarity = self.best.raised(np.zeros(len(self.aims)), self.k)
        self.full |= kth_similarity > 0
        (pending_rows,) = (~self.full).nonzero()
        self.full[
            pending_rows[
                shard.postings.surely_meet(
                    self.names.of_rows(pending_rows), codes, self.k
                )
            ]
        ] = True

        outside_top_k = (self.aims == 0) | (kth_similarity > self.aims + MARGIN)
        thresholds = np.select(
            [~self.full, outside_top_k], [0, np.inf], self.aims - MARGIN
        )
        hit_chunks = shard.postings.search(
            self.names, thresholds, self.k, self.pieces, codes, self.signatures
        )
        shard_hits, _ = shard.identified(Hits.joined(*hit_chunks))
        merged_hits = Hits.joined(self.best, shard_hits)
        self.best = merged_hits.take(merged_hits.best(self.k))

    def table(self) -> pa.Table:
        top_hits = self.best
        num_names = len(self.aims)
        target_ids = self.pairs["company_id"]
        is_target = (
            pc.equal(target_ids.take(top_hits.names), top_hits.companies)
            .fill_null(False)
            .to_numpy()
        )
        ranks = np.zeros(num_names, np.int64)
        similarities = np.zeros(num_names)
        ranks[top_hits.names[is_target]], similarities[top_hits.names[is_target]] = (
            top_hits.ranks()[is_target],
            top_hits.similarities[is_target],
        )
        columns = {
            self.pairs.column_names[0]: self.pairs[0],
            "candidates": np.where(
                self.full, self.k, np.bincount(top_hits.names, minlength=num_names)
            ).astype(np.int32),
            "company_rank": pa.array(ranks, mask=ranks == 0),
            "company_similarity": pa.array(similarities, mask=ranks == 0),
        }
        return pa.table(columns)


def _iter_shards(shards: BatchSource) -> Iterator[Shard]:
    return map(
        Shard.of_row, chain.from_iterable(map(pa.RecordBatch.to_struct_array, shards()))
    )


def _encode_grams(grams: pa.Array, dictionary: pa.Array) -> np.ndarray:
    """Return the index of each n-gram in ``dictionary``, or -1 if it is missing."""
    return pc.index_in(grams, dictionary).fill_null(-1).to_numpy()


def _iter_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= BLOCK_NAMES:
            yield pa.Table.from_batches(buffer).combine_chunks()
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer).combine_chunks()


def _search_shards(
    names: Vectors,
    grams: pa.Array,
    shards: BatchSource,
    thresholds: np.ndarray,
    k: int | None,
    pieces: Pieces | None = None,
    signatures: SignatureFactory | None = None,
) -> Iterator[tuple[Hits, pa.Array]]:
    """Yield each name's top ``k`` company ids across all shards in rank order, with the cleaned company names.

    If ``k`` is None the number of pairs is unbounded, so they are streamed out instead of buffered.
    """
    buffer = [(Hits.joined(), pa.array([], pa.string()))]
    for shard in _iter_shards(shards):
        hit_chunks = shard.postings.search(
            names, thresholds, k, pieces, _encode_grams(grams, shard.grams), signatures
        )
        if k is None:
            yield from map(shard.identified, hit_chunks)
        else:
            buffer.append(shard.identified(Hits.joined(*hit_chunks)))
        # Release this shard before the next one is loaded.
        del shard
        merged_count, *pending_counts = (len(hits.names) for hits, _ in buffer)
        if sum(pending_counts) > MERGE_THRESHOLD * merged_count:
            buffer = [_merge_top_k(buffer, k)]
            thresholds = buffer[0][0].raised(thresholds, k)
    yield _merge_top_k(buffer, k) if len(buffer) > 1 else buffer[0]


def _merge_top_k(
    partial_results: list[tuple[Hits, pa.Array]], k: int
) -> tuple[Hits, pa.Array]:
    """Merge partial hits and their company names, keeping the top ``k`` per name."""
    hits, company_names = zip(*partial_results)
    hits = Hits.joined(*hits)
    top_indices = hits.best(k)
    return hits.take(top_indices), pa.concat_arrays(company_names).take(top_indices)
