"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002), clustered by Hamming distance."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from namebridge.llm.batches import (
    Words,
    sizes_to_offsets,
    concat_ranges,
    split_batches,
    segment_sums,
)
from namebridge.llm.columns import DOC_KEY_COLUMNS, doc_key_columns
from namebridge.llm.staging import stage
from namebridge.llm.vantage import SHARD_SIZE, build_hamming_edges
from namebridge.operators.graph import connected_components
from namebridge.plans.joins import salted_join

HASH_SEED = 42


@dataclass(frozen=True)
class SimHash:
    """Clusters documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    A fingerprint bit is set if it is set in more than half of the XXH64 hashes of the text's shingles, including
    duplicates. Only ASCII letters are lowercased. A text with fewer than ``shingle_words`` words forms a single
    shingle. Null or blank text has fingerprint 0, which is clustered like any other. ``shard_size`` affects performance
    only, not the result.
    """

    shingle_words: int = 4
    max_distance: int = 4
    shard_size: int = SHARD_SIZE

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``fingerprint`` as a signed long, and ``component_id`` for each input row.

        ``component_id`` is the smallest ID in the cluster, or null if all its IDs are null. Rows are not linked just
        because they share an ID.
        """
        doc_fingerprints, clusters = self._classes(docs)
        component_ids = stage(
            clusters.groupBy("root").agg(F.min("doc_id").alias("component_id"))
        )
        labels = salted_join(
            clusters.select("fingerprint", "root"), component_ids, "root"
        )
        labelled = salted_join(
            doc_fingerprints.select("doc_id", "fingerprint"), labels, "fingerprint"
        )
        return labelled.select("doc_id", "fingerprint", "component_id")

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep exactly one row per cluster, with all its columns: the one with the smallest ID (nulls last).

        Ties between rows with the same ID and text are broken by the lowest hash of the other columns.
        """
        _, clusters = self._classes(docs)
        canonical_keys = (
            clusters.groupBy("root")
            .agg(F.min("first").alias("first"))
            .select("first.*")
        )
        dedup_window = Window.partitionBy(*DOC_KEY_COLUMNS).orderBy("tie")
        return (
            docs.select(F.struct("*").alias("row"), *doc_key_columns())
            .withColumn(
                "tie", F.xxhash64(F.col("row").dropFields("text").cast("string"))
            )
            .withColumn("repeat", F.row_number().over(dedup_window))
            .where("repeat = 1")
            .join(canonical_keys, DOC_KEY_COLUMNS)
            .select("row.*")
        )

    def _classes(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return per-row fingerprints, and distinct fingerprints with their ``first`` document key and cluster ``root``."""
        texts = docs.select(F.col("doc_id").cast("bigint"), *doc_key_columns(), "text")
        schema = "doc_id bigint, place bigint, variant bigint, fingerprint bigint"
        doc_fingerprints = stage(
            texts.mapInArrow(partial(_with_fingerprints, self.shingle_words), schema)
        )
        first_doc_aggs = F.min("doc_id").alias("doc_id"), F.min(
            F.struct(*DOC_KEY_COLUMNS)
        ).alias("first")
        unique_fingerprints = stage(
            doc_fingerprints.groupBy("fingerprint").agg(*first_doc_aggs)
        )
        roots = connected_components(
            build_hamming_edges(unique_fingerprints, self.max_distance, self.shard_size)
        )
        clusters = unique_fingerprints.join(
            roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        return doc_fingerprints, stage(
            clusters.withColumn("root", F.coalesce("root", "fingerprint"))
        )


def _with_fingerprints(
    shingle_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        simhashes = fingerprints(batch["text"], shingle_words).view(np.int64)
        yield batch.drop_columns("text").append_column(
            "fingerprint", pa.array(simhashes)
        )


def fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Return the unsigned 64-bit SimHash fingerprint of each text."""
    words = Words.of(pc.ascii_lower(texts))
    buffer, word_offsets = words.spaced()
    shingle_sizes = np.minimum(words.counts, shingle_words)
    n_shingles = np.where(shingle_sizes > 0, words.counts - shingle_sizes + 1, 0)
    starts = concat_ranges(words.bounds[:-1], n_shingles)
    spans = zip(
        memoryview(word_offsets[starts]),
        memoryview(word_offsets[starts + np.repeat(shingle_sizes, n_shingles)] - 1),
    )
    hashes = np.fromiter(
        (xxh64_intdigest(buffer[start:end], HASH_SEED) for start, end in spans),
        "<u8",
        len(starts),
    )
    hash_bytes = np.ascontiguousarray(hashes.view(np.uint8).reshape(-1, 8).T)
    shingle_offsets = sizes_to_offsets(n_shingles)
    simhashes = np.zeros(len(texts), np.uint64)
    for bit in range(64):
        bit_counts = segment_sums(
            hash_bytes[bit // 8] & (1 << bit % 8) != 0, shingle_offsets, np.int32
        )
        simhashes[bit_counts > n_shingles // 2] |= np.uint64(1 << bit)
    return simhashes
