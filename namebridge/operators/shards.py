"""Index layout for search and storage: shards of companies, each stored as one row of flat arrays.

Each shard is self-contained. Its n-grams are sorted by ascending frequency, and an n-gram's position in that list is
its code in the shard's postings. The codes are persisted with the postings, so loading needs no encoding or sorting.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from namebridge.functions.sparse import (
    POSTING_DTYPES,
    Hits,
    Pieces,
    Postings,
    SignatureFactory,
    Vectors,
)
from namebridge.operators.tfidf import GramSettings
from namebridge.plans.joins import Measured
from namebridge.plans.pages import BatchSource

# Upper bound on the average postings per shard: roughly 75,000 companies, or 100 MB.
SHARD_POSTINGS = 5_000_000
POSTING_BYTES = 24
# When assigning shards, names of this many bytes or more share a single length bucket.
MAX_BAND_LENGTH = 128
# Each name counts as at least this fraction of the average load, which caps the companies in a shard of short names.
MIN_SHARD_LOAD = 0.75
# Maximum number of shared words (and, separately, suffixes) per block of names, and the minimum frequency to qualify.
# Each one costs 2 bytes per company.
SHARED_PIECES, SHARED_FROM = 192, 4
# Fixed-point scale: sums of postings are accurate to 1 / PIECE_SCALE of a tf * idf unit per term.
PIECE_SCALE = 128

SHARD_SCHEMA = ", ".join(
    [
        "company_ids array<bigint>",
        "names array<string>",
        "grams array<string>",
        *map("{} binary".format, POSTING_DTYPES),
    ]
)


@dataclass(frozen=True)
class Shard:
    """Companies sorted by id, with their cleaned names and postings."""

    company_ids: np.ndarray
    names: pa.Array
    grams: pa.Array
    postings: Postings

    @classmethod
    def of_row(cls, row: pa.StructScalar) -> "Shard":
        """Create a shard as a zero-copy view of a stored row."""
        arrays = {
            name: np.frombuffer(row[name].as_buffer(), dtype)
            for name, dtype in POSTING_DTYPES.items()
        }
        return cls(
            row["company_ids"].values.to_numpy(),
            row["names"].values,
            row["grams"].values,
            Postings(**arrays),
        )

    def identified(self, hits: Hits) -> tuple[Hits, pa.Array]:
        """Map shard-local company indices to company ids, and also return the cleaned company names."""
        return hits._replace(
            companies=self.company_ids[hits.companies]
        ), self.names.take(hits.companies)


def build_shards(
    companies: Measured, vocabulary: BatchSource, grams: GramSettings
) -> DataFrame:
    """Partition companies into shards by name length, shortest first.

    Most of a name's weaker candidates are short, so searching those first raises the similarity thresholds early. Only
    the names are shuffled; their far more numerous n-grams are generated in the task that serializes the shard.
    """
    num_shards = _get_num_shards(companies, grams)
    return (
        companies.frame.repartitionById(
            num_shards,
            (
                _assign_shard_by_length(companies, num_shards)
                if num_shards > 1
                else F.lit(0)
            ),
        )
        .select(F.col("company_id").cast("bigint"), "name_clean")
        .sortWithinPartitions("company_id")
        .withColumn("grams", grams.of("name_clean"))
        .mapInArrow(partial(_serialize_shard, vocabulary), SHARD_SCHEMA)
    )


def estimate_max_index_bytes(
    companies: Measured, vocabulary: Measured, grams: GramSettings
) -> int:
    """Return an upper bound on the total size of an index's shards and vocabulary, from measured table sizes."""
    gram_list_bytes = (
        1 + _get_num_shards(companies, grams)
    ) * estimate_max_table_bytes(vocabulary)
    return (
        POSTING_BYTES * _estimate_max_postings(companies, grams)
        + estimate_max_table_bytes(companies)
        + gram_list_bytes
    )


def estimate_max_table_bytes(table: Measured) -> int:
    """Return an upper bound on the Arrow size of a table with one string column and up to two numeric columns."""
    return table.text_bytes + 20 * table.rows


def vectorize(
    gram_lists: pa.ChunkedArray, vocabulary: BatchSource
) -> tuple[Vectors, pa.Array]:
    """Convert n-gram lists to unit vectors over the vocabulary, and also return the n-gram dictionary."""
    encoded = pc.list_flatten(gram_lists).combine_chunks().dictionary_encode()
    occurrences = _weighted(
        _get_parent_indices(gram_lists),
        encoded.indices.to_numpy(),
        _lookup_idf(encoded.dictionary, vocabulary),
    )
    return occurrences.unit(), encoded.dictionary


def vectorize_words(
    word_lists: pa.ChunkedArray, vocabulary: BatchSource
) -> tuple[Vectors, pa.Array, Pieces]:
    """Like ``vectorize``, but for n-grams grouped by word; also factor out frequent words and suffixes."""
    gram_lists = pc.list_flatten(word_lists).combine_chunks()
    encoded = gram_lists.flatten().dictionary_encode()
    idf = _lookup_idf(encoded.dictionary, vocabulary)
    gram_codes = encoded.indices.to_numpy()
    word_indices = _get_parent_indices(gram_lists)
    in_suffix = _is_suffix_gram(
        word_indices, pc.utf8_length(encoded.dictionary).to_numpy()[gram_codes]
    )[(idf > 0)[gram_codes]]
    by_word = _weighted(word_indices, gram_codes, idf)
    name_indices = _get_parent_indices(word_lists)

    frequent_words, word_ids = _encode_frequent_lists(by_word, len(gram_lists), 0)
    is_residual = (word_ids < 0)[by_word.rows]
    suffixes, suffix_ids = _encode_frequent_lists(
        by_word.take(is_residual & in_suffix),
        len(gram_lists),
        len(np.bincount(frequent_words.rows)),
    )
    is_residual &= ~in_suffix | (suffix_ids < 0)[by_word.rows]

    piece_ids = np.maximum(word_ids, suffix_ids)
    pieces_by_name = [[] for _ in range(len(word_lists))]
    for name_index, piece_id in zip(
        name_indices[piece_ids >= 0].tolist(), piece_ids[piece_ids >= 0].tolist()
    ):
        pieces_by_name[name_index].append(piece_id)
    by_name = by_word._replace(rows=name_indices[by_word.rows])
    vectors = by_name.summed()
    residuals = by_name.take(is_residual).summed()
    shared = Vectors.joined(frequent_words, suffixes).summed()
    norms = np.maximum(
        vectors.lengths(len(pieces_by_name)),
        np.bincount(vectors.rows, minlength=len(pieces_by_name)) == 0,
    )
    for rows, _, weights in (vectors, residuals):
        weights /= norms[rows]
    pieces = Pieces(
        shared._replace(weights=PIECE_SCALE * shared.weights),
        pieces_by_name,
        PIECE_SCALE * norms,
        residuals,
    )
    return vectors, encoded.dictionary, pieces


def prepare_signatures(
    names: Vectors, count: int, grams: pa.Array, vocabulary: BatchSource
) -> SignatureFactory:
    """Return a lazy, cached signature factory for ``count`` names from ``vectorize`` or ``vectorize_words``."""
    return cache(lambda: names.signed(count, _lookup_idf(grams, vocabulary)))


def _is_suffix_gram(word_indices: np.ndarray, gram_lengths: np.ndarray) -> np.ndarray:
    """Flag n-grams within their word's last maximum-length n-gram. Input must be sorted by word, length and start."""
    (run_ends,) = (
        np.diff(word_indices, append=np.int32(-1))
        | np.diff(gram_lengths, append=np.int32(-1))
    ).nonzero()
    distance_to_end = run_ends.repeat(np.diff(run_ends, prepend=-1)) - np.arange(
        len(word_indices), dtype=np.int32
    )
    return distance_to_end <= gram_lengths.max(initial=0) - gram_lengths


def _encode_frequent_lists(
    vectors: Vectors, rows: int, start_id: int
) -> tuple[Vectors, np.ndarray]:
    """Assign ids to the most frequent n-gram lists in row-sorted vectors. Return the lists and each row's id or -1."""
    offsets = np.searchsorted(
        vectors.rows, np.arange(rows + 1, dtype=vectors.rows.dtype)
    )
    (non_empty_rows,) = np.diff(offsets).nonzero()
    buffers = [
        None,
        pa.py_buffer(vectors.grams.itemsize * offsets),
        pa.py_buffer(vectors.grams),
    ]
    list_codes = (
        pa.Array.from_buffers(pa.large_binary(), rows, buffers)
        .dictionary_encode()
        .indices.to_numpy()
    )
    _, first_indices, counts = np.unique(
        list_codes[non_empty_rows], return_index=True, return_counts=True
    )
    most_frequent = np.argsort(-counts, kind="stable")[
        : min(SHARED_PIECES, np.count_nonzero(counts >= SHARED_FROM))
    ]
    representative_rows = non_empty_rows[first_indices[most_frequent]]
    list_ids = np.full(rows, -1)
    list_ids[list_codes[representative_rows]] = start_id + np.arange(
        len(representative_rows)
    )
    frequent_lists = vectors.take(
        np.isin(np.arange(rows), representative_rows)[vectors.rows]
    )
    list_ids = list_ids[list_codes]
    return frequent_lists._replace(rows=list_ids[frequent_lists.rows]), list_ids


def _get_parent_indices(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Return the index of the parent list for each flattened element."""
    return np.arange(len(lists), dtype=np.int32).repeat(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def _lookup_idf(grams: pa.Array, vocabulary: BatchSource) -> np.ndarray:
    """Look up the IDF of distinct n-grams. Out-of-vocabulary n-grams get 0."""
    idf = np.zeros(len(grams))
    for batch in vocabulary():
        indices = pc.index_in(batch["gram"], grams)
        idf[indices.drop_null().to_numpy()] = (
            batch["idf"].filter(indices.is_valid()).to_numpy()
        )
    return idf


def _weighted(rows: np.ndarray, grams: np.ndarray, idf: np.ndarray) -> Vectors:
    """Return the occurrences of in-vocabulary n-grams, weighted by IDF."""
    in_vocabulary = (idf > 0)[grams]
    return Vectors(rows[in_vocabulary], grams := grams[in_vocabulary], idf[grams])


def _estimate_max_postings(companies: Measured, grams: GramSettings) -> int:
    """Return an upper bound on postings: a name of c characters has at most c + 1 distinct n-grams of each length."""
    return (1 + grams.max_length - grams.min_length) * (
        companies.text_bytes + companies.rows
    )


def _get_num_shards(companies: Measured, grams: GramSettings) -> int:
    return 1 + _estimate_max_postings(companies, grams) // SHARD_POSTINGS


def _assign_shard_by_length(companies: Measured, count: int) -> Column:
    """Return a load-balanced shard id. Names of equal length are spread over their shards by company id hash."""
    name_bytes = F.octet_length("name_clean") + 1
    bucket_loads = np.zeros(1 + MAX_BAND_LENGTH)
    bucket = F.least(name_bytes, F.lit(MAX_BAND_LENGTH))
    load = F.greatest(
        name_bytes,
        F.lit(int(MIN_SHARD_LOAD * (1 + companies.text_bytes / companies.rows))),
    )
    for bucket_id, total_load in (
        companies.frame.groupBy(bucket).agg(F.sum(load)).collect()
    ):
        bucket_loads[bucket_id] = total_load
    boundaries = F.lit((count * bucket_loads.cumsum() / bucket_loads.sum()).tolist())
    low = boundaries[bucket - 1]
    high = boundaries[bucket]
    hash_fraction = F.expr("pmod(xxhash64(company_id), 1000000) / 1e6")
    return F.least((low + hash_fraction * (high - low)).cast("int"), F.lit(count - 1))


def _serialize_shard(
    vocabulary: BatchSource, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Serialize companies sorted by id into one shard row, holding raw n-gram strings for only one batch at a time."""
    company_batches, rows, grams = [], [], []
    for batch in batches:
        rows.append(
            sum(map(len, company_batches)) + _get_parent_indices(batch["grams"])
        )
        grams.append(batch["grams"].flatten().dictionary_encode())
        # Copy the columns, since they share memory with the batch's n-grams.
        company_batches.append(batch.drop_columns("grams").take(np.arange(len(batch))))
    if not company_batches:
        return
    vectors, dictionary = _vectorize_by_rarity(rows, grams, vocabulary)
    postings = Postings.of(vectors)

    company_ids, names = (
        column.combine_chunks()
        for column in pa.Table.from_batches(company_batches).columns
    )
    list_values = {"company_ids": company_ids, "names": names, "grams": dictionary}
    columns = {
        name: pa.ListArray.from_arrays([0, len(values)], values)
        for name, values in list_values.items()
    }
    pa.default_memory_pool().release_unused()
    yield pa.record_batch(
        columns | {name: _as_binary(getattr(postings, name)) for name in POSTING_DTYPES}
    )


def _vectorize_by_rarity(
    rows: list[np.ndarray], grams: list[pa.DictionaryArray], vocabulary: BatchSource
) -> tuple[Vectors, pa.Array]:
    """Return unit vectors and the in-vocabulary n-grams by ascending frequency. Empties ``rows`` and ``grams``."""
    dictionary = pa.chunked_array([encoded.dictionary for encoded in grams]).unique()
    idf = _lookup_idf(dictionary, vocabulary)
    chunks = []
    while grams:
        encoded = grams.pop(0)
        gram_indices = pc.index_in(encoded.dictionary, dictionary).to_numpy()[
            encoded.indices.to_numpy()
        ]
        chunks.append(_weighted(rows.pop(0), gram_indices, idf).unit())
    counts = sum(
        np.bincount(chunk.grams, minlength=len(dictionary)) for chunk in chunks
    )
    order = np.argsort(counts, kind="stable")[np.count_nonzero(counts == 0) :]
    codes = np.full(len(counts), -1, np.int32)
    codes[order] = np.arange(len(order))
    return Vectors.joined(
        *(chunks.pop(0).recoded(codes) for _ in range(len(chunks)))
    ), dictionary.take(order)


def _as_binary(array: np.ndarray) -> pa.Array:
    """Return a zero-copy view of an array as a single binary value."""
    return pa.Array.from_buffers(
        pa.binary(),
        1,
        [None, pa.py_buffer(np.int32([0, array.nbytes])), pa.py_buffer(array)],
    )
