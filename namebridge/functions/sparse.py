"""Exact top-k dot product search over sparse unit vectors, for the names and the index shard in one Spark task.

Names, companies and n-grams all have 0-based ids here, with n-grams ordered from rare to common. The *suffix norm* of a
vector at an n-gram is its L2 norm from that n-gram on. From any shared n-gram on, a pair's score grows by at most the
product of its two suffix norms (Bayardo, Ma and Srikant, "Scaling Up All Pairs Similarity Search", 2007; Anastasiu and
Karypis, "L2AP", 2014). Posting lists are sorted by descending suffix norm, so this bound tells where a scan can stop:

1. A name without a similarity threshold gets one from the first few postings of its n-grams: its k-th best similarity
   among any subset of companies is a lower bound on that among all of them.
2. Postings are accumulated only while their bound reaches a fraction of the threshold. A pair's partial score then
   falls short of its exact score by less than that amount, the *residual bound*.
3. Only candidates that could still reach the threshold are scored exactly, highest partial score first, which raises
   the threshold for the others.

The longest posting lists belong to words such as "holding" and suffixes such as "berg", which many names contain too.
Such a shared piece contributes the same to a pair whichever name it occurs in, so its dot products are computed once,
and step 2 scans only the remaining n-grams.

Step 2 uses a dense accumulator with a slot for every company in the shard. With a high threshold it scans few postings,
and aggregates them by sorting instead. A name skips the shard if its overlap with the shard's whole vocabulary is too
small to reach the threshold.

For a large block of names, step 2 is mostly skipped. Postings are scanned only until every pair that can reach the
threshold has been seen once, and bit signatures select which of those candidates to score.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from namebridge.functions.signatures import (
    LEVEL_BITS,
    Bounds,
    SparseEntries,
    NameSignatures,
)

DECIMALS = 9
# Tolerance applied to every bound, so that rounding errors never prune a tie.
MARGIN = 1e-6
# Partial scores are accumulated as integers, which halves memory use. A name with norm 1 is scaled to this value.
QUANTIZATION_SCALE = 30_000
# Fraction of the threshold that skipped postings may contribute. Higher means fewer postings but more exact scoring.
PRUNING_THRESHOLD = 0.4
# Sort-based search: minimum threshold, part of it that scanned postings must cover, and maximum postings per company.
HIGH_FLOOR = 0.5
LEAST_MERGED = 0.15
FEW_POSTINGS = 0.04
# Signature search: names per company from which it pays off, and maximum postings per company that a name may scan.
SIGNED_FROM, SIGNED_POSTINGS = 0.04, 0.04
# Sort-based search beats signatures from this threshold on, and signatures prune poorly above this n-gram count.
SIGNED_FLOOR, SIGNED_GRAMS = 0.65, 160
# Exceeds the rounded-up suffix norm of any unit vector.
MAX_TAIL_NORM = 1.02
# Array elements processed per chunk: small enough to fit in the CPU cache.
CHUNK_COST = 1 << 15
NAMES_AT_ONCE = 128
MERGED_AT_ONCE = 512
SIGNED_AT_ONCE = 1024
COMPANIES_AT_ONCE = 2048

# Lazily returns the signatures of a block of names, so they are built only if a shard needs them.
SignatureFactory = Callable[[], NameSignatures]


class Hits(NamedTuple):
    """Name-company pairs with their exact or partial similarity scores."""

    names: np.ndarray
    companies: np.ndarray
    similarities: np.ndarray

    @classmethod
    def joined(cls, *parts: "Hits") -> "Hits":
        return cls(
            *map(
                np.concatenate,
                zip((np.zeros(0, int), np.zeros(0, int), np.zeros(0)), *parts),
            )
        )

    def take(self, pairs: np.ndarray) -> "Hits":
        return Hits(*(column[pairs] for column in self))

    def ranks(self) -> np.ndarray:
        """Return each pair's 1-based row number within its name. The pairs must be sorted by name."""
        return (
            np.arange(1, len(self.names) + 1) - _group_offsets(self.names)[self.names]
        )

    def best(self, k: int | None) -> np.ndarray:
        """Return the indices of each name's top ``k`` pairs by rounded similarity; ties go to the lower company id."""
        keys = (self.names.astype(np.int64) << 31) - np.rint(
            self.similarities * 10**DECIMALS
        ).astype(np.int64)
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        (tied,) = ((keys == np.roll(keys, 1)) | (keys == np.roll(keys, -1))).nonzero()
        order[tied] = order[tied][np.lexsort((self.companies[order[tied]], keys[tied]))]
        return order[self.take(order).ranks() <= k] if k else order

    def raised(self, thresholds: np.ndarray, k: int | None) -> np.ndarray:
        """Return the thresholds raised to each name's k-th best similarity. The pairs must be sorted as by ``best``."""
        kth = self.take(self.ranks() == k)
        thresholds = thresholds.copy()
        thresholds[kth.names] = np.maximum(thresholds[kth.names], kth.similarities)
        return thresholds


class Vectors(NamedTuple):
    """Sparse vectors in coordinate (COO) format."""

    rows: np.ndarray
    grams: np.ndarray
    weights: np.ndarray

    @classmethod
    def joined(cls, *parts: "Vectors") -> "Vectors":
        return cls(*map(np.concatenate, zip(*parts)))

    def take(self, indices: np.ndarray | slice) -> "Vectors":
        return Vectors(*(column[indices] for column in self))

    def ordered(self) -> "Vectors":
        """Sort the entries by row and then by n-gram."""
        return self.take(
            _stable_argsort(
                self.rows * (1 + np.int64(self.grams.max(initial=0))) + self.grams
            )
        )

    def between(self, start: int, stop: int) -> "Vectors":
        """Return the rows in ``[start, stop)``, reindexed from 0. The entries must be sorted by row."""
        subset = self.take(
            slice(*self.rows.searchsorted(np.array([start, stop], self.rows.dtype)))
        )
        return subset._replace(rows=subset.rows.astype(int) - start)

    def of_rows(self, rows: np.ndarray) -> "Vectors":
        """Return the given rows, reindexed from 0. The entries must be sorted by row."""
        starts, ends = self.rows.searchsorted(
            np.array([rows, rows + 1], self.rows.dtype)
        )
        new_rows = np.arange(len(rows)).repeat(ends - starts)
        indices = np.arange(len(new_rows)) + (ends - np.cumsum(ends - starts)).take(
            new_rows
        )
        return Vectors(new_rows, self.grams.take(indices), self.weights.take(indices))

    def recoded(self, gram_map: np.ndarray) -> "Vectors":
        """Remap the n-gram ids, drop entries that map to a negative id, and sort the result."""
        grams = gram_map.take(self.grams)
        return self._replace(grams=grams).take(grams >= 0).ordered()

    def summed(self) -> "Vectors":
        """Sort the entries and sum duplicates."""
        rows, grams, weights = self.ordered()
        group_starts = np.flatnonzero(
            np.diff(rows, prepend=-1) | np.diff(grams, prepend=-1)
        )
        return Vectors(
            rows[group_starts],
            grams[group_starts],
            np.add.reduceat(weights, group_starts),
        )

    def lengths(self, rows: int = 0) -> np.ndarray:
        """Return the L2 norm of each row. There must be no duplicate entries."""
        return np.sqrt(np.bincount(self.rows, self.weights**2, rows))

    def dot(self, other: "Vectors", rows: int) -> np.ndarray:
        """Return the row-wise dot products with ``other``. There must be no duplicate entries."""
        keys = (
            vectors.rows.astype(np.int64) << 32 | vectors.grams
            for vectors in (self, other)
        )
        _, self_idx, other_idx = np.intersect1d(
            *keys, assume_unique=True, return_indices=True
        )
        return np.bincount(
            self.rows[self_idx], self.weights[self_idx] * other.weights[other_idx], rows
        )

    def most_entries(self) -> int:
        return int(np.bincount(self.rows).max(initial=0))

    def unit(self) -> "Vectors":
        """Sort the entries, sum duplicates, and L2-normalize each row."""
        summed = self.summed()
        return summed._replace(weights=summed.weights / summed.lengths()[summed.rows])

    def signed(self, rows: int, idf: np.ndarray) -> NameSignatures:
        """Build the bit signatures of ``rows`` sorted rows, whose n-grams have the given ``idf``."""
        starts = range(0, rows, SIGNED_AT_ONCE)
        return NameSignatures.of(
            (
                (self.between(start, start + SIGNED_AT_ONCE), SIGNED_AT_ONCE)
                for start in starts
            ),
            idf,
        )

    def tails(self) -> np.ndarray:
        """Return each entry's suffix norm: the L2 norm of its row from that entry on. The entries must be sorted."""
        prefix_sums = np.cumsum(self.weights**2)
        suffix_sums = (
            prefix_sums[_group_offsets(self.rows)[1:] - 1][self.rows]
            - prefix_sums
            + self.weights**2
        )
        return np.sqrt(suffix_sums + MARGIN)


class Pieces(NamedTuple):
    """Unit vectors of names, decomposed into pieces shared by many names and a per-name remainder.

    Attributes:
        shared: The vectors of the shared pieces.
        uses: For each name, the ids of its shared pieces, repeated once per occurrence.
        scales: For each name, the divisor of its shared pieces in its unit vector. In the thousands, for precise sums.
        rest: The remainder of each unit vector, sorted by name.
    """

    shared: Vectors
    uses: list[list[int]]
    scales: np.ndarray
    rest: Vectors

    @classmethod
    def unshared(cls, names: Vectors, count: int) -> "Pieces":
        return cls(
            names.take(slice(0)),
            [[]] * count,
            np.full(count, QUANTIZATION_SCALE),
            names,
        )

    def of_names(self, names: np.ndarray) -> "Pieces":
        """Select names by their sorted ids, and reindex them from 0."""
        uses = [self.uses[name] for name in names.tolist()]
        return Pieces(self.shared, uses, self.scales[names], self.rest.of_rows(names))

    def most_terms(self) -> int:
        """Return an upper bound on the number of terms in one pair's dot product."""
        return self.rest.most_entries() + self.shared.most_entries() * max(
            map(len, self.uses)
        )


@dataclass(frozen=True)
class Postings:
    """One shard's company vectors, stored as both an inverted index (by n-gram) and a forward index (by company).

    Attributes:
        starts: The offset of each n-gram's posting list in ``keys``, ``companies`` and ``weights``.
        row_starts: The offset of each company's entries in ``row_grams`` and ``row_weights``.
    """

    starts: np.ndarray
    keys: np.ndarray
    companies: np.ndarray
    weights: np.ndarray
    row_starts: np.ndarray
    row_grams: np.ndarray
    row_weights: np.ndarray

    @classmethod
    def of(cls, companies: Vectors) -> "Postings":
        """Build the index from sorted vectors. Their arrays are not copied if they already have the storage dtypes."""
        rows, grams, weights = companies
        batch_starts = range(0, 1 + rows.max(initial=0), COMPANIES_AT_ONCE)
        batches = (
            companies.between(start, start + COMPANIES_AT_ONCE)
            for start in batch_starts
        )
        keys = np.concatenate([_keys(batch.grams, batch.tails()) for batch in batches])
        order = _stable_argsort(keys)
        keys = keys[order]
        arrays = (
            _group_offsets(grams[order]),
            keys,
            rows[order],
            weights.astype("<f4")[order],
            _group_offsets(rows),
            grams,
            weights,
        )
        return cls(
            *(
                array.astype(dtype, copy=False)
                for array, dtype in zip(arrays, POSTING_DTYPES.values())
            )
        )

    def search(
        self,
        names: Vectors,
        thresholds: np.ndarray,
        k: int | None,
        pieces: Pieces | None = None,
        gram_map: np.ndarray | None = None,
        signatures: SignatureFactory | None = None,
    ) -> Iterator[Hits]:
        """Yield pairs that reach their name's threshold, including each name's top ``k``, in no particular order.

        The entries must be sorted by name. If their n-gram ids differ from this shard's, ``gram_map`` maps each to its
        id in the shard, or to -1. ``pieces`` and ``signatures`` are optimizations, and never change the result.
        """
        pieces = pieces or Pieces.unshared(names, len(thresholds))
        gram_map = np.arange(len(self.starts) - 1) if gram_map is None else gram_map
        max_scores = names._replace(
            weights=names.weights * (gram_map >= 0).take(names.grams)
        ).lengths(len(thresholds))
        pending = (max_scores > 0) & (max_scores + MARGIN >= thresholds)
        use_signatures = signatures and self._worth_signing(
            np.count_nonzero(pending & (thresholds > 0) & (thresholds < SIGNED_FLOOR))
        )
        for batch in _batch_indices(
            pending & (thresholds >= (SIGNED_FLOOR if use_signatures else HIGH_FLOOR)),
            MERGED_AT_ONCE,
        ):
            hits, pending[batch] = self._search_sorting(
                names.of_rows(batch).recoded(gram_map), thresholds[batch], k
            )
            yield hits._replace(names=batch[hits.names])
        if use_signatures:
            bounds = Bounds.of(
                signatures(), self._rows(), gram_map, len(self.starts) - 1
            )
            for batch in _batch_indices(pending & (thresholds > 0), SIGNED_AT_ONCE):
                hits, pending[batch] = self._search_signed(
                    names.of_rows(batch), batch, gram_map, bounds, thresholds[batch], k
                )
                yield hits._replace(names=batch[hits.names])
        if not pending.any():
            return

        products = self._products(
            pieces.shared.recoded(gram_map), 1 + pieces.shared.rows.max(initial=-1)
        )
        max_products = products.max(axis=1).tolist()
        for batch in _batch_indices(pending, NAMES_AT_ONCE):
            batch_names, batch_pieces = names.of_rows(batch).recoded(
                gram_map
            ), pieces.of_names(batch)
            shared_bounds = (
                np.array(
                    [
                        sum(max_products[piece] for piece in piece_ids)
                        for piece_ids in batch_pieces.uses
                    ]
                )
                / batch_pieces.scales
            )
            hits = self._search(
                batch_names,
                batch_pieces._replace(rest=batch_pieces.rest.recoded(gram_map)),
                products,
                shared_bounds,
                thresholds[batch],
                k,
            )
            yield hits._replace(names=batch[hits.names])

    def surely_meet(
        self, names: Vectors, gram_map: np.ndarray, companies: int
    ) -> np.ndarray:
        """Return the names for which one n-gram guarantees a positive rounded score with at least ``companies`` companies."""
        is_common = (
            (np.append(np.diff(self.starts), 0) >= companies)
            .take(gram_map)
            .take(names.grams)
        )
        return np.unique(
            names.rows[
                is_common
                & (names.weights * self.weights.min(initial=1) > 10**-DECIMALS)
            ]
        )

    def _worth_signing(self, names: int) -> bool:
        return (
            names > SIGNED_FROM * len(self.row_starts)
            and np.diff(self.row_starts).max() <= SIGNED_GRAMS
        )

    def _rows(self) -> Iterator[SparseEntries]:
        """Yield the company vectors in batches."""
        for start in range(0, len(self.row_starts) - 1, COMPANIES_AT_ONCE):
            offsets = self.row_starts[start : start + COMPANIES_AT_ONCE + 1]
            rows = np.arange(len(offsets) - 1).repeat(np.diff(offsets))
            batch = slice(offsets[0], offsets[-1])
            yield Vectors(
                rows, self.row_grams[batch].astype(int), self.row_weights[batch]
            ), len(offsets) - 1

    def _products(self, vectors: Vectors, rows: int) -> np.ndarray:
        """Return the dot products of a few sorted vectors with all companies, padded to a multiple of eight."""
        dtype = _accumulator_dtype(
            vectors.lengths().max(initial=0), vectors.most_entries()
        )
        products = np.zeros((rows, 8 * (1 + len(self.row_starts) // 8)), dtype)
        sizes = self.starts[vectors.grams + 1] - self.starts[vectors.grams]
        for sums, (companies, terms) in zip(
            products, self._terms(vectors, sizes, dtype)
        ):
            np.add.at(sums, companies, terms)
        return products

    def _search(
        self,
        names: Vectors,
        pieces: Pieces,
        products: np.ndarray,
        shared_bounds: np.ndarray,
        thresholds: np.ndarray,
        k: int | None,
    ) -> Hits:
        """Search a batch of names with a dense accumulator. ``shared_bounds`` bounds each name's score from shared pieces."""
        if k and len((unseeded := names.take(thresholds[names.rows] <= 0)).rows):
            seed_sizes = np.minimum(
                self.starts[unseeded.grams + 1] - self.starts[unseeded.grams],
                10 + 3 * k // 2,
            )
            pairs = self._gather(
                Pieces.unshared(unseeded, len(thresholds)),
                products,
                seed_sizes,
                thresholds,
            )
            _, _, thresholds = self._score_leaders(names, pairs, thresholds, k)

        residual_bounds = PRUNING_THRESHOLD * np.maximum(
            thresholds - shared_bounds - MARGIN, 0
        )
        pairs = self._gather(
            pieces,
            products,
            self._sizes(pieces.rest, residual_bounds),
            thresholds - residual_bounds - 2 * MARGIN,
        )
        return self._verify(names, pairs, residual_bounds, thresholds, k)

    def _search_sorting(
        self, names: Vectors, thresholds: np.ndarray, k: int | None
    ) -> tuple[Hits, np.ndarray]:
        """Search the names whose high threshold leaves few postings. Return the hits and a mask of the pending names."""
        residual_bounds = thresholds - LEAST_MERGED
        sizes = self._sizes(names, residual_bounds)
        eligible = np.bincount(
            names.rows, sizes, len(thresholds)
        ) <= FEW_POSTINGS * len(self.row_starts)
        return (
            self._verify(
                names,
                self._merge(names, sizes * eligible[names.rows]),
                residual_bounds,
                thresholds,
                k,
            ),
            ~eligible,
        )

    def _search_signed(
        self,
        names: Vectors,
        name_ids: np.ndarray,
        gram_map: np.ndarray,
        bounds: Bounds,
        thresholds: np.ndarray,
        k: int | None,
    ) -> tuple[Hits, np.ndarray]:
        """Like ``_search_sorting``, but prune by signature under any positive threshold. ``name_ids`` index ``bounds``.

        Posting lists of rare n-grams are scanned in full. A pair without any of them is found at its first shared n-gram.
        """
        names = names.take(np.flatnonzero(gram_map.take(names.grams) >= 0))
        levels = bounds.names.levels(
            name_ids.take(names.rows), names.grams, names.weights
        )
        names = names._replace(grams=gram_map.take(names.grams))
        sizes = self.starts.take(names.grams + 1) - self.starts.take(names.grams)
        frequent = np.flatnonzero(levels == 0)
        frequent = frequent[
            _stable_argsort(
                names.rows[frequent] * len(self.starts) + names.grams[frequent]
            )
        ]
        sizes[frequent] = self._sizes(names.take(frequent), thresholds - MARGIN)
        eligible = np.bincount(
            names.rows, sizes, len(thresholds)
        ) <= SIGNED_POSTINGS * len(self.row_starts)

        to_scan = np.flatnonzero(sizes * eligible[names.rows])
        candidates = []
        for rows, counts, companies, level_sums in self._pairs(
            names._replace(weights=levels).take(to_scan), sizes[to_scan]
        ):
            upper_bounds = bounds.at_most(name_ids[rows], counts, companies, level_sums)
            (selected,) = (
                upper_bounds
                >= (thresholds[rows] - 2 * MARGIN).astype(np.float32).repeat(counts)
            ).nonzero()
            candidates.append(
                Hits(
                    rows[counts.cumsum().searchsorted(selected, "right")],
                    companies[selected],
                    upper_bounds[selected],
                )
            )
        return (
            self._verify(
                names,
                Hits.joined(*candidates),
                np.zeros(len(thresholds)),
                thresholds,
                k,
            ),
            ~eligible,
        )

    def _pairs(
        self, levels: Vectors, sizes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Find the distinct pairs in the first ``sizes`` postings, by sorting as ``_merge`` does.

        For each chunk, yield the row ids, the pair count per row, and each pair's company and sum of levels.
        """
        offsets = self.starts[levels.grams]
        company_bits = len(self.row_starts).bit_length()
        for start, stop, chunk in _iter_chunks(levels.rows, sizes, CHUNK_COST // 64):
            dtype = (
                np.int32
                if (stop - start) << company_bits + LEVEL_BITS <= 1 << 31
                else np.int64
            )
            row_and_level = (
                levels.rows[chunk] - start
            ) << company_bits + LEVEL_BITS | levels.weights[chunk]
            packed = self.companies.take(
                _runs(offsets[chunk], sizes[chunk]), mode="clip"
            ).astype(dtype, copy=False)
            packed <<= LEVEL_BITS
            packed |= row_and_level.astype(dtype).repeat(sizes[chunk])
            packed.sort()
            pairs = packed >> LEVEL_BITS
            (group_ends,) = np.append(pairs[1:] != pairs[:-1], len(pairs) > 0).nonzero()
            sums = np.diff(
                (packed & (1 << LEVEL_BITS) - 1).cumsum().take(group_ends), prepend=0
            )
            pairs = pairs.take(group_ends)
            counts = np.diff(
                pairs.searchsorted(
                    np.arange(stop - start + 1, dtype=dtype) << company_bits
                )
            )
            yield np.arange(start, stop), counts, (
                pairs & (1 << company_bits) - 1
            ).astype(int), sums

    def _verify(
        self,
        names: Vectors,
        pairs: Hits,
        residual_bounds: np.ndarray,
        thresholds: np.ndarray,
        k: int | None,
    ) -> Hits:
        """Keep the pairs that reach the threshold. They must be sorted by name and underscored by at most ``residual_bounds``."""
        top_hits = Hits.joined()
        if k:
            top_hits, pairs, thresholds = self._score_leaders(
                names, pairs, thresholds, k
            )
        candidates = pairs.take(
            pairs.similarities
            >= (thresholds - residual_bounds - 2 * MARGIN)[pairs.names]
        )
        scored = Hits.joined(top_hits, self._score(names, candidates))
        return scored.take(
            (scored.similarities >= thresholds[scored.names])
            & (scored.similarities > 0)
        )

    def _sizes(self, names: Vectors, residual_bounds: np.ndarray) -> np.ndarray:
        """Return how many postings to scan per n-gram, so that skipped ones add at most the name's residual bound."""
        min_norms = residual_bounds[names.rows] / names.tails()
        sizes = np.zeros(len(names.rows), int)
        (to_scan,) = (min_norms < MAX_TAIL_NORM).nonzero()
        cutoff_keys = _keys(names.grams[to_scan], min_norms[to_scan])
        # Binary search is several times faster when the lookup keys are sorted.
        order = _stable_argsort(cutoff_keys)
        to_scan = to_scan[order]
        sizes[to_scan] = (
            self.keys.searchsorted(cutoff_keys[order], "right")
            - self.starts[names.grams[to_scan]]
        )
        return sizes

    def _merge(self, names: Vectors, sizes: np.ndarray) -> Hits:
        """Return the pairs whose partial score over only the first ``sizes`` postings reaches ``LEAST_MERGED``.

        A name, a company and a term are bit-packed into one integer, so sorting groups the terms by pair.
        """
        (rows, grams, weights), sizes = names.take(sizes > 0), sizes[sizes > 0]
        offsets = self.starts[grams]
        scaled_weights = (QUANTIZATION_SCALE * weights).astype(np.float32)
        candidates = []
        for _, _, chunk in _iter_chunks(rows, sizes, 1):
            indices = _runs(offsets[chunk], sizes[chunk])
            terms = self.weights.take(indices, mode="clip")
            terms *= scaled_weights[chunk].repeat(sizes[chunk])
            packed = np.left_shift(
                self.companies.take(indices, mode="clip"), 16, dtype=np.int64
            )
            # Adding 1 rounds each term up.
            packed += (rows[chunk] << 48 | 1).repeat(sizes[chunk])
            packed += terms.astype(np.int32)
            packed.sort()
            pairs = packed >> 16
            (group_ends,) = np.append(pairs[1:] != pairs[:-1], len(pairs) > 0).nonzero()
            sums = np.diff((packed & 0xFFFF).cumsum().take(group_ends), prepend=0)
            (selected,) = (
                sums >= int(QUANTIZATION_SCALE * (LEAST_MERGED - 2 * MARGIN))
            ).nonzero()
            pairs = pairs[group_ends[selected]]
            candidates.append(
                Hits(
                    pairs >> 32, pairs & 0xFFFFFFFF, sums[selected] / QUANTIZATION_SCALE
                )
            )
        return Hits.joined(*candidates)

    def _score_leaders(
        self, names: Vectors, pairs: Hits, thresholds: np.ndarray, k: int
    ) -> tuple[Hits, Hits, np.ndarray]:
        """Score the top candidates exactly. Return each name's top ``k``, the unscored pairs, and the new thresholds."""
        quantized_scores = (1000 * pairs.similarities.clip(0, 1)).astype(int)
        pairs = pairs.take(_stable_argsort(pairs.names << 10 | 1023 - quantized_scores))
        is_top = pairs.ranks() <= 1 + 3 * k // 2
        top_hits = self._score(names, pairs.take(is_top))
        top_hits = top_hits.take(top_hits.best(k))
        return top_hits, pairs.take(~is_top), top_hits.raised(thresholds, k)

    def _gather(
        self,
        pieces: Pieces,
        products: np.ndarray,
        sizes: np.ndarray,
        min_scores: np.ndarray,
    ) -> Hits:
        """Return the pairs whose partial score is positive and reaches the name's entry in ``min_scores``.

        That score sums the ``products`` of the name's shared pieces and the first ``sizes`` postings of its other n-grams.
        """
        remainder, scales = pieces.rest, pieces.scales
        dtype = np.promote_types(
            products.dtype, _accumulator_dtype(scales.max(), pieces.most_terms())
        )
        terms = self._terms(
            remainder._replace(weights=remainder.weights * scales[remainder.rows]),
            sizes,
            dtype,
        )
        min_scores = (min_scores * scales).clip(1, scales + 1).astype(dtype)
        sums = np.empty(products.shape[1], dtype)
        counts = np.zeros(len(min_scores), int)
        blocks = sums.reshape(-1, 8)
        block_ids, block_sums = [counts[:0]], [blocks[:0]]
        for name, piece_ids in enumerate(pieces.uses):
            companies, name_terms = next(terms, None) or (counts[:0], sums[:0])
            if len(piece_ids) > 1:
                np.add(
                    products[piece_ids[0]],
                    products[piece_ids[1]],
                    out=sums,
                    dtype=dtype,
                )
                for piece in piece_ids[2:]:
                    sums += products[piece]
            elif piece_ids:
                sums[:] = products[piece_ids[0]]
            elif len(companies):
                sums.view(np.uint8).fill(0)
            else:
                continue
            np.add.at(sums, companies, name_terms)
            # Few companies reach the minimum score, so check them in blocks of eight.
            (selected,) = ((sums >= min_scores[name]).view(np.uint64) != 0).nonzero()
            counts[name] = len(selected)
            block_ids.append(selected)
            block_sums.append(blocks.take(selected, axis=0))
        names = np.arange(len(counts)).repeat(counts)
        block_sums = np.concatenate(block_sums)
        flat_indices = np.flatnonzero(block_sums >= min_scores[names, None])
        names = names[flat_indices >> 3]
        companies = np.concatenate(block_ids)[flat_indices >> 3] << 3 | flat_indices & 7
        return Hits(names, companies, block_sums.take(flat_indices) / scales[names])

    def _terms(
        self, vectors: Vectors, sizes: np.ndarray, kind: np.dtype
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each row, yield the companies in the first ``sizes`` postings of each n-gram and their terms, rounded up.

        Postings are copied in aligned blocks of eight. Those included only as padding get zero weight.
        """
        first_blocks, left_padding = np.divmod(
            self.starts[vectors.grams] * (sizes > 0), 8
        )
        block_counts = (left_padding + sizes + 7) >> 3
        multipliers = np.outer(vectors.weights, [0, 1, 0]).astype(np.float32)
        counts = np.column_stack(
            [left_padding, sizes, 8 * block_counts - left_padding - sizes]
        )
        row_sizes = 8 * np.bincount(vectors.rows, block_counts).astype(int)
        for start_row, stop_row, chunk in _iter_chunks(vectors.rows, sizes, 1):
            block_ids = _runs(first_blocks[chunk], block_counts[chunk])
            companies, terms = (
                column.take(block_ids, axis=0).ravel() for column in self._by_eights
            )
            terms *= multipliers[chunk].ravel().repeat(counts[chunk].ravel())
            companies = companies.astype(int)
            terms = np.ceil(terms, out=terms).astype(kind)
            for start, end in pairwise(
                [0, *row_sizes[start_row:stop_row].cumsum().tolist()]
            ):
                yield companies[start:end], terms[start:end]

    @cached_property
    def _by_eights(self) -> list[np.ndarray]:
        return [
            np.pad(column, (0, -len(column) % 8)).reshape(-1, 8)
            for column in (self.companies, self.weights)
        ]

    def _score(self, names: Vectors, pairs: Hits) -> Hits:
        """Compute the rounded similarity of pairs sorted by name, by looking up each company n-gram in the name's vector."""
        name_ids, pair_rows = np.unique(pairs.names, return_inverse=True)
        names = names.of_rows(name_ids)
        offsets = self.row_starts[pairs.companies]
        name_starts = _group_offsets(names.rows)
        sizes = self.row_starts[pairs.companies + 1] - offsets
        slots = np.zeros(len(self.starts), np.int32)
        scores = np.empty(len(offsets))
        for start, stop, chunk in _iter_chunks(pair_rows, sizes, CHUNK_COST // 32):
            rows, grams, weights = names.take(
                slice(name_starts[start], name_starts[stop])
            )
            slots[grams] = np.arange(1, len(grams) + 1)
            table = np.zeros((stop - start, len(grams) + 1))
            table[rows - start, slots[grams]] = weights
            counts = sizes[chunk]
            indices = _runs(offsets[chunk], sizes[chunk])
            flat_indices = ((pair_rows[chunk] - start) * table.shape[1]).repeat(
                counts
            ) + slots.take(self.row_grams.take(indices))
            scores[chunk] = np.add.reduceat(
                table.take(flat_indices) * self.row_weights.take(indices),
                counts.cumsum() - counts,
            )
            slots[grams] = 0
        return pairs._replace(similarities=scores.round(DECIMALS))


POSTING_DTYPES = {
    "starts": "<i8",
    "keys": "<u4",
    "companies": "<i4",
    "weights": "<f4",
    "row_starts": "<i8",
    "row_grams": "<i4",
    "row_weights": "<f8",
}


def _accumulator_dtype(length: float, num_terms: int) -> np.dtype:
    """Return a dtype that fits the dot product of a vector of norm ``length`` with a unit vector, each term rounded up."""
    return np.promote_types(
        np.uint16, np.min_scalar_type(int(1.001 * length) + num_terms + 1)
    )


def _batch_indices(mask: np.ndarray, size: int) -> list[np.ndarray]:
    """Return the indices where ``mask`` is true, in batches of at most ``size``."""
    (indices,) = mask.nonzero()
    return [indices[start : start + size] for start in range(0, len(indices), size)]


def _keys(grams: np.ndarray, suffix_norms: np.ndarray) -> np.ndarray:
    """Return sort keys that order postings by n-gram, and then by descending suffix norm rounded up to hundredths."""
    return grams.astype(np.uint32) << 7 | 127 - np.ceil(
        100 * suffix_norms.clip(0, 1.25)
    ).astype(np.uint32)


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Argsort small keys by packing their indices into the low bits, which is several times faster than ``argsort``."""
    bits = len(keys).bit_length()
    if bits + int(keys.max(initial=0)).bit_length() > 63:
        return np.argsort(keys, kind="stable")
    packed = np.left_shift(keys, bits, dtype=np.int64)
    packed |= np.arange(len(keys), dtype=np.min_scalar_type(len(keys)))
    packed.sort()
    packed &= (1 << bits) - 1
    return packed


def _group_offsets(sorted_ids: np.ndarray) -> np.ndarray:
    """Return the start offset of each id in a sorted array, followed by the end offset (like a CSR ``indptr``)."""
    return np.searchsorted(
        sorted_ids, np.arange(sorted_ids.max(initial=-1) + 2, dtype=sorted_ids.dtype)
    )


def _runs(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated index ranges that start at ``first`` and have the given ``sizes``."""
    indices = (first - sizes.cumsum() + sizes).repeat(sizes)
    indices += np.arange(len(indices))
    return indices


def _iter_chunks(
    rows: np.ndarray, costs: np.ndarray, min_row_cost: int
) -> Iterator[tuple[int, int, slice]]:
    """Split rows into chunks that cost about ``CHUNK_COST``, and yield each one's start row, stop row and entry slice."""
    row_costs = np.maximum(np.bincount(rows, costs), min_row_cost)
    offsets = _group_offsets(rows)
    boundaries = np.flatnonzero(
        np.diff((np.cumsum(row_costs) - row_costs) // CHUNK_COST, prepend=-1, append=-1)
    ).tolist()
    for start, stop in pairwise(boundaries):
        yield start, stop, slice(offsets[start], offsets[stop])
