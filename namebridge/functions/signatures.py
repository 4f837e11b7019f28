"""Upper bounds on name-company similarity, computed from compact bit signatures instead of full n-gram vectors.

A company's weight for an n-gram is its *scale* times the n-gram's IDF, plus an *excess* if the n-gram is repeated. A
pair's similarity is therefore at most ``scale * sum(name's weight * idf)`` over the shared n-grams, plus the maximum
contribution of the excess. The terms of that sum are quantized by rounding up to integer *levels*. Levels of rare
n-grams come from their short posting lists. Each frequent n-gram maps to a signature bit, with collisions, and counts
as shared if the company has any n-gram that maps to the same bit.

Every approximation overestimates, so pruning by these bounds can give false positives but never false negatives.
"""

import math
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

# A signature is four 64-bit words. The last bit is a sentinel for n-grams that need no bit; it is never set for names.
BITS, NO_BIT = 256, 255
# Bit width of a quantized level: per signature bit of a name, and per rare n-gram.
PLANES, LEVEL_BITS = 4, 7
# IDF of an n-gram that occurs in 1 of every 700 companies.
RARE_IDF = 1 + math.log(700)

# Sparse vectors in COO format: ((zero-based row indices, n-gram ids, weights), number of rows).
SparseEntries = tuple[tuple[np.ndarray, np.ndarray, np.ndarray], int]


class NameSignatures(NamedTuple):
    """Signatures for a block of names, computed once and reused across all shards.

    Attributes:
        idf: IDF of each n-gram in the block.
        bits: Signature bit position of each n-gram.
        planes: Bit planes of each name's quantized levels, most significant first.
        units: Quantization step size for each name.
        peaks: Maximum weight-to-IDF ratio for each name.
    """

    idf: np.ndarray
    bits: np.ndarray
    planes: np.ndarray
    units: np.ndarray
    peaks: np.ndarray

    @classmethod
    def of(cls, names: Iterable[SparseEntries], idf: np.ndarray) -> "NameSignatures":
        # The n-grams of a common word have similar frequencies, so assigning bits by IDF rank avoids collisions.
        bits = np.where(
            idf < RARE_IDF, idf.argsort().argsort() % NO_BIT, NO_BIT
        ).astype(np.uint8)
        batches = []
        for (rows, grams, weights), num_rows in names:
            terms = weights * idf[grams]
            bit_sums = np.zeros((num_rows, BITS))
            np.add.at(bit_sums.ravel(), rows * BITS + bits[grams], terms)
            bit_sums[:, NO_BIT] = 0
            # Widen the step slightly so that floating-point error cannot make a level overflow its bit width.
            step_sizes = np.maximum(bit_sums.max(axis=1) / (2**PLANES - 1.001), 1e-9)
            max_ratios = np.zeros(num_rows)
            np.maximum.at(step_sizes, rows, terms / (2**LEVEL_BITS - 1.001))
            np.maximum.at(max_ratios, rows, weights / idf[grams])
            levels = np.ceil(bit_sums / step_sizes[:, None]).astype(np.uint8)
            batches.append(
                (
                    [
                        _pack_bits(levels & 1 << shift)
                        for shift in reversed(range(PLANES))
                    ],
                    step_sizes,
                    max_ratios,
                )
            )
        planes, step_sizes, max_ratios = zip(*batches)
        return cls(
            idf,
            bits,
            np.concatenate(planes, axis=1),
            np.concatenate(step_sizes),
            np.concatenate(max_ratios),
        )

    def levels(
        self, names: np.ndarray, grams: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Return the quantized level of each entry with a rare n-gram, and 0 for all other entries."""
        idf = self.idf.take(grams)
        return np.ceil(
            weights * idf * (idf >= RARE_IDF) / self.units.take(names)
        ).astype(np.uint8)


class Bounds(NamedTuple):
    """Signatures for the companies in a shard, used to bound their similarity to one block of names."""

    names: NameSignatures
    signatures: np.ndarray
    scales: np.ndarray
    excesses: np.ndarray

    @classmethod
    def of(
        cls,
        names: NameSignatures,
        companies: Iterable[SparseEntries],
        gram_ids: np.ndarray,
        gram_count: int,
    ) -> "Bounds":
        """Build company signatures. ``gram_ids`` maps each name n-gram to its id in the shard, or -1 if absent."""
        # N-grams that occur in no name are never shared, so they get no bit and an IDF too low to affect the scale.
        idf = np.full(gram_count + 1, 1e-9)
        bits = np.full(gram_count + 1, NO_BIT, np.uint8)
        batches = []
        idf[gram_ids], bits[gram_ids] = np.maximum(names.idf, 1e-9), names.bits
        for (rows, grams, weights), num_rows in companies:
            has_bit = np.zeros((num_rows, BITS), bool)
            has_bit.ravel()[rows * BITS + bits.take(grams)] = True
            entry_idf = idf.take(grams)
            scales = np.ones(num_rows)
            np.minimum.at(scales, rows, weights / entry_idf)
            excesses = np.bincount(
                rows, (weights - scales.take(rows) * entry_idf) * entry_idf, num_rows
            )
            batches.append(
                (
                    _pack_bits(has_bit),
                    scales.astype(np.float32),
                    excesses.astype(np.float32),
                )
            )
        return cls(names, *map(np.concatenate, zip(*batches)))

    def at_most(
        self,
        names: np.ndarray,
        counts: np.ndarray,
        companies: np.ndarray,
        rare_levels: np.ndarray,
    ) -> np.ndarray:
        """Return a similarity upper bound for each pair, where ``names[i]`` has ``counts[i]`` candidate companies."""
        signatures = self.signatures.take(companies, axis=0, mode="clip")
        word_sums = np.zeros(signatures.shape, np.uint16)
        for plane in self.names.planes:
            shared_bits = plane.take(names, axis=0).repeat(counts, axis=0)
            shared_bits &= signatures
            word_sums += word_sums
            word_sums += np.bitwise_count(shared_bits)
        # Horizontal sum: the multiplication adds each pair's four 16-bit lanes into the top 16 bits.
        frequent_levels = word_sums.view(np.int64).ravel() * 0x0001_0001_0001_0001 >> 48
        step_sizes, max_ratios = (
            values[names].astype(np.float32)
            for values in (self.names.units, self.names.peaks)
        )
        bounds = (
            (frequent_levels + rare_levels).astype(np.float32)
            * step_sizes.repeat(counts)
            * self.scales.take(companies, mode="clip")
        )
        return bounds + max_ratios.repeat(counts) * self.excesses.take(
            companies, mode="clip"
        )


def _pack_bits(flags: np.ndarray) -> np.ndarray:
    return np.packbits(flags, axis=1).view(np.uint64)
