"""Shingling, b-bit MinHash signatures, and Hamming and Jaccard comparisons."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from glyphtide.llm.arrays import (
    Words,
    lengths_to_offsets,
    parent_indices,
    run_starts,
    splitmix64_mix,
)
from glyphtide.llm.group_links import Comparison

_SHINGLE_BATCH_SIZE = 2048
_MATRIX_CELLS = 1 << 20


@dataclass(frozen=True)
class SignatureScheme:
    """A signature layout of ``chunks * chunk_length`` MinHash values, truncated to ``bits`` bits.

    By the pigeonhole principle, two signatures that differ in at most ``radius`` positions have a
    chunk with at most ``chunk_errors`` mismatches (Norouzi, Punjani and Fleet, 2012). With the
    defaults, the false negative rate at similarity 0.8 is a few per million, and fewer than 1% of
    ten billion documents have a random bucket collision.
    """

    bits: int = 12
    chunks: int = 20
    chunk_length: int = 5
    chunk_errors: int = 1

    def __post_init__(self):
        if not 0 < self.bits * self.chunk_length < 64:
            raise ValueError("a chunk must have between 1 and 63 bits")
        if not 0 <= self.chunk_errors < self.chunk_length:
            raise ValueError("chunk_errors must be less than chunk_length")

    @property
    def length(self) -> int:
        """The number of MinHash values in a signature."""
        return self.chunks * self.chunk_length

    @property
    def radius(self) -> int:
        """The maximum Hamming distance, in MinHash values, that guarantees a pair is found."""
        return self.chunks * (self.chunk_errors + 1) - 1

    def miss_probability(self, similarity: float) -> float:
        """Return the probability that a pair with this Jaccard similarity exceeds the radius."""
        p_mismatch = (1 - similarity) * (1 - 2.0**-self.bits)
        return sum(
            math.comb(self.length, count)
            * p_mismatch**count
            * (1 - p_mismatch) ** (self.length - count)
            for count in range(self.radius + 1, self.length + 1)
        )

    def chance_meetings(self, n_documents: int) -> float:
        """Return a document's expected bucket collisions with ``n_documents`` unrelated ones."""
        key_bits = self.bits * (self.chunk_length - self.chunk_errors)
        return n_documents * self.chunks * len(self.error_masks()) / 2**key_bits

    def error_masks(self) -> list[int]:
        """Return bit masks that zero each combination of ``chunk_errors`` positions in a chunk."""
        unmasked_positions = combinations(
            range(self.chunk_length), self.chunk_length - self.chunk_errors
        )
        symbol_mask = (1 << self.bits) - 1
        return [
            sum(symbol_mask << pos * self.bits for pos in positions)
            for positions in unmasked_positions
        ]

    def sign(self, sets: list[np.ndarray]) -> pa.ListArray:
        """Compute the MinHash signature of each set, packed into one integer per chunk."""
        multipliers = (
            splitmix64_mix(np.arange(1, self.length + 1, dtype=np.uint64)).astype(
                np.uint32
            )
            | 1
        )
        minhashes = np.full(
            (len(sets), self.length), np.iinfo(np.uint32).max, np.uint32
        )
        for signature, shingles in zip(minhashes, sets, strict=True):
            for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                batch = shingles[start : start + _SHINGLE_BATCH_SIZE].astype(np.uint32)
                np.minimum(
                    signature,
                    np.multiply.outer(multipliers, batch).min(axis=1),
                    out=signature,
                )

        symbols = (
            splitmix64_mix(minhashes.astype(np.uint64)) >> (64 - self.bits)
        ).astype(np.int64)
        packed = (symbols.reshape(-1, self.chunk_length) << self._shifts()).sum(axis=1)
        return pa.ListArray.from_arrays(np.arange(len(sets) + 1) * self.chunks, packed)

    def within_radius(self, signatures: pa.ListArray) -> Comparison:
        """Build a comparison that tests whether signatures are within the Hamming radius."""
        symbol_mask = (1 << self.bits) - 1
        symbols = (
            signatures.flatten().to_numpy()[:, None] >> self._shifts()
        ) & symbol_mask
        by_position = (
            symbols.astype(np.min_scalar_type(symbol_mask)).reshape(-1, self.length).T
        )
        distance_dtype = np.min_scalar_type(self.length)

        def compare(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            right_symbols = by_position.take(right, axis=1)[:, None, :]
            batch_size = max(1, _MATRIX_CELLS // right_symbols.size)
            batches = (
                by_position.take(left[i : i + batch_size], axis=1)
                for i in range(0, len(left), batch_size)
            )
            distances = [
                (batch[:, :, None] != right_symbols).sum(0, distance_dtype)
                for batch in batches
            ]
            return np.concatenate(distances) <= self.radius

        return compare

    def _shifts(self) -> np.ndarray:
        return np.arange(self.chunk_length) * self.bits


def shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles as sorted 64-bit hashes, after ASCII lowercasing.

    A text with fewer than ``shingle_words`` words produces a single shingle of all its words.
    A text with no words produces an empty set.
    """
    words = Words.of(pc.ascii_lower(texts))
    # Zero-pad each text so that shingles never span two texts.
    padding = shingle_words - 1
    hashes = np.insert(
        words.distinct_hashes()[words.codes], np.repeat(words.offsets[1:], padding), 0
    )
    shingles = np.zeros(len(hashes) - padding, np.uint64)
    for shift in range(shingle_words):
        shingles = splitmix64_mix(shingles + hashes[shift : shift + len(shingles)])

    for text_index, (start, end) in enumerate(pairwise(words.offsets.tolist())):
        count = max(end - start - padding, min(end - start, 1))
        text_shingles = np.sort(shingles[start + text_index * padding :][:count])
        yield text_shingles[run_starts(text_shingles)]


def similar_sets(texts: pa.Array, shingle_words: int, min_percent: int) -> Comparison:
    """Build a comparison that thresholds the exact Jaccard similarity of full shingle sets."""
    sets = list(shingle_sets(texts, shingle_words))
    sizes = np.array([len(shingles) for shingles in sets])

    # Only shingles shared by multiple texts contribute to intersections, so only they get a column.
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    is_first = run_starts(shingles[order])
    is_shared = ~(is_first & np.roll(is_first, -1))
    rows = parent_indices(lengths_to_offsets(sizes))[order[is_shared]]
    columns = is_first[is_shared].cumsum() - 1
    n_columns = int(columns.max(initial=-1)) + 1
    batch_size = max(1, min(n_columns, _MATRIX_CELLS // len(sets)))

    def compare(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        intersection = np.zeros((len(left), len(right)), np.int64)
        for start in range(0, n_columns, batch_size):
            cells = slice(*np.searchsorted(columns, [start, start + batch_size]))
            incidence = np.zeros((len(sets), batch_size), np.float32)
            incidence[rows[cells], columns[cells] - start] = 1
            intersection += (incidence[left] @ incidence[right].T).astype(np.int64)
        union = sizes[left, None] + sizes[right] - intersection
        return (intersection > 0) & (100 * intersection >= min_percent * union)

    return compare
