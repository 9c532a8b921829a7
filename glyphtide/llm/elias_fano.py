"""Elias-Fano encoding of sorted integers, with vectorised random access and successor search.

Each value is split in two. The low part is bit-packed, and the high part h is unary-encoded: the
value at index i sets bit h + i + 1 of a bit vector. This takes about 2 + log2(max / count) bits per
value, plus a rank directory counting the ones and zeros before each word of the vector.
"""

from typing import NamedTuple

import numpy as np

# A value's low bits must fit in an unaligned 64-bit read, at any bit offset within the first byte.
_MAX_WIDTH = 56
_BYTE_LOW_BITS = 0x0101010101010101
_BYTE_HIGH_BITS = 0x8080808080808080
# Select lookup table: entry 8 * byte + n is the position of the byte's n-th set bit.
_BITS_OF_BYTES = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
_SELECT_IN_BYTE = (
    np.argsort(1 - _BITS_OF_BYTES, axis=1, kind="stable").astype(np.uint8).ravel()
)


class EliasFano(NamedTuple):
    """An encoded sequence that can be searched without decoding. Fields may be memory-mapped."""

    shape: np.ndarray
    low: np.ndarray
    high: np.ndarray
    ones_before: np.ndarray
    zeros_before: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> "EliasFano":
        """Encode a non-decreasing sequence of non-negative integers."""
        values = np.ascontiguousarray(values, np.int64)
        size = len(values)
        max_value = int(values.max(initial=0))
        width = min(max((max_value // max(size, 1)).bit_length() - 1, 0), _MAX_WIDTH)

        value_bytes = values.view(np.uint8).reshape(size, 8)
        low_bits = np.unpackbits(value_bytes, axis=1, count=width, bitorder="little")
        low = np.append(np.packbits(low_bits, bitorder="little"), np.zeros(8, np.uint8))

        n_words = (size + (max_value >> width) + 2) // 64 + 1
        high_bits = np.zeros(64 * n_words, bool)
        high_bits[(values >> width) + np.arange(1, size + 1)] = True
        high = np.packbits(high_bits, bitorder="little").view(np.uint64)
        popcounts = np.bitwise_count(high)
        rank_directories = [
            np.cumsum(count, dtype=np.uint32) - count
            for count in (popcounts, 64 - popcounts)
        ]
        return cls(np.array([size, width, max_value]), low, high, *rank_directories)

    def at(self, indices: np.ndarray) -> np.ndarray:
        """Return the values at ``indices``."""
        high_parts = self._select(indices, of_ones=True) - indices - 1
        return high_parts << self.shape[1] | self._low_parts(indices)

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match.

        Targets above the maximum value map to the sequence length. Sorted targets are found faster.
        """
        size, width, max_value = self.shape.tolist()
        clamped = np.minimum(targets, max_value)
        high_parts = clamped >> width
        low_parts = clamped & ((1 << width) - 1)
        # Values sharing a high part lie between two zero bits. Binary search their low parts.
        indices = self._select(high_parts, of_ones=False) - high_parts
        ends = self._select(high_parts + 1, of_ones=False) - high_parts - 1

        active = np.flatnonzero(indices < ends)
        first, count, target_low = (
            indices[active],
            (ends - indices)[active],
            low_parts[active],
        )
        while len(active):
            half = count >> 1
            first += (self._low_parts(first + half) < target_low) * (count - half)
            count = half
            if not count.all():
                indices[active] = first
                pending = np.flatnonzero(count)
                active, first, count, target_low = (
                    a[pending] for a in (active, first, count, target_low)
                )

        above_max = targets > max_value
        found = (indices < ends) & (self._low_parts(indices) == low_parts) & ~above_max
        indices[above_max] = size
        return indices, found

    def _low_parts(self, indices: np.ndarray) -> np.ndarray:
        width = int(self.shape[1])
        unaligned_words = np.ndarray(len(self.low) - 7, np.int64, self.low, strides=1)
        bit_offsets = indices * width
        return unaligned_words[bit_offsets >> 3] >> (bit_offsets & 7) & (
            (1 << width) - 1
        )

    def _select(self, ranks: np.ndarray, of_ones: bool) -> np.ndarray:
        """Locate the one or zero bits with the given ranks using broadword select (Vigna, 2008)."""
        rank_directory = self.ones_before if of_ones else self.zeros_before
        ranks = ranks.astype(rank_directory.dtype)
        word_indices = np.searchsorted(rank_directory, ranks, side="right") - 1
        words = self.high[word_indices] if of_ones else ~self.high[word_indices]
        ranks = (ranks - rank_directory[word_indices]).astype(np.uint64)

        byte_prefix_sums = (
            np.bitwise_count(words.view(np.uint8)).view(np.uint64) * _BYTE_LOW_BITS
        )
        shifts = (
            np.bitwise_count(
                (ranks * _BYTE_LOW_BITS | _BYTE_HIGH_BITS) - byte_prefix_sums
                & _BYTE_HIGH_BITS
            )
            << 3
        )
        ranks -= byte_prefix_sums << 8 >> shifts & 0xFF
        bit_offsets = _SELECT_IN_BYTE[
            ((words >> shifts & 0xFF) << 3 | ranks).view(np.int64)
        ]
        return (word_indices << 6) + (shifts + bit_offsets)
