"""Numpy and Arrow helpers for the work inside tasks.

Many short sequences, such as the words of many texts, are held as one flat array plus ``offsets``:
sequence i is ``flat[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

Batches = Iterator[pa.RecordBatch]

_ARROW_INT_TYPES = {"smallint": pa.int16(), "int": pa.int32(), "bigint": pa.int64()}


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """The offsets of sequences with these lengths."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """For each element of the flat array, the number of its sequence."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each sequence of integers; 0 for an empty one."""
    return np.diff(lengths_to_offsets(values)[offsets])


def run_starts(values: np.ndarray) -> np.ndarray:
    """True where a value differs from the one before it, and for the first."""
    starts = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=starts[1:])
    return starts


def runs(values: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Each run of equal integers, as its value and its place."""
    bounds = [*np.flatnonzero(run_starts(values)).tolist(), len(values)]
    return ((int(values[start]), slice(start, end)) for start, end in pairwise(bounds))


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """The stable order of non-negative integers.

    Numpy sorts values far faster than it sorts positions, so where there is room the position
    rides along in the low bits of its key.
    """
    position_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + position_bits > 63:
        return np.argsort(keys, kind="stable")
    tagged = keys.astype(np.int64) << position_bits
    tagged |= np.arange(len(keys))
    tagged.sort()
    return tagged & ((1 << position_bits) - 1)


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of unsigned 64-bit values: the finaliser of SplitMix64."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def bounded_slices(texts: pa.Array, n_bytes: int) -> Iterator[slice]:
    """Cut non-null texts into slices of about ``n_bytes``. No text is ever split."""
    starts = lengths_to_offsets(pc.binary_length(texts).to_numpy())[:-1]
    return (place for _, place in runs(starts // n_bytes))


def batch_by_size[T](
    items: Iterable[T], size_of: Callable[[T], int], size: int
) -> Iterator[list[T]]:
    """Gather items into lists, each of which ends as soon as it has reached ``size``."""
    lot, filled = [], 0
    for item in items:
        lot.append(item)
        filled += size_of(item)
        if filled >= size:
            yield lot
            lot, filled = [], 0
    if lot:
        yield lot


def as_matrix(batches: list[pa.RecordBatch]) -> np.ndarray:
    """Batches of non-null numbers as one matrix, with a row for each of their columns."""
    return np.stack(
        [column.to_numpy() for column in pa.Table.from_batches(batches).columns]
    )


def as_lists(matrix: np.ndarray, offsets: np.ndarray, kind: str) -> list[pa.Array]:
    """Each row of a matrix as a column of ``array<kind>``. Too large a number is an error."""
    return [
        pa.ListArray.from_arrays(offsets, pa.array(row, _ARROW_INT_TYPES[kind]))
        for row in matrix
    ]


def lists_by_key(keys: np.ndarray, matrix: np.ndarray, kind: str) -> list[pa.Array]:
    """The distinct keys, ascending, and then ``as_lists`` of the columns that have each key."""
    order = stable_argsort(keys)
    starts = np.flatnonzero(run_starts(keys[order]))
    lists = as_lists(matrix.take(order, axis=1), np.append(starts, len(keys)), kind)
    return [pa.array(keys[order[starts]], pa.int32()), *lists]


def from_lists(lists: pa.Table) -> np.ndarray:
    """Columns of arrays as one matrix of bigints, with a row for each column."""
    return np.stack(
        [pc.list_flatten(c).to_numpy() for c in lists.columns], dtype=np.int64
    )


def groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[int, Iterator]]:
    """Regroup batches that are sorted by an integer ``key``: each value with its batches."""
    parts = (
        (value, batch[place])
        for batch in batches
        for value, place in runs(batch[key].to_numpy())
    )
    return (
        (value, map(itemgetter(1), same))
        for value, same in groupby(parts, itemgetter(0))
    )


class Words(NamedTuple):
    """The words of several texts, as ``codes`` into a list of the ``distinct`` words."""

    codes: np.ndarray
    offsets: np.ndarray
    distinct: pa.Array

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split non-null texts at ASCII white space."""
        split = pc.ascii_split_whitespace(texts)
        encoded = split.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        offsets = split.offsets.to_numpy().astype(np.int64)
        # White space at either end of a text leaves an empty string there.
        blanks = np.flatnonzero(codes == pc.index(encoded.dictionary, "").as_py())
        offsets -= np.searchsorted(blanks, offsets)
        return cls(np.delete(codes, blanks), offsets, encoded.dictionary)

    def distinct_hashes(self) -> np.ndarray:
        """An unsigned 64-bit hash of each distinct word, the same in every task."""
        encoded = self.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded)
        )
