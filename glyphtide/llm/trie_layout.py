"""Partition n-grams into trie shards of bounded size, even when context frequencies are skewed.

N-grams are partitioned by their first word. This normally co-locates a context with its successors,
so each shard has all the counts needed for smoothing. Successors of a frequent context are instead
salted by their next word across consecutive shards, in proportion to the context's count. The
layout stores the totals used to compute those contexts' backoffs; there are only a few per shard.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame

from glyphtide.llm.arrays import splitmix64_mix
from glyphtide.llm.ngram_trie import NO_WORD, quantise


def _key_hashes(keys: np.ndarray) -> np.ndarray:
    """Return an unsigned 64-bit hash of each column of ``keys``."""
    hashes = np.zeros(keys.shape[1], np.uint64)
    for key_part in keys:
        hashes = splitmix64_mix(hashes + key_part.view(np.uint64))
    return hashes


class _Contexts(NamedTuple):
    """Frequent contexts of a single length, sorted by hash."""

    hashes: np.ndarray
    words: np.ndarray
    counts: np.ndarray
    claimed: np.ndarray

    @classmethod
    def of(cls, words: ArrayLike, counts: ArrayLike, claimed: ArrayLike) -> "_Contexts":
        """Build from unsorted contexts, one per column of ``words``."""
        words = np.array(words, np.int64)
        hashes = _key_hashes(words)
        unsorted = cls(
            hashes, words, np.array(counts, np.int64), np.array(claimed, float)
        )
        order = np.argsort(unsorted.hashes)
        return cls(*[field.take(order, axis=-1) for field in unsorted])


@dataclass(frozen=True)
class TrieLayout:
    """Maps n-grams to ``n_shards`` shards. ``part_tokens`` is the frequent-context threshold."""

    n_shards: int
    part_tokens: int
    frequent: Sequence[_Contexts]

    @classmethod
    def of(
        cls, frequent_df: DataFrame, n_shards: int, part_tokens: int
    ) -> "TrieLayout":
        """Build a layout from frequent contexts, given as one column per word, then ``count``.

        Discounted successor counts are only known once the shards are built; see ``with_claims``.
        """
        ngram_counts = np.stack(
            [column.to_numpy() for column in frequent_df.toArrow().columns]
        )
        lengths = (ngram_counts[:-1] != NO_WORD).sum(axis=0)

        def build_contexts(length: int) -> _Contexts:
            selected = ngram_counts[:, lengths == length]
            return _Contexts.of(
                selected[:length], selected[-1], np.zeros(selected.shape[1])
            )

        return cls(
            n_shards,
            part_tokens,
            [build_contexts(length) for length in range(1, len(ngram_counts))],
        )

    @classmethod
    def from_description(cls, description: dict) -> "TrieLayout":
        """Deserialize a layout from the output of ``description``."""
        frequent = [_Contexts.of(*fields) for fields in description["frequent"]]
        return cls(description["n_shards"], description["part_tokens"], frequent)

    def description(self) -> dict:
        """Serialize the layout to a dict of built-in types."""
        frequent = [
            [field.tolist() for field in fields] for _, *fields in self.frequent
        ]
        return {
            "n_shards": self.n_shards,
            "part_tokens": self.part_tokens,
            "frequent": frequent,
        }

    def shard_of(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the shard ID for each column of ``ngrams``."""
        shard_ids = ngrams[0].copy()
        for contexts, columns, context_ids in self._frequent_prefixes(ngrams):
            n_buckets = contexts.counts[context_ids] // self.part_tokens + 1
            shard_ids[columns] += ngrams[len(contexts.words), columns] % n_buckets
        return shard_ids % self.n_shards

    def nodes_of(self, shard_id: int, ngram_counts: np.ndarray) -> np.ndarray:
        """Return a shard's n-grams plus the frequent contexts spanning it; the last row is counts.

        A shard has only a partial count for a frequent context, so the global count replaces it.
        """
        is_local = np.ones(ngram_counts.shape[1], bool)
        for contexts, columns, _ in self._frequent_prefixes(ngram_counts):
            is_local[columns] &= ngram_counts[len(contexts.words), columns] != NO_WORD
        nodes = [ngram_counts.compress(is_local, axis=1)]

        for contexts in self.frequent:
            suffix_length = len(ngram_counts) - 1 - len(contexts.words)
            padding = np.full((suffix_length, len(contexts.counts)), NO_WORD)
            columns = np.vstack([contexts.words, padding, contexts.counts])
            distances = (shard_id - self.shard_of(columns)) % self.n_shards
            spans_shard = distances <= suffix_length * (
                contexts.counts // self.part_tokens
            )
            nodes.append(columns.compress(spans_shard, axis=1))
        return np.hstack(nodes)

    def claims_of(self, shard_id: int, nodes: np.ndarray) -> Iterator[list[int]]:
        """Yield successor statistics for each frequent context with successors in this shard.

        Each item is ``[level, context index, number of successors, sum of successor counts]``.
        A successor replicated across shards is reported by only one of them.
        """
        for level, (_, columns, context_ids) in enumerate(
            self._frequent_prefixes(nodes)
        ):
            matched = nodes.take(columns, axis=1)
            is_successor = (matched[:-1] != NO_WORD).sum(axis=0) == level + 2
            selected = np.flatnonzero(
                is_successor & (self.shard_of(matched) == shard_id)
            )
            context_ids = context_ids[selected]
            counts = matched[-1, selected]
            for context_id in np.unique(context_ids).tolist():
                successor_counts = counts[context_ids == context_id]
                yield [
                    level,
                    context_id,
                    len(successor_counts),
                    int(successor_counts.sum()),
                ]

    def with_claims(
        self, successor_stats: Iterable[list[int]], discount: float
    ) -> "TrieLayout":
        """Return a copy with discounted successor counts, summed over all shards' ``claims_of``."""
        totals = [
            np.zeros((2, len(contexts.counts)), np.int64) for contexts in self.frequent
        ]
        for level, context_id, *subtotals in successor_stats:
            totals[level][:, context_id] += subtotals
        frequent = [
            contexts._replace(claimed=counts - float(discount) * n_successors)
            for contexts, (n_successors, counts) in zip(
                self.frequent, totals, strict=True
            )
        ]
        return replace(self, frequent=frequent)

    def set_backoffs(self, windows: np.ndarray, codes: np.ndarray, bits: int) -> None:
        """Write the quantised backoffs of the frequent contexts in ``windows`` into ``codes``."""
        for level, (contexts, columns, context_ids) in enumerate(
            self._frequent_prefixes(windows)
        ):
            backoffs = 1 - contexts.claimed[context_ids] / contexts.counts[context_ids]
            codes[2 * level, columns] = quantise(backoffs, bits)

    def _frequent_prefixes(
        self, ngrams: np.ndarray
    ) -> Iterator[tuple[_Contexts, np.ndarray, np.ndarray]]:
        """For each prefix length, yield its contexts and the matched column and context indices."""
        columns = np.arange(ngrams.shape[1])
        for contexts in self.frequent:
            if not len(contexts.hashes):
                return
            hashes = _key_hashes(ngrams[: len(contexts.words)].take(columns, axis=1))
            context_ids = np.searchsorted(contexts.hashes[:-1], hashes)
            matches = np.flatnonzero(contexts.hashes[context_ids] == hashes)
            columns = columns[matches]
            yield contexts, columns, context_ids[matches]
