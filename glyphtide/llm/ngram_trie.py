"""Elias-Fano trie for one shard of an n-gram model (Pibiri and Venturini, 2017).

Level n stores the n-grams in sorted order, each represented by its last word:

- ``words``: the word id, offset by the last value of the previous context. This makes the level a
  single monotone sequence, so a context's next word can be found with a successor query.
- ``pointers``: the offset of each node's children in the next level, also monotone.
- ``probabilities``: the quantised, discounted probability of the word given its context.
- ``backoffs``: the quantised probability mass that the context reserves for shorter contexts.
"""

from collections.abc import Iterator

import numpy as np

from glyphtide.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    run_starts,
    stable_argsort,
    sums,
)
from glyphtide.llm.elias_fano import EliasFano
from glyphtide.llm.shard_files import Arrays

# Padding for n-grams shorter than the model order. Word ids start at 1.
NO_WORD = 0

# Quantisation codes are log-spaced over this many orders of magnitude below 1.
_DECADES = 12.75


def quantise(probabilities: np.ndarray, bits: int) -> np.ndarray:
    """Quantise probabilities to the nearest log-scale codes. Code 0 represents probability 1."""
    max_code = (1 << bits) - 1
    codes = np.round(
        -np.log10(np.maximum(probabilities, 10**-_DECADES)) * max_code / _DECADES
    )
    return codes.astype(np.min_scalar_type(max_code))


def code_values(bits: int) -> np.ndarray:
    """Return the lookup table from quantisation code to probability."""
    return np.logspace(0, -_DECADES, 1 << bits)


def encode_sequence(name: str, values: np.ndarray) -> Arrays:
    """Encode a monotone sequence as Elias-Fano arrays whose keys are prefixed with ``name``."""
    return {
        f"{name}.{key}": array
        for key, array in EliasFano.encode(values)._asdict().items()
    }


def load_sequence(arrays: Arrays, name: str) -> EliasFano:
    """Load the named sequence from arrays produced by ``encode_sequence``."""
    return EliasFano(*[arrays[f"{name}.{key}"] for key in EliasFano._fields])


def build_trie(ngram_counts: np.ndarray, discount: float, bits: int) -> Arrays:
    """Build the trie levels from a matrix with one n-gram per column and counts in the last row.

    The input must include every prefix of each n-gram. A context's backoff weight is the
    probability mass not assigned to its successors in this shard.
    """
    order = _lexicographic_order(ngram_counts[:-1])
    ngrams = ngram_counts[:-1]
    counts = ngram_counts[-1, order]
    depths = (ngrams != NO_WORD).sum(axis=0)[order] - 1

    contexts = np.flatnonzero(depths == 0)
    arrays = encode_sequence("words0", np.append(0, ngrams[0, order[contexts]]))
    for depth in range(1, len(ngrams)):
        nodes = np.flatnonzero(depths == depth)
        pointers = np.append(np.searchsorted(nodes, contexts), len(nodes))
        parents = parent_indices(pointers)
        n_children = np.diff(pointers)
        words = ngrams[depth, order[nodes]]
        last_words = np.append(0, words)[pointers[1:]] * (n_children > 0)
        discounted_totals = sums(counts[nodes], pointers) - discount * n_children
        probabilities = (counts[nodes] - discount) / counts[contexts][parents]

        arrays |= encode_sequence(f"pointers{depth - 1}", pointers)
        monotone_words = lengths_to_offsets(last_words)[parents] + words
        arrays |= encode_sequence(f"words{depth}", np.append(0, monotone_words))
        arrays[f"backoffs{depth - 1}"] = quantise(
            1 - discounted_totals / counts[contexts], bits
        )
        arrays[f"probabilities{depth}"] = quantise(probabilities, bits)
        contexts = nodes
    return arrays


def walk_trie(arrays: Arrays, windows: np.ndarray) -> np.ndarray:
    """Traverse the trie along the longest matching prefix of each column of ``windows``.

    In the result, row 2d holds the backoff code of the first d + 1 words, and row 2d + 1 holds one
    plus the probability code of the first d + 2 words. Both are 0 if the node is not in the trie.
    """
    order, n_windows = windows.shape
    codes = np.zeros((2 * (order - 1), n_windows), np.int64)
    # Track the context of each window that still matches; begins and ends delimit its children.
    active = np.arange(n_windows)
    contexts = np.zeros(n_windows, np.int64)
    begins = np.zeros(1, np.int64)
    ends = load_sequence(arrays, "words0").shape[:1]
    for depth, row in enumerate(windows):
        active, contexts, is_first = _sort_transitions(row, active, contexts)
        query_contexts = contexts[is_first]
        words = load_sequence(arrays, f"words{depth}")
        positions, found = words.successor(
            words.at(begins)[query_contexts] + row[active[is_first]]
        )
        found &= positions <= ends[query_contexts]

        nodes = positions[found] - 1
        transition_ids = np.cumsum(is_first) - 1
        matched = np.flatnonzero(found[transition_ids])
        active = active[matched]
        contexts = (np.cumsum(found) - 1)[transition_ids[matched]]
        if depth > 0:
            probabilities = arrays[f"probabilities{depth}"][nodes].astype(np.int64)
            codes[2 * depth - 1, active] = (probabilities + 1)[contexts]
        if depth < order - 1:
            codes[2 * depth, active] = arrays[f"backoffs{depth}"][nodes][contexts]
            pointers = load_sequence(arrays, f"pointers{depth}")
            begins = pointers.at(nodes)
            ends = pointers.at(nodes + 1)
    return codes


def count_prefixes(windows: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the sorted distinct prefixes of each length from 2, with counts in the last row."""
    active = np.arange(windows.shape[1])
    contexts = np.zeros(windows.shape[1], np.int64)
    for length, row in enumerate(windows, 1):
        active, _, is_first = _sort_transitions(row, active, contexts)
        group_starts = np.flatnonzero(is_first)
        contexts = np.cumsum(is_first)
        if length > 1:
            prefix_counts = np.full((len(windows) + 1, len(group_starts)), NO_WORD)
            prefix_counts[:length] = windows[:length].take(active[group_starts], axis=1)
            prefix_counts[-1] = np.diff(group_starts, append=len(active))
            yield prefix_counts


def sum_windows(windows: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the sorted distinct windows, with their summed ``counts`` in the last row.

    Windows that start with ``NO_WORD`` are dropped.
    """
    order = _lexicographic_order(windows)[np.count_nonzero(windows[0] == NO_WORD) :]
    return _sum_runs(windows.take(order, axis=1), counts[order])


def sum_prefixes(window_counts: np.ndarray, discount: float) -> np.ndarray:
    """Aggregate ``sum_windows`` output by prefix, keeping counts greater than ``discount``."""

    def aggregate_level(length: int) -> np.ndarray:
        summed = _sum_runs(window_counts[:length], window_counts[-1])
        summed = summed.compress(
            (summed[-2] != NO_WORD) & (summed[-1] > discount), axis=1
        )
        padding = np.full((len(window_counts) - len(summed), summed.shape[1]), NO_WORD)
        return np.vstack([summed[:-1], padding, summed[-1]])

    return np.hstack(
        [aggregate_level(length) for length in range(1, len(window_counts))]
    )


def _sum_runs(ngrams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    starts = np.flatnonzero(np.any([run_starts(row) for row in ngrams], axis=0))
    return np.vstack(
        [ngrams.take(starts, axis=1), sums(counts, np.append(starts, len(counts)))]
    )


def _lexicographic_order(ngrams: np.ndarray) -> np.ndarray:
    order = stable_argsort(ngrams[-1])
    for row in ngrams[-2::-1]:
        order = order[stable_argsort(row[order])]
    return order


def _sort_transitions(
    row: np.ndarray, active: np.ndarray, contexts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort active windows with a word in ``row`` by (context, word) and flag each group's start."""
    words = row[active]
    valid_indices = np.flatnonzero(words != NO_WORD)
    sort_keys = (
        contexts[valid_indices] * (int(words.max(initial=0)) + 1) + words[valid_indices]
    )
    order = stable_argsort(sort_keys)
    valid_indices = valid_indices[order]
    return active[valid_indices], contexts[valid_indices], run_starts(sort_keys[order])
