"""Suffix arrays and longest common prefix (LCP) arrays for batches of sequences."""

import numpy as np

from glyphtide.llm.arrays import parent_indices, run_starts, stable_argsort


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of non-negative ``symbols``. The last symbol must be unique.

    Uses prefix doubling (Manber and Myers, 1993): each round doubles the prefix length and sorts
    only the suffixes that are still tied. Typical prose takes two or three rounds, and the worst
    case takes O(log n) rounds.
    """
    size = len(symbols)
    suffixes = np.arange(size)
    slots = np.arange(size)
    ranks = np.zeros(size, np.int64)
    keys, prefix_len = symbols, 1
    while len(slots):
        order = stable_argsort(keys)
        starts = suffixes[slots] = suffixes[slots][order]
        is_first = run_starts(keys[order])
        ranks[starts] = np.maximum.accumulate(slots * is_first)

        is_tied = ~(is_first & np.roll(is_first, -1))
        slots, starts = slots[is_tied], starts[is_tied]
        keys = ranks[starts] * size + ranks[starts + prefix_len]
        prefix_len = 2 * prefix_len
    return suffixes


def lcp_array(symbols: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix and its predecessor, in sorted order.

    If two adjacent suffixes are preceded by the same symbol, their LCP follows from a longer match.
    Only irreducible LCPs are computed directly, and their sum is small (Kärkkäinen et al., 2009).
    """
    size = len(symbols)
    predecessors = np.roll(suffixes, 1)
    is_irreducible = run_starts(symbols[suffixes - 1]) & ~run_starts(symbols[suffixes])
    starts, prev = suffixes[is_irreducible], predecessors[is_irreducible]

    match_ends, n_compared = np.arange(size), 0
    while len(starts):
        steps = n_compared + np.arange(min(n_compared + 1, size // len(starts)))
        left, right = (
            symbols.take(pos[:, None] + steps, mode="clip") for pos in (starts, prev)
        )
        mismatches = left != right
        is_done = mismatches.any(axis=1)
        match_ends[starts[is_done]] += n_compared + mismatches[is_done].argmax(axis=1)
        starts, prev, n_compared = (
            starts[~is_done],
            prev[~is_done],
            n_compared + len(steps),
        )
    return np.maximum.accumulate(match_ends)[suffixes] - suffixes


def repeat_lengths(codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the length of the longest repeat starting at each position, within its own sequence.

    This equals the depth of the innermost LCP interval containing that position's suffix.
    """
    # Give each sequence a disjoint alphabet and its own sentinel so matches cannot cross sequences.
    alphabet_size = int(codes.max(initial=0)) + 2
    padded_offsets = offsets + np.arange(len(offsets))
    symbols = parent_indices(padded_offsets) * alphabet_size + np.insert(
        codes + 1, offsets[1:], 0
    )

    suffixes = suffix_array(symbols)
    lcp = lcp_array(symbols, suffixes)
    lengths = np.empty(len(symbols), np.int64)
    lengths[suffixes] = np.maximum(lcp, np.roll(lcp, -1))
    return np.delete(lengths, padded_offsets[1:] - 1)
