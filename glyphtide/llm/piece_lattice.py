"""Subword segmentation lattice with n-best path search.

A forward Viterbi pass computes the best path score up to each node. A backward A* search uses these
scores as an exact heuristic, so it yields complete paths in score order without unnecessary
expansions (Soong and Huang, 1991).

The lattice is built over chunks: text spans delimited by boundaries that no piece can cross.
"""

import heapq
from collections.abc import Iterator
from itertools import accumulate, count

import numpy as np
import pyarrow as pa

from glyphtide.llm.arrays import lengths_to_offsets
from glyphtide.llm.piece_vocabulary import IMPOSSIBLE_SCORE, PieceVocabulary

# Sentinel for each chunk's start node. It is not a valid code point, so no piece can span it.
_CHUNK_START = 0x110000


class Lattice:
    """Segmentation lattices for a batch of non-empty chunks, with the forward pass precomputed.

    Each chunk has a start node and one node after each character. ``best_ids`` and ``best_scores``
    describe each chunk's best path, and ``margins`` holds the score gap to its second-best path.
    """

    def __init__(
        self, vocabulary: PieceVocabulary, characters: np.ndarray, offsets: np.ndarray
    ):
        self._vocabulary = vocabulary
        self._characters = np.insert(characters, offsets, _CHUNK_START)
        bounds = offsets + np.arange(len(offsets))
        self._starts = bounds[:-1]
        self._ends = bounds[1:] - 1
        self._pieces = self._match_pieces()
        self._forward, best_lengths, node_margins = self._viterbi()

        path = self._trace_back(best_lengths)
        path_offsets = np.searchsorted(path, bounds)
        pieces = self._pieces[path, best_lengths[path] - 1]
        ids, id_counts = vocabulary.spell(pieces, self._characters[path])
        self.best_ids = pa.ListArray.from_arrays(
            lengths_to_offsets(id_counts)[path_offsets], ids
        )
        self.best_scores = self._forward[self._ends]
        self.margins = np.minimum.reduceat(node_margins[path], path_offsets[:-1])

    def best_paths(self, chunks: np.ndarray) -> Iterator[tuple[int, list[list[int]]]]:
        """Yield (score, ids per chunk) for all paths through the concatenated chunks, best first."""
        starts = self._starts[chunks].tolist()
        ends = self._ends[chunks].tolist()
        prefix_scores = [0, *accumulate(self.best_scores[chunks].tolist())]
        counter, edge_cache = count(), {}
        # Break ties in favour of the entry closest to the start, so they cause no extra expansions.
        queue = [(-prefix_scores[-1], len(ends) - 1, ends[-1], next(counter), 0, None)]
        while queue:
            _, chunk_index, node, _, score, tail = heapq.heappop(queue)
            if node == starts[chunk_index]:
                if chunk_index == 0:
                    yield score, self._spell(tail, len(ends))
                    continue
                chunk_index, node = chunk_index - 1, ends[chunk_index - 1]
            if node not in edge_cache:
                edge_cache[node] = self._edges_into(node)
            for prev_node, piece, piece_score, forward_score in edge_cache[node]:
                estimate = (
                    prefix_scores[chunk_index] + forward_score + piece_score + score
                )
                path = (chunk_index, node, piece, tail)
                entry = (
                    -estimate,
                    chunk_index,
                    prev_node,
                    next(counter),
                    score + piece_score,
                    path,
                )
                heapq.heappush(queue, entry)

    def _match_pieces(self) -> np.ndarray:
        """Build a matrix where [node, n - 1] is the id of the n-character piece ending at node."""
        vocabulary = self._vocabulary
        shape = (len(self._characters), vocabulary.longest_piece)
        pieces = np.full(shape, vocabulary.no_piece, vocabulary.node_pieces.dtype)
        nodes = np.flatnonzero(self._characters != _CHUNK_START)
        states = np.zeros(len(nodes), np.int64)
        for column in pieces.T:
            states = vocabulary.step(states, self._characters[nodes])
            matched = np.flatnonzero(states)
            nodes, states = nodes[matched], states[matched]
            column[nodes] = vocabulary.node_pieces[states]
            nodes += 1
        pieces[pieces[:, 0] == vocabulary.no_piece, 0] = vocabulary.unknown_id
        return pieces

    def _viterbi(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compute each node's best score, and the length and margin of its best incoming piece."""
        forward, best_lengths, margins = np.zeros((3, len(self._characters)), np.int64)
        nodes, ends = self._starts, self._ends
        for depth in count(1):
            is_active = nodes < ends
            nodes = nodes[is_active] + 1
            ends = ends[is_active]
            if not len(nodes):
                return forward, best_lengths, margins
            pieces = self._pieces[nodes, :depth].T
            prev_nodes = nodes - np.arange(1, len(pieces) + 1)[:, None]
            path_scores = forward[prev_nodes] + self._vocabulary.scores[pieces]
            best_indices = path_scores.argmax(axis=0), np.arange(len(nodes))
            forward[nodes] = best_scores = path_scores[best_indices]
            best_lengths[nodes] = best_indices[0] + 1
            path_scores[best_indices] = IMPOSSIBLE_SCORE
            margins[nodes] = best_scores - path_scores.max(axis=0)

    def _trace_back(self, best_lengths: np.ndarray) -> np.ndarray:
        """Backtrack the best paths and return the end node of each piece, in ascending order."""
        on_path = np.zeros(len(best_lengths), bool)
        nodes = self._ends
        while len(nodes := nodes[best_lengths[nodes] > 0]):
            on_path[nodes] = True
            nodes = nodes - best_lengths[nodes]
        return np.flatnonzero(on_path)

    def _edges_into(self, node: int) -> list[tuple[int, int, int, int]]:
        scores = self._vocabulary.scores
        no_piece = self._vocabulary.no_piece
        return [
            (
                node - length,
                piece,
                scores.item(piece),
                self._forward.item(node - length),
            )
            for length, piece in enumerate(self._pieces[node].tolist(), 1)
            if piece != no_piece
        ]

    def _spell(self, path: tuple | None, n_chunks: int) -> list[list[int]]:
        ids = [[] for _ in range(n_chunks)]
        while path:
            chunk_index, node, piece, path = path
            if piece == self._vocabulary.unknown_id:
                fallback_ids, _ = self._vocabulary.spell(
                    np.array([piece]), self._characters[[node]]
                )
                ids[chunk_index] += fallback_ids.tolist()
            else:
                ids[chunk_index].append(piece)
        return ids
