"""Array-backed SentencePiece vocabulary: a lookup trie, piece scores and surface forms."""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

# Scores are fixed-point multiples of 1 / SCORE_SCALE, so sums and tie comparisons are exact.
SCORE_SCALE = 1 << 24
IMPOSSIBLE_SCORE = -(1 << 60)

_SPACE_MARK = "▁"
_UNKNOWN_TEXT = " ⁇ "
_UNKNOWN_PENALTY = 10.0
_CODE_POINT_BITS = 21
_PAIR_BITS = 10


def code_points(text: str) -> np.ndarray:
    """Convert text to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


@dataclass(frozen=True)
class PieceVocabulary:
    """Lookup tables for encoding and decoding with a SentencePiece model.

    Node 0 is the trie root, and edge i leads to node i + 1. The sentinel id ``no_piece``, one past
    the last valid id, indicates that no piece matches.
    """

    edges: pd.Index
    node_pieces: np.ndarray
    longest_piece: int
    adjacent_pairs: np.ndarray
    scores: np.ndarray
    unknown_id: int
    byte_ids: np.ndarray | None
    surfaces: pa.Array
    adds_space: bool

    @classmethod
    def of(cls, model: SentencePieceProcessor) -> "PieceVocabulary":
        """Index the pieces of a unigram or BPE model."""
        ids = range(model.get_piece_size())
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        pieces = {
            i: model.id_to_piece(i)
            for i in ids
            if not any(check(i) for check in special_checks)
        }

        edges, terminal_nodes = {}, {}
        adjacent_pairs = np.zeros(1 << 2 * _PAIR_BITS, bool)
        for piece_id, piece in pieces.items():
            node = 0
            for character in piece:
                node = edges.setdefault(
                    node << _CODE_POINT_BITS | ord(character), len(edges) + 1
                )
            terminal_nodes[node] = piece_id
            adjacent_pairs[_pair_slots(code_points(piece))] = True
        node_pieces = np.full(len(edges) + 1, len(ids), np.min_scalar_type(len(ids)))
        node_pieces[list(terminal_nodes)] = list(terminal_nodes.values())

        byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        return cls(
            edges=pd.Index(list(edges), dtype=np.int64),
            node_pieces=node_pieces,
            longest_piece=max(map(len, pieces.values())),
            adjacent_pairs=adjacent_pairs,
            scores=_piece_scores(model, list(pieces)),
            unknown_id=model.unk_id(),
            byte_ids=byte_ids if model.is_byte(int(byte_ids[0])) else None,
            surfaces=pa.array(
                [_surface_bytes(model, piece_id) for piece_id in ids], pa.large_binary()
            ),
            adds_space=model.normalize("a").startswith(_SPACE_MARK),
        )

    @property
    def no_piece(self) -> int:
        """The sentinel id for no matching piece. Its score is ``IMPOSSIBLE_SCORE``."""
        return len(self.surfaces)

    def step(self, nodes: np.ndarray, characters: np.ndarray) -> np.ndarray:
        """Advance each trie node by one character, returning 0 where there is no transition."""
        return self.edges.get_indexer(nodes << _CODE_POINT_BITS | characters) + 1

    def may_join(self, characters: np.ndarray) -> np.ndarray:
        """Flag adjacent character pairs that may occur in a piece. There are no false negatives."""
        return self.adjacent_pairs[_pair_slots(characters)]

    def spell(
        self, pieces: np.ndarray, characters: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply byte fallback to ``pieces``, returning the ids and the number of ids per piece.

        ``characters`` holds the last character of each piece. If the model has byte pieces, each
        unknown character expands to the ids of its UTF-8 bytes.
        """
        id_counts = np.ones(len(pieces), np.int64)
        is_unknown = pieces == self.unknown_id
        if self.byte_ids is None or not is_unknown.any():
            return pieces.astype(np.int32), id_counts
        unknown_chars = characters[is_unknown]
        id_counts[is_unknown] = 1 + np.searchsorted(
            [0x80, 0x800, 0x10000], unknown_chars, side="right"
        )
        ids = np.repeat(pieces.astype(np.int32), id_counts)
        utf8_bytes = unknown_chars.tobytes().decode("utf-32-le").encode()
        ids[ids == self.unknown_id] = self.byte_ids[np.frombuffer(utf8_bytes, np.uint8)]
        return ids, id_counts

    def decode(self, sequences: pa.ListArray) -> pa.Array:
        """Decode each id list to text, or to null if the list is null or has a null or invalid id."""
        ids = sequences.values
        is_known = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, self.no_piece))
        surfaces = self.surfaces.take(pc.if_else(is_known, ids, None))
        joined = pc.binary_join(
            type(sequences).from_arrays(sequences.offsets, surfaces),
            pa.scalar(b"", surfaces.type),
        )
        prefix = b" " if self.adds_space else b""
        texts = pc.if_else(sequences.is_valid(), joined, None).to_pylist()
        decoded = [
            text and text.removeprefix(prefix).decode(errors="replace")
            for text in texts
        ]
        return pa.array(decoded, pa.string())


def _pair_slots(characters: np.ndarray) -> np.ndarray:
    low_bits = characters & ((1 << _PAIR_BITS) - 1)
    return low_bits[:-1] << _PAIR_BITS | low_bits[1:]


def _piece_scores(model: SentencePieceProcessor, piece_ids: list[int]) -> np.ndarray:
    """Return fixed-point natural-log probabilities, indexed by piece id.

    BPE models store merge ranks instead of probabilities. Summing ranks would favour splitting even
    the most frequent words, so BPE pieces are assigned probabilities from Zipf's law instead.
    """
    log_probabilities = np.array([model.get_score(piece_id) for piece_id in piece_ids])
    if np.array_equal(log_probabilities, np.round(log_probabilities)):
        weights = 1 / (1 + np.array(piece_ids))
        log_probabilities = np.log(weights / weights.sum())
    scores = np.full(model.get_piece_size() + 1, IMPOSSIBLE_SCORE)
    scores[piece_ids] = np.round(log_probabilities * SCORE_SCALE)
    scores[model.unk_id()] = round(
        (log_probabilities.min() - _UNKNOWN_PENALTY) * SCORE_SCALE
    )
    return scores


def _surface_bytes(model: SentencePieceProcessor, piece_id: int) -> bytes:
    piece = model.id_to_piece(piece_id)
    if model.is_byte(piece_id):
        return bytes([int(piece[1:-1], 16)])
    if model.is_control(piece_id):
        return b""
    if model.is_unknown(piece_id):
        return _UNKNOWN_TEXT.encode()
    return piece.replace(_SPACE_MARK, " ").encode()
