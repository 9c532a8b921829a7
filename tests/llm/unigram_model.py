"""Test helper for building a synthetic SentencePiece unigram model with custom scores."""

import struct

from glyphtide.llm.tokenizer_files import TokenizerFile

_NORMAL, _UNKNOWN = 1, 2


def _encode_field(field_number: int, payload: bytes) -> bytes:
    """Encode a length-delimited protobuf field. The payload must be shorter than 128 bytes."""
    return bytes([field_number << 3 | 2, len(payload)]) + payload


def make_unigram_model(scores: dict[str, float]) -> TokenizerFile:
    """Build a unigram model from piece scores, using SentencePiece defaults for all other settings."""
    entries = [
        ("<unk>", 0.0, _UNKNOWN),
        *[(*entry, _NORMAL) for entry in scores.items()],
    ]
    encoded_pieces = [
        _encode_field(
            1,
            _encode_field(1, piece.encode())
            + struct.pack("<BfBB", 2 << 3 | 5, score, 3 << 3, piece_type),
        )
        for piece, score, piece_type in entries
    ]
    return TokenizerFile("sentencepiece", b"".join(encoded_pieces))
