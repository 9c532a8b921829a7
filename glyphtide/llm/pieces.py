"""N-best SentencePiece encoding and decoding of documents.

Multiple segmentations per text are used for subword regularisation (Kudo, 2018). Documents are
encoded independently, so the job is a single scan with no shuffle.
"""

from collections.abc import Callable, Iterator
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    col,
    concat,
    inline,
    lit,
    reverse,
    size,
    struct,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_type
from sentencepiece import SentencePieceProcessor

from glyphtide.llm.arrays import bounded_slices, lengths_to_offsets, sums
from glyphtide.llm.columns import text_or_empty, with_fields
from glyphtide.llm.piece_lattice import Lattice
from glyphtide.llm.piece_vocabulary import SCORE_SCALE, PieceVocabulary, code_points
from glyphtide.llm.tokenizer_files import TokenizerFile

_IDS_TYPE = pa.list_(pa.int32())
_EDIT_TYPE = pa.struct(
    {"start": pa.int32(), "length": pa.int32(), "piece_ids": _IDS_TYPE}
)
_ALTERNATIVES_TYPE = pa.list_(
    pa.struct({"score": pa.float64(), "edits": pa.list_(_EDIT_TYPE)})
)
_ENCODING_TYPE = pa.struct(
    {
        "piece_ids": _IDS_TYPE,
        "score": pa.float64(),
        "alternatives": _ALTERNATIVES_TYPE,
        "lossless": pa.bool_(),
    }
)
# The lattice and its forward pass use about 50 times as much memory as the input text.
_SLICE_BYTES = 1 << 20


def encode_pieces(docs: DataFrame, model: TokenizerFile, n_best: int = 1) -> DataFrame:
    """Add the ``n_best`` most probable segmentations of each document's full text.

    - ``piece_ids``, ``score``: the best segmentation and its natural-log probability.
    - ``alternatives``: up to ``n_best - 1`` further segmentations, best first. Each has a ``score``
      and ``edits`` relative to the best segmentation, which ``explode_segmentations`` applies.
    - ``lossless``: whether the text round-trips through decoding. False if normalisation changes
      the text, the model cannot represent it, or it contains U+2581, the whitespace marker.

    For unigram models, the segmentations match the SentencePiece library's. BPE models have no
    probabilities, so scores are derived from the merge order. The best segmentation is then valid
    but may differ from the result of greedy merging.

    Tie-breaking depends only on the text, so duplicate rows get identical results. A null or empty
    text has a single empty segmentation with score 0. Only the ``text`` column is read.
    """
    if n_best < 1:
        raise ValueError("n_best must be at least 1")
    load_model = _broadcast_model(docs, model)

    @arrow_udf(from_arrow_type(_ENCODING_TYPE))
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor, vocabulary = load_model()
        for texts in batches:
            for batch_slice in bounded_slices(texts, _SLICE_BYTES):
                yield _encode(texts[batch_slice], processor, vocabulary, n_best)

    return with_fields(docs, encode(text_or_empty()), _ENCODING_TYPE.names)


def explode_segmentations(encoded: DataFrame) -> DataFrame:
    """Explode ``encode_pieces`` output into one row per segmentation, with a 1-based ``rank``."""

    def apply_edit(ids: Column, edit: Column) -> Column:
        suffix = F.slice(ids, edit["start"] + edit["length"] + 1, size(ids))
        return concat(F.slice(ids, 1, edit["start"]), edit["piece_ids"], suffix)

    def build_segmentation(rank: Column, score: Column, ids: Column) -> Column:
        return struct(rank.alias("rank"), score.alias("score"), ids.alias("piece_ids"))

    def expand_alternative(alternative: Column, index: Column) -> Column:
        ids = aggregate(reverse(alternative["edits"]), col("piece_ids"), apply_edit)
        return build_segmentation(index + 2, alternative["score"], ids)

    best = array(build_segmentation(lit(1), col("score"), col("piece_ids")))
    ranked = concat(best, transform("alternatives", expand_alternative))
    with_segmentations = encoded.withColumn("alternatives", ranked).drop(
        "rank", "score", "piece_ids"
    )
    return with_segmentations.select("*", inline("alternatives")).drop("alternatives")


def decode_pieces(df: DataFrame, model: TokenizerFile) -> DataFrame:
    """Decode ``piece_ids`` into a ``text`` column.

    The text is null if the list is null or contains a null or out-of-range id. Control pieces
    decode to the empty string, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    load_model = _broadcast_model(df, model)

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        _, vocabulary = load_model()
        yield from map(vocabulary.decode, batches)

    return df.withColumn("text", decode("piece_ids"))


def _broadcast_model(
    df: DataFrame, model: TokenizerFile
) -> Callable[[], tuple[SentencePieceProcessor, PieceVocabulary]]:
    """Index the model once, broadcast it with its code, and return a loader for tasks to call."""
    if model.library != "sentencepiece":
        raise ValueError("a SentencePiece model is needed")
    processor = SentencePieceProcessor(model_proto=model.content)
    pickled = cloudpickle.dumps((processor, PieceVocabulary.of(processor)))
    broadcast = df.sparkSession.sparkContext.broadcast(pickled)
    return lambda: cloudpickle.loads(broadcast.value)


def _encode(
    texts: pa.Array,
    processor: SentencePieceProcessor,
    vocabulary: PieceVocabulary,
    n_best: int,
) -> pa.StructArray:
    normalised = [processor.normalize(text) for text in texts.to_pylist()]
    lattice, chunks, text_offsets = _build_chunk_lattice(normalised, vocabulary)

    ids_per_chunk = lattice.best_ids.take(chunks)
    id_offsets = ids_per_chunk.offsets.to_numpy()
    piece_ids = pa.ListArray.from_arrays(id_offsets[text_offsets], ids_per_chunk.values)
    ids = ids_per_chunk.values.to_numpy()
    margins = lattice.margins[chunks]
    scores = sums(lattice.best_scores[chunks], text_offsets)

    def iter_alternatives(first: int, end: int, score: int) -> Iterator[dict]:
        # Search only the n_best - 1 chunks with the smallest margins. A path that deviates in any
        # other chunk cannot outscore the best single change to any of these.
        positions = first + _smallest_indices(margins[first:end], n_best - 1)
        if not len(positions):
            return
        starts = (id_offsets[positions] - id_offsets[first]).tolist()
        best_ids = [
            ids[id_offsets[pos] : id_offsets[pos + 1]].tolist() for pos in positions
        ]
        other_chunks_score = score - int(lattice.best_scores[chunks[positions]].sum())
        for path_score, path in lattice.best_paths(chunks[positions]):
            changes = zip(starts, best_ids, path, strict=True)
            if edits := [
                (start, len(old), new) for start, old, new in changes if new != old
            ]:
                yield {
                    "score": (other_chunks_score + path_score) / SCORE_SCALE,
                    "edits": edits,
                }

    alternatives = [
        list(islice(iter_alternatives(first, end, score), n_best - 1))
        for (first, end), score in zip(
            pairwise(text_offsets), scores.tolist(), strict=True
        )
    ]
    lossless = pc.equal(vocabulary.decode(piece_ids), texts)
    fields = [
        piece_ids,
        scores / SCORE_SCALE,
        pa.array(alternatives, _ALTERNATIVES_TYPE),
        lossless,
    ]
    return pa.StructArray.from_arrays(fields, _ENCODING_TYPE.names)


def _build_chunk_lattice(
    texts: list[str], vocabulary: PieceVocabulary
) -> tuple[Lattice, np.ndarray, np.ndarray]:
    """Return a lattice of deduplicated chunks, the texts' chunk indices, and per-text offsets."""
    characters = code_points("".join(texts))
    offsets = lengths_to_offsets([len(text) for text in texts])
    is_boundary = np.ones(len(characters) + 1, bool)
    is_boundary[1:-1] = ~vocabulary.may_join(characters)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)

    buffers = [
        None,
        pa.py_buffer(boundaries * characters.itemsize),
        pa.py_buffer(characters),
    ]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(boundaries) - 1, buffers
    ).dictionary_encode()
    distinct_chunks = encoded.dictionary
    distinct_offsets = lengths_to_offsets(
        pc.binary_length(distinct_chunks).to_numpy() // characters.itemsize
    )
    chunk_characters = np.frombuffer(
        distinct_chunks.buffers()[2] or b"", characters.dtype, distinct_offsets[-1]
    )
    lattice = Lattice(vocabulary, chunk_characters, distinct_offsets)
    return lattice, encoded.indices.to_numpy(), np.searchsorted(boundaries, offsets)


def _smallest_indices(values: np.ndarray, count: int) -> np.ndarray:
    """Return the sorted indices of the ``count`` smallest values, breaking ties by lowest index."""
    if len(values) <= count:
        return np.arange(len(values))
    candidates = np.flatnonzero(values <= np.partition(values, count - 1)[count - 1])
    return np.sort(candidates[np.argsort(values[candidates], kind="stable")[:count]])
