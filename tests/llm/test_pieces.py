"""Tests for n-best segmentation against exhaustive search and the SentencePiece library."""

import random

import pytest
from sentencepiece import SentencePieceProcessor

from glyphtide.llm.piece_vocabulary import SCORE_SCALE, PieceVocabulary
from glyphtide.llm.pieces import decode_pieces, encode_pieces, explode_segmentations
from glyphtide.llm.tokenizer_files import TokenizerFile
from glyphtide.sources.parquet import from_tuples
from tests.llm.corpora import make_docs_df, edge_case_docs, with_conflicting_columns
from tests.llm.unigram_model import make_unigram_model


@pytest.fixture(scope="module")
def model():
    return TokenizerFile.read("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def processor(model):
    return SentencePieceProcessor(model_proto=model.content)


def _collect_ranked_segmentations(spark, model, texts, n_best):
    rows = explode_segmentations(
        encode_pieces(make_docs_df(spark, enumerate(texts)), model, n_best)
    ).collect()
    rows.sort(key=lambda row: row.rank)
    return [
        [row for row in rows if row.doc_id == doc_id] for doc_id in range(len(texts))
    ]


def _all_segmentations(processor, text):
    if not text:
        yield ()
    for end in range(1, len(text) + 1):
        if (piece_id := processor.piece_to_id(text[:end])) != processor.unk_id():
            yield from (
                (piece_id, *rest) for rest in _all_segmentations(processor, text[end:])
            )


def test_n_best_matches_exhaustive_search(spark, model, processor):
    texts = [
        "a",
        "the",
        "into it",
        "of the sea",
        "aaaaaaa",
        "in in in",
        "x   y",
        "étérnité",
    ]
    piece_scores = PieceVocabulary.of(processor).scores / SCORE_SCALE
    for text, rows in zip(texts, _collect_ranked_segmentations(spark, model, texts, 7)):
        paths = _all_segmentations(processor, processor.normalize(text))
        path_scores = {path: piece_scores[list(path)].sum() for path in paths}
        assert [row.score for row in rows] == sorted(
            path_scores.values(), reverse=True
        )[:7]
        assert all(path_scores.pop(tuple(row.piece_ids)) == row.score for row in rows)


def test_unigram_n_best_matches_sentencepiece(spark):
    rng = random.Random(1)
    stems = {"".join(rng.choices("abc", k=rng.randint(2, 4))) for _ in range(40)}
    pieces = [
        "▁",
        "a",
        "b",
        "c",
        *sorted(stems),
        *[f"▁{stem}" for stem in sorted(stems)[::2]],
    ]
    model = make_unigram_model({piece: -rng.uniform(2, 9) for piece in pieces})
    processor = SentencePieceProcessor(model_proto=model.content)
    texts = ["".join(rng.choices("aabbc ", k=2 * size)) + "a" for size in range(40)]
    for text, rows in zip(texts, _collect_ranked_segmentations(spark, model, texts, 5)):
        paths = processor.nbest_encode_as_ids(text, 5)
        expected = [sum(map(processor.get_score, ids)) for ids in paths]
        assert [row.score for row in rows] == pytest.approx(expected, abs=1e-3)
        assert {processor.decode(row.piece_ids) for row in rows} == {
            " ".join(text.split())
        }


def test_every_segmentation_decodes_to_original_text(spark, model, processor):
    docs_df = with_conflicting_columns(
        make_docs_df(spark, edge_case_docs()), "score", "piece_ids", "rank"
    )
    encoded_df = encode_pieces(docs_df, model, 4).withColumnRenamed("text", "original")
    rows = decode_pieces(explode_segmentations(encoded_df), model).collect()
    assert sum(row.rank == 1 for row in rows) == len(edge_case_docs())
    for row in rows:
        assert row.lossless and row.text == processor.decode(row.piece_ids) == (
            row.original or ""
        )
        assert row.original or (row.rank, row.score, row.piece_ids) == (1, 0.0, [])


def test_long_texts_with_many_tied_scores(spark, model):
    texts = ["a" * 5001, "so it goes " * 300_000]
    for row in (
        encode_pieces(make_docs_df(spark, enumerate(texts)), model, 3)
        .drop("piece_ids")
        .collect()
    ):
        first, second = row.alternatives
        assert row.lossless and row.score >= first.score >= second.score
        assert first.edits and first.edits != second.edits


def test_encoding_literal_whitespace_marker_is_lossy(spark, model):
    assert not encode_pieces(make_docs_df(spark, [(1, "a▁b")]), model).first().lossless


def test_decoding_edge_case_ids(spark, model, processor):
    word_id = processor.piece_to_id("▁the")
    byte_id = processor.piece_to_id("<0xE4>")
    cases = [
        None,
        [word_id, None],
        [-1],
        [32_000],
        [],
        [1, word_id, word_id, 2],
        [byte_id],
    ]
    cases_df = from_tuples(
        spark, {"case": "int", "piece_ids": "array<int>"}, enumerate(cases)
    )
    decoded = [
        row.text for row in decode_pieces(cases_df, model).orderBy("case").collect()
    ]
    assert decoded == [None, None, None, None, "", "the the", "�"]


def test_empty_input(spark, model):
    assert (
        explode_segmentations(
            encode_pieces(make_docs_df(spark, []), model, 2)
        ).collect()
        == []
    )
