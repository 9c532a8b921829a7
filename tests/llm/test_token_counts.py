"""Tests for token counts against the tokenizer libraries, and for cache hits and misses."""

import random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from glyphtide.llm.token_counts import CACHE_SCHEMA, count_tokens
from glyphtide.llm.tokenizer_files import TokenizerFile
from glyphtide.sources.commits import AppendTable
from tests.compare import assert_same_rows
from tests.llm.corpora import make_docs_df, edge_case_docs, with_conflicting_columns

BYTE_BPE = "byte_bpe_50k.json"


@pytest.mark.parametrize("name", [BYTE_BPE, "word_bpe_49k.json", "piece_bpe_32k.model"])
def test_counts_match_tokenizer_library(spark, tmp_path, name):
    tokenizer = TokenizerFile.read(name)
    rng = random.Random(1)
    parts = [*"    \n\t\x1c\x85\xa0 　 é'.7€", "'s", "the", "Word", "<|endoftext|>"]
    docs = [(i, "".join(rng.choices(parts, k=rng.randrange(30)))) for i in range(1500)]
    docs += [
        *edge_case_docs(),
        (9003, "another text under a used id"),
        (-1, "very long " * 30_000),
    ]
    texts = [text or "" for _, text in docs]
    if tokenizer.library == "tokenizers":
        model = Tokenizer.from_buffer(tokenizer.content)
        encoded = model.encode_batch(texts, add_special_tokens=False)
    else:
        encoded = SentencePieceProcessor(model_proto=tokenizer.content).encode(texts)

    docs_df = with_conflicting_columns(
        make_docs_df(spark, docs), "n_tokens", "row_key", "content_digest"
    )
    expected = [
        (doc_id, len(text.encode()), len(ids), False)
        for (doc_id, _), text, ids in zip(docs, texts, encoded)
    ]
    assert_same_rows(count_tokens(docs_df, tokenizer, str(tmp_path)), expected)


@pytest.mark.usefixtures("any_join_plan")
def test_only_distinct_cache_misses_are_encoded_and_appended(spark, tmp_path):
    cache = AppendTable(spark, str(tmp_path), CACHE_SCHEMA)

    def run(tokenizer_name, *texts):
        docs_df = make_docs_df(spark, enumerate(texts))
        counts_df = count_tokens(
            docs_df, TokenizerFile.read(tokenizer_name), str(tmp_path)
        )
        return [
            row.was_cached for row in sorted(counts_df.collect())
        ], cache.read().count()

    assert run(BYTE_BPE) == ([], 0)
    assert run(BYTE_BPE, "one", "one", None, "") == ([False] * 4, 2)
    assert run(BYTE_BPE, "one", "two", None) == ([True, False, True], 3)
    assert run("piece_bpe_32k.model", "one") == ([False], 4)


def test_cache_hit_sharing_doc_id_with_miss_is_not_appended_again(spark, tmp_path):
    tokenizer = TokenizerFile.read(BYTE_BPE)
    count_tokens(make_docs_df(spark, [(1, "one")]), tokenizer, str(tmp_path))
    docs_df = make_docs_df(
        spark, [(7, "one"), (7, "one two"), (None, "a"), (None, "a b c")]
    )
    expected = [
        (7, 3, 1, True),
        (7, 7, 2, False),
        (None, 1, 1, False),
        (None, 5, 3, False),
    ]
    assert_same_rows(count_tokens(docs_df, tokenizer, str(tmp_path)), expected)
    assert AppendTable(spark, str(tmp_path), CACHE_SCHEMA).read().count() == 4
