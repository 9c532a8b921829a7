"""Tests for the n-gram model against a dictionary-based reference implementation."""

import math
import os
import pickle
import random
import shutil
import time
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from glyphtide.llm.elias_fano import EliasFano
from glyphtide.llm.language_model import NgramModel, NgramSettings, _count_ngrams
from glyphtide.session import SHUFFLE_CLEANUP_SETTINGS, default_settings
from tests.compare import assert_same_rows, to_tuples
from tests.llm.corpora import (
    make_docs_df,
    edge_case_docs,
    random_text,
    with_conflicting_columns,
    split_words,
)

END_TOKEN = ""


@settings(deadline=None, database=None)
@given(st.data(), st.sampled_from([0, 5, 1000, 2**40, 2**63 - 2]))
def test_elias_fano_round_trips_values_and_finds_successors(data, max_value):
    int_lists = st.lists(st.integers(0, max_value) | st.integers(0, 20), max_size=300)
    values = np.sort(np.array(data.draw(int_lists), np.int64))
    targets = np.concatenate(
        [np.array(data.draw(int_lists), np.int64), values, values + 1]
    )
    encoded = EliasFano.encode(values)
    indices, found = encoded.successor(targets)
    assert np.array_equal(encoded.at(np.arange(len(values))), values)
    assert np.array_equal(indices, np.searchsorted(values, targets))
    assert np.array_equal(found, np.isin(targets, values))


def test_elias_fano_is_compact():
    values = np.sort(np.random.default_rng(0).integers(0, 2**27, 2**17))
    assert 8 * sum(part.nbytes for part in EliasFano.encode(values)) / len(values) < 16


class ReferenceModel:
    def __init__(self, texts, order, discount):
        self.order, self.discount = order, discount
        self.successors = {(): Counter()}
        for text in texts:
            for context, token in self.events(text):
                for start in range(len(context) + 1):
                    self.successors.setdefault(context[start:], Counter())[token] += 1

    def events(self, text):
        tokens = (END_TOKEN, *split_words(text, lower=True), END_TOKEN)
        return [
            (tokens[max(0, i - self.order + 1) : i], tokens[i])
            for i in range(1, len(tokens))
        ]

    def probability(self, context, token):
        counts = self.successors.get(context)
        if not context:
            return (counts[token] + 1) / (counts.total() + len(counts) + 1)
        backoff_prob = self.probability(context[1:], token)
        if counts is None:
            return backoff_prob
        backoff_mass = sum(min(count, self.discount) for count in counts.values())
        return (
            max(counts[token] - self.discount, 0) + backoff_mass * backoff_prob
        ) / counts.total()

    def score(self, text):
        events = self.events(text)
        return (
            len(events),
            sum(token in self.successors[()] for _, token in events),
            sum(math.log10(self.probability((), token)) for _, token in events),
            sum(math.log10(self.probability(*event)) for event in events),
        )


def _make_corpus(seed, size=60):
    rng = random.Random(seed)
    shapes = [(rng.randrange(40), rng.choice([2, 6, 200])) for _ in range(size)]
    return [
        (i, random_text(rng, *shape)) for i, shape in enumerate(shapes)
    ] + edge_case_docs()


@pytest.mark.parametrize(
    "chosen",
    [
        NgramSettings(),
        NgramSettings(discount=1.5),
        NgramSettings(order=2, discount=0.75, bits=16, shard_tokens=500),
        NgramSettings(order=4, discount=0.5, bits=16, shard_tokens=160),
    ],
)
def test_scores_match_reference_within_quantisation_error(spark, chosen):
    train_docs = _make_corpus(1)
    eval_docs = _make_corpus(2)
    reference = ReferenceModel(
        [text for _, text in train_docs], chosen.order, chosen.discount
    )
    rows = (
        NgramModel.fit(make_docs_df(spark, train_docs), chosen)
        .score(make_docs_df(spark, eval_docs))
        .collect()
    )
    quantisation_step = 12.75 / (2**chosen.bits - 1)
    assert len(rows) == len(eval_docs)
    for row in rows:
        *exact_fields, score = reference.score(dict(eval_docs)[row.doc_id])
        assert [row.n_tokens, row.n_known, row.base_score] == pytest.approx(
            exact_fields
        )
        assert row.score == pytest.approx(
            score, abs=row.n_tokens * (chosen.order - 1) * quantisation_step / 2
        )


def test_singleton_words_and_ngrams_are_stored_by_default(spark):
    docs_df = make_docs_df(spark, [(1, "each of these words occurs just once")])
    model = NgramModel.fit(docs_df)
    trie, (row,) = model.trie.open(0), model.score(docs_df).collect()
    assert [len(trie[f"probabilities{depth}"]) for depth in (1, 2)] == [8, 7]
    assert row.score > row.base_score + 1


def test_counts_are_hash_aggregated_to_one_row_per_ngram(spark):
    train_docs = _make_corpus(6)
    docs_df = make_docs_df(spark, train_docs).fillna("").repartition(3)
    counts_df = _count_ngrams(docs_df, NgramModel.fit(docs_df).vocabulary)
    successors = ReferenceModel(
        [text for _, text in train_docs], order=3, discount=0
    ).successors
    expected = [
        (len(context) + 1, n)
        for context, counts in successors.items()
        for n in counts.values()
    ]
    actual = [(np.count_nonzero(words), n) for *words, n in counts_df.collect()]
    assert Counter(actual) == Counter(expected)
    assert (
        "HashAggregate(keys=[word_0"
        in counts_df._jdf.queryExecution().executedPlan().toString()
    )


def test_sharding_and_shuffled_lookups_preserve_scores(spark):
    docs_df = make_docs_df(spark, _make_corpus(3))
    unsharded = NgramModel.fit(docs_df)
    sharded = NgramModel.fit(
        docs_df, replace(NgramSettings(), shard_tokens=150, mapped_bytes=0)
    )
    assert sharded.trie.count > 2 and all(
        len(contexts.counts) for contexts in sharded.layout.frequent
    )
    assert_same_rows(
        pickle.loads(pickle.dumps(sharded)).score(docs_df),
        to_tuples(unsharded.score(docs_df)),
    )


@pytest.mark.parametrize(
    "chosen", [NgramSettings(discount=1.5), NgramSettings(order=4, bits=16)]
)
def test_memory_mapped_vocabulary_with_shuffled_trie_preserves_scores(spark, chosen):
    train_df = make_docs_df(spark, _make_corpus(7))
    eval_df = make_docs_df(spark, _make_corpus(8))
    sharded = NgramModel.fit(
        train_df, replace(chosen, shard_tokens=150, mapped_bytes=6000)
    )
    assert sharded.vocabulary.shards.n_bytes < 6000 < sharded.trie.n_bytes
    assert_same_rows(
        sharded.score(eval_df),
        to_tuples(NgramModel.fit(train_df, chosen).score(eval_df)),
    )


def _list_shuffle_files(spark):
    block_files = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .getAllFiles()
    )
    return {
        path
        for path in block_files.mkString("\n").split("\n")
        if path.endswith(".data")
    }


def test_training_and_lookups_have_bounded_shuffle_bytes_per_token(spark):
    def shuffle_bytes_since(existing_files):
        return sum(map(os.path.getsize, _list_shuffle_files(spark) - existing_files))

    rng, n_tokens = random.Random(9), 300_000
    docs_df = make_docs_df(
        spark, [(i, random_text(rng, 999)) for i in range(n_tokens // 1000)]
    ).checkpoint()
    with default_settings(spark, dict.fromkeys(SHUFFLE_CLEANUP_SETTINGS, "false")):
        existing_files = _list_shuffle_files(spark)
        model = NgramModel.fit(docs_df, NgramSettings(mapped_bytes=200_000))
        assert shuffle_bytes_since(existing_files) < 12 * n_tokens
        existing_files = _list_shuffle_files(spark)
        assert sum(row.n_known for row in model.score(docs_df).collect()) == n_tokens
        assert shuffle_bytes_since(existing_files) < 25 * n_tokens


def test_training_and_shuffled_lookups_clean_up_shuffle_files(spark):
    docs_df = make_docs_df(spark, _make_corpus(10)).checkpoint()
    existing_files = _list_shuffle_files(spark)
    scores_df = NgramModel.fit(docs_df, NgramSettings(mapped_bytes=0)).score(docs_df)
    assert len(scores_df.collect()) == len(_make_corpus(10))
    deadline = time.monotonic() + 10
    while _list_shuffle_files(spark) - existing_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert _list_shuffle_files(spark) <= existing_files


@pytest.mark.parametrize(
    "chosen", [NgramSettings(), NgramSettings(discount=0.5, shard_tokens=150)]
)
def test_model_loaded_from_copied_directory_preserves_scores(spark, tmp_path, chosen):
    fitted = NgramModel.fit(
        make_docs_df(spark, _make_corpus(4)), chosen, str(tmp_path / "model")
    )
    copy_path = shutil.copytree(tmp_path / "model", tmp_path / "copy")
    loaded = NgramModel.load(spark, str(copy_path))
    docs_df = make_docs_df(spark, _make_corpus(5))
    assert loaded.trie.folder.endswith("/copy/trie")
    assert_same_rows(loaded.score(docs_df), to_tuples(fitted.score(docs_df)))


def test_loading_incomplete_model_raises(spark, tmp_path):
    (tmp_path / "trie").mkdir()
    with pytest.raises(FileNotFoundError):
        NgramModel.load(spark, str(tmp_path))


def test_long_text_is_fitted_and_scored_without_truncation(spark):
    docs_df = with_conflicting_columns(
        make_docs_df(spark, [(1, "a b " * 900_000)]), "score", "count", "shard"
    )
    (row,) = NgramModel.fit(docs_df).score(docs_df).collect()
    assert row.n_tokens == row.n_known == 1_800_001
    assert row.base_score < -500_000 and -30 < row.score < 0


def test_empty_input(spark):
    model = NgramModel.fit(make_docs_df(spark, []))
    assert model.score(make_docs_df(spark, [])).collect() == []
    assert to_tuples(model.score(make_docs_df(spark, [(1, "new words")]))) == [
        (1, 3, 0, 0.0, 0.0)
    ]
