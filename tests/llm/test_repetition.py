"""Tests for repetition metrics against a brute-force comparison of all suffixes."""

import random
from itertools import groupby
from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from glyphtide.llm.repetition import RepetitionRules, evaluate_repetition
from glyphtide.llm.suffix_array import lcp_array, suffix_array
from tests.llm.corpora import (
    make_docs_df,
    edge_case_docs,
    random_text,
    with_conflicting_columns,
    split_words,
)


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.integers(1, 3), max_size=70))
def test_suffix_and_lcp_arrays_match_brute_force(symbols):
    symbols = [*symbols, 0]
    suffix_starts = suffix_array(np.array(symbols))
    lcp = lcp_array(np.array(symbols), suffix_starts)
    suffixes = [symbols[start:] for start in suffix_starts]
    assert suffixes == sorted(symbols[start:] for start in range(len(symbols)))
    assert list(lcp[1:]) == [
        len(commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])
    ]


def _covered(words, min_length):
    windows = [
        tuple(words[i : i + min_length]) for i in range(len(words) - min_length + 1)
    ]
    starts = [i for i, window in enumerate(windows) if windows.count(window) > 1]
    return sorted({start + offset for start in starts for offset in range(min_length)})


def test_metrics_match_brute_force(spark):
    rng = random.Random(1)
    sizes = [(rng.randrange(90), rng.choice([1, 2, 3, 6, 500])) for _ in range(80)]
    docs = [
        (i, random_text(rng, *size)) for i, size in enumerate(sizes)
    ] + edge_case_docs()
    rules = RepetitionRules(min_words=5, passage_words=5, max_repeat_words=6)
    rows = evaluate_repetition(make_docs_df(spark, docs), rules).collect()
    assert len(rows) == len(docs)
    for row in rows:
        words = split_words(row.text)
        covered = _covered(words, 5)
        spans = [
            list(run) for _, run in groupby(enumerate(covered), lambda e: e[1] - e[0])
        ]
        longest_repeat = max(
            (n for n in range(1, len(words)) if _covered(words, n)), default=0
        )
        base_failed = len(words) < 5 or 2 * len(_covered(words, 3)) > len(words)
        assert (row.n_words, row.word_chars) == (len(words), len("".join(words)))
        assert (row.n_repeat_words, row.n_covered_words) == (
            len(_covered(words, 3)),
            len(covered),
        )
        assert list(map(tuple, row.repeat_spans)) == [
            (span[0][1], span[-1][1] + 1) for span in spans
        ]
        assert (row.longest_repeat, row.base_failed) == (longest_repeat, base_failed)
        assert row.kept == (
            not base_failed and longest_repeat <= 6 and len(covered) <= 0.4 * len(words)
        )


def test_each_passage_rule_rejects_independently(spark):
    rng = random.Random(2)
    long_passage = random_text(rng, 101)
    short_passage = random_text(rng, 22)
    docs = [
        (0, random_text(rng, 1000)),
        (1, f"{long_passage} {random_text(rng, 1000)} {long_passage}"),
        (2, f"{short_passage} {random_text(rng, 56)} {short_passage}"),
    ]
    rows = evaluate_repetition(make_docs_df(spark, docs)).orderBy("doc_id").collect()
    assert [row.kept for row in rows] == [True, False, False]
    assert not any(row.base_failed for row in rows)


def test_long_text_is_not_truncated(spark):
    (row,) = (
        evaluate_repetition(make_docs_df(spark, [(1, "tick tock " * 150_000)]))
        .drop("text")
        .collect()
    )
    assert (row.n_words, row.longest_repeat, row.covered_fraction) == (
        300_000,
        299_998,
        1.0,
    )


def test_empty_input_and_conflicting_columns(spark):
    assert evaluate_repetition(make_docs_df(spark, [])).collect() == []
    docs_df = with_conflicting_columns(
        make_docs_df(spark, [(1, "a b")]), "kept", "N_WORDS", "col"
    )
    (row,) = evaluate_repetition(docs_df).collect()
    assert (row.n_words, row.kept, row.col, row["odd.name"]) == (
        2,
        False,
        "extra",
        "extra",
    )
