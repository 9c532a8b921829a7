"""Tests for secret scanning against a Python regex reference. All credentials here are fake."""

import math
import random
import re
from collections import Counter
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import pytest
from pyspark.sql.functions import col

from glyphtide.llm.secret_scan import AllowList, find_secrets, peak_entropy
from tests.llm.corpora import make_docs_df, edge_case_docs, with_conflicting_columns

HIGH_ENTROPY_TOKEN = "q7Zp2LxV9rT4mKc8WbY1nHd6GsJ3"
_ASSIGNMENT_PATTERN = r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
_SECRET_PATTERNS = {
    "assign": (f"(?ai){_ASSIGNMENT_PATTERN}", 6),
    "access": ("(AKIA[A-Z0-9]+)", 20),
    "hex": ("([0-9a-f]+)", 24),
}


def _expected_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, min_length) in _SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def _collect_secrets(spark, texts, **options):
    rows = sorted(
        find_secrets(make_docs_df(spark, enumerate(texts)), **options).collect()
    )
    return [
        [(span.kind, row.text[span.start : span.end]) for span in row.secrets]
        for row in rows
    ]


def test_known_formats_match_brute_force(spark):
    rng = random.Random(1)
    parts = [*"==::  \"'\n🙂é", "token", "ToKeN=", "API_key", "ſecret=", "abc"]
    parts += ["AKIAQ7Q7Q7Q7", "Q7" * 4, "0af9" * 3]
    docs = [(i, "".join(rng.choices(parts, k=rng.randrange(80)))) for i in range(400)]
    docs += [
        *edge_case_docs(),
        (-1, "token=token:abcdefgh"),
        (-2, "🙂 passwd: hunter22\n" * 3000),
    ]
    rows = find_secrets(
        with_conflicting_columns(make_docs_df(spark, docs), "secrets")
    ).collect()
    assert len(rows) == len(docs)
    assert {span.kind for row in rows for span in row.secrets} >= set(_SECRET_PATTERNS)
    for row in rows:
        assert [
            span[:3] for span in row.secrets if span.kind in _SECRET_PATTERNS
        ] == _expected_spans(row.text)


def test_assignment_span_includes_name_but_min_length_applies_to_value(spark):
    # These credentials are fake.
    text = f"🙂 PassWord = 'hunter', token:short, apikey={'0f' * 12}"
    (row,) = find_secrets(make_docs_df(spark, [(1, text)])).collect()
    expected = [("assign", 2, 20), ("assign", 36, 67), ("hex", 43, 67)]
    assert [span[:3] for span in row.secrets] == expected


def test_incremental_entropy_matches_per_window_recomputation(spark):
    def entropy(window):
        return -sum(
            n / len(window) * math.log2(n / len(window))
            for n in Counter(window).values()
        )

    rng = random.Random(2)
    texts = ["".join(rng.choices("abcXYZ019+/"[: n % 11 + 1], k=n)) for n in range(60)]
    peaks_df = make_docs_df(spark, enumerate(texts)).select(
        "text", peak_entropy(col("text"), 8)
    )
    for text, peak in peaks_df.collect():
        windows = [text[start : start + 8] for start in range(len(text) - 7)]
        assert peak == pytest.approx(max(map(entropy, windows), default=None), abs=1e-8)


def test_each_character_class_has_its_own_threshold(spark):
    secrets = {
        "entropy_base64": "z" * 5000 + HIGH_ENTROPY_TOKEN + "z" * 5000,
        "entropy_base32": "JB5WY3DPEHKK3RXPJBQW",
        "entropy_hex": "9F3A9C1E5B3D9A1F7C3E",
    }
    texts = [f"use {secret} here" for secret in secrets.values()]
    assert _collect_secrets(spark, texts) == [[entry] for entry in secrets.items()]
    assignment = f"secret: {HIGH_ENTROPY_TOKEN}"
    assert _collect_secrets(spark, [assignment]) == [[("assign", assignment)]]


def test_random_keys_have_high_exact_match_recall_for_every_alphabet(spark):
    min_lengths = {
        ascii_lowercase + digits: 16,
        ascii_uppercase + digits: 16,
        ascii_letters + digits: 16,
        ascii_letters + digits + "+/": 20,
        ascii_uppercase + "234567": 20,
        digits + "ABCDEF": 20,
    }
    key_specs = [
        (alphabet, n)
        for alphabet, min_length in min_lengths.items()
        for n in (min_length, min_length + 4, 32)
    ]
    # These keys are fake.
    rng = random.Random(3)
    sample_specs = key_specs * 300
    keys = ["".join(rng.choices(alphabet, k=n)) for alphabet, n in sample_specs]
    results = zip(
        sample_specs,
        keys,
        _collect_secrets(spark, [f"use {key} here" for key in keys]),
        strict=True,
    )
    hits = Counter(spec for spec, key, spans in results if key in dict(spans).values())
    assert [spec for spec in key_specs if hits[spec] < 0.95 * 300] == []


def test_key_with_prefix_in_narrower_character_class_is_reported_once(spark):
    # These keys are fake; the first 20 characters of each are valid base32 or hex.
    secrets = {
        "entropy_upper36": "JB5WY3DPEHKK3RXPJBQW0918",
        "entropy_lower36": "9f3a9c1e5b3d9a1f7c3ezq8w",
    }
    assert _collect_secrets(spark, secrets.values()) == [
        [entry] for entry in secrets.items()
    ]


def test_allow_list_suppresses_entropy_candidates_but_not_known_formats(spark):
    benign_texts = [
        "3f2b8c1d-9e4a-4b7f-a6d0-5c8e2f1b7a93",
        "QuickBrownFoxJumpsOverLazyDog",
        "src/very/quick/brown_fox/jumped",
        f"sha256-{HIGH_ENTROPY_TOKEN}",
        f"data:image/png;base64,{HIGH_ENTROPY_TOKEN}",
        f"{HIGH_ENTROPY_TOKEN}EXAMPLE",
    ]
    assert not any(_collect_secrets(spark, benign_texts))
    assert all(_collect_secrets(spark, benign_texts[1:], allow_list=AllowList()))
    assert _collect_secrets(spark, ["token=example"]) == [[("assign", "token=example")]]


def test_empty_input(spark):
    assert _collect_secrets(spark, []) == []
