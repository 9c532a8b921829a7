"""Tests of corpus job reports against plain Python, using exported documents and edge cases."""

import hashlib
import math
import re
import zlib
from collections import Counter
from itertools import cycle

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from glyphtide.llm import cli, jobs
from glyphtide.llm.tokenizer_files import TokenizerFile
from glyphtide.sources.parquet import from_tuples, write_table
from tests.compare import assert_same_rows, to_tuples
from tests.llm.corpora import edge_case_docs, with_conflicting_columns, split_words

DOCUMENTS_SCHEMA = {"doc_id": "bigint", "text": "string", "source": "string"}
EMBEDDINGS_SCHEMA = {"vec_id": "bigint", "embedding": "array<float>"}
CONFLICTING_COLUMNS = (
    "size",
    "row_no",
    "held_out",
    "n_tokens",
    "score",
    "secrets",
    "spans",
    "kept",
    "id",
)
# These are fake credentials for testing.
TEXT_WITH_SECRETS = (
    f"🙂 PassWord = 'hunter2x', token:short, apikey={'0f' * 12} and AKIA{'Q7' * 8}"
)
SECRET_NAME_PATTERN = "password|passwd|secret|token|api_?key"
# Maps each secret type to its regex and minimum length.
SECRET_PATTERNS = {
    "assign": (rf"""(?ai)(?:{SECRET_NAME_PATTERN})["']? *[:=] *["']?([\w+/.=-]+)""", 6),
    "access": ("(AKIA[A-Z0-9]+)", 20),
    "hex": ("([0-9a-f]+)", 24),
}


@pytest.fixture(scope="module")
def rows(small_tables):
    exported = pq.read_table(
        f"{small_tables}/documents.parquet", columns=list(DOCUMENTS_SCHEMA)
    )
    edge_cases = [(doc_id, text, None) for doc_id, text in edge_case_docs()]
    return [
        *to_tuples(exported),
        *edge_cases,
        (-5, TEXT_WITH_SECRETS, "Éclair"),
        (-6, None, "Blank"),
    ]


@pytest.fixture(scope="module")
def data_dir(spark, rows, tmp_path_factory):
    folder = tmp_path_factory.mktemp("odd-corpus")
    docs = with_conflicting_columns(
        from_tuples(spark, DOCUMENTS_SCHEMA, rows), *CONFLICTING_COLUMNS
    )
    docs.write.parquet(f"{folder}/documents.parquet")
    return str(folder)


def test_base_scores_match_add_one_smoothed_unigram_model(spark, rows, data_dir):
    def is_held_out(doc_id):
        return doc_id is not None and zlib.crc32(b"%d" % doc_id) % 7 == 2

    docs = [
        (doc_id, [*split_words(text, lower=True), " end "]) for doc_id, text, _ in rows
    ]
    counts = Counter(
        token for doc_id, tokens in docs if not is_held_out(doc_id) for token in tokens
    )
    total = counts.total()

    def build_expected_row(doc_id, tokens):
        base_score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        n_known = sum(token in counts for token in tokens)
        return doc_id, is_held_out(doc_id), len(tokens), n_known, total, base_score

    actual = jobs.ngram_scores(spark, data_dir).drop("score", "perplexity")
    assert_same_rows(actual, [build_expected_row(*doc) for doc in docs])


def test_token_counts_match_tokenizers_library(spark, rows, data_dir):
    tokenizer = Tokenizer.from_buffer(
        TokenizerFile.read(jobs.COUNTING_TOKENIZER).content
    )

    def build_expected_row(doc_id, text):
        n_tokens = len(tokenizer.encode(text, add_special_tokens=False))
        return doc_id, len(text.encode()), n_tokens, n_tokens > 1024

    expected = [build_expected_row(doc_id, text or "") for doc_id, text, _ in rows]
    assert_same_rows(jobs.token_counts(spark, data_dir), expected)


def test_secret_digest_covers_known_formats_in_order(spark, rows, data_dir):
    def build_expected_row(doc_id, text):
        spans = sorted(
            (match.start(), pattern_index, match.end(), kind)
            for pattern_index, (kind, (pattern, min_length)) in enumerate(
                SECRET_PATTERNS.items()
            )
            for match in re.finditer(pattern, text)
            if len(match[1]) >= min_length
        )
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for start, _, end, kind in spans
        )
        counts = [sum(span[-1] == kind for span in spans) for kind in SECRET_PATTERNS]
        return doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest()

    expected = [build_expected_row(doc_id, text or "") for doc_id, text, _ in rows]
    assert_same_rows(jobs.secret_scan(spark, data_dir).drop("spans"), expected)


def test_excess_from_capped_sources_is_redistributed_by_weight(spark, rows, data_dir):
    docs = [(doc_id, len(split_words(text)), source) for doc_id, text, source in rows]
    sizes = Counter()
    for _, size, source in docs:
        sizes[source] += size

    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sorted_sources, cycle([1, 2, 3])))
    targets = {}
    remaining = sizes.total()
    # Sources with the lowest size-to-weight ratio reach their cap first.
    for source in sorted(sizes, key=lambda source: sizes[source] / weights[source]):
        targets[source] = min(
            3.0 * sizes[source], remaining * weights[source] / sum(weights.values())
        )
        remaining -= targets[source]
        del weights[source]

    expected = [
        (doc_id, size, sizes[source], targets[source]) for doc_id, size, source in docs
    ]
    actual = jobs.source_mix(spark, data_dir)["doc_id", "size", "source_size", "target"]
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    "job",
    [
        jobs.repetition_quality,
        jobs.piece_segmentations,
        jobs.near_duplicates,
        jobs.line_dedup,
        jobs.license_scan,
    ],
)
def test_each_row_is_reported_once(spark, rows, data_dir, job):
    doc_id_counts = Counter(row.doc_id for row in job(spark, data_dir).collect())
    assert doc_id_counts == Counter(doc_id for doc_id, _, _ in rows)


@pytest.mark.parametrize("job", cli.JOBS)
def test_empty_tables_produce_empty_reports(spark, tmp_path, job):
    for name, schema in {
        "documents": DOCUMENTS_SCHEMA,
        "embeddings": EMBEDDINGS_SCHEMA,
    }.items():
        write_table(from_tuples(spark, schema, []), f"{tmp_path}/{name}.parquet")
    assert job(spark, str(tmp_path)).collect() == []
