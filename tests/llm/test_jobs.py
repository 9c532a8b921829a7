"""Tests for the built-in corpus jobs and the pipeline, using exported tables."""

import random
import zlib
from collections import Counter

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from glyphtide.llm import jobs, jobs_sql
from glyphtide.sources.parquet import from_tuples, write_table
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    random_text,
    with_conflicting_columns,
    split_words,
)

DOCUMENTS_SCHEMA = dict(
    zip(corpus_pipeline.COLUMNS, ["bigint", "string", "string", "string", "bigint"])
)


@pytest.fixture(scope="module")
def documents(medium_tables):
    rows = pq.read_table(f"{medium_tables}/documents.parquet").to_pylist()
    return {row["doc_id"]: row for row in rows}


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.repetition_quality, jobs_sql.REPETITION_QUALITY),
        (jobs.near_duplicates, jobs_sql.NEAR_DUPLICATES),
        (jobs.line_dedup, jobs_sql.LINE_DEDUP),
        (jobs.top_k_search, jobs_sql.TOP_K_SEARCH),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_jobs_match_reference_sql(spark, medium_tables, job, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{medium_tables}/{name}.parquet'"
            )
        expected = connection.sql(sql)
        assert_same_rows(
            job(spark, medium_tables).select(*expected.columns), expected.fetchall()
        )


def test_ngram_model_outperforms_baseline_on_held_out_documents(
    spark, medium_tables, documents
):
    rows = jobs.ngram_scores(spark, medium_tables).collect()
    held_out = [row for row in rows if row.held_out]
    expected = {doc_id for doc_id in documents if zlib.crc32(b"%d" % doc_id) % 7 == 2}
    assert {row.doc_id for row in held_out} == expected
    assert {row.train_tokens for row in rows} == {
        sum(r.n_tokens for r in rows if not r.held_out)
    }
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)


def test_sampled_source_sizes_are_close_to_targets(spark, medium_tables, documents):
    rows = jobs.source_mix(spark, medium_tables).collect()
    sampled_sizes = Counter()
    assert len(rows) == len(documents)
    for row in rows:
        assert row.size == len(split_words(documents[row.doc_id]["text"]))
        assert row.taken <= 3 * row.size
        sampled_sizes[row.source, row.target] += row.taken
    assert sum(target for _, target in sampled_sizes) == pytest.approx(
        sum(row.size for row in rows)
    )
    for (source, target), n_words in sampled_sizes.items():
        max_stddev = sum(row.size**2 / 4 for row in rows if row.source == source) ** 0.5
        assert abs(n_words - target) < 4 * max_stddev


@pytest.mark.usefixtures("any_join_plan")
def test_source_mix_preserves_duplicate_rows(spark, tmp_path):
    rows = [(1, "two words", "en", "a", 9)] * 3 + [(None, "b c d e", "en", None, 7)] * 3
    write_table(
        from_tuples(spark, DOCUMENTS_SCHEMA, rows), f"{tmp_path}/documents.parquet"
    )
    report = jobs.source_mix(spark, str(tmp_path))[
        "doc_id", "source_size", "target", "taken"
    ]
    assert_same_rows(report, [(1, 6, 6.0, 2)] * 3 + [(None, 12, 12.0, 4)] * 3)


@pytest.mark.parametrize(
    ("job", "holds"),
    [
        (jobs.token_counts, lambda row, text: row.over_limit == (row.n_tokens > 1024)),
        (jobs.piece_segmentations, lambda row, text: row.lossless and row.alternatives),
        (
            jobs.license_scan,
            lambda row, text: ("MIT" in row.licenses) == ("MIT License" in text),
        ),
        (jobs.secret_scan, lambda row, text: row.n_assign == text.count("token = ")),
    ],
)
def test_jobs_report_on_every_document(spark, medium_tables, documents, job, holds):
    rows = job(spark, medium_tables).collect()
    assert sorted(row.doc_id for row in rows) == sorted(documents)
    assert all(holds(row, documents[row.doc_id]["text"]) for row in rows)


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = random.Random(1)
    text_a, text_b, footer = (random_text(rng, n) for n in (200, 200, 12))
    texts = [
        f"{text_a}\n{footer}",
        f"{text_b}\n{footer}",
        "spam " * 99,
        text_a,
        f"{text_b} x",
        None,
    ]
    rows = [(i, text, "en", "web", len(text or "")) for i, text in enumerate(texts)]
    docs = from_tuples(spark, DOCUMENTS_SCHEMA, rows)
    write_table(docs, f"{tmp_path}/documents.parquet")

    ids_per_stage = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = write_table(stage(spark, docs, str(tmp_path)), f"{tmp_path}/{name}")
        assert dict(docs.dtypes) == DOCUMENTS_SCHEMA
        ids_per_stage.append(sorted(row.doc_id for row in docs.collect()))
    assert ids_per_stage == [[0, 1, 3, 4], [0, 1, 4], [0, 1], [0, 1]]
    assert (1, text_b, "en", "web", len(text_b)) in docs.collect()
    encoded = corpus_pipeline.run(spark, str(tmp_path))
    assert_same_rows(encoded["doc_id", "lossless"], [(0, True), (1, True)])


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_handle_edge_cases_and_empty_input(spark, name, stage):
    rows = [(i, text, None, None, None) for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        rows[3],
        (None,) * 5,
        (99, random_text(random.Random(2), 100_000), None, None, None),
    ]
    docs = with_conflicting_columns(
        from_tuples(spark, DOCUMENTS_SCHEMA, rows), "kept", "n_dropped", "score"
    )
    assert stage(spark, docs, "").count() == (
        1 if name == "quality_rules" else len(rows)
    )
    assert stage(spark, docs.limit(0), "").collect() == []
