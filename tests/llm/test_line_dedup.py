"""Tests for line deduplication against a brute-force reference, and for its persisted sorted runs."""

import random

import pyarrow.parquet as pq
import pytest

from glyphtide.llm.line_dedup import drop_repeated_lines
from glyphtide.llm.line_runs import LineRuns
from glyphtide.sources import scratch
from glyphtide.sources.parquet import from_tuples
from tests.compare import assert_same_rows
from tests.llm.corpora import make_docs_df, edge_case_docs, with_conflicting_columns


def _brute_force(docs):
    def normalise(line):
        return line.encode().strip().lower().decode()

    first_doc_ids, results = {}, []
    for doc_id, text in sorted(docs, key=lambda doc: (doc[0] is None, doc[0])):
        lines = (text or "").split("\n")
        retained = [
            x
            for x in lines
            if len(normalise(x)) < 10
            or first_doc_ids.setdefault(normalise(x), doc_id) == doc_id
        ]
        results.append(
            (
                doc_id,
                text and "\n".join(retained),
                len(lines),
                len(lines) - len(retained),
            )
        )
    return results


@pytest.mark.parametrize(
    ("batches", "broadcast_rows"), [(1, 0), (4, scratch.BROADCAST_ROWS)]
)
def test_results_match_brute_force(spark, monkeypatch, batches, broadcast_rows):
    monkeypatch.setattr(scratch, "BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(1)
    lines = ["", "123456789", "1234567890", "🙂" * 9]
    lines += ["Élan of a line", "élan of a line", "\xa0Common one"]
    lines += [
        "common one",
        " COMMON ONE\t\x0b\r",
        *[f"numbered line {n}" for n in range(150)],
    ]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(12))) for _ in range(100)]
    docs = list(enumerate(texts, -40))
    long_text = "\n".join(f"long text, line {n % 20_000}" for n in range(30_000))
    docs += [*edge_case_docs(), (5, "\n".join(lines)), (None, "common one")]
    docs += [(70, long_text), (71, long_text)]

    docs_df = with_conflicting_columns(
        make_docs_df(spark, docs), "doc", "dropped", "row_key", "line", "n_lines"
    )
    result_df = drop_repeated_lines(docs_df, batches=batches)
    assert sorted(result_df.columns) == sorted([*docs_df.columns, "n_dropped"])
    assert_same_rows(
        result_df.select("doc_id", "text", "n_lines", "n_dropped"), _brute_force(docs)
    )


def test_incremental_dedup_drops_seen_lines_and_is_idempotent(spark, tmp_path):
    def deduplicate(docs_df, **options):
        runs = LineRuns(spark, str(tmp_path / "seen lines"))
        return [
            row.text
            for row in drop_repeated_lines(
                docs_df, runs, batches=1, **options
            ).collect()
        ]

    assert deduplicate(make_docs_df(spark, [(9, "the first line")])) == [
        "the first line"
    ]
    next_batch_df = make_docs_df(spark, [(1, "the first line\nthe second line")])
    assert (
        deduplicate(next_batch_df)
        == deduplicate(next_batch_df, first_batch=1)
        == ["the second line"]
    )


def test_runs_are_sorted_and_compacted_by_level(spark, tmp_path):
    runs = LineRuns(spark, str(tmp_path), fan_in=2, buckets=2)
    batch_ranges = []
    for batch in range(5):
        hashes = [(bytes([n * 37 % 256]), batch) for n in range(10 * batch + 10)]
        hashes_df = from_tuples(
            spark, {"line_hash": "binary", "doc_id": "bigint"}, hashes
        )
        added_df = runs.add(hashes_df, batch)
        assert_same_rows(added_df, hashes[-10:])
        batch_ranges.append([(run.first, run.last) for run in runs.live(batch + 1)])
    assert batch_ranges[1:] == [[(0, 1)], [(0, 1), (2, 2)], [(0, 3)], [(0, 3), (4, 4)]]

    compacted_df, latest_df = (runs.read([run]) for run in runs.live(5))
    assert compacted_df.count() == 40
    for file in compacted_df.inputFiles():
        stored_hashes = pq.read_table(file)["line_hash"].to_pylist()
        assert stored_hashes == sorted(stored_hashes)
    joined_df = latest_df.join(compacted_df.hint("merge"), "line_hash", "anti")
    plan = joined_df._jdf.queryExecution().executedPlan()
    assert "SortMergeJoin" in plan.toString() and "Exchange" not in plan.toString()
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


def test_empty_input(spark):
    assert drop_repeated_lines(make_docs_df(spark, []), batches=2).collect() == []
