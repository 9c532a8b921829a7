"""Tests for commit-log tables, the sample table, compaction and backfill."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import input_file_name, uuid

from glyphtide.operators import compaction, recovery
from glyphtide.schemas import RECORDS_SCHEMA, SAMPLES_SCHEMA
from glyphtide.sources import files
from glyphtide.sources.commits import (
    AppendTable,
    ConcurrentWriteError,
    SnapshotTable,
    UpsertTable,
)
from glyphtide.sources.parquet import from_tuples
from glyphtide.sources.sample_table import SampleTable
from glyphtide.sources.scratch import materialize, new_workspace
from tests import plain
from tests.compare import assert_same_rows, to_dicts, to_tuples
from tests.made_up import NAN, message, record, sample, write_parquet
from tests.streams import collect_new_rows

KEY_VALUE_SCHEMA = {"key": "string", "value": "bigint"}


@pytest.fixture
def pairs(spark):
    return lambda *rows: from_tuples(spark, KEY_VALUE_SCHEMA, rows)


def test_repeated_commit_is_idempotent(spark, tmp_path, pairs):
    table = AppendTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    table.append(pairs(("a", 1)), 0)
    table.append(pairs(("a", 2)), 0)
    table.append(pairs(("b", 3)))
    assert_same_rows(table.read(), [("a", 1), ("b", 3)])


def test_failed_write_leaves_table_unchanged(spark, tmp_path, pairs):
    table = SnapshotTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    table.replace(pairs(("a", 1)))
    failing_df = spark.range(9).selectExpr(
        "'b' AS key", "if(id = 8, raise_error('full'), id) value"
    )
    with pytest.raises(Exception, match="full"):
        table.replace(failing_df)
    assert to_tuples(table.read()) == [("a", 1)]


def test_conflicting_commit_raises_concurrent_write_error(spark, tmp_path, pairs):
    table = AppendTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)

    def write_with_conflict(output_dir, _commit_number):
        pairs(("slow", 1)).write.parquet(output_dir)
        table.append(pairs(("fast", 2)))

    with pytest.raises(ConcurrentWriteError):
        table.log.commit(write_with_conflict)
    assert to_tuples(table.read()) == [("fast", 2)]


def test_upserts_keep_latest_row_per_key_across_compaction(spark, tmp_path, pairs):
    table = UpsertTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    table.upsert(pairs(("a", 1), ("b", 1), (None, 1)), 0)
    table.upsert(pairs(("b", 2)), 1)
    table.upsert(pairs((None, 3)), UpsertTable.FOLD_EVERY + 4)
    table.upsert(pairs(("c", 4)))
    assert_same_rows(table.read(), [("a", 1), ("b", 2), (None, 3), ("c", 4)])
    assert_same_rows(table.read(before=1), [("a", 1), ("b", 1), (None, 1)])


def test_directory_listing_handles_special_characters(spark, tmp_path):
    parent_dir = tmp_path / "a, {b}"
    names = ["x,y", "z}", "ü v"]
    parent_dir.mkdir()
    assert files.child_names(spark, str(parent_dir)) == []
    for name in names:
        (parent_dir / name).mkdir()
    assert sorted(files.child_names(spark, f"{parent_dir}/")) == names


def test_scratch_space_uses_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    materialized_df = materialize(spark.range(5).select(uuid()))
    assert new_workspace(spark, "job").startswith(checkpoint_dir)
    assert list(Path(checkpoint_dir).glob("*/rdd-*")) and to_tuples(
        materialized_df
    ) == to_tuples(materialized_df)


def test_scratch_space_on_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_workspace(SimpleNamespace(sparkContext=context, conf={}), "job")


def test_columns_missing_from_old_files_are_read_as_null(spark, tmp_path):
    old_schema = {
        name: dtype for name, dtype in SAMPLES_SCHEMA.items() if name != "latency_ms"
    }
    write_parquet(tmp_path / "a.parquet", old_schema, [sample(1)])
    write_parquet(tmp_path / "b.parquet", SAMPLES_SCHEMA, [sample(2, latency_ms=NAN)])
    df = (
        SampleTable(spark, str(tmp_path), SAMPLES_SCHEMA)
        .read()
        .select("sample_id", "latency_ms")
    )
    assert_same_rows(df, [(1, None), (2, NAN)])


def test_missing_table_is_empty_but_corrupt_table_raises(spark, tmp_path):
    missing_df = SampleTable(spark, str(tmp_path / "missing"), SAMPLES_SCHEMA).read()
    assert missing_df.isEmpty() and set(SAMPLES_SCHEMA) <= set(missing_df.columns)
    # Simulate a corrupt file.
    (tmp_path / "part-0.parquet").write_bytes(b"not a Parquet file")
    with pytest.raises(Py4JJavaError):
        SampleTable(spark, str(tmp_path), SAMPLES_SCHEMA).read().count()


@pytest.fixture
def scattered(spark, tmp_path, awkward_tables):
    rows = sorted(
        plain.table(awkward_tables, "digit_samples"),
        key=lambda r: r["ingest_timestamp"],
    )
    for start in range(0, len(rows), 100):
        write_parquet(
            tmp_path / f"{start}.parquet", SAMPLES_SCHEMA, rows[start : start + 100]
        )
    return SampleTable(spark, str(tmp_path), SAMPLES_SCHEMA)


def test_compaction_preserves_rows_and_limits_files_per_partition(scattered):
    rows_before = to_tuples(scattered.read())
    report = to_dicts(compaction.compact_and_report(scattered, rows_per_file=1_000))

    assert_same_rows(scattered.read(), rows_before)
    assert sum(partition["row_count"] for partition in report) == len(rows_before)
    assert all(
        1 <= partition["files_after"] <= min(2, partition["files_before"])
        for partition in report
    )
    compacted_files = [
        path for path in scattered.read().inputFiles() if "/ingest_date=" in path
    ]
    assert len(compacted_files) == sum(partition["files_after"] for partition in report)


def test_compaction_does_not_rewrite_compacted_files(scattered):
    compaction.compact(scattered)
    compacted_files = set(scattered.read().inputFiles())
    row_count = scattered.read().count()
    compaction.compact(scattered)
    write_parquet(
        Path(scattered.path, "new.parquet"), SAMPLES_SCHEMA, [sample(1, seconds=10**6)]
    )
    compaction.compact(scattered)

    df = scattered.read().select("sample_id", input_file_name())
    assert df.count() == row_count + 1
    assert [
        sample_id for sample_id, path in to_tuples(df) if path not in compacted_files
    ] == [1]


def test_compaction_is_not_committed_on_row_count_mismatch(scattered, monkeypatch):
    row_count = scattered.read().count()
    monkeypatch.setattr(
        compaction, "_merge_files", lambda df, _: df.filter("label = 3")
    )
    with pytest.raises(compaction.RowCountMismatchError):
        compaction.compact(scattered)
    assert scattered.read().count() == row_count


def test_history_is_read_in_place_without_duplicates_after_compaction(spark, tmp_path):
    history_dir = tmp_path / "old"
    table_dir = tmp_path / "new"
    write_parquet(history_dir / "a.parquet", SAMPLES_SCHEMA, [sample(1, seconds=0)])
    write_parquet(table_dir / "b.parquet", SAMPLES_SCHEMA, [sample(2, seconds=10)])
    table = SampleTable(spark, str(table_dir), SAMPLES_SCHEMA, history=str(history_dir))
    compaction.compact(table)
    write_parquet(table_dir / "c.parquet", SAMPLES_SCHEMA, [sample(3, seconds=20)])

    assert_same_rows(table.read().select("sample_id"), [(1,), (2,), (3,)])
    assert [entry.name for entry in history_dir.iterdir()] == ["a.parquet"]


def test_rows_committed_after_compaction_are_read_once_regardless_of_timestamp(
    spark, tmp_path
):
    table_dir = tmp_path / "a b+c"
    table = SampleTable(spark, str(table_dir), SAMPLES_SCHEMA)
    for sample_id, seconds in enumerate([100, 100, -(10**6)]):
        write_parquet(
            table_dir / f"[{sample_id}] é.parquet",
            SAMPLES_SCHEMA,
            [sample(sample_id, seconds)],
        )
        assert table.read().count() == sample_id + 1
        compaction.compact(table)
    assert_same_rows(table.read().select("sample_id"), [(0,), (1,), (2,)])


def test_stream_matches_batch_read_across_compaction_and_replace(
    spark, stored, tmp_path
):
    history_file = tmp_path / "old.parquet"
    table_dir = tmp_path / "a b+c"
    write_parquet(history_file, SAMPLES_SCHEMA, [sample(1)])
    write_parquet(table_dir / "é 2.parquet", SAMPLES_SCHEMA, [sample(2)])
    table = SampleTable(
        spark, str(table_dir), SAMPLES_SCHEMA, history=str(history_file)
    )

    def read_new_ids():
        return collect_new_rows(
            table.stream().select("sample_id"), tmp_path / f"seen-{table.edition()}"
        )

    assert read_new_ids() == [(1,), (2,)]
    write_parquet(table_dir / "3.parquet", SAMPLES_SCHEMA, [sample(3)])
    compaction.compact(table)
    assert read_new_ids() == [(3,)]

    table.replace(stored(SAMPLES_SCHEMA, [sample(4)]))
    write_parquet(table_dir / "5.parquet", SAMPLES_SCHEMA, [sample(5)])
    compaction.compact(table)
    assert (
        read_new_ids()
        == sorted(to_tuples(table.read().select("sample_id")))
        == [(4,), (5,)]
    )


@pytest.mark.parametrize("lowest_id", [-7, -(2**63)])
def test_backfill_inserts_each_missing_message_once_with_an_unused_id(
    spark, stored, tmp_path, lowest_id
):
    existing_rows = [sample(lowest_id, image_no=1), sample(-3, image_no=1)]
    existing_rows += [sample(1, image_no=2, pixel_0=NAN)]
    write_parquet(tmp_path / "old.parquet", SAMPLES_SCHEMA, existing_rows)
    table = SampleTable(spark, str(tmp_path))
    values = [
        message(1),
        message(2, pixel_0=NAN),
        message(3),
        message(3),
        message(4),
        b"{}",
    ]
    records_df = stored(
        RECORDS_SCHEMA, [record(offset, value) for offset, value in enumerate(values)]
    )

    inserted_rows = to_dicts(recovery.backfill(records_df, table.read(), table))
    assert sorted(row["msg_offset"] for row in inserted_rows) == [2, 4]
    assert all(row["ingest_timestamp"] and row["latency_ms"] for row in inserted_rows)
    assert recovery.backfill(records_df, table.read(), table).isEmpty()
    ids = to_tuples(table.read().select("sample_id"))
    assert len(ids) == len(set(ids)) == 5
