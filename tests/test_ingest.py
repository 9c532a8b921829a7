"""Tests for exactly-once ingestion across failures, restarts and table maintenance."""

import shutil
from collections import Counter
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from glyphtide.operators import compaction
from glyphtide.pipeline import Pipeline
from glyphtide.plans import ingestion
from glyphtide.plans.inputs_sql import PARSED_CTE
from glyphtide.schemas import RECORDS_SCHEMA, SAMPLES_SCHEMA, VERSIONS_SCHEMA
from glyphtide.sources.parquet import from_tuples
from glyphtide.sources.topics import START_OFFSETS_SCHEMA, FolderTopic
from glyphtide.streaming.ingest import (
    DeduplicatingIngest,
    LostCheckpointError,
    ValidatingIngest,
)
from tests.compare import assert_same_rows, to_dicts, run_duckdb_query, to_tuples
from tests.made_up import at, message, record, sample, write_parquet
from tests.streams import write_input_file, collect_new_rows, delete_last_commit


@pytest.fixture
def topic(spark, tmp_path):
    return FolderTopic(spark, str(tmp_path / "topic"), segment_records=2)


@pytest.fixture
def pipeline(topic, tmp_path):
    return Pipeline(topic, str(tmp_path / "root"))


def send(topic, *offsets, **overrides):
    write_input_file(
        topic.path,
        RECORDS_SCHEMA,
        [record(n, message(n), n, **overrides) for n in offsets],
    )


def read_offsets(table):
    return sorted(offset for (offset,) in to_tuples(table.read().select("msg_offset")))


def test_crash_recovery_adds_no_duplicates_and_ignores_uncommitted_files(
    topic, pipeline
):
    send(topic, 0, 1)
    pipeline.ingest().drain()
    delete_last_commit(pipeline.ingest())
    (partition_dir,) = Path(pipeline.table.path).glob("ingest_date=*")
    write_parquet(
        partition_dir / "part-unfinished.parquet", SAMPLES_SCHEMA, [sample(99)]
    )

    send(topic, 2)
    pipeline.ingest().drain()
    assert read_offsets(pipeline.table) == [0, 1, 2]


def test_starting_offsets_apply_only_to_first_run(topic, pipeline):
    send(topic, 0, 1)
    pipeline.ingest("latest").drain()
    send(topic, 2)
    pipeline.ingest("latest").drain()
    send(topic, 3)
    pipeline.ingest("earliest").drain()
    assert read_offsets(pipeline.table) == [2, 3]


def test_ingests_from_explicit_offsets_in_bounded_micro_batches(spark, topic, pipeline):
    send(topic, 0, 2)
    send(topic, 4, 5)
    send(topic, 0, 1, partition_id=1)
    pipeline.ingest(
        from_tuples(spark, START_OFFSETS_SCHEMA, [(0, 1)]), max_records=3
    ).drain()

    assert read_offsets(pipeline.table) == [0, 1, 2, 4, 5]
    assert (
        max(
            Counter(
                to_tuples(pipeline.table.read().select("ingest_timestamp"))
            ).values()
        )
        <= 3
    )


def test_default_segment_size_supports_max_records_of_1000(spark, stored, tmp_path):
    pipeline = Pipeline(
        FolderTopic(spark, str(tmp_path / "topic")), str(tmp_path / "root")
    )
    pipeline.topic.mirror(
        stored(RECORDS_SCHEMA, [record(n, b"{}") for n in range(2_500)], files=1)
    )
    pipeline.ingest(max_records=1_000).drain()
    batch_sizes = Counter(to_tuples(pipeline.table.read().select("ingest_timestamp")))
    assert sorted(batch_sizes.values()) == [500, 1_000, 1_000]


def test_files_exceeding_max_records_are_rejected_and_can_be_split(
    topic, pipeline, tmp_path
):
    with pipeline.ingest(max_records=2).running() as query:
        send(topic, 0, 1, 2)
        with pytest.raises(StreamingQueryException, match="overfill"):
            query.processAllAvailable()
    with pytest.raises(ValueError, match="3 records"):
        pipeline.ingest(max_records=2).drain()
    assert read_offsets(pipeline.table) == []

    split_pipeline = Pipeline(
        topic.split(2, str(tmp_path / "split")), str(tmp_path / "other")
    )
    split_pipeline.ingest(max_records=2).drain()
    assert read_offsets(split_pipeline.table) == [0, 1, 2]


def test_backfills_old_record_missing_from_history(topic, tmp_path):
    write_parquet(
        tmp_path / "old.parquet",
        SAMPLES_SCHEMA,
        [sample(-1, seconds=10**6, image_no=1)],
    )
    pipeline = Pipeline(
        topic, str(tmp_path / "root"), history=str(tmp_path / "old.parquet")
    )
    send(topic, 0, 1)
    pipeline.ingest().drain()
    send(topic, 2)
    pipeline.ingest().drain()
    assert_same_rows(
        pipeline.table.read()["label", "msg_offset"], [(0, 0), (1, None), (2, 2)]
    )


def test_reset_clears_state_without_skipping_new_records(
    spark, topic, pipeline, stored, tmp_path
):
    send(topic, 7, 8)
    write_input_file(topic.path, RECORDS_SCHEMA, [record(9, b"", topic="other")])
    version = ("digits", 1, "run", "Production", at(0))
    pipeline.registry.versions.upsert(from_tuples(spark, VERSIONS_SCHEMA, [version]))
    with pipeline.ingest().running() as query:
        query.processAllAvailable()
        before = pipeline.inventory().first()
        assert (before.produced, before.persisted, before.champion_version) == (9, 2, 1)
        pipeline.reset()
        assert not query.isActive
    pipeline.reset()
    assert not any(to_dicts(pipeline.inventory())[0].values())
    assert FolderTopic(spark, topic.path, "other").read().count() == 1

    topic.mirror(stored(RECORDS_SCHEMA, [record(0, message(3))]))
    pipeline.ingest().drain()
    assert read_offsets(pipeline.table) == [0]
    assert collect_new_rows(
        pipeline.table.stream().select("label"), tmp_path / "seen"
    ) == [(3,)]


def test_lost_checkpoint_raises_and_is_recoverable(topic, pipeline, tmp_path):
    send(topic, 0, 1)
    pipeline.ingest().drain()
    shutil.rmtree(pipeline.ingest().checkpoint)
    send(topic, 2)
    with pytest.raises(LostCheckpointError):
        pipeline.ingest().drain()

    recovered = Pipeline(topic, str(tmp_path / "recovered"))
    recovered.recover(pipeline.table)
    send(topic, 3)
    recovered.ingest().drain()
    assert read_offsets(recovered.table) == [0, 1, 2, 3]


def test_rebuild_preserves_broker_timestamps_and_does_not_overwrite_table(
    topic, pipeline
):
    send(topic, 0, 5)
    assert pipeline.monitor.tick()["persisted"] == 0
    pipeline.rebuild()
    assert_same_rows(
        pipeline.table.read().select("ingest_timestamp"), [(at(0),), (at(5),)]
    )
    with pytest.raises(FileExistsError):
        pipeline.rebuild()


def test_table_can_be_compacted_while_ingest_is_running(topic, pipeline):
    with pipeline.ingest().running() as query:
        for offset in range(3):
            send(topic, offset)
            query.processAllAvailable()
            if offset < 2:
                compaction.compact(pipeline.table)
    assert read_offsets(pipeline.table) == [0, 1, 2]


def test_micro_batch_replay_is_idempotent_for_table_and_quarantine(topic, tmp_path):
    job = Pipeline(topic, str(tmp_path / "root"), ValidatingIngest).ingest()
    # The second payload is deliberately truncated.
    write_input_file(
        topic.path, RECORDS_SCHEMA, [record(0, message()), record(1, b'{"label": ')]
    )
    job.drain()
    delete_last_commit(job)
    job.drain()

    assert read_offsets(job.table) == [0]
    quarantined_df = job.quarantine.read().select("msg_value", "verdict")
    assert to_tuples(quarantined_df) == [(b'{"label": ', "unreadable")]


def test_deduplicates_across_partitions_and_restarts(topic, tmp_path):
    job = Pipeline(topic, str(tmp_path / "root"), DeduplicatingIngest).ingest()
    send(topic, 0)
    job.drain()
    payloads = [message(0), message(0) + b" ", None]
    resent = [
        record(7 + n, payload, 10**6, partition_id=3)
        for n, payload in enumerate(payloads)
    ]
    write_input_file(topic.path, RECORDS_SCHEMA, resent)
    job.drain()
    assert read_offsets(job.table) == [0, 8]


def test_deduplication_keeps_one_source_record_per_payload(spark, awkward_tables):
    result = ingestion.stream_drop_resends(spark, awkward_tables).toArrow()
    columns = "sha256(msg_value), label, produce_timestamp, partition_id, msg_offset"
    sql = f"WITH {PARSED_CTE} SELECT {columns} FROM parsed WHERE msg_value IS NOT NULL"
    source_rows = {
        row[-2:]: row for row in to_tuples(run_duckdb_query(awkward_tables, sql))
    }

    assert_same_rows(result, [source_rows[row[-2:]] for row in to_tuples(result)])
    assert sorted(row[0] for row in to_tuples(result)) == sorted(
        {row[0] for row in source_rows.values()}
    )
