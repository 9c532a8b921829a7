"""Tests for publishing to and consuming from topics."""

import json
import math
import threading
import time
from collections import Counter

import pytest

from glyphtide.operators import publishing
from glyphtide.operators.messages import parse_records
from glyphtide.operators.ordered import with_random_slots
from glyphtide.pipeline import Pipeline
from glyphtide.plans import ingestion
from glyphtide.schemas import IMAGES_SCHEMA, PIXEL_COLUMNS, RECORDS_SCHEMA
from glyphtide.sources.parquet import from_tuples, read_table
from glyphtide.sources.topics import (
    END_OFFSETS_SCHEMA,
    START_OFFSETS_SCHEMA,
    FolderTopic,
    KafkaTopic,
    from_kafka_columns,
)
from tests import plain
from tests.compare import assert_same_rows, to_dicts, to_tuples
from tests.made_up import at, image, record
from tests.streams import write_input_file, make_fake_kafka_connector


def test_valid_images_are_published_as_json(spark, awkward_tables):
    payloads_by_id = {
        row["image_id"]: dict(zip(PIXEL_COLUMNS, row["pixels"]))
        | {"label": row["label"]}
        for row in plain.table(awkward_tables, "digit_images")
        if row["label"] is not None
        and [*map(plain.is_finite, row["pixels"] or [])] == [True] * 64
    }
    published = to_dicts(ingestion.publish_image_messages(spark, awkward_tables))

    assert sorted(row["message_no"] for row in published) == list(
        range(2 * len(payloads_by_id))
    )
    for row in published:
        assert (
            row["produce_timestamp"] == ingestion.FIRST_PRODUCE_TIME + row["message_no"]
        )
        expected = payloads_by_id[row["image_id"]] | {
            "produce_timestamp": row["produce_timestamp"]
        }
        assert json.loads(row["message"]) == expected


def test_resample_is_uniform_with_replacement_and_deterministic_per_seed(stored):
    rows = [{"id": index**3} for index in range(2_000)]

    def draw_samples(files, seed):
        slots_df = with_random_slots(
            stored({"id": "bigint"}, rows, files), "id", len(rows), seed
        )
        return sorted(to_tuples(publishing.resample(slots_df, len(rows), 4_000, seed)))

    samples = draw_samples(files=1, seed=1)
    assert samples == draw_samples(files=4, seed=1) != draw_samples(files=1, seed=2)
    decile_counts = Counter(round(math.cbrt(row_id)) // 200 for _, row_id in samples)
    assert all(abs(decile_counts[decile] - 400) < 95 for decile in range(10))
    unsampled_fraction = 1 - len({row_id for _, row_id in samples}) / len(rows)
    assert unsampled_fraction == pytest.approx(math.exp(-2), abs=0.035)


def test_resample_rejects_empty_input(stored):
    with pytest.raises(ValueError, match="no rows"):
        publishing.resample(stored({"slot": "bigint"}, []), slot_count=0, count=1)


def test_publishing_continues_offsets_and_round_trips_exactly(spark, stored, tmp_path):
    pixels = [0.1, 1e-300, -2.5e17, *image(1)[3:]]
    images_df = stored(IMAGES_SCHEMA, [{"image_id": 9, "pixels": pixels, "label": 4}])
    topic = FolderTopic(spark, str(tmp_path / "topic"), partitions=2)
    publishing.ImageProducer(images_df, topic).send(
        3, publishing.evenly_spaced_produce_times(100, interval_seconds=0.5)
    )
    publishing.ImageProducer(images_df, topic).send(
        1, publishing.evenly_spaced_produce_times(200)
    )

    assert_same_rows(topic.end_offsets(), [(0, 3), (1, 1)])
    produce_times = {(0, 0): 100.0, (1, 0): 100.5, (0, 1): 101.0, (0, 2): 200.0}
    expected = [
        (*position, True, *pixels, 4, timestamp)
        for position, timestamp in produce_times.items()
    ]
    assert_same_rows(parse_records(topic.read()), expected)


def test_two_producer_runs_during_ingest_are_stored_once_with_wall_clock_times(
    spark, medium_tables
):
    id_by_image = {
        (tuple(row["pixels"]), row["label"]): row["image_id"]
        for row in to_dicts(
            publishing.filter_valid_images(
                read_table(spark, medium_tables, "digit_images")
            )
        )
    }
    valid_count = publishing.filter_valid_images(
        read_table(spark, medium_tables, "digit_images")
    ).count()
    start_time = time.time()
    rows = to_dicts(ingestion.publish_while_ingesting(spark, medium_tables))

    sizes = Counter(row["partition_id"] for row in rows)
    positions = [
        (partition_id, offset)
        for partition_id in sorted(sizes)
        for offset in range(sizes[partition_id])
    ]
    assert sorted((row["partition_id"], row["msg_offset"]) for row in rows) == positions
    assert (
        len(rows) == 2 * valid_count
        and len({row["produce_timestamp"] for row in rows}) > valid_count
    )
    for row in rows:
        assert (
            start_time
            < row["produce_timestamp"]
            < row["ingest_timestamp"].timestamp()
            < time.time()
        )
    unsampled_fraction = 1 - len(
        {id_by_image[tuple(row["pixels"]), row["label"]] for row in rows}
    ) / len(id_by_image)
    assert unsampled_fraction == pytest.approx(math.exp(-2), abs=0.035)


def test_producer_respects_send_interval_and_stop_event(spark, stored, tmp_path):
    topic = FolderTopic(spark, str(tmp_path))
    stop_event = threading.Event()
    images_df = stored(IMAGES_SCHEMA, [{"image_id": 1, "pixels": image(1), "label": 1}])
    producer = publishing.ImageProducer(images_df, topic)
    start_time = time.time()
    producer.run(limit=3, interval_seconds=1.5)
    stop_event.set()
    producer.run(limit=None, stop=stop_event)

    produce_times = sorted(
        to_tuples(parse_records(topic.read()).select("produce_timestamp"))
    )
    assert [
        timestamp - start_time >= 1.5 * index
        for index, (timestamp,) in enumerate(produce_times)
    ] == [True] * 3


def test_end_offset_tracking_reads_each_file_once(spark, tmp_path):
    with FolderTopic(spark, str(tmp_path)).following_ends() as get_end_offsets:
        assert to_tuples(get_end_offsets()) == []
        write_input_file(
            tmp_path, RECORDS_SCHEMA, [record(4, b""), record(99, b"", topic="other")]
        )
        assert to_tuples(get_end_offsets()) == [(0, 5)]
        # Corrupt the processed file so that a second scan of it would fail.
        (tmp_path / "0.parquet").write_bytes(b"not a Parquet file")
        write_input_file(
            tmp_path / "later",
            RECORDS_SCHEMA,
            [record(1, b""), record(7, b"", partition_id=2)],
        )
        assert_same_rows(get_end_offsets(), [(0, 5), (2, 8)])


def test_kafka_columns_are_mapped_to_records_schema(spark):
    kafka_schema = {
        "key": "binary",
        "value": "binary",
        "topic": "string",
        "partition": "int",
        "offset": "bigint",
        "timestamp": "timestamp",
        "timestampType": "int",
    }
    kafka_df = from_tuples(spark, kafka_schema, [(b"k", b"v", "t", 2, 7, at(0), 1)])
    records_df = from_kafka_columns(kafka_df)
    assert dict(records_df.dtypes) == RECORDS_SCHEMA
    assert to_tuples(records_df) == [(7, "t", 2, b"k", b"v", at(0), 1)]


def test_kafka_start_offsets_include_every_partition(spark, monkeypatch):
    end_offsets_df = from_tuples(spark, END_OFFSETS_SCHEMA, [(0, 50), (1, 60)])
    monkeypatch.setattr(KafkaTopic, "end_offsets", lambda _: end_offsets_df)
    topic = KafkaTopic(spark, "broker.invalid:9092")
    options = topic.stream_options(
        from_tuples(spark, START_OFFSETS_SCHEMA, [(1, 17)]), max_records=500
    )
    assert json.loads(options["startingOffsets"]) == {"input_data": {"0": -2, "1": 17}}
    assert options["maxOffsetsPerTrigger"] == "500"


def test_pipeline_runs_against_fake_kafka_connector(
    spark, stored, tmp_path, monkeypatch
):
    spark.dataSource.register(
        make_fake_kafka_connector(tmp_path / "log", n_partitions=2)
    )
    monkeypatch.setattr(KafkaTopic, "FORMAT", "StandInConnector")
    pipeline = Pipeline(KafkaTopic(spark, "broker.invalid:9092"), str(tmp_path))
    images_df = stored(IMAGES_SCHEMA, [{"image_id": 9, "pixels": image(7), "label": 7}])
    with pipeline.topic.following_ends() as get_end_offsets:
        assert_same_rows(get_end_offsets(), [(0, 0), (1, 0)])
        publishing.ImageProducer(images_df, pipeline.topic).send(7)
        assert_same_rows(get_end_offsets(), [(0, 4), (1, 3)])
    assert to_tuples(pipeline.topic.read().select("msg_key")) == [(b"9",)] * 7
    pipeline.ingest(from_tuples(spark, START_OFFSETS_SCHEMA, [(0, 3)])).drain()

    stored = pipeline.table.read().select("partition_id", "msg_offset", "label")
    assert_same_rows(stored, [(1, 0, 7), (1, 1, 7), (1, 2, 7), (0, 3, 7)])
    metrics = pipeline.monitor.tick()
    assert (metrics["produced"], metrics["persisted"]) == (7, 4)
