"""Jobs that publish, parse and store messages."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, octet_length, shiftright, unix_micros

from glyphtide.functions.pixels import pack_pixels
from glyphtide.functions.times import instant
from glyphtide.operators import incremental, messages, offsets, publishing, recovery
from glyphtide.pipeline import Pipeline
from glyphtide.plans import inputs
from glyphtide.schemas import (
    INGEST_METADATA_SCHEMA,
    INGESTED_SAMPLES_SCHEMA,
    RECORD_POSITION_SCHEMA,
)
from glyphtide.session import tuned
from glyphtide.sources.parquet import read_table
from glyphtide.sources.replay import DEFAULT_SLICES
from glyphtide.sources.sample_table import SampleTable
from glyphtide.sources.scratch import broadcast_if_small, new_workspace
from glyphtide.sources.topics import FolderTopic
from glyphtide.streaming.ingest import DeduplicatingIngest, ValidatingIngest

# 2025-03-10 00:00:00 UTC, the produce time of the first published message.
FIRST_PRODUCE_TIME = 1_741_564_800

_IDENTIFYING_FIELDS = ["label", "produce_timestamp"]


def _create_bulk_topic(spark: SparkSession) -> FolderTopic:
    """Create a topic with large segment files, for consumers with no micro-batch size limit."""
    return FolderTopic(spark, new_workspace(spark, "topic"), segment_records=1_000_000)


@tuned
def publish_image_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish twice as many random samples as there are valid images, then read the topic back."""
    images = read_table(spark, data_dir, "digit_images")
    topic = _create_bulk_topic(spark)
    producer = publishing.ImageProducer(images, topic)
    producer.send(
        2 * producer.population,
        publishing.evenly_spaced_produce_times(FIRST_PRODUCE_TIME),
    )

    message_no = col("msg_offset") * topic.partitions + col("partition_id")
    return topic.read().select(
        message_no.alias("message_no"),
        col("msg_key").cast("string").cast("bigint").alias("image_id"),
        (message_no + float(FIRST_PRODUCE_TIME)).alias("produce_timestamp"),
        col("msg_value").cast("string").alias("message"),
    )


@tuned
def publish_while_ingesting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a producer twice during ingestion, with wall-clock times, and return the sample table."""
    images = read_table(spark, data_dir, "digit_images")
    pipeline = Pipeline(_create_bulk_topic(spark), new_workspace(spark, "pipeline"))
    with pipeline.ingest().running() as ingest_query:
        producer = publishing.ImageProducer(images, pipeline.topic)
        for _ in range(2):
            producer.run(limit=producer.population)
            ingest_query.processAllAvailable()
    return pipeline.table.read().select(
        *RECORD_POSITION_SCHEMA,
        pack_pixels().alias("pixels"),
        *_IDENTIFYING_FIELDS,
        *INGEST_METADATA_SCHEMA,
    )


@tuned
def rebuild_table_from_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new sample table from all retained records in a single batch job.

    Rows get their broker timestamp rather than the rebuild time, so latencies and watermarks
    remain meaningful.
    """
    records = inputs.image_topic(spark, data_dir).read()
    table = SampleTable(spark, new_workspace(spark, "samples"))
    recovery.rebuild(records, table)
    return table.read().select(*INGESTED_SAMPLES_SCHEMA)


@tuned
def ingest_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingestion three times from one checkpoint and report which run stored each record.

    The first run sees the first half of the topic's time span and the second sees the rest. The
    third finds no new records.
    """
    records = inputs.image_topic(spark, data_dir).read()
    broker_micros = unix_micros("broker_timestamp")
    midpoint_expr = shiftright(F.min(broker_micros) + F.max(broker_micros), 1)
    midpoint, record_count = records.agg(midpoint_expr, count("*")).first()
    replay, topic = inputs.replay_in_broker_order(
        records, [midpoint or 0], record_count
    )
    job = Pipeline(topic, new_workspace(spark, "ingest")).ingest()

    start_no = lit(1)
    for _ in replay.arrivals():
        job.drain()
        latest_ingest_time = incremental.get_latest_ingest_time(job.read())
        if latest_ingest_time is not None:
            start_no += (col("ingest_timestamp") > instant(latest_ingest_time)).cast(
                "int"
            )
    job.drain()
    return job.read().select(
        *RECORD_POSITION_SCHEMA, start_no.alias("start_no"), *_IDENTIFYING_FIELDS
    )


@tuned
def ingest_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store valid messages, quarantine the rest, and return each one's validation status and size."""
    replay, topic = inputs.replay_in_broker_order(
        inputs.image_topic(spark, data_dir).read()
    )
    job = Pipeline(topic, new_workspace(spark, "ingest"), ValidatingIngest).ingest()
    job.follow(replay)

    valid = job.read().select(
        *RECORD_POSITION_SCHEMA, lit("ok").alias("verdict"), "value_bytes"
    )
    quarantined = job.quarantine.read().select(
        *RECORD_POSITION_SCHEMA, "verdict", octet_length("msg_value")
    )
    return valid.union(quarantined)


@tuned
def ingest_from_given_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest from the latest polled offsets to the end of the topic in bounded micro-batches."""
    source_topic = inputs.image_topic(spark, data_dir)
    start_offsets = offsets.get_latest_polled_offsets(
        inputs.image_topic_polls(spark, data_dir)
    )
    workspace = new_workspace(spark, "ingest")

    max_records = max(1, math.ceil(source_topic.read().count() / DEFAULT_SLICES))
    topic = source_topic.split(max_records, f"{workspace}/topic")
    job = Pipeline(topic, workspace).ingest(start_offsets, max_records)
    job.drain()
    return (
        job.read()
        .join(broadcast_if_small(start_offsets), "partition_id", "left")
        .select(*RECORD_POSITION_SCHEMA, "start_offset", *_IDENTIFYING_FIELDS)
    )


@tuned
def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest messages, deduplicating by value across partitions, micro-batches and restarts."""
    replay, topic = inputs.replay_in_broker_order(
        inputs.image_topic(spark, data_dir).read()
    )
    job = Pipeline(topic, new_workspace(spark, "ingest"), DeduplicatingIngest).ingest()
    job.follow(replay)
    return job.read().select(
        "value_sha256", *_IDENTIFYING_FIELDS, *RECORD_POSITION_SCHEMA
    )


@tuned
def backfill_missing_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the topic into a copy of the sample table and return the inserted messages."""
    inserted = recovery.backfill(
        inputs.image_topic(spark, data_dir).read(),
        inputs.samples(spark, data_dir),
        SampleTable(spark, new_workspace(spark, "samples")),
    )
    return inserted.select(*RECORD_POSITION_SCHEMA, *_IDENTIFYING_FIELDS)


@tuned
def partition_ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the count and first offset of records missing from the table, per partition.

    Records are matched by content, so unlike the monitor's counts, the result is not distorted by
    duplicates or retention.
    """
    records = inputs.image_topic(spark, data_dir).read()
    return recovery.compute_lag_by_partition(records, inputs.samples(spark, data_dir))


@tuned
def message_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the JSON fields and types on the topic, including those dropped during ingestion."""
    return messages.profile_fields(inputs.image_topic(spark, data_dir).read())
