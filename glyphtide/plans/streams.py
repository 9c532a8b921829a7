"""Streaming jobs that run to completion over a replay of the input tables."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_micros

from glyphtide.functions.times import EPOCH, to_micros
from glyphtide.operators import incremental
from glyphtide.pipeline import Pipeline
from glyphtide.plans import inputs
from glyphtide.session import tuned
from glyphtide.sources.parquet import from_rows, read_table, table_path
from glyphtide.sources.replay import Replay, compute_slice_boundaries
from glyphtide.sources.scratch import new_workspace
from glyphtide.streaming.aggregates import IngestWindows, LabelCounts, RecentLatency
from glyphtide.streaming.champions import CurrentChampions
from glyphtide.streaming.delivery import DeliveryLatency, hot_messages
from glyphtide.streaming.online import OnlineLearner, to_learn_from
from glyphtide.streaming.predictions import MessagePredictions
from glyphtide.streaming.sessions import IngestSessions
from glyphtide.streaming.snapshots import MonitorSnapshots
from glyphtide.streaming.trigger import TrainingTrigger, to_count


def _replay_timing_columns(spark: SparkSession, data_dir: str) -> Replay:
    columns = ["produce_timestamp", "ingest_timestamp", "latency_ms"]
    return inputs.replay_in_ingest_order(
        inputs.samples(spark, data_dir), lambda df: df[columns]
    )


@tuned
def stream_monitor_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the monitor's running totals from the stream once per minute of ingest time."""
    replay = _replay_timing_columns(spark, data_dir)
    job = MonitorSnapshots(replay.stream(), new_workspace(spark, "snapshots"))
    job.follow(replay)
    return job.read()


@tuned
def stream_ingest_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute throughput and latency over 10-second tumbling windows of ingest time."""
    replay = _replay_timing_columns(spark, data_dir)
    job = IngestWindows(replay.stream(), new_workspace(spark, "windows"))
    job.follow(replay)
    return job.read()


@tuned
def stream_recent_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute latency over sliding windows of produce time, updating them as late rows arrive."""
    replay = _replay_timing_columns(spark, data_dir)
    job = RecentLatency(replay.stream(), new_workspace(spark, "recent-latency"))
    job.follow(replay)
    return job.read()


@tuned
def stream_ingest_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group ingest activity into sessions separated by inactivity gaps."""
    replay = _replay_timing_columns(spark, data_dir)
    job = IngestSessions(replay.stream(), new_workspace(spark, "sessions"))
    job.follow(replay)
    return job.read()


@tuned
def stream_training_trigger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a trigger for every 500 new usable rows, with the ingest time range to train on."""
    replay = inputs.replay_in_ingest_order(inputs.samples(spark, data_dir), to_count)
    job = TrainingTrigger(replay.stream(), new_workspace(spark, "triggers"))
    job.follow(replay)
    job.close()
    return job.read()


@tuned
def stream_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running label counts directly from the topic."""
    replay, topic = inputs.replay_in_broker_order(
        inputs.image_topic(spark, data_dir).read()
    )
    job = LabelCounts(topic.stream(), new_workspace(spark, "label-counts"))
    job.follow(replay)
    return job.read()


@tuned
def stream_score_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each incoming message with the champion."""
    champion = inputs.main_model(spark, data_dir).serving()
    if champion is None:
        return from_rows(spark, MessagePredictions.SCHEMA, [])
    replay, topic = inputs.replay_in_broker_order(
        inputs.image_topic(spark, data_dir).read()
    )
    job = MessagePredictions(
        topic.stream(), champion, new_workspace(spark, "predictions")
    )
    job.follow(replay)
    return job.read()


@tuned
def stream_delivery_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split end-to-end latency into producer-to-broker and broker-to-table components."""
    records = inputs.image_topic(spark, data_dir).read()
    columns = ["sample_id", "label", "produce_timestamp", "ingest_timestamp"]
    samples = inputs.samples(spark, data_dir).select(*columns)

    boundaries = compute_slice_boundaries(records, unix_micros("broker_timestamp"))
    record_replay, topic = inputs.replay_in_broker_order(records, boundaries)
    sample_replay = Replay(samples, unix_micros("ingest_timestamp"), boundaries)
    workspace = new_workspace(spark, "delivery")
    job = DeliveryLatency(
        topic.stream(), sample_replay.stream(), workspace, hot_messages(samples)
    )
    job.follow(record_replay, sample_replay)
    return job.read()


@tuned
def stream_current_champions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's champion after streaming all stage changes in ``change_id`` order."""
    replay = Replay(read_table(spark, data_dir, "stage_changes"), col("change_id"))
    versions = read_table(spark, data_dir, "model_versions")
    job = CurrentChampions(replay.stream(), versions, new_workspace(spark, "champions"))
    job.follow(replay)
    return job.read()


@tuned
def stream_online_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model online from the stream and compare it hourly with the frozen champion."""
    champion = inputs.main_model(spark, data_dir).serving()
    if champion is None:
        return from_rows(spark, OnlineLearner.SCHEMA, [])
    replay = inputs.replay_in_ingest_order(
        inputs.samples(spark, data_dir), to_learn_from
    )
    job = OnlineLearner(
        replay.stream(), champion.weights, new_workspace(spark, "online")
    )
    job.follow(replay)
    job.close()
    return job.read()


def _resume_pipeline(
    spark: SparkSession, data_dir: str
) -> tuple[Pipeline, Iterator[int]]:
    """Return a pipeline that resumes from the samples table and an iterator that feeds its topic.

    The topic is seeded with the records appended before the table's latest ingest time. The ingest
    job also reads these and persists any that are missing from the table. Later records are
    published one slice per iteration.
    """
    records = inputs.image_topic(spark, data_dir).read()
    resume_us = to_micros(
        incremental.get_latest_ingest_time(inputs.samples(spark, data_dir)) or EPOCH
    )
    boundaries = [
        max(ts, resume_us)
        for ts in compute_slice_boundaries(records, unix_micros("broker_timestamp"))
    ]
    replay, topic = inputs.replay_in_broker_order(records, [resume_us, *boundaries])
    replay_steps = replay.arrivals()
    next(replay_steps)
    history_path = table_path(data_dir, "digit_samples")
    return (
        Pipeline(topic, new_workspace(spark, "pipeline"), history=history_path),
        replay_steps,
    )


@tuned
def monitor_live_loop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monitor while ingestion catches up with the topic, and return its reports."""
    pipeline, replay_steps = _resume_pipeline(spark, data_dir)
    with pipeline.monitor.in_background(), pipeline.ingest().running() as ingest_query:
        for _ in replay_steps:
            ingest_query.processAllAvailable()
    return pipeline.monitor.read()


@tuned
def self_running_promotion_loop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and train concurrently until the topic is drained, then return the model versions."""
    pipeline, replay_steps = _resume_pipeline(spark, data_dir)
    pipeline.registry.load(inputs.main_model(spark, data_dir))
    with pipeline.learning() as queries:
        for _ in replay_steps:
            for query in queries:
                query.processAllAvailable()
    return pipeline.registry.model().lineage().drop("run_id")
