"""Check that streaming results are unaffected by micro-batch boundaries and crashes."""

import random
from itertools import pairwise
from operator import itemgetter

import numpy as np
import pytest

from glyphtide.functions.times import EPOCH
from glyphtide.learning.network import random_weights
from glyphtide.operators.triggers import compute_training_ranges
from glyphtide.plans import inputs, streams, streams_sql
from glyphtide.schemas import RECORDS_SCHEMA, SAMPLES_SCHEMA, TABLE_SCHEMAS, to_ddl
from glyphtide.sources.parquet import read_table
from glyphtide.streaming.aggregates import IngestWindows, LabelCounts, RecentLatency
from glyphtide.streaming.champions import CurrentChampions
from glyphtide.streaming.delivery import DeliveryLatency, hot_messages
from glyphtide.streaming.online import OnlineLearner, to_learn_from
from glyphtide.streaming.predictions import MessagePredictions
from glyphtide.streaming.sessions import IngestSessions
from glyphtide.streaming.snapshots import MonitorSnapshots
from glyphtide.streaming.trigger import TrainingTrigger, to_count
from tests import plain
from tests.compare import assert_matches_sql, assert_same_rows, to_dicts, to_tuples
from tests.made_up import (
    at,
    make_learnable_samples,
    message,
    record,
    sample,
    write_tables,
)
from tests.streams import write_input_file, delete_last_commit


class FaultInjectingFeed:
    """Feed rows in batches that split timestamp ties, injecting an empty batch and a crash."""

    def __init__(self, spark, base_dir, schema):
        self._inbox = base_dir / "inbox"
        self._schema = schema
        self._inbox.mkdir(parents=True)
        self.stream = spark.readStream.schema(to_ddl(schema)).parquet(str(self._inbox))
        self.job_folder = str(base_dir / "job")

    def run(self, job, rows, shares=(0, 0.4, 0.4, 0.55, 1)):
        for step, (start, end) in enumerate(
            pairwise(round(len(rows) * fraction) for fraction in shares)
        ):
            write_input_file(self._inbox, self._schema, rows[start:end])
            job.drain()
            if step == 2:
                delete_last_commit(job)


@pytest.fixture(scope="module")
def in_ingest_order(awkward_tables):
    return sorted(
        plain.table(awkward_tables, "digit_samples"), key=itemgetter("ingest_timestamp")
    )


@pytest.mark.parametrize(
    ("job_class", "sql"),
    [
        pytest.param(
            MonitorSnapshots, streams_sql.STREAM_MONITOR_SNAPSHOTS, id="snapshots"
        ),
        pytest.param(IngestWindows, streams_sql.STREAM_INGEST_WINDOWS, id="windows"),
        pytest.param(
            RecentLatency, streams_sql.STREAM_RECENT_LATENCY, id="recent latency"
        ),
        pytest.param(IngestSessions, streams_sql.STREAM_INGEST_SESSIONS, id="sessions"),
    ],
)
def test_streaming_reports_match_reference_sql(
    spark, tmp_path, awkward_tables, in_ingest_order, job_class, sql
):
    feed = FaultInjectingFeed(spark, tmp_path, SAMPLES_SCHEMA)
    job = job_class(feed.stream, feed.job_folder)
    feed.run(job, in_ingest_order)
    assert_matches_sql(job.read(), awkward_tables, sql)


def test_pre_1970_rows_are_counted_and_joined(spark, tmp_path):
    seconds = [(EPOCH - at(0)).total_seconds() + shift for shift in (-86_400, 0)] + [0]
    tables = {
        "digit_samples": [
            sample(n, second, image_no=n) for n, second in enumerate(seconds)
        ],
        "topic_messages": [
            record(n, message(n), second - 1) for n, second in enumerate(seconds)
        ],
    }
    data_dir = write_tables(tmp_path, tables)
    windows_df = streams.stream_ingest_windows(spark, data_dir)[
        "window_start", "row_count"
    ]
    assert_same_rows(windows_df, [(at(second), 1) for second in seconds])
    latencies_df = streams.stream_delivery_legs(spark, data_dir)["sample_id", "wait_ms"]
    assert_same_rows(latencies_df, [(n, 1_000.0) for n in range(3)])


def test_only_hot_messages_are_salted_and_no_join_matches_are_lost(
    spark, stored, tmp_path
):
    image_numbers = [1] * 12 + [2]
    rows = [sample(n, image_no=image_no) for n, image_no in enumerate(image_numbers)]
    hot_keys_df = hot_messages(stored(SAMPLES_SCHEMA, rows), rows_per_part=4)
    assert to_tuples(hot_keys_df["label", "spread"]) == [(1, 2)]

    write_input_file(tmp_path / "rows", SAMPLES_SCHEMA, rows)
    feed = FaultInjectingFeed(spark, tmp_path, RECORDS_SCHEMA)
    samples_df = spark.readStream.schema(to_ddl(SAMPLES_SCHEMA)).parquet(
        str(tmp_path / "rows")
    )
    job = DeliveryLatency(feed.stream, samples_df, feed.job_folder, hot_keys_df)
    records = [record(n, message(image_no)) for n, image_no in enumerate(image_numbers)]
    feed.run(job, records, shares=(0, 0.5, 1))
    pairs = [(offset, sample_id) for offset in range(12) for sample_id in range(12)]
    assert_same_rows(job.read()["msg_offset", "sample_id"], [*pairs, (12, 12)])


def test_ingest_timestamp_is_never_split_across_triggers(
    spark, tmp_path, awkward_tables, in_ingest_order
):
    feed = FaultInjectingFeed(spark, tmp_path, SAMPLES_SCHEMA)
    job = TrainingTrigger(to_count(feed.stream), feed.job_folder)
    feed.run(job, in_ingest_order)
    job.close()
    job.close()
    assert_matches_sql(job.read(), awkward_tables, streams_sql.STREAM_TRAINING_TRIGGER)


def test_training_ranges_match_sequential_implementation(stored):
    rng = random.Random(5)
    seconds = sorted(rng.sample(range(40_000), 120))
    batches = [
        {"ingest_timestamp": at(s), "row_count": rng.choice([1, 1, 2, 40])}
        for s in seconds
    ]
    expected = []
    resume_from = EPOCH
    pending_count = 0
    for batch in batches:
        timestamp = batch["ingest_timestamp"]
        is_last = batch is batches[-1]
        pending_count += batch["row_count"]
        if pending_count >= 25 or is_last:
            expected.append(
                (len(expected) + 1, resume_from, timestamp, pending_count, not is_last)
            )
            resume_from, pending_count = timestamp, 0

    batches_df = stored(
        {"ingest_timestamp": "timestamp", "row_count": "bigint"}, batches
    )
    assert_same_rows(compute_training_ranges(batches_df, threshold=25), expected)


def test_label_counts_ignore_arrival_order(spark, tmp_path, awkward_tables):
    feed = FaultInjectingFeed(spark, tmp_path, TABLE_SCHEMAS["topic_messages"])
    job = LabelCounts(feed.stream.filter("topic = 'input_data'"), feed.job_folder)
    feed.run(job, plain.table(awkward_tables, "topic_messages"))
    assert_matches_sql(job.read(), awkward_tables, streams_sql.STREAM_LABEL_COUNTS)


def test_late_stage_change_does_not_overwrite_newer_change(
    spark, tmp_path, awkward_tables
):
    feed = FaultInjectingFeed(spark, tmp_path, TABLE_SCHEMAS["stage_changes"])
    versions_df = read_table(spark, awkward_tables, "model_versions")
    job = CurrentChampions(feed.stream, versions_df, feed.job_folder)
    changes = plain.table(awkward_tables, "stage_changes")
    feed.run(job, sorted(changes, key=itemgetter("changed_at"), reverse=True))
    assert_matches_sql(job.read(), awkward_tables, streams_sql.STREAM_CURRENT_CHAMPIONS)


def test_restart_does_not_duplicate_predictions(spark, tmp_path, awkward_tables):
    feed = FaultInjectingFeed(spark, tmp_path, TABLE_SCHEMAS["topic_messages"])
    champion = inputs.main_model(spark, awkward_tables).serving()
    job = MessagePredictions(
        feed.stream.filter("topic = 'input_data'"), champion, feed.job_folder
    )
    feed.run(job, plain.table(awkward_tables, "topic_messages"))
    assert_matches_sql(job.read(), awkward_tables, streams_sql.STREAM_SCORE_MESSAGES)


def test_online_learning_evaluates_then_trains_once_per_hour(spark, tmp_path):
    hourly_samples = [
        make_learnable_samples(300, 1_000 * hour, seconds=3_600 * hour)
        for hour in range(4)
    ]
    frozen_weights = random_weights(1)

    def run_learner(run_name, **feed_options):
        feed = FaultInjectingFeed(spark, tmp_path / run_name, SAMPLES_SCHEMA)
        job = OnlineLearner(to_learn_from(feed.stream), frozen_weights, feed.job_folder)
        feed.run(job, [row for rows in hourly_samples for row in rows], **feed_options)
        job.close()
        return job.read().orderBy("hour_start")

    recovered_df = run_learner("disturbed")
    assert to_tuples(recovered_df) == to_tuples(
        run_learner("undisturbed", shares=(0, 1))
    )
    online_weights = frozen_weights
    for result, rows in zip(to_dicts(recovered_df), hourly_samples, strict=True):
        assert result["frozen_accuracy"] == plain.accuracy(frozen_weights, rows)
        assert result["online_accuracy"] == plain.accuracy(online_weights, rows)
        online_weights = result["weights"]


def test_online_learning_adapts_to_drift(spark, small_tables):
    hourly_results = to_dicts(streams.stream_online_training(spark, small_tables))
    accuracy_gains = [
        result["online_accuracy"] - result["frozen_accuracy"]
        for result in hourly_results
    ]
    assert (
        np.average(
            accuracy_gains, weights=[result["row_count"] for result in hourly_results]
        )
        >= 0.03
    )
