"""Tests for the live monitor that runs alongside ingestion."""

import threading
from types import SimpleNamespace

import pytest

from glyphtide.functions.times import instant
from glyphtide.operators import health, recovery
from glyphtide.plans import inputs, streams
from glyphtide.schemas import RECORDS_SCHEMA, SAMPLES_SCHEMA
from glyphtide.sources import files
from glyphtide.sources.sample_table import SampleTable
from glyphtide.sources.topics import FolderTopic
from glyphtide.streaming import live_monitor
from glyphtide.streaming.live_monitor import LiveMonitor
from tests import plain
from tests.compare import to_dicts, to_tuples
from tests.made_up import at, record, sample
from tests.streams import write_input_file


@pytest.fixture
def topic(spark, tmp_path):
    return FolderTopic(spark, str(tmp_path / "topic"))


@pytest.fixture
def table(spark, tmp_path):
    return SampleTable(spark, str(tmp_path / "samples"), SAMPLES_SCHEMA)


def test_reports_zero_counts_before_pipeline_starts(topic, table):
    assert to_tuples(health.report(topic, table, at(0))) == [
        (at(0), 0, 0, None, None, None)
    ]


def test_incremental_snapshots_match_full_scans(topic, table, tmp_path, awkward_tables):
    rows = plain.table(awkward_tables, "digit_samples")
    write_input_file(topic.path, RECORDS_SCHEMA, [record(2_999, b"")])
    previous_time = at(-1)
    for tick_no, seconds in enumerate([30, 700, 701, 4_000], start=1):
        now = at(seconds)
        new_rows = [
            row for row in rows if previous_time < row["ingest_timestamp"] <= now
        ]
        write_input_file(table.path, SAMPLES_SCHEMA, new_rows)

        snapshot = LiveMonitor(topic, table, str(tmp_path / "monitor")).tick(now)
        (expected,) = to_dicts(health.report(topic, table, now).drop("report_time"))
        assert {name: snapshot[name] for name in expected} == pytest.approx(expected)
        rate = (
            None
            if tick_no == 1
            else len(new_rows) / (now - previous_time).total_seconds()
        )
        assert (snapshot["tick_no"], snapshot["records_per_second"]) == (tick_no, rate)
        previous_time = now


def test_polls_every_ten_seconds_and_retries_sooner_on_failure(
    topic, table, tmp_path, monkeypatch
):
    monitor = LiveMonitor(topic, table, str(tmp_path / "monitor"))
    clock, wait_timeouts, reports = [0], [], []
    monkeypatch.setattr(
        live_monitor, "time", SimpleNamespace(monotonic=lambda: clock[0])
    )

    def tick_for_three_seconds():
        clock[0] += 3
        if len(wait_timeouts) == 1:
            raise OSError("the table can't be read")
        return {}

    monkeypatch.setattr(monitor, "tick", tick_for_three_seconds)

    class StopAfterThreeWaits(threading.Event):
        def wait(self, timeout=None):
            wait_timeouts.append(timeout)
            return len(wait_timeouts) == 3

    monitor.watch(StopAfterThreeWaits(), reports.append)
    assert wait_timeouts == [7, 5, 7] and len(reports) == 2


def test_rows_with_tied_or_out_of_order_timestamps_are_counted_once(
    topic, table, tmp_path
):
    monitor = LiveMonitor(topic, table, str(tmp_path / "monitor"))
    counts = []
    for sample_id, seconds in enumerate([50, 50, 10]):
        write_input_file(table.path, SAMPLES_SCHEMA, [sample(sample_id, seconds)])
        counts.append(monitor.tick(at(60))["persisted"])
    assert [*counts, monitor.tick(at(70))["persisted"]] == [1, 2, 3, 3]


def test_tick_does_not_list_directories_that_grow_per_tick(
    topic, table, tmp_path, monkeypatch
):
    monitor = LiveMonitor(topic, table, str(tmp_path / "monitor"))
    listed_paths = []
    monitor.tick()
    child_names = files.child_names
    monkeypatch.setattr(
        files,
        "child_names",
        lambda *args: listed_paths.append(args[1]) or child_names(*args),
    )
    write_input_file(table.path, SAMPLES_SCHEMA, [sample(1)])
    assert monitor.tick()["tick_no"] == 2
    assert not [path for path in listed_paths if path.endswith(("reports", "entries"))]


def test_live_loop_monitors_entire_topic_and_backfills_missing_records(
    spark, medium_tables
):
    samples = plain.table(medium_tables, "digit_samples")
    max_ingest_time = max(row["ingest_timestamp"] for row in samples)
    records_df = inputs.image_topic(spark, medium_tables).read()
    positions = to_dicts(records_df.drop("msg_value").orderBy("msg_offset"))
    initial_positions = [
        row for row in positions if row["broker_timestamp"] <= max_ingest_time
    ]
    # A message resent after ingestion starts is stored again, like any other resend.
    initial_df = records_df.filter(
        records_df["broker_timestamp"] <= instant(max_ingest_time)
    )
    lag = to_dicts(
        recovery.compute_lag_by_partition(
            initial_df, inputs.samples(spark, medium_tables)
        )
    )
    already_ingested = sum(row["timed_records"] - row["missing_records"] for row in lag)

    def sum_end_offsets(rows):
        return sum(
            {row["partition_id"]: row["msg_offset"] + 1 for row in rows}.values()
        )

    first, *later = to_dicts(
        streams.monitor_live_loop(spark, medium_tables).orderBy("tick_no")
    )
    assert sum(row["missing_records"] for row in lag) > 0
    assert first["produced"] >= sum_end_offsets(initial_positions) and later[-1][
        "produced"
    ] == sum_end_offsets(positions)
    assert later[-1]["persisted"] == len(samples) + len(positions) - already_ingested
    assert later[-1]["persisted"] == first["persisted"] + sum(
        row["new_records"] for row in later
    )
