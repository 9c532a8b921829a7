"""End-to-end CLI tests that follow typical operator workflows."""

import json
import signal
from pathlib import Path

import pytest

from glyphtide.cli import main
from glyphtide.plans.catalog import JOBS
from glyphtide.streaming.live_monitor import LiveMonitor


@pytest.fixture
def run(spark, tmp_path, capsys):
    def run_command(command, *options, status=0):
        root_args = [] if command == "job" else ["--root", str(tmp_path / "root")]
        assert main([command, *root_args, *map(str, options)]) == status
        captured = capsys.readouterr()
        return captured.err if status else _parse_show_output(captured.out)

    return run_command


def _parse_show_output(text):
    lines = [
        line.split("|")[1:-1] for line in text.splitlines() if line.startswith("|")
    ]
    return [
        {name.strip(): cell.strip() for name, cell in zip(lines[0], row)}
        for row in lines[1:]
    ]


def test_pipeline_runs_end_to_end(spark, run, small_tables, tmp_path):
    run("publish", "--images", f"{small_tables}/digit_images.parquet", "--count", 700)
    run("ingest", "--once", "--start", "0=10,1=10")
    (report,) = run("report")
    assert (report["produced"], report["persisted"]) == ("700", "680")

    assert sum(int(row["count"]) for row in run("sql")) == 680
    query = "SELECT DISTINCT label FROM images_seen WHERE label = :digit"
    assert run("sql", query, "--view", "images_seen", "--param", "digit=7") == [
        {"label": "7"}
    ]

    (train_result,) = run("train")
    assert (train_result["new_samples"], train_result["promoted"]) == ("680", "true")
    assert (
        float(train_result["train_loss"]) > 0 and float(train_result["test_loss"]) > 0
    )
    assert run("train") == []
    assert [row["stage"] for row in run("versions")] == ["Production"]

    assert sum(int(row["row_count"]) for row in run("compact", "--report")) == 680
    run("score", "--output", tmp_path / "predictions")
    assert spark.read.parquet(str(tmp_path / "predictions")).count() == 680

    run("reset")
    (inventory,) = run("inventory")
    assert set(inventory.values()) == {"0", "NULL"}


def test_bootstrap_after_rebuild_adds_no_duplicates(run, small_tables):
    topic_args = ["--topic-path", f"{small_tables}/topic_messages.parquet"]
    run("rebuild", *topic_args)
    rebuilt_counts = run("sql")
    (train_result,) = run("bootstrap", *topic_args)
    assert train_result["promoted"] == "true" and run("sql") == rebuilt_counts


def test_monitor_finishes_current_tick_on_sigint(spark, tmp_path, capsys, monkeypatch):
    def interrupted_tick(_):
        signal.raise_signal(signal.SIGINT)
        return {"tick_no": 1}

    monkeypatch.setattr(LiveMonitor, "tick", interrupted_tick)
    assert main(["monitor", "--root", str(tmp_path)]) == 0
    assert json.loads(capsys.readouterr().out) == {"tick_no": 1}


def test_long_running_ingest_exits_on_stream_failure(run, tmp_path):
    # Simulate a corrupt input file.
    (tmp_path / "topic.parquet").write_bytes(b"not a Parquet file")
    error = run("ingest", "--topic-path", tmp_path / "topic.parquet", status=1)
    assert "FAILED_READ_FILE" in error


def test_failures_print_error_and_set_exit_status(run, small_tables, tmp_path):
    table_path = f"{small_tables}/digit_samples.parquet"
    assert "no stored table" in run("sql", status=1)
    assert "Nothing was run" in run(
        "sql", "DROP VIEW digit_samples", "--table", table_path, status=1
    )
    assert "no champion" in run("score", "--output", tmp_path / "predictions", status=1)


def test_catalog_jobs_are_listed_and_run_by_name(run, small_tables, capsys):
    assert (
        len(
            run("job", "seeded_random_sample", "--data-dir", small_tables, "--limit", 5)
        )
        == 5
    )
    with pytest.raises(SystemExit):
        main(["job", "--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in JOBS if f"`{name}`" not in readme] == []
