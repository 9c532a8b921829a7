"""Tests for the continual trainer and its model registry updates."""

from operator import itemgetter
from pathlib import Path

import pytest

from glyphtide.functions.times import EPOCH, format_watermark
from glyphtide.learning import evaluation
from glyphtide.learning.examples import to_examples
from glyphtide.learning.network import random_weights
from glyphtide.learning.registry import Registry
from glyphtide.learning.trainer import EncodedRows, Trainer
from glyphtide.operators import incremental
from glyphtide.pipeline import Pipeline
from glyphtide.plans import inputs, scoring, scoring_sql, streams, training
from glyphtide.schemas import (
    MESSAGE_SCHEMA,
    RECORDS_SCHEMA,
    RUNS_SCHEMA,
    SAMPLES_SCHEMA,
    VERSIONS_SCHEMA,
    WEIGHTS_SCHEMA,
)
from glyphtide.sources.parquet import from_rows, from_tuples, read_table
from glyphtide.sources.topics import FolderTopic
from tests import plain
from tests.compare import assert_matches_sql, assert_same_rows, to_dicts, to_tuples
from tests.made_up import at, make_learnable_samples, message, record
from tests.streams import write_input_file


@pytest.fixture
def registry(spark, tmp_path):
    return Registry(spark, str(tmp_path / "registry"))


@pytest.fixture(scope="module")
def samples(stored):
    return stored(SAMPLES_SCHEMA, make_learnable_samples(1_000))


def register_champion(registry, accuracy, watermark, weights):
    run = {
        "run_id": "old",
        "accuracy": accuracy,
        "last_timestamp": format_watermark(watermark),
    }
    registry.runs.append(from_rows(registry.spark, RUNS_SCHEMA, [run]))
    registry.weights.append(
        from_tuples(registry.spark, WEIGHTS_SCHEMA, [("old", weights)])
    )
    version = ("digits", 4, "old", "Production", at(0))
    registry.versions.upsert(from_tuples(registry.spark, VERSIONS_SCHEMA, [version]))


def get_stages_by_version(registry):
    return dict(to_tuples(registry.versions.read().select("version_no", "stage")))


def test_round_with_too_few_new_rows_writes_nothing(registry, samples, tmp_path):
    assert Trainer(registry).run_round(samples.filter("sample_id < 499")) is None
    assert not any(Path(tmp_path).iterdir())


def test_challenger_below_promotion_threshold_does_not_advance_watermark(
    registry, samples
):
    register_champion(
        registry, accuracy=0.995, watermark=at(3), weights=random_weights(1)
    )
    challenger = Trainer(registry).run_round(samples)

    assert (challenger.new_samples, challenger.train_rows, challenger.wins) == (
        600,
        480,
        False,
    )
    assert get_stages_by_version(registry) == {4: "Production", 5: "None"}
    assert registry.model().starting_point().resume_from == at(3)


def test_unloadable_champion_resets_watermark_but_keeps_accuracy_baseline(
    registry, samples
):
    register_champion(
        registry, accuracy=0.5, watermark=at(8), weights=random_weights(1)[:-1]
    )
    challenger = Trainer(registry).run_round(samples)

    assert (challenger.start.resume_from, challenger.start.accuracy_to_beat) == (
        EPOCH,
        0.5,
    )
    assert challenger.new_samples == 1_000
    assert get_stages_by_version(registry) == {4: "Archived", 5: "Production"}


def test_capped_training_consumes_each_row_once_with_tied_timestamps(registry, samples):
    trainer = Trainer(
        registry, force_training=True, force_promotion=True, max_rows=550, epochs=1
    )
    rounds = [
        (c.start.resume_from, c.last_timestamp, c.new_samples)
        for c in _run_all_rounds(trainer, samples)
    ]
    assert rounds == [(EPOCH, at(5), 600), (at(5), at(9), 400)]


def _run_all_rounds(trainer, samples):
    while challenger := trainer.run_round(samples):
        yield challenger


@pytest.mark.parametrize("largest_top_k", [0, 1_000])
def test_capped_read_skips_long_run_of_invalid_rows(stored, monkeypatch, largest_top_k):
    monkeypatch.setattr(incremental, "_LARGEST_TOP_K", largest_top_k)
    rows = make_learnable_samples(1_000)
    for row in rows[10:700]:
        row["label"] = None
    batch_df = incremental.get_oldest_usable_rows(
        stored(SAMPLES_SCHEMA, rows), EPOCH, count=50
    )
    assert to_tuples(batch_df.groupBy("new_watermark").count()) == [(at(7), 110)]


def test_rejects_max_rows_below_minimum(registry):
    with pytest.raises(ValueError, match="500 rows"):
        Trainer(registry, max_rows=100)


def test_champion_stays_in_production_while_interrupted_round_is_retried(
    registry, samples
):
    register_champion(
        registry, accuracy=0.1, watermark=at(3), weights=random_weights(1)
    )
    interrupted = Trainer(registry, epochs=2).train_challenger(samples)
    before_retry = registry.model().starting_point()
    assert interrupted.wins and (
        before_retry.champion.version_no,
        before_retry.resume_from,
    ) == (4, at(3))

    retried = Trainer(registry, epochs=2).run_round(samples)
    assert retried.version.weights.tolist() == interrupted.version.weights.tolist()
    assert get_stages_by_version(registry) == {
        4: "Archived",
        5: "None",
        6: "Production",
    }
    for commit_no in registry.versions.log.numbers():
        assert (
            registry.versions.read(before=commit_no + 1)
            .filter("stage = 'Production'")
            .count()
            == 1
        )


def test_continual_round_fine_tunes_exported_champion(spark, medium_tables):
    (result,) = to_dicts(training.continual_training_round(spark, medium_tables))
    valid_rows = plain.filter_valid_samples(plain.table(medium_tables, "digit_samples"))
    new_rows = [
        row for row in valid_rows if row["ingest_timestamp"] > result["resume_from"]
    ]

    assert (result["new_samples"], result["train_rows"]) == (
        len(new_rows),
        len(new_rows) * 4 // 5,
    )
    assert result["last_timestamp"] == max(row["ingest_timestamp"] for row in new_rows)
    assert result["promoted"] == (
        result["accuracy"] - result["champion_accuracy"] > 0.01
    )
    assert plain.accuracy(result["weights"], new_rows) >= 0.92


def test_daily_training_resumes_from_previous_watermark(spark, awkward_tables):
    valid_rows = plain.filter_valid_samples(
        plain.table(awkward_tables, "digit_samples")
    )
    timestamps = sorted(row["ingest_timestamp"] for row in valid_rows)
    expected, resume_from = [], EPOCH
    for day in sorted({ts.date() for ts in timestamps}):
        new_timestamps = [
            ts for ts in timestamps if ts > resume_from and ts.date() <= day
        ]
        if len(new_timestamps) >= 500:
            expected.append(
                (
                    len(expected) + 1,
                    day,
                    resume_from,
                    new_timestamps[-1],
                    len(new_timestamps),
                )
            )
            resume_from = new_timestamps[-1]

    *earlier, last = actual = sorted(
        to_tuples(training.daily_training_rounds(spark, awkward_tables))
    )
    assert [row[:5] for row in actual] == expected
    assert last[5] == "Production" and all(row[5] == "Archived" for row in earlier)


def test_simulated_restart_reprocesses_same_rows(spark, small_tables):
    *earlier, interrupted, retried = sorted(
        to_tuples(training.training_round_restart(spark, small_tables))
    )
    assert (interrupted[1], retried[1]) == ("None", "Production") and interrupted[
        2:
    ] == retried[2:]
    assert all(
        stage != "Production" and run_stats == [None] * 3
        for _, stage, *run_stats in earlier
    )

    watermark = inputs.main_model(spark, small_tables).starting_point().resume_from
    valid_rows = plain.filter_valid_samples(plain.table(small_tables, "digit_samples"))
    new_timestamps = [
        row["ingest_timestamp"]
        for row in valid_rows
        if row["ingest_timestamp"] > watermark
    ]
    assert retried[2:] == (watermark, max(new_timestamps), len(new_timestamps))


def test_forced_rounds_report_correct_losses_and_warn_on_forced_promotion(
    spark, medium_tables, caplog
):
    valid_rows = plain.filter_valid_samples(plain.table(medium_tables, "digit_samples"))
    start = inputs.main_model(spark, medium_tables).starting_point()
    reports = to_dicts(training.forced_rounds_report(spark, medium_tables))

    champion = start.resume_from, start.accuracy_to_beat
    for report in reports:
        assert (report["resume_from"], report["champion_accuracy"]) == champion
        resume_from, last_timestamp = report["resume_from"], report["last_timestamp"]
        new_rows = [
            row
            for row in valid_rows
            if resume_from < row["ingest_timestamp"] <= last_timestamp
        ]
        train_rows = [row for row in new_rows if plain.trains(row["sample_id"])]
        test_rows = [row for row in new_rows if not plain.trains(row["sample_id"])]
        weights = report["weights"]
        assert report["train_loss"] == pytest.approx(
            plain.mean_loss(weights, train_rows)
        )
        assert report["test_loss"] == pytest.approx(plain.mean_loss(weights, test_rows))
        assert report["accuracy"] == plain.accuracy(weights, test_rows) >= 0.85
        assert report["new_samples"] == len(new_rows)

        is_forced = report["accuracy"] - champion[1] <= 0.01
        assert report["decision"] == ("forced" if is_forced else "promoted")
        assert (
            f"version {report['version_no']} was promoted by force" in caplog.text
        ) == is_forced
        champion = report["last_timestamp"], report["accuracy"]
    assert champion[0] == max(row["ingest_timestamp"] for row in valid_rows)


@pytest.mark.parametrize(
    ("to_beat", "decision"), [(0.1, "promoted"), (0.995, "forced")]
)
def test_promotion_is_reported_as_forced_only_below_threshold(
    registry, samples, caplog, to_beat, decision
):
    register_champion(
        registry, accuracy=to_beat, watermark=at(3), weights=random_weights(1)
    )
    assert (
        Trainer(registry, force_promotion=True).run_round(samples).decision == decision
    )
    assert (f"against the champion's {to_beat:.4f}" in caplog.text) == (
        decision == "forced"
    )


def test_encoded_rows_are_reused_only_if_they_cover_the_watermark(registry, samples):
    register_champion(
        registry, accuracy=1.0, watermark=at(3), weights=random_weights(1)
    )
    trainer = Trainer(registry, epochs=1)
    examples_df = to_examples(samples, "ingest_timestamp")
    assert (
        trainer.run_round(samples.limit(0), EncodedRows(examples_df, at(3))).new_samples
        == 600
    )
    assert (
        trainer.run_round(samples, EncodedRows(examples_df.limit(0), at(4))).new_samples
        == 600
    )


def test_pipeline_trains_on_rebuilt_rows(spark, medium_tables, tmp_path):
    pipeline = Pipeline(inputs.image_topic(spark, medium_tables), str(tmp_path))
    pipeline.rebuild()
    with pipeline.learning() as queries:
        for query in queries:
            query.processAllAvailable()
    assert get_stages_by_version(pipeline.registry) == {1: "Production"}


def test_clean_start_promotes_first_version(spark, medium_tables):
    records = plain.table(medium_tables, "topic_messages")
    (result,) = to_dicts(training.topic_to_champion(spark, medium_tables))
    assert (result["version_no"], result["stage"]) == (1, "Production")
    assert result["persisted"] == sum(row["topic"] == "input_data" for row in records)
    assert (
        result["train_rows"] == result["new_samples"] * 4 // 5
        and result["accuracy"] >= 0.85
    )


def test_retraining_waits_for_500_new_rows(spark, tmp_path):
    pipeline = Pipeline(
        FolderTopic(spark, str(tmp_path / "topic")), str(tmp_path / "root")
    )
    records = [
        record(
            row["sample_id"], message(**{name: row[name] for name in MESSAGE_SCHEMA})
        )
        for row in make_learnable_samples(900)
    ]
    version_counts = []
    with pipeline.learning() as queries:
        for start in (0, 300, 600):
            write_input_file(
                pipeline.topic.path, RECORDS_SCHEMA, records[start : start + 300]
            )
            for query in queries:
                query.processAllAvailable()
            version_counts.append(len(get_stages_by_version(pipeline.registry)))
    assert version_counts == [0, 1, 1] and get_stages_by_version(pipeline.registry) == {
        1: "Production"
    }


def test_automated_loop_promotes_only_above_threshold(spark, medium_tables):
    exported_model = inputs.main_model(spark, medium_tables)
    to_beat = exported_model.starting_point().accuracy_to_beat
    existing_count = exported_model.versions().count()
    lineage = to_dicts(streams.self_running_promotion_loop(spark, medium_tables))
    new_versions = sorted(lineage, key=itemgetter("version_no"))[existing_count:]

    assert (
        new_versions
        and sum(version["stage"] == "Production" for version in lineage) == 1
    )
    for version in new_versions:
        should_promote = version["accuracy"] - to_beat > 0.01
        assert version["new_samples"] >= 500 and should_promote == (
            version["stage"] != "None"
        )
        to_beat = version["accuracy"] if should_promote else to_beat


def test_registration_and_stage_changes_are_idempotent(spark, awkward_tables):
    registry = inputs.copy_registry(spark, awkward_tables)
    runs_df = read_table(spark, awkward_tables, "training_runs")
    changes_df = read_table(spark, awkward_tables, "stage_changes")
    registry.register_finished(runs_df)
    merged_df = registry.apply_stage_changes(changes_df)
    expected_versions = to_tuples(registry.versions.read())
    rejected = to_dicts(registry.rejected_changes.read())

    valid_changes = sum(row["valid_changes"] for row in to_dicts(merged_df))
    assert valid_changes + len(rejected) == changes_df.distinct().count()
    assert {row["reason"] for row in rejected} == {"unknown_version", "unknown_stage"}
    registry.register_finished(runs_df)
    registry.apply_stage_changes(changes_df)
    assert_same_rows(registry.versions.read(), expected_versions)


def test_multi_pass_evaluation_matches_sql(spark, awkward_tables, monkeypatch):
    monkeypatch.setattr(evaluation, "NETWORKS_PER_PASS", 2)
    leaderboard_df = scoring.version_leaderboard(spark, awkward_tables)
    assert_matches_sql(leaderboard_df, awkward_tables, scoring_sql.VERSION_LEADERBOARD)
    backtest_df = scoring.newest_version_accuracy(spark, awkward_tables)
    assert_matches_sql(backtest_df, awkward_tables, scoring_sql.NEWEST_VERSION_ACCURACY)
