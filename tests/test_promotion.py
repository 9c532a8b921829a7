"""Check block-wise replay of the promotion rule against a sequential Python implementation."""

import random
from datetime import UTC, datetime, timedelta

from glyphtide.operators import ordered, promotion
from glyphtide.schemas import TABLE_SCHEMAS
from glyphtide.sources.parquet import from_rows
from tests.compare import assert_same_rows


def _make_run_history(model_name, accuracies, forced=()):
    return [
        {
            "run_id": f"{model_name}-{index:04d}",
            "model_name": model_name,
            "started_at": datetime(2025, 3, 10, tzinfo=UTC)
            + timedelta(seconds=index // 2),
            "run_status": "FINISHED",
            "accuracy": accuracy,
            "forced": index in forced or None,
        }
        for index, accuracy in enumerate(accuracies)
    ]


def _replay_promotions_in_python(history):
    champion_run_id, champion_accuracy = None, 0.0
    for run in history:
        promoted = bool(run["forced"]) or run["accuracy"] - champion_accuracy > 0.01
        yield run["run_id"], champion_run_id, champion_accuracy, promoted
        if promoted:
            champion_run_id = run["run_id"]
            champion_accuracy = run["accuracy"]


def test_steadily_improving_model_is_replayed_in_bounded_blocks(spark, monkeypatch):
    rng = random.Random(1)
    original_walk_block = promotion._walk_block
    histories = [
        _make_run_history("creeping", [0.9 + index / 20_000 for index in range(700)]),
        _make_run_history(
            "steps", [index / 100 for index in range(60)], forced={0, 31}
        ),
        _make_run_history(
            None, [rng.uniform(-0.2, 1) for _ in range(90)], forced={5, 6, 70}
        ),
        _make_run_history("hopeless", [0.0, 0.01, -1.0]),
    ]

    def walk_block_with_size_check(records):
        if len(records) > 64:
            raise MemoryError("more than a block came together")
        return original_walk_block(records)

    monkeypatch.setattr(ordered, "RANGE_BLOCK_BITS", 6)
    monkeypatch.setattr(promotion, "_walk_block", walk_block_with_size_check)
    runs_df = from_rows(
        spark,
        TABLE_SCHEMAS["training_runs"],
        [run for runs in histories for run in runs],
    )
    replayed_df = promotion.replay(runs_df)[
        "run_id", "champion_run_id", "champion_accuracy", "promoted"
    ]
    assert_same_rows(
        replayed_df,
        [row for runs in histories for row in _replay_promotions_in_python(runs)],
    )
