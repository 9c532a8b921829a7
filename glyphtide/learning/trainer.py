"""Continual training: fine-tune the champion on new rows, register, and promote if better."""

import logging
import uuid
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, unix_micros

from glyphtide.functions.draws import DEFAULT_SEED
from glyphtide.functions.times import (
    DAY,
    floor_time,
    format_watermark,
    from_micros,
    instant,
)
from glyphtide.learning import network, shards, training
from glyphtide.learning.examples import to_examples
from glyphtide.learning.models import StartingPoint, ModelVersion
from glyphtide.learning.registry import Registry
from glyphtide.operators import incremental, splits
from glyphtide.operators.promotion import MIN_GAIN
from glyphtide.schemas import (
    ARCHIVED,
    MAIN_MODEL,
    PRODUCTION,
    RUNS_SCHEMA,
    UNSTAGED,
    VERSIONS_SCHEMA,
    WEIGHTS_SCHEMA,
)
from glyphtide.sources.parquet import from_rows
from glyphtide.sources.sample_table import filter_ingested_after
from glyphtide.sources.scratch import cached

FRAMEWORK = "glyphtide"

# Even forced training needs one row to train on and one to test on.
_MIN_ROWS = 2

_REPORT_SCHEMA = {
    "version_no": "bigint",
    "resume_from": "timestamp",
    "last_timestamp": "timestamp",
    "new_samples": "bigint",
    "train_rows": "bigint",
    "train_loss": "double",
    "test_loss": "double",
    "champion_accuracy": "double",
    "accuracy": "double",
    "promoted": "boolean",
    "decision": "string",
    "weights": "array<double>",
}

_log = logging.getLogger(__name__)


class EncodedRows(NamedTuple):
    """Encoded ``examples``, with ingest timestamps, for all valid rows ingested after ``since``."""

    examples: DataFrame
    since: datetime


@dataclass(frozen=True)
class Challenger:
    """A newly registered model version with its training metrics and promotion decision."""

    version: ModelVersion
    start: StartingPoint
    new_samples: int
    train_rows: int
    last_timestamp: datetime
    train_loss: float
    test_loss: float
    accuracy: float
    decision: Literal["promoted", "forced", "kept"]

    @property
    def wins(self) -> bool:
        """Whether this version should replace the champion, by accuracy gain or forced promotion."""
        return self.decision != "kept"


@dataclass(frozen=True)
class Trainer:
    """Runs training rounds for one model. All state is stored in the registry.

    ``force_training`` allows training on fewer than ``min_rows`` new rows, and ``force_promotion``
    promotes regardless of accuracy. ``max_rows`` limits a round to roughly that many of the oldest
    new rows and defers the rest to later rounds.

    The training split is exactly 80% of the rows. With ``split_by_id`` it is about 80%, and each
    row stays in the same split across rounds. ``shard_rows`` is how many rows one worker trains on.
    """

    registry: Registry
    model_name: str = MAIN_MODEL
    force_training: bool = False
    force_promotion: bool = False
    max_rows: int | None = None
    min_rows: int = incremental.MIN_NEW_SAMPLES
    epochs: int = training.FINE_TUNING_EPOCHS
    seed: int = DEFAULT_SEED
    split_by_id: bool = False
    shard_rows: int = shards.SHARD_ROWS

    def __post_init__(self) -> None:
        if self.max_rows is not None and self.max_rows < self.rows_needed:
            raise ValueError(
                f"max_rows must allow the {self.rows_needed} rows that training needs"
            )

    @property
    def rows_needed(self) -> int:
        """The minimum number of new rows required for training."""
        return _MIN_ROWS if self.force_training else max(_MIN_ROWS, self.min_rows)

    def run_round(
        self, samples: DataFrame, encoded: EncodedRows | None = None
    ) -> Challenger | None:
        """Train, register and conditionally promote a challenger. Return None if too few rows."""
        challenger = self.train_challenger(samples, encoded)
        if challenger is not None and challenger.wins:
            self.promote(challenger)
        return challenger

    def catch_up_daily(self, samples: DataFrame) -> list[Challenger]:
        """Backfill one training round per UTC ingest date, simulating a nightly job."""
        day_end = unix_micros(floor_time("ingest_timestamp", DAY)) + DAY
        results = [
            self.run_round(
                samples.filter(col("ingest_timestamp") < instant(from_micros(cutoff)))
            )
            for (cutoff,) in sorted(samples.select(day_end).distinct().collect())
        ]
        return [challenger for challenger in results if challenger is not None]

    def train_challenger(
        self, samples: DataFrame, encoded: EncodedRows | None = None
    ) -> Challenger | None:
        """Fine-tune on rows ingested after the champion's watermark, and register the result.

        The watermark only advances on promotion. If this method fails at any point, the champion
        stays in production and a retry reprocesses the same rows. If ``encoded`` covers all those
        rows, ``samples`` isn't read.
        """
        started_at = datetime.now(UTC)
        baseline = self.registry.model(self.model_name).starting_point()
        initial_weights = (
            network.random_weights(self.seed)
            if baseline.weights is None
            else baseline.weights
        )
        with cached(self._examples(samples, encoded, baseline.resume_from)) as examples:
            stats = examples.agg(count("*"), unix_micros(F.max("ingest_timestamp")))
            sample_count, max_ingest_micros = stats.first()
            if sample_count < self.rows_needed:
                return None
            with shards.dealt(
                examples, sample_count, self._trains(examples), self.shard_rows
            ) as dataset:
                examples.unpersist()
                ((*_, weights),) = training.train(
                    dataset, [initial_weights], self.epochs, self.seed
                )
                (train_metrics,), (test_metrics,) = training.evaluate_train_and_test(
                    dataset, [weights]
                )
        if not (train_metrics.rows and test_metrics.rows):
            return None

        challenger = Challenger(
            version=ModelVersion(
                self._next_version_no(), uuid.uuid4().hex, datetime.now(UTC), weights
            ),
            start=baseline,
            new_samples=sample_count,
            train_rows=train_metrics.rows,
            last_timestamp=from_micros(max_ingest_micros),
            train_loss=train_metrics.loss,
            test_loss=test_metrics.loss,
            accuracy=test_metrics.accuracy,
            decision=self._decide(test_metrics.accuracy - baseline.accuracy_to_beat),
        )
        self._register(challenger, started_at)
        _log.info(
            "version %d: loss %.4f in training and %.4f held out, accuracy %.4f",
            challenger.version.version_no,
            train_metrics.loss,
            test_metrics.loss,
            test_metrics.accuracy,
        )
        return challenger

    def promote(self, challenger: Challenger) -> None:
        """Atomically archive the champion and promote the challenger to production."""
        transitions = {
            PRODUCTION: challenger.version,
            ARCHIVED: challenger.start.champion,
        }
        self._set_stages(
            {stage: version for stage, version in transitions.items() if version}
        )
        if challenger.decision == "forced":
            _log.warning(
                "version %d was promoted by force: accuracy %.4f against the champion's %.4f",
                challenger.version.version_no,
                challenger.accuracy,
                challenger.start.accuracy_to_beat,
            )

    def _examples(
        self, samples: DataFrame, encoded: EncodedRows | None, watermark: datetime
    ) -> DataFrame:
        if self.max_rows is not None:
            new_rows = incremental.get_oldest_usable_rows(
                samples, watermark, self.max_rows
            )
        elif encoded is not None and encoded.since <= watermark:
            return filter_ingested_after(encoded.examples, watermark)
        else:
            new_rows = incremental.get_usable_rows_since(samples, watermark)
        return to_examples(new_rows, "ingest_timestamp")

    def _trains(self, examples: DataFrame) -> Column:
        if self.split_by_id:
            return splits.train_condition_by_id()
        return splits.exact_train_condition(examples, self.seed)

    def _decide(self, accuracy_gain: float) -> Literal["promoted", "forced", "kept"]:
        if accuracy_gain > MIN_GAIN:
            return "promoted"
        return "forced" if self.force_promotion else "kept"

    def _next_version_no(self) -> int:
        versions = self.registry.versions.read().filter(
            col("model_name") == self.model_name
        )
        (max_version_no,) = versions.agg(F.max("version_no")).first()
        return (max_version_no or 0) + 1

    def _register(self, challenger: Challenger, started_at: datetime) -> None:
        """Write the run, weights and version in that order to avoid dangling references."""
        spark = self.registry.spark
        version = challenger.version
        run_row = {
            "run_id": version.run_id,
            "model_name": self.model_name,
            "started_at": started_at,
            "ended_at": version.created_at,
            "run_status": "FINISHED",
            "forced": self.force_promotion,
            "framework": FRAMEWORK,
            "resume_from": format_watermark(challenger.start.resume_from),
            "last_timestamp": format_watermark(challenger.last_timestamp),
            "accuracy": challenger.accuracy,
            "new_samples_trained": challenger.new_samples,
        }
        weights_row = {"run_id": version.run_id, "weights": version.weights}
        self.registry.runs.append(from_rows(spark, RUNS_SCHEMA, [run_row]))
        self.registry.weights.append(from_rows(spark, WEIGHTS_SCHEMA, [weights_row]))
        self._set_stages({UNSTAGED: version})

    def _set_stages(self, transitions: dict[str, ModelVersion]) -> None:
        rows = [
            {**vars(version), "model_name": self.model_name, "stage": stage}
            for stage, version in transitions.items()
        ]
        self.registry.versions.upsert(
            from_rows(self.registry.spark, VERSIONS_SCHEMA, rows)
        )


def build_round_report(
    spark: SparkSession, *challengers: Challenger | None
) -> DataFrame:
    """Summarize ``Trainer.run_round`` results, with one row per round that produced a challenger."""
    report_rows = [
        {
            **vars(challenger),
            "version_no": challenger.version.version_no,
            "resume_from": challenger.start.resume_from,
            "champion_accuracy": challenger.start.accuracy_to_beat,
            "promoted": challenger.wins,
            "weights": challenger.version.weights,
        }
        for challenger in challengers
        if challenger is not None
    ]
    return from_rows(spark, _REPORT_SCHEMA, report_rows)
