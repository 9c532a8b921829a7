"""Look up model versions and weights in the registry tables."""

import uuid
from dataclasses import dataclass
from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, forall, size, unix_micros

from glyphtide.functions.numeric import is_finite
from glyphtide.functions.times import EPOCH, from_micros, parse_watermark
from glyphtide.learning.network import WEIGHT_COUNT
from glyphtide.operators.versions import accuracy_or_zero, watermark_or_epoch
from glyphtide.schemas import MAIN_MODEL, PRODUCTION, WEIGHTS_SCHEMA, to_ddl
from glyphtide.sources.parquet import from_rows, write_table


@dataclass(frozen=True)
class ModelVersion:
    """A registered model version. ``weights`` is None if its run has no loadable weights."""

    version_no: int
    run_id: str | None
    created_at: datetime
    weights: np.ndarray | None


@dataclass(frozen=True)
class StartingPoint:
    """The champion, baseline accuracy and watermark that a training round starts from."""

    champion: ModelVersion | None = None
    accuracy_to_beat: float = 0.0
    champion_watermark: datetime = EPOCH

    @property
    def weights(self) -> np.ndarray | None:
        """The champion's weights, if there is a champion and they can be loaded."""
        return self.champion and self.champion.weights

    @property
    def resume_from(self) -> datetime:
        """The watermark to resume from, or ``EPOCH`` to read all rows when training from scratch."""
        return EPOCH if self.weights is None else self.champion_watermark


def is_loadable() -> Column:
    """Check that the ``weights`` column has exactly ``WEIGHT_COUNT`` values, all finite. Never null."""
    return (
        (size("weights") == WEIGHT_COUNT) & forall("weights", is_finite)
    ).eqNullSafe(True)


def save_weights(spark: SparkSession, weights: np.ndarray, path: str) -> None:
    """Write a network's weights to a new table outside the registry, using ``WEIGHTS_SCHEMA``."""
    write_table(
        from_rows(
            spark, WEIGHTS_SCHEMA, [{"run_id": uuid.uuid4().hex, "weights": weights}]
        ),
        path,
    )


def load_weights(spark: SparkSession, path: str) -> np.ndarray:
    """Load weights written by ``save_weights``."""
    return np.array(
        spark.read.schema(to_ddl(WEIGHTS_SCHEMA)).parquet(path).first().weights
    )


@dataclass(frozen=True)
class Model:
    """A view of one named model over the versions, runs and weights tables."""

    all_versions: DataFrame
    runs: DataFrame
    weights: DataFrame
    name: str = MAIN_MODEL

    def versions(self) -> DataFrame:
        """Return this model's versions."""
        return self.all_versions.filter(col("model_name") == self.name)

    def saved_networks(self) -> DataFrame:
        """Return the ``run_id`` and ``weights`` of each loadable network referenced by a version."""
        run_ids = self.versions().select("run_id").distinct()
        return self.weights.filter(is_loadable()).join(run_ids, "run_id", "left_semi")

    def lineage(self) -> DataFrame:
        """Return each version's stage with its run's watermark range, sample count and accuracy."""
        versions_with_runs = self.versions().join(self.runs, "run_id", "left")
        return versions_with_runs.select(
            "version_no",
            "run_id",
            "stage",
            parse_watermark("resume_from").alias("resume_from"),
            parse_watermark("last_timestamp").alias("last_timestamp"),
            col("new_samples_trained").alias("new_samples"),
            "accuracy",
        )

    def latest(self, stage: str) -> ModelVersion | None:
        """Return the highest-numbered version in ``stage``, if any."""
        stage_versions = (
            self.versions().filter(col("stage") == stage).orderBy(desc("version_no"))
        )
        row = stage_versions.select(
            "version_no", "run_id", unix_micros("created_at")
        ).first()
        if row is None:
            return None
        version_no, run_id, created_at = row
        weight_rows = self.weights.filter(
            (col("run_id") == run_id) & is_loadable()
        ).collect()
        weights = np.array(weight_rows[0].weights) if weight_rows else None
        return ModelVersion(version_no, run_id, from_micros(created_at), weights)

    def serving(self, stage: str = PRODUCTION) -> ModelVersion | None:
        """Return the latest version in ``stage`` (the champion by default) if it is loadable."""
        version = self.latest(stage)
        return None if version is None or version.weights is None else version

    def starting_point(self) -> StartingPoint:
        """Return the champion with its run's accuracy and watermark. Other runs affect neither."""
        champion = self.latest(PRODUCTION)
        if champion is None:
            return StartingPoint()
        champion_run = self.runs.filter(col("run_id") == champion.run_id)
        run_rows = champion_run.select(
            accuracy_or_zero(), unix_micros(watermark_or_epoch())
        ).collect()
        accuracy, watermark = run_rows[0] if run_rows else (0.0, 0)
        return StartingPoint(champion, accuracy, from_micros(watermark))
