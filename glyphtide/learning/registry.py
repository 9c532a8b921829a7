"""Model registry backed by Parquet tables of runs, weights and versions."""

from pyspark.sql import DataFrame, SparkSession

from glyphtide.learning.models import Model
from glyphtide.operators import promotion, stages, versions
from glyphtide.schemas import (
    MAIN_MODEL,
    RUNS_SCHEMA,
    STAGE_CHANGES_SCHEMA,
    VERSION_KEY,
    VERSIONS_SCHEMA,
    WEIGHTS_SCHEMA,
)
from glyphtide.sources.commits import AppendTable, UpsertTable
from glyphtide.sources.scratch import materialize


class Registry:
    """A model registry stored under ``path``. A missing directory is treated as an empty registry.

    Each update to the versions table is an atomic commit, so readers never see an archived champion
    without its replacement. Supports concurrent readers, but only one writer at a time.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.runs = AppendTable(spark, f"{path}/runs", RUNS_SCHEMA)
        self.weights = AppendTable(spark, f"{path}/weights", WEIGHTS_SCHEMA)
        self.versions = UpsertTable(
            spark, f"{path}/versions", VERSIONS_SCHEMA, VERSION_KEY
        )
        self.rejected_changes = AppendTable(
            spark,
            f"{path}/rejected_changes",
            STAGE_CHANGES_SCHEMA | {"reason": "string"},
        )

    def model(self, name: str = MAIN_MODEL) -> Model:
        """Return the current snapshot of the named model."""
        return Model(self.versions.read(), self.runs.read(), self.weights.read(), name)

    def load(self, source: Model) -> None:
        """Import another registry's tables, writing the versions last."""
        self.runs.append(source.runs)
        self.weights.append(source.weights)
        self.versions.upsert(source.all_versions)

    def register_finished(self, runs: DataFrame) -> None:
        """Register a version in stage None for each finished run that doesn't have one."""
        self.versions.upsert(
            versions.build_for_unregistered_runs(self.versions.read(), runs)
        )

    def promote_challengers(self, runs: DataFrame) -> DataFrame:
        """Apply the promotion rule to every model, and return the decisions."""
        current_versions = self.versions.read()
        decisions = materialize(promotion.decide_promotions(current_versions, runs))
        updates = current_versions.drop("stage").join(
            promotion.get_stage_transitions(decisions), VERSION_KEY
        )
        self.versions.upsert(updates)
        return decisions

    def apply_stage_changes(self, changes: DataFrame) -> DataFrame:
        """Merge stage change requests, record rejected ones, and return each version's outcome."""
        current_versions = self.versions.read()
        merged = materialize(stages.merge(current_versions, changes))
        self.rejected_changes.append(
            stages.find_rejected_changes(current_versions, changes)
        )
        self.versions.upsert(merged.filter("stage != previous_stage"))
        return merged
