"""Jobs that read and update the run log and the model registry."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from glyphtide.learning.registry import Registry
from glyphtide.operators import promotion, stages, versions
from glyphtide.schemas import VERSION_KEY
from glyphtide.session import tuned
from glyphtide.sources.parquet import read_table, write_table
from glyphtide.sources.scratch import new_workspace


def _read_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "training_runs")


def _versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_versions")


def _create_registry_with_versions(spark: SparkSession, data_dir: str) -> Registry:
    registry = Registry(spark, new_workspace(spark, "registry"))
    registry.versions.upsert(_versions(spark, data_dir))
    return registry


@tuned
def typed_run_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the run log as a typed table, flagging watermarks that training can't resume from."""
    return write_table(
        versions.parse_runs(_read_runs(spark, data_dir)), new_workspace(spark, "runs")
    )


@tuned
def latest_version_per_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version for each model and stage."""
    return versions.get_latest_per_stage(_versions(spark, data_dir))


@tuned
def champion_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's champion with its baseline accuracy and the watermark to resume from."""
    return versions.champions(_versions(spark, data_dir), _read_runs(spark, data_dir))


@tuned
def register_finished_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a version for each unregistered finished run and return the updated registry."""
    registry = _create_registry_with_versions(spark, data_dir)
    existing = registry.versions.read().select(*VERSION_KEY, lit(False).alias("is_new"))
    registry.register_finished(_read_runs(spark, data_dir))
    flagged = (
        registry.versions.read()
        .join(existing, VERSION_KEY, "left")
        .fillna(True, "is_new")
    )
    return flagged.drop("created_at")


@tuned
def promote_challengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide whether to promote each model's challenger and update the registry."""
    return _create_registry_with_versions(spark, data_dir).promote_challengers(
        _read_runs(spark, data_dir)
    )


@tuned
def merge_stage_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge pending stage changes into the registry, applying the latest valid one per version."""
    changes = read_table(spark, data_dir, "stage_changes")
    merged = _create_registry_with_versions(spark, data_dir).apply_stage_changes(
        changes
    )
    return merged.select(
        *VERSION_KEY, "previous_stage", "stage", "change_id", "valid_changes"
    )


@tuned
def stage_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each version's stage history as validity intervals (SCD Type 2)."""
    return stages.history(
        _versions(spark, data_dir), read_table(spark, data_dir, "stage_changes")
    )


@tuned
def promotion_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the promotion rule over each model's runs, tracking the champion and watermark."""
    return promotion.replay(_read_runs(spark, data_dir))


@tuned
def registry_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find registry inconsistencies caused by interrupted trainers and manual edits."""
    return versions.find_inconsistencies(
        _versions(spark, data_dir), _read_runs(spark, data_dir)
    )
