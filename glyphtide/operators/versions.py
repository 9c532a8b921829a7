"""Queries over the run log and registered versions across all models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    current_timestamp,
    lit,
    struct,
    when,
)

from glyphtide.functions.numeric import nan_to_null
from glyphtide.functions.times import EPOCH, elapsed, instant, parse_watermark
from glyphtide.operators import ordered
from glyphtide.schemas import (
    ARCHIVED,
    PRODUCTION,
    UNSTAGED,
    VERSION_KEY,
    VERSIONS_SCHEMA,
)


def accuracy_or_zero() -> Column:
    """Return a run's accuracy, or 0 if the run is missing or the value is null or NaN."""
    return coalesce(nan_to_null("accuracy"), lit(0.0))


def watermark_or_epoch() -> Column:
    """Return a run's final watermark, or 1970-01-01 if the run is missing or parsing fails."""
    return coalesce(parse_watermark("last_timestamp"), instant(EPOCH))


def highest_in(stage: str) -> Column:
    """Aggregate to the number and run ID of the highest version in ``stage``, or null if none."""
    return F.max(when(col("stage") == stage, struct("version_no", "run_id")))


def parse_runs(runs: DataFrame) -> DataFrame:
    """Parse the run log's watermarks into timestamps and validate each run's final watermark."""
    parsed = runs.withColumns(
        {
            "resume_time": parse_watermark("resume_from"),
            "last_time": parse_watermark("last_timestamp"),
        }
    )
    watermark_state = (
        when(col("last_timestamp").isNull(), "missing")
        .when(col("last_time").isNull(), "invalid")
        .when(col("last_time") < col("resume_time"), "backwards")
        .otherwise("ok")
    )
    return parsed.select(
        "run_id",
        "model_name",
        "resume_time",
        "last_time",
        watermark_state.alias("watermark_state"),
        nan_to_null("accuracy").alias("accuracy"),
        elapsed("started_at", "ended_at").alias("duration_seconds"),
    )


def get_latest_per_stage(versions: DataFrame) -> DataFrame:
    """Return the highest version and the version count for each model and stage."""
    return (
        versions.groupBy("model_name", "stage")
        .agg(
            F.max(struct("version_no", "run_id", "created_at")).alias("latest"),
            count("*").alias("version_count"),
        )
        .select("model_name", "stage", "latest.*", "version_count")
    )


def champions(versions: DataFrame, runs: DataFrame) -> DataFrame:
    """Return every known model with its champion (if any), baseline accuracy and watermark."""
    models = versions.unionByName(runs.select("model_name"), allowMissingColumns=True)
    champion_versions = (
        models.groupBy("model_name")
        .agg(highest_in(PRODUCTION).alias("champion"))
        .select("model_name", "champion.*")
    )
    return champion_versions.join(runs.drop("model_name"), "run_id", "left").select(
        "model_name",
        col("version_no").alias("champion_version"),
        "run_id",
        accuracy_or_zero().alias("accuracy"),
        watermark_or_epoch().alias("watermark"),
    )


def build_for_unregistered_runs(versions: DataFrame, runs: DataFrame) -> DataFrame:
    """Build a new version for each finished run that is not yet registered.

    Version numbers are a running sum that starts at the model's highest and adds one per run.
    """
    unregistered_runs = (
        runs.filter("run_status = 'FINISHED'")
        .join(versions.select("run_id").distinct(), "run_id", "left_anti")
        .select("model_name", "started_at", "run_id", lit(1).alias("step"))
    )
    max_versions = versions.groupBy("model_name").agg(F.max("version_no").alias("step"))
    numbered = ordered.with_running_aggregates(
        unregistered_runs.unionByName(max_versions, allowMissingColumns=True),
        {"version_no": ordered.total("step")},
        keys=["model_name"],
        order=["started_at", "run_id"],
    )
    return (
        numbered.filter(col("run_id").isNotNull())
        .withColumns({"stage": lit(UNSTAGED), "created_at": current_timestamp()})
        .select(*VERSIONS_SCHEMA)
    )


def find_inconsistencies(versions: DataFrame, runs: DataFrame) -> DataFrame:
    """Return one row per version and ``problem`` caused by interrupted trainers or manual edits.

    Reused runs and extra production versions are found with anti-joins on the version key rather
    than window functions, so a model or run with many versions does not skew a single task.
    """
    status = col("run_status")
    run_problem = when(status.isNull(), "run_missing").when(
        status != "FINISHED", "run_unfinished"
    )
    problems = (
        versions.join(runs.select("run_id", "run_status"), "run_id", "left")
        .select(*VERSION_KEY, run_problem.alias("problem"))
        .dropna(subset="problem")
    )

    versions_with_run = versions.filter(col("run_id").isNotNull())
    min_version = F.min("version_no").alias("version_no")
    first_versions = versions_with_run.groupBy("model_name", "run_id").agg(min_version)
    models = versions.groupBy("model_name").agg(
        highest_in(PRODUCTION)["version_no"].alias("champion"),
        highest_in(ARCHIVED)["version_no"].alias("last_archived"),
    )
    champion_versions = models.selectExpr("model_name", "champion AS version_no")
    missing_successor = models.filter("champion IS NULL AND last_archived IS NOT NULL")
    production_versions = versions.filter(col("stage") == PRODUCTION)
    for problem, affected in {
        "run_reused": versions_with_run.join(first_versions, VERSION_KEY, "left_anti"),
        "extra_production": production_versions.join(
            champion_versions, VERSION_KEY, "left_anti"
        ),
        "no_successor": missing_successor.selectExpr(
            "model_name", "last_archived AS version_no"
        ),
    }.items():
        problems = problems.union(affected.select(*VERSION_KEY, lit(problem)))
    return problems
