"""Apply stage change requests, handling late, out-of-order and duplicate events."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    struct,
    translate,
    trim,
    when,
)

from glyphtide.operators import ordered
from glyphtide.schemas import STAGE_CHANGES_SCHEMA, STAGES, VERSION_KEY


def normalised_stage() -> Column:
    """Map ``new_stage`` to a registry stage or null, ignoring ASCII case and surrounding spaces."""
    lowercased = translate(
        trim("new_stage"), string.ascii_uppercase, string.ascii_lowercase
    )
    return coalesce(*[when(lowercased == stage.lower(), stage) for stage in STAGES])


def filter_valid_changes(changes: DataFrame) -> DataFrame:
    """Return the changes with a valid stage, adding its normalised name as ``stage``."""
    return changes.withColumn("stage", normalised_stage()).filter(
        col("stage").isNotNull()
    )


def latest_change() -> Column:
    """Aggregate a version's valid changes to the latest one, breaking ties by highest id."""
    return F.max(struct("changed_at", "change_id", "stage"))


def merge(versions: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply each version's latest valid change, adding ``previous_stage`` and change metadata."""
    latest_changes = (
        filter_valid_changes(changes.distinct())
        .groupBy(*VERSION_KEY)
        .agg(latest_change().alias("winner"), count("*").alias("valid_changes"))
    )
    updated_columns = {
        "previous_stage": col("stage"),
        "stage": coalesce("winner.stage", "stage"),
        "change_id": col("winner.change_id"),
        "valid_changes": coalesce("valid_changes", lit(0)),
    }
    return (
        versions.join(latest_changes, VERSION_KEY, "left")
        .withColumns(updated_columns)
        .drop("winner")
    )


def find_rejected_changes(versions: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the distinct changes that ``merge`` rejects, each with a ``reason``."""
    reason = when(col("stage").isNull(), "unknown_version").when(
        normalised_stage().isNull(), "unknown_stage"
    )
    return (
        changes.distinct()
        .join(versions, VERSION_KEY, "left")
        .select(*STAGE_CHANGES_SCHEMA, reason.alias("reason"))
        .dropna(subset="reason")
    )


def history(versions: DataFrame, changes: DataFrame) -> DataFrame:
    """Build each version's stage history (SCD Type 2), starting from its stored stage."""
    order = ["changed_at", "change_id"]
    # Treat the stored stage as an event with a null timestamp, which sorts before all changes.
    initial_events = versions.select(*VERSION_KEY, "stage", lit(1).alias("registered"))
    change_events = (
        filter_valid_changes(changes).select(*VERSION_KEY, "stage", *order).distinct()
    )
    events = initial_events.unionByName(change_events, allowMissingColumns=True)

    def accumulate_over_events(
        df: DataFrame, **columns: ordered.RunningAggregate
    ) -> DataFrame:
        return ordered.with_running_aggregates(
            df, columns, keys=VERSION_KEY, order=order, block="block"
        )

    transitions = accumulate_over_events(
        ordered.with_range_blocks(events, *VERSION_KEY, *order),
        stage_before=ordered.previous("stage"),
        registered=ordered.total("registered"),
    ).filter("registered IS NOT NULL AND NOT stage <=> stage_before")
    # Each transition opens a new period and closes the previous one.
    period_boundaries = accumulate_over_events(
        transitions, switch_no=ordered.row_number()
    ).selectExpr(
        *VERSION_KEY,
        "stack(2, switch_no, stage, changed_at, NULL, switch_no - 1, NULL, NULL, changed_at)"
        " AS (period_no, stage, valid_from, valid_to)",
    )
    return (
        period_boundaries.filter("period_no > 0")
        .groupBy(*VERSION_KEY, col("period_no").cast("int").alias("period_no"))
        .agg(*[F.max(name).alias(name) for name in ("stage", "valid_from", "valid_to")])
    )
