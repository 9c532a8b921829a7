"""Champion/challenger promotion: a version is promoted if it is clearly better, or if forced."""

from bisect import bisect_left
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, struct, when

from glyphtide.functions.numeric import is_finite, nan_to_null
from glyphtide.functions.times import EPOCH, instant
from glyphtide.operators import ordered
from glyphtide.operators.versions import (
    accuracy_or_zero,
    highest_in,
    watermark_or_epoch,
)
from glyphtide.schemas import ARCHIVED, PRODUCTION, UNSTAGED, VERSION_KEY
from glyphtide.sources.scratch import materialize

# A challenger must beat the champion's accuracy by strictly more than this.
MIN_GAIN = 0.01

_WINNER = ["era", "run_id", "accuracy"]


def decide_promotions(versions: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the promotion decision and resulting stages for each model with a challenger."""
    version_pairs = (
        versions.groupBy("model_name")
        .agg(
            highest_in(UNSTAGED).alias("challenger"),
            highest_in(PRODUCTION).alias("champion"),
        )
        .where(col("challenger").isNotNull())
    )
    for role in ("challenger", "champion"):
        version_pairs = (
            version_pairs.withColumn("run_id", col(f"{role}.run_id"))
            .join(runs.select("run_id", "accuracy", "forced"), "run_id", "left")
            .withColumn(f"{role}_accuracy", accuracy_or_zero())
            .withColumnRenamed("forced", f"{role}_forced")
            .drop("run_id", "accuracy")
        )

    improvement = col("challenger_accuracy") - col("champion_accuracy")
    decision = (
        when(nan_to_null(improvement) > MIN_GAIN, "promoted")
        .when(col("challenger_forced"), "forced")
        .otherwise("kept")
    )
    is_champion_retained = decision == "kept"
    champion_stage = when(is_champion_retained, PRODUCTION).otherwise(ARCHIVED)
    return version_pairs.select(
        "model_name",
        col("challenger.version_no").alias("challenger_version"),
        col("champion.version_no").alias("champion_version"),
        improvement.alias("improvement"),
        decision.alias("decision"),
        when(is_champion_retained, UNSTAGED)
        .otherwise(PRODUCTION)
        .alias("challenger_stage"),
        when(col("champion").isNotNull(), champion_stage).alias("champion_stage"),
    )


def get_stage_transitions(decisions: DataFrame) -> DataFrame:
    """Return the new ``stage`` of each version that ``decide_promotions`` promotes or archives."""
    return (
        decisions.where("decision != 'kept'")
        .selectExpr(
            "model_name",
            "stack(2, challenger_version, challenger_stage, champion_version, champion_stage)"
            " AS (version_no, stage)",
        )
        .dropna(subset=VERSION_KEY)
    )


def replay(runs: DataFrame) -> DataFrame:
    """Return each finished run with the champion at that time and whether the run was promoted.

    The rule is sequential, but two properties let most of the work run in parallel. A forced run is
    always promoted, so it starts an independent segment (``era``). Within an era, a run that is no
    better than an earlier one can't be promoted, so only new accuracy maxima need to be evaluated.
    """
    order = ["started_at", "run_id"]
    eligible_runs = runs.where(
        (col("run_status") == "FINISHED") & is_finite("accuracy")
    ).select(
        "model_name",
        *order,
        "accuracy",
        col("forced").eqNullSafe(True).alias("forced"),
        watermark_or_epoch().alias("watermark"),
    )
    blocks = ordered.with_range_blocks(eligible_runs, "model_name", *order)

    def accumulate_over_runs(
        df: DataFrame, **columns: ordered.RunningAggregate
    ) -> DataFrame:
        return ordered.with_running_aggregates(
            df, columns, keys=["model_name"], order=order, block="block"
        )

    preceding_window = (
        Window.partitionBy("model_name", "block", "era")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    candidates = (
        accumulate_over_runs(blocks, era=ordered.total(col("forced").cast("int")))
        .withColumn("record", F.max("accuracy").over(preceding_window))
        .where("record IS NULL OR accuracy > record")
        .select(
            struct("model_name", "era").alias("era"),
            "block",
            "run_id",
            "accuracy",
            "forced",
        )
    )
    promoted_runs = reduce(
        DataFrame.union, _iter_promoted_runs(materialize(candidates))
    )
    promotions = promoted_runs.select("run_id", lit(True).alias("promoted"))

    new_champion = when(col("promoted"), struct("run_id", "accuracy", "watermark"))
    flagged_runs = blocks.join(promotions, "run_id", "left")
    return accumulate_over_runs(
        flagged_runs, champion=ordered.previous(new_champion)
    ).select(
        "run_id",
        "model_name",
        col("champion.run_id").alias("champion_run_id"),
        coalesce("champion.accuracy", lit(0.0)).alias("champion_accuracy"),
        coalesce("champion.watermark", instant(EPOCH)).alias("watermark"),
        col("promoted").isNotNull().alias("promoted"),
    )


def _iter_promoted_runs(records: DataFrame) -> Iterator[DataFrame]:
    """Yield the promoted runs, evaluating at most one block per era at a time.

    Each block's best accuracy is computed in parallel. Each iteration then evaluates only the first
    block in each era that beats the champion. That promotes at least one run per unfinished era, so
    accuracies between 0 and 1 need at most 101 iterations.
    """
    blocks = records.groupBy("era", "block").agg(F.max("accuracy").alias("best"))
    initial_baseline = when(bool_or("forced"), -np.inf).otherwise(0.0)
    baselines = records.groupBy("era").agg(initial_baseline.alias("to_beat"))

    def filter_candidate_blocks(blocks: DataFrame, baselines: DataFrame) -> DataFrame:
        joined = blocks.drop("to_beat").join(baselines, "era")
        return materialize(joined.where(col("best") - col("to_beat") > MIN_GAIN))

    blocks = filter_candidate_blocks(blocks, baselines)
    while True:
        next_blocks = blocks.groupBy("era", "to_beat").agg(
            F.min("block").alias("block")
        )
        runs_by_block = records.join(next_blocks, ["era", "block"]).groupBy("block")
        promoted_runs = materialize(
            runs_by_block.applyInPandas(_walk_block, records[_WINNER].schema)
        )
        yield promoted_runs
        blocks = filter_candidate_blocks(
            blocks, promoted_runs.groupBy("era").agg(F.max("accuracy").alias("to_beat"))
        )
        if not blocks.count():
            return


def _walk_block(records: pd.DataFrame) -> pd.DataFrame:
    """Return the promoted runs in one block, using binary search to skip the other runs."""
    # Candidate accuracies strictly increase within an era, so this is also chronological order.
    records = records.sort_values("accuracy", ignore_index=True)
    accuracies = records["accuracy"].to_numpy()
    baselines = records["to_beat"].to_numpy()
    promoted_indices = []
    eras = pd.DataFrame(records["era"].tolist())
    for era_indices in eras.groupby(
        list(eras), sort=False, dropna=False
    ).indices.values():
        sorted_accuracies = accuracies[era_indices]
        baseline = baselines[era_indices[0]]
        while (position := _find_first_improvement(sorted_accuracies, baseline)) < len(
            era_indices
        ):
            promoted_indices.append(era_indices[position])
            baseline = sorted_accuracies[position]
    return records.loc[promoted_indices, _WINNER]


def _find_first_improvement(ascending: np.ndarray, baseline: float) -> int:
    return bisect_left(
        ascending, True, key=lambda accuracy: accuracy - baseline > MIN_GAIN
    )
