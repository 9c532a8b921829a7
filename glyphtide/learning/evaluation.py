"""Evaluation of saved networks on usable rows."""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bitwise_not,
    col,
    count,
    expr,
    floor,
    least,
    lit,
    shiftright,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from glyphtide.functions.numeric import safe_divide
from glyphtide.functions.pixels import pack_pixels
from glyphtide.functions.times import ingest_hour
from glyphtide.learning import network, scoring
from glyphtide.learning.models import Model, ModelVersion
from glyphtide.operators import ordered
from glyphtide.operators.promotion import MIN_GAIN
from glyphtide.schemas import NUM_CLASSES, Schema, to_ddl
from glyphtide.sources.parquet import from_rows
from glyphtide.sources.sample_table import filter_ingested_after
from glyphtide.sources.scratch import materialize

# Maximum number of networks broadcast per pass (11 MB). Any more require additional passes.
NETWORKS_PER_PASS = 512

CONFUSION_MATRIX = {
    "label": "int",
    "prediction": "int",
    "row_count": "bigint",
    "share_of_label": "double",
    "share_of_prediction": "double",
}
HOURLY_ACCURACY = {
    "hour_start": "timestamp",
    "row_count": "bigint",
    "accuracy": "double",
    "mean_loss": "double",
}
CALIBRATION = {
    "from_percent": "int",
    "row_count": "bigint",
    "mean_confidence": "double",
    "accuracy": "double",
}
HEAD_TO_HEAD = {
    "champion_version": "bigint",
    "challenger_version": "bigint",
    "row_count": "bigint",
    "champion_accuracy": "double",
    "challenger_accuracy": "double",
    "only_champion_right": "bigint",
    "only_challenger_right": "bigint",
    "promote": "boolean",
}
_TALLIES = {
    "row_count": "bigint",
    "correct_rows": "bigint",
    "loss_sum": "double",
    "first_micros": "bigint",
    "last_micros": "bigint",
}
_EARLIEST, _LATEST = -(2**63), 2**63 - 1
_END_OF_TIME = Row(start=_LATEST)


class _EvaluationSpec(NamedTuple):
    """A network to evaluate on the rows ingested in ``[start, stop)``."""

    name: str | int
    start: int
    stop: int
    weights: np.ndarray


def confusion_matrix(df: DataFrame, weights: np.ndarray) -> DataFrame:
    """Count rows for all 100 (label, prediction) pairs, with shares of each marginal total."""
    predictions_df = scoring.predict(df, ["label"], prediction=weights).select(
        "*", lit(1)
    )
    all_pairs_df = df.sparkSession.range(
        NUM_CLASSES * NUM_CLASSES, numPartitions=1
    ).selectExpr(
        f"int(id DIV {NUM_CLASSES}) AS label",
        f"int(id % {NUM_CLASSES}) AS prediction",
        "0 AS row_count",
    )
    counts_df = (
        all_pairs_df.union(predictions_df)
        .groupBy("label", "prediction")
        .agg(F.sum("row_count").alias("row_count"))
    )
    marginal_windows = {
        name: Window.partitionBy(name) for name in ("label", "prediction")
    }
    return counts_df.withColumns(
        {
            f"share_of_{name}": safe_divide(
                "row_count", F.sum("row_count").over(window)
            )
            for name, window in marginal_windows.items()
        }
    )


def accuracy_by_hour(df: DataFrame, weights: np.ndarray) -> DataFrame:
    """Compute accuracy and mean loss per ingest hour."""
    scored_df = scoring.evaluate_rows(df, [ingest_hour()], weights)
    return scored_df.groupBy("hour_start").agg(
        count("*").alias("row_count"),
        avg(col("correct").cast("int")).alias("accuracy"),
        avg("loss").alias("mean_loss"),
    )


def calibration(df: DataFrame, weights: np.ndarray) -> DataFrame:
    """Compute mean confidence and observed accuracy per 10-percentage-point confidence bin."""
    confidence_bin = least(floor(col("confidence") * 10), lit(9)) * 10
    return (
        scoring.evaluate_rows(df, [], weights)
        .groupBy(confidence_bin.cast("int").alias("from_percent"))
        .agg(
            count("*").alias("row_count"),
            avg("confidence").alias("mean_confidence"),
            avg(col("correct").cast("int")).alias("accuracy"),
        )
    )


def compare_versions(
    df: DataFrame, champion: ModelVersion, challenger: ModelVersion
) -> DataFrame:
    """Compare two versions on rows ingested after both were created. Empty if there are none."""
    unseen_df = filter_ingested_after(
        df, max(champion.created_at, challenger.created_at)
    )
    outcomes_df = scoring.predict(
        unseen_df, ["label"], champion=champion.weights, challenger=challenger.weights
    ).selectExpr("champion = label AS champion", "challenger = label AS challenger")
    accuracy_gain = safe_divide(
        expr("only_challenger_right - only_champion_right"), "row_count"
    )
    return (
        outcomes_df.selectExpr(
            f"{champion.version_no}L AS champion_version",
            f"{challenger.version_no}L AS challenger_version",
            "count(*) AS row_count",
            "avg(int(champion)) AS champion_accuracy",
            "avg(int(challenger)) AS challenger_accuracy",
            "count_if(champion AND NOT challenger) AS only_champion_right",
            "count_if(challenger AND NOT champion) AS only_challenger_right",
        )
        .filter("row_count > 0")
        .withColumn("promote", accuracy_gain > MIN_GAIN)
    )


def leaderboard(df: DataFrame, model: Model) -> DataFrame:
    """List every version of a model, ranking the loadable ones by accuracy on all rows.

    Versions from the same run share a network, which is evaluated only once.
    """
    networks_df = model.saved_networks()
    specs = (
        _EvaluationSpec(row.run_id, _EARLIEST, _LATEST, np.array(row.weights))
        for row in networks_df.toLocalIterator()
    )
    metrics_df = _aggregate_metrics(df, specs, {"run_id": "string"}).select(
        "run_id",
        (col("row_count") - col("correct_rows")).alias("mistakes"),
        safe_divide("correct_rows", "row_count").alias("accuracy"),
        safe_divide("loss_sum", "row_count").alias("mean_loss"),
    )
    versions_df = (
        model.versions()
        .join(
            networks_df.select("run_id", lit(True).alias("loadable")), "run_id", "left"
        )
        .join(metrics_df, "run_id", "left")
        .withColumn("age", bitwise_not("version_no"))
    )
    is_scored = col("mistakes").isNotNull()
    ranked_df = ordered.with_running_aggregates(
        versions_df,
        {"place": ordered.total(is_scored.cast("int"))},
        order=["mistakes", "age"],
        block=struct("mistakes", shiftright("age", 16)),
    )
    return ranked_df.select(
        "version_no",
        "stage",
        col("loadable").isNotNull().alias("loadable"),
        "accuracy",
        "mean_loss",
        when(is_scored, col("place")).cast("int").alias("place"),
    )


def backtest(df: DataFrame, model: Model) -> DataFrame:
    """Evaluate each version on the rows ingested while it was the latest loadable version."""
    versions_df = (
        model.versions()
        .join(model.saved_networks(), "run_id")
        .select(unix_micros("created_at").alias("start"), "version_no", "weights")
        .orderBy("start", "version_no")
    )
    specs = (
        _EvaluationSpec(
            version.version_no,
            version.start,
            next_version.start,
            np.array(version.weights),
        )
        for version, next_version in pairwise(
            chain(versions_df.toLocalIterator(), [_END_OF_TIME])
        )
        if version.start < next_version.start
    )
    return _aggregate_metrics(df, specs, {"version_no": "bigint"}).select(
        "version_no",
        "row_count",
        "correct_rows",
        safe_divide("correct_rows", "row_count").alias("accuracy"),
        timestamp_micros("first_micros").alias("first_ingest"),
        timestamp_micros("last_micros").alias("last_ingest"),
    )


def _aggregate_metrics(
    df: DataFrame, trials: Iterable[_EvaluationSpec], key_schema: Schema
) -> DataFrame:
    """Compute the ``_TALLIES`` metrics for each spec with matching rows, keyed by spec name.

    Each row is sent to Python once per pass rather than once per network, and tasks return partial
    aggregates. Each pass is materialized before the next pass's networks are fetched.
    """
    schema = {**key_schema, **_TALLIES}
    metrics_df = from_rows(df.sparkSession, schema, [])
    for spec_batch in batched(trials, NETWORKS_PER_PASS):
        broadcast_specs = df.sparkSession.sparkContext.broadcast(
            [tuple(spec) for spec in spec_batch]
        )
        pass_metrics_df = (
            _filter_by_ingest_time(df, spec_batch[0].start, spec_batch[-1].stop)
            .select(unix_micros("ingest_timestamp").alias("at"), pack_pixels(), "label")
            .mapInArrow(
                partial(_evaluate_batches, broadcast_specs, list(schema)),
                to_ddl(schema),
            )
            .groupBy(*key_schema)
            .agg(
                *[
                    F.sum(name).alias(name)
                    for name in ("row_count", "correct_rows", "loss_sum")
                ],
                F.min("first_micros").alias("first_micros"),
                F.max("last_micros").alias("last_micros"),
            )
        )
        metrics_df = metrics_df.union(materialize(pass_metrics_df))
        broadcast_specs.destroy()
    return metrics_df


def _filter_by_ingest_time(df: DataFrame, start: int, stop: int) -> DataFrame:
    """Filter to rows ingested in ``[start, stop)``, in a form that allows predicate pushdown."""
    if start > _EARLIEST:
        df = df.filter(col("ingest_timestamp") >= timestamp_micros(lit(start)))
    if stop < _LATEST:
        df = df.filter(col("ingest_timestamp") < timestamp_micros(lit(stop)))
    return df


def _evaluate_batches(
    trials: Broadcast, names: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        timestamps, images, labels = batch.sort_by("at").columns
        timestamps = timestamps.to_numpy()
        pixels = network.pixel_matrix(images)
        labels = labels.to_numpy()
        results = []
        for name, start, stop, weights in trials.value:
            start_idx, end_idx = np.searchsorted(timestamps, [start, stop])
            if start_idx < end_idx:
                metrics = network.compute_metrics(
                    weights, pixels[start_idx:end_idx], labels[start_idx:end_idx]
                )
                results.append(
                    (name, *metrics, timestamps[start_idx], timestamps[end_idx - 1])
                )
        if results:
            yield pa.record_batch(list(zip(*results)), names=names)
