"""Watermark-based incremental reads of the sample table, and training readiness checks.

A watermark is the latest ingest time a model has been trained on. All rows in a micro-batch
share one ingest time, so a read must include either all of them or none.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from glyphtide.functions.numeric import clip_at_zero, safe_divide
from glyphtide.functions.pixels import is_complete, is_usable
from glyphtide.functions.times import MINUTE, floor_time, from_micros, parse_watermark
from glyphtide.operators import ordered
from glyphtide.sources.sample_table import filter_ingested_after

MIN_NEW_SAMPLES = 500

# A limited read initially scans this many rows per usable row requested.
_LOOK_AHEAD = 2
# Maximum number of micro-batch row counts to process in a single task.
_LARGEST_TOP_K = 10_000


def get_usable_rows_since(samples: DataFrame, watermark: datetime) -> DataFrame:
    """Return usable rows ingested strictly after ``watermark``. The time filter is pushed down."""
    return filter_ingested_after(samples, watermark).filter(is_usable())


def count_rows_per_batch(df: DataFrame) -> DataFrame:
    """Return the ``row_count`` for each ingest time."""
    return df.groupBy("ingest_timestamp").agg(F.count("*").alias("row_count"))


def get_latest_ingest_time(df: DataFrame) -> datetime | None:
    """Return the latest ingest time, or ``None`` if there are no rows."""
    (micros,) = df.agg(unix_micros(F.max("ingest_timestamp"))).first()
    return None if micros is None else from_micros(micros)


def get_oldest_usable_rows(
    samples: DataFrame, watermark: datetime, count: int
) -> DataFrame:
    """Return the ``count`` oldest usable rows after ``watermark``, including ties.

    All remaining usable rows are newer than ``new_watermark``, so advancing to it skips no data.
    The usability check has to read pixels, so the first attempt scans only the oldest rows.
    """
    new_rows = filter_ingested_after(samples, watermark)
    scan_end, has_more = _find_cutoff_time(new_rows, _LOOK_AHEAD * count)
    cutoff, has_enough = _find_cutoff_time(
        _filter_ingested_until(new_rows, scan_end).filter(is_usable()), count
    )
    if has_more and not has_enough:
        cutoff, _ = _find_cutoff_time(new_rows.filter(is_usable()), count)
    return (
        _filter_ingested_until(new_rows, cutoff)
        .filter(is_usable())
        .withColumn("new_watermark", cutoff)
    )


def _filter_ingested_until(df: DataFrame, cutoff: Column) -> DataFrame:
    return df.filter(col("ingest_timestamp") <= cutoff)


def _find_cutoff_time(df: DataFrame, count: int) -> tuple[Column, bool]:
    """Find the latest ingest time among the ``count`` oldest rows.

    Return that time as a literal column, and whether ``df`` has at least ``count`` rows.
    """
    time_col = "ingest_timestamp"
    if count <= _LARGEST_TOP_K:
        # Every micro-batch has at least one row, so at most ``count`` batches are needed.
        top_k = count_rows_per_batch(df).orderBy(time_col).limit(count)
        batches = top_k.withColumn(
            "rows_so_far", F.sum("row_count").over(Window.orderBy(time_col))
        )
    else:
        aggs = {"rows_so_far": ordered.total("row_count")}
        minute = floor_time(time_col, MINUTE)
        batches = ordered.with_running_aggregates(
            count_rows_per_batch(df), aggs, order=[time_col], block=minute
        )
    oldest = batches.filter(col("rows_so_far") - col("row_count") < count)
    cutoff, row_count = oldest.agg(
        unix_micros(F.max(time_col)), F.sum("row_count")
    ).first()
    return timestamp_micros(lit(cutoff).cast("bigint")), (row_count or 0) >= count


def with_row_count_after(
    probes: DataFrame, samples: DataFrame, cutoff: Column, probe_id: str
) -> DataFrame:
    """Add ``rows_after`` to each probe: the number of ``samples`` ingested after its ``cutoff``.

    To avoid a range join, probes are unioned with micro-batch row counts and ordered newest first,
    so one running total gives the count for every probe. Ordering by ``probe_id`` as well prevents
    skew when many probes share a timestamp.
    """
    probe_rows = probes.withColumns(
        {"age": -unix_micros(cutoff), "is_batch": lit(False)}
    )
    batches = count_rows_per_batch(samples).select(
        (-unix_micros("ingest_timestamp")).alias("age"),
        lit(True).alias("is_batch"),
        col("row_count").alias("rows_after"),
    )
    running_totals = ordered.with_running_aggregates(
        probe_rows.unionByName(batches, allowMissingColumns=True),
        {"rows_after": ordered.total(coalesce("rows_after", lit(0)))},
        order=["age", "is_batch", probe_id],
    )
    return running_totals.filter(~col("is_batch")).select(*probes.columns, "rows_after")


def check_training_readiness(champions: DataFrame, samples: DataFrame) -> DataFrame:
    """Count the usable rows after each model's ``watermark`` and decide whether to train."""
    sample_counts = with_row_count_after(
        champions.select("model_name", "watermark"),
        samples.filter(is_usable()),
        col("watermark"),
        probe_id="model_name",
    ).withColumnRenamed("rows_after", "new_samples")
    new_samples = col("new_samples")
    decision = when(new_samples == 0, "no_data").when(
        new_samples < MIN_NEW_SAMPLES, "wait"
    )
    return sample_counts.withColumn("decision", decision.otherwise("train"))


def _get_run_ranges(runs: DataFrame, samples: DataFrame) -> DataFrame:
    """Return the range of complete rows covered by each finished run with two valid watermarks.

    With rows numbered newest first, a run covers the interval (``low``, ``high``].
    """
    run_cols = ["run_id", "model_name", "new_samples_trained"]
    endpoints = (
        runs.filter("run_status = 'FINISHED'")
        .select(
            *run_cols,
            parse_watermark("resume_from").alias("start"),
            parse_watermark("last_timestamp").alias("stop"),
        )
        .dropna(subset=["start", "stop"])
        .selectExpr(
            *run_cols, "stack(2, start, true, stop, false) AS (watermark, is_start)"
        )
    )
    is_start = col("is_start")
    rows_after = col("rows_after")
    return (
        with_row_count_after(
            endpoints, samples.filter(is_complete()), col("watermark"), "run_id"
        )
        .groupBy(*run_cols)
        .agg(
            F.max(when(~is_start, rows_after)).alias("low"),
            F.max(when(is_start, rows_after)).alias("high"),
        )
        .withColumn("rows_in_range", clip_at_zero(col("high") - col("low")))
    )


def count_skipped_rows_per_run(runs: DataFrame, samples: DataFrame) -> DataFrame:
    """Count the complete rows in each finished run's watermark range that it did not train on."""
    skipped = clip_at_zero(expr("rows_in_range - new_samples_trained")).alias(
        "skipped_rows"
    )
    return _get_run_ranges(runs, samples).select(
        "run_id", "model_name", "rows_in_range", skipped
    )


def count_reread_rows_per_model(runs: DataFrame, samples: DataFrame) -> DataFrame:
    """Count the total and distinct complete rows across each model's run ranges.

    A run that isn't promoted does not advance the watermark, so the next run rereads its rows.
    Overlapping ranges are merged with a running maximum, which avoids pairwise comparisons.
    """
    with_coverage = ordered.with_running_aggregates(
        _get_run_ranges(runs, samples),
        {"covered_to": ordered.preceding_max("high")},
        keys=["model_name"],
        order=["low", "run_id"],
    )
    first_reads = clip_at_zero(col("high") - greatest("low", "covered_to"))
    return (
        with_coverage.groupBy("model_name")
        .agg(
            F.count("*").alias("run_count"),
            F.sum("rows_in_range").alias("rows_in_ranges"),
            F.sum(first_reads).alias("distinct_rows"),
        )
        .withColumn("reads_per_row", safe_divide("rows_in_ranges", "distinct_rows"))
    )
