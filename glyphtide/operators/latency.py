"""End-to-end latency metrics, from the producer to the sample table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    floor,
    inline,
    lit,
    log1p,
    percentile_approx,
    signum,
    struct,
    unix_micros,
    when,
)

from glyphtide.functions.numeric import floor_to, is_finite, safe_divide
from glyphtide.functions.times import (
    MILLISECOND,
    MINUTE,
    SECOND,
    elapsed,
    floor_time,
    has_plausible_produce_time,
    ingest_date,
    ingest_hour,
    produce_time,
)
from glyphtide.operators import ordered
from glyphtide.operators.joins import join_group_summary
from glyphtide.sources.scratch import broadcast_if_small

# Histogram bins per factor of e. All finite doubles fit into fewer than 400,000 bins.
_BINS_PER_LOG_UNIT = 256
_BLOCKS_PER_BIN = 2**20
# The sketch's relative rank error is at most 1 / _SKETCH_ACCURACY.
_SKETCH_ACCURACY = 2_000


def timed(samples: DataFrame) -> DataFrame:
    """Return the rows that have a finite latency."""
    return samples.filter(is_finite("latency_ms"))


def compute_exact_latency(samples: DataFrame) -> DataFrame:
    """Compute latency to the microsecond and flag stored latencies that are falsely negative."""
    exact_ms = elapsed("produce_time", "ingest_timestamp", MILLISECOND)
    return samples.withColumn("produce_time", produce_time()).select(
        "sample_id",
        "produce_time",
        exact_ms.alias("exact_latency_ms"),
        ((col("latency_ms") < 0) & (exact_ms >= 0))
        .eqNullSafe(True)
        .alias("falsely_negative"),
    )


def compute_hourly_percentiles(
    samples: DataFrame, percents: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Compute exact nearest-rank latency percentiles and maximum latency per ingest hour.

    To avoid sorting each hour, a histogram locates the bin containing each percentile, and a
    second pass ranks only the distinct values in those bins.
    """
    latency = col("latency_ms")
    log_scale = signum(latency) * log1p(F.abs(latency)) * _BINS_PER_LOG_UNIT
    binned = timed(samples).select(
        ingest_hour(), floor(log_scale).alias("bin_no"), latency
    )
    bin_key = ["hour_start", "bin_no"]

    hour_window = Window.partitionBy("hour_start")
    histogram = binned.groupBy(*bin_key).agg(
        count("*").alias("size"), F.max(latency).alias("top")
    )
    bins = histogram.select(
        *bin_key,
        "size",
        (F.sum("size").over(hour_window.orderBy("bin_no")) - col("size")).alias(
            "rows_below"
        ),
        F.sum("size").over(hour_window).alias("row_count"),
        F.max("top").over(hour_window).alias("max_ms"),
    )

    def rank_in_bin(percent: int) -> Column:
        return expr(f"({percent} * row_count + 99) DIV 100 - rows_below")

    contains_rank = [
        rank_in_bin(percent).between(1, col("size")) for percent in percents
    ]
    target_bins = broadcast_if_small(
        bins.filter(array_contains(array(*contains_rank), True))
    )
    value_counts = (
        binned.join(target_bins, bin_key)
        .groupBy(*bin_key, "rows_below", "row_count", "max_ms", "latency_ms")
        .agg(count("*").alias("repeats"))
    )
    ranked = ordered.with_running_aggregates(
        value_counts,
        {"last_rank": ordered.total("repeats")},
        keys=bin_key,
        order=["latency_ms"],
        block=floor(log_scale * _BLOCKS_PER_BIN),
    )
    percentiles = [
        F.min(when(col("last_rank") >= rank_in_bin(percent), latency)).alias(
            f"p{percent}_ms"
        )
        for percent in percents
    ]
    per_hour = ranked.groupBy("hour_start", "row_count")
    return per_hour.agg(*percentiles, F.max("max_ms").alias("max_ms"))


def estimate_percentiles(
    samples: DataFrame, percents: Sequence[int] = (50, 90, 95, 99)
) -> DataFrame:
    """Estimate latency percentiles per ingest date and overall (period ``all``).

    Mergeable sketches allow both to be computed in one pass.
    """
    quantiles = [percent / 100 for percent in percents]
    periods = (
        timed(samples)
        .select(ingest_date(), "latency_ms")
        .rollup("ingest_date")
        .agg(
            count("*").alias("row_count"),
            percentile_approx("latency_ms", quantiles, _SKETCH_ACCURACY).alias(
                "estimate_ms"
            ),
        )
    )
    return periods.select(
        coalesce(col("ingest_date").cast("string"), lit("all")).alias("period"),
        "row_count",
        inline(arrays_zip(lit(list(percents)).alias("percent"), "estimate_ms")),
    ).select("period", "percent", "row_count", "estimate_ms")


def late_rows(
    samples: DataFrame, allowed_seconds: Sequence[int] = (0, 10, 30, 60, 300)
) -> DataFrame:
    """Count the rows that a watermark on produce time would drop, for each allowed lateness.

    As in streaming, each micro-batch is compared with the maximum produce time of earlier batches.
    """
    events = samples.filter(has_plausible_produce_time()).select(
        "sample_id", "ingest_timestamp", unix_micros(produce_time()).alias("produced")
    )
    batches = ordered.with_running_aggregates(
        events.groupBy("ingest_timestamp").agg(
            count("*").alias("batch_rows"), F.max("produced").alias("frontier")
        ),
        {"frontier": ordered.preceding_max("frontier")},
        order=["ingest_timestamp"],
        block=floor_time("ingest_timestamp", MINUTE),
    )
    lateness = col("frontier") - col("produced")
    threshold_counts = [
        struct(
            lit(seconds).alias("allowed_seconds"),
            count("*").alias("timed_rows"),
            count_if(lateness > seconds * SECOND).alias("late_rows"),
        )
        for seconds in allowed_seconds
    ]
    return (
        join_group_summary(events, batches, ["ingest_timestamp"], size="batch_rows")
        .agg(array(*threshold_counts).alias("tallies"))
        .select(inline("tallies"))
        .withColumn("late_share", safe_divide("late_rows", "timed_rows"))
    )


def compute_moving_stats(samples: DataFrame, window_seconds: int = 30) -> DataFrame:
    """Compute each row's previous latency, rolling count and rolling mean latency, by label."""
    order_cols = ["ingest_timestamp", "sample_id"]
    with_blocks = ordered.with_range_blocks(
        timed(samples).select("label", *order_cols, "latency_ms"), "label", *order_cols
    )
    with_previous = ordered.with_running_aggregates(
        with_blocks,
        {"previous_latency_ms": ordered.previous("latency_ms")},
        keys=["label"],
        order=order_cols,
        block="block",
    )
    trailing_stats = _compute_trailing_means(with_blocks, window_seconds * SECOND)
    return join_group_summary(
        with_previous, trailing_stats, ["label", "ingest_timestamp"], size="batch_rows"
    ).select(
        "sample_id", "label", "previous_latency_ms", "recent_rows", "recent_avg_ms"
    )


def _compute_trailing_means(df: DataFrame, window_micros: int) -> DataFrame:
    """Compute the trailing-window count and mean latency for each label and ingest time.

    Time is split into fixed periods of ``window_micros``. A trailing window is then a prefix of
    the current period plus a suffix of the previous one, which is shifted forward by one period
    into the same partition. Two running sums replace a sliding frame, and no window partition
    holds more than two periods of batches.
    """
    batches = df.groupBy("label", "ingest_timestamp").agg(
        count("*").alias("batch_rows"), F.sum("latency_ms").alias("batch_sum")
    )
    is_shifted = col("shift") > 0
    exploded = batches.withColumn("shift", explode(lit([0, window_micros]))).withColumn(
        "at", unix_micros("ingest_timestamp") + col("shift")
    )
    window = Window.partitionBy("label", "period")

    def trailing_sum(value_col: str) -> Column:
        prefix_sum = F.sum(when(is_shifted, 0).otherwise(col(value_col)))
        suffix_sum = F.sum(when(is_shifted, col(value_col)).otherwise(0))
        return prefix_sum.over(window.orderBy("at")) + suffix_sum.over(
            window.orderBy(desc("at"))
        )

    return (
        exploded.withColumn("period", floor_to("at", window_micros))
        .withColumns(
            {
                "recent_rows": trailing_sum("batch_rows"),
                "recent_sum": trailing_sum("batch_sum"),
            }
        )
        .filter(~is_shifted)
        .withColumn("recent_avg_ms", safe_divide("recent_sum", "recent_rows"))
        .select(
            "label", "ingest_timestamp", "batch_rows", "recent_rows", "recent_avg_ms"
        )
    )
