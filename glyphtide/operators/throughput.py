"""Ingest throughput metrics, computed from the stored table and from monitor counter snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, min_by, when

from glyphtide.functions.numeric import (
    clip_at_zero,
    finite_or_null,
    floor_to,
    safe_divide,
)
from glyphtide.functions.times import (
    DAY,
    MINUTE,
    SECOND,
    elapsed,
    floor_time,
    has_plausible_produce_time,
    produce_second,
)
from glyphtide.operators import ordered
from glyphtide.operators.health import sync_percent

REPORT_SECONDS = 10

_TICKS_PER_BLOCK = 2**16


def aggregate_by_window(
    samples: DataFrame, window_seconds: int = REPORT_SECONDS
) -> DataFrame:
    """Compute row count, rate, mean latency and cumulative row count per ingest time window."""
    window_start = floor_time("ingest_timestamp", window_seconds * SECOND)
    windows = samples.groupBy(window_start.alias("window_start")).agg(
        count("*").alias("row_count"),
        (count("*") / window_seconds).alias("records_per_second"),
        avg(finite_or_null("latency_ms")).alias("avg_latency_ms"),
    )
    return ordered.with_running_aggregates(
        windows,
        {"persisted": ordered.total("row_count")},
        order=["window_start"],
        block=floor_time("window_start", DAY),
    )


def aggregate_by_micro_batch(samples: DataFrame) -> DataFrame:
    """Compute each ingest micro-batch's number, size, preceding gap, rate and latency range."""
    batches = samples.groupBy("ingest_timestamp").agg(
        count("*").alias("row_count"),
        F.min(finite_or_null("latency_ms")).alias("min_latency_ms"),
        F.max(finite_or_null("latency_ms")).alias("max_latency_ms"),
    )
    numbered = ordered.with_running_aggregates(
        batches,
        {
            "batch_no": ordered.row_number(),
            "previous_time": ordered.previous("ingest_timestamp"),
        },
        order=["ingest_timestamp"],
        block=floor_time("ingest_timestamp", MINUTE),
    )
    gap_seconds = elapsed("previous_time", "ingest_timestamp")
    return numbered.select(
        "ingest_timestamp",
        "batch_no",
        "row_count",
        gap_seconds.alias("gap_seconds"),
        safe_divide("row_count", gap_seconds).alias("records_per_second"),
        "min_latency_ms",
        "max_latency_ms",
    )


def backlog(samples: DataFrame) -> DataFrame:
    """Count the rows produced, ingested and still in flight for each minute."""
    counts_by_minute_pair = (
        samples.filter(has_plausible_produce_time())
        .groupBy(
            floor_time(produce_second(), MINUTE).alias("produced_in"),
            floor_time("ingest_timestamp", MINUTE).alias("ingested_in"),
        )
        .agg(count("*").alias("row_count"))
    )
    counts_by_minute = (
        counts_by_minute_pair.selectExpr(
            "stack(2, produced_in, row_count, 0L, ingested_in, 0L, row_count)"
            " AS (minute_start, produced, ingested)"
        )
        .groupBy("minute_start")
        .agg(
            F.sum("produced").alias("produced_rows"),
            F.sum("ingested").alias("ingested_rows"),
        )
    )
    return ordered.with_running_aggregates(
        counts_by_minute,
        {"backlog": ordered.total(col("produced_rows") - col("ingested_rows"))},
        order=["minute_start"],
        block=floor_time("minute_start", DAY),
    )


def _deduplicate_snapshots(snapshots: DataFrame) -> DataFrame:
    columns = ["monitor_id", "tick_no", "snapshot_time", "produced", "persisted"]
    return snapshots.select(*columns).distinct()


def _accumulate_over_ticks(
    snapshots: DataFrame, **columns: ordered.RunningAggregate
) -> DataFrame:
    block = floor_to("tick_no", _TICKS_PER_BLOCK)
    return ordered.with_running_aggregates(
        snapshots, columns, keys=["monitor_id"], order=["tick_no"], block=block
    )


def compute_snapshot_throughput(snapshots: DataFrame) -> DataFrame:
    """Compute throughput and sync progress for each tick of each monitor.

    A negative count marks a failed reading, so later ticks compare against the last valid count.
    A counter reset gives no new rows, and a zero or negative elapsed time gives a rate of 0.
    """
    persisted = col("persisted")
    lagged = _accumulate_over_ticks(
        _deduplicate_snapshots(snapshots),
        known_before=ordered.previous(when(persisted >= 0, persisted)),
        time_before=ordered.previous("snapshot_time"),
    )
    new_records = clip_at_zero(
        clip_at_zero(persisted) - coalesce("known_before", lit(0))
    )
    seconds = elapsed("time_before", "snapshot_time")
    return lagged.select(
        "monitor_id",
        "tick_no",
        new_records.alias("new_records"),
        seconds.alias("elapsed_seconds"),
        when(seconds <= 0, 0.0)
        .otherwise(new_records / seconds)
        .alias("records_per_second"),
        sync_percent().alias("sync_percent"),
    )


def find_stall_episodes(snapshots: DataFrame) -> DataFrame:
    """Find runs of consecutive snapshots with a backlog but no newly persisted rows."""
    valid_snapshots = _deduplicate_snapshots(
        snapshots.filter("produced >= 0 AND persisted >= 0")
    )
    flagged_snapshots = _accumulate_over_ticks(
        valid_snapshots, persisted_before=ordered.previous("persisted")
    ).selectExpr(
        "monitor_id",
        "tick_no",
        "snapshot_time",
        "produced - persisted AS backlog",
        "persisted <=> persisted_before AND produced > persisted AS stalled",
    )
    # The last healthy tick before an episode is the grouping key for its snapshots.
    healthy_tick = when(~col("stalled"), col("tick_no"))
    episodes = (
        _accumulate_over_ticks(
            flagged_snapshots, episode=ordered.preceding_max(healthy_tick)
        )
        .filter("stalled")
        .groupBy("monitor_id", "episode")
        .agg(
            F.min("tick_no").alias("first_tick"),
            F.max("tick_no").alias("last_tick"),
            count("*").alias("readings"),
            min_by("snapshot_time", "tick_no").alias("started_at"),
            F.max("backlog").alias("max_backlog"),
        )
    )
    latest_ticks = valid_snapshots.groupBy("monitor_id").agg(
        F.max("tick_no").alias("last_tick")
    )
    flagged_episodes = episodes.join(
        latest_ticks.withColumn("is_newest", lit(True)),
        ["monitor_id", "last_tick"],
        "left",
    )
    return flagged_episodes.select(
        *episodes.drop("episode").columns, col("is_newest").isNotNull().alias("ongoing")
    )
