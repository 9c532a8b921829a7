"""The monitor's report: messages produced, rows persisted, and overall and recent latency."""

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    every,
    greatest,
    least,
    lit,
    rint,
    unix_micros,
    when,
)

from glyphtide.functions.numeric import finite_or_null, floor_to, is_finite, safe_divide
from glyphtide.functions.times import (
    MINUTE,
    SECOND,
    elapsed,
    instant,
    seconds_to_micros,
    to_micros,
)
from glyphtide.operators import ordered
from glyphtide.sources.sample_table import SampleTable
from glyphtide.sources.scratch import BROADCAST_ROWS, materialize
from glyphtide.sources.topics import Topic

# A row is recent while its produce time is at most this many seconds in the past.
RECENT_SECONDS = 30

# A ledger entry holds report metrics for a group of rows. Times are epoch microseconds: the rows
# are visible starting at ``seen_from`` and recent during [``seen_from``, ``stale_from``).
LEDGER_SCHEMA = {
    "seen_from": "bigint",
    "stale_from": "bigint",
    "row_count": "bigint",
    "timed_rows": "bigint",
    "latency_sum": "double",
}
_METRIC_COLUMNS = ["row_count", "timed_rows", "latency_sum"]

# Larger than any valid timestamp, but small enough to convert to microseconds without overflow.
_MAX_EPOCH_SECONDS = 1e12
_BLOCK_LENGTH = 10 * SECOND
_BUCKETS_PER_REPORT = 16
_COARSE_UNIT = float(2**20)


def sync_percent() -> Column:
    """Return persisted rows as a percentage of produced messages, or null if either is invalid."""
    return when(col("persisted") >= 0, safe_divide("persisted", "produced") * 100)


def report(topic: Topic, table: SampleTable, now: datetime | None) -> DataFrame:
    """Return a single-row health report as of ``now``, using one scan of two table columns.

    A missing table is treated as empty; any other read error is raised.
    """
    report_time = lit(None).cast("timestamp") if now is None else instant(now)
    recent_cutoff = (unix_micros(report_time) - RECENT_SECONDS * SECOND) / SECOND
    is_recent = finite_or_null("produce_timestamp") >= recent_cutoff
    entries = table.read().select(*_row_metrics(), is_recent.alias("is_recent"))
    metrics = summarise(topic.end_offsets(), entries, col("is_recent"))
    return metrics.select(report_time.alias("report_time"), "*")


def summarise(
    end_offsets: DataFrame, entries: DataFrame, is_recent: Column | None = None
) -> DataFrame:
    """Aggregate ledger entries into report metrics. By default, unexpired entries are recent."""
    is_recent = col("stale_from").isNotNull() if is_recent is None else is_recent
    produced = end_offsets.agg(coalesce(F.sum("end_offset"), lit(0))).scalar()
    recent_sums = [
        F.sum(when(is_recent, col(name))) for name in ("latency_sum", "timed_rows")
    ]
    totals = entries.agg(
        coalesce(F.sum("row_count"), lit(0)).alias("persisted"),
        safe_divide(F.sum("latency_sum"), F.sum("timed_rows")).alias("avg_latency_all"),
        safe_divide(*recent_sums).alias("avg_latency_recent"),
    )
    return totals.withColumn("produced", produced).select(
        "produced",
        "persisted",
        sync_percent().alias("sync_percent"),
        "avg_latency_all",
        "avg_latency_recent",
    )


def build_report_history(polls: DataFrame, samples: DataFrame) -> DataFrame:
    """Compute the report metrics and throughput as of each poll of one topic's end offsets."""
    has_all_offsets = every(col("end_offset").isNotNull())
    produced = materialize(
        polls.select("poll_time", "partition_id", "end_offset")
        .distinct()
        .groupBy("poll_time")
        .agg(when(has_all_offsets, F.sum("end_offset")).alias("produced"))
    )
    with_previous = ordered.with_running_aggregates(
        materialize(readings(build_ledger(samples), produced, "poll_time")),
        {
            "persisted_then": ordered.previous("persisted"),
            "then": ordered.previous("poll_time"),
        },
        order=["poll_time"],
        block=floor_to(unix_micros("poll_time"), MINUTE),
    )
    new_records = col("persisted") - col("persisted_then")
    return with_previous.select(
        "poll_time",
        "produced",
        "persisted",
        sync_percent().alias("sync_percent"),
        new_records.alias("new_records"),
        safe_divide(new_records, elapsed("then", "poll_time")).alias(
            "records_per_second"
        ),
        "avg_latency_all",
        "avg_latency_recent",
    )


def build_ledger(samples: DataFrame) -> DataFrame:
    """Build one ``LEDGER_SCHEMA`` entry per row. ``stale_from`` is null if it is never recent."""
    seconds = least(
        greatest("produce_timestamp", lit(-_MAX_EPOCH_SECONDS)), lit(_MAX_EPOCH_SECONDS)
    )
    micros = seconds_to_micros(seconds)
    next_micro = when(micros / SECOND > seconds, micros).otherwise(micros + 1)
    stale_from = next_micro + RECENT_SECONDS * SECOND
    seen_from = unix_micros("ingest_timestamp")
    is_ever_recent = is_finite("produce_timestamp") & (stale_from > seen_from)
    return samples.select(
        seen_from.alias("seen_from"),
        when(is_ever_recent, stale_from).alias("stale_from"),
        *_row_metrics(),
    )


def _row_metrics() -> list[Column]:
    return [
        lit(1).cast("bigint").alias("row_count"),
        finite_or_null("latency_ms").isNotNull().cast("bigint").alias("timed_rows"),
        finite_or_null("latency_ms").alias("latency_sum"),
    ]


def compact_ledger(entries: DataFrame, now: datetime) -> DataFrame:
    """Compact a ledger for reports at or after ``now`` whose times are truncated to seconds.

    The result has one entry for all expired rows and one for each future expiry second.
    """
    expiry_second = floor_to(col("stale_from") + (SECOND - 1), SECOND)
    stale_from = when(expiry_second > to_micros(now), expiry_second)
    sums = [F.sum(name).alias(name) for name in _METRIC_COLUMNS]
    by_expiry = entries.groupBy(stale_from.alias("stale_from"))
    return by_expiry.agg(F.max("seen_from").alias("seen_from"), *sums).select(
        *LEDGER_SCHEMA
    )


def merge_ledger_entries(entries: DataFrame) -> DataFrame:
    """Sum ledger metrics by ``seen_from`` and ``stale_from``."""
    sums = [F.sum(name).alias(name) for name in _METRIC_COLUMNS]
    return entries.groupBy("seen_from", "stale_from").agg(*sums)


def readings(entries: DataFrame, report_times: DataFrame, time_col: str) -> DataFrame:
    """Add ``persisted`` and both mean latencies to ``report_times``, as of ``time_col``.

    A range join of each report time to all earlier rows would be quadratic. Instead, entries are
    converted to arrival and expiry deltas, whose running totals are read at each report time.
    ``report_times`` is read several times, so it should be materialized.
    """
    report_times = report_times.withColumn("at", unix_micros(time_col))
    events = _to_delta_events(_bucket_expiry_times(entries, report_times))
    totals = ordered.with_running_aggregates(
        events.withColumn("is_reading", lit(False)).unionByName(
            report_times.withColumn("is_reading", lit(True)), allowMissingColumns=True
        ),
        {name: ordered.total(name) for name in events.columns if name != "at"},
        order=["at", "is_reading"],
        block=floor_to("at", _BLOCK_LENGTH),
    )
    recent_sum = col("recent_coarse") + col("recent_fine")
    return totals.filter("is_reading").select(
        *report_times.drop("at").columns,
        coalesce("row_count", lit(0)).alias("persisted"),
        safe_divide("latency_sum", "timed_rows").alias("avg_latency_all"),
        safe_divide(recent_sum, "recent_rows").alias("avg_latency_recent"),
    )


def _bucket_expiry_times(entries: DataFrame, report_times: DataFrame) -> DataFrame:
    """Round ``stale_from`` up within a short time bucket, where doing so affects no report.

    Produce times are nearly unique per row. Bucketing leaves a few distinct expiry times per
    report, which allows partial aggregation before the shuffle.
    """
    report_count, span = report_times.agg(count("*"), F.max("at") - F.min("at")).first()
    # Cap the bucket count so that ``bounds`` is small enough to broadcast.
    n_buckets = min(_BUCKETS_PER_REPORT * (report_count + 1), BROADCAST_ROWS)
    bucket_width = math.ceil(max(span or 0, MINUTE) / n_buckets)
    bounds = report_times.groupBy(floor_to("at", bucket_width).alias("bucket")).agg(
        F.min("at").alias("first_reading"), F.max("at").alias("last_reading")
    )
    stale_from = col("stale_from")
    bucketed_expiry = (
        when(stale_from <= col("first_reading"), col("first_reading"))
        .when(stale_from <= col("last_reading"), stale_from)
        .otherwise(col("bucket") + bucket_width)
    )
    return (
        entries.withColumn("bucket", floor_to(stale_from, bucket_width))
        .join(broadcast(bounds), "bucket", "left")
        .withColumn("stale_from", bucketed_expiry)
    )


def _to_delta_events(entries: DataFrame) -> DataFrame:
    """Convert ledger entries to the net change in the running totals at each time ``at``.

    Recent latency is split into multiples of a coarse unit, which sum exactly, and a small
    remainder. This keeps a very large latency from leaving floating-point error after it expires.
    """
    coarse = rint(col("latency_sum") / _COARSE_UNIT) * _COARSE_UNIT
    recent_metrics = {
        "recent_rows": col("timed_rows"),
        "recent_coarse": coarse,
        "recent_fine": col("latency_sum") - coarse,
    }
    is_arrival = col("arrives")
    sign = when(col("stale_from").isNotNull(), when(is_arrival, 1).otherwise(-1))
    return (
        entries.selectExpr(
            "*", "stack(2, true, seen_from, false, stale_from) AS (arrives, at)"
        )
        .filter(col("at").isNotNull())
        .groupBy("at")
        .agg(
            *[
                F.sum(when(is_arrival, col(name))).alias(name)
                for name in _METRIC_COLUMNS
            ],
            *[
                F.sum(sign * metric).alias(name)
                for name, metric in recent_metrics.items()
            ],
        )
    )
