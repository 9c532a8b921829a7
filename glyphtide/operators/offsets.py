"""Topic metrics derived from offsets: records produced, missing records and produce rates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    max_by,
    octet_length,
    shiftright,
)

from glyphtide.functions.numeric import clip_at_zero, safe_divide
from glyphtide.functions.times import HOUR, elapsed, floor_time
from glyphtide.operators import ordered

_PARTITION_KEY = ["topic", "partition_id"]


def compute_partition_stats(records: DataFrame) -> DataFrame:
    """Compute each partition's offset range, retained records, gaps, bytes and share of its topic.

    To count gaps without sorting a partition, offsets are aggregated into 64-bit bitmaps and runs
    of consecutive offsets are counted within each. A run that crosses the boundary between
    adjacent bitmaps is counted once.
    """
    bitmaps = records.groupBy(
        *_PARTITION_KEY, shiftright("msg_offset", 6).alias("bitmap_no")
    ).agg(
        expr("bit_or(shiftleft(1L, int(msg_offset & 63)))").alias("bits"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        count("*").alias("retained"),
        F.sum(coalesce(octet_length("msg_value"), lit(0))).alias("value_bytes"),
    )
    with_previous = ordered.with_running_aggregates(
        bitmaps,
        {"offset_before": ordered.preceding_max("last_offset")},
        keys=_PARTITION_KEY,
        order=["bitmap_no"],
        block=shiftright("bitmap_no", 16),
    )
    runs_in_bitmap = expr("bit_count(bits & ~shiftleft(bits, 1))")
    continues_run = (col("offset_before") + 1).eqNullSafe(col("first_offset"))
    partitions = with_previous.groupBy(*_PARTITION_KEY).agg(
        F.min("first_offset").alias("first_offset"),
        (F.max("last_offset") + 1).alias("end_offset"),
        F.sum("retained").alias("retained"),
        (F.sum(runs_in_bitmap - continues_run.cast("int")) - 1).alias("gap_count"),
        F.sum("value_bytes").alias("value_bytes"),
    )
    total_produced = F.sum("end_offset").over(Window.partitionBy("topic"))
    return partitions.select(
        *_PARTITION_KEY,
        "first_offset",
        "end_offset",
        "retained",
        expr("end_offset - first_offset - retained").alias("missing_offsets"),
        "gap_count",
        "value_bytes",
        safe_divide("end_offset", total_produced).alias("produced_share"),
    )


def _filter_successful_polls(polls: DataFrame) -> DataFrame:
    return polls.filter(col("end_offset").isNotNull())


def get_latest_polled_offsets(polls: DataFrame) -> DataFrame:
    """Return the latest polled end offset for each partition of one topic, as ``start_offset``."""
    latest = max_by("end_offset", "poll_time")
    return (
        _filter_successful_polls(polls)
        .groupBy("partition_id")
        .agg(latest.alias("start_offset"))
    )


def compute_hourly_produce_rates(polls: DataFrame) -> DataFrame:
    """Compute hourly message counts and peak rates per partition from polled offset deltas."""
    hour_start = floor_time("poll_time", HOUR)
    intervals = ordered.with_running_aggregates(
        _filter_successful_polls(polls).distinct(),
        {
            "then": ordered.previous("poll_time"),
            "offset_then": ordered.previous("end_offset"),
        },
        keys=_PARTITION_KEY,
        order=["poll_time"],
        block=hour_start,
    ).filter(col("then").isNotNull())
    offset_delta = clip_at_zero(col("end_offset") - col("offset_then"))
    return intervals.groupBy(*_PARTITION_KEY, hour_start.alias("hour_start")).agg(
        count("*").alias("interval_count"),
        F.sum(offset_delta).alias("messages"),
        F.max(safe_divide(offset_delta, elapsed("then", "poll_time"))).alias(
            "peak_per_second"
        ),
    )
