"""Jobs that report on progress, throughput, latency and data quality."""

from pyspark.sql import DataFrame, SparkSession

from glyphtide.operators import (
    health,
    incremental,
    latency,
    offsets,
    quality,
    throughput,
)
from glyphtide.plans import inputs
from glyphtide.session import tuned
from glyphtide.sources.parquet import read_table, write_table
from glyphtide.sources.scratch import new_workspace


@tuned
def monitor_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report produced and persisted counts, progress and mean latencies as of the latest ingest."""
    topic = inputs.image_topic(spark, data_dir)
    table = inputs.sample_table(spark, data_dir)
    return health.report(
        topic, table, now=incremental.get_latest_ingest_time(table.read())
    )


@tuned
def monitor_report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the full report as of each broker poll and write it to a snapshots table."""
    polls = inputs.image_topic_polls(spark, data_dir)
    history = health.build_report_history(polls, inputs.samples(spark, data_dir))
    return write_table(history, new_workspace(spark, "snapshots"))


@tuned
def topic_partition_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare produced and retained counts per topic partition, including offset gaps and skew."""
    return offsets.compute_partition_stats(
        read_table(spark, data_dir, "topic_messages")
    )


@tuned
def partition_produce_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly message counts and peak rates per partition from polled end offsets."""
    return offsets.compute_hourly_produce_rates(
        read_table(spark, data_dir, "offset_polls")
    )


@tuned
def snapshot_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute throughput and sync progress from each monitor's counter snapshots."""
    return throughput.compute_snapshot_throughput(
        read_table(spark, data_dir, "monitor_snapshots")
    )


@tuned
def snapshot_stall_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a monitor recorded a backlog but no throughput."""
    return throughput.find_stall_episodes(
        read_table(spark, data_dir, "monitor_snapshots")
    )


@tuned
def ingest_window_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute throughput and latency per 10-second window using only the samples table."""
    return throughput.aggregate_by_window(inputs.samples(spark, data_dir))


@tuned
def micro_batch_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each ingest micro-batch's size, gap and latency to reveal outages and catch-ups."""
    return throughput.aggregate_by_micro_batch(inputs.samples(spark, data_dir))


@tuned
def backlog_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-minute backlog of messages produced but not yet persisted."""
    return throughput.backlog(inputs.samples(spark, data_dir))


@tuned
def exact_row_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each row's latency without the whole-second truncation in the stored value."""
    return latency.compute_exact_latency(inputs.samples(spark, data_dir))


@tuned
def latency_percentiles_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact hourly median and tail latency, which the monitor's averages don't capture."""
    return latency.compute_hourly_percentiles(inputs.samples(spark, data_dir))


@tuned
def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and overall median and tail latency in a single pass."""
    return latency.estimate_percentiles(inputs.samples(spark, data_dir))


@tuned
def late_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows a produce-time aggregation would drop at each allowed-lateness threshold."""
    return latency.late_rows(inputs.samples(spark, data_dir))


@tuned
def column_null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and non-finite values per column of the samples table."""
    return quality.count_invalid_values(inputs.samples(spark, data_dir))


@tuned
def trainable_rows_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the hourly row counts reported by the monitor, SQL and the trainer."""
    return quality.count_trainable_rows_by_hour(inputs.samples(spark, data_dir))
