"""Analytics jobs on the sample table, most of which run through the SQL console."""

from pyspark.sql import DataFrame, SparkSession

from glyphtide.operators import repeats
from glyphtide.plans import inputs
from glyphtide.session import tuned
from glyphtide.sources.parquet import read_table
from glyphtide.sql.console import SqlConsole

_SLOW_ROWS_OF_A_DIGIT = """
    SELECT sample_id, ingest_timestamp, latency_ms, latency_ms / 1000 AS latency_seconds
    FROM digit_samples
    WHERE label = :digit AND latency_ms > :threshold AND latency_ms < double('Infinity')
    ORDER BY latency_ms DESC, sample_id
"""


def _run_named_query(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return SqlConsole(inputs.sample_table(spark, data_dir)).run(name, limit=None)


@tuned
def sql_label_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per label."""
    return _run_named_query(spark, data_dir, "summary")


@tuned
def sql_sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 20 arbitrary rows as a quick preview of the sample table."""
    return SqlConsole(inputs.sample_table(spark, data_dir)).run("sample")


@tuned
def sql_free_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a parameterised ad hoc query for the slowest rows with label 7 and latency over 5 s."""
    console = SqlConsole(inputs.sample_table(spark, data_dir))
    return console.run(_SLOW_ROWS_OF_A_DIGIT, {"digit": 7, "threshold": 5000})


@tuned
def sql_label_hour_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row counts and mean latency by label and hour, with all subtotals."""
    return _run_named_query(spark, data_dir, "label_hour_cube")


@tuned
def sql_conflicting_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find images stored with more than one label."""
    return _run_named_query(spark, data_dir, "conflicting_labels")


@tuned
def sql_resent_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each duplicate row to its original to show how much retries inflate the counts."""
    return _run_named_query(spark, data_dir, "resent_rows")


@tuned
def sql_source_image_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the source images that appear in the sample table, per label."""
    images = read_table(spark, data_dir, "digit_images")
    console = SqlConsole(inputs.sample_table(spark, data_dir), images)
    return console.run("source_image_coverage", limit=None)


@tuned
def sql_slowest_per_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 highest-latency rows per label."""
    return _run_named_query(spark, data_dir, "slowest_per_label")


@tuned
def sql_moving_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row with its label's previous latency and 30-second moving average latency."""
    return _run_named_query(spark, data_dir, "moving_latency")


@tuned
def sql_daily_image_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's images with the previous day's to measure how many are new."""
    return _run_named_query(spark, data_dir, "daily_image_overlap")


@tuned
def sql_latency_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows whose latency is far above the overall mean."""
    return _run_named_query(spark, data_dir, "latency_outliers")


@tuned
def sql_mean_image_per_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pixel means and standard deviations per digit and day to show handwriting drift."""
    return _run_named_query(spark, data_dir, "mean_image_per_label")


@tuned
def approx_distinct_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the hourly and cumulative number of distinct images."""
    return repeats.estimate_distinct_images(inputs.samples(spark, data_dir))


@tuned
def approx_frequent_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter images, such as those repeated by a stuck producer."""
    return repeats.find_frequent_images(inputs.samples(spark, data_dir))
