"""Spark settings for this workload.

Every job returns the same results in any session, regardless of time zone. These settings only
affect performance, and SQL settings explicitly set on the session always take precedence.
"""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from glyphtide.schemas import PIXEL_COLUMNS

Job = Callable[[SparkSession, str], DataFrame]

WIDE_ROW_SETTINGS = {
    # Whole-stage codegen for 64 pixel columns exceeds the JIT method size limit and runs several
    # times slower. Disable it for operators on full images and keep it for those with fewer columns.
    "spark.sql.codegen.maxFields": str(len(PIXEL_COLUMNS) - 1),
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Keep each decoded batch of 68-column rows small enough to fit in the CPU cache.
    "spark.sql.parquet.columnarReaderBatchSize": "1000",
}
FILE_IO_SETTINGS = {
    # Unlike the default INT96, this type has min/max statistics, so watermark filters skip files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Each task writes to few date partitions, so it can keep a writer open for each and avoid a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Messages compress 10x and are expensive to parse, so even small files are worth splitting.
    "spark.sql.files.openCostInBytes": "512k",
}
SHUFFLE_CLEANUP_SETTINGS = {
    # Delete shuffle files when the action completes instead of waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Size the codegen cache for several streams to avoid recompiling on every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a tuned session that defaults to UTC and the master set by ``spark-submit``."""
    options = _STARTUP_SETTINGS | dict(settings or {})
    spark = SparkSession.builder.appName(app_name).config(map=options).getOrCreate()
    apply_defaults(
        spark,
        WIDE_ROW_SETTINGS | FILE_IO_SETTINGS | {"spark.sql.session.timeZone": "UTC"},
    )
    return spark


def local_settings(cores: int) -> dict[str, str]:
    """Return settings for running unattended in local mode with ``cores`` threads."""
    return {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
    }


def apply_defaults(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    """Apply the ``settings`` not already set on the session and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply settings as in ``apply_defaults`` and revert them on exit."""
    applied_keys = apply_defaults(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def tuned(job: Job) -> Job:
    """Decorate a job to use the SQL tuning defaults of ``build_session`` in any session.

    ``WIDE_ROW_SETTINGS`` remains set after the job returns, because its result is evaluated lazily.
    """

    @wraps(job)
    def wrapper(spark: SparkSession, data_dir: str) -> DataFrame:
        apply_defaults(spark, WIDE_ROW_SETTINGS)
        with default_settings(spark, FILE_IO_SETTINGS):
            return job(spark, data_dir)

    return wrapper
