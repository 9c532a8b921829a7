"""Compact the small files that streaming ingestion writes to the sample table."""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, input_file_name, xxhash64

from glyphtide.functions.pixels import finite_pixel_sum
from glyphtide.functions.times import HOUR, floor_time
from glyphtide.operators import ordered
from glyphtide.operators.joins import join_group_summary
from glyphtide.schemas import INGEST_DATE
from glyphtide.sources.parquet import from_tuples
from glyphtide.sources.sample_table import SampleTable
from glyphtide.sources.scratch import materialize

# Target about 200 MB per compacted file. If the table is too small for one such file per core,
# the target size is reduced, down to FEWEST_ROWS_PER_FILE.
ROWS_PER_FILE = 5_000_000
FEWEST_ROWS_PER_FILE = 50_000


class RowCountMismatchError(RuntimeError):
    """A rewritten table was not published because its row count differs from the original."""


def compact(table: SampleTable, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Merge files ingested since the last compaction into larger files, clustered by time."""
    table.rearrange_ingested(
        lambda df: _merge_files(df, rows_per_file), _require_equal_counts
    )


def _file_id() -> Column:
    return xxhash64(input_file_name()).alias("file_id")


def _merge_files(df: DataFrame, rows_per_file: int) -> DataFrame:
    """Pack files, in ingest time order, into partitions of about ``rows_per_file`` rows.

    Planning scans one timestamp column instead of sampling full rows. Rows are assigned by file, so
    an oversized micro-batch still spreads across many tasks and no date's file count increases.
    """
    file_key = [INGEST_DATE, "file_id"]
    with_file_id = df.select("*", _file_id())
    file_stats = materialize(
        with_file_id.groupBy(*file_key).agg(
            count("*").alias("file_rows"),
            F.min("ingest_timestamp").alias("first_ingest"),
        )
    )
    rows_by_date = dict(
        file_stats.groupBy(INGEST_DATE).agg(F.sum("file_rows")).collect()
    )
    if not rows_by_date:
        return df

    spark = df.sparkSession
    rows_per_core = math.ceil(
        sum(rows_by_date.values()) / spark.sparkContext.defaultParallelism
    )
    target_rows = min(rows_per_file, max(rows_per_core, FEWEST_ROWS_PER_FILE))
    file_counts = [
        math.ceil(row_count / target_rows) for row_count in rows_by_date.values()
    ]
    start_ids = zip(rows_by_date, accumulate(file_counts, initial=0))
    date_offsets = from_tuples(
        spark, {INGEST_DATE: "date", "first_target": "int"}, start_ids
    )

    running_totals = ordered.with_running_aggregates(
        file_stats,
        {"rows_so_far": ordered.total("file_rows")},
        keys=[INGEST_DATE],
        order=["first_ingest", "file_id"],
        block=floor_time("first_ingest", HOUR),
    )
    partition_expr = (
        f"int(first_target + (rows_so_far - file_rows) DIV {target_rows}) AS target"
    )
    plan = running_totals.join(date_offsets, INGEST_DATE).selectExpr(
        *file_key, "file_rows", partition_expr
    )
    with_target = join_group_summary(with_file_id, plan, file_key, size="file_rows")
    return with_target.repartitionById(sum(file_counts), "target")


def _require_equal_counts(old: DataFrame, new: DataFrame) -> None:
    expected, actual = old.count(), new.count()
    if actual != expected:
        raise RowCountMismatchError(f"wrote {actual} rows instead of {expected}")


def count_files_by_date(df: DataFrame, output_col: str = "file_count") -> DataFrame:
    """Count the data files for each UTC ingest date."""
    files = df.select(INGEST_DATE, _file_id()).distinct()
    return files.groupBy(INGEST_DATE).agg(count("*").alias(output_col))


def control_totals_by_date(df: DataFrame) -> DataFrame:
    """Compute control totals per UTC ingest date. Any rewrite must preserve them."""
    projected = df.select(
        INGEST_DATE, "ingest_timestamp", "label", finite_pixel_sum().alias("ink")
    )
    return projected.groupBy(INGEST_DATE).agg(
        count("*").alias("row_count"),
        F.min("ingest_timestamp").alias("first_ingest"),
        F.max("ingest_timestamp").alias("last_ingest"),
        count("label").alias("labelled_rows"),
        F.sum("ink").alias("pixel_sum"),
    )


def compact_and_report(
    table: SampleTable, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Compact the table and return control totals and before/after file counts per date."""
    before = count_files_by_date(table.read(), "files_before")
    compact(table, rows_per_file)
    compacted = table.read()
    after = count_files_by_date(compacted, "files_after")
    return (
        control_totals_by_date(compacted)
        .join(before, INGEST_DATE)
        .join(after, INGEST_DATE)
    )
