"""Data quality checks for the stored table: missing values, non-finite values and drift."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    floor,
    greatest,
    isnan,
    least,
    lit,
    posexplode,
    split,
    when,
)

from glyphtide.functions.numeric import is_finite, safe_divide
from glyphtide.functions.pixels import (
    all_finite,
    is_complete,
    is_unparsed,
    is_usable,
    pack_pixels,
)
from glyphtide.functions.times import ingest_hour, instant
from glyphtide.schemas import MAX_PIXEL_VALUE, INGEST_METADATA_SCHEMA, MESSAGE_SCHEMA


def count_invalid_values(samples: DataFrame) -> DataFrame:
    """Count null, NaN and infinite values per column, with the ingest time of the latest null.

    Only rows that contain an invalid value are unpivoted.
    """
    column_names = [*MESSAGE_SCHEMA, *INGEST_METADATA_SCHEMA]
    cast_exprs = [f"double({name})" for name in column_names]
    unpivoted = samples.filter(~all_finite(cast_exprs)).selectExpr(
        "ingest_timestamp",
        f"posexplode(array({', '.join(cast_exprs)})) AS (column_no, value)",
    )
    value = col("value")
    invalid_counts = (
        unpivoted.filter(~all_finite(["value"]))
        .groupBy("column_no")
        .agg(
            count_if(value.isNull()).alias("null_count"),
            count_if(isnan(value)).alias("nan_count"),
            count_if(F.abs(value) == float("inf")).alias("infinite_count"),
            F.max(when(value.isNull(), col("ingest_timestamp"))).alias("last_null_at"),
        )
    )
    column_totals = samples.agg(count("*").alias("row_count")).select(
        posexplode(split(lit(",".join(column_names)), ",")).alias(
            "column_no", "column_name"
        ),
        "row_count",
    )
    return (
        column_totals.join(invalid_counts, "column_no", "left")
        .drop("column_no")
        .fillna(0)
    )


def count_trainable_rows_by_hour(samples: DataFrame) -> DataFrame:
    """Count rows per ingest hour as seen by the monitor, SQL queries and the trainer."""
    return samples.groupBy(ingest_hour()).agg(
        count("*").alias("stored_rows"),
        count_if(is_unparsed()).alias("unparsed_rows"),
        count_if(is_finite("latency_ms")).alias("timed_rows"),
        count_if(is_complete()).alias("complete_rows"),
        count_if(is_usable()).alias("usable_rows"),
    )


def compute_pixel_drift(samples: DataFrame, since: datetime) -> DataFrame:
    """Compute per-pixel drift between finite values ingested after ``since`` and older ones.

    ``distance`` is the total variation distance between the two intensity histograms: 0 if the
    distributions are identical, 1 if they are disjoint, and null if either is empty.
    """
    is_new = col("ingest_timestamp") > instant(since)
    intensity_bin = floor(least(greatest("value", lit(0)), lit(MAX_PIXEL_VALUE)))
    histograms = (
        samples.select(is_new.alias("is_new"), pack_pixels().alias("pixels"))
        .select("is_new", posexplode("pixels").alias("pixel_no", "value"))
        .filter(is_finite("value"))
        .groupBy("pixel_no", intensity_bin)
        .agg(count_if(~col("is_new")).alias("old"), count_if("is_new").alias("new"))
    )
    pixel_window = Window.partitionBy("pixel_no")
    old_share, new_share = [
        safe_divide(period, F.sum(period).over(pixel_window))
        for period in ("old", "new")
    ]
    return (
        histograms.withColumn("shift", F.abs(old_share - new_share))
        .groupBy("pixel_no")
        .agg(
            concat(lit("pixel_"), "pixel_no").alias("pixel_name"),
            F.sum("old").alias("old_values"),
            F.sum("new").alias("new_values"),
            (F.sum("shift") / 2).alias("distance"),
        )
        .drop("pixel_no")
    )
