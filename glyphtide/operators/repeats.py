"""Detect duplicate images and messages in the stored table."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    struct,
)

from glyphtide.functions.numeric import ColumnOrName, is_finite
from glyphtide.functions.pixels import (
    FINGERPRINT_COLUMNS,
    has_image,
    image_fingerprint,
    message_fingerprint,
    pack_pixels,
)
from glyphtide.functions.times import DAY, elapsed, floor_time, ingest_hour
from glyphtide.operators import ordered
from glyphtide.operators.joins import join_group_summary
from glyphtide.sources.parquet import from_tuples
from glyphtide.sources.scratch import materialize

# 2^14 registers give HyperLogLog a standard error of 0.8%.
_SKETCH_BITS = 14
_LOOKUP_ROWS = 200

FREQUENT_IMAGES_SCHEMA = {"pixels": "array<double>", "estimated_rows": "bigint"}


def fingerprint_images(samples: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Select the image ``FINGERPRINT_COLUMNS`` and ``columns`` for rows with 64 finite pixels."""
    return samples.filter(has_image()).select(*image_fingerprint(), *columns)


def find_resent_rows(samples: DataFrame) -> DataFrame:
    """Return each duplicate of a stored message, with the original's id and the delay since it."""
    timestamped = samples.filter(is_finite("produce_timestamp"))
    fingerprinted = materialize(
        timestamped.select(*message_fingerprint(), "ingest_timestamp", "sample_id")
    )
    originals = (
        fingerprinted.groupBy(*FINGERPRINT_COLUMNS)
        .agg(
            F.count("*").alias("copies"),
            F.min(struct("ingest_timestamp", "sample_id")).alias("original"),
        )
        .filter("copies > 1")
    )
    return (
        join_group_summary(fingerprinted, originals, FINGERPRINT_COLUMNS, size="copies")
        .filter("sample_id != original.sample_id")
        .select(
            "sample_id",
            col("original.sample_id").alias("original_id"),
            elapsed("original.ingest_timestamp", "ingest_timestamp").alias(
                "delay_seconds"
            ),
        )
    )


def estimate_distinct_images(samples: DataFrame) -> DataFrame:
    """Count rows per ingest hour and estimate hourly and cumulative distinct image counts."""
    hourly_sketches = (
        fingerprint_images(samples, ingest_hour())
        .groupBy("hour_start")
        .agg(
            F.count("*").alias("row_count"),
            hll_sketch_agg(FINGERPRINT_COLUMNS[0], _SKETCH_BITS).alias("sketch"),
        )
    )
    cumulative_sketches = ordered.with_running_aggregates(
        hourly_sketches,
        {"sketch_so_far": ordered.RunningAggregate("sketch", hll_union_agg)},
        order=["hour_start"],
        block=floor_time("hour_start", DAY),
    )
    return cumulative_sketches.select(
        "hour_start",
        "row_count",
        hll_sketch_estimate("sketch").alias("distinct_images"),
        hll_sketch_estimate("sketch_so_far").alias("distinct_so_far"),
    )


def find_frequent_images(samples: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return the images that make up at least ``min_share`` of the rows, with estimated counts.

    Builds a mergeable frequent-items sketch in one pass. The sketch never underestimates, so there
    are no false negatives, and it overestimates by less than a tenth of ``min_share``.
    """
    hash_column = FINGERPRINT_COLUMNS[0]
    max_images = math.ceil(1 / min_share)
    fingerprinted = fingerprint_images(samples, pack_pixels().alias("pixels")).select(
        hash_column, "pixels"
    )
    sketch = expr(f"approx_top_k({hash_column}, {2 * max_images}, {50 * max_images})")
    row_count, top_items = fingerprinted.agg(F.count("*"), sketch).first()
    estimates = {
        item: count for item, count in top_items if count / row_count >= min_share
    }

    # Frequent images appear early in a scan, so the pixel lookup reads only a little of the table.
    pixels_by_hash = {}
    while missing := estimates.keys() - pixels_by_hash.keys():
        pixels_by_hash |= dict(
            fingerprinted.filter(col(hash_column).isin(missing)).take(_LOOKUP_ROWS)
        )
    frequent_images = [
        (pixels_by_hash[item], count) for item, count in estimates.items()
    ]
    return from_tuples(samples.sparkSession, FREQUENT_IMAGES_SCHEMA, frequent_images)
