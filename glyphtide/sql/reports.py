"""Named queries available in the SQL console."""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from glyphtide.functions.numeric import finite_or_null
from glyphtide.functions.pixels import (
    has_digit_label,
    image_fingerprint,
    is_image_array,
    pack_pixels,
)
from glyphtide.functions.times import ingest_date, ingest_hour
from glyphtide.operators import latency, repeats
from glyphtide.schemas import GRID_SIZE

SLOWEST_PER_LABEL = 20
OUTLIER_DEVIATIONS = 3


class Tables(NamedTuple):
    """Inputs for named queries: the sample table and, optionally, the source image dataset."""

    samples: DataFrame
    images: DataFrame | None = None

    def sql(self, text: str, **inputs: DataFrame | int) -> DataFrame:
        """Run SQL, substituting DataFrames and numbers for ``{name}`` placeholders."""
        return self.samples.sparkSession.sql(text, **inputs)


def summary(tables: Tables) -> DataFrame:
    """Count rows per label."""
    return tables.sql(
        "SELECT label, count(*) AS count FROM {samples} GROUP BY label ORDER BY label NULLS FIRST",
        samples=tables.samples,
    )


def sample(tables: Tables) -> DataFrame:
    """Return the stored rows, unordered. With a limit, this is the cheapest table preview."""
    return tables.samples


def label_hour_cube(tables: Tables) -> DataFrame:
    """Compute row count, micro-batch count and mean latency by label and hour, with all subtotals.

    Rows are pre-aggregated per micro-batch to reduce the number of rows the cube expands.
    """
    return tables.sql(
        """
        WITH batches AS (
          SELECT label, hour_start, ingest_timestamp,
                 count(*) AS row_count, count(latency) AS timed_rows, sum(latency) AS latency_sum
          FROM {samples}
          GROUP BY label, hour_start, ingest_timestamp
        )
        SELECT elt(int(grouping_id()) + 1, 'label_hour', 'label', 'hour', 'total') AS grouped_by,
               label,
               hour_start,
               sum(row_count) AS row_count,
               count(DISTINCT ingest_timestamp) AS batch_count,
               try_divide(sum(latency_sum), sum(timed_rows)) AS avg_latency_ms
        FROM batches
        GROUP BY CUBE (label, hour_start)
        """,
        samples=tables.samples.select(
            "label",
            "ingest_timestamp",
            ingest_hour(),
            finite_or_null("latency_ms").alias("latency"),
        ),
    )


def conflicting_labels(tables: Tables) -> DataFrame:
    """Find images stored with more than one distinct label."""
    return tables.sql(
        """
        WITH labelled AS (
          SELECT hash_high, hash_low, label, min(sample_id) AS first_id, count(*) AS row_count
          FROM {images}
          WHERE label IS NOT NULL
          GROUP BY hash_high, hash_low, label
        )
        SELECT min(first_id) AS first_sample_id,
               sum(row_count) AS row_count,
               count(*) AS label_count,
               array_join(CAST(sort_array(collect_list(label)) AS ARRAY<STRING>), ',') AS labels
        FROM labelled
        GROUP BY hash_high, hash_low
        HAVING count(*) > 1
        """,
        images=repeats.fingerprint_images(tables.samples, "sample_id", "label"),
    )


def resent_rows(tables: Tables) -> DataFrame:
    """Match each resent row to its original."""
    return repeats.find_resent_rows(tables.samples)


def source_image_coverage(tables: Tables) -> DataFrame:
    """Count the source images present in and missing from the sample table, per label."""
    if tables.images is None:
        raise ValueError("this query needs the source image collection")
    return tables.sql(
        """
        WITH offered AS (
          SELECT hash_high, hash_low, label, count(*) AS copies
          FROM {collection}
          GROUP BY hash_high, hash_low, label
        ), arrived AS (
          SELECT DISTINCT hash_high, hash_low, true AS is_stored FROM {images}
        )
        SELECT label,
               sum(copies) AS image_count,
               sum(IF(is_stored, copies, 0)) AS stored_count,
               sum(IF(is_stored, 0, copies)) AS unseen_count
        FROM offered LEFT JOIN arrived USING (hash_high, hash_low)
        GROUP BY label
        """,
        collection=tables.images.filter(is_image_array("pixels")).select(
            *image_fingerprint("pixels"), "label"
        ),
        images=repeats.fingerprint_images(tables.samples),
    )


def slowest_per_label(tables: Tables) -> DataFrame:
    """Return the top rows by latency per label. Spark applies the limit per task before shuffling."""
    return tables.sql(
        """
        WITH ranked AS (
          SELECT label,
                 row_number() OVER (PARTITION BY label ORDER BY latency_ms DESC, sample_id) place,
                 sample_id, ingest_timestamp, latency_ms
          FROM {timed}
        )
        SELECT * FROM ranked WHERE place <= {places}
        """,
        timed=latency.timed(tables.samples),
        places=SLOWEST_PER_LABEL,
    )


def moving_latency(tables: Tables) -> DataFrame:
    """Return each row with its label's previous latency and 30-second moving average latency."""
    return latency.compute_moving_stats(tables.samples)


def daily_image_overlap(tables: Tables) -> DataFrame:
    """Compare each day's distinct images with the previous day's.

    Each image is exploded into rows for its ingest date and the next day, so a single grouping
    gives the intersection, both set differences and the union.
    """
    return tables.sql(
        """
        WITH presence AS (
          SELECT date_add(ingest_date, days_ago) AS ingest_date,
                 some(days_ago = 0) AS today,
                 some(days_ago = 1) AS yesterday
          FROM {images} LATERAL VIEW explode(array(0, 1)) AS days_ago
          GROUP BY date_add(ingest_date, days_ago), hash_high, hash_low
        )
        SELECT ingest_date,
               count_if(today AND yesterday) AS shared_images,
               count_if(NOT yesterday) AS new_images,
               count_if(NOT today) AS gone_images,
               count(*) AS union_images
        FROM presence
        GROUP BY ingest_date
        HAVING some(today)
        """,
        images=repeats.fingerprint_images(tables.samples, ingest_date()),
    )


def latency_outliers(tables: Tables) -> DataFrame:
    """Find rows whose latency is more than three standard deviations above the mean."""
    return tables.sql(
        """
        WITH compared AS (
          SELECT sample_id, ingest_timestamp, latency_ms,
                 (SELECT avg(latency_ms) FROM {timed}) AS mean,
                 (SELECT stddev_pop(latency_ms) FROM {timed}) AS deviation
          FROM {timed}
        )
        SELECT sample_id, ingest_timestamp, latency_ms, (latency_ms - mean) / deviation AS z_score
        FROM compared
        WHERE deviation > 0 AND latency_ms > mean + {deviations} * deviation
        """,
        timed=latency.timed(tables.samples),
        deviations=OUTLIER_DEVIATIONS,
    )


def mean_image_per_label(tables: Tables) -> DataFrame:
    """Compute each pixel's mean and standard deviation by ingest date and digit label."""
    return tables.sql(
        """
        SELECT ingest_date,
               label,
               concat('pixel_', pixel_no) AS pixel_name,
               int(pixel_no DIV {grid}) AS grid_row,
               pixel_no % {grid} AS grid_col,
               count(*) AS value_count,
               avg(value) AS mean_value,
               stddev_pop(value) AS std_value
        FROM {digits} LATERAL VIEW posexplode(pixels) AS pixel_no, value
        WHERE abs(value) < double('Infinity')
        GROUP BY ingest_date, label, pixel_no
        """,
        digits=tables.samples.filter(has_digit_label()).select(
            ingest_date(), "label", pack_pixels().alias("pixels")
        ),
        grid=GRID_SIZE,
    )


NAMED_QUERIES: Mapping[str, Callable[[Tables], DataFrame]] = {
    report.__name__: report
    for report in (
        summary,
        sample,
        label_hour_cube,
        conflicting_labels,
        resent_rows,
        source_image_coverage,
        slowest_per_label,
        moving_latency,
        daily_image_overlap,
        latency_outliers,
        mean_image_per_label,
    )
}
