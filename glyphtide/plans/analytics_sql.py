"""DuckDB reference queries for the analytics jobs."""

from glyphtide.plans.inputs_sql import STORED_CTE, TIMES_CTE, is_image

SQL_LABEL_SUMMARY = """
SELECT label, count(*) AS count FROM digit_samples GROUP BY label ORDER BY label NULLS FIRST
"""

SQL_FREE_QUERY = """
SELECT sample_id, ingest_timestamp, latency_ms, latency_ms / 1000 AS latency_seconds
FROM digit_samples
WHERE label = 7 AND isfinite(latency_ms) AND latency_ms > 5000
ORDER BY latency_ms DESC, sample_id
LIMIT 20
"""

SQL_LABEL_HOUR_CUBE = f"""
WITH {TIMES_CTE}
SELECT ['label_hour', 'label', 'hour', 'total'][grouping(label, hour_start) + 1] AS grouped_by,
       label, hour_start, count(*) AS row_count, count(DISTINCT ingest_timestamp) AS batch_count,
       avg(latency) AS avg_latency_ms
FROM (SELECT *, date_trunc('hour', ingest_timestamp) AS hour_start FROM times)
GROUP BY CUBE (label, hour_start)
HAVING count(*) > 0
"""

SQL_CONFLICTING_LABELS = f"""
WITH {STORED_CTE}
SELECT min(sample_id) AS first_sample_id, count(*) AS row_count,
       count(DISTINCT label) AS label_count,
       array_to_string(list_sort(list(DISTINCT label)), ',') AS labels
FROM stored WHERE has_image AND label IS NOT NULL
GROUP BY pixels HAVING label_count > 1
"""

SQL_RESENT_ROWS = f"""
WITH {STORED_CTE}
SELECT sample_id, first(sample_id) OVER copies AS original_id,
       (epoch_us(ingest_timestamp) - epoch_us(first(ingest_timestamp) OVER copies)) / 1e6
         AS delay_seconds
FROM packed WHERE isfinite(produce_timestamp)
WINDOW copies AS (
  PARTITION BY pixels, label, produce_timestamp ORDER BY ingest_timestamp, sample_id)
QUALIFY sample_id <> original_id
"""

SQL_SOURCE_IMAGE_COVERAGE = f"""
WITH {STORED_CTE}
SELECT label, count(*) AS image_count, count(s.pixels) AS stored_count,
       image_count - stored_count AS unseen_count
FROM digit_images i
LEFT JOIN (SELECT DISTINCT pixels FROM stored WHERE has_image) s ON s.pixels = i.pixels
WHERE {is_image("i.pixels")}
GROUP BY label
"""

SQL_SLOWEST_PER_LABEL = """
SELECT label,
       row_number() OVER (PARTITION BY label ORDER BY latency_ms DESC, sample_id)::INT AS place,
       sample_id, ingest_timestamp, latency_ms
FROM digit_samples WHERE isfinite(latency_ms)
QUALIFY place <= 20
"""

SQL_MOVING_LATENCY = """
SELECT sample_id, label,
       lag(latency_ms) OVER (PARTITION BY label ORDER BY ingest_timestamp, sample_id)
         AS previous_latency_ms,
       count(*) OVER recent AS recent_rows,
       avg(latency_ms) OVER recent AS recent_avg_ms
FROM digit_samples WHERE isfinite(latency_ms)
WINDOW recent AS (PARTITION BY label ORDER BY epoch_us(ingest_timestamp) RANGE 30000000 PRECEDING)
"""

SQL_DAILY_IMAGE_OVERLAP = f"""
WITH {STORED_CTE}, seen AS (
  SELECT DISTINCT ingest_timestamp::DATE AS day, pixels FROM stored WHERE has_image
), compared AS (
  SELECT today.day AS ingest_date, count(*) AS size, count(yesterday.day) AS shared_images,
         (SELECT count(*) FROM seen WHERE seen.day = today.day - 1) AS size_before
  FROM seen today
  LEFT JOIN seen yesterday ON yesterday.day = today.day - 1 AND yesterday.pixels = today.pixels
  GROUP BY today.day
)
SELECT ingest_date, shared_images, size - shared_images AS new_images,
       size_before - shared_images AS gone_images,
       size + size_before - shared_images AS union_images
FROM compared
"""

SQL_LATENCY_OUTLIERS = """
WITH compared AS (
  SELECT *, avg(latency_ms) OVER () AS mean, stddev_pop(latency_ms) OVER () AS deviation
  FROM digit_samples WHERE isfinite(latency_ms)
)
SELECT sample_id, ingest_timestamp, latency_ms, (latency_ms - mean) / deviation AS z_score
FROM compared WHERE deviation > 0 AND latency_ms > mean + 3 * deviation
"""

SQL_MEAN_IMAGE_PER_LABEL = f"""
WITH {STORED_CTE}, cells AS (
  SELECT ingest_timestamp::DATE AS ingest_date, label,
         unnest(range(64))::INT AS pixel_no, unnest(pixels) AS value
  FROM packed WHERE label BETWEEN 0 AND 9
)
SELECT ingest_date, label, 'pixel_' || pixel_no AS pixel_name,
       pixel_no // 8 AS grid_row, pixel_no % 8 AS grid_col,
       count(*) AS value_count, avg(value) AS mean_value, stddev_pop(value) AS std_value
FROM cells WHERE isfinite(value)
GROUP BY ingest_date, label, pixel_no
"""
